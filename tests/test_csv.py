"""Tests for CSV file I/O and line parsing. All edge-case and malformed input is synthetic."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from tabrisk.sources.csv import parse_records, read_csv, write_csv
from tabrisk.sources.tables import CsvInputs, ParquetInputs
from tests.support import assert_same_table, get_physical_plan, collect_sorted_rows


@pytest.fixture
def read(spark, tmp_path):
    """Return a function that writes text to a temporary file and reads it as CSV."""

    def read_csv_text(text, schema=None):
        (tmp_path / "rows.csv").write_text(text)
        return read_csv(
            spark,
            str(tmp_path / "rows.csv"),
            StructType.fromDDL(schema) if schema else None,
        )

    return read_csv_text


def test_csv_round_trip_preserves_data(spark, table, tmp_path):
    texts = [
        " a ",
        "a,b",
        'say "hi"',
        '"',
        "back\\slash\\",
        "two\nlines",
        "#1",
        "XNA",
        "é\t",
        " ",
        "x" * 50_000,
        None,
    ]
    texts += ["carriage\rreturn", "both\r\nendings", "nul\0", "\ufeffmark", '""', '\\"']
    df = table(
        "x string, id long, y double",
        [(text, i - 2**63, i / 7 * 1e-9) for i, text in enumerate(texts)],
    )
    write_csv(df, str(tmp_path / "rows"))
    assert_same_table(
        read_csv(spark, str(tmp_path / "rows"), df.schema, multiline=True), df
    )


def test_schema_columns_match_regardless_of_order_and_case(read):
    df = read('EXTRA,X,ID\n0,N/A,1\n0,XNA,2.0\n0,"",None\n', "id long, x string")
    assert collect_sorted_rows(df) == [(None, None), (1, None), (2, "XNA")]


def test_filter_checks_null_markers_once_per_value(read):
    df = read("id\n1\nNone\n2.0\n", "id long").filter("id IS NOT NULL")
    (condition,) = (
        line
        for line in get_physical_plan(df).splitlines()
        if line.startswith("Condition")
    )
    assert condition.count("None") == 1 and collect_sorted_rows(df) == [(1,), (2,)]


def test_schema_is_inferred_from_all_rows(read):
    df = read("whole,gappy,decimal,text\n1,1,1,1\n2,NA,2.5,1d\n")
    assert [data_type for _, data_type in df.dtypes] == [
        "bigint",
        "double",
        "double",
        "string",
    ]
    assert collect_sorted_rows(df) == [(1, 1, 1, "1"), (2, None, 2.5, "1d")]


def test_missing_column_error_includes_column_name(spark, read, tmp_path):
    with pytest.raises(ValueError, match="lacks the column.* y"):
        read("x\n1\n", "x long, y long")
    spark.range(1).toDF("SK_ID_BUREAU").write.parquet(
        str(tmp_path / "bureau_balance.parquet")
    )
    with pytest.raises(ValueError, match=r"column\(s\) months_balance, status"):
        ParquetInputs(spark, str(tmp_path)).read("bureau_balance")


def test_type_mismatch_error_includes_invalid_value(read):
    with pytest.raises(PySparkException, match="x must hold bigint values, not: 2.5"):
        read("x\n2.5\n", "x long").collect()


def test_inputs_support_custom_file_names(spark, tmp_path):
    (tmp_path / "months.csv").write_text("SK_ID_BUREAU,MONTHS_BALANCE,STATUS\n1,-3,C\n")
    inputs = CsvInputs(spark, str(tmp_path), {"bureau_balance": "months.csv"})
    assert collect_sorted_rows(inputs.read("bureau_balance")) == [(1, -3, "C")]


def test_parse_records_reports_first_error_per_line(table):
    valid_lines = {
        '1,0," a,""b"" ",1e2': (1, 0, ' a,"b" ', 100),
        '"+2","1","NA",': (2, 1, None, None),
        "3,0,back\\,-.5": (3, 0, "back\\", -0.5),
        f'4,0,"{"x," * 40_000}",nan': (4, 0, "x," * 40_000, None),
    }
    invalid_lines = {
        "shape": ["1,0,a", "1,0,a,1,", '1,0,"a,1', '1,0,a"b,1', '1,0,"a"b,1', " "],
        "number": [
            "1.0,0,a,1",
            " 1,0,a,1",
            f"{2**63},0,a,1",
            "1,0,a,1d",
            "1,0,a,1e999",
            ",7,a,x",
        ],
        "key": ["NULL,7,a,1"],
        "label": ["1,2,a,1", "1,,a,1"],
    }
    skipped_lines = ["", "id,y,text,amount", '"id",y']
    lines_df = table(
        "line_id long, raw_line string",
        enumerate([*valid_lines, *sum(invalid_lines.values(), []), *skipped_lines]),
    )
    parsed_df = parse_records(
        lines_df,
        StructType.fromDDL("id long, y long, text string, amount double"),
        "id",
        "y",
    )
    expected = [(None, *record) for record in valid_lines.values()]
    expected += [
        (error, None, None, None, None)
        for error, examples in invalid_lines.items()
        for _ in examples
    ]
    assert [row[2:] for row in collect_sorted_rows(parsed_df)] == expected
