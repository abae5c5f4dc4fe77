"""End-to-end tests from CSV input to submission file, covering the CLI and resuming interrupted runs."""

import json
import shutil
from dataclasses import replace
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from tabrisk import cli
from tabrisk.credit.features import history_summaries
from tabrisk.credit.recipe import DEFAULT_SETTINGS
from tabrisk.plans import workspace as workspace_module
from tabrisk.plans.score import read_submission, score_batch
from tabrisk.plans.staged import STAGES, StagedPipeline
from tabrisk.plans.summaries import StoredSummaries
from tabrisk.plans.train import train_and_score
from tabrisk.plans.workspace import Workspace
from tabrisk.queries.features import installment_features
from tabrisk.queries.features_sql import ENRICHED_APPLICANTS
from tabrisk.queries.inputs import dedup_applications
from tabrisk.sources.csv import NULL_VALUES
from tabrisk.sources.schemas import HISTORY_TABLES, SCHEMAS, TEXT
from tabrisk.sources.tables import CsvInputs, ParquetInputs
from tests.support import Stopped, assert_same_table, run_sql

FAST_BOOSTING_CONFIG = {"parameters": {"boosted": {"n_trees": 2, "min_leaf_rows": 5}}}


@pytest.fixture(scope="module")
def delivered(odd_dir, tmp_path_factory):
    """Return a directory with the dirty test tables as CSV and their expected parsed contents as Parquet."""
    input_dir = tmp_path_factory.mktemp("delivered")
    for name, schema in SCHEMAS.items():
        relation = duckdb.read_parquet(f"{odd_dir}/{name}.parquet")
        relation.write_csv(str(input_dir / f"{name}.csv"))
        select_exprs = (
            (
                f"IF({field.name} IN {NULL_VALUES}, NULL, {field.name}) AS {field.name}"
                if field.dataType == TEXT
                else field.name
            )
            for field in schema
        )
        relation.project(", ".join(select_exprs)).write_parquet(
            str(input_dir / f"{name}.parquet")
        )
    (input_dir / "settings.json").write_text(json.dumps(FAST_BOOSTING_CONFIG))
    return str(input_dir)


@pytest.fixture(scope="module")
def finished(spark, delivered, tmp_path_factory):
    """Return the workspace of an uninterrupted CLI run."""
    root = str(tmp_path_factory.mktemp("workspace"))
    settings_path = f"{delivered}/settings.json"
    cli.main(
        [
            "run",
            "--input",
            delivered,
            "--multiline",
            "--workspace",
            root,
            "--settings",
            settings_path,
        ]
    )
    return Workspace(spark, root)


@pytest.fixture
def tables_read(monkeypatch):
    """Record the table name each time a Parquet input is read."""
    table_names = []
    original_read_as = ParquetInputs.read_as

    def read_as_spy(inputs, name, *args, **kwargs):
        table_names.append(name)
        return original_read_as(inputs, name, *args, **kwargs)

    monkeypatch.setattr(ParquetInputs, "read_as", read_as_spy)
    return table_names


def test_training_table_has_one_row_per_enriched_applicant(finished, delivered):
    table = finished.load_training_table()
    expected = run_sql(ENRICHED_APPLICANTS, delivered)
    assert_same_table(table.rows.drop("split"), expected)
    assert (
        table.copies_removed()
        == run_sql("FROM applications", delivered).num_rows - expected.num_rows
        > 0
    )
    assert (table.train.count(), table.validation.count()) == (
        expected.num_rows * 4 // 5,
        -(-expected.num_rows // 5),
    )


def test_submission_has_header_and_one_probability_per_new_applicant(
    finished, delivered
):
    scores = read_submission(finished, "boosted").toPandas()
    assert sorted(scores.sk_id_curr) == sorted(
        run_sql("FROM new_applications", delivered)["sk_id_curr"].to_pylist()
    )
    assert scores.target.between(0, 1).all() and scores.target.nunique() > 1
    first_file = next(
        Path(finished.submission_output("boosted").current().path).glob("*.csv")
    )
    assert first_file.read_text().startswith("sk_id_curr,target\n")


@pytest.mark.parametrize(
    ("name", "error"), [("absent", FileNotFoundError), ("../boosted", ValueError)]
)
def test_model_load_error_includes_model_name(spark, finished, delivered, name, error):
    with pytest.raises(error, match=name):
        score_batch(CsvInputs(spark, delivered), finished, name)


def test_interrupted_run_resumes_with_identical_scores(
    spark, finished, delivered, tmp_path, monkeypatch
):
    workspace = Workspace(spark, str(tmp_path))
    pipeline = StagedPipeline(
        ParquetInputs(spark, delivered),
        workspace,
        settings=DEFAULT_SETTINGS.updated(FAST_BOOSTING_CONFIG),
    )
    original_save = workspace_module.save_fitted

    def save_and_stop(*args):
        original_save(*args)
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(workspace_module, "save_fitted", save_and_stop)
        list(pipeline.resume())
    assert [pipeline.n_rows(stage) is not None for stage in STAGES] == [
        True,
        False,
        False,
    ]

    assert dict(pipeline.resume()) == {
        "prepare": "reused",
        "train": "ran",
        "score": "ran",
    }
    assert dict(pipeline.resume()) == dict.fromkeys(STAGES, "reused")
    assert_same_table(
        read_submission(workspace, "boosted"), read_submission(finished, "boosted")
    )

    pipeline.run("prepare")
    assert [pipeline.finished(stage) is not None for stage in STAGES] == [
        True,
        False,
        False,
    ]


def test_changed_inputs_and_settings_invalidate_only_dependent_stages(
    spark, delivered, tmp_path
):
    input_dir = Path(shutil.copytree(delivered, tmp_path / "inputs"))
    settings = DEFAULT_SETTINGS.updated(FAST_BOOSTING_CONFIG)
    workspace = Workspace(spark, str(tmp_path / "workspace"))
    pipeline = StagedPipeline(
        ParquetInputs(spark, str(input_dir)), workspace, settings=settings
    )
    list(pipeline.resume())

    def get_reusable_stages(**overrides):
        return [
            stage
            for stage in STAGES
            if replace(pipeline, settings=settings.updated(overrides)).finished(stage)
        ]

    def limit_input_rows(name):
        pq.write_table(
            pq.read_table(input_dir / f"{name}.parquet")[:20],
            input_dir / f"{name}.parquet",
        )

    assert get_reusable_stages(
        primary_metric="f1", parameters={"forest": {"n_trees": 1}}
    ) == list(STAGES)
    assert get_reusable_stages(parameters={"boosted": {"n_trees": 3}}) == ["prepare"]
    assert get_reusable_stages(cleaning={"clips": {}}) == ["prepare"]
    assert get_reusable_stages(validation_share=0.3) == []
    limit_input_rows("new_applications")
    assert (
        dict(pipeline.resume())
        == {"prepare": "reused", "train": "reused", "score": "ran"}
        and pipeline.n_rows("score") == 20
    )
    limit_input_rows("bureau")
    assert get_reusable_stages() == []


def test_pipeline_reads_each_history_table_once(
    spark, finished, delivered, tmp_path, tables_read
):
    workspace = Workspace(spark, str(tmp_path))
    list(
        StagedPipeline(
            ParquetInputs(spark, delivered),
            workspace,
            settings=DEFAULT_SETTINGS.updated(FAST_BOOSTING_CONFIG),
        ).resume()
    )
    assert [tables_read.count(name) for name in HISTORY_TABLES] == [1] * 6
    submission_df = read_submission(workspace, "boosted")
    assert_same_table(
        score_batch(CsvInputs(spark, delivered, multiline=True), workspace, "boosted"),
        submission_df,
    )


def test_train_and_score_reads_each_history_table_once(
    spark, delivered, tmp_path, tables_read
):
    train_and_score(
        ParquetInputs(spark, delivered),
        Workspace(spark, str(tmp_path)),
        "dummy",
        DEFAULT_SETTINGS,
        "guess",
    )
    assert [tables_read.count(name) for name in HISTORY_TABLES] == [1] * 6


def test_incomplete_or_stale_summaries_are_not_reused(
    spark, delivered, tmp_path, tables_read
):
    input_dir = Path(shutil.copytree(delivered, tmp_path / "inputs"))
    inputs = ParquetInputs(spark, str(input_dir))
    summaries = StoredSummaries(Workspace(spark, str(tmp_path / "workspace")))
    summaries.replace(inputs)
    manifest = next(
        tmp_path.glob("workspace/history_summaries/card_features/*/_manifest.json")
    )
    draft_manifest = manifest.rename(manifest.with_suffix(".draft"))
    summaries.current(inputs)
    draft_manifest.rename(manifest)
    summaries.current(inputs)
    assert tables_read.count("bureau") == 2
    pq.write_table(
        pq.read_table(input_dir / "pos_cash_balance.parquet")[:20],
        input_dir / "pos_cash_balance.parquet",
    )
    assert_same_table(summaries.current(inputs)[-1], history_summaries(inputs)[-1])


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_training_supports_extra_columns_and_string_labels(
    spark, delivered, tmp_path, file_format
):
    def write_input(name, columns):
        relation = duckdb.sql(f"SELECT {columns} FROM '{delivered}/{name}.parquet'")
        getattr(relation, f"write_{file_format}")(
            str(tmp_path / f"{name}.{file_format}")
        )

    extra_columns = "sk_id_curr % 3 AS cnt_children, IF(sk_id_curr % 2 = 0, 'north', 'south') AS desk"
    write_input(
        "applications",
        f"* REPLACE (IF(sk_id_curr % 6 = 2, 'yes', 'no') AS target), {extra_columns}",
    )
    write_input("new_applications", f"*, {extra_columns}")
    spec = {
        "label_codes": {"yes": 1, "no": 0},
        "cleaning": {"keep": ["cnt_children", "desk", "late_days_max"], "casts": {}},
        "encoding": {"target": [], "sparse_one_hot": ["desk"]},
        "parameters": {"logistic": {"c": 100}},
    }
    (tmp_path / "spec.json").write_text(json.dumps(spec))
    paths = {name: f"{delivered}/{name}.parquet" for name in HISTORY_TABLES}
    paths |= {
        name: f"{name}.{file_format}" for name in ("applications", "new_applications")
    }
    workspace = Workspace(spark, str(tmp_path / "workspace"))
    input_args = [
        f"--input={tmp_path}",
        "--multiline",
        *(f"--file={name}={path}" for name, path in paths.items()),
    ]
    job_args = [
        f"--workspace={workspace.root}",
        f"--settings={tmp_path}/spec.json",
        "--kind=logistic",
        "--name=own",
    ]
    cli.main(["train-and-score", *input_args, *job_args])

    scores = workspace.report("own", "scores").read().toPandas()
    assert (
        set(scores.batch) == {"train", "new"}
        and ((scores.score > 0.5) == (scores.sk_id_curr % 6 == 2)).all()
    )
    assert (scores.target.isna() == (scores.batch == "new")).all() and set(
        scores.target.dropna()
    ) == {0, 1}
    write_input("new_applications", "*, 1 AS cnt_children")
    with pytest.raises(ValueError, match=r"lacks the column\(s\) desk"):
        score_batch(
            CsvInputs(spark, str(tmp_path), paths, multiline=True), workspace, "own"
        )


def test_missing_parquet_column_error_includes_column_name(spark, odd_dir, tmp_path):
    payments = pq.read_table(f"{odd_dir}/installments_payments.parquet").drop_columns(
        "amt_payment"
    )
    pq.write_table(payments, tmp_path / "installments_payments.parquet")
    with pytest.raises(ValueError, match="amt_payment"):
        installment_features(spark, str(tmp_path))


def test_deduplication_reports_kept_and_removed_counts(spark, odd_dir, tmp_path):
    dedup_applications(spark, odd_dir, str(tmp_path))
    totals_sql = "SELECT count(DISTINCT sk_id_curr) AS n_kept, count(*) - n_kept AS n_removed FROM applications"
    assert_same_table(
        Workspace(spark, str(tmp_path)).report("dedup", "totals").read(),
        run_sql(totals_sql, odd_dir),
    )


def test_saved_model_explains_new_applicants_with_frozen_statistics(
    finished, delivered
):
    input_args = ["--input", delivered, "--format", "parquet"]
    cli.main(
        [
            "explain",
            *input_args,
            "--workspace",
            finished.root,
            "--model",
            "boosted",
            "--frozen",
        ]
    )
    contributions = finished.report("boosted", "contributions").read()
    assert (
        contributions.dropna().count()
        == 70 * read_submission(finished, "boosted").count()
    )


def test_cli_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(
        command in help_text
        for command in ("prepare", "select", "score", "refresh", "stream-scores")
    )
