"""Tests that streaming jobs match batch results after recovering from a failure during a micro-batch."""

from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tabrisk import cli
from tabrisk.credit.recipe import DEFAULT_SETTINGS
from tabrisk.plans.score import build_new_batch_matrix
from tabrisk.plans.train import train_model
from tabrisk.plans.workspace import Workspace
from tabrisk.queries import features_sql, inputs_sql
from tabrisk.queries.common import prepare_workspace
from tabrisk.sources import files
from tabrisk.sources.tables import ParquetInputs, read_table
from tabrisk.streaming.arrivals import (
    Progress,
    read_text_stream,
    read_parquet_stream,
    start,
)
from tabrisk.streaming.features import (
    read_bureau_features,
    read_installment_features,
    track_bureau_features,
    track_installment_features,
)
from tabrisk.streaming.intake import take_in_applications
from tabrisk.streaming.scoring import score_arrivals, store_history_features
from tests.support import Stopped, assert_same_table, collect_sorted_rows, run_sql

N_FILES = 3
VALID_RECORDS_SQL = f"""
    SELECT DISTINCT * EXCLUDE (line_id, file_name, problem) FROM ({inputs_sql.VALIDATED_RECORDS}) WHERE problem IS NULL
"""


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture
def stream_with_a_stop(spark, odd_dir, tmp_path, monkeypatch):
    """Stream a table one file per micro-batch, fail after a write but before Spark commits the batch, then restart."""

    def run(table_name, job, *job_args, fail_after_writes=2):
        source_table = pq.read_table(f"{odd_dir}/{table_name}.parquet")
        input_dir = tmp_path / "arrivals"
        input_dir.mkdir()
        for file_index in range(N_FILES):
            pq.write_table(
                source_table[file_index::N_FILES], input_dir / f"{file_index}.parquet"
            )
        original_write_json = files.write_json
        write_counter = count(1)

        def write_json_with_failure(*args):
            original_write_json(*args)
            if next(write_counter) == fail_after_writes:
                raise Stopped

        def run_query():
            stream_df = read_parquet_stream(
                spark, str(input_dir), table_name, files_per_batch=1
            )
            job(
                stream_df, *job_args, Progress(str(tmp_path / "progress"))
            ).awaitTermination()

        monkeypatch.setattr(files, "write_json", write_json_with_failure)
        with pytest.raises(StreamingQueryException, match="Stopped"):
            run_query()
        run_query()

    return run


def test_new_stream_is_not_treated_as_replay_of_another(spark, workspace, tmp_path):
    table = workspace.table("lines")
    for name in ("first", "second"):
        (tmp_path / name).mkdir()
        (tmp_path / name / "lines.txt").write_text(name)
        lines_df = read_text_stream(spark, str(tmp_path / name))
        start(
            lines_df, Progress(str(tmp_path / "progress" / name)), table.append
        ).awaitTermination()
    assert collect_sorted_rows(table.read()) == [
        ("lines.txt", "first"),
        ("lines.txt", "second"),
    ]


def test_installment_features_persist_state_in_stored_table(
    stream_with_a_stop, workspace, odd_dir, tmp_path
):
    features_table = workspace.table("features")
    stream_with_a_stop(
        "installments_payments", track_installment_features, features_table
    )
    assert_same_table(
        read_installment_features(features_table),
        run_sql(features_sql.INSTALLMENT_FEATURES, odd_dir),
    )
    assert "state__amt_payment_sum" in features_table.read().columns
    assert (tmp_path / "progress" / "commits").exists() and not (
        tmp_path / "progress" / "state"
    ).exists()


def test_streaming_bureau_features_match_batch(
    spark, stream_with_a_stop, workspace, odd_dir
):
    credits_table = workspace.table("credits")
    features_table = workspace.table("features")
    bureau_df = read_table(spark, odd_dir, "bureau")
    # After the fifth write, the second micro-batch has updated the applicant features but not yet the credits table.
    stream_with_a_stop(
        "bureau_balance",
        track_bureau_features,
        bureau_df,
        credits_table,
        features_table,
        fail_after_writes=5,
    )
    assert_same_table(
        read_bureau_features(features_table),
        run_sql(features_sql.BUREAU_FEATURES, odd_dir),
    )


def test_ingestion_writes_valid_records_and_invalid_lines_exactly_once(
    stream_with_a_stop, workspace, odd_dir
):
    valid_table = workspace.table("applications")
    quarantine_table = workspace.table("quarantine")
    stream_with_a_stop(
        "application_csv_lines",
        take_in_applications,
        valid_table,
        quarantine_table,
        fail_after_writes=3,
    )
    assert_same_table(valid_table.read(), run_sql(VALID_RECORDS_SQL, odd_dir))
    invalid_lines_sql = f"""
        SELECT lines.*, problem FROM application_csv_lines AS lines JOIN ({inputs_sql.VALIDATED_RECORDS}) USING (line_id)
        WHERE problem IS NOT NULL
    """
    assert_same_table(quarantine_table.read(), run_sql(invalid_lines_sql, odd_dir))


def test_ingestion_deduplicates_records_from_redelivered_csv(
    workspace, odd_dir, tmp_path
):
    input_dir = tmp_path / "arrivals"
    input_dir.mkdir()
    csv_text = "\n".join(
        pq.read_table(f"{odd_dir}/application_csv_lines.parquet")[
            "raw_line"
        ].to_pylist()
    )
    for file_name in ("monday.csv", "tuesday.csv"):
        (input_dir / file_name).write_text(csv_text)
        cli.main(
            [
                "stream-applications",
                "--arrivals",
                str(input_dir),
                "--workspace",
                workspace.root,
            ]
        )
    assert_same_table(
        workspace.table("applications").read(), run_sql(VALID_RECORDS_SQL, odd_dir)
    )


def test_streaming_scores_match_batch(spark, stream_with_a_stop, odd_dir):
    inputs = ParquetInputs(spark, odd_dir)
    workspace = prepare_workspace(spark, odd_dir, None)
    train_model(
        workspace,
        "forest",
        DEFAULT_SETTINGS.updated(
            {"parameters": {"forest": {"n_trees": 9, "min_leaf_rows": 2}}}
        ),
    )
    store_history_features(inputs, workspace)
    scores_table = workspace.table("scores")
    stream_with_a_stop(
        "new_applications", score_arrivals, workspace, "forest", scores_table
    )
    stored_model = workspace.load_model("forest")
    batch_scores_df = stored_model.model.score_matrix(
        build_new_batch_matrix(inputs, stored_model, frozen=True)
    )
    assert_same_table(
        scores_table.read(), batch_scores_df.select("sk_id_curr", "score", "prediction")
    )
