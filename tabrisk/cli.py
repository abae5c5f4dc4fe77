"""Default-risk modelling on Spark. Each command runs one job and stores its results in the workspace."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tabrisk.credit.recipe import QUICK_SETTINGS, DEFAULT_SETTINGS
from tabrisk.models.learners import MODEL_KINDS
from tabrisk.models.settings import Settings
from tabrisk.plans import experiments, refresh
from tabrisk.plans.depths import compare_depths
from tabrisk.plans.diagnose import diagnose_errors
from tabrisk.plans.evaluate import evaluate_model
from tabrisk.plans.prepare import prepare_training_table
from tabrisk.plans.profile import profile_training_table
from tabrisk.plans.prune import prune_features
from tabrisk.plans.score import explain_batch, score_batch
from tabrisk.plans.staged import StagedPipeline
from tabrisk.plans.train import select_model, train_and_score, train_model
from tabrisk.plans.workspace import Workspace
from tabrisk.session import build_session
from tabrisk.sources.tables import CsvInputs, Inputs, ParquetInputs
from tabrisk.streaming.arrivals import Progress, read_text_stream, read_parquet_stream
from tabrisk.streaming.features import track_bureau_features, track_installment_features
from tabrisk.streaming.intake import take_in_applications
from tabrisk.streaming.scoring import score_arrivals, store_history_features

EXPERIMENTS = {
    "resampling": experiments.compare_resampling,
    "ablation": experiments.ablate_features,
    "preprocessing": experiments.compare_preprocessing,
}

# CLI options, grouped so that commands can share them.
OPTIONS = {
    "input": {
        "--input": {"required": True, "help": "folder of the input tables"},
        "--format": {"choices": ["csv", "parquet"], "default": "csv"},
        "--multiline": {
            "action": "store_true",
            "help": "quoted CSV cells may hold line breaks",
        },
        "--file": {
            "action": "append",
            "default": [],
            "metavar": "TABLE=NAME",
            "help": "another file name or a path",
        },
    },
    "settings": {
        "--settings": {
            "type": Path,
            "help": "JSON file of changes to the shipped recipe",
        },
        "--quick": {
            "action": "store_true",
            "help": "use small models and two candidates per search",
        },
    },
    "kind": {"--kind": {"choices": MODEL_KINDS, "default": "boosted"}},
    "name": {
        "--name": {
            "help": "name to store the model under; by default made from its kind"
        }
    },
    "model": {"--model": {"required": True, "help": "name of a stored model"}},
    "frozen": {
        "--frozen": {
            "action": "store_true",
            "help": "clean with the statistics kept from training",
        }
    },
    "train_only": {
        "--train-only": {
            "action": "store_true",
            "help": "leave the validation rows out",
        }
    },
    "experiment": {"experiment": {"choices": list(EXPERIMENTS)}},
    "delivery": {
        "--delivery": {
            "required": True,
            "help": "name of the delivery, which is applied at most once",
        },
        "--tables": {
            "nargs": "+",
            "choices": list(refresh.MONTHLY_HISTORIES),
            "default": refresh.MONTHLY_HISTORIES,
        },
    },
    "stream": {
        "--arrivals": {"required": True, "help": "folder in which files arrive"},
        "--interval": {"help": "keep running and look this often, such as '1 minute'"},
        "--files-per-batch": {"type": int},
    },
}

_COMMAND_OPTION_GROUPS: dict[str, tuple[str, ...]] = {}


def _command(*option_groups: str) -> Callable[[Callable], Callable]:
    def register(method: Callable) -> Callable:
        _COMMAND_OPTION_GROUPS[method.__name__] = option_groups
        return method

    return register


class Commands:
    """CLI command handlers. Each may return a small DataFrame to display or a streaming query to await."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options
        self.workspace = Workspace(spark, options.workspace)

    @_command("input", "settings")
    def prepare(self) -> None:
        """Build the enriched, deduplicated and split training table from the seven raw tables."""
        prepare_training_table(self._inputs(), self.workspace, self._settings())

    @_command("settings", "train_only")
    def profile(self) -> DataFrame:
        """Profile the training table: statistics, missing values, correlations, class balance and histograms."""
        return profile_training_table(
            self.workspace, self._settings(), self.options.train_only
        )["label_correlation"]

    @_command("kind", "name", "settings")
    def train(self) -> None:
        """Fit and save one model without tuning."""
        train_model(
            self.workspace, self.options.kind, self._settings(), self.options.name
        )

    @_command("input", "kind", "name", "settings")
    def train_and_score(self) -> None:
        """Prepare the data, fit and save one model, then reload it and score both batches."""
        kind = self.options.kind
        train_and_score(
            self._inputs(),
            self.workspace,
            kind,
            self._settings(),
            self.options.name or kind,
        )

    @_command("settings")
    def select(self) -> DataFrame:
        """Tune and rank all four kinds of model, and save the best unless it is a baseline."""
        return select_model(self.workspace, self._settings())

    @_command("kind", "settings")
    def evaluate(self) -> DataFrame:
        """Tune one kind of model and write its metrics, curves and feature importance."""
        return evaluate_model(self.workspace, self.options.kind, self._settings())[
            "summary"
        ]

    @_command("experiment", "kind", "settings")
    def experiment(self) -> DataFrame:
        """Compare variants of the settings using cross-validation."""
        return EXPERIMENTS[self.options.experiment](
            self.workspace, self._settings(), kind=self.options.kind
        )

    @_command("kind", "name", "settings")
    def prune(self) -> DataFrame:
        """Drop low-importance and redundant features, and save the pruned tree model and its training settings."""
        kind = self.options.kind
        return prune_features(
            self.workspace,
            self._settings(),
            kind,
            self.options.name or f"{kind}_pruned",
        )

    @_command("settings")
    def depths(self) -> DataFrame:
        """Fit both tree models at every depth in their search grids to show where they start to overfit."""
        return compare_depths(self.workspace, self._settings())

    @_command("model")
    def diagnose(self) -> None:
        """Write the training applicants that a saved model misclassifies."""
        diagnose_errors(
            self.workspace, self.workspace.load_model(self.options.model).model
        )

    @_command("input", "model", "frozen")
    def score(self) -> None:
        """Write each new applicant's probability of default as CSV."""
        score_batch(
            self._inputs(), self.workspace, self.options.model, self.options.frozen
        )

    @_command("input", "model", "frozen")
    def explain(self) -> None:
        """Write the contribution of every feature to every new applicant's score."""
        contributions = explain_batch(
            self._inputs(), self.workspace, self.options.model, self.options.frozen
        )
        self.workspace.report(self.options.model, "contributions").replace(
            contributions
        )

    @_command("input", "kind", "settings")
    def run(self) -> None:
        """Prepare, train and score, skipping completed stages whose inputs and settings are unchanged."""
        list(
            StagedPipeline(
                self._inputs(), self.workspace, self.options.kind, self._settings()
            ).resume()
        )

    @_command("input")
    def store_features(self) -> None:
        """Store the applicant table that 'refresh' updates, and the history features that 'stream-scores' reads."""
        refresh.write_enriched(
            self._inputs(), self.workspace.table("applicant_features")
        )
        store_history_features(self._inputs(), self.workspace)

    @_command("input", "delivery")
    def refresh(self) -> None:
        """Merge an incremental delivery of statements and payments into the stored applicant table."""
        new_rows = {name: self._inputs().read(name) for name in self.options.tables}
        refresh.refresh_enriched(
            self.workspace.table("applicant_features"), new_rows, self.options.delivery
        )

    @_command("stream")
    def stream_applications(self) -> StreamingQuery:
        """Ingest a stream of application CSV files into one typed, deduplicated table."""
        lines = read_text_stream(
            self.spark, self.options.arrivals, self.options.files_per_batch
        )
        tables = self.workspace.table("applications"), self.workspace.table(
            "quarantine"
        )
        return take_in_applications(lines, *tables, self._progress())

    @_command("stream")
    def stream_payments(self) -> StreamingQuery:
        """Incrementally update the payment features from a Parquet stream of payments."""
        table = self.workspace.table("installment_features")
        return track_installment_features(
            self._arrivals("installments_payments"), table, self._progress()
        )

    @_command("stream", "input")
    def stream_bureau(self) -> StreamingQuery:
        """Incrementally update the bureau features from a Parquet stream of monthly balance records."""
        tables = self.workspace.table("credit_histories"), self.workspace.table(
            "bureau_features"
        )
        bureau = self._inputs().read("bureau", repeatedly=True)
        return track_bureau_features(
            self._arrivals("bureau_balance"), bureau, *tables, self._progress()
        )

    @_command("stream", "model")
    def stream_scores(self) -> StreamingQuery:
        """Score applicants from a stream of Parquet files."""
        schema = self.workspace.load_model(self.options.model).application_schema
        applicants = self._arrivals(schema)
        scores_table = self.workspace.table("scores")
        return score_arrivals(
            applicants,
            self.workspace,
            self.options.model,
            scores_table,
            self._progress(),
        )

    def _inputs(self) -> Inputs:
        if self.options.format == "parquet":
            return ParquetInputs(self.spark, self.options.input)
        file_names = dict(pair.split("=", 1) for pair in self.options.file)
        return CsvInputs(
            self.spark, self.options.input, file_names, self.options.multiline
        )

    def _settings(self) -> Settings:
        defaults = QUICK_SETTINGS if self.options.quick else DEFAULT_SETTINGS
        return (
            defaults.updated(json.loads(self.options.settings.read_text()))
            if self.options.settings
            else defaults
        )

    def _arrivals(self, table_or_schema: str | StructType) -> DataFrame:
        return read_parquet_stream(
            self.spark,
            self.options.arrivals,
            table_or_schema,
            self.options.files_per_batch,
        )

    def _progress(self) -> Progress:
        return Progress(
            f"{self.workspace.root}/progress/{self.options.command}",
            self.options.interval,
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    parser = argparse.ArgumentParser(prog="tabrisk", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, groups in _COMMAND_OPTION_GROUPS.items():
        method = getattr(Commands, name)
        subparser = subparsers.add_parser(
            name.replace("_", "-"), help=method.__doc__, description=method.__doc__
        )
        subparser.add_argument(
            "--workspace",
            required=True,
            help="folder for tables, models, reports and scores",
        )
        for group in groups:
            for flag, kwargs in OPTIONS[group].items():
                subparser.add_argument(flag, **kwargs)
        subparser.set_defaults(method=method)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tabrisk").setLevel(logging.INFO)
    result = options.method(
        Commands(build_session(f"tabrisk {options.command}"), options)
    )
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result is not None:
        result.show(100, truncate=False)
