"""A preparation, training and scoring pipeline that can be interrupted at any point and resumed."""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from tabrisk.credit.recipe import DEFAULT_SETTINGS
from tabrisk.models.settings import Settings
from tabrisk.plans.prepare import get_preparation_fingerprint, prepare_training_table
from tabrisk.plans.score import read_submission, score_batch, get_scoring_fingerprint
from tabrisk.plans.train import train_model, get_training_fingerprint
from tabrisk.plans.workspace import Workspace
from tabrisk.sources.store import StoredOutput, Version
from tabrisk.sources.tables import Inputs

log = logging.getLogger(__name__)

STAGES = ("prepare", "train", "score")


@dataclass(frozen=True)
class StagedPipeline:
    """A pipeline of three stages that exchange data only through their persisted outputs."""

    inputs: Inputs
    workspace: Workspace
    kind: str = "boosted"
    settings: Settings = DEFAULT_SETTINGS

    def resume(self, stages: Sequence[str] = STAGES) -> Iterator[tuple[str, str]]:
        """Run incomplete or stale stages, yielding each stage and its status ('ran' or 'reused') as it completes."""
        for stage in stages:
            status = "reused" if self.finished(stage) else "ran"
            if status == "ran":
                self.run(stage)
            log.info("Stage %s: %s", stage, status)
            yield stage, status

    def run(self, stage: str) -> None:
        """Run one stage, whether or not it has run before."""
        jobs = {
            "prepare": lambda: prepare_training_table(
                self.inputs, self.workspace, self.settings, keep_summaries=True
            ),
            "train": lambda: train_model(self.workspace, self.kind, self.settings),
            "score": lambda: score_batch(self.inputs, self.workspace, self.kind),
        }
        jobs[stage]()

    def finished(self, stage: str) -> Version | None:
        """Return the stage's output version if it is complete and up to date, otherwise ``None``.

        An output is up to date if it was built from the current input files, settings and upstream stage output.
        """
        version = self._output(stage).latest()
        if version is None or version.notes.get("basis") != self._basis(stage):
            return None
        if stage == STAGES[0]:
            return version
        upstream_version = self.finished(STAGES[STAGES.index(stage) - 1])
        return (
            version
            if upstream_version and version.notes["made_from"] == upstream_version.name
            else None
        )

    def n_rows(self, stage: str) -> int | None:
        """Return the number of applicants a stage wrote, trained on or scored; ``None`` if incomplete or stale."""
        version = self.finished(stage)
        if version is None:
            return None
        count_fns = {
            "prepare": lambda: self.workspace.load_training_table().rows.count(),
            "train": lambda: version.notes["n_rows"],
            "score": lambda: read_submission(self.workspace, self.kind).count(),
        }
        return count_fns[stage]()

    def _basis(self, stage: str) -> dict:
        fingerprint_fns = {
            "prepare": lambda: get_preparation_fingerprint(self.inputs, self.settings),
            "train": lambda: get_training_fingerprint(self.kind, self.settings),
            "score": lambda: get_scoring_fingerprint(self.inputs),
        }
        return fingerprint_fns[stage]()

    def _output(self, stage: str) -> StoredOutput:
        return {
            "prepare": self.workspace.training_output,
            "train": self.workspace.model_output(self.kind),
            "score": self.workspace.submission_output(self.kind),
        }[stage]
