"""Persist history summaries in a workspace, so that preparation and scoring share one scan of the history tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tabrisk.credit.features import HISTORY_FEATURE_GROUPS, history_summaries
from tabrisk.plans.workspace import Workspace
from tabrisk.runtime import map_concurrently
from tabrisk.sources.schemas import HISTORY_TABLES
from tabrisk.sources.store import StoredTable
from tabrisk.sources.tables import Inputs


@dataclass(frozen=True)
class StoredSummaries:
    """The five summary tables for all applicants with history, each stored with a fingerprint of its input files."""

    workspace: Workspace

    def replace(self, inputs: Inputs) -> list[DataFrame]:
        """Recompute and overwrite the history summaries, and return the stored tables."""
        fingerprint = inputs.state(HISTORY_TABLES)
        summaries = dict(
            zip(HISTORY_FEATURE_GROUPS, history_summaries(inputs), strict=True)
        )
        stored_summaries = map_concurrently(
            inputs.spark,
            summaries,
            lambda name: self._table(name).replace(summaries[name], basis=fingerprint),
        )
        return list(stored_summaries.values())

    def current(self, inputs: Inputs) -> list[DataFrame]:
        """Return the stored summaries if all are complete and match the input files, otherwise recompute them."""
        versions = {
            table: table.latest() for table in map(self._table, HISTORY_FEATURE_GROUPS)
        }
        fingerprints = {
            version and version.notes["basis"] for version in versions.values()
        }
        if None in fingerprints or fingerprints != {inputs.state(HISTORY_TABLES)}:
            return history_summaries(inputs)
        return [table.read(version) for table, version in versions.items()]

    def _table(self, name: str) -> StoredTable:
        return self.workspace.table(f"history_summaries/{name}")
