"""A view of an export folder scoped to one database, with transformations shared across queries."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from loadlens.graph.edges import dependency_edges
from loadlens.operators.candidates import get_unqualified_names, parse_stage_candidates
from loadlens.operators.catalog import dependent_tables
from loadlens.operators.epochs import collect_procedure_stats
from loadlens.operators.usage import (
    POLL_INTERVAL_S,
    resolve_index_usage,
    usage_history,
    get_watched_indexes,
)
from loadlens.settings import FINALIST, MEASURED, SHORTLISTED, PeakHours
from loadlens.sources.export import Export
from loadlens.sources.landed import filter_by_database


@dataclass(frozen=True)
class Scope:
    """The database to analyse, along with its server, peak hours and index polling interval."""

    database: str = "app"
    server: str = "srv-app"
    peak_hours: PeakHours = PeakHours(7, 18)
    interval_s: float = POLL_INTERVAL_S


DEFAULT_SCOPE = Scope()


class Workload(Export):
    """An export reader that adds scope-dependent views of the input tables."""

    def __init__(
        self, spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
    ) -> None:
        super().__init__(spark, folder)
        self.scope = scope

    def procedure_polls(self) -> DataFrame:
        return filter_by_database(self.procedure_snapshots, self.scope.database)

    def index_polls(self) -> DataFrame:
        return filter_by_database(self.index_snapshots, self.scope.database)

    def events(self) -> DataFrame:
        return filter_by_database(self.trace_events, self.scope.database)

    def listed(self, stage: int) -> DataFrame:
        """Return the manually maintained candidates for a stage."""
        return parse_stage_candidates(self.candidate_lines, stage)

    def finalist_names(self) -> DataFrame:
        return get_unqualified_names(self.listed(FINALIST))

    def edges(self) -> DataFrame:
        return dependency_edges(self.dependencies, self.objects)

    def procedure_stats(self) -> DataFrame:
        """Return per-epoch statistics for the stage-1 candidates."""
        candidates = self.listed(MEASURED)
        return collect_procedure_stats(
            self.procedure_polls(), self.objects, candidates, self.scope.peak_hours
        )

    def tables_of_stage(self, stage: int) -> DataFrame:
        return dependent_tables(self.dependencies, self.objects, self.listed(stage))

    @cached_property
    def tracked_indexes(self) -> DataFrame:
        return get_watched_indexes(self.objects, self.partitions, self.tracked_tables)

    @cached_property
    def dependent_indexes(self) -> DataFrame:
        """Indexes on objects of any type that share a name with a table the stage-2 candidates depend on."""
        return get_watched_indexes(
            self.objects,
            self.partitions,
            self.tables_of_stage(SHORTLISTED),
            user_tables_only=False,
        )

    def tracked_usage(self) -> DataFrame:
        return resolve_index_usage(self.index_polls(), self.tracked_indexes)

    def usage_history(self) -> DataFrame:
        """Return the read and write deltas for the tracked tables."""
        return usage_history(self.tracked_usage(), self.scope.interval_s)
