"""Shared access to the source tables and the derived curated and merged frames."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ridegrid.operators.enrich import zone_points
from ridegrid.operators.sizing import DEFAULT_BROADCAST_ROWS
from ridegrid.plans import curate as curate_plan
from ridegrid.plans.merge import merge_pickups, tagged_trips
from ridegrid.plans.zones import build_zone_table
from ridegrid.session import prepare
from ridegrid.sources.tables import CURATED_FHV, CURATED_GREEN, CURATED_YELLOW, FEED_FILES, ZONE_SHAPES, has_table, read_table


class TripSources:
    """Lazily built frames over the tables in ``root``.

    A root with ready-made curated tables (see ``jobs.curation.save_curated``) serves them as they
    are, so reports over it neither read nor de-duplicate raw trips. Nothing is computed here:
    every property is a logical plan that Spark optimises together
    with whatever the calling job does with it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = prepare(spark)
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def zone_shapes(self) -> DataFrame:
        return self.table(ZONE_SHAPES)

    @cached_property
    def feed_files(self) -> DataFrame:
        return self.table(FEED_FILES)

    @cached_property
    def zone_table(self) -> DataFrame:
        return build_zone_table(self.zone_shapes)

    @cached_property
    def zones_broadcastable(self) -> bool:
        """Whether the distinct zone rows are few enough to ship to every task (checked once).

        An id on k shapes yields at most k*k zone rows, so n shapes bound the zone rows by n*n;
        the shape count comes from file metadata. Only when that bound is too loose are the
        zone rows themselves counted.
        """
        shapes = self.zone_shapes.count()
        if shapes * shapes <= DEFAULT_BROADCAST_ROWS:
            return True
        return zone_points(self.zone_table).count() <= DEFAULT_BROADCAST_ROWS

    def _curated(self, name: str, sources, **kw) -> DataFrame:
        if has_table(self.spark, self.root, name):
            return self.table(name)
        tables = [(self.table(table), layout) for table, layout in sources]
        return curate_plan.curate(tables, self.zone_table, broadcast_zones=self.zones_broadcastable, **kw)

    @cached_property
    def curated_fhv(self) -> DataFrame:
        return self._curated(CURATED_FHV, curate_plan.FHV_SOURCES, with_distance=False)

    @cached_property
    def curated_green(self) -> DataFrame:
        return self._curated(CURATED_GREEN, curate_plan.GREEN_SOURCES)

    @cached_property
    def curated_yellow(self) -> DataFrame:
        return self._curated(CURATED_YELLOW, curate_plan.YELLOW_SOURCES)

    @cached_property
    def trips(self) -> DataFrame:
        """All curated trips tagged with ``Category`` (13 columns, FHV distance NULL)."""
        return tagged_trips(self.curated_fhv, self.curated_green, self.curated_yellow)

    @cached_property
    def pickups(self) -> DataFrame:
        """The merged 2015-2020 pickup rows."""
        return merge_pickups(self.curated_fhv, self.curated_green, self.curated_yellow)
