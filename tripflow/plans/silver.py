"""Silver: the month's valid, deduplicated trips with zone names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripflow.operators import enrich, quality


def silver_trips(
    bronze: DataFrame, zones: DataFrame, year: int, month: int, rules=None, small_zones: bool | None = None, day: str | None = None
) -> DataFrame:
    """Month filter, rules, dedup and both zone joins, in that order.

    Keeps lineage columns (from one copy of each row) and appends the four names.
    ``small_zones`` passes on an already proven broadcast decision for the lookup. ``day``
    names a column for the pickup date, by which the rows then are ready to be written.
    """
    return enrich.enrich_zones(quality.clean_trips(bronze, year, month, rules, day), zones, small_zones)


def silver_business(bronze: DataFrame, zones: DataFrame, year: int, month: int, rules=None) -> DataFrame:
    """Silver without lineage columns: what the Gold aggregates read."""
    return enrich.enrich_zones(quality.clean_business_trips(bronze, year, month, rules), zones)
