"""Silver's cleaning steps and their data-quality counts.

Counts are computed in one pass over the data: rows are grouped once by their
business columns, and the month, rule and copy counts are summed from the groups.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions import columns as C
from tripflow.functions import rules as R
from tripflow.functions import time_parts as TP
from tripflow.operators.enrich import fits_broadcast, with_match_weight


def filter_target_month(trips: DataFrame, year: int, month: int, ts: str = C.PICKUP) -> DataFrame:
    """Rows whose pickup lies in the month (half-open range, pushed to the scan)."""
    return trips.where(TP.in_month(year, month, ts))


def filter_pickup_day(trips: DataFrame, day: _dt.date | str, ts: str = C.PICKUP) -> DataFrame:
    """Rows whose pickup lies on the given calendar day."""
    return trips.where(TP.on_day(day, ts))


def filter_valid_trips(trips: DataFrame, rules=None) -> DataFrame:
    """Rows passing every rule; a NULL input fails its rule."""
    return trips.where(R.all_pass(rules))


def with_day_slices(rows: DataFrame, keys: list[Column], day: str) -> DataFrame:
    """Add the pickup date as ``day``, and ``_slice``, which parts a day's rows evenly.

    Both follow from the keys, so rows that are dealt out by the two can be grouped by keys
    and written by day without another shuffle.
    """
    slices = max(8, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 8)
    return rows.withColumns({day: TP.pickup_date(), "_slice": F.pmod(F.xxhash64(*keys), F.lit(slices))})


def dedup_business_rows(df: DataFrame, day: str | None = None) -> DataFrame:
    """One row per distinct combination of business columns.

    NULL matches NULL and NaN matches NaN. Lineage columns come from one of the
    copies, the same one on every run. The wide aggregation carries a 64-bit id in place
    of the lineage, so it can hash instead of sort; the ids are looked up afterwards among
    the distinct lineages, about one per landing file. Should two lineages ever share an id,
    both are told as the smaller one. Rows are dealt out before they are grouped, so no task
    holds more than its share of them.

    With ``day``, a column of that name is added with the pickup date, and each task gets the
    rows of few days, ready to be written by day; a hot day is still shared by many tasks.
    """
    keys = C.business_columns(df.columns)
    if not keys:
        raise ValueError("dedup needs at least one business column")
    lineage = [c for c in df.columns if c not in keys]
    key_cols, lineage_cols = [F.col(f"`{c}`") for c in keys], [F.col(f"`{c}`") for c in lineage]
    rows, dealt_by = df.select(*key_cols, (F.xxhash64(*lineage_cols) if lineage else F.lit(0)).alias("_lineage_id")), key_cols
    if day is not None:
        rows = with_day_slices(rows, key_cols, day)
        dealt_by = [F.col(day), F.col("_slice")]
    groups = key_cols if day is None else key_cols + dealt_by
    winners = rows.repartition(*dealt_by).groupBy(*groups).agg(F.min("_lineage_id").alias("_lineage_id"))
    added = [] if day is None else [F.col(day)]
    if not lineage:
        return winners.select(*key_cols, *added)
    # The count keeps Spark from leaving out the first grouping, without which every row would be sorted.
    distinct = df.select(F.xxhash64(*lineage_cols).alias("_lineage_id"), *lineage_cols).distinct()
    lineages = distinct.groupBy("_lineage_id").agg(F.min(F.struct(*lineage_cols)).alias("_lineage"), F.count(F.lit(1)).alias("_n")).where("_n > 0")
    few = day is not None and fits_broadcast(distinct)
    joined = winners.join(F.broadcast(lineages) if few else lineages, "_lineage_id")
    found = joined.select(*[F.col(f"_lineage.`{c}`") if c in lineage else F.col(f"`{c}`") for c in df.columns], *added)
    return found if few or day is None else found.hint("rebalance", day)


def rejection_reasons(year: int, month: int) -> Column:
    """The names of all rules that a row fails, in order: its month, then the four validity rules."""
    rules = dict(zip(("dropoff", "distance", "fare", "passengers"), R.trip_rules().values(), strict=True))
    checks = {"month": TP.in_month(year, month), **rules}
    return F.array_compact(F.array(*[F.when(R.failed(rule), F.lit(name)) for name, rule in checks.items()]))


def clean_trips(trips: DataFrame, year: int, month: int, rules=None, day: str | None = None) -> DataFrame:
    """Month filter, then rules, then dedup: Silver before enrichment."""
    return dedup_business_rows(filter_valid_trips(filter_target_month(trips, year, month), rules), day)


def clean_business_trips(trips: DataFrame, year: int, month: int, rules=None) -> DataFrame:
    """Silver's distinct business rows, without lineage (what the Gold tables need)."""
    keys = C.business_columns(trips.columns)
    valid = filter_valid_trips(filter_target_month(trips, year, month), rules)
    columns = [F.col(f"`{k}`") for k in keys]
    # Dealt out first, so that no task gathers all distinct rows it reads.
    return valid.select(*columns).repartition(*columns).distinct()


def _stage_flags(year: int, month: int, rules=None):
    month_ok = F.coalesce(TP.in_month(year, month), F.lit(False))
    valid = R.all_pass(rules)
    return month_ok, valid


def quality_funnel(trips: DataFrame, year: int, month: int, zone_matches: DataFrame | None = None, rules=None) -> DataFrame:
    """Rows in, dropped by month, by rules and as copies, and rows out.

    A row counts at the first stage it fails. With ``zone_matches`` (LocationID,
    matches) the result also has ``enriched_rows``: Silver rows after the two left
    joins, where a lookup id held by several rows multiplies the trip.
    """
    keys = C.business_columns(trips.columns)
    month_ok, valid = _stage_flags(year, month, rules)
    columns = [F.col(f"`{k}`") for k in keys]
    groups = trips.select(*columns).repartition(*columns).groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    groups = groups.select(
        "_copies",
        month_ok.alias("_in_month"),
        valid.alias("_valid"),
        F.col(C.PU_ID),
        F.col(C.DO_ID),
    )
    measures = [
        F.sum("_copies").alias("input_rows"),
        F.sum(F.when(~F.col("_in_month"), F.col("_copies")).otherwise(0)).alias("dropped_month"),
        F.sum(F.when(F.col("_in_month") & ~F.col("_valid"), F.col("_copies")).otherwise(0)).alias("dropped_invalid"),
        F.sum(F.when(F.col("_in_month") & F.col("_valid"), F.col("_copies") - 1).otherwise(0)).alias("dropped_duplicate"),
        F.count_if(F.col("_in_month") & F.col("_valid")).alias("silver_rows"),
    ]
    if zone_matches is not None:
        groups = with_match_weight(groups, zone_matches)
        measures.append(
            F.sum(F.when(F.col("_in_month") & F.col("_valid"), F.col("_weight")).otherwise(0)).alias("enriched_rows")
        )
    out = groups.agg(*measures)
    cols = [F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in out.columns]
    return out.select(*cols)


def quality_rule_failures(trips: DataFrame, year: int, month: int, rules=None) -> DataFrame:
    """Per rule, the in-month rows failing it (copies included). Rules overlap."""
    rules = R.trip_rules() if rules is None else rules
    in_month = filter_target_month(trips, year, month)
    wide = in_month.agg(*[F.count_if(R.failed(rule)).alias(name) for name, rule in rules.items()])
    return wide.unpivot([], list(rules), "rule", "failed_rows").select(
        F.col("rule").cast("string"), F.col("failed_rows").cast("bigint")
    )


def _rule_failure_columns(rules):
    return [F.count_if(R.failed(rule)) for rule in rules.values()]


def quality_by_pickup_day(trips: DataFrame, year: int, month: int) -> DataFrame:
    """Per pickup date of the month: rows, rows failing any rule, and each rule's failures."""
    rules = R.trip_rules()
    fails = _rule_failure_columns(rules)
    names = ["dropoff_fail", "distance_fail", "fare_fail", "passenger_fail"]
    return (
        filter_target_month(trips, year, month)
        .groupBy(TP.pickup_date().alias("pickup_date"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(~R.all_pass(rules)).alias("invalid_rows"),
            *[f.alias(n) for f, n in zip(fails, names)],
        )
    )


def quality_by_source_file(trips: DataFrame, year: int, month: int) -> DataFrame:
    """Per landing file: rows, rows outside the month (or NULL pickup), in-month rows failing a rule."""
    month_ok, valid = _stage_flags(year, month)
    return trips.groupBy(C.SOURCE_FILE).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~month_ok).alias("out_of_month_rows"),
        F.count_if(month_ok & ~valid).alias("invalid_rows"),
    )


def column_profile(df: DataFrame, distinct_rsd: float = 0.02) -> DataFrame:
    """Per column in table order: NULL count and an estimate of distinct values, in one pass."""
    names = list(df.columns)
    aggs = []
    for i, c in enumerate(names):
        aggs.append(F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}"))
        aggs.append(F.approx_count_distinct(F.col(f"`{c}`"), distinct_rsd).alias(f"d{i}"))
    wide = df.agg(F.count(F.lit(1)).alias("rows"), *aggs)
    entries = ", ".join(f"{i + 1}, '{c.replace(chr(39), chr(39) * 2)}', n{i}, d{i}" for i, c in enumerate(names))
    long = wide.selectExpr("rows", f"stack({len(names)}, {entries}) AS (position, column_name, null_rows, approx_distinct)")
    return long.select(
        F.col("position").cast("int"),
        F.col("column_name").cast("string"),
        F.col("rows").alias("row_count"),
        F.col("null_rows").cast("bigint"),
        F.col("approx_distinct").cast("bigint"),
    )


def flag_value_audit(trips: DataFrame, column: str = "store_and_fwd_flag", allowed=("Y", "N")) -> DataFrame:
    """Each raw value of a Y/N flag with its rows, the value it stands for once trimmed
    and upper-cased, and whether it was already written canonically."""
    raw = F.col(column)
    return (
        trips.groupBy(raw.alias("raw_value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(
            "raw_value",
            F.when(F.upper(F.trim("raw_value")).isin(*allowed), F.upper(F.trim("raw_value"))).alias("normalized_value"),
            "row_count",
            (F.col("raw_value").isin(*allowed)).alias("is_canonical"),
        )
    )


def funnel_counts_from_silver(
    bronze: DataFrame, silver: DataFrame, zone_matches: DataFrame, year: int, month: int, rules=None, small: bool | None = None
) -> dict:
    """The counts of :func:`funnel_from_silver` as a plain dict."""
    month_ok, valid = _stage_flags(year, month, rules)
    stages = bronze.agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(~month_ok).alias("dropped_month"),
        F.count_if(month_ok & ~valid).alias("dropped_invalid"),
        F.count_if(month_ok & valid).alias("_valid"),
    ).first()
    weighted = with_match_weight(silver.select(C.PU_ID, C.DO_ID), zone_matches, small)
    by_weight = weighted.groupBy("_weight").agg(F.count(F.lit(1)).alias("_rows")).collect()
    enriched = sum(r["_rows"] for r in by_weight)
    distinct = sum(r["_rows"] // r["_weight"] for r in by_weight)
    return {
        "input_rows": stages["input_rows"],
        "dropped_month": stages["dropped_month"],
        "dropped_invalid": stages["dropped_invalid"],
        "dropped_duplicate": stages["_valid"] - distinct,
        "silver_rows": distinct,
        "enriched_rows": enriched,
    }


def funnel_from_silver(bronze: DataFrame, silver: DataFrame, zone_matches: DataFrame, year: int, month: int, rules=None) -> DataFrame:
    """The funnel of :func:`quality_funnel`, from Bronze and the Silver it produced,
    without shuffling either.

    Bronze is scanned for its month and rule columns only. Silver (after the zone
    joins) holds each distinct trip exactly ``weight`` times, the product of its
    ids' lookup matches, so the distinct trips are the sum over weights of
    ``rows / weight``, an exact integer.
    """
    counts = funnel_counts_from_silver(bronze, silver, zone_matches, year, month, rules)
    names = ["input_rows", "dropped_month", "dropped_invalid", "dropped_duplicate", "silver_rows", "enriched_rows"]
    row = tuple(counts[n] for n in names)
    return bronze.sparkSession.createDataFrame(
        [row],
        "input_rows bigint, dropped_month bigint, dropped_invalid bigint, dropped_duplicate bigint, silver_rows bigint, enriched_rows bigint",
    )
