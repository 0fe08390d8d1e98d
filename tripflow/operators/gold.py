"""Gold aggregates over Silver.

Every measure is exact (see :mod:`tripflow.functions.measures`): sums and means
are taken over values to four decimals and rounded half away from zero only at
the end. Counts count rows. Grouping keys keep names exactly as stored; NULL is
a group of its own. Aggregation is partial-then-final, so only one small row per
group and task crosses the shuffle, however skewed the keys are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions import columns as C
from tripflow.functions import labels as L
from tripflow.functions import measures as M
from tripflow.functions import time_parts as TP
from tripflow.operators import enrich, quality


def summarize(df: DataFrame, keys: list[Column], measures: list[tuple]) -> DataFrame:
    """Group ``df`` by ``keys`` and compute ``measures`` exactly.

    Each measure is ``(name, "count")``, ``(name, "sum", column)`` or
    ``(name, "mean", column)``, all in output order after the keys.
    """
    aggs: list[Column] = []
    finish: list[Column] = []
    for spec in measures:
        name, kind = spec[0], spec[1]
        if kind == "count":
            aggs.append(F.count(F.lit(1)).alias(name))
            finish.append(F.col(name))
        elif kind == "sum":
            aggs.append(M.dec_sum(spec[2]).alias(f"_s_{name}"))
            finish.append(M.rounded_total(f"_s_{name}").alias(name))
        elif kind == "mean":
            aggs.append(M.dec_sum(spec[2]).alias(f"_s_{name}"))
            aggs.append(M.dec_count(spec[2]).alias(f"_n_{name}"))
            finish.append(M.rounded_mean(f"_s_{name}", f"_n_{name}").alias(name))
        else:
            raise ValueError(f"unknown measure kind {kind!r}")
    grouped = df.groupBy(*keys).agg(*aggs)
    key_names = [k for k in grouped.columns[: len(keys)]]
    return grouped.select(*[F.col(f"`{k}`") for k in key_names], *finish)


def _trip_date() -> Column:
    return TP.pickup_date().alias("trip_date")


def _pickup_hour() -> Column:
    return TP.pickup_hour().alias("pickup_hour")


def daily_summary(silver: DataFrame) -> DataFrame:
    """Per pickup date: trips, revenue, mean fare, mean distance; by date."""
    out = summarize(
        silver,
        [_trip_date()],
        [("trip_count", "count"), ("total_revenue", "sum", C.TOTAL), ("avg_fare", "mean", C.FARE), ("avg_distance", "mean", C.DISTANCE)],
    )
    return out.orderBy("trip_date")


def revenue_by_zone(silver: DataFrame) -> DataFrame:
    """Per pickup borough and zone: trips, revenue, mean fare; revenue descending."""
    out = summarize(
        silver,
        [F.col("pickup_borough"), F.col("pickup_zone")],
        [("trip_count", "count"), ("total_revenue", "sum", C.TOTAL), ("avg_fare", "mean", C.FARE)],
    )
    return out.orderBy(F.desc("total_revenue"), F.asc_nulls_last("pickup_borough"), F.asc_nulls_last("pickup_zone"))


def hourly_patterns(silver: DataFrame) -> DataFrame:
    """Per hour of day over all days: trips and the per-trip mean fare; by hour."""
    out = summarize(silver, [_pickup_hour()], [("trip_count", "count"), ("avg_fare", "mean", C.FARE)])
    return out.orderBy("pickup_hour")


def payment_type_breakdown(silver: DataFrame) -> DataFrame:
    """Per payment label: trips, revenue, mean tip; trips descending."""
    out = summarize(
        silver,
        [L.payment_label().alias("payment_type_label")],
        [("trip_count", "count"), ("total_revenue", "sum", C.TOTAL), ("avg_tip", "mean", C.TIP)],
    )
    return out.orderBy(F.desc("trip_count"), F.asc_nulls_last("payment_type_label"))


def revenue_by_dropoff_zone(silver: DataFrame) -> DataFrame:
    """Per dropoff borough and zone: trips, revenue, mean fare."""
    return summarize(
        silver,
        [F.col("dropoff_borough"), F.col("dropoff_zone")],
        [("trip_count", "count"), ("total_revenue", "sum", C.TOTAL), ("avg_fare", "mean", C.FARE)],
    )


def borough_flow_matrix(silver: DataFrame) -> DataFrame:
    """Origin-destination matrix: per pickup and dropoff borough pair."""
    return summarize(
        silver,
        [F.col("pickup_borough"), F.col("dropoff_borough")],
        [("trip_count", "count"), ("total_revenue", "sum", C.TOTAL), ("avg_distance", "mean", C.DISTANCE)],
    )


def daily_zone_revenue(silver: DataFrame) -> DataFrame:
    """Per pickup date and pickup zone: trips and revenue."""
    return summarize(
        silver,
        [_trip_date(), F.col("pickup_borough"), F.col("pickup_zone")],
        [("trip_count", "count"), ("total_revenue", "sum", C.TOTAL)],
    )


def daily_payment_mix(silver: DataFrame) -> DataFrame:
    """Per pickup date and payment label: trips and revenue."""
    return summarize(
        silver,
        [_trip_date(), L.payment_label().alias("payment_type_label")],
        [("trip_count", "count"), ("total_revenue", "sum", C.TOTAL)],
    )


def weekday_hour_patterns(silver: DataFrame) -> DataFrame:
    """Per weekday (1 Monday to 7 Sunday) and pickup hour: trips and mean fare."""
    return summarize(
        silver,
        [TP.iso_weekday().alias("weekday"), _pickup_hour()],
        [("trip_count", "count"), ("avg_fare", "mean", C.FARE)],
    )


def trip_duration_by_hour(silver: DataFrame) -> DataFrame:
    """Per pickup hour: trips, mean and longest duration in minutes (exact, rounded)."""
    micros = TP.duration_micros()
    grouped = silver.groupBy(_pickup_hour()).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum(micros.cast("decimal(20,0)")).alias("_s"),
        (F.count(micros) * F.lit(60_000_000)).alias("_den"),
        F.max(micros).alias("_max"),
    )
    return grouped.withColumn("_minute", F.lit(60_000_000)).select(
        "pickup_hour",
        "trip_count",
        M.rounded_ratio("_s", "_den").alias("avg_duration_min"),
        M.rounded_ratio("_max", "_minute").alias("max_duration_min"),
    )


def tip_rate_by_zone(silver: DataFrame, card_code: int = 1) -> DataFrame:
    """Per pickup zone with card trips: card trips and tips as a share of fares (4 places)."""
    cards = silver.where(F.col(C.PAYMENT) == F.lit(card_code))
    grouped = cards.groupBy("pickup_borough", "pickup_zone").agg(
        F.count(F.lit(1)).alias("card_trips"),
        M.dec_sum(C.TIP).alias("_tips"),
        M.dec_sum(C.FARE).alias("_fares"),
    )
    return grouped.select(
        "pickup_borough", "pickup_zone", "card_trips", M.rounded_ratio("_tips", "_fares", 4).alias("tip_rate")
    )


def airport_trip_summary(silver: DataFrame, zones: DataFrame, airport_service_zone: str = "Airports") -> DataFrame:
    """Per airport pickup zone: trips, revenue, mean fare and airport fees.

    A Silver trip counts when the lookup row that named its pickup is an airport.
    """
    airports = zones.where(F.col(C.ZONE_SERVICE) == F.lit(airport_service_zone)).select(
        F.col(C.ZONE_ID).alias("_a_id"), F.col(C.ZONE_BOROUGH).alias("_a_b"), F.col(C.ZONE_NAME).alias("_a_z")
    )
    if enrich.fits_broadcast(airports):
        airports = F.broadcast(airports)
    cond = (
        (silver[C.PU_ID] == airports["_a_id"])
        & silver["pickup_borough"].eqNullSafe(airports["_a_b"])
        & silver["pickup_zone"].eqNullSafe(airports["_a_z"])
    )
    at_airports = silver.join(airports, cond, "left_semi")
    return summarize(
        at_airports,
        [F.col("pickup_zone")],
        [
            ("trip_count", "count"),
            ("total_revenue", "sum", C.TOTAL),
            ("avg_fare", "mean", C.FARE),
            ("airport_fees", "sum", C.AIRPORT_FEE),
        ],
    )


def top_zones_by_revenue(zone_revenue: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` zones with the highest rounded revenue, ranked 1..k.

    Ties break by borough, then zone, ascending by code point, NULLs last.
    """
    order = [F.desc("total_revenue"), F.asc_nulls_last("pickup_borough"), F.asc_nulls_last("pickup_zone")]
    top = zone_revenue.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "pickup_borough", "pickup_zone", "trip_count", "total_revenue", "avg_fare").orderBy("rank")


def sorted_preview(df: DataFrame, n: int, *order: Column | str) -> DataFrame:
    """The first ``n`` rows in the given order (any ``n`` rows without one)."""
    return (df.orderBy(*order) if order else df).limit(n)


def zone_pair_demand(silver: DataFrame) -> DataFrame:
    """Per pickup and dropoff zone pair: trips, revenue, mean fare and mean duration in minutes."""
    micros = TP.duration_micros()
    grouped = silver.groupBy("pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone").agg(
        F.count(F.lit(1)).alias("trip_count"),
        M.dec_sum(C.TOTAL).alias("_s_rev"),
        M.dec_sum(C.FARE).alias("_s_fare"),
        M.dec_count(C.FARE).alias("_n_fare"),
        F.sum(micros.cast("decimal(20,0)")).alias("_s_us"),
        (F.count(micros) * F.lit(60_000_000)).alias("_den_us"),
    )
    return grouped.select(
        "pickup_borough",
        "pickup_zone",
        "dropoff_borough",
        "dropoff_zone",
        "trip_count",
        M.rounded_total("_s_rev").alias("total_revenue"),
        M.rounded_mean("_s_fare", "_n_fare").alias("avg_fare"),
        M.rounded_ratio("_s_us", "_den_us").alias("avg_duration_min"),
    )


def late_file_corrections(trips: DataFrame, zones: DataFrame, year: int, month: int, cutoff) -> DataFrame:
    """Per pickup day: trips and revenue as published from the files landed before
    ``cutoff`` (an instant column or literal), as republished from all files, and
    the change the late files made.

    One dedup serves both versions: a distinct row belongs to the earlier version
    when any of its copies landed before the cutoff.
    """
    keys = C.business_columns(trips.columns)
    valid = quality.filter_valid_trips(quality.filter_target_month(trips, year, month))
    rows = valid.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(F.min(C.LANDED_AT).alias("_first_landed"))
    rows = rows.withColumn("_early", F.col("_first_landed") < cutoff)
    silver = enrich.enrich_zones(rows, zones)
    early = F.col("_early")
    grouped = silver.groupBy(TP.pickup_date().alias("trip_date")).agg(
        F.count_if(early).alias("trips_before"),
        F.count(F.lit(1)).alias("trips_after"),
        F.sum(F.when(early, M.as_money(C.TOTAL))).alias("_rev_before"),
        M.dec_sum(C.TOTAL).alias("_rev_after"),
    )
    return grouped.select(
        "trip_date",
        "trips_before",
        "trips_after",
        (F.col("trips_after") - F.col("trips_before")).alias("trip_change"),
        M.rounded_total("_rev_before").alias("revenue_before"),
        M.rounded_total("_rev_after").alias("revenue_after"),
        F.round(F.coalesce(F.col("_rev_after"), F.lit(0)) - F.coalesce(F.col("_rev_before"), F.lit(0)), 2)
        .cast("double")
        .alias("revenue_change"),
    )


REFUND_IDENTITY = ["VendorID", C.PICKUP, C.DROPOFF, C.PU_ID, C.DO_ID, C.DISTANCE]


def refund_adjustments(silver: DataFrame, bronze_month: DataFrame) -> DataFrame:
    """Per pickup day: Silver trips and revenue, the trips a later refund or dispute row
    reversed, their revenue, and the revenue net of those reversals.

    A reversal is a source row of the same trip (vendor, pickup, dropoff, zones,
    distance) whose fare and total are the negated amounts; such rows fail the fare
    rule, so Silver keeps the charge and this report shows what it gives back.
    """
    reversals = (
        bronze_month.where(F.col(C.TOTAL) < 0)
        .select(
            *[F.col(c).alias(f"_r_{c}") for c in REFUND_IDENTITY],
            (-F.col(C.TOTAL)).alias("_r_total"),
            (-F.col(C.FARE)).alias("_r_fare"),
        )
        .distinct()
    )
    cond = [silver[c] == reversals[f"_r_{c}"] for c in REFUND_IDENTITY]
    cond += [silver[C.TOTAL] == reversals["_r_total"], silver[C.FARE] == reversals["_r_fare"]]
    flagged = silver.join(reversals.withColumn("_reversed", F.lit(True)), cond, "left").select(
        silver[C.PICKUP], silver[C.TOTAL], F.coalesce(F.col("_reversed"), F.lit(False)).alias("_reversed")
    )
    grouped = flagged.groupBy(TP.pickup_date().alias("trip_date")).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.count_if("_reversed").alias("reversed_trips"),
        M.dec_sum(C.TOTAL).alias("_rev"),
        F.sum(F.when(F.col("_reversed"), M.as_money(C.TOTAL))).alias("_rev_reversed"),
    )
    return grouped.select(
        "trip_date",
        "trip_count",
        "reversed_trips",
        M.rounded_total("_rev").alias("total_revenue"),
        F.coalesce(M.rounded_total("_rev_reversed"), F.lit(0.0)).alias("reversed_revenue"),
        F.round(F.coalesce(F.col("_rev"), F.lit(0)) - F.coalesce(F.col("_rev_reversed"), F.lit(0)), 2)
        .cast("double")
        .alias("net_revenue"),
    )


# The four published Gold tables, their grouping keys and their measures.
GOLD_SETS = {
    "daily_summary": (["trip_date"], ["trip_count", "total_revenue", "avg_fare", "avg_distance"]),
    "revenue_by_zone": (["pickup_borough", "pickup_zone"], ["trip_count", "total_revenue", "avg_fare"]),
    "hourly_patterns": (["pickup_hour"], ["trip_count", "avg_fare"]),
    "payment_type_breakdown": (["payment_type_label"], ["trip_count", "total_revenue", "avg_tip"]),
}


def gold_grouping_sets(silver: DataFrame) -> DataFrame:
    """All four Gold tables' exact sums and counts from one scan of Silver.

    One ``GROUPING SETS`` aggregate: each Silver row feeds the four groupings, and
    partial aggregation map-side leaves only a few rows per task and grouping to
    shuffle. ``_set`` says which grouping a row belongs to, so a NULL zone name
    stays a group of its own. Finish with :func:`split_gold_sets`.
    """
    keyed = silver.select(
        TP.pickup_date().alias("trip_date"),
        F.col("pickup_borough"),
        F.col("pickup_zone"),
        TP.pickup_hour().alias("pickup_hour"),
        L.payment_label().alias("payment_type_label"),
        M.as_money(C.TOTAL).alias("_total"),
        M.as_money(C.FARE).alias("_fare"),
        M.as_money(C.DISTANCE).alias("_distance"),
        M.as_money(C.TIP).alias("_tip"),
    )
    keys = ["trip_date", "pickup_borough", "pickup_zone", "pickup_hour", "payment_type_label"]
    sets = [[F.col(k) for k in GOLD_SETS[name][0]] for name in GOLD_SETS]
    return keyed.groupingSets(sets, *[F.col(k) for k in keys]).agg(
        F.grouping_id().alias("_set"),
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("_total").alias("_s_total_revenue"),
        F.sum("_fare").alias("_s_fare"),
        F.count("_fare").alias("_n_fare"),
        F.sum("_distance").alias("_s_distance"),
        F.count("_distance").alias("_n_distance"),
        F.sum("_tip").alias("_s_tip"),
        F.count("_tip").alias("_n_tip"),
    )


def _set_id(keys: list[str]) -> int:
    order = ["trip_date", "pickup_borough", "pickup_zone", "pickup_hour", "payment_type_label"]
    return sum(1 << (len(order) - 1 - i) for i, k in enumerate(order) if k not in keys)


def split_gold_sets(sets: DataFrame) -> dict[str, DataFrame]:
    """The four Gold tables, rounded, from :func:`gold_grouping_sets`' result."""
    finish = {
        "trip_count": F.col("trip_count"),
        "total_revenue": M.rounded_total("_s_total_revenue").alias("total_revenue"),
        "avg_fare": M.rounded_mean("_s_fare", "_n_fare").alias("avg_fare"),
        "avg_distance": M.rounded_mean("_s_distance", "_n_distance").alias("avg_distance"),
        "avg_tip": M.rounded_mean("_s_tip", "_n_tip").alias("avg_tip"),
    }
    out = {}
    for name, (keys, measures) in GOLD_SETS.items():
        rows = sets.where(F.col("_set") == F.lit(_set_id(keys)))
        out[name] = rows.select(*[F.col(k) for k in keys], *[finish[m] for m in measures])
    return out
