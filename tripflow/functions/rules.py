"""Silver's validity rules.

Each rule is a named boolean ``Column``. A NULL input makes the rule NULL, and a
filter drops NULL, so a NULL fails the rule; :func:`failed` makes that explicit
for counting. Spark orders NaN above every number, so ``NaN >= 0`` holds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.functions import columns as C

# Rule names in the order the quality reports list them.
DROPOFF_AFTER_PICKUP = "dropoff_after_pickup"
DISTANCE_NON_NEGATIVE = "distance_non_negative"
FARE_NON_NEGATIVE = "fare_non_negative"
PASSENGERS_AT_LEAST_ONE = "passengers_at_least_one"


def trip_rules() -> dict[str, Column]:
    """The four rules a Silver trip must pass."""
    return {
        DROPOFF_AFTER_PICKUP: F.col(C.DROPOFF) > F.col(C.PICKUP),
        DISTANCE_NON_NEGATIVE: F.col(C.DISTANCE) >= F.lit(0),
        FARE_NON_NEGATIVE: F.col(C.FARE) >= F.lit(0),
        PASSENGERS_AT_LEAST_ONE: F.col(C.PASSENGERS) >= F.lit(1),
    }


def passes(rule: Column) -> Column:
    """True only when the rule holds; NULL counts as failing."""
    return F.coalesce(rule, F.lit(False))


def failed(rule: Column) -> Column:
    """True when the rule is false or any of its inputs is NULL."""
    return ~passes(rule)


def all_pass(rules: dict[str, Column] | None = None) -> Column:
    rules = trip_rules() if rules is None else rules
    out = None
    for rule in rules.values():
        out = passes(rule) if out is None else out & passes(rule)
    return out if out is not None else F.lit(True)
