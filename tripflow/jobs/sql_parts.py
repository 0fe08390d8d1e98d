"""Pieces of the DuckDB reference SQL shared by several queries.

Money measures are integers in units of 1/10,000; a sum ``u`` of ``n`` values is
rounded half away from zero to cents as ``sign(u) * ((2*|u| + 100*n) // (200*n)) / 100``.
"""

BUSINESS_LIST = (
    "VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, "
    "RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, "
    "extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, "
    "congestion_surcharge, Airport_fee"
)

MONTH_2024_01 = (
    "tpep_pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00' "
    "AND tpep_pickup_datetime < TIMESTAMP '2024-02-01 00:00:00'"
)

VALID_RULES = (
    "tpep_dropoff_datetime > tpep_pickup_datetime AND trip_distance >= 0 "
    "AND fare_amount >= 0 AND passenger_count >= 1"
)

# Silver for 2024-01 as DuckDB CTEs: clean distinct business rows, then both zone joins.
SILVER_CTES = f"""
clean AS (
  SELECT DISTINCT {BUSINESS_LIST} FROM taxi_trips
  WHERE {MONTH_2024_01} AND {VALID_RULES}
), silver AS (
  SELECT c.*, pz.Borough AS pickup_borough, pz.Zone AS pickup_zone,
         dz.Borough AS dropoff_borough, dz.Zone AS dropoff_zone
  FROM clean c
  LEFT JOIN taxi_zones pz ON c.PULocationID = pz.LocationID
  LEFT JOIN taxi_zones dz ON c.DOLocationID = dz.LocationID
)"""


def units(col: str) -> str:
    """Sum of a money column in units of 1/10,000."""
    return f"sum(CAST(CAST({col} AS DECIMAL(18,4)) * 10000 AS BIGINT))"


def total(u: str) -> str:
    return f"CAST(sign({u}) * ((2 * abs({u}) + 100) // 200) AS DOUBLE) / 100"


def mean(u: str, n: str) -> str:
    return f"CAST(sign({u}) * ((2 * abs({u}) + 100 * {n}) // (200 * NULLIF({n}, 0))) AS DOUBLE) / 100"


PAYMENT_LABEL = (
    "CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge' "
    "WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' ELSE 'Other' END"
)
