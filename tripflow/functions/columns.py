"""Names of the trip columns the pipeline relies on.

Any other column of the source passes through unchanged and takes part in
deduplication as a business column.
"""

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
PASSENGERS = "passenger_count"
DISTANCE = "trip_distance"
FARE = "fare_amount"
TIP = "tip_amount"
TOTAL = "total_amount"
PAYMENT = "payment_type"
PU_ID = "PULocationID"
DO_ID = "DOLocationID"
RATECODE = "RatecodeID"
AIRPORT_FEE = "Airport_fee"

SOURCE_FILE = "_source_file"
LANDED_AT = "_landed_at"
INGESTED_AT = "_ingested_at"

ZONE_ID = "LocationID"
ZONE_BOROUGH = "Borough"
ZONE_NAME = "Zone"
ZONE_SERVICE = "service_zone"


def is_lineage(name: str) -> bool:
    """Lineage and other metadata columns start with an underscore."""
    return name.startswith("_")


def business_columns(columns) -> list[str]:
    """The columns dedup compares: every column not starting with ``_``, in order."""
    return [c for c in columns if not is_lineage(c)]
