"""tripflow: a medallion pipeline for taxi trip records on Apache Spark.

Raw monthly trip files are landed by pickup day, ingested incrementally into an
append-only Bronze table with row lineage, cleaned into Silver (month filter,
validity rules, deduplication, zone enrichment) and summarised into Gold tables.
Every step is a lazy ``DataFrame -> DataFrame`` transform or a small Spark job
around Spark's own readers, writers and Structured Streaming.
"""

__version__ = "0.1.0"
