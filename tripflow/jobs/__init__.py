"""Runnable jobs: each takes a SparkSession and the folder holding the input tables
(``taxi_trips.parquet``, ``taxi_zones.parquet``, ...) and returns a DataFrame.

Modules that answer a question with a fixed result also carry the same question
as DuckDB SQL (``*_SQL`` constants) over views named like the tables; the tests
compare the two.
"""
