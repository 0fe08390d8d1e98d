"""The published zone lookup CSV.

``parse_csv_lines`` parses a CSV file held as rows of ``(line_no, line)`` with
Spark's own CSV parser (``from_csv``): the first line is the header (a leading
byte-order mark is removed), each later non-empty line is a record, double
quotes may enclose commas and doubled quotes, a trailing carriage return is
dropped, an empty field is NULL and text such as ``N/A`` stays text.
``read_zone_csv`` reads the same format straight from files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions import columns as C

CSV_OPTIONS = {"quote": '"', "escape": '"', "nullValue": "", "mode": "FAILFAST"}
BOM = "﻿"


def _typed(df: DataFrame) -> DataFrame:
    out = df
    if C.ZONE_ID in df.columns:
        out = out.withColumn(C.ZONE_ID, F.col(C.ZONE_ID).cast("int"))
    return out


def parse_csv_lines(lines: DataFrame, line_no: str = "line_no", line: str = "line") -> DataFrame:
    """Records of a CSV file given as numbered lines; ``LocationID`` typed as int."""
    first = lines.orderBy(line_no).select(line).first()
    if first is None:
        raise ValueError("the CSV has no header line")
    header_text = first[0].lstrip(BOM).rstrip("\r")
    names = header_text.split(",")
    ddl = ", ".join(f"`{n}` STRING" for n in names)
    header_no = lines.agg(F.min(line_no)).first()[0]
    body = lines.where(F.col(line_no) > F.lit(header_no)).select(
        F.regexp_replace(F.col(line), "\r$", "").alias("_line")
    )
    body = body.where(F.col("_line") != F.lit(""))
    parsed = body.select(F.from_csv(F.col("_line"), ddl, CSV_OPTIONS).alias("_r")).select("_r.*")
    return _typed(parsed)


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """The lookup from CSV files with a header line; ``LocationID`` typed as int."""
    df = spark.read.options(
        header=True, encoding="UTF-8", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, **CSV_OPTIONS
    ).csv(path)
    return _typed(df.toDF(*[c.lstrip(BOM) for c in df.columns]))


def write_zone_csv(zones: DataFrame, path: str) -> None:
    """Write the lookup as CSV files with a header, blanks kept and NULL as an empty field."""
    (
        zones.write.mode("errorifexists")
        .options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, **CSV_OPTIONS)
        .csv(path)
    )


def repeated_ids(zones: DataFrame, key: str = C.ZONE_ID) -> DataFrame:
    """Ids held by two or more rows."""
    return zones.groupBy(key).agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1)


def require_unique_ids(zones: DataFrame, key: str = C.ZONE_ID) -> DataFrame:
    """``zones`` unchanged, or ``ValueError`` when an id appears twice."""
    dup = repeated_ids(zones, key).limit(5).collect()
    if dup:
        ids = ", ".join(str(r[key]) for r in dup)
        raise ValueError(f"repeated {key} in zone lookup: {ids}")
    return zones
