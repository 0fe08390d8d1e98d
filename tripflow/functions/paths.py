"""Facts parsed from landing file paths.

Landing files are named ``taxi_YYYY-MM-DD-pNNN.parquet`` inside ``batch=BBB``
folders; both parts are optional and parse to NULL when absent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FILE_DATE_PATTERN = r"(?:^|/)taxi_(\d{4}-\d{2}-\d{2})-p\d+\.parquet$"
BATCH_PATTERN = r"batch=([^/]*)/"


def file_date(path: Column | str) -> Column:
    """The day in the file's name, or NULL."""
    p = F.col(path) if isinstance(path, str) else path
    text = F.regexp_extract(p, FILE_DATE_PATTERN, 1)
    return F.when(text == F.lit(""), F.lit(None)).otherwise(F.try_to_date(text, "yyyy-MM-dd"))


def batch_of(path: Column | str) -> Column:
    """The text between ``batch=`` and the next ``/``, or NULL."""
    p = F.col(path) if isinstance(path, str) else path
    return F.when(p.rlike(BATCH_PATTERN), F.regexp_extract(p, BATCH_PATTERN, 1))


def decoded_path(file_uri: Column | str) -> Column:
    """A file URI as Spark reports it (``_metadata.file_path``), percent-escapes decoded.

    URI paths do not encode ``+``, so it is protected before decoding.
    """
    p = F.col(file_uri) if isinstance(file_uri, str) else file_uri
    return F.when(p.contains("%"), F.url_decode(F.replace(p, F.lit("+"), F.lit("%2B")))).otherwise(p)
