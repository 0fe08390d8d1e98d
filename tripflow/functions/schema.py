"""Schema helpers: business columns, schema comparison and case-insensitive unions."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions.columns import business_columns

_INTEGER_WIDTH = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.LongType: 8}


def integer_width(dtype: T.DataType) -> int | None:
    for cls, width in _INTEGER_WIDTH.items():
        if isinstance(dtype, cls):
            return width
    return None


def business_frame(df: DataFrame) -> DataFrame:
    """The business columns of ``df``, lineage left out."""
    return df.select(*[F.col(f"`{c}`") for c in business_columns(df.columns)])


def schema_to_json(schema: T.StructType) -> str:
    return schema.json()


def schema_from_json(text: str) -> T.StructType:
    return T.StructType.fromJson(json.loads(text))


def compare_schemas(stored: T.StructType, new: T.StructType) -> list[tuple[str, str | None, str | None, str]]:
    """How ``new`` differs from ``stored``, matching names without regard to case.

    Returns ``(column_name, stored_type, new_type, change)`` for each column whose
    presence or type differs; change is ``added``, ``missing``, ``narrower``,
    ``wider`` or ``conflict``.
    """
    stored_by = {f.name.lower(): f for f in stored.fields}
    new_by = {f.name.lower(): f for f in new.fields}
    out = []
    for f in new.fields:
        old = stored_by.get(f.name.lower())
        if old is None:
            out.append((f.name, None, f.dataType.simpleString(), "added"))
        elif old.dataType != f.dataType:
            wo, wn = integer_width(old.dataType), integer_width(f.dataType)
            if wo is not None and wn is not None:
                change = "narrower" if wn < wo else "wider"
            else:
                change = "conflict"
            out.append((f.name, old.dataType.simpleString(), f.dataType.simpleString(), change))
    for f in stored.fields:
        if f.name.lower() not in new_by:
            out.append((f.name, f.dataType.simpleString(), None, "missing"))
    return out


def widen_schema(stored: T.StructType, new: T.StructType) -> T.StructType:
    """The stored schema widened to take ``new``.

    New columns are appended; a narrower integer is accepted under the stored type.
    Any other type change raises ``ValueError`` before anything is written.
    """
    fields = list(stored.fields)
    stored_by = {f.name.lower(): f for f in stored.fields}
    for name, _, _, change in compare_schemas(stored, new):
        if change == "conflict":
            old = stored_by[name.lower()]
            nf = next(f for f in new.fields if f.name.lower() == name.lower())
            raise ValueError(
                f"column {name!r} changed type from {old.dataType.simpleString()} "
                f"to {nf.dataType.simpleString()}"
            )
        if change == "wider":
            raise ValueError(f"column {name!r} widened beyond the stored integer type")
        if change == "added":
            nf = next(f for f in new.fields if f.name == name)
            fields.append(T.StructField(nf.name, nf.dataType, True))
    return T.StructType(fields)


def conform(df: DataFrame, target: T.StructType) -> DataFrame:
    """Project ``df`` onto ``target``: names matched without regard to case,
    values cast to the target type, missing columns NULL, extra columns dropped."""
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for f in target.fields:
        src = by_lower.get(f.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col(f"`{src}`").cast(f.dataType).alias(f.name))
    return df.select(*cols)


def union_by_name_ci(base: DataFrame, *others: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Union frames onto ``base``'s schema (or its ``keep`` columns), names matched
    without regard to case, narrower integers widened, extra columns dropped."""
    target = base.schema
    if keep is not None:
        target = T.StructType([f for f in base.schema.fields if f.name in keep])
    out = conform(base, target)
    for other in others:
        out = out.unionByName(conform(other, target))
    return out
