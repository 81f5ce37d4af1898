"""Small general operators: counts with conditions, total orders, first rows, appends."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def row_counts(df: DataFrame, predicates: Mapping[str, Column] | None = None) -> DataFrame:
    """One row: ``rows`` and one count per named predicate, in a single aggregate."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(p).alias(name) for name, p in (predicates or {}).items()]
    return df.agg(*aggs)


def total_order(df: DataFrame, keys: Sequence[str], ascending: bool = True) -> DataFrame:
    """Sort by ``keys`` and then every other column, so equal keys still come out in one order."""
    rest = [c for c in df.columns if c not in keys]
    cols = [F.col(c).asc() if ascending else F.col(c).desc() for c in keys] + [F.col(c).asc() for c in rest]
    return df.orderBy(*cols)


def first_rows(df: DataFrame, n: int, order: Sequence[Column | str]) -> DataFrame:
    """The first n rows in ``order`` (a top-k: each partition keeps n, then one merge)."""
    return df.orderBy(*order).limit(n)


def append_rows(df: DataFrame, extra: DataFrame) -> DataFrame:
    """Union by column name that keeps duplicates."""
    return df.unionByName(extra)


def drop_copies(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per ``key`` for tables where rows equal in ``key`` are exact copies (redeliveries).

    A full-row ``distinct`` is a hash aggregate that combines copies
    map-side; ``dropDuplicates(key)`` would keep the other columns with
    ``first`` and fall back to sort-based aggregation for strings. Map
    columns cannot be grouped, so such tables use ``dropDuplicates``.
    """
    def has_map(dt) -> bool:
        if isinstance(dt, T.MapType):
            return True
        if isinstance(dt, T.StructType):
            return any(has_map(f.dataType) for f in dt.fields)
        if isinstance(dt, T.ArrayType):
            return has_map(dt.elementType)
        return False

    if has_map(df.schema):
        return df.dropDuplicates(list(key))
    return df.distinct()
