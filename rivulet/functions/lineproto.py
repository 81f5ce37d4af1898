"""Time-series points rendered as line-protocol text.

A point is ``measurement[,tag=value...] field=value[,field=value...] time``.
Float fields are written in Java's shortest round-trip form, which parses
back to the same double; null fields are left out with their comma.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from rivulet.functions.parse import epoch_nanos


def escape_tag(col: Column) -> Column:
    """Backslash-escape spaces, commas and equals signs in a tag value or key."""
    return F.regexp_replace(col, r"([ ,=])", r"\\$1")


def escape_measurement(name: str) -> str:
    return name.replace(",", r"\,").replace(" ", r"\ ")


def float_field(col: Column) -> Column:
    return col.cast("double").cast("string")


def point_line(measurement: str, fields: Mapping[str, Column], ts: Column,
               tags: Mapping[str, Column] | None = None) -> Column:
    """One line-protocol point per row; null or non-finite fields are omitted."""
    head = F.lit(escape_measurement(measurement))
    if tags:
        head = F.concat(head, *[F.concat(F.lit("," + k + "="), escape_tag(v)) for k, v in tags.items()])
    parts = []
    for name, value in fields.items():
        v = value.cast("double")
        ok = v.isNotNull() & (F.abs(v) < F.lit(float("inf")))
        parts.append(F.when(ok, F.concat(F.lit(name + "="), float_field(v))))
    body = F.concat_ws(",", *parts)
    return F.concat_ws(" ", head, body, epoch_nanos(ts).cast("string"))
