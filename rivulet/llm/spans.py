"""Places in texts as built-in column expressions. Positions are code points from 0, ends exclusive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from rivulet.llm.quality_rules import let


def matches(text: Column, pattern: str, keep: Callable[[Column], Column] | None = None) -> Column:
    """All non-overlapping matches of a pattern, leftmost first: ``start``, ``end``, ``value``; only values to ``keep``, if given.

    The text between the matches gives their positions. Patterns must not match the empty text.
    """
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def placed(found: Column) -> Column:
        gaps = F.transform(F.split(text, pattern), F.length)
        zero = F.struct(F.lit(0).alias("at"), none.alias("out"))

        def step(acc: Column, pair: Column) -> Column:
            start = acc["at"] + pair["gap"]
            end = start + F.length(pair["value"])
            one = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"))
            out = F.concat(acc["out"], F.array(one))
            return F.struct(end.alias("at"), (out if keep is None else F.when(keep(pair["value"]), out).otherwise(acc["out"])).alias("out"))

        pairs = F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
        return F.aggregate(pairs, zero, step, lambda acc: acc["out"])

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(F.size(found) > 0, placed(found)).otherwise(none))


def masked(text: Column, spans: Column) -> Column:
    """The text with ``[kind]`` in place of every span. Spans are in order of their start and may overlap."""
    zero = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(acc: Column, span: Column) -> Column:
        between = F.substring(text, acc["at"] + 1, F.greatest(span["start"] - acc["at"], F.lit(0)))
        label = F.when(span["start"] >= acc["at"], F.concat(F.lit("["), span["kind"], F.lit("]"))).otherwise("")
        return F.struct(F.greatest(acc["at"], span["end"]).alias("at"), F.concat(acc["out"], between, label).alias("out"))

    return F.when(F.size(spans) > 0, F.aggregate(spans, zero, step, lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text))))).otherwise(text)
