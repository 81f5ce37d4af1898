"""Heuristic quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores the measurements
and one bit per failed rule, so that a policy (a versioned choice of rules) is
applied with a bit mask, and the effect of leaving a rule out is counted
without reading the texts again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[ \t-\r]+"
WINDOW = 8

#: Rule name and failure condition over the measurements; the position is the bit, so new rules go last.
RULES: dict[str, str] = {
    "few_words": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "capitals": "2 * n_capitals > word_chars",
    "repeated_lines": "n_lines >= 4 and 2 * n_dup_lines > n_lines",
    "word_length": "word_chars > 40 * n_words",
}


@dataclass(frozen=True)
class Policy:
    """A named, versioned choice of rules: a document that fails any of them is dropped."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(r) for r in self.rules)


DEFAULT_POLICY = Policy("web", 1, tuple(RULES))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it several times in ``body``."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside windows of eight words that occur twice or more in the text."""

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(
            ordered,
            lambda s: F.transform(
                F.filter(s, lambda e, k: (e["h"] == F.get(s, k - 1)["h"]) | (e["h"] == F.get(s, k + 1)["h"])),
                lambda e: e["i"],
            ),
        )
        zero = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
        step = lambda acc, at: F.struct((acc["n"] + F.least(F.lit(WINDOW), at - acc["last"])).alias("n"), at.alias("last"))
        return F.aggregate(F.sort_array(starts), zero, step, lambda acc: acc["n"])

    positions = F.sequence(F.lit(1), F.size(words) - (WINDOW - 1))
    hashes = F.transform(positions, lambda i: F.xxhash64(F.slice(words, i, F.lit(WINDOW))))
    counted = let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))
    return F.when(F.size(words) > WINDOW, counted).otherwise(0)


def measurements(documents: DataFrame) -> DataFrame:
    """Counts that the rules use, for every ``doc_id``; a null text has no words."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    without = lambda chars: F.length(text) - F.length(F.translate(text, chars, ""))
    return documents.select(
        "doc_id",
        let(
            F.array_remove(F.split(text, SPACE), ""),
            lambda w: F.struct(F.size(w).cast("long").alias("n_words"), _repeated_words(w).cast("long").alias("n_repeat_words")),
        ).alias("w"),
        let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))).alias("l"),
        F.length(F.regexp_replace(text, SPACE, "")).cast("long").alias("word_chars"),
        without("#*$%&|<>").cast("long").alias("n_symbols"),
        without("ABCDEFGHIJKLMNOPQRSTUVWXYZ").cast("long").alias("n_capitals"),
    ).select("doc_id", "w.*", "l.*", "word_chars", "n_symbols", "n_capitals")


def rule_ledger(documents: DataFrame) -> DataFrame:
    """Measurements plus ``failed``: a bit for every rule that the document fails."""
    bits = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(0) for bit, rule in enumerate(RULES.values())]
    return measurements(documents).withColumn("failed", sum(bits[1:], bits[0]).cast("long"))


def apply_policy(ledger: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add ``kept``: whether the document passes every rule of the policy."""
    return ledger.withColumn("kept", F.col("failed").bitwiseAND(F.lit(policy.mask)) == 0)


def ablations(ledger: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """For each rule of the policy: documents that fail it, and those that only it drops."""
    patterns = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(policy.mask)).alias("failed")).count()
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(Policy("", 0, (r,)).mask).cast("long").alias("bit")) for r in policy.rules]))
    fails = F.col("failed").bitwiseAND(F.col("bit")) != 0
    return (
        patterns.withColumn("r", rules).select("failed", "count", "r.*").groupBy("rule").agg(
            F.sum(F.when(fails, F.col("count")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("failed") == F.col("bit"), F.col("count")).otherwise(0)).alias("n_only"),
        )
    )
