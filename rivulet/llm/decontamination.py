"""Find passages of benchmark items inside a corpus.

An item is cut into windows of consecutive words. A window that occurs in a
document as a whole marks those words of the document. The search is a
prefix-filtered set join: for exact containment one word of a window is
enough as its prefix, and the word that is rarest in the corpus yields the
fewest candidates. A candidate is dropped if the window would not fit into the
document at that position, and confirmed by comparing all words.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Everything in ASCII that is neither a digit nor a lower-case letter parts words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Windows sent to all executors at once; larger benchmarks are searched in blocks of this size.
BLOCK_WINDOWS = 50_000


def benchmark_words(text: Column) -> Column:
    """Lower-case words of a text: ASCII letters and digits and all non-ASCII characters. Null has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, BETWEEN_WORDS), "")


def item_windows(benchmark: DataFrame, size: int = 13) -> DataFrame:
    """Distinct windows of all items: ``window``, its ``window_id`` and the ``item_ids`` that hold it.

    An item with fewer than ``size`` words is one window; one without words has none.
    """
    words = benchmark.select(F.col("item_id").cast("string").alias("item_id"), benchmark_words(F.col("text")).alias("words"))
    last = F.greatest(F.size("words") - size, F.lit(0))
    at = words.where(F.size("words") > 0).withColumn("at", F.explode(F.sequence(F.lit(0), last)))
    return (
        at.select("item_id", F.slice("words", F.col("at") + 1, F.lit(size)).alias("window"))
        .groupBy("window")
        .agg(F.collect_set("item_id").alias("item_ids"))
        .withColumn("window_id", F.sha2(F.concat_ws(" ", "window"), 256))
    )


def contaminated_spans(documents: DataFrame, benchmark: DataFrame, size: int = 13) -> DataFrame:
    """Every occurrence of an item window: ``doc_id``, ``start`` (word, from 0), ``length`` and ``item_ids``."""
    windows = item_windows(benchmark, size)
    n_windows = windows.count()
    blocks = max(1, -(-n_windows // BLOCK_WINDOWS))
    words = documents.select("doc_id", benchmark_words(F.col("text")).alias("words"))
    block = F.pmod(F.xxhash64("window_id"), F.lit(blocks))
    parts = [_search(words, windows.where(block == b) if blocks > 1 else windows) for b in range(blocks)]
    return reduce(DataFrame.unionByName, parts)


def _search(words: DataFrame, windows: DataFrame) -> DataFrame:
    terms = windows.select("window_id", F.posexplode("window").alias("offset", "term"))
    vocabulary = F.broadcast(terms.select("term").distinct())
    frequency = words.select(F.explode("words").alias("term")).join(vocabulary, "term").groupBy("term").count()
    rarest = (
        terms.join(frequency, "term", "left")
        .groupBy("window_id")
        .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "term", "offset")).alias("prefix"))
        .where("prefix.count > 0")
    )
    prefixes = windows.join(rarest, "window_id").select("window", "item_ids", F.col("prefix.term").alias("term"), F.col("prefix.offset").alias("offset"))
    tokens = words.select("doc_id", "words", F.posexplode("words").alias("pos", "token"))
    start = F.col("pos") - F.col("offset")
    fits = (start >= 0) & (start + F.size("window") <= F.size("words"))
    same = F.when(fits, F.slice("words", F.greatest(start, F.lit(0)) + 1, F.size("window")) == F.col("window"))
    return tokens.join(F.broadcast(prefixes), (F.col("token") == F.col("term")) & same).select(
        "doc_id", start.alias("start"), F.size("window").alias("length"), "item_ids"
    )


def contamination(documents: DataFrame, benchmark: DataFrame, size: int = 13, share: float = 0.05) -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` words inside item windows, the ``items`` found and ``contaminated``.

    A document is contaminated if at least ``share`` of its words are hit.
    Documents without words or text are returned with zeros. ``doc_id`` must be
    unique; other columns of the inputs are ignored.
    """
    spans = contaminated_spans(documents, benchmark, size)
    in_order = Window.partitionBy("doc_id").orderBy("start", "length")
    end = F.col("start") + F.col("length")
    reached = F.coalesce(F.max(end).over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    hits = (
        spans.groupBy("doc_id", "start", "length").agg(F.flatten(F.collect_set("item_ids")).alias("item_ids"))
        .withColumn("new", F.greatest(end - F.greatest(F.col("start"), reached), F.lit(0)))
        .groupBy("doc_id")
        .agg(F.sum("new").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("items"))
    )
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return (
        documents.select("doc_id", F.size(benchmark_words(F.col("text"))).cast("long").alias("n_words"))
        .join(hits, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
            ((n_hit > 0) & (F.try_divide(n_hit, F.col("n_words")) >= F.lit(share))).alias("contaminated"),
        )
    )
