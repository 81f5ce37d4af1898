"""Jobs over the tables ``documents``, ``benchmark`` and ``labels`` of a folder.

Each job applies one operator of this package to the whole table and returns
one row per document, with digests in place of long lists.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import byte_tokens, decontamination, filter_audit, language_model, mixing, near_duplicates, quality_model, quality_rules, repeats, search, secrets, toxicity


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def _joined(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats benchmark items, so that it can be left out of training."""
    found = decontamination.contamination(_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated"
    )


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to, and the one document to keep of it."""
    return near_duplicates.near_duplicates(_documents(spark, root), size=4)


def secret_findings(spark: SparkSession, root: str) -> DataFrame:
    """Passwords, access keys and other secrets in each document, as spans to be masked."""
    versions = _documents(spark, root).select(F.col("doc_id").alias("path"), "text")
    ledger = secrets.update_ledger(versions, secrets.BASE_RULES + secrets.SERVICE_RULES)
    found = secrets.findings_by_path(versions, ledger)
    base = [r.name for r in secrets.BASE_RULES]
    all_spans = F.col("findings")
    return found.select(
        F.col("path").alias("doc_id"),
        *[_count(all_spans, kind) for kind in base],
        F.sha2(_joined(F.filter(all_spans, lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        _joined(all_spans).alias("spans"),
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the training mix takes of each document."""
    return mixing.mix(_documents(spark, root)).select("doc_id", "size", "source_size", "target", "taken", "rate", "copies")


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measurements and rule failures of each document, and whether the default policy keeps it."""
    ledger = quality_rules.apply_policy(quality_rules.rule_ledger(_documents(spark, root)))
    base = quality_rules.Policy("base", 1, ("few_words", "repeated_windows")).mask
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (F.col("failed").bitwiseAND(F.lit(base)) != 0).alias("base_failed"), "kept", "failed",
    )


def passages_kept_once(spark: SparkSession, root: str) -> DataFrame:
    """What stays of each document when passages that an earlier document holds are cut."""
    return repeats.without_repeats(_documents(spark, root))


def _remainder(parts: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % parts


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is of good quality; a quarter of the labels is held out to measure that."""
    documents, held_out = _documents(spark, root), _remainder(4) == 2
    sample = quality_model.labelled_sample(documents, spark.read.parquet(f"{root}/labels.parquet"), "quality", ~held_out, quality_model.SAMPLE)
    scored = quality_model.score(documents, quality_model.train(sample))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic; a fifth of the labels is held out to measure that."""
    documents, held_out = _documents(spark, root), _remainder(5) == 0
    sample = quality_model.labelled_sample(documents, spark.read.parquet(f"{root}/labels.parquet"), "toxic", ~held_out, toxicity.SAMPLE)
    scored = toxicity.score(documents, toxicity.train(sample, documents))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of each document under a bigram model; a seventh is held out of its training."""
    documents, held_out = _documents(spark, root), _remainder(7) == 2
    model = language_model.fit(documents.where(~held_out))
    scored = language_model.score(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def filter_orders(spark: SparkSession, root: str) -> DataFrame:
    """What each of five filters removes from each source, in all 120 orders: which filters could go, or go first."""
    return filter_audit.audit(filter_audit.failure_masks(_documents(spark, root)), spark.read.parquet(f"{root}/labels.parquet"))


def best_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that match each benchmark item best: where to look for what a model may have learned of it."""
    return search.search(_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))


def token_digests(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """How many tokens each document has, with digests of the tokens and of what they decode to.

    ``vocabulary`` is a file of ranks; by default the multilingual one in the folder that TOKENIZER_DIR names.
    """
    ranks = byte_tokens.read_ranks(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = byte_tokens.encode(_documents(spark, root), ranks)
    listed = F.array_join(F.col("tokens").cast("array<string>"), ",")
    digests = encoded.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"), "tokens")
    return byte_tokens.decode(digests, ranks).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
