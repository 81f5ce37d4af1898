"""Turn raw documents into a training mix, stage by stage.

Each stage takes all documents that the one before kept and returns documents
with the same columns; the last adds how much of each to train on. Stages are
written as Parquet, so a failed run can go on from the last finished one. Rows
without an id are documents of their own; rows that repeat an id are one document,
which stays or goes as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import decontamination, mixing, near_duplicates, quality_model, secrets, toxicity
from rivulet.llm.spans import masked
from rivulet.session import work_path


def _free_name(name: str, documents: DataFrame) -> str:
    """A column name that the documents don't have."""
    while name in documents.columns:
        name += "_"
    return name


def _without(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents without these ids; those that have none stay. The ids grow with the corpus, so the join is a shuffle at every size."""
    return documents.join(ids.select("doc_id").hint("merge"), "doc_id", "left_anti")


def drop_toxic(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Drop documents that are more likely toxic than not, as learned from ``labels``."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    sample = quality_model.labelled_sample(documents, labels, "toxic", F.lit(True), toxicity.SAMPLE)
    name = _free_name("score", documents)
    return toxicity.score(documents, toxicity.train(sample, documents), tuple(documents.columns), name).where(F.col(name) < 0.5).drop(name)


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return _without(documents, near_duplicates.near_duplicates(documents).where("not kept"))


def drop_contaminated(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats items of ``benchmark``."""
    found = decontamination.contamination(documents, spark.read.parquet(f"{root}/benchmark.parquet"))
    return _without(documents, found.where("contaminated"))


def mask_secrets(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Put the kind of secret in place of every secret; ``n_chars`` follows the new text."""
    rules = secrets.BASE_RULES + secrets.SERVICE_RULES
    ledger = secrets.update_ledger(documents.select(F.col("doc_id").alias("path"), "text"), rules)
    name = _free_name("findings", documents)
    found = F.size(name) > 0
    joined = secrets.with_findings(documents, ledger, rules, name)
    joined = joined.withColumn("text", F.when(found, masked(F.col("text"), F.col(name))).otherwise(F.col("text")))
    if "n_chars" in documents.columns:
        joined = joined.withColumn("n_chars", F.when(found, F.length("text")).otherwise(F.col("n_chars")).cast("long"))
    return joined.select(documents.columns)


def mix_sources(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """The documents to train on, with the words to take of each (``taken``) and how many ``copies`` that is."""
    taken = mixing.taken_documents(documents.drop("taken", "copies")).where("taken > 0")
    return taken.select("document.*", "taken", "copies")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("mix", mix_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder and return the training mix."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, documents, root).write.parquet(path)
        documents = spark.read.parquet(path)
    return documents
