"""Cleans a corpus for training, one written stage after the other.

Toxic documents go, one document of each near-duplicate group stays, documents
with benchmark items go, secrets are masked, and the rest gets sampling rates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateledger.llm.decontamination import contaminated
from plateledger.llm.mixing import QUALITY_TARGETS, mix, quality_labels
from plateledger.llm.secrets import find_secrets, labelled_strings, markov_ratio, redacted
from plateledger.llm.simhash import near_duplicates
from plateledger.llm.toxicity import score_documents, train
from plateledger.session import scratch_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score is below 0.5."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    return score_documents(docs, train(docs, labels)).where("toxic_score < 0.5").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each near-duplicate group: the one with the smallest id, or without an id if none has one.

    Rows are told apart by a number of their own, so texts without an id or with the
    same id are separate documents. The numbered rows are written once to stay the same.
    """
    place = f"{scratch_dir(spark, 'numbered')}/rows"
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(place)
    rows = spark.read.parquet(place)
    groups = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    first = groups.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id").agg(F.min_by("_row", order).alias("_row"))
    return rows.join(first, "_row", "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item; texts are told apart by their hash, as ids can be missing or repeated."""
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    leaks = contaminated(texts, spark.read.parquet(f"{folder}/benchmark.parquet")).select(F.col("doc_id").alias("_text")).distinct()
    return docs.withColumn("_text", F.xxhash64("text")).join(leaks, "_text", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with every secret in their text masked and ``n_chars`` brought up to date."""
    found = find_secrets(docs, markov_ratio(labelled_strings(docs)))
    changed = F.size("secrets") > 0
    clean = found.withColumn("text", redacted(F.col("text"), F.col("secrets")))
    return clean.withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(docs.columns)


def rate_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with ``rate``, how often to sample them for the wanted shares of good and poor text."""
    return mix(docs, quality_labels(spark, folder), QUALITY_TARGETS).select(*[c for c in docs.columns if c != "rate"], "rate")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("mixing", rate_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each result is written and read again."""
    docs, place = spark.read.parquet(f"{folder}/documents.parquet"), scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{place}/{name}")
        docs = spark.read.parquet(f"{place}/{name}")
    return docs
