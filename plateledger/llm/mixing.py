"""Sampling rates that mix documents to target domain shares.

A classifier trained on labelled documents gives every document a share in each
domain. Non-negative rates are then fitted so that the expected tokens of each
domain match its target share: least squares by projected gradient, where each
step needs one sum per domain over all documents. A rate is a function of the
document's shares and the steps taken so far, so no state is kept between jobs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateledger.llm.components import saved

# Labelled documents the classifier is trained on; the smallest id hashes are taken.
TRAINING_ROWS = 4000
WORD_BUCKETS = 4096


def _words(text: str = "text") -> Column:
    return F.filter(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[ \t\n\r\x0B\f]+"), lambda w: w != "")


def domain_classifier(labelled: DataFrame, most: int = TRAINING_ROWS) -> tuple[Callable[[DataFrame], DataFrame], list[str]]:
    """A function that adds ``n_tokens`` and ``shares`` to documents, and the domain of each share.

    ``labelled(doc_id, text, domain)`` trains the classifier; rows without a text or
    domain are skipped. With fewer than two domains every document belongs wholly to
    the one there is (or to ``"all"``). A null text has no tokens.
    """
    hashing = HashingTF(numFeatures=WORD_BUCKETS, binary=True, inputCol="words", outputCol="features")
    sample = saved(labelled.where("text IS NOT NULL AND domain IS NOT NULL")
                   .select("text", F.col("domain").cast("string").alias("domain"), F.xxhash64("doc_id").alias("draw"))
                   .orderBy("draw", "text").limit(most))
    domains = sorted(r.domain for r in sample.select("domain").distinct().collect())
    size = F.size(_words()).cast("long")
    if len(domains) < 2:
        return lambda docs: docs.withColumns({"n_tokens": size, "shares": F.array(F.lit(1.0))}), domains or ["all"]
    label = (F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1).cast("double")
    model = LogisticRegression(regParam=0.01, maxIter=30, probabilityCol="chance").fit(
        hashing.transform(sample.repartition(8).select(label.alias("label"), _words().alias("words"))))

    def classify(docs: DataFrame) -> DataFrame:
        # The model sees the text alone, so no column of the documents can clash with its own.
        rows = docs.select(F.struct("*").alias("row"), _words().alias("words"))
        found = model.transform(hashing.transform(rows)).select("row", F.size("words").cast("long").alias("n"), vector_to_array("chance").alias("p"))
        return found.select(*[F.col(f"row.`{c}`") for c in docs.columns if c not in ("n_tokens", "shares")],
                            F.col("n").alias("n_tokens"), F.col("p").alias("shares"))

    return classify, domains


def _rate(steps: list[np.ndarray]) -> Column:
    """The rate of a document after ``steps``: start at 1, follow each step, never below 0."""
    if not steps:
        return F.lit(1.0)
    moves = F.array(*(F.array(*(F.lit(float(x)) for x in s)) for s in steps))

    def follow(rate: Column, step: Column) -> Column:
        move = F.aggregate(F.zip_with("shares", step, lambda p, x: p * x), F.lit(0.0), lambda a, x: a + x)
        return F.greatest(F.lit(0.0), rate - move)

    return F.aggregate(moves, F.lit(1.0), follow)


def fit_rates(shares: DataFrame, target: list[float], rounds: int = 30, close: float = 1e-4) -> Column:
    """A column over ``shares(n_tokens, shares)`` with the fitted rate of each document.

    ``target`` holds each domain's wanted part of the present token total. Steps are
    scaled by the inverse of the domains' second moments, which converges in a few
    rounds. A target that no rates can reach is approached as closely as possible.
    """
    size, wanted = len(target), np.array(target)
    weight = F.col("n_tokens").cast("double")
    cells = [F.sum(weight * F.get("shares", F.lit(i)) * F.get("shares", F.lit(j))) for i in range(size) for j in range(size)]
    total, *moments = shares.agg(F.sum(weight), *cells).first()
    if not total:
        return F.lit(1.0)
    scale = np.linalg.pinv(np.array(moments).reshape(size, size) / total + 1e-9 * np.eye(size))
    steps: list[np.ndarray] = []
    for _ in range(rounds):
        rated = shares.withColumn("rate", _rate(steps))
        sums = rated.agg(*(F.sum(weight * F.col("rate") * F.get("shares", F.lit(i))) for i in range(size))).first()
        off = np.array(sums) / total - wanted
        if np.abs(off).max() < close:
            break
        steps.append(scale @ off)
    return _rate(steps)


def mix(docs: DataFrame, labelled: DataFrame, targets: dict[str, float]) -> DataFrame:
    """All columns of ``docs`` with ``n_tokens``, ``shares`` and ``rate``, which replace columns of those names.

    ``targets`` gives each domain's part of the token total; missing domains get 0.
    ``shares`` maps each domain to the document's share in it. Repeated rows are rated
    alike, and rows need no id. The shares are kept for fitting without the texts and are
    worked out once more for the result, which is cheaper than moving the texts to them.
    """
    classify, domains = domain_classifier(labelled)
    shares = saved(classify(docs.select("text")).select("n_tokens", "shares"))
    rate = fit_rates(shares, [targets.get(d, 1.0 if domains == ["all"] else 0.0) for d in domains])
    named = F.map_from_arrays(F.array(*map(F.lit, domains)), F.col("shares"))
    return classify(docs.drop("rate")).withColumn("rate", rate).withColumn("shares", named)


QUALITY_TARGETS = {"good": 0.8, "poor": 0.2}


def quality_labels(spark, folder: str) -> DataFrame:
    """Up to TRAINING_ROWS labelled documents with their quality as the domain.

    The labels are drawn before their texts are looked up, so only those texts move.
    """
    domain = F.when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", domain.alias("domain")).where("domain IS NOT NULL")
    texts = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return labels.orderBy(F.xxhash64("doc_id"), "domain").limit(TRAINING_ROWS).join(texts, "doc_id")


def mixing_rates(spark, folder: str) -> DataFrame:
    """Sampling rate of every document for a corpus with four fifths good text."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return mix(docs, quality_labels(spark, folder), QUALITY_TARGETS).drop("text")
