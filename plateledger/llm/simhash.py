"""Near-duplicate documents by SimHash fingerprints.

Fingerprints at most two bits apart are linked. The 64 bits are cut into two
segments, so one segment of a linked pair differs in at most one bit: indexing
each segment with one bit left out at a time turns the search into an equality
join, and each pair it finds is verified on all bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateledger.llm.components import components, saved

HASH_SEED = 42
MOST_IN_PAIRS = 32


def fingerprint(text: str | None, shingle: int) -> int:
    """64-bit SimHash of the word shingles of a text; repeats count, zero without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[i:j], HASH_SEED)
              for i, j in zip(starts[: 1 - shingle or None].tolist(), ends[shingle - 1 :].tolist())]
    bits = np.zeros(64, dtype=np.int64)
    values = np.array(hashes, dtype=">u8")
    for at in range(0, len(values), 1 << 15):
        part = values[at : at + (1 << 15)].view(np.uint8).reshape(-1, 8)
        bits += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(bits * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``(doc_id, bits)``: the fingerprint of every whole text, as a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], dtype=np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "bits"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, bits long")


def _distance(a: str, b: str):
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def _one_bit_off(prints: DataFrame) -> DataFrame:
    """Every fingerprint itself and with one bit flipped: two bits apart means one value in common."""
    flips = F.concat(F.array(F.lit(0).cast("long")),
                     F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.call_function("shiftleft", F.lit(1).cast("long"), i)))
    return prints.select("doc", F.explode(flips).alias("flip"), "bits").select(
        "doc", F.col("bits").bitwiseXOR(F.col("flip")).alias("near"))


def links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints at most ``max_bits`` (0 to 2) bits apart into groups.

    ``prints(doc, bits)`` holds each fingerprint once, with the document that stands
    for it. Variants shared by more than MOST_IN_PAIRS fingerprints do not form
    pairs: their fingerprints are linked through values one bit off, which finds
    exactly the distances up to two with 65 rows each.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    if max_bits == 0:
        return prints.select(F.col("doc").alias("a"), F.col("doc").alias("b")).limit(0)
    segment = F.when(F.col("slot") < 32, F.lit(0xFFFFFFFF)).otherwise(F.lit(-0x100000000))
    variants = (prints.select("doc", "bits", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("slot"))
                .withColumn("rest", F.col("bits").bitwiseAND(segment).bitwiseAND(
                    F.bitwise_not(F.expr("shiftleft(1L, slot)")))))
    one = F.struct("bits", "doc")
    shared = saved(variants.groupBy("slot", "rest").agg(
        F.count("*").alias("n"), F.min(one).alias("x"), F.max(one).alias("y")).where("n > 1"))
    twos = shared.where("n = 2").select(F.col("x.bits").alias("p"), F.col("y.bits").alias("q"),
                                        F.col("x.doc").alias("a"), F.col("y.doc").alias("b"))
    more = saved(variants.join(shared.where("n > 2").select("slot", "rest", "n"), ["slot", "rest"]))
    few = more.where(F.col("n") <= MOST_IN_PAIRS)
    left = few.select("slot", "rest", F.col("bits").alias("p"), F.col("doc").alias("a"))
    right = few.select("slot", "rest", F.col("bits").alias("q"), F.col("doc").alias("b"))
    pairs = left.join(right, ["slot", "rest"]).where("p < q").select("p", "q", "a", "b")
    verified = twos.unionByName(pairs).where(_distance("p", "q") <= max_bits).select("a", "b")
    crowd = more.where(F.col("n") > MOST_IN_PAIRS).select("doc", "bits").distinct()
    if max_bits == 1:
        near = _one_bit_off(crowd)
        own = crowd.select(F.col("doc").alias("b"), F.col("bits").alias("near"))
        through = near.join(own, "near").where("doc <> b").select(F.col("doc").alias("a"), "b")
    else:
        near = _one_bit_off(crowd)
        lowest = near.groupBy("near").agg(F.min("doc").alias("b"), F.count("*").alias("n")).where("n > 1")
        through = near.join(lowest, "near").where("doc <> b").select(F.col("doc").alias("a"), "b")
    return verified.unionByName(through).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``(doc_id, bits, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest doc_id reachable over links, the row's own
    included. A null or wordless text has fingerprint zero and is linked like any
    other; rows with a null doc_id get the component of their fingerprint (null if
    no row of it has an id). Repeated rows stay repeated; other columns are ignored.
    """
    marks = saved(fingerprints(docs, shingle))
    prints = saved(marks.groupBy("bits").agg(F.min("doc_id").alias("doc")))
    groups = components(links(prints.where("doc IS NOT NULL"), max_bits))
    named = prints.join(groups, prints.doc == groups.node, "left").select(
        "bits", F.coalesce("component", "doc").alias("component_id"))
    return marks.join(named, "bits").select("doc_id", "bits", "component_id")


def near_duplicate_groups(spark, folder: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate group of every document."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), shingle=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
