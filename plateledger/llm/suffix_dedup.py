"""Removes byte strings that an earlier document already has.

No suffix array is built. Neighbouring windows of the full length that share their
smallest short gram are first compared together; where that gram also occurs in
other text, the windows are then compared one by one by their hash.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateledger.llm.repeats import Repeats, covered_units, merged


def _without(text: str | None, starts: np.ndarray, ends: np.ndarray) -> tuple:
    data = (text or "").encode()
    ranges = merged(starts, ends)
    kept, at = [], 0
    for a, b in ranges:
        kept.append(data[at:a])
        at = b
    left = b"".join([*kept, data[at:]])
    return len(data), len(data) - len(left), [{"start": a, "end": b} for a, b in ranges], left


def remove_repeated_strings(docs: DataFrame, length: int = 50) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, removed, kept)`` for every row of ``docs(doc_id, text)``.

    A byte of the UTF-8 text is removed if a string of ``length`` bytes around it also
    occurs in a document with a smaller doc_id; ``removed`` lists the maximal ranges by
    byte offset and ``kept`` holds the other bytes, which need not be valid UTF-8. A
    null text is empty. Strings are equal if their 64-bit hashes are.
    """
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return covered_units(docs, Repeats("bytes", length, max(1, length // 2 - 1)), _without,
                         [("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("removed", spans), ("kept", pa.binary())],
                         "n_bytes long, n_removed long, removed array<struct<start:long,end:long>>, kept binary")


def repeated_strings(spark, folder: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes that an earlier one has."""
    found = remove_repeated_strings(spark.read.parquet(f"{folder}/documents.parquet"), 50)
    return found.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))
