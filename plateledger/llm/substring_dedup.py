"""Removes word passages that an earlier document already has.

Windows of a fixed number of words that repeat share a shorter run of words, so documents
first meet by such runs. The Rabin-Karp hashes of their windows are then compared, and
repeated windows merge into maximal removal ranges.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateledger.llm.repeats import Repeats, covered_units, merged


def _without(text: str | None, starts: np.ndarray, ends: np.ndarray) -> tuple:
    words = (text or "").encode().split()
    ranges = merged(starts, ends)
    kept, at = [], 0
    for a, b in ranges:
        kept += words[at:a]
        at = b
    kept += words[at:]
    return len(words), len(words) - len(kept), [{"start": a, "end": b} for a, b in ranges], b" ".join(kept).decode()


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """``(doc_id, n_words, n_removed, removed, kept_text)`` for every row of ``docs(doc_id, text)``.

    A word is removed if a run of ``window`` words around it also occurs in a document
    with a smaller doc_id; ``removed`` lists the maximal ranges by word number. The
    kept words are joined by single spaces. Words are separated by ASCII white space
    and compared as they are. A null text has no words. Windows are equal if their
    64-bit hashes are.
    """
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return covered_units(docs, Repeats("words", window, max(1, window // 6)), _without,
                         [("n_words", pa.int64()), ("n_removed", pa.int64()), ("removed", spans), ("kept_text", pa.string())],
                         "n_words long, n_removed long, removed array<struct<start:long,end:long>>, kept_text string")


def repeated_passages(spark, folder: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier one has."""
    found = remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"), 50)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
