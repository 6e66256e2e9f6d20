"""Training documents that contain benchmark items.

The test items form a BM25 inverted index, scaled so that an item scores 1
against a passage that holds all its words. Every passage of every document is a
query. Items are kept in blocks with the highest impact of each term per block;
as in block-max WAND, a block whose impacts cannot add up to the threshold is
skipped, so only promising passages are scored item by item. A hit counts once
the item's question and answer are both found in the document.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateledger.llm.components import saved

WORD = re.compile(r"[^\W_]+")
SHINGLE = 5
OVERLAP = 0.8
# Items searched at a time; a larger benchmark takes several passes over the documents.
ITEMS_AT_ONCE = 2000
# Passages whose bounds are held in memory together; a longer text takes several turns.
PASSAGES_AT_ONCE = 256


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    """Words of an item before its last sentence, and of that sentence; a single sentence is both."""
    words = WORD.findall(text.lower())
    parts = [p for p in re.split(r"(?<=[.!?:])\s+|\n+", text.strip()) if WORD.search(p)]
    last = len(WORD.findall(parts[-1].lower())) if parts else 0
    return (words[:-last], words[-last:]) if len(parts) > 1 else (words, words)


def shingles(words: list[str]) -> set[tuple[str, ...]]:
    """Runs of five words; shorter texts are one run."""
    return {tuple(words[i : i + SHINGLE]) for i in range(max(1, len(words) - SHINGLE + 1))} if words else set()


class Benchmark(NamedTuple):
    """What scores need to know of all items: how many hold each word, their number, words and longest length."""

    holders: dict[str, int]
    items: int
    words: int
    longest: int


class ItemIndex:
    """BM25 index of test items with per-block maxima.

    ``whole`` describes the benchmark that the items are part of; without it they are all of it.
    """

    def __init__(self, items: list[tuple[int, str]], whole: Benchmark | None = None, k1: float = 1.2, b: float = 0.75, block: int = 4):
        found = [(i, WORD.findall((t or "").lower()), t) for i, t in items]
        found = sorted((x for x in found if x[1]), key=lambda x: len(x[1]))
        self.ids = [i for i, _, _ in found]
        self.texts = [words for _, words, _ in found]
        self.parts = [question_and_answer(t) for _, _, t in found]
        holders = whole.holders if whole else Counter(w for t in self.texts for w in set(t))
        count, total, longest = whole[1:] if whole else (len(self.texts), sum(map(len, self.texts)), max(map(len, self.texts), default=0))
        self.passage, average = 2 * max(longest, 1), total / max(1, count)
        self.terms = {w: n for n, w in enumerate(sorted({w for t in self.texts for w in t}), 1)}
        self.postings: dict[tuple[int, int], list[tuple[int, float]]] = defaultdict(list)
        self.tops = np.zeros((len(self.terms) + 1, math.ceil(len(self.ids) / block)), dtype=np.float32)
        for n, words in enumerate(self.texts):
            impacts = {w: math.log(1 + (count - holders[w] + 0.5) / (holders[w] + 0.5))
                       * f * (k1 + 1) / (f + k1 * (1 - b + b * len(words) / average)) for w, f in Counter(words).items()}
            full = sum(impacts.values())
            for w, x in impacts.items():
                self.postings[self.terms[w], n // block].append((n, x / full))
                top = self.tops[self.terms[w]]
                top[n // block] = max(top[n // block], x / full)

    def search(self, words: list[str], threshold: float) -> dict[int, float]:
        """Items (by position in the index) whose best score against any passage reaches ``threshold``."""
        best: dict[int, float] = {}
        known = np.fromiter(map(self.terms.get, words, repeat(0)), dtype=np.int64, count=len(words))
        at = np.flatnonzero(known)
        if not len(at) or not self.ids:
            return best
        step, size = self.passage // 2, len(self.tops)
        # Each half belongs to the passage it begins and to the one before; a term counts once in a passage.
        half, term = at // step, known[at]
        ends = half > 0
        passage, term = np.divmod(np.unique(np.r_[half * size + term, (half[ends] - 1) * size + term[ends]]), size)
        starts = np.flatnonzero(np.r_[True, passage[1:] != passage[:-1], True])
        for first in range(0, len(starts) - 1, PASSAGES_AT_ONCE):
            cuts = starts[first : first + PASSAGES_AT_ONCE + 1]
            bounds = np.add.reduceat(self.tops[term[cuts[0] : cuts[-1]]], cuts[:-1] - cuts[0], axis=0)
            for n, block in np.argwhere(bounds >= threshold - 1e-4).tolist():
                scores: dict[int, float] = defaultdict(float)
                for t in term[cuts[n] : cuts[n + 1]].tolist():
                    for item, impact in self.postings.get((t, block), ()):
                        scores[item] += impact
                for item, score in scores.items():
                    if score >= threshold - 1e-9 and score > best.get(item, 0.0):
                        best[item] = score
        return best

    def contained(self, text: str | None, threshold: float) -> list[tuple[int, float, float]]:
        """``(item, score, overlap)`` of the items that the text holds, question and answer."""
        words = WORD.findall((text or "").lower())
        found = self.search(words, threshold)
        if not found:
            return []
        present = shingles(words) if len(words) >= SHINGLE else set()
        whole = " " + " ".join(words) + " "
        out = []
        for item, score in sorted(found.items()):
            shares = []
            for part in self.parts[item]:
                if len(part) < SHINGLE:
                    shares.append(float(f" {' '.join(part)} " in whole))
                else:
                    own = shingles(part)
                    shares.append(len(own & present) / len(own))
            if min(shares) >= OVERLAP:
                out.append((self.ids[item], score, min(shares)))
        return out


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Items with their distinct words and number of words."""
    for batch in batches:
        words = [WORD.findall(t.lower()) for t in batch.column(1).to_pylist()]
        yield pa.record_batch([*batch.columns, pa.array([sorted(set(w)) for w in words], pa.list_(pa.string())),
                               pa.array(list(map(len, words)), pa.int32())], names=["item_id", "text", "words", "size"])


def contaminated(docs: DataFrame, items: DataFrame, threshold: float = 0.6) -> DataFrame:
    """``(doc_id, item_id, score, overlap)`` for every benchmark item found in a document.

    An item is found if some passage reaches ``threshold`` of its full BM25 score and
    at least 0.8 of the five-word runs of both its question and its answer occur in
    the document (parts under five words: verbatim). Null or wordless texts match
    nothing; repeated items and documents are reported as often as they occur.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    left = items.where("text IS NOT NULL").select(F.col("item_id").cast("long").alias("item_id"), "text")
    items = saved(left.mapInArrow(_item_words, "item_id long, text string, words array<string>, size int").where("size > 0"))
    count, total, longest = items.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.max("size"), F.lit(0))).first()
    words = items.select("item_id", F.explode("words").alias("word"))
    holders = words.groupBy("word").agg(F.count("*").alias("holders"))
    slices = max(1, math.ceil(count / ITEMS_AT_ONCE))
    out = None
    for n in range(slices):
        mine = F.pmod(F.xxhash64("item_id"), F.lit(slices)) == n
        part = items.where(mine).select("item_id", "text").toArrow()
        known = holders.join(words.where(mine).select("word").distinct(), "word", "left_semi").toArrow()
        whole = Benchmark(dict(zip(known["word"].to_pylist(), known["holders"].to_pylist())), count, total, longest)
        index = ItemIndex(list(zip(part["item_id"].to_pylist(), part["text"].to_pylist())), whole)

        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [(d.as_py(), *hit) for d, t in zip(batch.column(0), batch.column(1))
                         for hit in index.contained(t.as_py(), threshold)]
                if found:
                    ids, item, score, overlap = zip(*found)
                    yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(item, pa.int64()),
                                           pa.array(score, pa.float64()), pa.array(overlap, pa.float64())],
                                          names=["doc_id", "item_id", "score", "overlap"])

        found = rows.mapInArrow(run, "doc_id long, item_id long, score double, overlap double")
        out = found if out is None else out.unionByName(found)
    return out


def benchmark_leaks(spark, folder: str) -> DataFrame:
    """Every benchmark item found in a training document."""
    return contaminated(spark.read.parquet(f"{folder}/documents.parquet"),
                        spark.read.parquet(f"{folder}/benchmark.parquet"))
