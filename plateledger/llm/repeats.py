"""Finds every fixed-length window that an earlier document also holds.

A text is a sequence of units, words or bytes. The search has two exchanges:

1. Neighbouring windows that share their smallest gram form a run. Runs are
   sorted by that gram: a run that an earlier document has in full is settled,
   and one whose gram occurs nowhere else needs no further look.
2. The windows of the remaining runs are sorted by their own hash.

Documents are kept on numbered shelves of limited size. Hashes travel as packed
arrays, and each task first settles what repeats among its own documents, so a
passage that a third of all documents share sends one entry per task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateledger.llm.rolling import Roller, sliding_min, text_bytes, word_spans

SHELF_BYTES = 4 << 20
LEAST_SHELVES = 128
SLICE_BYTES = 2 << 20
COVERED, OPEN = 1, 2
PACKED = "base long, docs binary, names binary, grams binary, places binary, counts binary, n int"
FIELDS = ("docs", "names", "grams", "places", "counts")


def pack(values: np.ndarray) -> bytes:
    """Non-negative integers as byte planes, without the planes that are all zero."""
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T
    used = max((i + 1 for i in range(8) if planes[i].any()), default=0)
    return np.ascontiguousarray(planes[:used]).tobytes()


def unpack(data: bytes, n: int) -> np.ndarray:
    planes = np.zeros((8, n), dtype=np.uint8)
    if data:
        planes[: len(data) // n] = np.frombuffer(data, dtype=np.uint8).reshape(-1, n)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def parcels(to: np.ndarray, docs: np.ndarray, **fields: np.ndarray) -> list[dict]:
    """One packed row for each address in ``to``; documents are stored as differences."""
    order = np.lexsort((fields.get("places", docs), docs, to))
    to, docs = to[order], docs[order]
    cuts = np.flatnonzero(np.r_[True, to[1:] != to[:-1]]) if len(to) else []
    fields = {k: v[order] for k, v in fields.items()}
    return [{"to": int(to[a]), "n": int(b - a), "base": int(docs[a]), "docs": pack(np.diff(docs[a:b], prepend=docs[a])),
             **{k: pack(v[a:b]) for k, v in fields.items()}} for a, b in zip(cuts, [*cuts[1:], len(to)])]


def contents(table: pa.Table, *names: str) -> dict[str, np.ndarray]:
    """The entries of packed rows, one array for each field."""
    out = {k: [np.zeros(0, dtype=np.uint64)] for k in names} | {"docs": [np.zeros(0, dtype=np.int64)]}
    for row in table.to_pylist():
        out["docs"].append(row["base"] + np.cumsum(unpack(row["docs"], row["n"]).astype(np.int64)))
        for k in names:
            out[k].append(unpack(row[k] or b"", row["n"]))
    return {k: np.concatenate(v) for k, v in out.items()}


def starts_group(*keys: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it."""
    new = np.ones(len(keys[0]), dtype=bool)
    if len(new):
        new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return new


class Repeats:
    """Search for windows of ``length`` units; ``gram`` units name a run."""

    def __init__(self, unit: str, length: int, gram: int):
        self.unit, self.length, self.gram = unit, length, gram
        self.spell, self.roll = Roller(11), Roller(23)

    def units(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every unit of a column of texts, and where each row starts."""
        data, offsets = text_bytes(texts)
        values = self.spell.table[data]
        if self.unit == "bytes":
            return values, offsets
        begin, end, rows = word_spans(data, offsets)
        return self.spell.spans(self.spell.prefix(values), begin, end), rows

    def runs(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Runs of windows with the same smallest gram: row, place in it, count, gram, and hash of all their units."""
        values, offsets = self.units(texts)
        prefix = self.roll.prefix(values)
        low = sliding_min(self.roll.windows(prefix, self.gram), self.length - self.gram + 1)
        row = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets))[: len(low)]
        inside = np.arange(len(low)) + self.length <= offsets[1:][row]
        first = starts_group(low, row) & inside
        at = np.flatnonzero(first)
        count = np.bincount(np.cumsum(first)[inside] - 1, minlength=len(at)).astype(np.int64)
        return {"row": row[at], "at": at, "place": at - offsets[row[at]], "count": count, "gram": low[at],
                "name": self.roll.spans(prefix, at, at + count + self.length - 1) >> np.uint64(16), "prefix": prefix}

    def send_runs(self, docs: np.ndarray, texts: pa.Array, buckets: int) -> list[dict]:
        found = self.runs(texts)
        doc, name, gram = docs[found["row"]], found["name"], found["gram"]
        order = np.lexsort((doc, name, gram))
        doc, name, gram = doc[order], name[order], gram[order]
        once = starts_group(doc, name, gram)
        doc, name, gram = doc[once], name[once], gram[once]
        first = starts_group(name, gram)
        to = ((gram >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
        return [*parcels(to[first], doc[first], names=name[first], grams=gram[first] & np.uint64(0xFFFFFFFF)),
                *parcels(to[~first], doc[~first], names=name[~first], counts=np.full((~first).sum(), COVERED))]

    @staticmethod
    def settle_runs(table: pa.Table, shelves: int) -> list[dict]:
        """Tell each document which of its runs are covered, and which hold windows still to be compared."""
        settled = [row is not None for row in table["counts"].to_pylist()]
        known = contents(table.filter(pa.array(settled)), "names", "counts")
        new = contents(table.filter(pa.array([not x for x in settled])), "names", "grams")
        order = np.lexsort((new["docs"], new["names"], new["grams"]))
        doc, name, gram = new["docs"][order], new["names"][order], new["grams"][order]
        first = starts_group(name, gram)
        group = np.cumsum(starts_group(gram)) - 1
        shared = np.bincount(group, weights=first)[group] > 1 if len(group) else first
        # Two parcels can hold the same run of one document: it is not its own forerunner.
        lowest = doc[first][np.cumsum(first) - 1] if len(doc) else doc
        code = np.where(doc > lowest, COVERED, np.where(shared, OPEN, 0))
        told = code > 0
        docs = np.concatenate([known["docs"], doc[told]])
        return parcels(docs % shelves, docs, names=np.concatenate([known["names"], name[told]]),
                       counts=np.concatenate([known["counts"].astype(np.int64), code[told]]))

    def send_windows(self, docs: np.ndarray, texts: pa.Array, told: dict[str, np.ndarray], buckets: int) -> list[dict]:
        found = self.runs(texts)
        doc = docs[found["row"]]
        code = np.zeros(len(doc), dtype=np.int64)
        if len(told["docs"]):
            have = _pair(told["docs"], told["names"])
            order = np.argsort(have)
            want = _pair(doc, found["name"])
            near = np.minimum(np.searchsorted(have[order], want), len(have) - 1)
            code = np.where(have[order][near] == want, told["counts"][order][near].astype(np.int64), 0)
        covered, open_ = code == COVERED, np.flatnonzero(code == OPEN)
        count = found["count"][open_]
        step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        at, place = np.repeat(found["at"][open_], count) + step, np.repeat(found["place"][open_], count) + step
        name, owner = self.roll.spans(found["prefix"], at, at + self.length), np.repeat(doc[open_], count)
        order = np.lexsort((owner, name))
        name, owner, place = name[order], owner[order], place[order]
        group = np.cumsum(starts_group(name)) - 1
        first = owner == owner[starts_group(name)][group] if len(owner) else np.zeros(0, dtype=bool)
        to = ((name >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
        done = np.concatenate([doc[covered], owner[~first]])
        return [*parcels(to[first], owner[first], names=name[first], places=place[first]),
                *parcels(done % buckets, done, places=np.concatenate([found["place"][covered], place[~first]]),
                         counts=np.concatenate([found["count"][covered], np.ones((~first).sum(), dtype=np.int64)]))]

    @staticmethod
    def settle_windows(table: pa.Table, shelves: int) -> list[dict]:
        """Tell each document where its covered windows start."""
        settled = [row is not None for row in table["counts"].to_pylist()]
        known = contents(table.filter(pa.array(settled)), "places", "counts")
        new = contents(table.filter(pa.array([not x for x in settled])), "names", "places")
        order = np.lexsort((new["docs"], new["names"]))
        doc, name, place = new["docs"][order], new["names"][order], new["places"][order]
        first = starts_group(name)
        later = doc > doc[first][np.cumsum(first) - 1] if len(doc) else first
        docs = np.concatenate([known["docs"], doc[later]])
        return parcels(docs % shelves, docs, places=np.concatenate([known["places"], place[later]]),
                       counts=np.concatenate([known["counts"], np.ones(later.sum(), dtype=np.uint64)]))


def _pair(docs: np.ndarray, names: np.ndarray) -> np.ndarray:
    return docs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) ^ names * np.uint64(0xD6E8FEB86659FD93)


def _rows(found: list[dict], to: str) -> pa.Table:
    kinds = [(to, pa.int32()), ("base", pa.int64()), *((k, pa.binary()) for k in FIELDS), ("n", pa.int32())]
    return pa.table({k: pa.array([x.get("to" if k == to else k) for x in found], t) for k, t in kinds})


def _slices(docs: pa.Array, texts: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Neighbouring rows of about SLICE_BYTES together; a longer text is a slice of its own."""
    if not len(texts):
        return
    ends = text_bytes(texts)[1][1:]
    part = (ends - 1) // SLICE_BYTES
    cuts = np.flatnonzero(np.r_[True, part[1:] != part[:-1], True])
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        yield docs[a:b], texts.slice(a, b - a)


def covered_units(docs: DataFrame, search: Repeats, finish: Callable[[str | None, np.ndarray, np.ndarray], tuple],
                  columns: list[tuple[str, pa.DataType]], schema: str) -> DataFrame:
    """``finish(text, starts, ends)`` for every row of ``docs(doc_id, text)``.

    ``starts`` and ``ends`` are the unit ranges covered by a window that also starts in
    a document with a smaller doc_id. Repeated ids are one document for this; a null id
    counts as the largest. ``columns`` and ``schema`` name what ``finish`` returns.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shelves = buckets = max(LEAST_SHELVES, size // SHELF_BYTES) | 1
    known = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))
    texts = docs.select(known.alias("doc_id"), F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"),
                        F.pmod(known, F.lit(shelves)).cast("int").alias("shelf"))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, part in _slices(batch.column(0).to_numpy(), batch.column(1)):
                yield from _rows(search.send_runs(ids, part, buckets), "bucket").to_batches()

    def windows(left: pa.Table, right: pa.Table) -> pa.Table:
        told = contents(right, "names", "counts")
        left = left.combine_chunks()
        found = [x for ids, part in _slices(left["doc_id"].to_numpy(), _one(left["text"]))
                 for x in search.send_windows(ids, part, told, buckets)]
        return _rows(found, "bucket")

    def finished(left: pa.Table, right: pa.Table) -> pa.Table:
        told = contents(right, "places", "counts")
        order = np.lexsort((told["places"], told["docs"]))
        doc, start = told["docs"][order], told["places"][order].astype(np.int64)
        end = start + told["counts"][order].astype(np.int64) + search.length - 1
        ids = left["doc_id"].to_numpy()
        lows, highs = np.searchsorted(doc, ids), np.searchsorted(doc, ids, side="right")
        rows = [finish(t, start[a:b], end[a:b]) for t, a, b in zip(left["text"].to_pylist(), lows, highs)]
        values = list(zip(*rows)) or [[] for _ in columns]
        return pa.table({"doc_id": left["id"], **{k: pa.array(v, t) for (k, t), v in zip(columns, values)}})

    sent = texts.select("doc_id", "text").mapInArrow(runs, f"bucket int, {PACKED}")
    told = sent.groupBy("bucket").applyInArrow(
        lambda t: _rows(search.settle_runs(t, shelves), "shelf"), f"shelf int, {PACKED}")
    sent = texts.groupBy("shelf").cogroup(told.groupBy("shelf")).applyInArrow(windows, f"bucket int, {PACKED}")
    told = sent.groupBy("bucket").applyInArrow(
        lambda t: _rows(search.settle_windows(t, shelves), "shelf"), f"shelf int, {PACKED}")
    return texts.groupBy("shelf").cogroup(told.groupBy("shelf")).applyInArrow(finished, f"doc_id long, {schema}")


def _one(column: pa.ChunkedArray) -> pa.Array:
    return column.chunk(0) if column.num_chunks == 1 else pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())


def merged(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Overlapping or touching ranges joined into maximal ones; ``starts`` ascend."""
    if not len(starts):
        return []
    reach = np.maximum.accumulate(ends)
    cut = np.flatnonzero(starts[1:] > reach[:-1]) + 1
    return list(zip(starts[np.r_[0, cut]].tolist(), reach[np.r_[cut - 1, len(ends) - 1]].tolist()))
