"""Language identification by cross-parsing against labelled text.

Every language has a suffix automaton of its labelled sample. A document is cut,
from left to right, into the longest phrases that occur in the sample. Text in the
same language needs few phrases, other text needs many. A phrase that occurs often
in the sample is cheaper to point at, so each phrase counts log2(sample size /
occurrences) bits.

Texts are parsed in short stretches, because documents quote other languages. In each
stretch a language weighs 2 ** -bits, so the one with the fewest bits takes nearly all of
it. The language that holds most of the text wins, and its score is the share it holds.

All documents of an Arrow batch are parsed at once: one table lookup moves every
document on by one byte, so no step runs character by character in Python.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plateledger.llm.rolling import text_bytes

# The labelled sample: texts for each language and characters of each text.
SAMPLE_TEXTS = 150
SAMPLE_CHARS = 400
# Bytes of a stretch; a phrase never crosses into the next one.
STRETCH = 256
# Bytes parsed at once, which bounds memory for very long texts.
AT_ONCE = 4 << 20
UNKNOWN = "und"

_automata: dict[str, "SuffixAutomaton"] = {}


def letters(texts: pa.Array) -> pa.Array:
    """Lower-case words joined by one space; everything but letters and their marks separates words."""
    found = pc.replace_substring_regex(pc.utf8_lower(texts.cast(pa.large_string())), r"[^\p{L}\p{M}]+", " ")
    return pc.fill_null(pc.utf8_trim_whitespace(found), "")


class SuffixAutomaton:
    """All substrings of a sample as one table: row of a state, column of a byte, entry the next state's row.

    A negative entry also ends the phrase: its complement is the row that the byte
    leads to as the first one of a new phrase.
    """

    def __init__(self, sample: bytes):
        follow, link, length, seen = [{}], [-1], [0], [0]
        last = 0
        for byte in sample:
            state = len(follow)
            follow.append({})
            length.append(length[last] + 1)
            link.append(0)
            seen.append(1)
            at = last
            while at >= 0 and byte not in follow[at]:
                follow[at][byte] = state
                at = link[at]
            if at >= 0:
                target = follow[at][byte]
                if length[target] == length[at] + 1:
                    link[state] = target
                else:
                    copy = len(follow)
                    follow.append(follow[target].copy())
                    length.append(length[at] + 1)
                    link.append(link[target])
                    seen.append(0)
                    while at >= 0 and follow[at].get(byte) == target:
                        follow[at][byte] = copy
                        at = link[at]
                    link[target] = link[state] = copy
            last = state
        for state in np.argsort(-np.array(length), kind="stable")[:-1]:
            seen[link[state]] += seen[state]

        # Column 0 stands for all bytes that the sample lacks; they lead to a state of their own.
        known = sorted(set(sample))
        self.column = np.zeros(256, dtype=np.int32)
        self.column[known] = np.arange(1, len(known) + 1)
        width, strange = len(known) + 1, len(follow)
        first = np.full(width, strange * width, dtype=np.int32)
        for byte, state in follow[0].items():
            first[self.column[byte]] = state * width
        table = np.tile(~first, (strange + 1, 1))
        for state, moves in enumerate(follow):
            for byte, to in moves.items():
                table[state, self.column[byte]] = to * width
        table[0] = first
        self.table, self.width = table.ravel(), width
        bits = np.log2((len(sample) + 1) / np.maximum(np.array([*seen, 1]), 1))
        bits[0], bits[strange] = 0, np.log2(len(sample) + 1) + 8
        self.bits = bits

    def parse(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Bits of the phrases of each stretch ``data[start : start + size]``; sizes must not increase."""
        columns = self.column[data]
        state, total = np.zeros(len(starts), dtype=np.int32), np.zeros(len(starts))
        active = np.searchsorted(-sizes, -np.arange(int(sizes[0]) if len(sizes) else 0), side="left")
        for step, n in enumerate(active):
            now = state[:n]
            to = self.table[now + columns[starts[:n] + step]]
            ended = np.flatnonzero(to < 0)
            total[ended] += self.bits[now[ended] // self.width]
            state[:n] = to ^ (to >> 31)
        return total + self.bits[state // self.width]


def automaton(sample: bytes) -> SuffixAutomaton:
    """The sample's automaton, built once in each Python process."""
    key = hashlib.sha256(sample).hexdigest()
    if key not in _automata:
        _automata[key] = SuffixAutomaton(sample)
    return _automata[key]


def language_shares(samples: dict[str, bytes], texts: pa.Array) -> np.ndarray:
    """Share of every text (row) in every language (column, in the order of ``samples``); without letters all are 0."""
    data, offsets = text_bytes(letters(texts))
    sizes = np.diff(offsets)
    pieces = -(-sizes // STRETCH)
    owner = np.repeat(np.arange(len(sizes)), pieces)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = offsets[:-1][owner] + place * STRETCH
    lengths = np.minimum(STRETCH, offsets[1:][owner] - starts)
    out = np.zeros((len(sizes), len(samples)))
    for low in range(0, len(owner), AT_ONCE // STRETCH):
        part = slice(low, low + AT_ONCE // STRETCH)
        order = np.argsort(-lengths[part], kind="stable")
        begin, size, whose = starts[part][order], lengths[part][order], owner[part][order]
        near = data[begin.min() : (begin + size).max()]
        bits = np.stack([automaton(x).parse(near, begin - begin.min(), size) for x in samples.values()])
        weights = np.exp2(bits.min(axis=0) - bits)
        for i, weight in enumerate(weights / weights.sum(axis=0)):
            out[:, i] += np.bincount(whose, weight * size, len(sizes))
    return out / np.maximum(sizes, 1)[:, None]


def learn(docs: DataFrame, texts: int = SAMPLE_TEXTS, chars: int = SAMPLE_CHARS) -> dict[str, bytes]:
    """Labelled samples by language from ``docs(doc_id, text, lang)``.

    Of each language the ``texts`` rows with the smallest id hashes give their first
    ``chars`` characters. Rows without a text or a language are skipped.
    """
    rows = docs.where("text IS NOT NULL AND lang IS NOT NULL")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return {}
    # Only about three times the wanted rows of each language are sorted, however many there are.
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, 3 * texts / n))])
    order = F.xxhash64("doc_id")
    drawn = rows.where(F.pmod(order, F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30)).select(
        "lang", order.alias("hash"), F.substring("text", 1, chars).alias("text"))
    best = Window.partitionBy("lang").orderBy("hash", "text")
    found = drawn.withColumn("place", F.row_number().over(best)).where(F.col("place") <= texts).drop("place").toArrow()
    samples: dict[str, list[str]] = {}
    for lang, _, text in sorted(zip(found["lang"].to_pylist(), found["hash"].to_pylist(),
                                    letters(found["text"].combine_chunks()).to_pylist())):
        samples.setdefault(lang, []).append(text)
    return {lang: "\n".join(parts).encode() for lang, parts in samples.items() if any(parts)}


def identify(docs: DataFrame, samples: dict[str, bytes]) -> DataFrame:
    """All columns of ``docs`` with ``lang_pred`` (string) and ``lang_score`` (double, 0 to 1).

    Whole texts are parsed. A text that is null or has no letter is ``und`` with score 0,
    as is every text when no sample was learned. Of equally good languages the first by
    name wins. Columns of those names are replaced.
    """
    kept = docs.drop("lang_pred", "lang_score")
    at = kept.columns.index("text")
    names = np.array([*sorted(samples), UNKNOWN], dtype=object)
    samples = {name: samples[name] for name in names[:-1]}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, score = np.full(batch.num_rows, len(samples)), np.zeros(batch.num_rows)
            if samples and batch.num_rows:
                shares = language_shares(samples, batch.column(at))
                score = np.minimum(shares.max(axis=1), 1.0)
                best = np.where(score > 0, shares.argmax(axis=1), best)
            yield pa.record_batch([*batch.columns, pa.array(names[best], pa.string()), pa.array(score)],
                                  names=[*batch.schema.names, "lang_pred", "lang_score"])

    added = StructType.fromDDL("lang_pred string, lang_score double")
    return kept.mapInArrow(run, StructType([*kept.schema.fields, *added.fields]))


def document_languages(spark, folder: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = identify(docs.select("doc_id", "text"), learn(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
