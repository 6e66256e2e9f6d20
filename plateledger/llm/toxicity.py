"""Toxic spans and document scores by a linear-chain conditional random field.

The tagger sees a document as a chain of words with two states, plain and toxic.
A word's features are itself and its first letters, so inflected forms share
evidence. Forward-backward marginals give each word's chance of being toxic;
words at 0.5 or more form the offending spans, and all marginals together give
the document's score.

Words without a learned feature all have the same potentials, so a stretch of
them is one power of a 2 x 2 matrix. Whole texts are scored exactly while the
recursion only visits the words that matter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WORD = re.compile(r"\w+")
PREFIXES = (4, 5, 6)
# Labelled documents that training looks at; the smallest hashes of the ids are taken.
TRAINING_ROWS = 6000
# A feature must occur in a fiftieth of the toxic documents, but in no fewer than 4 and no more than 10 of them:
# with many labels, words that a few near copies share would pass for toxic, and rare toxic words must not be lost.
LEAST_DOCUMENTS = 4, 10
# Token windows that a text with many telling words gives to training at most, spread over it.
TRAINING_WINDOWS = 16


def features(word: str) -> list[str]:
    return ["=" + word] + [word[:k] for k in PREFIXES if len(word) > k]


def telling_features(texts: list[str], toxic: list[bool], lift: float = 12.0) -> set[str]:
    """Features at least ``lift`` times as common in toxic documents as in the others."""
    seen, plain = Counter(), Counter()
    bad = [t for t, y in zip(texts, toxic) if y]
    good = [t for t, y in zip(texts, toxic) if not y]
    for text in bad:
        seen.update({f for w in set(WORD.findall(text.lower())) for f in features(w)})
    low, high = LEAST_DOCUMENTS
    least = min(max(0.02 * len(bad), low), high)
    seen = {f: n for f, n in seen.items() if n >= least}
    for text in good:
        plain.update({f for w in set(WORD.findall(text.lower())) for f in features(w) if f in seen})
    return {f for f, n in seen.items() if n / len(bad) > lift * (plain[f] + 0.5) / (len(good) + 1)}


def labelled_tokens(texts: list[str], toxic: list[bool], telling: set[str],
                    reach: int = 8, most: int = TRAINING_WINDOWS) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Token windows for training: feature ids (0: none) and labels (-1: beyond the text).

    A word with a telling feature is toxic in a toxic document and plain elsewhere.
    Every text with words gives windows; one with many telling words gives up to ``most``, spread over it.
    """
    names = {f: i for i, f in enumerate(sorted(telling), 1)}
    width = 2 * reach + 1
    rows, marks = [], []
    for text, label in zip(texts, toxic):
        ids = [[names[f] for f in features(w) if f in names] for w in WORD.findall(text.lower())]
        centres = [i for i, x in enumerate(ids) if x] or [len(ids) // 2] * bool(ids)
        for at in centres[:: -(-len(centres) // most) or 1]:
            row = np.zeros((width, 1 + len(PREFIXES)), dtype=np.int32)
            mark = np.full(width, -1)
            for k, found in enumerate(ids[max(0, at - reach) : at + reach + 1]):
                row[k, : len(found)] = found
                mark[k] = bool(found) and label
            rows.append(row)
            marks.append(mark)
    if not rows:
        return np.zeros((0, width, 1 + len(PREFIXES)), np.int32), np.zeros((0, width), int), sorted(telling)
    return np.stack(rows), np.stack(marks), sorted(telling)


def _softlog(x: np.ndarray) -> np.ndarray:
    return np.logaddexp.reduce(x, axis=-1)


class ToxicTagger:
    """A trained tagger; small enough to travel with every task."""

    def __init__(self) -> None:
        self.weights: dict[str, float] = {}
        self.bias = -4.0
        self.moves = np.zeros((2, 2))
        self.calibration = np.array([-3.0, 1.0, 1.0])

    def fit(self, texts: Iterable[str], toxic: Iterable[bool]) -> ToxicTagger:
        texts, toxic = list(texts), list(toxic)
        if any(toxic):
            self._fit_chain(*labelled_tokens(texts, toxic, telling_features(texts, toxic)))
        if texts:
            self._fit_calibration(np.array([self._summary(self.marginals(t)[1]) for t in texts]),
                                  np.array(toxic, dtype=float))
        return self

    def _fit_chain(self, ids: np.ndarray, marks: np.ndarray, names: list[str], rounds: int = 100) -> None:
        """Maximise the regularised likelihood of the labelled windows (Adam, full batch)."""
        if not len(ids):
            return
        n, width = marks.shape
        inside = marks >= 0
        theta = np.zeros(len(names) + 1 + 1 + 4)
        theta[-5] = self.bias
        first, second = np.zeros_like(theta), np.zeros_like(theta)
        gold = np.zeros_like(theta)
        hot = inside & (marks == 1)
        np.add.at(gold, ids[hot].ravel(), 1.0)
        gold[-5] = hot.sum()
        both = inside[:, 1:] & inside[:, :-1]
        np.add.at(gold, len(names) + 2 + 2 * np.maximum(marks[:, :-1], 0)[both] + marks[:, 1:][both], 1.0)
        for step in range(1, rounds + 1):
            words, bias, moves = theta[: len(names) + 1].copy(), theta[-5], theta[-4:].reshape(2, 2)
            words[0] = 0
            emit = np.zeros((n, width, 2))
            emit[..., 1] = words[ids].sum(axis=2) + bias
            emit[~inside] = 0
            ahead, behind = np.zeros((n, width, 2)), np.zeros((n, width, 2))
            ahead[:, 0] = emit[:, 0]
            for t in range(1, width):
                go = _softlog((ahead[:, t - 1, :, None] + moves).transpose(0, 2, 1)) + emit[:, t]
                ahead[:, t] = np.where(inside[:, t, None], go, ahead[:, t - 1])
            for t in range(width - 2, -1, -1):
                back = _softlog(moves + (emit[:, t + 1] + behind[:, t + 1])[:, None, :])
                behind[:, t] = np.where(inside[:, t + 1, None], back, 0)
            total = _softlog(ahead[:, -1])[:, None]
            chance = np.exp(ahead[..., 1] + behind[..., 1] - total) * inside
            expected = np.zeros_like(theta)
            np.add.at(expected, ids.reshape(n * width, -1), chance.reshape(-1, 1))
            expected[-5] = chance.sum()
            joint = np.exp(ahead[:, :-1, :, None] + moves + (emit + behind)[:, 1:, None, :] - total[..., None, None])
            expected[-4:] = (joint * both[..., None, None]).sum(axis=(0, 1)).ravel()
            slope = gold - expected - 0.5 * theta
            slope[0] = 0
            first = 0.9 * first + 0.1 * slope
            second = 0.999 * second + 0.001 * slope**2
            theta += 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        self.weights = {f: float(theta[i]) for i, f in enumerate(names, 1)}
        self.bias, self.moves = float(theta[-5]), theta[-4:].reshape(2, 2)

    def _fit_calibration(self, x: np.ndarray, y: np.ndarray) -> None:
        """Logistic regression of the document label on what the marginals sum up to (Newton steps)."""
        x = np.column_stack([np.ones(len(x)), x])
        beta = np.zeros(x.shape[1])
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
            beta += np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 0.1 * np.eye(len(beta)),
                                    x.T @ (y - p) - 0.1 * beta)
        self.calibration = beta

    @staticmethod
    def _summary(chances: np.ndarray) -> tuple[float, float]:
        return (float(np.log1p(chances.sum())), float(chances.max())) if len(chances) else (0.0, 0.0)

    def prepare(self) -> None:
        """Build what scoring looks up again and again."""
        stems = sorted({f.lstrip("=") for f in self.weights if f[:1] != "=" or not any(
            f[1 : 1 + k] in self.weights for k in PREFIXES)})
        self._find = ahocorasick.Automaton()
        for stem in stems:
            self._find.add_word(stem, len(stem))
        self._find.make_automaton()
        step = np.exp(self.moves) * np.array([1.0, np.exp(self.bias)])
        step /= np.abs(np.linalg.eigvals(step)).max()
        # Scaled powers no longer change after a few hundred steps.
        self._stretch = lru_cache(maxsize=None)(lambda n: np.linalg.matrix_power(step, n))

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k[0] != "_"}

    def marginals(self, text: str) -> tuple[list[tuple[int, int]], np.ndarray]:
        """Offsets (code points) of the words with a learned feature, and each one's chance of being toxic."""
        if not hasattr(self, "_find"):
            self.prepare()
        lowered = text.lower()
        if len(lowered) != len(text):
            lowered = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
        found, done = [], 0
        hits = sorted({last + 1 - size for last, size in self._find.iter(lowered)}) if len(self._find) else []
        for start in hits:
            if start < done or start and WORD.match(lowered[start - 1]):
                continue
            word = WORD.match(lowered, start)[0]
            done = start + len(word)
            score = sum(self.weights.get(f, 0.0) for f in features(word))
            if score:
                found.append((start, done, score))
        if not found:
            return [], np.zeros(0)
        edges = [0, *(x for s, e, _ in found for x in (s, e)), len(lowered)]
        gaps = [sum(1 for _ in WORD.finditer(lowered, a, b)) for a, b in zip(edges[::2], edges[1::2])]
        emit = np.array([[1.0, np.exp(min(self.bias + s, 50.0))] for _, _, s in found])
        move = np.exp(self.moves)
        stay = np.array([1.0, np.exp(self.bias)])
        ahead, now = [], None
        for gap, e in zip(gaps, emit):
            if now is None:
                now = e if not gap else (stay @ self._stretch(min(gap, 500) - 1) @ move) * e
            else:
                now = (now @ self._stretch(min(gap, 500)) @ move) * e
            now = now / now.sum()
            ahead.append(now)
        after, chances = np.ones(2), []
        for gap, e, front in zip(gaps[:0:-1], emit[::-1], ahead[::-1]):
            after = self._stretch(min(gap, 500)) @ after
            both = front * after
            chances.append(both[1] / both.sum())
            after = move @ (e * after)
            after = after / after.sum()
        return [(s, e) for s, e, _ in found], np.array(chances[::-1])

    def score(self, text: str | None) -> tuple[float, list[tuple[int, int]]]:
        """Chance that the document is toxic, and its offending spans; an empty text has the base chance."""
        spans, chances = self.marginals(text or "")
        z = self.calibration @ np.array([1.0, *self._summary(chances)])
        return float(1 / (1 + np.exp(-z))), [s for s, p in zip(spans, chances) if p >= 0.5]


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> ToxicTagger:
    """Fit a tagger on ``docs(doc_id, text)`` and up to ``most`` rows of ``labels(doc_id, toxic)``.

    The labels with the smallest id hashes are drawn before their texts are looked up,
    and each distinct text is used once, in both the chain and the calibration. Rows without a text or label are skipped;
    without any rows the scores are constant.
    """
    drawn = (labels.where("toxic IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "toxic").limit(most))
    rows = docs.where("text IS NOT NULL").select("doc_id", "text").join(drawn, "doc_id").select("text", "toxic").toArrow()
    texts = dict(sorted(zip(rows["text"].to_pylist(), rows["toxic"].to_pylist())))
    return ToxicTagger().fit(texts, [y == 1 for y in texts.values()])


def score_documents(docs: DataFrame, tagger: ToxicTagger) -> DataFrame:
    """All columns of ``docs`` with ``toxic_score`` (double) and ``toxic_spans`` (start, end in code points).

    The whole text is read; a null text counts as empty. Columns of those names are replaced.
    """
    kept = docs.drop("toxic_score", "toxic_spans")
    at = kept.columns.index("text")
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [tagger.score(text.as_py()) for text in batch.column(at)]
            spans = [[{"start": s, "end": e} for s, e in x] for _, x in found]
            yield pa.record_batch(
                [*batch.columns, pa.array([s for s, _ in found], pa.float64()), pa.array(spans, kind)],
                names=[*batch.schema.names, "toxic_score", "toxic_spans"])

    added = StructType.fromDDL("toxic_score double, toxic_spans array<struct<start:int,end:int>>")
    return kept.mapInArrow(run, StructType([*kept.schema.fields, *added.fields]))


def toxicity_scores(spark, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    tagger = train(docs, labels.where(~held_out))
    found = score_documents(docs, tagger)
    return found.select("doc_id", held_out.alias("held_out"), F.col("toxic_score").alias("score"),
                        (F.col("toxic_score") >= 0.5).cast("int").alias("predicted"),
                        F.col("toxic_spans").alias("spans"))
