"""Language identification: the parse against a search by hand, and whole predictions on made-up text."""

from __future__ import annotations

import random
from math import log2

import numpy as np
import pyarrow as pa

from plateledger.llm import languages as L

SYLLABLES = {"aa": ["tion", "the", "ing", "wh", "er"], "bb": ["ción", "que", "ñe", "os", "la"], "cc": ["сто", "при", "ение", "ва", "не"]}


def text(lang: str, words: int, seed: int) -> str:
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def bits_by_hand(sample: bytes, data: bytes) -> float:
    """Longest phrases of the sample, each at log2(size / occurrences) bits."""
    total = 0.0
    while data:
        size = 0
        while size < len(data) and data[: size + 1] in sample:
            size += 1
        found = sum(sample[i:].startswith(data[:size]) for i in range(len(sample)))
        total += log2((len(sample) + 1) / found) if size else log2(len(sample) + 1) + 8
        data = data[max(size, 1):]
    return total


def test_phrases_and_bits_equal_a_search_by_hand():
    rng = random.Random(1)
    for size in (1, 2, 30, 200):
        sample = bytes(rng.choices(b"abc ", k=size))
        pieces = sorted((bytes(rng.choices(b"abcd ", k=rng.randint(0, 40))) for _ in range(30)), key=len, reverse=True)
        sizes = np.array([len(p) for p in pieces])
        data = np.frombuffer(b"".join(pieces) or b"\0", dtype=np.uint8)
        found = L.SuffixAutomaton(sample).parse(data, np.cumsum(sizes) - sizes, sizes)
        np.testing.assert_allclose(found, [bits_by_hand(sample, p) for p in pieces])


def test_texts_get_their_language_whatever_their_length(spark):
    rows = [(i, text(lang, n, i), lang, "x") for i, (lang, n) in enumerate(
        (lang, n) for lang in SYLLABLES for n in (2, 5, 30, 30, 30, 200, 200, 20_000))]
    quoted = text("aa", 300, 7) + " " + text("bb", 100, 7)
    odd = [(100, None, "aa", "x"), (101, "", "aa", "x"), (102, "12 + 3!", "bb", "x"), (103, text("bb", 40, 3), None, "x"),
           (None, text("cc", 40, 3), None, None), (104, quoted, None, "x"), (104, quoted, None, "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, lang_pred string")
    found = L.identify(docs, L.learn(docs)).collect()
    assert len(found) == len(rows) + len(odd)
    by_id = {r.doc_id: r for r in found}
    assert [by_id[i].lang_pred for i, *_ in rows] == [r[2] for r in rows]
    assert [by_id[i].lang_pred for i in (100, 101, 102, 103, None, 104)] == ["und", "und", "und", "bb", "cc", "aa"]
    assert by_id[100].lang_score == 0 and by_id[0].lang_score > 0.9 and 0.6 < by_id[104].lang_score < 0.9
    assert all(0 <= r.lang_score <= 1 for r in found)


def test_the_sample_is_bounded_and_may_be_missing(spark):
    docs = spark.createDataFrame([(i, text("aa", 500, i), "aa") for i in range(40)], "doc_id long, text string, lang string")
    assert len(L.learn(docs, texts=5, chars=100)["aa"]) <= 5 * 101
    assert L.learn(docs.where("false")) == {}
    assert {r.lang_pred for r in L.identify(docs, {}).collect()} == {"und"}
    assert L.identify(docs.where("false"), L.learn(docs)).collect() == []


def test_letters_are_lower_cased_and_joined():
    assert L.letters(pa.array(["  Été, 3x\nIci!", None, "--"])).to_pylist() == ["été x ici", "", ""]


def test_document_languages_of_held_out_texts(spark, data_dir):
    found = L.document_languages(spark, f"{data_dir}/sf0.01")
    truth = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang")
    rows = found.where("held_out").join(truth, "doc_id").collect()
    assert len(rows) > 100 and sum(r.lang == r.lang_pred for r in rows) >= 0.98 * len(rows)
