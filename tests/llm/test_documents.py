"""Operators on documents against brute-force versions, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest
import xxhash

from plateledger.llm.components import components
from plateledger.llm.decontamination import contaminated
from plateledger.llm.mixing import mix
from plateledger.llm.secrets import find_secrets, labelled_strings, markov_ratio, redacted
from plateledger.llm.simhash import fingerprint, near_duplicates
from plateledger.llm.substring_dedup import remove_repeated_passages
from plateledger.llm.suffix_dedup import remove_repeated_strings
from plateledger.llm.toxicity import ToxicTagger, score_documents, train

WORDS = ["river", "stone", "Ödland", "cloud,", "maple", "türe", "quick", "lamp", "fern", "glass", "北京", "oak"]
DOCS = "doc_id long, text string"


def made_up_texts(seed: int, count: int = 40) -> list[tuple[int, str | None]]:
    """Random texts with copies, shared passages, repeats, and the odd cases."""
    rng = random.Random(seed)
    passage = " ".join(rng.choices(WORDS, k=30))
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(1, 120))) for _ in range(count)]
    texts = [t + "\n" + passage + " end" if i % 5 == 0 else t for i, t in enumerate(texts)]
    texts += [texts[3], texts[5] + " more", None, "", "   ", "a" * 500, "a" * 900, "x y z", "lamp " * 3000]
    rng.shuffle(texts)
    return list(enumerate(texts))


def covered(rows, length, units):
    """Which units an earlier document covers, by comparing every window."""
    first, out = {}, {}
    for doc, text in sorted(rows):
        seq = units(text or "")
        mark = [False] * len(seq)
        for i in range(len(seq) - length + 1):
            window = tuple(seq[i : i + length])
            if first.setdefault(window, doc) < doc:
                mark[i : i + length] = [True] * length
        out[doc] = (seq, mark)
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_passages_match_brute_force(spark, seed):
    rows = made_up_texts(seed)
    want = covered(rows, 20, lambda t: re.findall(r"[^\x20\x09-\x0D]+", t))
    got = {r.doc_id: r for r in remove_repeated_passages(spark.createDataFrame(rows, DOCS), 20).collect()}
    for doc, (words, mark) in want.items():
        assert got[doc].kept_text == " ".join(w for w, m in zip(words, mark) if not m)
        assert (got[doc].n_words, got[doc].n_removed) == (len(words), sum(mark))
        assert [i for a, b in got[doc].removed for i in range(a, b)] == [i for i, m in enumerate(mark) if m]


def test_byte_strings_match_brute_force(spark):
    rows = made_up_texts(3)
    want = covered(rows, 50, lambda t: t.encode())
    for row in remove_repeated_strings(spark.createDataFrame(rows, DOCS), 50).collect():
        data, mark = want[row.doc_id]
        assert bytes(row.kept) == bytes(c for c, m in zip(data, mark) if not m)
        assert (row.n_bytes, row.n_removed) == (len(data), sum(mark))


def test_repeated_rows_are_one_document(spark):
    text = " ".join(map(str, range(60)))
    found = remove_repeated_passages(spark.createDataFrame([(1, text), (1, text), (None, text)], DOCS), 50).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in found) == [(0, 60), (1, 0), (1, 0)]
    assert remove_repeated_passages(spark.createDataFrame([], DOCS)).count() == 0


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    parts = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def test_near_duplicate_groups_match_all_pairs(spark):
    rows = made_up_texts(4)
    # A crowd of close variants: one long text with one word changed.
    base = [f"w{i % 97}" for i in range(900)]
    rows += [(1000 + i, " ".join([*base[:i], f"new{i}", *base[i + 1 :]])) for i in range(120)]
    marks = {d: plain_fingerprint(t) for d, t in rows}
    assert all(fingerprint(t, 3) == marks[d] for d, t in rows)
    group = {d: d for d in marks}
    changed = True
    while changed:
        changed = False
        for a in marks:
            low = min(group[b] for b in marks if (marks[a] ^ marks[b]).bit_count() <= 2)
            changed |= low < group[a]
            group[a] = min(group[a], low)
    got = near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: r.component_id for r in got} == group


def test_components_of_a_chain_a_star_and_loops(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (5, 4), (None, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 140)}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(5)
    plain = ["table", "green", "water", "paper", "street", "window", "garden", "silver"]
    texts = [" ".join(rng.choices(plain, k=60)) for _ in range(300)]
    toxic = [i % 4 == 0 for i in range(300)]
    # Made-up offensive stems with endings that vary.
    texts = [t + " " + " ".join(rng.choice(["grobnak", "snurfle"]) + rng.choice(["", "s", "ing", "ed"]) for _ in range(3)) if y else t
             for t, y in zip(texts, toxic)]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    tagger = train(docs, spark.createDataFrame([(i, int(y)) for i, y in enumerate(toxic) if i < 200], "doc_id long, toxic int"))
    for row in score_documents(docs.where("doc_id >= 200"), tagger).collect():
        assert (row.toxic_score >= 0.5) == toxic[row.doc_id]
        assert {row.text[s:e][:7] for s, e in row.toxic_spans} == ({"grobnak", "snurfle"} & {w[:7] for w in row.text.split()})
    odd = spark.createDataFrame([(1, None, "x"), (2, "", "y"), (3, "İ grobnak", "z")], "doc_id long, text string, toxic_score string")
    assert [r.toxic_score < 0.5 for r in score_documents(odd, tagger).orderBy("doc_id").limit(2).collect()] == [True, True]
    unlabelled = train(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert score_documents(odd, unlabelled).count() == 3


def test_toxicity_learns_from_every_labelled_text():
    # Made-up offensive words; the second is only in texts that sort last.
    texts = [f"a{i} table water grobnak paper" if i % 10 == 0 else f"a{i} table water paper" for i in range(4500)]
    texts += [f"я{i} стол вода хмырбак бумага" for i in range(60)]
    tagger = ToxicTagger().fit(texts, ["grobnak" in t or "хмырбак" in t for t in texts])
    for word in ("grobnak", "хмырбак"):
        score, spans = tagger.score(f"water {word} paper")
        assert score >= 0.5 and spans == [(6, 13)]


def test_benchmark_items_are_found_whole_only(spark):
    items = [(1, "What colour is the quiet harbour at dawn today? It is a pale and even silver."), (2, "One two three four five six seven."),
             (3, None), (2, "Another item with the same number and quite different words in it.")]
    filler = " ".join(f"f{i}" for i in range(400))
    docs = [(1, f"{filler} {items[0][1].upper()} {filler}"), (2, f"{filler} what colour is the quiet harbour at dawn today {filler}"),
            (3, None), (4, ""), (5, "one, two, three: four five six seven"), (6, filler), (7, items[3][1])]
    got = contaminated(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(1, 1), (5, 2), (7, 2)]


def test_secret_positions_and_masking(spark):
    # Keys and passwords made up for the test.
    key, digest = "AKIA" + "Q7ZP" * 5, hashlib.sha256(b"made up").hexdigest()
    loose = "q8Zr-T2xV9_kLw3/Bn6YpJ4sHd"
    texts = [f"😀 {key} and Password = \"hunter-22\" token:ab secret=token: abcdefgh", f"{digest}", None, "", f"see {loose} there",
             "an_ordinary_identifier_of_some_length"]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    rng = random.Random(6)
    chars = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
    samples = [("".join(rng.choices(chars, k=40)), True) for _ in range(300)] + [("_".join(rng.choices(
        ["some", "ordinary", "identifier", "length", "value", "count", "of", "an"], k=5)), False) for _ in range(300)]
    ratio = markov_ratio(spark.createDataFrame(samples, "sample string, secret boolean"))
    found = find_secrets(docs, ratio)
    spans = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.secrets] for r in found.collect()}
    assert spans[0] == [("access", key), ("assign", 'Password = "hunter-22')]
    assert spans[1] == [("hex", digest)] and spans[2] == spans[3] == spans[5] == []
    assert spans[4] == [("random", loose)]
    masked = {r.doc_id: r.t for r in found.select("doc_id", redacted(found.text, found.secrets).alias("t")).collect()}
    assert masked[1] == "[secret]" and masked[4] == "see [secret] there" and masked[2] is None and masked[5] == texts[5]
    assert labelled_strings(docs).where("secret").count() == 2


def test_rates_reach_the_targets(spark):
    rng = random.Random(7)
    kinds = {"code": ["def", "return", "import", "class"], "prose": ["river", "evening", "letter", "silence"]}
    rows = [(i, " ".join(rng.choices(kinds[k], k=rng.randint(5, 80))), k) for i in range(200) for k in [rng.choice(["code", "prose", "prose"])]]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, "")], DOCS)
    labelled = spark.createDataFrame(rows[:80] + [(5, None, "code"), (6, "x", None)], DOCS + ", domain string")
    found = mix(docs, labelled, {"code": 0.6, "prose": 0.4}).collect()
    total, sums = sum(r.n_tokens for r in found), defaultdict(float)
    for r in found:
        assert r.rate >= 0
        for domain, share in r.shares.items():
            sums[domain] += r.rate * r.n_tokens * share / total
    assert sums["code"] == pytest.approx(0.6, abs=1e-3) and sums["prose"] == pytest.approx(0.4, abs=1e-3)
    assert [r.rate for r in mix(docs, labelled.limit(0), {}).limit(3).collect()] == [1.0] * 3
