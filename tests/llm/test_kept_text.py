"""Cleaning steps leave ordinary text alone and do not depend on the size of their input.

Pages, credentials and offending words are made up for the tests.
"""

from __future__ import annotations

import random

import corpus_pipeline
from plateledger.llm import decontamination
from plateledger.llm.extraction import extract_text, main_text
from plateledger.llm.mixing import mix
from plateledger.llm.secrets import find_secrets, labelled_strings, markov_ratio
from plateledger.llm.toxicity import ToxicTagger

ORDINARY = ["https://www.example.com/articles/2024/06/15/story-title-here", "/usr/lib/python3/dist-packages/numpy",
            "version-2-0-release-notes-2023", "+49-0123-4567-8901-2345", "2024-06-15_2024-07-15_report", "20240615123456789012345"]


def token(size: int, seed: int) -> str:
    return "".join(random.Random(seed).choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=size))


def test_addresses_paths_dates_and_numbers_are_no_secrets(spark, data_dir):
    ratio = markov_ratio(labelled_strings(spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")))
    texts = [f"see {x} there" for x in ORDINARY] + [f"key {token(40, i)} end" for i in range(20)]
    found = find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ratio).collect()
    hits = {r.doc_id: [(s.kind, s.start) for s in r.secrets] for r in found}
    assert [hits[i] for i in range(len(ORDINARY))] == [[]] * len(ORDINARY)
    assert sum(hits[i] == [("random", 4)] for i in range(len(ORDINARY), len(texts))) >= 19


def test_recipes_keep_their_headings(spark):
    def page(i: int) -> str:
        return (f"<body class='no-sidebar'><nav>Home</nav><article><h1>Soup {i}</h1><h2>Ingredients</h2><p>Water {i}</p>"
                f"<h2>Method</h2><p>Boil {i} times</p><div class='more'>Read more</div></article></body>")

    pages = spark.createDataFrame([(i, f"https://cook.example/{i}", page(i)) for i in range(8)], "page_id long, url string, html string")
    assert {r.page_id: r.main_text for r in extract_text(pages).collect()} == {
        i: f"Soup {i} Ingredients Water {i} Method Boil {i} times" for i in range(8)}


def test_class_names_say_what_is_not_the_article():
    for name in ("comment-list", "user-comments", "site-nav", "main-menu", "cookie-notice", "share-buttons", "CookieBanner", "ads2"):
        assert main_text(f"<div class='content has-sidebar'><p>Story</p></div><div class='{name}'><p>Other</p></div>") == "Story"
    long = "<p>I think so too.</p>" * 50
    assert main_text(f"<div class='post'><p>Story</p></div><div class='comments'>{long}</div>") == "Story"
    assert main_text(f"<div class='comments'><article>{long}</article></div><article>Story</article>") == "Story"


def test_a_rare_toxic_word_is_known_with_few_and_many_labels():
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(300)]

    def text(*more: str) -> str:
        return " ".join(rng.sample(words, 20) + list(more))

    for toxic in (300, 1500):
        bad = [text("zzgrim") for _ in range(20)] + [text("vyleword") for _ in range(toxic - 20)]
        good = [text() for _ in range(2 * toxic)]
        tagger = ToxicTagger().fit(bad + good, [True] * len(bad) + [False] * len(good))
        assert tagger.score(text("zzgrim"))[0] > 0.5 > tagger.score(text())[0]


def test_a_benchmark_in_slices_gives_the_hits_and_scores_of_one_index(spark, monkeypatch):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(80)]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(14, 30))) + "? " + " ".join(rng.choices(words, k=6)) + ".") for i in range(60)]
    docs = [(i, " ".join(rng.choices(words, k=40)) + " " + items[i][1].split(" ", i % 2)[-1] + " " + " ".join(rng.choices(words, k=40)))
            for i in range(40)]
    frames = [spark.createDataFrame(rows, f"{key} long, text string") for key, rows in (("doc_id", docs), ("item_id", items))]
    whole = sorted(decontamination.contaminated(*frames).collect())
    monkeypatch.setattr(decontamination, "ITEMS_AT_ONCE", 13)
    parts = sorted(decontamination.contaminated(*frames).collect())
    assert len(whole) >= 20 and [r[:2] for r in whole] == [r[:2] for r in parts]
    assert all(abs(a.score - b.score) < 1e-6 for a, b in zip(whole, parts))


def test_rates_come_with_all_columns_also_without_ids(spark):
    labelled = spark.createDataFrame([(i, f"fine words {i}" if i % 2 else f"bad stuff {i}", "good" if i % 2 else "poor") for i in range(40)],
                                     "doc_id long, text string, domain string")
    docs = spark.createDataFrame([(None, "fine words", "x"), (None, "bad stuff", "y"), (1, None, None)], "doc_id long, text string, features string")
    for labels in (labelled, labelled.where("false")):
        rows = mix(docs, labels, {"good": 0.5, "poor": 0.1}).collect()
        assert sorted((r.text or "", r.features or "") for r in rows) == [("", ""), ("bad stuff", "y"), ("fine words", "x")]
    assert mix(docs.where("false"), labelled, {"good": 1.0}).collect() == []


def test_the_pipeline_returns_the_cleaned_texts(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == [*docs.columns, "rate"]
    both = out.select("doc_id", "text", "rate").join(docs.select("doc_id", docs.text.alias("before")), "doc_id").collect()
    assert len(both) > 0.5 * docs.count() and all(r.rate >= 0 for r in both)
    assert all(r.text == r.before or "[secret]" in r.text for r in both)
