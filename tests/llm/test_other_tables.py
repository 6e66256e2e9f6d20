"""Operators on vectors, pages and conversations, on rows made up for the tests."""

from __future__ import annotations

import json

import numpy as np

from plateledger.llm.embeddings import compare_block, link_vectors
from plateledger.llm.extraction import extract_text, main_text
from plateledger.llm.tool_calls import chat_records


def test_vector_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr("plateledger.llm.embeddings.CELL_ROWS", 60)
    monkeypatch.setattr("plateledger.llm.embeddings.BLOCK_ROWS", 25)
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(12, 6))
    vectors = [(centres[i % 12] + rng.normal(scale=0.12, size=6)).tolist() for i in range(400)]
    vectors[7], vectors[9] = vectors[3], [2 * x for x in vectors[3]]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)]
    rows += [(500, None, 1), (501, [], 1), (502, [0.0] * 6, 1), (503, [float("nan")] * 6, 1), (504, [1.0, None], 1),
             (505, vectors[0], None), (506, [1.0, 2.0], 0), (507, [1.0, 2.0], 0)]
    links = {i: set() for i, _, _ in rows}
    for label in (0, 1):
        ids = [i for i in range(400) if i % 2 == label]
        unit = np.array([vectors[i] for i in ids])
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        for a, b in np.argwhere(unit @ unit.T >= 0.98):
            if a != b:
                links[ids[a]].add(ids[b])
    links[506], links[507] = {507}, {506}
    group = {i: i for i in links}
    for _ in range(len(links)):
        new = {i: min([group[i], *(group[j] for j in near)]) for i, near in links.items()}
        if new == group:
            break
        group = new
    got = link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {i: (len(links[i]), group[i]) for i in links}
    assert link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
    assert callable(compare_block)


PAGE = """<html><head><title>T</title><script>var a="</p><article>no</article>";</script></head><body>
<header>Site</header><nav><a href="/x">Menu</a></nav><div class="ad box">Buy</div>
<article><h1>Head &amp; {text}</h1><p>One <b>bo</b>ld   line<br>next<p>{text}</p><div class="tip">Read our guide</div>
<form>Mail <input name=m></form><div id="comments"><p>First!</p></div></article><footer>End</footer>"""


def test_page_text_without_boilerplate(spark):
    pages = [(i, f"https://Site.example/{i}", PAGE.replace("{text}", f"Story {i}")) for i in range(8)]
    pages += [(20, None, "<p>plain &lt;text&gt;"), (21, "https://b.example/", None), (22, "no url", ""), (23, "https://c.example/", "a < b <!-- x")]
    got = {r.page_id: r.main_text for r in extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    for i in range(8):
        assert got[i] == f"Head & Story {i} One bold line next Story {i}"
    assert (got[20], got[21], got[22], got[23]) == ("plain <text>", "", "", "a < b <!-- x")
    assert main_text(PAGE).endswith("Read our guide")


def test_wrappers_of_the_article_are_kept():
    story, menu = "A long story about a river and a bridge.", '<div class="menu">Home</div>'
    for page in (f'<body class="no-sidebar">{menu}<p>{story}</body>', f'<div class="content has-sidebar">{menu}<article>{story}</article></div>',
                 f'<div class="widget">{menu}<main>{story}</main></div>', f'<form id="form1">{menu}<p>{story}</form>',
                 f'<p>{story}<div class="related"><article>Next</article></div><div id="ad-2">Buy</div>'):
        assert main_text(page) == story


def test_calls_are_linked_ordered_and_checked(spark):
    # Chat turns made up for the test.
    messages = spark.createDataFrame([(1, 0, "user", "How warm is it?"), (1, 1, None, None)], "conv_id long, turn long, role string, text string")
    calls = spark.createDataFrame([
        (1, 1, "a", "find", '{"place": "Oslo", "days": 2}', []), (1, 1, "a", "find", '{"place": "Oslo", "days": 2}', []),
        (1, 1, "b", "find", '{"days": "two", "x": 1}', ["a", "gone"]), (1, 2, "c", "find", "not json", ["d"]),
        (1, 2, "d", "other", "{}", ["c"]), (2, 1, "a", "find", None, None)],
        "conv_id long, turn long, call_id string, name string, arguments string, needs array<string>")
    results = spark.createDataFrame([(1, "a", 2, "7 degrees"), (1, "a", 2, "7 degrees"), (1, "a", 3, "again"), (9, "z", 1, "lost")],
                                    "conv_id long, call_id string, turn long, content string")
    schemas = spark.createDataFrame([("find", "place", "string", True), ("find", "days", "integer", False)],
                                    "name string, parameter string, type string, required boolean")
    rows = chat_records(messages, calls, results, schemas).collect()
    called = {(r.conv_id, r.call_id): r for r in rows if r.kind == "call"}
    assert len(called) == sum(r.kind == "call" for r in rows) == 5
    assert called[1, "a"].record == '{"arguments":{"days":2,"place":"Oslo"},"id":"a","name":"find","result":"7 degrees"}'
    assert [called[1, k].step for k in "abcd"] == [0, 1, None, None]
    assert called[1, "a"].errors == []
    assert called[1, "b"].errors == ["days is not integer", "missing place", "unknown x"]
    assert called[1, "c"].errors[0] == "arguments are not a JSON object"
    assert called[1, "d"].errors[0] == "unknown tool"
    assert sorted(json.loads(r.record)["content"] for r in rows if r.kind == "unclaimed") == ["7 degrees", "again", "lost"]
    assert sum(r.kind == "message" for r in rows) == 2
