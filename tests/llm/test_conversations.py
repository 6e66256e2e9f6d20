"""Conversation repair and prefix trie against brute force, on chat turns made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from itertools import product

from plateledger.llm import conversation_repair as R
from plateledger.llm.conversation_trie import conversation_trie
from plateledger.llm.turns import sha256_of_lists

TURNS = "conv_id long, turn long, role string, text string"


def brute_trie(convs: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in convs.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].add(node)
    leaves, saved, out = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[x] for x in children[node]) or 1
        size = len(node[-1][1].encode()) if node else 0
        saved[node] = sum(saved[x] for x in children[node]) + (len(members[node]) - 1) * size
        ends = ",".join(str(c) for c in sorted(members[node]) if len(convs[c]) == len(node))
        out.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                 len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return out


def test_trie_equals_brute_force_for_every_block_size(spark):
    rng = random.Random(3)
    convs = {i: [(rng.choice("ua"), rng.choice(["é", "xx", ""])) for _ in range(rng.choice([0, 1, 2, 3, 5, 9]))] for i in range(60)}
    convs |= {i: [("u", "same")] * 6 for i in range(100, 400)}
    convs |= {i: [("u", "same")] * 5 + [("a", str(i))] for i in range(400, 460)}
    rows = [(c, 10 * n, role, text or None, "extra") for c, turns in convs.items() for n, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows + [(None, 1, "u", "no id", "extra")], TURNS + ", depth string").repartition(5)
    ids = spark.createDataFrame([(c,) for c in convs] * 2, "conv_id long")
    for block in (1, 3):
        assert {tuple(r) for r in conversation_trie(turns, ids, block).collect()} == brute_trie(convs)


def test_trie_of_nothing_and_of_turnless_conversations(spark):
    none = spark.createDataFrame([], TURNS)
    assert conversation_trie(none).collect() == []
    found = conversation_trie(none, spark.createDataFrame([(7,), (12,)], "conv_id long")).collect()
    assert [tuple(r) for r in found] == [(7, 0, None, 2, 0, 1, 0, hashlib.sha256(b"7,12").hexdigest())]


def brute_repair(turns: list[str]) -> tuple[int, str]:
    """Every way to edit the turns with up to two insertions at each place."""
    best = (999, "")
    gaps = ["", "I", "II"]
    options = ["D" if fault in "bd" else "DKR" for _, fault in turns]
    for letters in product(*options):
        for inserts in product(gaps, repeat=len(turns) + 1):
            audit = inserts[0] + "".join(x + g for x, g in zip(letters, inserts[1:]))
            cost = sum({"D": 4, "K": 0, "R": 3, "I": 3}[x] for x in audit)
            cost += sum(3 for x, (_, fault) in zip(letters, turns) if x != "D" and fault == "t")
            if (cost, audit) >= best:
                continue
            shape, kept = "", iter(zip(letters, turns))
            for x in audit:
                role = next(kept)[1][0] if x != "I" else ""
                shape += "" if x == "D" else role if x == "K" else "."
            if any(re.fullmatch("(s?(ua)+)?", shape.translate({46: None}) if "." not in shape else "".join(
                    next(fill) if c == "." else c for c in shape)) for fill in map(iter, product("ua", repeat=shape.count(".")))):
                best = (cost, audit)
    return best


def test_edits_equal_brute_force():
    rng = random.Random(5)
    for n in (0, 1, 2, 3, 3, 3, 4, 4):
        for _ in range(6):
            turns = [rng.choice("suax") + rng.choice("---btd") for _ in range(n)]
            assert R.cheapest_edits(turns) == brute_repair(turns), turns


def test_a_very_long_conversation_is_searched_in_proportion():
    cost, audit = R.cheapest_edits(["u-", "a-", "a-", "ub"] * 25_000)
    assert (cost, audit) == (25_000 * 7, "KKIKD" * 25_000)


def test_faults_and_repaired_turns(spark):
    rows = [(1, None, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 1, "user", "Why?"), (1, 4, "assistant", "Because \n"),
            (2, 1, "assistant", " \t"), (3, 5, None, "Hello."), (3, None, "assistant", None), (None, 1, "user", "x")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], TURNS + ", place string")
    report, repaired = R.repair_conversations(turns)
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    assert {r.conv_id: (*[r[c] for c in counts], r.audit) for r in report.collect()} == {
        1: (2, 0, 1, 1, 1, 7, "KKDK"), 2: (0, 1, 0, 0, 0, 4, "D"), 3: (0, 1, 0, 0, 1, 8, "DD")}
    assert sorted(tuple(r) for r in repaired.collect()) == [
        (1, 1, "system", "Be brief."), (1, 2, "user", "Why?"), (1, 3, "assistant", "Because \n")]
    assert [x.count() for x in R.repair_conversations(turns.where("false"))] == [0, 0]


def test_lists_are_hashed_in_order(spark):
    rows = spark.range(5000).selectExpr("id % 3 AS k", "id", "string(id) AS piece").repartition(7)
    found = {r.k: r.sha for r in sha256_of_lists(rows, ["k"], "id", ";", "sha").collect()}
    assert found == {k: hashlib.sha256(";".join(map(str, range(k, 5000, 3))).encode()).hexdigest() for k in range(3)}
