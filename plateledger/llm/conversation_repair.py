"""Finds faults in conversations and repairs them with the cheapest edits.

A sound conversation is empty, or has an optional system turn and then pairs of a
user and an assistant turn. Roles are told apart by their first letter. Turns can be
kept (K, free), given the other role (R, 3), deleted (D, 4) or inserted without text
(I, 3). Blank and repeated turns must go; a truncated turn that stays costs 3 more.

The edits come from a depth-first branch and bound over the turns. Of equally cheap
repairs, the one whose letters come first in the alphabet is taken.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateledger.llm.turns import joined, placed, text_key

SPACE = " \t\n\x0b\x0c\r"
RENAME = INSERT = TRUNCATED = 3
DELETE = 4
# What the conversation so far ends with: nothing, a system turn, a user turn, a whole pair.
EMPTY, SYSTEM, USER, PAIR = range(4)
# The role that the next turn must have, and what the conversation ends with then.
NEXT = {EMPTY: ("u", USER), SYSTEM: ("u", USER), USER: ("a", PAIR), PAIR: ("u", USER)}
ROLES = {"u": "user", "a": "assistant"}
LEGAL = {"su", "ua", "au"}


def _choices(role: str, fault: str, state: int) -> list[tuple[str, int, int]]:
    """(letter, cost, next state) of the edits that use up one turn, in the order of their letters."""
    found = [("D", DELETE, state)]
    if fault not in "bd":
        extra = TRUNCATED if fault == "t" else 0
        want, then = NEXT[state]
        if role == "s" and state == EMPTY:
            found.append(("K", extra, SYSTEM))
        found.append(("K", extra, then) if role == want else ("R", RENAME + extra, then))
    return found


def suffix_bounds(turns: list[str]) -> list[list[int]]:
    """Least cost of mending the turns from each place on, for every state that the search can be in."""
    bounds = [[0, 2 * INSERT, INSERT, 0]]
    for role, fault in reversed(turns):
        after = bounds[-1]
        row = [min(cost + after[then] for _, cost, then in _choices(role, fault, state)) for state in range(4)]
        for _ in range(2):
            row = [min(row[state], INSERT + row[NEXT[state][1]]) for state in range(4)]
        bounds.append(row)
    return bounds[::-1]


def cheapest_edits(turns: list[str]) -> tuple[int, str]:
    """(cost, letters) of the best repair of turns given as role letter and fault letter.

    Branches are taken in the order of their letters, so of two ways to the same place
    and state the later one is worse unless it is cheaper, and a later repair replaces
    the best known one only if it costs less.
    """
    bounds = suffix_bounds(turns)
    best, audit = bounds[0][EMPTY] + 1, ""
    reached: dict[tuple[int, int], int] = {}
    path: list[str] = []
    stack = [(0, EMPTY, 0, 0, "")]
    while stack:
        place, state, cost, depth, letter = stack.pop()
        if cost + bounds[place][state] >= best or reached.get((place, state), best) <= cost:
            continue
        reached[place, state] = cost
        del path[max(depth - 1, 0):]
        path.append(letter)
        if place == len(turns) and state in (EMPTY, PAIR):
            best, audit = cost, "".join(path)
            continue
        steps = [(letter, place + 1, then, price) for letter, price, then in (
            _choices(*turns[place], state) if place < len(turns) else [])]
        steps.append(("I", place, NEXT[state][1], INSERT))
        for letter, to, then, price in sorted(steps, reverse=True):
            stack.append((to, then, cost + price, len(path) + 1, letter))
    return best, audit


def repaired_roles(turns: list[str], audit: str) -> list[tuple[int | None, str | None]]:
    """(place of the turn or none if inserted, new role or none if kept) of each turn of the repaired conversation."""
    out, place, state = [], 0, EMPTY
    for letter in audit:
        place += letter != "I"
        if letter == "D":
            continue
        want, then = NEXT[state]
        kept = letter == "K"
        out.append((None if letter == "I" else place, None if kept else ROLES[want]))
        state = SYSTEM if kept and turns[place - 1][0] == "s" else then
    return out


def turn_faults(turns: DataFrame) -> DataFrame:
    """Turns with their place and ``code``: role letter (x: none of s, u, a) and first fault.

    Faults are b (blank), d (role and text seen earlier), t (last character does not end a sentence), or -.
    """
    rows = placed(turns).withColumn("_key", text_key(F.col("role"), F.col("text")))
    first = rows.groupBy("conv_id", "_key").agg(F.min("place").alias("place")).select("conv_id", "place", F.lit(True).alias("_new"))
    end = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    fault = F.when(end == "", "b").when(F.col("_new").isNull(), "d").when(~end.isin(".", "!", "?"), "t").otherwise("-")
    letter = F.left("role", F.lit(1))
    return rows.join(first, ["conv_id", "place"], "left").select(
        "conv_id", "turn", "place", "role", "text", F.concat(F.when(letter.isin("s", "u", "a"), letter).otherwise("x"), fault).alias("code"))


REPAIR = ("conv_id long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "turns array<struct<place:long,role:string>>")


def find_repairs(faults: DataFrame) -> DataFrame:
    """For each conversation its faults by kind, neighbours in illegal order, and the cheapest repair.

    Only two letters for each turn reach the search. ``turns`` lists the repaired
    conversation: the place each turn came from (null: inserted) and its role (null: as it was).
    """
    pieces = joined(faults, ["conv_id"], "place", F.col("code"), "")
    kind = faults.sparkSession.createDataFrame([], REPAIR).schema
    arrow = [pa.int64()] * 6 + [pa.string(), pa.list_(pa.struct([("place", pa.int64()), ("role", pa.string())]))]

    def repair(conv: int, codes: str) -> tuple:
        turns = [codes[i : i + 2] for i in range(0, len(codes), 2)]
        illegal = sum(x[0] + y[0] not in LEGAL for x, y in zip(turns, turns[1:]))
        cost, audit = cheapest_edits(turns)
        steps = [{"place": p, "role": r} for p, r in repaired_roles(turns, audit)]
        faults = codes[1::2]
        return conv, faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost, audit, steps

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [[]] * len(arrow)
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, arrow)], names=kind.fieldNames())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, codes = None, ""
        for batch in batches:
            done = []
            for conv, piece in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if conv != last and last is not None:
                    done.append(repair(last, codes))
                    codes = ""
                last, codes = conv, codes + piece
            yield batch_of(done)
        if last is not None:
            yield batch_of([repair(last, codes)])

    return (pieces.repartition("conv_id").sortWithinPartitions("conv_id", "block").select("conv_id", "piece").mapInArrow(run, kind))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(report, repaired turns) for ``turns(conv_id, turn, role, text)``; other columns are ignored.

    The report has a row for each conversation: gaps in its turn numbers, the faults and
    edits of ``find_repairs``. The repaired turns have conv_id, place (from 1), role and
    text. Turns without a number come first; null roles and texts count as one space, so
    such a text is blank. Rows without a ``conv_id`` are left out.
    """
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    faults = turn_faults(rows).checkpoint()
    gaps = rows.groupBy("conv_id").agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    repairs = find_repairs(faults).checkpoint()
    new = repairs.select("conv_id", F.posexplode("turns").alias("at", "new"))
    old = faults.select("conv_id", "place", F.col("role").alias("old_role"), "text")
    mended = new.select("conv_id", F.col("new.place").alias("place"), (F.col("at") + 1).cast("long").alias("at"), "new.role").join(
        old, ["conv_id", "place"], "left").select(
        "conv_id", F.col("at").alias("place"), F.coalesce("role", "old_role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return repairs.drop("turns").join(gaps, "conv_id"), mended
