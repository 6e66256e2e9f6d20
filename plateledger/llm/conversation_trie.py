"""Prefix trie of conversations, found by hashing blocks of turns.

Conversations that begin with the same turns share the nodes of a trie; the trie
shows what a model could keep from one conversation to the next.

Conversations are grouped by the digest of everything up to the end of each block of
turns. Where all conversations of a group go on with the same next block, its turns
are nodes as they stand. Only blocks whose siblings differ are split into turns and
grouped again. Groups are aggregated, never gathered, so shared beginnings and copies
may be of any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plateledger.llm.turns import BLOCK, joined, placed, sha256_of_lists, text_key
from plateledger.session import checkpoint_root

# Turns of a block.
BLOCK_TURNS = 4
NODE = ["depth", "a", "b"]


def _paths(turns: DataFrame) -> DataFrame:
    """For each turn its depth, bytes, and the digest (a, b) and bytes of the conversation up to it.

    A digest is the XOR of hashes of turn and place, so it grows from left to right.
    Long conversations are summed in chapters, which several tasks share.
    """
    filled = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    rows = placed(filled, "conv_id", text_key(F.col("role"), F.col("text")).alias("key"), F.octet_length("text").cast("long").alias("size"))
    rows = rows.select("conv_id", F.col("place").alias("depth"), "size", F.floor(F.col("place") / BLOCK).alias("chapter"),
                       F.xxhash64("place", "key").alias("a"), F.xxhash64("key", "place").alias("b"))
    inside = Window.partitionBy("conv_id", "chapter").orderBy("depth")
    before = Window.partitionBy("conv_id").orderBy("chapter").rowsBetween(Window.unboundedPreceding, -1)
    chapters = rows.groupBy("conv_id", "chapter").agg(
        F.bit_xor("a").alias("a0"), F.bit_xor("b").alias("b0"), F.sum("size").alias("size0"))
    carried = chapters.select("conv_id", "chapter", *[F.coalesce(f(c).over(before), F.lit(0)).alias(c) for f, c in (
        (F.bit_xor, "a0"), (F.bit_xor, "b0"), (F.sum, "size0"))])
    found = rows.select("conv_id", "chapter", "depth", "size", F.col("a").alias("own_a"), F.col("b").alias("own_b"),
                        F.bit_xor("a").over(inside).alias("a"), F.bit_xor("b").over(inside).alias("b"),
                        F.sum("size").over(inside).alias("upto")).join(carried, ["conv_id", "chapter"])
    a, b = F.col("a").bitwiseXOR(F.col("a0")), F.col("b").bitwiseXOR(F.col("b0"))
    return found.select("conv_id", "depth", "size", (F.col("upto") + F.col("size0")).alias("upto"), a.alias("a"), b.alias("b"),
                        a.bitwiseXOR(F.col("own_a")).alias("up_a"), b.bitwiseXOR(F.col("own_b")).alias("up_b"))


def _blocks(paths: DataFrame, turns: int) -> DataFrame:
    """The turns of each block of a conversation, with the digests before and after it."""
    turn = F.struct("depth", "a", "b", "up_a", "up_b", "size", "upto")
    rows = paths.groupBy("conv_id", F.floor((F.col("depth") - 1) / turns).alias("block")).agg(
        F.array_sort(F.collect_list(turn)).alias("turns"))
    first, last = F.col("turns")[0], F.element_at("turns", -1)
    return rows.select("conv_id", "block", "turns", F.struct(first["up_a"], first["up_b"]).alias("start"),
                       F.struct(last["depth"], last["a"], last["b"]).alias("end"))


def _nodes(blocks: DataFrame, totals: dict[str, Column]) -> DataFrame:
    """One row for each distinct beginning, with ``totals`` (sums or minima) over the conversations that have it."""
    again = {name: F.min(name) if name == "conv_id" else F.sum(name) for name in totals}
    groups = blocks.groupBy("end").agg(F.any_value("block").alias("block"), F.any_value("start").alias("start"),
                                       F.any_value("turns").alias("turns"), *[f.alias(n) for n, f in totals.items()])
    alone = groups.groupBy("block", "start").agg(F.count("*").alias("siblings"), F.any_value(F.struct("*")).alias("group")).where(
        "siblings = 1").select("group.*")
    diverging = groups.join(alone.select("end"), "end", "left_anti")
    turns = [x.select(F.explode("turns").alias("turn"), *totals).select("turn.*", *totals) for x in (alone, diverging)]
    split = turns[1].groupBy(*NODE, "up_a", "up_b", "size", "upto").agg(*[f.alias(n) for n, f in again.items()])
    return turns[0].unionByName(split)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """Nodes of the trie of ``turns(conv_id, turn, role, text)``; other columns are ignored.

    ``conversations(conv_id)`` adds conversations without turns, which count at the
    root. Null roles and texts count as empty, turns without a number come first, and
    rows without a ``conv_id`` are left out. Without conversations there is no node.

    Each node has conv_id (the smallest conversation with this beginning), depth,
    parent_conv_id, n_convs, n_children, n_leaves, saved_tokens (bytes that need not be
    read again below and at this node) and ends_sha256 (digest of the ids that end here).
    """
    checkpoint_root(turns.sparkSession)
    paths = _paths(turns.where("conv_id IS NOT NULL")).checkpoint()
    ids = paths.select("conv_id") if conversations is None else conversations.where("conv_id IS NOT NULL").select("conv_id")
    last = paths.groupBy("conv_id").agg(F.max_by(F.struct("depth", "a", "b", "upto"), "depth").alias("end"))
    zero = F.lit(0).cast("long")
    ends = ids.distinct().join(last, "conv_id", "full").select(
        "conv_id", *[F.coalesce(F.col(f"end.{c}"), zero).alias(c) for c in (*NODE, "upto")]).checkpoint()

    # Copies count once from here on, with their number as weight.
    texts = ends.groupBy(*NODE, "upto").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    texts = texts.select("conv_id", "copies", (F.col("copies") * F.col("upto")).alias("bytes"))
    blocks = _blocks(paths.join(texts.select("conv_id"), "conv_id", "left_semi"), block_turns).checkpoint()
    weighed = {"conv_id": F.min("conv_id"), "n_convs": F.sum("copies"), "bytes": F.sum("bytes")}
    root = texts.agg(*[f.alias(n) for n, f in weighed.items()]).where("conv_id IS NOT NULL").select(
        *[zero.alias(c) for c in (*NODE, "up_a", "up_b", "size", "upto")], *weighed)
    nodes = _nodes(blocks.join(texts, "conv_id"), weighed).unionByName(root)
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(
        F.count("*").alias("n_children"))
    nodes = nodes.join(children, NODE, "left").fillna(0, ["n_children"]).checkpoint()

    # A conversation owns the nodes where it is the smallest: one run of depths down to its end.
    owned = nodes.groupBy("conv_id").agg(F.min("depth").alias("top"), F.min(F.col("upto") - F.col("size")).alias("above"),
                                         F.sum("size").alias("own"), F.count_if(F.col("n_children") == 0).alias("n_leaves"))
    below = {"own": F.sum("own"), "n_leaves": F.sum("n_leaves")}
    sums = _nodes(blocks.join(owned, "conv_id"), below).select(*NODE, *below).unionByName(
        owned.agg(*[f.alias(n) for n, f in below.items()]).select(*[zero.alias(c) for c in NODE], *below))
    lists = joined(ends, NODE, "conv_id", F.col("conv_id").cast("string"), ",")
    digests = sha256_of_lists(lists, NODE, "block", ",", "ends_sha256")
    prior = F.col("upto") - F.col("size")
    full = nodes.join(sums, NODE).join(digests, NODE, "left").join(owned.select("conv_id", "top", "above"), "conv_id").select(
        *NODE, "up_a", "up_b", "conv_id", "top", "n_convs", "n_children", "n_leaves",
        # Bytes read by all conversations from here on, less those of each node once.
        (F.col("bytes") - F.col("n_convs") * prior - F.col("own") + prior - F.col("above")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")).checkpoint()
    return _with_parents(full)


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Add ``parent_conv_id``. Only a conversation's topmost node has a parent of another conversation.

    Fewer than a thousand nodes can have a thousandth of all nodes as children; those
    are broadcast, so no task receives all children of a very common beginning.
    """
    out = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    up = ["up_depth", "up_a", "up_b"]
    parents = nodes.select(F.col("depth").alias(up[0]), F.col("a").alias(up[1]), F.col("b").alias(up[2]),
                           F.col("conv_id").alias("parent_conv_id"), "n_children")
    common = F.broadcast(parents.where(F.col("n_children") > nodes.count() / 1000).drop("n_children"))
    inner = nodes.where("depth = 0 OR depth > top").withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.col("conv_id")))
    tops = nodes.where("depth > 0 AND depth = top").withColumn("up_depth", F.col("depth") - 1).join(common, up, "left")
    rest = tops.where("parent_conv_id IS NULL").drop("parent_conv_id").join(parents.drop("n_children"), up)
    return inner.select(*out).unionByName(tops.where("parent_conv_id IS NOT NULL").select(*out)).unionByName(rest.select(*out))
