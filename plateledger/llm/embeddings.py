"""Near-duplicate vectors by cosine, searched cell by cell.

Spherical k-means on a bounded sample gives the cells. A vector is compared in
its own cell and in every cell whose border lies so near that a partner could be
on the other side, so no pair is lost. Cells are cut into blocks of limited size
and each pair of blocks is one matrix product; from it only link counts and a
spanning set of links leave the task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateledger.llm.components import components, saved

# Vectors that k-means is fitted on, vectors per cell aimed at, and rows per block.
SAMPLE_ROWS = 10000
CELL_ROWS = 5000
MOST_CELLS = 512
BLOCK_ROWS = 2000


def spherical_kmeans(vectors: np.ndarray, cells: int, rounds: int = 12) -> np.ndarray:
    """Unit centroids of ``cells`` groups of unit vectors (fewer if there are fewer vectors)."""
    centres = vectors[np.random.default_rng(7).permutation(len(vectors))[:cells]]
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.maximum(norms, 1e-300), centres)
    return centres


def _matrix(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    """A column of equally long lists as unit vectors in double precision."""
    flat = column.combine_chunks().flatten() if isinstance(column, pa.ChunkedArray) else column.flatten()
    rows = flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def near_cells(vectors: np.ndarray, centres: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's own cell, and a table of all cells it has to be compared in.

    Two vectors in different cells are at most ``reach`` apart only if one of them is
    within half of it from the plane between the cells.
    """
    likeness = vectors @ centres.T
    home = likeness.argmax(axis=1)
    apart = np.linalg.norm(centres[:, None] - centres[None], axis=2)[home]
    ahead = likeness[np.arange(len(vectors)), home][:, None] - likeness
    return home, ahead <= apart * (reach / 2 + 1e-9)


def _spread(adjacent: np.ndarray) -> np.ndarray:
    """Smallest position reachable from each row of a symmetric link matrix."""
    low = np.arange(len(adjacent))
    while True:
        new = np.minimum(low, np.where(adjacent, low[None, :], len(low)).min(axis=1, initial=len(low)))
        new = np.minimum(new, new[new])
        if (new == low).all():
            return low
        low = new


def compare_block(ids: np.ndarray, copies: np.ndarray, home: np.ndarray, cells: list[list[int]], parts: np.ndarray,
                  vectors: np.ndarray, cell: int, part: tuple[int, int], least: float) -> tuple[np.ndarray, np.ndarray]:
    """Links within a pair of blocks of one cell: copies linked to each row, and a linked row for each.

    A pair known to two cells is counted in the one with the smaller number only.
    """
    linked = vectors @ vectors.T >= least
    np.fill_diagonal(linked, False)
    if part[0] != part[1]:
        linked &= parts[:, None] != parts[None, :]
    own = home == cell
    linked &= own[:, None] | own[None, :]
    for other in np.unique(home[~own]):
        if other < cell:
            known = own & np.array([other in c for c in cells])
            guests = home == other
            linked[np.ix_(guests, known)] = False
            linked[np.ix_(known, guests)] = False
    return linked @ copies, ids[_spread(linked)]


def link_vectors(rows: DataFrame, least: float = 0.98) -> DataFrame:
    """``(vec_id, n_links, component_id)`` for every row of ``rows(vec_id, embedding, label)``.

    Vectors are linked if their labels are equal and their cosine is at least
    ``least``. ``n_links`` counts the other rows linked directly; ``component_id`` is
    the smallest vec_id reachable, the row's own included. Vectors that are null,
    empty, zero or hold a null or non-finite number, and rows without a label, link
    with nothing, as do vectors of different length. ``vec_id`` names a row and must
    be unique. Equal vectors are compared once.
    """
    vector = F.col("embedding").cast("array<double>")
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & F.coalesce(whole & F.exists(vector, lambda x: x != 0), F.lit(False))
    named = rows.select(F.col("vec_id").cast("long").alias("vec_id"), "label", vector.alias("vector"), usable.alias("usable"))
    distinct = saved(named.where("usable AND vec_id IS NOT NULL").groupBy("label", "vector").agg(
        F.min("vec_id").alias("rep"), F.count("*").alias("copies")).withColumn("size", F.size("vector")))
    sizes = distinct.groupBy("size").count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return named.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    size, reach = sizes["size"], math.sqrt(max(0.0, 2 - 2 * least))
    sample = distinct.where(F.col("size") == size).orderBy(F.xxhash64("rep")).limit(SAMPLE_ROWS).select("vector").toArrow()
    centres = spherical_kmeans(_matrix(sample["vector"], size), min(MOST_CELLS, math.ceil(sizes["count"] / CELL_ROWS)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("size").to_numpy()
            home, cells = np.zeros(len(lengths), dtype=np.int32), [[0]] * len(lengths)
            fits = np.flatnonzero(lengths == size)
            if len(fits):
                own, near = near_cells(_matrix(batch.column("vector").take(pa.array(fits)), size), centres, reach)
                home[fits] = own
                for i, row in zip(fits, near):
                    cells[i] = np.flatnonzero(row).tolist()
            yield pa.record_batch([*batch.columns, pa.array(home), pa.array(cells, pa.list_(pa.int32()))],
                                  names=[*batch.schema.names, "home", "cells"])

    placed = saved(distinct.select("label", "vector", "rep", "copies", "size").mapInArrow(
        place, f"label {dict(distinct.dtypes)['label']}, vector array<double>, rep long, copies long, size int, "
               "home int, cells array<int>"))
    spread = placed.withColumn("cell", F.explode("cells"))
    blocks = spread.groupBy("label", "size", "cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("n"))
    part = F.pmod(F.xxhash64("rep"), F.col("n")).cast("int")
    paired = (spread.join(blocks, ["label", "size", "cell"]).withColumn("part", part)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
              .withColumn("i", F.least("part", "other")).withColumn("j", F.greatest("part", "other")))

    def compare(table: pa.Table) -> pa.Table:
        first = {k: table[k][0].as_py() for k in ("size", "cell", "i", "j")}
        ids, copies, home, parts = (table[k].to_numpy() for k in ("rep", "copies", "home", "part"))
        counts, near = compare_block(ids, copies, home, table["cells"].to_pylist(), parts,
                                     _matrix(table["vector"], first["size"]), first["cell"],
                                     (first["i"], first["j"]), least)
        hit = counts > 0
        return pa.table({"a": ids[hit], "b": near[hit], "n": counts[hit].astype(np.int64)})

    found = saved(paired.groupBy("label", "size", "cell", "i", "j").applyInArrow(compare, "a long, b long, n long"))
    counts = found.groupBy(F.col("a").alias("rep")).agg(F.sum("n").alias("n"))
    groups = components(found.select("a", "b"))
    each = (distinct.join(counts, "rep", "left").join(groups, distinct.rep == groups.node, "left")
            .select("label", "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"),
                    F.coalesce("component", "rep").alias("component"), F.lit(True).alias("usable")))
    return named.join(each, ["label", "vector", "usable"], "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"))


def embedding_groups(spark, folder: str) -> DataFrame:
    """Links, near-duplicate group and representative of every vector."""
    found = link_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), 0.98)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
