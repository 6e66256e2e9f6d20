"""Keyed merges and surrogate keys as DataFrame plans.

Every rule that depends on order (first version wins, last write wins, ids in
load order) takes an explicit total order. Picking one row per key is an
aggregation, not a window: Spark combines map-side before the shuffle, so a key
that owns a third of all rows still ends up as one small partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateledger.session import checkpoint_root

Cols = list[str]


def _pick(df: DataFrame, keys: Cols, order: Cols, first: bool) -> DataFrame:
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                      F.struct(*others).alias("_row"))
    agg = F.min(packed) if first else F.max(packed)
    picked = df.groupBy(*keys).agg(agg.alias("_p"))
    return picked.select(*keys, *[F.col(f"_p._row.{c}").alias(c) for c in others]).select(*df.columns)


def first_per_key(df: DataFrame, keys: Cols, order: Cols) -> DataFrame:
    """The first row of each key by ``order`` (ties broken by the other columns)."""
    return _pick(df, keys, order, first=True)


def last_per_key(df: DataFrame, keys: Cols, order: Cols) -> DataFrame:
    """The last row of each key by ``order``."""
    return _pick(df, keys, order, first=False)


def assign_surrogate_keys(df: DataFrame, order: Cols, start: int = 0,
                          id_col: str = "id", partitions: int | None = None) -> DataFrame:
    """Number rows ``start + 1, start + 2, ...`` in ``order``, with no gaps.

    Rows are range-partitioned on the order and sorted inside each partition;
    one small job counts rows per partition, and each row's id is its
    partition's offset plus its place in the partition. No step moves all rows
    into one task. The numbered rows are checkpointed so that the counts and
    the ids come from the same materialised partitions.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_mono", F.monotonically_increasing_id()))
    checkpoint_root(spark)
    ordered = ordered.checkpoint(eager=True)
    counts = {r["_part"]: r["cnt"] for r in ordered.groupBy("_part").agg(F.count("*").alias("cnt")).collect()}
    offsets, running = [], 0
    for p in range(max(counts, default=-1) + 1):
        offsets.append(running)
        running += counts.get(p, 0)
    base = F.lit(int(start)).cast("bigint")
    if not offsets:
        offsets = [0]
    offset = F.element_at(F.array(*[F.lit(o) for o in offsets]).cast("array<bigint>"), F.col("_part") + 1)
    in_part = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    numbered = ordered.withColumn(id_col, (base + offset + in_part + 1).cast("bigint"))
    return numbered.drop("_part", "_mono")


def max_id(target: DataFrame, id_col: str = "id") -> int:
    """Largest id already used in a table (0 when empty)."""
    value = target.agg(F.max(id_col)).first()[0]
    return int(value or 0)


def insert_if_absent(target: DataFrame, batch: DataFrame, keys: Cols, order: Cols,
                     id_col: str | None = "id") -> DataFrame:
    """New rows for keys not yet in ``target``: the first batch row per key wins.

    With ``id_col``, the new rows get ids after the target's largest, in
    ``order``. Returns only the rows to append.
    """
    first = first_per_key(batch, keys, order)
    new = first.join(target.select(*keys), keys, "left_anti")
    if id_col is None:
        return new
    return assign_surrogate_keys(new, order, start=max_id(target, id_col), id_col=id_col)


def upsert_by_key(target: DataFrame, batch: DataFrame, keys: Cols, order: Cols,
                  id_col: str | None = "id") -> DataFrame:
    """Merged table: the last batch row per key overwrites every payload column.

    An existing key keeps its id; new keys get ids after the largest, in the
    order of their first row in the batch.
    """
    latest = last_per_key(batch, keys, order)
    payload = [c for c in latest.columns if c not in keys]
    kept = target.join(latest.select(*keys), keys, "left_anti")
    if id_col is None:
        return kept.unionByName(latest.select(*target.columns))
    existing_ids = target.select(*keys, id_col)
    updated_old = latest.join(existing_ids, keys, "inner")
    first = first_per_key(batch.select(*keys, *order), keys, order)
    new_keys = first.join(existing_ids.select(*keys), keys, "left_anti")
    new_ids = assign_surrogate_keys(new_keys, order, start=max_id(target, id_col), id_col=id_col)
    updated_new = latest.join(new_ids.select(*keys, id_col), keys, "inner")
    merged = updated_old.unionByName(updated_new)
    cols = [id_col, *keys, *[c for c in payload if c != id_col]]
    return kept.select(*cols).unionByName(merged.select(*cols))


def upsert_columns(target: DataFrame, batch: DataFrame, keys: Cols, update: Cols,
                   order: Cols) -> DataFrame:
    """Merged table where a conflict replaces only the ``update`` columns.

    Within the batch, the listed columns come from each key's last row in
    ``order`` and the other columns from its first row, so one call over many
    ordered writes equals applying them one by one. A listed column takes the
    new value even when it is NULL; a stored key keeps its other columns.
    """
    others = [c for c in target.columns if c not in keys and c not in update]
    last = last_per_key(batch.select(*keys, *order, *update), keys, order).select(*keys, *update)
    first = first_per_key(batch.select(*keys, *order, *others), keys, order).select(*keys, *others)
    incoming = last.join(first, keys, "inner")
    t = target.withColumn("_in_target", F.lit(True)).alias("t")
    b = incoming.withColumn("_in_batch", F.lit(True)).alias("b")
    joined = t.join(b, keys, "full_outer")
    in_batch = F.coalesce(F.col("b._in_batch"), F.lit(False))
    existed = F.coalesce(F.col("t._in_target"), F.lit(False))
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in update:
            out.append(F.when(in_batch, F.col(f"b.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            out.append(F.when(existed, F.col(f"t.{c}")).otherwise(F.col(f"b.{c}")).alias(c))
    return joined.select(*out)


def append_new(target: DataFrame, batch: DataFrame, identity: Cols) -> DataFrame:
    """Rows of ``batch`` whose identity is not in ``target`` yet.

    Appending only these makes a replayed or overlapping batch add nothing.
    """
    return batch.join(target.select(*identity).distinct(), identity, "left_anti")
