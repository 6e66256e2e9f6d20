"""Cursor batches: keyset reads, high watermarks, staged increments.

A batch is always a range of the cursor column, ``cursor < key <= upper``, so a
batch read stays a parallel, pushed-down scan; only the upper bound is found
with a top-k over the one cursor column.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateledger.operators.merge import assign_surrogate_keys
from plateledger.session import checkpoint_root

DEFAULT_TIME_CURSOR = dt.datetime(2022, 1, 1)
DEFAULT_ID_CURSOR = -1


def _lit(value) -> Column:
    if isinstance(value, dt.datetime):
        return F.lit(value).cast("timestamp_ntz")
    return F.lit(value)


def batch_upper_bound(df: DataFrame, key: str, cursor, limit: int | None):
    """Largest key of the next batch after ``cursor``, or None when nothing is left.

    With ``limit``, the batch is the first ``limit`` rows in key order; every
    further row sharing the last key joins the batch, so equal keys are never
    split between two batches.
    """
    after = df.where(F.col(key) > _lit(cursor)).select(key)
    if limit is not None:
        after = after.orderBy(key).limit(int(limit))
    return after.agg(F.max(key)).first()[0]


def keyset_batch(df: DataFrame, key: str, cursor, limit: int | None,
                 where: Column | None = None) -> tuple[DataFrame, object]:
    """The next batch after ``cursor`` and its upper bound (the next cursor).

    ``where`` filters before the limit applies. An empty batch returns the
    cursor unchanged.
    """
    source = df if where is None else df.where(where)
    upper = batch_upper_bound(source, key, cursor, limit)
    if upper is None:
        return source.limit(0), cursor
    batch = source.where((F.col(key) > _lit(cursor)) & (F.col(key) <= _lit(upper)))
    return batch, upper


def id_batch_bounds(df: DataFrame, key: str, cursor: int, limit: int | None) -> list[int]:
    """Largest id of every batch after ``cursor``, with ``limit`` ids in each but the last.

    Ids are unique. One sorted pass numbers them; only the bounds reach the driver.
    """
    after = df.where(F.col(key) > F.lit(cursor)).select(key)
    if limit is None:
        upper = after.agg(F.max(key)).first()[0]
        return [] if upper is None else [upper]
    numbered = assign_surrogate_keys(after, [key], id_col="_n")
    ends = numbered.groupBy(F.floor((F.col("_n") - 1) / F.lit(int(limit))).alias("batch")).agg(F.max(key).alias("upper"))
    return sorted(r["upper"] for r in ends.collect())


def time_batch_bounds(df: DataFrame, key: str, cursor: dt.datetime, limit: int, times: int = 500_000) -> list[dt.datetime]:
    """Last time of each batch after ``cursor``; none when nothing is left.

    A batch is the next ``limit`` rows plus every row sharing the last time, so where it ends
    depends on all batches before it. The distinct times are sorted into parts of about
    ``times``. Each part tells what the batch at its end still needs, for every number of rows
    that the batch at its start may need. Following these answers from part to part gives the
    true starts, from which each part finds the batches that end in it.
    """
    checkpoint_root(df.sparkSession)
    counts = df.where(F.col(key) > _lit(cursor)).groupBy(F.unix_micros(F.col(key).cast("timestamp")).alias("at")).agg(
        F.count("*").alias("rows")).checkpoint()
    found, latest = counts.agg(F.count("*"), F.max("at")).first()
    if not found:
        return []
    parts = counts.repartitionByRange(-(-found // times), "at").withColumn("part", F.spark_partition_id()).checkpoint()

    def needs(part: pd.DataFrame) -> pd.DataFrame:
        total = part.sort_values("at")["rows"].to_numpy().cumsum()
        following = np.searchsorted(total, total + limit)
        last = np.where(following < len(total), following, np.arange(len(total)))
        while (last[last] != last).any():
            last = last[last]
        need = np.arange(1, limit + 1)
        first = np.searchsorted(total, need)
        ended = first < len(total)
        need -= total[-1]
        need[ended] = limit - total[-1] + total[last[first[ended]]]
        return pd.DataFrame({"part": part["part"].iloc[:1], "needs": [need.astype("int64").tobytes()]})

    need, start = limit, {}
    for row in sorted(parts.groupBy("part").applyInPandas(needs, "part int, needs binary").collect()):
        start[row["part"]] = need
        need = int(np.frombuffer(row["needs"], "int64")[need - 1])

    def ends(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("at")
        at, total, out = part["at"].to_numpy(), part["rows"].to_numpy().cumsum(), []
        i = np.searchsorted(total, start[part["part"].iloc[0]])
        while i < len(total):
            out.append(at[i])
            i = np.searchsorted(total, total[i] + limit)
        return pd.DataFrame({"at": out}, dtype="int64")

    bounds = {r["at"] for r in parts.groupBy("part").applyInPandas(ends, "at long").collect()} | {latest}
    return [dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=at) for at in sorted(bounds)]


def batch_number(key: str, bounds: list[dt.datetime], first: int) -> Column:
    """The number of the batch that a row belongs to, from ``first``, by the last time of each batch."""
    ends = np.array(bounds, dtype="datetime64[us]").astype("int64")

    @F.pandas_udf("long")
    def number(at: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(ends, at.to_numpy()) + first)

    return number(F.unix_micros(F.col(key).cast("timestamp")))
