"""Key resolution against dimensions and the star join.

Dimensions are unique per business key, so a lookup never multiplies rows. A
dimension is broadcast only when adaptive execution has measured it to be small;
larger ones are joined by shuffle, where adaptive execution splits skewed keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup(df: DataFrame, dim: DataFrame, left_key: str, dim_key: str,
           take: dict[str, str], found: str | None = None) -> DataFrame:
    """Left join to a dimension that is unique per ``dim_key``.

    ``take`` maps dimension columns to output names. ``found`` names a boolean
    column that tells whether the key matched. Rows are never added or dropped.
    The join strategy is left to the planner, whose adaptive execution
    broadcasts a side only after measuring it at run time.
    """
    cols = [F.col(dim_key).alias("_lk")] + [F.col(src).alias(dst) for src, dst in take.items()]
    if found:
        cols.append(F.lit(True).alias(found))
    side = dim.select(*cols)
    out = df.join(side, df[left_key] == side["_lk"], "left").drop("_lk")
    if found:
        out = out.withColumn(found, F.coalesce(F.col(found), F.lit(False)))
    return out


def anti_join_existing(df: DataFrame, existing: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose key is not loaded yet."""
    return df.join(existing.select(*keys).distinct(), keys, "left_anti")


def resolve_until_missing(candidates: DataFrame, resolved: Column, order: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split candidates at the first unresolved one in ``order``.

    Returns (loadable, waiting): loadable rows come strictly before the first
    unresolved row; that row and every later one wait, resolved or not. Only
    the stop position (one row) reaches the driver.
    """
    marked = candidates.withColumn("_resolved", resolved)
    stop = (marked.where(~F.col("_resolved")).select(F.struct(*order).alias("k"))
            .agg(F.min("k").alias("k")).first()["k"])
    if stop is None:
        return marked.drop("_resolved"), marked.limit(0).drop("_resolved")
    key = F.struct(*order)
    stop_lit = F.struct(*[F.lit(stop[i]).cast(marked.schema[c].dataType).alias(c) for i, c in enumerate(order)])
    before = key < stop_lit
    return marked.where(before).drop("_resolved"), marked.where(~before).drop("_resolved")


def resolve_or_skip(events: DataFrame, orders: DataFrame, key: str, order_key: str) -> tuple[DataFrame, DataFrame]:
    """(resolved, skipped) events by whether their order exists; never halts."""
    keys = orders.select(F.col(order_key).alias(key)).distinct()
    return events.join(keys, key, "left_semi"), events.join(keys, key, "left_anti")
