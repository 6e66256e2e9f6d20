"""Running aggregates over a global order without a single-task window.

A window over the whole table with no PARTITION BY moves every row into one
task. Instead, rows are range-partitioned on the order, each partition computes
its local running value with a window over its own rows, and a small
carry-in per partition (one row per partition) is added afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plateledger.session import checkpoint_root


def running_max(df: DataFrame, value: str, order: list[str], out: str, partitions: int | None = None) -> DataFrame:
    """``out`` = max of ``value`` over this row and every earlier row in ``order``."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(spark)
    ranged = (df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    local = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    maxima = {r["_part"]: r["_pmax"] for r in ranged.groupBy("_part").agg(F.max(value).alias("_pmax")).collect()}
    # Carry-in of partition p: the max over partitions before p (one value per partition).
    carries, running = [], None
    for p in range(max(maxima, default=-1) + 1):
        carries.append(running)
        m = maxima.get(p)
        if m is not None and (running is None or m > running):
            running = m
    dtype = ranged.schema[value].dataType.simpleString()
    carry = F.element_at(F.array(*[F.lit(c).cast(dtype) for c in carries or [None]]), F.col("_part") + 1)
    with_local = ranged.withColumn("_local", F.max(value).over(local))
    return (with_local.withColumn(out, F.greatest("_local", carry))
            .drop("_part", "_local"))
