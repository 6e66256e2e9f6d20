"""Document backlogs staged in batches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from plateledger.operators.batch import time_batch_bounds
from plateledger.plans import staging
from plateledger.plans.warehouse import Warehouse
from plateledger.session import scratch_dir

START = dt.datetime(2024, 1, 1)


def users(spark, seconds):
    """Made-up user writes, one for each of ``seconds`` after the start."""
    rows = [(f"u{i % 7}", f"name {i}", "login", START + dt.timedelta(seconds=s, microseconds=5)) for i, s in enumerate(seconds)]
    return spark.createDataFrame(rows, "_id string, name string, login string, update_ts timestamp_ntz")


def one_by_one(seconds, limit):
    """Rows in each batch, taken one after another: ``limit`` rows and all that share the last time."""
    left, sizes = sorted(seconds), []
    while left:
        last = left[:limit][-1]
        sizes.append(sum(s <= last for s in left))
        left = [s for s in left if s > last]
    return sizes


def test_batches_written_together_equal_batches_taken_one_by_one(spark, monkeypatch):
    seconds = [1, 2, 2, 2, 3, 4, 5, 5, 6, 7, 8, 8, 8, 8, 9, 10, 11]
    wh = Warehouse(spark, scratch_dir(spark, "batches"))
    writes = []
    write = staging.write_documents
    monkeypatch.setattr(staging, "write_documents", lambda *args: (writes.append(1), write(*args)))
    assert staging.stage_documents(wh.tables, "stg_order_users", users(spark, seconds), 3) == len(one_by_one(seconds, 3))
    assert len(writes) == 1
    more = [20, 21, 21, 22, 23]
    staging.stage_documents(Warehouse(spark, wh.tables.root).tables, "stg_order_users", users(spark, seconds + more), 3)
    again = Warehouse(spark, wh.tables.root)
    sizes = again.tables.read("stg/ordersystem_users").groupBy("load_seq").count().orderBy("load_seq").collect()
    assert [tuple(r) for r in sizes] == list(enumerate(one_by_one(seconds, 3) + one_by_one(more, 3), start=1))
    assert again.tables.position("stg_order_users", "ts") == START + dt.timedelta(seconds=23, microseconds=5)
    assert {r.object_id: r.id for r in staging.latest_documents(again.tables, "stg_order_users").collect()} == {
        f"u{i}": i + 1 for i in range(7)}


def test_batch_search_goes_on_where_the_last_one_ended(spark):
    seconds = [1, 2, 2, 3, 4, 5, 6, 6, 7, 8]
    rows, cursor, found = users(spark, seconds), START, []
    while bounds := time_batch_bounds(rows, "update_ts", cursor, 2, times=3):
        found += bounds
        cursor = bounds[-1]
    sizes = [rows.where((F.col("update_ts") > F.lit(a)) & (F.col("update_ts") <= F.lit(b))).count()
             for a, b in zip([START, *found], found)]
    assert sizes == one_by_one(seconds, 2)


def test_one_search_finds_every_batch(spark):
    seconds = [1, 2, 2, 3, 4, 5, 6, 6, 7, 8, 8, 8, 9]
    for limit in (1, 2, 3, 5, 20):
        found = time_batch_bounds(users(spark, seconds), "update_ts", START, limit, times=3)
        ends = [(b - START).seconds for b in found]
        assert [sum(a < s <= b for s in seconds) for a, b in zip([0, *ends], ends)] == one_by_one(seconds, limit)


def test_many_small_batches_share_their_files(spark):
    wh = Warehouse(spark, scratch_dir(spark, "files"), buckets=2)
    assert staging.stage_documents(wh.tables, "stg_order_users", users(spark, range(1, 21)), 2) == 10
    staged = wh.tables.read("stg/ordersystem_users")
    assert staged.select("load_seq").distinct().count() == 10
    assert len(staged.inputFiles()) == 2
