"""Split, interrupted, partial and out-of-order loads end in the same state as one clean load."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re

import pytest
from pyspark.sql import functions as F

from plateledger import queries as q
from plateledger import schemas
from plateledger.plans import marts, staging
from plateledger.plans.warehouse import ORDER, SETTLEMENT, Warehouse
from plateledger.session import scratch_dir
from plateledger.sources.tables import Sources


@pytest.fixture(scope="module")
def clean(spark, data_dir):
    wh = Warehouse(spark, scratch_dir(spark, "clean"))
    wh.run(Sources(spark, f"{data_dir}/sf0.001"))
    return wh


def assert_same(one: Warehouse, other: Warehouse) -> None:
    for name in q.CONTENT:
        a, b = q._content(one, name), q._content(other, name)
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty(), name
    waiting = [sorted(r.event_id for r in wh.sales_pending().collect()) for wh in (one, other)]
    assert waiting[0] == waiting[1]


def test_two_runs_split_at_a_cut_equal_one_load(spark, data_dir, clean):
    split = q.split_load(spark, f"{data_dir}/sf0.001")
    assert_same(clean, split)
    # A run without new input saves nothing, also on a new session's view of the folder.
    again = Warehouse(spark, split.tables.root)
    again.run(Sources(spark, f"{data_dir}/sf0.001"))
    assert [again.tables.load(s) for s in ORDER] == [split.tables.load(s) for s in ORDER]


@pytest.mark.parametrize("step", ["stg_order_orders", "fct_product_sales", "dm_settlement_report"])
def test_rerun_after_a_stop_before_the_position_is_saved_equals_one_load(spark, data_dir, clean, step):
    assert_same(clean, q.restarted_load(spark, f"{data_dir}/sf0.001", workflow=step))


def test_summary_names_every_table_once(clean):
    rows = {r.table_name: r.row_count for r in q._summary(clean).collect()}
    assert len(rows) == 19 and all(rows.values())


def test_settlement_refresh_reads_only_touched_months(spark, data_dir, clean):
    """New sales of one month leave the partitions of the others unread, and the mart equals a full recomputation."""
    months = sorted(r[0] for r in clean.dim("order_totals").select("order_month").distinct().collect())
    assert len(months) > 2
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        clean.settled(months[:1]).explain("formatted")
    assert re.search(rf"PartitionFilters: \[.*order_month#\d+ = {months[0]}\)", out.getvalue())
    full = marts.settlement_report(clean.dim("order_totals"), clean.dim("dm_restaurants"))
    assert full.select(*marts.SETTLEMENT_COLUMNS).exceptAll(clean.settlement()).isEmpty()


def test_a_halted_order_load_reads_only_waiting_and_new_orders(spark, data_dir):
    sources, wh = Sources(spark, f"{data_dir}/sf0.001"), Warehouse(spark, scratch_dir(spark, "halted"))
    first = sources.order_docs.where("final_status = 'CLOSED'").orderBy("update_ts", "_id").limit(60).collect()
    missing = first[40].user.id
    early = sources.replacing(order_docs=spark.createDataFrame(first, schemas.ORDER_DOCS),
                              user_docs=sources.user_docs.where(F.col("_id") != missing))
    wh.run(early, targets=["dm_orders"])
    loaded = {r.order_key for r in wh.dim("dm_orders").collect()}
    stop = min(i for i, r in enumerate(first) if r.user.id == missing)
    assert loaded == {r._id for r in first[:stop]}
    assert (wh.tables.position("dm_orders", "ts"), wh.tables.position("dm_orders", "key")) == (
        (first[stop - 1].update_ts, first[stop - 1]._id) if stop else (None, None))
    waiting = {r.order_key: r for r in wh.dim("orders_waiting").collect()}
    assert set(waiting) == {r._id for r in first[stop:]}
    assert (waiting[first[stop]._id].reason, waiting[first[stop]._id].missing_key) == ("missing_user", missing)
    # Nothing that was staged before is unread, and the missing user releases all that wait.
    assert wh._unseen("dm_orders", "stg/ordersystem_orders")[0].isEmpty()
    wh.run(sources.replacing(order_docs=early.order_docs, user_docs=sources.user_docs.withColumn(
        "update_ts", F.col("update_ts") + F.expr("INTERVAL 2 YEARS"))), targets=["dm_orders"])
    assert wh.dim("dm_orders").count() == len({r._id for r in first}) and wh.dim("orders_waiting").isEmpty()


def test_order_bitmaps_of_two_loads_merge_to_the_exact_count(spark):
    facts = spark.range(200_000).selectExpr("id % 3 AS restaurant_id", "date'2024-01-01' AS order_date", "id % 70000 AS order_id")
    parts = [marts.order_bitmaps(facts.where(p)) for p in ("order_id % 7 < 5", "order_id % 7 > 2")]
    both = facts.where("order_id % 7 < 5").unionByName(facts.where("order_id % 7 > 2"))
    exact = both.groupBy("restaurant_id", "order_date").agg(F.count_distinct("order_id").alias("orders"), F.count("*").alias("lines"))
    assert sorted(marts.distinct_orders(parts[0].unionByName(parts[1])).collect()) == sorted(exact.collect())


def test_staged_documents_are_not_shuffled_to_look_up_ids(spark, clean):
    """Only the batch is exchanged; the stored side is read in its buckets."""
    batch = spark.createDataFrame([("x",)], "object_id string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        batch.join(staging.known_ids(clean.tables, "stg/ordersystem_orders"), "object_id", "left").explain()
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert out.getvalue().count("Exchange hashpartitioning") == 1 and "Bucketed: true" in out.getvalue()


def test_an_outbox_backlog_is_searched_once(spark):
    """Batch bounds equal those found one batch at a time."""
    rows = spark.range(1000).selectExpr("id * 7 % 1009 AS id")
    ids = sorted(r.id for r in rows.collect())
    from plateledger.operators.batch import id_batch_bounds
    after = [i for i in ids if i > 20]
    assert id_batch_bounds(rows, "id", 20, 64) == [chunk[-1] for chunk in (after[i:i + 64] for i in range(0, len(after), 64))]
    assert id_batch_bounds(rows, "id", 20, None) == [ids[-1]] and id_batch_bounds(rows, "id", 5000, 64) == []


def test_a_fetch_may_arrive_in_parts_and_unchanged_documents_are_logged_once(spark):
    wh = Warehouse(spark, scratch_dir(spark, "parts"))

    def fetch(day: int, where: str, name: str = "n"):
        return spark.sql(f"""SELECT timestamp_ntz'2024-01-0{day} 03:00:00' AS fetched_at,
                             concat('{{"_id": "', id, '", "name": "{name}"}}') AS doc FROM range(4) WHERE {where}""")

    snapshot, log = staging.FETCH_TABLES["stg_couriers"][1], staging.FETCH_TABLES["stg_couriers"][1] + "_log"
    for part in ("id < 2", "id >= 2", "id >= 2"):
        staging.stage_fetches(wh.tables, "stg_couriers", fetch(1, part))
    assert (wh.table(snapshot).count(), wh.table(log).count()) == (4, 4)
    staging.stage_fetches(wh.tables, "stg_couriers", fetch(2, "id > 0"))
    assert (wh.table(snapshot).count(), wh.table(log).count()) == (3, 4)
    staging.stage_fetches(wh.tables, "stg_couriers", fetch(3, "id = 3", "renamed"))
    assert (wh.table(snapshot).count(), wh.table(log).count()) == (1, 5)


def test_rejected_input_is_kept_once(spark, data_dir):
    """Each load is repeated after a stop before its position was saved; the bad rows are made up for the test."""
    sources, wh = Sources(spark, f"{data_dir}/sf0.001"), Warehouse(spark, scratch_dir(spark, "rejected"))
    at = "timestamp_ntz'2024-01-01 03:00:00'"
    bad = sources.replacing(
        user_docs=spark.sql(f"SELECT 'a' AS _id, 'n' AS name, 'l' AS login, {at} AS update_ts "
                            f"UNION ALL SELECT 'b', 'n', NULL, {at} UNION ALL SELECT 'b', 'n', NULL, {at}"),
        courier_api=spark.sql(f"""SELECT {at} AS fetched_at, '{{"_id": "c"' AS doc
                              UNION ALL SELECT {at}, '{{"_id": "c"}}' UNION ALL SELECT {at}, '{{"_id": "c", "name": "n"}}'"""),
        order_docs=sources.order_docs.where("final_status = 'CLOSED'").limit(1).withColumn(
            "date", F.lit(None).cast("timestamp_ntz")),
        bonus_outbox=spark.sql(f"SELECT 1L AS id, {at} AS event_ts, 'bonus_transaction' AS event_type, '{{' AS event_value"))
    for step in ("dm_users", "dm_couriers", "dm_timestamps", "fct_product_sales"):
        q.stop_before_saving(wh, step, bad)
    for _ in range(2):
        wh.run(bad, targets=["dm_users", "dm_couriers", "dm_timestamps", "fct_product_sales"])
    assert sorted((r.source, *r.failed) for r in wh.quarantine().collect()) == [
        ("bonus_outbox", "malformed"), ("courier_api", "invalid_json"), ("courier_api", "missing_name"),
        ("order_docs", "missing_date"), ("user_docs", "missing_login")]
    assert [r.reason for r in wh.sales_pending().collect()] == ["malformed"]


def test_a_stopped_snapshot_leaves_the_old_one(spark):
    wh = Warehouse(spark, scratch_dir(spark, "snapshot"))
    at = dt.datetime(2024, 1, 1)
    rows = spark.createDataFrame([("a", "{}", at)], schemas.ENVELOPE_SNAPSHOT)
    name = "stg/deliverysystem_couriers"
    assert wh.table(name).isEmpty()
    wh.tables.write(name, rows)
    assert wh.table(name).isEmpty()
    wh.tables.save("stg_couriers", ts=at)
    wh.tables.write(name, rows.limit(0))
    assert wh.table(name).count() == 1 == Warehouse(spark, wh.tables.root).table(name).count()
    assert wh.settlement().isEmpty() and SETTLEMENT in wh.tables.layout
