"""Worked examples of the payout rules and the load semantics, on rows built here."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from plateledger import schemas
from plateledger.functions.documents import canonical_text
from plateledger.functions.time import parse_timestamp
from plateledger.operators.batch import keyset_batch
from plateledger.operators.merge import assign_surrogate_keys, first_per_key
from plateledger.plans import marts
from plateledger.plans.warehouse import Warehouse
from plateledger.sources.tables import Sources

D = Decimal


def _deliveries(spark, rows, year=2024, month=1):
    data = [(i + 1, i + 1, 1, f"d{i}", f"o{i}", "c1", rate, D(str(total)), D(str(tip)), year, month)
            for i, (rate, total, tip) in enumerate(rows)]
    facts = spark.createDataFrame(data, "delivery_id bigint, order_id bigint, courier_id bigint, delivery_key string, "
                                        "order_key string, courier_key string, rate int, total_sum decimal(14,2), "
                                        "tip_sum decimal(14,2), order_year int, order_month int")
    couriers = spark.createDataFrame([(1, "c1", "Courier One")], "id bigint, courier_id string, courier_name string")
    return facts, couriers


LEDGER_CASES = [
    # deliveries (rate, order sum, tip) → rate_avg, total, fee, order pay, tips, reward
    ([(3, 1000, 0), (4, 3000, 100)], "3.5", "4000", "1000", "250", "100", "345"),
    ([(4, 1000, 10), (4, 3000, 0)], "4", "4000", "1000", "360", "10", "369.5"),
    ([(4, 1000, 0), (5, 3000, 20)], "4.5", "4000", "1000", "415", "20", "434"),
    ([(4, 3000, 0)] + [(5, 1000, 10)] * 9, "4.9", "12000", "3000", "2100", "90", "2185.5"),
    ([(0, "2000.01", "0.01"), (5, 0, 0), (5, 2000, 0)], "3.33333", "4000.01", "1000.0025", "300.0005", "0.01",
     "300.01"),
]


def test_ledger_tiers_and_floors(spark):
    for rows, avg, total, fee, pay, tips, reward in LEDGER_CASES:
        facts, couriers = _deliveries(spark, rows)
        out = marts.courier_ledger(facts, couriers, dt.date(2024, 1, 10)).collect()
        assert len(out) == 1
        r = out[0]
        assert (r.rate_avg, r.orders_total_sum, r.order_processing_fee) == (D(avg), D(total), D(fee))
        assert (r.courier_order_sum, r.courier_tips_sum, r.courier_reward_sum) == (D(pay), D(tips), D(reward))
        assert r.orders_count == len(rows)


def test_mean_just_below_a_tier_bound_keeps_the_lower_tier(spark):
    # 10,001 ratings of 4 and 89,999 of 5: the mean is 4.89999, so the 8% tier applies.
    facts = spark.range(100_000).select(
        F.col("id").alias("delivery_id"), F.col("id").alias("order_id"), F.lit(1).cast("bigint").alias("courier_id"),
        F.when(F.col("id") < 10_001, 4).otherwise(5).alias("rate"),
        F.lit(D("1000.00")).cast("decimal(14,2)").alias("total_sum"),
        F.lit(D("0.00")).cast("decimal(14,2)").alias("tip_sum"),
        F.lit(2024).alias("order_year"), F.lit(1).alias("order_month"))
    couriers = spark.createDataFrame([(1, "c1", "C")], "id bigint, courier_id string, courier_name string")
    r = marts.courier_ledger(facts, couriers).first()
    assert r.rate_avg == D("4.89999")
    assert r.courier_order_sum == D("17500000")  # 100,000 × max(8% × 1000, 175)


def test_surrogate_keys_are_consecutive_in_order(spark):
    df = spark.range(5000).select((F.lit(5000) - F.col("id")).alias("k"))
    out = assign_surrogate_keys(df, ["k"], start=10, partitions=7).orderBy("k").collect()
    assert [r.id for r in out] == list(range(11, 5011))


def test_first_per_key_takes_the_earliest_version(spark):
    df = spark.createDataFrame([("a", 2, "late"), ("a", 1, "early"), ("b", 5, "only")], "k string, t int, v string")
    got = {r.k: r.v for r in first_per_key(df, ["k"], ["t"]).collect()}
    assert got == {"a": "early", "b": "only"}


def test_batch_limit_never_splits_equal_times(spark):
    ts = dt.datetime(2024, 1, 1, 12)
    df = spark.createDataFrame([("x", ts), ("y", ts), ("z", ts), ("w", ts + dt.timedelta(seconds=1))],
                               "_id string, update_ts timestamp_ntz")
    batch, upper = keyset_batch(df, "update_ts", dt.datetime(2022, 1, 1), 2)
    assert sorted(r._id for r in batch.collect()) == ["x", "y", "z"]
    assert upper == ts


def test_strict_timestamp_parsing(spark):
    df = spark.createDataFrame([("2024-02-01 00:20:00.5",), ("2024-02-30 00:00:00",), (" 2024-01-01 00:00:00",),
                                ("2024-01-01 00:00:00.1234567",), ("2024-01-01 10:11:12",)], "s string")
    got = [r.t for r in df.select(parse_timestamp(F.col("s")).alias("t")).collect()]
    assert got == [dt.datetime(2024, 2, 1, 0, 20, 0, 500000), None, None, None, dt.datetime(2024, 1, 1, 10, 11, 12)]


def test_canonical_json_text():
    assert canonical_text('{"b": 1.50, "a": {"y": null, "x": "Кафе"}}') == '{"a":{"x":"Кафе","y":null},"b":1.50}'
    assert canonical_text('{"a": "quote \\" and \\n"}') == '{"a":"quote \\" and \\n"}'
    assert canonical_text('{"a": 1') is None


# ---- the whole warehouse on one hand-written order ---------------------------

def _write_sources(spark, folder, *, with_user=True, extra_orders=()):
    """Source tables for the single-order example (values made up for the test)."""
    ts = dt.datetime

    def write(name, rows):
        spark.createDataFrame(rows, schemas.SOURCES[name]).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet")
    write("loyalty_ranks", [(1, "Newcomer", D("0"), D("0"))])
    write("bonus_users", [(1, "u1")])
    users = [("u1", "Анна", "anna", ts(2024, 1, 1, 9))] if with_user else []
    write("user_docs", users)
    menu = [("p1", "Soup", D("300.00"), None), ("p2", "Tea", D("150.50"), "drinks")]
    write("restaurant_docs", [("r1", "Кафе", ts(2024, 1, 1, 10), menu)])
    orders = [("o1", ts(2024, 1, 31, 23, 50), "CLOSED", ts(2024, 2, 1, 0, 21), ("r1",), ("u1",), [], D("750.50"),
               D("100"), D("650.50"), D("37.50"), [("CLOSED", ts(2024, 2, 1, 0, 21))])]
    orders += list(extra_orders)
    write("order_docs", orders)
    payload = ('{"user_id": 1, "order_id": "o1", "order_date": "2024-01-31 23:50:00", "product_payments": ['
               '{"product_id": "p1", "product_name": "Soup", "price": 300, "quantity": 2, "product_cost": 600, '
               '"bonus_payment": 100, "bonus_grant": 30}, {"product_id": "p2", "product_name": "Tea", '
               '"price": 150.50, "quantity": 1, "product_cost": 150.50, "bonus_payment": 0, "bonus_grant": 7.50}]}')
    write("bonus_outbox", [(1, ts(2024, 2, 1, 0, 30), "bonus_transaction", payload)])
    write("courier_api", [(ts(2024, 2, 2, 3), '{"_id": "c1", "name": "Courier One"}')])
    delivery = ('{"order_id": "o1", "delivery_id": "d1", "courier_id": "c1", "address": "1 Main St", '
                '"delivery_ts": "2024-02-01 00:20:00.5", "rate": 5, "tip_sum": 40, "sum": 750.50}')
    write("delivery_api", [(ts(2024, 2, 2, 3), delivery)])


def test_one_order_end_to_end(spark):
    folder = tempfile.mkdtemp(prefix="sources-")
    _write_sources(spark, folder)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="warehouse-"))
    wh.run(Sources(spark, folder))
    s = wh.settlement().collect()
    assert len(s) == 1
    s = s[0]
    assert (s.restaurant_id, s.settlement_date, s.orders_count) == ("r1", dt.date(2024, 1, 31), 1)
    assert (s.orders_total_sum, s.orders_bonus_payment_sum, s.orders_bonus_granted_sum) == (
        D("750.50"), D("100"), D("37.50"))
    assert (s.order_processing_fee, s.restaurant_reward_sum) == (D("187.625"), D("462.875"))
    led = wh.ledger().collect()
    assert len(led) == 1
    r = led[0]
    assert (r.courier_id, r.settlement_year, r.settlement_month, r.orders_count) == ("c1", 2024, 1, 1)
    assert (r.orders_total_sum, r.rate_avg, r.order_processing_fee) == (D("750.50"), D("5"), D("187.625"))
    assert (r.courier_order_sum, r.courier_tips_sum, r.courier_reward_sum) == (D("200"), D("40"), D("238"))

    # A rerun with no new input changes nothing.
    before = {n: wh.dim(n).count() for n in ("dm_orders", "fct_product_sales", "fct_deliveries")}
    wh.run(Sources(spark, folder))
    assert before == {n: wh.dim(n).count() for n in ("dm_orders", "fct_product_sales", "fct_deliveries")}


def test_missing_user_halts_orders_until_it_arrives(spark):
    ts = dt.datetime
    later = [("o2", ts(2024, 2, 1, 1), "CLOSED", ts(2024, 2, 1, 1, 30), ("r1",), ("u2",), [], D("1"), D("0"),
              D("1"), D("0"), []),
             ("o3", ts(2024, 2, 1, 2), "CLOSED", ts(2024, 2, 1, 2, 30), ("r1",), ("u1",), [], D("1"), D("0"),
              D("1"), D("0"), [])]
    folder = tempfile.mkdtemp(prefix="sources-")
    _write_sources(spark, folder, extra_orders=later)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="warehouse-"))
    wh.run(Sources(spark, folder), targets=["dm_orders"])
    assert sorted(r.order_key for r in wh.dim("dm_orders").collect()) == ["o1"]

    users = spark.createDataFrame([("u1", "Анна", "anna", ts(2024, 1, 1, 9)), ("u2", "Bo", "bo", ts(2024, 2, 3))],
                                  schemas.USER_DOCS)
    users.coalesce(1).write.mode("overwrite").parquet(f"{folder}/user_docs.parquet")
    wh.run(Sources(spark, folder), targets=["dm_orders"])
    assert sorted(r.order_key for r in wh.dim("dm_orders").collect()) == ["o1", "o2", "o3"]


def test_replacing_a_month_without_facts_empties_it(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="warehouse-"))
    facts, couriers = _deliveries(spark, [(5, 1000, 0)], month=3)
    rows = marts.courier_ledger(facts, couriers)
    other, _ = _deliveries(spark, [(4, 500, 0)], month=4)
    for part in (rows, marts.courier_ledger(other, couriers)):
        wh.tables.write("cdm/dm_courier_ledger", part)
        wh.tables.save("dm_courier_ledger")
    wh.replace_ledger_month(dt.date(2024, 3, 1))
    months = sorted((r.settlement_year, r.settlement_month) for r in wh.ledger().collect())
    assert months == [(2024, 4)]


def test_late_sales_refresh_every_measure_of_a_settled_day(spark):
    folder = tempfile.mkdtemp(prefix="sources-")
    _write_sources(spark, folder)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="warehouse-"))
    wh.run(Sources(spark, folder))
    first = wh.settlement().first()
    outbox = spark.read.parquet(f"{folder}/bonus_outbox.parquet")
    # A second, made-up sale for the same order arrives after the day was settled.
    more = ('{"user_id": 1, "order_id": "o1", "order_date": "2024-01-31 23:50:00", "product_payments": ['
            '{"product_id": "p2", "product_name": "Tea", "price": 150.50, "quantity": 2, "product_cost": 301, '
            '"bonus_payment": 1, "bonus_grant": 3}]}')
    extra = spark.createDataFrame([(2, dt.datetime(2024, 2, 1, 1), "bonus_transaction", more)], schemas.BONUS_OUTBOX)
    outbox.unionByName(extra).coalesce(1).write.mode("overwrite").parquet(f"{folder}/bonus_outbox_next.parquet")
    nxt = Sources(spark, folder).replacing(bonus_outbox=spark.read.parquet(f"{folder}/bonus_outbox_next.parquet"))
    wh.run(nxt)
    rows = wh.settlement().collect()
    assert len(rows) == 1
    s = rows[0]
    assert s.orders_count == 1
    assert s.orders_total_sum == first.orders_total_sum + D("301")
    assert s.order_processing_fee == (first.orders_total_sum + D("301")) * D("0.25")
    assert s.orders_bonus_payment_sum == first.orders_bonus_payment_sum + D("1")
