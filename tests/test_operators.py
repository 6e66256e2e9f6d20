"""Every source check, projection and small load on rows written by hand, with the whole result spelled out."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal as D

import pytest

from plateledger import queries as q
from plateledger import schemas

AT, LATER = dt.datetime(2024, 1, 1, 3), dt.datetime(2024, 1, 6, 3)
GOOD = {"order_id": "o1", "delivery_id": "d1", "courier_id": "c1", "address": "1 Main St", "delivery_ts": "2024-01-01 10:00:00.5",
        "rate": "5", "tip_sum": 1.5, "sum": 20}
LINE = {"product_id": "p1", "product_name": "Soup", "price": 3, "quantity": 2.0, "product_cost": 6, "bonus_payment": 1, "bonus_grant": 0.5}


def order(key, status, at, user="u1", restaurant="r1", cost="6", date=dt.datetime(2024, 1, 1, 9)):
    return (key, date, status, at, (restaurant,), (user,), [("p1", "Soup", D(3), 2)], D(cost), D(1), D(5), D(0), [(status, at)])


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """One small set of source tables, made up for these tests."""
    place = str(tmp_path_factory.mktemp("sources"))
    event = {"user_id": 1, "order_id": "o1", "order_date": "2024-01-01 09:00:00", "product_payments": [LINE, LINE]}
    rows = {
        "loyalty_ranks": [(1, "New", D(0), D(0))],
        "bonus_users": [(1, "u1"), (2, "ghost")],
        "bonus_outbox": [(1, AT, "bonus_transaction", json.dumps(event)), (2, AT, "bonus_transaction", "{"),
                         (3, AT, "bonus_transaction", json.dumps({**event, "order_id": "o9", "user_id": 9, "product_payments": []}))],
        "user_docs": [("u1", "Ann", "ann", AT), ("u1", "Ann", "ann2", LATER), ("u2", "Bo", None, AT)],
        "restaurant_docs": [("r1", "Café", AT, [("p1", "Soup", D(3), None), ("p2", "Tea", D(-1), "x")]),
                            ("r1", "Café", LATER, [("p1", "Soup", D(4), None), ("p3", "Pie", D(5), None)]),
                            ("r2", "Bar", AT, [("p1", "Soup", D(3), None)])],
        "order_docs": [order("o1", "OPEN", AT), order("o1", "CLOSED", LATER), order("o2", "CANCELLED", LATER, user="u7", cost="-6"),
                       order("o3", "OPEN", AT, restaurant=None, date=dt.datetime(2021, 1, 1))],
        "courier_api": [(AT, '{"_id": "c1", "name": "Cy"}'), (AT, "[1]")],
        "delivery_api": [(AT, json.dumps(GOOD)), (AT, json.dumps({**GOOD, "delivery_id": "d2", "rate": 6, "tip_sum": -1, "courier_id": "c9"})),
                         (LATER, json.dumps({"delivery_id": "d3", "order_id": None, "sum": "x", "address": "2 Main St",
                                             "delivery_ts": "2024-01-05 10:00:00"})), (LATER, "{"), (LATER, json.dumps({**GOOD, "tip_sum": 2}))],
    }
    for name, data in rows.items():
        spark.createDataFrame(data, schemas.SOURCES[name]).write.parquet(f"{place}/{name}.parquet")
    return place


def result(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def test_projections(spark, folder):
    parsed = {r.delivery_id: r for r in q.parse_documents(spark, folder).collect()}
    assert tuple(parsed["d2"])[2:] == ("o1", "d2", "c9", "1 Main St", dt.datetime(2024, 1, 1, 10, 0, 0, 500000), 6, D(-1), D(20))
    assert parsed[None].parse_ok is False and parsed["d3"].total_sum is None
    assert result(q.explode_payments(spark, folder)) == [
        (1, n, "o1", 1, "p1", "Soup", D(3), 2, D(6), D(1), D("0.5")) for n in (0, 1)]
    users = {(r.object_id, r.update_ts): json.loads(r.object_value) for r in q.to_envelope(spark, folder).collect() if r.source == "user_docs"}
    assert users["u2", AT] == {"_id": "u2", "name": "Bo", "login": None, "update_ts": "2024-01-01 03:00:00"}
    assert ("courier_api", "c1", '{"_id": "c1", "name": "Cy"}', AT) in result(q.to_envelope(spark, folder))
    times = [tuple(r)[1:] for r in q.normalize_document(spark, folder).where("_id = 'o2'").collect()]
    assert times == [("2024-01-01 09:00:00", "2024-01-06 03:00:00", ["2024-01-06 03:00:00"])]


def test_staged_documents_keep_their_first_id_and_latest_version(spark, folder):
    for job, expected in ((q.stg_order_users, [(1, "u1", LATER), (2, "u2", AT)]), (q.stg_order_restaurants, [(1, "r1", LATER), (2, "r2", AT)]),
                          (q.stg_order_orders, [(1, "o1", LATER), (2, "o3", AT), (3, "o2", LATER)])):
        rows = job(spark, folder).collect()
        assert sorted((r.id, r.object_id, r.update_ts) for r in rows) == expected
        assert all(json.loads(r.object_value)["_id"] == r.object_id for r in rows)


def test_snapshots_hold_the_latest_fetch(spark, folder):
    for job, key in ((q.stg_deliveries, "object_id"), (q.replace_snapshot, "delivery_id")):
        assert sorted(r[key] for r in job(spark, folder).collect()) == ["d1", "d3"]
        assert sorted(r[key] for r in job(spark, folder, AT).collect()) == ["d1", "d2"]


def test_dimensions_keep_first_valid_versions(spark, folder):
    assert [(r.id, r.restaurant_id, r.restaurant_name, r.active_from) for r in sorted(q.dm_restaurants(spark, folder).collect())] == [
        (1, "r1", "Café", AT), (2, "r2", "Bar", AT)]
    assert sorted((r.product_id, r.product_price, r.restaurant_key) for r in q.dm_products(spark, folder).collect()) == [
        ("p1", D(3), "r1"), ("p3", D(5), "r1")]
    assert sorted((r.delivery_id, r.address) for r in q.dm_deliveries(spark, folder).collect()) == [
        ("d1", "1 Main St"), ("d2", "1 Main St"), ("d3", "2 Main St")]


def test_star_join_and_waiting_orders(spark, folder):
    assert result(q.star_join(spark, folder)) == [(1, n, "o1", "r1", "Café", dt.date(2024, 1, 1), D(6), D(1)) for n in (0, 1)]
    assert result(q.orders_waiting(spark, folder)) == [("o2", LATER, "missing_user", "u7")]
