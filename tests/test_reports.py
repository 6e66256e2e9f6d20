"""Warehouse reports on small rows made up for the test, with every result written out."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal as D

from pyspark.sql import Row

from plateledger import schemas
from plateledger.plans import reports


def at(month: int, day: int = 1, minute: float = 0) -> dt.datetime:
    return dt.datetime(2024, month, day, 10) + dt.timedelta(minutes=minute)


def test_negative_balances_are_carried_until_covered(spark):
    random.seed(5)
    rewards = {r: [D(random.randint(-500, 500)) / 100 for _ in range(30)] for r in "ab"}
    rows = [(r, dt.date(2024, 1, 1) + dt.timedelta(days=3 * i), x) for r, xs in rewards.items() for i, x in enumerate(xs)]
    found = reports.restaurant_payouts(spark.createDataFrame(rows, "restaurant_id string, settlement_date date, restaurant_reward_sum decimal(19,5)"))
    paid = {(r.restaurant_id, r.settlement_date): (r.reward_sum, r.paid_sum, r.balance_sum) for r in found.collect()}
    balance = dict.fromkeys(rewards, D(0))
    for name, day, reward in rows:
        due = balance[name] + reward
        balance[name] = min(due, D(0))
        assert paid[name, day] == (reward, max(due, D(0)), balance[name])
    assert len(paid) == len(rows)


def test_later_ratings_can_move_a_courier_into_another_tier(spark):
    def doc(key: str, rate: object, tip: object = 0) -> str:
        return (f'{{"order_id": "o", "delivery_id": "{key}", "courier_id": "c", "address": "a", "delivery_ts": "2024-01-01 10:00:00", '
                f'"rate": {rate}, "tip_sum": {tip}, "sum": 10000}}')

    facts = spark.createDataFrame([(1, "x", 5, D(0), D(10000), 2024, 1), (1, "y", 5, D(0), D(10000), 2024, 1), (2, "z", 5, D(0), D(10000), 2024, 1)],
                                  "courier_id long, delivery_key string, rate int, tip_sum decimal(14,2), total_sum decimal(14,2), order_year int, order_month int")
    couriers = spark.createDataFrame([(1, "c", "n"), (2, "d", "n")], "id long, courier_id string, courier_name string")
    fetches = spark.createDataFrame([(at(1), doc("x", 5)), (at(2), doc("x", 1)), (at(3), doc("x", 9)), (at(1), doc("y", 5)), (at(2), doc("y", 1)),
                                     (at(1), doc("z", 5)), (at(2), doc("z", '"5"'))], schemas.API_FETCH)
    rows = [tuple(r) for r in reports.courier_pay_corrections(facts, couriers, fetches).collect()]
    assert [r[:3] for r in rows] == [("c", 2024, 1)] and rows[0][5] == rows[0][4] - rows[0][3] < 0


def test_ranks_are_reached_once_and_kept(spark):
    def event(id_, when, user, *payments):
        lines = ", ".join(f'{{"product_id": "p", "price": 1, "quantity": 1, "product_cost": {cost}, "bonus_payment": {bonus}, "bonus_grant": 0}}'
                          for cost, bonus in payments)
        return (id_, when, "bonus_transaction", f'{{"order_id": "o", "user_id": {user}, "product_payments": [{lines}]}}')

    outbox = spark.createDataFrame([
        event(1, at(1), 1, (60, 0)), event(2, at(1), 1, (60, 0)), event(3, at(1, 1, 5), 1, (30, 0), (20.5, 0)), event(4, at(2), 1, (0, 100)),
        event(5, at(3), 1, (95, 0)), event(6, at(1), 2), event(7, at(1), '"x"', (900, 0)), (8, at(1), "user_rank", "{}")], schemas.BONUS_OUTBOX)
    accounts = spark.createDataFrame([(1, "u")], schemas.BONUS_USERS)
    ranks = [Row(id=i, name=n, min_payment_threshold=D(t)) for i, n, t in ((1, "none", 0), (2, "silver", 100), (3, "gold", 1000))]
    found = reports.loyalty_rank_history(outbox, accounts, ranks)
    assert sorted(tuple(r) for r in found.collect()) == sorted([
        (1, "u", 1, "none", at(1), D(60)), (1, "u", 2, "silver", at(1, 1, 5), D("110.5")), (2, None, 1, "none", at(1), D(0))],)
    assert reports.loyalty_rank_history(outbox, accounts, []).isEmpty()


def test_customers_return_in_later_months(spark):
    orders = spark.createDataFrame([("a", at(1, 31)), ("a", at(2)), ("a", at(2, 29)), ("b", at(1)), ("c", at(2)), ("b", at(12, 31))],
                                   "user_key string, order_ts timestamp_ntz")
    assert sorted(tuple(r) for r in reports.customer_retention(orders).collect()) == [
        (dt.date(2024, 1, 1), 0, 2, 2, 2), (dt.date(2024, 1, 1), 1, 2, 1, 2), (dt.date(2024, 1, 1), 11, 2, 1, 1), (dt.date(2024, 2, 1), 0, 1, 1, 1)]


def test_delivery_times_are_exact_values(spark):
    minutes = [30, 10.5, 20, 20, -5, 90, 41, 42, 43, 44]
    orders = spark.createDataFrame([(i, "r", at(1)) for i in range(10)] + [(10, "r", at(12))], "id long, restaurant_key string, order_ts timestamp_ntz")
    deliveries = spark.createDataFrame([(i, at(1, 1, m)) for i, m in enumerate(minutes)] + [(10, at(12, 1, 7))], "id long, delivery_ts timestamp_ntz")
    facts = spark.createDataFrame([(i, i) for i in range(11)], "order_id long, delivery_id long")
    assert sorted(tuple(r) for r in reports.delivery_times(facts, orders, deliveries).collect()) == [
        ("r", dt.date(2024, 1, 1), 10, 30.0, 44.0), ("r", dt.date(2024, 12, 1), 1, 7.0, 7.0)]
