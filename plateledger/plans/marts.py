"""Facts → marts: daily restaurant settlement and monthly courier ledger.

Both marts aggregate first and look up names afterwards: the measures are
summed map-side per (restaurant, day) or (courier, month) before any shuffle,
so a restaurant or courier that owns a large share of all rows never lands in
one task; the name lookup then joins one row per group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plateledger.functions import money as M

SETTLEMENT_COLUMNS = ["restaurant_id", "restaurant_name", "settlement_date", "orders_count",
                      "orders_total_sum", "orders_bonus_payment_sum", "orders_bonus_granted_sum",
                      "order_processing_fee", "restaurant_reward_sum"]
SETTLEMENT_SCHEMA = T.StructType(
    [T.StructField("restaurant_id", T.StringType()), T.StructField("restaurant_name", T.StringType()),
     T.StructField("settlement_date", T.DateType()), T.StructField("orders_count", T.IntegerType())]
    + [T.StructField(c, T.DecimalType(19, 5)) for c in SETTLEMENT_COLUMNS[4:]]
    + [T.StructField("settlement_month", T.StringType())])
LEDGER_SCHEMA = T.StructType(
    [T.StructField("courier_id", T.StringType()), T.StructField("courier_name", T.StringType()),
     T.StructField("orders_count", T.IntegerType())]
    + [T.StructField(c, T.DecimalType(19, 5)) for c in (
        "orders_total_sum", "rate_avg", "order_processing_fee", "courier_order_sum", "courier_tips_sum", "courier_reward_sum")]
    + [T.StructField("settlement_year", T.IntegerType()), T.StructField("settlement_month", T.IntegerType())])
LEDGER_COLUMNS = ["courier_id", "courier_name", "settlement_year", "settlement_month", "orders_count",
                  "orders_total_sum", "rate_avg", "order_processing_fee", "courier_order_sum",
                  "courier_tips_sum", "courier_reward_sum"]


ORDER_TOTALS = T.StructType([
    T.StructField("order_id", T.LongType()), T.StructField("restaurant_id", T.LongType()),
    T.StructField("order_date", T.DateType()), *[T.StructField(c, T.DecimalType(24, 2)) for c in ("total", "bonus", "granted")],
    T.StructField("order_month", T.StringType())])
ORDER_BITMAPS = T.StructType([
    T.StructField("restaurant_id", T.LongType()), T.StructField("order_date", T.DateType()),
    T.StructField("bucket", T.LongType()), T.StructField("orders", T.LongType()), T.StructField("lines", T.LongType())])


def order_totals(facts: DataFrame) -> DataFrame:
    """Sums of the given sales lines for each order; those of several loads add up."""
    return facts.groupBy("order_id", "restaurant_id", "order_date").agg(
        F.sum("total_sum").alias("total"), F.sum("bonus_payment").alias("bonus"), F.sum("bonus_grant").alias("granted")).withColumn(
        "order_month", F.date_format("order_date", "yyyy-MM"))


def settlement_report(totals: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Amount owed to each restaurant per order date, over the given order totals.

    orders_count counts distinct orders (a twice-published event counts once
    there and twice in the sums); the fee is 25% of the total and the reward
    total - bonus payments - fee, which may be negative.
    """
    per_order = totals.groupBy("restaurant_id", "order_date", "order_id").agg(
        F.sum("total").alias("t"), F.sum("bonus").alias("b"), F.sum("granted").alias("g"))
    daily = per_order.groupBy("restaurant_id", "order_date").agg(
        F.count("*").alias("orders_count"), F.sum("t").alias("t"), F.sum("b").alias("b"), F.sum("g").alias("g"))
    names = restaurants.select(F.col("id").alias("restaurant_id"), F.col("restaurant_id").alias("restaurant_key"),
                               "restaurant_name")
    out = daily.join(names, "restaurant_id", "inner")
    total, bonus = F.col("t"), F.col("b")
    return out.select(
        F.col("restaurant_key").alias("restaurant_id"), "restaurant_name",
        F.col("order_date").alias("settlement_date"), F.col("orders_count").cast("int").alias("orders_count"),
        M.measure(total).alias("orders_total_sum"), M.measure(bonus).alias("orders_bonus_payment_sum"),
        M.measure(F.col("g")).alias("orders_bonus_granted_sum"),
        M.measure(M.processing_fee(total)).alias("order_processing_fee"),
        M.measure(M.restaurant_reward(total, bonus)).alias("restaurant_reward_sum"),
        F.date_format("order_date", "yyyy-MM").alias("settlement_month"))


def order_bitmaps(facts: DataFrame) -> DataFrame:
    """The orders of each restaurant and day as bitmaps over order ids, with the number of lines.

    A bitmap holds 64 neighbouring ids, and only those with an order are kept: a
    restaurant has few of a day's orders, so longer ones would be nearly empty.
    """
    bit = F.expr("shiftleft(1L, CAST(order_id & 63 AS INT))")
    return facts.groupBy("restaurant_id", "order_date", F.shiftright("order_id", 6).alias("bucket")).agg(
        F.bit_or(bit).alias("orders"), F.count("*").alias("lines"))


def distinct_orders(bitmaps: DataFrame) -> DataFrame:
    """Exact distinct orders and lines of each restaurant and day.

    Bitmaps of different loads are merged, so an order in several of them counts once.
    """
    merged = bitmaps.groupBy("restaurant_id", "order_date", "bucket").agg(
        F.bit_count(F.bit_or("orders")).alias("orders"), F.sum("lines").alias("lines"))
    return merged.groupBy("restaurant_id", "order_date").agg(F.sum("orders").alias("orders"), F.sum("lines").alias("lines"))


def courier_month_totals(facts: DataFrame) -> DataFrame:
    """Per courier and order month, counts, sums and the pay of every tier.

    The tier depends on the group's mean rating, which is known only after the
    aggregation, so the per-delivery pay of all four tiers is summed in the
    same pass and the right one is picked afterwards.
    """
    pay = [F.sum(M.delivery_pay(F.col("total_sum"), i)).alias(f"pay{i}") for i in range(len(M.COURIER_TIERS))]
    return facts.groupBy("courier_id", "order_year", "order_month").agg(
        F.count("*").alias("deliveries"), F.sum(F.col("rate").cast("bigint")).alias("rating_sum"),
        F.sum("total_sum").alias("total"), F.sum("tip_sum").alias("tips"), *pay)


def ledger_from_totals(totals: DataFrame, couriers: DataFrame) -> DataFrame:
    """Ledger columns from per-group totals, with the courier's business key and name."""
    tier = M.tier_index(F.col("rating_sum"), F.col("deliveries"))
    order_sum = M.tier_pick(tier, [F.col(f"pay{i}") for i in range(len(M.COURIER_TIERS))])
    names = couriers.select(F.col("id").alias("courier_id"), F.col("courier_id").alias("courier_key"),
                            "courier_name")
    out = totals.join(names, "courier_id", "inner")
    return out.select(
        F.col("courier_key").alias("courier_id"), "courier_name",
        F.col("order_year").cast("int").alias("settlement_year"),
        F.col("order_month").cast("int").alias("settlement_month"),
        F.col("deliveries").cast("int").alias("orders_count"),
        M.measure(F.col("total")).alias("orders_total_sum"),
        M.mean_rating(F.col("rating_sum"), F.col("deliveries")).alias("rate_avg"),
        M.measure(M.processing_fee(F.col("total"))).alias("order_processing_fee"),
        M.measure(order_sum).alias("courier_order_sum"),
        M.measure(F.col("tips")).alias("courier_tips_sum"),
        M.measure(order_sum + F.col("tips") * M.dec(M.TIP_SHARE)).alias("courier_reward_sum"))


def courier_ledger(facts: DataFrame, couriers: DataFrame, ds: dt.date | None = None) -> DataFrame:
    """The courier ledger for the month of ``ds`` (every month when ``ds`` is None).

    Facts carry their order's year and month, so the month filter prunes
    partitions of a month-partitioned fact table.
    """
    if ds is not None:
        facts = facts.where((F.col("order_year") == ds.year) & (F.col("order_month") == ds.month))
    return ledger_from_totals(courier_month_totals(facts), couriers)
