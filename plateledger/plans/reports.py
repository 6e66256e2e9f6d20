"""Reports over the loaded warehouse: payouts, pay corrections, ranks, retention, delivery times, dishes and old table versions.

Running totals are kept per calendar day first, so a restaurant or account that owns
a large share of all rows is not summed up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from plateledger import schemas
from plateledger.operators.merge import first_per_key, last_per_key
from plateledger.operators.parse import parse_bonus_events, parse_deliveries
from plateledger.plans import dds, marts


def restaurant_payouts(settlement: DataFrame) -> DataFrame:
    """Payments per restaurant and settlement date; a negative balance is carried until rewards cover it.

    All payments up to a date are the highest sum of rewards reached by then, if positive.
    """
    days = Window.partitionBy("restaurant_id").orderBy("settlement_date")
    so_far = days.rowsBetween(Window.unboundedPreceding, 0)
    summed = settlement.withColumn("earned", F.sum("restaurant_reward_sum").over(so_far))
    paid = summed.withColumn("paid", F.greatest(F.max("earned").over(so_far), F.lit(0).cast("decimal(19,5)")))
    before = F.coalesce(F.lag("paid").over(days), F.lit(0))
    return paid.select("restaurant_id", "settlement_date", F.col("restaurant_reward_sum").alias("reward_sum"),
                       (F.col("paid") - before).cast(schemas.MEASURE).alias("paid_sum"),
                       (F.col("earned") - F.col("paid")).cast(schemas.MEASURE).alias("balance_sum"))


def courier_pay_corrections(facts: DataFrame, couriers: DataFrame, fetches: DataFrame) -> DataFrame:
    """Courier months whose pay differs once each delivery has the values of its last valid document.

    The order, courier and month of a delivery stay those of its fact.
    """
    valid = parse_deliveries(fetches).where("fact_ok").select(
        F.col("delivery_id").alias("delivery_key"), "fetched_at", "doc", "rate", "tip_sum", "total_sum")
    last = last_per_key(valid, ["delivery_key"], ["fetched_at", "doc"]).drop("fetched_at", "doc")
    revised = facts.drop("rate", "tip_sum", "total_sum").join(last, "delivery_key")
    key = ["courier_id", "settlement_year", "settlement_month"]
    old, new = (marts.courier_ledger(f, couriers).select(*key, F.col("courier_reward_sum").alias(name))
                for f, name in ((facts, "paid_reward_sum"), (revised, "revised_reward_sum")))
    correction = (F.col("revised_reward_sum") - F.col("paid_reward_sum")).cast(schemas.MEASURE)
    return old.join(new, key).select("*", correction.alias("correction")).where("correction <> 0")


def loyalty_rank_history(outbox: DataFrame, accounts: DataFrame, ranks: list[Row]) -> DataFrame:
    """When the payments of each loyalty account first reached the threshold of each of the few ``ranks``.

    An event published twice counts once. A rank is kept if the total falls later.
    """
    levels = sorted({(r.id, r.name, r.min_payment_threshold) for r in ranks if None not in (r.id, r.min_payment_threshold)})
    events = dds.sales_events(outbox).select("id", "event_ts", "event_value").dropDuplicates(["event_ts", "event_value"])
    valid = parse_bonus_events(events).where("NOT malformed AND user_id IS NOT NULL AND event_ts IS NOT NULL")
    paid = F.aggregate("lines", F.lit(0).cast("decimal(24,2)"),
                       lambda s, x: (s + x["product_cost"] - x["bonus_payment"]).cast("decimal(24,2)"))
    moments = valid.groupBy(F.col("user_id").alias("account_id"), "event_ts").agg(F.sum(paid).alias("paid")).withColumn(
        "day", F.to_date("event_ts"))
    # Totals of earlier days first, then the moments of each day.
    earlier = Window.partitionBy("account_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("account_id", "day").orderBy("event_ts").rowsBetween(Window.unboundedPreceding, 0)
    days = moments.groupBy("account_id", "day").agg(F.sum("paid").alias("paid")).select(
        "account_id", "day", F.coalesce(F.sum("paid").over(earlier), F.lit(0)).alias("before"))
    totals = moments.withColumn("today", F.sum("paid").over(within)).join(days, ["account_id", "day"]).withColumn(
        "paid_sum", (F.col("before") + F.col("today")).cast("decimal(24,2)"))
    table = F.array(*[F.struct(F.lit(i).cast("long").alias("rank_id"), F.lit(name).cast("string").alias("rank_name"),
                               F.lit(least).cast(schemas.MEASURE).alias("least")) for i, name, least in levels]).cast(
        "array<struct<rank_id:bigint,rank_name:string,least:decimal(19,5)>>")
    reached = totals.select("account_id", "event_ts", "paid_sum", F.inline(F.filter(table, lambda r: r["least"] <= F.col("paid_sum"))))
    first = reached.groupBy("account_id", "rank_id", "rank_name").agg(F.min(F.struct("event_ts", "paid_sum")).alias("first"))
    customers = accounts.groupBy(F.col("id").alias("account_id")).agg(F.min("order_user_id").alias("customer_key"))
    return first.join(customers, "account_id", "left").select(
        "account_id", "customer_key", "rank_id", "rank_name", F.col("first.event_ts").alias("reached_at"), "first.paid_sum")


def customer_retention(orders: DataFrame) -> DataFrame:
    """Customers of each starting month who order again, by months since then."""
    active = orders.groupBy("user_key", F.trunc("order_ts", "month").alias("month")).agg(F.count("*").alias("orders"))
    cohort = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_key")))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    counts = cohort.groupBy("cohort_month", since).agg(F.count("*").alias("customers"), F.sum("orders").alias("orders"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return counts.select("cohort_month", "months_since", size.alias("cohort_size"), "customers", "orders")


def delivery_times(facts: DataFrame, orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of minutes from order to delivery, per restaurant and order month.

    Equal times are counted before they are sorted, so no group is held in memory.
    """
    placed = orders.select(F.col("id").alias("order_id"), "restaurant_key", "order_ts")
    brought = deliveries.select(F.col("id").alias("delivery_id"), "delivery_ts")
    took = F.unix_micros(F.col("delivery_ts").cast("timestamp")) - F.unix_micros(F.col("order_ts").cast("timestamp"))
    group = ["restaurant_key", "month"]
    times = facts.select("order_id", "delivery_id").join(placed, "order_id").join(brought, "delivery_id").groupBy(
        "restaurant_key", F.trunc("order_ts", "month").alias("month"), took.alias("took")).agg(F.count("*").alias("n"))
    upto = F.sum("n").over(Window.partitionBy(*group).orderBy("took").rowsBetween(Window.unboundedPreceding, 0))
    ranked = times.withColumn("upto", upto).join(times.groupBy(*group).agg(F.sum("n").alias("deliveries")), group)

    def minutes(percent: int):
        return F.min(F.when(F.col("upto") * 100 >= F.col("deliveries") * percent, F.col("took"))) / 60_000_000

    return ranked.groupBy(*group, "deliveries").agg(minutes(50).alias("median_minutes"), minutes(90).alias("p90_minutes")).select(
        *group, "deliveries", "median_minutes", "p90_minutes")


def dishes_ordered_together(order_docs: DataFrame) -> DataFrame:
    """Pairs of dishes in the same orders of a restaurant, and how much more often than by chance (lift)."""
    final = order_docs.where(F.col("final_status").isin(*schemas.FINAL_STATUSES)).select(
        "_id", "update_ts", F.col("restaurant.id").alias("restaurant_key"), F.col("order_items.id").alias("items"))
    dishes = F.array_sort(F.array_distinct(F.array_compact("items")))
    baskets = first_per_key(final, ["_id"], ["update_ts"]).select("restaurant_key", dishes.alias("dishes")).where(
        "restaurant_key IS NOT NULL AND size(dishes) > 0")
    orders = baskets.groupBy("restaurant_key").agg(F.count("*").alias("orders"))
    single = baskets.select("restaurant_key", F.explode("dishes").alias("product")).groupBy("restaurant_key", "product").agg(
        F.count("*").alias("n"))
    firsts = baskets.select("restaurant_key", "dishes", F.posexplode("dishes").alias("at", "product_a"))
    rest = F.slice("dishes", F.col("at") + 2, F.size("dishes"))
    pairs = firsts.select("restaurant_key", "product_a", F.explode(rest).alias("product_b")).groupBy(
        "restaurant_key", "product_a", "product_b").agg(F.count("*").alias("orders_together"))
    for side in "ab":
        pairs = pairs.join(single.select("restaurant_key", F.col("product").alias(f"product_{side}"), F.col("n").alias(f"orders_{side}")),
                           ["restaurant_key", f"product_{side}"])
    lift = F.col("orders_together") * F.col("orders") / (F.col("orders_a") * F.col("orders_b"))
    return pairs.join(orders, "restaurant_key").select(
        "restaurant_key", "product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def table_generations(versions: DataFrame, reads: DataFrame) -> DataFrame:
    """Committed table versions that a later one replaced and that nobody still reads, with the time they became free."""
    later = Window.partitionBy("table_name", "month").orderBy("committed_at", "version_id")
    replaced = versions.where("committed_at IS NOT NULL").select("version_id", "table_name", "month", "committed_at").distinct().withColumn(
        "replaced_at", F.lead("committed_at").over(later)).where("replaced_at IS NOT NULL")
    ends = reads.groupBy("version_id").agg(F.max("ended_at").alias("last_end"), F.bool_or(F.col("ended_at").isNull()).alias("in_use"))
    return replaced.join(ends, "version_id", "left").where("NOT coalesce(in_use, false)").select(
        "version_id", "table_name", "month", "replaced_at", F.greatest("replaced_at", "last_end").alias("free_since"))
