"""Staging → dimensions and facts.

Each load reads the staged writes past its own cursor, parses them with a
declared schema, keeps the first valid version of every business key, skips
keys already loaded, assigns surrogate ids in load order, appends, and only
then saves its cursor. Facts resolve their parents by joins; what cannot
resolve yet is kept in a pending table and retried on every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plateledger import schemas
from plateledger.functions import json as J
from plateledger.functions.time import calendar_parts, open_end, parse_timestamp, truncate_seconds
from plateledger.operators.merge import assign_surrogate_keys, first_per_key, insert_if_absent, max_id
from plateledger.operators.parse import parse_bonus_events, payment_lines
from plateledger.operators.resolve import lookup, resolve_until_missing
from plateledger.session import checkpoint_root

# JSON text schemas of the staged order-system documents.
USER_JSON = "_id string, name string, login string, update_ts string"
RESTAURANT_JSON = ("_id string, name string, update_ts string, "
                   "menu array<struct<_id:string, name:string, price:decimal(14,2), category:string>>")
ORDER_JSON = ("_id string, date string, final_status string, update_ts string, "
              "restaurant struct<id:string>, user struct<id:string>")
# First and last year of an acceptable order time.
ORDER_YEARS = (2022, 2499)

DIM_USERS = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("user_id", T.StringType()),
    T.StructField("user_name", T.StringType()), T.StructField("user_login", T.StringType())])
DIM_RESTAURANTS = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("restaurant_id", T.StringType()),
    T.StructField("restaurant_name", T.StringType()),
    T.StructField("active_from", T.TimestampNTZType()), T.StructField("active_to", T.TimestampNTZType())])
DIM_PRODUCTS = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()), T.StructField("product_price", schemas.MONEY),
    T.StructField("restaurant_id", T.LongType()), T.StructField("restaurant_key", T.StringType()),
    T.StructField("active_from", T.TimestampNTZType()), T.StructField("active_to", T.TimestampNTZType())])
DIM_TIMESTAMPS = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("ts", T.TimestampNTZType()),
    T.StructField("year", T.ShortType()), T.StructField("month", T.ShortType()),
    T.StructField("day", T.ShortType()), T.StructField("time", T.StringType()),
    T.StructField("date", T.DateType())])
DIM_ORDERS = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("order_key", T.StringType()),
    T.StructField("order_status", T.StringType()), T.StructField("user_id", T.LongType()),
    T.StructField("restaurant_id", T.LongType()), T.StructField("timestamp_id", T.LongType()),
    T.StructField("user_key", T.StringType()), T.StructField("restaurant_key", T.StringType()),
    T.StructField("order_ts", T.TimestampNTZType())])
DIM_COURIERS = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("courier_id", T.StringType()),
    T.StructField("courier_name", T.StringType())])
DIM_DELIVERIES = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("delivery_id", T.StringType()),
    T.StructField("delivery_ts", T.TimestampNTZType()), T.StructField("address", T.StringType())])
FCT_PRODUCT_SALES = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("position", T.IntegerType()),
    T.StructField("product_id", T.LongType()), T.StructField("order_id", T.LongType()),
    T.StructField("product_key", T.StringType()), T.StructField("order_key", T.StringType()),
    T.StructField("count", T.IntegerType()), T.StructField("price", schemas.MONEY),
    T.StructField("total_sum", schemas.MONEY), T.StructField("bonus_payment", schemas.MONEY),
    T.StructField("bonus_grant", schemas.MONEY), T.StructField("restaurant_id", T.LongType()),
    T.StructField("order_date", T.DateType())])
FCT_DELIVERIES = T.StructType([
    T.StructField("delivery_id", T.LongType()), T.StructField("order_id", T.LongType()),
    T.StructField("courier_id", T.LongType()), T.StructField("delivery_key", T.StringType()),
    T.StructField("order_key", T.StringType()), T.StructField("courier_key", T.StringType()),
    T.StructField("rate", T.IntegerType()), T.StructField("tip_sum", schemas.MONEY),
    T.StructField("total_sum", schemas.MONEY),
    T.StructField("order_year", T.IntegerType()), T.StructField("order_month", T.IntegerType())])
SALES_PENDING = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("order_key", T.StringType()),
    T.StructField("reason", T.StringType()), T.StructField("event_ts", T.TimestampNTZType()),
    T.StructField("event_value", T.StringType())])
DELIVERIES_PENDING = T.StructType([
    T.StructField("delivery_key", T.StringType()), T.StructField("reason", T.StringType()),
    *[f for f in schemas.DELIVERY_LOG if f.name in (
        "fetched_at", "doc", "order_id", "delivery_id", "courier_id", "rate", "tip_sum", "total_sum")]])
# Final orders behind the first one whose user or restaurant is missing.
ORDERS_WAITING = T.StructType([
    T.StructField("order_key", T.StringType()), T.StructField("order_status", T.StringType()),
    T.StructField("user_key", T.StringType()), T.StructField("restaurant_key", T.StringType()),
    T.StructField("order_ts", T.TimestampNTZType()), T.StructField("update_ts", T.TimestampNTZType()),
    T.StructField("reason", T.StringType()), T.StructField("missing_key", T.StringType())])
QUARANTINE = T.StructType([
    T.StructField("source", T.StringType()), T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("doc", T.StringType()), T.StructField("failed", T.ArrayType(T.StringType()))])


# ---- version parsers: raw rows or staged JSON → typed versions -------------

def _documents(staged: DataFrame, schema: str) -> DataFrame:
    """Staged writes with their text parsed to ``doc``, once for each write whatever reads it afterwards."""
    return J.with_columns_once(staged, [F.from_json("object_value", schema).alias("doc")])


def user_versions(staged: DataFrame) -> DataFrame:
    """Staged user writes as (user_id, user_name, user_login, update_ts)."""
    return _documents(staged, USER_JSON).select(
        F.col("object_id").alias("user_id"), F.col("doc.name").alias("user_name"), F.col("doc.login").alias("user_login"),
        "update_ts")


def restaurant_versions(staged: DataFrame) -> DataFrame:
    """Staged restaurant writes as (restaurant_id, restaurant_name, update_ts, menu)."""
    return _documents(staged, RESTAURANT_JSON).select(
        F.col("object_id").alias("restaurant_id"), F.col("doc.name").alias("restaurant_name"), "update_ts",
        F.col("doc.menu").alias("menu"))


def _timed_orders(staged: DataFrame) -> DataFrame:
    """Staged writes of orders with a final status, parsed, with their order time."""
    final = _documents(staged, ORDER_JSON).where(F.col("doc.final_status").isin(*schemas.FINAL_STATUSES))
    return J.with_columns_once(final, [parse_timestamp(F.col("doc.date"), allow_fraction=False).alias("order_ts")])


def final_order_versions(staged: DataFrame) -> DataFrame:
    """Staged final order writes as (order_key, order_status, user_key, restaurant_key, order_ts, update_ts)."""
    return _timed_orders(staged).select(
        F.col("object_id").alias("order_key"), F.col("doc.final_status").alias("order_status"),
        F.col("doc.user.id").alias("user_key"), F.col("doc.restaurant.id").alias("restaurant_key"), "order_ts", "update_ts")


# ---- rejected input: rows for the quarantine table --------------------------

def rejected(rows: DataFrame, source: str, at: str, doc: str, rules: dict[str, Column]) -> DataFrame:
    """Input that breaks a rule, once, with the names of all rules it breaks."""
    failed = F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules.items()]))
    return rows.select(F.lit(source).alias("source"), F.col(at).alias("fetched_at"), F.col(doc).alias("doc"),
                       failed.alias("failed")).where(F.size("failed") > 0).distinct()


def rejected_users(staged: DataFrame) -> DataFrame:
    """User writes without an id, a name or a login."""
    doc = F.col("doc")
    return rejected(_documents(staged, USER_JSON), "user_docs", "update_ts", "object_value", {
        "missing__id": F.col("object_id").isNull(), "missing_name": doc["name"].isNull(),
        "missing_login": doc["login"].isNull()})


def order_times(staged: DataFrame) -> DataFrame:
    """Staged final order writes as (order_status, order_ts, update_ts), with their text where the time is unusable."""
    ts = F.col("order_ts")
    unusable = ts.isNull() | ~F.year(ts).between(*ORDER_YEARS)
    return _timed_orders(staged).select(
        F.col("doc.final_status").alias("order_status"), "order_ts", "update_ts",
        F.when(unusable, F.struct(F.col("doc.date").alias("date"), "object_value")).alias("unusable"))


def rejected_order_times(staged: DataFrame) -> DataFrame:
    """Final order writes whose order time is missing, unreadable or out of range."""
    return rejected_times(order_times(staged))


def rejected_times(times: DataFrame) -> DataFrame:
    """The writes among ``order_times`` whose time is unusable, with the rules they break."""
    date, ts = F.col("date"), F.col("order_ts")
    return rejected(times.where("unusable IS NOT NULL").select("order_ts", "update_ts", "unusable.*"), "order_docs", "update_ts", "object_value", {
        "missing_date": date.isNull(), "bad_date": date.isNotNull() & ts.isNull(),
        "date_out_of_range": ~F.year(ts).between(*ORDER_YEARS)})


def rejected_couriers(parsed: DataFrame) -> DataFrame:
    """Courier documents that are no JSON object or lack an id or a name."""
    ok = F.col("parse_ok")
    return rejected(parsed, "courier_api", "fetched_at", "doc", {
        "invalid_json": ~F.coalesce(ok, F.lit(False)), "missing__id": ok & F.col("courier_id").isNull(),
        "missing_name": ok & F.col("courier_name").isNull()})


# ---- dimension builders: batch of versions + current dimension → new rows ---

def new_users(dim: DataFrame, versions: DataFrame) -> DataFrame:
    """First version per user with _id, name and login all present."""
    valid = versions.where(F.col("user_id").isNotNull() & F.col("user_name").isNotNull()
                           & F.col("user_login").isNotNull())
    rows = insert_if_absent(dim, valid, ["user_id"], ["update_ts", "user_id"])
    return rows.select(*DIM_USERS.fieldNames())


def new_restaurants(dim: DataFrame, versions: DataFrame) -> DataFrame:
    """First version per restaurant with a name; validity open-ended."""
    valid = versions.where(F.col("restaurant_id").isNotNull() & F.col("restaurant_name").isNotNull())
    rows = insert_if_absent(dim, valid.drop("menu"), ["restaurant_id"], ["update_ts", "restaurant_id"])
    return rows.select("id", "restaurant_id", "restaurant_name",
                       truncate_seconds(F.col("update_ts")).alias("active_from"),
                       open_end().alias("active_to"))


def menu_items(versions: DataFrame) -> DataFrame:
    """One row per menu element with its 0-based position."""
    return versions.select("restaurant_id", "update_ts",
                           F.posexplode("menu").alias("position", "item")).select(
        "restaurant_id", "update_ts", F.col("position").cast("int").alias("position"),
        F.col("item._id").alias("product_id"), F.col("item.name").alias("product_name"),
        F.col("item.price").alias("product_price"), F.col("item.category").alias("category"))


def new_products(dim: DataFrame, restaurants: DataFrame, versions: DataFrame) -> tuple[DataFrame, bool]:
    """First valid occurrence of each menu item, with its restaurant's surrogate.

    Returns (rows, halted): items of a version whose restaurant is not in the
    dimension stop the load at that version; later versions wait.
    """
    items = menu_items(versions).where(
        F.col("product_id").isNotNull() & F.col("product_name").isNotNull()
        & F.col("product_price").isNotNull() & (F.col("product_price") >= 0))
    first = first_per_key(items, ["product_id"], ["update_ts", "restaurant_id", "position"])
    fresh = first.join(dim.select("product_id"), "product_id", "left_anti")
    resolved = lookup(fresh, restaurants, "restaurant_id", "restaurant_id",
                      {"id": "restaurant_sk"}, found="_found")
    loadable, waiting = resolve_until_missing(resolved, F.col("_found"), ["update_ts", "restaurant_id"])
    halted = waiting.limit(1).count() > 0
    rows = insert_if_absent(dim, loadable, ["product_id"], ["update_ts", "restaurant_id", "position"])
    return rows.select("id", "product_id", "product_name", "product_price",
                       F.col("restaurant_sk").alias("restaurant_id"),
                       F.col("restaurant_id").alias("restaurant_key"),
                       truncate_seconds(F.col("update_ts")).alias("active_from"),
                       open_end().alias("active_to")), halted


def final_orders(versions: DataFrame) -> DataFrame:
    """Order writes whose status is exactly CLOSED or CANCELLED."""
    return versions.where(F.col("order_status").isin(*schemas.FINAL_STATUSES))


def timestamp_rows(versions: DataFrame) -> DataFrame:
    """Distinct order times of final orders with their calendar parts."""
    ts = final_orders(versions).select(F.col("order_ts").alias("ts")).where(F.col("ts").isNotNull()).distinct()
    parts = calendar_parts(F.col("ts"))
    return ts.select("ts", *[parts[c].alias(c) for c in ("year", "month", "day", "time", "date")])


def new_timestamps(dim: DataFrame, versions: DataFrame) -> DataFrame:
    """One row per new order time within the accepted years."""
    rows = timestamp_rows(versions).where(F.col("year").between(*ORDER_YEARS))
    return insert_if_absent(dim, rows, ["ts"], ["ts"]).select(*DIM_TIMESTAMPS.fieldNames())


def order_candidates(versions: DataFrame) -> DataFrame:
    """Each order's first final-status write, by (update_ts, order_key)."""
    return first_per_key(final_orders(versions), ["order_key"], ["update_ts"])


def resolve_orders(candidates: DataFrame, users: DataFrame, restaurants: DataFrame,
                   timestamps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loadable, waiting) candidates, split at the first one that lacks its user, restaurant or time.

    Waiting orders tell what they wait for: ``missing_user``, ``missing_restaurant`` or an ``earlier_order``.
    """
    r = lookup(candidates, users, "user_key", "user_id", {"id": "user_sk"}, found="_u")
    r = lookup(r, restaurants, "restaurant_key", "restaurant_id", {"id": "restaurant_sk"}, found="_r")
    r = lookup(r, timestamps, "order_ts", "ts", {"id": "timestamp_sk"}, found="_t")
    checkpoint_root(candidates.sparkSession)
    loadable, waiting = resolve_until_missing(r.checkpoint(), F.col("_u") & F.col("_r") & F.col("_t"), ["update_ts", "order_key"])
    reason = F.when(~F.col("_u"), "missing_user").when(~F.col("_r"), "missing_restaurant").otherwise("earlier_order")
    missing = F.when(~F.col("_u"), F.col("user_key")).when(~F.col("_r"), F.col("restaurant_key"))
    return loadable, waiting.withColumn("reason", reason).withColumn("missing_key", missing).select(*ORDERS_WAITING.fieldNames())


def order_rows(dim: DataFrame, loadable: DataFrame) -> DataFrame:
    """Rows of the order dimension, numbered after those it has."""
    rows = assign_surrogate_keys(loadable, ["update_ts", "order_key"], start=max_id(dim))
    return rows.select("id", "order_key", "order_status", F.col("user_sk").alias("user_id"),
                       F.col("restaurant_sk").alias("restaurant_id"), F.col("timestamp_sk").alias("timestamp_id"),
                       "user_key", "restaurant_key", "order_ts")


def new_couriers(dim: DataFrame, parsed: DataFrame) -> DataFrame:
    """First valid courier document by (fetched_at, doc text)."""
    valid = parsed.where("valid").select("courier_id", "courier_name", "fetched_at", "doc")
    rows = insert_if_absent(dim, valid, ["courier_id"], ["fetched_at", "doc"])
    return rows.select(*DIM_COURIERS.fieldNames())


def new_deliveries(dim: DataFrame, parsed: DataFrame) -> DataFrame:
    """First document per delivery with an id, an address and a parseable time."""
    valid = parsed.where("dim_ok").select("delivery_id", "delivery_ts", "address",
                                                              "fetched_at", "doc")
    rows = insert_if_absent(dim, valid, ["delivery_id"], ["fetched_at", "doc"])
    return rows.select(*DIM_DELIVERIES.fieldNames())


# ---- facts -----------------------------------------------------------------

def sales_events(events: DataFrame) -> DataFrame:
    """Outbox events of the bonus transaction type, before any parsing."""
    return events.where(F.col("event_type") == F.lit(schemas.BONUS_TRANSACTION))


def classify_sales_events(events: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Parse bonus transactions and decide, per event, whether its lines load.

    Adds ``reason``: NULL when the event loads, else 'malformed',
    'unknown_order', 'unknown_product' or 'empty' (first match wins), and
    keeps the typed ``lines`` array.
    """
    parsed = parse_bonus_events(events)
    return judge_sales_events(lookup(parsed, orders, "order_id", "order_key", {
        "id": "order_sk", "restaurant_id": "restaurant_sk", "order_ts": "order_ts"}), products)


def judge_sales_events(parsed: DataFrame, products: DataFrame) -> DataFrame:
    """``reason`` for parsed events that already carry the references of their order, or null ones."""
    checkpoint_root(parsed.sparkSession)
    # Both the events and their lines are read below; the payloads are parsed for neither again.
    parsed = parsed.withColumnRenamed("id", "event_id").checkpoint()
    lines = payment_lines(parsed.where(~F.col("malformed")).select("event_id", "lines"))
    known = lookup(lines, products, "product_id", "product_id", {"id": "product_sk"}, found="_known")
    per_event = known.groupBy("event_id").agg(F.bool_and("_known").alias("_all_known"))
    flagged = parsed.join(per_event, "event_id", "left")
    reason = (F.when(F.col("malformed"), "malformed")
              .when(F.col("order_sk").isNull(), "unknown_order")
              .when(~F.coalesce(F.col("_all_known"), F.lit(True)), "unknown_product")
              .when(F.size("lines") == 0, "empty"))
    return flagged.withColumn("reason", reason)


def sales_fact_rows(classified: DataFrame, products: DataFrame) -> DataFrame:
    """Lines of the events that load, with their surrogate references."""
    ok = classified.where(F.col("reason").isNull()).select("event_id", "order_sk", "order_id", "restaurant_sk", "order_ts", "lines")
    lines = payment_lines(ok)
    lines = lookup(lines, products, "product_id", "product_id", {"id": "product_sk"})
    return lines.select("event_id", "position", F.col("product_sk").alias("product_id"),
                        F.col("order_sk").alias("order_id"), F.col("product_id").alias("product_key"),
                        F.col("order_id").alias("order_key"), F.col("quantity").alias("count"), "price",
                        F.col("product_cost").alias("total_sum"), "bonus_payment", "bonus_grant",
                        F.col("restaurant_sk").alias("restaurant_id"), F.to_date("order_ts").alias("order_date"))


def first_deliveries(parsed: DataFrame) -> DataFrame:
    """The first document of each delivery that may become a fact."""
    rows = parsed.where("fact_ok").select(*DELIVERIES_PENDING.fieldNames()[2:])
    return first_per_key(rows, ["delivery_id"], ["fetched_at", "doc"])


def rejected_deliveries(parsed: DataFrame) -> DataFrame:
    """Delivery documents that can never become a fact, with the names of the rules they break."""
    return parsed.where(~F.col("fact_ok")).select(
        F.lit("delivery_api").alias("source"), "fetched_at", "doc",
        F.array_sort(F.array_distinct(F.concat("failed", "range_failed"))).alias("failed"))


def delivery_fact_rows(candidates: DataFrame, orders: DataFrame, couriers: DataFrame,
                       deliveries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(facts, pending) for each delivery's first valid document.

    A delivery loads once its order and courier exist; otherwise it stays
    pending with the reason, and later deliveries still load.
    """
    r = lookup(candidates, orders, "order_id", "order_key", {"id": "order_sk", "order_ts": "_order_ts"}, found="_o")
    r = lookup(r, couriers, "courier_id", "courier_id", {"id": "courier_sk"}, found="_c")
    r = lookup(r, deliveries, "delivery_id", "delivery_id", {"id": "delivery_sk"}, found="_d")
    checkpoint_root(candidates.sparkSession)
    r = r.checkpoint()
    facts = r.where(F.col("_o") & F.col("_c") & F.col("_d")).select(
        F.col("delivery_sk").alias("delivery_id"), F.col("order_sk").alias("order_id"),
        F.col("courier_sk").alias("courier_id"), F.col("delivery_id").alias("delivery_key"),
        F.col("order_id").alias("order_key"), F.col("courier_id").alias("courier_key"), "rate", "tip_sum", "total_sum",
        F.year("_order_ts").alias("order_year"), F.month("_order_ts").alias("order_month"))
    reason = (F.when(~F.col("_o"), "unknown_order").when(~F.col("_c"), "unknown_courier")
              .when(~F.col("_d"), "unknown_delivery"))
    pending = r.withColumn("reason", reason).where("reason IS NOT NULL").withColumn("delivery_key", F.col("delivery_id"))
    return facts, pending.select(*DELIVERIES_PENDING.fieldNames())
