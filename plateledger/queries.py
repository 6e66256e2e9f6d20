"""Named jobs over a folder of raw input tables.

Every function takes ``(spark, folder)`` — the folder holding the raw Parquet
inputs — plus optional parameters, and returns a DataFrame. Jobs that load the
warehouse build it in a fresh folder under the session's checkpoint root and
return the tables they leave behind, read back from storage.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateledger import schemas
from plateledger.functions import json as J
from plateledger.functions.documents import canonical_json as canonical_json_udf
from plateledger.functions.documents import document_json, normalize
from plateledger.functions.money import MEASURE_TYPE, measure, mean_rating, processing_fee, restaurant_reward
from plateledger.functions.time import calendar_parts, format_seconds, parse_timestamp
from plateledger.operators.batch import DEFAULT_TIME_CURSOR, keyset_batch
from plateledger.operators.merge import (append_new, assign_surrogate_keys, first_per_key, last_per_key,
                                         upsert_by_key, upsert_columns)
from plateledger.operators.parse import parse_bonus_events, parse_couriers, parse_deliveries, payment_lines
from plateledger.plans import dds, marts, reports, staging
from plateledger.plans.warehouse import Warehouse
from plateledger.session import apply_warehouse_conf, scratch_dir
from plateledger.sources.tables import Sources

DEFAULT_DS = dt.date(2024, 6, 15)
DEFAULT_CUT = dt.datetime(2024, 7, 1)


def _src(spark: SparkSession, folder: str) -> Sources:
    apply_warehouse_conf(spark)
    return Sources(spark, folder)


def _warehouse(spark: SparkSession, folder: str, purpose: str) -> tuple[Warehouse, Sources]:
    src = _src(spark, folder)
    return Warehouse(spark, scratch_dir(spark, purpose)), src


def _first_final_orders(src: Sources, columns: list[str]) -> DataFrame:
    """Per order, its first write with a final status (by update_ts), with ``columns``.

    Only the needed columns enter the pick, so the scan reads only those.
    """
    final = src.order_docs.where(F.col("final_status").isin(*schemas.FINAL_STATUSES))
    return first_per_key(final.select("_id", "update_ts", *columns), ["_id"], ["update_ts"])


def _restaurant_names(src: Sources) -> DataFrame:
    """Each restaurant's first name, as the restaurant dimension keeps it."""
    named = src.restaurant_docs.where("_id IS NOT NULL AND name IS NOT NULL")
    return first_per_key(named.select("_id", "update_ts", "name"), ["_id"], ["update_ts"]).select(
        F.col("_id").alias("restaurant_id"), F.col("name").alias("restaurant_name"))


def _bonus_transactions(src: Sources) -> DataFrame:
    return src.bonus_outbox.where(F.col("event_type") == F.lit(schemas.BONUS_TRANSACTION))


# ---- scans, sources and sinks ----------------------------------------------

def scan_jdbc_by_id(spark: SparkSession, folder: str, c: int = -1, n: int | None = None) -> DataFrame:
    """Outbox rows after an id cursor, optionally only the next ``n`` ids."""
    batch, _ = keyset_batch(_src(spark, folder).bonus_outbox, "id", c, n)
    return batch


def scan_documents_by_ts(spark: SparkSession, folder: str, c: dt.datetime = DEFAULT_TIME_CURSOR,
                         n: int | None = None) -> DataFrame:
    """Order writes after a time cursor, oldest first; a limit never splits equal times."""
    batch, _ = keyset_batch(_src(spark, folder).order_docs, "update_ts", c, n)
    return batch


def scan_rest_pages(spark: SparkSession, folder: str, f: dt.datetime | None = None, limit: int = 50) -> DataFrame:
    """One delivery fetch (default: the latest) as the API serves it: sorted by key, in pages of ``limit`` documents."""
    d = _src(spark, folder).delivery_api
    f = f or d.agg(F.max("fetched_at")).first()[0]
    key = J.string_of(J.field(J.parse("doc"), "$.delivery_id"))
    fetch = d.where(F.col("fetched_at") == F.lit(f).cast("timestamp_ntz")).select(key.alias("delivery_id"), "doc")
    served = assign_surrogate_keys(fetch, ["delivery_id", "doc"], start=-1, id_col="at")
    return served.select(F.floor(F.col("at") / limit).cast("int").alias("page_no"), (F.col("at") % limit).cast("int").alias("row_in_page"),
                         "delivery_id", "doc")


def keyset_batch_query(spark: SparkSession, folder: str, c: dt.datetime = DEFAULT_TIME_CURSOR,
                       n: int = 10_000) -> DataFrame:
    """Next ``n`` final-status order writes after ``c`` (plus ties); the filter applies first."""
    src = _src(spark, folder)
    batch, _ = keyset_batch(src.order_docs, "update_ts", c, n,
                            where=F.col("final_status").isin(*schemas.FINAL_STATUSES))
    return batch.select("_id", "update_ts")


def batch_high_watermark(spark: SparkSession, folder: str, c: int = -1, n: int = 20_000) -> DataFrame:
    """Rows in the next id batch and the cursor it leads to."""
    batch, upper = keyset_batch(_src(spark, folder).bonus_outbox, "id", c, n)
    return batch.agg(F.count("*").alias("batch_rows")).select(
        "batch_rows", F.lit(int(upper)).cast("bigint").alias("next_cursor"))


def scan_staging_increment(spark: SparkSession, staged: DataFrame, cursors: dict[str, int]) -> DataFrame:
    """Staged writes past each consumer's own cursor, one block per consumer."""
    blocks = [staged.where(F.col("load_seq") > F.lit(int(c))).select(F.lit(name).alias("consumer"), "*")
              for name, c in cursors.items()]
    out = blocks[0]
    for b in blocks[1:]:
        out = out.unionByName(b)
    return out


# ---- projections and filters ----------------------------------------------

def to_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """User documents and courier API documents as (object_id, object_value, update_ts)."""
    src = _src(spark, folder)
    users = src.user_docs
    u = users.select(F.lit("user_docs").alias("source"), F.col("_id").alias("object_id"),
                     document_json(users, ["_id", "name", "login", "update_ts"]).alias("object_value"),
                     "update_ts")
    c = parse_couriers(src.courier_api).where(F.col("courier_id").isNotNull()).select(
        F.lit("courier_api").alias("source"), F.col("courier_id").alias("object_id"),
        F.col("doc").alias("object_value"), F.col("fetched_at").alias("update_ts"))
    return u.unionByName(c)


def parse_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery documents projected to typed, renamed columns."""
    d = parse_deliveries(_src(spark, folder).delivery_api)
    cols = ["order_id", "delivery_id", "courier_id", "address", "delivery_ts", "rate", "tip_sum", "total_sum"]
    return d.select("fetched_at", "parse_ok", *[F.when(F.col("parse_ok"), F.col(c)).alias(c) for c in cols])


def explode_menu(spark: SparkSession, folder: str) -> DataFrame:
    """Each restaurant's latest menu, one row per item with its position."""
    r = _src(spark, folder).restaurant_docs
    latest = last_per_key(r, ["_id"], ["update_ts"])
    return latest.select(F.col("_id").alias("restaurant_id"), "update_ts",
                         F.posexplode("menu").alias("position", "m")).select(
        "restaurant_id", F.col("position").cast("int").alias("position"),
        F.col("m._id").alias("product_id"), F.col("m.name").alias("product_name"),
        F.col("m.price").alias("price"), F.col("m.category").alias("category"), "update_ts")


def explode_payments(spark: SparkSession, folder: str) -> DataFrame:
    """One row per payment line of readable bonus transactions."""
    ev = parse_bonus_events(_bonus_transactions(_src(spark, folder)))
    lines = payment_lines(ev.where(F.col("parse_ok") & F.col("lines").isNotNull())
                          .select(F.col("id").alias("event_id"), "order_id", "user_id", "lines"))
    return lines.select("event_id", "position", "order_id", "user_id", "product_id", "product_name", "price",
                        "quantity", "product_cost", "bonus_payment", "bonus_grant")


def filter_final_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order writes whose status is exactly CLOSED or CANCELLED."""
    o = _src(spark, folder).order_docs
    return dds.final_orders(o.withColumnRenamed("final_status", "order_status")).select(
        "_id", F.col("order_status").alias("final_status"), "update_ts", "date")


def filter_event_type(spark: SparkSession, folder: str) -> DataFrame:
    """Outbox events of the bonus transaction type, payloads untouched."""
    return dds.sales_events(_src(spark, folder).bonus_outbox).select("id", "event_ts", "event_value")


def filter_trailing_days(spark: SparkSession, folder: str, as_of: dt.datetime | None = None,
                         days: int = 7) -> DataFrame:
    """Deliveries whose time falls in the ``days`` before ``as_of`` (default: the latest fetch)."""
    d = parse_deliveries(_src(spark, folder).delivery_api)
    if as_of is None:
        as_of = d.agg(F.max("fetched_at")).first()[0]
    timed = d.where(F.col("delivery_id").isNotNull() & F.col("delivery_ts").isNotNull())
    first = first_per_key(timed.select("delivery_id", "fetched_at", "doc", "delivery_ts"),
                          ["delivery_id"], ["fetched_at", "doc"])
    end = F.lit(as_of).cast("timestamp_ntz")
    start = end - F.expr(f"INTERVAL {int(days)} DAYS")
    return first.where((F.col("delivery_ts") >= start) & (F.col("delivery_ts") < end)).select(
        "delivery_id", "delivery_ts")


def filter_report_month(spark: SparkSession, folder: str, ds: dt.date = DEFAULT_DS) -> DataFrame:
    """First final write of each order whose order time is in the month of ``ds``."""
    o = _first_final_orders(_src(spark, folder), ["final_status", "date"])
    return o.where((F.year("date") == ds.year) & (F.month("date") == ds.month)).select(
        F.col("_id").alias("order_key"), F.col("final_status").alias("order_status"),
        F.col("date").alias("order_ts"))


# ---- scalar functions ------------------------------------------------------

def json_field(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level and nested fields of every outbox payload."""
    o = _src(spark, folder).bonus_outbox
    v = J.parse("event_value")
    items = J.array_of(v, "$.product_payments")
    return o.select("id", J.long_of(J.field(v, "$.user_id")).alias("user_id"),
                    J.string_of(J.field(v, "$.order_id")).alias("order_id"),
                    J.string_of(J.field(v, "$.product_payments[0].product_id")).alias("first_product_id"),
                    F.size(items).alias("line_count")).withColumn(
        "line_count", F.when(F.col("line_count") >= 0, F.col("line_count")))


def normalize_document(spark: SparkSession, folder: str) -> DataFrame:
    """Order documents with every timestamp as whole-second text."""
    o = _src(spark, folder).order_docs
    statuses = normalize(F.col("statuses"), o.schema["statuses"].dataType, sort_fields=False)
    return o.select("_id", format_seconds(F.col("date")).alias("date_text"),
                    format_seconds(F.col("update_ts")).alias("update_ts_text"),
                    F.transform(statuses, lambda s: s["dttm"]).alias("status_times"))


def canonical_json(spark: SparkSession, folder: str) -> DataFrame:
    """Courier documents re-serialised canonically."""
    c = _src(spark, folder).courier_api
    return c.select("fetched_at", canonical_json_udf("doc").alias("canonical"))


def parse_timestamp_query(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery time text and its strict parse, for readable delivery documents."""
    d = _src(spark, folder).delivery_api
    v = J.parse("doc")
    text = J.string_of(J.field(v, "$.delivery_ts"))
    return d.where(J.is_object(v)).select("fetched_at", text.alias("ts_text"),
                                          parse_timestamp(text).alias("delivery_ts"))


def calendar_parts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar parts of every distinct order time."""
    ts = _src(spark, folder).order_docs.select(F.col("date").alias("ts")).where("ts is not null").distinct()
    parts = calendar_parts(F.col("ts"))
    return ts.select("ts", *[parts[c].alias(c) for c in ("year", "month", "day", "date", "time")])


def money_arithmetic(spark: SparkSession, folder: str) -> DataFrame:
    """Exact total, bonus, fee and reward per bonus transaction."""
    ev = parse_bonus_events(_bonus_transactions(_src(spark, folder)))
    ok = ev.where(F.col("parse_ok") & F.col("lines").isNotNull() & F.forall(
        "lines", lambda x: x["product_cost"].isNotNull() & x["bonus_payment"].isNotNull()))
    zero = F.lit(0).cast("decimal(14,2)")
    total = F.aggregate("lines", zero.cast("decimal(24,2)"),
                        lambda acc, x: (acc + x["product_cost"]).cast("decimal(24,2)"))
    bonus = F.aggregate("lines", zero.cast("decimal(24,2)"),
                        lambda acc, x: (acc + x["bonus_payment"]).cast("decimal(24,2)"))
    return ok.select(F.col("id").alias("event_id"), total.alias("t"), bonus.alias("b")).select(
        "event_id", measure(F.col("t")).alias("total"), measure(F.col("b")).alias("bonus"),
        measure(processing_fee(F.col("t"))).alias("fee"),
        measure(restaurant_reward(F.col("t"), F.col("b"))).alias("reward"))


# ---- joins -----------------------------------------------------------------

def lookup_surrogate(spark: SparkSession, folder: str) -> DataFrame:
    """Each final order's restaurant looked up in the restaurant dimension."""
    src = _src(spark, folder)
    orders = _first_final_orders(src, ["restaurant"]).select(F.col("_id").alias("order_key"),
                                                             F.col("restaurant.id").alias("restaurant_key"))
    from plateledger.operators.resolve import lookup
    out = lookup(orders, _restaurant_names(src), "restaurant_key", "restaurant_id",
                 {"restaurant_name": "restaurant_name"}, found="found")
    return out.select("order_key", "restaurant_key", "found", "restaurant_name")


def anti_join_existing(spark: SparkSession, folder: str) -> DataFrame:
    """Menu items not in any restaurant's first version: those added later."""
    r = _src(spark, folder).restaurant_docs
    first_version = first_per_key(r.select("_id", "update_ts", "menu"), ["_id"], ["update_ts"])
    loaded = first_version.select(F.explode("menu").alias("m")).select(F.col("m._id").alias("product_id"))
    items = r.select(F.col("_id").alias("restaurant_id"), "update_ts", F.explode("menu").alias("m")).select(
        F.col("m._id").alias("product_id"), "restaurant_id", "update_ts").where("product_id is not null")
    from plateledger.operators.resolve import anti_join_existing as anti
    later = anti(items, loaded.where("product_id is not null"), ["product_id"])
    first = first_per_key(later, ["product_id"], ["update_ts", "restaurant_id"])
    return first.select("product_id", "restaurant_id", F.col("update_ts").alias("first_seen"))


def resolve_until_missing(spark: SparkSession, folder: str, cut: dt.datetime = DEFAULT_CUT) -> DataFrame:
    """Final orders known by ``cut``, in cursor order, up to the first with an unknown parent."""
    from plateledger.operators.resolve import resolve_until_missing as halt
    src = _src(spark, folder)
    cut_lit = F.lit(cut).cast("timestamp_ntz")
    users = src.user_docs.where((F.col("update_ts") <= cut_lit) & F.col("name").isNotNull()
                                & F.col("login").isNotNull()).select(F.col("_id").alias("user_key")).distinct()
    rests = src.restaurant_docs.where(F.col("update_ts") <= cut_lit).select(
        F.col("_id").alias("restaurant_key")).distinct()
    cands = _first_final_orders(src, ["user", "restaurant"]).where(F.col("update_ts") <= cut_lit).select(
        F.col("_id").alias("order_key"), "update_ts", F.col("user.id").alias("user_key"),
        F.col("restaurant.id").alias("restaurant_key"))
    marked = (cands.join(users.withColumn("_u", F.lit(True)), "user_key", "left")
              .join(rests.withColumn("_r", F.lit(True)), "restaurant_key", "left"))
    ok = F.coalesce(F.col("_u"), F.lit(False)) & F.coalesce(F.col("_r"), F.lit(False))
    loadable, _ = halt(marked, ok, ["update_ts", "order_key"])
    return loadable.select("order_key", "update_ts")


def resolve_or_skip(spark: SparkSession, folder: str) -> DataFrame:
    """Each readable bonus transaction with its order resolved or skipped."""
    src = _src(spark, folder)
    ev = parse_bonus_events(_bonus_transactions(src)).where(F.col("parse_ok") & F.col("order_id").isNotNull())
    final = src.order_docs.where(F.col("final_status").isin(*schemas.FINAL_STATUSES)).select(
        F.col("_id").alias("order_id")).distinct().withColumn("_hit", F.lit(True))
    out = ev.select(F.col("id").alias("event_id"), "order_id").join(final, "order_id", "left")
    return out.select("event_id", F.col("order_id").alias("order_key"),
                      F.when(F.col("_hit"), "resolved").otherwise("skipped").alias("status"))


def resolve_all_or_nothing(spark: SparkSession, folder: str) -> DataFrame:
    """Per readable bonus transaction: lines, unknown lines, and whether it is complete."""
    src = _src(spark, folder)
    ev = parse_bonus_events(_bonus_transactions(src)).where(F.col("parse_ok") & F.col("lines").isNotNull())
    known = src.restaurant_docs.select(F.explode("menu").alias("m")).select(
        F.col("m._id").alias("product_id")).where("product_id is not null").distinct().withColumn("_k", F.lit(True))
    lines = payment_lines(ev.select(F.col("id").alias("event_id"), "lines")).join(known, "product_id", "left")
    unknown = lines.groupBy("event_id").agg(F.sum(F.when(F.col("_k").isNull(), 1).otherwise(0)).alias("u"))
    out = ev.select(F.col("id").alias("event_id"), F.size("lines").alias("lines")).join(unknown, "event_id", "left")
    return out.select("event_id", F.col("lines").cast("int").alias("lines"),
                      F.coalesce(F.col("u"), F.lit(0)).cast("int").alias("unknown_lines")).withColumn(
        "complete", (F.col("lines") > 0) & (F.col("unknown_lines") == 0))


def star_join(spark: SparkSession, folder: str) -> DataFrame:
    """Payment lines joined to their order, order date and restaurant (inner)."""
    src = _src(spark, folder)
    ev = parse_bonus_events(_bonus_transactions(src)).where(F.col("parse_ok") & F.col("lines").isNotNull())
    lines = payment_lines(ev.select(F.col("id").alias("event_id"), "order_id", "lines"))
    orders = _first_final_orders(src, ["date", "restaurant"]).select(F.col("_id").alias("order_id"), "date",
                                             F.col("restaurant.id").alias("restaurant_id"))
    rests = _restaurant_names(src)
    star = lines.join(orders, "order_id", "inner").join(rests, "restaurant_id", "inner")
    return star.select("event_id", "position", F.col("order_id").alias("order_key"), "restaurant_id",
                       "restaurant_name", F.to_date("date").alias("order_date"),
                       F.col("product_cost").alias("total_sum"), "bonus_payment")


# ---- aggregations ----------------------------------------------------------

def grouped_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery count, sums and mean rating per courier and delivery month."""
    d = parse_deliveries(_src(spark, folder).delivery_api).where("fact_ok")
    first = first_per_key(d.select("delivery_id", "fetched_at", "doc", "courier_id", "delivery_ts", "rate",
                                   "tip_sum", "total_sum"), ["delivery_id"], ["fetched_at", "doc"])
    g = first.groupBy("courier_id", F.year("delivery_ts").alias("year"), F.month("delivery_ts").alias("month")).agg(
        F.count("*").alias("deliveries"), F.sum("total_sum").alias("total_sum"), F.sum("tip_sum").alias("tip_sum"),
        F.sum(F.col("rate").cast("bigint")).alias("rating_sum"))
    return g.select("courier_id", "year", "month", "deliveries",
                    F.col("total_sum").cast("decimal(24,2)").alias("total_sum"),
                    F.col("tip_sum").cast("decimal(24,2)").alias("tip_sum"),
                    mean_rating(F.col("rating_sum"), F.col("deliveries")).alias("rate_avg"))


def _loaded(spark: SparkSession, folder: str, targets, purpose: str, limits=None) -> Warehouse:
    wh, src = _warehouse(spark, folder, purpose)
    wh.run(src, targets=targets, limits=limits)
    return wh


def distinct_order_count(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders and lines per restaurant and order date, from the bitmaps kept by each sales load."""
    wh = _loaded(spark, folder, ["fct_product_sales"], "distinct_order_count")
    names = wh.dim("dm_restaurants").select(F.col("id").alias("restaurant_id"), F.col("restaurant_id").alias("restaurant_key"))
    return marts.distinct_orders(wh.dim("order_bitmaps")).join(names, "restaurant_id").select(
        "restaurant_key", "order_date", "orders", "lines")


def tiered_payout(spark: SparkSession, folder: str) -> DataFrame:
    """Pay tier and tiered order pay per courier and order month."""
    from plateledger.functions import money as M
    wh = _loaded(spark, folder, ["fct_deliveries"], "tiered_payout")
    totals = marts.courier_month_totals(wh.dim("fct_deliveries"))
    couriers = wh.dim("dm_couriers").select(F.col("id").alias("courier_id"), F.col("courier_id").alias("courier_key"))
    tier = M.tier_index(F.col("rating_sum"), F.col("deliveries"))
    percents = [F.lit(t[1]).cast("decimal(4,2)") for t in M.COURIER_TIERS]
    floors = [F.lit(t[2]).cast(MEASURE_TYPE) for t in M.COURIER_TIERS]
    pays = [F.col(f"pay{i}") for i in range(len(M.COURIER_TIERS))]
    out = totals.join(couriers, "courier_id", "inner")
    return out.select("courier_key", F.col("order_year").cast("int").alias("year"),
                      F.col("order_month").cast("int").alias("month"), "deliveries",
                      F.col("rating_sum").cast("bigint").alias("rating_sum"),
                      M.tier_pick(tier, percents).alias("tier_percent"),
                      M.tier_pick(tier, floors).alias("tier_floor"),
                      measure(M.tier_pick(tier, pays)).alias("courier_order_sum"))


# ---- merges ----------------------------------------------------------------

def upsert_by_key_query(spark: SparkSession, folder: str) -> DataFrame:
    """User versions merged last-write-wins; ids from each key's first version."""
    u = _src(spark, folder).user_docs
    empty = spark.createDataFrame([], "id bigint, _id string, name string, login string, update_ts timestamp_ntz")
    merged = upsert_by_key(empty, u.select("_id", "name", "login", "update_ts"), ["_id"], ["update_ts"])
    return merged.select("id", "_id", "name", "login", "update_ts")


def upsert_columns_query(spark: SparkSession, folder: str) -> DataFrame:
    """Courier fetches merged so that only name and last_seen change on conflict."""
    c = parse_couriers(_src(spark, folder).courier_api).where(F.col("courier_id").isNotNull())
    per_fetch = last_per_key(c.select("courier_id", "fetched_at", "doc", "courier_name"),
                             ["courier_id", "fetched_at"], ["doc"])
    batch = per_fetch.select("courier_id", F.col("courier_name").alias("name"),
                             F.col("fetched_at").alias("first_seen"), F.col("fetched_at").alias("last_seen"),
                             "fetched_at")
    empty = spark.createDataFrame([], "courier_id string, name string, first_seen timestamp_ntz, "
                                      "last_seen timestamp_ntz")
    return upsert_columns(empty, batch, ["courier_id"], ["name", "last_seen"], ["fetched_at"])


def insert_if_absent_query(spark: SparkSession, folder: str) -> DataFrame:
    """First version of every order document; later versions change nothing."""
    from plateledger.operators.merge import insert_if_absent
    o = _src(spark, folder).order_docs
    empty = spark.createDataFrame([], "_id string")
    rows = insert_if_absent(empty, o.select("_id", "final_status", "update_ts"), ["_id"], ["update_ts"], id_col=None)
    return rows.select(F.col("_id").alias("order_key"), F.col("final_status").alias("first_status"),
                       F.col("update_ts").alias("first_update_ts"))


def append_rows(spark: SparkSession, folder: str, c1: int = 1_000, c2: int = 3_000) -> DataFrame:
    """Overlapping outbox batches A, B, then A again, appended idempotently."""
    o = _src(spark, folder).bonus_outbox
    target = f"{scratch_dir(spark, 'append_rows')}/target"
    o.where(F.col("id") <= c2).write.parquet(target)
    for batch in (o.where(F.col("id") > c1), o.where(F.col("id") <= c2)):
        append_new(spark.read.parquet(target), batch, ["id"]).write.mode("append").parquet(target)
    return spark.read.parquet(target)


def replace_snapshot(spark: SparkSession, folder: str, f: dt.datetime | None = None) -> DataFrame:
    """The delivery snapshot after replacing the previous fetch's rows with fetch ``f`` (default: the latest)."""
    wh, src = _warehouse(spark, folder, "replace_snapshot")
    fetches = src.delivery_api if f is None else src.delivery_api.where(F.col("fetched_at") <= F.lit(f).cast("timestamp_ntz"))
    last = fetches.agg(F.max("fetched_at")).first()[0]
    if last is not None:
        before = fetches.where(F.col("fetched_at") < F.lit(last).cast("timestamp_ntz")).agg(F.max("fetched_at")).first()[0]
        for at in (before, last):
            if at is not None:
                staging.stage_fetches(wh.tables, "stg_deliveries", fetches.where(F.col("fetched_at") == F.lit(at).cast("timestamp_ntz")))
    return wh.table("stg/deliverysystem_deliveries").select(
        F.col("object_id").alias("delivery_id"), F.col("object_value").alias("doc"), F.col("update_ts").alias("fetched_at"))


def assign_surrogate_keys_query(spark: SparkSession, folder: str, start: int = 0) -> DataFrame:
    """Consecutive ids after ``start`` for restaurants, in order of first appearance."""
    r = _src(spark, folder).restaurant_docs
    keys = r.groupBy(F.col("_id").alias("restaurant_id")).agg(F.min("update_ts").alias("first_ts"))
    return assign_surrogate_keys(keys, ["first_ts", "restaurant_id"], start=start).select("restaurant_id", "id")


# ---- staging loads ---------------------------------------------------------

def _stg_rows(spark, folder, step) -> DataFrame:
    wh = _loaded(spark, folder, [step], step, {step: staging.SCHEDULED_BATCH[step]})
    return wh.table(staging.ID_TABLES[step][1])


def stg_bonus_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Loyalty ranks copied into staging by id cursor."""
    return _stg_rows(spark, folder, "stg_bonus_ranks")


def stg_bonus_users(spark: SparkSession, folder: str) -> DataFrame:
    """Loyalty accounts copied into staging; the first load takes the whole backlog."""
    return _loaded(spark, folder, ["stg_bonus_users"], "stg_bonus_users").table("stg/bonussystem_users")


def stg_bonus_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every outbox event copied into staging in batches of 20,000 ids."""
    return _stg_rows(spark, folder, "stg_bonus_events")


def _stg_documents(spark, folder, step) -> DataFrame:
    wh = _loaded(spark, folder, [step], step, {step: staging.SCHEDULED_BATCH[step]})
    return staging.latest_documents(wh.tables, step)


def stg_order_restaurants(spark: SparkSession, folder: str) -> DataFrame:
    """Latest restaurant documents as envelopes, 10,000 writes per run."""
    return _stg_documents(spark, folder, "stg_order_restaurants")


def stg_order_users(spark: SparkSession, folder: str) -> DataFrame:
    """Latest user documents as envelopes, 1,000 writes per run."""
    return _stg_documents(spark, folder, "stg_order_users")


def stg_order_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Latest order documents as envelopes, 10,000 writes per run."""
    return _stg_documents(spark, folder, "stg_order_orders")


def _stg_fetch(spark, folder, step, as_of) -> DataFrame:
    wh, src = _warehouse(spark, folder, step)
    wh.step(step, src, as_of=as_of)
    return wh.table(staging.FETCH_TABLES[step][1])


def stg_couriers(spark: SparkSession, folder: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Courier snapshot of the latest fetch at or before ``as_of``."""
    return _stg_fetch(spark, folder, "stg_couriers", as_of)


def stg_deliveries(spark: SparkSession, folder: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Delivery snapshot of the latest seven-day fetch at or before ``as_of``."""
    return _stg_fetch(spark, folder, "stg_deliveries", as_of)


def load_cursor(spark: SparkSession, folder: str) -> DataFrame:
    """The saved position of every staging load that has a cursor, after all ran to completion."""
    steps = [*staging.ID_TABLES, *staging.DOCUMENT_TABLES]
    tables = _loaded(spark, folder, steps, "load_cursor").tables
    return spark.createDataFrame([(s, tables.position(s, "id"), tables.position(s, "ts")) for s in steps], schemas.CURSORS)


def incremental_load(spark: SparkSession, folder: str, k: int = 1) -> DataFrame:
    """The staged outbox after ``k`` cursor runs of 20,000 ids."""
    wh, src = _warehouse(spark, folder, "incremental_load")
    for _ in range(int(k)):
        cursor = wh.tables.position("stg_bonus_events", "id", -1)
        batch, _ = keyset_batch(src.bonus_outbox, "id", cursor, staging.SCHEDULED_BATCH["stg_bonus_events"])
        staging.stage_id_rows(wh.tables, "stg_bonus_events", batch)
    return wh.table("stg/bonussystem_events")


def drain_order_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Order documents staged in cursor batches of 10,000 (plus ties), one report row per batch."""
    wh, src = _warehouse(spark, folder, "drain_order_backlog")
    staging.stage_documents(wh.tables, "stg_order_orders", src.order_docs, staging.SCHEDULED_BATCH["stg_order_orders"])
    return wh.tables.read("stg/ordersystem_orders").groupBy(F.col("load_seq").cast("int").alias("batch_no")).agg(
        F.count("*").alias("row_count"), F.min("update_ts").alias("min_update_ts"), F.max("update_ts").alias("max_update_ts"))


def drain_outbox_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Outbox staged in id batches of 20,000, one report row per batch."""
    wh = _loaded(spark, folder, ["stg_bonus_events"], "drain_outbox_backlog",
                 {"stg_bonus_events": staging.SCHEDULED_BATCH["stg_bonus_events"]})
    return wh.tables.read("stg/bonussystem_events").groupBy(F.col("load_seq").cast("int").alias("batch_no")).agg(
        F.count("*").alias("row_count"), F.min("id").alias("min_id"), F.max("id").alias("max_id"))


# ---- dimensions, facts and marts --------------------------------------------

def dm_users(spark: SparkSession, folder: str) -> DataFrame:
    """User dimension: first valid version of each order-system user."""
    return _loaded(spark, folder, ["dm_users"], "dm_users").dim("dm_users")


def dm_restaurants(spark: SparkSession, folder: str) -> DataFrame:
    """Restaurant dimension: first named version, open-ended validity."""
    return _loaded(spark, folder, ["dm_restaurants"], "dm_restaurants").dim("dm_restaurants")


def dm_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar dimension of final order times."""
    return _loaded(spark, folder, ["dm_timestamps"], "dm_timestamps").dim("dm_timestamps")


def dm_products(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension: first valid occurrence of each menu item."""
    d = _loaded(spark, folder, ["dm_products"], "dm_products").dim("dm_products")
    return d.select("id", "product_id", "product_name", "product_price", "restaurant_key", "active_from",
                    "active_to")


def dm_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order dimension: final orders resolved in cursor order, halting at a missing parent."""
    d = _loaded(spark, folder, ["dm_orders"], "dm_orders").dim("dm_orders")
    return d.select("order_key", "order_status", "user_key", "restaurant_key", "order_ts")


def dm_couriers(spark: SparkSession, folder: str) -> DataFrame:
    """Courier dimension: first valid document of each courier."""
    return _loaded(spark, folder, ["dm_couriers"], "dm_couriers").dim("dm_couriers")


def dm_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery dimension: first document with an id, address and valid time."""
    return _loaded(spark, folder, ["dm_deliveries"], "dm_deliveries").dim("dm_deliveries")


def fct_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Product-sale facts of bonus transactions whose order and products resolve."""
    f = _loaded(spark, folder, ["fct_product_sales"], "fct_product_sales").dim("fct_product_sales")
    return f.select("event_id", "position", "order_key", "product_key", "count", "price", "total_sum",
                    "bonus_payment", "bonus_grant")


def fct_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """One delivery fact per delivery, from its first valid document."""
    f = _loaded(spark, folder, ["fct_deliveries"], "fct_deliveries").dim("fct_deliveries")
    return f.select("delivery_key", "order_key", "courier_key", "rate", "tip_sum", "total_sum")


def dm_settlement_report(spark: SparkSession, folder: str) -> DataFrame:
    """Daily settlement per restaurant over all loaded sales."""
    wh = _loaded(spark, folder, ["dm_settlement_report"], "dm_settlement_report")
    return wh.settlement()


def dm_courier_ledger(spark: SparkSession, folder: str, ds: dt.date = DEFAULT_DS) -> DataFrame:
    """Courier ledger rows of the month of ``ds`` after replacing that month."""
    wh = _loaded(spark, folder, ["fct_deliveries", "dm_couriers"], "dm_courier_ledger")
    wh.replace_ledger_month(ds)
    return wh.ledger().where((F.col("settlement_year") == ds.year) & (F.col("settlement_month") == ds.month))


def courier_ledger_all_months(spark: SparkSession, folder: str) -> DataFrame:
    """The whole courier ledger after refreshing every month touched by facts."""
    wh = _loaded(spark, folder, ["dm_courier_ledger"], "courier_ledger_all_months")
    return wh.ledger()


# ---- reports ---------------------------------------------------------------

def sales_pending_events(spark: SparkSession, folder: str) -> DataFrame:
    """Bonus transactions without sales facts after a full load, with the reason."""
    wh = _loaded(spark, folder, ["fct_product_sales"], "sales_pending_events")
    return wh.sales_pending().select("event_id", "order_key", "reason")


def deliveries_pending(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries without a fact after a full load, with the reason."""
    wh, src = _warehouse(spark, folder, "deliveries_pending")
    wh.run(src, targets=["fct_deliveries"])
    parsed = parse_deliveries(src.delivery_api).where(F.col("parse_ok") & F.col("delivery_id").isNotNull())
    loaded = wh.dim("fct_deliveries").select(F.col("delivery_key").alias("delivery_id"))
    pending = wh.dim("deliveries_pending").select(F.col("delivery_key").alias("delivery_id"), "reason")
    missing = parsed.select("delivery_id").distinct().join(loaded, "delivery_id", "left_anti")
    out = missing.join(pending, "delivery_id", "left")
    return out.select(F.col("delivery_id").alias("delivery_key"),
                      F.coalesce(F.col("reason"), F.lit("invalid")).alias("reason"))


def orders_waiting(spark: SparkSession, folder: str, c: dt.datetime = DEFAULT_CUT) -> DataFrame:
    """Final orders that the order load holds back at time ``c``, and the missing user or restaurant behind it."""
    wh, src = _warehouse(spark, folder, "orders_waiting")
    wh.run(src, targets=["dm_orders"], as_of=c)
    return wh.dim("orders_waiting").select("order_key", F.col("update_ts").alias("final_ts"), "reason", "missing_key")


# ---- reports over the loaded warehouse --------------------------------------

def restaurant_payouts(spark: SparkSession, folder: str) -> DataFrame:
    """Payments to restaurants from the daily settlement, kept in a table of their own."""
    wh = _loaded(spark, folder, ["dm_settlement_report"], "restaurant_payouts")
    place = f"{wh.tables.root}/restaurant_payouts"
    reports.restaurant_payouts(wh.settlement()).write.parquet(place)
    return spark.read.parquet(place)


def courier_pay_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Courier pay that later changes of ratings, tips or sums would have made higher or lower."""
    wh = _loaded(spark, folder, ["fct_deliveries"], "courier_pay_corrections")
    return reports.courier_pay_corrections(wh.dim("fct_deliveries"), wh.dim("dm_couriers"), _src(spark, folder).delivery_api)


def loyalty_rank_history(spark: SparkSession, folder: str) -> DataFrame:
    """When each loyalty account reached each rank."""
    src = _src(spark, folder)
    return reports.loyalty_rank_history(src.bonus_outbox, src.bonus_users, src.loyalty_ranks.collect())


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers of each starting month order again."""
    return reports.customer_retention(_loaded(spark, folder, ["dm_orders"], "customer_retention").dim("dm_orders"))


def delivery_times(spark: SparkSession, folder: str) -> DataFrame:
    """How long customers of each restaurant waited, month by month."""
    wh = _loaded(spark, folder, ["fct_deliveries"], "delivery_times")
    return reports.delivery_times(wh.dim("fct_deliveries"), wh.dim("dm_orders"), wh.dim("dm_deliveries"))


def dishes_ordered_together(spark: SparkSession, folder: str) -> DataFrame:
    """Dishes that are ordered together more often than by chance."""
    return reports.dishes_ordered_together(_src(spark, folder).order_docs)


def table_generations(spark: SparkSession, folder: str) -> DataFrame:
    """Replaced table versions that can be deleted."""
    return reports.table_generations(*[spark.read.parquet(f"{folder}/{name}.parquet") for name in ("table_versions", "table_reads")])


# ---- whole-warehouse runs --------------------------------------------------

# Business columns that identify a table's content, independent of surrogate ids.
CONTENT = {
    "dds/dm_users": ["user_id", "user_name", "user_login"],
    "dds/dm_restaurants": ["restaurant_id", "restaurant_name", "active_from", "active_to"],
    "dds/dm_products": ["product_id", "product_name", "product_price", "restaurant_key", "active_from"],
    "dds/dm_timestamps": ["ts", "year", "month", "day", "time", "date"],
    "dds/dm_orders": ["order_key", "order_status", "user_key", "restaurant_key", "order_ts"],
    "dds/dm_couriers": ["courier_id", "courier_name"],
    "dds/dm_deliveries": ["delivery_id", "delivery_ts", "address"],
    "dds/fct_product_sales": ["event_id", "position", "order_key", "product_key", "count", "price",
                              "total_sum", "bonus_payment", "bonus_grant"],
    "dds/fct_deliveries": ["delivery_key", "order_key", "courier_key", "rate", "tip_sum", "total_sum"],
    "cdm/dm_settlement_report": marts.SETTLEMENT_COLUMNS,
    "cdm/dm_courier_ledger": marts.LEDGER_COLUMNS,
}


def _content(wh: Warehouse, name: str) -> DataFrame:
    return wh.table(name).select(*CONTENT[name])


def _summary(wh: Warehouse) -> DataFrame:
    """Rows in each staging, dimension, fact and mart table, named by the job that fills it."""
    counts = [wh.table(spec[1]).agg(F.lit(step).alias("table_name"), F.count("*").alias("row_count"))
              for jobs in (staging.ID_TABLES, staging.FETCH_TABLES) for step, spec in jobs.items()]
    counts += [staging.known_ids(wh.tables, table).agg(F.lit(step).alias("table_name"), F.count("*").alias("row_count"))
               for step, (_, table) in staging.DOCUMENT_TABLES.items()]
    counts += [wh.table(name).agg(F.lit(name.split("/")[1]).alias("table_name"), F.count("*").alias("row_count")) for name in CONTENT]
    return reduce(DataFrame.unionByName, counts)


def warehouse_full_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load every source from empty to both marts; row counts of every table."""
    wh = _loaded(spark, folder, None, "warehouse_full_load")
    return _summary(wh)


def split_load(spark: SparkSession, folder: str, cut: dt.datetime | None = None) -> Warehouse:
    """A warehouse loaded in two runs split at ``cut`` (default: half way through the order writes).

    The first run sees only data written up to ``cut`` (order-system writes and
    API fetches); the second run sees everything. The split warehouse must end
    in exactly the state of a single load.
    """
    src = _src(spark, folder)
    if cut is None:
        lo, hi = src.order_docs.agg(F.min("update_ts"), F.max("update_ts")).first()
        cut = lo + (hi - lo) / 2
    split = Warehouse(spark, scratch_dir(spark, "split_load"))
    split.run(src, as_of=cut)
    split.run(src)
    return split


def warehouse_incremental_run(spark: SparkSession, folder: str, cut: dt.datetime | None = None) -> DataFrame:
    """Row counts of every table after two runs split at ``cut``."""
    return _summary(split_load(spark, folder, cut))


class Stopped(RuntimeError):
    """Raised where a run is stopped on purpose."""


def stop_before_saving(wh: Warehouse, step: str, sources: Sources) -> None:
    """Run the warehouse until ``step`` has written its data, and stop before its position is saved."""
    save = wh.tables.save

    def stopping(name: str, *args, **kwargs) -> None:
        if name == step:
            raise Stopped(name)
        save(name, *args, **kwargs)

    wh.tables.save = stopping
    try:
        wh.run(sources)
    except Stopped:
        pass
    finally:
        wh.tables.save = save


def restarted_load(spark: SparkSession, folder: str, workflow: str = "fct_deliveries") -> Warehouse:
    """A run that stops between a data write and saving its position, then a new run on the same folder.

    The second run must leave the warehouse equal to one clean load (no lost, no doubled rows).
    """
    wh, src = _warehouse(spark, folder, "restarted_load")
    stop_before_saving(wh, workflow, src)
    again = Warehouse(spark, wh.tables.root)
    again.run(src)
    return again


def warehouse_restart_after_failure(spark: SparkSession, folder: str, workflow: str = "fct_deliveries") -> DataFrame:
    """Row counts of every table after a run that stopped before a cursor write, and its rerun."""
    return _summary(restarted_load(spark, folder, workflow))


def orders_resolution_rounds(spark: SparkSession, folder: str, every_minutes: int = 15) -> DataFrame:
    """When each final order loads if the order load runs every ``every_minutes``.

    An order is ready at the first scheduled run at or after the latest of its
    own final write and the first valid versions of its user and restaurant.
    Because the load halts at the first unresolved order, it actually loads at
    the latest ready time of itself and every order before it in cursor
    order; that running maximum is computed per range partition plus a small
    carry between partitions, never in a single task.
    """
    from plateledger.operators.ordered import running_max
    src = _src(spark, folder)
    users = first_per_key(src.user_docs.where(F.col("name").isNotNull() & F.col("login").isNotNull()),
                          ["_id"], ["update_ts"]).select(F.col("_id").alias("user_key"),
                                                         F.col("update_ts").alias("user_ready"))
    rests = first_per_key(src.restaurant_docs.where(F.col("name").isNotNull()), ["_id"], ["update_ts"]).select(
        F.col("_id").alias("restaurant_key"), F.col("update_ts").alias("restaurant_ready"))
    cands = _first_final_orders(src, ["user", "restaurant"]).select(F.col("_id").alias("order_key"), "update_ts",
                                            F.col("user.id").alias("user_key"),
                                            F.col("restaurant.id").alias("restaurant_key"))
    joined = cands.join(users, "user_key", "left").join(rests, "restaurant_key", "left")
    never = F.col("user_ready").isNull() | F.col("restaurant_ready").isNull()
    latest = F.greatest("update_ts", "user_ready", "restaurant_ready")
    step = int(every_minutes) * 60
    epoch = F.unix_seconds(latest.cast("timestamp"))
    rounded = F.timestamp_seconds(F.ceil(epoch / F.lit(step)) * F.lit(step)).cast("timestamp_ntz")
    # An order whose parent never arrives blocks everything after it forever.
    far = F.lit("9999-12-31 00:00:00").cast("timestamp_ntz")
    ready = joined.withColumn("ready_at", F.when(never, far).otherwise(rounded))
    loaded = running_max(ready, "ready_at", ["update_ts", "order_key"], "loaded_at")
    return loaded.select(
        "order_key", "update_ts", F.when(F.col("ready_at") < far, F.col("ready_at")).alias("ready_at"),
        F.when(F.col("loaded_at") < far, F.col("loaded_at")).alias("loaded_at"),
        F.when(F.col("loaded_at") < far, (F.unix_seconds(F.col("loaded_at").cast("timestamp"))
                                          - F.unix_seconds(F.col("update_ts").cast("timestamp"))) / 60)
        .cast("bigint").alias("wait_minutes"))
