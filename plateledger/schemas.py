"""Declared schemas of the raw inputs and of the warehouse tables.

Nothing is inferred: every source is read with the schema below and every
warehouse table is written with the columns listed here.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(14, 2)
MEASURE = T.DecimalType(19, 5)

# Raw inputs, as the three source systems hand them over.
LOYALTY_RANKS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("bonus_percent", MEASURE),
    T.StructField("min_payment_threshold", MEASURE),
])

BONUS_USERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("order_user_id", T.StringType()),
])

BONUS_OUTBOX = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("event_ts", T.TimestampNTZType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_value", T.StringType()),
])

MENU_ITEM = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("price", MONEY),
    T.StructField("category", T.StringType()),
])

RESTAURANT_DOCS = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("update_ts", T.TimestampNTZType()),
    T.StructField("menu", T.ArrayType(MENU_ITEM)),
])

USER_DOCS = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("login", T.StringType()),
    T.StructField("update_ts", T.TimestampNTZType()),
])

ORDER_ITEM = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("price", MONEY),
    T.StructField("quantity", T.IntegerType()),
])

ORDER_STATUS = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("dttm", T.TimestampNTZType()),
])

ORDER_DOCS = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("final_status", T.StringType()),
    T.StructField("update_ts", T.TimestampNTZType()),
    T.StructField("restaurant", T.StructType([T.StructField("id", T.StringType())])),
    T.StructField("user", T.StructType([T.StructField("id", T.StringType())])),
    T.StructField("order_items", T.ArrayType(ORDER_ITEM)),
    T.StructField("cost", MONEY),
    T.StructField("bonus_payment", MONEY),
    T.StructField("payment", MONEY),
    T.StructField("bonus_grant", MONEY),
    T.StructField("statuses", T.ArrayType(ORDER_STATUS)),
])

API_FETCH = T.StructType([
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("doc", T.StringType()),
])

SOURCES = {
    "loyalty_ranks": LOYALTY_RANKS,
    "bonus_users": BONUS_USERS,
    "bonus_outbox": BONUS_OUTBOX,
    "restaurant_docs": RESTAURANT_DOCS,
    "user_docs": USER_DOCS,
    "order_docs": ORDER_DOCS,
    "courier_api": API_FETCH,
    "delivery_api": API_FETCH,
}

# Staging envelope: one row for each write of a document, with the document's id, JSON text and source time.
ENVELOPE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("object_id", T.StringType()),
    T.StructField("object_value", T.StringType()),
    T.StructField("update_ts", T.TimestampNTZType()),
])

# Cursor table: one saved position per load workflow.
CURSORS = T.StructType([
    T.StructField("workflow_key", T.StringType()),
    T.StructField("last_loaded_id", T.LongType()),
    T.StructField("last_loaded_ts", T.TimestampNTZType()),
])

FINAL_STATUSES = ("CLOSED", "CANCELLED")
BONUS_TRANSACTION = "bonus_transaction"

# New and changed API documents, parsed; later loads read these columns instead of the text.
FETCHED = [T.StructField("fetched_at", T.TimestampNTZType()), T.StructField("doc", T.StringType()),
           T.StructField("digest", T.StringType()), T.StructField("parse_ok", T.BooleanType())]
COURIER_LOG = T.StructType([
    *FETCHED,
    T.StructField("courier_id", T.StringType()),
    T.StructField("courier_name", T.StringType()),
    T.StructField("valid", T.BooleanType()),
])
DELIVERY_LOG = T.StructType([
    *FETCHED,
    *[T.StructField(c, T.StringType()) for c in ("order_id", "delivery_id", "courier_id", "address")],
    T.StructField("delivery_ts", T.TimestampNTZType()),
    T.StructField("rate", T.IntegerType()),
    T.StructField("tip_sum", MONEY),
    T.StructField("total_sum", MONEY),
    T.StructField("failed", T.ArrayType(T.StringType())),
    T.StructField("range_failed", T.ArrayType(T.StringType())),
    T.StructField("fact_ok", T.BooleanType()),
    T.StructField("dim_ok", T.BooleanType()),
])

# A snapshot table of API documents: one envelope per key, stamped with the fetch time.
ENVELOPE_SNAPSHOT = T.StructType([
    T.StructField("object_id", T.StringType()),
    T.StructField("object_value", T.StringType()),
    T.StructField("update_ts", T.TimestampNTZType()),
])
