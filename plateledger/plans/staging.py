"""Source → staging loads.

Three kinds of load, one per source system:

* relational rows, read by an id cursor (loyalty ranks, accounts, outbox events),
* document versions, read by a time cursor and kept as one row for each write with
  the id that the document got at its first version,
* API fetches: a snapshot of the latest one, and a log of new and changed documents.

Every load writes its data first and saves its position last.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateledger import schemas
from plateledger.functions import json as J
from plateledger.functions.documents import document_json
from plateledger.operators.batch import (DEFAULT_ID_CURSOR, DEFAULT_TIME_CURSOR, batch_number, batch_upper_bound,
                                         id_batch_bounds, time_batch_bounds)
from plateledger.operators.merge import assign_surrogate_keys, first_per_key, last_per_key
from plateledger.operators.parse import parse_couriers, parse_deliveries
from plateledger.session import checkpoint_root
from plateledger.sources.tables import Table, Tables

# Source batch sizes of the scheduled loads (rows per run). A catch-up load
# passes None to take the whole backlog in one batch.
SCHEDULED_BATCH = {
    "stg_bonus_ranks": 1,
    "stg_bonus_users": 100,
    "stg_bonus_events": 20_000,
    "stg_order_restaurants": 10_000,
    "stg_order_users": 1_000,
    "stg_order_orders": 10_000,
}

ID_TABLES = {
    "stg_bonus_ranks": ("loyalty_ranks", "stg/bonussystem_ranks"),
    "stg_bonus_users": ("bonus_users", "stg/bonussystem_users"),
    "stg_bonus_events": ("bonus_outbox", "stg/bonussystem_events"),
}

DOCUMENT_TABLES = {
    "stg_order_restaurants": ("restaurant_docs", "stg/ordersystem_restaurants"),
    "stg_order_users": ("user_docs", "stg/ordersystem_users"),
    "stg_order_orders": ("order_docs", "stg/ordersystem_orders"),
}

FETCH_TABLES = {
    "stg_couriers": ("courier_api", "stg/deliverysystem_couriers", "$._id", parse_couriers),
    "stg_deliveries": ("delivery_api", "stg/deliverysystem_deliveries", "$.delivery_id", parse_deliveries),
}

LAYOUT = {
    **{table: Table(step, schemas.SOURCES[source]) for step, (source, table) in ID_TABLES.items()},
    **{table: Table(step, schemas.ENVELOPE, bucket_by="object_id") for step, (_, table) in DOCUMENT_TABLES.items()},
    **{spec[1]: Table(step, schemas.ENVELOPE_SNAPSHOT, latest=True) for step, spec in FETCH_TABLES.items()},
    "stg/deliverysystem_couriers_log": Table("stg_couriers", schemas.COURIER_LOG),
    "stg/deliverysystem_deliveries_log": Table("stg_deliveries", schemas.DELIVERY_LOG),
}


def stage_id_rows(tables: Tables, step: str, source: DataFrame, limit: int | None = None) -> int:
    """Copy rows past the saved id, in batches of ``limit`` ids; returns the number of batches.

    The bounds of all batches come from one search of the source.
    """
    cursor = tables.position(step, "id", DEFAULT_ID_CURSOR)
    bounds = id_batch_bounds(source, "id", cursor, limit)
    for upper in bounds:
        tables.write(ID_TABLES[step][1], source.where((F.col("id") > F.lit(cursor)) & (F.col("id") <= F.lit(upper))))
        tables.save(step, id=upper)
        cursor = upper
    if not step_known(tables, step):
        tables.save(step, id=cursor, wrote=False)
    return len(bounds)


def step_known(tables: Tables, step: str) -> bool:
    """Whether the step has a saved position, which an empty source gets too."""
    return tables.position(step, "id") is not None or tables.position(step, "ts") is not None


def stage_documents(tables: Tables, step: str, source: DataFrame, limit: int | None = None) -> int:
    """Copy document writes past the saved time; returns the number of batches.

    A batch is the next ``limit`` writes plus every write sharing the last time. Each is a
    load of its own with its own saved time, but all are found and written together, so
    the source is not read again for every batch.
    """
    cursor = tables.position(step, "ts", DEFAULT_TIME_CURSOR)
    bounds = _document_bounds(source, cursor, limit)
    if bounds:
        batch = source.where((F.col("update_ts") > F.lit(cursor).cast("timestamp_ntz"))
                             & (F.col("update_ts") <= F.lit(bounds[-1]).cast("timestamp_ntz")))
        write_documents(tables, step, batch, bounds)
        tables.save(step, ts=bounds[-1], earlier=bounds[:-1])
    elif not step_known(tables, step):
        tables.save(step, ts=cursor, wrote=False)
    return len(bounds)


def _document_bounds(source: DataFrame, cursor: dt.datetime, limit: int | None) -> list[dt.datetime]:
    if limit is not None:
        return time_batch_bounds(source, "update_ts", cursor, limit)
    upper = batch_upper_bound(source, "update_ts", cursor, None)
    return [] if upper is None else [upper]


def write_documents(tables: Tables, step: str, batch: DataFrame, bounds: list[dt.datetime] | None = None) -> None:
    """Stage the writes of ``batch`` as JSON envelopes.

    Known documents keep their id and new ones are numbered by their first write. The
    stored rows are bucketed by document, so only the batch moves to look the ids up.
    ``bounds`` holds the last time of each batch where several are written at once.
    """
    table = DOCUMENT_TABLES[step][1]
    checkpoint_root(tables.spark)
    first = batch.groupBy(F.col("_id").alias("object_id")).agg(F.min("update_ts").alias("first_ts"))
    known = known_ids(tables, table)
    matched = first.join(known, "object_id", "left").checkpoint()
    new = matched.where("id IS NULL").drop("id")
    last = tables.read(table).agg(F.max("id")).first()[0] or 0
    ids = matched.where("id IS NOT NULL").unionByName(assign_surrogate_keys(new, ["first_ts", "object_id"], start=last)).checkpoint()
    envelope = batch.select(F.col("_id").alias("object_id"), document_json(batch).alias("object_value"), "update_ts")
    rows = envelope.join(ids.select("object_id", "id"), "object_id")
    if bounds and len(bounds) > 1:
        tables.write_batches(table, rows, batch_number("update_ts", bounds, tables.load(step) + 1))
    else:
        tables.write(table, rows)


def known_ids(tables: Tables, table: str) -> DataFrame:
    """Each staged document's key and id."""
    return tables.read(table).groupBy("object_id").agg(F.min("id").alias("id"))


def latest_documents(tables: Tables, step: str) -> DataFrame:
    """The newest version of every staged document."""
    rows = tables.read(DOCUMENT_TABLES[step][1]).select("id", "object_id", "object_value", "update_ts")
    return last_per_key(rows, ["object_id"], ["update_ts"])


def fetch_keyed(fetch: DataFrame, key_path: str) -> DataFrame:
    """Envelope rows of one fetch: one per key (the greatest doc text wins on a repeat).

    Documents that cannot be read or have no key are dropped.
    """
    key = J.string_of(J.field(J.parse("doc"), key_path))
    keyed = fetch.select(key.alias("object_id"), F.col("doc").alias("object_value"),
                         F.col("fetched_at").alias("update_ts")).where(F.col("object_id").isNotNull())
    return last_per_key(keyed, ["object_id"], ["object_value"])


def stage_fetches(tables: Tables, step: str, fetches: DataFrame, as_of: dt.datetime | None = None) -> None:
    """Stage API fetches from the last staged one on, up to ``as_of``.

    The log gets each document once, when it is new or changed, parsed for the loads that
    follow; it is compared by digest, so stored texts are not read again. The snapshot
    table becomes the latest fetch. A fetch may arrive in parts.
    """
    _, table, key_path, parse = FETCH_TABLES[step]
    cursor = tables.position(step, "ts")
    rows = fetches if as_of is None else fetches.where(F.col("fetched_at") <= F.lit(as_of).cast("timestamp_ntz"))
    if cursor is not None:
        rows = rows.where(F.col("fetched_at") >= F.lit(cursor).cast("timestamp_ntz"))
    latest = rows.agg(F.max("fetched_at")).first()[0]
    if latest is None:
        return
    known = tables.read(f"{table}_log").select("digest")
    fresh = first_per_key(rows.select("doc", "fetched_at", F.md5(F.col("doc").cast("binary")).alias("digest")), ["doc", "digest"], ["fetched_at"]).join(
        known, "digest", "left_anti")
    if latest == cursor and fresh.isEmpty():
        return
    tables.write(f"{table}_log", parse(fresh))
    snapshot = fetch_keyed(rows.where(F.col("fetched_at") == F.lit(latest).cast("timestamp_ntz")), key_path)
    if latest == cursor:
        snapshot = last_per_key(snapshot.unionByName(tables.read(table).drop("load_seq")), ["object_id"], ["object_value"])
    tables.write(table, snapshot)
    tables.save(step, ts=latest)
