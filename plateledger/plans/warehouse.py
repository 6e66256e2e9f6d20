"""The incremental warehouse: its tables and one ``run`` from sources to marts.

A warehouse lives under one root folder and holds staging (``stg``), dimension and
fact (``dds``) and mart (``cdm``) tables. ``run`` loads whatever the sources hold
past the saved positions, in dependency order:

    staging → {users, restaurants, timestamps, couriers, deliveries}
            → {products, orders} → product sales → delivery facts → marts

Each step reads the loads that it has not seen, writes its rows and then saves its
position, which makes them visible. A step without new input writes nothing, and a
run that stops in a step is continued by running again.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateledger import schemas
from plateledger.operators.merge import first_per_key
from plateledger.operators.parse import parse_bonus_events
from plateledger.plans import dds, marts, staging
from plateledger.session import checkpoint_root
from plateledger.sources.tables import Sources, Table, Tables

DDS_STEPS = ("dm_users", "dm_restaurants", "dm_timestamps", "dm_couriers", "dm_deliveries",
             "dm_products", "dm_orders", "fct_product_sales", "fct_deliveries")
MART_STEPS = ("dm_settlement_report", "dm_courier_ledger")
STAGING_STEPS = (*staging.ID_TABLES, *staging.DOCUMENT_TABLES, *staging.FETCH_TABLES)
ORDER = (*STAGING_STEPS, *DDS_STEPS, *MART_STEPS)

# What each step needs before it can run.
NEEDS = {
    "dm_users": {"stg_order_users"},
    "dm_restaurants": {"stg_order_restaurants"},
    "dm_timestamps": {"stg_order_orders"},
    "dm_couriers": {"stg_couriers"},
    "dm_deliveries": {"stg_deliveries"},
    "dm_products": {"stg_order_restaurants", "dm_restaurants"},
    "dm_orders": {"stg_order_orders", "dm_users", "dm_restaurants", "dm_timestamps"},
    "fct_product_sales": {"stg_bonus_events", "dm_orders", "dm_products"},
    "fct_deliveries": {"stg_deliveries", "dm_orders", "dm_couriers", "dm_deliveries"},
    "dm_settlement_report": {"fct_product_sales"},
    "dm_courier_ledger": {"fct_deliveries"},
}

SETTLEMENT, LEDGER = "cdm/dm_settlement_report", "cdm/dm_courier_ledger"
REJECTED = {"dm_users": "users", "dm_timestamps": "order_times", "dm_couriers": "couriers", "fct_deliveries": "deliveries"}
LAYOUT = {
    **staging.LAYOUT,
    "dds/dm_users": Table("dm_users", dds.DIM_USERS),
    "dds/dm_restaurants": Table("dm_restaurants", dds.DIM_RESTAURANTS),
    "dds/dm_products": Table("dm_products", dds.DIM_PRODUCTS),
    "dds/dm_timestamps": Table("dm_timestamps", dds.DIM_TIMESTAMPS),
    "dds/dm_orders": Table("dm_orders", dds.DIM_ORDERS),
    "dds/orders_waiting": Table("dm_orders", dds.ORDERS_WAITING, latest=True),
    "dds/dm_couriers": Table("dm_couriers", dds.DIM_COURIERS),
    "dds/dm_deliveries": Table("dm_deliveries", dds.DIM_DELIVERIES),
    "dds/fct_product_sales": Table("fct_product_sales", dds.FCT_PRODUCT_SALES),
    "dds/order_totals": Table("fct_product_sales", marts.ORDER_TOTALS, months=("order_month",)),
    "dds/order_bitmaps": Table("fct_product_sales", marts.ORDER_BITMAPS),
    "dds/sales_waiting": Table("fct_product_sales", dds.SALES_PENDING, latest=True),
    "dds/sales_malformed": Table("fct_product_sales", dds.SALES_PENDING),
    "dds/fct_deliveries": Table("fct_deliveries", dds.FCT_DELIVERIES, months=("order_year", "order_month")),
    "dds/deliveries_pending": Table("fct_deliveries", dds.DELIVERIES_PENDING, latest=True),
    **{f"dds/rejected_{what}": Table(step, dds.QUARANTINE) for step, what in REJECTED.items()},
    SETTLEMENT: Table("dm_settlement_report", marts.SETTLEMENT_SCHEMA, months=("settlement_month",), in_place=True),
    LEDGER: Table("dm_courier_ledger", marts.LEDGER_SCHEMA, months=("settlement_year", "settlement_month"), in_place=True),
}


def closure(targets) -> list[str]:
    """Every step needed for ``targets``, in run order."""
    need, todo = set(), list(targets)
    while todo:
        step = todo.pop()
        if step not in need:
            need.add(step)
            todo.extend(NEEDS.get(step, ()))
    return [s for s in ORDER if s in need]


def _id_prefix(outbox: DataFrame, as_of: dt.datetime) -> int:
    """Largest outbox id whose event happened by ``as_of``: the part of an
    insertion-ordered outbox that existed then is the id prefix up to it."""
    value = outbox.where(F.col("event_ts") <= F.lit(as_of).cast("timestamp_ntz")).agg(F.max("id")).first()[0]
    return -1 if value is None else int(value)


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, buckets: int = 32):
        self.spark = spark
        self.tables = Tables(spark, root, LAYOUT, buckets)

    # ---- tables --------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        """Rows of a table, such as ``stg/bonussystem_events``, without their load number."""
        return self.tables.read(name).drop("load_seq")

    def dim(self, name: str) -> DataFrame:
        """Rows of a dimension, fact or waiting table."""
        return self.table(f"dds/{name}")

    def sales_pending(self) -> DataFrame:
        """Bonus transactions without facts: those that wait, and malformed ones that no later run can mend."""
        return self.dim("sales_waiting").unionByName(self.dim("sales_malformed"))

    def quarantine(self) -> DataFrame:
        """Input that was rejected for good, with the rules it breaks."""
        events = self.dim("sales_malformed").select(
            F.lit("bonus_outbox").alias("source"), F.col("event_ts").alias("fetched_at"), F.col("event_value").alias("doc"),
            F.array("reason").alias("failed"))
        return reduce(DataFrame.unionByName, [self.dim(f"rejected_{what}") for what in REJECTED.values()], events)

    def settlement(self) -> DataFrame:
        """The settlement mart's rows."""
        return self.table(SETTLEMENT).select(*marts.SETTLEMENT_COLUMNS)

    def ledger(self) -> DataFrame:
        """The courier ledger's rows."""
        return self.table(LEDGER).select(*marts.LEDGER_COLUMNS)

    # ---- runs ----------------------------------------------------------
    def run(self, sources: Sources, targets=None, limits: dict | None = None, as_of: dt.datetime | None = None) -> None:
        """Run the steps needed for ``targets`` (default: all) once.

        ``limits`` sets staging batch sizes (default: the whole backlog at once);
        ``as_of`` hides source data written after it (document writes, API fetches, and
        the outbox beyond the last id whose event had happened).
        """
        for step in closure(targets or ORDER):
            self.step(step, sources, (limits or {}).get(step), as_of)

    def step(self, step: str, sources: Sources, limit: int | None = None, as_of: dt.datetime | None = None) -> None:
        """Run one step on what it has not seen yet."""
        if step in staging.ID_TABLES:
            rows = getattr(sources, staging.ID_TABLES[step][0])
            if as_of is not None and step == "stg_bonus_events":
                rows = rows.where(F.col("id") <= F.lit(_id_prefix(rows, as_of)))
            staging.stage_id_rows(self.tables, step, rows, limit)
        elif step in staging.DOCUMENT_TABLES:
            rows = getattr(sources, staging.DOCUMENT_TABLES[step][0])
            if as_of is not None:
                rows = rows.where(F.col("update_ts") <= F.lit(as_of).cast("timestamp_ntz"))
            staging.stage_documents(self.tables, step, rows, limit)
        elif step in staging.FETCH_TABLES:
            staging.stage_fetches(self.tables, step, getattr(sources, staging.FETCH_TABLES[step][0]), as_of)
        else:
            getattr(self, f"load_{step}")()

    def _unseen(self, step: str, table: str) -> tuple[DataFrame, int, bool]:
        """Rows of loads that ``step`` has not read, the number of the last one, and whether there are any."""
        seen, last = self.tables.position(step, "id", 0), self.tables.load(LAYOUT[table].step)
        return self.tables.read(table, after=seen), last, last > seen

    # ---- dimension loads -------------------------------------------------
    def load_dm_users(self) -> None:
        batch, last, new = self._unseen("dm_users", "stg/ordersystem_users")
        if new:
            self.tables.write("dds/dm_users", dds.new_users(self.dim("dm_users"), dds.user_versions(batch)))
            self.tables.write("dds/rejected_users", dds.rejected_users(batch))
            self.tables.save("dm_users", id=last)

    def load_dm_restaurants(self) -> None:
        batch, last, new = self._unseen("dm_restaurants", "stg/ordersystem_restaurants")
        if new:
            self.tables.write("dds/dm_restaurants", dds.new_restaurants(self.dim("dm_restaurants"), dds.restaurant_versions(batch)))
            self.tables.save("dm_restaurants", id=last)

    def load_dm_timestamps(self) -> None:
        batch, last, new = self._unseen("dm_timestamps", "stg/ordersystem_orders")
        if new:
            checkpoint_root(self.spark)
            times = dds.order_times(batch).checkpoint()  # both tables come from one reading of the documents
            self.tables.write("dds/dm_timestamps", dds.new_timestamps(self.dim("dm_timestamps"), times))
            self.tables.write("dds/rejected_order_times", dds.rejected_times(times))
            self.tables.save("dm_timestamps", id=last)

    def load_dm_products(self) -> None:
        batch, last, new = self._unseen("dm_products", "stg/ordersystem_restaurants")
        if new:
            rows, halted = dds.new_products(self.dim("dm_products"), self.dim("dm_restaurants"), dds.restaurant_versions(batch))
            self.tables.write("dds/dm_products", rows)
            self.tables.save("dm_products", id=self.tables.position("dm_products", "id") if halted else last)

    def load_dm_orders(self) -> None:
        """Load new and waiting final orders in time order, up to the first that lacks a parent.

        That one and all behind it go to the waiting table, so the next run reads only
        those and new writes. The saved time and key are those of the last loaded order.
        """
        batch, last, new = self._unseen("dm_orders", "stg/ordersystem_orders")
        waiting = self.dim("orders_waiting").drop("reason", "missing_key")
        if not new and waiting.isEmpty():
            return
        fresh = dds.order_candidates(dds.final_order_versions(batch)).join(self.dim("dm_orders").select("order_key"), "order_key", "left_anti")
        candidates = first_per_key(waiting.unionByName(fresh), ["order_key"], ["update_ts"])
        loadable, waits = dds.resolve_orders(candidates, self.dim("dm_users"), self.dim("dm_restaurants"), self.dim("dm_timestamps"))
        end = loadable.agg(F.max(F.struct("update_ts", "order_key"))).first()[0]
        if not new and end is None:
            return
        self.tables.write("dds/dm_orders", dds.order_rows(self.dim("dm_orders"), loadable))
        self.tables.write("dds/orders_waiting", waits)
        at, key = end or (self.tables.position("dm_orders", "ts"), self.tables.position("dm_orders", "key"))
        self.tables.save("dm_orders", id=last, ts=at, key=key)

    def load_dm_couriers(self) -> None:
        batch, last, new = self._unseen("dm_couriers", "stg/deliverysystem_couriers_log")
        if new:
            self.tables.write("dds/dm_couriers", dds.new_couriers(self.dim("dm_couriers"), batch))
            self.tables.write("dds/rejected_couriers", dds.rejected_couriers(batch))
            self.tables.save("dm_couriers", id=last)

    def load_dm_deliveries(self) -> None:
        batch, last, new = self._unseen("dm_deliveries", "stg/deliverysystem_deliveries_log")
        if new:
            self.tables.write("dds/dm_deliveries", dds.new_deliveries(self.dim("dm_deliveries"), batch))
            self.tables.save("dm_deliveries", id=last)

    # ---- fact loads ------------------------------------------------------
    def load_fct_product_sales(self) -> None:
        """Load new and waiting bonus transactions whose order and products are known; the rest wait.

        Sums and bitmaps of the new facts' orders are kept beside them for the marts.
        """
        batch, last, new = self._unseen("fct_product_sales", "stg/bonussystem_events")
        waiting = self.dim("sales_waiting")
        if not new and waiting.isEmpty():
            return
        retry = waiting.select(F.col("event_id").alias("id"), "event_ts",
                               F.lit(schemas.BONUS_TRANSACTION).alias("event_type"), "event_value")
        products = self.dim("dm_products")
        events = dds.sales_events(batch.drop("load_seq")).unionByName(retry)
        classified = dds.classify_sales_events(events, self.dim("dm_orders"), products).checkpoint()
        if not new and classified.where("reason IS NULL").isEmpty():
            return
        self._write_sales(classified, products, classified.withColumn("order_key", F.col("order_id")))
        self.tables.save("fct_product_sales", id=last, key=self.tables.position("fct_product_sales", "key"))

    def load_streamed_sales(self, events: DataFrame, stream: str, batch: int) -> None:
        """Load streamed events that carry the references of their order; those without a known product wait.

        ``batch`` is the number of the micro-batch in ``stream``, which is named by its checkpoint
        folder. One that was saved before the stream stopped is skipped when it comes again.
        """
        last_stream, _, last_batch = (self.tables.position("fct_product_sales", "key") or "").rpartition("#")
        if last_stream == stream and batch <= int(last_batch):
            return
        products = self.dim("dm_products")
        classified = dds.judge_sales_events(parse_bonus_events(events), products).checkpoint()
        left = classified.withColumn("order_key", F.col("order_id"))
        columns = dds.SALES_PENDING.fieldNames()
        self._write_sales(classified, products, left.select(*columns).unionByName(self.dim("sales_waiting").select(*columns)))
        self.tables.save("fct_product_sales", id=self.tables.position("fct_product_sales", "id"), key=f"{stream}#{batch}")

    def _write_sales(self, classified: DataFrame, products: DataFrame, left: DataFrame) -> None:
        """Facts of the events that load, what the marts need of their orders, and from ``left`` the events that do not load."""
        self.tables.write("dds/fct_product_sales", dds.sales_fact_rows(classified, products))
        facts = self.tables.read("dds/fct_product_sales", saved=False).where(
            F.col("load_seq") > F.lit(self.tables.load("fct_product_sales")))
        self.tables.write("dds/order_totals", marts.order_totals(facts))
        self.tables.write("dds/order_bitmaps", marts.order_bitmaps(facts))
        self.tables.write("dds/sales_waiting", left.where("reason <> 'malformed'"))
        self.tables.write("dds/sales_malformed", left.where("reason = 'malformed'"))

    def load_fct_deliveries(self) -> None:
        """First valid document per delivery; resolved ones load, others stay pending."""
        batch, last, new = self._unseen("fct_deliveries", "stg/deliverysystem_deliveries_log")
        pending = self.dim("deliveries_pending").drop("delivery_key", "reason")
        if not new and pending.isEmpty():
            return
        seen = self.dim("fct_deliveries").select(F.col("delivery_key").alias("delivery_id")).unionByName(pending.select("delivery_id"))
        fresh = dds.first_deliveries(batch).join(seen, "delivery_id", "left_anti")
        facts, still = dds.delivery_fact_rows(fresh.unionByName(pending), self.dim("dm_orders"), self.dim("dm_couriers"),
                                              self.dim("dm_deliveries"))
        if not new and facts.isEmpty():
            return
        self.tables.write("dds/fct_deliveries", facts)
        self.tables.write("dds/deliveries_pending", still)
        self.tables.write("dds/rejected_deliveries", dds.rejected_deliveries(batch))
        self.tables.save("fct_deliveries", id=last)

    # ---- marts -----------------------------------------------------------
    def load_dm_settlement_report(self) -> None:
        """Recompute the months whose orders got new sales, from the totals kept for each order."""
        totals, last, new = self._unseen("dm_settlement_report", "dds/order_totals")
        if new:
            months = [r[0] for r in totals.select("order_month").distinct().collect()]
            self.tables.write(SETTLEMENT, self.settled(months))
            self.tables.save("dm_settlement_report", id=last)

    def settled(self, months: list[str]) -> DataFrame:
        """The settlement of the given months ('yyyy-MM'); only their partitions are read."""
        totals = self.dim("order_totals").where(F.col("order_month").isin(months))
        return marts.settlement_report(totals, self.dim("dm_restaurants"))

    def load_dm_courier_ledger(self) -> None:
        """Recompute the months whose deliveries got new facts."""
        facts, last, new = self._unseen("dm_courier_ledger", "dds/fct_deliveries")
        if new:
            wanted = F.lit(False)
            for year, month in facts.select("order_year", "order_month").distinct().collect():
                wanted = wanted | ((F.col("order_year") == year) & (F.col("order_month") == month))
            rows = marts.courier_ledger(self.dim("fct_deliveries").where(wanted), self.dim("dm_couriers"))
            self.tables.write(LEDGER, rows)
            self.tables.save("dm_courier_ledger", id=last)

    def replace_ledger_month(self, ds: dt.date) -> None:
        """The month of ``ds`` becomes exactly its recomputed rows; others stay."""
        rows = marts.courier_ledger(self.dim("fct_deliveries"), self.dim("dm_couriers"), ds)
        self.tables.write_month(LEDGER, {"settlement_year": ds.year, "settlement_month": ds.month}, rows)
        if not self.tables.load("dm_courier_ledger"):
            self.tables.save("dm_courier_ledger")
