"""Typed projections of JSON payloads with their validity rules.

Each parser keeps the raw row, adds typed columns and adds the list of rules
the row fails, so that loads, quarantine and quality reports share one
definition of "valid".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateledger.functions import json as J
from plateledger.functions.time import parse_timestamp

DELIVERY_FIELDS = ("order_id", "delivery_id", "courier_id", "address",
                   "delivery_ts", "rate", "tip_sum", "sum")
PAYMENT_AMOUNTS = ("price", "product_cost", "bonus_payment", "bonus_grant")
EVENT_FIELDS = ("order_id", "user_id", "order_date", "product_payments")
LINE_FIELDS = ("product_id", "product_name", "quantity", *PAYMENT_AMOUNTS)
REQUIRED_LINE_FIELDS = ("product_id", "price", "quantity", "product_cost", "bonus_payment", "bonus_grant")


def _all_present(value: Column, fields) -> Column:
    out = F.lit(True)
    for name in fields:
        out = out & F.coalesce(J.is_present(value[name]), F.lit(False))
    return out


def _rules(*pairs: tuple[str, Column]) -> Column:
    """Names of the rules whose condition holds, in the given order."""
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in pairs]),
                    lambda x: x.isNotNull())


def parse_deliveries(df: DataFrame, doc: str = "doc") -> DataFrame:
    """Delivery documents as typed columns plus their failed rules.

    Adds ``parse_ok`` (a JSON object), the eight typed fields (``sum`` becomes
    ``total_sum``), ``failed`` (sorted rule names for required fields and
    types), ``range_failed`` (rating and amount ranges) and ``fact_ok``, true
    when the document may become a delivery fact.
    """
    # Parse once, extract each field once, then type: every step is its own
    # projection so the JSON text is not re-parsed for every derived column.
    parsed = J.with_columns_once(df, [J.objects(J.parse(doc), DELIVERY_FIELDS).alias("_raw")])
    raw = {c: F.col("_raw")[c] for c in DELIVERY_FIELDS}
    typed = J.with_columns_once(parsed, [
        F.col("_raw").isNotNull().alias("parse_ok"),
        *[J.string_of(raw[c]).alias(c) for c in ("order_id", "delivery_id", "courier_id", "address")],
        J.string_of(raw["delivery_ts"]).alias("_ts_text"),  # its parser reads the text many times
        J.number_of(raw["rate"]).alias("_rate"), J.whole_text(raw["rate"]).alias("_rate_text"),
        J.number_of(raw["tip_sum"]).alias("_tip_sum"), J.number_of(raw["sum"]).alias("_total_sum"),
        *[F.coalesce(J.is_present(raw[c]), F.lit(False)).alias(f"_has_{c}") for c in DELIVERY_FIELDS],
        J.is_number(raw["tip_sum"]).alias("_num_tip"),
        J.is_number(raw["sum"]).alias("_num_sum"),
    ]).drop("_raw")
    typed = J.with_columns_once(typed, [
        parse_timestamp(F.col("_ts_text")).alias("delivery_ts"),
        F.coalesce(J.whole(F.col("_rate")), F.col("_rate_text")).alias("rate"),
        J.money(F.col("_tip_sum")).alias("tip_sum"), J.money(F.col("_total_sum")).alias("total_sum"),
    ]).drop("_ts_text", "_rate", "_rate_text", "_tip_sum", "_total_sum")
    has = {c: F.col(f"_has_{c}") for c in DELIVERY_FIELDS}
    required = [(f"missing_{c}", ~has[c]) for c in DELIVERY_FIELDS]
    shape = [
        ("bad_delivery_ts", has["delivery_ts"] & F.col("delivery_ts").isNull()),
        ("bad_rate", has["rate"] & F.col("rate").isNull()),
        ("bad_amount", (has["tip_sum"] & ~F.coalesce(F.col("_num_tip"), F.lit(False)))
         | (has["sum"] & ~F.coalesce(F.col("_num_sum"), F.lit(False)))),
    ]
    failed = F.when(~F.col("parse_ok"), F.array(F.lit("invalid_json"))).otherwise(
        F.array_sort(_rules(*required, *shape)))
    ranges = _rules(
        ("rate_out_of_range", has["rate"] & ~F.coalesce(F.col("rate").between(0, 5), F.lit(False))),
        ("negative_amount", (F.col("tip_sum") < 0) | (F.col("total_sum") < 0)),
    )
    typed = J.with_columns_once(typed, [failed.alias("failed"), F.when(F.col("parse_ok"), ranges).otherwise(
        F.array().cast("array<string>")).alias("range_failed")])
    fact_ok = (F.size("failed") == 0) & F.col("tip_sum").isNotNull() & F.col("total_sum").isNotNull() \
        & F.col("rate").between(0, 5) & (F.col("tip_sum") >= 0) & (F.col("total_sum") >= 0)
    dim_ok = F.col("parse_ok") & F.col("delivery_id").isNotNull() & F.col("address").isNotNull() \
        & F.col("delivery_ts").isNotNull()
    return (typed.withColumn("fact_ok", F.coalesce(fact_ok, F.lit(False)))
            .withColumn("dim_ok", F.coalesce(dim_ok, F.lit(False)))
            .drop(*[f"_has_{c}" for c in DELIVERY_FIELDS], "_num_tip", "_num_sum"))


def parse_couriers(df: DataFrame, doc: str = "doc") -> DataFrame:
    """Courier documents: ``parse_ok``, ``courier_id`` (from _id), ``courier_name``, ``valid``."""
    parsed = J.with_columns_once(df, [J.parse(doc).alias("_v")])
    ok = J.is_object(F.col("_v"))
    cid = F.when(ok, J.string_of(J.field(F.col("_v"), "$._id")))
    name = F.when(ok, J.string_of(J.field(F.col("_v"), "$.name")))
    out = parsed.select(*df.columns, ok.alias("parse_ok"), cid.alias("courier_id"), name.alias("courier_name"))
    return out.withColumn("valid", F.col("parse_ok") & F.col("courier_id").isNotNull()
                          & F.col("courier_name").isNotNull())


def parse_bonus_events(df: DataFrame, value: str = "event_value") -> DataFrame:
    """Bonus transaction payloads as typed header columns plus typed lines.

    Adds ``parse_ok``, ``order_id``, ``user_id``, ``order_date_text``,
    ``lines`` (array of typed payment lines, NULL when there is no array) and
    ``malformed`` (the payload cannot become sales facts: unreadable, a field
    missing or mistyped, or a negative amount), ``missing_field`` and
    ``negative_amount``.
    """
    parsed = J.with_columns_once(df, [J.parse(value).alias("_v")])
    parsed = J.with_columns_once(parsed, [
        J.objects(F.col("_v"), EVENT_FIELDS).alias("_raw"),
        J.objects(F.col("_v"), LINE_FIELDS, "$.product_payments", many=True).alias("_lines")]).drop("_v")
    raw = F.col("_raw")

    # Numbers are read from the JSON in one pass and checked in the next, so each is read once.
    def read(e: Column) -> Column:
        return F.struct(
            J.string_of(e["product_id"]).alias("product_id"), J.string_of(e["product_name"]).alias("product_name"),
            *[J.number_of(e[c]).alias(c) for c in ("quantity", *PAYMENT_AMOUNTS)],
            e.isNotNull().alias("is_object"), _all_present(e, REQUIRED_LINE_FIELDS).alias("complete"))

    def line(x: Column) -> Column:
        return F.struct(
            x["product_id"].alias("product_id"), x["product_name"].alias("product_name"), J.money(x["price"]).alias("price"),
            J.whole(x["quantity"]).alias("quantity"), *[J.money(x[c]).alias(c) for c in PAYMENT_AMOUNTS[1:]],
            x["is_object"].alias("is_object"), x["complete"].alias("complete"))

    typed = J.with_columns_once(parsed, [
        raw.isNotNull().alias("parse_ok"),
        J.string_of(raw["order_id"]).alias("order_id"),
        J.long_of(raw["user_id"]).alias("user_id"),
        J.string_of(raw["order_date"]).alias("order_date_text"),
        F.transform(F.transform("_lines", read), line).alias("lines"),
        _all_present(raw, ("order_id", "product_payments")).alias("_header"),
    ]).drop("_raw", "_lines")

    def line_ok(x: Column) -> Column:
        complete = x["is_object"] & x["product_id"].isNotNull() & x["quantity"].isNotNull()
        for c in PAYMENT_AMOUNTS:
            complete = complete & x[c].isNotNull() & (x[c] >= 0)
        return complete

    malformed = (~F.col("parse_ok") | F.col("order_id").isNull() | F.col("lines").isNull()
                 | ~F.forall(F.col("lines"), line_ok))
    negative = F.exists(F.col("lines"), lambda x: F.coalesce(
        (x["price"] < 0) | (x["product_cost"] < 0) | (x["bonus_payment"] < 0) | (x["bonus_grant"] < 0),
        F.lit(False)))
    missing = F.col("parse_ok") & ~(F.col("_header") & F.coalesce(
        F.forall(F.col("lines"), lambda x: x["complete"]), F.lit(True)))
    return (typed.withColumn("malformed", F.coalesce(malformed, F.lit(True)))
            .withColumn("negative_amount", F.coalesce(negative, F.lit(False)))
            .withColumn("missing_field", F.coalesce(missing, F.lit(False))).drop("_header"))


def payment_lines(events: DataFrame) -> DataFrame:
    """One row per payment line, with its 0-based ``position``.

    A product ordered twice stays two lines. Events without lines give no rows.
    """
    return events.select("*", F.posexplode("lines").alias("position", "line")).select(
        *[c for c in events.columns if c != "lines"], F.col("position").cast("int").alias("position"), "line.*"
    ).drop("is_object", "complete")
