"""Payload parsers: values of odd JSON types, and how often a document is read."""

from __future__ import annotations

import re
from contextlib import redirect_stdout
from decimal import Decimal
from io import StringIO

from plateledger.operators.parse import parse_bonus_events, parse_deliveries

# Made-up payload with lines of every kind that may occur.
EVENT = ('{"order_id": "o1", "product_payments": [null, 5, '
         '{"product_id": "p1", "price": 5.10, "quantity": 2.0, "product_cost": 10.2, "bonus_payment": 0, "bonus_grant": 1e2}, '
         '{"product_id": "p2", "price": "5", "quantity": "2", "product_cost": 1.234, "bonus_payment": true, "bonus_grant": null}]}')


def plan(df) -> str:
    out = StringIO()
    with redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_lines_keep_numbers_and_refuse_other_types(spark):
    row = parse_bonus_events(spark.createDataFrame([(EVENT,)], "event_value string")).first()
    assert row.malformed and row.missing_field and not row.negative_amount
    assert [x.is_object for x in row.lines] == [False, False, True, True]
    good, bad = row.lines[2:]
    assert (good.price, good.quantity, good.product_cost, good.bonus_payment, good.bonus_grant) == (
        Decimal("5.10"), 2, Decimal("10.20"), Decimal("0.00"), Decimal("100.00"))
    assert (bad.product_id, bad.price, bad.quantity, bad.product_cost, bad.bonus_payment, bad.bonus_grant) == ("p2", *[None] * 5)


def test_the_fields_of_an_event_are_taken_in_one_pass(spark):
    text = plan(parse_bonus_events(spark.createDataFrame([("{}",)], "event_value string")))
    # One pass for the event's own fields and one for its lines.
    assert len(re.findall(r"\w+\(_v#", text)) == 2


def test_the_time_of_a_delivery_is_read_from_its_payload_once(spark):
    rows = parse_deliveries(spark.createDataFrame([("{}",)], "doc string"))
    plan = rows._jdf.queryExecution().analyzed().toString()
    assert len(re.findall(r"schema_of_variant\(_raw#\d+\.delivery_ts", plan)) == 1
