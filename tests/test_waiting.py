"""Sales events held in keyed state, on small rows made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import os
from plateledger.plans import dds
from plateledger.plans.warehouse import Warehouse
from plateledger.session import scratch_dir

AT = dt.datetime(2024, 1, 1, 10)


def sale(id_: int, order: str) -> tuple:
    return (id_, AT, "bonus_transaction", f'{{"order_id": "{order}", "user_id": 1, "product_payments": []}}')


def test_a_repeated_micro_batch_adds_no_fact(spark):
    wh = Warehouse(spark, scratch_dir(spark, "repeated"))
    product = spark.createDataFrame([(1, "p", "n", 1, 7, "r", AT, AT)], "id long, product_id string, product_name string, "
                                    "product_price int, restaurant_id long, restaurant_key string, active_from timestamp_ntz, active_to timestamp_ntz")
    wh.tables.write("dds/dm_products", product)
    wh.tables.save("dm_products")

    def batch(*rows):
        text = ('{{"order_id": "o", "product_payments": [{{"product_id": "{}", "price": 1, "quantity": 1, "product_cost": 1, '
                '"bonus_payment": 0, "bonus_grant": 0}}]}}')
        return spark.createDataFrame([(i, AT, text.format(p), 1, 7, AT) for i, p in rows],
                                     "id long, event_ts timestamp_ntz, event_value string, order_sk long, restaurant_sk long, order_ts timestamp_ntz")

    first = [(1, "p"), (2, "unknown")]
    # The last one comes from a new stream, whose numbers start again.
    for stream, number, rows in (("s", 9, first), ("s", 9, first), ("s", 10, [(3, "p"), (4, "other")]), ("a", 0, [(5, "p")])):
        wh.load_streamed_sales(batch(*rows), stream, number)
    assert sorted(r.event_id for r in wh.dim("fct_product_sales").collect()) == [1, 3, 5]
    assert sorted((r.event_id, r.reason) for r in wh.sales_pending().collect()) == [(2, "unknown_product"), (4, "unknown_product")]
