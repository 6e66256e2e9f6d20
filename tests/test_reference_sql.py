"""Jobs compared with their reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from plateledger import queries as q
from plateledger.sql import reference_sql

from .compare import duckdb_rows, normalized, spark_rows

JOBS = {
    "courier_ledger_all_months": q.courier_ledger_all_months,
    "filter_final_orders": q.filter_final_orders,
    "filter_event_type": q.filter_event_type,
    "calendar_parts": q.calendar_parts_query,
    "insert_if_absent": q.insert_if_absent_query,
    "scan_jdbc_by_id": q.scan_jdbc_by_id,
    "batch_high_watermark": q.batch_high_watermark,
    "assign_surrogate_keys": q.assign_surrogate_keys_query,
    "filter_report_month": q.filter_report_month,
    "drain_outbox_backlog": q.drain_outbox_backlog,
    "explode_menu": q.explode_menu,
    "dm_settlement_report": q.dm_settlement_report,
    "dm_courier_ledger": q.dm_courier_ledger,
    "fct_deliveries": q.fct_deliveries,
    "grouped_totals": q.grouped_totals,
    "tiered_payout": q.tiered_payout,
    "fct_product_sales": q.fct_product_sales,
    "distinct_order_count": q.distinct_order_count,
    "sales_pending_events": q.sales_pending_events,
    "json_field": q.json_field,
    "resolve_or_skip": q.resolve_or_skip,
    "keyset_batch": q.keyset_batch_query,
    "stg_bonus_events": q.stg_bonus_events,
    "stg_bonus_users": q.stg_bonus_users,
    "stg_bonus_ranks": q.stg_bonus_ranks,
    "incremental_load": q.incremental_load,
    "append_rows": q.append_rows,
    "load_cursor": q.load_cursor,
    "upsert_columns": q.upsert_columns_query,
    "anti_join_existing": q.anti_join_existing,
    "dm_orders": q.dm_orders,
    "upsert_by_key": q.upsert_by_key_query,
    "lookup_surrogate": q.lookup_surrogate,
    "resolve_all_or_nothing": q.resolve_all_or_nothing,
    "money_arithmetic": q.money_arithmetic,
    "filter_trailing_days": q.filter_trailing_days,
    "table_generations": q.table_generations,
    "dishes_ordered_together": q.dishes_ordered_together,
}


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_job_matches_reference_sql(spark, data_dir, name):
    folder = f"{data_dir}/sf0.001"
    sql = reference_sql()[name]
    df = JOBS[name](spark, folder)
    expected = duckdb_rows(folder, sql)
    got = spark_rows(df)
    assert normalized(got) == normalized(expected)
