"""Physical plans: filters reach the scan, columns are pruned, no Python in the marts."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from plateledger import queries as q
from plateledger import schemas
from plateledger.operators.parse import parse_bonus_events
from plateledger.plans import dds, marts


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_id_cursor_filter_is_pushed_to_the_scan(spark, data_dir):
    plan = _plan(q.scan_jdbc_by_id(spark, f"{data_dir}/sf0.001", c=100))
    assert "PushedFilters: [IsNotNull(id), GreaterThan(id,100)" in plan


def test_event_type_filter_is_pushed_and_columns_pruned(spark, data_dir):
    plan = _plan(q.filter_event_type(spark, f"{data_dir}/sf0.001"))
    assert "EqualTo(event_type,bonus_transaction)" in plan
    assert "ReadSchema: struct<id:bigint,event_ts:timestamp_ntz,event_type:string,event_value:string>" in plan


def test_report_month_reads_only_needed_columns(spark, data_dir):
    plan = _plan(q.filter_report_month(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<_id:string,date:timestamp_ntz,final_status:string,update_ts:timestamp_ntz>\n" in plan
    assert "In(final_status, [CANCELLED,CLOSED])" in plan


def test_marts_run_without_python(spark, data_dir):
    for job in (q.star_join, q.grouped_totals):
        plan = _plan(job(spark, f"{data_dir}/sf0.001"))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_no_single_partition_window_in_the_pipeline_marts(spark, data_dir):
    plan = _plan(q.grouped_totals(spark, f"{data_dir}/sf0.001"))
    assert "SinglePartition" not in plan


def test_staged_orders_are_parsed_once_for_each_write(spark):
    staged = spark.createDataFrame([], schemas.ENVELOPE)
    for rows in (dds.timestamp_rows(dds.final_order_versions(staged)), dds.order_candidates(dds.final_order_versions(staged)),
                 dds.rejected_order_times(staged)):
        assert _plan(rows).count("from_json(") == 1


def test_judged_sales_are_not_parsed_again_for_their_lines(spark):
    events = parse_bonus_events(spark.createDataFrame([], schemas.BONUS_OUTBOX)).withColumn("order_sk", F.lit(1))
    judged = dds.judge_sales_events(events, spark.createDataFrame([], dds.DIM_PRODUCTS))
    assert "parse_json" not in _plan(judged)


def test_bitmaps_of_few_orders_are_small(spark):
    """Most restaurants have a few orders a day, spread over the day's ids."""
    facts = spark.range(1000).selectExpr("id % 500 AS restaurant_id", "date'2024-01-01' AS order_date", "id * 40 AS order_id")
    kept = marts.order_bitmaps(facts).toArrow()
    assert kept.nbytes < 100 * facts.count()
