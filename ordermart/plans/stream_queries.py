"""Streaming and incremental queries over a folder of tables, each a function of (spark, tables_dir).

Streaming queries read the raw tables of the folder as feeds, drain them with an
``availableNow`` trigger, and return the result table they maintain.  The
incremental jobs process the raw rows in several batches of increasing landing
time, exercising the same merge path a daily schedule would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.operators import marts, staging
from ordermart.plans.change_report import read_change_tables
from ordermart.plans.incremental import landing_cutoffs, read_daily, run_incremental_marts
from ordermart.plans.reporting import run_incremental_report
from ordermart.session import new_run_folder
from ordermart.sources.tables import read_table
from ordermart.streaming import jobs
from ordermart.streaming.daily_revenue import start_daily_revenue
from ordermart.streaming.feeds import feed, run_available

DRAIN = {"availableNow": True}
INCREMENTAL_BATCHES = 4


def _feed(spark, tables_dir, table):
    # A pattern, as a stream takes a single file only from one; a folder of part files matches as well.
    return feed(spark, f"{tables_dir}/{table}.parque[t]", table)


def streaming_orders_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_folder(spark, "streaming_orders_upsert")
    run_available(jobs.start_orders_upsert(_feed(spark, tables_dir, "raw_orders"), f"{run}/tables", f"{run}/checkpoint", DRAIN))
    return jobs.read_orders_current(spark, f"{run}/tables")


def streaming_payments_by_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_folder(spark, "streaming_payments_by_method")
    run_available(jobs.start_payments_by_method(_feed(spark, tables_dir, "raw_payments"), f"{run}/tables", f"{run}/checkpoint", DRAIN))
    schema = marts.payments_by_method(staging.stage_payments(read_table(spark, tables_dir, "raw_payments"))).schema
    return jobs.read_payments_by_method(spark, f"{run}/tables", schema)


def payments_hourly_by_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_folder(spark, "payments_hourly_by_method")
    run_available(jobs.start_payments_hourly(_feed(spark, tables_dir, "raw_payments"), f"{run}/tables", f"{run}/checkpoint", DRAIN))
    return jobs.read_payments_hourly(spark, f"{run}/tables")


def streaming_change_set_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_folder(spark, "streaming_change_set_stats")
    reports = _feed(spark, tables_dir, "impact_reports")
    run_available(jobs.start_change_set_stats(reports, f"{run}/tables", f"{run}/checkpoint", DRAIN))
    schema = "change_id BIGINT, reports BIGINT, succeeded BIGINT, failed BIGINT, unparsable BIGINT"
    return jobs.read_merged_table(spark, f"{run}/tables", jobs.CHANGE_SET_OUTCOMES, _schema(spark, schema))


def streaming_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_folder(spark, "streaming_daily_revenue")
    query = start_daily_revenue(
        _feed(spark, tables_dir, "raw_orders"), _feed(spark, tables_dir, "raw_payments"),
        f"{run}/tables", f"{run}/checkpoint", DRAIN,
    )
    run_available(query)
    return read_daily(spark, f"{run}/tables")


def shop_incremental_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_folder(spark, "shop_incremental_marts")
    orders, payments = read_table(spark, tables_dir, "raw_orders"), read_table(spark, tables_dir, "raw_payments")
    cutoffs = landing_cutoffs(orders, payments, INCREMENTAL_BATCHES)
    return run_incremental_marts(orders, payments, f"{run}/tables", cutoffs)


def change_report_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_folder(spark, "change_report_incremental")
    tables = read_change_tables(spark, tables_dir)
    change_sets = tables["changed_files"].select("change_id").distinct().count()
    batch_size = max(1, -(-change_sets // INCREMENTAL_BATCHES))
    return run_incremental_report(spark, tables, f"{run}/tables", batch_size)


def _schema(spark, ddl: str):
    return spark.createDataFrame([], ddl).schema



# ---------------------------------------------------------------- reference SQL (DuckDB)

STREAMING_ORDERS_UPSERT_SQL = """
SELECT id, user_id, order_date, status, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn FROM raw_orders)
WHERE rn = 1"""

PAYMENTS_HOURLY_BY_METHOD_SQL = """
SELECT date_trunc('hour', timezone('UTC', loaded_at)) AS window_start, paymentmethod AS payment_method,
       count(*) AS payments, sum((amount::DECIMAL(18,0) * 0.01)::DECIMAL(18,2))::DECIMAL(28,2) AS amount,
       count(DISTINCT orderid) AS orders
FROM raw_payments GROUP BY ALL"""
