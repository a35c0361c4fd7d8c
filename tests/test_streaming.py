"""Streaming and incremental jobs end equal to their batch counterparts, across restarts."""

import os

import pytest
from pyspark.sql import functions as F

from compare import multiset
from ordermart.operators import marts, staging
from ordermart.operators.history import latest_versions
from ordermart.plans import change_queries, incremental, shop_queries
from ordermart.plans.change_report import read_change_tables
from ordermart.plans.reporting import run_incremental_report
from ordermart.sources.tables import read_table
from ordermart.streaming import jobs
from ordermart.streaming.daily_revenue import start_daily_revenue
from ordermart.streaming.feeds import feed, run_available

DRAIN = {"availableNow": True}


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def _land(spark, tables_dir, table, folder, pieces, start=0, stop=None):
    """Write a raw table as several landed files; the split is made up for the test, in no time order."""
    raw = read_table(spark, tables_dir, table)
    df = raw.withColumn("_piece", F.pmod(F.xxhash64(*raw.columns), F.lit(pieces)))
    for piece in range(start, pieces if stop is None else stop):
        df.where(F.col("_piece") == piece).drop("_piece").coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"piece={piece:03d}"))


def _same(a, b):
    assert multiset(a.collect()) == multiset(b.collect())


def test_orders_upsert_across_restart(spark, small, scratch):
    landing, target, ck = (os.path.join(scratch, x) for x in ("landing", "tables", "ck"))
    _land(spark, small, "raw_orders", landing, 4, stop=2)

    def source():
        return feed(spark, landing + "/*", "raw_orders", max_files_per_trigger=1)

    run_available(jobs.start_orders_upsert(source(), target, ck, DRAIN))
    _land(spark, small, "raw_orders", landing, 4, start=2)
    run_available(jobs.start_orders_upsert(source(), target, ck, DRAIN))
    _same(jobs.read_orders_current(spark, target), latest_versions(read_table(spark, small, "raw_orders")))


def test_payments_by_method_stream(spark, small, scratch):
    landing = os.path.join(scratch, "landing")
    _land(spark, small, "raw_payments", landing, 3)
    q = jobs.start_payments_by_method(feed(spark, landing + "/*", "raw_payments", max_files_per_trigger=1),
                                      os.path.join(scratch, "t"), os.path.join(scratch, "ck"), DRAIN)
    run_available(q)
    batch = marts.payments_by_method(staging.stage_payments(read_table(spark, small, "raw_payments")))
    _same(jobs.read_payments_by_method(spark, os.path.join(scratch, "t"), batch.schema), batch)


def test_daily_revenue_stream_with_late_payments(spark, small, scratch):
    orders_in, pays_in = os.path.join(scratch, "orders"), os.path.join(scratch, "payments")
    _land(spark, small, "raw_payments", pays_in, 3)
    _land(spark, small, "raw_orders", orders_in, 3, stop=1)
    target, ck = os.path.join(scratch, "t"), os.path.join(scratch, "ck")

    def start():
        return start_daily_revenue(feed(spark, orders_in + "/*", "raw_orders", max_files_per_trigger=1),
                                   feed(spark, pays_in + "/*", "raw_payments", max_files_per_trigger=1), target, ck, DRAIN)

    run_available(start())
    _land(spark, small, "raw_orders", orders_in, 3, start=1)
    run_available(start())
    _same(incremental.read_daily(spark, target), shop_queries.daily_revenue(spark, small))


def test_incremental_marts_restart(spark, small, scratch):
    orders, payments = read_table(spark, small, "raw_orders"), read_table(spark, small, "raw_payments")
    cuts = incremental.landing_cutoffs(orders, payments, 5)
    target = os.path.join(scratch, "mart")
    incremental.run_incremental_marts(orders, payments, target, cuts[:2])
    mart = incremental.run_incremental_marts(orders, payments, target, cuts)
    _same(mart, shop_queries.order_facts(spark, small))
    again = incremental.run_incremental_marts(orders, payments, target, cuts)
    _same(again, mart)


def test_payments_are_summed_before_they_meet_orders(spark):
    """One order may hold a tenth of all payments; a join would gather all their rows in one task."""
    orders = spark.createDataFrame([(1, 7, None, "placed"), (2, 7, None, "placed")], incremental.STG_ORDER_SCHEMA)
    payments = spark.range(3000).selectExpr(
        "id payment_id", "if(id < 2900, 1, id) order_id", "'coupon' payment_method", "cast(0.5 as decimal(18,2)) amount"
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        facts = incremental.paid_order_facts(orders, payments)
        plan = facts._jdf.queryExecution().optimizedPlan().toString()
        assert {r.order_id: r.amount for r in facts.collect()} == {1: 1450, 2: 0}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.index("LeftSemi") < plan.index("sum(")


def test_incremental_report_restart(spark, small, scratch):
    tables = read_change_tables(spark, small)
    target = os.path.join(scratch, "report")
    run_incremental_report(spark, tables, target, batch_size=3)
    report = run_incremental_report(spark, tables, target, batch_size=2)
    _same(report, change_queries.pr_change_report(spark, small))


@pytest.mark.parametrize("name", ["streaming_orders_upsert", "payments_hourly_by_method"])
def test_stream_queries_match_sql(spark, small, name):
    from compare import assert_same
    from ordermart.plans import stream_queries

    assert_same(getattr(stream_queries, name)(spark, small), getattr(stream_queries, f"{name.upper()}_SQL"), small)
