"""Audits, merges, history and approximate aggregates."""

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from compare import assert_same, duckdb_rows
from ordermart.plans import audit_queries as aq
from ordermart.plans.tables_jobs import history_extend, upsert_table
from ordermart.sources.tables import read_table

QUERIES = ["raw_duplicate_audit", "orphan_audit", "revenue_reconciliation", "late_arrivals", "orders_upsert_latest",
           "payments_upsert_latest", "order_status_history", "payments_quarantine"]


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql(spark, odd, name):
    assert_same(getattr(aq, name)(spark, odd), getattr(aq, f"{name.upper()}_SQL"), odd)


def test_reconciliation_laws(spark, sf001):
    totals = {r.measure: r.total for r in aq.revenue_reconciliation(spark, sf001).collect()}
    assert totals["daily_revenue"] == totals["status_summary"] == totals["orders_mart"]


def test_upsert_ignores_older_versions_and_reruns(spark, scratch):
    schema = "id BIGINT, status STRING, loaded_at TIMESTAMP"
    newer = spark.createDataFrame([(1, "shipped", dt.datetime(2024, 1, 2))], schema)
    older = spark.createDataFrame([(1, "placed", dt.datetime(2024, 1, 1)), (2, "placed", dt.datetime(2024, 1, 1))], schema)
    target = os.path.join(scratch, "current")
    upsert_table(spark, newer, target)
    table = upsert_table(spark, older, target)
    assert sorted((r.id, r.status) for r in table.collect()) == [(1, "shipped"), (2, "placed")]
    again = upsert_table(spark, older, target)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, table.collect()))


def test_history_is_extended(spark, scratch):
    schema = "id BIGINT, status STRING, loaded_at TIMESTAMP"
    first = spark.createDataFrame([(1, "placed", dt.datetime(2024, 1, 1))], schema)
    both = first.unionByName(spark.createDataFrame([(1, "shipped", dt.datetime(2024, 1, 3))], schema))
    target = os.path.join(scratch, "history")
    history_extend(spark, first, target)
    rows = sorted(history_extend(spark, both, target).collect(), key=lambda r: r.valid_from)
    assert [(r.status, r.is_current) for r in rows] == [("placed", False), ("shipped", True)]
    assert rows[0].valid_to == rows[1].valid_from
    assert history_extend(spark, both, target).count() == 2


def test_approx_daily_customers_within_bound(spark, sf001):
    exact = {r[0]: r[1] for r in duckdb_rows(
        "SELECT order_date, count(DISTINCT user_id) FROM raw_orders GROUP BY 1", sf001)[1]}
    for r in aq.approx_daily_customers(spark, sf001).collect():
        want = exact[r.order_date]
        assert abs(r.approx_customers - want) <= 0.05 * want


def test_approx_quantiles_rank_error(spark, sf001):
    from ordermart.plans import shop_queries

    amounts = {}
    for r in shop_queries.order_facts(spark, sf001).select("status", F.col("amount").cast("double")).collect():
        amounts.setdefault(r[0], []).append(r[1])
    for r in aq.approx_order_value_quantiles(spark, sf001).collect():
        values = amounts[r.status]
        n = len(values)
        assert r.orders_count == n
        for q, v in ((0.5, r.p50_amount), (0.9, r.p90_amount), (0.99, r.p99_amount)):
            below = sum(1 for x in values if x < v)
            at_or_below = sum(1 for x in values if x <= v)
            assert below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n


def test_late_arrivals_sum_to_rows(spark, sf001):
    hist = {r.table_name: 0 for r in aq.late_arrivals(spark, sf001).collect()}
    for r in aq.late_arrivals(spark, sf001).collect():
        hist[r.table_name] += r.rows
    con = duckdb.connect()
    for name in ("raw_orders", "raw_payments"):
        assert hist[name] == con.execute(f"SELECT count(*) FROM '{sf001}/{name}.parquet'").fetchone()[0]
    assert read_table(spark, sf001, "raw_orders").count() == hist["raw_orders"]
