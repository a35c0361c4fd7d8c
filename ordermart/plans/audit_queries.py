"""Audit, merge, history and approximate queries over the raw shop tables.

Each is a function of (spark, tables_dir).  Queries whose job keeps a table
(upserts, history, quarantine) write it under a fresh folder of the session's
checkpoint folder and return a scan of what they wrote.  The ``*_SQL``
constants state exact results in SQL (DuckDB dialect) for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators import approx, audits, marts, staging
from ordermart.plans import shop
from ordermart.plans.shop_queries import CUSTOMER_CTES, ORDER_CTES, STAGED_CTES
from ordermart.plans.tables_jobs import history_extend, quarantine_payments, upsert_table
from ordermart.session import new_run_folder
from ordermart.sources.tables import SHOP_TABLES, read_table, read_tables


def raw_duplicate_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.raw_duplicate_audit(read_tables(spark, tables_dir, SHOP_TABLES))


def orphan_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_tables(spark, tables_dir, SHOP_TABLES)
    orders = shop.shop_models(raw)["orders"]
    return audits.orphan_audit(raw["raw_customers"], raw["raw_orders"], raw["raw_payments"], orders)


def revenue_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_tables(spark, tables_dir, SHOP_TABLES)
    models = shop.shop_models(raw)
    models["payments_by_method"] = marts.payments_by_method(models["stg_payments"])
    return audits.revenue_reconciliation(models)


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.late_arrivals(read_table(spark, tables_dir, "raw_orders"), read_table(spark, tables_dir, "raw_payments"))


def approx_daily_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_daily_customers(staging.stage_orders(read_table(spark, tables_dir, "raw_orders")))


def approx_order_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_tables(spark, tables_dir, ("raw_orders", "raw_payments"))
    orders = marts.order_facts(
        staging.stage_orders(raw["raw_orders"]), marts.payments_by_method(staging.stage_payments(raw["raw_payments"]))
    )
    return approx.approx_order_value_quantiles(orders)


def orders_upsert_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current orders, one row per id, upserted into a table; a rerun changes nothing."""
    target = new_run_folder(spark, "orders_upsert_latest")
    raw = read_table(spark, tables_dir, "raw_orders")
    upsert_table(spark, raw, f"{target}/orders_current")
    current = upsert_table(spark, raw, f"{target}/orders_current")
    versions = raw.groupBy("id").agg(F.count_distinct("loaded_at").alias("versions"))
    return current.join(versions, on="id").select(
        "id", "user_id", "order_date", "status", "loaded_at", "versions"
    )


def payments_upsert_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current payments, one row per non-NULL id; rows without id are set apart."""
    target = new_run_folder(spark, "payments_upsert_latest")
    raw = read_table(spark, tables_dir, "raw_payments")
    raw.where(F.col("id").isNull()).write.mode("overwrite").parquet(f"{target}/payments_without_id")
    return upsert_table(spark, raw.where(F.col("id").isNotNull()), f"{target}/payments_current")


def order_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Version history of orders, extended (never rewritten) on each run."""
    target = new_run_folder(spark, "order_status_history")
    raw = read_table(spark, tables_dir, "raw_orders")
    history_extend(spark, raw, f"{target}/order_history")
    return history_extend(spark, raw, f"{target}/order_history")


def payments_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged payments that break a declared check, with the reason; valid rows stored apart."""
    target = new_run_folder(spark, "payments_quarantine")
    stg = staging.stage_payments(read_table(spark, tables_dir, "raw_payments"))
    return quarantine_payments(stg, f"{target}/payments_valid", f"{target}/payments_quarantined")


# ---------------------------------------------------------------- reference SQL (DuckDB)

RAW_DUPLICATE_AUDIT_SQL = """
SELECT 'raw_customers' AS table_name, id, count(*) AS copies, count(DISTINCT (id, first_name, last_name)) AS distinct_rows,
       count(DISTINCT (id, first_name, last_name)) > 1 AS conflicting
FROM raw_customers WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
UNION ALL
SELECT 'raw_orders', id, count(*), count(DISTINCT (id, user_id, order_date, status, loaded_at)),
       count(DISTINCT (id, user_id, order_date, status, loaded_at)) > 1
FROM raw_orders WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
UNION ALL
SELECT 'raw_payments', id, count(*), count(DISTINCT (id, orderid, paymentmethod, status, amount, created, loaded_at)),
       count(DISTINCT (id, orderid, paymentmethod, status, amount, created, loaded_at)) > 1
FROM raw_payments WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2"""

ORPHAN_AUDIT_SQL = f"""WITH {ORDER_CTES}
SELECT 'payment_without_order' AS kind, count(*) AS rows, count(DISTINCT orderid) AS distinct_refs,
       coalesce(sum((amount::DECIMAL(18,0) * 0.01)::DECIMAL(18,2)), 0)::DECIMAL(28,2) AS amount
FROM raw_payments WHERE orderid IS NOT NULL AND orderid NOT IN (SELECT id FROM raw_orders)
UNION ALL
SELECT 'order_without_customer', count(*), count(DISTINCT customer_id), coalesce(sum(amount), 0)::DECIMAL(28,2)
FROM orders WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM raw_customers)"""

REVENUE_RECONCILIATION_SQL = f"""WITH {CUSTOMER_CTES}
SELECT 'staged_payments' AS measure, coalesce(sum(amount), 0)::DECIMAL(28,2) AS total FROM stg_payments
UNION ALL SELECT 'matched_payments', coalesce(sum(amount), 0)::DECIMAL(28,2) FROM payments
  WHERE order_id IN (SELECT order_id FROM stg_orders)
UNION ALL SELECT 'orders_mart', coalesce(sum(amount), 0)::DECIMAL(28,2) FROM orders
UNION ALL SELECT 'daily_revenue', coalesce(sum(amount), 0)::DECIMAL(28,2) FROM orders
UNION ALL SELECT 'status_summary', coalesce(sum(amount), 0)::DECIMAL(28,2) FROM orders
UNION ALL SELECT 'customers_mart', coalesce(sum(lifetime_value), 0)::DECIMAL(28,2) FROM customers
UNION ALL SELECT 'tiers', coalesce(sum(lifetime_value), 0)::DECIMAL(28,2) FROM tiers"""

LATE_ARRIVALS_SQL = """
SELECT 'raw_orders' AS table_name, (CAST(timezone('UTC', loaded_at) AS DATE) - order_date)::INTEGER AS lag_days,
       count(*) AS rows
FROM raw_orders GROUP BY ALL
UNION ALL
SELECT 'raw_payments', (CAST(timezone('UTC', loaded_at) AS DATE) - created)::INTEGER, count(*)
FROM raw_payments GROUP BY ALL"""

ORDERS_UPSERT_LATEST_SQL = """
SELECT id, user_id, order_date, status, loaded_at, versions FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn,
         count(DISTINCT loaded_at) OVER (PARTITION BY id) AS versions
  FROM raw_orders)
WHERE rn = 1"""

PAYMENTS_UPSERT_LATEST_SQL = """
SELECT id, orderid, paymentmethod, status, amount, created, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn FROM raw_payments WHERE id IS NOT NULL)
WHERE rn = 1"""

ORDER_STATUS_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT id, loaded_at, user_id, order_date, status FROM raw_orders)
SELECT id, loaded_at AS valid_from, lead(loaded_at) OVER (PARTITION BY id ORDER BY loaded_at) AS valid_to,
       lead(loaded_at) OVER (PARTITION BY id ORDER BY loaded_at) IS NULL AS is_current,
       user_id, order_date, status
FROM v"""

PAYMENTS_QUARANTINE_SQL = f"""WITH {STAGED_CTES},
counted AS (SELECT *, count(*) OVER (PARTITION BY payment_id) AS n FROM stg_payments)
SELECT payment_id, order_id, payment_method, amount,
  CASE WHEN payment_id IS NULL THEN 'null_payment_id'
       WHEN n > 1 THEN 'duplicate_payment_id'
       ELSE 'null_order_id' END AS reason
FROM counted WHERE payment_id IS NULL OR n > 1 OR order_id IS NULL"""

