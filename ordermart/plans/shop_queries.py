"""Shop queries over a folder of raw tables, each a function of (spark, tables_dir).

Queries whose models the project stores as tables write them to a folder of
their own under the session's checkpoint folder and return a scan of the stored
table; public models are returned as views over stored marts.  The ``*_SQL``
constants state the same results in plain SQL over the raw tables (DuckDB
dialect); the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.operators import checks, marts, public, staging
from ordermart.plans import shop
from ordermart.session import new_run_folder
from ordermart.sources.sinks import materialize_table
from ordermart.sources.tables import read_table


def _raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _stg_orders(spark, tables_dir):
    return staging.stage_orders(_raw(spark, tables_dir, "raw_orders"))


def _stg_payments(spark, tables_dir):
    return staging.stage_payments(_raw(spark, tables_dir, "raw_payments"))


def _order_facts_plan(spark, tables_dir):
    return marts.order_facts(_stg_orders(spark, tables_dir), marts.payments_by_method(_stg_payments(spark, tables_dir)))


def _stored(spark, tables_dir, job, marts_wanted):
    return shop.build_shop(spark, tables_dir, new_run_folder(spark, job), marts_wanted=marts_wanted)


# ---------------------------------------------------------------- staging

def stage_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.stage_customers(_raw(spark, tables_dir, "raw_customers"))


def stage_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stg_orders(spark, tables_dir)


def stage_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stg_payments(spark, tables_dir)


# ---------------------------------------------------------------- marts

def payments_by_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.payments_by_method(_stg_payments(spark, tables_dir))


def order_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The orders mart, stored as a table replaced in full."""
    target = new_run_folder(spark, "order_facts")
    return materialize_table(_order_facts_plan(spark, tables_dir), f"{target}/orders")


def customer_order_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.customer_order_history(_order_facts_plan(spark, tables_dir))


def customer_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customers mart, stored as a table replaced in full."""
    return _stored(spark, tables_dir, "customer_facts", ("customers",))["customers"]


def daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily revenue mart, stored as a table replaced in full."""
    return _stored(spark, tables_dir, "daily_revenue", ("daily_revenue",))["daily_revenue"]


def order_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order status summary mart, stored as a table replaced in full."""
    return _stored(spark, tables_dir, "order_status_summary", ("order_status_summary",))["order_status_summary"]


# ---------------------------------------------------------------- public views

def _public(spark, tables_dir, job, marts_wanted) -> dict[str, DataFrame]:
    """Store only the marts a public view reads, then publish the view over them."""
    return shop.build_shop(
        spark, tables_dir, new_run_folder(spark, job), marts_wanted=marts_wanted, view_prefix=f"{job}__"
    )


def public_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Public customer interface: a view over the stored customers mart."""
    return _public(spark, tables_dir, "public_customers", ("customers",))["public_customers"]


def public_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _public(spark, tables_dir, "public_orders", ())["public_orders"]


def public_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _public(spark, tables_dir, "public_daily_revenue", ("daily_revenue",))["public_daily_revenue"]


def public_order_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _public(spark, tables_dir, "public_order_status_summary", ("order_status_summary",))[
        "public_order_status_summary"
    ]


def customer_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _public(spark, tables_dir, "customer_tiers", ("customers",))["public_customer_tiers"]


def customer_tier_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _public(spark, tables_dir, "customer_tier_rollup", ("customers",))["public_customer_rollup"]


# ---------------------------------------------------------------- checks and whole runs

def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate staged order ids with their row counts."""
    return checks.check_unique(_stg_orders(spark, tables_dir), "order_id")


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged order rows without a customer id."""
    return checks.check_not_null(_stg_orders(spark, tables_dir), "customer_id")


def shop_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop.shop_build(spark, tables_dir, new_run_folder(spark, "shop_build"), view_prefix="shop_build__")


def shop_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    models = shop.build_shop(
        spark, tables_dir, new_run_folder(spark, "shop_checks"), view_prefix="shop_checks__"
    )
    return shop.shop_checks(models)


def shop_deploy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop.shop_deploy(spark, tables_dir, new_run_folder(spark, "shop_deploy"), view_prefix="shop_deploy__")


def docs_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every column of the 13 built models with its type, NULLs and distinct values."""
    return shop.docs_catalog(spark, tables_dir, new_run_folder(spark, "docs_catalog"), view_prefix="docs_catalog__")


# ---------------------------------------------------------------- reference SQL (DuckDB)

STAGED_CTES = """
stg_customers AS (SELECT id AS customer_id, first_name, last_name FROM raw_customers),
stg_orders AS (SELECT id AS order_id, user_id AS customer_id, order_date, status FROM raw_orders),
stg_payments AS (
  SELECT id AS payment_id, orderid AS order_id, paymentmethod AS payment_method,
         (amount::DECIMAL(18,0) * 0.01)::DECIMAL(18,2) AS amount
  FROM raw_payments)"""

ORDER_CTES = STAGED_CTES + """,
payments AS (
  SELECT order_id,
    sum(CASE WHEN payment_method = 'bank_transfer' THEN amount ELSE 0 END)::DECIMAL(28,2) AS bank_transfer_amount,
    sum(CASE WHEN payment_method = 'credit_card' THEN amount ELSE 0 END)::DECIMAL(28,2) AS credit_card_amount,
    sum(CASE WHEN payment_method = 'coupon' THEN amount ELSE 0 END)::DECIMAL(28,2) AS coupon_amount,
    sum(CASE WHEN payment_method = 'gift_card' THEN amount ELSE 0 END)::DECIMAL(28,2) AS gift_card_amount,
    sum(amount)::DECIMAL(28,2) AS amount
  FROM stg_payments GROUP BY order_id),
orders AS (
  SELECT o.order_id, o.customer_id, o.order_date, o.status,
         coalesce(p.amount, 0)::DECIMAL(28,2) AS amount,
         p.bank_transfer_amount, p.credit_card_amount, p.coupon_amount, p.gift_card_amount
  FROM stg_orders o LEFT JOIN payments p ON o.order_id = p.order_id)"""

CUSTOMER_CTES = ORDER_CTES + """,
history AS (
  SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS most_recent_order_date,
         count(order_id) AS number_of_orders, sum(amount)::DECIMAL(28,2) AS lifetime_value
  FROM orders GROUP BY customer_id),
customers AS (
  SELECT c.customer_id, c.first_name, c.last_name, h.first_order_date, h.most_recent_order_date,
         coalesce(h.number_of_orders, 0) AS number_of_orders,
         coalesce(h.lifetime_value, 0)::DECIMAL(28,2) AS lifetime_value
  FROM stg_customers c LEFT JOIN history h ON c.customer_id = h.customer_id),
tiers AS (
  SELECT customer_id,
         CASE WHEN lifetime_value >= 100 THEN 'vip' WHEN lifetime_value >= 40 THEN 'regular' ELSE 'new' END
           AS customer_tier,
         lifetime_value, number_of_orders
  FROM customers)"""

STAGE_CUSTOMERS_SQL = f"WITH {STAGED_CTES} SELECT * FROM stg_customers"
STAGE_ORDERS_SQL = f"WITH {STAGED_CTES} SELECT * FROM stg_orders"
STAGE_PAYMENTS_SQL = f"WITH {STAGED_CTES} SELECT * FROM stg_payments"
PAYMENTS_BY_METHOD_SQL = f"WITH {ORDER_CTES} SELECT * FROM payments"
ORDER_FACTS_SQL = f"WITH {ORDER_CTES} SELECT * FROM orders"
PUBLIC_ORDERS_SQL = f"WITH {ORDER_CTES} SELECT order_id, customer_id, order_date, status, amount FROM orders"
CUSTOMER_ORDER_HISTORY_SQL = f"WITH {CUSTOMER_CTES} SELECT * FROM history"
CUSTOMER_FACTS_SQL = f"WITH {CUSTOMER_CTES} SELECT * FROM customers"
CUSTOMER_TIERS_SQL = f"WITH {CUSTOMER_CTES} SELECT * FROM tiers"
CUSTOMER_TIER_ROLLUP_SQL = f"""WITH {CUSTOMER_CTES}
SELECT customer_tier, count(*) AS customer_count,
       sum(lifetime_value)::DOUBLE / count(*) AS avg_lifetime_value,
       sum(number_of_orders)::DOUBLE / count(*) AS avg_orders_per_customer,
       1::INTEGER AS temp
FROM tiers GROUP BY customer_tier"""


def _measures_sql(key: str, total_name: str) -> str:
    return f"""WITH {ORDER_CTES}
SELECT {key}, count(order_id) AS orders_count, count(DISTINCT customer_id) AS customers_count,
       sum(amount)::DECIMAL(28,2) AS {total_name},
       sum(amount)::DOUBLE / count(*) AS avg_order_value
FROM orders GROUP BY {key}"""


DAILY_REVENUE_SQL = _measures_sql("order_date", "gross_revenue")
ORDER_STATUS_SUMMARY_SQL = _measures_sql("status", "total_amount")
CHECK_UNIQUE_SQL = f"""WITH {STAGED_CTES}
SELECT order_id, count(*) AS occurrences FROM stg_orders
WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1"""
CHECK_NOT_NULL_SQL = f"WITH {STAGED_CTES} SELECT * FROM stg_orders WHERE customer_id IS NULL"


def _check_rows_sql() -> str:
    models = {
        "stg_customers": "stg_customers", "stg_orders": "stg_orders", "stg_payments": "stg_payments",
        "orders": "orders", "customers": "customers", "daily_revenue": "daily", "order_status_summary": "status_sum",
        "public_customers": "customers", "public_orders": "orders", "public_daily_revenue": "daily",
        "public_order_status_summary": "status_sum",
    }
    rows = []
    for model, column, kind in checks.SHOP_CHECKS:
        source = models[model]
        if kind == "unique":
            failures = (f"(SELECT count(*) FROM (SELECT {column} FROM {source} WHERE {column} IS NOT NULL "
                        f"GROUP BY {column} HAVING count(*) > 1))")
        else:
            failures = f"(SELECT count(*) FROM {source} WHERE {column} IS NULL)"
        rows.append(f"SELECT '{model}' AS model, '{column}' AS column_name, '{kind}' AS check_name, "
                    f"{failures} AS failures")
    union = "\nUNION ALL ".join(rows)
    return f"""WITH {CUSTOMER_CTES},
daily AS (SELECT order_date FROM orders GROUP BY order_date),
status_sum AS (SELECT status FROM orders GROUP BY status),
results AS ({union})
SELECT model, column_name, check_name, failures, failures = 0 AS passed FROM results"""


SHOP_CHECKS_SQL = _check_rows_sql()
SHOP_BUILD_SQL = f"""WITH {CUSTOMER_CTES}
SELECT 'stg_customers' AS model, 'view' AS materialization, (SELECT count(*) FROM stg_customers) AS row_count
UNION ALL SELECT 'stg_orders', 'view', (SELECT count(*) FROM stg_orders)
UNION ALL SELECT 'stg_payments', 'view', (SELECT count(*) FROM stg_payments)
UNION ALL SELECT 'orders', 'table', (SELECT count(*) FROM orders)
UNION ALL SELECT 'customers', 'table', (SELECT count(*) FROM customers)
UNION ALL SELECT 'daily_revenue', 'table', (SELECT count(DISTINCT order_date) + max(CASE WHEN order_date IS NULL THEN 1 ELSE 0 END) FROM orders)
UNION ALL SELECT 'order_status_summary', 'table', (SELECT count(DISTINCT status) + max(CASE WHEN status IS NULL THEN 1 ELSE 0 END) FROM orders)
UNION ALL SELECT 'public_customers', 'view', (SELECT count(*) FROM customers)
UNION ALL SELECT 'public_orders', 'view', (SELECT count(*) FROM orders)
UNION ALL SELECT 'public_daily_revenue', 'view', (SELECT count(DISTINCT order_date) + max(CASE WHEN order_date IS NULL THEN 1 ELSE 0 END) FROM orders)
UNION ALL SELECT 'public_order_status_summary', 'view', (SELECT count(DISTINCT status) + max(CASE WHEN status IS NULL THEN 1 ELSE 0 END) FROM orders)
UNION ALL SELECT 'public_customer_tiers', 'view', (SELECT count(*) FROM tiers)
UNION ALL SELECT 'public_customer_rollup', 'view', (SELECT count(DISTINCT customer_tier) FROM tiers)"""
