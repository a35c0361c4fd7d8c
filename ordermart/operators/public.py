"""Public interfaces: fixed column lists over the marts, customer tiers and their rollup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.money import exact_mean

CUSTOMER_COLUMNS = (
    "customer_id", "first_name", "last_name", "first_order_date", "most_recent_order_date",
    "number_of_orders", "lifetime_value",
)
ORDER_COLUMNS = ("order_id", "customer_id", "order_date", "status", "amount")
DAILY_COLUMNS = ("order_date", "orders_count", "customers_count", "gross_revenue", "avg_order_value")
STATUS_COLUMNS = ("status", "orders_count", "customers_count", "total_amount", "avg_order_value")

# Lifetime value bounds of the tiers, inclusive, in currency units.
VIP_FROM = 100
REGULAR_FROM = 40


def public_customers(customers: DataFrame) -> DataFrame:
    return customers.select(*CUSTOMER_COLUMNS)


def public_orders(orders: DataFrame) -> DataFrame:
    return orders.select(*ORDER_COLUMNS)


def public_daily_revenue(daily: DataFrame) -> DataFrame:
    return daily.select(*DAILY_COLUMNS)


def public_order_status_summary(summary: DataFrame) -> DataFrame:
    return summary.select(*STATUS_COLUMNS)


def customer_tiers(customers: DataFrame, vip=VIP_FROM, regular=REGULAR_FROM) -> DataFrame:
    """Labels each customer row ``vip``, ``regular`` or ``new`` by exact lifetime value.

    Bounds are inclusive; zero, negative and NULL values are ``new``.
    """
    value = F.col("lifetime_value")
    tier = (
        F.when(value >= F.lit(vip).cast("decimal(28,2)"), F.lit("vip"))
        .when(value >= F.lit(regular).cast("decimal(28,2)"), F.lit("regular"))
        .otherwise(F.lit("new"))
    )
    return customers.select("customer_id", tier.alias("customer_tier"), "lifetime_value", "number_of_orders")


def customer_tier_rollup(tiers: DataFrame) -> DataFrame:
    """Per tier: customer rows, mean lifetime value, mean order count and the constant ``temp`` = 1.

    A plain grouping, not a SQL ROLLUP; tiers without customers have no row.
    """
    rows = F.count(F.lit(1))
    return tiers.groupBy("customer_tier").agg(
        rows.alias("customer_count"),
        exact_mean(F.sum("lifetime_value"), rows).alias("avg_lifetime_value"),
        exact_mean(F.sum("number_of_orders"), rows).alias("avg_orders_per_customer"),
        F.lit(1).cast("int").alias("temp"),
    )
