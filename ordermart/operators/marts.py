"""The four marts: orders, customers, daily revenue and order status summary.

Aggregations run before joins, so each join matches one aggregate row per key
and never multiplies rows.  All groupings use Spark's partial (map-side)
aggregation, which also absorbs hot keys such as a shared guest account or a
standing order holding a large share of all payments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.money import TOTAL_AMOUNT, exact_mean, total

# The payment methods that get a column of their own, matched case-sensitively.
PAYMENT_METHODS = ("bank_transfer", "credit_card", "coupon", "gift_card")


def payments_by_method(stg_payments: DataFrame, methods=PAYMENT_METHODS) -> DataFrame:
    """Per order id: one exact sum per listed method, plus the total over all payments.

    A method column sums the amount where the method matches and 0 elsewhere, so a
    paid order has 0 for unused methods.  Unlisted or NULL methods count only in
    the total.  A NULL order id forms one group of its own.
    """
    method = F.col("payment_method")
    sums = [
        total(F.when(method == F.lit(name), F.col("amount")).otherwise(F.lit(0))).alias(f"{name}_amount")
        for name in methods
    ]
    return stg_payments.groupBy("order_id").agg(*sums, total(F.col("amount")).alias("amount"))


def order_facts(stg_orders: DataFrame, payments: DataFrame, methods=PAYMENT_METHODS) -> DataFrame:
    """The orders mart: every staged order row with its payment figures.

    ``payments`` is the output of :func:`payments_by_method`.  Unpaid orders get
    amount 0 and NULL method columns; payments of unknown orders vanish.
    """
    method_cols = [f"{name}_amount" for name in methods]
    joined = stg_orders.join(payments, on="order_id", how="left")
    return joined.select(
        "order_id",
        "customer_id",
        "order_date",
        "status",
        F.coalesce(F.col("amount"), F.lit(0)).cast(TOTAL_AMOUNT).alias("amount"),
        *[F.col(c) for c in method_cols],
    )


def customer_order_history(orders: DataFrame) -> DataFrame:
    """Per customer id of the orders mart: first and latest order date, order count, summed amount."""
    return orders.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("most_recent_order_date"),
        F.count("order_id").alias("number_of_orders"),
        total(F.col("amount")).alias("lifetime_value"),
    )


def customer_facts(stg_customers: DataFrame, history: DataFrame) -> DataFrame:
    """The customers mart: every staged customer with order dates, count and lifetime value.

    ``history`` is the output of :func:`customer_order_history`.  Customers
    without orders get count and value 0 and NULL dates.
    """
    joined = stg_customers.join(history, on="customer_id", how="left")
    return joined.select(
        "customer_id",
        "first_name",
        "last_name",
        "first_order_date",
        "most_recent_order_date",
        F.coalesce(F.col("number_of_orders"), F.lit(0)).cast("long").alias("number_of_orders"),
        F.coalesce(F.col("lifetime_value"), F.lit(0)).cast(TOTAL_AMOUNT).alias("lifetime_value"),
    )


def _order_measures(orders: DataFrame, key: str, total_name: str) -> DataFrame:
    rows = F.count(F.lit(1))
    amount_sum = total(F.col("amount"))
    return orders.groupBy(key).agg(
        F.count("order_id").alias("orders_count"),
        F.count_distinct("customer_id").alias("customers_count"),
        amount_sum.alias(total_name),
        exact_mean(amount_sum, rows).alias("avg_order_value"),
    )


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Per order date: orders, exact distinct customers, revenue and mean order value.

    Unpaid orders enter the mean as 0; a NULL date forms its own row.
    """
    return _order_measures(orders, "order_date", "gross_revenue")


def order_status_summary(orders: DataFrame) -> DataFrame:
    """The daily measures per exact status text; the sum is named ``total_amount``."""
    return _order_measures(orders, "status", "total_amount")

