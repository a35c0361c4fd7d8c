"""Staging views: raw extracts renamed to the shop's vocabulary, nothing filtered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.money import cents_to_units


def stage_customers(raw_customers: DataFrame) -> DataFrame:
    """``id`` becomes ``customer_id``; names are copied unchanged."""
    return raw_customers.select(F.col("id").alias("customer_id"), "first_name", "last_name")


def stage_orders(raw_orders: DataFrame) -> DataFrame:
    """``id`` becomes ``order_id`` and ``user_id`` becomes ``customer_id``; every version stays a row."""
    return raw_orders.select(
        F.col("id").alias("order_id"), F.col("user_id").alias("customer_id"), "order_date", "status"
    )


def stage_payments(raw_payments: DataFrame) -> DataFrame:
    """Renames the payment columns and converts cents to exact currency units.

    Payment status is dropped unread, so failed payments stay in.
    """
    return raw_payments.select(
        F.col("id").alias("payment_id"),
        F.col("orderid").alias("order_id"),
        F.col("paymentmethod").alias("payment_method"),
        cents_to_units(F.col("amount")).alias("amount"),
    )
