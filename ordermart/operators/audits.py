"""Audits of the raw shop extracts: duplicates, orphans, money reconciliation and landing lag."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.money import TOTAL_AMOUNT, cents_to_units, total


def raw_duplicate_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Ids occurring in two or more rows of each raw table, and whether the copies differ.

    Whole rows are compared as one struct of all columns, so NULL fields count
    as equal and text compares exactly.
    """
    parts = []
    for name, df in tables.items():
        row = F.struct(*[F.col(c) for c in df.columns])
        per_id = (
            df.where(F.col("id").isNotNull())
            .groupBy("id")
            .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(row).alias("distinct_rows"))
            .where(F.col("copies") >= 2)
        )
        parts.append(
            per_id.select(
                F.lit(name).alias("table_name"), "id", "copies", "distinct_rows",
                (F.col("distinct_rows") > 1).alias("conflicting"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def orphan_audit(raw_customers: DataFrame, raw_orders: DataFrame, raw_payments: DataFrame, orders_mart: DataFrame) -> DataFrame:
    """Payments of unknown orders and orders of unknown customers: rows, distinct refs, money.

    NULL references are not orphans.  ``orders_mart`` is the orders mart, whose
    rows line up one to one with the raw order rows.
    """
    order_ids = raw_orders.select(F.col("id").alias("orderid")).distinct()
    lost_payments = raw_payments.where(F.col("orderid").isNotNull()).join(order_ids, on="orderid", how="left_anti")
    payments = lost_payments.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("orderid").alias("distinct_refs"),
        total(cents_to_units(F.col("amount"))).alias("amount"),
    ).select(F.lit("payment_without_order").alias("kind"), "*")
    customer_ids = raw_customers.select(F.col("id").alias("customer_id")).distinct()
    lost_orders = orders_mart.where(F.col("customer_id").isNotNull()).join(customer_ids, on="customer_id", how="left_anti")
    orders = lost_orders.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("customer_id").alias("distinct_refs"),
        total(F.col("amount")).alias("amount"),
    ).select(F.lit("order_without_customer").alias("kind"), "*")
    return payments.unionByName(orders)


def revenue_reconciliation(models: dict[str, DataFrame]) -> DataFrame:
    """Money totals at each stage, from staged payments to customer tiers, in one row each.

    ``models`` holds the shop models by name (see ``plans.shop.shop_models``).
    The orders mart, daily revenue and status summary totals must agree.
    """
    orders = models["stg_orders"].select("order_id").where(F.col("order_id").isNotNull()).distinct()
    matched = models["payments_by_method"].join(orders, on="order_id", how="left_semi")
    measures = [
        ("staged_payments", models["stg_payments"], "amount"),
        ("matched_payments", matched, "amount"),
        ("orders_mart", models["orders"], "amount"),
        ("daily_revenue", models["daily_revenue"], "gross_revenue"),
        ("status_summary", models["order_status_summary"], "total_amount"),
        ("customers_mart", models["customers"], "lifetime_value"),
        ("tiers", models["public_customer_tiers"], "lifetime_value"),
    ]
    parts = [
        df.agg(F.coalesce(total(F.col(col)), F.lit(0).cast(TOTAL_AMOUNT)).alias("total")).select(
            F.lit(name).alias("measure"), "total"
        )
        for name, df, col in measures
    ]
    return reduce(DataFrame.unionByName, parts)


def late_arrivals(raw_orders: DataFrame, raw_payments: DataFrame) -> DataFrame:
    """Histogram of days between an event date and the UTC landing date of its row."""

    day = 86_400_000_000  # microseconds

    def lag(df: DataFrame, name: str, event: str) -> DataFrame:
        # UTC calendar day of the landing time, independent of the session time zone.
        micros = F.unix_micros(F.col("loaded_at"))
        landed_day = (micros - F.pmod(micros, F.lit(day))) / F.lit(day)
        event_day = F.datediff(F.col(event), F.lit("1970-01-01").cast("date"))
        days = (landed_day.cast("long") - event_day).cast("int")
        return df.groupBy(days.alias("lag_days")).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "lag_days", "rows"
        )

    return lag(raw_orders, "raw_orders", "order_date").unionByName(lag(raw_payments, "raw_payments", "created"))
