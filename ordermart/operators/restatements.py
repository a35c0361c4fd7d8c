"""How reported revenue grew after the fact, as late orders and payments landed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.dates import utc_month
from ordermart.functions.money import TOTAL_AMOUNT

WHOLE = "decimal(38,0)"


def monthly_landings(raw_orders: DataFrame, raw_payments: DataFrame) -> DataFrame:
    """(id, order_month, known_month, orders, payments, cents): what landed for each order, month by month.

    Every payment of an order counts for each month that a version of the order is dated in.  Rows are
    summed by month before orders and payments meet, so an order with very many payments brings one
    row for each month in which some landed.
    """
    orders = raw_orders.groupBy(
        "id", F.trunc("order_date", "month").alias("order_month"), utc_month(F.col("loaded_at")).alias("known_month")
    ).agg(F.count("*").alias("orders"))
    payments = raw_payments.where("amount is not null and orderid is not null").groupBy(
        F.col("orderid").alias("id"), utc_month(F.col("loaded_at")).alias("known_month")
    ).agg(F.count("*").alias("payments"), F.sum(F.col("amount").cast("decimal(20,0)")).alias("cents"))
    dated = orders.select("id", "order_month").distinct().join(payments, "id")
    both = orders.unionByName(dated, allowMissingColumns=True)
    return both.groupBy("id", "order_month", "known_month").agg(
        *(F.coalesce(F.sum(name), F.lit(0)).cast(WHOLE).alias(name) for name in ("orders", "payments", "cents"))
    )


def revenue_restatements(raw_orders: DataFrame, raw_payments: DataFrame) -> DataFrame:
    """(order_month, known_month, added_revenue, known_revenue): each order month's revenue as it became known.

    An order version and a payment of it add the payment's amount in the month when the later of the
    two landed, as the orders mart pairs every version with every payment.  Up to any month an order
    is thus worth its versions so far times its payments so far, and running counts give what a month
    added.  Months without a new pair have no row; one whose amounts cancel out has.
    """
    by_month = Window.partitionBy("id", "order_month").orderBy("known_month")

    def new_products(name: str) -> Column:
        """Pairs of an order and ``name`` of which the later one landed in this month."""
        orders, others = F.sum("orders").over(by_month), F.sum(name).over(by_month)
        return (orders * others - (orders - F.col("orders")) * (others - F.col(name))).cast(WHOLE)

    landed = monthly_landings(raw_orders, raw_payments).select(
        "order_month", "known_month", new_products("payments").alias("pairs"), new_products("cents").alias("cents")
    )
    added = landed.where("pairs > 0").groupBy("order_month", "known_month").agg(
        (F.sum("cents").cast("decimal(30,0)") / 100).cast(TOTAL_AMOUNT).alias("added_revenue")
    )
    so_far = Window.partitionBy("order_month").orderBy("known_month")
    return added.withColumn("known_revenue", F.sum("added_revenue").over(so_far).cast(TOTAL_AMOUNT))
