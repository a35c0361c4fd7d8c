"""Questions that cut across layers: collected money, cohorts, freshness, and changes that need attention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.functions.dates import utc_date, utc_month
from ordermart.functions.text import id_part
from ordermart.operators import impact, restatements
from ordermart.operators.history import latest_versions
from ordermart.plans import audit_queries, change_queries, shop_queries
from ordermart.sources.tables import read_source, read_table, shop_sources, table_path

MONEY = "decimal(28,2)"

PAYMENT_FAILURE_RATES_SQL = """
SELECT paymentmethod AS payment_method, CAST(loaded_at AS DATE) AS landing_date, count(*) AS payments,
       count(*) FILTER (status = 'fail') AS failed, count(*) FILTER (status = 'pending') AS pending,
       count(*) FILTER (status = 'fail') / count(*) AS failed_share,
       count(*) FILTER (status = 'pending') / count(*) AS pending_share
FROM (SELECT DISTINCT * FROM raw_payments) GROUP BY ALL
"""


def payment_failure_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed and pending payments per method and landing day, which the payment marts leave out."""
    rows = read_table(spark, tables_dir, "raw_payments").distinct()
    counted = rows.groupBy(F.col("paymentmethod").alias("payment_method"), utc_date(F.col("loaded_at")).alias("landing_date")).agg(
        F.count("*").alias("payments"),
        F.count_if(F.col("status") == "fail").alias("failed"),
        F.count_if(F.col("status") == "pending").alias("pending"),
    )
    shares = {f"{name}_share": F.col(name) / F.col("payments") for name in ("failed", "pending")}
    return counted.withColumns(shares)


CUSTOMER_COHORTS_SQL = """
WITH orders AS (
  SELECT user_id, order_date FROM raw_orders
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1
), firsts AS (
  SELECT user_id, min(order_date) AS first FROM orders WHERE user_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1
), near AS (
  SELECT user_id, first, count(*) FILTER (order_date <= first + 30) > 1 AS a,
         count(*) FILTER (order_date <= first + 90) > 1 AS b, count(*) FILTER (order_date <= first + 365) > 1 AS c
  FROM firsts JOIN orders USING (user_id) WHERE order_date IS NOT NULL GROUP BY 1, 2
)
SELECT CAST(date_trunc('month', first) AS DATE) AS first_order_month, count(*) AS customers,
       avg(a::INT) AS repeat_30d, avg(b::INT) AS repeat_90d, avg(c::INT) AS repeat_365d
FROM near GROUP BY 1
"""


def customer_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers by the month of their first order, and how many ordered again soon after."""
    orders = latest_versions(read_table(spark, tables_dir, "raw_orders"), "id", "loaded_at")
    # Orders are counted by day first, so a shared account with very many orders costs one row a day.
    days = orders.where("user_id is not null and order_date is not null").groupBy("user_id", "order_date").count()
    first = days.groupBy("user_id").agg(F.min("order_date").alias("first"))
    within = {n: F.sum(F.when(F.col("order_date") <= F.date_add("first", n), F.col("count"))) > 1 for n in (30, 90, 365)}
    customers = days.join(first, "user_id").groupBy("user_id", "first").agg(*(c.alias(f"d{n}") for n, c in within.items()))
    return customers.groupBy(F.trunc("first", "month").alias("first_order_month")).agg(
        F.count("*").alias("customers"), *(F.avg(F.col(f"d{n}").cast("int")).alias(f"repeat_{n}d") for n in within)
    )


def impact_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Models ranked, month by month, by how many change sets impact them."""
    names = change_queries.impacted_names(spark, tables_dir).where("kind = 'model'")
    opened = spark.read.parquet(table_path(tables_dir, "change_sets"))
    hits = names.select("change_id", F.col("name").alias("model")).distinct().join(opened, "change_id", "left")
    counted = hits.groupBy(utc_month(F.col("opened_at")).alias("month"), "model").agg(
        F.count("*").alias("change_sets"), F.array_sort(F.collect_set("project")).alias("projects")
    )
    order = Window.partitionBy("month").orderBy(F.desc("change_sets"), "model")
    return counted.withColumn("rank", F.row_number().over(order))


def source_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each declared source last got rows, and on how many days it got none."""
    sources, rows = shop_sources(tables_dir), None
    for group, name in sources:
        table = read_source(spark, sources, group, name)
        landed = F.col("loaded_at") if "loaded_at" in table.columns else F.lit(None).cast("timestamp")
        day = utc_date(landed)
        one = table.agg(
            F.lit(name).alias("source_table"),
            F.count("*").alias("rows"),
            F.max(landed).alias("last_loaded_at"),
            (F.datediff(F.max(day), F.min(day)) + 1 - F.count_distinct(day)).cast("int").alias("silent_days"),
        )
        rows = one if rows is None else rows.union(one)
    freshest = rows.agg(F.max("last_loaded_at").alias("freshest"))
    return rows.join(F.broadcast(freshest)).select(
        "source_table", "rows", "last_loaded_at", F.datediff(utc_date(F.col("freshest")), utc_date(F.col("last_loaded_at"))).alias("behind_days"), "silent_days"
    )


def collected_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money really collected per order date beside the reported gross revenue."""
    orders = latest_versions(read_table(spark, tables_dir, "raw_orders"), "id", "loaded_at")
    payments = audit_queries.payments_upsert_latest(spark, tables_dir).where("status = 'success'")
    paid = payments.groupBy(F.col("orderid").alias("id")).agg(F.sum("amount").alias("cents"))

    def money(cents: Column) -> Column:
        return F.coalesce((cents.cast("decimal(26,0)") / 100).cast(MONEY), F.lit(0).cast(MONEY))

    by_date = orders.join(paid, "id").groupBy(F.col("order_date").alias("day")).agg(
        money(F.sum("cents")).alias("collected"), money(F.sum(F.when(F.col("status") == "returned", F.col("cents")))).alias("returned")
    )
    gross = shop_queries.daily_revenue(spark, tables_dir).select("order_date", F.col("gross_revenue").cast(MONEY).alias("gross_revenue"))
    both = gross.join(by_date, F.col("order_date").eqNullSafe(F.col("day")), "left").fillna(0, ["collected", "returned"])
    return both.select(
        "order_date", "gross_revenue", F.col("collected").alias("collected_revenue"), F.col("returned").alias("returned_revenue"),
        (F.col("gross_revenue") - F.col("collected")).cast(MONEY).alias("overstated"),
    )


def breaking_column_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns that a change set removes although other models read them."""
    models = change_queries.changed_models(spark, tables_dir).where("in_catalog")
    removed = change_queries.column_diff(spark, tables_dir).select("change_id", "file_path", F.explode("removed").alias("column_name"))
    gone = models.join(removed, ["change_id", "file_path"]).select("change_id", "unique_id", "column_name").distinct()
    reads = read_table(spark, tables_dir, "column_lineage").select(
        F.col("parent").alias("unique_id"), F.col("parent_column").alias("column_name"), F.col("child").alias("reader"), "child_column"
    )
    found = gone.join(reads.where("reader != unique_id"), ["unique_id", "column_name"])
    found = found.groupBy("change_id", "unique_id", "column_name", "reader").agg(
        F.array_sort(F.collect_set("child_column")).alias("reader_columns")
    )
    changed = change_queries.changed_models(spark, tables_dir).select("change_id", F.col("unique_id").alias("reader"), F.lit(True).alias("too"))
    crosses = id_part(F.col("unique_id"), 2) != id_part(F.col("reader"), 2)
    return found.join(changed.distinct(), ["change_id", "reader"], "left").select(
        "change_id", "unique_id", "column_name", "reader", "reader_columns",
        F.coalesce(crosses, F.lit(False)).alias("cross_project"), F.coalesce("too", F.lit(False)).alias("reader_changed"),
    )


def unassessed_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impact requests without a usable answer, with the reason and the failed command's error text."""
    answers = impact.parsed_reports(read_table(spark, tables_dir, "impact_reports")).select(*impact.REPORT_KEY, "status", "error_text")
    requests = change_queries.impact_requests(spark, tables_dir).select(*impact.REPORT_KEY, "file_path")
    return requests.join(answers, impact.REPORT_KEY, "left").where("status is null or status != 'ok'").select(
        *impact.REPORT_KEY, "file_path", F.coalesce("status", F.lit("missing")).alias("reason"), "error_text"
    )


REVENUE_RESTATEMENTS_SQL = """
WITH pairs AS (
  SELECT date_trunc('month', o.order_date)::DATE AS order_month,
         date_trunc('month', greatest(o.loaded_at, p.loaded_at))::DATE AS known_month, p.amount
  FROM raw_orders o JOIN raw_payments p ON p.orderid = o.id WHERE p.amount IS NOT NULL
), added AS (
  SELECT order_month, known_month, (sum(amount)::DECIMAL(38,2) / 100)::DECIMAL(28,2) AS added_revenue
  FROM pairs GROUP BY ALL
)
SELECT order_month, known_month, added_revenue,
       sum(added_revenue) OVER (PARTITION BY order_month ORDER BY known_month)::DECIMAL(28,2) AS known_revenue
FROM added
"""


def revenue_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each order month's reported revenue grew after the month, as late orders and payments landed."""
    return restatements.revenue_restatements(read_table(spark, tables_dir, "raw_orders"), read_table(spark, tables_dir, "raw_payments"))
