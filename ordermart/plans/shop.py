"""The shop build: three staging views, four stored marts and six public views.

``shop_models`` wires the 13 models as one lazy graph of DataFrames.
``build_shop`` runs it the way the project deploys: staging views over the raw
tables, the orders mart stored first, the other three marts built from the
stored orders table, and public views published over the stored marts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators import marts, public, staging
from ordermart.operators.checks import SHOP_CHECKS, run_checks
from ordermart.sources.sinks import materialize_table, publish_view
from ordermart.sources.tables import SHOP_TABLES, read_tables

STAGING_VIEWS = ("stg_customers", "stg_orders", "stg_payments")
MARTS = ("orders", "customers", "daily_revenue", "order_status_summary")
PUBLIC_VIEWS = (
    "public_customers", "public_orders", "public_daily_revenue", "public_order_status_summary",
    "public_customer_tiers", "public_customer_rollup",
)
MODELS = STAGING_VIEWS + MARTS + PUBLIC_VIEWS


def materialization(model: str) -> str:
    return "table" if model in MARTS else "view"


def staged(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        "stg_customers": staging.stage_customers(raw["raw_customers"]),
        "stg_orders": staging.stage_orders(raw["raw_orders"]),
        "stg_payments": staging.stage_payments(raw["raw_payments"]),
    }


def marts_from_orders(stg: dict[str, DataFrame], orders: DataFrame) -> dict[str, DataFrame]:
    """The three marts that read the orders mart."""
    return {
        "customers": marts.customer_facts(stg["stg_customers"], marts.customer_order_history(orders)),
        "daily_revenue": marts.daily_revenue(orders),
        "order_status_summary": marts.order_status_summary(orders),
    }


def public_models(built: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The public views whose marts are in ``built``."""
    views: dict[str, DataFrame] = {}
    if "customers" in built:
        customers = public.public_customers(built["customers"])
        tiers = public.customer_tiers(customers)
        views.update({
            "public_customers": customers,
            "public_customer_tiers": tiers,
            "public_customer_rollup": public.customer_tier_rollup(tiers),
        })
    if "orders" in built:
        views["public_orders"] = public.public_orders(built["orders"])
    if "daily_revenue" in built:
        views["public_daily_revenue"] = public.public_daily_revenue(built["daily_revenue"])
    if "order_status_summary" in built:
        views["public_order_status_summary"] = public.public_order_status_summary(built["order_status_summary"])
    return views


def shop_models(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All 13 models as lazy DataFrames over the raw tables, keyed by model name."""
    stg = staged(raw)
    orders = marts.order_facts(stg["stg_orders"], marts.payments_by_method(stg["stg_payments"]))
    built = {**stg, "orders": orders, **marts_from_orders(stg, orders)}
    return {**built, **public_models(built)}


def build_shop(
    spark: SparkSession, tables_dir: str, target: str, marts_wanted=MARTS, view_prefix: str = ""
) -> dict[str, DataFrame]:
    """Build the shop into ``target`` and return every model as a scan of its table or view.

    Raw tables are read with declared schemas.  The orders mart is written first
    and the marts that read it are built from the stored table.  Each mart
    replaces its folder in full, so a rerun after a stop replaces partial output.
    Views are registered under ``view_prefix`` + model name.
    """
    raw = read_tables(spark, tables_dir, SHOP_TABLES)
    stg = {name: publish_view(df, view_prefix + name) for name, df in staged(raw).items()}
    stored: dict[str, DataFrame] = {}
    orders_plan = marts.order_facts(stg["stg_orders"], marts.payments_by_method(stg["stg_payments"]))
    stored["orders"] = materialize_table(orders_plan, f"{target}/orders")
    for name, plan in marts_from_orders(stg, stored["orders"]).items():
        if name in marts_wanted:
            stored[name] = materialize_table(plan, f"{target}/{name}")
    models = {**stg, **stored}
    for name, df in public_models(stored).items():
        models[name] = publish_view(df, view_prefix + name)
    return models


def build_summary(models: dict[str, DataFrame]) -> DataFrame:
    """One row per model: name, materialization and row count, counted in one Spark job."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("model"), F.lit(materialization(name)).alias("materialization"), "row_count"
        )
        for name, df in models.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def shop_build(spark: SparkSession, tables_dir: str, target: str, view_prefix: str = "") -> DataFrame:
    """Run the whole build into ``target`` and return its per-model summary, stored with the build."""
    models = build_shop(spark, tables_dir, target, view_prefix=view_prefix)
    return materialize_table(build_summary({m: models[m] for m in MODELS}).coalesce(1), f"{target}/_build_summary")


def shop_checks(models: dict[str, DataFrame]) -> DataFrame:
    """The 25 declared checks on built models (stored marts and published views)."""
    return run_checks(models, SHOP_CHECKS)


def shop_deploy(spark: SparkSession, tables_dir: str, target: str, view_prefix: str = "") -> DataFrame:
    """Deploy run: full build, then all declared checks on the new build, recorded as a table.

    Failing checks do not stop the run; every check is reported.
    """
    models = build_shop(spark, tables_dir, target, view_prefix=view_prefix)
    results = shop_checks(models)
    return materialize_table(results.coalesce(1), f"{target}/_check_results")


def column_catalog(models: dict[str, DataFrame]) -> DataFrame:
    """One row per column of each model: type, rows, NULLs and exact number of distinct values.

    A model is read once for all of its columns: rows become (position, value) pairs, which are counted
    by value before they are shuffled.  Doubles have no count of distinct values, as their last digits
    may vary between runs.
    """
    fields = [(name, f.name, k, f.dataType.simpleString()) for name, df in models.items() for k, f in enumerate(df.schema, 1)]
    spark = next(iter(models.values())).sparkSession
    columns = spark.createDataFrame(fields, "model string, column_name string, position int, data_type string")

    def values(name: str, df: DataFrame) -> DataFrame:
        texts = F.array(*(F.lit("") if f.dataType.typeName() == "double" else F.col(f.name).cast("string") for f in df.schema))
        is_null = F.array(*(F.col(f.name).isNull() for f in df.schema))
        pairs = F.explode(F.arrays_zip(F.sequence(F.lit(1), F.size(texts)).alias("position"), texts.alias("value"), is_null.alias("is_null")))
        return df.select(F.lit(name).alias("model"), pairs.alias("c")).select("model", "c.*")

    counted = reduce(DataFrame.union, (values(name, df) for name, df in models.items()))
    by_value = counted.groupBy("model", "position", "value", "is_null").agg(F.count("*").alias("n"))
    sums = by_value.groupBy("model", "position").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("is_null"), F.col("n"))).alias("nulls"), F.count("value").alias("distinct")
    )
    zero = F.lit(0).cast("long")
    return columns.join(sums, ["model", "position"], "left").select(
        "model", "column_name", "position", "data_type", F.coalesce("rows", zero).alias("rows"), F.coalesce("nulls", zero).alias("nulls"),
        F.when(F.col("data_type") != "double", F.coalesce("distinct", zero)).alias("distinct_values"),
    )


def docs_catalog(spark: SparkSession, tables_dir: str, target: str, view_prefix: str = "") -> DataFrame:
    """Documentation run: full build, then the catalog of all columns of the new build, stored with it."""
    models = build_shop(spark, tables_dir, target, view_prefix=view_prefix)
    return materialize_table(column_catalog({m: models[m] for m in MODELS}).coalesce(1), f"{target}/_columns")
