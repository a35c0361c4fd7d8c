"""Declared schemas of the raw tables and readers that apply them.

Every raw table is read with an explicit ``StructType`` instead of trusting the
file footer, so a drifted column type fails the read instead of silently
changing a result.  Only the needed columns survive Catalyst's column pruning,
so a job reading two columns of a wide table scans two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _S, _D, _TS, _I, _B = T.LongType(), T.StringType(), T.DateType(), T.TimestampType(), T.IntegerType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    # shop extracts
    "raw_customers": _schema(("id", _L), ("first_name", _S), ("last_name", _S)),
    "raw_orders": _schema(("id", _L), ("user_id", _L), ("order_date", _D), ("status", _S), ("loaded_at", _TS)),
    "raw_payments": _schema(
        ("id", _L), ("orderid", _L), ("paymentmethod", _S), ("status", _S), ("amount", _L), ("created", _D),
        ("loaded_at", _TS),
    ),
    # model catalog and lineage
    "catalog_nodes": _schema(("unique_id", _S), ("resource_type", _S), ("name", _S), ("original_file_path", _S)),
    "lineage_edges": _schema(("parent", _S), ("child", _S)),
    "column_lineage": _schema(("parent", _S), ("parent_column", _S), ("child", _S), ("child_column", _S)),
    # change sets
    "changed_files": _schema(("change_id", _L), ("file_path", _S)),
    "file_diffs": _schema(("change_id", _L), ("file_path", _S), ("diff_text", _S)),
    "column_snapshots": _schema(
        ("change_id", _L), ("file_path", _S), ("side", _S), ("column_name", _S), ("expression", _S)
    ),
    "select_spans": _schema(("change_id", _L), ("file_path", _S), ("side", _S), ("start_line", _I), ("end_line", _I)),
    "impact_reports": _schema(
        ("change_id", _L), ("request_key", _S), ("unique_id", _S), ("success", _B), ("output", _S)
    ),
}

SHOP_TABLES = ("raw_customers", "raw_orders", "raw_payments")
CHANGE_TABLES = (
    "changed_files", "catalog_nodes", "column_snapshots", "select_spans", "file_diffs", "impact_reports",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan the Parquet table ``name`` under ``tables_dir`` with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_tables(spark: SparkSession, tables_dir: str, names=None) -> dict[str, DataFrame]:
    """Lazily bound scans of several raw tables, keyed by table name."""
    return {name: read_table(spark, tables_dir, name) for name in (names or RAW_SCHEMAS)}


def read_source(spark: SparkSession, sources: dict[tuple[str, str], str], group: str, table: str) -> DataFrame:
    """Scan the table bound to a logical (source group, table) name.

    ``sources`` maps a (group, table) pair to a catalog table name or to a Parquet
    path; a name without a slash is looked up in the catalog.
    """
    target = sources[(group, table)]
    if "/" in target:
        schema = RAW_SCHEMAS.get(table)
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(target)
    return spark.table(target)


def shop_sources(tables_dir: str) -> dict[tuple[str, str], str]:
    """The shop's two source groups: the shop extracts and the payment processor."""
    return {
        ("shop", "raw_customers"): table_path(tables_dir, "raw_customers"),
        ("shop", "raw_orders"): table_path(tables_dir, "raw_orders"),
        ("payments", "raw_payments"): table_path(tables_dir, "raw_payments"),
    }
