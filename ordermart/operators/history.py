"""Current-state merges and version history of re-delivered extracts.

Raw extracts deliver a row again whenever it changes; ``loaded_at`` orders the
versions of one id.  ``latest_versions`` keeps the newest version per id with a
single aggregation (``max_by`` over a struct), which Spark combines map-side, so
an id with many versions never gathers its rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, key: str = "id", order: str = "loaded_at", count_versions: bool = False) -> DataFrame:
    """One row per non-NULL ``key``: the row with the greatest ``order`` value.

    Rows equal in key and order are copies, so the choice is unique.  With
    ``count_versions`` the distinct ``order`` values of the key are counted.
    """
    value_cols = [c for c in df.columns if c != key]
    latest = F.max_by(F.struct(*[F.col(c) for c in value_cols]), F.col(order))
    aggs = [latest.alias("_row")]
    if count_versions:
        aggs.append(F.count_distinct(order).alias("versions"))
    grouped = df.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)
    cols = [key] + [F.col(f"_row.{c}").alias(c) for c in value_cols]
    if count_versions:
        cols.append("versions")
    return grouped.select(*cols)


def upsert_latest(current: DataFrame | None, incoming: DataFrame, key: str = "id", order: str = "loaded_at") -> DataFrame:
    """Merge ``incoming`` rows into ``current`` by ``key``, keeping the newest version of each key.

    An older version arriving after a newer one never replaces it, and merging
    the same rows twice changes nothing.
    """
    both = incoming if current is None else current.unionByName(incoming.select(*current.columns))
    return latest_versions(both, key, order)


def version_history(raw: DataFrame, key: str = "id", order: str = "loaded_at") -> DataFrame:
    """Each distinct (key, version) with its validity interval ``[valid_from, valid_to)``.

    ``valid_to`` is the next greater version time of the same key, NULL for the
    latest; ``is_current`` marks the latest version.
    """
    versions = raw.dropDuplicates([key, order])
    nxt = F.lead(order).over(Window.partitionBy(key).orderBy(order))
    value_cols = [c for c in raw.columns if c not in (key, order)]
    return versions.select(
        key,
        F.col(order).alias("valid_from"),
        nxt.alias("valid_to"),
        *value_cols,
    ).select(key, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), *value_cols)
