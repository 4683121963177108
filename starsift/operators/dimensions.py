"""Maintenance and validation of the user and business dimension tables."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"


def upsert_dimension(current: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Upsert ``updates`` into ``current`` and record each row's ``outcome``.

    Both inputs must be unique by ``key``. A column present in only one input is null for keys
    missing from that input.
    """
    old = current.withColumn("_known", F.lit(True)).alias("old")
    new = updates.withColumn("_changed", F.lit(True)).alias("new")
    shared_columns = (set(current.columns) & set(updates.columns)) - {key}
    columns = [
        (
            F.when(F.col("_changed"), F.col(f"new.{name}"))
            .otherwise(F.col(f"old.{name}"))
            .alias(name)
            if name in shared_columns
            else name
        )
        for name in dict.fromkeys(current.columns + updates.columns)
    ]
    outcome = (
        F.when(F.isnull("_known"), INSERTED)
        .when(F.col("_changed"), UPDATED)
        .otherwise(KEPT)
    )
    return old.join(new, key, "full").select(*columns, outcome.alias("outcome"))


def find_missing_keys(
    facts: dict[str, DataFrame], users: DataFrame, businesses: DataFrame
) -> DataFrame:
    """Return each fact table's user and business ids with no dimension match, including nulls."""
    fact_keys = reduce(
        DataFrame.union,
        (
            table.select(
                F.lit(name).alias("source_table"),
                F.col("user_id").alias("user"),
                F.col("business_id").alias("business"),
            )
            for name, table in facts.items()
        ),
    )
    dimension_keys = users.select(F.lit("user"), "user_id").union(
        businesses.select(F.lit("business"), "business_id")
    )
    return (
        fact_keys.unpivot("source_table", None, "kind", "missing_id")
        .groupBy("source_table", "kind", "missing_id")
        .agg(F.count("*").alias("n_rows"))
        .join(
            dimension_keys.toDF("kind", "missing_id"),
            ["kind", "missing_id"],
            "left_anti",
        )
        .select("source_table", "kind", "missing_id", "n_rows")
    )


def require_unique(table: DataFrame, key: str) -> None:
    """Raise ``ValueError`` on a duplicate non-null key, since it would multiply rows in a join."""
    duplicate = (
        table.filter(F.col(key).isNotNull())
        .groupBy(key)
        .count()
        .filter("count > 1")
        .first()
    )
    if duplicate:
        raise ValueError(
            f"{key} {duplicate[key]!r} has {duplicate['count']} rows but must have one"
        )
