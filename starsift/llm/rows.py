"""Input preparation for corpus operators: deduplication by id and column projection."""

from collections.abc import Sequence
from weakref import WeakSet

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_deduplicated_dfs: WeakSet[DataFrame] = WeakSet()


def deduplicate_by_key(df: DataFrame, key: str, *columns: str | Column) -> DataFrame:
    """Select ``key`` (cast to ``bigint``) and ``columns``, keeping one row per key.

    Rows with a null key are dropped. Among duplicates, the greatest row by ``columns`` is kept.
    The duplicate check reads only the key column, so full rows are not shuffled if keys are unique.
    """
    result_df = df.select(F.col(key).cast("bigint").alias(key), *columns).filter(
        F.isnotnull(key)
    )
    if (
        df not in _deduplicated_dfs
        and result_df.groupBy(key).count().filter(F.col("count") > 1).count()
    ):
        max_row = F.max(F.struct(*result_df.columns[1:])).alias("row")
        result_df = result_df.groupBy(key).agg(max_row).select(key, "row.*")
    _deduplicated_dfs.add(result_df)
    return result_df


def prepare_documents(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """Select ``doc_id, text`` and ``columns``, with one row per id (see ``deduplicate_by_key``)."""
    return deduplicate_by_key(
        docs, "doc_id", F.col("text").cast("string").alias("text"), *columns
    )


def pack_passthrough(column_names: Sequence[str]) -> Column:
    """Pack columns into the ``carried`` struct to avoid name collisions inside an operator."""
    # Parquet cannot store a struct without fields.
    fields = [
        F.col(name).alias(f"field_{i}") for i, name in enumerate(column_names)
    ] or [F.lit(0)]
    return F.struct(*fields).alias("carried")


def unpack_passthrough(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Unpack ``carried`` after the existing columns, which take precedence on a name collision."""
    existing_columns = [name for name in df.columns if name != "carried"]
    passthrough_columns = [
        F.col(f"carried.field_{i}").alias(name)
        for i, name in enumerate(column_names)
        if name.lower() not in existing_columns
    ]
    return df.select(*existing_columns, *passthrough_columns)
