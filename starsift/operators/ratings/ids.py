"""Dense integer ids for users and businesses."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.plans.joins import lookup
from starsift.plans.ordering import number_rows


def build_id_index(dfs: Sequence[DataFrame], column: str) -> DataFrame:
    """Number a column's sorted, distinct non-null values in ``dfs`` as ``original_id, dense_id``."""
    ids = reduce(
        DataFrame.union, (df.select(F.col(column).alias("original_id")) for df in dfs)
    )
    return number_rows(ids.dropna().distinct(), ["original_id"], "dense_id")


def encode_ids(df: DataFrame, indexes: dict[str, DataFrame]) -> DataFrame:
    """Replace the ids in each indexed column with their dense ids, preserving nulls."""
    return _map_ids(df, indexes, "original_id", "dense_id")


def decode_ids(df: DataFrame, indexes: dict[str, DataFrame]) -> DataFrame:
    """Map dense ids back to the original ids, reversing ``encode_ids``."""
    return _map_ids(df, indexes, "dense_id", "original_id")


def _map_ids(
    df: DataFrame, indexes: dict[str, DataFrame], from_col: str, to_col: str
) -> DataFrame:
    joined = df
    for column, index in indexes.items():
        mapping = index.select(
            F.col(from_col).alias(column), F.col(to_col).alias(f"_new_{column}")
        )
        joined = lookup(joined, mapping, column, "left", keys_like=df)
    return joined.withColumns({name: F.col(f"_new_{name}") for name in indexes}).select(
        *df.columns
    )
