"""Test that a size-limited Bloom filter has no false negatives, even when saturated."""

import pytest

from starsift.plans import prefilter
from starsift.plans.checkpoints import materialize
from starsift.sources.versioned import UpsertTable
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("max_words, most_suspects", [(1, 10_000), (1_000, 1_100)])
def test_anti_join_is_exact_at_any_filter_size(
    spark, monkeypatch, max_words, most_suspects
):
    monkeypatch.setattr(prefilter, "MAX_FILTER_WORDS", max_words)
    df = spark.range(10_000)
    excluded_df = materialize(spark.range(0, 10_000, 10))
    assert (
        1_000
        <= prefilter.split_by_bloom_filter(df, excluded_df, "id")[0].count()
        <= most_suspects
    )
    actual = prefilter.prefiltered_anti_join(df, excluded_df, "id").collect()
    assert sorted(row.id for row in actual) == [n for n in range(10_000) if n % 10]


def test_prefilter_keeps_all_matches_with_few_false_positives(spark, at_scale):
    df = spark.range(10_000).selectExpr(
        "array(string(id)) AS a", "nullif(id % 3, 0) AS b"
    )
    keys_df = materialize(df.filter("a[0] LIKE '%0'"))
    filtered_df = materialize(prefilter.prefilter_for_join(df, keys_df, ["a", "b"]))
    assert keys_df.exceptAll(filtered_df).isEmpty() and filtered_df.count() <= 1_100


def test_upsert_table_lookup_with_too_many_keys_to_broadcast(
    spark, at_scale, monkeypatch, tmp_path
):
    monkeypatch.setattr(prefilter, "MAX_FILTER_WORDS", 4)
    table = UpsertTable(
        spark, tmp_path / "table", "id bigint, value bigint", keys=["id"]
    )
    table.write(spark.range(1_000).selectExpr("id", "0 AS value"), 0)
    table.write(spark.range(950, 1_000).selectExpr("id", "1 AS value"), 1)
    keys_df = materialize(spark.range(900, 1_020))
    assert_same_rows(
        table.matching(keys_df), [(n, int(n >= 950)) for n in range(900, 1_000)]
    )
    assert_same_rows(table.unseen(keys_df, ["id"]), [(n,) for n in range(1_000, 1_020)])


def test_prefilter_matches_keys_of_narrower_type(spark, at_scale):
    keys_df = materialize(spark.range(0, 100, 10).selectExpr("int(id) AS id"))
    assert (
        prefilter.prefilter_for_join(spark.range(100), keys_df, ["id"])
        .join(keys_df, "id")
        .count()
        == 10
    )
