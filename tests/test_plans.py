"""Test that the shared query plan helpers return the same rows at any scale and handle key skew."""

import random
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from starsift.plans import joins, overlap
from starsift.plans.checkpoints import (
    materialize,
    measure,
    row_count,
    scratch_broadcast,
    scratch_space,
    get_checkpoint_dir,
)
from starsift.plans.joins import expand, lookup
from starsift.plans.ordering import (
    number_rows,
    with_running_aggregates,
    top_k_per_group,
)
from starsift.plans.overlap import overlap_pairs
from tests import brute_force
from tests.helpers import assert_same_rows, create_df


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_intermediate_tables_are_stored_in_checkpoint_dir_until_scope_exit(spark):
    with scratch_space(spark):
        materialized_df, stats = measure(spark.range(5), total=F.sum("id"))
        file = Path(urlparse(materialized_df.inputFiles()[0]).path)
        assert (row_count(materialized_df), stats["total"]) == (5, 10)
        assert materialize(materialized_df) is materialized_df
        assert file.exists() and file.is_relative_to(
            urlparse(get_checkpoint_dir(spark)).path
        )
    assert not file.exists()


def test_broadcast_is_destroyed_on_scope_exit(spark):
    with scratch_space(spark):
        outer = scratch_broadcast(spark, 1)
        with scratch_space(spark):
            inner = scratch_broadcast(spark, 2)
        assert outer._jbroadcast.isValid() and not inner._jbroadcast.isValid()


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_local_session_creates_checkpoint_dir_if_unset():
    dirs = []
    context = SimpleNamespace(
        master="local[2]",
        setCheckpointDir=dirs.append,
        getCheckpointDir=lambda: "".join(dirs),
    )
    session = SimpleNamespace(sparkContext=context, conf={})
    assert [get_checkpoint_dir(session), get_checkpoint_dir(session)] == dirs * 2
    assert Path(dirs[0]).is_dir()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, at_scale, how):
    keys = ["hot"] * 40 + [None] * 20 + ["unknown"] * 15 + ["twice", "cold"]
    facts = create_df(spark, enumerate(keys), "n int, key string").repartition(5)
    values = [("hot", 1), ("twice", 2), ("twice", 3), (None, 4)]
    lookup_df = create_df(spark, values, "key string, value int")
    joined = lookup(facts, lookup_df, "key", how)
    assert joined.columns == facts.join(lookup_df, "key", how).columns
    assert_same_rows(joined, facts.join(lookup_df, "key", how))


def test_lookup_salts_hot_key_when_it_cannot_broadcast(spark, at_scale, configure):
    configure("spark.sql.shuffle.partitions", "16")
    facts = spark.range(0, 600, numPartitions=1).withColumn("key", F.col("id") * 0)
    joined = lookup(facts, spark.range(3).toDF("key"), "key")
    sizes = [
        row["count"] for row in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 600 and max(sizes) <= 150


@pytest.mark.parametrize("n_left, n_right", [(300, 300), (3, 30_000), (30_000, 3)])
def test_expand_partitions_hot_key_by_output_size(spark, monkeypatch, n_left, n_right):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 500)
    left, right = (
        spark.range(-5, n, numPartitions=1).selectExpr(
            "least(id, 0) AS key", f"id AS {name}"
        )
        for n, name in ((n_left, "a"), (n_right, "b"))
    )
    joined = expand(left, right, "key").withColumn("task", F.spark_partition_id())
    sizes = [row["count"] for row in joined.groupBy("task").count().collect()]
    assert sum(sizes) == joined.drop("task").distinct().count() == 90_005
    assert max(sizes) < 2 * 90_005 / 8


def test_expand_partition_count_accounts_for_unmatched_rows(spark, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 500)
    left = spark.range(30_000).selectExpr(
        "nullif(least(id, 20000), 3) AS key", "id AS a"
    )
    right = create_df(spark, [(7, 1), (7, 2), (-1, 3), (None, 4)], "key bigint, b int")
    joined = expand(left, right, "key")
    assert joined.rdd.getNumPartitions() >= 8
    assert_same_rows(joined, [(7, 7, 1), (7, 7, 2)])


def test_row_numbers_and_running_totals_span_partitions(spark, at_scale):
    values = random.Random(1).sample(range(1000), 200)
    df = create_df(
        spark, [(value, value % 2) for value in values], "value bigint, parity int"
    )
    numbered = number_rows(df, [F.desc("value")], start=5)
    assert "SinglePartition" not in physical_plan(numbered)
    assert_same_rows(
        numbered.select("row_no", "value"), enumerate(sorted(values, reverse=True), 5)
    )

    totals = with_running_aggregates(df, ["value"], {"total": "value"}).select(
        "value", "total"
    )
    assert_same_rows(totals, zip(sorted(values), accumulate(sorted(values))))

    groups = [
        sorted(value for value in values if value % 2 == parity) for parity in (0, 1)
    ]
    grouped = with_running_aggregates(
        df, ["value"], {"total": "value"}, by=["parity"]
    ).select("value", "total")
    assert_same_rows(
        grouped, [row for group in groups for row in zip(group, accumulate(group))]
    )


def test_top_k_per_group_limits_rows_before_shuffle(spark):
    df = spark.range(100).withColumn("group", F.col("id") % 2)
    top_k_df = top_k_per_group(df, ["group"], [F.desc("id")], 2)
    assert "row_number(), 2, Partial" in physical_plan(top_k_df)
    assert_same_rows(top_k_df, [(99, 1, 1), (97, 1, 2), (98, 0, 1), (96, 0, 2)])


def generate_skewed_links(seed):
    rng = random.Random(seed)
    links = {
        (f"n{rng.randrange(40)}", f"i{int(rng.paretovariate(0.5)) % 30}")
        for _ in range(420)
    }
    return sorted(links | {("everywhere", f"i{item}") for item in range(30)})


@pytest.mark.parametrize("min_common", [1, 2, 3, 6])
def test_overlap_is_exact_with_hot_items(spark, at_scale, min_common):
    links = generate_skewed_links(min_common)
    pairs = overlap_pairs(
        create_df(spark, links, "node string, item string"), min_common
    )
    assert_same_rows(pairs, brute_force.count_overlaps(links, min_common))


def test_overlap_can_be_restricted_to_pairs_with_focus_nodes(spark, at_scale):
    links = generate_skewed_links(9)
    focus_nodes = {"n3", "n17", "n25"}
    flagged = [(node, item, node in focus_nodes) for node, item in links]
    pairs = overlap_pairs(
        create_df(spark, flagged, "node string, item string, in_focus boolean"), 3
    )
    assert_same_rows(
        pairs,
        [
            pair
            for pair in brute_force.count_overlaps(links, 3)
            if focus_nodes & set(pair)
        ],
    )


def test_item_shared_by_all_nodes_is_not_expanded_into_pairs(spark):
    """A self-join on the hot item would produce 20 billion pairs."""
    nodes = spark.range(200_000).toDF("node")
    links = nodes.withColumn(
        "item", F.explode(F.array(F.lit(-1), F.expr("node div 2")))
    )
    pairs = overlap_pairs(materialize(links), 2)
    assert pairs.agg(F.count("*"), F.max("n_common")).first() == (100_000, 2)


@pytest.mark.parametrize("min_common", [3, 7])
def test_weighted_overlap_matches_replicated_items(spark, at_scale, min_common):
    rng = random.Random(min_common)
    weights = {item: rng.choice([1, 1, 1, 2, 3, 8]) for item in range(40)}
    nodes_by_item = {item: rng.sample(range(30), rng.randint(1, 9)) for item in weights}
    links = [
        (node, item, weights[item]) for item in weights for node in nodes_by_item[item]
    ]
    replicated = [
        (node, (item, i)) for node, item, weight in links for i in range(weight)
    ]
    links_df = materialize(create_df(spark, links, "node int, item int, weight bigint"))
    assert_same_rows(
        overlap_pairs(links_df, min_common),
        brute_force.count_overlaps(replicated, min_common),
    )


def test_few_hot_items_are_marked_without_shuffling_links(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "50k")
    nodes = spark.range(100_000).toDF("node")
    links = nodes.withColumn(
        "item", F.explode(F.array(F.lit(-1), F.expr("node div 2")))
    )
    marked, _ = overlap._mark_hot_items(materialize(links), ["item"])
    assert "Exchange hashpartitioning" not in physical_plan(marked)
    assert marked.filter("crowd IS NOT NULL").count() == 100_000
