"""Test frequent itemset mining and the SON algorithm against brute-force support counts."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from starsift.jobs.itemsets import (
    report_both_passes,
    report_frequent_sets,
    report_heavy_user_sets,
)
from starsift.operators.itemsets import mining, prefix_tree
from starsift.operators.itemsets.baskets import (
    prune_and_merge_baskets,
    merge_equal_baskets,
    qualified_baskets,
)
from starsift.operators.itemsets.derived import extend_itemsets
from starsift.operators.itemsets.prefix_tree import itemset_support
from starsift.operators.itemsets.son import run_son
from starsift.plans import joins
from starsift.plans.checkpoints import is_materialized
from starsift.sources.reports import write_itemset_report
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    create_df,
    count_started_jobs,
    read_report_text,
)

BASKET_SCHEMA = "basket string, item string"
SMALL_BASKETS = {"u1": "abc", "u2": "ab", "u3": "ac", "u4": "abc", "u5": "ddd"}
SMALL_BASKET_ROWS = [
    (user, business)
    for user, businesses in SMALL_BASKETS.items()
    for business in businesses
]


def random_baskets(seed):
    rng = random.Random(seed)
    probs = dict(zip("abcdefghi", [0.9, 0.8, 0.7, 0.5, 0.5, 0.4, 0.3, 0.2, 0.1]))
    return [
        (f"u{n}", item)
        for n in range(40)
        for item in probs
        if rng.random() < probs[item]
    ]


def expected_sets(rows, support):
    return [
        (items, len(items), n)
        for items, n in brute_force.itemsets(rows, support).items()
    ]


@pytest.fixture
def small_csv(tmp_path):
    lines = ["user_id,business_id", *map(",".join, SMALL_BASKET_ROWS)]
    path = tmp_path / "interactions.csv"
    path.write_text("\n".join(lines[:4] + lines[:1] + lines[4:]))
    return str(path)


@pytest.mark.parametrize("support", [1, 6, 41])
def test_miner_finds_all_frequent_itemsets(spark, support):
    rows = random_baskets(support)
    actual = mining.frequent_itemsets(create_df(spark, rows, BASKET_SCHEMA), support)
    assert_same_rows(actual, expected_sets(rows, support))


def test_oversized_branches_are_split_by_joins(spark, at_scale, monkeypatch):
    monkeypatch.setattr(mining, "MAX_BRANCH_CELLS", 45)
    rows = random_baskets(3)
    actual = mining.frequent_itemsets(create_df(spark, rows, BASKET_SCHEMA), 8)
    assert_same_rows(actual, expected_sets(rows, 8))


@pytest.mark.parametrize("n_chunks", [3, 20])
def test_son_result_is_independent_of_chunk_count(spark, n_chunks):
    rows = random_baskets(n_chunks)
    candidates, frequent = run_son(create_df(spark, rows, BASKET_SCHEMA), 9, n_chunks)
    assert_same_rows(frequent, expected_sets(rows, 9))
    assert candidates.count() > frequent.count()


def test_candidates_with_zero_support_are_omitted(spark):
    itemsets = [["b", "c"], ["b", "c"], ["a", "d"], ["a", "z"]]
    candidates = create_df(spark, zip(itemsets), "items array<string>")
    support_df = itemset_support(
        create_df(spark, set(SMALL_BASKET_ROWS), BASKET_SCHEMA), candidates
    )
    assert_same_rows(support_df, [(["b", "c"], 2)])


@pytest.mark.parametrize("size", [2, 4])
def test_extend_itemsets_returns_all_pairwise_unions_of_target_size(
    spark, at_scale, size
):
    subsets = {
        s for s in brute_force.itemsets(random_baskets(5), 9) if len(s) == size - 1
    }
    unions = {tuple(sorted({*a, *b})) for a, b in combinations(subsets, 2)}
    expected = [
        (u, len(subsets & {*combinations(u, size - 1)}))
        for u in unions
        if len(u) == size
    ]
    actual = extend_itemsets(
        create_df(spark, zip(subsets), "items array<string>"), size
    )
    assert_same_rows(actual, expected)


def test_duplicate_rows_count_toward_basket_threshold(spark):
    qualified = qualified_baskets(
        create_df(spark, SMALL_BASKET_ROWS, BASKET_SCHEMA),
        "basket",
        "item",
        threshold=2,
    )
    assert {row.basket for row in qualified.collect()} == {"u1", "u4", "u5"}


def test_report_groups_itemsets_by_size_and_is_overwritten_on_rerun(
    spark, small_csv, tmp_path
):
    output = str(tmp_path / "report")
    report_frequent_sets(spark, 1, 2, small_csv, output)
    itemsets = (
        "('a'),('b'),('c')\n\n('a', 'b'),('a', 'c'),('b', 'c')\n\n('a', 'b', 'c')"
    )
    assert (
        read_report_text(output)
        == f"Candidates:\n{itemsets}\n\nFrequent Itemsets:\n{itemsets}"
    )

    report_frequent_sets(spark, 2, 3, small_csv, output, chunks=2)
    assert read_report_text(output).endswith(
        "\n\nFrequent Itemsets:\n('u1'),('u4')\n\n('u1', 'u4')"
    )

    report_heavy_user_sets(spark, 2, 3, small_csv, output)
    assert read_report_text(output) == "Candidates:\nFrequent Itemsets:\n"


def test_report_keeps_frequent_heading_when_no_candidate_is_frequent(spark, tmp_path):
    candidates = create_df(spark, [(["a"],)], "items array<string>")
    write_itemset_report(candidates, candidates.limit(0), str(tmp_path))
    assert read_report_text(tmp_path) == "Candidates:\n('a')\n\nFrequent Itemsets:\n"


@pytest.mark.parametrize(
    "job, first, support",
    [
        (report_frequent_sets, 3, 2),
        (report_frequent_sets, 1, 0),
        (report_heavy_user_sets, -1, 2),
    ],
)
def test_invalid_arguments_are_rejected(
    spark, small_csv, tmp_path, job, first, support
):
    with pytest.raises(ValueError):
        job(spark, first, support, small_csv, str(tmp_path / "report"))


def test_prefix_with_many_baskets_and_children_is_processed_in_tiles(
    spark, at_scale, monkeypatch
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 200)
    rng = random.Random(0)
    baskets = [{*rng.sample("bcdefghijk", 7), *"a" * (n % 2)} for n in range(200)]
    rows = [(str(n), item) for n, basket in enumerate(baskets) for item in basket]
    candidates = [["a", *suffix] for suffix in combinations("bcdefghijk", 3)]
    support_df = itemset_support(
        create_df(spark, rows, BASKET_SCHEMA),
        create_df(spark, zip(candidates), "items array<string>"),
    )
    assert_same_rows(
        support_df,
        [(c, sum(set(c) <= basket for basket in baskets)) for c in candidates],
    )


def test_duplicate_baskets_are_merged_before_mining(spark):
    rows = random_baskets(0)
    duplicates = spark.range(10**6).selectExpr(
        "'copy' || id", "explode(split('abcdef', ''))"
    )
    baskets = create_df(spark, rows, BASKET_SCHEMA).union(duplicates)
    assert merge_equal_baskets(baskets).count() <= len(rows) + 6
    counts = Counter(brute_force.itemsets(rows, 1))
    counts.update(
        dict.fromkeys(brute_force.itemsets([(0, item) for item in "abcdef"], 1), 10**6)
    )
    jobs_before = count_started_jobs(spark)
    actual = mining.frequent_itemsets(baskets, 5).collect()
    assert count_started_jobs(spark) - jobs_before < 40
    assert_same_rows(
        actual, [(items, len(items), n) for items, n in counts.items() if n >= 5]
    )


def test_baskets_differing_only_in_infrequent_items_are_merged_in_both_passes(
    spark, monkeypatch
):
    row_counts = []

    def merge_spy(*args):
        row_counts.append((merged := merge_equal_baskets(*args)).count())
        return merged

    monkeypatch.setattr(
        "starsift.operators.itemsets.baskets.merge_equal_baskets", merge_spy
    )
    items = "explode(array('a', 'b', 'c', 'own' || id)) AS item"
    _, frequent = run_son(
        spark.range(50_000).selectExpr("string(id) AS basket", items), 10, 2
    )
    subsets = brute_force.itemsets([(0, item) for item in "abc"], 1)
    assert_same_rows(frequent, [(items, len(items), 50_000) for items in subsets])
    assert row_counts == [2 * 3, 3]


def test_high_fanout_prefix_and_large_baskets_avoid_join_explosion(spark, monkeypatch):
    """Always expanding the same side of the join would take hundreds of thousands of probes."""
    join_row_counts = []
    original_lookup = prefix_tree.lookup

    def lookup_spy(*args):
        join_row_counts.append((joined := original_lookup(*args)).count())
        return joined

    monkeypatch.setattr(prefix_tree, "lookup", lookup_spy)
    suffixes = [f"x{i}" for i in range(500)]
    rows = [(suffix, item) for suffix in suffixes for item in ("a", suffix)]
    large_baskets = spark.range(510).selectExpr(
        "'giant' || id AS basket", "explode(sequence(0, 500)) AS n"
    )
    large_baskets = large_baskets.selectExpr("basket", "if(n < 500, 'x' || n, basket)")
    itemsets = [
        *(["a", suffix] for suffix in suffixes),
        ["x2", "x1"],
        ["x1", "x2", "x3"],
        ["x7"],
        [],
    ]
    candidates = create_df(spark, zip(itemsets), "items array<string>")
    support_df = itemset_support(
        create_df(spark, rows, BASKET_SCHEMA).union(large_baskets), candidates
    )
    assert_same_rows(support_df, zip(itemsets, [1] * 500 + [510, 510, 511]))
    assert max(join_row_counts) < 2_000


def test_report_both_passes_result_matches_written_report(spark, small_csv, tmp_path):
    """The local support threshold is 2 of 2 baskets in the u3/u4 chunk and 3 of 3 in the other."""
    actual = report_both_passes(
        spark, 1, 4, 2, small_csv, str(tmp_path / "report")
    ).collect()
    lines = defaultdict(lambda: defaultdict(list))
    for section, size, position, items in sorted(actual):
        lines[section][size].append(f"({', '.join(map(repr, items))})")
        assert position == len(lines[section][size])
    sections = [
        f"{name}:\n" + "\n\n".join(map(",".join, lines[name].values()))
        for name in lines
    ]
    assert read_report_text(tmp_path / "report") == "\n\n".join(sections)
    assert lines["Candidates"] == {1: ["('a')", "('c')"], 2: ["('a', 'c')"]}
    assert lines["Frequent Itemsets"] == {1: ["('a')"]}


def test_job_count_does_not_scale_with_candidate_length(spark):
    items, job_counts = list("abcdefghijkl"), []
    baskets = create_df(
        spark, [(user, item) for user in "uv" for item in items], BASKET_SCHEMA
    )
    for candidate in (items[:2], items):
        jobs_before = count_started_jobs(spark)
        candidates = create_df(spark, [(candidate,)], "items array<string>")
        assert_same_rows(itemset_support(baskets, candidates), [(candidate, 2)])
        job_counts.append(count_started_jobs(spark) - jobs_before)
    assert job_counts[1] <= job_counts[0] + 3


def test_support_is_summed_across_tiles_of_short_and_long_baskets(
    spark, at_scale, monkeypatch
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 10**6)
    monkeypatch.setattr(prefix_tree, "MAX_LISTED_ITEMS", 4)
    monkeypatch.setattr(prefix_tree, "TILE_CELLS", 30)
    monkeypatch.setattr(prefix_tree, "TILE_SETS", 20)
    rows = random_baskets(7)
    itemsets = [
        items for size in range(1, 7) for items in combinations("abcdefghiz", size)
    ]
    edge_cases = [("a", None), ("a", "b", "a"), None]
    candidates = create_df(spark, zip(itemsets + edge_cases), "items array<string>")
    counts = brute_force.itemsets(rows, 1)
    expected = [(items, counts[items]) for items in itemsets if items in counts]
    support_df = itemset_support(create_df(spark, rows, BASKET_SCHEMA), candidates)
    assert_same_rows(support_df, [*expected, (("a", "b", "a"), counts["a", "b"])])


def test_prune_and_merge_baskets_encodes_ids_as_integers(spark, at_scale):
    item_ids = create_df(
        spark, [("a", 1), ("b", 2), ("z", 3), (None, 4)], "item string, number bigint"
    )
    baskets = create_df(spark, set(SMALL_BASKET_ROWS), BASKET_SCHEMA)
    merged = prune_and_merge_baskets(baskets, item_ids, label="number")
    assert {dtype for _, dtype in merged.dtypes} == {"bigint"}
    items_by_basket = defaultdict(list)
    for row in merged.orderBy("item").collect():
        items_by_basket[row.basket, row.weight].append(row.item)
    actual = [(items, weight) for (_, weight), items in items_by_basket.items()]
    assert_same_rows(actual, [([1], 1), ([1, 2], 3)])


def test_large_baskets_are_pruned_once_per_pass(spark, configure, monkeypatch):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    materialized_flags = []

    def merge_spy(pruned_df, scope):
        materialized_flags.append(is_materialized(pruned_df))
        return merge_equal_baskets(pruned_df, scope)

    monkeypatch.setattr(
        "starsift.operators.itemsets.baskets.merge_equal_baskets", merge_spy
    )
    rows = random_baskets(4)
    assert_same_rows(
        run_son(create_df(spark, rows, BASKET_SCHEMA), 9, 2)[1], expected_sets(rows, 9)
    )
    assert materialized_flags == [True, True]
