"""Test that link streams detect every changed pair while reading only its neighbourhood."""

import random
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from starsift.plans import skipping
from starsift.sources.versioned import AppendTable, open_table
from starsift.streaming import feeds, interactions
from starsift.streaming.links import LinkBatch, run_foreach_batch_with_links
from tests import brute_force
from tests.helpers import assert_same_rows, create_df, count_decoded_rows
from tests.test_plans import generate_skewed_links
from tests.test_streaming import write_batch_files


@pytest.fixture
def feed_of(spark, tmp_path):
    def create_source(*batches):
        input_dir = write_batch_files(tmp_path / "in", "interactions", *batches)
        return feeds.read_parquet_stream(spark, input_dir, "interactions", max_files=1)

    return create_source


@pytest.fixture
def decoded(monkeypatch):
    """Count the stored rows decoded by index lookups in each micro-batch."""
    counts = Counter()
    original_near = AppendTable._near

    def near_spy(table, keys_df, keys, before):
        df = original_near(table, keys_df, keys, before)
        counts[before] += count_decoded_rows(df)
        return df

    monkeypatch.setattr(AppendTable, "_near", near_spy)
    return counts


def get_last_batch_changes(
    source, base_dir, min_common, columns=("user_id", "business_id")
):
    """Run the stream and return the pairs changed by the second micro-batch."""
    changed_pairs = set()

    def process_batch(batch, version):
        if version:
            changed_pairs.update(map(tuple, batch.changed_pairs(min_common).collect()))

    run_foreach_batch_with_links(
        source, *columns, f"{base_dir}/state", process_batch, {}
    )
    return changed_pairs


def test_index_lookup_reads_one_page_per_key_per_sorted_run(spark, tmp_path, decoded):
    table = AppendTable(
        spark, tmp_path / "table", "key string, n bigint", index=["key"]
    )
    for version in range(5):
        ids_df = spark.range(version * 200_000, (version + 1) * 200_000)
        table.write(ids_df.selectExpr("string(id div 2) AS key", "id AS n"), version)
    keys = range(7, 600_000, 1_999)
    actual = table.find(
        create_df(spark, [(str(key),) for key in keys], "key string"), before=5
    )
    assert_same_rows(
        actual,
        [(str(k), 2 * k + parity) for k in keys if k < 500_000 for parity in (0, 1)],
    )
    assert decoded[5] < 2.1 * len(keys) * skipping.PAGE_ROWS
    assert open_table(spark, tmp_path / "table").read().count() == 1_000_000


def test_index_lookup_falls_back_to_scan_above_key_limit(
    spark, tmp_path, monkeypatch, at_scale
):
    monkeypatch.setattr(skipping, "MAX_SOUGHT_KEYS", 5)
    table = AppendTable(
        spark, tmp_path / "table", "key bigint, n bigint", index=["key"]
    )
    table.write(spark.range(100).selectExpr("least(id, 50) AS key", "id AS n"), 0)
    actual = table.find(spark.range(44, 60).toDF("key"))
    assert_same_rows(actual, [(min(n, 50), n) for n in range(44, 100)])
    assert table.find(spark.range(0).toDF("key")).isEmpty()


@pytest.mark.parametrize("min_common", [1, 3])
def test_batch_detects_all_changed_pairs(feed_of, tmp_path, at_scale, min_common):
    links = generate_skewed_links(9)
    added = random.Random(0).sample(links, 6)
    existing = sorted(set(links) - set(added))
    source = feed_of(
        existing, [*added, *added, *existing[::9], (None, "i1"), ("n1", None)]
    )
    all_pairs = set(brute_force.count_overlaps(links, min_common))
    changed = all_pairs - set(brute_force.count_overlaps(existing, min_common))
    assert (
        changed
        and changed <= get_last_batch_changes(source, tmp_path, min_common) <= all_pairs
    )


@pytest.mark.parametrize(
    "columns, pair",
    [
        (("user_id", "business_id"), ("u6", "u7")),
        (("business_id", "user_id"), ("b3", "hot")),
    ],
)
def test_new_link_to_hot_key_reads_few_stored_rows(
    feed_of, tmp_path, decoded, columns, pair
):
    links = [
        (f"u{user}", item)
        for user in range(100_000)
        for item in ("hot", f"b{user // 2}")
    ]
    source = feed_of(links[:14] + links[16:], links[14:16])
    assert get_last_batch_changes(source, tmp_path, 2, columns) == {(*pair, 2)}
    assert decoded[1] <= 5 * skipping.PAGE_ROWS


@pytest.mark.parametrize("job", ["groups", "pairs"])
def test_rows_read_do_not_scale_with_state_size(spark, feed_of, tmp_path, decoded, job):
    """Each batch has 3,000 user pairs sharing a hot business; one user links to the prior batch."""

    def make_batch(batch_id):
        users = range(batch_id * 6_000, (batch_id + 1) * 6_000)
        rows = [
            (f"u{user}", item) for user in users for item in ("hot", f"b{user // 2}")
        ]
        return rows + [(f"u{users[0]}", f"b{users[0] // 2 - 3_000}")] * bool(batch_id)

    source = feed_of(*map(make_batch, range(6)))
    paths = (f"{tmp_path}/out", f"{tmp_path}/state")
    if job == "groups":
        grouped = interactions.track_user_groups(spark, source, *paths, 2).groupBy(
            "n_members"
        )
        assert_same_rows(grouped.count(), [(2, 17_994), (12, 1)])
    else:
        grouped = interactions.track_frequent_pairs(spark, source, *paths, 2).groupBy(
            "support"
        )
        assert_same_rows(grouped.count(), [(2, 2 * 17_995), (3, 2 * 5), (36_000, 1)])
    assert 0 < decoded[4] <= 1.5 * decoded[1] and max(decoded.values()) < 3_000


@pytest.mark.parametrize("job", ["groups", "pairs"])
def test_backfill_skips_neighbourhood_lookup(
    spark, feed_of, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(skipping, "MAX_SOUGHT_KEYS", 5)
    monkeypatch.delattr(LinkBatch, "_links_of")
    links = generate_skewed_links(9)
    source = feed_of(links[::2], [*links[1::2], *links[::9], (None, "i1")])
    paths = f"{tmp_path}/out", f"{tmp_path}/state"
    if job == "groups":
        edges = [pair[:2] for pair in brute_force.count_overlaps(links, 4)]
        labels = brute_force.connected_components(
            edges, {node for edge in edges for node in edge}
        )
        groups = interactions.track_user_groups(spark, source, *paths, 4)
        assert_same_rows(
            groups.selectExpr("explode(members)", "component"), labels.items()
        )
        assert sum(group.n_edges for group in groups.collect()) == len(edges)
    else:
        pairs = brute_force.count_overlaps([link[::-1] for link in links], 4)
        actual = interactions.track_frequent_pairs(spark, source, *paths, 4).filter(
            "size(items) = 2"
        )
        assert_same_rows(actual, [(pair[:2], pair[2]) for pair in pairs])


def test_small_batch_touching_most_nodes_skips_neighbourhood_lookup(
    feed_of, tmp_path, monkeypatch
):
    """The second micro-batch has only a tenth of the links, but includes one for every user."""
    monkeypatch.setattr(skipping, "MAX_SOUGHT_KEYS", 5)
    monkeypatch.delattr(LinkBatch, "_links_of")
    links = [(f"u{user}", f"b{user // 2}-{n}") for n in range(10) for user in range(20)]
    source = feed_of(links[20:], links[:20])
    assert get_last_batch_changes(source, tmp_path, 10) == set(
        brute_force.count_overlaps(links, 10)
    )


def test_retried_batch_detects_same_new_links(feed_of, tmp_path):
    first = [("u1", "a")] * 2
    second = [("u1", "a"), ("u1", "b"), ("u2", "a")] * 2
    source = feed_of(first, second, second)
    attempts = []

    def process_batch(batch, version):
        added = batch.added.select("node", "item", "node_is_new", "item_is_new")
        attempts.append(sorted(map(tuple, added.collect())))
        if len(attempts) == 2:
            raise RuntimeError("stopped halfway")

    args = source, "user_id", "business_id", f"{tmp_path}/state", process_batch, {}
    with pytest.raises(StreamingQueryException, match="stopped halfway"):
        run_foreach_batch_with_links(*args)
    run_foreach_batch_with_links(*args)
    new_links = [("u1", "b", False, True), ("u2", "a", True, False)]
    assert attempts == [[("u1", "a", True, True)], new_links, new_links, []]
