"""Exact Jaccard similarity join on word shingles using vertical partitioning (Rong et al., 2017).

The global shingle ordering is partitioned into balanced fragments, which splits every set into
segments. The overlap of a pair is computed per fragment and then summed.

Several filters keep the number of candidate pairs small. Identical sets are deduplicated into one
equivalence class, and sets with too few shared shingles to reach the threshold are dropped. Prefix
filtering (Xiao et al., 2008) compares sets only in the buckets of their rarest shingles, since the
first common shingle of a matching pair must come early enough to leave room for the required
overlap. Within a bucket, parity signatures prune most dissimilar pairs (Sandes, Teodoro and Melo,
2020).
"""

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.arguments import require_at_least
from starsift.llm.rows import prepare_documents
from starsift.llm.shingles import shared_shingles
from starsift.operators.graph.components import connected_components
from starsift.plans.checkpoints import materialize, measure, row_count
from starsift.plans.joins import HOT_KEY_ROWS, expand, lookup
from starsift.plans.tasks import task_count

# Pivot comparisons prune the buckets until members average at most this many open (unresolved)
# pairs, or until an attempt resolves less than this fraction of them. The rest are then verified.
OPEN_PAIRS_PER_MEMBER = 2
MIN_CLOSED_SHARE = 0.25
SIGNATURE_WORDS = 8
ROWS_PER_TASK = 50_000


class JaccardLinks(NamedTuple):
    """``doc_id, n_shingles, class_id`` per document, and ``src, dst, n_common, n_union`` per link.

    Documents with identical shingle sets form an equivalence class, identified by its smallest
    ``doc_id``. Links connect classes.
    """

    members: DataFrame
    pairs: DataFrame


def jaccard_links(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, n_fragments: int = 4
) -> JaccardLinks:
    """Return all pairs of distinct shingle sets with Jaccard similarity of at least ``threshold``.

    See ``jaccard_components`` for shingling and edge cases. A group of near-duplicates produces a
    link for every pair, so prefer that function when only the groups are needed.
    """
    similarity_join = _SimilarityJoin(docs, width, threshold, n_fragments)
    buckets, n_open = _find_open_buckets(similarity_join.entries(), attempt=0)
    return JaccardLinks(
        similarity_join.members,
        similarity_join.verify(
            similarity_join.open_pairs(buckets, n_open),
            similarity_join.segments(buckets),
        ),
    )


def jaccard_components(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, n_fragments: int = 4
) -> DataFrame:
    """Group near-duplicate documents into connected components by Jaccard similarity.

    Returns ``doc_id, n_shingles, component_id, class_id``, where ``component_id`` is the smallest
    ``doc_id`` in the component.

    A document's shingle set holds its distinct ``width``-word n-grams with A-Z lowercased, or one
    shingle of all its words if it has fewer. Documents are linked when their exact similarity is at
    least ``threshold``, and identical sets share a ``class_id``. Pairs already known to be
    connected are skipped, so a large group of near-duplicates costs about one comparison per
    member. Every other candidate pair is verified.

    A text that is null or has no words has an empty set and forms a singleton component. Long texts
    are not truncated. Rows with a null id are dropped, rows are deduplicated by id, and other
    columns are ignored. Empty input returns no rows.
    """
    similarity_join = _SimilarityJoin(docs, width, threshold, n_fragments)
    buckets, n_open = _find_open_buckets(similarity_join.entries(), attempt=0)
    segments = similarity_join.segments(buckets)
    pair_budget = OPEN_PAIRS_PER_MEMBER * row_count(buckets)
    links = docs.sparkSession.createDataFrame([], "src bigint, dst bigint")
    attempt, max_open_to_continue = 0, n_open
    while pair_budget < n_open <= max_open_to_continue:
        attempt = attempt + 1
        max_open_to_continue = n_open * (1 - MIN_CLOSED_SHARE)
        new_links = similarity_join.verify(_pivot_pairs(buckets), segments)
        if row_count(new_links):
            links = links.union(new_links.select("src", "dst"))
            entries = _with_component_id(buckets.drop("component_id"), links, "doc_id")
            buckets, n_open = _find_open_buckets(entries, attempt)
    if n_open:
        new_links = similarity_join.verify(
            similarity_join.open_pairs(buckets, n_open), segments
        )
        links = links.union(new_links.select("src", "dst"))
    labelled = _with_component_id(similarity_join.members, links, "class_id")
    return labelled.select("doc_id", "n_shingles", "component_id", "class_id")


class _SimilarityJoin:
    """Holds a corpus's equivalence classes and the sets with enough shared shingles to match."""

    def __init__(self, docs: DataFrame, width: int, threshold: float, n_fragments: int):
        require_at_least(1, width=width, n_fragments=n_fragments)
        if not 0 < threshold <= 1:
            raise ValueError(
                f"threshold must be above 0 and at most 1, got {threshold}"
            )
        self._above, self._below = (
            Fraction(threshold).limit_denominator().as_integer_ratio()
        )
        self._n_fragments = n_fragments

        prepared_docs = prepare_documents(docs)
        size = F.col("size")
        can_match = F.size("ranks").cast("bigint") * self._below >= size * self._above
        digest = F.struct(
            *[F.xxhash64(F.lit(half), "ranks").alias(half) for half in ("low", "high")]
        )
        shingle_sets = materialize(
            shared_shingles(prepared_docs, width).select(
                "doc_id",
                "size",
                F.when(can_match, F.col("ranks")).alias("ranks"),
                F.when(F.size("ranks") == size, digest).alias("digest"),
            )
        )
        digests = shingle_sets.select("doc_id", "digest").dropna()
        classes = digests.groupBy("digest").agg(F.min("doc_id").alias("class_id"))
        duplicates = lookup(digests, classes, "digest").filter(
            F.col("doc_id") != F.col("class_id")
        )
        duplicates = _materialize_small(
            duplicates.select("doc_id", "class_id"), row_count(shingle_sets)
        )
        self._sets = materialize(
            shingle_sets.drop("digest").dropna().join(duplicates, "doc_id", "anti")
        )
        self.members = (
            prepared_docs.join(shingle_sets, "doc_id", "left")
            .join(duplicates, "doc_id", "left")
            .select(
                "doc_id",
                F.coalesce(size, F.lit(0)).alias("n_shingles"),
                F.coalesce("class_id", "doc_id").alias("class_id"),
            )
        )

    def entries(self) -> DataFrame:
        """Build the prefix index, with one row per set and ``rank`` in its prefix.

        The prefix holds every rank that could be the first one shared with a matching set.
        ``reach`` is the largest set size that can still match, given the shingles from that rank
        onward.
        """
        size = F.col("size")
        n_shared = F.size("ranks").cast("bigint")
        min_overlap = _int_divide(size * self._above + self._below - 1, self._below)
        prefix = F.slice("ranks", 1, (n_shared - min_overlap + 1).cast("int"))
        exploded = self._sets.select(
            "doc_id",
            "size",
            n_shared.alias("n_shared"),
            F.posexplode(prefix).alias("place", "rank"),
        )
        n_remaining = F.col("n_shared") - F.col("place")
        max_match_size = (
            _int_divide(n_remaining * (self._above + self._below), self._above) - size
        )
        return exploded.select(
            "rank",
            "doc_id",
            "size",
            max_match_size.alias("reach"),
            F.col("doc_id").alias("component_id"),
        )

    def segments(self, buckets: DataFrame) -> DataFrame:
        """Split each set in ``buckets`` into ``doc_id, fragment, size, segment`` rows."""
        candidate_sets = self._sets.join(
            buckets.select("doc_id").distinct(), "doc_id", "semi"
        )
        # Sampling one rank per set is enough, as the boundaries do not affect the summed overlap.
        sampled_rank = F.col("ranks")[F.pmod(F.xxhash64("doc_id"), F.size("ranks"))]
        fractions = [i / self._n_fragments for i in range(self._n_fragments)]
        quantiles = self._sets.agg(
            F.percentile_approx(sampled_rank, fractions)
        ).first()[0] or [0]
        boundaries = F.array(
            *[F.lit(rank).cast("bigint") for rank in (0, *quantiles[1:], 2**63 - 1)]
        )
        fragment = F.col("fragment")
        segment = F.filter(
            "ranks",
            lambda rank: (rank >= boundaries[fragment])
            & (rank < boundaries[fragment + 1]),
        )
        exploded = candidate_sets.withColumn(
            "fragment", F.explode(F.sequence(F.lit(0), F.size(boundaries) - 2))
        )
        return materialize(
            exploded.select("doc_id", "fragment", "size", segment.alias("segment"))
        )

    def open_pairs(self, buckets: DataFrame, n_open: int) -> DataFrame:
        """Return all candidate pairs that could connect two components.

        At least one set in each pair is outside its bucket's largest component. Pairs are pruned by
        a lower bound on their symmetric difference: the number of shingles that occur in no other
        document, plus the Hamming distance between the two signatures.
        """
        signatures = self._sets.join(buckets, "doc_id", "semi").select(
            "doc_id",
            (F.col("size") - F.size("ranks")).alias("n_own"),
            _parity_signature().alias("bits"),
        )
        member = F.struct(
            "doc_id", "component_id", "size", "reach", "n_own", "bits"
        ).alias("a")
        bucket_members = materialize(
            buckets.join(signatures, "doc_id").select("rank", "largest", member)
        )
        outside_largest = bucket_members.filter("a.component_id != largest").select(
            "rank", F.col("a").alias("b")
        )
        join_fn = expand if n_open > HOT_KEY_ROWS else lookup

        a, b = F.col("a"), F.col("b")
        hamming_distances = (
            F.bit_count(a.bits[word].bitwiseXOR(b.bits[word]))
            for word in range(SIGNATURE_WORDS)
        )
        min_difference = sum(hamming_distances, a.n_own + b.n_own)
        scaled_max_difference = (a.size + b.size) * (self._below - self._above)
        candidates = join_fn(
            bucket_members.drop("largest"), outside_largest, "rank"
        ).filter(
            (a.component_id != b.component_id)
            & (a.size <= b.reach)
            & (b.size <= a.reach)
            & (
                min_difference
                <= _int_divide(scaled_max_difference, self._below + self._above)
            )
        )
        return _materialize_distinct_pairs(
            candidates.select(a.doc_id.alias("doc_id"), b.doc_id.alias("other")), n_open
        )

    def verify(self, pairs: DataFrame, segments: DataFrame) -> DataFrame:
        """Filter materialized ``src, dst`` pairs to those that meet the similarity threshold.

        ``n_common`` is the overlap summed over all fragments.
        """
        fragments = F.explode(F.sequence(F.lit(0), F.lit(self._n_fragments - 1)))
        joined = pair_fragments = pairs.withColumn("fragment", fragments)
        for side in ("src", "dst"):
            side_segments = segments.toDF(
                side, "fragment", f"{side}_size", f"{side}_segment"
            )
            joined = lookup(
                joined, side_segments, [side, "fragment"], keys_like=pair_fragments
            )
        partial_overlap = F.size(F.array_intersect("src_segment", "dst_segment"))
        overlaps = joined.groupBy("src", "dst", "src_size", "dst_size").agg(
            F.sum(partial_overlap).alias("n_common")
        )
        n_union = F.col("src_size") + F.col("dst_size") - F.col("n_common")
        matches = overlaps.filter(
            F.col("n_common") * self._below >= n_union * self._above
        )
        links = matches.select("src", "dst", "n_common", n_union.alias("n_union"))
        return _materialize_small(links, row_count(pairs) * self._n_fragments)


def _find_open_buckets(entries: DataFrame, attempt: int) -> tuple[DataFrame, int]:
    """Return the entries that could still connect two components, and their candidate pair count.

    Each entry is annotated with its bucket's size, largest component and pivot. On attempt 0, the
    pivot is the member with the smallest fraction of its shingles before this one, which among
    near-duplicates is the least modified. Later attempts pick a pseudorandom pivot.
    """
    pivot_score = (
        F.xxhash64(F.lit(attempt), "doc_id")
        if attempt
        else F.col("reach") / F.col("size")
    )
    member_cols = "doc_id", "size", "reach", "component_id"
    component_stats = entries.groupBy("rank", "component_id").agg(
        F.count("*").alias("n"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        F.max(F.struct(pivot_score.alias("fitness"), *member_cols)).alias("pivot"),
    )
    bucket_stats = component_stats.groupBy("rank").agg(
        F.count("*").alias("n_components"),
        F.sum("n").alias("n_members"),
        F.max(F.struct("n", "component_id"))["component_id"].alias("largest"),
        F.min("least_size").alias("least_size"),
        F.max("most_reach").alias("most_reach"),
        F.max("pivot").alias("pivot"),
    )
    is_open = (F.col("n_components") > 1) & (F.col("least_size") <= F.col("most_reach"))
    base_entries = entries.select("rank", *member_cols)
    length_filter = (F.col("reach") >= F.col("least_size")) & (
        F.col("size") <= F.col("most_reach")
    )
    members, metrics = measure(
        lookup(base_entries, materialize(bucket_stats.filter(is_open)), "rank").filter(
            length_filter
        ),
        n_open=F.sum(
            F.when(F.col("component_id") != F.col("largest"), F.col("n_members") * 1.0)
        ),
    )
    return members, int(metrics["n_open"] or 0)


def _pivot_pairs(buckets: DataFrame) -> DataFrame:
    """Pair each set with at most one pivot, taken from its largest eligible bucket."""
    candidates = buckets.filter(
        (F.col("component_id") != F.col("pivot.component_id"))
        & (F.col("size") <= F.col("pivot.reach"))
        & (F.col("reach") >= F.col("pivot.size"))
    )
    pivot_id = F.max(F.struct("n_members", "pivot.doc_id"))["doc_id"].alias("other")
    return _materialize_distinct_pairs(
        candidates.groupBy("doc_id").agg(pivot_id), row_count(buckets)
    )


def _parity_signature() -> Column:
    """Build a bitmap in which each bit is the parity of the number of ``ranks`` that hash to it."""

    def build_word(word_index: Column) -> Column:
        def toggle_bit(acc: Column, rank: Column) -> Column:
            mask = F.call_function(
                "shiftleft", F.lit(1).cast("bigint"), F.pmod(F.hash(rank), F.lit(64))
            )
            return F.when(
                rank % SIGNATURE_WORDS == word_index, acc.bitwiseXOR(mask)
            ).otherwise(acc)

        return F.aggregate("ranks", F.lit(0).cast("bigint"), toggle_bit)

    return F.transform(F.sequence(F.lit(0), F.lit(SIGNATURE_WORDS - 1)), build_word)


def _materialize_distinct_pairs(candidates: DataFrame, max_rows: int) -> DataFrame:
    id_cols = "doc_id", "other"
    pairs = candidates.select(
        F.least(*id_cols).alias("src"), F.greatest(*id_cols).alias("dst")
    )
    return _materialize_small(pairs.distinct(), max_rows)


def _materialize_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Materialize a table much smaller than the corpus, coalescing it based on ``max_rows``."""
    return materialize(
        df.coalesce(task_count(df.sparkSession, max_rows, ROWS_PER_TASK))
    )


def _with_component_id(df: DataFrame, links: DataFrame, join_key: str) -> DataFrame:
    labels = connected_components(links).toDF(join_key, "component_id")
    labelled = lookup(df, labels, join_key, "left")
    return labelled.withColumn("component_id", F.coalesce("component_id", join_key))


def _int_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
