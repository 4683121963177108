"""Group spelling variants: rare words at edit distance 1 from a much more frequent word.

Two near words (one edit apart) share the prefix before the edit and the suffix after it. The
vocabulary is therefore partitioned into candidate lists, each covering the edits in one window of
positions: its words have a given length or one letter more, and match outside the window. A list
that is too large for one task is split by bisecting its window, which handles skew from common
prefixes and suffixes. Tasks sort and scan the lists (``sorted_scan``) and emit results per word,
never per pair.
"""

import math
import string
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.arguments import require_at_least
from starsift.llm.arrays import to_code_points, run_offsets
from starsift.llm.rows import prepare_documents
from starsift.llm.sorted_scan import find_near_pairs
from starsift.plans.checkpoints import materialize, measure, row_count
from starsift.plans.joins import lookup
from starsift.plans.tasks import register_pickle_by_value, task_count

register_pickle_by_value(__name__)

# ASCII letters, plus the code point range that contains the Latin-1 letters.
LETTER_PATTERN = r"[A-Za-z\u00C0-\u00FF]"
MAX_LIST_WORDS = 50_000
# Approximate number of words per batch when a task processes short lists together.
GROUP_WORDS = 100_000
_NEAR_WORDS_SCHEMA = "word string, n bigint, n_near bigint, form string, form_n bigint"


def extract_letter_runs(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return ``doc_id, word`` for every maximal run of at least ``min_length`` letters.

    Only A-Z are lowercased. Null and empty texts produce no rows, and long texts are not truncated.
    Rows with a null id are dropped, ids are deduplicated, and other columns are ignored.
    """
    require_at_least(1, min_length=min_length)
    runs = F.regexp_extract_all("text", F.lit(f"{LETTER_PATTERN}{{{min_length},}}"), 0)
    ascii_lowered = F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    is_ascii = F.octet_length("word") == F.length("word")
    return (
        prepare_documents(docs)
        .select("doc_id", F.explode(runs).alias("word"))
        .withColumn("word", F.when(is_ascii, F.lower("word")).otherwise(ascii_lowered))
    )


def group_variants(
    occurrences: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10
) -> DataFrame:
    """Return ``word, form, root, n, n_near, form_n``, given one ``word`` row per occurrence.

    The vocabulary consists of words with at least ``min_length`` code points that occur
    ``n >= min_count`` times. ``n_near`` counts the vocabulary words that differ from a word by one
    inserted, deleted or substituted code point. The most frequent of these, with ties broken by
    code point order, is the word's canonical ``form`` if it occurs ``form_n >= ratio * n`` times.
    Following forms transitively gives the ``root``, which identifies the group.

    Null and empty words are dropped, long words are not truncated, and duplicate rows count as
    separate occurrences. Other columns are ignored. Empty input returns no rows.
    """
    require_at_least(1, min_length=min_length, min_count=min_count)
    require_at_least(2, ratio=ratio)
    words = occurrences.select(F.col("word").cast("string").alias("word"))
    word_counts = (
        words.filter(F.length("word") >= min_length)
        .groupBy("word")
        .count()
        .toDF("word", "n")
    )
    near_words = find_near_words(
        materialize(word_counts.filter(F.col("n") >= min_count))
    )
    is_dominant = F.col("form_n") >= ratio * F.col("n")
    forms, stats = measure(
        near_words.withColumns(
            {name: F.when(is_dominant, F.col(name)) for name in ("form", "form_n")}
        ),
        highest=F.max("n"),
    )
    roots = _resolve_roots(forms, ratio * min_count, stats["highest"] or 1, ratio)
    root = F.coalesce("root", "form", "word").alias("root")
    with_roots = lookup(forms, roots, "form", "left")
    return with_roots.select("word", "form", root, "n", "n_near", "form_n")


def find_near_words(vocabulary: DataFrame) -> DataFrame:
    """Add ``n_near`` and the most frequent near word (``form, form_n``) to each word.

    ``vocabulary`` must be a materialized DataFrame of ``word, n``.
    """
    entries = _build_list_entries(vocabulary)
    n_entries = 4 * row_count(vocabulary)
    group = F.pmod(F.xxhash64("list"), F.lit(n_entries // GROUP_WORDS + 1))
    window = F.expr("substr(word, start + 1, stop - start + length(word) - length)")
    matches = (
        entries.select(
            group.alias("group"), "list", "word", "n", "length", "start", "stop"
        )
        .repartition(
            task_count(vocabulary.sparkSession, n_entries, GROUP_WORDS), "group"
        )
        .withColumn("window", window)
        .groupBy("group")
        .applyInArrow(_scan_lists, _NEAR_WORDS_SCHEMA)
    )
    best_match = F.min(
        F.when(F.col("n_near") > 0, F.struct(-F.col("form_n"), "form", "form_n"))
    )
    return (
        vocabulary.withColumn("n_near", F.lit(0))
        .unionByName(matches, allowMissingColumns=True)
        .groupBy("word", "n")
        .agg(F.sum("n_near").alias("n_near"), best_match.alias("best"))
        .select("word", "n", "n_near", "best.form", "best.form_n")
    )


def _build_list_entries(vocabulary: DataFrame) -> DataFrame:
    """Assign each word to the lists for two lengths, once per window ``start <= position < stop``.

    Position ``length`` represents an appended letter. A single-position window cannot be bisected,
    but its list is bounded by the alphabet size.
    """
    lengths = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("length")
    to_split = vocabulary.select("word", "n", lengths).filter(F.col("length") > 0)
    to_split = to_split.withColumns({"start": F.lit(0), "stop": F.col("length") + 1})
    assigned = []
    while True:
        entries = _bisect_windows(to_split)
        list_sizes = (
            entries.filter(F.col("stop") - F.col("start") > 1).groupBy("list").count()
        )
        oversized = materialize(list_sizes.filter(F.col("count") > MAX_LIST_WORDS))
        if not row_count(oversized):
            return reduce(DataFrame.unionByName, [*assigned, entries])
        join_oversized = partial(lookup, entries, oversized, "list")
        assigned.append(join_oversized("left_anti"))
        to_split = materialize(join_oversized("left_semi"))


def _bisect_windows(entries: DataFrame) -> DataFrame:
    def make_window(start: Column, stop: Column) -> Column:
        return F.struct(start.alias("start"), stop.alias("stop"))

    start, stop = F.col("start"), F.col("stop")
    middle = F.shiftright(start + stop, 1)
    halves = F.inline(F.array(make_window(start, middle), make_window(middle, stop)))
    affixes = F.left("word", start), F.right("word", F.col("length") - stop)
    list_key = F.concat_ws(" ", "length", start, stop, *affixes)
    return entries.select("word", "n", "length", halves).withColumn("list", list_key)


def _scan_lists(entries: pa.Table) -> pa.Table:
    """For each entry, count the near words that first differ in its window and pick the most frequent."""
    # Pad the position after the end of a word with a space so that no window is empty.
    is_last = pc.greater(entries["stop"], entries["length"])
    windows = pc.binary_join_element_wise(
        entries["window"], pc.if_else(is_last, " ", ""), ""
    )
    entries = entries.drop_columns("window").append_column("window", windows)
    entries = entries.sort_by([("list", "ascending"), ("window", "ascending")])
    [entries] = entries.combine_chunks().to_batches()
    list_offsets = run_offsets(entries["list"].dictionary_encode().indices.to_numpy())
    is_last = entries["stop"].to_numpy() > entries["length"].to_numpy()
    is_longer = (
        pc.utf8_length(entries["word"]).to_numpy() > entries["length"].to_numpy()
    )
    by_frequency = pc.sort_indices(
        entries, [("n", "descending"), ("word", "ascending")]
    ).to_numpy()
    rank = np.argsort(by_frequency)

    n_near = np.zeros(len(entries), np.int64)
    best_rank = np.full(len(entries), len(entries))
    letters = to_code_points(entries["window"])
    for query, match, is_appended in find_near_pairs(
        *letters, list_offsets, np.flatnonzero(~is_longer)
    ):
        # A letter appended to a window counts as an edit in a later window, if there is one.
        in_window = ~is_appended | is_last[query]
        needs_reverse = in_window & is_longer[match]
        word = np.append(query[in_window], match[needs_reverse])
        near_word = np.append(match[in_window], query[needs_reverse])
        np.add.at(n_near, word, 1)
        np.minimum.at(best_rank, word, rank[near_word])

    matched = np.flatnonzero(n_near)
    words = entries.take(matched)
    forms = entries.take(by_frequency[best_rank[matched]])
    columns = [words["word"], words["n"], n_near[matched], forms["word"], forms["n"]]
    return pa.table(columns, ["word", "n", "n_near", "form", "form_n"])


def _resolve_roots(
    forms: DataFrame, lowest: int, highest: int, ratio: int
) -> DataFrame:
    """Return ``form, root`` for candidate forms that have a form themselves, by pointer doubling.

    Each hop multiplies the word count by at least ``ratio``, which bounds the chain length.
    """
    intermediate_forms = forms.filter((F.col("n") >= lowest) & F.isnotnull("form"))
    roots = materialize(intermediate_forms.select("word", "form").toDF("form", "root"))
    max_chain_length = max(math.log(highest / lowest, ratio), 1)
    for _ in range(math.ceil(math.log2(max_chain_length))):
        next_hop = lookup(roots, roots.toDF("root", "further"), "root", "left")
        roots = materialize(
            next_hop.select("form", F.coalesce("further", "root").alias("root"))
        )
    return roots
