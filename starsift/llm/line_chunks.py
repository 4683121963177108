"""Passage-level deduplication using content-defined chunking over lines.

A rolling hash is computed over a text's line hashes, and a chunk ends at each local maximum.
Boundaries depend only on a few neighbouring lines, so a passage is chunked the same way wherever it
appears. Maxima are never adjacent, so chunks have at least two lines, and three on average.

A single set of boundaries rarely aligns with a short passage or with the ends of a long one. Each
text is therefore chunked in several passes, each using a different bit rotation of the hash.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.arguments import require_at_least
from starsift.functions.sharing import evaluate_once
from starsift.llm.rows import pack_passthrough, prepare_documents, unpack_passthrough
from starsift.plans.checkpoints import materialize, materialize_with_cleanup
from starsift.plans.joins import lookup
from starsift.plans.prefilter import split_by_bloom_filter

# A chunk is packed into one bigint: its last line number in this many low bits, its first above.
# Spark's array set functions hash numbers but compare structs pairwise, which is slow on long texts.
# With 32 bits the two line numbers would cancel out in the hash, which XORs a long's two halves.
_LINE_BITS = 31


def remove_repeated_chunks(
    docs: DataFrame,
    window: int = 2,
    min_lines: int = 2,
    keep: Sequence[str] = (),
    n_cuts: int = 8,
) -> DataFrame:
    """Remove chunks of lines that already occur earlier in the corpus.

    Returns ``doc_id, text, n_chunks_removed, n_lines_removed``, followed by the ``keep`` columns.

    Lines are split on ``\\n`` and the rolling hash covers ``window`` lines. A chunk with at least
    ``min_lines`` non-blank lines is removed if a byte-identical chunk precedes it, ordered by
    ``doc_id`` and then by line. Hashes are only used to select candidates for exact comparison.
    Chunks from the ``n_cuts`` chunking passes overlap. More passes detect more short passages, and
    the first occurrence of a line is always kept.

    Null, empty and single-line texts are returned unchanged, and long texts are chunked in full.
    Among identical texts, the first is kept intact and the rest have their chunks removed. Rows with
    a null id are dropped, ids are deduplicated, and other columns are ignored. Empty input returns
    no rows.
    """
    require_at_least(1, window=window, n_cuts=n_cuts)
    require_at_least(2, min_lines=min_lines)
    rows = prepare_documents(docs, pack_passthrough(keep))
    candidates = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _find_duplicate_candidates(rows, window, min_lines, n_cuts),
    )
    maybe_matched, unmatched = split_by_bloom_filter(rows, candidates, "doc_id")
    joined = materialize(
        maybe_matched.join(candidates.hint("shuffle_hash"), "doc_id", "left")
    )
    matched = joined.filter(F.isnotnull("suspects"))

    no_chunks = F.slice("suspects", 1, 0)
    removed_chunks = F.array_except("suspects", F.coalesce("originals", no_chunks))
    annotated = matched.join(
        _find_first_occurrences(matched), "doc_id", "left"
    ).withColumn("removed", removed_chunks)
    removed_lines = F.array_distinct(F.flatten(F.transform("removed", _line_numbers)))
    remaining_text = evaluate_once(
        F.split("text", "\n"),
        lambda lines: _join_lines(
            lines,
            F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed_lines),
        ),
    )

    def select_output(
        df: DataFrame, text: Column, n_chunks: Column, n_lines: Column
    ) -> DataFrame:
        counts = n_chunks.cast("bigint"), n_lines.cast("bigint")
        return df.select("doc_id", text, *counts, "carried").toDF(
            "doc_id", "text", "n_chunks_removed", "n_lines_removed", "carried"
        )

    unmatched = unmatched.union(joined.filter(F.isnull("suspects")).drop("suspects"))
    unchanged = select_output(unmatched, F.col("text"), F.lit(0), F.lit(0))
    deduplicated = select_output(
        annotated, remaining_text, F.size("removed"), F.size(removed_lines)
    )
    return unpack_passthrough(unchanged.union(deduplicated), keep)


def _split_into_chunks(line_hashes: Column, window: int, n_cuts: int) -> Column:
    """Return a text's distinct chunks across all chunking passes."""

    def compute_rolling_hash(acc: Column, line_no: Column) -> Column:
        # Cyclic polynomial hash: each line's hash is rotated by its distance from the window's end.
        for lag in range(1, window):
            lagged_hash = F.coalesce(F.get(line_hashes, line_no - lag), F.lit(0))
            acc = acc.bitwiseXOR(_rotate_left(lagged_hash, F.lit(lag)))
        return acc

    def find_chunk_ends(rolling_hashes: Column) -> Column:
        last_line = F.size(rolling_hashes) - 1

        def is_chunk_end(line_no: Column) -> Column:
            before, current, after = (
                F.get(rolling_hashes, line_no + offset) for offset in (-1, 0, 1)
            )
            return (line_no == last_line) | (
                (line_no < last_line - 1) & (current > before) & (current >= after)
            )

        return F.filter(F.sequence(F.lit(0), last_line), is_chunk_end)

    def encode_chunks(chunk_ends: Column) -> Column:
        def encode_chunk(last: Column, index: Column) -> Column:
            first = F.coalesce(F.get(chunk_ends, index - 1) + 1, F.lit(0))
            return F.shiftleft(first.cast("bigint"), _LINE_BITS) + last

        return F.transform(chunk_ends, encode_chunk)

    def split_all_rotations(rolling_hashes: Column) -> Column:
        def split_with_rotation(bits: Column) -> Column:
            rotated = F.transform(
                rolling_hashes, lambda value: _rotate_left(value, bits)
            )
            return evaluate_once(evaluate_once(rotated, find_chunk_ends), encode_chunks)

        rotations = F.lit([64 * i // n_cuts for i in range(n_cuts)])
        return F.array_distinct(F.flatten(F.transform(rotations, split_with_rotation)))

    return evaluate_once(
        F.transform(line_hashes, compute_rolling_hash), split_all_rotations
    )


def _rotate_left(value: Column, bits: Column) -> Column:
    wrapped = F.call_function("shiftrightunsigned", value, 64 - bits)
    return F.call_function("shiftleft", value, bits).bitwiseOR(wrapped)


def _fingerprint(line_hashes: Column) -> Column:
    return F.xxhash64(line_hashes)


def _find_duplicate_candidates(
    rows: DataFrame, window: int, min_lines: int, n_cuts: int
) -> DataFrame:
    """Return ``doc_id, suspects``: the chunks whose fingerprint is repeated in the corpus."""

    def summarize_line(line: Column) -> Column:
        return F.struct(
            F.xxhash64(line).alias("hash"), line.rlike(r"\S").alias("filled")
        )

    def fingerprint_chunks(lines: Column) -> Column:
        def is_long_enough(chunk: Column) -> Column:
            non_blank = F.filter(
                _line_numbers(chunk), lambda line_no: lines[line_no]["filled"]
            )
            return F.size(non_blank) >= min_lines

        def with_fingerprint(chunk: Column) -> Column:
            line_hashes = F.transform(
                _line_numbers(chunk), lambda line_no: lines[line_no]["hash"]
            )
            return F.struct(
                chunk.alias("chunk"), _fingerprint(line_hashes).alias("fingerprint")
            )

        chunks = evaluate_once(
            lines["hash"], lambda hashes: _split_into_chunks(hashes, window, n_cuts)
        )
        return F.transform(F.filter(chunks, is_long_enough), with_fingerprint)

    fingerprinted = evaluate_once(
        F.transform(F.split("text", "\n"), summarize_line), fingerprint_chunks
    )
    chunks = materialize(rows.select("doc_id", F.inline(fingerprinted)))
    repeated = (
        chunks.groupBy("fingerprint").count().filter(F.col("count") > 1).drop("count")
    )
    candidates = lookup(chunks, materialize(repeated), "fingerprint", "left_semi")
    return candidates.groupBy("doc_id").agg(F.collect_list("chunk").alias("suspects"))


def _find_first_occurrences(candidate_docs: DataFrame) -> DataFrame:
    """Return ``doc_id, originals``: the candidates that are the first chunk with their content.

    Grouping by content makes the comparison exact, and partial aggregation means that each task
    shuffles only one copy of a frequent chunk.
    """

    def with_content(lines: Column) -> Column:
        return F.transform(
            "suspects",
            lambda chunk: F.struct(
                chunk.alias("chunk"),
                _join_lines(lines, _line_numbers(chunk)).alias("content"),
            ),
        )

    chunks = candidate_docs.select(
        "doc_id", F.inline(evaluate_once(F.split("text", "\n"), with_content))
    )
    first_chunks = chunks.groupBy("content").agg(
        F.min(F.struct("doc_id", "chunk")).alias("first")
    )
    return first_chunks.groupBy("first.doc_id").agg(
        F.collect_list("first.chunk").alias("originals")
    )


def _line_numbers(chunk: Column) -> Column:
    first = F.shiftright(chunk, _LINE_BITS)
    last = chunk.bitwiseAND(2**_LINE_BITS - 1)
    return F.sequence(first.cast("int"), last.cast("int"))


def _join_lines(lines: Column, line_numbers: Column) -> Column:
    return F.array_join(F.transform(line_numbers, lambda line_no: lines[line_no]), "\n")
