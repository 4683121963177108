"""Executor-side search for words at edit distance 1 in sorted word lists.

Each query is compared with its list in order using the edit-distance recurrence, computing one
dynamic programming (DP) row per letter of the candidate word. A candidate reuses the row for the
prefix it shares with the previous word. Once every cell in a row exceeds one edit, all words with
that prefix are pruned.

Only the diagonal and its two neighbours can stay within one edit, and larger distances can be
capped. A row is therefore three cells with values from 0 to 2, and the recurrence fits in a small
transition table. A task's queries advance in lockstep, each with its own cursor.
"""

from collections.abc import Iterator
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np

from starsift.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_offsets,
)
from starsift.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Approximate total number of query letters scanned per batch.
WAVE_LETTERS = 100_000
_DISTANCE_CAP = 2
_DP_ROWS = list(product(range(_DISTANCE_CAP + 1), repeat=3))
_FIRST_ROW = _DP_ROWS.index((_DISTANCE_CAP, 0, 1))
_DEAD_ROW = _DP_ROWS.index((_DISTANCE_CAP,) * 3)


def _next_dp_row(prev_row: tuple[int, ...], matches: tuple[int, ...]) -> int:
    """Return the next DP row's index, given whether the new letter matches the query in each cell."""
    row = [_DISTANCE_CAP]
    for diagonal, up, is_match in zip(
        prev_row, (*prev_row[1:], _DISTANCE_CAP), matches
    ):
        row.append(min(diagonal + 1 - is_match, up + 1, row[-1] + 1, _DISTANCE_CAP))
    return _DP_ROWS.index(tuple(row[1:]))


_DP_CELLS = np.array(_DP_ROWS)
_NEXT_ROW = np.uint8(
    [[_next_dp_row(row, m) for m in product((0, 1), repeat=3)] for row in _DP_ROWS]
)


class _FrontCodedWords(NamedTuple):
    """Front-coded words, with one entry per letter after the prefix shared with the previous word.

    ``depth`` is the letter's position in its word, and ``skip`` is the first entry past all words
    with the prefix ending at that letter.
    """

    letter: np.ndarray
    depth: np.ndarray
    skip: np.ndarray
    word: np.ndarray
    ends_word: np.ndarray
    offsets: np.ndarray


def find_near_pairs(
    letters: np.ndarray,
    offsets: np.ndarray,
    list_offsets: np.ndarray,
    queries: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of ``(query, word, is_appended)`` for words one edit from a query in its list.

    ``is_appended`` marks words that equal the query plus one trailing letter. ``offsets`` splits
    ``letters`` into words, and ``list_offsets`` splits the words into lists. The words of a list
    must be distinct, sorted, non-empty and at least as long as its queries.
    """
    encoded = _front_encode(letters, offsets, list_offsets)
    lengths = np.diff(offsets)
    list_ids = offsets_to_parent_indices(list_offsets)
    for start, stop in pairwise(
        run_offsets(np.cumsum(lengths[queries]) // WAVE_LETTERS)
    ):
        batch = queries[start:stop]
        bounds = (
            encoded.offsets[list_offsets[list_ids[batch]]],
            encoded.offsets[list_offsets[list_ids[batch] + 1]],
        )
        query_letters = letters[concat_ranges(offsets[batch], lengths[batch])]
        query_idx, word, prev_row, row = _scan(
            encoded, query_letters, lengths[batch], *bounds
        )
        length_diff = lengths[word] - lengths[batch[query_idx]]
        is_near = (length_diff <= 1) & (
            _DP_CELLS[row, 1 - np.minimum(length_diff, 1)] == 1
        )
        is_appended = (length_diff == 1) & (_DP_CELLS[prev_row, 1] == 0)
        yield batch[query_idx[is_near]], word[is_near], is_appended[is_near]


def _front_encode(
    letters: np.ndarray, offsets: np.ndarray, list_offsets: np.ndarray
) -> _FrontCodedWords:
    lengths = np.diff(offsets)
    word = offsets_to_parent_indices(offsets)
    depth = np.arange(len(letters)) - offsets[word]
    prev_lengths = np.append(0, lengths[:-1])
    prev_lengths[list_offsets[:-1]] = 0
    matches_prev = (depth < prev_lengths[word]) & (
        letters == letters[np.arange(len(letters)) - prev_lengths[word]]
    )
    lcp = np.minimum.reduceat(
        np.where(matches_prev, lengths[word], depth), offsets[:-1]
    )
    in_suffix = depth >= lcp[word]
    word = word[in_suffix]
    depth = depth[in_suffix]
    starts = lengths_to_offsets(lengths - lcp)

    # A prefix's range ends at the first word whose longest common prefix (LCP) with its predecessor
    # is shorter. Ranges at the same depth never overlap, so the n-th start pairs with the n-th end.
    next_lcp = np.append(lcp[1:], 0)
    end_depths = concat_ranges(next_lcp, lengths - next_lcp)
    ends = starts[1:].repeat(lengths - next_lcp)
    skip = np.empty(len(depth), np.int64)
    skip[np.argsort(depth, kind="stable")] = ends[np.argsort(end_depths, kind="stable")]
    return _FrontCodedWords(
        letters[in_suffix], depth, skip, word, depth == lengths[word] - 1, starts
    )


def _scan(
    encoded: _FrontCodedWords,
    query_letters: np.ndarray,
    lengths: np.ndarray,
    cursor: np.ndarray,
    end: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return the query index, word index and last two DP rows for each word scanned to its end."""
    padded_offsets = lengths_to_offsets(lengths + 4)
    padded = np.full(
        padded_offsets[-1], np.iinfo(query_letters.dtype).max, query_letters.dtype
    )
    padded[concat_ranges(padded_offsets[:-1] + 1, lengths)] = query_letters
    rows = np.full(padded_offsets[-1], _FIRST_ROW, np.uint8)
    base, candidates = padded_offsets[:-1], []
    while len(cursor):
        pos, letter = base + encoded.depth[cursor], encoded.letter[cursor]
        left, middle, right = (
            (padded[shift:][pos] == letter).view(np.uint8) for shift in range(3)
        )
        prev_row = rows[pos]
        rows[1:][pos] = row = _NEXT_ROW[prev_row, 4 * left + 2 * middle + right]
        can_match = row != _DEAD_ROW
        completed = np.flatnonzero(can_match & encoded.ends_word[cursor])
        if len(completed):
            candidates.append(
                (
                    base[completed],
                    encoded.word[cursor[completed]],
                    prev_row[completed],
                    row[completed],
                )
            )
        cursor = np.where(can_match, cursor + 1, encoded.skip[cursor])
        if not (active := cursor < end).all():
            cursor = cursor[active]
            base = base[active]
            end = end[active]
    bases, *rest = map(np.concatenate, zip(*candidates))
    return padded_offsets.searchsorted(bases), *rest
