"""Cached tokenization with a ``tokenizers`` file, much cheaper than encoding every text in full.

Words repeat throughout a corpus. Texts are split into segments at boundaries where the tokenizer
also splits, and each Python worker calls the tokenizer only for segments missing from its cache.
"""

import os
import string
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from starsift.llm.arrays import (
    binary_array,
    flatten_bytes,
    lengths_to_offsets,
    splitmix64,
)
from starsift.llm.workers import per_worker
from starsift.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

MEMO_SLOTS = 1 << 20
# Encoding needs roughly 40 times the block size in working memory.
ENCODER_BLOCK_BYTES = 512 << 10
_KEY_BYTES, _VALUE_IDS = 24, 12
_PARTS_PER_STRING = 256
# In UTF-8, all non-ASCII whitespace starts with one of these bytes.
_WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_PROBE_TEXT = " It's one  of the\n 12 345 Élan \t, e.g. the  end . \n\n New York:\nU.S. example.com!  "


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file in the ``TOKENIZER_DIR`` directory."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def make_encoder_factory(spark: SparkSession, path: str) -> Callable[[], "Encoder"]:
    """Return a getter for the per-worker encoder built from the ``tokenizers`` file at ``path``."""
    return per_worker(spark, Encoder, Path(path).read_text(encoding="utf-8"))


class Encoder:
    """Caching encoder with the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    Falls back to encoding whole texts if a probe text shows that the tokenizer does not split at
    word and punctuation boundaries.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.dtype = np.dtype(
            "<u2" if self._tokenizer.get_vocab_size() <= 2**16 else "<u4"
        )
        self._memo = _TokenCache(self.dtype)

        added_tokens = self._tokenizer.get_added_tokens_decoder()
        added_bytes = "".join(token.content for token in added_tokens.values()).encode()
        added_lead_bytes = bytes(
            token.content.encode()[0] for token in added_tokens.values()
        )
        self._separator = min(added_tokens, default=None)
        self._is_mark = _byte_lookup_table(b" \n,.!?;:") & ~_byte_lookup_table(
            added_bytes
        )
        self._is_letter = _byte_lookup_table(string.ascii_letters.encode())
        self._is_visible = _byte_lookup_table(range(33, 127))
        self._opens_word = _byte_lookup_table(range(33, 256)) & ~_byte_lookup_table(
            _WHITESPACE_LEAD_BYTES + added_lead_bytes
        )
        if not np.array_equal(
            self.encode(pa.array([_PROBE_TEXT]))[0], self._ask([_PROBE_TEXT])[0]
        ):
            self._is_mark[:], self._separator, self._memo = (
                False,
                None,
                _TokenCache(self.dtype),
            )

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and offsets, appending ``end_id`` to each text. Nulls count as empty."""
        data, offsets = flatten_bytes(texts)
        boundaries = self._cuts(data, offsets)
        segments = binary_array(data, boundaries).dictionary_encode()
        segment_tokens, positions = self._memo.resolve(
            segments.dictionary, self._ask_together
        )
        packed, segment_offsets = flatten_bytes(
            segment_tokens.take(positions[segments.indices.to_numpy()])
        )
        ids = packed.view(self.dtype)
        id_offsets = (
            segment_offsets[np.searchsorted(boundaries, offsets)] // self.dtype.itemsize
        )
        if end_id is None:
            return ids, id_offsets
        return np.insert(ids, id_offsets[1:], end_id), id_offsets + np.arange(
            len(id_offsets)
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of the segment boundaries.

        Texts are split before a word's leading space, between a word and punctuation, and after a
        single newline.
        """
        positions = np.flatnonzero(self._is_mark.take(data[1:-1])) + 1
        delimiter = data[positions]
        prev_byte = data[positions - 1]
        precedes_word = self._opens_word[data[positions + 1]]
        is_space = delimiter == ord(" ")
        is_newline = delimiter == ord("\n")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[positions] = np.where(
            is_space, precedes_word, self._is_letter[prev_byte]
        )
        is_boundary[
            positions[is_newline & precedes_word & self._is_visible[prev_byte]] + 1
        ] = True
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _ask(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        id_lists = [encoding.ids for encoding in encodings]
        return np.fromiter(chain(*id_lists), self.dtype), lengths_to_offsets(
            list(map(len, id_lists))
        )

    def _ask_together(self, segments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize like ``_ask``, but join segments with a special token to encode fewer strings."""
        if self._separator is None or not segments:
            return self._ask(segments)
        separator = self._tokenizer.id_to_token(self._separator)
        starts = range(0, len(segments), _PARTS_PER_STRING)
        strings = (
            separator.join(segments[start : start + _PARTS_PER_STRING]) + separator
            for start in starts
        )
        ids = np.concatenate([self._ask([joined])[0] for joined in strings])
        ends = np.flatnonzero(ids == self._separator)
        if len(ends) != len(segments):
            return self._ask(segments)
        return np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))


class _TokenCache:
    """Fixed-size cache of token ids for short segments, keyed by their exact bytes.

    The cache is direct-mapped: each segment hashes to one slot and evicts its previous entry.
    """

    def __init__(self, dtype: np.dtype):
        self._keys = np.zeros((MEMO_SLOTS, _KEY_BYTES // 8), np.uint64)
        self._values = np.zeros((MEMO_SLOTS, _VALUE_IDS), dtype)

    def resolve(
        self, segments: pa.Array, tokenize: Callable
    ) -> tuple[pa.Array, np.ndarray]:
        """Return the packed ids of distinct segments, unordered, and each segment's index into them."""
        keys, key_fits = _to_padded_rows(*flatten_bytes(segments), _KEY_BYTES)
        keys = keys.view(np.uint64)
        slots = splitmix64(keys[:, 0] + splitmix64(keys[:, 1] + splitmix64(keys[:, 2])))
        slots = (slots % np.uint64(MEMO_SLOTS)).astype(np.intp)
        is_hit = key_fits & (self._keys.take(slots, axis=0) == keys).all(axis=1)
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)
        cached = _from_padded_rows(self._values.take(slots[hits], axis=0))

        computed = tokenize(
            segments.take(misses).cast(pa.string()).to_numpy(False).tolist()
        )
        values, value_fits = _to_padded_rows(*computed, _VALUE_IDS)
        cacheable = np.flatnonzero(value_fits & key_fits[misses])
        target_slots, first_indices = np.unique(
            slots[misses[cacheable]], return_index=True
        )
        self._keys[target_slots] = keys[misses[cacheable[first_indices]]]
        self._values[target_slots] = values[cacheable[first_indices]]

        positions = np.empty(len(segments), np.int32)
        positions[np.append(hits, misses)] = np.arange(len(segments))
        return (
            pa.concat_arrays([binary_array(*cached), binary_array(*computed)]),
            positions,
        )


def _to_padded_rows(
    values: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each range as a zero-padded row ending in its length, and a mask of those that fit."""
    lengths = np.diff(offsets)
    padded = np.append(values, np.zeros(width, values.dtype))
    rows = sliding_window_view(padded, width)[offsets[:-1]]
    rows *= np.tri(width + 1, width, -1, values.dtype).take(
        lengths, axis=0, mode="clip"
    )
    rows[:, -1] = np.minimum(lengths, width)
    return rows, lengths < width


def _from_padded_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    lengths = rows[:, -1]
    return rows[
        np.tri(rows.shape[1], k=-1, dtype=bool).take(lengths, axis=0)
    ], lengths_to_offsets(lengths)


def _byte_lookup_table(byte_values) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))
