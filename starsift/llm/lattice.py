"""SentencePiece lattice construction and subword sampling (Kudo, 2018).

A text is split into chunks wherever no piece spans two adjacent bytes, and each chunk is segmented
independently. Forward filtering therefore runs once per distinct chunk, while backward sampling
runs once per occurrence, with random draws that depend only on the row key and the byte position.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from starsift.llm import arrays
from starsift.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

SPACE_SYMBOL = "▁"
_RANDOM_BITS = 32
_ZIPF_OFFSET = 10


class Lattice(NamedTuple):
    """Lattice edges grouped by target node. Node 0 is the start node of every chunk."""

    final_nodes: np.ndarray
    first_edges: np.ndarray
    sources: np.ndarray
    lengths: np.ndarray
    piece_ids: np.ndarray
    # Backward sampling picks a node's first incoming edge whose threshold exceeds the random draw.
    thresholds: np.ndarray


class PieceModel:
    """A byte-fallback vocabulary, stored as a byte-level trie of pieces with log probabilities.

    Texts are not normalised, and a literal space symbol is encoded as byte pieces, so decoding is
    lossless. BPE models only rank their pieces, so their probabilities are derived from Zipf's law.
    """

    def __init__(self, model_proto: bytes):
        model = SentencePieceProcessor(model_proto=model_proto)
        self._byte_ids = np.int32(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if not all(model.is_byte(self._byte_ids.tolist())):
            raise ValueError("Lossless encoding needs a model with byte fallback")
        self._adds_space = model.encode("a", out_type=str)[0].startswith(SPACE_SYMBOL)

        ids = list(range(len(model)))
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = np.flatnonzero(
            ~np.any([check(ids) for check in special_checks], axis=0)
        ).tolist()
        piece_bytes = {
            i: model.id_to_piece(i).replace(SPACE_SYMBOL, " ").encode()
            for i in normal_ids
        }
        self._index(piece_bytes)
        piece_bytes |= {
            i: bytes([byte]) for byte, i in enumerate(self._byte_ids.tolist())
        }
        self._surfaces = pa.array(
            [piece_bytes.get(i, b"") for i in ids], pa.large_binary()
        )

        scores = np.array(model.get_score(normal_ids))
        if np.array_equal(scores, scores.round()):
            weights = 1 / (
                np.argsort(np.argsort(-scores, kind="stable")) + _ZIPF_OFFSET
            )
            scores = np.log(weights / weights.sum())
        self.log_probs = np.full(len(ids), scores.min())
        self.log_probs[normal_ids] = scores

    def sample(self, texts: pa.Array, seeds: np.ndarray, alpha: float) -> pa.ListArray:
        """Sample one segmentation per text, weighted by its probability to the power ``alpha``."""
        data, offsets = arrays.flatten_bytes(texts)
        if self._adds_space:
            non_empty = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][non_empty], ord(" "))
            offsets = offsets + arrays.lengths_to_offsets(non_empty)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._spanned.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = arrays.binary_array(data, boundaries).dictionary_encode()
        lattice = self._filter_forward(chunks.dictionary, alpha)

        n_chunks = np.diff(boundaries.searchsorted(offsets))
        base_seeds = (seeds - offsets[:-1].astype(np.uint64)).repeat(n_chunks)
        nodes = lattice.final_nodes[chunks.indices.to_numpy()]
        ends = boundaries[1:]
        piece_by_position = np.full(len(data), -1, np.int32)
        while len(nodes):
            draws = arrays.splitmix64(base_seeds + ends.view(np.uint64)) >> np.uint64(
                64 - _RANDOM_BITS
            )
            edges = _sample_edges(lattice, nodes, draws.view(np.int64))
            piece_by_position[ends - 1] = lattice.piece_ids[edges]
            active = np.flatnonzero(lattice.sources[edges])
            edges = edges[active]
            base_seeds = base_seeds[active]
            nodes = lattice.sources[edges]
            ends = ends[active] - lattice.lengths[edges]
        positions = np.flatnonzero(piece_by_position >= 0)
        return arrays.list_array(
            piece_by_position[positions], positions.searchsorted(offsets)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode lists of ids to bytes. Null lists, null ids and control ids produce no bytes."""
        data, piece_offsets = arrays.flatten_bytes(self._surfaces.take(ids.flatten()))
        offsets = arrays.lengths_to_offsets(
            pc.list_value_length(ids).fill_null(0).to_numpy()
        )
        texts = arrays.binary_array(data, piece_offsets[offsets])
        if not self._adds_space:
            return texts
        return pc.if_else(
            pc.starts_with(texts, " "), pc.binary_slice(texts, 1, len(data)), texts
        )

    def _index(self, piece_bytes: dict[int, bytes]) -> None:
        """Build the trie and record the byte pairs that occur within a piece or UTF-8 character."""
        children: dict[int, int] = {}
        piece_by_node = {}
        is_spanned = np.zeros((256, 256), bool)
        is_spanned[:, 0x80:0xC0] = True
        for piece_id, surface in piece_bytes.items():
            node = 0
            for byte in surface:
                node = children.setdefault(node << 8 | byte, len(children) + 1)
            piece_by_node[node] = piece_id
            for pair in pairwise(surface):
                is_spanned[pair] = True
        self._children, self._spanned = pd.Index(list(children)), is_spanned.ravel()
        self._piece_at = np.full(len(children) + 1, -1, np.int32)
        self._piece_at[list(piece_by_node)] = list(piece_by_node.values())

    def _edges(self, data: np.ndarray, remaining_bytes: np.ndarray) -> list[np.ndarray]:
        """Return the start, length and id of matching pieces, longest first, then fallback bytes."""
        is_char_start = np.append((data & 0xC0) != 0x80, True)
        char_index = np.cumsum(is_char_start, dtype=np.int32)
        has_piece = np.zeros(char_index[-1] + 1, bool)
        starts = np.flatnonzero(is_char_start[:-1]).astype(np.int32)
        nodes = np.zeros(len(starts), np.int64)
        length = 0
        edges = []
        while len(starts):
            nodes = self._children.get_indexer(nodes << 8 | data[starts + length]) + 1
            length += 1
            matches = np.flatnonzero(self._piece_at[nodes] >= 0)
            positions = starts[matches]
            start_chars = char_index[starts[matches]]
            edges.append(
                (
                    positions,
                    np.full(len(positions), length, np.int16),
                    self._piece_at[nodes[matches]],
                )
            )
            has_piece[
                start_chars[char_index[positions + length] == start_chars + 1]
            ] = True
            active = np.flatnonzero((nodes > 0) & (remaining_bytes[starts] > length))
            starts, nodes = starts[active], nodes[active]
        positions = np.flatnonzero(~has_piece[char_index[:-1]]).astype(np.int32)
        fallback = (
            positions,
            np.ones(len(positions), np.int16),
            self._byte_ids[data[positions]],
        )
        return [np.concatenate(column) for column in zip(*reversed(edges), fallback)]

    def _filter_forward(self, chunks: pa.Array, alpha: float) -> Lattice:
        data, offsets = arrays.flatten_bytes(chunks)
        sizes = np.diff(offsets)
        depth = arrays.concat_ranges(np.zeros_like(sizes), sizes)
        starts, lengths, piece_ids = self._edges(data, sizes.repeat(sizes) - depth)

        # Number the nodes by depth within their chunk, so each step is vectorised across all chunks.
        last_positions = starts + lengths - 1
        node_after = np.zeros(len(data), np.int64)
        reachable = np.flatnonzero(np.bincount(last_positions))
        node_after[reachable[arrays.stable_argsort(depth[reachable])]] = (
            np.arange(len(reachable)) + 1
        )
        node_before = np.where(depth == 0, 0, np.roll(node_after, 1)).astype(np.int32)
        targets = node_after[last_positions]
        order = arrays.stable_argsort(targets)
        sources = node_before[starts][order]
        lengths = lengths[order]
        piece_ids = piece_ids[order]
        in_degree = np.bincount(targets, minlength=1)
        first_edges = arrays.lengths_to_offsets(in_degree)

        log_weights = alpha * self.log_probs[piece_ids]
        log_totals = np.zeros(len(in_degree))
        for first, end in pairwise(
            arrays.lengths_to_offsets(np.bincount(depth[reachable])) + 1
        ):
            edges = slice(first_edges[first], first_edges[end])
            log_weights[edges] += log_totals[sources[edges]]
            group_starts = first_edges[first:end] - edges.start
            log_totals[first:end] = np.logaddexp.reduceat(
                log_weights[edges], group_starts
            )

        scaled_probs = (
            np.exp(log_weights - log_totals.repeat(in_degree)) * 2**_RANDOM_BITS
        )
        cumulative = arrays.lengths_to_offsets(scaled_probs.astype(np.int64))
        thresholds = cumulative[1:] - cumulative[first_edges[:-1]].repeat(in_degree)
        thresholds[first_edges[2:] - 1] = 2**_RANDOM_BITS
        final_nodes = node_after[offsets[1:] - 1]
        return Lattice(
            final_nodes, first_edges, sources, lengths, piece_ids, thresholds
        )


def _sample_edges(lattice: Lattice, nodes: np.ndarray, draws: np.ndarray) -> np.ndarray:
    edges = lattice.first_edges[nodes]
    pending = np.flatnonzero(draws >= lattice.thresholds[edges])
    while len(pending):
        edges[pending] += 1
        pending = pending[draws[pending] >= lattice.thresholds[edges[pending]]]
    return edges
