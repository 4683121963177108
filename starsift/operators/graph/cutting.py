"""Task-local removal of the highest-betweenness edges from small pieces or blocks of large pieces.

A *piece* is a connected component of the remaining graph. Cutting one piece never changes the
scores in another, so all pieces are processed in parallel. Each cut gets a *turn*, a sort key for
its position in a sequential run over the whole graph. That run always removes the highest-scoring
edge, so a cut's position depends on the lowest-scoring cut that led to it, then on the
lowest-scoring cut after that one, and so on. The turn lists these scores, negated, and ends with
the cut's own. Sorting turns lexicographically gives the sequential order, and equal turns belong
to the same round.

BFS is confined to a single block (see ``bridges``): each path between two of its vertices is
weighted by the product of their weights. A cut that does not disconnect its piece only changes the
scores in its own block.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from starsift.operators.graph.articulation import decompose_into_blocks
from starsift.operators.graph.blocks import Subgraph, label_components, index_endpoints
from starsift.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

TIE_TOLERANCE = 1e-9


def ties_with(score, top):
    """Return whether ``score`` is at least ``top``, within tolerance. Accepts arrays and columns."""
    return score >= top * (1 - TIE_TOLERANCE)


def score_to_sort_key(top):
    """Negate a score and round off its noisy low-order bits. Accepts scalars and columns."""
    scaled = top * (2.0**12 + 1)
    return (scaled - top) - scaled


def block_scores(
    block: np.ndarray,
    ends: np.ndarray,
    weights: np.ndarray,
    share: int = 0,
    shares: int = 1,
) -> np.ndarray:
    """Compute edge betweenness for complete blocks, or the partial sum for root shard ``share``."""
    ends, n_vertices = _split_shared_vertices(block, ends)
    vertex_weights = np.zeros(n_vertices)
    vertex_weights[ends] = weights
    return (
        Subgraph(*ends, n_vertices).total_credits(
            np.arange(share, n_vertices, shares), vertex_weights
        )
        / 2
    )


def iter_edge_removals(
    rows: pa.Table, patience: int | None, leaders: Sequence[float]
) -> Iterator[dict]:
    """Remove edges until none remain, yielding one schedule record per edge.

    If ``patience`` is set, stop once that many turns have decreased modularity. The remaining edges
    are reported as ``pending``, with the turn at which their piece would be cut next.
    """
    vertex_ids, src, dst = index_endpoints(rows)
    n_vertices = len(vertex_ids)
    alive = rows["alive"].to_numpy().copy()
    graph_edges = rows["graph_edges"].to_numpy()
    degree = np.zeros(n_vertices)
    degree[src], degree[dst] = rows["src_degree"], rows["dst_degree"]
    piece = label_components(src[alive], dst[alive], n_vertices)
    last_turn = dict(
        zip(piece[src].tolist(), map(tuple, rows["last_turn"].to_pylist()))
    )
    score_cache, drop_turns = _BetweennessCache(np.stack([src, dst]), n_vertices), []

    while alive.any():
        active = np.flatnonzero(alive)
        score, edge_piece = score_cache.update(alive), piece[src[active]]
        top = _resolve_top_scores(edge_piece, score, n_vertices, leaders)
        turns = {
            p: _next_turn_key(last_turn[p], top[p])
            for p in np.unique(edge_piece).tolist()
        }

        deferred_pieces = [
            p
            for p in turns
            if len(drop_turns) == patience and turns[p] > drop_turns[-1]
        ]
        pending = np.isin(edge_piece, deferred_pieces)
        removed = pending | ties_with(score, top[edge_piece])
        alive[active[removed]] = False
        new_piece = label_components(src[alive], dst[alive], n_vertices)
        n_split, gain = _compute_split_deltas(
            piece, new_piece, src, dst, degree, graph_edges
        )

        seen_pieces = set()
        for edge, p, is_pending in zip(
            active[removed], edge_piece[removed].tolist(), pending[removed].tolist()
        ):
            include_deltas = not is_pending and p not in seen_pieces
            seen_pieces.add(p)
            yield {
                "src": vertex_ids[src[edge]].as_py(),
                "dst": vertex_ids[dst[edge]].as_py(),
                "component": rows["component"][edge].as_py(),
                "turn": turns[p],
                "pending": is_pending,
                "score": score_cache.values[edge],
                "n_split": n_split[p] * include_deltas,
                "gain": gain[p] * include_deltas,
            }

        if patience:
            new_drop_turns = {
                turns[p] for p in turns.keys() - deferred_pieces if gain[p] < 0
            }
            drop_turns = sorted(new_drop_turns.union(drop_turns))[:patience]
        last_turn = {
            p: turns[piece[p]] for p in np.unique(new_piece[src[alive]]).tolist()
        }
        piece = new_piece


def propose_cuts(rows: pa.Table, leaders: Sequence[float]) -> pa.Table:
    """Propose cuts for each complete block until it disconnects or its piece must split earlier."""
    ends, weights = _endpoints_and_weights(rows)
    block, piece = (
        np.unique(rows[name], return_inverse=True)[1] for name in ("block", "piece")
    )
    ends, n_vertices = _split_shared_vertices(block, ends)
    min_cut_score = np.full(n_vertices, np.inf)
    floor = np.zeros(n_vertices)
    active, turns, proposals = np.arange(len(rows)), {}, []
    while len(active):
        edge_block = block[active]
        score = block_scores(edge_block, ends[:, active], weights[:, active])
        top = _resolve_top_scores(edge_block, score, n_vertices, leaders)
        turns |= {
            b: _next_turn_key(turns.get(b, ()), top[b])
            for b in np.unique(edge_block).tolist()
        }
        min_cut_score[edge_block] = np.minimum(min_cut_score, top)[edge_block]

        is_cut = ties_with(score, top[edge_block])
        cut, active = active[is_cut], active[~is_cut]
        crossing = cut[
            np.not_equal(*label_components(*ends[:, active], n_vertices)[ends[:, cut]])
        ]
        np.maximum.at(floor, piece[crossing], min_cut_score[block[crossing]])
        meets_floor = ties_with(min_cut_score[block[active]], floor[piece[active]])
        active = active[meets_floor & ~np.isin(block[active], block[crossing])]
        cut_turns = [turns[b] for b in block[cut]]
        is_last = ~np.isin(block[cut], block[active])
        proposals.append(
            _replace_columns(
                rows.take(cut), turn=cut_turns, score=score[is_cut], is_last=is_last
            )
        )
    return pa.concat_tables(proposals)


def advance_share(rows: pa.Table, leaders: Sequence[float]) -> pa.Table:
    """Remove a block's top-scoring edges, then rescore the rest from one shard of its BFS roots.

    Every shard (``share``) makes the same cut, but only the first emits it. Remaining edges have a
    null ``is_last``. They are omitted once the block disconnects or its top score falls below the
    ``floor`` of its piece.
    """
    share, shares, floor, turn = (
        rows[c][0].as_py() for c in ("share", "shares", "floor", "turn")
    )
    ends, weights = _endpoints_and_weights(rows)
    keep_mask = np.ones(len(rows), bool)
    cut_rows = rows.slice(0, 0)
    if not rows["score"].null_count:
        score = rows["score"].to_numpy()
        [top] = _resolve_top_scores(np.zeros(len(rows), np.int64), score, 1, leaders)
        keep_mask = ~ties_with(score, top)
        turn = _next_turn_key(turn, top)
        is_last = label_components(
            *ends[:, keep_mask], ends.max() + 1
        ).any() or not ties_with(top, floor)
        rows = _replace_columns(
            rows, turn=pa.array([turn]).take(np.zeros(len(rows), np.int64))
        )
        cut_rows = _replace_columns(rows, is_last=np.full(len(rows), is_last)).filter(
            ~keep_mask & (share == 0)
        )
        if is_last:
            return cut_rows
    block = np.zeros(keep_mask.sum(), np.int64)
    score = block_scores(
        block, ends[:, keep_mask], weights[:, keep_mask], share, shares
    )
    return pa.concat_tables(
        [cut_rows, _replace_columns(rows.filter(keep_mask), score=score)]
    )


class _BetweennessCache:
    """Edge betweenness scores, cached and updated incrementally between cuts."""

    def __init__(self, ends: np.ndarray, n_vertices: int):
        self.ends = ends
        self.mass = np.ones(n_vertices, np.int64)
        self.block = np.full(ends.shape[1], -1)
        self.weights = np.zeros_like(ends)
        self.values = np.zeros(ends.shape[1])

    def update(self, alive: np.ndarray) -> np.ndarray:
        """Return the active edges' scores, recomputing only blocks that lost an edge or weight."""
        active = np.flatnonzero(alive)
        block, _, weights = decompose_into_blocks(*self.ends[:, active], self.mass)
        block_lost_edge = np.isin(self.block[active], self.block[~alive])
        changed = block_lost_edge | (weights != self.weights[:, active]).any(axis=0)
        self.block[active], self.block[~alive], self.weights[:, active] = (
            block,
            -1,
            weights,
        )
        if len(stale := active[np.isin(block, block[changed])]):
            stale_inputs = (
                self.block[stale],
                self.ends[:, stale],
                self.weights[:, stale],
            )
            self.values[stale] = block_scores(*stale_inputs)
        return self.values[active]


def _endpoints_and_weights(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return np.stack(index_endpoints(rows)[1:]), np.stack(
        [rows["src_weight"], rows["dst_weight"]]
    )


def _split_shared_vertices(
    block: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, int]:
    """Duplicate shared vertices per block and return the reindexed endpoints and vertex count."""
    vertices, indices = np.unique(block * (ends.max() + 1) + ends, return_inverse=True)
    return indices.reshape(ends.shape), len(vertices)


def _replace_columns(rows: pa.Table, **columns) -> pa.Table:
    return pa.table(dict(zip(rows.column_names, rows.columns)) | columns, rows.schema)


def _resolve_top_scores(
    group_ids: np.ndarray, score: np.ndarray, n_groups: int, leaders: Sequence[float]
) -> np.ndarray:
    """Return each group's maximum score, rounded up to a value in ``leaders`` if the two tie.

    ``leaders`` holds the reference scores for ties and must be sorted in ascending order.
    """
    top = np.zeros(n_groups)
    np.maximum.at(top, group_ids, score)
    next_leader = np.append(leaders, np.inf)[np.searchsorted(leaders, top)]
    return np.where(ties_with(top, next_leader), next_leader, top)


def _next_turn_key(last_turn: Sequence[float], top: float) -> tuple:
    sort_key = float(score_to_sort_key(top))
    return (
        *(prev_key for prev_key in last_turn if ties_with(-sort_key, -prev_key)),
        sort_key,
    )


def _compute_split_deltas(
    piece, new_piece, src, dst, degree, graph_edges
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's number of added communities and change in ``4 * m^2 * modularity``."""
    n_vertices = len(piece)
    new_labels = np.unique(new_piece)
    gain = np.bincount(piece, degree, n_vertices).astype(np.int64) ** 2
    np.subtract.at(
        gain,
        piece[new_labels],
        np.bincount(new_piece, degree, n_vertices)[new_labels].astype(np.int64) ** 2,
    )
    is_crossing = (piece[src] == piece[dst]) & (new_piece[src] != new_piece[dst])
    np.subtract.at(gain, piece[src[is_crossing]], 4 * graph_edges[is_crossing])
    return np.bincount(piece[new_labels], minlength=n_vertices) - 1, gain
