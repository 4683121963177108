"""Executor-side alternating least squares computations on a single bucket of ratings.

A bucket has one row per id. It sends one message to each bucket of the other entity kind, with the
factor vectors that bucket needs, ordered by id. The receiver concatenates messages in sender order,
so each rating finds its partner's vector at a fixed index (its *slot*) and no ids are shuffled.

A hot key has ratings in several buckets. Each bucket sends its partial sums of the key's normal
equations (its *share*) to all receivers, which add them up and solve the system.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starsift.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

IDS_PER_BATCH = 4_000
MESSAGE_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "sender": pa.int32(),
        "vectors": pa.binary(),
        "shares": pa.binary(),
    }
)
_FITTED_COLUMN_TYPES = {
    "n_ratings": pa.int64(),
    "factors": pa.list_(pa.float64()),
    "share": pa.binary(),
}


def pack_bucket(ratings: pa.Table) -> pa.Table:
    """Group ratings by id into ``slots``, ``stars`` and ``routes`` (buckets needing its vector)."""
    id_index = _dense_ranks(ratings["id"])
    partner_index = _dense_ranks(ratings["partner"])
    sender = ratings["partner_bucket"].to_numpy().astype(np.int64)
    slot = np.unique(sender << 32 | partner_index, return_inverse=True)[1]
    order = np.argsort(id_index << 32 | slot)
    routes = np.unique(id_index << 32 | sender)
    positions = np.arange(id_index.max() + 2, dtype=np.int32)
    offsets = id_index[order].searchsorted(positions)
    route_offsets = (routes >> 32).searchsorted(positions)
    ids = ratings.select(["bucket", "id", "hot_no"]).take(order[offsets[:-1]])
    packed_columns = {
        "place": positions[:-1],
        "slots": pa.ListArray.from_arrays(offsets, slot[order].astype(np.int32)),
        "stars": pa.ListArray.from_arrays(offsets, ratings["stars"].to_numpy()[order]),
        "routes": pa.ListArray.from_arrays(
            route_offsets, (routes % 2**32).astype(np.int32)
        ),
    }
    return pa.table(dict(zip(ids.column_names, ids.columns)) | packed_columns)


@dataclass(frozen=True)
class AlsSolver:
    """Per-bucket steps of an ALS fit. ``labels`` lists the bucket labels in ascending order."""

    rank: int
    reg: float
    labels: list[int]

    def start(self, bucket: pa.Table) -> pa.Table:
        """Build the outgoing messages from a bucket's initial ``factors``."""
        bucket = bucket.sort_by("place")
        vectors = pc.list_flatten(bucket["factors"]).to_numpy().reshape(-1, self.rank)
        return self._messages(bucket, vectors, np.empty(0, self._share))

    def step(self, bucket: pa.Table, incoming: pa.Table) -> pa.Table:
        """Solve a bucket's factors from its incoming messages and return the outgoing messages."""
        if not len(bucket):
            return MESSAGE_SCHEMA.empty_table()
        bucket = bucket.sort_by("place")
        return self._messages(bucket, *self._fit(bucket, incoming))

    def finish(self, bucket: pa.Table, incoming: pa.Table) -> pa.Table:
        """Return ``entity_id, n_ratings, factors``; hot keys have a partial ``share`` to merge."""
        schema = pa.schema(
            {"entity_id": bucket["entity_id"].type} | _FITTED_COLUMN_TYPES
        )
        if not len(bucket):
            return schema.empty_table()
        bucket = bucket.sort_by("place")
        (vectors, partials), partial_bytes = self._fit(bucket, incoming), [None] * len(
            bucket
        )
        for record in partials:
            partial_bytes[record["slot"]] = record.tobytes()
        factors = pa.ListArray.from_arrays(
            np.arange(len(bucket) + 1) * self.rank, vectors.ravel()
        )
        n_ratings = pc.list_value_length(bucket["slots"])
        return pa.table(
            [bucket["entity_id"], n_ratings, factors, partial_bytes], schema=schema
        )

    def merge(self, rows: pa.Table) -> pa.Table:
        """Merge a hot key's partial results from ``finish`` into a single model row."""
        partials = np.frombuffer(
            b"".join(sorted(rows["share"].to_pylist())), self._share
        )
        factors = _solve_gauss_jordan(partials["equations"].sum(axis=0)[:, :, None])
        merged = {
            "n_ratings": [pc.sum(rows["n_ratings"]).as_py()],
            "factors": factors.tolist(),
        }
        return pa.table(
            {name: rows[name][:1] for name in ("kind", "entity_id")} | merged
        )

    @property
    def _share(self) -> np.dtype:
        shape = self.rank, self.rank + 1
        return np.dtype(
            [("hot_no", np.int64), ("slot", np.int64), ("equations", float, shape)]
        )

    def _fit(
        self, bucket: pa.Table, incoming: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return vectors indexed by ``place``, and hot-key partial sums with it as ``slot``."""
        partner_vectors = self._received(incoming)
        vectors = []
        partials = []
        for batch in filter(len, bucket.to_batches(IDS_PER_BATCH)):
            equations = self._equations(batch, partner_vectors)
            vectors.append(_solve_gauss_jordan(equations))
            partials += [
                (
                    batch["hot_no"][row].as_py(),
                    batch["place"][row].as_py(),
                    equations[:, :, row],
                )
                for row in pc.indices_nonzero(batch["hot_no"].is_valid()).to_pylist()
            ]
        return np.concatenate(vectors), np.array(partials, self._share)

    def _equations(
        self, batch: pa.RecordBatch, partner_vectors: np.ndarray
    ) -> np.ndarray:
        """Build the normal equations as augmented matrices, indexed by row, column and id."""
        counts = batch["slots"].value_lengths().to_numpy()
        offsets = counts.cumsum() - counts
        slots = batch["slots"].flatten().to_numpy()
        values = [
            *partner_vectors.take(slots, axis=0).T.copy(),
            batch["stars"].flatten().to_numpy(),
        ]
        sums = np.empty((self.rank, self.rank + 1, len(batch)))
        for i, j in np.ndindex(sums.shape[:2]):
            sums[i, j] = (
                sums[j, i] if j < i else np.add.reduceat(values[i] * values[j], offsets)
            )
        sums[np.diag_indices(self.rank)] += self.reg * counts
        return sums

    def _messages(
        self, bucket: pa.Table, vectors: np.ndarray, partials: np.ndarray
    ) -> pa.Table:
        routes = bucket["routes"].combine_chunks()
        sender = bucket["bucket"][0].as_py()
        receivers = routes.flatten().to_numpy()
        row_indices = routes.value_parent_indices().to_numpy()
        order = np.argsort(receivers, kind="stable")
        messages = []
        indices_by_receiver = np.split(
            row_indices[order], receivers[order].searchsorted(self.labels[1:])
        )
        for label, indices in zip(self.labels, indices_by_receiver):
            if len(indices) or len(partials):
                remapped = partials.copy()
                hot_indices = partials["slot"]
                remapped["slot"] = np.where(
                    np.isin(hot_indices, indices), indices.searchsorted(hot_indices), -1
                )
                fields = (
                    label,
                    sender,
                    vectors.take(indices, axis=0).tobytes(),
                    remapped.tobytes(),
                )
                messages.append(dict(zip(MESSAGE_SCHEMA.names, fields)))
        return pa.Table.from_pylist(messages, MESSAGE_SCHEMA)

    def _received(self, incoming: pa.Table) -> np.ndarray:
        """Decode incoming messages into partner vectors indexed by slot, solving any hot keys."""
        messages = incoming.sort_by("sender").to_pylist()
        vector_chunks = [
            np.frombuffer(message["vectors"]).reshape(-1, self.rank)
            for message in messages
        ]
        partial_chunks = [
            np.frombuffer(message["shares"], self._share) for message in messages
        ]
        offsets = np.repeat(
            np.cumsum([0, *map(len, vector_chunks[:-1])]), [*map(len, partial_chunks)]
        )
        vectors = np.concatenate(vector_chunks)
        partials = np.concatenate(partial_chunks)
        hot_keys, key_index = np.unique(partials["hot_no"], return_inverse=True)
        totals = np.zeros((len(hot_keys), self.rank, self.rank + 1))
        has_slot = partials["slot"] >= 0
        np.add.at(totals, key_index, partials["equations"])
        vectors[(offsets + partials["slot"])[has_slot]] = _solve_gauss_jordan(
            totals.transpose(1, 2, 0)
        )[key_index[has_slot]]
        return vectors


def _dense_ranks(ids: pa.ChunkedArray) -> np.ndarray:
    return pc.index_in(ids, pc.unique(ids).sort()).to_numpy().astype(np.int64)


def _solve_gauss_jordan(equations: np.ndarray) -> np.ndarray:
    """Solve each id's system by Gauss-Jordan. Positive definite matrices need no pivoting."""
    for row in range(len(equations)):
        pivot_row = equations[row] / equations[row, row]
        equations = equations - equations[:, row, None] * pivot_row
        equations[row] = pivot_row
    return np.ascontiguousarray(equations[:, -1].T)
