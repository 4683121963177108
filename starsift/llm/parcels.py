"""Pack ``doc_id, value`` entries into one payload row per destination to reduce shuffle size.

A payload lists its entries by document, with ids delta-encoded as varints. Each entry therefore
takes about nine bytes, no matter how many destinations a document's entries are spread across.
"""

import numpy as np
import pyarrow as pa

from starsift.llm import arrays
from starsift.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

PAYLOAD_SCHEMA = "route int, steps binary, values binary"
# Each varint byte holds seven bits, least significant first. The high bit is the continuation flag.
_DIGIT_BITS, _MORE = 7, 0x80
_VARINT_THRESHOLDS = np.uint64(
    [1 << bits for bits in range(_DIGIT_BITS, 64, _DIGIT_BITS)]
)


def pack_payloads(
    routes: np.ndarray, doc_ids: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    """Pack 64-bit ``values`` into one ``PAYLOAD_SCHEMA`` row per route.

    Ascending ``doc_ids`` compress best.
    """
    order = arrays.stable_argsort(routes)
    routes = routes[order]
    ids = doc_ids[order].view(np.uint64)
    offsets = arrays.run_offsets(routes)
    run_starts = offsets[:-1]
    deltas = np.diff(ids, prepend=np.uint64(0))
    deltas[run_starts] = ids[run_starts]
    encoded, byte_offsets = _encode_varints(deltas)
    return pa.record_batch(
        {
            "route": routes[run_starts].astype(np.int32),
            "steps": arrays.binary_array(encoded, byte_offsets[offsets]),
            "values": arrays.binary_array(values[order], offsets),
        }
    )


def unpack_payloads(payloads: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the document ids and values of all entries as signed integers."""
    values, byte_offsets = arrays.flatten_bytes(payloads["values"].combine_chunks())
    offsets = byte_offsets // 8
    deltas = _decode_varints(
        arrays.flatten_bytes(payloads["steps"].combine_chunks())[0]
    )
    doc_ids = np.cumsum(deltas)
    doc_ids -= (doc_ids[offsets[:-1]] - deltas[offsets[:-1]]).repeat(np.diff(offsets))
    return doc_ids.view(np.int64), values.view(np.int64)


def _encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    offsets = arrays.lengths_to_offsets(
        _VARINT_THRESHOLDS.searchsorted(values, side="right") + 1
    )
    encoded = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        encoded[positions] = values
        pending = np.flatnonzero(values >= _MORE)
        encoded[positions[pending]] |= _MORE
        values = values[pending] >> _DIGIT_BITS
        positions = positions[pending] + 1
    return encoded, offsets


def _decode_varints(encoded: np.ndarray) -> np.ndarray:
    positions = np.flatnonzero(encoded < _MORE)
    values = encoded[positions].astype(np.uint64)
    pending = np.flatnonzero(encoded[positions - 1] >= _MORE)
    while len(pending):
        positions[pending] -= 1
        values[pending] = (
            values[pending] << _DIGIT_BITS | encoded[positions[pending]] - _MORE
        )
        pending = pending[encoded[positions[pending] - 1] >= _MORE]
    return values
