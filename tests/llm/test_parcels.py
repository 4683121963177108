"""Test that packed payloads round-trip and their size is nearly independent of the route count."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm import parcels

LONGS = st.integers(-(2**63), 2**63 - 1)


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), LONGS | st.integers(0, 300), LONGS)))
def test_entries_round_trip_by_route(entries):
    packed = pa.table(parcels.pack_payloads(*np.int64(entries).reshape(-1, 3).T))
    routes = packed["route"].to_pylist()
    assert routes == sorted({route for route, *_ in entries})
    for i, route in enumerate(routes):
        expected = [entry[1:] for entry in entries if entry[0] == route]
        assert list(zip(*parcels.unpack_payloads(packed.slice(i, 1)))) == expected
    assert sorted(zip(*parcels.unpack_payloads(packed))) == sorted(
        entry[1:] for entry in entries
    )


def test_packed_size_is_nearly_independent_of_route_count():
    rng = np.random.default_rng(0)
    doc_ids = np.arange(10**12, 10**12 + 1_000).repeat(300)
    values = rng.integers(2**63, size=len(doc_ids))
    few_routes_bytes, many_routes_bytes = (
        parcels.pack_payloads(values % n, doc_ids, values).nbytes for n in (48, 2_000)
    )
    assert (
        few_routes_bytes
        < many_routes_bytes
        < 1.05 * few_routes_bytes
        < 10 * len(values)
    )
