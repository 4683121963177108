"""Per-task bitmap kernels that mine small branches and count support (Eclat; Zaki, 2000)."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache, reduce
from itertools import groupby, islice, pairwise
from operator import and_, itemgetter

import pyarrow as pa

from starsift.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

SETS_PER_BATCH = 20_000


def mine_branches(
    batches: Iterator[pa.RecordBatch], supports: Sequence[int], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield ``chunk, items, support`` for frequent itemsets extending a prefix by 2 or more items.

    Input rows contain the chunk, prefix, basket, item and weight, and must be sorted by branch.
    """
    rows = (row for batch in batches for row in zip(*map(_values, batch.columns)))
    itemsets = (
        (chunk, items, support)
        for (chunk, *prefix), branch in groupby(rows, key=lambda row: row[:-3])
        for items, support in _iter_frequent_extensions(
            tuple(prefix), *_build_item_bitmaps(branch), supports[chunk]
        )
    )
    while output_rows := list(islice(itemsets, SETS_PER_BATCH)):
        yield pa.record_batch(list(zip(*output_rows)), schema=schema)


def count_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield ``set_no, support`` for each itemset contained in at least one basket of its tile.

    Input must be sorted by tile, with basket rows (those with a weight) before itemset rows.
    """
    rows = (row for batch in batches for row in _iter_tile_rows(batch))
    counts = (
        row
        for _, tile in groupby(rows, key=itemgetter(0, 1, 2))
        for row in _count_tile_supports(tile)
    )
    while output_rows := list(islice(counts, SETS_PER_BATCH)):
        yield pa.record_batch(list(zip(*output_rows)), names=["set_no", "support"])


def _values(column: pa.Array) -> list:
    """Convert a column to a list, using a faster NumPy path for non-null strings and integers."""
    if column.null_count or not (
        column.type == pa.string() or pa.types.is_integer(column.type)
    ):
        return column.to_pylist()
    return column.to_numpy(zero_copy_only=False).tolist()


def _iter_tile_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    col_names = "root", "band", "page", "set_no", "weight"
    columns = (batch[name].fill_null(0).to_numpy().tolist() for name in col_names)
    items, offsets = (
        a.to_numpy().tolist() for a in (batch["rest"].values, batch["rest"].offsets)
    )
    return zip(*columns, (items[start:end] for start, end in pairwise(offsets)))


def _count_tile_supports(tile: Iterable[tuple]) -> Iterator[tuple[int, int]]:
    weights = []
    baskets_by_item = defaultdict(list)
    count_support = None
    get_bitmap = cache(lambda item: _build_bitmap(baskets_by_item[item], len(weights)))
    for _, _, _, set_no, weight, items in tile:
        if weight:
            for item in items:
                baskets_by_item[item].append(len(weights))
            weights.append(weight)
        elif weights and (intersection := reduce(and_, map(get_bitmap, items))):
            count_support = count_support or _make_support_counter(weights)
            yield set_no, count_support(intersection)


def _build_item_bitmaps(
    branch: Iterable[tuple],
) -> tuple[list[tuple], Callable[[int], int]]:
    """Return ``(item, basket bitmap)`` pairs, rarest first, and a function that counts support."""
    basket_indices = {}
    baskets_by_item = defaultdict(list)
    for *_, basket, item, weight in branch:
        baskets_by_item[item].append(
            basket_indices.setdefault((basket, weight), len(basket_indices))
        )
    rarest_first = sorted(baskets_by_item.items(), key=lambda entry: len(entry[1]))
    item_bitmaps = [
        (item, _build_bitmap(baskets, len(basket_indices)))
        for item, baskets in rarest_first
    ]
    return item_bitmaps, _make_support_counter([weight for _, weight in basket_indices])


def _build_bitmap(basket_indices: Iterable[int], n_baskets: int) -> int:
    bits = bytearray(n_baskets // 8 + 1)
    for index in basket_indices:
        bits[index // 8] |= 1 << (index % 8)
    return int.from_bytes(bits, "little")


def _make_support_counter(weights: list[int]) -> Callable[[int], int]:
    """Return a function that sums the weights of the baskets in a bitmap."""
    if max(weights) == 1:
        return int.bit_count
    # Bit plane k marks the baskets whose weight has bit k set.
    bit_planes = [
        _build_bitmap(
            (index for index, weight in enumerate(weights) if weight >> bit & 1),
            len(weights),
        )
        for bit in range(max(weights).bit_length())
    ]

    def count_support(bitmap: int) -> int:
        return sum(
            (bitmap & plane).bit_count() << bit for bit, plane in enumerate(bit_planes)
        )

    return count_support


def _iter_frequent_extensions(
    prefix: tuple,
    item_bitmaps: list[tuple],
    count_support: Callable[[int], int],
    min_support: int,
) -> Iterator[tuple]:
    for index, (item, bitmap) in enumerate(item_bitmaps):
        extensions = []
        for other_item, other_bitmap in item_bitmaps[index + 1 :]:
            intersection = bitmap & other_bitmap
            if (support := count_support(intersection)) >= min_support:
                extensions.append((other_item, intersection))
                yield (*prefix, item, other_item), support
        if len(extensions) > 1:
            yield from _iter_frequent_extensions(
                (*prefix, item), extensions, count_support, min_support
            )
