"""Column expressions that find and replace text spans in near-linear time in the text length.

A span is a struct of zero-based code point offsets: ``start`` (inclusive) and ``end`` (exclusive).
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsift.functions.sharing import evaluate_once

_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"

Slicer = Callable[[Column, Column], Column]


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of a pattern as ``start, end, value`` structs."""

    def to_spans(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        strides = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        end_offsets = _prefix_scan(
            strides, lambda x, prev: x + F.coalesce(prev, F.lit(0))
        )
        return F.zip_with(
            values,
            F.when(F.size(values) > 0, end_offsets).otherwise(F.array()),
            lambda value, end: F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return evaluate_once(F.regexp_extract_all(text, F.lit(pattern), 0), to_spans)


def with_slicer(text: Column, func: Callable[[Slicer], Column]) -> Column:
    """Return ``func(slicer)``, where ``slicer(start, end)`` slices the text, clamped to its bounds.

    ``substring`` rescans a string from the start on every call. UTF-32 is fixed-width, so positions
    map directly to byte offsets.
    """

    def make_slicer(encoded: Column) -> Slicer:
        def slice_text(start: Column, end: Column) -> Column:
            start = F.greatest(start, F.lit(0))
            slice_bytes = F.substring(
                encoded, start * 4 + 1, F.greatest(end - start, F.lit(0)) * 4
            )
            # The decoder strips one leading BOM, so prepend one to preserve any in the text itself.
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), slice_bytes), "UTF-32")

        return slice_text

    return evaluate_once(
        F.encode(text, "UTF-32"), lambda encoded: func(make_slicer(encoded))
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column, Column], Column]
) -> Column:
    """Replace each span in the text with ``replacement(span, length)``.

    ``start`` must be the first field of the span struct. When spans overlap, each replaces only the
    ``length`` characters not covered by an earlier span, and fully covered spans are skipped.
    """

    def rewrite(sorted_spans: Column, max_ends: Column, slicer: Slicer) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            length = span["end"] - F.greatest(span["start"], prev_end)
            return F.when(
                length > 0,
                F.concat(slicer(prev_end, span["start"]), replacement(span, length)),
            )

        suffix = slicer(F.coalesce(F.array_max(max_ends), F.lit(0)), F.length(text))
        return F.concat(
            F.array_join(F.transform(sorted_spans, build_segment), ""), suffix
        )

    def replace_sorted(sorted_spans: Column) -> Column:
        return evaluate_once(
            _prefix_scan(sorted_spans["end"], F.greatest),
            lambda max_ends: with_slicer(
                text, lambda slicer: rewrite(sorted_spans, max_ends, slicer)
            ),
        )

    return evaluate_once(F.sort_array(spans), replace_sorted)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan by doubling the stride (Hillis and Steele, 1986)."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(acc, lambda x, index: combine(x, F.get(acc, index - stride)))

    last_step = F.log2(F.greatest(F.size(values), F.lit(1))).cast("int")
    return F.aggregate(F.sequence(F.lit(0), last_step), values, scan_step)
