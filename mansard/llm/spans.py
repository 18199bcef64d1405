"""Column expressions for computing span offsets and replacing spans in text."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once even if used per array element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def total(values: Column) -> Column:
    """Return the sum of an integer array."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, value: acc + value)


def running_totals(values: Column) -> Column:
    """Return an integer array's inclusive prefix sums, using block sums to speed up long arrays."""

    def compute_prefix_sums(items: Column) -> Column:
        def scan_with_block_sums(block_sums: Column) -> Column:
            def prefix_sum_at(_: Column, index: Column) -> Column:
                block = (index / _BLOCK_SIZE).cast("int")
                block_prefix = F.slice(
                    items, block * _BLOCK_SIZE + 1, index % _BLOCK_SIZE + 1
                )
                return total(F.slice(block_sums, 1, block)) + total(block_prefix)

            return F.transform(items, prefix_sum_at)

        block_starts = F.sequence(F.lit(1), F.array_size(items) + 1, F.lit(_BLOCK_SIZE))
        return let(
            F.transform(
                block_starts, lambda start: total(F.slice(items, start, _BLOCK_SIZE))
            ),
            scan_with_block_sums,
        )

    return let(values, compute_prefix_sums)


def replace_spans(text: Column, spans: Column, replacement: str = "") -> Column:
    """Replace each span in ``text`` with ``replacement``.

    ``spans`` must be sorted and non-overlapping. Each is a half-open range
    ``[first_byte, end_byte)`` of zero-based byte offsets into the UTF-8 encoded text.
    """

    def extract_retained_segments(text_bytes: Column) -> Column:
        return F.zip_with(
            F.array_prepend(spans["end_byte"], 0),
            F.array_append(spans["first_byte"], F.length(text_bytes)),
            lambda start, end: F.substring(text_bytes, start + 1, end - start).cast(
                "string"
            ),
        )

    replaced = F.array_join(
        let(text.cast("binary"), extract_retained_segments), replacement
    )
    return F.when(F.array_size(spans) > 0, replaced).otherwise(text)
