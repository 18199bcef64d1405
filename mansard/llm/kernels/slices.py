"""Split batches by size, since kernels use many times more memory than their input text."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mansard.llm.kernels.arrays import run_starts

SLICE_BYTES = 1 << 19

# Fixed overhead added to each row's size, which caps the number of rows per slice.
_ROW_BYTES = 128


def _sizes(values: pa.Array) -> np.ndarray:
    if pa.types.is_struct(values.type):
        return sum(map(_sizes, values.flatten()))
    if pa.types.is_primitive(values.type):
        return np.zeros(len(values), np.int64)
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return pc.fill_null(length_fn(values), 0).to_numpy().astype(np.int64)


def iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``SLICE_BYTES``. Oversized values are never split."""
    starts = run_starts(np.cumsum(_sizes(values) + _ROW_BYTES) // SLICE_BYTES)
    for start, end in zip(starts, [*starts[1:], len(values)]):
        yield values[start:end]
