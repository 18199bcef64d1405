"""Extract paragraphs and excerpts (which may span paragraphs) for passage-level comparison."""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from mansard.llm.kernels.arrays import (
    flatten_bytes,
    list_array,
    parent_indices,
    concat_ranges,
    struct_array,
)
from mansard.llm.kernels.shingles import hash_ngrams, mix64, shingle_spans, hash_words
from mansard.llm.kernels.signatures import Banding, compute_signature_fields, min_hash
from mansard.llm.kernels.words import NON_SPACE, Words, split_words


def _group_spans_by_text(
    words: Words, starts: np.ndarray, sizes: np.ndarray | int, **fields
) -> pa.Array:
    """Convert word spans to byte ranges and group them into one list per text."""
    spans = struct_array(
        first_byte=words.starts[starts].astype(np.int32),
        end_byte=words.ends[starts + sizes - 1].astype(np.int32),
        **fields,
    )
    return list_array(spans, np.searchsorted(starts, words.offsets))


def paragraphs(
    texts: pa.Array, min_words: int, shingle_words: int, banding: Banding
) -> pa.Array:
    """Return each text's lines of at least ``min_words`` words, with banded MinHash signatures."""
    words, (data, bounds) = split_words(texts, NON_SPACE), flatten_bytes(texts)
    positions = words.starts + bounds[parent_indices(words.offsets)]
    breaks = np.union1d(
        words.offsets, np.searchsorted(positions, np.flatnonzero(data == 0x0A))
    )
    is_long = np.diff(breaks) >= min_words
    starts = breaks[:-1][is_long]
    sizes = np.diff(breaks)[is_long]
    sets = shingle_spans(hash_words(words), starts, sizes, shingle_words)
    return _group_spans_by_text(
        words, starts, sizes, **compute_signature_fields(sets, banding, min_hash)
    )


def excerpts(texts: pa.Array, min_words: int, excerpt_words: int) -> pa.Array:
    """Select the minimum-hash ``excerpt_words``-gram in each ``min_words`` window (winnowing).

    Identical windows select the same excerpt regardless of position. Adjacent windows usually
    select the same occurrence, which is emitted only once.
    """
    words = split_words(texts, NON_SPACE)
    ngrams_per_window = min_words - excerpt_words + 1
    digests = hash_ngrams(hash_words(words), excerpt_words)
    window_starts = concat_ranges(
        words.offsets[:-1], np.maximum(words.counts - min_words + 1, 0)
    )
    is_selected = np.zeros(len(digests), bool)
    if len(window_starts):
        windows = sliding_window_view(mix64(digests), ngrams_per_window)
        is_selected[window_starts + windows.argmin(axis=1)[window_starts]] = True
    starts = np.flatnonzero(is_selected)
    return _group_spans_by_text(
        words, starts, excerpt_words, digest=digests[starts].view(np.int64)
    )
