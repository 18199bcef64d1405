"""Compute word shingles for a batch of texts as 64-bit hashes."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from mansard.llm.kernels.arrays import sizes_to_offsets, concat_ranges
from mansard.llm.kernels.words import NON_SPACE, Words, split_words

# The increment and the two multipliers of the SplitMix64 generator.
HASH_STEP = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class ShingleSets(NamedTuple):
    """Flattened sets of shingle hashes. Set ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate the per-shingle ``values`` within each set, returning 0 for empty sets."""
        result = np.zeros(len(self.sizes), values.dtype)
        non_empty = self.sizes > 0
        result[non_empty] = ufunc.reduceat(values, self.offsets[:-1][non_empty])
        return result


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a fixed pseudorandom permutation of 64-bit integers."""
    values = (values ^ values >> 30) * _MULTIPLIERS[0]
    values = (values ^ values >> 27) * _MULTIPLIERS[1]
    return values ^ values >> 31


def hash_words(words: Words) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    encoded = words.values.dictionary_encode()
    hashes = map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_pylist())
    return np.fromiter(hashes, np.uint64, len(encoded.dictionary))[
        encoded.indices.to_numpy()
    ]


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return a hash of each n-gram of ``size`` consecutive words."""
    n_ngrams = max(len(hashes) - size + 1, 0)
    ngram_hashes = hashes[:n_ngrams].copy()
    for shift in range(1, size):
        ngram_hashes *= HASH_STEP
        ngram_hashes += hashes[shift : shift + n_ngrams]
    return ngram_hashes


def shingle_spans(
    hashes: np.ndarray, starts: np.ndarray, n_words: np.ndarray, size: int
) -> ShingleSets:
    """Return each span's shingle set. A non-empty span under ``size`` words is a single shingle."""
    counts = np.where(n_words >= size, n_words - size + 1, n_words > 0)
    offsets = sizes_to_offsets(counts)
    values = hash_ngrams(np.pad(hashes, (0, size)), size)[concat_ranges(starts, counts)]
    for i in np.flatnonzero(counts).tolist():
        span_values = values[offsets[i] : offsets[i + 1]]
        if n_words[i] < size:
            span_values[:] = hash_ngrams(
                hashes[starts[i] : starts[i] + n_words[i]], n_words[i]
            )
        span_values.sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return ShingleSets(values[unique_indices], np.searchsorted(unique_indices, offsets))


def shingle_texts(texts: pa.Array, size: int) -> ShingleSets:
    """Return the shingle set of each full text."""
    words = split_words(texts, NON_SPACE)
    return shingle_spans(hash_words(words), words.offsets[:-1], words.counts, size)


def exact_shingle_set(text: bytes, size: int) -> set[bytes]:
    """Return a text's shingles as byte strings rather than hashes."""
    words = text.lower().split()
    return set(
        map(b" ".join, zip(*(words[shift:] for shift in range(min(size, len(words))))))
    )
