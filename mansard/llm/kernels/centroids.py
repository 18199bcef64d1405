"""Character n-gram TF-IDF vectors, k-means clustering and nearest-centroid classification."""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mansard.llm.kernels.arrays import (
    list_array,
    sizes_to_offsets,
    parent_indices,
    run_starts,
    struct_array,
)
from mansard.llm.kernels.slices import iter_slices

FEATURE_BITS = 16
N_FEATURES = 1 << FEATURE_BITS

# A text's size class is the bit length of its letter count; class 0 means no letters.
N_SIZE_CLASSES = 33

_OTHER, _MARK, _LETTER = range(3)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_KMEANS_ITERATIONS = 10

# N-grams in very long texts are counted in chunks of this many characters.
_CHUNK_CHARS = 1 << 20


class SparseVectors(NamedTuple):
    """Sparse vectors in CSR layout. Vector ``i`` spans entries ``offsets[i]:offsets[i + 1]``."""

    features: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-entry ``values`` within each vector."""
        sums = np.zeros(len(self.offsets) - 1, values.dtype)
        non_empty = np.diff(self.offsets) > 0
        sums[non_empty] = np.add.reduceat(values, self.offsets[:-1][non_empty])
        return sums

    def dot(self, centroids: np.ndarray) -> np.ndarray:
        """Return the dot products with dense ``centroids``, one row per centroid."""
        return np.array(
            [self.sums(self.weights * row[self.features]) for row in centroids]
        )


def character_kinds() -> np.ndarray:
    """Build a lookup table classifying each code point as a letter, combining mark or other."""
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    prefixes = np.fromiter(categories, "S1")
    return np.select([prefixes == b"L", prefixes == b"M"], [_LETTER, _MARK]).astype(
        np.uint8
    )


def count_ngrams(
    texts: pa.Array, kinds: np.ndarray
) -> tuple[SparseVectors, np.ndarray]:
    """Return each text's hashed character 1- to 3-gram counts within words and its letter count."""
    lowered = pc.utf8_lower(pc.fill_null(texts, "")).to_pylist()
    codepoints = np.frombuffer(
        " ".join(["", *lowered, ""]).encode("utf-32-le"), np.uint32
    )
    bounds = sizes_to_offsets([len(text) + 1 for text in lowered])
    kind = kinds[codepoints]
    codepoints = codepoints * (kind != _OTHER)
    chunks = [
        _count_ngram_keys(
            codepoints,
            start + np.flatnonzero(kind[start : start + _CHUNK_CHARS]),
            bounds,
        )
        for start in range(0, len(codepoints), _CHUNK_CHARS)
    ]
    keys, counts = map(np.concatenate, zip(*chunks))
    if len(chunks) > 1:
        keys, inverse = np.unique(keys, return_inverse=True)
        counts = np.bincount(inverse, counts)
    offsets = np.searchsorted(
        keys >> FEATURE_BITS, np.arange(len(bounds), dtype=np.uint32)
    )
    n_letters = np.add.reduceat(kind == _LETTER, bounds[:-1], dtype=np.int64)
    return (
        SparseVectors((keys & (N_FEATURES - 1)).astype(np.intp), counts, offsets),
        n_letters,
    )


def _count_ngram_keys(
    codepoints: np.ndarray, positions: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count the n-grams around ``positions``, grouped by a packed (text index, feature) key."""
    base_keys = np.arange(len(bounds) - 1, dtype=np.uint32) << FEATURE_BITS
    text_keys = np.repeat(base_keys, np.diff(np.searchsorted(positions, bounds)))
    keys = np.empty((3, len(positions)), np.uint32)
    hashes = np.uint32(0)
    for row, shift in enumerate((0, -1, 1)):
        hashes = (
            (hashes ^ hashes >> 15) + codepoints[positions + shift]
        ) * _HASH_MULTIPLIER
        keys[row] = text_keys | hashes >> (32 - FEATURE_BITS)
    keys = np.sort(keys, axis=None)
    starts = run_starts(keys)
    return keys[starts], np.diff(starts, append=len(keys))


def document_frequencies(
    batches: Iterator[pa.RecordBatch], kinds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the document frequency of each feature within a partition."""
    counts = np.zeros(N_FEATURES, np.int64)
    for batch in batches:
        for texts in iter_slices(batch["text"]):
            counts += np.bincount(
                count_ngrams(texts, kinds)[0].features, minlength=N_FEATURES
            )
    yield pa.record_batch(
        {"feature": np.flatnonzero(counts), "n_texts": counts[counts > 0]}
    )


@dataclass(frozen=True)
class TfidfVectorizer:
    """Convert texts to L2-normalised n-gram TF-IDF vectors with sublinear term frequency."""

    kinds: np.ndarray
    idf: np.ndarray

    def vectors(self, texts: pa.Array) -> tuple[SparseVectors, np.ndarray]:
        """Return the TF-IDF vector and size class of each text."""
        counts, n_letters = count_ngrams(texts, self.kinds)
        weights = (1 + np.log(counts.weights, dtype=np.float32)) * self.idf[
            counts.features
        ]
        weights /= np.repeat(np.sqrt(counts.sums(weights**2)), np.diff(counts.offsets))
        return counts._replace(weights=weights), np.frexp(n_letters)[1]

    def __call__(self, texts: pa.Array) -> pa.Array:
        features, weights, offsets = self.vectors(texts)[0]
        return struct_array(
            features=list_array(features.astype(np.int32), offsets),
            weights=list_array(weights, offsets),
        )


def fit_spherical_kmeans(
    sample: pa.Table, max_centroids: int, min_texts: int
) -> pa.Table:
    """Fit spherical k-means for one language, seeded with the first vectors in ``rank`` order."""
    sample = sample.sort_by("rank")
    features, weights = (
        sample[name].combine_chunks() for name in ("features", "weights")
    )
    offsets = sizes_to_offsets(pc.list_value_length(features).to_numpy())
    vectors = SparseVectors(
        features.flatten().to_numpy(), weights.flatten().to_numpy(), offsets
    )
    n_centroids = max(1, min(max_centroids, len(sample) // min_texts))
    labels = np.minimum(np.arange(len(sample)), n_centroids)
    row_idx = parent_indices(offsets)
    for _ in range(_KMEANS_ITERATIONS):
        flat_idx = labels[row_idx] * N_FEATURES + vectors.features
        sums = np.bincount(flat_idx, vectors.weights, (n_centroids + 1) * N_FEATURES)
        sums = sums.reshape(-1, N_FEATURES)[:n_centroids].astype(np.float32)
        sums = sums[sums.any(axis=1)]
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        labels = vectors.dot(centroids).argmax(axis=0)
    return pa.table(
        {
            "lang": pa.repeat(sample["lang"][0], len(centroids)),
            "number": np.arange(len(centroids)),
            "centroid": list_array(
                centroids.ravel(), np.arange(len(centroids) + 1) * N_FEATURES
            ),
        }
    )


@dataclass(frozen=True)
class LanguageModel:
    """A nearest-centroid language classifier with cosine thresholds per centroid and size class."""

    vectorizer: TfidfVectorizer
    languages: list[str]
    centroids: np.ndarray
    floors: np.ndarray

    def __call__(self, texts: pa.Array) -> pa.Array:
        vectors, size_class = self.vectorizer.vectors(texts)
        nearest = np.zeros(len(texts), np.int64)
        cosine = np.zeros(len(texts))
        rejected = size_class == 0
        if self.languages:
            similarities = vectors.dot(self.centroids)
            nearest = similarities.argmax(axis=0)
            cosine[~rejected] = np.minimum(similarities.max(axis=0), 1)[~rejected]
            rejected |= cosine < self.floors[nearest, size_class]
        centroid = pa.array(nearest, mask=(size_class == 0) | (not self.languages))
        return struct_array(
            lang=pa.array(self.languages, pa.string()).take(centroid),
            cosine=cosine,
            rejected=rejected,
            centroid=centroid,
            size_class=size_class,
        )
