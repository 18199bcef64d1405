"""MinHash and SuperMinHash signatures of shingle sets, with LSH banding."""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from mansard.llm.kernels.arrays import list_array, parent_indices, struct_array
from mansard.llm.kernels.shingles import HASH_STEP, ShingleSets, mix64, shingle_texts

_EMPTY_SLOT = np.iinfo(np.uint64).max
_LOW_BITS_MASK = np.uint64(0xFFFFFFFF)


class Banding(NamedTuple):
    """LSH parameters. Two sets are candidates if all ``rows`` slots of any band match."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, threshold: float, max_miss: float, max_slots: int) -> "Banding":
        """Return the most selective banding with a miss rate <= ``max_miss`` at ``threshold``."""
        for rows in range(max_slots, 0, -1):
            for bands in range(1, max_slots // rows + 1):
                if (banding := cls(bands, rows)).miss_rate(threshold) <= max_miss:
                    return banding
        raise ValueError(
            f"{max_slots} slots cannot reach that recall at similarity {threshold}"
        )

    def miss_rate(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity match in no band."""
        return math.pow(1 - similarity**self.rows, self.bands)


def _generate_seeds(count: int) -> np.ndarray:
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * HASH_STEP)


def min_hash(sets: ShingleSets, n_slots: int) -> np.ndarray:
    """Compute the MinHash signature of each set, using one permutation per slot."""
    hashes = mix64(sets.values)
    return np.column_stack(
        [
            sets.reduce(np.minimum, hashes * multiplier)
            for multiplier in _generate_seeds(n_slots) | 1
        ]
    )


def super_min_hash(sets: ShingleSets, n_slots: int) -> np.ndarray:
    """Compute SuperMinHash signatures (Ertl, 2017), vectorized over all sets.

    Each shingle permutes the slots and assigns the slot of rank ``j`` the candidate value ``j``
    plus a random fraction; each slot keeps its minimum. A shingle with a low value in one slot
    therefore has higher values in the others, which reduces the variance. Ranks are processed in
    ascending order, one Fisher-Yates step each. A set exits early once all its slots are filled,
    because no later candidate can be smaller.
    """
    signatures = np.full((len(sets.sizes), n_slots), _EMPTY_SLOT)
    slots = np.arange(n_slots, dtype=np.min_scalar_type(n_slots - 1))
    permutations = np.tile(slots, len(sets.values))
    shingles = sets.values
    set_ids = parent_indices(sets.offsets)
    perm_offsets = np.arange(len(shingles)) * n_slots
    is_active = sets.sizes > 0
    for rank, seed in enumerate(_generate_seeds(n_slots)):
        hashes = mix64(shingles + seed)
        swap_idx = (
            perm_offsets
            + rank
            + ((hashes >> 32) * np.uint64(n_slots - rank) >> 32).view(np.int64)
        )
        slot = permutations[swap_idx]
        permutations[swap_idx] = permutations[perm_offsets + rank]
        candidates = hashes & _LOW_BITS_MASK | np.uint64(rank << 32)
        np.minimum.at(signatures.reshape(-1), set_ids * n_slots + slot, candidates)
        is_active[is_active] = has_empty_slot = (
            signatures[is_active].max(axis=1) == _EMPTY_SLOT
        )
        if not has_empty_slot.any():
            break
        if not has_empty_slot.all():
            mask = is_active[set_ids]
            shingles = shingles[mask]
            set_ids = set_ids[mask]
            perm_offsets = perm_offsets[mask]
    return signatures


def _sketch_in_chunks(
    sketch: Callable[[ShingleSets, int], np.ndarray], sets: ShingleSets, n_slots: int
) -> np.ndarray:
    """Sketch shingles in bounded chunks and merge the signatures by element-wise minimum."""
    signatures = np.full((len(sets.sizes), n_slots), _EMPTY_SLOT)
    chunk_size = 1 << 17
    for start in range(0, len(sets.values), chunk_size):
        values = sets.values[start : start + chunk_size]
        chunk = ShingleSets(values, np.clip(sets.offsets - start, 0, len(values)))
        np.minimum(
            signatures,
            sketch(chunk, n_slots),
            out=signatures,
            where=chunk.sizes[:, None] > 0,
        )
    return signatures


def compute_signature_fields(
    sets: ShingleSets,
    banding: Banding,
    sketch: Callable[[ShingleSets, int], np.ndarray],
) -> dict[str, np.ndarray | pa.Array]:
    """Return each set's size, a 128-bit digest of its shingles, and one LSH bucket per band."""
    n_slots = banding.bands * banding.rows
    slot_hashes = mix64(
        _sketch_in_chunks(sketch, sets, n_slots) + _generate_seeds(n_slots)
    )
    buckets = slot_hashes.reshape(-1, banding.rows).sum(axis=1).view(np.int64)
    high, low = (
        sets.reduce(np.add, mix64(sets.values ^ seed)) for seed in _generate_seeds(2)
    )
    return {
        "n_shingles": sets.sizes,
        "digest_high": high.view(np.int64),
        "digest_low": low.view(np.int64),
        "buckets": list_array(buckets, np.arange(len(sets.offsets)) * banding.bands),
    }


def describe_texts(texts: pa.Array, shingle_words: int, banding: Banding) -> pa.Array:
    """Shingle each full text and apply :func:`compute_signature_fields` with SuperMinHash."""
    return struct_array(
        **compute_signature_fields(
            shingle_texts(texts, shingle_words), banding, super_min_hash
        )
    )
