"""Exact Jaccard comparisons within candidate tiles, and prefix filtering to prune candidates."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import cache
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from mansard.llm.kernels.arrays import (
    list_array,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    struct_array,
)
from mansard.llm.kernels.shingles import exact_shingle_set, shingle_texts
from mansard.llm.kernels.slices import iter_slices

_LINK_RESULT_SCHEMA = pa.schema(
    {
        "room": pa.int64(),
        "node": pa.int64(),
        "root": pa.int64(),
        "hubs": pa.list_(pa.int64()),
    }
)


class TileMember(NamedTuple):
    """A text in a tile. Members with the same ``joined_to`` are already in the same cluster."""

    room: int
    first_block: int
    second_block: int
    block: int
    node: int
    joined_to: int
    hubs: list[int]
    buckets: list[int]
    text: bytes


class _UnionFind:
    """Disjoint sets over ``range(size)``. Each root stores its members as a bitmask."""

    def __init__(self, size: int):
        self._parents = list(range(size))
        self._members = [1 << idx for idx in range(size)]

    def find(self, idx: int) -> int:
        while (parent := self._parents[idx]) != idx:
            self._parents[idx] = self._parents[parent]
            idx = parent
        return idx

    def unite(self, left: int, right: int) -> None:
        left, right = self.find(left), self.find(right)
        self._parents[left] = right
        self._members[right] |= self._members[left]

    def members(self, idx: int) -> int:
        return self._members[self.find(idx)]


def cluster_tile_members(
    members: Sequence[TileMember], shingle_words: int, threshold: Fraction
) -> list[int]:
    """Cluster similar members that share a bucket, labelling each with its cluster's minimum node.

    Members already in the same cluster are not compared, so near-duplicates cost about one
    comparison each. In a two-block tile, only cross-block pairs are compared.
    """

    @cache
    def get_shingles(idx: int) -> set[bytes]:
        return exact_shingle_set(members[idx].text, shingle_words)

    def is_similar(left: set[bytes], right: set[bytes]) -> bool:
        intersection_size = len(left & right)
        union_size = len(left) + len(right) - intersection_size
        return (
            intersection_size * threshold.denominator
            >= union_size * threshold.numerator
        )

    clusters = _UnionFind(len(members))
    representatives = {}
    bucket_masks = defaultdict(int)
    block_masks = defaultdict(int)
    for idx, member in enumerate(members):
        clusters.unite(idx, representatives.setdefault(member.joined_to, idx))
        candidate_mask = 0
        for bucket in member.buckets:
            candidate_mask |= bucket_masks[bucket]
            bucket_masks[bucket] |= 1 << idx
        if member.first_block != member.second_block:
            candidate_mask &= ~block_masks[member.block]
            block_masks[member.block] |= 1 << idx
        while candidate_mask := candidate_mask & ~clusters.members(idx):
            candidate_idx = (candidate_mask & -candidate_mask).bit_length() - 1
            candidate_mask ^= 1 << candidate_idx
            if is_similar(get_shingles(idx), get_shingles(candidate_idx)):
                clusters.unite(idx, candidate_idx)
    min_node_by_root: dict[int, int] = {}
    for idx in sorted(range(len(members)), key=lambda idx: members[idx].node):
        min_node_by_root.setdefault(clusters.find(idx), members[idx].node)
    return [min_node_by_root[clusters.find(idx)] for idx in range(len(members))]


def link_tiles(
    batches: Iterator[pa.RecordBatch], shingle_words: int, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield the cluster root and ``hubs`` for tile members. Input must be sorted by tile."""

    def link_tile(tile: list[TileMember]) -> set[tuple]:
        assignments = list(
            zip(tile, cluster_tile_members(tile, shingle_words, threshold))
        )
        hubs_by_root = defaultdict(set)
        for member, root in assignments:
            hubs_by_root[root].update({member.node}.intersection(member.hubs))
        return {
            (member.room, member.joined_to, root, tuple(hubs_by_root[root]))
            for member, root in assignments
            if hubs_by_root[root] or root != member.joined_to
        }

    members = (
        TileMember(**row)
        for batch in batches
        for rows in iter_slices(batch.to_struct_array())
        for row in rows.to_pylist()
    )
    tiles = groupby(
        members, lambda member: (member.room, member.first_block, member.second_block)
    )
    for rows in batched(
        (row for _, tile in tiles for row in link_tile(list(tile))), 4096
    ):
        yield pa.record_batch(
            [list(column) for column in zip(*rows)], schema=_LINK_RESULT_SCHEMA
        )


def recurring_shingles(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    """For each slice, yield the shingles found in multiple texts and their document frequencies."""
    for batch in batches:
        for texts in iter_slices(batch["text"]):
            hashes = shingle_texts(texts, shingle_words).values.view(np.int64)
            shingles, counts = np.unique(hashes, return_counts=True)
            yield pa.record_batch(
                {"shingle": shingles[counts > 1], "n_texts": counts[counts > 1]}
            )


class ShinglePrefixFilter:
    """Select enough of each text's rarest shingles that any two similar texts must share one.

    ``common_shingles`` is sorted by ascending frequency; unlisted shingles are treated as rarer.
    ``max_partner`` is an upper bound on a similar text's shingle count, given that the selected
    shingle is the rarest one the two texts share.
    """

    def __init__(
        self, common_shingles: np.ndarray, shingle_words: int, threshold: Fraction
    ):
        self._common = pd.Index(common_shingles)
        self._shingle_words = shingle_words
        self._threshold = threshold

    def __call__(self, texts: pa.Array) -> pa.Array:
        numerator, denominator = self._threshold.as_integer_ratio()
        sets = shingle_texts(texts, self._shingle_words)
        hashes = sets.values.view(np.int64)
        row_idx = parent_indices(sets.offsets)
        sizes = sets.sizes
        rarest_first = hashes[np.lexsort((self._common.get_indexer(hashes), row_idx))]
        min_overlap = -(-sizes * numerator // denominator)
        prefix_sizes = np.minimum(sizes - min_overlap + 1, sizes)
        positions = concat_ranges(sets.offsets[:-1], prefix_sizes)
        max_overlap = sets.offsets[row_idx[positions] + 1] - positions
        prefixes = struct_array(
            bucket=rarest_first[positions],
            n_shingles=sizes[row_idx[positions]],
            max_partner=max_overlap * (numerator + denominator) // numerator
            - sizes[row_idx[positions]],
        )
        return list_array(prefixes, sizes_to_offsets(prefix_sizes))
