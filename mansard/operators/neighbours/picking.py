"""Executor-side search: find each query point's nearest candidates within a bundle of cells.

This module is pickled by value and sent to executors, so it must not import the rest of the
package.
"""

import math
import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Keep each block of the distance matrix small enough to fit in the CPU cache.
_DISTANCES_PER_BLOCK = 1 << 14

# A split that retains a larger fraction of candidates, as near a dense cluster, prunes too little.
_MAX_SPLIT_FRACTION = 0.8


class _Points(NamedTuple):
    """Query or candidate points: row indices, coordinates, days and, for queries, search radii."""

    row: np.ndarray
    place: np.ndarray
    day: np.ndarray
    reach: np.ndarray

    @property
    def size(self) -> int:
        return len(self.row)

    def take(self, indices: np.ndarray) -> "_Points":
        return _Points(*[values.take(indices, axis=-1) for values in self])


class Picker(NamedTuple):
    """Parameters and logic for nearest-neighbour search within a single cell."""

    k: int
    radius_m: float
    slack_m: float
    whole_metres: bool
    look_back_days: int | None
    sphere_diameter_m: float
    schema: pa.Schema

    def pick(self, queries: pa.Table, candidates: pa.Table) -> pa.Table:
        """Return each query with its ``neighbours`` among the candidates in its cell replica."""
        if not queries.num_rows:
            return self.schema.empty_table()
        neighbour_fields = list(self.schema.field("neighbours").type.value_type)
        payload_cols = [field.name for field in neighbour_fields[1:]]
        queries, queries_by_cell = self._by_cell(queries, then_by=[])
        candidates, candidates_by_cell = self._by_cell(candidates, then_by=payload_cols)
        query_points = self._points(queries)
        candidate_points = self._points(candidates)

        results = []
        for cell, indices in queries_by_cell.items():
            in_cell = candidate_points.take(candidates_by_cell.get(cell, indices[:0]))
            self._settle(
                query_points.take(indices),
                in_cell,
                np.full(len(indices), np.inf),
                results,
            )
        query_idx, counts, candidate_idx, distance = map(np.concatenate, zip(*results))

        payload = [
            candidates[name].take(candidate_idx).combine_chunks()
            for name in payload_cols
        ]
        neighbours = pa.ListArray.from_arrays(
            np.append(0, np.cumsum(counts)),
            pa.StructArray.from_arrays([distance, *payload], fields=neighbour_fields),
        )
        columns = [
            *queries.select(self.schema.names[:-1]).take(query_idx).columns,
            neighbours,
        ]
        return pa.table(columns, schema=self.schema)

    def _by_cell(
        self, table: pa.Table, then_by: list[str]
    ) -> tuple[pa.Table, dict[tuple, np.ndarray]]:
        """Return the sorted table and the row indices of each cell replica."""
        table = table.sort_by(
            [(name, "ascending") for name in ["_cell", "_copy", *then_by]]
        )
        cells = np.column_stack([table["_cell"], table["_copy"]])
        groups = zip(*np.unique(cells, axis=0, return_index=True, return_counts=True))
        return table, {
            tuple(cell): np.arange(start, start + size) for cell, start, size in groups
        }

    def _points(self, table: pa.Table) -> _Points:
        placeholder = np.zeros(table.num_rows, np.int8)
        return _Points(
            row=np.arange(table.num_rows),
            place=np.array([table[axis].to_numpy() for axis in "xyz"]),
            day=table["day"].to_numpy() if self.look_back_days else placeholder,
            reach=(
                table["_reach"].to_numpy()
                if "_reach" in table.column_names
                else placeholder
            ),
        )

    def _settle(
        self,
        queries: _Points,
        candidates: _Points,
        margins: np.ndarray,
        results: list[tuple],
    ) -> np.ndarray:
        """Append resolved matches to ``results`` and return the indices of unresolved queries.

        ``candidates`` must include all of the cell's candidates within each query's margin. Each
        query searches its own half first and falls back to all candidates only if unresolved.
        """
        pending = np.arange(queries.size)
        if queries.size * candidates.size > _DISTANCES_PER_BLOCK:
            pending_by_half = []
            for query_idx, half_idx, half_margins in self._halves(queries, candidates):
                if len(half_idx) <= _MAX_SPLIT_FRACTION * candidates.size:
                    subset = queries.take(query_idx)
                    bounds = np.minimum(margins, half_margins)[query_idx]
                    query_idx = query_idx[
                        self._settle(subset, candidates.take(half_idx), bounds, results)
                    ]
                pending_by_half.append(query_idx)
            pending = np.concatenate(pending_by_half)
            if self.look_back_days and len(pending):
                candidates = candidates.take(
                    np.flatnonzero(candidates.day < queries.day[pending].max())
                )

        is_resolved = np.zeros(queries.size, bool)
        block_size = _DISTANCES_PER_BLOCK // max(candidates.size, 1) + 1
        for start in range(0, len(pending), block_size):
            block = pending[start : start + block_size]
            is_resolved[block] = self._compare(
                queries.take(block), candidates, margins[block], results
            )
        return pending[~is_resolved[pending]]

    def _halves(
        self, queries: _Points, candidates: _Points
    ) -> list[tuple[np.ndarray, ...]]:
        """Split the candidates into halves that overlap by roughly the k-th neighbour distance.

        Returns, per half, its query indices, its candidate indices, and the distance from every
        query to its boundary.
        """
        coords = np.sort(candidates.place)
        middle = candidates.size // 2
        quarter = candidates.size // 4
        axis = np.argmax(coords[:, middle + quarter] - coords[:, middle - quarter])
        overlap = min(math.isqrt(2 * self.k * candidates.size), quarter)
        low, median, high = coords[axis, [middle - overlap, middle, middle + overlap]]
        low = low - self.slack_m
        high = high + self.slack_m
        query_pos = queries.place[axis]
        cand_pos = candidates.place[axis]
        return [
            (
                np.flatnonzero(query_pos < median),
                np.flatnonzero(cand_pos <= high),
                high - query_pos,
            ),
            (
                np.flatnonzero(query_pos >= median),
                np.flatnonzero(cand_pos >= low),
                query_pos - low,
            ),
        ]

    def _compare(
        self,
        queries: _Points,
        candidates: _Points,
        margins: np.ndarray,
        results: list[tuple],
    ) -> np.ndarray:
        """Compare all pairs, append resolved matches to ``results``, and return the resolved mask.

        A query is resolved if its search radius does not exceed its margin.
        """
        offsets = queries.place[:, :, None] - candidates.place[:, None, :]
        sq_dists = np.einsum("asm,asm->sm", offsets, offsets)
        if self.look_back_days:
            ages = queries.day[:, None] - candidates.day
            sq_dists += (
                (ages < 1) | (ages > self.look_back_days)
            ) * self.sphere_diameter_m**2

        radii = queries.reach
        if candidates.size >= self.k:
            kth_distance = np.sqrt(np.partition(sq_dists, self.k - 1)[:, self.k - 1])
            radii = np.minimum(radii, kth_distance + self.slack_m)
        is_resolved = radii <= margins
        query_idx, candidate_idx, distance = self._nearest(
            sq_dists, np.where(is_resolved, radii**2, -1)
        )
        counts = np.bincount(query_idx, minlength=queries.size)
        results.append(
            (
                queries.row[is_resolved],
                counts[is_resolved],
                candidates.row[candidate_idx],
                distance,
            )
        )
        return is_resolved

    def _nearest(
        self, sq_dists: np.ndarray, sq_radii: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the query index, candidate index and distance of each match, ordered by query."""
        diameter = self.sphere_diameter_m
        matches = np.flatnonzero(sq_dists <= sq_radii[:, None])
        distance = diameter * np.arcsin(np.sqrt(sq_dists.flat[matches]) / diameter)
        matches = matches[distance <= self.radius_m]
        distance = distance[distance <= self.radius_m]
        query_idx, candidate_idx = np.divmod(matches, sq_dists.shape[1])
        if not self.whole_metres:
            return query_idx, candidate_idx, distance

        # Candidates are already in tie-break order, which this stable sort preserves.
        distance = np.floor(distance + 0.5)
        rank = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
        top_k = np.lexsort((distance, query_idx))[rank < self.k]
        return query_idx[top_k], candidate_idx[top_k], distance[top_k]
