"""Distributed nearest-neighbour search over a tree of grid cells, traversed with joins.

Candidates with the same keys start in one root cell. If it is crowded (over capacity), it is split
into cubes twice as wide as the search radius. These are subdivided until every cell is within
capacity or holds only co-located points. Rows are assigned to cells in one pass: a join per level
against its few crowded cells routes them to the next level, followed by one join with the leaves.

Each query point (seeker) is first sent to its own cell, where a task finds its nearest candidates.
That result is final unless the cell boundary is closer than those candidates. Cells are large, so
at any candidate density most queries are shuffled once and need no merge.

The remaining queries traverse the tree to every cell within ``_reach``, the search radius they
needed in their own cell. Tasks search each of those cells, and Spark merges the results per query.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from mansard.functions.geo import EARTH_RADIUS_M
from mansard.functions.numbers import is_not_true
from mansard.operators.neighbours.picking import Picker
from mansard.operators.neighbours.time_windows import UnboundedWindow, LookbackWindow
from mansard.operators.ordering import cumulative_frame, unbounded_frame
from mansard.operators.skew import lookup_join
from mansard.session import get_parallelism
from mansard.sources.scratch import materialize, get_write_metrics

AXES = ("x", "y", "z")

_INDEX_COLUMNS = [f"_i{axis}" for axis in AXES]

# Subdivisions per axis of a crowded cell, unless its candidates are co-located (within _SPOT_M).
_DIVISIONS = 4
_SPOT_M = 0.25
_MAX_LEVELS = 32

# Sentinel cell ID for queries that cannot be resolved in their own cell. It has no candidates.
_NO_CELL = -1

# Upper bound on the floating-point error in a distance.
_ROUNDING_TOLERANCE_M = 1e-7

# Cells up to this size are not worth splitting just to balance load across tasks.
_SMALL_CELL = 2048

_ROWS_PER_BUNDLE = 50_000
_BUNDLES_PER_TASK = 16


def _length(component_sql: str) -> Column:
    """Return a vector's Euclidean norm, given a SQL template for its component along ``{a}``."""
    components = [component_sql.format(a=axis) for axis in AXES]
    return F.expr(f"sqrt({' + '.join(f'({expr}) * ({expr})' for expr in components)})")


def _assign_cells(df: DataFrame, size: Column | float) -> DataFrame:
    """Add ``_size`` and the grid indices of the cell of that size containing each row."""
    indices = {
        index: F.expr(f"floor({axis} / _size)")
        for index, axis in zip(_INDEX_COLUMNS, AXES)
    }
    return df.withColumn("_size", F.lit(size)).withColumns(indices)


def _distance_to_cell_boundary() -> Column:
    """Return a row's distance to the nearest boundary of its cell, negative if it lies outside."""
    size = F.col("_size")
    offsets = [
        F.col(axis) - F.col(index) * size for index, axis in zip(_INDEX_COLUMNS, AXES)
    ]
    distance = F.least(*offsets, *[size - offset for offset in offsets])
    return F.when(size < math.inf, distance).otherwise(math.inf)


class _CellTree(NamedTuple):
    """Spatial index holding cell summaries and crowded cells per level, and all leaf cells."""

    levels: list[DataFrame]
    crowded: list[DataFrame]
    leaves: DataFrame


@dataclass(frozen=True)
class NeighbourSearch:
    """Finds the ``k`` nearest candidates within ``radius_m`` that match a query point on ``keys``.

    Ties are handled in one of two ways. With ``whole_metres``, distances are rounded and ties are
    broken by the candidate's other columns, ascending. Otherwise, candidates up to ``tie_m``
    farther than the k-th are also returned. ``cell_capacity`` affects performance only.
    """

    k: int
    radius_m: float
    tie_m: float = 0.0
    whole_metres: bool = False
    keys: Sequence[str] = ()
    when: UnboundedWindow | LookbackWindow = UnboundedWindow()
    cell_capacity: int = 32_768

    def run(
        self, queries: DataFrame, candidates: DataFrame, stored: DataFrame | None = None
    ) -> DataFrame:
        """Return one row per distinct query that has matches, with a ``neighbours`` array.

        Both inputs need ``x``, ``y`` and ``z``. Each neighbour holds the great-circle
        ``distance_m`` followed by the candidate's other columns, sorted nearest first. A query is
        compared with every candidate at a shared location, so the caller should drop those that
        can never be selected.

        Both inputs are materialized first. If they only select from one materialized table and the
        queries have no duplicates, pass that table as ``stored`` to read from it instead.
        """
        if stored is None:
            queries = materialize(queries.distinct())
            stored = candidates = materialize(candidates)
        rows_per_task = get_write_metrics(stored).n_rows // get_parallelism(
            candidates.sparkSession
        )
        capacity = min(self.cell_capacity, max(rows_per_task, _SMALL_CELL))
        return replace(self, cell_capacity=capacity)._search(queries, candidates)

    def _search(self, queries: DataFrame, candidates: DataFrame) -> DataFrame:
        non_key_cols = [name for name in candidates.columns if name not in self.keys]
        points = self.when.candidates(candidates)
        tree = self._build_tree(points)
        indexed = self._placed(points, tree).select("_cell", "_margin", *non_key_cols)
        is_pending = F.col("_reach").isNotNull()
        results = materialize(
            self._stay_home(queries, tree, indexed), unsure=is_pending
        )
        if get_write_metrics(results).counts["unsure"]:
            cross_cell = self._walk(
                results.where(is_pending).drop("neighbours"), tree.levels, indexed
            )
            results = results.where(~is_pending).unionByName(
                cross_cell, allowMissingColumns=True
            )
        return results.where(F.array_size("neighbours") > 0).select(
            *queries.columns, "neighbours"
        )

    @property
    def _cell_keys(self) -> list[str]:
        return [*self.keys, "_epoch", "_size", *_INDEX_COLUMNS]

    @property
    def _full_reach(self) -> float:
        return self.radius_m + _ROUNDING_TOLERANCE_M

    @property
    def _slack(self) -> float:
        """Maximum distance beyond the k-th neighbour at which a candidate can still be returned."""
        return (1.0 if self.whole_metres else self.tie_m) + 2 * _ROUNDING_TOLERANCE_M

    def _cell_size(self, level: int) -> float:
        return 2.0 * self.radius_m / _DIVISIONS ** (level - 1) if level else math.inf

    def _tie_limit(self) -> Column:
        """Return the maximum distance at which a candidate ties with the current k-th neighbour."""
        kth_distance = F.get("neighbours", self.k - 1)["distance_m"]
        return kth_distance + (0.5 if self.whole_metres else self.tie_m)

    def _winners(self) -> Column:
        if self.whole_metres:
            return F.slice("neighbours", 1, self.k)
        return F.filter(
            "neighbours", lambda x: is_not_true(x["distance_m"] > self._tie_limit())
        )

    def _build_tree(self, points: DataFrame) -> _CellTree:
        """Build the spatial index by subdividing candidate cells until none is crowded."""
        levels, crowded = [], []
        while True:
            assigned = _assign_cells(points, self._cell_size(len(levels)))
            summaries = assigned.groupBy(*self._cell_keys).agg(
                F.count("*").alias("_n"),
                *[
                    F.expr(f"{agg}({a}) AS _{agg}_{a}")
                    for a in AXES
                    for agg in ("min", "max")
                ],
                *self.when.cell_summary(),
            )
            is_splittable = _length("_max_{a} - _min_{a}") > _SPOT_M
            labels = {
                "_cell": F.monotonically_increasing_id() * _MAX_LEVELS + len(levels),
                "_crowded": (F.col("_n") > self.cell_capacity) & is_splittable,
            }
            levels.append(
                materialize(summaries.withColumns(labels), crowded=F.col("_crowded"))
            )
            if not get_write_metrics(levels[-1]).counts["crowded"]:
                break
            child_size = F.lit(self._cell_size(len(levels))).alias("_part_size")
            cells_to_split = (
                levels[-1].where("_crowded").select(*self._cell_keys, child_size)
            )
            crowded.append(materialize(cells_to_split))
            remaining = lookup_join(
                assigned, crowded[-1], self._cell_keys, store=len(levels) > 1
            )
            points = remaining.select(*points.columns)
        leaves = reduce(DataFrame.unionByName, levels).where("NOT _crowded")
        return _CellTree(
            levels, crowded, materialize(leaves.select(*self._cell_keys, "_cell", "_n"))
        )

    def _placed(self, df: DataFrame, tree: _CellTree) -> DataFrame:
        """Add each row's leaf ``_cell`` and its count ``_n`` (null if empty), plus ``_margin``."""
        df = _assign_cells(df, self._cell_size(0))
        for cells in tree.crowded:
            df = lookup_join(df, cells, self._cell_keys, "left")
            df = _assign_cells(df, F.coalesce("_part_size", "_size")).drop("_part_size")
        assigned = lookup_join(df, tree.leaves, self._cell_keys, "left", store=False)
        return assigned.withColumn("_margin", _distance_to_cell_boundary())

    def _stay_home(
        self, queries: DataFrame, tree: _CellTree, candidates: DataFrame
    ) -> DataFrame:
        """Find ``neighbours`` in each query's own cell; set ``_reach`` if it extends outside."""
        # An empty cell cannot resolve a query, and an oversized leaf needs its shards merged. Such
        # queries get no candidates and a zero margin here, so they keep the full search radius.
        is_searchable = F.col("_n") <= self.cell_capacity
        cell_cols = [
            F.when(is_searchable, F.col(name)).otherwise(default).alias(name)
            for name, default in {"_margin": 0.0, "_cell": _NO_CELL, "_n": 1}.items()
        ]
        cell_queries = self._placed(self.when.seekers(queries), tree).select(
            *queries.columns, F.lit(self._full_reach).alias("_reach"), *cell_cols
        )
        radius = F.least("_reach", self._tie_limit() + _ROUNDING_TOLERANCE_M)
        return (
            self._pick(cell_queries, candidates)
            .withColumn("neighbours", F.sort_array("neighbours"))
            .select(
                *queries.columns,
                F.when(is_not_true(radius <= F.col("_margin")), radius).alias("_reach"),
                self._winners().alias("neighbours"),
            )
        )

    def _walk(
        self, queries: DataFrame, levels: list[DataFrame], candidates: DataFrame
    ) -> DataFrame:
        """Traverse the tree to find each query's ``neighbours`` in all cells within ``_reach``."""
        query_cols = queries.drop("_reach").columns
        # Sorting by query is fastest when the first column alone distinguishes the queries.
        query_keys = ["_seeker", *query_cols]
        frontier = self.when.seekers(
            queries.withColumn("_seeker", F.xxhash64(*query_cols))
        )
        cell_cols, visits = ["_margin", "_cell", "_n"], []
        visit_cols = [*frontier.columns, *_INDEX_COLUMNS, *cell_cols, "_crowded"]
        bbox_distance = _length("greatest(_min_{a} - {a}, {a} - _max_{a}, 0d)")
        in_radius = F.col("_gap") <= F.col("_reach")
        for level, cells in enumerate(levels):
            nearby_cells = (
                lookup_join(
                    self._cells_in_reach(frontier, level), cells, self._cell_keys
                )
                .withColumns(
                    {"_gap": bbox_distance, "_certain": self.when.certain_count()}
                )
                .where(in_radius & (F.col("_certain") > 0))
                .withColumn("_margin", _distance_to_cell_boundary())
            )
            # Tightening the radius costs a shuffle, so only do it when it spans several cells.
            if level:
                is_wide = F.col("_reach") > self._cell_size(level) / 2
                pruned = self._narrowed(nearby_cells.where(is_wide), query_keys).where(
                    in_radius
                )
                nearby_cells = nearby_cells.where(~is_wide).unionByName(pruned)
            visits.append(
                materialize(nearby_cells.select(*visit_cols), crowded=F.col("_crowded"))
            )
            if not get_write_metrics(visits[-1]).counts["crowded"]:
                break
            frontier = visits[-1].where("_crowded").drop(*cell_cols, "_crowded")

        cell_queries = reduce(DataFrame.unionByName, visits).where("NOT _crowded")
        return (
            self._pick(
                cell_queries.select(*query_keys, "_reach", *cell_cols), candidates
            )
            .where(F.array_size("neighbours") > 0)
            .groupBy(*query_keys)
            .agg(
                F.sort_array(F.flatten(F.collect_list("neighbours"))).alias(
                    "neighbours"
                )
            )
            .withColumn("neighbours", self._winners())
        )

    def _cells_in_reach(self, queries: DataFrame, level: int) -> DataFrame:
        """Explode each query to one row per child cell that overlaps its search radius."""
        size = self._cell_size(level)
        if not level:
            return _assign_cells(queries, size)
        for index, axis in zip(_INDEX_COLUMNS, AXES):
            bounds = [f"floor(({axis} {sign} _reach) / {size!r}d)" for sign in "-+"]
            if level > 1:
                first = f"{index} * {_DIVISIONS}"
                bounds = [
                    f"least(greatest({b}, {first}), {first} + {_DIVISIONS - 1})"
                    for b in bounds
                ]
            queries = queries.withColumn(
                index, F.expr(f"explode(sequence({', '.join(bounds)}))")
            )
        return queries.withColumn("_size", F.lit(size))

    def _narrowed(self, nearby_cells: DataFrame, query_keys: list[str]) -> DataFrame:
        """Cap ``_reach`` at the far corner of the nearest cells known to total ``k`` candidates."""
        window = Window.partitionBy(*query_keys).orderBy("_far")
        counted = nearby_cells.withColumn(
            "_far", _length("greatest({a} - _min_{a}, _max_{a} - {a})")
        ).withColumn("_held", F.sum("_certain").over(cumulative_frame(window)))
        covering_radius = F.when(F.col("_held") >= self.k, F.col("_far"))
        bound = F.min(covering_radius).over(unbounded_frame(window)) + self._slack
        return counted.withColumn("_reach", F.least("_reach", bound)).drop(
            "_far", "_held"
        )

    def _pick(self, queries: DataFrame, candidates: DataFrame) -> DataFrame:
        """Add each query's ``neighbours`` within ``_reach`` from its assigned cell's candidates.

        Candidates deeper inside a cell than any query's radius extends are pruned before the
        shuffle. To handle skew, a cell with many queries is replicated and its queries are salted
        across the replicas. A cell with too many co-located candidates is sharded, and each query
        is sent to every shard. The shards of all replicas are then hashed into bundles, which
        balances task load with few UDF calls.
        """
        cell_stats = materialize(
            queries.groupBy("_cell").agg(
                F.ceil(F.count("*") / self.cell_capacity).alias("_copies"),
                F.ceil(F.max("_n") / self.cell_capacity).alias("_shards"),
                F.expr("max(_margin + _reach) AS _depth"),
                F.expr("count(*) AS _n_arrivals"),
                F.expr("max(_n) AS _n_members"),
            )
        )
        (n_rows,) = cell_stats.selectExpr(
            "sum(_n_arrivals * _shards + _n_members * _copies)"
        ).first()
        n_tasks = get_parallelism(queries.sparkSession)
        n_bundles = max(n_tasks * _BUNDLES_PER_TASK, (n_rows or 0) // _ROWS_PER_BUNDLE)

        def group_by_bundle(
            df: DataFrame, columns: list[str], replica: Column, shard: Column
        ):
            replicated = (
                lookup_join(df, cell_stats, ["_cell"], store=False)
                .where("_margin <= _depth")
                .withColumns({"_copy": replica, "_shard": shard})
                .withColumn("_copy", F.expr("_copy * _shards + _shard"))
            )
            bundle = F.pmod(F.xxhash64("_cell", "_copy"), F.lit(n_bundles)).alias(
                "_bundle"
            )
            # Both sides share lineage, so re-alias the columns to avoid ambiguity in the cogroup.
            aliased_cols = [
                F.col(name).alias(name) for name in [*columns, "_cell", "_copy"]
            ]
            return replicated.select(*aliased_cols, bundle).groupBy("_bundle")

        query_data = queries.drop("_cell", "_n")
        candidate_data = candidates.drop("_cell", "_margin")
        payload = candidate_data.drop(*AXES).schema
        neighbour_type = StructType([StructField("distance_m", DoubleType()), *payload])
        schema = StructType(
            [*query_data.schema, StructField("neighbours", ArrayType(neighbour_type))]
        ).toNullable()
        picker = Picker(
            k=self.k,
            radius_m=self.radius_m,
            slack_m=self._slack,
            whole_metres=self.whole_metres,
            look_back_days=self.when.days,
            sphere_diameter_m=2 * EARTH_RADIUS_M,
            schema=to_arrow_schema(schema),
        )
        all_replicas = F.expr("explode(sequence(0, _copies - 1))")
        all_shards = F.expr("explode(sequence(0, _shards - 1))")
        replica_id = F.pmod(F.xxhash64(*query_data.columns), "_copies")
        shard_id = F.pmod(F.xxhash64(*candidate_data.columns), "_shards")
        return (
            group_by_bundle(queries, query_data.columns, replica_id, all_shards)
            .cogroup(
                group_by_bundle(
                    candidates, candidate_data.columns, all_replicas, shard_id
                )
            )
            .applyInArrow(lambda left, right: picker.pick(left, right), schema)
        )
