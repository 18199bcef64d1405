"""Graph traversal with iterative joins. The iteration count is logarithmic in the path length.

Each iteration is materialized to shared storage, which keeps query plans short and limits the cost
of a lost executor to one task. Its output is released as soon as the next has been written.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mansard.operators.skew import fits_broadcast, lookup_join
from mansard.session import get_parallelism
from mansard.sources.scratch import (
    materialize,
    get_write_metrics,
    release,
    materialize_scoped,
)

# Pointer jumps need no shuffle when the paths can be broadcast, so batch them to save iterations.
_JUMPS_WITHOUT_SHUFFLE = 3


def find_roots(parents: DataFrame) -> DataFrame:
    """Find the root of each ``node`` by following its single ``parent`` link.

    Adds ``root`` and ``depth``, the number of edges to it. Both are null for a node that is on a
    cycle or leads into one. Uses pointer jumping: each node adopts the pointer of its current
    ancestor, doubling the distance covered. Once an iteration resolves no new nodes, only cycles
    can remain.
    """
    at_root = F.col("jump.arrived")
    first_jump = "struct(parent AS ancestor, 1L AS depth, false AS arrived) AS jump"
    paths = materialize(
        parents.selectExpr("node", "parent", first_jump), arrived=at_root
    )
    n_resolved = -1
    while (
        n_resolved
        < get_write_metrics(paths).counts["arrived"]
        < get_write_metrics(paths).n_rows
    ):
        n_resolved = get_write_metrics(paths).counts["arrived"]
        unresolved = paths.filter(~at_root)
        for _ in range(_JUMPS_WITHOUT_SHUFFLE if fits_broadcast(paths) else 1):
            unresolved = _jump_pointers(unresolved, paths)
        updated = paths.filter(at_root).unionByName(unresolved)
        updated = materialize(
            updated.coalesce(get_parallelism(paths.sparkSession)), arrived=at_root
        )
        release(paths)
        paths = updated
    return paths.select(
        "node",
        "parent",
        F.when(at_root, F.col("jump.ancestor")).alias("root"),
        F.when(at_root, F.col("jump.depth")).alias("depth"),
    )


def _jump_pointers(unresolved: DataFrame, paths: DataFrame) -> DataFrame:
    """Advance each pointer to its ancestor's target. An ancestor with no pointer is a root."""
    by_ancestor = unresolved.selectExpr(
        "struct(node, parent, jump.depth) AS start", "jump.ancestor AS node"
    )
    return lookup_join(by_ancestor, paths, ["node"], "left", store=False).selectExpr(
        "start.node",
        "start.parent",
        """struct(
            coalesce(jump.ancestor, node) AS ancestor,
            start.depth + coalesce(jump.depth, 0) AS depth,
            coalesce(jump.arrived, true) AS arrived
        ) AS jump""",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph with edge columns ``a`` and ``b``.

    Each component is labelled by its minimum node. Returns ``node`` and ``component`` for all
    other nodes.

    Each iteration hooks every node to its minimum neighbour if that is smaller, contracts the
    resulting trees to their roots, and continues with the edges between trees. Two iterations at
    least halve the node count. The neighbours of a high-degree node are only aggregated, never
    collected into a list.
    """
    spark = edges.sparkSession
    edges = materialize(_orient_edges(edges))
    merges = []
    while get_write_metrics(edges).n_rows:
        merges.append(materialize_scoped(spark, _label_trees, edges))
        contracted_edges = materialize_scoped(spark, _contract_edges, edges, merges[-1])
        release(edges)
        edges = contracted_edges

    labels = merges.pop() if merges else edges.toDF("node", "component")
    for merged in reversed(merges):
        extended = materialize_scoped(spark, _extend_labels, labels, merged)
        release(labels, merged)
        labels = extended
    return labels


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, direct edges from the larger ``node`` to ``smaller``, and deduplicate."""
    non_loops = edges.filter(F.col("a") != F.col("b"))
    return non_loops.selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS smaller"
    ).distinct()


def _label_trees(edges: DataFrame) -> DataFrame:
    parents = edges.groupBy("node").agg(F.min("smaller").alias("parent"))
    return find_roots(parents).selectExpr("node", "root AS component")


def _contract_edges(edges: DataFrame, merged: DataFrame) -> DataFrame:
    return _orient_edges(
        _relabel_nodes(_relabel_nodes(edges.toDF("a", "b"), "a", merged), "b", merged)
    )


def _extend_labels(labels: DataFrame, merged: DataFrame) -> DataFrame:
    """Add the nodes merged in an earlier iteration, using the current labels of their roots."""
    return labels.union(_relabel_nodes(merged.toDF("member", "label"), "label", labels))


def _relabel_nodes(df: DataFrame, column: str, merged: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with the components they were merged into, if any."""
    joined = lookup_join(df.withColumn("node", F.col(column)), merged, ["node"], "left")
    return joined.withColumn(column, F.coalesce("component", "node")).select(
        *df.columns
    )
