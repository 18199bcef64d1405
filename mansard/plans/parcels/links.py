"""Trace parcel lineage across renumberings and group parcels by shared deeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mansard.functions import cells
from mansard.operators.graph import connected_components, find_roots
from mansard.operators.skew import lookup_join
from mansard.sources import inputs
from mansard.sources.scratch import materialize


def trace_parcel_lineage(register: DataFrame) -> DataFrame:
    """Return each renumbered parcel with its parent, original parcel and lineage depth.

    If a parcel has several former IDs, the smallest is its parent. A parcel whose lineage leads
    into a cycle has ``loops`` set and a null origin.
    """
    parents = (
        register.filter(F.col("ancien_id_parcelle") != F.col("id_parcelle"))
        .select(
            cells.text("id_parcelle").alias("node"),
            cells.text("ancien_id_parcelle").alias("former"),
        )
        .dropna()
        .groupBy("node")
        .agg(F.min("former").alias("parent"))
    )
    return find_roots(parents).selectExpr(
        "node AS id_parcelle",
        "parent AS parent_parcel",
        "root AS origin_parcel",
        "CAST(depth AS INT) AS depth",
        "root IS NULL AS loops",
    )


def parcel_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every renumbered parcel back to its original parcel."""
    return trace_parcel_lineage(inputs.register(spark, data_dir))


def find_connected_parcels(register: DataFrame) -> DataFrame:
    """Return parcels linked to others by shared deeds, with their connected component and its size.

    Each parcel in a deed is linked only to that deed's smallest parcel ID. This gives the same
    components as linking all pairs, with one edge per parcel.
    """
    deed_parcels = materialize(
        register.select(
            cells.text("id_mutation").alias("deed"),
            cells.text("id_parcelle").alias("a"),
        ).dropna()
    )
    deeds = materialize(
        deed_parcels.groupBy("deed").agg(
            F.min("a").alias("node"), (F.min("a") < F.max("a")).alias("ties_parcels")
        )
    )
    min_parcels = deeds.filter("ties_parcels").selectExpr("deed", "node AS b")
    components = connected_components(lookup_join(deed_parcels, min_parcels, ["deed"]))
    members = materialize(
        components.select(
            F.explode(F.array("node", "component")).alias("node"), "component"
        ).distinct()
    )

    # All parcels in a deed share a component, so count each deed once, at its smallest parcel ID.
    deeds_per_parcel = deeds.groupBy("node").count()
    component_sizes = (
        members.join(deeds_per_parcel, "node", "left")
        .groupBy("component")
        .agg(F.count("*").alias("n_parcels"), F.sum("count").alias("n_deeds"))
    )
    return lookup_join(members, component_sizes, ["component"]).withColumnsRenamed(
        {"node": "id_parcelle", "component": "group_id"}
    )


def parcel_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find land holdings: parcels connected directly or transitively by shared deeds."""
    return find_connected_parcels(inputs.register(spark, data_dir))
