"""Predict a home's room count from its dwelling type and floor area.

The classifier uses kernel-weighted voting: homes of the same type vote for their room count, with
more weight the closer they are in area. Votes are aggregated by size class, so there are only a
few hundred groups regardless of the number of sales.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mansard.operators.skew import lookup_join
from mansard.plans.models import TEST_YEAR
from mansard.plans.silver.deeds import read_home_sales
from mansard.schemas import DWELLING_TYPES
from mansard.sources.scratch import materialize

MAX_ROOMS = 5

# Size classes are 2% wide and range from 5 to 1000 m².
CLASSES_PER_LOG_UNIT = 50
SIZE_CLASS_RANGE = tuple(
    int(math.log(area) * CLASSES_PER_LOG_UNIT) for area in (5, 1000)
)

# Weights decay by a factor of e over this many classes. The other dwelling type is only a fallback.
KERNEL_BANDWIDTH = 2.0
OTHER_TYPE_WEIGHT = 1e-3


def known_rooms() -> Column:
    """Return the room count capped at ``MAX_ROOMS``, or null if it is missing or below one."""
    rooms = F.col("rooms")
    return F.when(rooms >= 1, F.least(rooms, F.lit(MAX_ROOMS))).cast("int")


def _size_class() -> Column:
    min_class, max_class = map(F.lit, SIZE_CLASS_RANGE)
    class_index = F.floor(F.log("area") * CLASSES_PER_LOG_UNIT).cast("int")
    return F.least(F.greatest(class_index, min_class), max_class)


def fit_room_table(sales: DataFrame) -> DataFrame:
    """Fit a ``predicted_rooms`` lookup by type and size class on sales with ``known_rooms``."""
    type_weight = F.when(F.col("type_local") == F.col("voter_type"), 1.0).otherwise(
        OTHER_TYPE_WEIGHT
    )
    kernel_weight = F.exp(
        -F.abs(F.col("size_class") - F.col("voter_class")) / KERNEL_BANDWIDTH
    )
    return (
        sales.groupBy(
            F.col("type_local").alias("voter_type"),
            _size_class().alias("voter_class"),
            "known_rooms",
        )
        .count()
        .withColumn("type_local", F.explode(F.lit(list(DWELLING_TYPES))))
        .withColumn("size_class", F.explode(F.sequence(*map(F.lit, SIZE_CLASS_RANGE))))
        .groupBy("type_local", "size_class", "known_rooms")
        .agg(F.sum(F.col("count") * kernel_weight * type_weight).alias("votes"))
        .groupBy("type_local", "size_class")
        .agg(
            F.max(F.struct("votes", "known_rooms"))["known_rooms"].alias(
                "predicted_rooms"
            )
        )
    )


def predict_rooms(homes: DataFrame, room_table: DataFrame) -> DataFrame:
    """Add ``predicted_rooms``, which is null only if the training set was empty."""
    binned = homes.withColumn("size_class", _size_class())
    return lookup_join(binned, room_table, ["type_local", "size_class"], "left").drop(
        "size_class"
    )


def room_count_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on sales before 2024 and predict room counts for later or unlabelled sales."""
    sales = materialize(
        read_home_sales(spark, data_dir).select(
            "id_mutation",
            "type_local",
            "area",
            "sale_date",
            known_rooms().alias("known_rooms"),
        )
    )
    is_train = (F.year("sale_date") < TEST_YEAR) & F.col("known_rooms").isNotNull()
    predictions = predict_rooms(
        sales.filter(~is_train), fit_room_table(sales.filter(is_train))
    )
    return predictions.select("id_mutation", "known_rooms", "predicted_rooms")
