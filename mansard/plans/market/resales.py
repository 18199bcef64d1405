"""Repeat sales of the same dwelling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mansard.operators.ordering import with_previous
from mansard.plans.silver.deeds import read_home_sales
from mansard.schemas import HOUSE

DWELLING_KEYS = ["id_parcelle", "lot1_numero", "type_local", "area"]


def find_resales(sales: DataFrame) -> DataFrame:
    """Pair each resale with the dwelling's previous sale, adding holding period and price ratio.

    A dwelling is identified by its parcel, lot, type and area. The lot is optional for houses, but
    flats without one cannot be uniquely identified and are excluded.
    """
    identifiable_sales = sales.filter(
        F.col("id_parcelle").isNotNull()
        & (F.col("lot1_numero").isNotNull() | (F.col("type_local") == HOUSE))
    ).select(*DWELLING_KEYS, "id_mutation", "code_departement", "sale_date", "price")
    return (
        with_previous(
            identifiable_sales,
            DWELLING_KEYS,
            order=["sale_date", "id_mutation"],
            carry=["price"],
        )
        .filter(F.col("previous").isNotNull())
        .select(
            "id_mutation",
            F.col("previous.id_mutation").alias("previous_id"),
            "code_departement",
            "sale_date",
            F.datediff("sale_date", "previous.sale_date").alias("days_held"),
            (F.col("price") / F.col("previous.price")).alias("price_ratio"),
        )
    )


def repeat_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link successive sales of the same dwelling."""
    return find_resales(read_home_sales(spark, data_dir))
