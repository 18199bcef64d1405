"""Deed-level aggregation of the register. Each row of a deed repeats the deed's total price."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mansard.functions import cells
from mansard.functions.numbers import finite_or_null, is_positive, positive_or_null
from mansard.operators.column_types import select_with_barrier
from mansard.schemas import DWELLING_TYPES, SALE
from mansard.sources import inputs
from mansard.sources.scratch import get_output_dir
from mansard.sources.tables import publish


def select_single_dwelling_sales(register: DataFrame) -> DataFrame:
    """Return nationwide *home sales*: one row per deed that sells exactly one flat or house.

    Cellars and land in the same deed are ignored. The sale needs a date, a department, a commune,
    and a finite, positive price and area. The rows of a deed are compared by a 64-bit hash.
    """
    location_cols = (
        "code_departement",
        "code_commune",
        "id_parcelle",
        "lot1_numero",
        "adresse_nom_voie",
    )
    dwelling_cols = {
        "sale_date": cells.date("date_mutation"),
        **{name: cells.text(name) for name in location_cols},
        "type_local": F.col("type_local"),
        "price": cells.number("valeur_fonciere"),
        "area": cells.number("surface_reelle_bati"),
        "rooms": cells.whole_number("nombre_pieces_principales"),
        "longitude": cells.number("longitude"),
        "latitude": cells.number("latitude"),
    }
    sold_dwellings = register.filter(
        (F.col("nature_mutation") == SALE)
        & F.col("type_local").isin(*DWELLING_TYPES)
        & cells.text("id_mutation").isNotNull()
    ).select(
        "id_mutation", *[value.alias(name) for name, value in dwelling_cols.items()]
    )

    # xxhash64 skips nulls, so include null flags to capture their positions.
    row_hash = F.xxhash64(*dwelling_cols, *map(F.isnull, dwelling_cols))

    # A deed has one distinct row when its min and max hashes are equal. This takes one shuffle,
    # in which each task writes at most one row per deed, with only the columns used downstream.
    return (
        sold_dwellings.withColumn("digest", row_hash)
        .groupBy("id_mutation")
        .agg(
            (F.min("digest") == F.max("digest")).alias("is_single"),
            *[F.min(name).alias(name) for name in dwelling_cols],
        )
        .filter("is_single")
        .drop("is_single")
        .withColumn("prix_m2", F.try_divide("price", "area"))
        .dropna(subset=["sale_date", "code_departement", "code_commune"])
        .filter(is_positive(F.col("area")) & is_positive(F.col("prix_m2")))
    )


def read_home_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the home sales from the register in ``data_dir``."""
    return select_single_dwelling_sales(inputs.register(spark, data_dir))


def home_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the national table of deeds that sell exactly one dwelling."""
    path = f"{get_output_dir(spark, out_dir)}/silver/home_sales"
    return publish(read_home_sales(spark, data_dir), path)


def aggregate_deeds(register: DataFrame) -> DataFrame:
    """Return one row per deed with its date, price (counted once), and parcel and dwelling totals.

    Aggregation is staged by premises, parcel and then deed. Each stage counts the groups of the
    previous one, which limits skew: a very large deed is mostly reduced across partitions first.
    """
    is_dwelling = F.col("type_local").isin(*DWELLING_TYPES)
    typed_rows = select_with_barrier(
        register.filter(cells.text("id_mutation").isNotNull()),
        {
            "id_parcelle": cells.text("id_parcelle"),
            "dwelling_type": F.when(is_dwelling, F.col("type_local")),
            "lot": F.when(is_dwelling, cells.text("lot1_numero")),
            "area": F.when(is_dwelling, cells.number("surface_reelle_bati")),
            "deed_date": cells.date("date_mutation"),
            "price": cells.number("valeur_fonciere"),
        },
        keep=["id_mutation"],
    ).withColumns(
        {
            "price": finite_or_null(F.col("price")),
            "lowest_price": finite_or_null(F.col("price")),
        }
    )

    common_aggs = [
        F.min("deed_date").alias("deed_date"),
        F.max("price").alias("price"),
        F.min("lowest_price").alias("lowest_price"),
    ]
    premises = typed_rows.groupBy(
        "id_mutation", "id_parcelle", "dwelling_type", "lot", "area"
    ).agg(*common_aggs)
    parcels = premises.groupBy("id_mutation", "id_parcelle").agg(
        *common_aggs,
        F.count("dwelling_type").alias("n_dwellings"),
        F.sum(positive_or_null(F.col("area"))).alias("dwelling_area"),
    )
    deeds = parcels.groupBy("id_mutation").agg(
        *common_aggs,
        F.count("id_parcelle").alias("n_parcels"),
        F.sum("n_dwellings").alias("n_dwellings"),
        F.sum("dwelling_area").alias("dwelling_area"),
    )
    return deeds.select(
        "id_mutation",
        "deed_date",
        "price",
        (~F.col("price").eqNullSafe(F.col("lowest_price"))).alias("price_conflict"),
        "n_parcels",
        "n_dwellings",
        "dwelling_area",
        F.try_divide("price", "dwelling_area").alias("prix_m2"),
    )


def deed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the register to one row per deed, counting its repeated price only once."""
    return aggregate_deeds(inputs.register(spark, data_dir))
