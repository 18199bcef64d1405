"""Joining the register and the social housing table on address."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mansard.functions import cells
from mansard.functions.numbers import is_positive
from mansard.operators.column_types import select_with_barrier
from mansard.operators.skew import lookup_join
from mansard.plans.silver.housing import read_housing_records
from mansard.plans.silver.transactions import PARIS_SALES
from mansard.sources import inputs
from mansard.sources.scratch import materialize


def join_prior_sales(housing_records: DataFrame, register: DataFrame) -> DataFrame:
    """Join each programme to the latest sale at its exact address in or before its financing year.

    Sales are pre-aggregated to the latest per address and year, so each programme joins to one
    small array regardless of how often its building was sold.
    """
    join_keys = ["arrondissement", "address"]
    address = F.concat(
        cells.text("adresse_numero"), F.lit(" "), cells.text("adresse_nom_voie")
    )
    sales = select_with_barrier(
        register.filter(PARIS_SALES.in_department() & PARIS_SALES.has_nature()),
        {
            "arrondissement": cells.district("code_commune").cast("double"),
            "address": cells.normalize_text(address),
            "id_mutation": cells.text("id_mutation"),
            "sale_date": cells.date("date_mutation"),
            "price": cells.number("valeur_fonciere"),
        },
    )
    sort_key = F.expr(
        "struct(-unix_date(sale_date) AS age, id_mutation, -price AS minus_price)"
    )
    sale_histories = (
        sales.dropna()
        .filter(is_positive(F.col("price")))
        .groupBy(*join_keys, F.year("sale_date").alias("year"))
        .agg(F.min(sort_key).alias("sale"))
        .groupBy(*join_keys)
        .agg(F.collect_list(F.struct("year", "sale")).alias("yearly"))
    )
    programmes = housing_records.select(
        "identifiant",
        "arrondissement",
        cells.normalize_text(F.col("adresse")).alias("address"),
        "annee_financement",
    )
    prior_sales = F.filter(
        "yearly", lambda entry: entry["year"] <= F.col("annee_financement")
    )
    return (
        lookup_join(
            materialize(programmes.dropna().distinct()),
            sale_histories,
            join_keys,
            "left",
        )
        .withColumn("sale", F.array_max(prior_sales)["sale"])
        .selectExpr(
            *programmes.columns,
            "sale.id_mutation",
            "date_from_unix_date(-sale.age) AS sale_date",
            "-sale.minus_price AS price",
        )
    )


def housing_prior_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each social housing programme to the latest prior market sale at its address."""
    return join_prior_sales(
        read_housing_records(spark, data_dir), inputs.register(spark, data_dir)
    )
