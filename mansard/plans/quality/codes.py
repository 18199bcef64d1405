"""Validate and repair department, commune and district codes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mansard.functions import cells
from mansard.functions.numbers import is_not_true
from mansard.operators.column_types import distinct_by_value
from mansard.plans.silver.census import read_communes
from mansard.plans.silver.housing import dwelling_count, has_valid_district
from mansard.plans.silver.transactions import (
    PARIS_SALES,
    has_price_and_area,
    parse_sale_columns,
)
from mansard.schemas import PARIS_DISTRICTS
from mansard.sources import inputs

# District formats, matched against normalised text. Group 1 captures the number, from 1 to 20.
POSTCODE_PATTERN = r"^750(0[1-9]|1\d|20)\z"
DISTRICT_LABEL_PATTERN = r"^(?:PARIS )?(0?[1-9]|1\d|20)(?:ER|E|EME|ÈME)?\z"


def district_code_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List Paris commune codes with their parsed district, and flag any that would abort a run."""
    paris_rows = inputs.register(spark, data_dir).filter(PARIS_SALES.in_department())
    district = F.col("arrondissement")
    status = (
        F.when(district.isNull(), "unreadable")
        .when(district.between(*PARIS_DISTRICTS), "ok")
        .otherwise("out_of_range")
    )
    return (
        parse_sale_columns(paris_rows)
        .distinct()
        .groupBy("code_commune")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(PARIS_SALES.covers() & has_price_and_area()).alias("n_kept"),
        )
        .withColumn("arrondissement", cells.district("code_commune"))
        .select(
            "code_commune",
            "arrondissement",
            status.alias("verdict"),
            "n_rows",
            "n_kept",
            (district.isNull() & (F.col("n_kept") > 0)).alias("blocks_run"),
        )
    )


def commune_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate register codes against the census, and suggest fixes for missing leading zeros."""
    communes = read_communes(spark, data_dir)
    reference = communes.selectExpr(
        "code_commune AS known", "code_departement AS known_department"
    )
    padded_reference = communes.selectExpr("code_commune AS padded")
    commune = F.col("code_commune")
    department = F.col("code_departement")
    error_reason = (
        F.when(commune.isNull(), "no_commune")
        .when(F.col("known").isNull(), "unknown_commune")
        .when(department.isNull(), "no_department")
        .when(department != F.col("known_department"), "wrong_department")
    )
    return (
        inputs.register(spark, data_dir)
        .groupBy(
            *[
                cells.text(name).alias(name)
                for name in ("code_departement", "code_commune")
            ]
        )
        .agg(F.count("*").alias("n_rows"))
        .join(reference, commune == F.col("known"), "left")
        .join(
            padded_reference, F.concat(F.lit("0"), commune) == F.col("padded"), "left"
        )
        .select(
            department,
            commune,
            error_reason.alias("problem"),
            F.when(F.col("known").isNull(), F.col("padded")).alias("suggested_commune"),
            "n_rows",
        )
        .filter(F.col("problem").isNotNull())
    )


def _extract_district(column: str, pattern: str) -> Column:
    return F.regexp_extract(cells.normalize_text(F.col(column)), pattern, 1).try_cast(
        "long"
    )


def district_from_label() -> Column:
    """Parse the district from a housing row's ``arrondissement``, such as ``11e`` or ``75011``."""
    return F.coalesce(
        _extract_district("arrondissement", POSTCODE_PATTERN),
        _extract_district("arrondissement", DISTRICT_LABEL_PATTERN),
    )


def district_from_postcode() -> Column:
    """Parse the district from a housing row's ``code_postal``."""
    return _extract_district("code_postal", POSTCODE_PATTERN)


def housing_district_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the district of dropped housing rows from a label like ``11e`` or the postcode."""
    invalid_rows = distinct_by_value(
        inputs.housing(spark, data_dir),
        spelled=["identifiant", "arrondissement", "code_postal"],
    ).filter(is_not_true(has_valid_district()))
    label_district = district_from_label()
    postcode_district = district_from_postcode()
    method = (
        F.when(label_district.isNotNull(), "label")
        .when(postcode_district.isNotNull(), "postcode")
        .otherwise("none")
    )
    return invalid_rows.select(
        "identifiant",
        F.col("arrondissement").alias("raw_arrondissement"),
        F.coalesce(label_district, postcode_district).alias("arrondissement"),
        method.alias("method"),
        dwelling_count(),
    )
