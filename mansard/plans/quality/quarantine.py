"""Quarantine rows that fail validation, with the reasons, instead of silently dropping them."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mansard.functions import cells
from mansard.functions.numbers import is_not_true, is_positive
from mansard.plans.silver.housing import FUNDING_SCHEMES, has_valid_district
from mansard.plans.silver.transactions import PARIS_SALES
from mansard.schemas import HOUSING_TOTAL, PARIS_DISTRICTS
from mansard.sources import inputs
from mansard.sources.scratch import get_output_dir
from mansard.sources.tables import SplitTable

ACCEPTED = "accepted"
QUARANTINED = "quarantined"


def validate_and_quarantine(
    df: DataFrame, error_conditions: Mapping[str, Column], path: str
) -> SplitTable:
    """Write each row, with all its columns, to the ``accepted`` or ``quarantined`` table.

    ``error_conditions`` maps each failure reason to its condition; ``reasons`` lists a row's
    failures in that order. Both tables are written in one pass and one commit, so they are always
    consistent.
    """
    reasons = F.concat_ws(
        ",",
        *[F.when(condition, reason) for reason, condition in error_conditions.items()],
    )
    status = F.when(F.col("reasons") == "", ACCEPTED).otherwise(QUARANTINED)
    tables = SplitTable(df.sparkSession, path, status)
    tables.replace(df.withColumn("reasons", reasons))
    return tables


def select_sales_to_validate(register: DataFrame) -> DataFrame:
    """Filter the raw register to the rows in scope for validation: single-lot sales in Paris."""
    return register.filter(
        PARIS_SALES.in_department()
        & PARIS_SALES.has_nature()
        & (cells.number("nombre_lots") == PARIS_SALES.lots)
    )


def get_sale_error_conditions() -> dict[str, Column]:
    """Return the error conditions for raw register rows, keyed by reason."""

    def is_invalid_amount(column: str) -> Column:
        return cells.text(column).isNotNull() & is_not_true(
            is_positive(cells.number(column))
        )

    return {
        "bad_date": cells.date("date_mutation").isNull(),
        "no_price": cells.text("valeur_fonciere").isNull(),
        "bad_price": is_invalid_amount("valeur_fonciere"),
        "no_area": cells.text("surface_reelle_bati").isNull(),
        "bad_area": is_invalid_amount("surface_reelle_bati"),
        "bad_district": is_not_true(
            cells.district("code_commune").between(*PARIS_DISTRICTS)
        ),
    }


def get_housing_error_conditions() -> dict[str, Column]:
    """Return the error conditions for raw housing rows, keyed by reason."""
    dwellings = cells.whole_number(HOUSING_TOTAL)
    integer_district = cells.whole_number("arrondissement")
    return {
        "no_id": cells.text("identifiant").isNull(),
        "bad_district": is_not_true(has_valid_district()),
        "fractional_district": has_valid_district() & integer_district.isNull(),
        "bad_total": is_not_true(dwellings > 0),
        "split_mismatch": dwellings != sum(map(cells.whole_number, FUNDING_SCHEMES)),
    }


def transactions_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine single-lot Paris sales with missing or invalid values, and report the reasons."""
    path = f"{get_output_dir(spark, out_dir)}/checked/transactions"
    return (
        validate_and_quarantine(
            select_sales_to_validate(inputs.register(spark, data_dir)),
            get_sale_error_conditions(),
            path,
        )
        .read_part(QUARANTINED)
        .select(
            "id_mutation",
            "date_mutation",
            "code_commune",
            "valeur_fonciere",
            "surface_reelle_bati",
            "received_at",
            "reasons",
        )
    )


def housing_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine housing rows with an invalid ID, district or total, and report the reasons."""
    path = f"{get_output_dir(spark, out_dir)}/checked/social_housing"
    return (
        validate_and_quarantine(
            inputs.housing(spark, data_dir), get_housing_error_conditions(), path
        )
        .read_part(QUARANTINED)
        .select("identifiant", "arrondissement", HOUSING_TOTAL, "date_maj", "reasons")
    )
