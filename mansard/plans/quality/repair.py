"""Recover quarantined sales whose price, area or date uses French locale formatting."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mansard.functions import cells
from mansard.operators.column_types import select_with_barrier
from mansard.plans.quality.quarantine import (
    select_sales_to_validate,
    get_sale_error_conditions,
)
from mansard.sources import inputs
from mansard.sources.releases import ParquetTable
from mansard.sources.scratch import materialize, get_output_dir

_REPAIRABLE_COLUMNS = {
    "date": "date_mutation",
    "price": "valeur_fonciere",
    "area": "surface_reelle_bati",
}
_DAY_FIRST_PATTERN = r"^(\d{1,2})/(\d{1,2})/(?!0000)(\d{4})\z"


def _repair_number(column: str, unit: str) -> Column:
    """Convert ``1 234,5 €`` to ``1234.5``; return null if already numeric or still unparseable."""
    stripped = F.regexp_replace(F.replace(column, F.lit(" ")), rf"{unit}\z", "")
    normalized = F.translate(stripped, ",", ".")
    return F.when(
        ~cells.is_number(F.col(column)) & cells.is_number(normalized), normalized
    )


def _repair_date(column: str) -> Column:
    """Convert ``5/3/2021`` to ``2021-03-05``; return null unless it is a valid day-first date."""
    parsed_date = F.regexp_replace(column, _DAY_FIRST_PATTERN, "$3-$2-$1").try_cast(
        "date"
    )
    return F.when(F.col(column).rlike(_DAY_FIRST_PATTERN), parsed_date.cast("string"))


def repair_sales(register: DataFrame) -> DataFrame:
    """Return the repairable single-lot Paris sales, with all raw columns and the repairs applied.

    ``mended`` lists the repaired fields, and ``recovered`` indicates whether the row now passes
    every validation rule.
    """
    repairs = {
        "date": _repair_date(_REPAIRABLE_COLUMNS["date"]),
        "price": _repair_number(_REPAIRABLE_COLUMNS["price"], "€"),
        "area": _repair_number(_REPAIRABLE_COLUMNS["area"], "m²"),
    }
    repaired_fields = F.concat_ws(
        ",", *[F.when(F.col(field).isNotNull(), field) for field in repairs]
    )
    has_error = F.array_contains(F.array(*get_sale_error_conditions().values()), True)
    return (
        select_with_barrier(
            select_sales_to_validate(register), repairs, keep=register.columns
        )
        .dropna(how="all", subset=list(repairs))
        .withColumns(
            {
                column: F.coalesce(field, column)
                for field, column in _REPAIRABLE_COLUMNS.items()
            }
        )
        .select(
            *register.columns,
            repaired_fields.alias("mended"),
            (~has_error).alias("recovered"),
        )
    )


def transactions_repair(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Repair quarantined sales with French formatting, and write those that now pass validation.

    They are written as the register table under ``repaired``, which any job can use as its data
    directory.
    """
    repaired = materialize(repair_sales(inputs.register(spark, data_dir)))
    path = inputs.register.path(f"{get_output_dir(spark, out_dir)}/repaired")
    ParquetTable(spark, path).replace(
        repaired.filter("recovered").drop("mended", "recovered")
    )
    return repaired.select(
        cells.text("id_mutation").alias("id_mutation"),
        cells.date("date_mutation").alias("date_mutation"),
        cells.number("valeur_fonciere").alias("valeur_fonciere"),
        cells.number("surface_reelle_bati").alias("surface_reelle_bati"),
        "mended",
        "recovered",
    )
