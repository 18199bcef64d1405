"""Cleaning the property register: one row per distinct sale, with district, year and unit price.

Rows are filtered before deduplication. The result is the same because the filters use only the
deduplication columns, and the single shuffle then carries just the rows in scope.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mansard.functions import cells
from mansard.functions.numbers import is_positive, safe_divide
from mansard.operators.column_types import read_declared
from mansard.operators.repeats import deduplicate_rows
from mansard.schemas import PARIS, SALE, SALE_COLUMNS
from mansard.sources import inputs

SALE_PARSERS = dict.fromkeys(SALE_COLUMNS, cells.text) | {
    "nombre_lots": cells.number,
    "surface_reelle_bati": cells.number,
    "valeur_fonciere": cells.number,
    "nombre_pieces_principales": cells.whole_number,
}

_SILVER_TYPES = {
    "arrondissement": "long",
    "annee_mutation": "long",
    "prix_m2": "double",
    "type_local": "string",
    "nombre_pieces_principales": "long",
}
SILVER_COLUMNS = tuple(_SILVER_TYPES)
SILVER_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in _SILVER_TYPES.items()
)

CLEANED = "cleaned"
INVALID_DISTRICT = "unreadable_district"


@dataclass(frozen=True)
class SaleScope:
    """Filter criteria for the deeds to clean. A ``department`` of None matches every department.

    A deed's price covers all its lots, so only single-lot deeds give a true price per square metre.
    """

    department: str | None = PARIS
    nature: str = SALE
    lots: float = 1

    def in_department(self) -> Column:
        """Return the department predicate, for raw or typed rows."""
        if self.department is None:
            return cells.text("code_departement").isNotNull()
        return F.col("code_departement") == self.department

    def has_nature(self) -> Column:
        """Return the deed type predicate, for raw or typed rows."""
        return F.col("nature_mutation") == self.nature

    def has_lots(self) -> Column:
        """Return the lot count predicate, for typed rows."""
        return F.col("nombre_lots") == self.lots

    def covers(self) -> Column:
        """Return all three predicates combined, for typed rows."""
        return self.in_department() & self.has_nature() & self.has_lots()


PARIS_SALES = SaleScope()


def has_price_and_area() -> Column:
    """Check that a typed row has a non-null price and area."""
    return (
        F.col("valeur_fonciere").isNotNull() & F.col("surface_reelle_bati").isNotNull()
    )


def parse_sale_columns(register: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse the nine sale columns. The date stays a string, as deduplication uses its raw value."""
    return read_declared(register, SALE_PARSERS, keep)


def filter_in_scope(
    register: DataFrame, scope: SaleScope = PARIS_SALES, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the typed rows in ``scope``. String filters run first to allow predicate pushdown."""
    candidates = register.filter(scope.in_department() & scope.has_nature())
    return parse_sale_columns(candidates, keep).filter(scope.has_lots())


def filter_valid_rows(
    register: DataFrame, scope: SaleScope = PARIS_SALES, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the typed rows that pass every filter, including duplicates."""
    return filter_in_scope(register, scope, keep).filter(has_price_and_area())


def with_derived_columns(sales: DataFrame) -> DataFrame:
    """Parse the date and add year, district (null if unparseable) and price per square metre."""
    sale_date = cells.date("date_mutation")
    return sales.withColumns(
        {
            "date_mutation": sale_date,
            "annee_mutation": F.year(sale_date).cast("long"),
            "arrondissement": cells.district("code_commune"),
            "prix_m2": safe_divide(
                F.col("valeur_fonciere"), F.col("surface_reelle_bati")
            ),
        }
    )


def deduplicate_sales(register: DataFrame, scope: SaleScope = PARIS_SALES) -> DataFrame:
    """Filter and deduplicate sales, then add unvalidated derived columns. Supports streaming."""
    return with_derived_columns(deduplicate_rows(filter_valid_rows(register, scope)))


def district_error() -> Column:
    """Build the error message raised for a sale with an unparseable district."""
    return F.format_string("Unreadable district in code_commune %s", "code_commune")


def require_valid_district(
    sales: DataFrame, scope: SaleScope = PARIS_SALES
) -> DataFrame:
    """Fail the job if a sale that passes the filters has an unparseable district.

    The check repeats the filter predicates because Spark may evaluate it before the filters.
    """
    failure = F.when(
        scope.covers() & has_price_and_area(), F.raise_error(district_error())
    )
    return sales.withColumn("arrondissement", F.coalesce("arrondissement", failure))


def district_status() -> Column:
    """Label a sale ``cleaned`` or flag it for quarantine, for loads that must not fail."""
    return F.when(F.col("arrondissement").isNull(), INVALID_DISTRICT).otherwise(CLEANED)


def clean_sales(register: DataFrame, scope: SaleScope = PARIS_SALES) -> DataFrame:
    """Return the filtered, deduplicated sales with nine typed and three derived columns.

    Zero areas, outliers and bad dates are kept. A kept sale's unparseable district fails the job.
    """
    return require_valid_district(deduplicate_sales(register, scope), scope)


def build_silver_sales(register: DataFrame) -> DataFrame:
    """Clean Paris sales like :func:`clean_sales`, but drop those with an unparseable district."""
    return deduplicate_sales(register).filter(F.col("arrondissement").isNotNull())


def priced_sales(register: DataFrame) -> DataFrame:
    """Return silver sales with a finite, positive price per square metre, for use in statistics."""
    return build_silver_sales(register).filter(is_positive(F.col("prix_m2")))


def read_priced_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the priced sales from the register in ``data_dir``."""
    return priced_sales(inputs.register(spark, data_dir))


def clean_transactions_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned Paris sales with all nine typed and three derived columns."""
    return clean_sales(inputs.register(spark, data_dir))
