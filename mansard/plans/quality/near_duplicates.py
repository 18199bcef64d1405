"""Fuzzy matching of social housing programmes entered twice under different identifiers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mansard.functions import cells
from mansard.operators.column_types import select_with_barrier
from mansard.operators.similarity import find_similar_texts
from mansard.operators.tiling import salted_join
from mansard.schemas import HOUSING_TOTAL
from mansard.sources import inputs
from mansard.sources.scratch import materialize

_BLOCKING_KEYS = ["district", "year", "dwellings", "landlord"]


def find_near_duplicate_programmes(housing: DataFrame, max_edits: int = 2) -> DataFrame:
    """Return ID pairs with the same district, year, size and landlord, and a similar address.

    Distinct addresses are matched before IDs are joined back, so repeated rows and versions add no
    comparisons and only matching ID pairs are generated. Salted joins spread the pairs of a skewed
    address (one with many IDs) across tasks.
    """
    parsed_columns = {
        "identifiant": cells.text("identifiant"),
        "district": cells.number("arrondissement"),
        "year": cells.whole_number("annee_financement"),
        "dwellings": cells.whole_number(HOUSING_TOTAL),
        "landlord": cells.normalize_text(cells.text("bailleur")),
        "address": cells.normalize_text(cells.text("adresse")),
    }
    programmes = materialize(
        select_with_barrier(housing, parsed_columns).dropna().distinct()
    )

    def alias_programmes(address_column: str, id_column: str) -> DataFrame:
        return programmes.withColumnsRenamed(
            {"address": address_column, "identifiant": id_column}
        )

    address_pairs = materialize(
        find_similar_texts(programmes, _BLOCKING_KEYS, "address", max_edits)
    )
    candidates = materialize(
        salted_join(
            address_pairs,
            alias_programmes("text_a", "one"),
            [*_BLOCKING_KEYS, "text_a"],
        )
        .drop("text_a")
        .unionByName(
            alias_programmes("text_b", "one").withColumn("edit_distance", F.lit(0))
        )
    )
    return (
        salted_join(
            candidates, alias_programmes("text_b", "other"), [*_BLOCKING_KEYS, "text_b"]
        )
        .filter(F.col("one") != F.col("other"))
        .groupBy(
            F.least("one", "other").alias("identifiant_a"),
            F.greatest("one", "other").alias("identifiant_b"),
        )
        .agg(F.min("edit_distance").alias("edit_distance"))
    )


def housing_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate programmes that exact deduplication misses."""
    return find_near_duplicate_programmes(inputs.housing(spark, data_dir))
