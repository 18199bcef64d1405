"""Current versions (SCD Type 1) and history (SCD Type 2) of social housing programmes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mansard.functions import cells
from mansard.plans.silver.housing import dwelling_count
from mansard.sources import inputs
from mansard.sources.scratch import materialize, get_output_dir
from mansard.sources.tables import KeyedTable, Table, publish

PROGRAMME_KEYS = ["identifiant"]


def has_identifier() -> Column:
    """Return whether a raw housing row has a programme identifier."""
    return cells.text("identifiant").isNotNull()


def get_latest_versions(housing: DataFrame) -> DataFrame:
    """Return the latest version of each programme. Also supports streaming DataFrames.

    Versions are ordered by date. Ties are broken by the greatest dwelling count, district and
    landlord, in that order, so the result does not depend on arrival order.
    """
    version = F.struct(
        cells.date("date_maj").alias("date_maj"),
        dwelling_count(),
        cells.number("arrondissement").alias("arrondissement"),
        cells.text("bailleur").alias("bailleur"),
    )
    return (
        housing.filter(has_identifier())
        .select(*PROGRAMME_KEYS, version.alias("version"))
        .groupBy(*PROGRAMME_KEYS)
        .agg(F.max("version").alias("version"))
        .select(*PROGRAMME_KEYS, "version.*")
    )


class CurrentProgrammes:
    """Tables for the current version of each programme and for rows without an identifier."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, f"{path}/current", PROGRAMME_KEYS)
        self.unidentified = Table(spark, f"{path}/unidentified")

    def merge(self, batch_df: DataFrame, batch_id: str) -> None:
        """Upsert versions that are new or supersede stored ones. Idempotent per ``batch_id``."""
        self.unidentified.append(batch_df.filter(~has_identifier()), batch_id)
        versions = get_latest_versions(batch_df)
        if self.table.exists():
            versions = materialize(versions)
            version = F.struct(*versions.drop(*PROGRAMME_KEYS).columns)
            existing_df = self.table.read(wanted=versions).select(
                *PROGRAMME_KEYS, version.alias("held")
            )
            versions = (
                versions.join(existing_df, PROGRAMME_KEYS, "left")
                .filter(F.col("held").isNull() | (version > F.col("held")))
                .drop("held")
            )
        self.table.upsert(versions, batch_id)


def housing_latest_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the housing rows into a table of current versions, in two batches.

    The source has no batch metadata, so its rows are split in half by hash. Versions then arrive
    out of order, as they do in practice. Batch IDs include a checksum of the source, so a rerun
    skips both batches unless the source has changed.
    """
    housing = inputs.housing(spark, data_dir)
    programmes = CurrentProgrammes(
        spark, f"{get_output_dir(spark, out_dir)}/silver/programmes"
    )
    row_hash = F.xxhash64(*housing.columns)
    (checksum,) = housing.agg(F.sum(row_hash.cast("decimal(38, 0)"))).first()
    programmes.merge(housing.filter(row_hash < 0), f"first half of {checksum}")
    programmes.merge(housing.filter(row_hash >= 0), f"second half of {checksum}")
    return programmes.table.read()


def build_programme_history(housing: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each programme's dwelling count and landlord.

    ``valid_to`` is exclusive. Rows are first reduced to one state per day, so the size of each
    programme's window partition is bounded by the number of days.
    """
    state = F.struct(dwelling_count(), cells.text("bailleur").alias("bailleur"))
    window = Window.partitionBy(*PROGRAMME_KEYS).orderBy("valid_from")
    return (
        housing.filter(has_identifier())
        .select(
            *PROGRAMME_KEYS,
            cells.date("date_maj").alias("valid_from"),
            state.alias("state"),
        )
        .dropna(subset="valid_from")
        .groupBy(*PROGRAMME_KEYS, "valid_from")
        .agg(F.max("state").alias("state"))
        .withColumn("unchanged", F.col("state").eqNullSafe(F.lag("state").over(window)))
        .filter(~F.col("unchanged"))
        .select(
            *PROGRAMME_KEYS,
            F.row_number().over(window).alias("version_number"),
            "valid_from",
            F.lead("valid_from").over(window).alias("valid_to"),
            "state.*",
        )
    )


def housing_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each programme's dwelling count and landlord history, with validity periods."""
    path = f"{get_output_dir(spark, out_dir)}/silver/programme_history"
    return publish(build_programme_history(inputs.housing(spark, data_dir)), path)
