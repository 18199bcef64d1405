"""Publish successive silver releases to the paths that external consumers read."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mansard.plans.changes.revisions import apply_revisions
from mansard.plans.silver.run import SILVER_PATHS, SilverLayer, silver_folder
from mansard.schemas import HOUSING_LABELS
from mansard.sources import inputs
from mansard.sources.scratch import materialize


def silver_publish(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish silver before and after applying revisions, and return the rows of each release."""
    silver = SilverLayer(spark, silver_folder(spark, out_dir))
    original_register = inputs.register(spark, data_dir)
    housing = inputs.housing(spark, data_dir).withColumnsRenamed(HOUSING_LABELS)

    def publish_release(release_number: int, register: DataFrame) -> DataFrame:
        silver.write_both(register, housing)
        published_df = silver.read_both("silver_path", SILVER_PATHS)
        return published_df.select(F.lit(release_number).alias("release_number"), "*")

    first_release = materialize(publish_release(1, original_register))
    return first_release.union(
        publish_release(
            2, apply_revisions(original_register, inputs.revisions(spark, data_dir))
        )
    )
