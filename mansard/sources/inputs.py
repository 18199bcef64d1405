"""Raw input tables, each stored as a Parquet file or directory under a common data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from mansard.schemas import INPUT_SCHEMAS


@dataclass(frozen=True)
class InputTable:
    """An input table. Call it with a session and a data directory to read it."""

    name: str

    @property
    def schema(self) -> StructType:
        """The declared schema, which lets Spark skip schema inference."""
        return INPUT_SCHEMAS[self.name]

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def __call__(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path(data_dir))


# The property register: one row per premises or land parcel in a deed.
register = InputTable("bronze_transactions")

# Corrections to the register; each replaces or deletes an entire deed.
revisions = InputTable("transaction_revisions")

# Financed social housing in Paris: one row per version of a programme.
housing = InputTable("bronze_social_housing")

# Housing stock: one row per commune.
census = InputTable("census_housing")

# The files to download: one row per source.
manifest = InputTable("source_manifest")

# HTTP response log: one row per recorded fetch.
responses = InputTable("source_responses")
