"""Load downloaded files into the raw input tables used by the audit and report jobs."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mansard.operators.column_types import nullify_missing
from mansard.operators.skew import lookup_join
from mansard.plans.bronze.ingest import get_bronze_dir, land_sources
from mansard.schemas import (
    CENSUS_COLUMNS,
    HOUSING_COLUMNS,
    HOUSING_LABELS,
    REGISTER_COLUMNS,
)
from mansard.sources import inputs
from mansard.sources.bronze_files import read_by_label
from mansard.sources.catalogue import get_invalid_files, inspect_archives, inspect_files
from mansard.sources.datasets import CENSUS, SOCIAL_HOUSING, TRANSACTIONS, Dataset
from mansard.sources.file_lists import (
    get_modification_times,
    discover_files,
    is_plain_filename,
)
from mansard.sources.landing import RecordedResponses
from mansard.sources.releases import ParquetTable, replace_together
from mansard.sources.scratch import materialize, get_output_dir
from mansard.sources.tables import publish

TEXT_COLUMNS = {
    inputs.register: REGISTER_COLUMNS,
    inputs.housing: HOUSING_COLUMNS,
    inputs.census: CENSUS_COLUMNS,
}


def load_tables(
    spark: SparkSession,
    bronze_dir: str,
    tables_dir: str,
    arrivals: DataFrame | None = None,
) -> DataFrame:
    """Overwrite the register, housing and census tables in ``tables_dir`` from the bronze files.

    Each row keeps its source ``filename``. ``arrivals`` optionally lists the ``filename`` and
    ``received_at`` of each file to load; it defaults to all files and their modification times.
    Invalid files are skipped and returned with the reason. If the job fails, all three tables are
    left unchanged.
    """
    if arrivals is None:
        arrivals = get_modification_times(discover_files(spark, bronze_dir), bronze_dir)
    arrivals = materialize(arrivals)
    files = inspect_files(arrivals.select("filename"), bronze_dir)
    archives = inspect_archives(arrivals.select("filename"), bronze_dir, CENSUS)

    def read_dataset(
        catalogue: DataFrame,
        dataset: Dataset,
        columns: Sequence[str],
        labels: Mapping[str, str],
    ) -> DataFrame:
        source_labels = [labels.get(name, name) for name in columns]
        raw_df = read_by_label(
            catalogue, bronze_dir, dataset, source_labels, filename="filename"
        )
        return nullify_missing(raw_df.toDF("filename", *columns))

    register = read_dataset(files, TRANSACTIONS, REGISTER_COLUMNS, {})
    table_dfs = {
        inputs.register: lookup_join(register, arrivals, ["filename"]),
        inputs.housing: read_dataset(
            files, SOCIAL_HOUSING, HOUSING_COLUMNS, HOUSING_LABELS
        ),
        inputs.census: _deduplicate_communes(
            read_dataset(archives, CENSUS, CENSUS_COLUMNS, {})
        ),
    }
    replace_together(
        {
            ParquetTable(spark, table.path(tables_dir)): df[
                [*table.schema.names, "filename"]
            ]
            for table, df in table_dfs.items()
        }
    )
    return get_invalid_files(files).union(get_invalid_files(archives))


def _concat_columns(columns: Sequence[str]) -> Column:
    return F.array_join(F.array(*columns), "|", null_replacement="")


def _deduplicate_communes(census: DataFrame) -> DataFrame:
    """Keep the last row per commune, ordered by filename and then by concatenated values."""
    row = F.struct(
        "filename", _concat_columns(CENSUS_COLUMNS).alias("cells"), *CENSUS_COLUMNS
    )
    communes = census.dropna(subset="code_commune").groupBy("code_commune")
    return communes.agg(F.max(row).alias("row")).select("row.*")


def bronze_to_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the downloaded files into the three raw tables and return the union of their rows."""
    out_dir = get_output_dir(spark, out_dir)
    bronze_dir = get_bronze_dir(spark, out_dir)
    tables_dir = f"{out_dir}/tables"
    land_sources(spark, data_dir, bronze_dir)
    origin = RecordedResponses(inputs.responses(spark, data_dir))
    arrivals = origin.arrivals(
        inputs.manifest(spark, data_dir).filter(is_plain_filename())
    )
    publish(
        load_tables(spark, bronze_dir, tables_dir, arrivals),
        f"{out_dir}/reports/faulty_files",
    )

    def list_table_rows(table: inputs.InputTable) -> DataFrame:
        df = ParquetTable(spark, table.path(tables_dir)).read()
        return df.select(
            F.lit(table.name).alias("table_name"),
            "filename",
            _concat_columns(TEXT_COLUMNS[table]).alias("cells"),
            (
                "received_at"
                if table == inputs.register
                else F.lit(None).alias("received_at")
            ),
        )

    return reduce(DataFrame.union, map(list_table_rows, TEXT_COLUMNS))
