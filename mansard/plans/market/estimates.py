"""Low-cost approximations: sketch-based aggregates and a sample for exploratory analysis."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mansard.functions import cells
from mansard.operators.ordering import with_row_index
from mansard.plans.silver.deeds import read_home_sales
from mansard.plans.silver.transactions import parse_sale_columns
from mansard.schemas import SALE_COLUMNS
from mansard.sources import inputs
from mansard.sources.scratch import get_output_dir
from mansard.sources.tables import publish

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# HyperLogLog precisions, for standard errors of about 0.8 % and 0.4 %.
PARCEL_SKETCH_BITS = 14
DUPLICATE_SKETCH_BITS = 16


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p10, p50 and p90 prices per department; a null department is the national rollup."""
    deciles = F.percentile_approx("prix_m2", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return (
        read_home_sales(spark, data_dir)
        .rollup("code_departement")
        .agg(
            F.count("*").alias("n_sales"),
            *[
                deciles[index].alias(name)
                for index, name in enumerate(["p10", "p50", "p90"])
            ],
        )
    )


def _estimate_cardinality(sketch: Column) -> Column:
    """Estimate the distinct count from a HyperLogLog sketch.

    An unmerged sketch's estimate depends on insertion order. Merging the sketch with itself removes
    that dependency, so the same values give the same estimate regardless of read order.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def build_parcel_sketches(register: DataFrame) -> DataFrame:
    """Count rows and build HyperLogLog sketches of parcels and deeds per department and year."""
    return (
        register.groupBy(
            cells.text("code_departement").alias("code_departement"),
            F.year(cells.date("date_mutation")).alias("deed_year"),
        )
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(cells.text("id_parcelle"), PARCEL_SKETCH_BITS).alias(
                "parcels"
            ),
            F.hll_sketch_agg(cells.text("id_mutation"), PARCEL_SKETCH_BITS).alias(
                "deeds"
            ),
        )
        .dropna(subset=["code_departement", "deed_year"])
    )


def combine_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches across loads into yearly and all-time distinct counts per department."""
    keys = ["code_departement", "deed_year"]
    return sketches.groupingSets([keys, keys[:1]], *keys).agg(
        F.sum("n_rows").alias("n_rows"),
        _estimate_cardinality(F.hll_union_agg("parcels")).alias("approx_parcels"),
        _estimate_cardinality(F.hll_union_agg("deeds")).alias("approx_deeds"),
    )


def approx_distinct_parcels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish mergeable sketches and estimate each department's distinct parcels and deeds."""
    path = f"{get_output_dir(spark, out_dir)}/gold/parcel_sketches"
    return combine_sketches(
        publish(build_parcel_sketches(inputs.register(spark, data_dir)), path)
    )


def approx_duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the register's duplicates per department without shuffling its rows."""
    # xxhash64 skips nulls, so include null flags to distinguish which columns are null.
    row_hash = F.xxhash64(*SALE_COLUMNS, *map(F.isnull, SALE_COLUMNS))
    n_rows = F.count("*")
    n_distinct = F.least(
        _estimate_cardinality(F.hll_sketch_agg(row_hash, DUPLICATE_SKETCH_BITS)), n_rows
    )
    return (
        parse_sale_columns(inputs.register(spark, data_dir))
        .groupBy("code_departement")
        .agg(
            n_rows.alias("n_rows"),
            n_distinct.alias("approx_distinct"),
            (n_rows - n_distinct).alias("approx_duplicates"),
        )
    )


def stratified_sample(
    sales: DataFrame, downsample_factor: int = 10, seed: int = 0
) -> DataFrame:
    """Sample exactly ``ceil(count / downsample_factor)`` sales per department and dwelling type.

    Sales are selected in order of their hashed ID, so the sample is deterministic.
    """
    stratum_keys = ["code_departement", "type_local"]
    columns = ["id_mutation", *stratum_keys, "sale_date", "prix_m2"]
    hashed_sales = sales.select(
        *columns, F.xxhash64(F.lit(seed), "id_mutation").alias("ticket")
    )
    sample_size = F.ceil(F.col("group_rows") / downsample_factor)
    return (
        with_row_index(hashed_sales, stratum_keys, order=["ticket", "id_mutation"])
        .filter(F.col("rows_before") < sample_size)
        .select(*columns, (F.col("group_rows") / sample_size).alias("sample_weight"))
    )


def stratified_sales_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible 10% stratified sample of home sales, with sample weights."""
    return stratified_sample(read_home_sales(spark, data_dir))
