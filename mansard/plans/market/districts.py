"""Prices per m² by Paris district, computed from the silver layer's priced sales."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mansard.functions.numbers import null_to_zero
from mansard.operators.ordering import cumulative_frame, unbounded_frame
from mansard.operators.quantiles import group_quantiles
from mansard.plans.market.medians import compute_median_prices
from mansard.plans.silver.transactions import read_priced_sales
from mansard.schemas import DWELLING_TYPES, PARIS_DISTRICTS
from mansard.sources.scratch import materialize, get_output_dir
from mansard.sources.tables import publish

DISTRICT_YEAR_KEYS = ["arrondissement", "annee_mutation"]

_SUMMARY_NAMES = {"n_values": "n_sales", "mean": "mean_prix_m2"}


def compute_yearly_prices(sales: DataFrame) -> DataFrame:
    """Compute the count, mean and quartiles of the price per m² for each district and year."""
    quartiles = {"q1_prix_m2": 0.25, "median_prix_m2": 0.5, "q3_prix_m2": 0.75}
    summary = group_quantiles(sales, DISTRICT_YEAR_KEYS, "prix_m2", quartiles)
    return summary.withColumnsRenamed(_SUMMARY_NAMES)


def district_year_prices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish sale counts and price per m² statistics by district and year."""
    path = f"{get_output_dir(spark, out_dir)}/gold/district_year_prices"
    return publish(compute_yearly_prices(read_priced_sales(spark, data_dir)), path)


def compute_yearly_medians(sales: DataFrame) -> DataFrame:
    """Compute median prices per district and year, excluding invalid districts and null years."""
    valid_sales = sales.filter(
        F.col("arrondissement").between(*PARIS_DISTRICTS)
    ).dropna(subset="annee_mutation")
    return compute_median_prices(valid_sales, DISTRICT_YEAR_KEYS).drop("n_sales")


def compute_price_growth(sales: DataFrame) -> DataFrame:
    """Compare each district's yearly median with its prior year, first year and other districts."""
    history_window = Window.partitionBy("arrondissement").orderBy("annee_mutation")
    rank_window = Window.partitionBy("annee_mutation").orderBy(F.desc("median_prix_m2"))
    median = F.col("median_prix_m2")
    rank = F.col("price_rank")

    def lag_one_year(value: Column) -> Column:
        is_consecutive = (
            F.lag("annee_mutation").over(history_window) == F.col("annee_mutation") - 1
        )
        return F.when(is_consecutive, F.lag(value).over(history_window))

    return (
        compute_yearly_medians(sales)
        .withColumn("price_rank", F.rank().over(rank_window))
        .select(
            *DISTRICT_YEAR_KEYS,
            median,
            (median / lag_one_year(median)).alias("year_ratio"),
            (median * 100 / F.first(median).over(history_window)).alias("price_index"),
            rank,
            (lag_one_year(rank) - rank).alias("rank_gain"),
        )
    )


def district_price_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track year-over-year changes in each district's median price and rank."""
    return compute_price_growth(read_priced_sales(spark, data_dir))


def compute_room_mix(sales: DataFrame) -> DataFrame:
    """Compute sale count, share and median price by district, dwelling type and room count."""
    rooms = F.col("nombre_pieces_principales")
    room_class = (
        F.when(rooms >= 5, "5+")
        .when(rooms >= 1, rooms.cast("string"))
        .otherwise("unknown")
    )
    homes = sales.filter(F.col("type_local").isin(*DWELLING_TYPES))
    keys = ["arrondissement", "type_local", "room_class"]
    share = F.col("n_sales") / F.sum("n_sales").over(
        Window.partitionBy("arrondissement")
    )
    return compute_median_prices(
        homes.withColumn("room_class", room_class), keys
    ).select(*keys, "n_sales", share.alias("district_share"), "median_prix_m2")


def district_room_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each district's flat and house sales and prices by room count."""
    return compute_room_mix(read_priced_sales(spark, data_dir))


def build_price_histogram(
    sales: DataFrame, bin_width: int = 1000, last_bin_start: int = 30_000
) -> DataFrame:
    """Count sales per district and price bin, including empty bins. The last bin is open-ended."""
    bin_start = (
        F.floor(F.least("prix_m2", F.lit(last_bin_start)) / bin_width) * bin_width
    )
    all_bins = F.sequence(
        F.lit(0).cast("long"), F.lit(last_bin_start), F.lit(bin_width)
    )
    window = Window.partitionBy("arrondissement").orderBy("band_start")
    share = F.sum("n_sales").over(cumulative_frame(window)) / F.sum("n_sales").over(
        unbounded_frame(window)
    )
    return (
        sales.groupBy("arrondissement", bin_start.alias("band"))
        .count()
        .groupBy("arrondissement")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("band", "count"))).alias(
                "counts"
            )
        )
        .select("arrondissement", F.explode(all_bins).alias("band_start"), "counts")
        .withColumn("n_sales", null_to_zero(F.try_element_at("counts", "band_start")))
        .drop("counts")
        .withColumn("cumulative_share", share)
    )


def district_price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of prices per m² for each district, ready for charting."""
    return build_price_histogram(read_priced_sales(spark, data_dir))


def build_price_cube(sales: DataFrame) -> DataFrame:
    """Compute count, mean and median for every grouping set of district, year and property type.

    ``total_level`` is a bitmask of the rolled-up dimensions (4, 2 and 1 respectively), which
    distinguishes subtotals from groups with null keys. Medians are not additive, so each sale is
    replicated to every grouping set.
    """
    bits = {"arrondissement": 4, "annee_mutation": 2, "type_local": 1}
    grouping_id = F.col("total_level")
    exploded_sales = (
        materialize(sales.select(*bits, "prix_m2"))
        .withColumn(
            "total_level", F.explode(F.sequence(F.lit(0), F.lit(sum(bits.values()))))
        )
        .withColumns(
            {
                name: F.when(grouping_id.bitwiseAND(bit) == 0, F.col(name))
                for name, bit in bits.items()
            }
        )
    )
    return group_quantiles(
        exploded_sales,
        ["total_level", *bits],
        "prix_m2",
        {"median_prix_m2": 0.5},
        store=False,
    ).withColumnsRenamed(_SUMMARY_NAMES)


def price_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute counts and prices by district, year and property type, with all subtotals."""
    return build_price_cube(read_priced_sales(spark, data_dir))
