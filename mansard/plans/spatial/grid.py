"""Price maps on a longitude/latitude grid."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mansard.functions.geo import has_valid_coordinates, to_grid_cell
from mansard.plans.market.medians import compute_median_prices
from mansard.plans.silver.deeds import read_home_sales

CELL_KEYS = ["cell_x", "cell_y"]


def compute_grid_prices(
    sales: DataFrame, zoom_levels: Sequence[int] = (4, 32, 256)
) -> DataFrame:
    """Compute the count and median price of geocoded sales per cell and ``cells_per_degree``."""
    zoom = F.col("cells_per_degree")
    gridded_sales = (
        sales.filter(has_valid_coordinates())
        .withColumn("cells_per_degree", F.explode(F.lit(list(zoom_levels))))
        .select(zoom, *to_grid_cell(zoom), "prix_m2")
    )
    return compute_median_prices(gridded_sales, ["cells_per_degree", *CELL_KEYS])


def price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate home sale prices by grid cell at three zoom levels."""
    return compute_grid_prices(read_home_sales(spark, data_dir))


def impute_grid_prices(seed_cells: DataFrame, n_rounds: int = 5) -> DataFrame:
    """Iteratively impute ``prix_m2`` for empty cells as the mean of their filled neighbours.

    An empty cell can only be adjacent to the frontier (the cells filled in the previous round), so
    only frontier cells propagate their prices. Each round costs one aggregation and no join.
    """
    offsets = [
        f"struct({dx} AS dx, {dy} AS dy)" for dx, dy in product((0, -1, 1), repeat=2)
    ]
    is_self = F.expr("dx = 0 AND dy = 0")
    fill_round = F.col("fill_round")
    price = F.col("prix_m2")
    filled = seed_cells.select(*CELL_KEYS, F.lit(0).alias("fill_round"), price)
    for iteration in range(1, n_rounds + 1):
        active_offsets = F.slice(
            F.expr(f"array({', '.join(offsets)})"),
            1,
            F.when(fill_round == iteration - 1, 9).otherwise(1),
        )
        filled = (
            filled.select("*", F.inline(active_offsets))
            .groupBy(
                F.expr("cell_x + dx").alias("cell_x"),
                F.expr("cell_y + dy").alias("cell_y"),
            )
            .agg(
                F.coalesce(F.min(F.when(is_self, fill_round)), F.lit(iteration)).alias(
                    "fill_round"
                ),
                F.coalesce(F.min(F.when(is_self, price)), F.avg(price)).alias(
                    "prix_m2"
                ),
            )
        )
    return filled


def price_grid_fill(
    spark: SparkSession, data_dir: str, min_sales: int = 3
) -> DataFrame:
    """Impute missing prices in the finest grid from the cells that have enough sales."""
    cells = compute_grid_prices(read_home_sales(spark, data_dir), zoom_levels=[256])
    seed_cells = cells.filter(F.col("n_sales") >= min_sales)
    return impute_grid_prices(seed_cells.withColumnRenamed("median_prix_m2", "prix_m2"))
