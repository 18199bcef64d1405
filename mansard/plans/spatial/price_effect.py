"""Ring-based difference-in-differences of sale prices near newly financed social housing.

For each site, the price change from before to after financing is measured in an inner disc and an
outer control ring. The ring captures the neighbourhood trend, so the difference between the two
changes is the effect associated with the programme. This does not establish causality: sites are
not randomly assigned, and the control ring may contain other programmes.

Sales are pre-aggregated by grid cell, and each site is joined to a fixed set of surrounding cells,
which avoids joining individual sales to programmes. Sales are selected by distance only, regardless
of department.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mansard.functions.cells import is_safe_integer
from mansard.functions.geo import EARTH_RADIUS_M, has_valid_coordinates
from mansard.operators.skew import lookup_join
from mansard.plans.market.medians import compute_median_prices
from mansard.plans.silver.deeds import read_home_sales
from mansard.plans.silver.housing import DWELLINGS_COLUMN, read_housing_records
from mansard.sources.scratch import materialize

SQUARE_KEYS = ["east", "north"]

# Whether a sale is included in the study, or the reason it is excluded.
INCLUSION_STATUSES = ("used", "unplaced", "beyond_reach", "off_market")


@dataclass(frozen=True)
class RingStudy:
    """Parameters and estimator for the difference-in-differences study.

    Sales priced above or below the market median by more than a factor of ``max_price_ratio`` are
    excluded as off-market. Sites in the same ``block_m`` block share many sales, so standard errors
    are clustered by block.
    """

    near_m: float = 250
    far_m: float = 600
    years: int = 3
    square_m: float = 100
    block_m: float = 1200
    max_price_ratio: float = 3.0

    def estimate(self, sales: DataFrame, records: DataFrame) -> DataFrame:
        """Estimate the price effect per district, plus a citywide row with a null district.

        ``near_change`` and ``far_change`` are changes in log price relative to the market around
        all sites for the same dwelling type. ``effect`` is their difference: 0.01 is about 1%.

        ``n_programmes_left_out`` counts programmes with no location, year or dwellings, or with no
        sales in one of their four samples. A district with only excluded programmes has no row, but
        they still count towards the citywide total. The citywide row also counts all sales by
        inclusion status.
        """
        programmes = materialize(_get_first_financing(records))
        (latitude,) = programmes.agg(
            F.mode(F.round("latitude", 1), deterministic=True)
        ).first()
        sites = materialize(self._sites(programmes, latitude or 0.0))
        ring_cells = materialize(self._reached(sites))
        sales = materialize(
            self._judged(self._in_squares(sales, latitude or 0.0), ring_cells)
        )
        year = F.col("year")
        financing_year = F.col("annee_financement")
        periods = {
            "before": year.between(financing_year - self.years, financing_year - 1),
            "after": year.between(financing_year + 1, financing_year + self.years),
        }
        sample_filters = {
            f"{ring}_{period}": (F.col("ring") == ring) & in_period
            for ring in ("near", "far")
            for period, in_period in periods.items()
        }
        sizes = {
            name: F.sum(F.when(condition, F.col("n")))
            for name, condition in sample_filters.items()
        }
        means = {
            name: F.sum(F.when(condition, F.col("premium"))) / sizes[name]
            for name, condition in sample_filters.items()
        }
        site_changes = (
            sites.join(_aggregate_ring_sales(ring_cells, sales), SQUARE_KEYS)
            .groupBy(*sites.columns)
            .agg(
                (means["near_after"] - means["near_before"]).alias("near_change"),
                (means["far_after"] - means["far_before"]).alias("far_change"),
                (1 / sum(1 / size for size in sizes.values())).alias("weight"),
            )
            .dropna(subset="weight")
        )
        return _with_exclusion_counts(self._pooled(site_changes), programmes, sales)

    def _in_squares(self, df: DataFrame, latitude: float) -> DataFrame:
        """Add cell keys to geocoded rows, using an equirectangular projection at ``latitude``."""
        cells_per_degree = math.radians(EARTH_RADIUS_M) / self.square_m
        east = F.col("longitude") * (
            cells_per_degree * math.cos(math.radians(latitude))
        )
        north = F.col("latitude") * cells_per_degree
        return df.withColumns(
            {
                axis: F.when(_has_coordinates(), F.floor(coord))
                for axis, coord in zip(SQUARE_KEYS, (east, north))
            }
        )

    def _sites(self, programmes: DataFrame, latitude: float) -> DataFrame:
        """Aggregate valid programmes by financing year, district and grid cell."""
        return (
            self._in_squares(programmes.filter(~F.col("is_unusable")), latitude)
            .groupBy("annee_financement", "arrondissement", *SQUARE_KEYS)
            .agg(
                F.count("*").alias("n_programmes"),
                F.sum(DWELLINGS_COLUMN).alias("n_dwellings"),
            )
        )

    def _reached(self, sites: DataFrame) -> DataFrame:
        """Expand each ``site`` cell into the cells of its inner disc and outer ring."""
        max_offset = int(self.far_m // self.square_m)
        offsets = F.sequence(F.lit(-max_offset), F.lit(max_offset))
        distance = F.hypot("eastwards", "northwards") * self.square_m
        return (
            sites.select(*SQUARE_KEYS)
            .distinct()
            .withColumn("eastwards", F.explode(offsets))
            .withColumn("northwards", F.explode(offsets))
            .filter(distance <= self.far_m)
            .select(
                F.struct(*SQUARE_KEYS).alias("site"),
                F.when(distance <= self.near_m, "near").otherwise("far").alias("ring"),
                F.expr("east + eastwards AS east"),
                F.expr("north + northwards AS north"),
            )
        )

    def _judged(self, sales: DataFrame, ring_cells: DataFrame) -> DataFrame:
        """Return each sale's cell, year, status (``fate``) and log premium over the market median."""
        market_keys = ["year", "type_local"]
        study_cells = ring_cells.select(
            *SQUARE_KEYS, F.lit(True).alias("in_reach")
        ).distinct()
        sales = sales.withColumn("year", F.year("sale_date")).select(
            *SQUARE_KEYS, *market_keys, "prix_m2"
        )
        sales = materialize(lookup_join(sales, study_cells, SQUARE_KEYS, "left"))
        medians = compute_median_prices(
            sales.filter("in_reach"), market_keys, store=False
        )
        premium = F.log("prix_m2") - F.log("median_prix_m2")
        status = (
            F.when(F.col("east").isNull(), "unplaced")
            .when(F.col("in_reach").isNull(), "beyond_reach")
            .when(F.abs(premium) > math.log(self.max_price_ratio), "off_market")
            .otherwise("used")
        )
        with_medians = lookup_join(sales, medians, market_keys, "left")
        return with_medians.select(
            *SQUARE_KEYS, "year", premium.alias("premium"), status.alias("fate")
        )

    def _pooled(self, site_changes: DataFrame) -> DataFrame:
        """Pool the site estimates, using precision weights based on their four sample sizes."""
        block = F.struct(
            *[
                F.floor(F.col(axis) * self.square_m / self.block_m)
                for axis in SQUARE_KEYS
            ]
        )
        weight = F.col("weight")
        block_totals = (
            site_changes.withColumn("block", block)
            .groupingSets(
                [["arrondissement", "block"], ["block"]], "arrondissement", "block"
            )
            .agg(
                F.sum("n_programmes").alias("n_programmes"),
                F.sum("n_dwellings").alias("n_dwellings"),
                F.sum(weight).alias("weight"),
                F.sum(weight * F.col("near_change")).alias("near"),
                F.sum(weight * F.col("far_change")).alias("far"),
            )
        )

        def weighted_mean(weighted_sum: Column) -> Column:
            return F.sum(weighted_sum) / F.sum(weight)

        diff = F.col("near") - F.col("far")
        n_blocks = F.count("*")
        effect = weighted_mean(diff)
        residual_ss = (
            F.sum(diff**2)
            - 2 * effect * F.sum(diff * weight)
            + effect**2 * F.sum(weight**2)
        )
        variance = F.try_divide(
            F.greatest(residual_ss, F.lit(0.0)) * n_blocks, n_blocks - 1
        )
        return block_totals.groupBy("arrondissement").agg(
            F.sum("n_programmes").alias("n_programmes"),
            F.sum("n_dwellings").alias("n_dwellings"),
            n_blocks.alias("n_blocks"),
            weighted_mean(F.col("near")).alias("near_change"),
            weighted_mean(F.col("far")).alias("far_change"),
            effect.alias("effect"),
            (F.sqrt(variance) / F.sum(weight)).alias("std_error"),
        )


def _has_coordinates() -> Column:
    """Check for valid coordinates, treating (0, 0) as missing."""
    return has_valid_coordinates() & (
        (F.col("longitude") != 0) | (F.col("latitude") != 0)
    )


def _get_first_financing(records: DataFrame) -> DataFrame:
    """Deduplicate to the earliest financing record per programme, preferring valid records."""
    is_usable = (
        _has_coordinates()
        & is_safe_integer(F.col("arrondissement"))
        & (F.col(DWELLINGS_COLUMN) > 0)
        & F.col("annee_financement").isNotNull()
    ).eqNullSafe(True)
    record = F.struct(
        (~is_usable).alias("is_unusable"),
        "annee_financement",
        F.col("arrondissement").cast("long").alias("arrondissement"),
        *[
            F.when(is_usable, F.col(name)).alias(name)
            for name in ("longitude", "latitude")
        ],
        DWELLINGS_COLUMN,
    )
    by_id = records.dropna(subset="identifiant").groupBy("identifiant")
    without_id = records.filter(F.col("identifiant").isNull()).select(
        record.alias("first")
    )
    return (
        by_id.agg(F.min(record).alias("first"))
        .select("first")
        .union(without_id)
        .select("first.*")
    )


def _aggregate_ring_sales(ring_cells: DataFrame, sales: DataFrame) -> DataFrame:
    """Count included sales and sum their log price premiums per site cell, ring and year."""
    premiums = (
        sales.filter(F.col("fate") == "used")
        .groupBy(*SQUARE_KEYS, "year")
        .agg(F.count("*").alias("n"), F.sum("premium").alias("premium"))
    )
    return (
        ring_cells.join(premiums, SQUARE_KEYS)
        .groupBy("site", "ring", "year")
        .agg(F.sum("n").alias("n"), F.sum("premium").alias("premium"))
        .select("site.*", "ring", "year", "n", "premium")
    )


def _with_exclusion_counts(
    estimates: DataFrame, programmes: DataFrame, sales: DataFrame
) -> DataFrame:
    join_keys = ["arrondissement"]
    programme_counts = programmes.rollup(*join_keys).agg(F.count("*").alias("n_known"))
    status_counts = sales.agg(
        F.lit(None).cast("long").alias("arrondissement"),
        *[
            F.count_if(F.col("fate") == status).alias(f"n_sales_{status}")
            for status in INCLUSION_STATUSES
        ],
    )
    n_excluded = F.col("n_known") - F.col("n_programmes")
    with_counts = lookup_join(estimates, programme_counts, join_keys).withColumn(
        "n_programmes_left_out", n_excluded
    )
    return lookup_join(with_counts.drop("n_known"), status_counts, join_keys, "left")


def social_housing_price_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price change near new social housing relative to sales farther away."""
    sales = read_home_sales(spark, data_dir)
    records = read_housing_records(spark, data_dir)
    return RingStudy().estimate(sales, records)
