"""Anomaly scoring of sales to detect data entry errors and non-market prices.

Four signals are computed as robust z-scores:

* price: price per square metre relative to sales of the same kind in the commune or a wider area;
* size: area relative to homes with the same type and number of rooms;
* place: distance from the commune centre, scaled by the commune's own spread;
* resale: price relative to the previous sale of the same premises, unless that was the outlier.

Baselines use medians and quartiles so that the outliers being detected do not distort them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mansard.functions import cells
from mansard.functions.numbers import finite_or_null, positive_or_null
from mansard.operators.column_types import select_with_barrier
from mansard.operators.levels import lookup_levels
from mansard.operators.ordering import with_previous
from mansard.operators.quantiles import group_quantiles
from mansard.schemas import DWELLING_TYPES, HOUSE, SALE
from mansard.sources import inputs
from mansard.sources.scratch import materialize

MIN_PEERS = 10

# The interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349

# Standard deviation floors, which prevent false positives in low-variance groups. They apply to
# log price or log area, coordinates in degrees, and the log price change at resale, respectively.
MIN_LOG_SPREAD = 0.15
MIN_DEGREE_SPREAD = 0.01
RESALE_SPREAD = 0.3

# Only z-scores beyond the tolerance count as evidence. EVEN_ODDS_EVIDENCE maps to a score of 0.5.
Z_SCORE_TOLERANCE = 2.5
EVEN_ODDS_EVIDENCE = 2.0

_PREMISES_KEYS = ["id_parcelle", "lot1_numero", "kind"]
_SIGNALS = ["price_z", "size_z", "place_z", "resale_z"]


def _aggregate_sale_deeds(register: DataFrame) -> DataFrame:
    """Return one row per sale deed with its main premises: a home if any, else the largest."""
    text_cols = (
        "code_departement",
        "code_commune",
        "id_parcelle",
        "lot1_numero",
        "type_local",
    )
    typed_rows = select_with_barrier(
        register.filter(
            (F.col("nature_mutation") == SALE) & cells.text("id_mutation").isNotNull()
        ),
        {
            **{name: cells.text(name) for name in text_cols},
            **{name: cells.number(name) for name in ("longitude", "latitude")},
            "sale_date": cells.date("date_mutation"),
            "price": cells.number("valeur_fonciere"),
            "built": cells.number("surface_reelle_bati"),
            "land": cells.number("surface_terrain"),
            "rooms": cells.whole_number("nombre_pieces_principales"),
        },
        keep=["id_mutation"],
    ).withColumns(
        {
            name: positive_or_null(F.col(name))
            for name in ("price", "built", "land", "rooms")
        }
    )
    main_premises = F.struct(
        F.col("type_local").isin(*DWELLING_TYPES).alias("is_home"),
        F.col("built").alias("main_area"),
        F.coalesce("type_local", F.lit("land")).alias("kind"),
        "sale_date",
        *text_cols[:-1],
        "rooms",
        *[
            finite_or_null(F.col(name)).alias(name)
            for name in ("longitude", "latitude")
        ],
    )
    premises = typed_rows.groupBy(
        "id_mutation", "id_parcelle", "lot1_numero", "type_local", "built"
    ).agg(
        F.max(main_premises).alias("main"),
        F.max("land").alias("land"),
        F.max("price").alias("price"),
        F.min("price").alias("lowest_price"),
    )
    deeds = premises.groupBy("id_mutation").agg(
        F.max("main").alias("main"),
        F.sum("built").alias("built"),
        (F.count("built") > 1).alias("in_block"),
        F.sum("land").alias("land"),
        F.max("price").alias("price"),
        (F.min("lowest_price") < F.max("price"))
        .eqNullSafe(True)
        .alias("price_conflict"),
    )
    area = F.when(F.col("main.kind") == "land", F.col("land")).otherwise(F.col("built"))
    # Cellars and parking spaces have no area, so they are compared on total price.
    price_divisor = F.when(F.col("main.is_home"), area).otherwise(
        F.coalesce(area, F.lit(1.0))
    )
    return deeds.select(
        "id_mutation",
        "main.*",
        "price",
        "price_conflict",
        area.alias("area"),
        area.isNotNull().alias("by_area"),
        "in_block",
        (F.log("price") - F.log(price_divisor)).alias("log_price"),
    )


def _with_z_scores(deeds: DataFrame) -> DataFrame:
    """Add ``price_z``, ``size_z`` and ``place_z``, using one quantile pass for all baselines."""
    log_home_area = F.when(
        F.col("is_home") & F.col("rooms").isNotNull(), F.log("main_area")
    )
    # Premises sold in bulk are priced differently from those sold individually.
    log_price = F.col("log_price")
    segment_keys = ["kind", "by_area", "in_block"]
    baseline_specs: dict[str, tuple[Sequence[str], Column, float]] = {
        "in_commune": (["code_commune", *segment_keys], log_price, MIN_LOG_SPREAD),
        "in_department": (
            ["code_departement", *segment_keys],
            log_price,
            MIN_LOG_SPREAD,
        ),
        "in_country": (segment_keys, log_price, MIN_LOG_SPREAD),
        "by_rooms": (["kind", "rooms"], log_home_area, MIN_LOG_SPREAD),
        "eastwards": (["code_commune"], F.col("longitude"), MIN_DEGREE_SPREAD),
        "northwards": (["code_commune"], F.col("latitude"), MIN_DEGREE_SPREAD),
    }

    def peer_group_key(name: str) -> Column:
        keys = baseline_specs[name][0]
        return F.when(F.col(keys[0]).isNotNull(), F.xxhash64(F.lit(name), *keys)).alias(
            "peers"
        )

    keyed_values = [
        F.struct(peer_group_key(name), v.alias("value"))
        for name, (_, v, _) in baseline_specs.items()
    ]
    observations = deeds.select(F.inline(F.array(*keyed_values))).dropna()
    quartiles = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    baseline_stats = (
        group_quantiles(observations, ["peers"], "value", quartiles, store=False)
        .filter(F.col("n_values") >= MIN_PEERS)
        .selectExpr("peers", "median", f"(q3 - q1) / {NORMAL_IQR} AS spread")
    )

    def z_score(name: str) -> Column:
        _, value, min_spread = baseline_specs[name]
        return (value - F.col(f"{name}.median")) / F.greatest(
            f"{name}.spread", F.lit(min_spread)
        )

    return lookup_levels(
        deeds,
        baseline_stats,
        "peers",
        {name: peer_group_key(name) for name in baseline_specs},
    ).select(
        *deeds.columns,
        F.coalesce(*map(z_score, ["in_commune", "in_department", "in_country"])).alias(
            "price_z"
        ),
        z_score("by_rooms").alias("size_z"),
        F.hypot(z_score("eastwards"), z_score("northwards")).alias("place_z"),
    )


def _with_resale_z_score(deeds: DataFrame) -> DataFrame:
    """Add ``resale_z``, set to zero if the previous sale was further from the market price."""
    is_traceable = (
        F.col("is_home")
        & F.col("log_price").isNotNull()
        & F.col("sale_date").isNotNull()
        & F.col("id_parcelle").isNotNull()
        & (F.col("lot1_numero").isNotNull() | (F.col("kind") == HOUSE))
    ).eqNullSafe(True)
    order_cols = ["sale_date", "id_mutation"]
    lag_cols = ["log_price", "price_z"]
    price_change_z = (F.col("log_price") - F.col("previous.log_price")) / RESALE_SPREAD
    previous_is_outlier = F.abs("previous.price_z") > F.abs("price_z")
    scored_deeds = with_previous(
        deeds.filter(is_traceable), _PREMISES_KEYS, order_cols, lag_cols, store=False
    ).select(
        *deeds.columns,
        F.when(previous_is_outlier, 0.0).otherwise(price_change_z).alias("resale_z"),
    )
    return scored_deeds.unionByName(
        deeds.filter(~is_traceable), allowMissingColumns=True
    )


def score_sales(register: DataFrame) -> DataFrame:
    """Return one row per sale deed with its signals, ``score`` (0 to 1) and ``likely_cause``.

    Signals that cannot be computed are null. Sales scoring at least 0.5 are flagged ``suspicious``.
    """
    deeds = materialize(_with_z_scores(materialize(_aggregate_sale_deeds(register))))

    def excess_z(signal: str) -> Column:
        return F.greatest(F.abs(signal) - Z_SCORE_TOLERANCE, F.lit(0.0))

    is_unusable = F.col("log_price").isNull()
    quality_penalty = (
        (is_unusable | F.col("price_conflict")).cast("int") * 2 * EVEN_ODDS_EVIDENCE
    )
    evidence = F.sqrt(
        sum(excess_z(signal) ** 2 for signal in _SIGNALS) + quality_penalty**2
    )
    price_excess = F.greatest(excess_z("price_z"), excess_z("resale_z"))
    is_underpriced = (
        F.when(excess_z("price_z") > 0, F.col("price_z")).otherwise(F.col("resale_z"))
        < 0
    )
    likely_cause = (
        F.when(F.col("price").isNull(), "unusable_price")
        .when(is_unusable, "unusable_area")
        .when(F.col("price_conflict"), "conflicting_prices")
        .when(
            excess_z("place_z") > F.greatest(price_excess, excess_z("size_z")),
            "wrong_location",
        )
        # An incorrect area also distorts the unit price, so the size signal is weighted higher.
        .when(excess_z("size_z") * 2 > price_excess, "wrong_size")
        .when(is_underpriced, "price_too_low")
        .otherwise("price_too_high")
    )
    is_suspicious = F.col("score") >= 0.5
    return (
        _with_resale_z_score(deeds)
        .withColumn("score", evidence / (evidence + EVEN_ODDS_EVIDENCE))
        .select(
            "id_mutation",
            "sale_date",
            "code_commune",
            "kind",
            "price",
            "area",
            *_SIGNALS,
            "score",
            is_suspicious.alias("suspicious"),
            F.when(is_suspicious, likely_cause).alias("likely_cause"),
        )
    )


def suspicious_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every sale for signs of a data entry error or a non-market price."""
    return score_sales(inputs.register(spark, data_dir))
