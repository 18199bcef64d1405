"""Address resolution: assigning one building ID to all variants of an address across sources.

Fuzzy matching on street names generates candidates; parcels and coordinates confirm or reject them.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mansard.functions import addresses, cells
from mansard.functions.geo import has_valid_coordinates
from mansard.operators.column_types import select_with_barrier
from mansard.operators.similarity import find_similar_texts
from mansard.operators.skew import lookup_join
from mansard.plans.quality.codes import district_from_label, district_from_postcode
from mansard.plans.silver.housing import has_valid_district
from mansard.sources import inputs
from mansard.sources.scratch import materialize

# A spelling with at least this many distinct house numbers is treated as a separate street,
# unless a similar spelling has at least DOMINANCE_RATIO times as many.
MIN_ESTABLISHED_HOUSE_NUMBERS = 3
DOMINANCE_RATIO = 5

SUFFIX_LENGTH = 4

# Two spellings are nearby if they occur in the same or adjacent grid zones of about 2 km.
ZONES_PER_DEGREE = 50
_ZONES_PER_ROW = 100_000

_STREET_KEYS = ["commune", "spelling"]
_CANDIDATE_KEYS = ["commune", "spelling", "correction"]


def _extract_address_variants(register: DataFrame, housing: DataFrame) -> DataFrame:
    """Return the distinct address variants in both sources, by parcel and zone."""
    coordinate_cols = {name: cells.number(name) for name in ("longitude", "latitude")}
    district = F.coalesce(
        F.when(has_valid_district(), cells.whole_number("arrondissement")),
        district_from_label(),
        district_from_postcode(),
    )
    register_cols = {
        "source": F.lit("register"),
        "code_commune": cells.text("code_commune"),
        "line": cells.text("adresse_nom_voie"),
        "number": cells.text("adresse_numero"),
        "id_parcelle": cells.text("id_parcelle"),
    }
    housing_cols = {
        "source": F.lit("social_housing"),
        "code_commune": (district + 75100).cast("string"),
        "line": cells.text("adresse"),
    }
    address_rows = select_with_barrier(
        register, register_cols | coordinate_cols
    ).unionByName(
        select_with_barrier(housing, housing_cols | coordinate_cols),
        allowMissingColumns=True,
    )
    grouped = address_rows.dropna(subset="line").groupBy(
        *register_cols, _zone().alias("zone")
    )
    return _with_address_parts(grouped.agg(F.count("*").alias("n_rows")))


def _zone() -> Column:
    """Return the grid zone ID, ignoring coordinate order. Zero (unknown) coordinates yield null."""
    low, high = (
        bound_fn("longitude", "latitude") * ZONES_PER_DEGREE
        for bound_fn in (F.least, F.greatest)
    )
    return F.when(
        has_valid_coordinates() & (low * high != 0),
        F.floor(low) * _ZONES_PER_ROW + F.floor(high),
    )


def _with_address_parts(variants: DataFrame) -> DataFrame:
    """Add ``commune``, ``house_number`` and the normalized street name as ``spelling``.

    The register stores number and street separately, so digits in its street field are treated as
    part of the name unless followed by a street type.
    """
    line = addresses.strip_leading_note(F.col("line"))
    commune_code = F.upper(F.trim("code_commune"))
    may_contain_number = (F.col("source") != "register") | addresses.is_numbered_street(
        line
    )
    number_from_line = F.when(may_contain_number, addresses.house_number(line))
    street = F.when(may_contain_number, addresses.strip_house_number(line)).otherwise(
        line
    )
    return variants.withColumns(
        {
            "commune": F.when(
                commune_code.rlike(r"^\d{4}\z"), F.lpad(commune_code, 5, "0")
            ).otherwise(commune_code),
            "house_number": F.coalesce(
                addresses.house_number(F.col("number")), number_from_line
            ),
            "spelling": addresses.expand_abbreviations(
                addresses.normalize_street(street)
            ),
        }
    )


def _score_spellings(variants: DataFrame) -> DataFrame:
    """Compute ``support`` for each street spelling in a commune, used to pick the canonical one.

    Spellings rank first by distinct house numbers, then by suffix frequency across all streets,
    since a missing or transposed letter there produces a suffix that does not occur in French.
    """
    spelling_counts = materialize(
        variants.groupBy(*_STREET_KEYS)
        .agg(
            F.count_distinct("house_number").alias("numbers"),
            F.sum("n_rows").alias("n_rows"),
        )
        .withColumn("ending", F.right("spelling", F.lit(SUFFIX_LENGTH)))
    )
    suffix_counts = spelling_counts.groupBy("ending").agg(
        F.count("*").alias("n_endings")
    )
    return lookup_join(spelling_counts, suffix_counts, ["ending"]).selectExpr(
        "commune",
        "spelling",
        "struct(numbers, n_endings, n_rows, length(spelling), spelling) AS support",
    )


def _find_typo_candidates(variants: DataFrame) -> DataFrame:
    """Pair each ``spelling`` with every candidate ``correction`` that has higher support.

    A typo is a single edit or a transposition of two letters, and never changes a digit.
    ``is_minor`` flags spellings that are too rare to be treated as a separate street.
    """
    spellings = materialize(_score_spellings(variants))

    def find_similar_pairs(blocking_key: Column, max_edits: int) -> DataFrame:
        keyed_spellings = spellings.withColumn("unchanged", blocking_key)
        return find_similar_texts(
            keyed_spellings, ["unchanged", "commune"], "spelling", max_edits
        )

    single_edits = find_similar_pairs(
        F.regexp_replace("spelling", r"\D+", ""), max_edits=1
    )
    transpositions = find_similar_pairs(
        F.array_join(F.sort_array(F.split("spelling", "")), ""), max_edits=2
    )
    same_digits = F.regexp_replace("text_a", r"\D+", "") == F.regexp_replace(
        "text_b", r"\D+", ""
    )
    lower_support = F.least("a", "b")
    higher_support = F.greatest("a", "b")
    n_house_numbers = lower_support["numbers"]
    is_minor = (n_house_numbers < MIN_ESTABLISHED_HOUSE_NUMBERS) | (
        n_house_numbers * DOMINANCE_RATIO <= higher_support["numbers"]
    )
    return (
        single_edits.unionByName(transpositions.filter(same_digits))
        .join(spellings.toDF("commune", "text_a", "a"), ["commune", "text_a"])
        .join(spellings.toDF("commune", "text_b", "b"), ["commune", "text_b"])
        .select(
            "commune",
            lower_support["spelling"],
            higher_support["spelling"],
            higher_support,
            is_minor,
        )
        .toDF(*_CANDIDATE_KEYS, "support", "is_minor")
    )


def _select_typo_corrections(variants: DataFrame) -> DataFrame:
    """Map each mistyped street ``spelling`` to its ``correction`` in the same commune.

    A shared parcel confirms a correction. Otherwise, a rare spelling is corrected unless both
    spellings have coordinates and never occur near each other. The candidate with the highest
    support is selected, but dropped if it is itself corrected, so corrections do not chain.
    """
    candidates = materialize(_find_typo_candidates(variants))
    parcels = (
        variants.selectExpr(*_STREET_KEYS, "id_parcelle AS place").dropna().distinct()
    )
    zones = materialize(
        variants.selectExpr(*_STREET_KEYS, "zone AS place").dropna().distinct()
    )
    zone_offsets = [
        row * _ZONES_PER_ROW + column for row in (-1, 0, 1) for column in (-1, 0, 1)
    ]
    nearby_zones = zones.withColumn(
        "place",
        F.explode(F.array(*[F.col("place") + offset for offset in zone_offsets])),
    )
    geocoded_spellings = zones.withColumn("place", F.lit(0)).distinct()

    def flag_shared_location(
        spelling_locations: DataFrame, correction_locations: DataFrame, flag_col: str
    ) -> DataFrame:
        """Return candidates whose spelling and correction share a location, setting ``flag_col``."""
        correction_locations = correction_locations.withColumnRenamed(
            "spelling", "correction"
        )
        matches = candidates.join(spelling_locations, _STREET_KEYS).join(
            correction_locations, correction_locations.columns, "left_semi"
        )
        return matches.select(*_CANDIDATE_KEYS, F.lit(True).alias(flag_col)).distinct()

    corrections = materialize(
        candidates.join(
            flag_shared_location(parcels, parcels, "share_a_parcel"),
            _CANDIDATE_KEYS,
            "left",
        )
        .join(
            flag_shared_location(nearby_zones, zones, "are_near"),
            _CANDIDATE_KEYS,
            "left",
        )
        .join(
            flag_shared_location(geocoded_spellings, geocoded_spellings, "are_located"),
            _CANDIDATE_KEYS,
            "left",
        )
        .filter("share_a_parcel OR is_minor AND (are_near OR are_located IS NULL)")
        .groupBy(*_STREET_KEYS)
        .agg(F.max_by("correction", "support").alias("correction"))
    )
    misspellings = corrections.selectExpr("commune", "spelling AS correction")
    return corrections.join(misspellings, ["commune", "correction"], "left_anti")


def _impute_house_numbers(variants: DataFrame) -> DataFrame:
    """Fill a missing house number when the parcel has exactly one on that street.

    ``id_parcelle`` is kept only for rows that originally had no house number.
    """
    parcel_keys = ["commune", "street", "id_parcelle"]
    has_number = F.col("house_number").isNotNull()
    numbered = variants.filter(has_number)
    unnumbered = variants.filter(~has_number)
    unambiguous_numbers = (
        numbered.join(unnumbered, parcel_keys, "left_semi")
        .groupBy(*parcel_keys)
        .agg(
            F.min("house_number").alias("house_number"),
            F.max("house_number").alias("last"),
        )
        .filter("house_number = last")
        .drop("last")
    )
    imputed = lookup_join(
        unnumbered.drop("house_number"), unambiguous_numbers, parcel_keys, "left"
    )
    return numbered.drop("id_parcelle").unionByName(imputed, allowMissingColumns=True)


def resolve_addresses(register: DataFrame, housing: DataFrame) -> DataFrame:
    """Return one row per source, commune code and raw address, with its resolved building.

    An address without a house number gets one row per ``id_parcelle``, which is null for all other
    addresses. Its number is imputed if the parcel has exactly one on that street.

    ``building_id`` is a hash of commune, resolved ``street`` and house number (falling back to
    parcel), so it is stable across sources and runs. It is null if any of the three is unknown.
    """
    variants = materialize(_extract_address_variants(register, housing))
    street = F.nullif(F.coalesce("correction", "spelling"), F.lit(""))
    with_corrections = lookup_join(
        variants, _select_typo_corrections(variants), _STREET_KEYS, "left"
    )
    number_or_parcel = F.coalesce(
        "house_number", F.concat(F.lit("parcel "), "id_parcelle")
    )
    building_key = F.concat(
        "commune", F.lit("|"), number_or_parcel, F.lit("|"), "street"
    )
    return (
        _impute_house_numbers(with_corrections.withColumn("street", street))
        .groupBy(
            "source",
            "code_commune",
            F.concat_ws(" ", "number", "line").alias("address"),
            "id_parcelle",
            "house_number",
            "street",
            F.col("correction").isNotNull().alias("typo_corrected"),
            F.md5(building_key).alias("building_id"),
        )
        .agg(F.sum("n_rows").alias("n_rows"))
    )


def address_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one building ID to all variants of an address across both sources."""
    return resolve_addresses(
        inputs.register(spark, data_dir), inputs.housing(spark, data_dir)
    )
