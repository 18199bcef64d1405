"""Input table schemas. Raw values are kept as strings, exactly as published."""

from collections.abc import Iterable

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

REGISTER_COLUMNS = (
    "id_mutation",
    "date_mutation",
    "nature_mutation",
    "valeur_fonciere",
    "adresse_numero",
    "adresse_nom_voie",
    "code_postal",
    "code_commune",
    "code_departement",
    "id_parcelle",
    "ancien_id_parcelle",
    "lot1_numero",
    "nombre_lots",
    "type_local",
    "surface_reelle_bati",
    "nombre_pieces_principales",
    "surface_terrain",
    "longitude",
    "latitude",
)

# Register columns used for cleaning. Together, all nine form the deduplication key for a sale.
SALE_COLUMNS = (
    "code_departement",
    "code_commune",
    "date_mutation",
    "nature_mutation",
    "nombre_lots",
    "type_local",
    "surface_reelle_bati",
    "valeur_fonciere",
    "nombre_pieces_principales",
)

HOUSING_TOTAL = "nombre_total_logements_finances"

HOUSING_COLUMNS = (
    "identifiant",
    "adresse",
    "code_postal",
    "annee_financement",
    "bailleur",
    HOUSING_TOTAL,
    "nb_plai",
    "nb_plus",
    "nb_pls",
    "mode_realisation",
    "nature_programme",
    "commentaires",
    "arrondissement",
    "longitude",
    "latitude",
    "date_maj",
)

# Maps housing column names to their header labels in the published CSV, where the two differ.
HOUSING_LABELS = {
    "arrondissement": "Arrondissement",
    HOUSING_TOTAL: "Nombre total de logements financés",
}

CENSUS_COLUMNS = (
    "code_commune",
    "nom_commune",
    "code_departement",
    "code_region",
    "logements",
    "residences_principales",
    "residences_secondaires",
    "logements_vacants",
    "appartements",
    "locataires_sociaux",
)

# Register values: the Paris department code, the sale transaction type, and the dwelling types.
PARIS = "75"
SALE = "Vente"
FLAT = "Appartement"
HOUSE = "Maison"
DWELLING_TYPES = (FLAT, HOUSE)

# Inclusive range of Paris district numbers.
PARIS_DISTRICTS = (1, 20)


def build_string_schema(names: Iterable[str]) -> StructType:
    """Build a schema in which every column is a string."""
    return StructType([StructField(name, StringType()) for name in names])


INPUT_SCHEMAS = {
    "bronze_transactions": build_string_schema(REGISTER_COLUMNS).add(
        "received_at", TimestampType()
    ),
    "transaction_revisions": (
        build_string_schema(REGISTER_COLUMNS)
        .add("received_at", TimestampType())
        .add("revision_id", LongType())
        .add("is_deleted", BooleanType())
    ),
    "bronze_social_housing": build_string_schema(HOUSING_COLUMNS),
    "census_housing": build_string_schema(CENSUS_COLUMNS),
    "source_manifest": build_string_schema(["source_key", "url", "format", "filename"]),
    "source_responses": (
        StructType()
        .add("response_id", LongType())
        .add("url", StringType())
        .add("fetched_at", TimestampType())
        .add("http_status", IntegerType())
        .add("body", BinaryType())
    ),
}
