"""Download locations of the three public datasets."""

from pyspark.sql import DataFrame, SparkSession

from mansard.sources import inputs
from mansard.sources.literals import create_small_dataframe

# (source key, URL, format, bronze filename) for the property register, financed social housing in
# Paris, and the housing stock census.
PUBLIC_SOURCES = (
    (
        "transactions",
        "https://static.data.gouv.fr/resources/demandes-de-valeurs-foncieres-geolocalisees/20251024-114956/dvf.csv.gz",
        "csv",
        "valeurs_foncieres.csv.gz",
    ),
    (
        "social_housing",
        "https://opendata.paris.fr/api/explore/v2.1/catalog/datasets/logements-sociaux-finances-a-paris/exports/csv?use_labels=true",
        "csv",
        "logements_sociaux.csv",
    ),
    (
        "census",
        "https://www.insee.fr/fr/statistiques/fichier/8202349/base-cc-logement-2021_csv.zip",
        "zip",
        "recensement_logement.zip",
    ),
)


def build_public_manifest(spark: SparkSession) -> DataFrame:
    """Build the ingestion manifest for the three public sources."""
    return create_small_dataframe(spark, PUBLIC_SOURCES, inputs.manifest.schema)
