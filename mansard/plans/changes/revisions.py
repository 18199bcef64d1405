"""Apply the publisher's revisions to the register and its downstream tables.

A revision replaces all rows of one deed or deletes the deed. For each deed, only the revision with
the highest ``revision_id`` applies, regardless of arrival order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mansard.functions import cells
from mansard.functions.numbers import is_positive
from mansard.operators.repeats import content_checksum
from mansard.operators.skew import lookup_join
from mansard.plans.market.districts import DISTRICT_YEAR_KEYS
from mansard.plans.market.medians import compute_median_prices
from mansard.plans.silver.transactions import (
    SILVER_COLUMNS,
    filter_valid_rows,
    priced_sales,
    with_derived_columns,
)
from mansard.schemas import SALE_COLUMNS
from mansard.sources import inputs
from mansard.sources.scratch import materialize, get_output_dir
from mansard.sources.tables import KeyedTable, Table, publish

DEED_KEYS = ["id_mutation"]


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return one row per revised deed, with its latest revision ID and delete flag in ``newest``."""
    return materialize(
        revisions.filter(cells.text("id_mutation").isNotNull())
        .groupBy(*DEED_KEYS)
        .agg(F.max(F.struct("revision_id", "is_deleted")).alias("newest"))
    )


def _get_latest_revision_rows(revisions: DataFrame, latest: DataFrame) -> DataFrame:
    """Return the rows of each deed's latest revision, keeping only tombstones for a deletion."""
    is_latest = F.struct("revision_id", "is_deleted") == F.col("newest")
    return (
        lookup_join(revisions, latest, DEED_KEYS, store=False)
        .filter(is_latest)
        .drop("newest")
    )


def _merge_with_tombstones(
    register: DataFrame, revisions: DataFrame, latest: DataFrame
) -> DataFrame:
    unrevised = lookup_join(register, latest, DEED_KEYS, "left_anti", store=False)
    return unrevised.withColumn("is_deleted", F.lit(False)).unionByName(
        _get_latest_revision_rows(revisions, latest), allowMissingColumns=True
    )


def _drop_deleted(df: DataFrame) -> DataFrame:
    return df.filter(~F.col("is_deleted")).drop("is_deleted")


def apply_revisions(register: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the raw register rows with the revisions applied."""
    return _drop_deleted(
        _merge_with_tombstones(register, revisions, get_latest_revisions(revisions))
    )


class StoredRegister:
    """Merge-on-read register table that accepts revisions without a full rewrite.

    Merges append only the revised deeds, and reads filter out superseded rows. Tombstones are
    retained so that a late-arriving older revision cannot restore a deleted deed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path)

    def create(self, register: DataFrame) -> None:
        """Write the published register unless already loaded, preserving merged revisions."""
        (checksum,) = register.agg(content_checksum(register.columns)).first()
        if checksum in self.table.sources():
            return
        revision_defaults = {
            "revision_id": F.lit(None).cast("long"),
            "is_deleted": F.lit(False),
        }
        rows = register.withColumns(revision_defaults)
        if self.table.exists():
            rows = rows.unionByName(self.table.read().dropna(subset="revision_id"))
        self.table.replace(rows, sources=[checksum])

    def merge(self, revisions: DataFrame) -> None:
        """Append newer revisions and any missing rows of the latest stored revisions.

        A revision may span several batches. A redelivered row is appended only for the copies that
        exceed its stored count.
        """
        existing = self.table.read().dropna(subset="revision_id")
        incoming = revisions.select(*existing.columns)
        latest_rows = _get_latest_revision_rows(
            incoming, get_latest_revisions(incoming.union(existing))
        )
        self.table.append(latest_rows.select(*existing.columns).exceptAll(existing))

    def compact(self) -> None:
        """Rewrite the table without its superseded rows."""
        self.table.replace(self._current(), sources=sorted(self.table.sources()))

    def read(self) -> DataFrame:
        """Return the revised register; ``revision_id`` is null on rows that were never revised."""
        return _drop_deleted(self._current())

    def _current(self) -> DataFrame:
        stored = self.table.read()
        is_revision = F.col("revision_id").isNotNull()
        revisions = stored.filter(is_revision)
        return _merge_with_tombstones(
            stored.filter(~is_revision), revisions, get_latest_revisions(revisions)
        )


def transactions_revision_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the revisions into the stored register, upserting and deleting deeds."""
    stored = StoredRegister(spark, f"{get_output_dir(spark, out_dir)}/silver/register")
    stored.create(inputs.register(spark, data_dir))
    stored.merge(inputs.revisions(spark, data_dir))
    parsers = {
        "id_mutation": cells.text,
        "revision_id": F.col,
        "date_mutation": cells.date,
        "nature_mutation": cells.text,
        "code_commune": cells.text,
        "id_parcelle": cells.text,
        "type_local": cells.text,
        "surface_reelle_bati": cells.number,
        "valeur_fonciere": cells.number,
    }
    return stored.read().select(
        *[parse(name).alias(name) for name, parse in parsers.items()]
    )


def compute_silver_changes(register: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return silver rows whose occurrence count the revisions change, with before and after counts.

    Each sale is flagged with the releases it belongs to, so both are deduplicated in one shuffle.
    """
    latest = get_latest_revisions(revisions)
    published = lookup_join(
        filter_valid_rows(register, keep=DEED_KEYS), latest, DEED_KEYS, "left"
    ).selectExpr(*SALE_COLUMNS, "true AS before", "newest IS NULL AS after")
    revised = filter_valid_rows(
        _drop_deleted(_get_latest_revision_rows(revisions, latest))
    ).selectExpr(*SALE_COLUMNS, "false AS before", "true AS after")
    sales = (
        published.unionByName(revised)
        .groupBy(*SALE_COLUMNS)
        .agg(F.bool_or("before").alias("before"), F.bool_or("after").alias("after"))
    )
    return (
        with_derived_columns(sales)
        .dropna(subset="arrondissement")
        .groupBy(*SILVER_COLUMNS)
        .agg(
            F.count_if("before").alias("n_before"), F.count_if("after").alias("n_after")
        )
        .withColumn("net_change", F.col("n_after") - F.col("n_before"))
        .filter(F.col("net_change") != 0)
    )


def silver_revision_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the silver changes caused by the revisions, for consumers of the previous release."""
    changes = compute_silver_changes(
        inputs.register(spark, data_dir), inputs.revisions(spark, data_dir)
    )
    return publish(changes, f"{get_output_dir(spark, out_dir)}/silver/revision_changes")


class DistrictPrices:
    """Table of sale counts and median prices per district and year, with their initial values."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, DISTRICT_YEAR_KEYS)

    def build(self, register: DataFrame) -> None:
        """Fully rebuild the table from the register as originally published."""
        prices = compute_median_prices(
            priced_sales(register).dropna(subset=DISTRICT_YEAR_KEYS), DISTRICT_YEAR_KEYS
        )
        self.table.replace(
            prices.selectExpr(
                "*", "n_sales AS previous_n_sales", "median_prix_m2 AS previous_median"
            )
        )

    def refresh(self, register: DataFrame, revisions: DataFrame) -> None:
        """Recompute the old and new groups of each revised deed, and delete groups left empty.

        ``revisions`` must be the full revision history. Superseded revisions also mark their group
        as affected, because an earlier refresh may have applied them.
        """
        latest = get_latest_revisions(revisions)
        superseded = lookup_join(register, latest, DEED_KEYS, "left_semi", store=False)
        changed_rows = filter_valid_rows(superseded).union(filter_valid_rows(revisions))
        affected_keys = materialize(
            with_derived_columns(changed_rows)
            .select(*DISTRICT_YEAR_KEYS)
            .distinct()
            .dropna()
        )

        rows = filter_valid_rows(
            _drop_deleted(_merge_with_tombstones(register, revisions, latest))
        )
        rows = with_derived_columns(
            rows.withColumn("date_text", F.col("date_mutation"))
        )
        sales = lookup_join(
            rows, affected_keys, DISTRICT_YEAR_KEYS, "left_semi"
        ).distinct()
        baseline = self.table.read().drop("n_sales", "median_prix_m2")
        updates = materialize(
            compute_median_prices(
                sales.filter(is_positive(F.col("prix_m2"))), DISTRICT_YEAR_KEYS
            ).join(baseline, DISTRICT_YEAR_KEYS, "left")
        )
        self.table.upsert(
            updates,
            deletes=affected_keys.join(updates, DISTRICT_YEAR_KEYS, "left_anti"),
        )


def district_prices_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the district prices, rewriting only groups affected by revisions."""
    register = inputs.register(spark, data_dir)
    prices = DistrictPrices(
        spark, f"{get_output_dir(spark, out_dir)}/gold/district_prices"
    )
    if not prices.table.exists():
        prices.build(register)
    prices.refresh(register, inputs.revisions(spark, data_dir))
    return prices.table.read()
