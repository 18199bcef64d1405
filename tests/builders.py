"""Builders for input rows, tables and files. All values are synthetic test data."""

import csv
import datetime
import gzip
import io
import zipfile
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from mansard.schemas import (
    HOUSING_COLUMNS,
    HOUSING_LABELS,
    HOUSING_TOTAL,
    REGISTER_COLUMNS,
)
from mansard.session import (
    MAX_BROADCAST_BYTES,
    MIN_SPLIT_FILE_BYTES,
    MIN_HOT_GROUP_ROWS,
    MIN_SCAN_FILE_BYTES,
)
from mansard.sources import inputs

TABLES = ("register", "revisions", "housing", "census", "manifest", "responses")

# Lower the thresholds so that even tiny groups and files are split and no table is broadcast.
LOW_THRESHOLD_SETTINGS = {
    MIN_HOT_GROUP_ROWS.key: "3",
    MIN_SPLIT_FILE_BYTES.key: "2000",
    MIN_SCAN_FILE_BYTES.key: "0",
    MAX_BROADCAST_BYTES.key: "0",
}
NON_DEFAULT_SETTINGS = {
    "spark.sql.ansi.enabled": "false",
    "spark.sql.session.timeZone": "Pacific/Kiritimati",
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def parse_utc_timestamp(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text).replace(tzinfo=datetime.UTC)


def make_sale(
    id_mutation: str | None = "deed", price="500000", area="50", **cells
) -> dict:
    """Build a register row that passes every filter by default; ``cells`` overrides columns."""
    return {
        "id_mutation": id_mutation,
        "date_mutation": "2021-03-15",
        "nature_mutation": "Vente",
        "valeur_fonciere": price if price is None else str(price),
        "code_commune": "75111",
        "code_departement": "75",
        "nombre_lots": "1",
        "type_local": "Appartement",
        "surface_reelle_bati": area if area is None else str(area),
        "nombre_pieces_principales": "2",
        "received_at": parse_utc_timestamp("2021-05-01"),
    } | cells


def make_revision(revision_id: int, id_mutation: str, **cells) -> dict:
    return make_sale(id_mutation, **cells) | {
        "revision_id": revision_id,
        "is_deleted": False,
    }


def make_tombstone(revision_id: int, id_mutation: str) -> dict:
    return {
        "revision_id": revision_id,
        "is_deleted": True,
        "id_mutation": id_mutation,
        "received_at": parse_utc_timestamp("2022-01-01"),
    }


def make_programme(
    identifiant: str | None = "P1", district="11", total="10", **cells
) -> dict:
    """Build a housing row that is valid by default; ``cells`` overrides columns."""
    return {
        "identifiant": identifiant,
        "adresse": "1 rue des Essais",
        "annee_financement": "2021",
        "bailleur": "Habitat Fictif",
        HOUSING_TOTAL: total,
        "arrondissement": district,
        "date_maj": "2022-01-01",
    } | cells


def make_source(source_key: str, filename: str, url: str | None = None) -> dict:
    url = url or f"https://host.example/{source_key}"
    return {"source_key": source_key, "url": url, "format": "csv", "filename": filename}


def make_response(
    response_id: int, source_key: str, body: bytes | None, status=200, at="2026-01-01"
) -> dict:
    return {
        "response_id": response_id,
        "url": f"https://host.example/{source_key}",
        "fetched_at": parse_utc_timestamp(at),
        "http_status": status,
        "body": body,
    }


def make_downloads(files: Mapping[str, bytes | None]) -> dict[str, list[dict]]:
    """Build the manifest and response rows for a successful download of exactly ``files``."""
    return {
        "manifest": [make_source(name, name) for name in files],
        "responses": [
            make_response(response_id, *file)
            for response_id, file in enumerate(files.items())
        ],
    }


def make_arrow_table(table: inputs.InputTable, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema))


def make_dataframe(
    spark: SparkSession, table: inputs.InputTable, rows: Sequence[dict]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def write_tables(data_dir: Path, **rows_by_table: Sequence[dict]) -> str:
    """Write all input tables to ``data_dir`` as Parquet; omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        table = getattr(inputs, name)
        pq.write_table(
            make_arrow_table(table, rows_by_table.get(name, [])), table.path(data_dir)
        )
    return str(data_dir)


def make_csv_bytes(labels: Sequence[str], rows: Sequence[Sequence], **dialect) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, **{"lineterminator": "\n", **dialect}).writerows([labels, *rows])
    return buffer.getvalue().encode()


def make_register_file(
    rows: Sequence[dict], columns=REGISTER_COLUMNS, **dialect
) -> bytes:
    csv_rows = [[row.get(name) for name in columns] for row in rows]
    return gzip.compress(make_csv_bytes(columns, csv_rows, **dialect))


def make_housing_file(
    rows: Sequence[dict], columns=HOUSING_COLUMNS, **dialect
) -> bytes:
    header = [HOUSING_LABELS.get(name, name) for name in columns]
    csv_rows = [[row.get(name) for name in columns] for row in rows]
    return make_csv_bytes(header, csv_rows, delimiter=";", **dialect)


def make_zip_file(
    members: Mapping[str, bytes], compression: int = zipfile.ZIP_STORED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()
