"""Test jobs that read downloaded files against an in-memory reference parse of the same bytes."""

import csv
import gzip
import io
import re
import zipfile
import zlib
from collections import Counter, defaultdict
from contextlib import suppress
from dataclasses import dataclass, field

import pytest

from mansard.functions.cells import MISSING_TOKENS
from mansard.plans.bronze import file_reports, scans
from mansard.plans.bronze.raw_tables import bronze_to_tables
from mansard.plans.quality.file_audit import silver_run_audit
from mansard.plans.silver.census import STOCK_COUNTS, census_unpack
from mansard.schemas import (
    CENSUS_COLUMNS,
    HOUSING_COLUMNS,
    HOUSING_LABELS,
    REGISTER_COLUMNS,
    SALE_COLUMNS,
)
from mansard.sources.tables import Table
from mansard.specifications import load_specification
from tests.builders import (
    make_downloads,
    make_housing_file,
    make_programme,
    make_register_file,
    make_sale,
    write_tables,
    make_zip_file,
)
from tests.comparison import assert_rows_equal, rows_of, run_sql

NUMBER_PATTERN = re.compile(
    r"\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)\s*", re.A | re.I
)
INTEGER_PATTERN = re.compile(r"\s*[+-]?\d{1,18}\s*", re.A)


@dataclass
class ParsedFile:
    name: str
    dataset: str
    status: str
    header: list[str] = field(default_factory=list)
    rows: list[list[str]] = field(default_factory=list)

    def records(self) -> list[dict]:
        columns = [
            column + "'" * self.header[:i].count(column)
            for i, column in enumerate(self.header)
        ]
        return [
            {
                column: cell
                for column, cell in zip(columns, row)
                if cell not in MISSING_TOKENS
            }
            for row in self.rows
        ]


def parse_file(name: str, dataset: str, body: bytes) -> ParsedFile:
    if not body:
        return ParsedFile(name, dataset, "empty")
    try:
        text = (gzip.decompress(body) if dataset == "transactions" else body).decode(
            "utf-8-sig"
        )
    except (OSError, EOFError, zlib.error):
        return ParsedFile(name, dataset, "bad_gzip")
    except UnicodeDecodeError:
        return ParsedFile(name, dataset, "bad_encoding")
    separator = "," if dataset == "transactions" else ";"
    lines = [
        row
        for row in csv.reader(io.StringIO(text, newline=""), delimiter=separator)
        if row
    ]
    header, *rows = lines or [[]]
    status = "loaded"
    if dataset == "transactions" and set(SALE_COLUMNS) - set(header):
        status = "missing_column"
    if dataset == "social_housing" and any(len(row) > len(header) for row in rows):
        status = "long_row"
    return ParsedFile(name, dataset, status, header, rows if status == "loaded" else [])


def parse_number(cell: str | None) -> float | None:
    return float(cell) if cell is not None and NUMBER_PATTERN.fullmatch(cell) else None


def infer_column_type(values: list[str]) -> str | None:
    if not values:
        return None
    if all(map(INTEGER_PATTERN.fullmatch, values)):
        return "bigint"
    return "double" if all(map(NUMBER_PATTERN.fullmatch, values)) else "string"


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def landed(data_dir) -> dict[str, bytes]:
    return dict(rows_of(run_sql(load_specification("landed_files"), data_dir)))


@pytest.fixture(scope="module")
def files(landed) -> list[ParsedFile]:
    dataset_by_prefix = {
        "valeurs_foncieres": "transactions",
        "logements_sociaux": "social_housing",
    }
    return [
        parse_file(name, dataset, body)
        for name, body in landed.items()
        for prefix, dataset in dataset_by_prefix.items()
        if name.startswith(prefix)
    ]


@pytest.fixture(scope="module")
def pooled_register(files, tmp_path_factory) -> str:
    """Write rows from valid register files to one table, with the filename as ``id_mutation``."""
    rows = [
        record | {"id_mutation": file.name}
        for file in files
        if file.dataset == "transactions"
        for record in file.records()
    ]
    return write_tables(tmp_path_factory.mktemp("pooled"), register=rows)


def test_load_report(spark, data_dir, files):
    expected = [
        (file.name, file.dataset, file.status, len(file.rows)) for file in files
    ]
    assert_rows_equal(file_reports.bronze_load_report(spark, data_dir), expected)


def test_scan_transaction_files(spark, data_dir, files, pooled_register, tmp_path):
    columns = [
        "id_mutation",
        "code_departement",
        "code_commune",
        "deed_date",
        "nature_mutation",
    ]
    reference_table = run_sql(load_specification("register_rows"), pooled_register)
    expected = rows_of(
        reference_table.select(
            [*columns, "lots", "type_local", "area", "price", "rooms"]
        )
    )
    assert_rows_equal(
        file_reports.scan_transaction_files(spark, data_dir, tmp_path), expected
    )
    invalid_files = [
        file
        for file in files
        if file.dataset == "transactions" and file.status != "loaded"
    ]
    assert_rows_equal(
        Table(spark, tmp_path / "reports/faulty_files").read(),
        [(file.name, file.dataset, file.status) for file in invalid_files],
    )


def test_file_schemas(spark, data_dir, files):
    expected = []
    for file in files:
        if (file.dataset, file.status) == ("social_housing", "loaded"):
            for index, column in enumerate(file.header):
                cells = [row[index] for row in file.rows if index < len(row)]
                values = [cell for cell in cells if cell not in MISSING_TOKENS]
                counts = len(values), len(file.rows) - len(values)
                expected.append(
                    (file.name, index + 1, column, infer_column_type(values), *counts)
                )
    assert_rows_equal(file_reports.housing_file_schemas(spark, data_dir), expected)


def test_header_drift(spark, data_dir, files):
    expected = []
    for file in filter(lambda file: file.header, files):
        header_counts = Counter(
            "|".join(f.header) for f in files if f.header and f.dataset == file.dataset
        )
        header, baseline = file.header, min(
            header_counts, key=lambda line: (-header_counts[line], line)
        ).split("|")
        shared = set(header) & set(baseline)
        if header != baseline:
            added, removed = (
                "|".join(sorted(set(columns) - shared))
                for columns in (header, baseline)
            )
            reordered = sorted(shared, key=header.index) != sorted(
                shared, key=baseline.index
            )
            expected.append((file.name, file.dataset, added, removed, reordered))
    assert_rows_equal(file_reports.bronze_header_drift(spark, data_dir), expected)


def test_census_archives(spark, data_dir, landed, tmp_path):
    archives_by_record = defaultdict(set)
    corrupt_archives = set()
    for name, body in landed.items():
        if not name.startswith("recensement_logement"):
            continue
        try:
            archive = zipfile.ZipFile(io.BytesIO(body))
            members = [
                archive.read(m)
                for m in archive.namelist()
                if m.lower().endswith(".csv")
            ]
        except zipfile.BadZipFile:
            corrupt_archives.add(name)
            continue
        for record in (
            r
            for member in members
            for r in parse_file(name, "census", member).records()
        ):
            if "code_commune" in record:
                counts = [parse_number(record.get(column)) for column in STOCK_COUNTS]
                archives_by_record[record["code_commune"], *counts].add(name)
    expected = [(*values, len(names)) for values, names in archives_by_record.items()]
    assert_rows_equal(census_unpack(spark, data_dir, tmp_path), expected)
    report = (
        Table(spark, tmp_path / "reports/faulty_archives")
        .read()
        .filter("status = 'bad_zip'")
    )
    assert {row.filename for row in report.collect()} == corrupt_archives


def test_corrupt_bzip2_member_is_reported_and_skipped(spark, tmp_path):
    valid_zip = make_zip_file(
        {"a.csv": b"code_commune;logements\n75101;7"}, zipfile.ZIP_BZIP2
    )
    # Deliberately corrupt the bzip2 block header.
    files = {"recensement_logement_1.zip": valid_zip.replace(b"1AY&SY", b"broken")}
    data_dir = write_tables(
        tmp_path, **make_downloads(files | {"recensement_logement_2.zip": valid_zip})
    )
    assert_rows_equal(
        census_unpack(spark, data_dir, tmp_path), [("75101", 7.0, None, None, None, 1)]
    )
    report = Table(spark, tmp_path / "reports/faulty_archives").read()
    assert_rows_equal(report, [("recensement_logement_1.zip", "census", "bad_zip")])


def test_raw_tables_contain_all_source_rows(spark, data_dir, landed, files, tmp_path):
    def concat_values(record: dict, columns) -> str:
        return "|".join(
            record.get(HOUSING_LABELS.get(column, column), "") for column in columns
        )

    received_at_query = """
        SELECT filename, arg_max(make_timestamp(epoch_us(fetched_at)), source_key)
        FROM source_manifest JOIN (
            SELECT DISTINCT ON (url) * FROM source_responses
            ORDER BY fetched_at DESC, response_id DESC
        ) USING (url) WHERE http_status = 200 GROUP BY filename"""
    received_at = dict(rows_of(run_sql(received_at_query, data_dir)))
    expected = []
    for file in files:
        is_register = file.dataset == "transactions"
        columns = REGISTER_COLUMNS if is_register else HOUSING_COLUMNS
        timestamp = received_at[file.name] if is_register else None
        table = f"bronze_{file.dataset}"
        expected += [
            (table, file.name, concat_values(record, columns), timestamp)
            for record in file.records()
        ]

    census_rows = []
    for name, body in landed.items():
        with suppress(zipfile.BadZipFile), zipfile.ZipFile(io.BytesIO(body)) as archive:
            members = [
                archive.read(m)
                for m in archive.namelist()
                if m.lower().endswith(".csv")
            ]
            records = [
                r
                for member in members
                for r in parse_file(name, "census", member).records()
            ]
            census_rows += [
                (name, concat_values(r, CENSUS_COLUMNS), r.get("code_commune", ""))
                for r in records
            ]
    row_by_commune = {
        code: ("census_housing", *row, None)
        for *row, code in sorted(census_rows)
        if code
    }
    for _ in ("first run", "rerun"):
        assert_rows_equal(
            bronze_to_tables(spark, data_dir, tmp_path),
            [*expected, *row_by_commune.values()],
        )


def test_write_error_fails_job_instead_of_skipping_file(spark, tmp_path):
    data_dir = write_tables(tmp_path, **make_downloads({"logements_sociaux.csv": b"a"}))
    (tmp_path / "bronze/logements_sociaux.csv/in the way").mkdir(parents=True)
    with pytest.raises(OSError, match="could not be written"):
        file_reports.bronze_load_report(spark, data_dir, tmp_path)


def test_csv_scan_casts_values_to_inferred_types(spark, data_dir):
    columns = run_sql(load_specification("housing_csv_export"), data_dir).to_pydict()
    dtypes = {
        name: infer_column_type(list(filter(None, columns[name]))) or "string"
        for name in columns
    }
    parsers = {"bigint": int, "double": float, "string": str}
    typed_columns = [
        [cell and parsers[dtypes[name]](cell) for cell in columns[name]]
        for name in columns
    ]
    scanned_df = scans.scan_csv_inferred(spark, data_dir)
    assert scanned_df.dtypes == list(dtypes.items())
    assert_rows_equal(scanned_df, zip(*typed_columns))


def test_corrupt_file_fails_only_its_own_dataset(spark, tmp_path):
    files = {
        "valeurs_foncieres_1.csv.gz": make_register_file([make_sale()]),
        # Deliberately truncate the gzip file.
        "valeurs_foncieres_2.csv.gz": make_register_file([make_sale()])[:-10],
        "logements_sociaux_1.csv": make_housing_file([make_programme()]),
        "logements_sociaux_2.csv": make_housing_file(
            [make_programme(), make_programme()]
        ),
    }
    result = scans.scan_or_empty(spark, write_tables(tmp_path, **make_downloads(files)))
    assert_rows_equal(
        result, [("transactions", "load_failed", 0), ("social_housing", "loaded", 3)]
    )
