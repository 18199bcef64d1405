"""Test that splitting a disproportionately large file does not change the data read."""

import csv
import gzip
import io
import tracemalloc
from pathlib import Path

import hypothesis
import pytest
from hypothesis import strategies as st

from mansard.schemas import REGISTER_COLUMNS
from mansard.sources.bronze_files import load_dataset
from mansard.sources.catalogue import inspect_files
from mansard.sources.datasets import TRANSACTIONS
from mansard.sources.file_lists import discover_files
from mansard.sources.file_tasks import CHUNK_BYTES, FileStore, cut_csv, split_csv
from tests.builders import (
    LOW_THRESHOLD_SETTINGS,
    make_housing_file,
    make_programme,
    make_register_file,
    make_sale,
    settings,
)
from tests.comparison import assert_rows_equal

SALE_ROWS = [
    make_sale(f"deed {n**5}", adresse_nom_voie=f'rue "{n}",\nsur cour')
    for n in range(700)
]
HOUSING_CSV = make_housing_file(
    [make_programme(f"P{n}", commentaires='a;\n"b"') for n in range(700)]
)


@hypothesis.settings(max_examples=2000, deadline=None, database=None)
@hypothesis.given(st.text('a,"\r\n', max_size=40), st.integers(1, 12), st.booleans())
def test_splits_repeat_header_and_preserve_rows(text, split_bytes, has_bom):
    def parse_records(content: str) -> list[list[str]]:
        return [row for row in csv.reader(io.StringIO(content, newline="")) if row]

    stream = io.BytesIO(text.encode("utf-8-sig" if has_bom else "utf-8"))
    splits = [
        parse_records(split.decode()) for split in split_csv(stream, ",", split_bytes)
    ]
    assert all(split[:1] == parse_records(text)[:1] for split in splits)
    assert [row for split in splits for row in split[1:]] == parse_records(text)[1:]


@pytest.mark.parametrize(
    "text", [b"a,b\n1,2\n", b"a,b\r\n1,2\r\n", b"a,b\n", b"a,b", b""]
)
def test_small_file_yields_single_split(text):
    assert list(split_csv(io.BytesIO(text), ",", CHUNK_BYTES)) == [text]


def test_peak_memory_stays_below_split_size(tmp_path):
    header = b"number,street\n"
    split_bytes = 16 * CHUNK_BYTES
    dir_uri = f"file:{tmp_path}"
    body = b"".join(b'%d,"%b"\n' % (n, b'rue ""haute"",\n' * 60) for n in range(45_000))
    (tmp_path / "huge.csv.gz").write_bytes(gzip.compress(header + body, 1))
    tracemalloc.start()
    try:
        (file_info,) = cut_csv(
            FileStore(dir_uri), "huge.csv.gz", ",", True, dir_uri, split_bytes
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < split_bytes

    splits = [Path(uri.removeprefix("file:")).read_bytes() for uri in file_info.pieces]
    assert [round(len(split) / CHUNK_BYTES) for split in splits] == [16, 16, 7]
    assert all(
        split.startswith(header) and split.endswith(b'\n"\n') for split in splits
    )
    assert b"".join(split.removeprefix(header) for split in splits) == body


@pytest.mark.parametrize("other_order", [REGISTER_COLUMNS, REGISTER_COLUMNS[::-1]])
def test_every_row_is_read_once(spark, tmp_path, other_order):
    (tmp_path / "valeurs_foncieres_huge.csv.gz").write_bytes(
        make_register_file(SALE_ROWS[2:])
    )
    (tmp_path / "valeurs_foncieres_tiny.csv.gz").write_bytes(
        make_register_file(SALE_ROWS[:2], other_order)
    )
    with settings(spark, LOW_THRESHOLD_SETTINGS):
        df = load_dataset(
            spark, str(tmp_path), TRANSACTIONS, ["id_mutation", "adresse_nom_voie"]
        )
    assert_rows_equal(
        df, [(row["id_mutation"], row["adresse_nom_voie"]) for row in SALE_ROWS]
    )
    partition_counts = (
        df.selectExpr("spark_partition_id() AS task").groupBy("task").count().collect()
    )
    assert (
        max(partition["count"] for partition in partition_counts) < len(SALE_ROWS) / 2
    )


# All but the first file are deliberately invalid: corrupted near the end or missing columns.
@pytest.mark.parametrize(
    ("name", "content", "status"),
    [
        ("logements_sociaux.csv", HOUSING_CSV, "loaded"),
        ("logements_sociaux.csv", HOUSING_CSV + b";" * 16, "long_row"),
        ("logements_sociaux.csv", HOUSING_CSV + b"\xe9", "bad_encoding"),
        ("valeurs_foncieres.csv.gz", make_register_file(SALE_ROWS)[:-5], "bad_gzip"),
        ("valeurs_foncieres.csv.gz", gzip.compress(HOUSING_CSV, 0), "missing_column"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_split_file_status_reflects_entire_file(spark, tmp_path, name, content, status):
    (tmp_path / name).write_bytes(content)
    with settings(spark, LOW_THRESHOLD_SETTINGS):
        (entry,) = inspect_files(
            discover_files(spark, str(tmp_path)), str(tmp_path)
        ).collect()
    assert entry.status == status
    if status == "loaded":
        assert entry.n_rows == 700 and len(entry.pieces) > 10
