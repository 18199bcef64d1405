"""Test that CSV parsing does not depend on the reader used or on other files in the directory."""

import csv
import io
import random

import pytest

from mansard.session import MIN_SCAN_FILE_BYTES
from mansard.sources import file_tasks
from mansard.sources.bronze_files import load_dataset, read_by_label
from mansard.sources.catalogue import inspect_files
from mansard.sources.datasets import Dataset
from mansard.sources.file_lists import discover_files
from tests.builders import settings
from tests.comparison import assert_rows_equal

NOTES_DATASET = Dataset("notes", "notes", ";")
NO_MIN_SCAN_SIZE_CONF = {MIN_SCAN_FILE_BYTES.key: "0"}


@pytest.mark.parametrize("session", [{}, NO_MIN_SCAN_SIZE_CONF])
def test_line_endings_and_column_order_do_not_affect_values(spark, tmp_path, session):
    raw_fields = ['"Lilas" A', "Lilas A", 'dit "le Vert"', '"a;""b""\nc"', " x ", "\\"]
    parsed_values = ["Lilas A", "Lilas A", 'dit "le Vert"', 'a;"b"\nc', " x ", "\\"]
    expected = []
    for i, (field, value) in enumerate(zip(raw_fields, parsed_values)):
        for eol in ("\n", "\r\n", "\r"):
            for lines in (["a;b", f"{field};{i}"], ["b;a", f"{i};{field}"]):
                (tmp_path / f"notes_{len(expected)}.csv").write_text(
                    eol.join(lines), newline=""
                )
                expected.append((value, str(i)))
    with settings(spark, session):
        assert_rows_equal(
            load_dataset(spark, str(tmp_path), NOTES_DATASET, ["a", "b"]), expected
        )


def test_irregular_file_does_not_affect_how_other_files_are_read(spark, tmp_path):
    (tmp_path / "notes_more/deeper").mkdir(parents=True)
    regular_files = {
        "notes_lf.csv": b"a;b\n1;2\n",
        "notes_more/deeper/crlf.csv": b"b;a\r\n2;1\r\n",
    }
    other_files = {
        "notes_odd.csv": b'a;b\n"1\r" ;2\n',
        "notes_more/_SUCCESS": b"",
        "other.csv": b"\xff",
    }
    for name, content in (regular_files | other_files).items():
        (tmp_path / name).write_bytes(content)
    with settings(spark, NO_MIN_SCAN_SIZE_CONF):
        df = load_dataset(spark, str(tmp_path), NOTES_DATASET, ["a", "b"])
    scanned_uris = [uri for uri in df.inputFiles() if uri.endswith(".csv")]
    assert sorted(scanned_uris) == [
        (tmp_path / name).as_uri() for name in regular_files
    ]
    assert_rows_equal(df, [("1", "2"), ("1", "2"), ("1\r ", "2")])


def test_both_readers_match_stdlib_csv_on_random_files(spark, tmp_path):
    rng, expected = random.Random(0), []
    common_tokens = ["x", "é", " ", "\t", "#", "\\", "\ufeff", ";", ";", ';"";']
    for i in range(400):
        eol = rng.choice(["\n", "\r\n"])
        irregular_chars = rng.choice([[], [], ['"', "\r", "\n", "\0"]])
        file_tokens = [
            eol,
            eol,
            eol,
            f'{eol}"q\n;""\\";',
            f';" \n"{eol}',
            *irregular_chars,
        ]
        body = "".join(rng.choices(common_tokens + file_tokens, k=rng.randrange(25)))
        text = (
            f"{rng.choice(['', eol])}a;b;c{eol}{body}{'x' if irregular_chars else ''}"
        )
        (tmp_path / f"notes_{i}.csv").write_bytes(
            text.encode(rng.choice(["utf-8", "utf-8-sig"]))
        )
        _, *records = filter(
            None, csv.reader(io.StringIO(text, newline=""), delimiter=";")
        )
        expected += [(f"notes_{i}.csv", *[*record, "", ""][:3]) for record in records]

    catalogue_df = inspect_files(
        discover_files(spark, str(tmp_path)), str(tmp_path), [NOTES_DATASET]
    )
    assert 200 < catalogue_df.filter("is_regular").count() < 380
    for conf in ({}, NO_MIN_SCAN_SIZE_CONF):
        with settings(spark, conf):
            df = read_by_label(
                catalogue_df, str(tmp_path), NOTES_DATASET, ["a", "b", "c"], "file"
            )
        assert_rows_equal(df.fillna(""), expected)
        assert_rows_equal(df.select("c").fillna(""), [row[3:] for row in expected])


def test_unclosed_quote_hits_row_size_limit(tmp_path, monkeypatch):
    monkeypatch.setattr(file_tasks, "MAX_ROW_BYTES", file_tasks.CHUNK_BYTES)
    (tmp_path / "notes.csv").write_bytes(
        b'a;b\n"' + b"1;2\n" * 2 * file_tasks.CHUNK_BYTES
    )
    store = file_tasks.FileStore(f"file:{tmp_path}")
    (file_info,) = file_tasks.inspect_csv(
        store, "notes.csv", ";", gzipped=False, count_rows=True
    )
    assert file_info.fault == "endless_row"
