import hashlib
import http.client
import io
import urllib.error
import urllib.request
from pathlib import Path
from types import SimpleNamespace

import pytest

from mansard.plans.bronze.ingest import bronze_ingest, refresh
from mansard.sources import file_tasks, inputs
from mansard.sources.landing import NetworkOrigin, ingest
from tests.builders import make_dataframe, make_source
from tests.comparison import assert_rows_equal


def contents(directory: Path) -> dict[str, bytes | None]:
    return {
        path.name: path.read_bytes() if path.is_file() else None
        for path in directory.iterdir()
    }


def test_ingest_stores_exact_bytes_and_continues_after_failures(spark, tmp_path):
    body = bytes(range(256)) * 9000
    (tmp_path / "published").write_bytes(body)
    url = (tmp_path / "published").as_uri()
    bronze_dir = tmp_path / "bronze"
    (bronze_dir / "a folder").mkdir(parents=True)
    manifest_rows = [
        make_source("good", "data.csv.gz", url),
        make_source("same url", "copy", url),
        make_source("gone", "gone", (tmp_path / "absent").as_uri()),
        make_source("nonsense", "nonsense", "not a url"),
        make_source("escape", "../escaped", url),
        make_source("blocked", "a folder", url),
    ]
    report_df = ingest(
        make_dataframe(spark, inputs.manifest, manifest_rows), str(bronze_dir)
    )
    success_fields = ("ok", 200, len(body), hashlib.sha256(body).hexdigest())
    assert_rows_equal(
        report_df.drop("filename"),
        [
            ("good", *success_fields),
            ("same url", *success_fields),
            ("gone", "fetch_failed", None, None, None),
            ("nonsense", "fetch_failed", None, None, None),
            ("escape", "write_failed", 200, None, None),
            ("blocked", "write_failed", 200, None, None),
        ],
    )
    assert contents(bronze_dir) == {"data.csv.gz": body, "copy": body, "a folder": None}
    assert not (tmp_path / "escaped").exists()


def test_failed_or_incomplete_download_preserves_existing_file(spark, tmp_path):
    def fake_open_url(url: str):
        class ConnectionResetStream(io.BytesIO):
            def read(self, size=-1):
                if self.tell():
                    raise ConnectionResetError
                return super().read(2)

        class TruncatedStream(io.BytesIO):
            length = 5

        name = url.rpartition("/")[2]
        body = {"reset": ConnectionResetStream, "short": TruncatedStream}.get(
            name, io.BytesIO
        )(b"new bytes")
        return {"refused": 404, "partial": 206}.get(name, 200), body

    names = ["refused", "partial", "reset", "short", "fine"]
    for name in names:
        (tmp_path / name).write_bytes(b"old bytes")
    manifest_df = make_dataframe(
        spark, inputs.manifest, [make_source(name, name) for name in names]
    )
    states_df = refresh(
        manifest_df, str(tmp_path), NetworkOrigin(fake_open_url)
    ).select("filename", "state")
    assert dict(states_df.collect()) == dict.fromkeys(names, "stale") | {
        "fine": "changed"
    }
    assert contents(tmp_path) == dict.fromkeys(names, b"old bytes") | {
        "fine": b"new bytes"
    }


def test_restarted_ingest_matches_uninterrupted_run(spark, awkward_dir, tmp_path):
    expected = bronze_ingest(spark, awkward_dir, tmp_path / "whole").collect()
    interrupted_dir = tmp_path / "stopped" / "bronze"
    interrupted_dir.mkdir(parents=True)
    (interrupted_dir / "shared").write_bytes(b"from an earlier run")
    assert sorted(
        bronze_ingest(spark, awkward_dir, interrupted_dir.parent).collect()
    ) == sorted(expected)
    assert contents(interrupted_dir) == contents(tmp_path / "whole" / "bronze")
    assert contents(interrupted_dir)["shared"] == b"2"


# Synthetic raw HTTP responses; the last two are truncated.
@pytest.mark.parametrize(
    ("wire", "status", "n_bytes"),
    [
        (b"HTTP/1.1 200 OK\r\nContent-Length: 3\r\n\r\nabc", 200, 3),
        (
            b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n2\r\nab\r\n0\r\n\r\n",
            200,
            2,
        ),
        (b"HTTP/1.1 404 Not Found\r\nContent-Length: 4\r\n\r\ngone", 404, None),
        (b"HTTP/1.1 200 OK\r\nContent-Length: 9\r\n\r\nabc", None, None),
        (b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n9\r\nab", None, None),
    ],
    ids=["whole", "chunked", "refused", "short", "chunk cut off"],
)
def test_download_requires_complete_http_body(
    tmp_path, monkeypatch, wire, status, n_bytes
):
    def fake_urlopen(url: str, timeout: float):
        response = http.client.HTTPResponse(
            SimpleNamespace(makefile=lambda mode: io.BytesIO(wire))
        )
        response.begin()
        if response.status >= 400:
            raise urllib.error.HTTPError(
                url, response.status, response.reason, response.headers, response
            )
        return response

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    store = file_tasks.FileStore(f"file:{tmp_path}")
    (result,) = file_tasks.download(
        store, "https://host.example/a", file_tasks.open_url, "."
    )
    assert result[1:3] == (status, n_bytes)
