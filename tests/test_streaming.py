"""Test that streaming queries recover on restart, including after a mid-batch failure."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from mansard.jobs import JOBS
from mansard.plans.silver.transactions import INVALID_DISTRICT
from mansard.sources import inputs
from mansard.sources.folders import Folder
from mansard.specifications import load_specification
from mansard.streaming.register import stream_clean_transactions
from tests.builders import make_arrow_table, parse_utc_timestamp, make_sale
from tests.comparison import assert_matches_sql, assert_rows_equal


@pytest.mark.parametrize(
    "name",
    [
        "stream_district_month_prices",
        "stream_late_rows",
        "stream_housing_totals",
        "stream_revision_state",
        "stream_source_health",
    ],
)
def test_recovers_from_failure_between_sink_write_and_checkpoint_commit(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    original_add_text = Folder.add_text

    def add_text_then_fail(folder: Folder, marker: str, content: str) -> None:
        original_add_text(folder, marker, content)
        if '"batch 1"' in content:
            raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Folder, "add_text", add_text_then_fail)
        JOBS[name](spark, awkward_dir, tmp_path)
    assert_matches_sql(
        JOBS[name](spark, awkward_dir, tmp_path), load_specification(name), awkward_dir
    )
    assert len(list(tmp_path.glob("streams/*/checkpoint/commits/[0-9]*"))) >= 3


def test_cleaning_deduplicates_across_restarts_and_quarantines_invalid_districts(
    spark, tmp_path
):
    input_dir = Path(inputs.register.path(tmp_path))
    input_dir.mkdir()

    def write_input_file(*rows: dict) -> None:
        path = input_dir / f"{len(list(input_dir.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(inputs.register, rows), path)

    def run_stream():
        return stream_clean_transactions(spark, str(tmp_path), tmp_path / "out").select(
            "prix_m2"
        )

    write_input_file(make_sale(price=50), make_sale(price=100))
    write_input_file(make_sale(price="50.0"))
    write_input_file(make_sale(code_commune="751XX"))
    assert_rows_equal(run_stream(), [(1.0,), (2.0,)])

    future_ts = parse_utc_timestamp("2030-01-01")
    write_input_file(
        make_sale(price=100, received_at=future_ts),
        make_sale(price=150, received_at=future_ts),
    )
    assert_rows_equal(run_stream(), [(1.0,), (2.0,), (3.0,)])
    sink_df = spark.read.parquet(str(tmp_path / "out/streams/clean_transactions/sales"))
    assert_rows_equal(
        sink_df.filter(sink_df.verdict == INVALID_DISTRICT).select("code_commune"),
        [("751XX",)],
    )
