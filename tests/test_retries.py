"""Test that retrying a partially completed task neither loses nor duplicates data."""

import io

from pyspark import TaskContext
from pyspark.sql import DataFrame

from mansard.sources import inputs
from mansard.sources.landing import NetworkOrigin, ingest
from tests.builders import make_dataframe, make_source


def inject_transient_failure(df: DataFrame) -> DataFrame:
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost for the test")

    return df.mapInArrow(fail_on_first_attempt, df.schema)


def test_retried_download_leaves_no_partial_files(spark, tmp_path):
    def fake_fetch(url: str):
        class FlakyStream(io.BytesIO):
            def read(self, size=-1):
                if self.tell() and TaskContext.get().attemptNumber() == 0:
                    raise RuntimeError("lost for the test")
                return super().read(4)

        return 200, FlakyStream(url.encode())

    sources = [make_source(name, name) for name in "abcdef"]
    report_df = ingest(
        make_dataframe(spark, inputs.manifest, sources),
        str(tmp_path),
        NetworkOrigin(fake_fetch),
    )
    assert [row.status for row in report_df.collect()] == ["ok"] * len(sources)
    assert {path.name: path.read_text() for path in tmp_path.iterdir()} == {
        row["filename"]: row["url"] for row in sources
    }
