"""Versioned outputs: readers take the newest committed version and skip unfinished ones."""

import os

from cubewright.sources.versions import committed_versions, latest_version, new_version, write_parquet_version


def test_newest_committed_version_wins(spark, scratch):
    base = os.path.join(scratch, "table")
    first = write_parquet_version(spark.createDataFrame([(1,)], "v int"), base)
    second = write_parquet_version(spark.createDataFrame([(2,)], "v int"), base)
    # A version folder whose write never committed: no _SUCCESS marker.
    unfinished = new_version(base)
    os.makedirs(unfinished.removeprefix("file:"))
    latest = latest_version(spark, base)
    assert latest.endswith(second.rsplit("/", 1)[-1])
    assert [r[0] for r in spark.read.parquet(latest).collect()] == [2]
    assert len(committed_versions(spark, base)) == 2
    assert first != second
