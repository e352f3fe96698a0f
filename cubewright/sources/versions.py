"""Outputs that are replaced atomically: each write is a new committed version folder.

A run writes ``<base>/v=<timestamp>-<token>``; Spark's job commit writes
``_SUCCESS`` last, so readers pick the newest version that has it.  Nothing is
deleted: a reader never sees a half-written table, and a stopped run leaves
only an uncommitted folder that readers skip.
"""

from __future__ import annotations

import itertools
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


_SEQUENCE = itertools.count()


def new_version(base: str, token: str | None = None) -> str:
    """Path for a new version under ``base``; names sort by creation time.

    A per-process sequence number keeps versions created within the same
    millisecond in order.
    """
    stamp = f"{int(time.time() * 1000):013d}-{next(_SEQUENCE) % 1_000_000:06d}"
    return f"{base.rstrip('/')}/v={stamp}-{token or uuid.uuid4().hex[:8]}"


def committed_versions(spark: SparkSession, base: str, marker: str = "_SUCCESS") -> list[str]:
    """Committed version folders of ``base`` (those holding ``marker``), oldest first."""
    fs, jpath = _fs(spark, base)
    if not fs.exists(jpath):
        return []
    out = []
    for status in fs.listStatus(jpath):
        p = status.getPath()
        if status.isDirectory() and p.getName().startswith("v="):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p, marker)):
                out.append(p.toString())
    return sorted(out, key=lambda s: s.rsplit("/", 1)[-1])


def latest_version(spark: SparkSession, base: str) -> str | None:
    versions = committed_versions(spark, base)
    return versions[-1] if versions else None


def committed_partitions(spark: SparkSession, path: str, column: str) -> list[int]:
    """Values of the completely written ``column=<number>`` folders of ``path``, ascending, found by listing alone."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    folders = [status.getPath() for status in fs.listStatus(jpath) if status.isDirectory()]
    return sorted(int(f.getName().partition("=")[2]) for f in folders if f.getName().startswith(f"{column}=")
                  and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f, "_SUCCESS")))


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def write_parquet_version(df: DataFrame, base: str) -> str:
    """Write ``df`` as a new committed Parquet version of ``base``; return its path."""
    path = new_version(base)
    df.write.mode("errorifexists").parquet(path)
    return path


def read_latest_parquet(spark: SparkSession, base: str, schema: str | None = None) -> DataFrame | None:
    path = latest_version(spark, base)
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(path)
