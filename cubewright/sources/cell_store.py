"""The cell store: one document per cell per run, partitioned by ``run_id``.

Document fields: ``cell_id`` (24 hex digits), ``spec_id``, ``run_id``,
``dimensions`` (the ``$`` label), ``dim_values`` (each value as text, null kept
null), ``fact_value`` and ``written_at``.

A run writes only its own ``run_id`` partition: a new run appends, earlier runs are never touched, and restarting a
stopped run leaves exactly one document per cell for that run.  ``cell_id`` is
derived from spec, run and cell values, so a recomputed task (after an executor
loss) produces the same ids.
"""

from __future__ import annotations

import itertools
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from cubewright.functions.text import dimension_as_text
from cubewright.sources.versions import path_exists

STORE_SCHEMA = (
    "cell_id string, spec_id bigint, dimensions string, dim_values array<string>, "
    "fact_value double, written_at timestamp, run_id bigint"
)


_RUN_SEQUENCE = itertools.count()


def new_run_id() -> int:
    """A run id that grows with wall-clock time: microseconds, plus a counter within this process."""
    return time.time_ns() // 1000 * 100 + next(_RUN_SEQUENCE) % 100


def documents_of_values(cells: DataFrame, run_id: int) -> DataFrame:
    """Store documents from ``spec_id``, ``dim_values``, ``dimensions`` and ``fact_value`` columns."""
    ident = F.to_json(F.struct(F.col("spec_id"), F.lit(run_id).alias("run"), F.col("dim_values")))
    return cells.select(
        F.substring(F.sha2(ident, 256), 1, 24).alias("cell_id"),
        F.col("spec_id").cast("bigint").alias("spec_id"), "dimensions", "dim_values",
        F.col("fact_value").cast("double").alias("fact_value"),
        F.current_timestamp().alias("written_at"),
        F.lit(run_id).cast("bigint").alias("run_id"),
    )


def cell_documents(cells: DataFrame, dims: Sequence[str], spec_id: int, run_id: int) -> DataFrame:
    """Shape cells (typed dimension columns plus ``fact_value``) as store documents."""
    values = F.array(*[dimension_as_text(F.col(f"`{d}`"), cells.schema[d].dataType) for d in dims]) \
        if dims else F.array().cast("array<string>")
    docs = cells.select(F.lit(spec_id).cast("bigint").alias("spec_id"), values.alias("dim_values"),
                        "dimensions", "fact_value")
    return documents_of_values(docs, run_id)


def write_cell_documents(docs: DataFrame, store_path: str, run_id: int) -> None:
    """Append one run's documents; rewriting the same run replaces only that run.

    A run without cells leaves an empty partition, so it also replaces what an
    earlier attempt had stored.
    """
    folder = f"{store_path.rstrip('/')}/run_id={run_id}"
    docs.drop("run_id").write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(folder)


def append_documents(docs: DataFrame, fmt: str, options: dict | None = None, partitions: Sequence[str] = ()) -> None:
    """Append documents to any Spark data source, e.g. an installed document-store connector.

    Connectors have no run partitions to replace, so restarting a stopped run
    relies on the deterministic ``cell_id``: a store keyed on it keeps one
    document per cell.
    """
    writer = docs.write.format(fmt).options(**(options or {})).mode("append")
    (writer.partitionBy(*partitions) if partitions else writer).save()


def read_cell_documents(spark: SparkSession, store_path: str) -> DataFrame:
    return spark.read.schema(STORE_SCHEMA).parquet(store_path)


def read_run(spark: SparkSession, store_path: str, run_id: int, spec_id: int | None = None) -> DataFrame:
    """Documents of one run, read from its own folder (the store's other runs are not listed)."""
    folder = f"{store_path.rstrip('/')}/run_id={run_id}"
    if not path_exists(spark, folder):
        return spark.createDataFrame([], STORE_SCHEMA)
    df = spark.read.schema(STORE_SCHEMA).option("basePath", store_path).parquet(folder)
    if spec_id is not None:
        df = df.where(F.col("spec_id") == F.lit(spec_id))
    return df
