"""Session helpers: where jobs keep their outputs and checkpoints."""

from __future__ import annotations

import os
import sys
import tempfile
import uuid

from pyspark import cloudpickle
from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[int, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a folder every executor can reach (HDFS, S3,
    ...).  When it is unset and the master is local (tests, a laptop), a
    private temporary folder is created once per context and registered as the
    checkpoint directory.
    """
    conf = spark.sparkContext.getConf()
    configured = conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return str(jdir.get()).rstrip("/")
    key = id(spark.sparkContext)
    if key in _LOCAL_FALLBACK:
        return _LOCAL_FALLBACK[key]
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for job outputs"
        )
    folder = tempfile.mkdtemp(prefix="cubewright-")
    spark.sparkContext.setCheckpointDir(folder)
    _LOCAL_FALLBACK[key] = folder
    return folder


def pickle_by_value(module_name: str) -> None:
    """Ship a module's functions to Python workers by value.

    Pandas UDFs defined in this package then run on executors whether or not
    the package is installed there.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A stable output folder for one job under the shared folder."""
    return "/".join([shared_dir(spark), "cubewright", *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, never-used folder under the job folder (one per run)."""
    return job_dir(spark, *parts, uuid.uuid4().hex[:12])


def table_path(root: str, name: str) -> str:
    """Path of a parquet table ``name`` in a folder of tables."""
    return os.path.join(root, f"{name}.parquet")
