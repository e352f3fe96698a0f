"""Jobs over delimited text: staged cell files and CSV export lines of sales.

The staged-total job keeps the last price per type-city cell, stages the cells
as ``key,value`` lines, reads them back and writes ``total_sum<TAB>n``.  The
staged-file jobs parse lines of staged files and reject a whole file when any
of its lines is malformed.  The CSV jobs parse export lines into typed sale
records with a quarantine for lines that do not parse.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from cubewright.operators.cuboid import cell_last, distinct_by_key, grand_total, with_dash_label
from cubewright.plans.cuboid_jobs import CITY_TYPE_SPEC, materialize
from cubewright.session import fresh_dir, job_dir
from cubewright.sources import tables
from cubewright.sources.cell_text import (parse_cell_lines, scan_cell_text, scan_total_text, stage_cells,
                                          write_total, write_total_text)
from cubewright.sources.sale_csv import SALE_CSV_COLUMNS, parse_sale_lines
from cubewright.sources.versions import committed_versions, new_version

SALE_ROWS = ("file_name string, line_no int, street string, city string, zip int, state string, beds int, "
             "baths int, sq__ft int, type string, sale_date string, price int, latitude double, longitude double")


#: File that completes a version of staged output, as the total is written last.
STAGED = "total/_SUCCESS"


def stage_last_facts(rows: DataFrame, dims: Sequence[str], fact: str, order_by: str, base: str) -> str:
    """Stage the last fact of every cell as ``key,value`` lines and total them; return the new version of ``base``.

    The version holds ``null_facts`` (rows set aside, as they have no fact),
    ``summary`` (their number), ``cells`` and ``total``.  The total is computed
    from the staged lines.  It replaces the version before it once it is
    complete: readers take the newest one that holds :data:`STAGED`.
    """
    spark, version = rows.sparkSession, new_version(base)
    missing = F.col(f"`{fact}`").isNull()
    distinct_by_key(rows.where(missing), order_by).write.parquet(f"{version}/null_facts")
    spark.read.schema(rows.schema).parquet(f"{version}/null_facts").agg(
        F.count(F.lit(1)).alias("set_aside_null_facts")).write.json(f"{version}/summary")
    cells = with_dash_label(cell_last(rows.where(~missing), dims, fact, order_by), dims, "__label")
    stage_cells(cells.select(F.col("__label").alias("dimensions"), "fact_value"), f"{version}/cells")
    write_total(grand_total(scan_cell_text(spark, f"{version}/cells"), "fact_value"), f"{version}/total")
    return version


def newest_staged(spark: SparkSession, base: str) -> str | None:
    """The newest complete version of staged output under ``base``."""
    versions = committed_versions(spark, base, STAGED)
    return versions[-1] if versions else None


def staged_total(spark: SparkSession, root: str) -> DataFrame:
    """Last price per type-city cell (greatest sale_id), staged as text, then totalled.

    Repeated deliveries are exact copies, so the last value needs no
    de-duplication shuffle: ``max_by`` combines map-side.
    """
    sales = tables.home_sales(spark, root).select("sale_id", "type", "city", "price")
    version = stage_last_facts(sales, ["type", "city"], "price", "sale_id", job_dir(spark, "staged_total"))
    return scan_total_text(spark, f"{version}/total")


def staged_file_summary(lines: DataFrame) -> DataFrame:
    """Per staged file: lines, malformed lines, first bad line, distinct keys, repeats, total.

    Lines are first combined per (file, key) -- a shuffle spread over keys --
    and then per file, where every measure combines map-side; so even a file
    holding a large share of all lines is never gathered into one task.
    """
    parsed = parse_cell_lines(lines)
    ok = F.col("ok")
    per_key = parsed.groupBy("file_name", "key").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(ok).alias("n_ok"),
        F.min(F.when(~ok, F.col("line_no"))).alias("first_bad"),
        F.sum(F.when(ok, F.col("value").cast("long"))).alias("total"))
    return per_key.groupBy("file_name").agg(
        F.sum("n").cast("long").alias("lines"),
        F.sum(F.col("n") - F.col("n_ok")).cast("long").alias("bad"),
        F.min("first_bad").alias("first_bad"),
        F.count_if(F.col("n_ok") > 0).cast("long").alias("keys"),
        F.sum(F.greatest(F.col("n_ok") - 1, F.lit(0))).cast("long").alias("repeated"),
        F.coalesce(F.sum("total"), F.lit(0)).cast("long").alias("total"))


def staged_file_audit(spark: SparkSession, root: str) -> DataFrame:
    """Audit each staged cell file."""
    return staged_file_summary(tables.cell_lines(spark, root))


def total_accepted_files(summary: DataFrame) -> DataFrame:
    """``total_sum`` over files without a malformed line; no row when none is accepted."""
    return grand_total(summary.where(F.col("bad") == 0), "total")


def total_staged_files(spark: SparkSession, root: str) -> DataFrame:
    """Total every value of staged files that have no malformed line; list rejected files."""
    base = fresh_dir(spark, "staged_files_total")
    summary = staged_file_summary(tables.cell_lines(spark, root)).cache()
    try:
        summary.where(F.col("bad") > 0).select("file_name", "first_bad").write.parquet(f"{base}/rejected_files")
        total_path = write_total_text(total_accepted_files(summary), f"{base}/total")
    finally:
        summary.unpersist()
    return scan_total_text(spark, total_path)


def fact_as_int(spark: SparkSession, root: str) -> DataFrame:
    """Each staged line's value text after the last comma, as a strict 32-bit integer."""
    parsed = parse_cell_lines(tables.cell_lines(spark, root))
    return parsed.select("line_id", "raw", "value", "ok")


def ingest_sale_csv_lines(spark: SparkSession, lines: DataFrame, base: str) -> tuple[DataFrame, DataFrame]:
    """Parse export lines; commit typed rows and quarantined lines as one version; read both back.

    Every line is parsed once, in a projection, and written in a single pass
    partitioned by status, so the parser never runs again inside a filter.
    A stopped run leaves an uncommitted version that readers skip, so a
    restart neither loses nor repeats lines.
    """
    parsed = parse_sale_lines(lines)
    status = F.when(F.col("ok"), F.lit("accepted")).otherwise(F.lit("rejected"))
    version = new_version(base)
    parsed.select("file_name", "line_no", *SALE_CSV_COLUMNS, F.when(~F.col("ok"), F.col("line")).alias("line"),
                  "reason", status.alias("status")).write.partitionBy("status").parquet(version)
    stored = spark.read.schema(SALE_ROWS + ", line string, reason string, status string").parquet(version)
    return (stored.where(F.col("status") == "accepted").select("file_name", "line_no", *SALE_CSV_COLUMNS),
            stored.where(F.col("status") == "rejected").select("file_name", "line_no", "line", "reason"))


def ingest_sale_csv(spark: SparkSession, root: str) -> DataFrame:
    """Typed sale records from raw CSV export lines, keyed by file and line."""
    rows, _ = ingest_sale_csv_lines(spark, tables.sale_csv_lines(spark, root), job_dir(spark, "sale_csv_typed"))
    return rows


def csv_to_cuboid(spark: SparkSession, root: str, run_id: int | None = None) -> DataFrame:
    """End to end: ingest CSV export lines, then build and store the city-type price cuboid.

    Every accepted line is one record (identical lines in two files count
    twice), so no de-duplication is applied.
    """
    rows, _ = ingest_sale_csv_lines(spark, tables.sale_csv_lines(spark, root), job_dir(spark, "sale_csv_typed"))
    return materialize(spark, rows, CITY_TYPE_SPEC, None, key=None, spec_id=1, run_id=run_id)

