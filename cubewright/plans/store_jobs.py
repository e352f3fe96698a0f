"""Cell-store maintenance: collapse reruns, compare runs, upsert, audit, refresh.

The store holds one document per cell per run.  Reruns append again, so the
same ``(spec_id, dimensions)`` may occur in several runs; these jobs choose the
latest, diff consecutive runs, merge fresh cells in, audit the store against
its source and bring a stored cuboid up to date incrementally.  Replaced
outputs are written as new committed versions (see ``sources.versions``).
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from cubewright.operators.cuboid import distinct_by_key, reconcile_total as compare_totals
from cubewright.functions.text import cell_key_dollar
from cubewright.operators.lattice import cube_from_base
from cubewright.plans.sales_reports import city_type_cells, distinct_sales
from cubewright.session import fresh_dir, job_dir
from cubewright.sources import tables
from cubewright.sources.versions import committed_versions, new_version, write_parquet_version

CITY_TYPE_SPEC_ID = 1


def _label(cols) -> Column:
    return cell_key_dollar([F.col(c) for c in cols])


def latest_cells(store: DataFrame) -> DataFrame:
    """Latest document per ``(spec_id, dimensions)``: greatest ``written_at``, then ``cell_id``.

    ``runs`` counts the distinct runs holding the pair.  Both aggregates
    combine map-side, so a label present in many runs is merged per task first.
    """
    order = F.struct("written_at", "cell_id")
    latest = F.max_by(F.struct("cell_id", "run_id", "fact_value", "written_at"), order)
    return store.groupBy("spec_id", "dimensions").agg(latest.alias("l"), F.count_distinct("run_id").alias("runs")) \
        .select("spec_id", "dimensions", "l.cell_id", "l.run_id", "l.fact_value", "l.written_at",
                F.col("runs").cast("long"))


def latest_store_cells(spark: SparkSession, root: str) -> DataFrame:
    """The cell store with reruns collapsed to the latest document per spec and label."""
    return latest_cells(tables.cell_store(spark, root))


def run_times(store: DataFrame) -> DataFrame:
    """One row per run: its spec and time (earliest ``written_at``)."""
    return store.groupBy("spec_id", "run_id").agg(F.min("written_at").alias("run_time"))


def compare_runs(store: DataFrame) -> DataFrame:
    """Per run with a previous run of its spec: labels added, removed, changed and unchanged."""
    runs = run_times(store)
    w = Window.partitionBy("spec_id").orderBy("run_time", "run_id")
    pairs = runs.select("spec_id", "run_id", F.lag("run_id").over(w).alias("prev_run_id")) \
        .where(F.col("prev_run_id").isNotNull())
    cur = store.select("spec_id", "run_id", "dimensions", F.col("fact_value").alias("cur_value")) \
        .join(pairs, ["spec_id", "run_id"])
    prev = store.select("spec_id", F.col("run_id").alias("prev_run_id"), "dimensions", F.col("fact_value").alias("prev_value")) \
        .join(pairs, ["spec_id", "prev_run_id"])
    cur = cur.withColumn("__c", F.lit(True))
    prev = prev.withColumn("__p", F.lit(True))
    both = cur.join(prev, ["spec_id", "run_id", "prev_run_id", "dimensions"], "full_outer")
    in_cur, in_prev = F.col("__c").isNotNull(), F.col("__p").isNotNull()
    equal = F.col("cur_value").eqNullSafe(F.col("prev_value"))
    counts = both.groupBy("spec_id", "run_id", "prev_run_id").agg(
        F.count_if(in_cur & ~in_prev).alias("added"),
        F.count_if(in_prev & ~in_cur).alias("removed"),
        F.count_if(in_cur & in_prev & ~equal).alias("changed"),
        F.count_if(in_cur & in_prev & equal).alias("same"),
    )
    return pairs.join(counts, ["spec_id", "run_id", "prev_run_id"], "left").select(
        "spec_id", "run_id", "prev_run_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("added", "removed", "changed", "same")])


def compare_store_runs(spark: SparkSession, root: str) -> DataFrame:
    """Each stored run against the previous run of the same spec."""
    return compare_runs(tables.cell_store(spark, root))


def fresh_city_type_labels(spark: SparkSession, root: str) -> DataFrame:
    """The city-type price cuboid by label; cells sharing a label are added together."""
    cells = city_type_cells(spark, root)
    return cells.groupBy(_label(["city", "type"]).alias("dimensions")).agg(F.sum("fact_value").alias("fact_value"))


def merge_cells_into_store(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the fresh city-type cuboid into the store's latest cells, keyed by spec and label.

    The merged store is written as a new committed version, so readers see
    the old or the new store, never a mix, and a restart writes a whole
    version again rather than appending twice.
    """
    current = latest_cells(tables.cell_store(spark, root)).select("spec_id", "dimensions", "fact_value")
    fresh = fresh_city_type_labels(spark, root).select(
        F.lit(CITY_TYPE_SPEC_ID).cast("bigint").alias("spec_id"), "dimensions", F.col("fact_value").alias("new_value"),
        F.lit(True).alias("__new"))
    merged = current.join(fresh, ["spec_id", "dimensions"], "full_outer").select(
        "spec_id", "dimensions",
        F.when(F.col("__new").isNotNull(), F.col("new_value")).otherwise(F.col("fact_value")).alias("fact_value"),
        F.when(F.col("__new").isNotNull(), F.lit("new")).otherwise(F.lit("store")).alias("origin"))
    path = write_parquet_version(merged, job_dir(spark, "merged_cell_store"))
    return spark.read.schema("spec_id bigint, dimensions string, fact_value double, origin string").parquet(path)


def latest_run_cells(store: DataFrame, spec_id: int) -> DataFrame:
    """Documents of the latest run of a spec: greatest earliest ``written_at``, ties by ``run_id``."""
    runs = run_times(store.where(F.col("spec_id") == spec_id))
    latest = runs.orderBy(F.col("run_time").desc(), F.col("run_id").desc()).limit(1).select("run_id")
    return store.where(F.col("spec_id") == spec_id).join(latest, "run_id", "left_semi")


def audit_store_against_source(spark: SparkSession, root: str) -> DataFrame:
    """Classify each label of the latest stored city-type run against a fresh computation."""
    stored = latest_run_cells(tables.cell_store(spark, root), CITY_TYPE_SPEC_ID) \
        .select("dimensions", F.col("fact_value").alias("stored"), F.lit(True).alias("__s"))
    computed = fresh_city_type_labels(spark, root).select("dimensions", F.col("fact_value").alias("computed"),
                                                          F.lit(True).alias("__c"))
    both = stored.join(computed, "dimensions", "full_outer")
    status = (F.when(F.col("__s").isNull(), F.lit("missing_in_store"))
              .when(F.col("__c").isNull(), F.lit("extra_in_store"))
              .when(F.col("stored") == F.col("computed"), F.lit("match"))
              .otherwise(F.lit("differs")))
    return both.select("dimensions", "stored", "computed", status.alias("status"))


def reconcile_cells(sales: DataFrame, cells: DataFrame) -> DataFrame:
    """Audit cells against the records they summarise: total both sides apart and compare.

    ``sales`` has the ``price`` of each sale once, ``cells`` the ``fact_value`` of each cell.
    """
    return compare_totals(sales.agg(F.sum(F.col("price").cast("long"))), cells.agg(F.sum("fact_value")))


def reconcile_total(spark: SparkSession, root: str) -> DataFrame:
    """Audit the city-type cuboid against the raw total of prices."""
    return reconcile_cells(distinct_sales(spark, root, ["price"]), city_type_cells(spark, root))


def cuboid_from_stored(spark: SparkSession, root: str) -> DataFrame:
    """Store the city-type cuboid as a table, then derive the by-type cuboid from the table only."""
    cells = city_type_cells(spark, root).select("city", "type", "fact_value")
    path = write_parquet_version(cells, job_dir(spark, "city_type_cuboid"))
    stored = spark.read.schema("city string, type string, fact_value double").parquet(path)
    return stored.groupBy("type").agg(F.sum("fact_value").alias("fact_value"))


def coarser_cuboids_from_store(spark: SparkSession, root: str) -> DataFrame:
    """Store the city-type cuboid, then derive every coarser cuboid from the stored table only.

    ``gid`` 0 is the stored base cuboid itself, 1 the by-city cuboid, 2 the
    by-type cuboid and 3 the apex.  Sums and sale counts are additive, so each
    coarser cell is the sum of the stored cells it covers.
    """
    cells = city_type_cells(spark, root)
    path = write_parquet_version(cells, job_dir(spark, "city_type_cuboid"))
    stored = spark.read.schema("city string, type string, fact_value double, sales bigint").parquet(path)
    return cube_from_base(stored, ["city", "type"], ["fact_value", "sales"]) \
        .select("gid", "city", "type", "fact_value", F.col("sales").cast("long"))


# --- incremental refresh ----------------------------------------------------------

_ADDED_ROWS = "sale_id bigint, city string, type string, price int, ingested_at timestamp"
_STORED_CUBOID = "city string, type string, fact_value double, sales bigint, refreshed_to timestamp"


def _micros(ts: datetime) -> int:
    return int(ts.replace(tzinfo=timezone.utc).timestamp()) * 1_000_000


def not_counted(arrived: DataFrame, counted: DataFrame) -> DataFrame:
    """The arrived sales whose ids are not among the counted ones.

    The counted ids, which grow with every refresh, are first narrowed to those
    that arrived again.  A small set of arrivals is broadcast for that, so the
    counted ids are read but not shuffled.
    """
    again = counted.join(arrived.select("sale_id"), "sale_id", "left_semi")
    return arrived.join(again, "sale_id", "left_anti")


def refresh_cuboid(spark: SparkSession, root: str, base: str, refresh_to: datetime | None = None) -> DataFrame:
    """Add to the stored cuboid at ``base`` only the sales ingested since its refresh point.

    Each refresh commits one version folder holding ``arrived`` (the sales
    since the last one, also repeated ones), ``added`` (the sales it added) and then ``cells`` (the whole cuboid with its refresh point);
    a version counts once its ``cells`` are committed.  Sales already counted
    in a committed version are skipped, so a late repeat adds nothing and a
    restart after a stop adds every sale exactly once.
    """
    versions = committed_versions(spark, base, "cells/_SUCCESS")
    sales = tables.home_sales(spark, root).select("sale_id", "city", "type", "price", "ingested_at")
    cond = F.lit(True)
    stored = None
    if versions:
        stored = spark.read.schema(_STORED_CUBOID).parquet(f"{versions[-1]}/cells")
        point = stored.agg(F.max("refreshed_to")).first()[0]
        if point is not None:
            cond = F.col("ingested_at") >= F.lit(point)
    if refresh_to is not None:
        cond = cond & (F.unix_micros("ingested_at") < F.lit(_micros(refresh_to)))
    new_rows = distinct_by_key(sales.where(cond), "sale_id")
    version = new_version(base)
    if versions:
        counted = spark.read.schema("sale_id bigint").parquet(*[f"{v}/added" for v in versions])
        new_rows.write.parquet(f"{version}/arrived")  # tells Spark their size
        new_rows = not_counted(spark.read.schema(_ADDED_ROWS).parquet(f"{version}/arrived"), counted)
    new_rows.write.parquet(f"{version}/added")
    added = spark.read.schema(_ADDED_ROWS).parquet(f"{version}/added")
    delta = added.groupBy("city", "type").agg(
        F.sum(F.coalesce(F.col("price").cast("long"), F.lit(0))).cast("double").alias("fact_value"),
        F.count(F.lit(1)).cast("long").alias("sales"))
    points = added.select(F.col("ingested_at").alias("t"))
    if stored is not None:
        points = points.unionByName(stored.select(F.col("refreshed_to").alias("t")))
        delta = stored.select("city", "type", "fact_value", "sales").unionByName(delta) \
            .groupBy("city", "type").agg(F.sum("fact_value").alias("fact_value"), F.sum("sales").alias("sales"))
    if refresh_to is not None:
        point = F.lit(refresh_to.replace(tzinfo=timezone.utc)).cast("timestamp").alias("refreshed_to")
        cells = delta.select("*", point)
    else:
        cells = delta.crossJoin(points.agg(F.max("t").alias("refreshed_to")))
    cells.write.parquet(f"{version}/cells")
    return spark.read.schema(_STORED_CUBOID).parquet(f"{version}/cells")


# First refresh point of the incremental example: sales ingested before it build the stored cuboid.
INITIAL_REFRESH = datetime(2022, 1, 1)


def refresh_cuboid_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Build the cuboid from sales ingested before 2022-01-01, then refresh it with the rest."""
    base = fresh_dir(spark, "incremental_cuboid")
    refresh_cuboid(spark, root, base, refresh_to=INITIAL_REFRESH)
    final = refresh_cuboid(spark, root, base)
    return final.select("city", "type", "fact_value", "sales")
