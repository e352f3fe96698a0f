"""Restart and idempotence laws of the cell-store jobs."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cubewright.plans import cuboid_jobs, sales_reports, store_jobs
from cubewright.sources.cell_store import read_cell_documents
from cubewright.spec import SpecError
from cubewright.sources import tables
from cubewright.sources.versions import new_version
from frames import compare, spark_records


def test_refresh_restart_after_stop_adds_no_sale_twice(spark, odd, scratch):
    base = f"{scratch}/cuboid"
    store_jobs.refresh_cuboid(spark, odd, base, refresh_to=datetime(2021, 1, 1))
    # A refresh that stopped after writing the rows it added, before committing its cells.
    stopped = new_version(base)
    tables.home_sales(spark, odd).select("sale_id", "city", "type", "price", "ingested_at") \
        .write.parquet(f"{stopped}/added")
    final = store_jobs.refresh_cuboid(spark, odd, base)
    full = sales_reports.city_type_cells(spark, odd)
    cols = ["city", "type", "fact_value", "sales"]
    assert compare(spark_records(final), spark_records(full), cols) is None


def test_refresh_twice_changes_nothing(spark, odd, scratch):
    base = f"{scratch}/cuboid"
    first = spark_records(store_jobs.refresh_cuboid(spark, odd, base))
    second = spark_records(store_jobs.refresh_cuboid(spark, odd, base))
    assert compare(first, second, ["city", "type", "fact_value", "sales"]) is None


def test_counted_ids_are_not_shuffled(spark, scratch):
    spark.range(100_000).select(F.col("id").alias("sale_id")).write.parquet(f"{scratch}/counted")
    spark.createDataFrame([(5, 1), (200_000, 2), (None, 3)], "sale_id long, price int").write.parquet(f"{scratch}/arrived")
    arrived, counted = (spark.read.parquet(f"{scratch}/{name}") for name in ("arrived", "counted"))
    new = store_jobs.not_counted(arrived, counted)
    assert sorted(r.price for r in new.collect()) == [2, 3]
    plan = new._jdf.queryExecution().sparkPlan().toString()
    assert "LeftSemi, BuildRight" in plan and "BroadcastHashJoin" in plan


def test_merge_is_idempotent_and_keys_unique(spark, odd):
    cols = ["spec_id", "dimensions", "fact_value", "origin"]
    first = store_jobs.merge_cells_into_store(spark, odd)
    second = store_jobs.merge_cells_into_store(spark, odd)
    assert compare(spark_records(first), spark_records(second), cols) is None
    assert first.count() == first.select("spec_id", "dimensions").distinct().count()


def test_stored_coarser_cuboid_equals_direct(spark, odd):
    by_type = store_jobs.cuboid_from_stored(spark, odd)
    direct = sales_reports.city_type_cells(spark, odd).groupBy("type").sum("fact_value") \
        .withColumnRenamed("sum(fact_value)", "fact_value")
    assert compare(spark_records(by_type), spark_records(direct), ["type", "fact_value"]) is None


def test_run_cube_spec_condition_override_and_rejection(spark, odd):
    cells = cuboid_jobs.run_cube_spec(spark, odd, spec_id=3, condition={"state": "JD"})
    expected = sales_reports.distinct_sales(spark, odd, ["state", "city", "type", "price"]) \
        .where("state = 'JD'").groupBy("city", "type").count().count()
    assert cells.count() == expected
    store = cuboid_jobs.store_path(spark)
    before = read_cell_documents(spark, store).count()
    for spec_id in (10, 13, 999):
        with pytest.raises(SpecError):
            cuboid_jobs.run_cube_spec(spark, odd, spec_id=spec_id)
    assert read_cell_documents(spark, store).count() == before
