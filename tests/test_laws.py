"""Laws the reports promise, checked on the odd tables (nulls, repeats, case variants)."""

import math

from pyspark.sql import functions as F

from cubewright.plans import cuboid_jobs, sales_reports


def sums_by(df, key, value):
    return {r[0]: r[1] for r in df.groupBy(key).agg(F.sum(value)).collect()}


def test_every_cuboid_sums_to_the_apex(spark, odd):
    lattice = sales_reports.cube_lattice(spark, odd)
    totals = sums_by(lattice, "gid", "fact_value")
    assert len(totals) == 8
    assert all(math.isclose(v, totals[7], rel_tol=1e-12) for v in totals.values())
    counts = sums_by(lattice, "gid", "sales")
    assert len(set(counts.values())) == 1


def test_rollup_levels_sum_to_level_zero(spark, odd):
    totals = sums_by(sales_reports.rollup_region_city_zip(spark, odd), "level", "fact_value")
    assert sorted(totals) == [0, 1, 2, 3]
    assert all(math.isclose(v, totals[0], rel_tol=1e-12) for v in totals.values())


def test_type_shares_sum_to_one(spark, odd):
    shares = sales_reports.type_share_within_city(spark, odd).where(F.col("share").isNotNull())
    for r in shares.groupBy("city").agg(F.sum("share").alias("s")).collect():
        assert math.isclose(r["s"], 1.0, rel_tol=1e-9)


def test_normalization_keeps_the_total(spark, odd):
    normalized = sales_reports.materialize_cuboid_normalized(spark, odd).agg(F.sum("fact_value")).first()[0]
    raw = sales_reports.city_type_cells(spark, odd).agg(F.sum("fact_value")).first()[0]
    assert normalized == raw


def test_region_cuboid_total_equals_passing_sales(spark, odd):
    cells = cuboid_jobs.materialize_cuboid(spark, odd)
    total = cells.agg(F.sum("fact_value")).first()[0]
    expected = sales_reports.distinct_sales(spark, odd, ["state", "price"]).where(F.col("state") == "QX") \
        .agg(F.sum("price")).first()[0]
    assert total == float(expected)
    assert cells.count() == cells.select("city", "type").distinct().count()


def test_nested_cuboid_keeps_only_blue_small_areas(spark, odd):
    cells = cuboid_jobs.materialize_cuboid_nested(spark, odd)
    assert cells.where((F.col("color") != "blue") | (F.col("area") >= 100) | F.col("area").isNull()).count() == 0
    assert cells.count() > 0
