"""The sales lattice put to use: a lossless closed cube, and cuboids answered from stored views."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cubewright.operators.lattice import base_cuboid, cuboid_sizes, greedy_view_selection, subsets
from cubewright.plans.sales_reports import LATTICE_DIMS, one_per_sale
from cubewright.session import fresh_dir
from cubewright.sources import tables

CLOSED_DIMS = ["state", "city", "zip", "type"]


def closed_cube_of(sales: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Closed cells of the price cube over state, city, zip and type.

    A cell is closed when every column aggregated away takes at least two
    values among its sales (null is a value); any other cell covers the same
    sales as a closed one.  Two values differ exactly when the least and the
    greatest do, and both combine from the base cuboid.
    """
    base = base_cuboid(one_per_sale(sales, deduplicated, [*CLOSED_DIMS, "price"]), CLOSED_DIMS, {
        "sales": F.count(F.lit(1)), "total": F.sum(F.coalesce(F.col("price").cast("long"), F.lit(0)))})
    valued = base.withColumns({f"_{d}": F.struct(F.col(d).isNull(), F.col(d)) for d in CLOSED_DIMS})
    cells = valued.cube(*CLOSED_DIMS).agg(
        F.grouping_id().cast("int").alias("gid"), F.sum("sales").alias("sales"),
        F.sum("total").cast("double").alias("fact_value"),
        *[(F.min(f"_{d}") != F.max(f"_{d}")).alias(f"_varied_{d}") for d in CLOSED_DIMS])
    kept = lambda i: F.col("gid").bitwiseAND(1 << (len(CLOSED_DIMS) - 1 - i)) == 0
    closed = reduce(Column.__and__, (kept(i) | F.col(f"_varied_{d}") for i, d in enumerate(CLOSED_DIMS)))
    return cells.where(closed).select("gid", *CLOSED_DIMS, "sales", "fact_value")


def closed_cube(spark: SparkSession, root: str) -> DataFrame:
    """:func:`closed_cube_of` over the ``home_sales`` table in ``root``."""
    return closed_cube_of(tables.home_sales(spark, root))


def answer_from_selected_views_of(sales: DataFrame, picks: int = 5, deduplicated: bool = False) -> DataFrame:
    """Store the greedily selected views, and answer every cuboid from the smallest stored view that can.

    Views are written coarse from fine: the base cuboid from the sales, the
    others from the stored base.  The lattice has ``2^n`` cuboids whatever the
    number of sales, so their sizes and the choice of views are read to plan the job.
    """
    spark = sales.sparkSession
    folder = fresh_dir(spark, "selected_views")
    names = {",".join(s): s for s in subsets(LATTICE_DIMS)}
    base_name = ",".join(LATTICE_DIMS)

    def stored(cells: DataFrame, name: str) -> DataFrame:
        path = f"{folder}/{name.replace(',', '-') or 'all'}"
        cells.write.parquet(path)
        return spark.read.schema(cells.schema).parquet(path)

    price = F.sum(F.coalesce(F.col("price").cast("long"), F.lit(0)))
    base = stored(base_cuboid(one_per_sale(sales, deduplicated, [*LATTICE_DIMS, "price"]), LATTICE_DIMS,
                              {"value": price}), base_name)
    sizes = cuboid_sizes(base, LATTICE_DIMS).checkpoint(eager=True)
    cells = {r["cuboid"]: r["cells"] for r in sizes.collect()}
    chosen = [r["cuboid"] for r in greedy_view_selection(sizes, len(LATTICE_DIMS), picks).collect()]
    views = {base_name: base} | {
        name: stored(base_cuboid(base, names[name], {"value": F.sum("value")}), name) for name in chosen}

    answers = []
    for name, columns in names.items():
        if name not in cells:
            continue
        able = [v for v in views if set(columns) <= set(names[v])]
        view = min(able, key=lambda v: (cells[v], len(names[v]), v))
        own = base_cuboid(views[view], columns, {"value": F.sum("value")})
        answers.append(own.agg(F.count(F.lit(1)).alias("cells"), F.sum("value").alias("total"),
                               F.max("value").alias("top_value"))
                       .select(F.lit(name).alias("cuboid"), F.lit(view).alias("view"),
                               F.lit(cells[view]).cast("long").alias("view_cells"), "cells", "total", "top_value"))
    if not answers:
        return spark.createDataFrame([], "cuboid string, view string, view_cells bigint, cells bigint, "
                                         "total bigint, top_value bigint")
    return reduce(DataFrame.unionByName, answers)


def answer_from_selected_views(spark: SparkSession, root: str) -> DataFrame:
    """:func:`answer_from_selected_views_of` over the ``home_sales`` table in ``root``."""
    return answer_from_selected_views_of(tables.home_sales(spark, root))
