"""A monthly price index at constant quality, from one pass over the sales."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F

from cubewright.functions.dates import sale_day
from cubewright.plans.sales_reports import one_per_sale
from cubewright.session import fresh_dir
from cubewright.sources import tables


def monthly_price_index_of(sales: DataFrame, deduplicated: bool = False) -> DataFrame:
    """100 x the price level of each month against the first, other things equal.

    The logarithm of the price is explained by month, city, type and floor area.
    City effects are taken out by subtracting each city's own means, so the
    equations that are left have one unknown for each month and type, however
    many cities and sales there are.  A month that shares no city or type with
    the first one, not even through other months, has no index.
    """
    spark, path = sales.sparkSession, fresh_dir(sales.sparkSession, "work", "index-cells")
    rows = one_per_sale(sales, deduplicated, ["sale_date", "city", "type", "price", "sq__ft"]).where("price > 0 AND sq__ft > 0")
    rows = rows.withColumn("month", F.trunc(sale_day(F.col("sale_date")), "month")).where("month IS NOT NULL")
    x, y = F.log("sq__ft"), F.log("price")
    rows.groupBy("city", "month", "type").agg(F.count(F.lit(1)).cast("double").alias("n"), F.sum(x).alias("x"), F.sum(y).alias("y"),
                                              F.sum(x * x).alias("xx"), F.sum(x * y).alias("xy")).write.parquet(path)
    cells = spark.read.parquet(path)
    # unknowns: a number for each month and type, then the floor area; "y" is what they explain
    unknown = lambda kind, c: F.concat(F.lit(kind), F.coalesce(F.col(c).cast("string"), F.lit("\0")))
    terms = F.array(*(F.struct(name.alias("u"), F.col(c).alias("s")) for name, c in (
        (unknown("m", "month"), "n"), (unknown("t", "type"), "n"), (F.lit("x"), "x"), (F.lit("y"), "y"))))
    sums = cells.select("city", F.inline(terms)).groupBy("city", "u").agg(F.sum("s").alias("s"))
    sizes = cells.groupBy("city").agg(F.sum("n").alias("size"))
    other = sums.toDF("_city", "v", "r")
    between = sums.join(sizes.toDF("_c", "size"), F.col("city").eqNullSafe(F.col("_c"))).join(
        other, F.col("city").eqNullSafe(F.col("_city"))).groupBy("u", "v").agg(F.sum(-F.col("s") * F.col("r") / F.col("size")).alias("g"))
    month, kind = unknown("m", "month"), unknown("t", "type")
    pair = lambda u, v, g: F.struct(u.alias("u"), v.alias("v"), F.col(g).alias("g"))
    area, price = F.lit("x"), F.lit("y")
    within = cells.select(F.inline(F.array(
        pair(month, month, "n"), pair(kind, kind, "n"), pair(month, kind, "n"), pair(kind, month, "n"), pair(month, area, "x"),
        pair(area, month, "x"), pair(kind, area, "x"), pair(area, kind, "x"), pair(area, area, "xx"), pair(month, price, "y"),
        pair(kind, price, "y"), pair(area, price, "xy"))))
    gram = within.unionByName(between).groupBy("u", "v").agg(F.sum("g").alias("g")).where("u <> 'y'").collect()  # (months + types) squared
    months = cells.groupBy("month").agg(F.sum("n").cast("long").alias("sales"))
    names = sorted({r["u"] for r in gram})
    place = {name: i for i, name in enumerate(names)}
    matrix, right = np.zeros((len(names), len(names))), np.zeros(len(names))
    for r in gram:
        if r["v"] == "y":
            right[place[r["u"]]] = r["g"]
        else:
            matrix[place[r["u"]], place[r["v"]]] = r["g"]
    scale = np.sqrt(np.maximum(matrix.diagonal(), 1e-12)) if names else np.empty(0)
    values, vectors = np.linalg.eigh(matrix / np.outer(scale, scale)) if names else (scale, matrix)
    known = values > 1e-9
    solution = vectors[:, known] @ ((vectors[:, known].T @ (right / scale)) / values[known]) / scale
    index, first = [], next((n for n in names if n[0] == "m"), None)
    for name in (n for n in names if n[0] == "m"):
        change = np.zeros(len(names))
        change[place[name]] += 1
        change[place[first]] -= 1
        free = vectors[:, ~known].T @ (change / scale)  # what no sale tells about this difference
        told = np.abs(free).max(initial=0) <= 1e-5 * max(np.abs(change / scale).max(), 1e-12)
        index.append((name[1:], float(100 * np.exp(change @ solution)) if told else None))
    found = spark.createDataFrame(index, "month string, price_index double").withColumn("month", F.col("month").cast("date"))
    return months.join(found, "month").select("month", "sales", "price_index")


def monthly_price_index(spark: SparkSession, root: str) -> DataFrame:
    """The monthly price index of all sales with a price, a floor area and a date."""
    return monthly_price_index_of(tables.home_sales(spark, root))
