"""What the sales cube tells beyond its cells: ranges, dependencies, distinct streets, leading and unusual cells."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.functions import pandas_udf

from cubewright.functions.dates import sale_day
from cubewright.plans.reference_sql import SALE_DAY, SALES
from cubewright.plans.sales_reports import one_per_sale
from cubewright.session import fresh_dir, job_dir, pickle_by_value
from cubewright.sources import tables
from cubewright.sources.versions import write_parquet_version

pickle_by_value(__name__)

SIMILAR_SALES_OF_90_DAYS = f"""
WITH s AS (SELECT {SALE_DAY} AS sale_day, beds, baths, price FROM {SALES}),
     c AS (SELECT sale_day, beds, baths, count(*) AS n, sum(CAST(price AS BIGINT)) AS t FROM s WHERE sale_day IS NOT NULL GROUP BY ALL)
SELECT a.sale_day, a.beds, a.baths, CAST(sum(b.n) AS BIGINT) AS sales, CAST(coalesce(sum(b.t), 0) AS BIGINT) AS total
FROM c a JOIN c b ON b.sale_day BETWEEN a.sale_day - 89 AND a.sale_day AND abs(a.beds - b.beds) <= 1 AND abs(a.baths - b.baths) <= 1
GROUP BY ALL
"""

DISTINCT_STREETS_OF_SALES_CUBE = """
SELECT CAST(grouping(state, city, type, beds) AS INTEGER) AS gid, state, city, type, beds, count(DISTINCT street) AS streets
FROM home_sales GROUP BY CUBE (state, city, type, beds)
"""

_MARKETS = f"""(SELECT city, type, count(*) AS sales, avg(price) AS avg_price, avg(CASE WHEN sq__ft > 0 THEN sq__ft END) AS avg_sqft
FROM {SALES} GROUP BY city, type HAVING avg(price) IS NOT NULL AND avg(CASE WHEN sq__ft > 0 THEN sq__ft END) IS NOT NULL)"""

UNBEATEN_MARKETS = f"""
SELECT * FROM {_MARKETS} a WHERE NOT EXISTS (
  SELECT 1 FROM {_MARKETS} b WHERE b.sales >= a.sales AND b.avg_price <= a.avg_price AND b.avg_sqft >= a.avg_sqft
  AND (b.sales > a.sales OR b.avg_price < a.avg_price OR b.avg_sqft > a.avg_sqft))
"""


# --- ranges -------------------------------------------------------------------

def running_totals(sales: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Sales and prices up to each day, for every number of beds and baths.

    The total of any range of days is the difference of two of these cells, so a
    range of day, beds and baths needs two cells for each pair of beds and baths.
    """
    rows = one_per_sale(sales, deduplicated, ["sale_date", "beds", "baths", "price"]).withColumn("sale_day", sale_day(F.col("sale_date")))
    cells = rows.where("sale_day IS NOT NULL").groupBy("beds", "baths", "sale_day").agg(
        F.count(F.lit(1)).alias("sales"), F.coalesce(F.sum(F.col("price").cast("long")), F.lit(0)).alias("total"))
    so_far = Window.partitionBy("beds", "baths").orderBy("sale_day").rowsBetween(Window.unboundedPreceding, 0)
    return cells.select("beds", "baths", "sale_day", F.sum("sales").over(so_far).alias("sales"), F.sum("total").over(so_far).alias("total"))


def range_totals_of(stored: DataFrame, days: int = 90, beds: int = 1, baths: int = 1) -> DataFrame:
    """Sales of the last ``days`` with about as many beds and baths, for every stored cell; from stored cells alone."""
    around = lambda c, n: F.explode(F.sequence(F.col(c) - n, F.col(c) + n))
    own = F.struct("sale_day", "beds", "baths").alias("cell")
    asked = stored.select(own, around("beds", beds).alias("beds"), "baths", "sale_day").select(
        "cell", "beds", around("baths", baths).alias("baths"), "sale_day")
    ends = F.array(F.struct(F.col("sale_day").alias("day"), F.lit(1).alias("sign")),
                   F.struct(F.date_sub("sale_day", days).alias("day"), F.lit(-1).alias("sign")))
    asked = asked.select("cell", "beds", "baths", F.inline(ends)).withColumns({
        "sales": F.lit(None).cast("long"), "total": F.lit(None).cast("long")})
    known = stored.select(F.lit(None).cast(asked.schema["cell"].dataType).alias("cell"), "beds", "baths", F.col("sale_day").alias("day"),
                          F.lit(0).alias("sign"), "sales", "total")
    # the last stored cell up to each end of a range
    upto = Window.partitionBy("beds", "baths").orderBy("day")
    filled = known.unionByName(asked).select("cell", "sign", *(F.last(c, True).over(upto).alias(c) for c in ("sales", "total")))
    part = lambda c: F.sum(F.col("sign") * F.coalesce(c, F.lit(0))).cast("long").alias(c)
    return filled.where("sign <> 0").groupBy("cell").agg(part("sales"), part("total")).select("cell.*", "sales", "total")


def range_totals(spark: SparkSession, root: str) -> DataFrame:
    """Store running totals of the sales, then total similar sales of the last 90 days from them."""
    path = write_parquet_version(running_totals(tables.home_sales(spark, root)), job_dir(spark, "running_totals"))
    return range_totals_of(spark.read.parquet(path))


# --- dependencies -------------------------------------------------------------

DEPENDENCY_COLUMNS = ("state", "city", "zip", "type", "beds", "baths")


def column_dependencies_of(sales: DataFrame, deduplicated: bool = False, columns: tuple[str, ...] = DEPENDENCY_COLUMNS,
                           allowed: float = 0.1) -> DataFrame:
    """Minimal sets of columns that determine another one after taking away at most a share ``allowed`` of the sales.

    Sets are tried from small to large on counts of distinct tuples.  Within each
    group of equal determinants the most frequent value may stay.  A set that
    holds a smaller determinant of the same column is never tried.
    """
    spark, path = sales.sparkSession, fresh_dir(sales.sparkSession, "work", "distinct-tuples")
    one_per_sale(sales, deduplicated, columns).groupBy(*columns).agg(F.count(F.lit(1)).alias("n")).write.parquet(path)
    tuples = spark.read.parquet(path)
    total, found = tuples.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0], []
    text = {c: F.col(c).cast("string") for c in columns}
    for size in range(len(columns)):
        tried = [(x, a) for a in columns for x in combinations([c for c in columns if c != a], size)
                 if not any(a == b and set(y) <= set(x) for y, b, _ in found)]
        if not tried or not total:
            break
        pairs = F.array(*(F.struct(F.lit(i).alias("i"), F.array(*(text[c] for c in x)).cast("array<string>").alias("x"), text[a].alias("a"))
                          for i, (x, a) in enumerate(tried)))
        values = tuples.select("n", F.inline(pairs)).groupBy("i", "x", "a").agg(F.sum("n").alias("n"))
        kept = values.groupBy("i", "x").agg(F.max("n").alias("n")).groupBy("i").agg(F.sum("n").alias("n"))
        for row in kept.collect():  # a row for each set that was tried
            if total - row["n"] <= allowed * total:
                found.append((*tried[row["i"]], total - row["n"]))
    return spark.createDataFrame([(",".join(x), a, removed) for x, a, removed in found],
                                 "determinant string, dependent string, removed bigint")


def column_dependencies(spark: SparkSession, root: str) -> DataFrame:
    """Which sale columns determine others, dirty values aside."""
    return column_dependencies_of(tables.home_sales(spark, root))


# --- distinct streets ---------------------------------------------------------

STREET_CUBE = ("state", "city", "type", "beds")


def street_cuboid(sales: DataFrame) -> DataFrame:
    """The base cuboid from which distinct streets of every coarser cuboid can be counted.

    Streets that stand in one cell only are counted there, with ``street`` null.
    A street of several cells has a row in each, so that it counts once above them.
    """
    cell = F.struct(*STREET_CUBE)
    places = sales.select(cell.alias("cell"), "street").distinct()
    several = places.groupBy("street").agg(F.min("cell").alias("least"), F.max("cell").alias("greatest")) \
        .where(~F.col("least").eqNullSafe(F.col("greatest"))).select("street")
    alone = places.join(several, "street", "left_anti").groupBy("cell").agg(F.count(F.lit(1)).alias("streets"))
    shared = places.join(several, "street", "left_semi").select("cell", "street", F.lit(1).cast("long").alias("streets"))
    return alone.withColumn("street", F.lit(None).cast("string")).unionByName(shared).select("cell.*", "street", "streets")


def distinct_streets_of(cuboid: DataFrame) -> DataFrame:
    """Distinct streets in every cell of the cube, from the stored base cuboid."""
    def set_of(gid: int):
        kept = [F.when(F.lit(not gid >> (len(STREET_CUBE) - 1 - i) & 1), F.col(c)).alias(c) for i, c in enumerate(STREET_CUBE)]
        return F.struct(F.lit(gid).alias("gid"), *kept)

    cells = cuboid.select("street", "streets", F.explode(F.array(*map(set_of, range(1 << len(STREET_CUBE))))).alias("cell"))
    once = cells.groupBy("cell", "street").agg(F.when(F.col("street").isNull(), F.sum("streets")).otherwise(F.lit(1)).alias("streets"))
    return once.groupBy("cell").agg(F.sum("streets").cast("long").alias("streets")).select("cell.*", "streets")


def distinct_streets_by_cuboid(spark: SparkSession, root: str) -> DataFrame:
    """Store the street cuboid, then count the distinct streets of all cuboids from it."""
    path = write_parquet_version(street_cuboid(tables.home_sales(spark, root)), job_dir(spark, "street_cuboid"))
    return distinct_streets_of(spark.read.parquet(path))


# --- leading cells ------------------------------------------------------------

#: Cells that are compared with each other in one task.
SKYLINE_BLOCK = 10_000


def _beaten(cells: np.ndarray, by: np.ndarray) -> np.ndarray:
    """Whether a row of ``by`` is at least as large as each cell in every column and larger in one."""
    found = np.zeros(len(cells), bool)
    for at in range(0, len(cells), 256):
        some = cells[at:at + 256, None]
        found[at:at + 256] = ((by >= some).all(axis=2) & (by > some).any(axis=2)).any(axis=1)
    return found


def _merits(cells: pd.DataFrame) -> np.ndarray:
    return np.stack([cells["sales"].to_numpy(float), -cells["avg_price"].to_numpy(float), cells["avg_sqft"].to_numpy(float)], axis=1)


def skyline_of(cells: DataFrame) -> DataFrame:
    """Cells that no other has more sales, a lower price and a larger area than, equal ones aside.

    Each block of cells is thinned by itself first; what is left of each block
    is then compared with what is left of all others, block by block.
    """
    spark = cells.sparkSession

    def stored(rows: DataFrame) -> DataFrame:
        path = fresh_dir(spark, "work", "skyline")
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    def in_blocks(rows: DataFrame) -> tuple[DataFrame, int]:
        blocks = -(-rows.count() // SKYLINE_BLOCK) or 1
        return rows.withColumn("_block", F.pmod(F.xxhash64("city", "type"), F.lit(blocks)).cast("int")), blocks

    def thin(block: pd.DataFrame) -> pd.DataFrame:
        merits = _merits(block)
        return block[~_beaten(merits, merits)].drop(columns="_block")

    def compare(own: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        return own[_beaten(_merits(own), _merits(others))][["city", "type"]] if len(own) and len(others) else own[["city", "type"]][:0]

    left = stored(in_blocks(stored(cells))[0].groupBy("_block").applyInPandas(thin, cells.schema))
    own, blocks = in_blocks(left)
    if blocks == 1:
        return own.groupBy("_block").applyInPandas(thin, cells.schema)
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    others = own.withColumnRenamed("_block", "_with").withColumn("_block", every)
    beaten = own.withColumn("_with", every).groupBy("_block", "_with").cogroup(
        others.toDF(*others.columns).groupBy("_block", "_with")).applyInPandas(compare, "city string, type string").distinct()
    beaten = beaten.toDF("_city", "_type")
    return left.join(beaten, F.col("city").eqNullSafe(F.col("_city")) & F.col("type").eqNullSafe(F.col("_type")), "left_anti")


def skyline_cells(spark: SparkSession, root: str) -> DataFrame:
    """City-type markets that no other beats on sales, average price and average floor area together."""
    sales = one_per_sale(tables.home_sales(spark, root), False, ["city", "type", "price", "sq__ft"])
    return skyline_of(sales.groupBy("city", "type").agg(
        F.count(F.lit(1)).alias("sales"), F.avg("price").alias("avg_price"),
        F.avg(F.when(F.col("sq__ft") > 0, F.col("sq__ft"))).alias("avg_sqft")).dropna(subset=["avg_price", "avg_sqft"]))


# --- unusual cells ------------------------------------------------------------

#: How far fitted totals may lie from those of the data.
FITTED = 0.05


def _fit(counts: np.ndarray, shape: np.ndarray) -> np.ndarray:
    """``shape`` with rows and columns scaled so that their sums equal those of ``counts``."""
    expected, rows, columns = shape.copy(), counts.sum(axis=1), counts.sum(axis=0)
    for _ in range(10_000):
        held = expected.sum(axis=1)
        expected *= np.divide(rows, held, out=np.zeros_like(rows), where=held > 0)[:, None]
        held = expected.sum(axis=0)
        expected *= np.divide(columns, held, out=np.zeros_like(columns), where=held > 0)
        if np.abs(expected.sum(axis=1) - rows).max() <= FITTED / 10:
            break
    return expected


def cell_exceptions_of(sales: DataFrame, deduplicated: bool = False) -> DataFrame:
    """How far each city-type-beds cell departs from what the totals of two columns lead one to expect.

    Expected values are fitted by iterative proportional scaling.  Given a factor
    for each type and number of beds, every city is fitted by itself; the factors
    are then corrected by the totals over all cities, until these agree too.
    """
    spark, path = sales.sparkSession, fresh_dir(sales.sparkSession, "work", "city-cells")
    base = one_per_sale(sales, deduplicated, ["city", "type", "beds"]).groupBy("city", "type", "beds").agg(F.count(F.lit(1)).alias("sales"))
    base.groupBy("city").agg(F.collect_list(F.struct("type", "beds", "sales")).alias("cells")).write.parquet(path)
    cities = spark.read.parquet(path)
    totals = {(r["type"], r["beds"]): r["sales"] for r in cities.select(F.inline("cells")).groupBy("type", "beds").agg(
        F.sum("sales").alias("sales")).collect()}  # a row for each type and number of beds
    factors = dict.fromkeys(totals, 1.0)

    def fitted() -> DataFrame:
        now = dict(factors)

        @pandas_udf("array<struct<type: string, beds: int, sales: long, expected: double>>")
        def expect(cells: pd.Series) -> pd.Series:
            found = []
            for city in cells:
                types, beds = list({c["type"]: 0 for c in city}), list({c["beds"]: 0 for c in city})
                counts = np.zeros((len(types), len(beds)))
                for c in city:
                    counts[types.index(c["type"]), beds.index(c["beds"])] = c["sales"]
                shape = np.array([[now.get((t, b), 0.0) for b in beds] for t in types])
                expected = _fit(counts, shape)
                found.append([{"type": t, "beds": b, "sales": int(counts[i, j]), "expected": expected[i, j]}
                              for i, t in enumerate(types) for j, b in enumerate(beds) if (t, b) in now])
            return pd.Series(found, dtype=object)

        return cities.select("city", F.inline(expect("cells")))

    for _ in range(200):
        result = fitted()
        held = {(r["type"], r["beds"]): r["expected"] for r in result.groupBy("type", "beds").agg(F.sum("expected").alias("expected")).collect()}
        if all(abs(held[pair] - n) <= FITTED for pair, n in totals.items()):
            break
        factors = {pair: factors[pair] * n / held[pair] if held[pair] else 0.0 for pair, n in totals.items()}
    surprise = F.when(F.col("expected") > 0, (F.col("sales") - F.col("expected")) / F.sqrt("expected"))
    return result.select("city", "type", "beds", "sales", "expected", surprise.alias("surprise"))


def cell_exceptions(spark: SparkSession, root: str) -> DataFrame:
    """Every city-type-beds cell with its expected number of sales and its surprise."""
    return cell_exceptions_of(tables.home_sales(spark, root))
