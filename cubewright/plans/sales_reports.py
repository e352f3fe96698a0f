"""Reports over the sale records: cuboids, lattices, medians, trends, profiles.

Each report ``<name>_of(sales, deduplicated=False)`` works on any DataFrame of
sale records; ``<name>(spark, root)`` runs it on the ``home_sales`` table in a
folder of tables.  Sales delivered more than once (rows equal in ``sale_id``)
count once: ``one_per_sale`` projects the needed columns and drops repeats
with a shuffle whose hash includes ``sale_id``, which stays balanced even when
one city holds a large share of the rows.  Pass ``deduplicated=True`` for a
frame that already holds one row per sale to skip that shuffle.  Aggregates
that are immune to exact copies (max, min, last value, distinct tuples) never
de-duplicate.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from cubewright.functions.dates import micros_since_day_start, sale_date_format, sale_day, utc_day
from cubewright.functions.normalize import normalize_city, normalize_type
from cubewright.functions.text import cell_key_dollar
from cubewright.operators.cuboid import distinct_by_key
from cubewright.operators.lattice import (base_cuboid, cube_from_base, cube_from_base_combined, cuboid_sizes,
                                          greedy_view_selection as greedy,
                                          grouping_sets_from_base, rollup_from_base)
from cubewright.operators.quantiles import exact_median
from cubewright.session import job_dir, shared_dir
from cubewright.sources import tables
from cubewright.sources.versions import write_parquet_version

LATE_AFTER_MICROS = 30 * 86_400_000_000


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def one_per_sale(sales: DataFrame, deduplicated: bool, cols: Sequence[str]) -> DataFrame:
    """Only ``cols`` (plus ``sale_id``) of each sale, one row per sale.

    ``deduplicated`` says the frame already holds one row per sale (for
    example a table written by :func:`dedupe_home_sales`, ideally bucketed by
    ``sale_id``), so no shuffle is needed to drop repeats.
    """
    keep = ["sale_id", *[c for c in cols if c != "sale_id"]]
    projected = sales.select(*keep)
    return projected if deduplicated else distinct_by_key(projected, "sale_id")


def distinct_sales(spark: SparkSession, root: str, cols: Sequence[str]) -> DataFrame:
    """One row per sale of the ``home_sales`` table in ``root``, with only ``cols`` (plus ``sale_id``)."""
    return one_per_sale(tables.home_sales(spark, root), False, cols)


def _price_total(col: str = "price") -> Column:
    """64-bit sum of non-null prices, 0 when there are none."""
    return F.coalesce(F.sum(_c(col).cast("long")), F.lit(0)).cast("long")


def _price_as_double() -> Column:
    return F.sum(F.coalesce(F.col("price").cast("long"), F.lit(0))).cast("double")


def _label(cols: Sequence[str]) -> Column:
    return cell_key_dollar([_c(c) for c in cols])


# --- lattices -----------------------------------------------------------------

def cube_lattice_of(sales: DataFrame, deduplicated: bool = False) -> DataFrame:
    """All 8 cuboids of the price cube over state, type and beds; gid tells subtotals from nulls."""
    dims = ["state", "type", "beds"]
    base = base_cuboid(one_per_sale(sales, deduplicated, [*dims, "price"]), dims,
                       {"fact_value": _price_as_double(), "sales": F.count(F.lit(1))})
    return cube_from_base(base, dims, ["fact_value", "sales"]) \
        .select("gid", *dims, "fact_value", F.col("sales").cast("long"))


def cube_lattice(spark: SparkSession, root: str) -> DataFrame:
    """:func:`cube_lattice_of` over the ``home_sales`` table in ``root``."""
    return cube_lattice_of(tables.home_sales(spark, root))


def cube_lattice_measures_of(sales: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Count, sum, minimum, maximum and average price in every cuboid over state, type and beds.

    The base cuboid keeps distributive measures (counts, sum, min, max); each
    coarser cell combines them, and the average is derived as sum / priced.
    """
    dims = ["state", "type", "beds"]
    base = base_cuboid(one_per_sale(sales, deduplicated, [*dims, "price"]), dims, {
        "sales": F.count(F.lit(1)), "priced": F.count("price"), "total": F.sum(F.col("price").cast("long")),
        "min_price": F.min("price"), "max_price": F.max("price")})
    cells = cube_from_base_combined(base, dims, {"sales": "sum", "priced": "sum", "total": "sum",
                                                 "min_price": "min", "max_price": "max"})
    return cells.select("gid", *dims, F.col("sales").cast("long"), F.col("priced").cast("long"),
                        F.col("total").cast("long"), "min_price", "max_price",
                        (F.col("total") / F.col("priced")).alias("avg_price"))


def cube_lattice_measures(spark: SparkSession, root: str) -> DataFrame:
    """:func:`cube_lattice_measures_of` over the ``home_sales`` table in ``root``."""
    return cube_lattice_measures_of(tables.home_sales(spark, root))


def iceberg_cells_of(sales: DataFrame, deduplicated: bool = False, min_sales: int = 100) -> DataFrame:
    """Cells of the cube over state, city, type, beds holding at least ``min_sales`` sales."""
    dims = ["state", "city", "type", "beds"]
    base = base_cuboid(one_per_sale(sales, deduplicated, [*dims, "price"]), dims,
                       {"sales": F.count(F.lit(1)), "fact_value": _price_as_double()})
    return cube_from_base(base, dims, ["sales", "fact_value"]).where(F.col("sales") >= min_sales) \
        .select("gid", *dims, F.col("sales").cast("long"), "fact_value")


def iceberg_cells(spark: SparkSession, root: str, min_sales: int = 100) -> DataFrame:
    """:func:`iceberg_cells_of` over the ``home_sales`` table in ``root``."""
    return iceberg_cells_of(tables.home_sales(spark, root), min_sales=min_sales)


def rollup_region_city_zip_of(sales: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Price subtotals up the hierarchy state > city > zip; ``level`` counts the kept columns."""
    dims = ["state", "city", "zip"]
    base = base_cuboid(one_per_sale(sales, deduplicated, [*dims, "price"]), dims,
                       {"fact_value": _price_as_double(), "sales": F.count(F.lit(1))})
    return rollup_from_base(base, dims, ["fact_value", "sales"]) \
        .select("level", *dims, "fact_value", F.col("sales").cast("long"))


def rollup_region_city_zip(spark: SparkSession, root: str) -> DataFrame:
    """:func:`rollup_region_city_zip_of` over the ``home_sales`` table in ``root``."""
    return rollup_region_city_zip_of(tables.home_sales(spark, root))


# Cuboids materialized together by grouping_sets_chosen.
CHOSEN_CUBOIDS = {"city_type": ["city", "type"], "type_beds": ["type", "beds"], "state": ["state"], "all": []}


def grouping_sets_chosen_of(sales: DataFrame, deduplicated: bool = False) -> DataFrame:
    """A chosen set of cuboids of the sales cube, computed in one job."""
    dims = ["city", "type", "beds", "state"]
    base = base_cuboid(one_per_sale(sales, deduplicated, [*dims, "price"]), dims,
                       {"fact_value": _price_as_double(), "sales": F.count(F.lit(1))})
    return grouping_sets_from_base(base, dims, CHOSEN_CUBOIDS, ["fact_value", "sales"]) \
        .select("cuboid", *dims, "fact_value", F.col("sales").cast("long"))


def grouping_sets_chosen(spark: SparkSession, root: str) -> DataFrame:
    """:func:`grouping_sets_chosen_of` over the ``home_sales`` table in ``root``."""
    return grouping_sets_chosen_of(tables.home_sales(spark, root))


LATTICE_DIMS = ["state", "city", "type", "beds", "baths"]


def cuboid_cell_counts_of(sales: DataFrame) -> DataFrame:
    """Cell count of every cuboid over state, city, type, beds and baths (null is a value)."""
    return cuboid_sizes(sales, LATTICE_DIMS).select("cuboid", "cells")


def cuboid_cell_counts(spark: SparkSession, root: str) -> DataFrame:
    """:func:`cuboid_cell_counts_of` over the ``home_sales`` table in ``root``."""
    return cuboid_cell_counts_of(tables.home_sales(spark, root))


def greedy_view_selection_of(sales: DataFrame, picks: int = 5) -> DataFrame:
    """Five cuboids to materialize beside the base cuboid, by greedy benefit."""
    shared_dir(sales.sparkSession)
    sizes = cuboid_sizes(sales, LATTICE_DIMS).checkpoint(eager=True)
    return greedy(sizes, len(LATTICE_DIMS), picks)


def greedy_view_selection(spark: SparkSession, root: str, picks: int = 5) -> DataFrame:
    """:func:`greedy_view_selection_of` over the ``home_sales`` table in ``root``."""
    return greedy_view_selection_of(tables.home_sales(spark, root), picks=picks)


# --- cell reports -----------------------------------------------------------------

def city_type_cells_of(sales: DataFrame, deduplicated: bool = False) -> DataFrame:
    """City-type price cuboid over distinct sales: ``fact_value`` (null price 0.0) and ``sales``."""
    return one_per_sale(sales, deduplicated, ["city", "type", "price"]).groupBy("city", "type") \
        .agg(_price_as_double().alias("fact_value"), F.count(F.lit(1)).cast("long").alias("sales"))


def city_type_cells(spark: SparkSession, root: str) -> DataFrame:
    """:func:`city_type_cells_of` over the ``home_sales`` table in ``root``."""
    return city_type_cells_of(tables.home_sales(spark, root))


def cell_measures_of(sales: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Count, sum, minimum, maximum and average price of every city-type cell."""
    return one_per_sale(sales, deduplicated, ["city", "type", "price"]).groupBy("city", "type").agg(
        F.count(F.lit(1)).cast("long").alias("sales"),
        F.count("price").cast("long").alias("priced"),
        F.sum(F.col("price").cast("long")).alias("total"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("avg_price"),
    )


def cell_measures(spark: SparkSession, root: str) -> DataFrame:
    """:func:`cell_measures_of` over the ``home_sales`` table in ``root``."""
    return cell_measures_of(tables.home_sales(spark, root))


def cell_label_collisions_of(sales: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Labels of the city-type cuboid that stand for more than one distinct cell."""
    cells = one_per_sale(sales, deduplicated, ["city", "type"]).groupBy("city", "type") \
        .agg(F.count(F.lit(1)).alias("sales"))
    return cells.withColumn("dimensions", _label(["city", "type"])).groupBy("dimensions") \
        .agg(F.count(F.lit(1)).cast("long").alias("cells"), F.sum("sales").cast("long").alias("sales")) \
        .where(F.col("cells") >= 2)


def cell_label_collisions(spark: SparkSession, root: str) -> DataFrame:
    """:func:`cell_label_collisions_of` over the ``home_sales`` table in ``root``."""
    return cell_label_collisions_of(tables.home_sales(spark, root))


def type_share_within_city_of(sales: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Each type's share of its city's total sale value."""
    cells = one_per_sale(sales, deduplicated, ["city", "type", "price"]).groupBy("city", "type") \
        .agg(_price_total().alias("total"))
    city_total = F.sum("total").over(Window.partitionBy("city"))
    return cells.select("city", "type", "total",
                        F.when(city_total != 0, F.col("total") / city_total).alias("share"))


def type_share_within_city(spark: SparkSession, root: str) -> DataFrame:
    """:func:`type_share_within_city_of` over the ``home_sales`` table in ``root``."""
    return type_share_within_city_of(tables.home_sales(spark, root))


def price_per_sqft_cells_of(sales: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Price per square foot of every city-type cell, over sales with known area and price."""
    sales = one_per_sale(sales, deduplicated, ["city", "type", "price", "sq__ft"])
    return sales.where((F.col("sq__ft") > 0) & F.col("price").isNotNull()).groupBy("city", "type").agg(
        F.count(F.lit(1)).cast("long").alias("sales"),
        (F.sum(F.col("price").cast("long")) / F.sum(F.col("sq__ft").cast("long"))).alias("per_sqft"),
    )


def price_per_sqft_cells(spark: SparkSession, root: str) -> DataFrame:
    """:func:`price_per_sqft_cells_of` over the ``home_sales`` table in ``root``."""
    return price_per_sqft_cells_of(tables.home_sales(spark, root))


def geo_grid_cuboid_of(sales: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Sales and total price on a 0.1-degree latitude-longitude grid (unknown 0/0 left out)."""
    sales = one_per_sale(sales, deduplicated, ["latitude", "longitude", "price"])
    known = sales.where(~((F.col("latitude") == 0) & (F.col("longitude") == 0)))
    return known.groupBy(F.floor(F.col("latitude") * 10).cast("int").alias("lat_bin"),
                         F.floor(F.col("longitude") * 10).cast("int").alias("lon_bin")) \
        .agg(F.count(F.lit(1)).cast("long").alias("sales"), _price_total().alias("total"))


def geo_grid_cuboid(spark: SparkSession, root: str) -> DataFrame:
    """:func:`geo_grid_cuboid_of` over the ``home_sales`` table in ``root``."""
    return geo_grid_cuboid_of(tables.home_sales(spark, root))


def top_cities_by_value_of(sales: DataFrame, deduplicated: bool = False, k: int = 10) -> DataFrame:
    """The ``k`` cities with the highest total sale value (ties by city, code-point order)."""
    totals = one_per_sale(sales, deduplicated, ["city", "price"]).where(F.col("city").isNotNull()) \
        .groupBy("city").agg(_price_total().alias("total"))
    top = totals.orderBy(F.col("total").desc(), F.col("city").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("total").desc(), F.col("city").asc()))
    return top.select(rank.cast("int").alias("rank"), "city", "total")


def top_cities_by_value(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """:func:`top_cities_by_value_of` over the ``home_sales`` table in ``root``."""
    return top_cities_by_value_of(tables.home_sales(spark, root), k=k)


def cell_median_price_of(sales: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Exact median sale price of each city."""
    return exact_median(one_per_sale(sales, deduplicated, ["city", "price"]), ["city"], "price")


def cell_median_price(spark: SparkSession, root: str) -> DataFrame:
    """:func:`cell_median_price_of` over the ``home_sales`` table in ``root``."""
    return cell_median_price_of(tables.home_sales(spark, root))


def price_outliers_of(sales: DataFrame, deduplicated: bool = False, factor: float = 10.0) -> DataFrame:
    """Sales priced more than ``factor`` times above or below their city-type cell's median.

    The medians table has one row per cell; adaptive execution broadcasts it
    when its measured size is below the broadcast threshold and falls back to
    a sort-merge join otherwise.
    """
    sales = one_per_sale(sales, deduplicated, ["city", "type", "price"]).where(F.col("price").isNotNull())
    medians = exact_median(sales, ["city", "type"], "price", median_name="cell_median") \
        .select(F.col("city").alias("m_city"), F.col("type").alias("m_type"), "cell_median")
    joined = sales.join(medians, F.col("city").eqNullSafe(F.col("m_city")) & F.col("type").eqNullSafe(F.col("m_type")))
    m = F.col("cell_median")
    outlier = (m > 0) & ((F.col("price") > m * factor) | (F.col("price") < m / factor))
    return joined.where(outlier).select("sale_id", "city", "type", "price", "cell_median",
                                        (F.col("price") / m).alias("ratio"))


def price_outliers(spark: SparkSession, root: str, factor: float = 10.0) -> DataFrame:
    """:func:`price_outliers_of` over the ``home_sales`` table in ``root``."""
    return price_outliers_of(tables.home_sales(spark, root), factor=factor)


# --- dates and time -------------------------------------------------------------

def parse_sale_dates_of(sales: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Calendar date and format ('long', 'iso', 'null', 'bad') of every sale's date text."""
    sales = one_per_sale(sales, deduplicated, ["sale_date"]).withColumn("sale_day", sale_day(F.col("sale_date")))
    return sales.select("sale_id", "sale_day", sale_date_format(F.col("sale_date"), F.col("sale_day")).alias("format"))


def parse_sale_dates(spark: SparkSession, root: str) -> DataFrame:
    """:func:`parse_sale_dates_of` over the ``home_sales`` table in ``root``."""
    return parse_sale_dates_of(tables.home_sales(spark, root))


def monthly_cuboid_of(sales: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Price sums by sale month and type; unparsable dates form the null month."""
    sales = one_per_sale(sales, deduplicated, ["sale_date", "type", "price"])
    month = F.trunc(sale_day(F.col("sale_date")), "month").alias("month")
    return sales.groupBy(month, "type").agg(_price_as_double().alias("fact_value"),
                                            F.count(F.lit(1)).cast("long").alias("sales"))


def monthly_cuboid(spark: SparkSession, root: str) -> DataFrame:
    """:func:`monthly_cuboid_of` over the ``home_sales`` table in ``root``."""
    return monthly_cuboid_of(tables.home_sales(spark, root))


def yearly_city_trend_of(sales: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Each city's yearly sale value and its change from the previous year."""
    sales = one_per_sale(sales, deduplicated, ["city", "sale_date", "price"]) \
        .withColumn("day", sale_day(F.col("sale_date"))) \
        .where(F.col("city").isNotNull() & F.col("day").isNotNull())
    years = sales.groupBy("city", F.year("day").alias("year")) \
        .agg(F.count(F.lit(1)).cast("long").alias("sales"), _price_total().alias("total"))
    w = Window.partitionBy("city").orderBy("year")
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("total").over(w))
    out = years.withColumn("prev_total", prev.cast("long"))
    growth = F.when(F.col("prev_total").isNotNull() & (F.col("prev_total") != 0),
                    F.col("total") / F.col("prev_total") - 1)
    return out.select("city", F.col("year").cast("int"), "sales", "total", "prev_total", growth.alias("growth"))


def yearly_city_trend(spark: SparkSession, root: str) -> DataFrame:
    """:func:`yearly_city_trend_of` over the ``home_sales`` table in ``root``."""
    return yearly_city_trend_of(tables.home_sales(spark, root))


def cumulative_monthly_value_of(sales: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Each region's monthly sale value with its running total over months."""
    sales = one_per_sale(sales, deduplicated, ["state", "sale_date", "price"]) \
        .withColumn("month", F.trunc(sale_day(F.col("sale_date")), "month")).where(F.col("month").isNotNull())
    months = sales.groupBy("state", "month").agg(_price_total().alias("total"))
    w = Window.partitionBy("state").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.select("state", "month", "total", F.sum("total").over(w).cast("long").alias("running"))


def cumulative_monthly_value(spark: SparkSession, root: str) -> DataFrame:
    """:func:`cumulative_monthly_value_of` over the ``home_sales`` table in ``root``."""
    return cumulative_monthly_value_of(tables.home_sales(spark, root))


def daily_ingest_volume_of(sales: DataFrame) -> DataFrame:
    """Rows, distinct sales and repeated deliveries per UTC ingest day.

    Counted in two steps -- per (day, sale) then per day -- so the first
    shuffle is hashed on the sale and a busy day is never one task's input.
    """
    rows = sales.select(utc_day(F.col("ingested_at")).alias("day"), "sale_id")
    per_sale = rows.groupBy("day", "sale_id").agg(F.count(F.lit(1)).alias("n"))
    return per_sale.groupBy("day").agg(F.sum("n").cast("long").alias("rows"),
                                       F.count(F.lit(1)).cast("long").alias("sales")) \
        .withColumn("repeats", F.col("rows") - F.col("sales"))


def daily_ingest_volume(spark: SparkSession, root: str) -> DataFrame:
    """:func:`daily_ingest_volume_of` over the ``home_sales`` table in ``root``."""
    return daily_ingest_volume_of(tables.home_sales(spark, root))


def late_arrival_report_of(sales: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Per sale month: sales, how many reached the store more than 30 days late, and the share."""
    sales = one_per_sale(sales, deduplicated, ["sale_date", "ingested_at"]) \
        .withColumn("day", sale_day(F.col("sale_date"))).where(F.col("day").isNotNull())
    late = micros_since_day_start(F.col("ingested_at"), F.col("day")) > LATE_AFTER_MICROS
    return sales.groupBy(F.trunc("day", "month").alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("sales"),
        F.count_if(late).cast("long").alias("late"),
    ).withColumn("late_share", F.col("late") / F.col("sales"))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """:func:`late_arrival_report_of` over the ``home_sales`` table in ``root``."""
    return late_arrival_report_of(tables.home_sales(spark, root))


def late_rows_restatement_of(sales: DataFrame, deduplicated: bool = False,
                             cutoff: str = "2023-01-01 00:00:00") -> DataFrame:
    """City-type cells changed by sales ingested after ``cutoff`` (UTC), with old and new values."""
    sales = one_per_sale(sales, deduplicated, ["city", "type", "price", "sale_date", "ingested_at"])
    instant = datetime.fromisoformat(cutoff).replace(tzinfo=timezone.utc)
    cut_micros = F.lit(int(instant.timestamp()) * 1_000_000)
    cut_day = F.lit(instant.date())
    after_cut = F.unix_micros(F.col("ingested_at")) >= cut_micros
    price = F.coalesce(F.col("price").cast("long"), F.lit(0))
    late = after_cut & (sale_day(F.col("sale_date")) < cut_day)
    cells = sales.groupBy("city", "type").agg(
        F.count_if(late).cast("long").alias("late_sales"),
        F.sum(F.when(~after_cut, price).otherwise(F.lit(0))).cast("long").alias("before"),
        F.sum(price).cast("long").alias("after"),
    )
    return cells.where(F.col("late_sales") > 0).withColumn("delta", F.col("after") - F.col("before"))


def late_rows_restatement(spark: SparkSession, root: str, cutoff: str = "2023-01-01 00:00:00") -> DataFrame:
    """:func:`late_rows_restatement_of` over the ``home_sales`` table in ``root``."""
    return late_rows_restatement_of(tables.home_sales(spark, root), cutoff=cutoff)


# --- profiling and normalization ------------------------------------------------

def column_profile_of(sales: DataFrame) -> DataFrame:
    """Rows, nulls, distinct non-null values and empty texts of every column.

    Each column is read by itself and counted by value, so repeated values are
    combined before the shuffle and no row is multiplied by the columns.
    """
    profiles = []
    for f in sales.schema.fields:
        value, n = F.col("value"), F.col("n")
        empty = F.sum(F.when(value == "", n).otherwise(0)) if f.dataType.typeName() == "string" else F.lit(None)
        total = lambda c: F.coalesce(c, F.lit(0)).cast("long")
        profiles.append(sales.select(_c(f.name).alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("n")).agg(
            total(F.sum(n)).alias("rows"), total(F.sum(F.when(value.isNull(), n))).alias("nulls"),
            F.count(value).alias("distinct_values"),
            (total(empty) if f.dataType.typeName() == "string" else empty.cast("long")).alias("empty_text"))
            .select(F.lit(f.name).alias("column"), "*"))
    return reduce(DataFrame.unionByName, profiles)


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """:func:`column_profile_of` over the ``home_sales`` table in ``root``."""
    return column_profile_of(tables.home_sales(spark, root))


def normalize_dimension_values_of(sales: DataFrame) -> DataFrame:
    """Normalized form of every distinct raw city and type value.

    Distinct values are found first, so the Python normalization runs once
    per value, not once per row.
    """
    sales = sales
    cities = sales.select(F.lit("city").alias("column"), F.col("city").alias("raw")).where("raw is not null").distinct()
    types = sales.select(F.lit("type").alias("column"), F.col("type").alias("raw")).where("raw is not null").distinct()
    return cities.select("column", "raw", normalize_city(F.col("raw")).alias("normalized")).unionByName(
        types.select("column", "raw", normalize_type(F.col("raw")).alias("normalized")))


def normalize_dimension_values(spark: SparkSession, root: str) -> DataFrame:
    """:func:`normalize_dimension_values_of` over the ``home_sales`` table in ``root``."""
    return normalize_dimension_values_of(tables.home_sales(spark, root))


def materialize_cuboid_normalized_of(sales: DataFrame, deduplicated: bool = False) -> DataFrame:
    """City-type price cuboid over normalized city and type values.

    The raw cuboid is built first; normalization then runs on its cells and
    the cells are combined again, which is exact because each sale belongs to
    exactly one raw cell.
    """
    raw = city_type_cells_of(sales, deduplicated)
    norm = raw.select(normalize_city(F.col("city")).alias("city"), normalize_type(F.col("type")).alias("type"),
                      "fact_value", "sales")
    cells = norm.groupBy("city", "type").agg(F.sum("fact_value").alias("fact_value"),
                                             F.sum("sales").cast("long").alias("sales"))
    return cells.select("city", "type", _label(["city", "type"]).alias("dimensions"), "fact_value", "sales")


def materialize_cuboid_normalized(spark: SparkSession, root: str) -> DataFrame:
    """:func:`materialize_cuboid_normalized_of` over the ``home_sales`` table in ``root``."""
    return materialize_cuboid_normalized_of(tables.home_sales(spark, root))


def dedupe_home_sales(spark: SparkSession, root: str) -> DataFrame:
    """One row per sale, all columns unchanged, written as a new table version."""
    deduped = distinct_by_key(tables.home_sales(spark, root), "sale_id")
    path = write_parquet_version(deduped, job_dir(spark, "home_sales_deduped"))
    return spark.read.schema(tables.SCHEMAS["home_sales"]).parquet(path)

