"""Sales at the same address over time, and addresses spelled in two ways.

An address is a city and a street, both normalized, so case, spacing and Unicode
form do not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cubewright.functions.dates import sale_day
from cubewright.functions.normalize import normalize_text
from cubewright.operators.ordered import with_previous
from cubewright.plans.reference_sql import SALE_DAY, SALES, normalized
from cubewright.plans.sales_reports import one_per_sale
from cubewright.session import fresh_dir
from cubewright.sources import tables

PREVIOUS_SALES = f"""
WITH s AS (SELECT sale_id, {normalized('city')} AS city, {normalized('street')} AS street, {SALE_DAY} AS day, CAST(price AS BIGINT) AS price
           FROM {SALES})
SELECT sale_id, lag(sale_id) OVER w AS previous_id, CAST(day - lag(day) OVER w AS INTEGER) AS days, price - lag(price) OVER w AS price_change
FROM s WHERE city IS NOT NULL AND street IS NOT NULL AND day IS NOT NULL
WINDOW w AS (PARTITION BY city, street ORDER BY day, sale_id)
"""

ADDRESS_PAIRS = f"""
WITH s AS (SELECT DISTINCT {normalized('city')} AS city, {normalized('street')} AS street FROM home_sales),
     d AS (SELECT *, regexp_replace(street, '[^0-9]', '', 'g') AS digits FROM s WHERE city IS NOT NULL AND street IS NOT NULL)
SELECT a.city, a.street AS street_a, b.street AS street_b, CAST(levenshtein(a.street, b.street) AS INTEGER) AS distance
FROM d a JOIN d b ON a.city = b.city AND a.digits = b.digits AND a.street < b.street AND abs(length(a.street) - length(b.street)) <= 2
WHERE levenshtein(a.street, b.street) <= 2
"""


def previous_sale_at_address_of(sales: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Each sale with the last earlier sale at its address, the days between them and the change in price."""
    rows = one_per_sale(sales, deduplicated, ["city", "street", "sale_date", "price"]).select(
        "sale_id", normalize_text("city").alias("city"), normalize_text("street").alias("street"),
        sale_day(F.col("sale_date")).alias("day"), F.col("price").cast("long").alias("price")).dropna(subset=["city", "street", "day"])
    linked = with_previous(rows, ["city", "street"], ["day", "sale_id"], ["sale_id", "day", "price"])
    return linked.select("sale_id", F.col("previous.sale_id").alias("previous_id"),
                         F.date_diff("day", "previous.day").alias("days"),
                         (F.col("price") - F.col("previous.price")).alias("price_change"))


def previous_sale_at_address(spark: SparkSession, root: str) -> DataFrame:
    """Every sale with the last earlier one at its address."""
    return previous_sale_at_address_of(tables.home_sales(spark, root))


#: Edits that two spellings of one address may lie apart, and streets with the same digits that are compared directly.
EDITS, FEW = 2, 24


def _segment(length: Column, nth: int) -> tuple[Column, Column]:
    """Start (from 0) and length of one of ``EDITS + 1`` parts of a text of the given length."""
    cut = lambda i: F.floor(length * i / (EDITS + 1)).cast("int")
    return cut(nth), cut(nth + 1) - cut(nth)


def address_variants_of(sales: DataFrame) -> DataFrame:
    """Pairs of streets of a city with the same digits in the same order and at most ``EDITS`` edits between them.

    Up to ``FEW`` streets with the same digits are all compared.  Where there are
    more, only likely pairs are: a text within that distance of a shorter one
    holds at least one of the shorter one's ``EDITS + 1`` parts unchanged, at most
    a few places further on.  So every street is stored under its parts and
    looked up under the parts that it may share.  The parts leave out digits,
    which are the same anyway.
    """
    streets = sales.select("city", "street").distinct().select(
        normalize_text("city").alias("city"), normalize_text("street").alias("street")).dropna().distinct()
    path = fresh_dir(sales.sparkSession, "work", "streets")
    streets.withColumn("digits", F.regexp_replace("street", "[^0-9]", "")).write.parquet(path)
    streets = sales.sparkSession.read.parquet(path)
    # most streets share their number with no other street of the city
    sharing = streets.groupBy("city", "digits").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    few = streets.join(sharing.where(F.col("n") <= FEW), ["city", "digits"], "left_semi")
    all_pairs = few.groupBy("city", "digits").agg(F.collect_list("street").alias("streets")).select(
        "city", "streets", F.explode("streets").alias("a")).select("city", "a", F.explode("streets").alias("b")).where("a < b")
    many = streets.join(sharing.where(F.col("n") > FEW), ["city", "digits"], "left_semi")
    pairs = all_pairs.unionByName(_likely_pairs(many)).where(F.abs(F.length("a") - F.length("b")) <= EDITS)
    return pairs.select("city", F.col("a").alias("street_a"), F.col("b").alias("street_b"),
                        F.levenshtein("a", "b", EDITS).alias("distance")).where("distance > 0")


def _likely_pairs(streets: DataFrame) -> DataFrame:
    """Pairs ``a < b`` of a city's streets that have the same digits and share a part of their other characters."""
    streets = streets.withColumn("rest", F.regexp_replace("street", "[0-9]", ""))
    rest, size = F.col("rest"), F.length("rest")

    def key(length: Column, nth: int, shift: int = 0) -> Column:
        start, width = _segment(length, nth)
        return F.xxhash64("digits", length, F.lit(nth), F.substring(rest, start + 1 + shift, width))

    stored = [key(size, i) for i in range(EDITS + 1)]
    looked_up = [key(size - longer, i, shift) for longer in range(EDITS + 1) for i in range(EDITS + 1)
                 for shift in range(max(-i, longer - (EDITS - i)), min(i, longer + EDITS - i) + 1)]
    held = streets.select("city", F.col("street").alias("a"), F.col("digits").alias("digits_a"), F.explode(F.array(*stored)).alias("part"))
    asked = streets.select("city", F.col("street").alias("b"), F.col("digits").alias("digits_b"),
                           F.explode(F.array_distinct(F.array(*looked_up))).alias("part"))
    near = held.join(asked, ["city", "part"]).where("a <> b AND digits_a = digits_b").where(
        F.levenshtein("a", "b", EDITS) > 0)
    return near.select("city", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def address_variants(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of addresses that are probably two spellings of one."""
    return address_variants_of(tables.home_sales(spark, root))
