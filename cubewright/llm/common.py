"""Small helpers that the corpus operators share."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterable
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cubewright.session import fresh_dir, pickle_by_value

pickle_by_value(__name__)

#: ASCII white space, as a set for Java and Python patterns.
SPACE = r"[\x20\x09-\x0D]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often it is used."""
    return F.transform(F.array(value), body)[0]


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared folder and read it back.

    This cuts the lineage: later steps, and tasks repeated after an executor is
    lost, read the files instead of computing the rows again.
    """
    path = fresh_dir(df.sparkSession, "work", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def paired_blocks(asked: DataFrame, held: DataFrame, part: str, asked_id: str, held_id: str, size: int):
    """Both tables in blocks of about ``size`` rows, cogrouped so that rows of equal ``part`` meet exactly once.

    A part with many rows is cut into many blocks, so none becomes one task's work.
    """
    blocks = lambda rows, name: rows.groupBy(part).agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias(name))
    counts = written(blocks(asked, "_asked").join(blocks(held, "_held"), part), "blocks")
    own = lambda key, n: F.pmod(F.xxhash64(key), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = asked.join(counts, part).withColumn("_a", own(asked_id, "_asked")).withColumn("_h", every("_held"))
    right = held.join(counts, part).withColumn("_h", own(held_id, "_held")).withColumn("_a", every("_asked"))
    # new names for the columns, as both tables may stem from one
    left, right = (rows.drop("_asked", "_held") for rows in (left, right))
    left, right = left.toDF(*left.columns), right.toDF(*right.columns)
    keys = [part, "_a", "_h"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys))


def numbered(rows: DataFrame, group: str, order: list[str], name: str, mixed: dict[str, str] | None = None) -> DataFrame:
    """Number the rows of each group from 1 in ``nth``, written under ``name``.

    ``mixed`` maps new columns to columns of longs whose exclusive or runs up to
    and including each row.  Rows are range-partitioned, so a large group spans
    many tasks; each slice is numbered by itself and then moved on by the slices
    before it.  Rows that are equal in ``order`` are numbered in any order.
    """
    mixed = mixed or {}
    slices = written(rows.repartitionByRange(group, *order).withColumn("_slice", F.spark_partition_id()), name)
    running = Window.partitionBy("_slice", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = slices.withColumn("nth", F.row_number().over(Window.partitionBy("_slice", group).orderBy(*order)))
    local = local.withColumns({new: F.bit_xor(old).over(running) for new, old in mixed.items()})
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = slices.groupBy(group, "_slice").agg(
        F.count(F.lit(1)).alias("_n"), *(F.bit_xor(old).alias(f"_{new}") for new, old in mixed.items()))
    moved = totals.select(F.col(group).alias("_group"), F.col("_slice").alias("_at"), F.sum("_n").over(before).alias("_n"),
                          *(F.bit_xor(f"_{new}").over(before).alias(f"_{new}") for new in mixed)).filter("_n > 0")
    joined = local.join(moved, (F.col(group) == F.col("_group")) & (F.col("_slice") == F.col("_at")), "left")
    zero = lambda c: F.coalesce(F.col(c), F.lit(0).cast("long"))
    changed = {new: F.col(new).bitwiseXOR(zero(f"_{new}")) for new in mixed} | {"nth": F.col("nth") + zero("_n")}
    return joined.withColumns(changed).select(*rows.columns, "nth", *mixed)


def touching(spans: Iterable[tuple[int, int]]) -> Callable[[int, int], bool]:
    """A test whether a stretch of text overlaps any of ``spans``, fast however many there are."""
    ordered = sorted(spans)
    starts = [start for start, _ in ordered]
    reach = list(accumulate((end for _, end in ordered), max))

    def touches(start: int, end: int) -> bool:
        before = bisect_left(starts, end)
        return before > 0 and reach[before - 1] > start

    return touches


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
