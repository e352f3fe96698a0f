"""Exact medians per group, with no group's rows gathered into one task.

1. Rows are combined to ``(group, value, count)``: one row per distinct value,
   with map-side aggregation and a shuffle hashed on group and value.
2. Those rows are range-partitioned on ``(group, value)``, so a group holding
   a large share of the rows is split by value across several partitions.
   Each row is tagged with its partition and the result is checkpointed.
3. Per partition and group, a *chunk* count is taken (at most partitions +
   groups rows); prefix sums over the chunks give each chunk's rank offset and
   pick the at most two chunks per group that hold the middle ranks.
4. Only rows of those chunks are ranked, with a running count inside each
   chunk -- a piece no larger than one range partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from cubewright.session import shared_dir


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def _same(left: str, right: str) -> Column:
    return F.col(left).eqNullSafe(F.col(right))


def exact_median(df: DataFrame, groups: Sequence[str], value: str, count_name: str = "priced",
                 median_name: str = "median", partitions: int | None = None) -> DataFrame:
    """Median of non-null ``value`` per group (mean of the two middle values for an even count)."""
    shared_dir(df.sparkSession)
    g = list(groups)
    counts = df.where(_c(value).isNotNull()).groupBy(*[_c(x) for x in g], _c(value)) \
        .agg(F.count(F.lit(1)).alias("__c"))
    keys = [*[_c(x) for x in g], _c(value)]
    # Without a fixed count, adaptive execution may merge small ranges; merged
    # partitions are adjacent ranges, so partition order is still value order.
    ranged = counts.repartitionByRange(partitions, *keys) if partitions else counts.repartitionByRange(*keys)
    ranged = ranged.withColumn("__pid", F.spark_partition_id()).checkpoint(eager=True)

    chunks = ranged.groupBy("__pid", *[_c(x) for x in g]).agg(F.sum("__c").alias("__chunk"))
    by_group = Window.partitionBy(*[_c(x) for x in g])
    before = F.sum("__chunk").over(by_group.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1))
    chunks = chunks.select("__pid", *[_c(x) for x in g], "__chunk",
                           F.coalesce(before, F.lit(0)).alias("__before"),
                           F.sum("__chunk").over(by_group).alias("__n"))
    lo = F.floor((F.col("__n") + 1) / 2)
    hi = F.floor(F.col("__n") / 2) + 1

    def holds(rank: Column) -> Column:
        return (F.col("__before") < rank) & (rank <= F.col("__before") + F.col("__chunk"))

    picked = chunks.where(holds(lo) | holds(hi)).select(
        F.col("__pid").alias("__ppid"), *[_c(x).alias(f"__k{i}") for i, x in enumerate(g)], "__before", "__n")
    on = F.col("__pid") == F.col("__ppid")
    for i, x in enumerate(g):
        on = on & _same(f"`{x}`", f"__k{i}")
    candidates = ranged.join(picked, on).drop("__ppid", *[f"__k{i}" for i in range(len(g))])

    in_chunk = Window.partitionBy("__pid", *[_c(x) for x in g]).orderBy(_c(value)) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = candidates.withColumn("__cum", F.col("__before") + F.sum("__c").over(in_chunk))
    start = F.col("__cum") - F.col("__c")
    hit_lo = (start < lo) & (lo <= F.col("__cum"))
    hit_hi = (start < hi) & (hi <= F.col("__cum"))
    return ranked.where(hit_lo | hit_hi).groupBy(*[_c(x) for x in g]).agg(
        F.first("__n").cast("long").alias(count_name),
        ((F.max(F.when(hit_lo, _c(value))).cast("double") + F.max(F.when(hit_hi, _c(value))).cast("double")) / 2)
        .alias(median_name),
    )
