"""The cuboid lattice: cube, rollup and chosen grouping sets, cuboid sizes, view selection.

Coarser cuboids are derived from the base cuboid, not from raw rows: the raw
table is aggregated once (with map-side combining) to the base cells, and the
lattice's ``Expand`` then multiplies only those cells, never the raw rows.
This needs distributive measures (counts, sums, minima, maxima; an average is
derived from a sum and a count); ``grouping_id`` tells a subtotal from a null
dimension value.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, functions as F

from cubewright.session import shared_dir


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def base_cuboid(df: DataFrame, dims: Sequence[str], aggs: dict[str, Column]) -> DataFrame:
    """Aggregate rows to the base cuboid with additive measures ``{name: agg}``."""
    return df.groupBy(*[_c(d) for d in dims]).agg(*[a.alias(n) for n, a in aggs.items()])


def _reaggregate(grouped, measures: Sequence[str], gid: str) -> DataFrame:
    return grouped.agg(F.grouping_id().cast("int").alias(gid), *[F.sum(_c(m)).alias(m) for m in measures])


def cube_from_base(base: DataFrame, dims: Sequence[str], measures: Sequence[str], gid: str = "gid") -> DataFrame:
    """All ``2^len(dims)`` cuboids; bit ``2^(n-1-i)`` of ``gid`` set when ``dims[i]`` is aggregated away."""
    return _reaggregate(base.cube(*[_c(d) for d in dims]), measures, gid)


# How each distributive measure of a base cell combines into a coarser cell.
COMBINE = {"sum": F.sum, "min": F.min, "max": F.max}


def cube_from_base_combined(base: DataFrame, dims: Sequence[str], measures: dict[str, str],
                            gid: str = "gid") -> DataFrame:
    """All cuboids from a base cuboid whose measures combine by ``sum``, ``min`` or ``max``."""
    grouped = base.cube(*[_c(d) for d in dims])
    return grouped.agg(F.grouping_id().cast("int").alias(gid),
                       *[COMBINE[how](_c(m)).alias(m) for m, how in measures.items()])


def rollup_from_base(base: DataFrame, dims: Sequence[str], measures: Sequence[str],
                     level: str = "level") -> DataFrame:
    """Prefix cuboids of a hierarchy; ``level`` is the number of dimensions kept."""
    n = len(dims)
    out = _reaggregate(base.rollup(*[_c(d) for d in dims]), measures, "__gid")
    level_col = F.lit(n) - F.bit_count(F.col("__gid"))
    return out.withColumn(level, level_col.cast("int")).drop("__gid")


def grouping_sets_from_base(base: DataFrame, dims: Sequence[str], sets: dict[str, Sequence[str]],
                            measures: Sequence[str], name: str = "cuboid") -> DataFrame:
    """Chosen cuboids ``{cuboid name: columns}`` in one job, tagged by name."""
    grouped = base.groupingSets([[_c(d) for d in cols] for cols in sets.values()], *[_c(d) for d in dims])
    out = _reaggregate(grouped, measures, "__gid")
    names = F.create_map(*[x for cname, cols in sets.items()
                           for x in (F.lit(_gid_of(dims, cols)), F.lit(cname))])
    return out.withColumn(name, names[F.col("__gid")]).drop("__gid")


def _gid_of(dims: Sequence[str], kept: Sequence[str]) -> int:
    n = len(dims)
    return sum(1 << (n - 1 - i) for i, d in enumerate(dims) if d not in kept)


def subsets(dims: Sequence[str]) -> list[tuple[str, ...]]:
    """Every subset of ``dims``, each in ``dims`` order."""
    return [c for k in range(len(dims) + 1) for c in combinations(dims, k)]


def cuboid_sizes(df: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Number of cells of every cuboid: ``cuboid`` (columns joined by ',') and ``cells``.

    Distinct base tuples are found first; the cube over them counts one row
    per cell of each cuboid.  Null is counted as a value.
    """
    tuples = df.select(*[_c(d) for d in dims]).distinct()
    cells = tuples.cube(*[_c(d) for d in dims]).agg(F.grouping_id().cast("int").alias("gid")) \
        .groupBy("gid").agg(F.count(F.lit(1)).alias("cells"))
    n = len(dims)
    names = F.create_map(*[x for s in subsets(dims) for x in (F.lit(_gid_of(dims, s)), F.lit(",".join(s)))])
    mask = F.lit((1 << n) - 1) - F.col("gid")
    return cells.select(names[F.col("gid")].alias("cuboid"), mask.alias("mask"), F.col("cells").cast("long"))


def greedy_view_selection(sizes: DataFrame, n_dims: int, picks: int) -> DataFrame:
    """Greedy benefit selection of ``picks`` cuboids besides the base cuboid.

    ``sizes`` has ``cuboid``, ``mask`` (bit set per kept column) and ``cells``.
    The cost of a cuboid is the size of the smallest selected cuboid containing
    it; a candidate's benefit sums, over the cuboids it contains, how much it
    would lower their cost.  Ties go to fewer columns, then to the name.

    The selection stays a DataFrame: each step joins the containment pairs of
    the lattice (at most ``3^n``) with the current selection, picks the best
    candidate and appends it; the selection is checkpointed after each step so
    the plan does not grow with the number of steps.
    """
    shared_dir(sizes.sparkSession)
    full = (1 << n_dims) - 1
    sizes = sizes.select("cuboid", "mask", "cells")
    contains = (F.col("w_mask").bitwiseAND(F.col("v_mask"))) == F.col("w_mask")
    pairs = sizes.select(F.col("cuboid").alias("v_name"), F.col("mask").alias("v_mask"),
                         F.col("cells").alias("v_cells")) \
        .join(sizes.select(F.col("mask").alias("w_mask")), contains)
    selected = sizes.where(F.col("mask") == full).select(
        F.lit(0).alias("step"), F.col("cuboid"), F.col("mask").alias("s_mask"), F.col("cells").alias("s_cells"),
        F.lit(0).cast("long").alias("benefit"))
    for step in range(1, picks + 1):
        cost = sizes.select(F.col("mask").alias("w_mask")) \
            .join(selected, (F.col("w_mask").bitwiseAND(F.col("s_mask"))) == F.col("w_mask")) \
            .groupBy("w_mask").agg(F.min("s_cells").alias("cost"))
        open_pairs = pairs.join(selected.select(F.col("s_mask").alias("v_mask")), "v_mask", "left_anti")
        benefit = open_pairs.join(cost, "w_mask").groupBy("v_name", "v_mask", "v_cells") \
            .agg(F.sum(F.greatest(F.lit(0), F.col("cost") - F.col("v_cells"))).cast("long").alias("benefit"))
        best = benefit.orderBy(F.col("benefit").desc(), F.bit_count("v_mask").asc(), F.col("v_name").asc()).limit(1)
        selected = selected.unionByName(best.select(
            F.lit(step).alias("step"), F.col("v_name").alias("cuboid"), F.col("v_mask").alias("s_mask"),
            F.col("v_cells").alias("s_cells"), "benefit")).checkpoint(eager=True)
    return selected.where(F.col("step") > 0).select(F.col("step").cast("int"), "cuboid", "benefit")
