"""Cuboid aggregation: project a spec's fields, sum or keep the last fact per cell, total.

All operators are DataFrame-to-DataFrame.  Grouping happens on typed columns
(null is its own group); labels are added afterwards for export.  Every
aggregate here supports partial (map-side) aggregation, so a hot cell is
combined inside each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from cubewright.functions.facts import fact_sum_term, is_integral
from cubewright.functions.text import cell_key_dash, cell_key_dollar
from cubewright.operators.filters import condition_column, path_column
from cubewright.spec import CubeSpec, field_type


def distinct_by_key(df: DataFrame, key: str | Sequence[str] | None) -> DataFrame:
    """One row per key value, for tables where rows with equal keys are exact copies.

    Because copies agree in every column, the distinct rows of the projected
    columns are exactly one row per key.  ``distinct`` plans as a hash
    aggregate with no buffers (map-side combining of copies, no sort), and its
    shuffle hash includes the key, so it spreads evenly even when one
    dimension value holds a large share of the rows.
    """
    if key is None:
        return df
    keys = [key] if isinstance(key, str) else list(key)
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"key columns {missing} are not in the frame")
    return df.distinct()


def project_cube_fields(df: DataFrame, spec: CubeSpec, keep: Sequence[str] = ()) -> DataFrame:
    """Keep the spec's dimensions (under their display names) and the fact.

    Dotted paths reach nested fields; only the leaves used are read from
    Parquet.  A repeated dimension path is kept once, and of dimensions that
    share a display name the later ones are numbered.  ``keep`` names extra
    top-level columns to carry along (e.g. an ordering column).
    """
    spec.check_schema(df.schema)
    cols = [path_column(df.schema, path).alias(name) for path, name in spec.columns.items()]
    cols.append(path_column(df.schema, spec.fact).alias("__fact"))
    cols += [F.col(f"`{k}`") for k in keep]
    return df.select(*cols)


def name_dimensions(df: DataFrame, names: dict[str, str]) -> DataFrame:
    """Give dimensions display names: ``{path: name}``."""
    cols = []
    renamed = set()
    for path, name in names.items():
        cols.append(path_column(df.schema, path).alias(name))
        renamed.add(path)
    rest = [F.col(f"`{c}`") for c in df.columns if c not in renamed]
    return df.select(*cols, *rest)


def _dim_cols(names: Sequence[str]) -> list[Column]:
    return [F.col(f"`{n}`") for n in names]


def cell_sum(df: DataFrame, spec: CubeSpec, condition=None, key: str | None = None,
             extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """Base cuboid: one row per dimension combination, ``fact_value`` the sum of the fact.

    The spec and condition are checked against the schema first; rows are
    filtered (the condition reaches the scan), projected to the leaves used,
    and -- when ``key`` is given -- repeated deliveries of a key are dropped.
    A null or missing fact counts 0.0.  Integral facts are summed as 64-bit
    integers, others as doubles.  With no dimensions the result is one cell,
    and no cell for empty input.
    """
    spec.check_schema(df.schema)
    cond = condition_column(df.schema, condition)
    fact_type = field_type(df.schema, spec.fact)
    names = list(spec.columns.values())
    rows = df.where(cond)
    if key:
        rows = distinct_by_key(project_cube_fields(rows.withColumn("__key", F.col(f"`{key}`")), spec, ["__key"]), "__key")
    else:
        rows = project_cube_fields(rows, spec)
    aggs = [F.sum(fact_sum_term(F.col("__fact"), fact_type)).cast("double").alias("fact_value"), *extra_aggs]
    if names:
        return rows.groupBy(*_dim_cols(names)).agg(*aggs)
    return rows.agg(*aggs, F.count(F.lit(1)).alias("__rows")).where(F.col("__rows") > 0).drop("__rows")


def cell_last(df: DataFrame, dims: Sequence[str], fact: str, order_by: str) -> DataFrame:
    """One fact per cell: the value of the row with the greatest ``order_by``.

    ``order_by`` must be unique per row (a load id or scan position) so that
    "last" is well defined whatever the partitioning.
    """
    return df.groupBy(*_dim_cols(dims)).agg(
        F.max_by(F.col(f"`{fact}`"), F.col(f"`{order_by}`")).alias("fact_value")
    )


def grand_total(df: DataFrame, column: str, label: str = "total_sum") -> DataFrame:
    """Apex cuboid as one labelled row: the sum of ``column``; no row for empty input.

    Integers are summed with 64 bits, other numbers as doubles.
    """
    kind = "long" if is_integral(df.schema[column].dataType) else "double"
    return (
        df.agg(F.sum(F.col(column).cast(kind)).alias("fact_value"), F.count(F.lit(1)).alias("__rows"))
        .where(F.col("__rows") > 0)
        .select(F.lit(label).alias("label"), F.col("fact_value"))
    )


def reconcile_total(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Audit one total against another: ``expected``, ``actual``, ``matches``.

    Both inputs are one-row frames with a single numeric column; the result is
    a one-row frame (a join of two single rows, no data-sized product).
    """
    e = expected.select(F.col(expected.columns[0]).cast("double").alias("expected"))
    a = actual.select(F.col(actual.columns[0]).cast("double").alias("actual"))
    return e.crossJoin(a).select(
        "expected", "actual", F.coalesce(F.col("expected").eqNullSafe(F.col("actual")), F.lit(False)).alias("matches")
    )


def with_dollar_label(cells: DataFrame, dims: Sequence[str], name: str = "dimensions") -> DataFrame:
    """Add the ``v1$v2$`` label of each cell."""
    types = [cells.schema[d].dataType for d in dims]
    return cells.withColumn(name, cell_key_dollar(_dim_cols(dims), types))


def with_dash_label(cells: DataFrame, dims: Sequence[str], name: str = "dimensions") -> DataFrame:
    """Add the ``v1-v2`` label of each cell."""
    types = [cells.schema[d].dataType for d in dims]
    return cells.withColumn(name, cell_key_dash(_dim_cols(dims), types))


def shape_cell_documents(cells: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Cell documents ``{dimensions, fact_value}`` with the ``$`` label."""
    return with_dollar_label(cells, dims).select("dimensions", "fact_value")
