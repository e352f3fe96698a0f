"""End-to-end cuboid jobs: filter, project, aggregate, label and store cells.

Each job reads its sources with declared schemas, applies the condition before
aggregating (so it reaches the Parquet scan), drops repeated deliveries by the
source's key, sums the fact per cell and appends one document per cell to a
cell store.  The returned DataFrame reads the stored run back, so collecting it
does not recompute the aggregation.
"""

from __future__ import annotations

import json
from functools import reduce
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from cubewright.functions.facts import fact_sum_term, is_integral
from cubewright.functions.text import cell_key_dollar, dimension_as_text
from cubewright.operators.cuboid import cell_sum, distinct_by_key
from cubewright.operators.filters import condition_column, path_column
from cubewright.session import job_dir, table_path
from cubewright.sources import tables
from cubewright.sources.cell_store import (STORE_SCHEMA, cell_documents, documents_of_values, new_run_id, read_run,
                                           write_cell_documents)
from cubewright.sources.specs import parse_cube_specs, to_spec
from cubewright.spec import CubeSpec, SpecError, field_type

# Key whose repeated values are copies of one record, per source table; None where each record comes once.
SOURCE_KEYS = {"home_sales": "sale_id", "shape_docs": None}


def store_path(spark: SparkSession) -> str:
    """The cell store written by the jobs, under the session's shared folder."""
    return job_dir(spark, "cell_store")


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def build_cells(df: DataFrame, spec: CubeSpec, condition=None, key: str | None = None,
                extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """Cells of ``spec`` over ``df``: typed dimension columns (display names) and ``fact_value``.

    See :func:`cubewright.operators.cuboid.cell_sum`: validate, filter,
    project only the needed leaves, drop repeats of ``key``, sum.
    """
    return cell_sum(df, spec, condition, key, extra_aggs)


def label_cells(cells: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add each cell's ``dimensions`` label: every value followed by ``$``, null as empty."""
    types = [cells.schema[n].dataType for n in names]
    return cells.withColumn("dimensions", cell_key_dollar([_c(n) for n in names], types))


def typed_value(text: Column, dtype: DataType) -> Column:
    """A stored dimension value in its own type; structs, arrays and maps are stored as JSON."""
    if isinstance(dtype, (StructType, ArrayType, MapType)):
        return F.from_json(text, dtype)
    return text.cast(dtype)


def store_cells(spark: SparkSession, cells: DataFrame, names: Sequence[str], spec_id: int,
                run_id: int | None = None, path: str | None = None) -> DataFrame:
    """Append labelled cells as one run of the store; return the typed cells read back.

    ``run_id`` defaults to a new id.  To restart a stopped run, pass its
    ``run_id`` again: the run's partition is replaced, so every cell is stored
    exactly once for that run, and other runs are untouched.
    """
    run_id = new_run_id() if run_id is None else run_id
    path = path or store_path(spark)
    typed = [typed_value(F.col("dim_values")[i], cells.schema[n].dataType).alias(n) for i, n in enumerate(names)]
    spark.createDataFrame([], STORE_SCHEMA).select(*typed)  # fails before anything is written
    write_cell_documents(cell_documents(cells, list(names), spec_id, run_id), path, run_id)
    stored = read_run(spark, path, run_id, spec_id)
    return stored.select(*typed, "dimensions", "fact_value")


def materialize(spark: SparkSession, df: DataFrame, spec: CubeSpec, condition=None, key: str | None = None,
                spec_id: int = 0, run_id: int | None = None, path: str | None = None) -> DataFrame:
    """Build the cuboid of ``spec`` under ``condition`` and append it to the store as run ``run_id``."""
    names = list(spec.columns.values())
    cells = label_cells(build_cells(df, spec, condition, key), names)
    return store_cells(spark, cells, names, spec_id, run_id, path)


# The standard price cube: city then type, fact price.
CITY_TYPE_SPEC = CubeSpec.of(["city", "type"], "price")
# The shipped nested spec: features.Area (shown as area), color, h; fact y.
NESTED_SPEC = CubeSpec.of([("features.Area", "area"), "color", "h"], "y")
NESTED_CONDITION = {"color": "blue", "features.Area": {"$lt": 100}}


def materialize_cuboid(spark: SparkSession, root: str, run_id: int | None = None) -> DataFrame:
    """City-type price cuboid of the sales in region QX, stored as one document per cell."""
    sales = tables.home_sales(spark, root)
    return materialize(spark, sales, CITY_TYPE_SPEC, {"state": "QX"}, key="sale_id", spec_id=3, run_id=run_id)


def materialize_cuboid_nested(spark: SparkSession, root: str, run_id: int | None = None) -> DataFrame:
    """The shipped spec on nested shape documents: blue documents with Area below 100."""
    docs = tables.shape_docs(spark, root)
    return materialize(spark, docs, NESTED_SPEC, NESTED_CONDITION, key=None, spec_id=2, run_id=run_id)


# Order value by status and priority, over an order table.
ORDER_VALUE_SPEC = CubeSpec.of([("o_orderstatus", "status"), ("o_orderpriority", "priority")], "o_totalprice")


def order_value_cuboid(spark: SparkSession, root: str) -> DataFrame:
    """The cuboid job on another fact table: total order value by status and priority.

    The order key is unique, so no de-duplication is needed.
    """
    orders = spark.read.parquet(table_path(root, "orders"))
    cells = label_cells(build_cells(orders, ORDER_VALUE_SPEC), ["status", "priority"])
    return cells.select("status", "priority", "dimensions", "fact_value")


def source_schemas(spark: SparkSession) -> dict[str, StructType]:
    return {name: tables.schema_of(spark, name) for name in SOURCE_KEYS}


def validated_specs(spark: SparkSession, root: str) -> DataFrame:
    return parse_cube_specs(tables.cube_specs(spark, root), source_schemas(spark))


def run_cube_spec(spark: SparkSession, root: str, spec_id: int = 4, condition=None,
                  run_id: int | None = None) -> DataFrame:
    """Materialize one stored spec by id; ``condition`` overrides the stored one.

    The default is spec 4 of the spec table (state, beds and baths over the
    sales, with its stored condition).

    The spec is validated against its source schema before any data is read;
    an unknown or invalid spec raises :class:`SpecError` and writes nothing.
    """
    rows = validated_specs(spark, root).where(F.col("spec_id") == F.lit(spec_id)) \
        .select("spec_id", "source", "dim_columns", "dim_names", "fact", "measure", "valid", "error",
                "condition").collect()
    if not rows:
        raise SpecError(f"unknown spec_id {spec_id}")
    row = rows[0]
    if not row["valid"]:
        raise SpecError(f"spec {spec_id} is invalid: {row['error']}")
    spec = to_spec(row)
    source = tables.read_table(spark, root, row["source"])
    spec.check_schema(source.schema)
    cond = condition if condition is not None else row["condition"]
    condition_column(source.schema, cond)
    return materialize(spark, source, spec, cond, key=SOURCE_KEYS[row["source"]], spec_id=spec_id, run_id=run_id)


def _query_paths(query) -> list[str]:
    """Field paths named by a document-store query (through ``$and``/``$or``/``$nor``)."""
    if isinstance(query, str):
        query = json.loads(query) if query.strip().startswith("{") else None
    if not isinstance(query, dict):
        return []
    paths = []
    for key, test in query.items():
        if key in ("$and", "$or", "$nor"):
            for sub in test:
                paths += _query_paths(sub)
        else:
            paths.append(key)
    return paths


def _top_columns(schema: StructType, specs: list, key: str | None) -> list[str] | None:
    """Top-level columns the specs and their conditions read; None when a condition is SQL text."""
    names = set(schema.fieldNames())
    needed = {key} - {None}
    for row in specs:
        cond = row["condition"]
        if isinstance(cond, str) and cond.strip() and not cond.strip().startswith("{"):
            return None
        for path in [*row["dim_columns"], row["fact"], *_query_paths(cond)]:
            needed.add(path if path in names else path.split(".")[0])
    return [c for c in schema.fieldNames() if c in needed]


def _spec_cells(df: DataFrame, specs: list) -> DataFrame:
    """One scan for many specs: each row emits one ``(spec_id, dim_values, fact)`` per passing spec."""
    entries = []
    for row in specs:
        spec = to_spec(row)
        cond = condition_column(df.schema, row["condition"])
        values = [dimension_as_text(path_column(df.schema, p), field_type(df.schema, p)) for p in spec.paths]
        fact_type = field_type(df.schema, spec.fact)
        fact = fact_sum_term(path_column(df.schema, spec.fact), fact_type)
        whole, part = (fact, F.lit(0.0)) if is_integral(fact_type) else (F.lit(0).cast("long"), fact)
        entry = F.struct(F.lit(row["spec_id"]).cast("bigint").alias("spec_id"),
                         (F.array(*values) if values else F.array().cast("array<string>")).alias("dim_values"),
                         whole.alias("whole"), part.alias("part"))
        entries.append(F.when(F.coalesce(cond, F.lit(False)), entry))
    exploded = df.select(F.explode(F.array(*entries)).alias("e")).where(F.col("e").isNotNull())
    return exploded.groupBy(F.col("e.spec_id").alias("spec_id"), F.col("e.dim_values").alias("dim_values")) \
        .agg((F.sum("e.whole").cast("double") + F.sum("e.part")).alias("fact_value"))


def materialize_all_specs(spark: SparkSession, root: str, run_id: int | None = None) -> DataFrame:
    """Base cuboid of every valid spec over its source, with its condition, in one run.

    Valid specs are a small configuration table, read to build the plan.  Each
    source is scanned once for all of its specs, reading only the columns the
    specs and their conditions name, and de-duplicated once.
    """
    run_id = new_run_id() if run_id is None else run_id
    specs = validated_specs(spark, root).where("valid") \
        .select("spec_id", "source", "dim_columns", "dim_names", "fact", "measure", "condition").collect()
    parts = []
    for source, key in SOURCE_KEYS.items():
        mine = [r for r in specs if r["source"] == source]
        if not mine:
            continue
        source_df = tables.read_table(spark, root, source)
        needed = _top_columns(source_df.schema, mine, key)
        if needed is not None:
            source_df = source_df.select(*[F.col(f"`{c}`") for c in needed])
        if all(r["condition"] for r in mine):  # rows that no spec takes need not be de-duplicated
            any_of = [F.coalesce(condition_column(source_df.schema, r["condition"]), F.lit(False)) for r in mine]
            source_df = source_df.where(reduce(Column.__or__, any_of))
        parts.append(_spec_cells(distinct_by_key(source_df, key), mine))
    if not parts:
        return spark.createDataFrame([], "spec_id bigint, dim_values array<string>, dimensions string, fact_value double")
    cells = parts[0]
    for p in parts[1:]:
        cells = cells.unionByName(p)
    label = F.aggregate(F.col("dim_values"), F.lit(""), lambda acc, v: F.concat(acc, F.coalesce(v, F.lit("")), F.lit("$")))
    docs = cells.select("spec_id", "dim_values", label.alias("dimensions"), "fact_value")
    path = store_path(spark)
    write_cell_documents(documents_of_values(docs, run_id), path, run_id)
    return read_run(spark, path, run_id).select("spec_id", "dim_values", "dimensions", "fact_value")
