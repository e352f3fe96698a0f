"""Jobs driven by specs and conditions given at run time.

``run_spec_file`` builds the cuboid of an XML spec file over any source and
appends its cells in any format.  ``staged_spec_file`` runs the staged job (last
fact per cell, staged as text, totalled) for a spec file, and
``staged_totals_by_spec`` runs it for every stored spec.
``cuboids_by_condition_text`` builds one cuboid under several typed conditions,
and ``match_saved_conditions`` tells which of several conditions a document meets.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import IntegerType

from cubewright.functions.text import dimension_as_text
from cubewright.operators.cuboid import project_cube_fields
from cubewright.operators.document_conditions import document_condition
from cubewright.operators.filters import path_column
from cubewright.plans.cuboid_jobs import build_cells, label_cells, validated_specs
from cubewright.plans.text_jobs import stage_last_facts
from cubewright.session import job_dir
from cubewright.sources import tables
from cubewright.sources.cell_store import append_documents, new_run_id
from cubewright.sources.cell_text import scan_cell_text, staged_text_options
from cubewright.sources.specs import parse_cube_specs, to_spec
from cubewright.sources.versions import new_version
from cubewright.spec import CubeSpec, SpecError, field_type


def read_spec_file(spark: SparkSession, path: str, source: DataFrame) -> CubeSpec:
    """The cube spec in an XML file; :class:`SpecError` with a reason if it is not valid for ``source``."""
    text = spark.read.text(path, wholetext=True).select(
        F.lit(0).alias("spec_id"), F.lit("source").alias("source"), F.col("value").alias("spec_xml"))
    row = parse_cube_specs(text, {"source": source.schema}).first()
    if row is None or not row["valid"]:
        raise SpecError(f"{path}: {row['error'] if row else 'the file is empty'}")
    return to_spec(row)


#: Formats whose files Spark lays out in folders.
FILE_FORMATS = ("parquet", "json", "orc", "csv", "avro")


def run_spec_file(spark: SparkSession, spec_path: str, source_path: str, output_path: str,
                  source_format: str = "parquet", condition: str | None = None, output_format: str = "parquet",
                  key: str | None = None) -> DataFrame:
    """Append the cuboid of a spec file over a source to ``output_path``, one document per cell; return its cells.

    ``condition`` is read as a document store reads it.  Rows equal in ``key``
    are copies of one record; without it every row counts.  Spec and condition
    are checked before anything is written.  A document's ``_id`` is made from
    the run and the cell, so a task that is repeated writes the same one.  Files
    lie in a folder for each run, so only this run's are read back.
    """
    source = spark.read.format(source_format).load(source_path)
    spec = read_spec_file(spark, spec_path, source)
    names = list(spec.columns.values())
    cells = label_cells(build_cells(source, spec, document_condition(source.schema, condition), key), names)
    run_id = new_run_id()
    values = [dimension_as_text(F.col(f"`{n}`"), cells.schema[n].dataType) for n in names]
    cell = F.to_json(F.struct(F.lit(run_id).alias("run"), F.array(*values).alias("values")))
    documents = cells.select(F.substring(F.sha2(cell, 256), 1, 24).alias("_id"), F.lit(run_id).alias("_run"),
                             *[F.col(f"`{n}`") for n in names], "dimensions", "fact_value")
    in_folders = output_format in FILE_FORMATS
    append_documents(documents, output_format, {"path": output_path}, ["_run"] if in_folders else [])
    reader = spark.read.format(output_format)
    if in_folders:
        return reader.schema(documents.drop("_run").schema).load(f"{output_path}/_run={run_id}").drop("_id")
    return reader.schema(documents.schema).load(output_path).where(F.col("_run") == run_id).drop("_id", "_run")


def staged_spec_file(spark: SparkSession, spec_path: str, source_path: str, output_path: str, load_order: str,
                     source_format: str = "parquet", source_schema: str | None = None) -> DataFrame:
    """Stage the last fact of every cell of a spec file over a source, total them, and return the staged cells.

    ``load_order`` names the column whose greatest value marks the last row.
    Some formats don't tell 32-bit integers from longer ones, so the source's
    schema may be given.  Spec, fact and column are checked before anything is
    written.  A new run replaces the staged output, see :func:`stage_last_facts`.
    """
    reader = spark.read.format(source_format)
    source = (reader.schema(source_schema) if source_schema else reader).load(source_path)
    spec = read_spec_file(spark, spec_path, source)
    if not isinstance(field_type(source.schema, spec.fact), IntegerType):
        raise SpecError(f"fact is not a 32-bit integer: {spec.fact}")
    if load_order not in source.columns:
        raise SpecError(f"the source has no column {load_order!r} to order its rows by")
    rows = project_cube_fields(source.withColumn("__order", F.col(f"`{load_order}`")), spec, ["__order"])
    version = stage_last_facts(rows, list(spec.columns.values()), "__fact", "__order", output_path)
    return scan_cell_text(spark, f"{version}/cells")


#: Columns whose greatest value marks a source's last record.
LAST_BY = {"home_sales": ("sale_id",), "shape_docs": ("seq", "doc_id")}


def _last_facts(source: DataFrame, specs: Sequence, order: Sequence[str]) -> DataFrame:
    """Last fact of every cell of every spec, in one scan: ``spec_id``, ``dim_values``, ``fact_value``.

    ``order`` names one or two 64-bit integer columns; null counts as the least.
    Spark keeps one row for each cell in memory if the order is a single number;
    by a struct it would sort every row under every spec.
    """
    entries = []
    for row in specs:
        spec = to_spec(row)
        values = [dimension_as_text(path_column(source.schema, p), field_type(source.schema, p)) for p in spec.paths]
        fact = path_column(source.schema, spec.fact)
        entries.append(F.when(fact.isNotNull(), F.struct(
            F.lit(row["spec_id"]).cast("bigint").alias("spec_id"),
            F.array(*values).cast("array<string>").alias("dim_values"), fact.alias("fact"))))
    at, *ties = [F.coalesce(c, F.lit(-2 ** 63)) for c in order]
    each = F.explode(F.array_compact(F.array(*entries))).alias("e")
    cell = ["e.spec_id", "e.dim_values"]
    if not ties:
        return source.select(at.alias("at"), each).groupBy(*cell).agg(F.max_by("e.fact", "at").alias("fact_value"))
    # two 64-bit numbers are just too long for a decimal, so the last bits of the first go into the key
    both = F.shiftright(at, 2).cast("decimal(19,0)") * F.lit(Decimal(2 ** 64)) + ties[0].cast("decimal(19,0)")
    rows = source.select(at.alias("at"), ties[0].alias("tie"), at.bitwiseAND(F.lit(3)).alias("bits"), both.alias("both"), each)
    few = rows.groupBy(*cell, "bits").agg(F.max("at").alias("at"), F.max_by("tie", "both").alias("tie"), F.max_by("e.fact", "both").alias("fact"))
    return few.groupBy("spec_id", "dim_values").agg(F.max_by("fact", F.struct("at", "tie")).alias("fact_value"))


def staged_totals_by_spec(spark: SparkSession, root: str) -> DataFrame:
    """Cells and total of the staged job for every stored spec with a 32-bit integer fact.

    ``refused`` lists the other specs with reasons, ``cells`` holds a
    ``key,value`` line per cell and spec, and ``total`` a ``total_sum<TAB>n`` line
    per spec.  Totals are computed from the staged lines.  Each run writes a new
    version, which replaces the one before it once its totals are written.
    """
    base = new_version(job_dir(spark, "staged_totals_by_spec"))
    sources = {name: tables.read_table(spark, root, name) for name in LAST_BY}
    checked = validated_specs(spark, root)
    specs = checked.where("valid").collect()  # a small configuration table
    taken = [r for r in specs if isinstance(field_type(sources[r["source"]].schema, r["fact"]), IntegerType)]
    integers = F.col("spec_id").isin([r["spec_id"] for r in taken])
    reason = F.coalesce("error", F.concat(F.lit("fact is not a 32-bit integer: "), F.col("fact")))
    checked.where(~integers).select("spec_id", reason.alias("reason")).write.json(f"{base}/refused")

    cells = spark.createDataFrame([], "spec_id bigint, dim_values array<string>, fact_value int")
    for name, order in LAST_BY.items():
        mine = [r for r in taken if r["source"] == name]
        if mine:
            cells = cells.unionByName(_last_facts(sources[name], mine, order))
    key = F.array_join(F.transform("dim_values", lambda v: F.coalesce(v, F.lit(""))), "-")
    cells.select("spec_id", key.alias("dimensions"), "fact_value") \
        .write.partitionBy("spec_id").options(**staged_text_options()).csv(f"{base}/cells")
    if not taken:
        return spark.createDataFrame([], "spec_id bigint, cells bigint, fact_value bigint")
    staged = spark.read.schema("dimensions string, fact_value int, spec_id bigint") \
        .options(**staged_text_options(), mode="FAILFAST").csv(f"{base}/cells")
    totals = staged.groupBy("spec_id").agg(F.count(F.lit(1)).alias("cells"),
                                           F.sum(F.col("fact_value").cast("long")).alias("fact_value"))
    totals.select("spec_id", F.concat_ws("\t", F.lit("total_sum"), F.col("fact_value").cast("string")).alias("value")) \
        .write.partitionBy("spec_id").text(f"{base}/total")
    return totals


#: Conditions under which the shape documents are summed.
SHAPE_CONDITIONS = (
    '{}',
    '{"tags": "marked"}',
    '{"tags": {"$ne": "marked"}, "h": {"$gte": 3}}',
    '{"$or": [{"color": {"$in": ["red", "green"]}}, {"features.Area": {"$gte": 150}}]}',
    '{"color": {"$nin": ["blue", "red"]}}',
    '{"features.Label": null}',
)


def cuboids_by_condition(docs: DataFrame, conditions: Sequence[str], dims: Sequence[str], fact: str) -> DataFrame:
    """Count and sum per cell under each condition, numbered from 1; one scan and one shuffle for all of them."""
    def measures(number: int, passes: Column) -> Column:
        value = F.coalesce(F.col(fact).cast("double"), F.lit(0.0))
        return F.struct(F.lit(number).alias("condition"), F.count_if(passes).alias("docs"),
                        F.sum(F.when(passes, value)).alias("fact_value"))

    each = [measures(i, document_condition(docs.schema, text)) for i, text in enumerate(conditions, 1)]
    cells = docs.groupBy(*dims).agg(F.array(*each).alias("each"))
    return cells.select(*dims, F.inline("each")).where(F.col("docs") > 0) \
        .select("condition", *dims, "docs", "fact_value")


def cuboids_by_condition_text(spark: SparkSession, root: str,
                              conditions: Sequence[str] = SHAPE_CONDITIONS) -> DataFrame:
    """The color-h cuboid of the shape documents under each of several conditions."""
    return cuboids_by_condition(tables.shape_docs(spark, root), conditions, ["color", "h"], "y")


#: Saved conditions, numbered from 1.
SAVED_CONDITIONS = (
    '{"color": {"$regex": "^blue", "$options": "i"}}',
    '{"tags": {"$regex": "ed$"}}',
    '{"tags": {"$all": ["solid", "flat"]}}',
    '{"tags": {"$size": 2}}',
    '{"tags": {"$gt": "flat", "$lt": "marked"}}',
    '{"tags": {"$elemMatch": {"$gt": "flat", "$lt": "marked"}}}',
    '{"h": {"$not": {"$gte": 3}}}',
    '{"$nor": [{"color": "red"}, {"tags": "solid"}]}',
)


def matching_conditions(docs: DataFrame, conditions: Sequence[str]) -> Column:
    """The numbers of the conditions that a document meets, ascending; each is read as a document store reads it."""
    met = [F.when(document_condition(docs.schema, text), i) for i, text in enumerate(conditions, 1)]
    return F.array_compact(F.array(*met)).cast("array<int>")


def match_saved_conditions(spark: SparkSession, root: str, conditions: Sequence[str] = SAVED_CONDITIONS) -> DataFrame:
    """Every shape document with the saved conditions that it meets."""
    docs = tables.shape_docs(spark, root)
    return docs.select("doc_id", matching_conditions(docs, conditions).alias("matches"))
