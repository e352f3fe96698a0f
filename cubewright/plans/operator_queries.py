"""Single library operators applied to the workload's tables.

Each function shows one operator at work on real input -- a scan, a
projection, a filter, an aggregate, a label or a sink round trip -- and
returns its result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cubewright.functions.text import cell_key_dash as dash_label, cell_key_dollar as dollar_label
from cubewright.operators import cuboid as ops
from cubewright.operators.filters import filter_equals as equals, where
from cubewright.plans.cuboid_jobs import (CITY_TYPE_SPEC, NESTED_CONDITION, build_cells, label_cells,
                                          store_cells, validated_specs)
from cubewright.session import fresh_dir
from cubewright.sources import tables
from cubewright.sources.cell_text import scan_cell_text as scan_text, scan_total_text
from cubewright.sources.cell_text import write_cell_text as write_text, write_total_text as write_total
from cubewright.sources.documents import scan_documents as scan
from cubewright.sources.tables import SCHEMAS, table_path


def parse_cube_specs(spark: SparkSession, root: str) -> DataFrame:
    """Every XML cube spec with the spec rules applied and validated against its source."""
    return validated_specs(spark, root).select("spec_id", "source", "dim_columns", "dim_names", "fact",
                                               "measure", "valid", "error")


def scan_documents(spark: SparkSession, root: str) -> DataFrame:
    """Scan shape documents with the shipped condition and only the cube's fields."""
    docs = scan(spark, table_path(root, "shape_docs"), "parquet", SCHEMAS["shape_docs"],
                condition=NESTED_CONDITION, fields=["doc_id", "features.Area", "color", "h", "y"])
    return docs.select("doc_id", F.col("`features.Area`").alias("area"), "color", "h", "y")


def project_cube_fields(spark: SparkSession, root: str) -> DataFrame:
    """The city-type spec's fields of every sale row (dimensions and fact only)."""
    return ops.project_cube_fields(tables.home_sales(spark, root), CITY_TYPE_SPEC, keep=["sale_id"]) \
        .withColumnRenamed("__fact", "price")


def project_nested(spark: SparkSession, root: str) -> DataFrame:
    """Nested leaves of shape documents as dimensions: features.Area and features.Label."""
    docs = tables.shape_docs(spark, root)
    return docs.select("doc_id", F.col("features.Area").alias("area"), F.col("features.Label").alias("label"))


def name_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Display names for two dimensions of the sales: state as region, type as property_type."""
    sales = tables.home_sales(spark, root).select("sale_id", "state", "type", "price")
    return ops.name_dimensions(sales, {"state": "region", "type": "property_type"})


def cell_sum(spark: SparkSession, root: str) -> DataFrame:
    """Base cuboid: price summed per city-type cell over distinct sales."""
    return build_cells(tables.home_sales(spark, root), CITY_TYPE_SPEC, key="sale_id")


def shape_cell_documents(spark: SparkSession, root: str) -> DataFrame:
    """City-type cells shaped as ``{dimensions, fact_value}`` documents."""
    return ops.shape_cell_documents(cell_sum(spark, root), ["city", "type"])


def cell_last(spark: SparkSession, root: str) -> DataFrame:
    """Last price per type-city cell in load order (greatest sale_id among priced sales)."""
    sales = tables.home_sales(spark, root).where(F.col("price").isNotNull())
    return ops.cell_last(sales, ["type", "city"], "price", "sale_id")


def grand_total(spark: SparkSession, root: str) -> DataFrame:
    """Apex cuboid: total price of all distinct sales under the label total_sum."""
    sales = ops.distinct_by_key(tables.home_sales(spark, root).select("sale_id", "price"), "sale_id")
    return ops.grand_total(sales, "price")


def filter_equals(spark: SparkSession, root: str) -> DataFrame:
    """Slice: shape documents whose color is exactly 'blue'."""
    return equals(tables.shape_docs(spark, root), "color", "blue").select("doc_id", "color")


def filter_all(spark: SparkSession, root: str) -> DataFrame:
    """Dice: blue shape documents with nested Area below 100."""
    return where(tables.shape_docs(spark, root), NESTED_CONDITION) \
        .select("doc_id", F.col("features.Area").alias("area"), "color")


def cell_key_dollar(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct sale's city-type label ``city$type$``."""
    sales = ops.distinct_by_key(tables.home_sales(spark, root).select("sale_id", "city", "type"), "sale_id")
    return sales.select("sale_id", dollar_label([F.col("city"), F.col("type")]).alias("dimensions"))


def cell_key_dash(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct sale's type-city label ``type-city``."""
    sales = ops.distinct_by_key(tables.home_sales(spark, root).select("sale_id", "city", "type"), "sale_id")
    return sales.select("sale_id", dash_label([F.col("type"), F.col("city")]).alias("dimensions"))


def write_cell_documents(spark: SparkSession, root: str) -> DataFrame:
    """Store the city-type cells as one run of a fresh store and read the documents back."""
    cells = label_cells(cell_sum(spark, root), ["city", "type"])
    store = fresh_dir(spark, "cell_documents")
    return store_cells(spark, cells, ["city", "type"], spec_id=1, path=store)


def write_cell_text(spark: SparkSession, root: str) -> DataFrame:
    """Stage the last-value type-city cells as ``key,value`` text and read them back."""
    cells = ops.with_dash_label(cell_last(spark, root), ["type", "city"]).select("dimensions", "fact_value")
    return scan_text(spark, write_text(cells, fresh_dir(spark, "cell_text")))


def write_total_text(spark: SparkSession, root: str) -> DataFrame:
    """Write the total of all distinct sales' prices as ``total_sum<TAB>n`` and read it back."""
    return scan_total_text(spark, write_total(grand_total(spark, root), fresh_dir(spark, "total_text")))
