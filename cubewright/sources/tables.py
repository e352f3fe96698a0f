"""Declared schemas of the workload's tables and readers that apply them.

Reading with a declared schema (instead of inference) keeps types stable across
files and lets Parquet prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cubewright.session import table_path

SCHEMAS: dict[str, str] = {
    "home_sales": (
        "sale_id bigint, street string, city string, zip int, state string, beds int, "
        "baths int, sq__ft int, type string, sale_date string, price int, "
        "latitude double, longitude double, ingested_at timestamp"
    ),
    "shape_docs": (
        "doc_id bigint, seq bigint, "
        "features struct<Area: int, Perimeter: double, Label: string>, "
        "color string, h int, y double, tags array<string>, created_at timestamp"
    ),
    "raw_docs": "doc_id bigint, received_at timestamp, body string",
    "sale_csv_lines": "line_id bigint, file_name string, line_no int, line string",
    "cell_lines": "line_id bigint, file_name string, line_no int, line string",
    "cell_files": "file_id bigint, file_name string, line_count int",
    "cell_store": (
        "cell_id string, spec_id bigint, run_id bigint, dimensions string, "
        "fact_value double, written_at timestamp"
    ),
    "cube_specs": (
        "spec_id bigint, source string, spec_xml string, condition string, "
        "updated_at timestamp"
    ),
}


def schema_of(spark: SparkSession, name: str) -> StructType:
    """The declared schema of a table as a ``StructType``."""
    return spark.createDataFrame([], SCHEMAS[name]).schema


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def home_sales(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "home_sales")


def shape_docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shape_docs")


def raw_docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_docs")


def sale_csv_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sale_csv_lines")


def cell_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cell_lines")


def cell_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cell_files")


def cell_store(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cell_store")


def cube_specs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cube_specs")
