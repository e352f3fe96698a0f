"""Staged cells as delimited text, and the total as ``total_sum<TAB>n``.

Cell lines are ``key,value`` with no header.  Keys are written with CSV
quoting, and leading or trailing spaces are kept, so a comma, a space or a line
break in a key survives the round trip.  Each write is a new committed version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cubewright.functions.facts import int_text
from cubewright.sources.versions import new_version

CELL_TEXT_SCHEMA = "dimensions string, fact_value int"
TOTAL_TEXT_SCHEMA = "label string, fact_value bigint"

_TEXT_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
}


def staged_text_options() -> dict[str, str]:
    """Options of Spark's CSV source under which any label survives the round trip."""
    return dict(_TEXT_OPTIONS)


def write_cell_text(cells: DataFrame, base: str) -> str:
    """Write ``(dimensions, fact_value)`` cells as ``key,value`` lines; return the version path."""
    path = new_version(base)
    stage_cells(cells, path)
    return path


def stage_cells(cells: DataFrame, path: str) -> None:
    """Write ``(dimensions, fact_value)`` cells as ``key,value`` lines into the new folder ``path``."""
    (cells.select(F.col("dimensions").cast("string"), F.col("fact_value").cast("int"))
     .write.options(**_TEXT_OPTIONS).option("header", "false").csv(path))


def scan_cell_text(spark: SparkSession, path: str) -> DataFrame:
    """Read staged cell lines; any line whose value is not a 32-bit integer fails the read."""
    df = (spark.read.schema(CELL_TEXT_SCHEMA).options(**_TEXT_OPTIONS)
          .option("mode", "FAILFAST").option("header", "false").csv(path))
    return df.select(F.coalesce(F.col("dimensions"), F.lit("")).alias("dimensions"), "fact_value")


def write_total_text(total: DataFrame, base: str) -> str:
    """Write ``(label, fact_value)`` rows as ``label<TAB>n`` lines; return the version path."""
    path = new_version(base)
    write_total(total, path)
    return path


def write_total(total: DataFrame, path: str) -> None:
    """Write ``(label, fact_value)`` rows as ``label<TAB>n`` lines into the new folder ``path``."""
    (total.select(F.concat_ws("\t", F.col("label"), F.col("fact_value").cast("string")).alias("value"))
     .coalesce(1).write.text(path))


def scan_total_text(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.schema(TOTAL_TEXT_SCHEMA).option("sep", "\t").option("header", "false")
            .option("mode", "FAILFAST").csv(path))


def scan_staged_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read staged files written as plain ``key,value`` lines (no quoting).

    The key is everything before the last comma, so a key may itself contain
    commas.  A line without a 32-bit integer after its last comma fails the
    read, as a staged job must not total a partial file.
    """
    key, raw, value = split_cell_line(F.col("value"))
    lines = spark.read.text(path)
    checked = F.when(value.isNull(), F.raise_error(F.concat(F.lit("malformed staged line: "), F.col("value"))))
    return lines.select(key.alias("dimensions"), F.coalesce(value, checked.cast("int")).alias("fact_value"))


def split_cell_line(line: Column) -> tuple[Column, Column, Column]:
    """``(key, raw, value)`` of a staged line: key before the last comma, raw after it.

    ``raw`` is null when the line has no comma; ``value`` is the 32-bit integer
    in ``raw`` (optional minus, digits, nothing else), else null.
    """
    has_comma = line.contains(",")
    key = F.when(has_comma, F.regexp_extract(line, r"(?s)^(.*),[^,]*\z", 1))
    raw = F.when(has_comma, F.regexp_extract(line, r",([^,]*)\z", 1))
    return key, raw, int_text(raw)


def parse_cell_lines(lines: DataFrame) -> DataFrame:
    """Add ``key``, ``raw``, ``value`` and ``ok`` to a table of staged lines."""
    key, raw, value = split_cell_line(F.col("line"))
    return lines.withColumns({"key": key, "raw": raw, "value": value}).withColumn("ok", F.col("value").isNotNull())

