"""CSV export lines of sale records, parsed inside Spark.

Lines arrive one per row with their file name and line number.  Line 1 of a
file is the header (possibly after a byte-order mark); a trailing carriage
return is removed; blank lines are skipped.  Other lines are split on commas
honouring double quotes (``""`` inside quotes is one quote) by Spark's own CSV
parser (``from_csv``), and checked field by field.  A line is accepted only
with exactly twelve fields, 32-bit integers where integers belong and decimal
numbers for the coordinates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

# Column order of the export files (the header line).
SALE_CSV_COLUMNS = ["street", "city", "zip", "state", "beds", "baths", "sq__ft", "type",
                    "sale_date", "price", "latitude", "longitude"]
INT_COLUMNS = ["zip", "beds", "baths", "sq__ft", "price"]
DOUBLE_COLUMNS = ["latitude", "longitude"]
SALE_RECORD_SCHEMA = (
    "street string, city string, zip int, state string, beds int, baths int, sq__ft int, "
    "type string, sale_date string, price int, latitude double, longitude double"
)

_INT_TEXT = r"^[+-]?[0-9]+\z"
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# Quoted fields (with doubled quotes inside) removed, to count separators.  A quote
# inside an unquoted field is plain text.
_QUOTED = r'(^|,)"[^"]*+(?:""[^"]*+)*+"'


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``kind`` ('header', 'blank', 'data'), the cleaned ``text`` and parsed fields."""
    text = F.regexp_replace(F.col("line"), r"\r$", "")
    schema = ", ".join(f"{c} string" for c in SALE_CSV_COLUMNS) + ", _extra string"
    fields = F.from_csv(text, schema, {"escape": '"', "quote": '"', "mode": "PERMISSIVE",
                                        "ignoreLeadingWhiteSpace": "false",
                                        "ignoreTrailingWhiteSpace": "false"})
    unquoted = F.regexp_replace(text, _QUOTED, "$1")
    separators = F.length(unquoted) - F.length(F.regexp_replace(unquoted, ",", ""))
    kind = (F.when(F.col("line_no") == 1, F.lit("header"))
            .when(text == "", F.lit("blank"))
            .otherwise(F.lit("data")))
    return lines.withColumns({"text": text, "kind": kind, "fields": fields,
                              "n_fields": separators + 1,
                              "quotes_ok": ~unquoted.rlike('(^|,)"')})


def parse_sale_lines(lines: DataFrame) -> DataFrame:
    """Typed sale records plus ``ok`` and ``reason`` for every data line."""
    df = classify_lines(lines).where(F.col("kind") == "data")
    f = F.col("fields")
    checks = [(~F.col("quotes_ok"), F.lit("unbalanced quotes")),
              (F.col("n_fields") != len(SALE_CSV_COLUMNS),
               F.concat(F.lit("expected 12 fields, found "), F.col("n_fields").cast("string")))]
    typed = {}
    for c in SALE_CSV_COLUMNS:
        v = f[c]
        if c in INT_COLUMNS:
            typed[c] = F.when(v.rlike(_INT_TEXT), v.try_cast("int"))
            checks.append((v.isNotNull() & typed[c].isNull(), F.lit(f"{c} is not a 32-bit integer")))
        elif c in DOUBLE_COLUMNS:
            typed[c] = F.when(v.rlike(_DECIMAL_TEXT), v.try_cast("double"))
            checks.append((v.isNotNull() & typed[c].isNull(), F.lit(f"{c} is not a decimal number")))
        else:
            typed[c] = v
    reason = None
    for cond, why in checks:
        reason = F.when(cond, why) if reason is None else reason.when(cond, why)
    keep = [c for c in lines.columns]
    return df.select(*keep, *[typed[c].alias(c) for c in SALE_CSV_COLUMNS],
                     reason.isNull().alias("ok"), reason.alias("reason"))


def ingest_sale_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejected)``: typed records keyed by file and line, and quarantined lines.

    Both are filtered views of one parse; to parse each line only once,
    persist ``parse_sale_lines`` (as the ingest job does) and split that.
    """
    parsed = parse_sale_lines(lines)
    accepted = parsed.where(F.col("ok")).select("file_name", "line_no", *SALE_CSV_COLUMNS)
    rejected = parsed.where(~F.col("ok")).select("file_name", "line_no", "line", "reason")
    return accepted, rejected


def line_accounting(lines: DataFrame) -> DataFrame:
    """Counts of header, blank, accepted and rejected lines (they add up to all lines)."""
    c = classify_lines(lines)
    parsed = parse_sale_lines(lines)
    kinds = c.groupBy("kind").count()
    status = parsed.groupBy(F.when(F.col("ok"), "accepted").otherwise("rejected").alias("kind")).count()
    return kinds.where(F.col("kind") != "data").unionByName(status)


def ingest_csv(spark: SparkSession, path: str, schema: str = SALE_RECORD_SCHEMA,
               mode: str = "PERMISSIVE") -> DataFrame:
    """Load CSV files with a header line into a typed table (the usual bulk-load path)."""
    return (spark.read.schema(schema).option("header", "true").option("mode", mode)
            .option("escape", '"').option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false").csv(path))
