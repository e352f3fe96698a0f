"""Parsers checked against plain-Python versions of the same rules, over the whole tables."""

import csv
import json
import os
import re

from pyspark.sql import functions as F

from cubewright.plans import operator_queries, text_jobs
from cubewright.sources import tables
from cubewright.sources.cell_text import parse_cell_lines, scan_cell_text, write_cell_text
from cubewright.sources.sale_csv import SALE_CSV_COLUMNS, ingest_sale_lines

INT_RE = re.compile(r"[+-]?[0-9]+\Z")
DEC_RE = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\Z")


def python_sale_line(line):
    """One export line parsed by Python's csv module; None when rejected."""
    text = line[:-1] if line.endswith("\r") else line
    if text == "":
        return "blank"
    if text.count('"') % 2:
        return None
    fields = next(csv.reader([text], doublequote=True))
    if len(fields) != 12:
        return None
    out = {}
    for name, value in zip(SALE_CSV_COLUMNS, fields):
        if value == "":
            out[name] = None
        elif name in ("zip", "beds", "baths", "sq__ft", "price"):
            if not INT_RE.match(value) or not -2**31 <= int(value) < 2**31:
                return None
            out[name] = int(value)
        elif name in ("latitude", "longitude"):
            if not DEC_RE.match(value):
                return None
            out[name] = float(value)
        else:
            out[name] = value
    return out


def test_sale_csv_lines_match_python_csv(spark, odd):
    lines = tables.sale_csv_lines(spark, odd)
    accepted, rejected = ingest_sale_lines(lines)
    got = {(r["file_name"], r["line_no"]): r.asDict() for r in accepted.collect()}
    expected, blank, header = {}, 0, 0
    for r in lines.collect():
        if r["line_no"] == 1:
            header += 1
            continue
        parsed = python_sale_line(r["line"])
        if parsed == "blank":
            blank += 1
        elif parsed is not None:
            expected[(r["file_name"], r["line_no"])] = parsed
    assert set(got) == set(expected)
    for key, row in expected.items():
        for name, value in row.items():
            assert got[key][name] == value, (key, name)
    assert len(got) + rejected.count() + blank + header == lines.count()


def python_body(body):
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    if not isinstance(doc, dict):
        return None

    def as_int(v):
        if isinstance(v, bool):
            return None
        if isinstance(v, int):
            return v if -2**31 <= v < 2**31 else None
        if isinstance(v, str) and re.fullmatch(r"-?[0-9]+", v):
            n = int(v)
            return n if -2**31 <= n < 2**31 else None
        return None

    features = doc.get("features")
    area = as_int(features.get("Area")) if isinstance(features, dict) else None
    y = doc.get("y")
    if isinstance(y, bool):
        return None
    if isinstance(y, str):
        if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", y):
            return None
        y = float(y)
    elif y is not None and not isinstance(y, (int, float)):
        return None
    color = doc.get("color")
    return {"area": area, "color": color if isinstance(color, str) else None, "h": as_int(doc.get("h")),
            "y": float(y) if y is not None else None}


def test_cell_lines_split_on_last_comma(spark):
    # Made-up staged lines, some deliberately malformed.
    df = spark.createDataFrame([(1, "A-B,C,12"), (2, "key,12.5"), (3, "nocomma"), (4, "k, 5"), (5, "k,")],
                               "line_id long, line string")
    rows = {r["line_id"]: (r["key"], r["raw"], r["value"], r["ok"]) for r in parse_cell_lines(df).collect()}
    assert rows == {1: ("A-B,C", "12", 12, True), 2: ("key", "12.5", None, False),
                    3: (None, None, None, False), 4: ("k", " 5", None, False), 5: ("k", "", None, False)}


def test_staged_text_round_trip_keeps_commas_and_spaces(spark, scratch):
    cells = spark.createDataFrame([("A,B", 1), ("  spaced  ", 2), ("Multi-Family-X", 3), ("", 4)],
                                  "dimensions string, fact_value int")
    back = {(r[0], r[1]) for r in scan_cell_text(spark, write_cell_text(cells, f"{scratch}/cells")).collect()}
    assert back == {("A,B", 1), ("  spaced  ", 2), ("Multi-Family-X", 3), ("", 4)}


def test_invented_staged_file_total(spark, scratch):
    # Made-up staged file of three cells whose values add up to 600.
    path = os.path.join(scratch, "staged.txt")
    with open(path, "w") as fh:
        fh.write("House-PORT ALDER,100\nSemi-Detached-PORT ALDER,200\nFlat-EASTWICK,300\n")
    lines = spark.read.text(path).select(F.lit("f").alias("file_name"), F.lit(1).alias("line_no"),
                                         F.col("value").alias("line"))
    total = text_jobs.total_accepted_files(text_jobs.staged_file_summary(lines)).collect()
    assert [(r["label"], r["fact_value"]) for r in total] == [("total_sum", 600)]


def test_spec_table_validation(spark, sf001):
    rows = {r["spec_id"]: r for r in operator_queries.parse_cube_specs(spark, sf001).collect()}
    assert rows[8]["dim_columns"] == ["zip"] and rows[8]["dim_names"] == ["postal"]
    assert rows[9]["valid"] and rows[9]["fact"] == "price" and rows[9]["measure"] == "sum"
    assert rows[7]["valid"] and rows[7]["dim_columns"] == []
    assert rows[2]["dim_columns"] == ["features.Area", "color", "h"]
    for spec_id in (10, 11, 12, 13):
        assert not rows[spec_id]["valid"] and rows[spec_id]["error"]
        assert rows[spec_id]["dim_columns"] is None and rows[spec_id]["fact"] is None
    for r in rows.values():
        assert (r["error"] is None) == r["valid"]


# Made-up spec documents for the test; the fourth is deliberately cut short.
SPEC_CASES = [
    "<cubeproperties><dimension><name> a </name><columnname> city </columnname></dimension>"
    "<fact>price</fact><measure>sum</measure></cubeproperties>",
    "<cubeproperties><dimension><name></name><columnname>zip</columnname></dimension>"
    "<dimension><name>z2</name><columnname>zip</columnname></dimension>"
    "<dimension><name>t</name><columnname>type</columnname></dimension>"
    "<dimension><name>z3</name><columnname>zip</columnname></dimension>"
    "<fact></fact><fact>price</fact><measure>sum</measure></cubeproperties>",
    "<cubeproperties><dimension><name>n</name></dimension><measure>sum</measure></cubeproperties>",
    "<cubeproperties><fact>price</fact>",
    "<?xml version=\"1.0\"?><cubeproperties><fact>price</fact><measure>max</measure></cubeproperties>",
]
