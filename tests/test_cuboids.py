"""Cuboid operators on small hand-built inputs: sums, last values, labels, totals and edge cases."""

import json
import os

import pytest
from pyspark.sql import functions as F

from cubewright.functions.facts import fact_as_double, fact_as_int
from cubewright.operators import cuboid as ops
from cubewright.plans.cuboid_jobs import build_cells, label_cells, materialize, order_value_cuboid
from cubewright.sources.cell_store import append_documents, cell_documents, read_cell_documents
from cubewright.spec import CubeSpec, SpecError, parse_spec_xml

SHAPES = "seq long, features struct<Area: int>, color string, h int, y double"
SHAPE_ROWS = [
    (1, (40,), "blue", 1, 1.5),
    (2, (40,), "blue", 1, 2.5),
    (3, (100,), "blue", 1, 8.0),
    (4, (40,), "red", 2, 16.0),
    (5, (75,), "blue", 2, None),
    (6, None, "blue", 1, 32.0),
]
NESTED = CubeSpec.of(["features.Area", "color", "h"], "y")

# Three sale rows, all in one cell, with made-up addresses.
SALES = [("1 FIRST LN", "PORT EXAMPLE", "Cabin", 1000),
         ("2 SECOND LN", "PORT EXAMPLE", "Cabin", 2500),
         ("3 THIRD LN", "PORT EXAMPLE", "Cabin", 40000)]


def labels(df):
    return {r["dimensions"]: r["fact_value"] for r in df.collect()}


def test_nested_cuboid_with_condition(spark, scratch):
    docs = spark.createDataFrame(SHAPE_ROWS, SHAPES)
    cells = label_cells(build_cells(docs, NESTED, {"color": "blue", "features.Area": {"$lt": 100}}),
                        ["features.Area", "color", "h"])
    assert labels(cells) == {"40$blue$1$": 4.0, "75$blue$2$": 0.0}


def test_nested_cuboid_without_condition_keeps_missing_dimension(spark):
    docs = spark.createDataFrame(SHAPE_ROWS, SHAPES)
    cells = labels(label_cells(build_cells(docs, NESTED), ["features.Area", "color", "h"]))
    assert cells == {"40$blue$1$": 4.0, "100$blue$1$": 8.0, "40$red$2$": 16.0, "75$blue$2$": 0.0,
                     "$blue$1$": 32.0}
    assert sum(cells.values()) == 60.0


def test_sales_sum_and_last(spark):
    sales = spark.createDataFrame([(i, *r) for i, r in enumerate(SALES)],
                                  "sale_id long, street string, city string, type string, price int")
    spec = CubeSpec.of(["city", "type"], "price")
    assert build_cells(sales, spec).collect()[0]["fact_value"] == 43500.0
    last = ops.cell_last(sales, ["city", "type"], "price", "sale_id").collect()[0]
    assert last["fact_value"] == 40000


def test_repeated_cell_sum_and_last_value(spark):
    df = spark.createDataFrame([(1, "a", 5), (2, "a", 7)], "k long, d string, v int")
    assert build_cells(df, CubeSpec.of(["d"], "v")).first()["fact_value"] == 12.0
    assert ops.cell_last(df, ["d"], "v", "k").first()["fact_value"] == 7


def test_separator_inside_value_keeps_cells_apart(spark):
    df = spark.createDataFrame([("a$b", "c", 1), ("a", "b$c", 2)], "x string, y string, v int")
    cells = label_cells(build_cells(df, CubeSpec.of(["x", "y"], "v")), ["x", "y"]).collect()
    assert len(cells) == 2
    assert {r["dimensions"] for r in cells} == {"a$b$c$"}


def test_null_dimensions_are_empty_slots(spark):
    df = spark.createDataFrame([("x", None, 1), (None, "x", 2)], "a string, b string, v int")
    got = labels(label_cells(build_cells(df, CubeSpec.of(["a", "b"], "v")), ["a", "b"]))
    assert got == {"x$$": 1.0, "$x$": 2.0}


def test_total_beyond_32_bits(spark):
    df = spark.createDataFrame([(2147483647,), (1,)], "v int")
    assert ops.grand_total(df, "v").first()["fact_value"] == 2147483648


def test_empty_input_gives_no_cells_and_no_total(spark):
    df = spark.createDataFrame([], "d string, v int")
    assert build_cells(df, CubeSpec.of(["d"], "v")).count() == 0
    assert build_cells(df, CubeSpec.of([], "v")).count() == 0
    assert ops.grand_total(df, "v").count() == 0


def test_no_dimensions_gives_one_cell_with_empty_label(spark):
    df = spark.createDataFrame([(1,), (2,)], "v int")
    cells = label_cells(build_cells(df, CubeSpec.of([], "v")), []).collect()
    assert [(r["dimensions"], r["fact_value"]) for r in cells] == [("", 3.0)]


def test_unsupported_measure_is_rejected(spark):
    df = spark.createDataFrame([("a", 1)], "d string, v int")
    with pytest.raises(SpecError):
        build_cells(df, CubeSpec.of(["d"], "v", measure="median"))


def test_unknown_field_is_rejected(spark):
    df = spark.createDataFrame([("a", 1)], "d string, v int")
    with pytest.raises(SpecError):
        build_cells(df, CubeSpec.of(["county"], "v"))


def test_fact_text_as_double(spark):
    df = spark.createDataFrame([("12.5",), ("abc",), (None,), ("-3e2",), (" 1",)], "t string")
    value, ok = fact_as_double(F.col("t"))
    got = [(r[0], r[1]) for r in df.select(value, ok).collect()]
    assert got == [(12.5, True), (None, False), (0.0, True), (-300.0, True), (None, False)]


def test_fact_as_int_never_rounds(spark):
    df = spark.createDataFrame([("12",), ("12.5",), ("2147483648",), ("-7",), (" 3",)], "t string")
    assert [r[0] for r in df.select(fact_as_int(F.col("t"))).collect()] == [12, None, None, -7, None]
    with pytest.raises(TypeError):
        fact_as_int(F.col("t"), spark.createDataFrame([(2.7,)], "x double").schema["x"].dataType)


def test_reconcile_flags_altered_cell(spark):
    expected = spark.createDataFrame([(600.0,)], "e double")
    actual = spark.createDataFrame([(601.0,)], "a double")
    row = ops.reconcile_total(expected, actual).first()
    assert row["matches"] is False
    assert ops.reconcile_total(expected, expected).first()["matches"] is True


def test_spec_rules():
    xml = ("<cubeproperties><dimension><name>zip code</name><columnname>zip</columnname></dimension>"
           "<dimension><name>postal</name><columnname>zip</columnname></dimension>"
           "<dimension><name>c</name><columnname>city</columnname></dimension>"
           "<fact>price</fact><fact>sq__ft</fact><measure>sum</measure><measure>max</measure></cubeproperties>")
    spec = parse_spec_xml(xml)
    assert spec.dimensions == (("zip", "postal"), ("city", "c"))
    assert spec.fact == "price" and spec.measure == "sum"
    with pytest.raises(SpecError):
        parse_spec_xml("<cubeproperties><fact>price</fact>")
    with pytest.raises(SpecError):
        parse_spec_xml("<cubeproperties><fact>price</fact><measure>median</measure></cubeproperties>")


def test_store_appends_runs_and_restart_replaces_run(spark, scratch):
    df = spark.createDataFrame([("a", 1), ("b", 2)], "d string, v int")
    spec = CubeSpec.of(["d"], "v")
    store = f"{scratch}/store"
    materialize(spark, df, spec, spec_id=1, run_id=10, path=store)
    materialize(spark, df, spec, spec_id=1, run_id=10, path=store)
    assert read_cell_documents(spark, store).count() == 2
    materialize(spark, df, spec, spec_id=1, run_id=11, path=store)
    docs = read_cell_documents(spark, store)
    assert docs.count() == 4
    assert docs.select("cell_id").distinct().count() == 4
    assert docs.where(F.length("cell_id") != 24).count() == 0


def test_nested_fact_is_resolved_like_any_path(spark):
    df = spark.createDataFrame([("a", (1.5,)), ("a", (2.5,)), ("b", None)], "d string, m struct<v: double>")
    cells = {r["d"]: r["fact_value"] for r in build_cells(df, CubeSpec.of(["d"], "m.v")).collect()}
    assert cells == {"a": 4.0, "b": 0.0}


def test_fact_listed_as_dimension_is_grouped_and_summed(spark):
    df = spark.createDataFrame([(3,), (3,), (5,)], "v int")
    cells = {r["v"]: r["fact_value"] for r in build_cells(df, CubeSpec.of(["v"], "v")).collect()}
    assert cells == {3: 6.0, 5: 5.0}


def test_order_value_cell_known_value(spark, sf001):
    cells = {(r["status"], r["priority"]): r["fact_value"] for r in order_value_cuboid(spark, sf001).collect()}
    assert len(cells) == 15
    assert cells[("F", "1-URGENT")] == pytest.approx(252916181.39)


def test_documents_append_through_any_format(spark, scratch):
    cells = label_cells(build_cells(spark.createDataFrame([("a", 1)], "d string, v int"), CubeSpec.of(["d"], "v")),
                        ["d"])
    docs = cell_documents(cells, ["d"], spec_id=1, run_id=5)
    path = os.path.join(scratch, "json_store")
    append_documents(docs, "json", {"path": path})
    append_documents(docs, "json", {"path": path})
    assert spark.read.json(path).count() == 2


def test_run_without_cells_reads_back_empty(spark, scratch):
    df = spark.createDataFrame([("a", 1)], "d string, v int")
    cells = materialize(spark, df, CubeSpec.of(["d"], "v"), {"d": "zzz"}, spec_id=1, run_id=12,
                        path=f"{scratch}/store")
    assert cells.count() == 0
    assert cells.columns == ["d", "dimensions", "fact_value"]
