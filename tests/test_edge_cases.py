"""Inputs at the edges of the rules, with expected values worked out by hand.

The records, lines and bodies are made up for the tests.
"""

import pytest

from cubewright.functions.facts import int_text, parse_decimal_text
from cubewright.operators.cuboid import grand_total
from cubewright.plans.cuboid_jobs import build_cells, materialize
from cubewright.plans.store_jobs import compare_runs, reconcile_cells
from cubewright.sources.cell_store import read_cell_documents
from cubewright.sources.cell_text import scan_cell_text, split_cell_line, write_cell_text
from cubewright.sources.sale_csv import parse_sale_lines
from cubewright.spec import CubeSpec
from pyspark.sql import functions as F


def sums(spark, facts, kind="double"):
    rows = spark.createDataFrame([("a", f) for f in facts], f"city string, y {kind}")
    return build_cells(rows, CubeSpec.of(["city"], "y")).first()["fact_value"]


@pytest.mark.parametrize("facts, total", [([1e-12, None], 1e-12), ([1e20, 1e20], 2e20), ([float("inf"), 1.0], float("inf"))])
def test_fractional_facts_are_not_capped(spark, facts, total):
    assert sums(spark, facts) == total


def test_text_facts_are_read_or_fail(spark):
    assert sums(spark, ["1.5", "2", None], "string") == 3.5
    with pytest.raises(Exception, match="not a number: n/a"):
        sums(spark, ["1.5", "n/a"], "string")


def test_grand_total_keeps_fractions(spark):
    assert grand_total(spark.createDataFrame([(1.5,), (2.25,)], "v double"), "v").first()["fact_value"] == 3.75


DOCS = "id long, tags array<string>, f struct<Area: int, Label: string>, a string, b string, y int"


def test_any_dimension_type_and_name_can_be_stored(spark, scratch):
    docs = spark.createDataFrame([(1, ["x", "y"], (3, None), "p", "q", 5), (1, ["x", "y"], (3, None), "p", "q", 5),
                                  (2, None, None, "p", "r", 7)], DOCS)
    nested = materialize(spark, docs, CubeSpec.of(["tags", "f"], "y"), key="id", path=f"{scratch}/nested").collect()
    assert {(tuple(r.tags or ()), r.f and r.f.Area): r.fact_value for r in nested} == {(("x", "y"), 3): 5.0, ((), None): 7.0}
    named = materialize(spark, docs, CubeSpec.of([("a", "name"), ("b", "name")], "y"), key="id", path=f"{scratch}/named")
    assert named.columns[:2] == ["name", "name_2"]
    assert {(r.name, r.name_2): r.fact_value for r in named.collect()} == {("p", "q"): 5.0, ("p", "r"): 7.0}
    keyed = build_cells(docs, CubeSpec.of(["id"], "y"), key="id").collect()
    assert {r.id: r.fact_value for r in keyed} == {1: 5.0, 2: 7.0}


def test_a_rerun_without_cells_clears_the_run(spark, scratch):
    docs = spark.createDataFrame([(1, None, None, "p", "q", 5)], DOCS)
    spec = CubeSpec.of(["a"], "y")
    assert materialize(spark, docs, spec, run_id=7, path=scratch).count() == 1
    materialize(spark, docs, spec, run_id=8, path=scratch)
    assert materialize(spark, docs, spec, {"a": "none"}, run_id=7, path=scratch).count() == 0
    assert [r.run_id for r in read_cell_documents(spark, scratch).collect()] == [8]


def test_the_audit_sees_a_lost_cell(spark):
    sales = spark.createDataFrame([(10,), (20,), (None,)], "price int")
    cells = spark.createDataFrame([("a", 10.0), ("b", 20.0)], "city string, fact_value double")
    assert reconcile_cells(sales, cells).first().asDict() == {"expected": 30.0, "actual": 30.0, "matches": True}
    assert reconcile_cells(sales, cells.filter("city = 'a'")).first().matches is False


def test_runs_are_compared_within_their_spec(spark):
    rows = [(s, run, "k$", 1.0 + s * (run - 1)) for run in (1, 2) for s in (0, 1)]
    store = spark.createDataFrame(rows, "spec_id long, run_id long, dimensions string, fact_value double") \
        .withColumn("written_at", F.timestamp_seconds("run_id"))
    assert {(r.spec_id, r.same, r.changed) for r in compare_runs(store).collect()} == {(0, 1, 0), (1, 0, 1)}


def test_numbers_are_read_to_the_end_of_the_text(spark):
    df = spark.createDataFrame([("12",), ("12\n",), ("12\r",), ("-3",)], "t string")
    assert [tuple(r) for r in df.select(int_text(F.col("t")), parse_decimal_text(F.col("t"))).collect()] == \
        [(12, 12.0), (None, None), (None, None), (-3, -3.0)]


def test_staged_keys_keep_line_breaks(spark, scratch):
    line = spark.createDataFrame([("a\nb,c,5",)], "line string")
    assert tuple(line.select(*split_cell_line(F.col("line"))).first()) == ("a\nb,c", "5", 5)
    cells = spark.createDataFrame([("a\nb", 1), ('c,"d"', 2), (" e ", 3)], "dimensions string, fact_value int")
    stored = scan_cell_text(spark, write_cell_text(cells, scratch))
    assert {tuple(r) for r in stored.collect()} == {("a\nb", 1), ('c,"d"', 2), (" e ", 3)}


def test_a_quote_inside_an_unquoted_field_is_text(spark):
    lines = ['5" PIPE RD,TOWN,12345,QX,1,1,500,Cabin,Mon,100,1.5,2.5', '"A, B",TOWN,12345,QX,1,1,500,Cabin,Mon,100,1.5,2.5',
             '"A,TOWN,12345,QX,1,1,500,Cabin,Mon,100,1.5,2.5']
    table = spark.createDataFrame([(i, "f", i + 2, x) for i, x in enumerate(lines)],
                                  "line_id long, file_name string, line_no int, line string")
    rows = parse_sale_lines(table).orderBy("line_no").collect()
    assert [(r.ok, r.street) for r in rows][:2] == [(True, '5" PIPE RD'), (True, "A, B")] and not rows[2].ok
