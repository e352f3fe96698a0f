"""Spec files over any source, typed conditions, and cuboids answered from stored views."""

import json
import os

import pytest

from cubewright.operators.document_conditions import document_condition
from cubewright.plans import lattice_jobs, reference_sql as sql, spec_jobs, text_jobs
from cubewright.sources.cell_text import scan_cell_text, scan_total_text
from cubewright.spec import SpecError
from frames import compare, duck, duck_records, spark_records

SPEC = """<cubeproperties><dimension><name>tint</name><columnname>color</columnname></dimension>
<fact>{fact}</fact><measure>sum</measure></cubeproperties>"""


def put(path, text):
    with open(path, "w") as out:
        out.write(text)
    return path


def test_spec_file_over_json_lines(spark, scratch):
    rows = [{"color": "red", "n": 1.5}, {"color": "red", "n": None}, {"color": None, "n": 2}, {"color": "blue", "n": 9}]
    source = put(os.path.join(scratch, "rows.json"), "\n".join(json.dumps(r) for r in rows))
    spec = put(os.path.join(scratch, "cube.xml"), SPEC.format(fact="n"))
    out = os.path.join(scratch, "cells")
    for _ in range(2):  # the second run appends, and returns its own cells only
        cells = spec_jobs.run_spec_file(spark, spec, source, out, "json", '{"color": {"$ne": "blue"}}', "json")
        found = {(r.tint, r.dimensions, r.fact_value) for r in cells.collect()}
        assert found == {("red", "red$", 1.5), (None, "$", 2.0)} and cells.count() == 2
        assert len({os.path.dirname(f) for f in cells.inputFiles()}) == 1  # earlier runs are not read
    stored = spark.read.json(out)
    assert stored.count() == stored.select("_id").distinct().count() == 4


@pytest.mark.parametrize("fact,condition", [("absent", None), ("color", '{"n": {"$near": 1}}'), ("n", '{"n": ')])
def test_bad_spec_or_condition_writes_nothing(spark, scratch, fact, condition):
    source = put(os.path.join(scratch, "rows.json"), '{"color": "red", "n": 1}')
    spec = put(os.path.join(scratch, "cube.xml"), SPEC.format(fact=fact))
    with pytest.raises(SpecError):
        spec_jobs.run_spec_file(spark, spec, source, os.path.join(scratch, "cells"), "json", condition)
    assert not os.path.exists(os.path.join(scratch, "cells"))


STAGED_SPEC = """<cubeproperties><dimension><name>tint</name><columnname>color</columnname></dimension>
<dimension><name>kind</name><columnname>shape.kind</columnname></dimension><fact>n</fact><measure>sum</measure></cubeproperties>"""


def test_staged_spec_file_replaces_its_output(spark, scratch):
    """Two runs over JSON Lines with made-up labels; the newest staged cells add up to the newest total."""
    schema = "color string, shape struct<kind: string>, n int, at long"
    spec, out = put(os.path.join(scratch, "cube.xml"), STAGED_SPEC), os.path.join(scratch, "staged")
    rows = [{"color": 'a,"b"\n c ', "shape": {"kind": "x"}, "n": 1, "at": 1}, {"color": "red", "n": 2**31 - 1, "at": 2},
            {"color": "red", "n": None, "at": 9}, {"color": None, "shape": {"kind": "y"}, "n": 2**31 - 1, "at": 3}]
    for extra, total in ([], 2**32 - 1), ([{"color": "red", "n": -5, "at": 8}], 2**31 - 5):
        source = put(os.path.join(scratch, f"rows{len(extra)}.json"), "\n".join(json.dumps(r) for r in rows + extra))
        cells = spec_jobs.staged_spec_file(spark, spec, source, out, "at", "json", schema)
        found = {(r.dimensions, r.fact_value) for r in cells.collect()}
        assert ('a,"b"\n c -x', 1) in found and ("-y", 2**31 - 1) in found and len(found) == 3
        newest = text_jobs.newest_staged(spark, out)
        assert sum(v for _, v in found) == total
        assert [tuple(r) for r in scan_total_text(spark, f"{newest}/total").collect()] == [("total_sum", total)]
        assert sum(r.fact_value for r in scan_cell_text(spark, f"{newest}/cells").collect()) == total
        assert spark.read.json(f"{newest}/summary").first()[0] == 1
    with pytest.raises(SpecError, match="32-bit"):
        spec_jobs.staged_spec_file(spark, spec, source, os.path.join(scratch, "none"), "at", "json")
    with pytest.raises(SpecError, match="order"):
        spec_jobs.staged_spec_file(spark, spec, source, os.path.join(scratch, "none"), "absent", "json", schema)
    assert not os.path.exists(os.path.join(scratch, "none"))


def test_saved_conditions(spark, odd):
    """Every condition equals a plain test of the document."""
    tests = [lambda d: (d["color"] or "").lower().startswith("blue"), lambda d: any(t and t.endswith("ed") for t in d["tags"] or []),
             lambda d: {"solid", "flat"} <= set(d["tags"] or []), lambda d: d["tags"] is not None and len(d["tags"]) == 2,
             lambda d: any(t and t > "flat" for t in d["tags"] or []) and any(t and t < "marked" for t in d["tags"] or []),
             lambda d: any(t and "flat" < t < "marked" for t in d["tags"] or []), lambda d: d["h"] is None or d["h"] < 3,
             lambda d: d["color"] != "red" and "solid" not in (d["tags"] or [])]
    docs = {d["doc_id"]: [i for i, test in enumerate(tests, 1) if test(d)]
            for d in duck_records(duck(odd), "SELECT doc_id, color, tags, h FROM shape_docs")}
    found = {r.doc_id: r.matches for r in spec_jobs.match_saved_conditions(spark, odd).collect()}
    assert found == docs and {i for m in docs.values() for i in m} == set(range(1, 9))


@pytest.mark.parametrize("text", ['{"color": {"$regex": "("}}', '{"color": {"$regex": "a", "$options": "q"}}', '{"color": {"$options": "i"}}',
                                  '{"tags": {"$all": "a"}}', '{"tags": {"$size": -1}}', '{"tags": {"$elemMatch": 1}}'])
def test_conditions_that_are_not_valid(spark, odd, text):
    with pytest.raises(SpecError):
        spec_jobs.match_saved_conditions(spark, odd, [text])


def test_text_is_never_equal_to_a_time(spark, odd):
    found = spec_jobs.match_saved_conditions(spark, odd, ['{"created_at": "now"}', '{"created_at": {"$ne": "now"}}']).select("matches")
    assert [r.matches for r in found.distinct().collect()] == [[2]]


def test_conditions_are_true_or_false(spark):
    rows = spark.createDataFrame([(1, 5, ["a", "b"]), (2, None, None), (3, 7, [None])], "id int, n int, tags array<string>")
    cases = {'{"tags": "a"}': [1], '{"tags": {"$ne": "a"}}': [2, 3], '{"tags": null}': [2, 3], '{"n": {"$gt": 5}}': [3],
             '{"n": {"$not": {"$gt": 5}}}': [1, 2], '{"n": {"$nin": [5]}}': [2, 3], '{"n": "5"}': [], '{}': [1, 2, 3],
             '{"$nor": [{"n": 5}, {"n": 7}]}': [2], '{"n": {"$in": [null, 7]}}': [2, 3]}
    for text, ids in cases.items():
        assert sorted(r.id for r in rows.where(document_condition(rows.schema, text)).collect()) == ids, text


def test_views_answer_every_cuboid(spark, odd):
    result = lattice_jobs.answer_from_selected_views(spark, odd)
    found = result.collect()
    assert len(found) == 32 and len({r.view for r in found}) <= 6
    assert all(r.cells <= r.view_cells and set(filter(None, r.cuboid.split(","))) <= set(r.view.split(",")) for r in found)
    expected = duck_records(duck(odd), sql.VALUES_OF_SALES_LATTICE)
    assert compare(spark_records(result), expected, ["cuboid", "cells", "total", "top_value"]) is None


def test_last_facts_are_kept_without_sorting(spark, capsys):
    """Made-up rows in odd orders: ties, nulls, and the least and greatest numbers."""
    ends = [None, -2 ** 63, -5, -1, 0, 3, 4, 2 ** 63 - 1]
    places = [(a, b) for a in ends[1:] for b in ends[1:]] + [(None, 7), (2, None)]
    rows = [(f"c{n}", a, b, i) for n in range(len(places)) for i, (a, b) in enumerate(places[:n + 1])]
    source = spark.createDataFrame(rows[::-1], "color string, seq long, doc_id long, h int")
    text = spark.createDataFrame([(1, "source", SPEC.format(fact="h"))], "spec_id long, source string, spec_xml string")
    specs = spec_jobs.parse_cube_specs(text, {"source": source.schema}).collect()
    for order in (["seq", "doc_id"], ["seq"]):
        found = spec_jobs._last_facts(source, specs, order)
        least = lambda v: -2 ** 63 if v is None else v
        last = {}
        for color, a, b, i in rows:
            key = tuple(map(least, (a, b)[:len(order)]))
            last.setdefault(color, {}).setdefault(key, set()).add(i)
        for row in found.collect():
            of_cell = last[row.dim_values[0]]
            assert row.fact_value in of_cell[max(of_cell)]
        assert found.count() == len(places)
        found.explain()
        scan = capsys.readouterr().out.split("Exchange")[-1]  # what a task does with the rows it reads
        assert "SortAggregate" not in scan and "HashAggregate" in scan
