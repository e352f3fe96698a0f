"""Physical-plan checks on the cuboid job, and properties that hold for any input."""

import math

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from cubewright.operators.cuboid import cell_last, grand_total
from cubewright.plans.cuboid_jobs import CITY_TYPE_SPEC, NESTED_CONDITION, NESTED_SPEC, build_cells
from cubewright.sources import tables
from cubewright.spec import CubeSpec


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_city_type_plan_pushes_filter_and_prunes_columns(spark, sf001):
    cells = build_cells(tables.home_sales(spark, sf001), CITY_TYPE_SPEC, {"state": "QX"}, key="sale_id")
    plan = plan_text(cells)
    assert "PushedFilters: [IsNotNull(state), EqualTo(state,QX)]" in plan
    assert "ReadSchema: struct<sale_id:bigint,city:string,state:string,type:string,price:int>" in plan
    assert "SortAggregate" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("Exchange hashpartitioning") == 2


def test_nested_plan_reads_only_used_leaf(spark, sf001):
    cells = build_cells(tables.shape_docs(spark, sf001), NESTED_SPEC, NESTED_CONDITION, key="doc_id")
    plan = plan_text(cells)
    assert "LessThan(features.Area,100)" in plan
    assert "features:struct<Area:int>" in plan
    assert "Perimeter" not in plan and "Label" not in plan


def test_last_value_needs_one_exchange(spark, sf001):
    sales = tables.home_sales(spark, sf001).where(F.col("price").isNotNull())
    plan = plan_text(cell_last(sales, ["type", "city"], "price", "sale_id"))
    assert plan.count("Exchange hashpartitioning") == 1


rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "a$b", "", None]), st.sampled_from(["x", "y", None]),
              st.one_of(st.none(), st.integers(min_value=-10**6, max_value=10**6))),
    max_size=40)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, partitions=st.integers(min_value=1, max_value=5))
def test_cells_add_up_and_ignore_partitioning(spark, rows, partitions):
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "k long, a string, b string, v int")
    spec = CubeSpec.of(["a", "b"], "v")
    one = {(r["a"], r["b"]): r["fact_value"] for r in build_cells(df, spec).collect()}
    many = {(r["a"], r["b"]): r["fact_value"] for r in build_cells(df.repartition(partitions), spec).collect()}
    assert one == many
    assert math.isclose(sum(one.values()), sum(v for _, _, v in rows if v is not None), abs_tol=1e-6)
    assert build_cells(df, spec, {}).count() == len(one)
    total = grand_total(df, "v").collect()
    assert (len(total) == 1) == bool(rows)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.integers(min_value=-1000, max_value=1000), min_size=1, max_size=20, unique=True))
def test_sum_equals_last_with_one_row_per_cell(spark, values):
    df = spark.createDataFrame([(i, f"c{i}", v) for i, v in enumerate(values)], "k long, d string, v int")
    sums = {r["d"]: r["fact_value"] for r in build_cells(df, CubeSpec.of(["d"], "v")).collect()}
    lasts = {r["d"]: r["fact_value"] for r in cell_last(df, ["d"], "v", "k").collect()}
    assert sums == {k: float(v) for k, v in lasts.items()}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.integers(min_value=0, max_value=5), st.sampled_from(["p", "q"]),
                               st.integers(min_value=0, max_value=100)), max_size=30))
def test_repeated_deliveries_count_once(spark, rows):
    base = [(i, city, price) for i, (_, city, price) in enumerate(rows)]
    copies = base + [r for r, (n, _, _) in zip(base, rows) for _ in range(n % 3)]
    df = spark.createDataFrame(copies, "sale_id long, city string, price int")
    cells = {r["city"]: r["fact_value"] for r in build_cells(df, CubeSpec.of(["city"], "price"), key="sale_id").collect()}
    expected = {}
    for _, city, price in base:
        expected[city] = expected.get(city, 0.0) + price
    assert cells == expected
