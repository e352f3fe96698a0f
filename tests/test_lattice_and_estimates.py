"""Lattice sizes, greedy view selection, sketches, sampling and the price model."""

import math
import os
from itertools import combinations

import duckdb
import pandas as pd
import pytest

from cubewright.plans import cuboid_jobs, sales_reports
from cubewright.sources import tables

DIMS = ["state", "city", "type", "beds", "baths"]


def brute_force_greedy(sizes: dict, picks: int):
    """Greedy benefit selection written directly from its definition."""
    full = tuple(DIMS)
    selected = [full]
    steps = []

    def cost(w):
        return min(sizes[s] for s in selected if set(w) <= set(s))

    for step in range(1, picks + 1):
        best = None
        for v in sizes:
            if v in selected:
                continue
            benefit = sum(max(0, cost(w) - sizes[v]) for w in sizes if set(w) <= set(v))
            key = (-benefit, len(v), ",".join(v))
            if best is None or key < best[0]:
                best = (key, v, benefit)
        selected.append(best[1])
        steps.append((step, ",".join(best[1]), best[2]))
    return steps


def test_greedy_matches_definition(spark, sf001):
    counts = {tuple(r["cuboid"].split(",")) if r["cuboid"] else (): r["cells"]
              for r in sales_reports.cuboid_cell_counts(spark, sf001).collect()}
    assert len(counts) == 32
    for v in counts:
        for k in range(len(v)):
            for w in combinations(v, k):
                assert counts[w] <= counts[v]
    got = [(r["step"], r["cuboid"], r["benefit"]) for r in sales_reports.greedy_view_selection(spark, sf001).collect()]
    assert got == brute_force_greedy(counts, 5)


def exact_sales(sf_dir):
    return duckdb.sql(f"SELECT DISTINCT ON (sale_id) * FROM read_parquet('{sf_dir}/home_sales.parquet')").df()


def test_all_specs_match_single_spec_runs(spark, sf001):
    got = {(r["spec_id"], tuple(r["dim_values"])): r["fact_value"]
           for r in cuboid_jobs.materialize_all_specs(spark, sf001).collect()}
    specs = cuboid_jobs.validated_specs(spark, sf001).where("valid").collect()
    expected = {}
    for row in specs:
        source = tables.read_table(spark, sf001, row["source"])
        spec = cuboid_jobs.to_spec(row)
        cells = cuboid_jobs.build_cells(source, spec, row["condition"], key=cuboid_jobs.SOURCE_KEYS[row["source"]])
        names = list(dict.fromkeys(spec.names))
        for r in cells.collect():
            values = tuple(None if r[n] is None else str(r[n]) for n in names)
            expected[(row["spec_id"], values)] = r["fact_value"]
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert math.isclose(got[k], v, rel_tol=1e-9, abs_tol=1e-6)
    assert {s for s, _ in got} == {r["spec_id"] for r in specs}
