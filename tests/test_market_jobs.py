"""Jobs over addresses and over the sales cube, against DuckDB and brute force."""

import os
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from cubewright.operators.ordered import with_previous
from cubewright.plans import address_jobs, cube_analysis
from cubewright.plans.reference_sql import SALES
from frames import compare, duck, duck_records, spark_records

CASES = [
    (address_jobs.previous_sale_at_address, address_jobs.PREVIOUS_SALES),
    (address_jobs.address_variants, address_jobs.ADDRESS_PAIRS),
    (cube_analysis.range_totals, cube_analysis.SIMILAR_SALES_OF_90_DAYS),
    (cube_analysis.distinct_streets_by_cuboid, cube_analysis.DISTINCT_STREETS_OF_SALES_CUBE),
    (cube_analysis.skyline_cells, cube_analysis.UNBEATEN_MARKETS),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,reference", CASES, ids=[f.__name__ for f, _ in CASES])
def test_query_matches_reference(spark, data_dir, folder, query, reference):
    root = os.path.join(data_dir, folder)
    result = query(spark, root)
    expected = duck_records(duck(root), reference)
    assert expected or query is address_jobs.address_variants
    assert compare(spark_records(result), expected, result.columns) is None


def test_previous_rows_across_slices(spark):
    """One group holds most rows, so it spans partitions."""
    rows = [("a", i) for i in range(2000)] + [("b", 5), ("b", 9), ("c", 1)]
    found = with_previous(spark.createDataFrame(rows, "g string, at int").repartition(8), ["g"], ["at"], ["at"]).collect()
    before = {(r.g, r.at): r.previous and r.previous["at"] for r in found}
    assert before == {("a", i): i - 1 if i else None for i in range(2000)} | {("b", 5): None, ("b", 9): 5, ("c", 1): None}


def test_variants_of_short_and_long_streets(spark):
    """Made-up streets that differ by up to three edits, at every place."""
    streets = ["12 OAK ST", "12 OAK S", "12 OK ST", "12 OAK STR.", "21 OAK ST", "12 OAKS ST", "X12 OAK STX", "", "A", "AB", "ABC", "ÄB", "12", "1 2",
               *("7 LONG ROAD " + "AB" * 50 + end for end in ("", "C", "CD", "CDE"))]
    sales = spark.createDataFrame([("c" if i % 5 else "C ", s) for i, s in enumerate(streets * 2)], "city string, street string")

    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, last = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        return row[-1]

    digits = lambda s: [c for c in s if c in "0123456789"]
    expected = {(*sorted((a, b)), edits(a, b)) for a, b in combinations([s for s in streets if s], 2) if digits(a) == digits(b) and edits(a, b) <= 2}
    found = [(r.street_a, r.street_b, r.distance) for r in address_jobs.address_variants_of(sales).collect()]
    assert sorted(found) == sorted(expected)


def test_likely_pairs_are_all_close_pairs(spark, monkeypatch):
    """Made-up streets with few numbers: comparing all with the same digits and looking up parts find the same pairs."""
    draw = np.random.default_rng(3)
    streets = {"".join(draw.choice(list("AB C1"), draw.integers(1, 12))) for _ in range(700)}
    sales = spark.createDataFrame([("c", s) for s in sorted(streets)], "city string, street string")
    found = []
    for few in (10 ** 6, 1):
        monkeypatch.setattr(address_jobs, "FEW", few)
        found.append(sorted(map(tuple, address_jobs.address_variants_of(sales).collect())))
    assert found[0] == found[1] and len(found[0]) > 1000


def test_skyline_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(cube_analysis, "SKYLINE_BLOCK", 10)
    draw = np.random.default_rng(1)
    rows = [(f"c{i}" if i else None, "t", int(a), float(b), float(700 - a - b)) for i, (a, b) in enumerate(draw.integers(0, 300, (400, 2)))]
    rows += [("same", "t", *rows[5][2:]), ("worst", None, 0, 999.0, 0.0)]
    beats = lambda b, a: b[2] >= a[2] and b[3] <= a[3] and b[4] >= a[4] and b[2:] != a[2:]
    expected = {r for r in rows if not any(beats(b, r) for b in rows)}
    cells = spark.createDataFrame(rows, "city string, type string, sales long, avg_price double, avg_sqft double")
    assert {tuple(r) for r in cube_analysis.skyline_of(cells).collect()} == expected and len(expected) > 20


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_dependencies_equal_brute_force(spark, data_dir, folder):
    root, columns = os.path.join(data_dir, folder), cube_analysis.DEPENDENCY_COLUMNS
    rows = duck(root).execute(f"SELECT {', '.join(columns)} FROM {SALES}").fetchall()
    removed = {}
    for a in range(6):
        for size in range(6):
            for x in combinations([i for i in range(6) if i != a], size):
                groups = defaultdict(Counter)
                for row in rows:
                    groups[tuple(row[i] for i in x)][row[a]] += 1
                removed[x, a] = len(rows) - sum(max(g.values()) for g in groups.values())
    holds = {k for k, n in removed.items() if 10 * n <= len(rows)}
    expected = {(",".join(columns[i] for i in x), columns[a], removed[x, a]) for x, a in holds
                if not any(b == a and set(y) < set(x) for y, b in holds)}
    assert {tuple(r) for r in cube_analysis.column_dependencies(spark, root).collect()} == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_expected_cells_have_the_totals_of_the_data(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    counts = Counter(duck(root).execute(f"SELECT city, type, beds FROM {SALES}").fetchall())
    pairs = [Counter(), Counter(), Counter()]
    for cell, n in counts.items():
        for i in range(3):
            pairs[i][cell[:i] + cell[i + 1:]] += n
    rows = cube_analysis.cell_exceptions(spark, root).collect()
    fitted = [Counter(), Counter(), Counter()]
    for r in rows:
        cell = (r.city, r.type, r.beds)
        assert r.sales == counts[cell] and r.expected >= 0
        assert r.surprise is None if r.expected == 0 else abs(r.surprise - (r.sales - r.expected) / r.expected ** 0.5) < 1e-9
        for i in range(3):
            fitted[i][cell[:i] + cell[i + 1:]] += r.expected
    every = {(c, t, b) for c, t in pairs[2] for b in {b for _, b in pairs[0]} if (c, b) in pairs[1] and (t, b) in pairs[0]}
    assert {(r.city, r.type, r.beds) for r in rows} == every and len(rows) == len(every)
    assert all(abs(fitted[i][pair] - n) <= 0.1 for i in range(3) for pair, n in pairs[i].items())
