"""Nearest comparables and the monthly price index, against brute force."""

import os

import numpy as np
import pytest

from cubewright.plans import comparables, price_index
from cubewright.plans.reference_sql import SALE_DAY, SALES
from frames import duck


def check_comparables(found, sales):
    """``sales``: id, type, latitude, longitude, price."""
    answers = {}
    for r in found:
        answers.setdefault(r.sale_id, {})[r["rank"]] = r
    ids, price = np.array([s[0] for s in sales]), {s[0]: s[4] for s in sales}
    kind = np.array([s[1] for s in sales], object)
    lat, lon = (np.array([s[i] for s in sales], float) for i in (2, 3))
    place = {i: n for n, i in enumerate(ids)}
    for n, own in enumerate(ids):
        same = np.flatnonzero((kind == kind[n]) & (ids != own))
        away = np.sort(comparables.distance(lat[n], lon[n], lat[same], lon[same]))[:5]
        rows = [answers.get(own, {})[k] for k in range(1, len(away) + 1)]
        assert len(answers.get(own, {})) == len(away) == len({r.comparable_id for r in rows})
        assert np.allclose([r.distance_km for r in rows], away, rtol=1e-9, atol=1e-6)
        for r in rows:
            other = place[r.comparable_id]
            assert other != n and kind[other] == kind[n] and r.comparable_price == price[r.comparable_id]
            assert abs(comparables.distance(lat[n], lon[n], lat[other], lon[other]) - r.distance_km) < 1e-6


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_comparable_sales(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    sales = duck(root).execute(f"SELECT sale_id, type, latitude, longitude, price FROM {SALES} "
                               "WHERE type IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)").fetchall()
    check_comparables(comparables.comparable_sales(spark, root).collect(), sales)


def test_comparables_at_odd_places(spark):
    """Made-up sales: many at one place, some beyond the date line and at a pole, and a type with three sales."""
    draw = np.random.default_rng(6)
    places = [(10.0, 20.0)] * 60 + [(10.0001, 20.0)] * 3 + [(60.0, 179.9), (60.0, -179.9), (60.1, 179.95), (89.9, 0.0), (89.9, 180.0), (-90.0, 5.0)]
    places += [(float(a), float(b)) for a, b in draw.normal([40, -100], [1, 1], (150, 2))]
    sales = [(i, "a", lat, lon, i) for i, (lat, lon) in enumerate(places)] + [(1000 + i, "b", 1.0 * i, 0.5, None) for i in range(3)]
    rows = spark.createDataFrame(sales + sales[:9], "sale_id long, type string, latitude double, longitude double, price int")
    check_comparables(comparables.comparable_sales_of(rows).collect(), sales)
    assert comparables.comparable_sales_of(rows.limit(0)).count() == 0


def test_comparables_across_blocks(spark):
    """Made-up sales: a dense city, isolated ones around the Earth, and ids at one place that share their last bits."""
    draw = np.random.default_rng(8)
    places = [*draw.normal([60, 179.95], 0.05, (1500, 2)), *zip(draw.uniform(-90, 90, 400), draw.uniform(-180, 180, 400)), *[(59.0, 178.0)] * 9]
    sales = [(4096 * i, "a", float(lat), float(lon) - 360 * bool(lon > 180), i) for i, (lat, lon) in enumerate(places)]
    rows = spark.createDataFrame(sales, "sale_id long, type string, latitude double, longitude double, price int")
    check_comparables(comparables.comparable_sales_of(rows).collect(), sales)


def test_blocks_stay_small_in_a_dense_city():
    draw = np.random.default_rng(9)
    lat, lon = np.concatenate([draw.normal(40, 0.001, (2, 5000)), draw.uniform(-60, 60, (2, 100))], axis=1)
    blocks = comparables._blocks(np.arange(5100), lat, lon)
    assert max(map(len, blocks)) <= comparables.BLOCK and sorted(np.concatenate(blocks)) == list(range(5100))


def expected_index(rows):
    """Least squares with a column for every month, city and type; ``rows``: month, city, type, price, area."""
    columns = [sorted({r[i] for r in rows}, key=str) for i in range(3)]
    design = np.zeros((len(rows), sum(map(len, columns)) + 1))
    for n, r in enumerate(rows):
        at = 0
        for i in range(3):
            design[n, at + columns[i].index(r[i])] = 1
            at += len(columns[i])
        design[n, -1] = np.log(r[4])
    solution = np.linalg.lstsq(design, np.log([float(r[3]) for r in rows]), rcond=None)[0]
    free = np.eye(design.shape[1]) - np.linalg.pinv(design) @ design
    return {m: 100 * np.exp(solution[i] - solution[0]) if np.abs(free[i] - free[0]).max() < 1e-6 else None for i, m in enumerate(columns[0])}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_monthly_price_index(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    rows = duck(root).execute(f"SELECT CAST(date_trunc('month', {SALE_DAY}) AS DATE), city, type, price, sq__ft FROM {SALES} "
                              f"WHERE price > 0 AND sq__ft > 0 AND {SALE_DAY} IS NOT NULL").fetchall()
    expected = expected_index(rows)
    found = {r.month: r for r in price_index.monthly_price_index(spark, root).collect()}
    assert set(found) == set(expected)
    for month, value in expected.items():
        assert found[month].sales == sum(r[0] == month for r in rows)
        assert found[month].price_index == (value if value is None else pytest.approx(value, rel=1e-6)), month


def test_months_without_a_link_have_no_index(spark):
    """Made-up sales: March shares neither city nor type with the others."""
    rows = [(i, f"2021-0{m}-05", c, t, p, 100 + 7 * i) for i, (m, c, t, p) in enumerate(
        [(1, "a", "x", 100), (1, "b", "x", 210), (2, "a", "x", 110), (2, "b", "x", 230), (3, "c", "y", 90), (3, "c", "y", 95)])]
    sales = spark.createDataFrame(rows, "sale_id long, sale_date string, city string, type string, price int, sq__ft int")
    found = {r.month.month: r.price_index for r in price_index.monthly_price_index_of(sales).collect()}
    assert found[1] == pytest.approx(100) and found[2] is not None and found[3] is None
    assert price_index.monthly_price_index_of(sales.limit(0)).count() == 0
