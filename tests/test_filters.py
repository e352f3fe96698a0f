"""The condition forms: document-store queries, SQL text, Columns; nulls fail."""

import pytest
from pyspark.sql import functions as F

from cubewright.operators.filters import where
from cubewright.spec import SpecError

ROWS = [(1, "blue", 40, ["marked"]), (2, "red", 120, []), (3, None, 75, None), (4, "Blue", None, ["x"]),
        (5, "green", 100, ["marked", "x"])]
SCHEMA = "id int, color string, area int, tags array<string>"


def ids(spark, condition):
    if callable(condition):
        condition = condition()
    df = spark.createDataFrame(ROWS, SCHEMA)
    return sorted(r["id"] for r in where(df, condition).collect())


@pytest.mark.parametrize("condition,expected", [
    (None, [1, 2, 3, 4, 5]),
    ({}, [1, 2, 3, 4, 5]),
    ("", [1, 2, 3, 4, 5]),
    ({"color": "blue"}, [1]),
    ({"color": {"$ne": "blue"}}, [2, 4, 5]),
    ({"color": {"$in": ["red", "green"]}}, [2, 5]),
    ({"color": {"$nin": ["red", "green"]}}, [1, 4]),
    ({"area": {"$gte": 75, "$lt": 120}}, [3, 5]),
    ({"area": {"$not": {"$gt": 80}}}, [1, 3]),
    ({"color": {"$exists": False}}, [3]),
    ({"color": {"$regex": "^[Bb]"}}, [1, 4]),
    ({"$or": [{"color": "red"}, {"area": {"$lt": 50}}]}, [1, 2]),
    ({"$nor": [{"color": "red"}, {"area": {"$lt": 50}}]}, [5]),
    ('{"color": "blue", "area": {"$lt": 100}}', [1]),
    ("array_contains(tags, 'marked') AND NOT (area = 100)", [1]),
    (lambda: F.col("area") > 90, [2, 5]),
])
def test_condition_forms(spark, condition, expected):
    assert ids(spark, condition) == expected


def test_unknown_field_or_operator_is_rejected(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    with pytest.raises(SpecError):
        where(df, {"county": "x"})
    with pytest.raises(SpecError):
        where(df, {"area": {"$near": 3}})
