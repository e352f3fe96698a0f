"""Slice and dice: turn a condition into a boolean Column that Catalyst pushes to the scan.

A condition is one of

* ``None``, ``""`` or ``{}``: keep every row;
* a ``Column`` or a Spark SQL expression string;
* a document-store query, as a dict or its JSON text, e.g.
  ``{"color": "blue", "features.Area": {"$lt": 100}}``.  Each key is a column or
  dotted path; a literal means equality; an operator object means comparison
  (``$eq $ne $lt $lte $gt $gte $in $nin $exists $regex``); ``$and``, ``$or``
  and ``$nor`` combine sub-queries and ``$not`` negates an operator object.
  All keys must hold.

Comparisons follow SQL three-valued logic: a null field fails the condition.
"""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StructType

from cubewright.spec import SpecError, field_type

Condition = Any


def path_column(schema: StructType, path: str) -> Column:
    """Column for a top-level name or a dotted nested path; raise if absent."""
    if field_type(schema, path) is None:
        raise SpecError(f"field {path!r} is not in the schema")
    if path in schema.fieldNames():
        return F.col(f"`{path}`")
    parts = path.split(".")
    col = F.col(f"`{parts[0]}`")
    for p in parts[1:]:
        col = col.getField(p)
    return col


def _compare(col: Column, op: str, value: Any) -> Column:
    if op == "$eq":
        return col == F.lit(value)
    if op == "$ne":
        return col != F.lit(value)
    if op == "$lt":
        return col < F.lit(value)
    if op == "$lte":
        return col <= F.lit(value)
    if op == "$gt":
        return col > F.lit(value)
    if op == "$gte":
        return col >= F.lit(value)
    if op == "$in":
        return col.isin(list(value))
    if op == "$nin":
        return ~col.isin(list(value))
    if op == "$exists":
        return col.isNotNull() if value else col.isNull()
    if op == "$regex":
        return col.rlike(value)
    raise SpecError(f"unknown query operator {op!r}")


def _field_condition(schema: StructType, path: str, test: Any) -> Column:
    col = path_column(schema, path)
    if isinstance(test, dict) and test and all(k.startswith("$") for k in test):
        parts = []
        for op, value in test.items():
            if op == "$not":
                parts.append(~_field_condition(schema, path, value))
            else:
                parts.append(_compare(col, op, value))
        return _all(parts)
    return col == F.lit(test)


def _all(parts: list[Column]) -> Column:
    if not parts:
        return F.lit(True)
    out = parts[0]
    for p in parts[1:]:
        out = out & p
    return out


def _any(parts: list[Column]) -> Column:
    out = parts[0]
    for p in parts[1:]:
        out = out | p
    return out


def query_condition(schema: StructType, query: dict) -> Column:
    """Column for a document-store query dict (see module docstring)."""
    parts = []
    for key, test in query.items():
        if key == "$and":
            parts.append(_all([query_condition(schema, q) for q in test]))
        elif key == "$or":
            parts.append(_any([query_condition(schema, q) for q in test]))
        elif key == "$nor":
            parts.append(~_any([query_condition(schema, q) for q in test]))
        else:
            parts.append(_field_condition(schema, key, test))
    return _all(parts)


def condition_column(schema: StructType, condition: Condition) -> Column:
    """Turn any supported condition form into a boolean Column."""
    if condition is None:
        return F.lit(True)
    if isinstance(condition, Column):
        return condition
    if isinstance(condition, str):
        text = condition.strip()
        if not text:
            return F.lit(True)
        if text.startswith("{"):
            return query_condition(schema, json.loads(text))
        return F.expr(text)
    if isinstance(condition, dict):
        return query_condition(schema, condition)
    raise TypeError(f"unsupported condition type {type(condition).__name__}")


def where(df: DataFrame, condition: Condition) -> DataFrame:
    """Keep the rows for which the condition is true (null counts as false)."""
    if condition is None or (isinstance(condition, (dict, str)) and not condition):
        return df
    return df.where(condition_column(df.schema, condition))


def filter_equals(df: DataFrame, path: str, value: Any) -> DataFrame:
    """Slice: rows whose field equals a literal."""
    return df.where(path_column(df.schema, path) == F.lit(value))


def filter_range(df: DataFrame, path: str, low=None, high=None, low_inclusive=True,
                 high_inclusive=True) -> DataFrame:
    """Rows whose field lies within the given bounds (null fails)."""
    col = path_column(df.schema, path)
    cond = col.isNotNull()
    if low is not None:
        cond = cond & ((col >= low) if low_inclusive else (col > low))
    if high is not None:
        cond = cond & ((col <= high) if high_inclusive else (col < high))
    return df.where(cond)
