"""Conditions read as a document store reads them: every test is true or false, never unknown.

A condition is the JSON text of an object such as
``{"tags": "marked", "h": {"$gte": 3}}``; all its keys must hold.  A literal
means equality, and on a list it holds when some element is equal.  ``null``
equals a null field, also below a null struct.  ``$ne``, ``$nin``, ``$not`` and
``$nor`` hold exactly when their opposites do not, so null passes them, while a
range test fails on null.  Values of another kind than the field are never equal.

``$regex`` (with ``$options`` of ``i``, ``m``, ``s`` and ``x``) finds a pattern
anywhere in a text.  On a list, each test holds when some element meets it;
``$elemMatch`` asks for one element that meets them all, ``$all`` for every value
given, and ``$size`` for the number of elements.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import reduce
from typing import Any

from pyspark.sql import Column, functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, NumericType, StringType, StructType

from cubewright.operators.filters import path_column
from cubewright.spec import SpecError, field_type

RANGES = {"$lt": Column.__lt__, "$lte": Column.__le__, "$gt": Column.__gt__, "$gte": Column.__ge__}
COMBINED = ("$and", "$or", "$nor")


def _all(parts: list[Column]) -> Column:
    return reduce(Column.__and__, parts, F.lit(True))


def _any(parts: list[Column]) -> Column:
    return reduce(Column.__or__, parts, F.lit(False))


def _same_kind(dtype: DataType, value: Any) -> bool:
    if isinstance(value, bool) or isinstance(dtype, BooleanType):
        return isinstance(value, bool) and isinstance(dtype, BooleanType)
    if isinstance(value, (int, float)):
        return isinstance(dtype, NumericType)
    return isinstance(value, str) and isinstance(dtype, StringType)


def _holds(col: Column, dtype: DataType, value: Any, test: Callable[[Column, Column], Column]) -> Column:
    """Whether ``test`` holds for the field, or for some element of a list."""
    if isinstance(dtype, ArrayType):
        return F.coalesce(F.exists(col, lambda x: _holds(x, dtype.elementType, value, test)), F.lit(False))
    if not _same_kind(dtype, value):
        return F.lit(False)
    return F.coalesce(test(col, F.lit(value)), F.lit(False))


def _equals(col: Column, dtype: DataType, value: Any) -> Column:
    if value is None:
        inside = F.exists(col, lambda x: x.isNull()) if isinstance(dtype, ArrayType) else F.lit(False)
        return col.isNull() | F.coalesce(inside, F.lit(False))
    if isinstance(value, (dict, list)):
        raise SpecError(f"a field cannot be compared with {json.dumps(value)}")
    return _holds(col, dtype, value, Column.__eq__)


def _matches(col: Column, dtype: DataType, test: dict) -> Column:
    pattern, options = test["$regex"], test.get("$options", "")
    if not isinstance(pattern, str) or not isinstance(options, str) or set(options) - set("imsx"):
        raise SpecError("$regex needs a pattern, and $options any of i, m, s and x")
    try:
        re.compile(pattern)
    except re.error as problem:
        raise SpecError(f"{pattern!r} is not a pattern: {problem}") from problem
    flags = f"(?{''.join(sorted(set(options)))})" if options else ""
    return _holds(col, dtype, flags + pattern, F.rlike)


def _one_element(col: Column, dtype: DataType, test: Any) -> Column:
    if not isinstance(test, dict) or not test:
        raise SpecError("$elemMatch needs the tests that one element must meet")
    if not isinstance(dtype, ArrayType):
        return F.lit(False)
    inner = dtype.elementType
    if any(op.startswith("$") for op in test):
        return F.coalesce(F.exists(col, lambda x: _field(x, inner, test)), F.lit(False))
    if not isinstance(inner, StructType) or set(test) - set(inner.names):
        raise SpecError(f"the elements have no fields {sorted(test)}")
    return F.coalesce(F.exists(col, lambda x: _all([_field(x[k], inner[k].dataType, t) for k, t in test.items()])), F.lit(False))


def _field(col: Column, dtype: DataType, test: Any) -> Column:
    if not isinstance(test, dict):
        return _equals(col, dtype, test)
    if not test:
        raise SpecError("a test of a field is empty")
    parts = []
    for op, value in test.items():
        if op in ("$in", "$nin") and not isinstance(value, list):
            raise SpecError(f"{op} needs a list of values")
        if op in ("$eq", "$ne"):
            found = _equals(col, dtype, value)
        elif op in ("$in", "$nin"):
            found = _any([_equals(col, dtype, v) for v in value])
        elif op in RANGES:
            if value is None or isinstance(value, (dict, list)):
                raise SpecError(f"{op} needs a single value")
            found = _holds(col, dtype, value, RANGES[op])
        elif op == "$not" and isinstance(value, dict):
            found = _field(col, dtype, value)
        elif op == "$exists" and isinstance(value, bool):
            found = col.isNotNull() if value else col.isNull()
        elif op == "$regex":
            found = _matches(col, dtype, test)
        elif op == "$options" and "$regex" in test:
            continue
        elif op == "$all" and isinstance(value, list):
            found = _all([_equals(col, dtype, v) for v in value]) if value else F.lit(False)
        elif op == "$size" and isinstance(value, int) and not isinstance(value, bool) and value >= 0:
            found = F.coalesce(F.size(col) == value, F.lit(False)) if isinstance(dtype, ArrayType) else F.lit(False)
        elif op == "$elemMatch":
            found = _one_element(col, dtype, value)
        else:
            raise SpecError(f"unknown test {op!r}")
        parts.append(~found if op in ("$ne", "$nin", "$not") else found)
    return _all(parts)


def _query(schema: StructType, query: Any) -> Column:
    if not isinstance(query, dict):
        raise SpecError("a condition must be an object")
    parts = []
    for key, test in query.items():
        if key in COMBINED:
            if not isinstance(test, list) or not test:
                raise SpecError(f"{key} needs a list of conditions")
            parts_of = [_query(schema, q) for q in test]
            parts.append({"$and": _all, "$or": _any, "$nor": lambda p: ~_any(p)}[key](parts_of))
        else:
            parts.append(_field(path_column(schema, key), field_type(schema, key), test))
    return _all(parts)


def document_condition(schema: StructType, text: str | None) -> Column:
    """Boolean column for a condition's text; null and empty text keep every row."""
    if text is None or not text.strip():
        return F.lit(True)
    try:
        query = json.loads(text)
    except json.JSONDecodeError as problem:
        raise SpecError(f"the condition is not valid JSON: {problem}") from problem
    return _query(schema, query)
