"""Reading facts as numbers: doubles from numbers or numeric text, strict 32-bit integers."""

from __future__ import annotations

from pyspark.sql import Column, functions as F
from pyspark.sql.types import DataType, NumericType, StringType

# A decimal number as text: optional sign, digits, optional fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# A decimal integer as text: optional minus, then digits only.
INTEGER_TEXT = r"^-?[0-9]+\z"


def parse_decimal_text(text: Column) -> Column:
    """Double value of decimal-number text, null for anything else."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def fact_as_double(col: Column, dtype: DataType | None = None) -> tuple[Column, Column]:
    """``(value, ok)`` for a fact: numbers and numeric text read as double, null as 0.0.

    Text that is not a decimal number gives a null value and ``ok`` false.
    """
    if dtype is None or isinstance(dtype, StringType):
        parsed = parse_decimal_text(col)
        value = F.when(col.isNull(), F.lit(0.0)).otherwise(parsed)
        return value, value.isNotNull()
    if isinstance(dtype, NumericType):
        return F.coalesce(col.cast("double"), F.lit(0.0)), F.lit(True)
    raise TypeError(f"a fact of type {dtype.simpleString()} cannot be read as a number")


def is_integral(dtype: DataType) -> bool:
    return dtype.typeName() in ("byte", "short", "integer", "long")


def fact_sum_term(col: Column, dtype: DataType) -> Column:
    """Term to sum for a fact, null counting 0.

    Integral facts stay 64-bit integers, others are doubles.  Text that is not a
    decimal number fails the job: leaving it out would give a wrong sum.
    """
    if is_integral(dtype):
        return F.coalesce(col.cast("long"), F.lit(0))
    value, ok = fact_as_double(col, dtype)
    if isinstance(dtype, NumericType):
        return value
    problem = F.raise_error(F.concat(F.lit("the fact is not a number: "), col)).cast("double")
    return F.when(ok, value).otherwise(problem)


def int_text(text: Column) -> Column:
    """32-bit integer value of text, without rounding; null when not an integer in range."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def fact_as_int(col: Column, dtype: DataType | None = None) -> Column:
    """A fact as a 32-bit integer: integral types cast exactly, integer text parsed.

    Fractional values are never rounded: a double fact is rejected up front.
    """
    if dtype is None or isinstance(dtype, StringType):
        return int_text(col)
    if dtype.typeName() in ("byte", "short", "integer"):
        return col.cast("int")
    if dtype.typeName() == "long":
        return col.try_cast("int")
    raise TypeError(f"a fact of type {dtype.simpleString()} is not an integer")
