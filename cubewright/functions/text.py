"""Dimension values as text and the two cell-label styles.

Cells are grouped on typed columns; labels are only rendered for export, so a
separator inside a value never merges two cells.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType


def dimension_as_text(col: Column, dtype: DataType | None = None) -> Column:
    """Render a dimension value as text.

    Structs, arrays and maps become compact JSON (null fields left out, field
    names in schema order); scalars are cast to string.  Null stays null.
    """
    if isinstance(dtype, (StructType, ArrayType, MapType)):
        return F.to_json(col, {"ignoreNullFields": "true"})
    return col.cast("string")


def text_or_empty(col: Column, dtype: DataType | None = None) -> Column:
    """Dimension text with null rendered as the empty string."""
    return F.coalesce(dimension_as_text(col, dtype), F.lit(""))


def cell_key_dollar(cols: Sequence[Column], dtypes: Sequence[DataType | None] | None = None) -> Column:
    """Label each cell as ``v1$v2$...$``: every value followed by ``$``, null as empty."""
    dtypes = list(dtypes) if dtypes is not None else [None] * len(cols)
    if not cols:
        return F.lit("")
    parts = []
    for c, t in zip(cols, dtypes):
        parts += [text_or_empty(c, t), F.lit("$")]
    return F.concat(*parts)


def cell_key_dash(cols: Sequence[Column], dtypes: Sequence[DataType | None] | None = None) -> Column:
    """Label each cell as ``v1-v2``: values joined by ``-``, null as empty, no trailing separator."""
    dtypes = list(dtypes) if dtypes is not None else [None] * len(cols)
    if not cols:
        return F.lit("")
    return F.concat_ws("-", *[text_or_empty(c, t) for c, t in zip(cols, dtypes)])
