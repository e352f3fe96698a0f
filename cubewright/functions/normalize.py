"""Normalized dimension values, so case, spacing and Unicode form do not split cells.

Normalization runs in an Arrow-batched pandas UDF because Spark has no Unicode
normal-form function.  Callers apply it to distinct values (after aggregation),
never to every row of a large table.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from cubewright.session import pickle_by_value

# Canonical spellings of the property types; matched case-insensitively.
PROPERTY_TYPES = ["Residential", "Condo", "Multi-Family", "Townhouse"]


def _normalize_one(value):
    if value is None:
        return None
    text = " ".join(unicodedata.normalize("NFC", value).split()).upper()
    return text or None


pickle_by_value(__name__)


@pandas_udf(StringType())
def normalize_text(values: pd.Series) -> pd.Series:
    """NFC, trim, collapse inner white space to one space, upper-case; empty becomes null."""
    return values.map(_normalize_one, na_action="ignore").astype(object).where(values.notna(), None)


def normalize_city(col: Column) -> Column:
    return normalize_text(col)


def normalize_type(col: Column) -> Column:
    """Normalized text, then mapped to a canonical property type when it matches one."""
    upper = normalize_text(col)
    mapping = F.create_map(*[x for t in PROPERTY_TYPES for x in (F.lit(t.upper()), F.lit(t))])
    return F.coalesce(mapping[upper], upper)
