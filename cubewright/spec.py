"""Cube specs: which dimensions to group on, which fact to aggregate, and how.

A spec comes either from code (``CubeSpec(...)``) or from the XML layout

    <cubeproperties>
      <dimension><name>city</name><columnname>city</columnname></dimension>
      ...
      <fact>price</fact>
      <measure>sum</measure>
    </cubeproperties>

Spec rules: a repeated ``columnname`` collapses to one dimension at its first
position and the last ``name`` wins; only the first ``fact`` and the first
``measure`` count.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET
from dataclasses import dataclass
from itertools import count

from pyspark.sql.types import ArrayType, DataType, StructType

SUPPORTED_MEASURES = ("sum",)


class SpecError(ValueError):
    """A cube spec that cannot be run: malformed, incomplete or unknown fields."""


@dataclass(frozen=True)
class CubeSpec:
    """Dimensions as ordered ``(path, name)`` pairs, one fact and a measure."""

    dimensions: tuple[tuple[str, str], ...]
    fact: str
    measure: str = "sum"

    @staticmethod
    def of(dimensions, fact: str, measure: str = "sum") -> "CubeSpec":
        """Build a spec from paths or ``(path, name)`` pairs."""
        dims = []
        for d in dimensions:
            if isinstance(d, str):
                dims.append((d, d))
            else:
                dims.append((d[0], d[1]))
        return CubeSpec(tuple(dims), fact, measure)

    @property
    def paths(self) -> list[str]:
        return [p for p, _ in self.dimensions]

    @property
    def names(self) -> list[str]:
        return [n for _, n in self.dimensions]

    @property
    def columns(self) -> dict[str, str]:
        """Result column of each distinct path: its display name, numbered where a name recurs."""
        found: dict[str, str] = {}
        for path, name in self.dimensions:
            if path not in found:
                free = (name if n == 1 else f"{name}_{n}" for n in count(1))
                found[path] = next(c for c in free if c not in found.values())
        return found

    def check_measure(self) -> None:
        if self.measure not in SUPPORTED_MEASURES:
            raise SpecError(f"measure {self.measure!r} is not supported (only 'sum')")

    def check_schema(self, schema: StructType) -> None:
        """Raise when a dimension or the fact is not a field of ``schema``."""
        self.check_measure()
        for path in self.paths + [self.fact]:
            if field_type(schema, path) is None:
                raise SpecError(f"field {path!r} is not in the source schema")


def parse_spec_fields(xml_text: str | None) -> dict:
    """Parse spec XML into plain fields, applying the spec rules.

    Returns a dict with ``well_formed``, ``dim_columns``, ``dim_names``,
    ``fact``, ``measure`` and ``problem`` (a reason when not well formed).
    """
    out = {"well_formed": False, "dim_columns": None, "dim_names": None,
           "fact": None, "measure": None, "problem": None}
    if xml_text is None:
        out["problem"] = "spec XML is null"
        return out
    try:
        root = ET.fromstring(xml_text)
    except ET.ParseError as exc:
        out["problem"] = f"spec XML is not well formed: {exc}"
        return out
    order: list[str] = []
    names: dict[str, str] = {}
    for dim in root.iter("dimension"):
        col = (dim.findtext("columnname") or "").strip()
        name = (dim.findtext("name") or "").strip()
        if not col:
            continue
        if col not in names:
            order.append(col)
        names[col] = name or col
    facts = [e.text.strip() for e in root.iter("fact") if e.text and e.text.strip()]
    measures = [e.text.strip() for e in root.iter("measure") if e.text and e.text.strip()]
    out.update(well_formed=True, dim_columns=order, dim_names=[names[c] for c in order],
               fact=facts[0] if facts else None, measure=measures[0] if measures else None)
    return out


def parse_spec_xml(xml_text: str) -> CubeSpec:
    """Parse one spec document; raise :class:`SpecError` when it cannot run."""
    f = parse_spec_fields(xml_text)
    if not f["well_formed"]:
        raise SpecError(f["problem"])
    if f["fact"] is None:
        raise SpecError("spec has no fact")
    if f["measure"] is None:
        raise SpecError("spec has no measure")
    spec = CubeSpec(tuple(zip(f["dim_columns"], f["dim_names"])), f["fact"], f["measure"])
    spec.check_measure()
    return spec


def field_type(schema: StructType, path: str) -> DataType | None:
    """Type of a dotted path in ``schema``, or None when it does not exist.

    A top-level field whose name itself contains a dot wins over the nested
    reading, as Spark's backtick quoting allows.
    """
    names = {f.name: f.dataType for f in schema.fields}
    if path in names:
        return names[path]
    current: DataType = schema
    for part in path.split("."):
        if isinstance(current, ArrayType):
            current = current.elementType
        if not isinstance(current, StructType):
            return None
        match = [f for f in current.fields if f.name == part]
        if not match:
            return None
        current = match[0].dataType
    return current


def schema_paths(schema: StructType, prefix: str = "") -> list[str]:
    """Every field path of a schema: top-level names and dotted nested paths."""
    out = []
    for f in schema.fields:
        path = prefix + f.name
        out.append(path)
        if isinstance(f.dataType, StructType):
            out.extend(schema_paths(f.dataType, path + "."))
    return out
