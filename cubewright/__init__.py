"""cubewright: build, store and audit OLAP cuboids with Spark DataFrames.

A cube spec names dimensions (flat or dotted nested paths), one fact and a
measure.  The library projects, filters and aggregates a table into cells,
renders cell labels, writes cells to a document store or delimited text, and
audits totals -- all as DataFrame plans that Catalyst optimizes.
"""

from cubewright.spec import CubeSpec, parse_spec_xml

__all__ = ["CubeSpec", "parse_spec_xml"]
