"""Structured Streaming versions of the cuboid, parsing and staged-total jobs."""
