"""DataFrame operators: conditions, cuboid aggregation, lattices and exact quantiles."""
