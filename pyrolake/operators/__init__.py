"""DataFrame operators: normalization, spatial joins, clustering and sketches."""
