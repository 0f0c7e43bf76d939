"""Reusable DataFrame operators: lookups, skew-safe joins, top-k, running maxima, sketches."""
