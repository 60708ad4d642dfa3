"""Reusable table operators: first-row-per-key dedupe, lookups,
star joins, top-k, and the data-quality checks."""

from tillroll.operators.relational import (
    first_per_key,
    lookup_left_join,
    star_join,
    top_k,
    top_k_per_group,
)

__all__ = [
    "first_per_key",
    "lookup_left_join",
    "star_join",
    "top_k",
    "top_k_per_group",
]
