"""Column expressions shared by the jobs; all are built-in Spark functions."""
from quarry.functions.predicates import (
    is_missing,
    on_half_star_grid,
)
from quarry.functions.hashing import hash_bucket
from quarry.functions.text import char_length, normalised_label

__all__ = [
    "is_missing",
    "on_half_star_grid",
    "hash_bucket",
    "char_length",
    "normalised_label",
]
