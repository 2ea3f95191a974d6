"""Column expressions used by the operators.

All of them are built-in Spark expressions, so they run inside
whole-stage code generation without a trip through Python.
"""

from aviary.functions.columns import (
    date_parts,
    in_box,
    is_present,
    round_expectation,
    slug,
    square_file_name,
    square_key,
    square_from_file_name,
)

__all__ = [
    "date_parts",
    "in_box",
    "is_present",
    "round_expectation",
    "slug",
    "square_file_name",
    "square_key",
    "square_from_file_name",
]
