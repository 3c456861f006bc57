"""Column expressions shared by the operators."""

from encore.functions.columns import (
    array_json,
    average_precision,
    cosine,
    damped_ratio,
    dot,
    invalid_reason,
    is_zero_vector,
    norm,
    unit_hash,
)

__all__ = [
    "array_json",
    "average_precision",
    "cosine",
    "damped_ratio",
    "dot",
    "invalid_reason",
    "is_zero_vector",
    "norm",
    "unit_hash",
]
