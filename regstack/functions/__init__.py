"""Column expressions shared by the operators."""

from regstack.functions.core import (
    FAMILIES,
    canonical_params_text,
    family_of,
    finite,
    metric_value,
    to_double,
    uniform_hash,
)

__all__ = [
    "FAMILIES",
    "canonical_params_text",
    "family_of",
    "finite",
    "metric_value",
    "to_double",
    "uniform_hash",
]
