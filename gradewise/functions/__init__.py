"""Column expressions shared by the operators."""

from gradewise.functions.columns import (
    array_median,
    is_missing,
    null_safe_condition,
    percentage,
    to_float32,
)
