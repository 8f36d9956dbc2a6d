"""Column-level helpers: percentages, 32-bit narrowing, array medians, attendance shares and null-safe keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percentage(part: str | Column, total: str | Column) -> Column:
    """``(part / total) * 100`` as an unrounded double, division first; null when total is 0."""
    return F.try_divide(col_of(part).cast("double"), col_of(total).cast("double")) * F.lit(100.0)


def to_float32(c: str | Column) -> Column:
    """Round a double to the nearest 32-bit float."""
    return col_of(c).cast(FloatType())


def array_median(values: str | Column) -> Column:
    """Exact median of a numeric array, ignoring nulls; null for an empty array.

    The middle element of the sorted array, or the mean of the two middle elements when the
    length is even.  Pure Spark expressions, so it stays inside generated code.
    """
    s = F.sort_array(F.array_compact(col_of(values)))
    n = F.size(s)
    lo = F.get(s, F.floor((n - 1) / 2).cast("int")).cast(DoubleType())
    hi = F.get(s, F.floor(n / 2).cast("int")).cast(DoubleType())
    return F.when(n > 0, F.when(lo == hi, lo).otherwise(lo + (hi - lo) * 0.5))


def is_missing(c: str | Column, data_type: str) -> Column:
    """Null, or NaN for floating columns."""
    column = col_of(c)
    if data_type in ("double", "float"):
        return column.isNull() | F.isnan(column)
    return column.isNull()


def null_safe_condition(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> Column:
    """AND of ``left[a] <=> right[b]`` for each pair; planned as an equi-join on the keys."""
    cond = F.lit(True)
    for a, b in pairs:
        cond = cond & left[a].eqNullSafe(right[b])
    return cond


def attendance_share(c: Column) -> Column:
    """Attendance as a share 0..1: percent-style values (above 1, up to 100) are divided by 100;
    NaN, negative and larger values are not a share (null)."""
    x = F.when(~F.isnan(c), c)
    return F.when((x >= 0) & (x <= 1), x).when((x > 1) & (x <= 100), x / 100)
