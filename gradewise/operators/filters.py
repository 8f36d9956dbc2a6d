"""Row filters: threshold bounds, exact equality, and comparison with a column's mean."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewise.functions.thresholds import Threshold, parse_thresholds, thresholds_predicate


def threshold_filter(df: DataFrame, thresholds: Iterable[str | Threshold]) -> DataFrame:
    """Keep rows satisfying every inclusive bound; nulls fail, NaN passes minimums only.

    Bounds become plain comparisons, so Catalyst pushes them into the Parquet scan.
    """
    bounds = parse_thresholds(list(thresholds), df.schema)
    return df.where(thresholds_predicate(bounds))


def filter_equal(df: DataFrame, column: str, value) -> DataFrame:
    """Keep rows whose column equals ``value`` exactly."""
    return df.where(F.col(f"`{column}`") == F.lit(value))


def _mean_scalar(df: DataFrame, column: str):
    return df.agg(F.avg(F.col(f"`{column}`"))).scalar()


def filter_above_mean(df: DataFrame, column: str) -> DataFrame:
    """Rows strictly above the column's mean (an uncorrelated scalar subquery, run once)."""
    return df.where(F.col(f"`{column}`") > _mean_scalar(df, column))


def filter_below_mean(df: DataFrame, column: str) -> DataFrame:
    """Rows strictly below the column's mean."""
    return df.where(F.col(f"`{column}`") < _mean_scalar(df, column))


def fill_nulls(df: DataFrame, value, subset: Sequence[str]) -> DataFrame:
    return df.fillna(value, subset=list(subset))
