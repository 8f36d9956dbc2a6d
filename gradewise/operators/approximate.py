"""Approximate statistics from mergeable sketches (quantile summaries and HyperLogLog++).

Each sketch is built per task and merged, so a group of any size costs one partial
aggregate.  ``QUANTILE_ACCURACY`` bounds the rank error of a quantile by ``n / accuracy``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILE_ACCURACY = 10_000
DISTINCT_RSD = 0.01


def group_quantiles(df: DataFrame, keys: Sequence[str], measure: str, probs: Sequence[float],
                    names: Sequence[str], accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count of non-null values and approximate quantiles per group (null when no values)."""
    m = F.col(f"`{measure}`")
    q = F.percentile_approx(m, list(probs), accuracy)
    res = df.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(F.count(m).alias("n_values"), q.alias("__q"))
    return res.select(*[F.col(f"`{k}`") for k in keys], "n_values",
                      *[F.get(F.col("__q"), i).alias(n) for i, n in enumerate(names)])


def approx_distinct_counts(df: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct non-null values per column, in one aggregate of sketches."""
    row = df.agg(*[F.approx_count_distinct(F.col(f"`{c}`"), rsd).alias(f"__d{i}") for i, c in enumerate(df.columns)])
    return row.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"__d{i}").alias("approx_distinct"))
                                         for i, c in enumerate(df.columns)])))
