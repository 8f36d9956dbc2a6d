"""The nearest known value before and after each row of an ordered group.

Window functions keep a group in one task, which one group with a large share of all rows would
overload.  Here rows are range-partitioned on (key, order) first, so that such a group spans many ranges of
similar size.  Windows look inside a range; what lies beyond it comes from a summary of the groups that several
ranges share.  Ranges are in order, so no more than one group crosses from a range to the next, and the summary
holds at most two rows for each range, whatever the size of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradewise.session import checkpoint_root


def known_around(df: DataFrame, key: str, order: Sequence[str], before: Sequence[str] = (),
                 after: Sequence[str] = (), place: str | None = None) -> DataFrame:
    """``df`` with, for each column of ``before``, ``<column>_before``: its nearest non-null value in earlier rows of the group.

    ``<column>_after`` does the same for later rows, and ``place`` names a column counting the group's rows from 1.  ``order``
    must tell all rows of a group apart and hold no nulls.  A null key is a group like any other.  The range-partitioned rows are written
    once to the shared checkpoint folder.
    """
    checkpoint_root(df.sparkSession)
    # Ranges are numbered in the order of key and ``order``.
    rows = df.repartitionByRange(key, *order).withColumn("__range", F.spark_partition_id()).checkpoint()
    position = F.struct(*order)

    def earlier(window: Window, c: str | Column) -> Column:
        return F.last(c, ignorenulls=True).over(window.rowsBetween(Window.unboundedPreceding, -1))

    def first_to_last(*by: str, backwards: bool = False) -> Window:
        names = order if by[-1] == "__range" else ["__range"]
        return Window.partitionBy(*by).orderBy(*[F.desc(c) if backwards else F.asc(c) for c in names])

    # Of each group and range: its rows, and the last and first known values.
    held = rows.groupBy(key, "__range").agg(
        F.count(F.lit(1)).alias("__rows"),
        *(F.max_by(c, F.when(F.col(c).isNotNull(), position)).alias(f"__last_{c}") for c in before),
        *(F.min_by(c, F.when(F.col(c).isNotNull(), position)).alias(f"__first_{c}") for c in after))
    shared = held.withColumn("__ranges", F.count(F.lit(1)).over(Window.partitionBy(key))).where(F.col("__ranges") > 1)
    ahead, behind = first_to_last(key), first_to_last(key, backwards=True)
    carried = shared.select(
        F.col(key).alias("__key"), F.col("__range").alias("__in"),
        F.sum("__rows").over(ahead.rowsBetween(Window.unboundedPreceding, -1)).alias("__offset"),
        *(earlier(ahead, f"__last_{c}").alias(f"__carried_{c}") for c in before),
        *(earlier(behind, f"__first_{c}").alias(f"__coming_{c}") for c in after))

    ahead, behind = first_to_last(key, "__range"), first_to_last(key, "__range", backwards=True)
    looked = rows.select("*", *(earlier(ahead, c).alias(f"{c}_before") for c in before), *(earlier(behind, c).alias(f"{c}_after") for c in after),
                         *([F.row_number().over(ahead).alias(place)] if place else []))
    joined = looked.join(F.broadcast(carried), F.col(key).eqNullSafe(F.col("__key")) & (F.col("__range") == F.col("__in")), "left")
    return joined.select(
        *df.columns, *(F.coalesce(f"{c}_before", f"__carried_{c}").alias(f"{c}_before") for c in before),
        *(F.coalesce(f"{c}_after", f"__coming_{c}").alias(f"{c}_after") for c in after),
        *([(F.col(place) + F.coalesce("__offset", F.lit(0))).cast("int").alias(place)] if place else []))
