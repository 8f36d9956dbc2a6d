"""Comparisons of many numeric measures in one or two passes over the rows."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def correlations(df: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """Pearson correlation of every two measures over the rows where both are known, with the number of those rows.

    ``measures`` names double columns that are null where a value is missing.  The correlation is null with fewer than two rows or
    if a measure does not vary.

    Rows that know the same measures are summed up together, so that no pair has to look for missing values of its own.  A first pass
    finds the means of each such group and a second one sums products of distances from them; few small rows leave each task.
    """
    pairs = list(combinations(measures, 2))
    known = F.concat(*(F.when(F.col(m).isNull(), "0").otherwise("1") for m in measures))
    values = df.select(*(c.alias(m) for m, c in measures.items())).withColumn("__known", known)
    means = values.groupBy("__known").agg(*(F.avg(m).alias(f"__mean_{m}") for m in measures))
    off = {m: F.col(m) - F.col(f"__mean_{m}") for m in measures}
    groups = values.join(F.broadcast(means), "__known").groupBy("__known").agg(
        F.count("*").alias("n"),
        *(F.struct(F.min(m).alias("low"), F.max(m).alias("high"), F.avg(m).alias("mean"), F.sum(off[m] * off[m]).alias("squares")).alias(m) for m in measures),
        *(F.sum(off[a] * off[b]).alias(f"__pair_{i}") for i, (a, b) in enumerate(pairs)))
    parts = groups.select("n", F.inline(F.array(*(
        F.struct(F.lit(a).alias("measure_a"), F.lit(b).alias("measure_b"), F.col(a).alias("a"), F.col(b).alias("b"), F.col(f"__pair_{i}").alias("products"))
        for i, (a, b) in enumerate(pairs))))).where("a.mean IS NOT NULL AND b.mean IS NOT NULL")
    # Groups have different means: their distances from the pair's own means count for all their rows.
    pair = Window.partitionBy("measure_a", "measure_b")
    parts = parts.withColumns({f"off_{s}": F.col(f"{s}.mean") - F.sum(F.col("n") * F.col(f"{s}.mean")).over(pair) / F.sum("n").over(pair) for s in "ab"})
    spread = [F.sqrt(F.sum(F.col(f"{s}.squares") + F.col("n") * F.col(f"off_{s}") * F.col(f"off_{s}"))) for s in "ab"]
    varies = [F.max(f"{s}.high") > F.min(f"{s}.low") for s in "ab"]
    r = F.try_divide(F.sum(F.col("products") + F.col("n") * F.col("off_a") * F.col("off_b")), spread[0] * spread[1])
    r = F.greatest(F.least(r, F.lit(1.0)), F.lit(-1.0))
    found = parts.groupBy("measure_a", "measure_b").agg(F.sum("n").alias("n_rows"), F.when(varies[0] & varies[1], r).alias("correlation"))
    every = df.sparkSession.createDataFrame(pairs, "measure_a string, measure_b string")
    return every.join(found, ["measure_a", "measure_b"], "left").select(
        "measure_a", "measure_b", F.coalesce("n_rows", F.lit(0)).alias("n_rows"), "correlation")


def compare_sides(df: DataFrame, side: Column, measures: dict[str, Column], names: Sequence[str] = ("inside", "outside")) -> DataFrame:
    """Per measure: its known values and their mean among rows where ``side`` is true and where it is false, and the difference of the means.

    Rows whose ``side`` is null join neither.  Everything comes from one pass; means are null where there are no values.
    """
    a, b = names
    values = df.select(side.alias("__side"), *(c.alias(name) for name, c in measures.items()))
    on, off = F.col("__side"), ~F.col("__side")
    rows = values.agg(*(F.struct(F.lit(m).alias("measure"), F.count(F.when(on, F.col(m))).alias(f"n_{a}"), F.avg(F.when(on, F.col(m))).alias(f"avg_{a}"),
                                 F.count(F.when(off, F.col(m))).alias(f"n_{b}"), F.avg(F.when(off, F.col(m))).alias(f"avg_{b}")).alias(m) for m in measures))
    return rows.select(F.inline(F.array(*(F.col(m) for m in measures)))).withColumn("difference", F.col(f"avg_{a}") - F.col(f"avg_{b}"))
