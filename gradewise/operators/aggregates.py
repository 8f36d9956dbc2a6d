"""Grouped statistics: moments, exact median, mode, frequencies, rates and mean splits.

Every operator takes a DataFrame, a run-time list of key columns and a measure, and returns
one row per group.  A null key value is its own group everywhere; joins between per-group
tables use null-safe equality.

Scale notes.  Built-in ``median`` and ``mode`` keep a whole group's values in one task's memory,
which fails when one key holds a large share of the rows.  Here every group, small or large, is
handled through one *value histogram* ``(keys, value) -> count``, built with map-side partial counts:

* it is range-partitioned on (keys, value) and stored, so a hot group spans many ranges of similar size;
* a small table of counts per (keys, range) says how many values lie before each range;
* a running count inside each range then gives every value its exact place in its group, from which
  medians and percent ranks follow.  Mean, variance, extremes and mode come from the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradewise.functions.columns import null_safe_condition, percentage
from gradewise.session import checkpoint_root


def keys_as(df: DataFrame, keys: Sequence[str], measure: str | None = None,
            extra: Sequence[str] = ()) -> tuple[DataFrame, list[str]]:
    """Project keys to internal names (a constant key when there are none), the measure to ``__v``,
    and any extra columns."""
    kc = [f"__k{i}" for i in range(len(keys))] or ["__k0"]
    cols = [F.col(f"`{k}`").alias(a) for k, a in zip(keys, kc)] or [F.lit(0).alias("__k0")]
    if measure is not None:
        value = F.col(f"`{measure}`")
        if df.schema[measure].dataType.typeName() in ("double", "float"):  # -0.0 and 0.0 are one value
            value = F.when(value == 0, F.lit(0.0).cast(df.schema[measure].dataType)).otherwise(value)
        cols.append(value.alias("__v"))
    return df.select(*cols, *extra), kc


def restore_keys(df: DataFrame, keys: Sequence[str], kc: Sequence[str]) -> DataFrame:
    if not keys:
        return df.drop(*kc)
    return df.withColumnsRenamed(dict(zip(kc, keys)))


def join_on_keys(left: DataFrame, right: DataFrame, kc: Sequence[str], how: str = "inner",
                  extra: Sequence[str] = ()) -> DataFrame:
    """Null-safe equi-join on the internal key columns (and extra columns), keeping left's keys."""
    names = list(kc) + list(extra)
    r = right.withColumnsRenamed({k: f"{k}__r" for k in names})
    cond = null_safe_condition(left, r, [(k, f"{k}__r") for k in names])
    return left.join(r, cond, how).drop(*[f"{k}__r" for k in names])


def value_histogram(df: DataFrame, keys: Sequence[str], measure: str) -> tuple[DataFrame, list[str]]:
    """``(keys, __v) -> __c`` with internal key names; null is counted like a value."""
    base, kc = keys_as(df, keys, measure)
    return base.groupBy(*kc, "__v").agg(F.count(F.lit(1)).alias("__c")), kc


def placed_values(hist: DataFrame, kc: Sequence[str]) -> DataFrame:
    """A value histogram with each value's place in its group.

    Adds ``__m`` (the count, 0 for null), ``__before`` (smaller values of the group), ``__n`` (all its
    values) and ``__mean``.  The range-partitioned histogram is written once to the shared checkpoint
    folder, which also fixes the ranges.
    """
    checkpoint_root(hist.sparkSession)
    weight = F.when(F.col("__v").isNotNull(), F.col("__c")).otherwise(F.lit(0))
    hist = (hist.withColumn("__m", weight).repartitionByRange(*kc, "__v")
            .withColumn("__range", F.spark_partition_id()).checkpoint())
    ranges = hist.groupBy(*kc, "__range").agg(F.sum("__m").alias("__held"), F.sum(F.col("__v").cast("double") * F.col("__m")).alias("__sum"))
    group = Window.partitionBy(*kc)
    earlier = group.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(*kc, "__range", F.coalesce(F.sum("__held").over(earlier), F.lit(0)).alias("__start"),
                           F.sum("__held").over(group).alias("__n"),
                           F.try_divide(F.sum("__sum").over(group), F.sum("__held").over(group)).alias("__mean"))
    smaller = Window.partitionBy(*kc, "__range").orderBy("__v").rowsBetween(Window.unboundedPreceding, -1)
    return (join_on_keys(hist, ranges, kc, extra=["__range"])
            .withColumn("__before", F.col("__start") + F.coalesce(F.sum("__m").over(smaller), F.lit(0)))
            .drop("__range", "__start"))


def histogram_stats(hist: DataFrame, kc: Sequence[str], measure: str, count_name: str = "n_rows") -> DataFrame:
    """Every statistic of ``group_stats`` per group of a value histogram ``(kc, __v, __c)``."""
    v, n, before = F.col("__v"), F.col("__n"), F.col("__before")

    def value_at(place: Column) -> Column:
        return F.max(F.when((before <= place) & (place < before + F.col("__m")), v.cast("double")))

    moved = v.cast("double") - F.col("__mean")
    best = F.min(F.when(v.isNotNull(), F.struct((-F.col("__m")).alias("c"), v.alias("v"))))
    groups = placed_values(hist, kc).groupBy(*kc).agg(
        F.sum("__c").alias(count_name), F.first("__mean").alias("__mean"),
        F.try_divide(F.sum(moved * moved * F.col("__m")), F.first("__n")).alias("__var"),
        F.max(v).alias(f"max_{measure}"), F.min(v).alias(f"min_{measure}"), best.alias("__best"),
        value_at(F.floor((n - 1) / 2)).alias("__low"), value_at(F.floor(n / 2)).alias("__high"))
    low, high, least = F.col("__low"), F.col("__high"), F.col(f"min_{measure}").cast("double")
    # A group of one repeated value has exactly that mean and no spread.
    same = (F.col(f"max_{measure}") == F.col(f"min_{measure}")) & ~F.isnan(least)
    var = F.when(same, F.lit(0.0)).otherwise(F.col("__var"))
    return groups.select(
        *kc, count_name, F.when(same, least).otherwise(F.col("__mean")).alias(f"avg_{measure}"), F.sqrt(var).alias(f"std_{measure}"),
        var.alias(f"var_{measure}"), f"max_{measure}", f"min_{measure}",
        F.when(low == high, low).otherwise(low + (high - low) * 0.5).alias(f"median_{measure}"), F.col("__best.v").alias(f"mode_{measure}"))


def group_median(df: DataFrame, keys: Sequence[str], measure: str, out: str | None = None) -> DataFrame:
    """Exact median of the non-null measure per group (mean of the middle two when even).

    Every group of ``df`` appears; the median is null for a group without values.
    """
    hist, kc = value_histogram(df, keys, measure)
    stats = histogram_stats(hist, kc, measure)
    return restore_keys(stats.select(*kc, F.col(f"median_{measure}").alias(out or f"median_{measure}")), keys, kc)


def group_mode(df: DataFrame, keys: Sequence[str], measure: str, out: str | None = None,
               count_nulls: bool = False) -> DataFrame:
    """Most frequent value per group, the smallest on ties; null when none.

    Nulls are left out, or with ``count_nulls`` count as a value that comes first on ties.

    Every group of ``df`` appears, including groups whose measure is always null.
    """
    base, kc = keys_as(df, keys, measure)
    counts = base.groupBy(*kc, "__v").agg(F.count(F.lit(1)).alias("__c"))
    best = F.min(F.when(F.lit(count_nulls) | F.col("__v").isNotNull(),
                        F.struct((-F.col("__c")).alias("c"), F.col("__v").alias("v"))))
    res = counts.groupBy(*kc).agg(best.alias("__best")).select(*kc, F.col("__best.v").alias(out or f"mode_{measure}"))
    return restore_keys(res, keys, kc)


def group_all_modes(df: DataFrame, keys: Sequence[str], measure: str, out: str | None = None,
                    count_name: str = "mode_count", count_nulls: bool = False) -> DataFrame:
    """Every value tied for the highest count in its group, with that count; null counts as a value
    only with ``count_nulls``."""
    base, kc = keys_as(df, keys, measure)
    hist = base.where(F.lit(count_nulls) | F.col("__v").isNotNull()).groupBy(*kc, "__v").agg(F.count(F.lit(1)).alias("__c"))
    top = hist.groupBy(*kc).agg(F.max("__c").alias("__c"))
    res = join_on_keys(hist, top, kc, extra=["__c"])
    res = res.select(*kc, F.col("__v").alias(out or f"mode_{measure}"), F.col("__c").cast("long").alias(count_name))
    return restore_keys(res, keys, kc)


def value_frequencies(df: DataFrame, keys: Sequence[str], measure: str, count_name: str = "n_rows") -> DataFrame:
    """Rows per (keys, value) pair present; null is a value of every column."""
    return df.groupBy(*[F.col(f"`{c}`") for c in [*keys, measure]]).agg(F.count(F.lit(1)).alias(count_name))


def frequency_rank(df: DataFrame, keys: Sequence[str], measure: str, count_name: str = "n_rows",
                   rank_name: str = "freq_rank") -> DataFrame:
    """Positions 1, 2, ... of each non-null value in its group by descending count, smaller first on ties."""
    freq = value_frequencies(df.where(F.col(f"`{measure}`").isNotNull()), keys, measure, count_name)
    w = Window.partitionBy(*[F.col(f"`{k}`") for k in keys]).orderBy(F.col(count_name).desc(), F.col(f"`{measure}`").asc())
    return freq.withColumn(rank_name, F.row_number().over(w).cast("int"))


def group_collect(df: DataFrame, keys: Sequence[str], measure: str, out: str | None = None) -> DataFrame:
    """Non-null values of each group as an ascending array, duplicates kept (empty when none)."""
    return df.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(
        F.sort_array(F.collect_list(F.col(f"`{measure}`"))).alias(out or f"{measure}_values"))


def group_moments(df: DataFrame, keys: Sequence[str], measure: str, count_name: str | None = None) -> DataFrame:
    """Mean, population standard deviation and variance, max and min of the non-null measure."""
    m = F.col(f"`{measure}`")
    aggs = [F.avg(m).alias(f"avg_{measure}"), F.stddev_pop(m).alias(f"std_{measure}"),
            F.var_pop(m).alias(f"var_{measure}"), F.max(m).alias(f"max_{measure}"),
            F.min(m).alias(f"min_{measure}")]
    if count_name:
        aggs.insert(0, F.count(F.lit(1)).alias(count_name))
    return df.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(*aggs)


def group_stats(df: DataFrame, keys: Sequence[str], measure: str, with_median: bool = True,
                with_mode: bool = True, count_name: str | None = None) -> DataFrame:
    """Keys, then ``avg_, std_, var_, max_, min_, median_, mode_<measure>`` per group.

    One row per group of ``df`` (groups whose measure is always null get null statistics), with the
    group's rows first if ``count_name`` is given.  Without median and mode one partial aggregate is
    enough; with them everything comes from one value histogram.
    """
    if not (with_median or with_mode):
        return group_moments(df, keys, measure, count_name)
    hist, kc = value_histogram(df, keys, measure)
    stats = histogram_stats(hist, kc, measure, count_name or "__rows")
    unwanted = [] if count_name else ["__rows"]
    unwanted += [] if with_median else [f"median_{measure}"]
    unwanted += [] if with_mode else [f"mode_{measure}"]
    return restore_keys(stats.drop(*unwanted), keys, kc)


def target_rate(df: DataFrame, keys: Sequence[str], measure: str, target: float, name: str = "perfect",
                total_name: str = "total_count", **more: Column) -> DataFrame:
    """Rows per group, rows whose measure equals ``target`` exactly, and that share in percent.

    ``more`` names further aggregates to take in the same pass.
    """
    hits = F.count_if(F.col(f"`{measure}`") == F.lit(target))
    return (df.groupBy(*[F.col(f"`{k}`") for k in keys])
            .agg(F.count(F.lit(1)).alias(total_name), hits.alias(f"{name}_count"), *(value.alias(n) for n, value in more.items()))
            .withColumn(f"{name}_percentage", percentage(f"{name}_count", total_name)))


def predicate_share(df: DataFrame, keys: Sequence[str], predicate: Column, name: str = "pass",
                    total_name: str = "total_count") -> DataFrame:
    """Rows per group, rows satisfying ``predicate`` (null counts as false) and the percentage."""
    return (df.groupBy(*[F.col(f"`{k}`") for k in keys])
            .agg(F.count(F.lit(1)).alias(total_name), F.count_if(F.coalesce(predicate, F.lit(False))).alias(f"{name}_count"))
            .withColumn(f"{name}_percentage", percentage(f"{name}_count", total_name)))


def mean_split(df: DataFrame, keys: Sequence[str], split_col: str, measure: str) -> DataFrame:
    """Per group: mean of ``split_col``, and mean of ``measure`` over rows strictly above / below it.

    The rows are first reduced to ``(keys, split value)`` partial sums, so the second pass that
    compares every split value with its group mean reads the reduced table, not the input.
    Rows at the mean or with a null split value join neither side; an empty side is null.
    """
    if not keys:
        # Global aggregates always return one row, so an empty table gives one row of nulls.
        mean, split = global_mean(df, split_col).scalar(), F.col(f"`{split_col}`")
        sides = filtered_mean(df, measure, above=split > mean, below=split < mean)
        return sides.select(mean.alias(f"avg_{split_col}"), F.col("above").alias(f"avg_{measure}_above"), F.col("below").alias(f"avg_{measure}_below"))
    s, m = F.col(f"`{split_col}`"), F.col(f"`{measure}`")
    kc = [f"__k{i}" for i in range(len(keys))]
    base = df.select(*[F.col(f"`{k}`").alias(a) for k, a in zip(keys, kc)], s.alias("__s"), m.cast("double").alias("__m"))
    partial = base.groupBy(*kc, "__s").agg(F.count(F.lit(1)).alias("__rows"),
                                            F.sum("__m").alias("__msum"), F.count("__m").alias("__mcnt"))
    sv = F.col("__s").cast("double")
    mean_expr = F.try_divide(F.sum(sv * F.col("__rows")), F.sum(F.when(sv.isNotNull(), F.col("__rows"))))

    means = partial.groupBy(*kc).agg(mean_expr.alias("__mean"))
    joined = join_on_keys(partial, means, kc)
    sides = {"above": sv > F.col("__mean"), "below": sv < F.col("__mean")}
    res = joined.groupBy(*kc).agg(F.first("__mean").alias(f"avg_{split_col}"), *(
        F.try_divide(F.sum(F.when(side, F.col("__msum"))), F.sum(F.when(side, F.col("__mcnt")))).alias(f"avg_{measure}_{name}")
        for name, side in sides.items()))
    return restore_keys(res, keys, kc)


def global_mean(df: DataFrame, column: str) -> DataFrame:
    """One row holding the mean of the non-null column, ``avg_<column>``."""
    return df.agg(F.avg(F.col(f"`{column}`")).alias(f"avg_{column}"))


def filtered_mean(df: DataFrame, measure: str, **predicates: Column) -> DataFrame:
    """One row with, under each name, the measure's mean over rows satisfying that predicate; null when none do."""
    return df.agg(*(F.avg(F.when(p, F.col(f"`{measure}`"))).alias(name) for name, p in predicates.items()))


def summary_row(df: DataFrame, **aggregates: Column) -> DataFrame:
    """One row of named scalar results, e.g. ``summary_row(df, avg_Age=F.avg("Age"))``.

    A global aggregate always returns exactly one row, so an empty input gives nulls
    (and zero counts) instead of no row.
    """
    return df.agg(*[expr.alias(name) for name, expr in aggregates.items()])


def attach_scalar(df: DataFrame, name: str, one_value: DataFrame) -> DataFrame:
    """Add a column holding the single value of a one-row, one-column DataFrame on every row.

    The value is an uncorrelated scalar subquery, evaluated once and inlined into the plan.
    """
    return df.withColumn(name, one_value.scalar())


def preview(df: DataFrame, n: int = 10, order: Sequence[str | Column] | None = None) -> DataFrame:
    """The first ``n`` rows, ordered when ``order`` is given (a distributed top-k); arbitrary otherwise."""
    return (df.orderBy(*order) if order else df).limit(n)


def percent_rank(df: DataFrame, keys: Sequence[str], measure: str, out: str) -> DataFrame:
    """Each row with its exact percent rank of ``measure`` in its group: (smaller values) / (n - 1).

    Rows whose measure is null get null; ``n`` counts the group's non-null values and a group
    of one value ranks 0.  Ranks are worked out per distinct value and joined back to the rows, so
    neither a hot group nor a hot value is ever ranked in one task.
    """
    hist, kc = value_histogram(df, keys, measure)
    rank = F.when(F.col("__n") > 1, F.col("__before") / (F.col("__n") - 1)).otherwise(F.lit(0.0))
    ranks = placed_values(hist.where(F.col("__v").isNotNull()), kc).select(*kc, F.col("__v").alias("__v2"), rank.alias(out))
    rows = df.select("*", *([F.col(f"`{k}`").alias(a) for k, a in zip(keys, kc)] or [F.lit(0).alias("__k0")]),
                     F.col(f"`{measure}`").alias("__v"))
    r = ranks.withColumnsRenamed({k: f"{k}__r" for k in kc})
    cond = null_safe_condition(rows, r, [(k, f"{k}__r") for k in kc]) & (rows["__v"] == r["__v2"])
    return rows.join(r, cond, "left").select(*[rows[f"`{c}`"] for c in df.columns], r[out])
