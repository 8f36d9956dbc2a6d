"""Iterative sigma clipping per group.

Round: compute the mean ``m`` and population standard deviation ``s`` of the kept values,
then drop every kept value with ``|x - m| > k * s``; repeat until a round drops nothing.

Each round is one aggregate over the (persisted) values of groups still clipping, joined
with a small per-group state table holding every earlier round's ``(m, s)``; a value is
kept while it passes all of them.  The state is checkpointed each round so lineage stays
short, and groups that have settled drop out of later rounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewise.operators.aggregates import join_on_keys, keys_as, restore_keys
from gradewise.session import checkpoint_root


def sigma_clip(df: DataFrame, keys: Sequence[str], measure: str, k: float = 3.0) -> DataFrame:
    """Per group: ``clipped_mean, clipped_std, n_kept, n_rounds`` (0 rounds for a group without values)."""
    checkpoint_root(df.sparkSession)  # state checkpoints go to the shared checkpoint folder
    base, kc = keys_as(df, keys, measure)
    groups = base.select(*kc).distinct()
    values = base.where(F.col("__v").isNotNull()).withColumn("__v", F.col("__v").cast("double"))
    values = values.persist(StorageLevel.MEMORY_AND_DISK)
    v = F.col("__v")
    state = (values.groupBy(*kc).agg(F.count(v).alias("__n"), F.avg(v).alias("__m"), F.stddev_pop(v).alias("__s"))
             .withColumn("__past", F.array().cast("array<struct<m:double,s:double>>"))
             .checkpoint())
    finished = []
    rnd = 0
    while True:
        rnd += 1
        joined = join_on_keys(values, state, kc)
        kept = F.forall("__past", lambda p: F.abs(v - p["m"]) <= F.lit(k) * p["s"])
        inside = F.abs(v - F.col("__m")) <= F.lit(k) * F.col("__s")
        nxt = joined.groupBy(*kc, "__past", "__n", "__m", "__s").agg(
            F.count_if(kept & ~inside).alias("__dropped"),
            F.count_if(kept & inside).alias("__n2"),
            F.avg(F.when(kept & inside, v)).alias("__m2"),
            F.stddev_pop(F.when(kept & inside, v)).alias("__s2")).checkpoint()
        done = nxt.where(F.col("__dropped") == 0).select(
            *kc, F.col("__m").alias("clipped_mean"), F.col("__s").alias("clipped_std"),
            F.col("__n").alias("n_kept"), F.lit(rnd).alias("n_rounds"))
        finished.append(done)
        state = (nxt.where(F.col("__dropped") > 0)
                 .select(*kc, F.array_append("__past", F.struct(F.col("__m").alias("m"), F.col("__s").alias("s"))).alias("__past"),
                         F.col("__n2").alias("__n"), F.col("__m2").alias("__m"), F.col("__s2").alias("__s"))
                 .checkpoint())
        if state.isEmpty():
            break
    result = finished[0]
    for d in finished[1:]:
        result = result.unionByName(d)
    out = join_on_keys(groups, result, kc, "left")
    out = out.select(*kc, "clipped_mean", "clipped_std", F.coalesce("n_kept", F.lit(0)).cast("long").alias("n_kept"),
                     F.coalesce("n_rounds", F.lit(0)).cast("int").alias("n_rounds"))
    values.unpersist()
    return restore_keys(out, keys, kc)
