"""Interleaving sources so that every stretch of the corpus follows target weights.

Each source is a stream of blocks of equal text length.  Within a period of ``slots`` blocks a
source with ``c`` of them gives block j a release time of j / c and a deadline of (j + 1) / c
periods; each slot goes to the released block with the earliest deadline.  A source is then never
a whole block ahead of or behind its weight.  When a source runs out, the others go on with
their weights scaled up, so that no document is dropped or repeated.
"""

from __future__ import annotations

import heapq
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BLOCK_CHARS = 20_000
PARTITION_CHARS = 64_000_000


def period(counts: list[int]) -> list[list[int]]:
    """The slots of one period that each source gets, earliest deadline first among released blocks."""
    slots = sum(counts)
    waiting = sorted(((j * slots) // c, -((-(j + 1) * slots) // c), s) for s, c in enumerate(counts) for j in range(c))
    ready: list[tuple[int, int]] = []
    taken: list[list[int]] = [[] for _ in counts]
    at = 0
    for slot in range(slots):
        while at < len(waiting) and waiting[at][0] <= slot:
            heapq.heappush(ready, waiting[at][1:])
            at += 1
        taken[heapq.heappop(ready)[1]].append(slot)
    return taken


def schedule(blocks: list[int], weights: list[float]) -> list[list[dict]]:
    """For each source, its phases: the first block, the number of blocks, where the phase starts and
    the source's slots in each period.  A phase ends when a source runs out of blocks."""
    phases: list[list[dict]] = [[] for _ in blocks]
    done, start = [0] * len(blocks), 0
    slots = max(1000, 4 * len(blocks))
    while live := [s for s, n in enumerate(blocks) if done[s] < n]:
        total = sum(weights[s] for s in live)
        counts = [max(1, round(slots * weights[s] / total)) for s in live]
        periods = min(math.ceil((blocks[s] - done[s]) / c) for s, c in zip(live, counts, strict=True))
        for s, c, own in zip(live, counts, period(counts), strict=True):
            phases[s].append({"first": done[s], "blocks": c * periods, "start": start, "length": sum(counts), "slots": own})
            done[s] += c * periods
        start += periods * sum(counts)
    return phases


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, *, source_col: str = "source",
                id_col: str = "doc_id", text_col: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` with ``mix_slot`` and ``mix_offset``: sorted by both, sources follow the weights.

    ``weights`` gives positive target shares of text by source; by default a source's share follows the
    square root of its length, which lifts small sources.  Sources left out of ``weights`` get the
    least given weight.  A null source is a source of its own.  An empty text takes one character.

    A document lies in the block where its text begins.  The running length within a source is summed
    over buckets of documents first, so a source that holds most rows is spread over many tasks; only
    one row per source comes to the driver.
    """
    size = F.greatest(F.length(F.coalesce(F.col(text_col), F.lit(""))), F.lit(1)).cast("long")
    order = F.xxhash64(F.col(id_col))
    rows = docs.withColumns({"__size": size, "__order": order})
    total = docs.agg(F.sum(size)).first()[0] or 0
    buckets = max(1, -(-total // PARTITION_CHARS) * 16)
    rows = rows.withColumn("__bucket", F.pmod(F.shiftright("__order", 7), F.lit(buckets)))
    sums = rows.groupBy(F.col(source_col).alias("__source"), F.col("__bucket").alias("__part")).agg(F.sum("__size").alias("__held"))
    before = F.coalesce(F.sum("__held").over(Window.partitionBy("__source").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sums = sums.withColumn("__before", before)
    sources = sums.groupBy("__source").agg(F.sum("__held").alias("held")).orderBy(F.col("__source").asc_nulls_first()).collect()
    least = min(weights.values()) if weights else 1.0
    shares = [weights.get(s[0], least) if weights else math.sqrt(s[1]) for s in sources]
    plan = schedule([-(-s[1] // block_chars) for s in sources], shares)
    phases = docs.sparkSession.createDataFrame(
        [(s[0], own) for s, own in zip(sources, plan, strict=True)],
        "__name string, __phases array<struct<first:long,blocks:long,start:long,length:long,slots:array<int>>>")
    starts = sums.join(phases, F.col("__source").eqNullSafe(F.col("__name"))).drop("__name", "__held")
    running = Window.partitionBy(source_col, "__bucket").orderBy("__order", id_col, "__size", F.xxhash64(text_col))
    within = F.coalesce(F.sum("__size").over(running.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = (rows.withColumn("__within", within)
              .join(starts, F.col(source_col).eqNullSafe(F.col("__source")) & (F.col("__bucket") == F.col("__part")))
              .withColumn("mix_offset", F.col("__before") + F.col("__within"))
              .withColumn("__block", F.floor(F.col("mix_offset") / block_chars))
              .withColumn("__phase", F.filter("__phases", lambda p: (p["first"] <= F.col("__block")) & (F.col("__block") < p["first"] + p["blocks"]))[0]))
    inside = F.col("__block") - F.col("__phase.first")
    count = F.size("__phase.slots")
    slot = F.col("__phase.start") + F.floor(inside / count) * F.col("__phase.length") + F.get("__phase.slots", (inside % count).cast("int"))
    return placed.select(*(F.col(f"`{c}`") for c in docs.columns), slot.cast("long").alias("mix_slot"), "mix_offset")


def in_mixed_order(docs: DataFrame, weights: dict[str | None, float] | None = None, **columns) -> DataFrame:
    """``docs`` laid out in the mixed order: written as files, each file holds one stretch of the mix."""
    mixed = mix_sources(docs, weights, **columns)
    return mixed.repartitionByRange("mix_slot", "mix_offset").sortWithinPartitions("mix_slot", "mix_offset").select(*(F.col(f"`{c}`") for c in docs.columns))
