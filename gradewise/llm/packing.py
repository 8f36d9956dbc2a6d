"""Packing documents into sequences of a fixed length by conflict-constrained best fit.

Documents are packed in windows of consecutive rows, longest first, so an order made by mixing
sources survives in the sequences.  Open bins lie ordered by the room they have left.  A document
goes to the bin with the least sufficient room that does not conflict: bins carry a bitmap of
their duplicate clusters, and bitmaps of their sources, one for each document a source may have
in a bin.  The search goes on to roomier bins until one is compatible, else a new bin is opened.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CAPACITY = 2048
WINDOW_ROWS = 4096
PER_SOURCE = 2
_PLACED = "bin_id long, place int, doc_id long, start long, length long"


def best_fit(lengths: list[int], sources: list[int], clusters: list[int], capacity: int,
             per_source: int = PER_SOURCE) -> list[int]:
    """The bin of each document (lengths from 0 to ``capacity``).

    A bin takes at most ``per_source`` documents of a source and one of a cluster; cluster -1 conflicts
    with nothing.
    """
    held: list[list[int]] = []  # per bin: bitmap of clusters, then of sources with 1, 2, ... documents
    by_room: dict[int, list[int]] = {}
    rooms: list[int] = []
    chosen = [0] * len(lengths)
    for row in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        source, cluster = 1 << sources[row], 1 << clusters[row] if clusters[row] >= 0 else 0
        found = room = None
        for room in rooms[bisect_left(rooms, lengths[row]):]:
            found = next((b for b in by_room[room] if not (held[b][0] & cluster or held[b][-1] & source)), None)
            if found is not None:
                break
        if found is None:
            found, room = len(held), capacity
            held.append([0] * (per_source + 1))
        else:
            by_room[room].remove(found)
            if not by_room[room]:
                del by_room[room]
                rooms.remove(room)
        maps = held[found]
        maps[0] |= cluster
        for k in range(1, per_source + 1):
            if not maps[k] & source:
                maps[k] |= source
                break
        room -= lengths[row]
        if room not in by_room:
            by_room[room] = []
            insort(rooms, room)
        by_room[room].append(found)
        chosen[row] = found
    return chosen


def pack(docs: DataFrame, *, id_col: str = "doc_id", length_col: str = "length", source_col: str = "source",
         cluster_col: str | None = None, capacity: int = CAPACITY, per_source: int = PER_SOURCE) -> DataFrame:
    """bin_id, place, doc_id, start and length of every piece of every document.

    ``length_col`` counts the units of ``capacity``, such as tokens or words.  A longer document fills
    whole bins with its first pieces; the rest is packed like a document.  A document of length 0 or
    null has one piece of length 0.  A null source is a source of its own; a null cluster, or no cluster column,
    conflicts with nothing.  Every row is placed, also rows that repeat an id or have none.

    Tasks pack the rows of their own partition, ``WINDOW_ROWS`` at a time, without a shuffle.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(length_col), F.lit(0)).cast("long").alias("length"),
                       F.col(source_col).cast("string").alias("source"),
                       (F.col(cluster_col) if cluster_col else F.lit(None)).cast("string").alias("cluster"))

    def windows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None
        for frame in frames:
            kept = frame if kept is None else pd.concat([kept, frame])
            while len(kept) >= WINDOW_ROWS:
                yield kept.iloc[:WINDOW_ROWS]
                kept = kept.iloc[WINDOW_ROWS:]
        if kept is not None and len(kept):
            yield kept

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        next_bin = TaskContext.get().partitionId() << 40
        for frame in windows(frames):
            frame = frame.reset_index(drop=True)
            full = (frame["length"] - 1).clip(lower=0) // capacity
            rest = frame.assign(start=full * capacity, length=frame["length"] - full * capacity)
            repeated = frame["cluster"].where(frame["cluster"].duplicated(keep=False))
            rest["bin_id"] = best_fit(rest["length"].tolist(), pd.factorize(frame["source"], use_na_sentinel=False)[0].tolist(),
                                      pd.factorize(repeated)[0].tolist(), capacity, per_source)
            whole = frame.loc[frame.index.repeat(full)]
            whole = whole.assign(start=whole.groupby(level=0).cumcount() * capacity, length=capacity)
            whole["bin_id"] = range(len(whole))
            whole["bin_id"] += rest["bin_id"].max() + 1
            placed = pd.concat([rest, whole])
            placed["place"] = placed.groupby("bin_id").cumcount()
            placed["bin_id"] += next_bin
            next_bin = placed["bin_id"].max() + 1
            yield placed[["bin_id", "place", "doc_id", "start", "length"]]

    return rows.mapInPandas(place, _PLACED)
