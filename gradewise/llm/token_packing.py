"""Packing token sequences without padding: shortest pack first over the histogram of lengths.

Documents are encoded once and stored.  What is left of each after its full sequences has one of
``limit`` lengths, so the plan for all documents follows from a histogram of at most ``limit``
counts, whatever the size of the corpus:

* as many packs are opened as the tokens fill exactly; what remains goes to packs whose sizes are
  powers of two, so no sequence needs padding;
* lengths are placed longest first, all documents of a length together, always into the packs
  that hold the fewest tokens;
* if a length fits into no pack, it is cut: one piece fills the emptiest pack and the rest returns
  to the histogram as a shorter length.

A plan row says which ranks among the documents of a length go to which run of sequences, and
where.  Documents meet the plan by their rank.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradewise.llm.shingles import text_slices
from gradewise.llm.storage import stored
from gradewise.llm.token_ids import WordEncoder

ENCODED_AT_ONCE = 1 << 23
_ENCODED = "part int, doc_id long, doc_tokens long, rest int, place long, full long, ids binary"
_PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
#: Plan rows: the length they serve, first rank, documents, start in the length, tokens, first sequence, offset there.
PLAN = ("rest", "rank", "count", "start", "length", "sequence", "offset")


def plan_packs(histogram: dict[int, int], limit: int) -> np.ndarray:
    """Plan rows (columns ``PLAN``) that place ``histogram[length]`` documents of every length below ``limit``.

    All sequences come out full: ``limit`` tokens each, or a power of two for the last few.
    """
    waiting = defaultdict(list, {length: [(length, 0, count, 0)] for length, count in histogram.items()})
    total = sum(length * count for length, count in histogram.items())
    packs, last = [(-limit, 0, total // limit, 0)] if total >= limit else [], total // limit
    for bit in reversed(range(limit.bit_length())):
        if total % limit >> bit & 1:
            packs.append((-(1 << bit), last, 1, 0))
            last += 1
    heapq.heapify(packs)
    plan = []
    for length in range(limit - 1, 0, -1):
        for rest, rank, count, start in waiting.pop(length, []):
            while count:
                free, first, number, used = heapq.heappop(packs)
                size, taken = min(length, -free), min(count, number)
                plan.append((rest, rank, taken, start, size, first, used))
                if size < length:
                    waiting[length - size].append((rest, rank, taken, start + size))
                if size < -free:
                    heapq.heappush(packs, (free + size, first, taken, used + size))
                if taken < number:
                    heapq.heappush(packs, (free, first + taken, number - taken, used))
                rank, count = rank + taken, count - taken
    return np.array(plan, np.int64).reshape(-1, len(PLAN))


def _encoded(df: DataFrame, tokenizer: str, limit: int, id_col: str, text_col: str, end_id: int) -> DataFrame:
    """Every document's ids, with its place among those of its part that leave the same ``rest``, and the full sequences before it."""
    with open(tokenizer, encoding="utf-8") as file:
        rules = df.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = WordEncoder(rules.value), TaskContext.get().partitionId()
        seen, full = np.zeros(limit, np.int64), 0
        for batch in batches:
            for row, texts in text_slices(batch.column(1), ENCODED_AT_ONCE):
                ids, sizes = encoder.encode(texts, end_id)
                rest = sizes % limit
                order = np.argsort(rest, kind="stable")
                counts = np.bincount(rest, minlength=limit)
                place = np.empty(len(rest), np.int64)
                place[order] = np.arange(len(rest)) - np.repeat(np.cumsum(counts) - counts, counts)
                place += seen[rest]
                seen += counts
                before = full + np.cumsum(sizes // limit) - sizes // limit
                full += int((sizes // limit).sum())
                bounds = np.append(0, np.cumsum(sizes)) * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(pa.scalar(part, pa.int32()), len(sizes)), batch.column(0).slice(row, len(sizes)), pa.array(sizes),
                     pa.array(rest.astype(np.int32)), pa.array(place), pa.array(before), _binary(bounds, ids)],
                    ["part", "doc_id", "doc_tokens", "rest", "place", "full", "ids"])

    rows = df.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(encode, _ENCODED)


def _binary(bounds: np.ndarray, ids: np.ndarray) -> pa.Array:
    values = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(ids))])
    return values.cast(pa.binary())


def _pieces(batch: pa.RecordBatch, plan: np.ndarray, groups: np.ndarray, limit: int) -> pa.RecordBatch:
    """The pieces of a batch of documents; laid end to end they are the batch's ids."""
    doc_tokens, rest, rank, full = (batch.column(c).to_numpy() for c in ("doc_tokens", "rest", "rank", "full"))
    whole = doc_tokens // limit
    row = np.repeat(np.arange(len(whole)), whole)
    turn = np.arange(len(row)) - np.repeat(np.cumsum(whole) - whole, whole)
    found = [(row, turn * limit, np.full(len(row), limit), full[row] + turn, np.zeros(len(row), np.int64))]
    row, start = np.flatnonzero(rest), np.zeros(np.count_nonzero(rest), np.int64)
    while len(row):
        group = np.searchsorted(groups, rest[row].astype(np.int64) * limit + start)
        own = plan[np.searchsorted(plan[:, 0], group << 48 | rank[row], "right") - 1]
        found.append((row, whole[row] * limit + start, own[:, 2], own[:, 3] + rank[row] - (own[:, 0] & (1 << 48) - 1), own[:, 4]))
        start = start + own[:, 2]
        more = start < rest[row]
        row, start = row[more], start[more]
    row, start, length, sequence, offset = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort((start, row))
    row, start, length = row[order], start[order], length[order]
    ids = batch.column("ids")
    joined = np.frombuffer(b"".join(x.as_buffer() for x in ids), np.uint8)
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id").take(pa.array(row)), pa.array(start), pa.array(length), pa.array(doc_tokens[row]), pa.array(sequence[order]),
         pa.array(offset[order]), _binary(np.append(0, np.cumsum(length)) * 4, joined)],
        ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])


def pack_tokens(df: DataFrame, tokenizer: str, *, limit: int = 2048, id_col: str = "doc_id",
                text_col: str = "text", end_id: int = 1) -> DataFrame:
    """Pack the ids of all documents, each followed by ``end_id``, into full sequences of ``limit`` tokens.

    One row per piece: doc_id, ``start`` (its document's ids before it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset``
    in the sequence, and its ``ids`` (little-endian unsigned 32-bit).  Every id lies in exactly one piece, and the pieces
    of a sequence leave no gap.  Sequences shorter than ``limit``, of which there are fewer than its binary digits, have a power of
    two as length.  Null and empty texts hold the end id alone; rows with a repeated or null id are documents of their own;
    other columns are ignored; an empty table gives no rows.
    """
    spark = df.sparkSession
    docs = stored(_encoded(df, tokenizer, limit, id_col, text_col, end_id), "encoded-documents")
    counts = stored(docs.groupBy("part", "rest").agg(F.count("*").alias("documents"), F.sum(F.floor(F.col("doc_tokens") / limit)).alias("sequences")), "length-counts")
    histogram = {r.rest: r.n for r in counts.where("rest > 0").groupBy("rest").agg(F.sum("documents").alias("n")).collect()}
    plan = plan_packs(histogram, limit)
    keys = plan[:, 0] * limit + plan[:, 3]
    groups = np.unique(keys)
    # Sorted by length, start and rank in one number, so that a document finds its row by one search.
    lookup = np.column_stack([np.searchsorted(groups, keys) << 48 | plan[:, 1], plan[:, 3:]])
    shared = spark.sparkContext.broadcast((lookup[np.argsort(lookup[:, 0])], groups))

    earlier = lambda *by: Window.partitionBy(*by).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per written part.
    parts = counts.groupBy("part").agg(F.sum("sequences").alias("n")).select("part", F.coalesce(F.sum("n").over(earlier()), F.lit(0)).alias("sequences"))
    ranks = counts.select("part", "rest", F.coalesce(F.sum("documents").over(earlier("rest")), F.lit(0)).alias("documents")).join(parts, "part")
    planned = int((plan[:, 5] + plan[:, 2]).max(initial=0))
    placed = docs.join(ranks.hint("shuffle_hash"), ["part", "rest"]).select(
        "doc_id", "doc_tokens", "rest", (F.col("place") + F.col("documents")).alias("rank"), (F.col("full") + F.col("sequences") + planned).alias("full"), "ids")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield _pieces(batch, *shared.value, limit)

    return placed.mapInArrow(cut, _PIECES)
