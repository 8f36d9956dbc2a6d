"""Token ids of a corpus as compact binary segments, written in document order and read back.

A segment holds the ids of consecutive documents as patched frame-of-reference blocks:

    header      "PFOR", number of values (uint32), number of blocks (uint32)
    block index per block: start of its packed bytes (uint32), start of its exceptions (uint32),
                minimum (uint32), bit width (uint8)
    packed      128 differences from the minimum per block, ``width`` bits each
    exceptions  places in their block (uint8), then full differences (uint32)

All numbers are little-endian.  The width is the least that holds ``PERCENTILE`` percent of a
block's differences; larger ones go to the exception list.  Any block can be decoded alone from
its index entry.  Segments are binary values of a Parquet table, so they lie in whatever store
Spark writes to, and a lost task is simply written again.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewise.llm.shingles import text_slices
from gradewise.llm.token_ids import WordEncoder

BLOCK = 128
PERCENTILE = 90
_INDEX = np.dtype([("packed", "<u4"), ("patches", "<u4"), ("least", "<u4"), ("width", "u1")])
_SEGMENT = "part int, first long, doc_ids array<long>, lengths array<long>, data binary"
_TOKENS = "part int, doc_id long, start long, ids array<long>"
_DIGESTS = "part int, doc_id long, start long, n_tokens long, ids_crc32 long"


def encode_segment(values: np.ndarray) -> bytes:
    """Pack unsigned 32-bit values; ``decode_segment`` returns them unchanged."""
    count = -(-len(values) // BLOCK)
    padded = np.full(count * BLOCK, values[-1] if len(values) else 0, np.uint32)
    padded[:len(values)] = values
    blocks = padded.reshape(count, BLOCK)
    index = np.zeros(count, _INDEX)
    index["least"] = blocks.min(axis=1, initial=2**32 - 1)
    rest = blocks - index["least"][:, None]
    held = np.partition(rest, BLOCK * PERCENTILE // 100 - 1, axis=1)[:, BLOCK * PERCENTILE // 100 - 1]
    index["width"] = np.frexp(held.astype(np.float64))[1]
    outside = rest.astype(np.uint64) >> index["width"][:, None].astype(np.uint64) > 0
    sizes = index["width"].astype(np.int64) * (BLOCK // 8)
    patches = outside.sum(axis=1)
    index["packed"], index["patches"] = np.cumsum(sizes) - sizes, np.cumsum(patches) - patches
    packed = np.zeros(int(sizes.sum()), np.uint8)
    for width in np.unique(index["width"][index["width"] > 0]):
        own = index["width"] == width
        octets = np.ascontiguousarray(rest[own].astype("<u4")).view(np.uint8).reshape(-1, BLOCK, 4)
        bits = np.unpackbits(octets, axis=2, bitorder="little")[:, :, :width]
        lines = np.packbits(bits.reshape(len(bits), -1), axis=1, bitorder="little")
        packed[index["packed"][own].astype(np.int64)[:, None] + np.arange(lines.shape[1])] = lines
    places = np.nonzero(outside)[1].astype(np.uint8)
    header = b"PFOR" + np.array([len(values), count], "<u4").tobytes()
    return b"".join([header, index.tobytes(), packed.tobytes(), places.tobytes(), rest[outside].astype("<u4").tobytes()])


def decode_segment(data: bytes) -> np.ndarray:
    """The values of one segment."""
    if data[:4] != b"PFOR":
        raise ValueError("not a token segment")
    size, count = np.frombuffer(data, "<u4", 2, 4).astype(np.int64)
    index = np.frombuffer(data, _INDEX, count, 12)
    at = 12 + count * _INDEX.itemsize
    total = int(index["width"].astype(np.int64).sum()) * (BLOCK // 8)
    packed = np.frombuffer(data, np.uint8, total, at)
    rest = np.zeros((count, BLOCK), np.uint32)
    for width in np.unique(index["width"][index["width"] > 0]):
        own = index["width"] == width
        lines = packed[index["packed"][own].astype(np.int64)[:, None] + np.arange(int(width) * BLOCK // 8)]
        bits = np.zeros((len(lines), BLOCK, 32), np.uint8)
        bits[:, :, :width] = np.unpackbits(lines, axis=1, bitorder="little").reshape(len(lines), BLOCK, width)
        rest[own] = np.packbits(bits, axis=2, bitorder="little").view("<u4")[:, :, 0]
    patches = (len(data) - at - total) // 5
    places = np.frombuffer(data, np.uint8, patches, at + total)
    block = np.repeat(np.arange(count), np.diff(np.append(index["patches"].astype(np.int64), patches)))
    rest[block, places] = np.frombuffer(data, "<u4", patches, at + total + patches)
    return (rest + index["least"][:, None]).ravel()[:size]


def write_token_files(df: DataFrame, path: str, tokenizer: str, *, id_col: str = "doc_id",
                      text_col: str = "text", end_id: int = 1) -> None:
    """Encode every whole text with the tokenizer file ``tokenizer`` and write segments to ``path``.

    Documents lie in ascending id order (null ids first; equal ids by text), each followed by
    ``end_id``.  Null and empty texts hold the end id alone.  An empty table writes no segment.
    """
    with open(tokenizer, encoding="utf-8") as file:
        rules = df.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, first, part = WordEncoder(rules.value), 0, TaskContext.get().partitionId()
        for batch in batches:
            for row, texts in text_slices(batch.column(1)):
                ids, lengths = encoder.encode(texts, end_id)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part], pa.int32()), pa.array([first]),
                     pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), batch.column(0).slice(row, len(texts))),
                     pa.array([lengths], pa.list_(pa.int64())), pa.array([encode_segment(ids)], pa.binary())],
                    ["part", "first", "doc_ids", "lengths", "data"])
                first += len(ids)

    rows = df.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(encode, _SEGMENT).write.parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
    for batch in batches:
        for row in range(batch.num_rows):
            segment = {name: batch.column(name)[row] for name in ("part", "first", "doc_ids", "lengths", "data")}
            lengths = segment["lengths"].values.to_numpy()
            yield segment, np.concatenate([[0], np.cumsum(lengths)]), decode_segment(segment["data"].as_py())


def _read(df: DataFrame, decode, schema: str) -> DataFrame:
    """Decoded rows, their ``start`` counted from the first document of all parts."""
    ends = df.select("part", (F.col("first") + F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("end"))
    totals = ends.groupBy("part").agg(F.max("end").alias("total"))
    # One row per written partition, so both the sum over all of them and the broadcast stay small.
    before = totals.select(F.col("part"), F.expr("coalesce(sum(total) over (order by part rows between unbounded preceding and 1 preceding), 0)").alias("before"))
    rows = df.mapInArrow(decode, schema).join(F.broadcast(before), "part")
    return rows.withColumn("start", F.col("start") + F.col("before")).drop("part", "before")


def read_token_ids(df: DataFrame) -> DataFrame:
    """doc_id, start (ids of all documents before it) and ids of every document in the segments."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment, bounds, ids in _documents(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(segment["part"], len(bounds) - 1), segment["doc_ids"].values,
                 pa.array(bounds[:-1] + segment["first"].as_py()),
                 pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.astype(np.int64)))],
                ["part", "doc_id", "start", "ids"])

    return _read(df, decode, _TOKENS)


def token_digests(df: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and the CRC-32 of each document's ids as little-endian uint32."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment, bounds, ids in _documents(batches):
            octets = memoryview(ids.astype("<u4").tobytes())
            sums = [zlib.crc32(octets[4 * a:4 * b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(segment["part"], len(sums)), segment["doc_ids"].values,
                 pa.array(bounds[:-1] + segment["first"].as_py()), pa.array(np.diff(bounds)), pa.array(sums, pa.int64())],
                ["part", "doc_id", "start", "n_tokens", "ids_crc32"])

    return _read(df, decode, _DIGESTS)
