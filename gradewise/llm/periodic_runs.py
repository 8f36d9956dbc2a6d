"""Periodic runs in texts: stretches of words that repeat the same phrase over and over.

A run is a longest stretch of words that all equal the word ``period`` places before them.  Runs are
caught by levels.  A catcher of level k stands on every completed block of ``size`` = 2^k words; for each
word appended during the next block it compares the last ``size`` words with its own.  If they are equal, the
phrase has come back after ``size`` to 2 * ``size`` - 1 words.  Once it has come back twice over its whole
period, the repetition is grown to both sides into a run, and catchers inside that run stay quiet.

A run of at least four periods covers some block whose catcher sees the phrase three times, so none is
missed.  Suffixes are compared by hashes that double in length from level to level; words themselves decide
where a run begins and ends.  All catchers of a level are compared at once, so the work for n words is n log n.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewise.llm.shingles import mix, text_slices

MIN_PERIODS = 4
MIN_LENGTH = 6
_RUNS = "id {}, runs array<struct<start:long,length:long,period:long>>, text string"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _equal_ahead(words: np.ndarray, at: int, period: int) -> int:
    """How many words from ``at`` on equal the word ``period`` places later."""
    found, step = 0, 64
    while True:
        ahead = words[at + found + period:at + found + period + step]
        differ = np.flatnonzero(words[at + found:at + found + len(ahead)] != ahead)
        if len(differ):
            return found + int(differ[0])
        found += len(ahead)
        if len(ahead) < step:
            return found
        step *= 2


def catch_runs(words: np.ndarray, longest: int | None = None) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs with at least ``MIN_PERIODS`` periods and ``MIN_LENGTH`` words, by start.

    ``words`` are integers, equal for equal words.  Several texts may lie end to end, parted by numbers that occur
    once; ``longest`` is then the length of the longest.
    """
    longest, count = longest or len(words), len(words)
    back = words[::-1]
    found: dict[tuple[int, int], int] = {}
    hashes = mix(words.astype(np.uint64) + np.uint64(1))
    size = 1
    while (MIN_PERIODS - 1) * size <= longest:
        blocks = hashes[:len(hashes) // size * size].reshape(-1, size)
        hit = np.flatnonzero(blocks[1:] == blocks[:-1, :1])
        block, period = hit // size * size, hit % size + size
        room = block + 3 * period <= count
        block, period = block[room], period[room]
        second, tail = block + period, block + period - size
        cube = ((hashes[block] == hashes[second + period]) & (hashes[tail] == hashes[tail + period])
                & (hashes[tail] == hashes[tail + 2 * period]))
        block, first = np.unique(block[cube], return_index=True)
        period = period[cube][first]
        # The catcher before has already seen a repetition that goes on.
        new = np.ones(len(block), bool)
        new[1:] = (np.diff(block) != size) | (np.diff(period) != 0)
        for b, p in zip(block[new].tolist(), period[new].tolist(), strict=True):
            end = b + _equal_ahead(words, b, p) + p
            start = b - _equal_ahead(back, count - b - p, p)
            if end - start >= max(MIN_LENGTH, MIN_PERIODS * p):
                found.setdefault((start, end), p)  # a smaller period was found before
        # A window of twice the size is this one and the next.
        factor = mix(np.array([size], np.uint64)) | np.uint64(1)
        hashes = mix(hashes[:-size] * factor + hashes[size:]) if len(hashes) > size else hashes[:0]
        size *= 2
    return sorted((start, end - start, period) for (start, end), period in found.items())


def _slice_runs(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The runs of every text, and the texts without the repetitions."""
    split = pc.ascii_split_whitespace(texts)
    flat, at = split.flatten(), split.offsets.to_numpy()
    real = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
    at = np.append(0, np.cumsum(real))[at - at[0]]
    flat = flat.filter(pa.array(real))
    codes = flat.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    # Texts lie end to end, each followed by a number of its own.
    marks = at[1:] + np.arange(len(texts))
    words = np.full(len(codes) + len(texts), -1, np.int64)
    inside = np.ones(len(words), bool)
    inside[marks] = False
    words[inside] = codes
    words[marks] = len(codes) + np.arange(len(texts))
    kept = np.ones(len(words), bool)
    runs: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
    begins = np.append(0, marks[:-1] + 1)
    for start, length, period in catch_runs(words, int(np.diff(at).max(initial=0))):
        text = int(np.searchsorted(marks, start))
        runs[text].append((start - int(begins[text]), length, period))
        kept[start + period:start + length] = False
    kept = kept[inside]
    left = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(kept))[at].astype(np.int32)), flat.filter(pa.array(kept)))
    return pa.array(runs, pa.list_(_RUN)), pc.binary_join(left, pa.scalar(" ", pa.large_string())).cast(pa.string())


def collapse_runs(df: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's id, its ``runs`` (first word's number, length and period in words) and its ``text`` with each run cut to one period.

    Words are parted by white space; the text that is left has single spaces.  Runs come by start, then period; a run's
    period is the smallest that fits.  Null and empty texts have no runs and come back empty.  Rows are treated one
    by one, so repeated and null ids are kept as they are; other columns are ignored; an empty table gives no rows.
    """
    def catch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_slices(batch.column(1)):
                runs, left = _slice_runs(texts)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(texts)), runs, left], ["id", "runs", "text"])

    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(catch, _RUNS.format(rows.schema["id"].dataType.simpleString())).withColumnRenamed("id", id_col)
