"""Word shingles and SuperMinHash signatures of whole texts, computed on Arrow batches.

Words are maximal runs of bytes other than ASCII white space, with A-Z lower-cased.  A text's
set holds the 64-bit hashes of its distinct runs of ``size`` words; a text with fewer words has
its whole word sequence as the one element, and a text without words has the empty set.

Texts are worked on in slices of about ``SLICE_BYTES``, so memory follows the slice and the
longest single text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: a fixed bijection of 64-bit values that scatters every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _odd(n: int, salt: int) -> np.ndarray:
    return mix(np.arange(1, n + 1, dtype=np.uint64) * _STEP + np.uint64(salt)) | np.uint64(1)


_BYTE = np.where(_SPACE, np.uint64(0), _odd(256, 11)[_LOWER])


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """(first row, texts) slices of a column of about ``size`` bytes, nulls as empty texts."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
        yield start, texts.slice(start, stop - start)
        start = stop


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in order, and the texts' offsets into them."""
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]] if ends[-1] > ends[0] else np.empty(0, np.uint8)
    ends = ends - ends[0]
    inside = ~_SPACE[raw]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = ends[:-1][ends[:-1] < len(raw)]
    first[edges] = inside[edges]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    lengths = np.diff(np.append(starts, len(raw)))
    place = np.arange(starts[0], len(raw)) - np.repeat(starts, lengths)
    power = np.cumprod(np.full(int(lengths.max()), 0xD1342543DE82EF95, np.uint64))
    hashes = mix(np.add.reduceat(_BYTE[raw[starts[0]:]] * power[place], starts - starts[0]))
    return hashes, np.searchsorted(starts, ends)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every text, end to end, and the texts' offsets."""
    words, at = word_hashes(texts)
    counts = np.diff(at)
    own = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(own)])
    index = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - at[:-1], own)
    last = np.repeat(at[1:], own)
    total = np.zeros(len(index), np.uint64)
    padded = np.append(words, np.uint64(0))
    for k, factor in enumerate(_odd(size, 23)):
        total += np.where(index + k < last, padded[np.minimum(index + k, len(words))], np.uint64(0)) * factor
    values = mix(total)
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        values[a:b].sort()
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    new[bounds[:-1][own > 0]] = True
    kept = np.concatenate([[0], np.cumsum(new)])
    return values[new], kept[bounds]


def signatures(values: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
    """SuperMinHash signatures: one row of ``length`` registers (at most 250) per set.

    Element by element, a random permutation deals the ranks 0, 1, 2, ... to the registers, and
    a register keeps the least rank-plus-fraction dealt to it.  The ranks of one element are all
    different, which lowers the variance against independent hashes.  Step j deals every
    element's j-th rank; a set stops once its largest register lies below the next rank, since
    later ranks cannot change it.  Empty sets keep registers of all ones.
    """
    sets = len(offsets) - 1
    registers = np.full(sets * length, np.iinfo(np.uint64).max, np.uint64)
    owner = np.repeat(np.arange(sets), np.diff(offsets))
    places = np.tile(np.arange(length, dtype=np.uint8), len(values))
    live = np.arange(len(values))
    steps = np.arange(1, length + 1, dtype=np.uint64) * _STEP
    for j in range(length):
        draw = mix(values[live] + steps[j])
        row = live * length
        k = row + j + ((draw >> np.uint64(32)) % np.uint64(length - j)).astype(np.int64)
        register = places[k]
        places[k] = places[row + j]
        rank = (np.uint64(j) << np.uint64(56)) | (mix(draw) >> np.uint64(8))
        np.minimum.at(registers, owner[live] * length + register, rank)
        highest = registers.reshape(sets, length).max(axis=1) >> np.uint64(56)
        live = live[highest[owner[live]] > j]
        if not len(live):
            break
    return registers.reshape(sets, length)


def band_keys(registers: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per band of ``rows`` registers; equal bands have equal keys."""
    sets, length = registers.shape
    bands = registers.reshape(sets, length // rows, rows)
    return mix((bands * _odd(rows, 37)).sum(axis=2, dtype=np.uint64) + _odd(length // rows, 41))
