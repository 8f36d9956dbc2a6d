"""A learnt quality score from document statistics.

Statistics of a text (shares of character kinds, word lengths, repetition, lines) pass through
random Fourier features, whose inner products approximate a Gaussian kernel.  A ridge regression on
them is fitted from normal equations summed over partitions, and its output is turned into a
probability by isotonic regression on labelled rows that the ridge did not see.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradewise.llm.shingles import shingle_sets, text_slices, word_hashes
from gradewise.llm.storage import stored

FEATURES = 192
WIDTH = 4.0
RIDGE = 1e-3
#: At most about this many labelled rows are learnt from, chosen by the hash of their id.
LABELLED_ROWS = 200_000
BINS = 400
_KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&<>@^~=+_", b"|", b"!?", b".,;:'\"()-", b" \t\x0b\f\r", b"\n", b"{}[]/\\"]
_CLASS = np.zeros(256, np.uint8)
for _i, _members in enumerate(_KINDS):
    _CLASS[list(_members)] = _i + 1
_CLASS[128:] = len(_KINDS) + 1


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics per text; an empty text has zeros."""
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    kinds = _CLASS[np.frombuffer(data or b"", np.uint8)[ends[0]:ends[-1]]]
    size = np.maximum(np.diff(ends), 1)
    owner = np.repeat(np.arange(len(texts)), np.diff(ends))
    classes = len(_KINDS) + 2
    counts = np.bincount(owner * classes + kinds, minlength=len(texts) * classes).reshape(-1, classes)
    words = np.diff(word_hashes(texts)[1])
    per_word = np.maximum(words, 1)
    distinct = [np.diff(shingle_sets(texts, n)[1]) / np.maximum(words - n + 1, 1) for n in (1, 3)]
    letters = counts[:, [0, 1, classes - 1]].sum(axis=1)
    return np.column_stack([np.sqrt(counts[:, 1:] / size[:, None]), np.log1p(words), np.log1p(letters / per_word),
                            np.log1p(words / (counts[:, 8] + 1)), *(np.minimum(d, 1) for d in distinct)]).astype(np.float32)


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``statistics`` of every whole text, as a stored table; a null text is an empty one."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_slices(batch.column(1)):
                table = statistics(texts)
                flat = pa.FixedSizeListArray.from_arrays(pa.array(table.ravel()), table.shape[1]).cast(pa.list_(pa.float32()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(texts)), flat], [id_col, "statistics"])

    kind = docs.schema[id_col].dataType.simpleString()
    return stored(docs.select(id_col, text_col).mapInArrow(compute, f"`{id_col}` {kind}, statistics array<float>"), "text-statistics")


@dataclass
class QualityModel:
    """Ridge weights on random Fourier features, and a calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    waves: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    levels: np.ndarray
    chances: np.ndarray

    def features(self, table: np.ndarray) -> np.ndarray:
        waves = np.cos((table - self.mean) / self.scale @ self.waves + self.phases) * np.sqrt(2 / len(self.phases))
        return np.column_stack([waves, np.ones(len(table))])

    def score(self, table: np.ndarray) -> np.ndarray:
        """The chance that each row's label is 1."""
        return np.interp(self.features(table) @ self.weights, self.levels, self.chances)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to ``values`` by weighted squares (pool adjacent violators)."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights, strict=True):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            (a, n, i), (b, m, j) = pools[-2:]
            pools[-2:] = [[(a * n + b * m) / (n + m), n + m, i + j]]
    return np.concatenate([np.full(int(count), value) for value, _, count in pools])


def fit(labelled: DataFrame, id_col: str = "doc_id", seed: int = 7, max_rows: int = LABELLED_ROWS) -> QualityModel:
    """Learn from rows of (id, ``statistics``, ``label`` 0 or 1).

    Without a single label of either kind every score is 0.5.  At most about ``max_rows`` rows are used;
    one in five of them calibrates the score.
    """
    share = F.pmod(F.xxhash64(id_col), F.lit(1_000_000))
    count = labelled.count()
    rows = labelled.where(share < int(1e6 * min(1.0, max_rows / max(count, 1))))
    rows = stored(rows.select("statistics", F.col("label").cast("double").alias("label"), (F.pmod(F.hash(id_col), F.lit(5)) == 0).alias("calibrates")), "labelled-statistics")
    width = len(_KINDS) + 6
    moments = rows.select(F.posexplode("statistics")).groupBy("pos").agg(F.avg("col"), F.stddev_pop("col")).orderBy("pos").collect()
    mean, scale = np.zeros(width), np.ones(width)
    for place, average, spread in moments:
        mean[place], scale[place] = average, max(spread, 1e-3)
    random = np.random.default_rng(seed)
    model = QualityModel(mean, scale, random.normal(0, 1 / WIDTH, (width, FEATURES)), random.uniform(0, 2 * np.pi, FEATURES),
                         np.zeros(FEATURES + 1), np.array([0.0]), np.array([0.5]))
    if not moments:
        return model

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            if batch.num_rows:
                features = model.features(np.stack(batch.column(0).to_numpy(zero_copy_only=False)))
                total += features.T @ np.column_stack([features, batch.column(1).to_numpy(zero_copy_only=False)])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["sums"])

    # At most 16 partitions of a bounded number of rows: their sums fit the driver at any corpus size.
    parts = rows.where(~F.col("calibrates")).select("statistics", "label").coalesce(16).mapInArrow(sums, "sums binary").collect()
    total = sum((np.frombuffer(p[0]).reshape(FEATURES + 1, FEATURES + 2) for p in parts), np.zeros((FEATURES + 1, FEATURES + 2)))
    gram = total[:, :-1]
    model.weights = np.linalg.solve(gram + RIDGE * max(gram[-1, -1], 1) * np.eye(len(gram)), total[:, -1])

    def levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                raw = model.features(np.stack(batch.column(0).to_numpy(zero_copy_only=False))) @ model.weights
                yield pa.RecordBatch.from_arrays([pa.array(np.clip(np.round(raw * BINS), -BINS, 2 * BINS).astype(np.int64)), batch.column(1)], ["level", "label"])

    curve = (rows.where("calibrates").select("statistics", "label").mapInArrow(levels, "level long, label double")
             .groupBy("level").agg(F.avg("label"), F.count("*")).orderBy("level").collect())
    if curve:
        level, chance, weight = (np.array(x, float) for x in zip(*curve, strict=True))
        model.levels, model.chances = level / BINS, isotonic(chance, weight)
    return model


def learn(table: DataFrame, labels: DataFrame, learns_from: Column, id_col: str = "doc_id", label_col: str = "quality") -> QualityModel:
    """A model from the ``document_statistics`` of the labelled ids for which ``learns_from`` holds."""
    known = labels.where(learns_from & F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).alias("label"))
    return fit(table.join(known, id_col), id_col)


def good_documents(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
                   least_score: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that a model learnt from all ``labels`` scores at ``least_score`` or higher."""
    model = learn(document_statistics(docs, id_col, text_col), labels, F.lit(True), id_col, label_col)
    place = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_slices(batch.column(place)):
                yield batch.slice(row, len(texts)).filter(pa.array(model.score(statistics(texts)) >= least_score))

    return docs.mapInArrow(keep, docs.schema)


def score_documents(docs: DataFrame, labels: DataFrame, learns_from: Column, *, id_col: str = "doc_id", text_col: str = "text",
                    label_col: str = "quality") -> DataFrame:
    """id and ``score`` (0 to 1, higher: label 1 likelier) of every row of ``docs``.

    The model is learnt from the labelled rows for which ``learns_from``, a condition on the id, holds.
    Only the text enters a score.  Rows whose id repeats or is null are scored like all others.
    """
    table = document_statistics(docs, id_col, text_col)
    model = learn(table, labels, learns_from, id_col, label_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = model.score(np.stack(batch.column(1).to_numpy(zero_copy_only=False)))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], [id_col, "score"])

    return table.mapInArrow(score, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, score double")
