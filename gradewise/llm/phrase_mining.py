"""Phrases whose words occur together far more often than apart, mined from sorted occurrence relations.

An occurrence relation of length k lists, in text order, where each frequent phrase of k words stands.  It is
stored by blocks of documents, a block being what one task can hold.  The next length follows by relational steps:

* merge-join the relation with itself on the piece and the adjacent place: two phrases that overlap in all but
  one word make one longer phrase (places leave a gap between pieces, so that no phrase crosses it);
* group and count the joined rows, first within a block, then over all blocks;
* semi-join them with the phrases that are frequent, which gives the relation of the next length.

Phrases are known by numbers and compared exactly.  A block sends each of its phrases on once, so a phrase that
fills the corpus costs one row a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradewise.llm.shingles import text_slices
from gradewise.llm.storage import stored

BLOCK_BYTES = 1 << 24
_RELATION = "block long, n int, places binary, phrases binary"
_WORDS = f"{_RELATION}, words array<struct<lang:string,word:string,n:long>>"
_PAIRS = "block long, first long, second long, n long"

# Lower-cases A-Z; the characters that end a piece become line feeds.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[list(b".,;:!?\n\x0b\x0c\r")] = 10
_PART = np.isin(np.arange(256), [9, 10, 32])


def _packed(values: np.ndarray) -> bytes:
    return pa.compress(np.ascontiguousarray(values), codec="zstd", asbytes=True)


def _unpacked(data: bytes, count: int, kind: str) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, count * np.dtype(kind).itemsize, codec="zstd"), kind)


def _relation(block: int, places: np.ndarray, phrases: np.ndarray) -> list[pa.Array]:
    """One row: places by their differences, and the phrase at each."""
    steps = np.diff(places, prepend=0).astype("<i4")
    return [pa.array([block], pa.int64()), pa.array([len(places)], pa.int32()), pa.array([_packed(steps)], pa.binary()), pa.array([_packed(phrases)], pa.binary())]


def _occurrences(row: dict, kind: str = "<i8") -> tuple[np.ndarray, np.ndarray]:
    return np.cumsum(_unpacked(row["places"], row["n"], "<i4"), dtype=np.int64), _unpacked(row["phrases"], row["n"], kind)


def _word_occurrences(texts: pa.Array, langs: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Every word's place and number, and for each number the language, word and count."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = _PLAIN[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]]
    offsets = offsets - offsets[0]
    begins = ~_PART[raw]
    begins[1:] &= _PART[raw[:-1]]
    edges = offsets[:-1][offsets[:-1] < len(raw)]
    begins[edges] = ~_PART[raw[edges]]
    starts = np.flatnonzero(begins)
    text = np.searchsorted(offsets, starts, "right") - 1
    places = np.arange(len(starts)) + np.searchsorted(np.flatnonzero(raw == 10), starts) + text
    plain = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(raw))
    words = pc.ascii_split_whitespace(plain).flatten()
    words = words.filter(pc.not_equal(words, "")).dictionary_encode()
    langs = langs.dictionary_encode()
    size = max(1, len(words.dictionary))
    own = langs.indices.to_numpy(zero_copy_only=False).astype(np.int64)[text] * size + words.indices.to_numpy(zero_copy_only=False)
    groups, numbers, counts = np.unique(own, return_inverse=True, return_counts=True)
    table = pa.StructArray.from_arrays([langs.dictionary.take(pa.array(groups // size)), words.dictionary.take(pa.array(groups % size)).cast(pa.string()),
                                        pa.array(counts.astype(np.int64))], ["lang", "word", "n"])
    return places, numbers.astype("<i4"), table


def _read_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        for row, texts in text_slices(batch.column(1), BLOCK_BYTES):
            places, numbers, table = _word_occurrences(texts, batch.column(0).slice(row, len(texts)))
            words = pa.ListArray.from_arrays(pa.array([0, len(table)], pa.int32()), table)
            yield pa.RecordBatch.from_arrays([*_relation(block, places, numbers), words], ["block", "n", "places", "phrases", "words"])
            block += 1


def _keep_frequent_words(relation: pa.Table, frequent: pa.Table) -> pa.Table:
    """The relation of one block with only its frequent words, by their global numbers."""
    rows = []
    for row in relation.to_pylist():
        places, numbers = _occurrences(row, "<i4")
        known = np.full(int(numbers.max(initial=-1)) + 1, -1, np.int64)
        known[frequent["number"].to_numpy()] = frequent["id"].to_numpy()
        phrases = known[numbers]
        rows.append(pa.RecordBatch.from_arrays(_relation(row["block"], places[phrases >= 0], phrases[phrases >= 0]), ["block", "n", "places", "phrases"]))
    return pa.Table.from_batches(rows, _schema())


def _schema() -> pa.Schema:
    return pa.schema([("block", pa.int64()), ("n", pa.int32()), ("places", pa.binary()), ("phrases", pa.binary())])


def _adjacent(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge-join on adjacent places: the place of each pair, the pair as one number, and the phrases that the numbers are made of."""
    places, phrases = _occurrences(row)
    left = np.flatnonzero(np.diff(places) == 1)
    known, codes = np.unique(phrases, return_inverse=True)
    return places[left], codes[left] * len(known) + codes[left + 1], known


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            _, pairs, known = _adjacent(row)
            groups, counts = np.unique(pairs, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(pa.scalar(row["block"], pa.int64()), len(groups)), pa.array(known[groups // max(1, len(known))]),
                 pa.array(known[groups % max(1, len(known))]), pa.array(counts.astype(np.int64))], ["block", "first", "second", "n"])


def _keep_frequent_pairs(relation: pa.Table, frequent: pa.Table) -> pa.Table:
    """The relation of the next length for one block."""
    rows = []
    for row in relation.to_pylist():
        places, pairs, known = _adjacent(row)
        if frequent.num_rows:
            wanted = np.searchsorted(known, frequent["first"].to_numpy()) * len(known) + np.searchsorted(known, frequent["second"].to_numpy())
            order = np.argsort(wanted)
            at = np.minimum(np.searchsorted(wanted[order], pairs), len(order) - 1)
            kept = wanted[order][at] == pairs
            places, phrases = places[kept], frequent["id"].to_numpy()[order][at[kept]]
        else:
            places, phrases = places[:0], places[:0]
        rows.append(pa.RecordBatch.from_arrays(_relation(row["block"], places, phrases), ["block", "n", "places", "phrases"]))
    return pa.Table.from_batches(rows, _schema())


def _frequent(groups: DataFrame, keys: list[str], min_count: int) -> DataFrame:
    """Groups of all blocks that occur often enough together: their count ``f``, a common ``id``, and ``own`` in one row of each."""
    same = Window.partitionBy(*keys)
    rows = groups.withColumn("row", F.monotonically_increasing_id())
    rows = rows.withColumns({"f": F.sum("n").over(same), "id": F.min("row").over(same)}).where(F.col("f") >= min_count)
    return rows.withColumn("own", F.col("row") == F.col("id")).drop("row", "n")


def _next_relation(relation: DataFrame, frequent: DataFrame, keep) -> DataFrame:
    return relation.groupBy("block").cogroup(frequent.groupBy("block")).applyInArrow(keep, _RELATION)


def _longer(groups: DataFrame, shorter: DataFrame) -> DataFrame:
    """Phrases one word longer than ``shorter``; ``heads`` and ``tails`` count their first and last 1, 2, ... words."""
    a = shorter.select(F.col("id").alias("first"), "lang", F.col("phrase").alias("head"), "heads")
    b = shorter.select(F.col("id").alias("second"), F.substring_index("phrase", " ", -1).alias("word"), "tails")
    rows = groups.where("own").select("id", "first", "second", "f").join(a, "first").join(b, "second")
    return rows.select("id", "first", "second", "lang", F.concat_ws(" ", "head", "word").alias("phrase"), "f",
                       F.array_append("heads", F.col("f")).alias("heads"), F.array_append("tails", F.col("f")).alias("tails"))


def _weakest_cut(length: int) -> Column:
    """The cut with the lowest score, the first of equals.  Decimals keep the products exact."""
    exact = lambda c: c.cast("decimal(18,0)")
    cuts = []
    for k in range(1, length):
        left, right = F.get("heads", F.lit(k - 1)), F.get("tails", F.lit(length - k - 1))
        score = F.call_function("div", exact(F.col("f")) * exact(F.col("f")) * F.lit(1_000_000).cast("decimal(7,0)"), exact(left) * exact(right))
        cuts.append(F.struct(score.alias("score"), F.lit(k).alias("k"), left.alias("l"), right.alias("r")))
    return F.array_min(F.array(*cuts))


def mine_phrases(df: DataFrame, *, text_col: str = "text", lang_col: str = "lang", max_words: int = 3, min_count: int = 10,
                 covered_percent: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to ``max_words`` words of each language, by how much their words belong together.

    Texts are lower-cased (A-Z) and cut into pieces at ``. , ; : ! ?`` and line ends; phrases lie within a piece.  A phrase must
    occur ``min_count`` times (``a``).  Its score is a * a / (l * r) in millionths, where l and r count the two parts of the cut that
    scores lowest.  Phrases inside a longer one that has at least ``covered_percent`` percent of their count are left out.  ``n`` counts
    the language's words.  Equal scores go by count, then by phrase.  Null texts are empty, a null language is ``und``; repeated rows
    count each time; other columns are ignored; an empty table gives no rows.
    """
    texts = df.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).cast("string").alias("text"))
    words = stored(texts.mapInArrow(_read_words, _WORDS), "word-occurrences")
    groups = words.select("block", F.posexplode("words").alias("number", "w")).select("block", "number", "w.*")
    totals = groups.groupBy("lang").agg(F.sum("n").alias("n"))
    frequent = stored(_frequent(groups, ["lang", "word"], min_count), "frequent-words")
    relation = stored(_next_relation(words.drop("words"), frequent.select("block", "number", "id"), _keep_frequent_words), "phrase-occurrences-1")
    phrases = frequent.where("own").select("id", "lang", F.col("word").alias("phrase"), "f", F.array("f").alias("heads"), F.array("f").alias("tails"))

    found: list[DataFrame] = []
    for length in range(2, max_words + 1):
        frequent = stored(_frequent(relation.mapInArrow(_count_pairs, _PAIRS), ["first", "second"], min_count), f"frequent-phrases-{length}")
        phrases = stored(_longer(frequent, phrases), f"phrases-{length}")
        if found:
            # Whatever a still longer phrase covers, the one between them covers too.
            around = phrases.select(F.explode(F.array("first", "second")).alias("id"), "f").groupBy("id").agg(F.max("f").alias("longer"))
            found[-1] = found[-1].join(around, "id", "left").where(F.coalesce(100 * F.col("longer") < covered_percent * F.col("f"), F.lit(True)))
        found.append(phrases.withColumn("cut", _weakest_cut(length)))
        if length < max_words:
            relation = stored(_next_relation(relation, frequent.select("block", "first", "second", "id"), _keep_frequent_pairs), f"phrase-occurrences-{length}")

    columns = ["lang", "phrase", F.col("f").alias("a"), "cut.l", "cut.r", "cut.score"]
    rated = found[0].select(*columns)
    for more in found[1:]:
        rated = rated.unionByName(more.select(*columns))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each share of a language first, so that no task ranks all phrases of a large language.
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    best = rated.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
