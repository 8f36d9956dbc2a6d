"""Lines that many documents share, counted in levelled sorted runs and removed.

``LineRuns`` keeps how many documents hold each line as tables of (line key, documents), each
sorted by key.  Every added batch becomes a run of level 0; as soon as a level holds ``FAN_IN``
runs they are merged into one run of the next level, so a line's count is spread over few runs
however many batches arrive.  A line's key is the 64-bit hash of the line without white space at
its ends and with A-Z lower-cased; lines without any other character have no key.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradewise.llm.storage import stored

FAN_IN = 3
BATCHES = 3
_BLANKS = " \t\n\x0b\f\r"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _line_keys(text: Column) -> Column:
    """The key of every line of a text, null for a blank one.

    The whole text is lower-cased at once: quickly if it is plain ASCII, else letter by letter, so that
    letters beyond A-Z stay as they are.
    """
    lowered = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))
    bare = F.transform(_lines(lowered), lambda line: F.btrim(line, F.lit(_BLANKS)))
    return F.transform(bare, lambda line: F.when(line != "", F.xxhash64(line)))


class LineRuns:
    """How many documents hold each line, over all batches added so far; with ``firsts``, also the least id among them."""

    def __init__(self, firsts: bool = False) -> None:
        self._levels: list[list[DataFrame]] = [[]]
        self._first = [F.min("first").alias("first")] if firsts else []

    def add(self, batch: DataFrame) -> None:
        """Count a batch of documents, given by ``id`` and their lines' ``keys``, into a new run; merge full levels upwards."""
        lines = batch.select(F.col("id").alias("first"), F.explode(F.array_distinct(F.array_compact("keys"))).alias("key"))
        run = lines.groupBy("key").agg(F.count("*").alias("documents"), *self._first)
        level = 0
        while True:
            if level == len(self._levels):
                self._levels.append([])
            self._levels[level].append(stored(run.sortWithinPartitions("key"), f"line-run-{level}"))
            if len(self._levels[level]) < FAN_IN:
                return
            run = self._merged(self._levels[level])
            self._levels[level] = []
            level += 1

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, runs).groupBy("key").agg(F.sum("documents").alias("documents"), *self._first)

    def frequent(self, min_documents: int) -> DataFrame:
        """Keys (and ``first`` ids, if kept) of the lines that at least ``min_documents`` documents hold."""
        runs = [run for level in self._levels for run in level]
        merged = runs[0] if len(runs) == 1 else self._merged(runs)
        return merged.where(F.col("documents") >= min_documents).drop("documents")


def drop_lines(docs: DataFrame, held: DataFrame, keys: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the lines in ``keys``, plus ``n_lines`` (before) and ``n_dropped``.

    ``held`` has the ``id``, the hash ``text`` and the line ``keys`` (in order, null for a blank line) of every document.  Only they meet the
    keys to drop; the texts get the numbers of the lines to leave out, and the work for a text grows with its length alone.  A null or
    empty text is one empty line and comes back empty.  If ``keys`` names the ``first`` id of each, that document keeps the line.  Rows
    that repeat an id, and rows whose id is null, are treated by their own texts.
    """
    lines = held.select(F.col("id").alias("__id"), F.col("text").alias("__text"), F.posexplode("keys").alias("line", "key"))
    met = lines.where("key IS NOT NULL").join(keys, "key")
    if "first" in keys.columns:
        met = met.where(~F.col("__id").eqNullSafe(F.col("first")))
    found = met.groupBy("__id", "__text").agg(F.collect_set("line").alias("__drop"))
    # Set operations hash their elements, unlike a search for each line.
    kept = F.array_except(F.sequence(F.lit(0), F.size("__lines") - 1), "__drop")
    left = F.when(F.col("__drop").isNull(), F.col("__lines")).otherwise(F.transform(kept, lambda i: F.get("__lines", i)))
    return (docs.join(found, F.col(id_col).eqNullSafe(F.col("__id")) & (F.xxhash64(text_col) == F.col("__text")), "left")
            .withColumn("__lines", _lines(F.col(text_col))).withColumn("__left", left)
            .select(*(F.array_join("__left", "\n").alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns),
                    F.size("__lines").cast("long").alias("n_lines"),
                    (F.size("__lines") - F.size("__left")).cast("long").alias("n_dropped")))


def drop_frequent_lines(docs: DataFrame, min_documents: int = 10, id_col: str = "doc_id",
                        text_col: str = "text", batches: int = BATCHES, keep_first: bool = False) -> DataFrame:
    """Remove every line that at least ``min_documents`` of the documents hold, in all of them.

    With ``keep_first`` the document with the least id keeps the line, so that no text is lost altogether.

    The texts are read once for their line keys, which are stored and added in ``batches``; the result
    is the same for any number of them.
    """
    text = F.xxhash64(text_col)
    held = stored(docs.select(F.col(id_col).alias("id"), text.alias("text"), F.pmod(text, F.lit(batches)).alias("batch"), _line_keys(F.col(text_col)).alias("keys")), "line-keys")
    runs = LineRuns(firsts=keep_first)
    for batch in range(batches):
        runs.add(held.where(F.col("batch") == batch))
    return drop_lines(docs, held, stored(runs.frequent(min_documents), "frequent-lines"), id_col, text_col)
