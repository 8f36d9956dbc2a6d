"""A training corpus from raw documents: filter, clean, deduplicate, mix and pack.

Each stage takes all documents that the stage before it kept, as a table read back from the shared
checkpoint folder, and returns the documents it keeps with the same columns; the last one returns
where each piece of each document lies in the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.llm import line_dedup, mixing, near_duplicates, packing, quality_model
from gradewise.llm.expressions import words
from gradewise.llm.storage import stored
from gradewise.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that a model learnt from ``labels`` finds poor."""
    return quality_model.good_documents(docs, read_table(spark, data_dir, "labels"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave the lines that ten or more documents share only in the first of them; ``n_chars`` follows the text.

    Documents that lose all their text by this go: every line of theirs stands in an earlier document.
    """
    cleaned = line_dedup.drop_frequent_lines(docs, keep_first=True)
    cleaned = cleaned.where((F.col("n_dropped") == 0) | F.col("text").rlike("[^\\x20\\x09-\\x0D]"))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lay the documents out so that every stretch of them follows the sources' target weights."""
    return mixing.in_mixed_order(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents, stretch by stretch, into sequences of 2,048 words."""
    return packing.pack(docs.select("doc_id", "source", F.size(words(F.col("text"))).alias("length")))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_shared_lines),
    ("near-duplicate removal", drop_near_copies),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
