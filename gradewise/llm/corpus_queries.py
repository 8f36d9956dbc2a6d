"""Named corpus queries of ``(spark, data_dir)``: each runs one operator over its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.llm import (line_dedup, mixing, near_duplicates, packing, page_text, phrase_mining, quality_model, quality_rules,
                           secret_scan, token_files, token_packing, vector_search)
from gradewise.llm.expressions import words
from gradewise.session import work_dir
from gradewise.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, at a similarity of 0.85 over five-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"), percent=85)


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A learnt quality score for every document; a third of the ids is held out from learning."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 3
    scored = quality_model.score_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), fold != 1)
    return scored.select("doc_id", (fold == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_id_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents into token segments, read them back, and give each document's place and checksum."""
    path = work_dir(spark, "token-files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer)
    return token_files.token_digests(spark.read.parquet(path))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    texts = page_text.extract_pages(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def documents_without_frequent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, those that ten or more documents share, and a digest of the text left."""
    cleaned = line_dedup.drop_frequent_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def mixed_document_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in a mix whose sources follow the square roots of their sizes."""
    mixed = mixing.mix_sources(read_table(spark, data_dir, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "source", "mix_slot", "mix_offset")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 words; near copies never share a sequence."""
    # Rows without an id go by their text, so that their copies are kept apart too.
    docs = read_table(spark, data_dir, "documents").withColumn("key", F.coalesce("doc_id", F.xxhash64("text")))
    groups = near_duplicates.near_duplicates(docs, id_col="key").where("n_shingles > 0")
    groups = groups.groupBy(F.col("doc_id").alias("key")).agg(F.min("component_id").alias("cluster"))
    lengths = docs.select("key", "doc_id", "source", F.size(words(F.col("text"))).alias("length"))
    return packing.pack(lengths.join(groups, "key", "left"), cluster_col="cluster")


def packed_token_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document's token ids lies in full sequences of 2,048 tokens, with its checksum."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_packing.pack_tokens(read_table(spark, data_dir, "documents"), tokenizer, limit=2048)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, fixed-rule failures and the risk-controlled verdict for every document."""
    judged = quality_rules.judge(read_table(spark, data_dir, "documents").select("doc_id", "lang", "text"), read_table(spark, data_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets found in every document: counts by kind, a digest of the known forms, and all spans."""
    found = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))
    names = F.array(*(F.lit(k) for k in secret_scan.KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] < 3)), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best inner products, in steps of 1/64, of every twentieth embedding against all others."""
    rows = read_table(spark, data_dir, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    vectors = rows.where(F.col("embedding").isNotNull()).where(finite).select("vec_id", steps.alias("components"))
    return vector_search.top_k(vectors, F.col("vec_id") % 20 == 0, 20)


def top_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of two or three words in each language whose words belong together most."""
    return phrase_mining.mine_phrases(read_table(spark, data_dir, "documents"))
