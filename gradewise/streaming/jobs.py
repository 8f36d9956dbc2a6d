"""Streaming jobs over arriving student records, corrections and exported CSV lines.

Each job takes a streaming DataFrame, an output folder and a checkpoint folder, starts the
query with the given trigger (by default: process what is available, then stop) and
returns the ``StreamingQuery``.  Result readers return the current state of the output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from gradewise.functions.columns import percentage
from gradewise.functions.thresholds import parse_thresholds, thresholds_predicate
from gradewise.operators import aggregates as agg
from gradewise.operators import records as rec
from gradewise.operators.filters import filter_equal
from gradewise.sources import exports
from gradewise.sources.sinks import TIMESTAMP_FORMAT
from gradewise.streaming.tables import BatchRuns, read_result, write_result

AVAILABLE_NOW = {"availableNow": True}
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _start(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start()


def run(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with an ``availableNow`` trigger to finish."""
    query.awaitTermination()
    return query


# ---- append-only outputs ------------------------------------------------------------------

def threshold_extract_stream(records: DataFrame, out: str, checkpoint: str,
                             bounds: Sequence[str] = ("GoOut,3,false", "AttendanceRate,0.8,true"),
                             trigger: dict | None = None) -> StreamingQuery:
    """Append each arriving row that passes every bound to a JSON Lines folder."""
    pred = thresholds_predicate(parse_thresholds(bounds, records.schema))
    writer = records.where(pred).writeStream.format("json").option("timestampFormat", TIMESTAMP_FORMAT)
    return _start(writer.option("path", out), checkpoint, trigger)


def dedup_stream(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append the first copy of each RecordID; later copies, however late, are dropped.

    The set of seen ids is streaming state without a watermark, so it is never evicted.  This
    query therefore keeps its state in RocksDB, on disk instead of in memory.
    """
    conf, provider = records.sparkSession.conf, "spark.sql.streaming.stateStore.providerClass"
    before = conf.get(provider)
    conf.set(provider, ROCKSDB)  # a query keeps the settings it started with
    try:
        return _start(records.dropDuplicates(["RecordID"]).writeStream.format("parquet").option("path", out), checkpoint, trigger)
    finally:
        conf.set(provider, before)


def hourly_school_counts_stream(records: DataFrame, out: str, checkpoint: str, lateness: str = "1 day",
                                trigger: dict | None = None) -> StreamingQuery:
    """Rows per school and hour of RecordedAt, emitted once the watermark closes the hour.

    Rows whose RecordedAt is older than the watermark (max RecordedAt seen minus
    ``lateness``) when they arrive are dropped by the watermark.
    """
    counts = (records.withWatermark("RecordedAt", lateness)
              .groupBy(F.window("RecordedAt", "1 hour"), "SchoolID").agg(F.count(F.lit(1)).alias("n_rows"))
              .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      "SchoolID", "n_rows"))
    return _start(counts.writeStream.outputMode("append").format("parquet").option("path", out), checkpoint, trigger)


# ---- maintained result tables ------------------------------------------------------------

def _keep_result(aggregated: DataFrame, out: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    """Small aggregates: each micro-batch emits the complete result, which becomes the table's newest state."""
    return _start(aggregated.writeStream.outputMode("complete").foreachBatch(lambda batch, batch_id: write_result(batch, out, batch_id)), checkpoint, trigger)


def perfect_rate_stream(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Rows and GPA == 4.0 rows per GoOut, kept current (state: one row per GoOut value)."""
    counts = records.groupBy("GoOut").agg(F.count(F.lit(1)).alias("total_count"),
                                          F.count_if(F.col("GPA") == 4.0).alias("perfect_gpa_count"))
    return _keep_result(counts, out, checkpoint, trigger)


def daily_intake_stream(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Rows per UTC load day and delivering system (SourceFile up to its first '/')."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("LoadedAt") / 86_400_000_000).cast("int"))
    counts = records.groupBy(day.alias("load_date"), F.substring_index("SourceFile", "/", 1).alias("system")) \
        .agg(F.count(F.lit(1)).alias("n_rows"))
    return _keep_result(counts, out, checkpoint, trigger)


def daily_intake_result(spark: SparkSession, out: str) -> DataFrame:
    return read_result(spark, out, "load_date date, system string, n_rows bigint")


def perfect_rate_result(spark: SparkSession, out: str) -> DataFrame:
    counts = read_result(spark, out, "GoOut int, total_count bigint, perfect_gpa_count bigint")
    return counts.withColumn("perfect_gpa_percentage", percentage("perfect_gpa_count", "total_count")) \
        .orderBy(F.col("GoOut").asc_nulls_first())


def group_stats_stream(records: DataFrame, out: str, checkpoint: str, keys: Sequence[str] = ("Romantic", "Race"),
                       measure: str = "GPA", trigger: dict | None = None) -> StreamingQuery:
    """Keep the statistics of ``measure`` per group current: ``out/stats`` holds them as of the last micro-batch.

    Exact medians and modes need every value's count, so each batch adds its own histogram ``(keys, measure) -> n`` to merged runs of
    earlier ones and derives the statistics from a few runs, however many batches have arrived.
    """
    names = [*keys, measure]
    runs = BatchRuns(f"{out}/histogram", lambda parts: parts.groupBy(*names).agg(F.sum("n").alias("n")))

    def write(batch: DataFrame, batch_id: int) -> None:
        part = runs.add(batch.groupBy(*names).agg(F.count(F.lit(1)).alias("n")), batch_id)
        write_result(stats_from_histogram(runs.read(batch.sparkSession, part.schema, batch_id), keys, measure), f"{out}/stats", batch_id)

    return _start(records.select(*names).writeStream.foreachBatch(write), checkpoint, trigger)


def group_stats_result(spark: SparkSession, out: str, keys: str = "Romantic int, Race string", measure: str = "GPA") -> DataFrame:
    """The statistics that ``group_stats_stream`` keeps; ``keys`` names the key columns with their types."""
    names = [f"{kind}_{measure} double" for kind in ("avg", "std", "var", "max", "min", "median", "mode")]
    return read_result(spark, f"{out}/stats", ", ".join([keys, *names]))


def stats_from_histogram(hist: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Group statistics (mean, population std and variance, max, min, exact median, mode) from counts."""
    counted, kc = agg.keys_as(hist, keys, measure, extra=["n"])
    counted = counted.groupBy(*kc, "__v").agg(F.sum("n").alias("__c"))
    return agg.restore_keys(agg.histogram_stats(counted, kc, measure, "__rows").drop("__rows"), keys, kc)


def updates_stream(base: DataFrame, updates: DataFrame, out: str, checkpoint: str, buckets: int = 64,
                   trigger: dict | None = None) -> StreamingQuery:
    """Upsert corrections into the current records table ``out/current``, bucket by bucket.

    The first batch writes the base records to ``out/base``, partitioned into ``buckets`` by RecordID; choose their number so that one bucket
    is a task's work, and keep it on a restart.  Each batch stores a summary of its corrections, then replaces the buckets that they touch: base
    records with everything that all summaries say about them.  Summaries merge with ``max``, so late, reordered, redelivered and repeated
    corrections have no extra effect.  Deleted records stay in the table, marked, so that a bucket that loses its last record is replaced too.

    Rows are dealt to tasks by bucket before copies are dropped and corrections are joined, so each table written shuffles its records once.
    """
    bucket = F.pmod(F.xxhash64("RecordID"), F.lit(buckets)).cast("int")
    keys = ["bucket", "RecordID"]

    def dealt(rows: DataFrame) -> DataFrame:
        return rows.repartitionById(buckets, "bucket")

    runs = BatchRuns(f"{out}/corrections", lambda parts: rec.merged_summary(dealt(parts), keys), partition_by="bucket")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        part = runs.add(dealt(rec.summarize_updates(batch).withColumn("bucket", bucket)), batch_id)
        stored = spark.read.schema(StructType([*base.schema.fields, StructField("bucket", IntegerType())]))
        if batch_id == 0:
            rows = rec.dedup_records(dealt(base.withColumn("bucket", bucket)), *keys)
            rows.write.mode("overwrite").partitionBy("bucket").parquet(f"{out}/base")
            touched = F.lit(True)
        else:
            chosen = [r.bucket for r in part.select("bucket").distinct().collect()]
            if not chosen:
                return
            touched = F.col("bucket").isin(chosen)
        known = runs.read(spark, part.schema, batch_id).where(touched)
        current = rec.apply_summary(dealt(stored.parquet(f"{out}/base").where(touched)), known, deleted="deleted", keys=keys)
        current.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(f"{out}/current")

    return _start(updates.writeStream.foreachBatch(write), checkpoint, trigger)


def current_records(spark: SparkSession, out: str, schema: StructType) -> DataFrame:
    """The current table that ``updates_stream`` maintains; empty before its first batch."""
    try:
        table = spark.read.schema(StructType([*schema.fields, StructField("deleted", BooleanType())])).parquet(f"{out}/current")
    except AnalysisException:
        return spark.createDataFrame([], schema)
    return table.where(~F.col("deleted")).select(schema.names)


def csv_ingest_stream(lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Classify arriving export lines; typed rows and rejected lines go to per-batch folders.

    Folders are named by batch id and replaced on replay, so each landed file is ingested
    exactly once even across restarts.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        classified = exports.classify_lines(batch).persist()
        (filter_equal(classified, "kind", "valid")
         .select("FileName", "LineNo", *[n for n, _ in exports.EXPORT_COLUMNS])
         .write.mode("overwrite").parquet(f"{out}/typed/batch={batch_id}"))
        (filter_equal(classified, "kind", "rejected").select("LineID", "FileName", "LineNo", "Line", "reason")
         .write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch_id}"))
        classified.unpersist()

    return _start(lines.writeStream.foreachBatch(write), checkpoint, trigger)
