"""Running counters over the action log read as a stream.

The log is read with Structured Streaming's file source. Aggregation state
lives in the checkpoint folder, so a restarted query resumes from the last
committed micro-batch without counting any row twice. Each micro-batch
emits only the keys it changed (update mode); the sink appends them under
their batch id, and the current result is the latest row of every key.
Replayed batches write identical rows, so taking one of them is exact.

No watermark is set by default: late rows must still count in their own
hour or assignment. The state is one short row per assignment and problem, or
per hour and action; pass ``watermark`` to bound it when a lateness
limit is acceptable.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnlens.functions.exprs import ACTIONS, count_if
from learnlens.session import is_dir
from learnlens.sources.tables import SCHEMAS


def read_log_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """The action log as a stream; ``source`` is a folder of log files or one file.

    A single file is read through its folder with a file-name filter, since
    the file source watches folders. A batch takes all new files unless
    ``files_per_trigger`` bounds it.
    """
    reader = spark.readStream.schema(SCHEMAS["action_logs"])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    is_csv = source.rstrip("/").endswith(".csv")
    if not is_dir(spark, source):
        reader = reader.option("pathGlobFilter", os.path.basename(source))
        source = os.path.dirname(source)
    if is_csv:
        return reader.option("header", True).option("mode", "FAILFAST").option("escape", '"').csv(source)
    return reader.parquet(source)


def _run_update_query(agg: DataFrame, out_dir: str, checkpoint: str) -> None:
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(os.path.join(out_dir, f"batch_id={batch_id}"))

    q = (agg.writeStream.outputMode("update").foreachBatch(sink)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def latest_per_key(spark: SparkSession, out_dir: str, keys: list[str]) -> DataFrame:
    """The current value of every key: its row from the highest batch id."""
    rows = spark.read.parquet(out_dir)
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn", "batch_id")


def assignment_progress(stream: DataFrame, watermark: str | None = None) -> DataFrame:
    """Counts per assignment and problem, so that no state row grows with its assignment."""
    s = stream.withWatermark("timestamp", watermark) if watermark else stream
    a = F.col("action")
    return s.groupBy("assignment_log_id", "problem_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        count_if(a == "problem_started").alias("n_started"),
        count_if(a == "problem_finished").alias("n_finished"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
        F.max(F.coalesce(a == "assignment_finished", F.lit(False))).alias("finished"))


def hourly_action_counts(stream: DataFrame, watermark: str | None = None) -> DataFrame:
    s = stream.withWatermark("timestamp", watermark) if watermark else stream
    return (s.where(F.col("action").isin(*ACTIONS))
            .groupBy(F.window("timestamp", "1 hour").alias("w"), "action")
            .agg(F.count(F.lit(1)).alias("n_events"))
            .select(F.col("w.start").alias("window_start"), "action", "n_events"))


def assignment_progress_stream(spark: SparkSession, source: str, state_dir: str,
                               watermark: str | None = None) -> DataFrame:
    """Run the per-assignment progress stream to the end of its input; return the result."""
    out = os.path.join(state_dir, "output")
    _run_update_query(assignment_progress(read_log_stream(spark, source), watermark), out,
                      os.path.join(state_dir, "checkpoint"))
    return latest_per_key(spark, out, ["assignment_log_id", "problem_id"]).groupBy("assignment_log_id").agg(
        *[F.sum(c).alias(c) for c in ("n_events", "n_started", "n_finished")],
        F.count("problem_id").alias("n_problems"), F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"), F.max("finished").alias("finished"))


def hourly_action_counts_stream(spark: SparkSession, source: str, state_dir: str,
                                watermark: str | None = None) -> DataFrame:
    """Run the hourly action-count stream to the end of its input; return the result."""
    out = os.path.join(state_dir, "output")
    _run_update_query(hourly_action_counts(read_log_stream(spark, source), watermark), out,
                      os.path.join(state_dir, "checkpoint"))
    return latest_per_key(spark, out, ["window_start", "action"]).select(
        "window_start", "action", "n_events")
