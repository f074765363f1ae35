"""The change feed as a stream: merged accidents, running summaries, dedup, counts, alerts.

Deliveries land as Parquet files in a folder and are read with a declared schema.
Each job processes everything that has landed and stops (``availableNow``); its
checkpoint folder records progress, so the next start resumes after the last
processed file, and a restart neither loses nor repeats a delivery.

* Stateless or idempotent sinks (the merged table, per-batch delta folders) run in
  ``foreachBatch`` and key every write by the micro-batch id, so a replayed batch
  overwrites its own output.
* Re-deliveries are recognised by comparing each micro-batch with the deliveries stored
  before for the same arrival dates, so no delivery is lost however late its file lands.
* Event-time windows use Spark's watermark, because there later arrivals are to be dropped.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roadlens.functions.time import as_event_time, from_event_time
from roadlens.operators.merge import feed_versions, normalized_op, surviving
from roadlens.plans.feed import read_summary, touched_years, write_summaries
from roadlens.schemas import FEED_COLUMNS, FEED_SCHEMA
from roadlens.session import checkpoint_root
from roadlens.sources import merged_table


def feed_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Deliveries as they land, with event-time columns for watermarks."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return (
        reader.parquet(landing)
        .withColumn("_arrived", as_event_time("received_at"))
        .withColumn("_started", as_event_time("start_time"))
    )


def run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {err}")


def _writer(df: DataFrame, checkpoint: str, mode: str = "append"):
    return df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).trigger(availableNow=True)


# --- dedup, alerts, hourly counts: each delivery once -----------------------------------


def _stored_deliveries(spark: SparkSession, out: str, columns: list[str]) -> DataFrame:
    fields = [f for f in FEED_SCHEMA.fields if f.name in columns]
    schema = T.StructType([*fields, T.StructField("batch", T.LongType()), T.StructField("day", T.DateType())])
    return spark.read.schema(schema).parquet(out)


def _store_new_deliveries(stream: DataFrame, out: str, checkpoint: str, columns: list[str]) -> None:
    """Store each delivery of ``stream`` once, by micro-batch and arrival date.

    A re-delivery is an exact copy, so it has the arrival date of the original, and only
    the stored deliveries of a micro-batch's own dates are read to recognise it.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = batch.select(*columns, F.to_date("received_at").alias("day")).dropDuplicates(["feed_seq"])
        if batch_id > 0:
            days = [r.day for r in new.select("day").distinct().collect()]
            earlier = _stored_deliveries(spark, out, columns).where((F.col("batch") < batch_id) & F.col("day").isin(days))
            new = new.join(earlier.select("day", "feed_seq"), ["day", "feed_seq"], "left_anti")
        (
            new.write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy("day")
            .parquet(f"{out}/batch={int(batch_id)}")
        )

    run_to_end(_writer(stream, checkpoint).foreachBatch(write).start())


def run_dedup_deliveries(spark: SparkSession, landing: str, out: str, checkpoint: str) -> None:
    _store_new_deliveries(feed_stream(spark, landing), out, checkpoint, FEED_COLUMNS)


def read_dedup_deliveries(spark: SparkSession, out: str) -> DataFrame:
    return _stored_deliveries(spark, out, FEED_COLUMNS).select(*FEED_COLUMNS)


ALERT_COLUMNS = ["feed_seq", "id", "severity", "state", "start_time", "received_at"]


def run_severe_accident_alerts(
    spark: SparkSession, landing: str, out: str, checkpoint: str, min_severity: int = 3
) -> None:
    severe = feed_stream(spark, landing).where(
        (normalized_op("op") == "upsert") & (F.col("severity") >= F.lit(min_severity))
    )
    _store_new_deliveries(severe, out, checkpoint, ALERT_COLUMNS)


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    return _stored_deliveries(spark, out, ALERT_COLUMNS).select(*ALERT_COLUMNS)


ARRIVAL_COLUMNS = ["feed_seq", "received_at", "op"]


def run_hourly_arrivals(spark: SparkSession, landing: str, out: str, checkpoint: str) -> None:
    """Keep what the count of deliveries per arrival hour needs, as deliveries land."""
    _store_new_deliveries(feed_stream(spark, landing), out, checkpoint, ARRIVAL_COLUMNS)


def read_hourly_arrivals(spark: SparkSession, out: str) -> DataFrame:
    """Deliveries per hour of arrival so far, by operation."""
    op = normalized_op("op")
    hour = F.window(as_event_time("received_at"), "1 hour")
    counts = _stored_deliveries(spark, out, ARRIVAL_COLUMNS).groupBy(hour).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(op == "upsert").alias("upserts"),
        F.count_if(op == "delete").alias("deletes"),
    )
    return counts.select(from_event_time(F.col("window.start")).alias("window_start"), "deliveries", "upserts", "deletes")


# --- windows over event time ------------------------------------------------------------


def _batch_writer(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={int(batch_id)}")

    return write


def run_event_time_windows(
    spark: SparkSession, landing: str, out: str, checkpoint: str, lateness: str = "2 hours"
) -> None:
    """Accidents per hour of start time and state; windows close after ``lateness``.

    A delivery whose start time is older than the watermark (the latest start time
    seen minus ``lateness``) is dropped, and each closed window is written once.
    """
    stream = feed_stream(spark, landing).where(F.col("_started").isNotNull())
    kept = stream.withWatermark("_started", lateness).dropDuplicatesWithinWatermark(["feed_seq"])
    ups = kept.where((normalized_op("op") == "upsert") & F.col("state").isNotNull())
    counts = ups.groupBy(F.window("_started", "1 hour"), "state").agg(F.count(F.lit(1)).alias("accidents"))
    rows = counts.select(
        from_event_time(F.col("window.start")).alias("window_start"),
        from_event_time(F.col("window.end")).alias("window_end"),
        "state",
        "accidents",
    )
    run_to_end(_writer(rows, checkpoint).format("parquet").start(out))


def read_event_time_windows(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(
        "window_start timestamp_ntz, window_end timestamp_ntz, state string, accidents bigint"
    ).parquet(out)


def run_state_sessions(spark: SparkSession, landing: str, out: str, checkpoint: str, gap: str = "30 minutes") -> None:
    """Bursts of upserts per state separated by ``gap`` of start time; nothing dropped as late.

    Sessions may merge when a late delivery fills a gap, so the full session table
    is emitted each micro-batch (complete mode) and the latest emission is kept. Every
    delivery number stays in the state too, so that no re-delivery counts twice.
    """
    stream = feed_stream(spark, landing).dropDuplicates(["feed_seq"])
    ups = stream.where(
        (normalized_op("op") == "upsert") & F.col("state").isNotNull() & F.col("_started").isNotNull()
    )
    # Spark joins events exactly one gap apart; a microsecond less keeps them separate.
    window = F.session_window("_started", f"{gap} -1 microseconds")
    sessions = ups.groupBy("state", window).agg(F.count(F.lit(1)).alias("deliveries"))
    rows = sessions.select(
        "state",
        from_event_time(F.col("session_window.start")).alias("session_start"),
        from_event_time(F.col("session_window.end") + F.expr("INTERVAL 0.000001 SECOND")).alias("session_end"),
        "deliveries",
    )
    run_to_end(_writer(rows, checkpoint, "complete").foreachBatch(_batch_writer(out)).start())


def read_state_sessions(spark: SparkSession, out: str) -> DataFrame:
    rows = spark.read.parquet(out)
    last = rows.agg(F.max("batch").alias("b")).first().b
    return rows.where(F.col("batch") == F.lit(last)).select("state", "session_start", "session_end", "deliveries")


# --- the merged accidents table and the summaries that follow it -------------------------


def run_feed_upsert(
    spark: SparkSession,
    landing: str,
    table_path: str,
    checkpoint: str,
    accidents: DataFrame,
    summaries_out: str | None = None,
) -> None:
    """Merge landed deliveries into the stored accidents; optionally keep summaries current.

    On first use the table is started from ``accidents``. Each micro-batch rewrites the
    partitions of the table that its ids fall in and, with ``summaries_out``, the summaries
    of the years it touched. A micro-batch that is replayed after a stop merges to the same
    rows, and the years it touched are read from where its first try noted them.
    """
    merged_table.start_table(accidents, table_path)
    checkpoint_root(spark)
    if summaries_out and not _has_summaries(spark, summaries_out):
        write_summaries(read_merged(spark, table_path), None, summaries_out)

    def apply(batch: DataFrame, batch_id: int) -> None:
        versions = feed_versions(batch)
        touched = f"{summaries_out}/touched/batch={int(batch_id)}"
        if summaries_out:
            touched_years(versions, table_path).write.mode("append").parquet(touched)
        merged_table.merge_versions(versions, table_path)
        if summaries_out:
            years = spark.read.schema("year long").parquet(touched).distinct()
            write_summaries(read_merged(spark, table_path), None, summaries_out, years)

    stream = feed_stream(spark, landing).select(*FEED_COLUMNS)
    run_to_end(_writer(stream, checkpoint).foreachBatch(apply).start())


def _has_summaries(spark: SparkSession, summaries_out: str) -> bool:
    """Whether the last of the summaries has been written."""
    try:
        return bool(spark.read.parquet(f"{summaries_out}/weather").columns)
    except AnalysisException:
        return False


def read_merged(spark: SparkSession, table_path: str) -> DataFrame:
    return surviving(merged_table.read_versions(spark, table_path))


def read_running_totals(spark: SparkSession, summaries_out: str) -> DataFrame:
    return read_summary(spark, summaries_out, "totals")


def read_running_weather(spark: SparkSession, summaries_out: str) -> DataFrame:
    return read_summary(spark, summaries_out, "weather")
