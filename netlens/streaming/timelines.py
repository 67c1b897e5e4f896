"""Incremental timelines: throughput and threat counts kept current on a stream.

Records are counted once within a lateness bound: the watermark bounds both
the de-duplication state (``dropDuplicatesWithinWatermark`` on the record
key) and the open time windows. The stored tables stay the full record;
these timelines are the live view.

The sink is an update log: every micro-batch appends the windows it changed,
tagged with its batch id, and the current timeline is the newest version of
each window. Appends are idempotent per batch id, so a replayed micro-batch
cannot double count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from netlens.functions.columns import mib
from netlens.operators import firewall as fw
from netlens.operators import ids
from netlens.session import run_folder

LINE_SCHEMA = "file_name STRING, line_no BIGINT, line STRING"


def landed_line_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A landed Parquet table of lines, one file or a folder of parts, read as a stream of files.

    All parts that have landed form one micro-batch. Parts need not follow each other in time:
    read one by one, a part would find its rows late as soon as another had newer ones.
    """
    # The pattern matches the one name; a stream takes a single file only by a pattern.
    return (spark.readStream.schema(LINE_SCHEMA)
            .parquet(f"{data_dir.rstrip('/')}/{table}.parque[t]"))


def fw_throughput_timeline(lines: DataFrame, lateness: str = "6 hours", bucket: str = "1 minute") -> DataFrame:
    traffic = fw.traffic_rows(fw.routed(fw.lines_of_type(lines, "TRAFFIC")))
    once = traffic.withWatermark("timestamp", lateness).dropDuplicatesWithinWatermark(["serial", "event_id"])
    return (once.groupBy(F.window("timestamp", bucket).alias("w"))
            .agg(F.sum("bytes_sent").alias("tx_bytes"), F.sum("bytes_recv").alias("rx_bytes")))


def ids_throughput_timeline(lines: DataFrame, lateness: str = "6 hours", bucket: str = "1 minute") -> DataFrame:
    rows = ids.decoded(ids.lines_with(lines, "flow")).where((F.col("event_type") == "flow") & F.col("_flow").isNotNull())
    flows = ids.flows_from(rows).where(F.col("timestamp").isNotNull())
    once = flows.withWatermark("timestamp", lateness).dropDuplicatesWithinWatermark(["event_hash"])
    return (once.groupBy(F.window("timestamp", bucket).alias("w"))
            .agg(F.sum(F.coalesce("bytes_toserver", F.lit(0))).alias("tx_bytes"),
                 F.sum(F.coalesce("bytes_toclient", F.lit(0))).alias("rx_bytes")))


def threat_timeline_stream_df(lines: DataFrame, lateness: str = "6 hours", bucket: str = "1 hour") -> DataFrame:
    threats = fw.threat_rows(fw.routed(fw.lines_of_type(lines, "THREAT"))).where(F.col("threat_type") != "url")
    once = threats.withWatermark("timestamp", lateness).dropDuplicatesWithinWatermark(["serial", "event_id"])
    return once.groupBy(F.window("timestamp", bucket).alias("w"), "threat_type").agg(
        F.count(F.lit(1)).alias("hits"))


def run_update_log(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                   interval: str = "15 seconds") -> StreamingQuery:
    """Run an aggregating stream in update mode into an append-only update log at ``path``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .parquet(f"{path}/batch={batch_id}"))

    writer = (stream.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def current_view(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The newest version of every key in an update log."""
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in keys + ["batch_id", "batch"]]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
    return newest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def _timeline(spark: SparkSession, stream: DataFrame, name: str, keys: list[str]) -> DataFrame:
    folder = run_folder(spark, name)
    query = run_update_log(stream, f"{folder}/log", f"{folder}/checkpoint")
    query.awaitTermination()
    return current_view(spark, f"{folder}/log", keys)


def fw_throughput_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute firewall throughput kept by a stream over the landed firewall lines."""
    view = _timeline(spark, fw_throughput_timeline(landed_line_stream(spark, data_dir, "fw_log_lines")),
                     "fw-throughput", ["w"])
    return (view.select(F.col("w.start").alias("minute"), F.col("tx_bytes").cast("bigint"),
                        F.col("rx_bytes").cast("bigint"))
            .withColumn("tx_mib", mib(F.col("tx_bytes"))).withColumn("rx_mib", mib(F.col("rx_bytes"))))


def ids_throughput_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute IDS flow throughput kept by a stream over the landed IDS lines."""
    view = _timeline(spark, ids_throughput_timeline(landed_line_stream(spark, data_dir, "ids_log_lines")),
                     "ids-throughput", ["w"])
    return (view.select(F.col("w.start").alias("minute"), F.col("tx_bytes").cast("bigint"),
                        F.col("rx_bytes").cast("bigint"))
            .withColumn("tx_mib", mib(F.col("tx_bytes"))).withColumn("rx_mib", mib(F.col("rx_bytes"))))


def threat_timeline_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly non-URL threat counts per type kept by a stream over the landed firewall lines."""
    view = _timeline(spark, threat_timeline_stream_df(landed_line_stream(spark, data_dir, "fw_log_lines")),
                     "threat-timeline", ["w", "threat_type"])
    return view.select(F.col("w.start").alias("hour"), "threat_type", F.col("hits").cast("bigint"))


def session_sketch_timeline(lines: DataFrame, lateness: str = "6 hours", lg_config_k: int = 14) -> DataFrame:
    """HLL sketches of the distinct session ids per device serial and hour, kept by a stream.

    Exact distinct counts cannot be maintained on a stream; a sketch per
    (serial, hour) can, and sketches of several hours or devices merge.
    """
    traffic = fw.traffic_rows(fw.routed(fw.lines_of_type(lines, "TRAFFIC")))
    once = traffic.withWatermark("timestamp", lateness).dropDuplicatesWithinWatermark(["serial", "event_id"])
    return once.groupBy("serial", F.window("timestamp", "1 hour").alias("w")).agg(
        F.hll_sketch_agg("session_id", lg_config_k).alias("sketch"))


def hourly_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct sessions per device and hour from sketches kept by a stream."""
    view = _timeline(spark, session_sketch_timeline(landed_line_stream(spark, data_dir, "fw_log_lines")),
                     "session-sketches", ["serial", "w"])
    return view.select("serial", F.col("w.start").alias("hour"),
                       F.hll_sketch_estimate("sketch").cast("double").alias("sessions_est"))
