from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime

from pyspark.sql import functions as F
from netlens.streaming.state import stream_counter_rates
from netlens.streaming import timelines
from netlens.streaming.timelines import current_view, fw_throughput_timeline, run_update_log

T0 = datetime(2024, 3, 5, 10, 0)
POLL_SCHEMA = "device string, ts timestamp, in_octets bigint, out_octets bigint"


def _run_rates(spark, landing, sink, checkpoint):
    stream = spark.readStream.schema(POLL_SCHEMA).option("recursiveFileLookup", "true").parquet(landing)
    query = (stream_counter_rates(stream).writeStream.outputMode("append").format("parquet")
             .option("path", sink).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def _traffic_line(session, generated, sent):
    # A made-up TRAFFIC payload: 35 fields with the bytes sent at position 32.
    f = [""] * 35
    f[0], f[1], f[2], f[3], f[4], f[6] = "1", generated, "SN9", "TRAFFIC", "end", generated
    f[7], f[8], f[22], f[24], f[25], f[30], f[32], f[33] = "10.9.0.1", "192.0.2.1", str(session), "1", "2", \
        "allow", str(sent), "1"
    return ",".join(f)


def test_timeline_counts_each_record_once_within_the_lateness_bound(spark):
    run = tempfile.mkdtemp(prefix="netlens-timeline-")
    schema = "file_name string, line_no bigint, line string"
    batch1 = [("a.log", 1, _traffic_line(1, "2024/03/05 10:00:10", 100)),
              ("a.log", 2, _traffic_line(2, "2024/03/05 12:00:10", 7))]
    batch2 = [("b.log", 1, _traffic_line(1, "2024/03/05 10:00:10", 100)),
              ("b.log", 2, _traffic_line(3, "2024/03/05 10:00:40", 5)),
              ("b.log", 3, _traffic_line(4, "2024/03/05 09:00:00", 9))]
    spark.createDataFrame(batch1, schema).write.parquet(f"{run}/landing/1")
    spark.createDataFrame(batch2, schema).write.parquet(f"{run}/landing/2")
    lines = (spark.readStream.schema(schema).option("recursiveFileLookup", "true")
             .option("maxFilesPerTrigger", "1").parquet(f"{run}/landing"))
    query = run_update_log(fw_throughput_timeline(lines, lateness="3 hours"), f"{run}/log", f"{run}/ckpt")
    query.awaitTermination()
    view = current_view(spark, f"{run}/log", ["w"]).select(F.col("w.start").alias("minute"), "tx_bytes")
    got = {r.minute: r.tx_bytes for r in view.collect()}
    # Local times are Chicago (UTC-6). After the first batch the watermark is 18:00:10 UTC
    # minus 3 hours: the copy of session 1 and session 3 are within it, the copy counting
    # once; session 4 (15:00:00 UTC) is older than the bound and is dropped.
    assert got == {datetime(2024, 3, 5, 16, 0): 105, datetime(2024, 3, 5, 18, 0): 7}


def test_session_sketches_on_a_stream_match_the_batch_estimate(spark, odd_dir):
    from netlens.operators import firewall as fw
    from netlens.operators.traffic import hourly_sessions_estimate
    from netlens.streaming.timelines import session_sketch_timeline
    run = tempfile.mkdtemp(prefix="netlens-sketch-")
    lines = (spark.readStream.schema("file_name string, line_no bigint, line string")
             .option("pathGlobFilter", "fw_log_lines.parquet").parquet(odd_dir))
    run_update_log(session_sketch_timeline(lines, lateness="30 days"), f"{run}/log", f"{run}/ckpt").awaitTermination()
    view = current_view(spark, f"{run}/log", ["serial", "w"])
    got = {(r.serial, r.hour): r.est for r in view.select(
        "serial", F.col("w.start").alias("hour"), F.hll_sketch_estimate("sketch").alias("est")).collect()}
    batch = hourly_sessions_estimate(fw.fw_traffic(spark.read.parquet(f"{odd_dir}/fw_log_lines.parquet")))
    want = {(r.serial, r.hour): r.sessions_est for r in batch.collect()}
    assert set(got) == set(want)
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in want.items())


def _landed_newest_first(table, newest, oldest, spark):
    """A landed table in three parts: the newer lines, a copy of them, and last the older lines."""
    folder = tempfile.mkdtemp(prefix="netlens-parts-")
    for k, lines in enumerate((newest, newest, oldest)):
        part = spark.createDataFrame([(f"{k}.log", i, line) for i, line in enumerate(lines, 1)], timelines.LINE_SCHEMA)
        part.coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")
        for name in os.listdir(f"{folder}/{table}.parquet"):
            path = f"{folder}/{table}.parquet/{name}"
            if os.path.getmtime(path) > 1_700_000_100:
                os.utime(path, (1_700_000_000 + k, 1_700_000_000 + k))
    return folder


def test_firewall_throughput_counts_parts_that_land_out_of_time_order(spark):
    folder = _landed_newest_first("fw_log_lines", [_traffic_line(1, "2024/03/08 10:00:10", 100)],
                                  [_traffic_line(2, "2024/03/05 10:00:10", 7)], spark)
    assert sorted(r.tx_bytes for r in timelines.fw_throughput_stream(spark, folder).collect()) == [7, 100]


def test_hourly_sessions_count_parts_that_land_out_of_time_order(spark):
    folder = _landed_newest_first("fw_log_lines", [_traffic_line(1, "2024/03/08 10:00:10", 100)],
                                  [_traffic_line(k, "2024/03/05 10:00:10", 7) for k in (2, 3)], spark)
    assert sorted(round(r.sessions_est) for r in timelines.hourly_sessions_stream(spark, folder).collect()) == [1, 2]


def test_ids_throughput_counts_parts_that_land_out_of_time_order(spark):
    def flow(time, sent):
        # A made-up flow event.
        return json.dumps({"timestamp": time, "flow_id": sent, "event_type": "flow", "src_ip": "10.9.0.1",
                           "dest_ip": "192.0.2.1", "flow": {"bytes_toserver": sent, "bytes_toclient": 1}})

    folder = _landed_newest_first("ids_log_lines", [flow("2024-03-08T10:00:10.000000-0600", 100)],
                                  [flow("2024-03-05T10:00:10.000000-0600", 7)], spark)
    assert sorted(r.tx_bytes for r in timelines.ids_throughput_stream(spark, folder).collect()) == [7, 100]


def test_threat_timeline_counts_parts_that_land_out_of_time_order(spark):
    def threat(time):
        return _traffic_line(1, time, 1).replace("TRAFFIC,end", "THREAT,virus")

    folder = _landed_newest_first("fw_log_lines", [threat("2024/03/08 10:00:10")], [threat("2024/03/05 10:00:10")], spark)
    got = timelines.threat_timeline_stream(spark, folder).collect()
    assert [(r.threat_type, r.hits) for r in got] == [("virus", 1)] * 2


def _plan(spark, capsys, timeline, table):
    folder = tempfile.mkdtemp(prefix="netlens-plan-")
    spark.createDataFrame([], timelines.LINE_SCHEMA).write.parquet(f"{folder}/{table}.parquet")
    timeline(timelines.landed_line_stream(spark, folder, table)).explain()
    return capsys.readouterr().out


def test_threat_timeline_splits_only_lines_that_may_hold_threats(spark, capsys):
    plan = _plan(spark, capsys, timelines.threat_timeline_stream_df, "fw_log_lines")
    assert "THREAT) > 0" in plan


def test_ids_throughput_parses_only_lines_that_may_hold_flows(spark, capsys):
    plan = _plan(spark, capsys, timelines.ids_throughput_timeline, "ids_log_lines")
    assert 'Contains(line' in plan and '"flow")' in plan
