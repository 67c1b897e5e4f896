from __future__ import annotations

import gzip
import os
import tempfile
from datetime import date

from pyspark.sql import functions as F

from netlens.operators import firewall as fw
from netlens.operators import ids
from netlens.sources import store
from netlens.sources.landed import landed_table, read_logs
from netlens.sources.schemas import METRICS_SHORT_DDL
from tests.conftest import read_lines


def _folder():
    return tempfile.mkdtemp(prefix="netlens-run-")


def _land(rows, folder):
    """Write (file_name, line_no, line) rows as files under ``folder`` (gzip for '.gz')."""
    files = {}
    for name, no, line in rows:
        files.setdefault(name, {})[no] = line
    for name, lines in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        data = b"".join(lines[i].encode("utf-8") + b"\n" for i in sorted(lines))
        with (gzip.open(path, "wb") if name.endswith(".gz") else open(path, "wb")) as out:
            out.write(data)


def _counts(spark, root, tables):
    return {r.table_name: r.rows for r in store.table_rows(spark, root, tables).collect()}


def test_append_keeps_the_first_stored_row(spark, small_dir):
    root = _folder()
    traffic = fw.fw_traffic(landed_table(spark, small_dir, "fw_log_lines"))
    changed = traffic.withColumn("bytes_sent", F.lit(-1))
    store.append_new(spark, traffic, root, "fw_traffic")
    store.append_new(spark, changed, root, "fw_traffic")
    stored = store.read_table(spark, root, "fw_traffic")
    assert stored.count() == traffic.count()
    assert stored.where(F.col("bytes_sent") == -1).count() == 0


def test_rebuild_replaces_only_the_chosen_dates(spark, small_dir):
    root = _folder()
    threat = fw.fw_threat(landed_table(spark, small_dir, "fw_log_lines"))
    store.append_new(spark, threat.withColumn("category", F.lit("(9999)")), root, "fw_threat")
    store.rebuild_partitions(spark, threat, root, "fw_threat", date(2024, 3, 6), date(2024, 3, 8))
    stored = store.read_table(spark, root, "fw_threat")
    inside = F.col("event_date").between(F.lit(date(2024, 3, 6)), F.lit(date(2024, 3, 8)))
    assert stored.where(inside).exceptAll(threat.where(inside)).count() == 0
    assert stored.where(~inside).where(F.col("category") != "(9999)").count() == 0
    assert stored.count() == threat.count()


def test_mixed_schema_read(spark):
    root = _folder()
    short = spark.createDataFrame([("d", None, 1.0, 2.0, 3.0, 4, 5.0, 6, 7, "active", date(2024, 3, 5))],
                                  METRICS_SHORT_DDL).withColumn("ts", F.current_timestamp())
    short.write.partitionBy("event_date").parquet(store.table_path(root, "device_metrics"))
    got = store.read_table(spark, root, "device_metrics").collect()[0]
    assert (got.cpu_pct, got.sess_tcp, got.cps, got.throughput_out) == (1.0, None, None, 7)


def test_landed_files_round_trip(spark, small_dir):
    folder = _folder()
    rows = sorted(set(read_lines(small_dir, "ids_log_lines") + read_lines(small_dir, "fw_log_lines")))
    _land(rows, folder)
    got = sorted((r.file_name, r.line_no, r.line) for r in read_logs(spark, folder).collect())
    assert got == sorted(rows)


def test_large_files_are_numbered_without_moving_their_lines(spark):
    folder = _folder()
    rows = [(name, i, f"line {i} of {name}") for name in ("a/b.log", "c.log", "d.log.gz") for i in range(1, 400)]
    _land(rows, folder)
    settings = {"spark.sql.files.maxPartitionBytes": "1000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    previous = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        lines = read_logs(spark, folder)
        got = sorted((r.file_name, r.line_no, r.line) for r in lines.collect())
        plan = lines._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)
    assert got == sorted(rows)
    assert "SortMergeJoin" not in plan


def test_append_computes_its_batch_once(spark, small_dir):
    root = _folder()
    traffic = fw.fw_traffic(landed_table(spark, small_dir, "fw_log_lines"))
    store.append_new(spark, traffic.limit(10), root, "fw_traffic")
    passed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            passed.add(batch.num_rows)
            yield batch

    store.append_new(spark, traffic.mapInArrow(count, traffic.schema), root, "fw_traffic")
    assert passed.value == traffic.count() == store.read_table(spark, root, "fw_traffic").count()
