"""Declared schemas of the stored tables (never inferred).

Record tables are partitioned by the UTC ``event_date`` of their time; the
metrics table by the UTC date of its poll time. Later schema versions only
add nullable columns, so older files read under the current schema.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

TABLE_DDL = {
    "ids_events": (
        "event_hash STRING, timestamp TIMESTAMP, flow_id BIGINT, in_iface STRING, event_type STRING, "
        "vlan ARRAY<INT>, src_ip STRING, src_port INT, dest_ip STRING, dest_port INT, ip_v SMALLINT, "
        "proto STRING, app_proto STRING, pkt_src STRING, alert_signature STRING, alert_severity INT, "
        "ingested_at TIMESTAMP, event_date DATE"),
    "ids_dns": (
        "event_hash STRING, timestamp TIMESTAMP, flow_id BIGINT, src_ip STRING, dest_ip STRING, "
        "dns_type STRING, tx_id INT, id INT, flags STRING, rcode STRING, opcode INT, rrname STRING, "
        "rrtype STRING, queries STRING, event_date DATE"),
    "ids_flows": (
        "event_hash STRING, timestamp TIMESTAMP, flow_id BIGINT, src_ip STRING, dest_ip STRING, "
        "pkts_toserver BIGINT, pkts_toclient BIGINT, bytes_toserver BIGINT, bytes_toclient BIGINT, "
        "start TIMESTAMP, `end` TIMESTAMP, age INT, state STRING, reason STRING, alerted BOOLEAN, "
        "tx_cnt INT, app_proto STRING, event_date DATE"),
    "fw_traffic": (
        "serial STRING, event_id STRING, timestamp TIMESTAMP, src_ip STRING, src_zone STRING, "
        "src_port INT, dest_ip STRING, dest_zone STRING, dest_port INT, app STRING, action STRING, "
        "bytes_sent BIGINT, bytes_recv BIGINT, packets BIGINT, session_id BIGINT, proto STRING, "
        "rule STRING, `user` STRING, app_category STRING, app_subcategory STRING, "
        "app_technology STRING, app_risk INT, event_date DATE"),
    "fw_threat": (
        "serial STRING, event_id STRING, timestamp TIMESTAMP, src_ip STRING, dest_ip STRING, app STRING, "
        "threat_name STRING, threat_type STRING, severity STRING, action STRING, category STRING, "
        "subcategory STRING, session_id BIGINT, event_date DATE"),
    "fw_url": (
        "serial STRING, event_id STRING, timestamp TIMESTAMP, src_ip STRING, dest_ip STRING, app STRING, "
        "category STRING, url STRING, action STRING, risk INT, `user` STRING, event_date DATE"),
    "fw_system": (
        "serial STRING, event_id STRING, timestamp TIMESTAMP, severity STRING, event_name STRING, "
        "module STRING, description STRING, event_date DATE"),
    "device_metrics": (
        "device STRING, ts TIMESTAMP, cpu_pct DOUBLE, mem_pct DOUBLE, dp_cpu_pct DOUBLE, "
        "active_sessions BIGINT, session_util_pct DOUBLE, sess_tcp BIGINT, sess_udp BIGINT, "
        "sess_icmp BIGINT, sess_ssl_proxy BIGINT, ssl_proxy_util DOUBLE, cps BIGINT, pkt_desc_pct DOUBLE, "
        "hw_buf_pct DOUBLE, sw_buf_pct DOUBLE, throughput_in BIGINT, throughput_out BIGINT, "
        "ha_state STRING, event_date DATE"),
    "ids_rejects": "feed STRING, file_name STRING, line_no BIGINT, line STRING, reason STRING",
    "fw_rejects": "feed STRING, file_name STRING, line_no BIGINT, line STRING, reason STRING",
}

# Unique key of each record table (the firewall's IDs are unique per device serial).
TABLE_KEYS = {
    "ids_events": ["event_hash"], "ids_dns": ["event_hash"], "ids_flows": ["event_hash"],
    "fw_traffic": ["serial", "event_id"], "fw_threat": ["serial", "event_id"],
    "fw_url": ["serial", "event_id"], "fw_system": ["serial", "event_id"],
    "ids_rejects": ["file_name", "line_no"], "fw_rejects": ["file_name", "line_no"],
}

# The older, short form of the metrics table.
METRICS_SHORT_DDL = (
    "device STRING, ts TIMESTAMP, cpu_pct DOUBLE, mem_pct DOUBLE, dp_cpu_pct DOUBLE, "
    "active_sessions BIGINT, session_util_pct DOUBLE, throughput_in BIGINT, throughput_out BIGINT, "
    "ha_state STRING, event_date DATE")

PARTITION_COLUMN = "event_date"


def schema(table: str) -> StructType:
    return StructType.fromDDL(TABLE_DDL[table])


def is_partitioned(table: str) -> bool:
    return PARTITION_COLUMN in [f.name for f in schema(table).fields]
