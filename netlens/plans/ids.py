"""IDS jobs over a folder of landed tables (``ids_log_lines.parquet``).

Each job decodes the raw JSON lines with Spark and runs one report. The
default scope is the 24 hours before the newest decoded event.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netlens.operators import hosts as h
from netlens.operators import ids
from netlens.operators import ids_reports as r
from netlens.plans.params import (
    FOCUS_HOST,
    IDS_LATEST_WINDOW,
    KPI_WINDOWS,
    PROTOCOL_SELECTION,
    REPORT_NOW,
    REPORT_WINDOW,
    SOURCE_PROTOCOLS,
)
from netlens.operators.scope import PRESETS, WINDOWS, filter_protocols, preset_protocols, protocol_label
from netlens.session import saved
from netlens.sources.landed import landed_table


def ids_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed_table(spark, data_dir, "ids_log_lines")


class Decoded:
    """The three IDS tables of one folder, plus the newest-event anchor.

    Lines are decoded map-side and de-duplicated on their hash afterwards, so
    a report parses and shuffles only the fields it reads; the full decode
    jobs instead drop copies of the raw text before decoding.

    With ``length`` the tables hold only that window back from the newest event.
    Copies of a line share their time, so the window is cut before copies are
    dropped and a report shuffles no older events.
    """

    def __init__(self, spark: SparkSession, data_dir: str, length: timedelta | None = None):
        self.lines = ids_lines(spark, data_dir)
        self.rows = self.all_rows = ids.decoded(self.lines)
        if length is not None:
            self.rows = r.in_window(self.all_rows, length, self.anchor)

    def distinct(self, condition: Column | str) -> DataFrame:
        """Decoded rows that meet a condition on their content, one for each event."""
        return ids.distinct_events(self.rows.where(condition))

    @property
    def events(self) -> DataFrame:
        return ids.events_from(ids.distinct_events(self.rows))

    @property
    def dns(self) -> DataFrame:
        return ids.dns_from(self.distinct("event_type = 'dns'"))

    @property
    def flows(self) -> DataFrame:
        return ids.flows_from(self.distinct("event_type = 'flow'"))

    @property
    def anchor(self):
        # Copies share their time, so the newest time needs no de-duplication.
        return r.newest_event(self.all_rows.select("timestamp"))


def _full_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    return ids.decoded(ids.distinct_lines(ids_lines(spark, data_dir)))


# Decode jobs.

def events_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    return ids.events_from(_full_decode(spark, data_dir))


def dns_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    return ids.dns_from(_full_decode(spark, data_dir))


def flows_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    return ids.flows_from(_full_decode(spark, data_dir))


# Reports.

def kpis(spark: SparkSession, data_dir: str, length: timedelta = REPORT_WINDOW) -> DataFrame:
    d = Decoded(spark, data_dir, length)
    return r.kpis(d.events, d.dns, d.anchor, length)


def observed_protocols(d: Decoded) -> list[str]:
    """The distinct protocol labels of the whole history, by which a preset is resolved; they are few."""
    return [row[0] for row in d.all_rows.select(protocol_label()).distinct().collect()]


def scoped_kpis(spark: SparkSession, data_dir: str, preset: str = "no_dns",
                length: timedelta = REPORT_WINDOW) -> DataFrame:
    """Headline counts under a protocol preset: the selection filters events and,
    through the source scope, DNS rows. Only the catalog of distinct protocol
    labels is brought to the driver to resolve the preset."""
    d = Decoded(spark, data_dir, length)
    catalog = observed_protocols(d)
    chosen = preset_protocols(preset, catalog)
    return r.kpis(d.events, d.dns, d.anchor, length, protocols=chosen, catalog=catalog)


def preset_reports(spark: SparkSession, data_dir: str, presets: Iterable[str] = PRESETS,
                   length: timedelta = REPORT_WINDOW) -> DataFrame:
    """Talkers, alerts, protocols, hosts and DNS names of the window under each protocol preset.

    One row per preset, section and label. The window's events are decoded once for all reports.
    """
    d = Decoded(spark, data_dir, length)
    catalog, anchor = observed_protocols(d), F.lit(None)
    events = saved(ids.distinct_events(d.rows).select(
        "event_hash", "timestamp", "event_type", "src_ip", "dest_ip", "proto", "app_proto", "alert_signature",
        "alert_severity", F.col("_dns").isNotNull().alias("has_dns"),
        F.try_variant_get("_dns.queries", "$[0].rrname", "string").alias("rrname")), "ids-presets")
    dns = events.where("event_type = 'dns' and has_dns")
    found = []
    for preset in presets:
        scope = {"length": None, "protocols": preset_protocols(preset, catalog), "catalog": catalog}
        severity = r.alert_severity(events, anchor, **scope).groupBy("label").agg(F.sum("alerts").alias("alerts"))
        sections = {
            "source": r.top_talkers(events, anchor, **scope),
            "destination": r.top_talkers(events, anchor, side="dest_ip", **scope),
            "alert": r.top_alerts(events, anchor, **scope),
            "severity": severity,
            "event_type": r.event_type_mix(events, anchor, **scope),
            "transport": r.transport_mix(events, anchor, **scope),
            "app_protocol": r.top_app_protocols(events, anchor, **scope),
            "host": h.active_hosts(events, anchor, **scope),
            "dns_name": r.top_dns_names(r.scoped_dns(dns, events, anchor, **scope), anchor, None),
        }
        found += [df.select(F.lit(preset).alias("preset"), F.lit(name).alias("section"),
                            F.col(df.columns[0]).alias("label"), F.col(df.columns[1]).alias("events"))
                  for name, df in sections.items()]
    return reduce(DataFrame.unionByName, found)


def window_kpis(spark: SparkSession, data_dir: str, now: datetime = REPORT_NOW) -> DataFrame:
    """Headline counts for every window of the dashboard, with and without alert suppression."""
    d = Decoded(spark, data_dir)
    windows = {name: WINDOWS[name] for name in KPI_WINDOWS}
    return r.window_kpis(ids.distinct_events(d.rows), d.anchor, now, windows)


def top_talkers(spark: SparkSession, data_dir: str, length: timedelta = REPORT_WINDOW, k: int = 15) -> DataFrame:
    d = Decoded(spark, data_dir, length)
    return r.top_talkers(d.events, d.anchor, length, k)


def top_destination_talkers(spark: SparkSession, data_dir: str, length: timedelta = REPORT_WINDOW,
                            k: int = 15) -> DataFrame:
    """Busiest destination addresses of the window, flows included."""
    d = Decoded(spark, data_dir, length)
    return r.top_talkers(d.events, d.anchor, length, k, side="dest_ip")


def event_type_mix(spark: SparkSession, data_dir: str, length: timedelta = REPORT_WINDOW) -> DataFrame:
    d = Decoded(spark, data_dir, length)
    return r.event_type_mix(d.events, d.anchor, length)


def top_alerts(spark: SparkSession, data_dir: str, length: timedelta = REPORT_WINDOW, k: int = 25) -> DataFrame:
    d = Decoded(spark, data_dir, length)
    return r.top_alerts(d.events, d.anchor, length, k)


def alert_severity(spark: SparkSession, data_dir: str, length: timedelta = REPORT_WINDOW) -> DataFrame:
    d = Decoded(spark, data_dir, length)
    return r.alert_severity(d.events, d.anchor, length)


def transport_mix(spark: SparkSession, data_dir: str, length: timedelta = REPORT_WINDOW) -> DataFrame:
    d = Decoded(spark, data_dir, length)
    return r.transport_mix(d.events, d.anchor, length)


def top_app_protocols(spark: SparkSession, data_dir: str, length: timedelta = REPORT_WINDOW,
                      k: int = 15) -> DataFrame:
    d = Decoded(spark, data_dir, length)
    return r.top_app_protocols(d.events, d.anchor, length, k)


def protocol_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return r.protocol_catalog(Decoded(spark, data_dir).events)


def protocol_counts(spark: SparkSession, data_dir: str, length: timedelta = REPORT_WINDOW) -> DataFrame:
    d = Decoded(spark, data_dir, length)
    return r.protocol_counts(d.events, d.anchor, length)


def throughput(spark: SparkSession, data_dir: str, length: timedelta = REPORT_WINDOW,
               bucket_seconds: int = 60) -> DataFrame:
    d = Decoded(spark, data_dir, length)
    return r.throughput(d.flows, d.anchor, length, bucket_seconds)


def top_dns_names(spark: SparkSession, data_dir: str, length: timedelta = REPORT_WINDOW, k: int = 20) -> DataFrame:
    d = Decoded(spark, data_dir, length)
    return r.top_dns_names(d.dns, d.anchor, length, k)


def latest_window(spark: SparkSession, data_dir: str, length: timedelta = IDS_LATEST_WINDOW) -> DataFrame:
    d = Decoded(spark, data_dir)
    return r.latest_window(d.flows, d.anchor, length).select("event_hash", "timestamp")


def protocol_filter(spark: SparkSession, data_dir: str,
                    selection: Iterable[str] = PROTOCOL_SELECTION) -> DataFrame:
    return filter_protocols(Decoded(spark, data_dir).events, selection).select("event_hash", "app_proto")


def web_preset(spark: SparkSession, data_dir: str, length: timedelta = REPORT_WINDOW) -> DataFrame:
    d = Decoded(spark, data_dir, length)
    return r.web_preset(d.events, d.anchor, length).select("event_hash", "app_proto")


def dns_by_protocol_sources(spark: SparkSession, data_dir: str,
                            protocols: Iterable[str] = SOURCE_PROTOCOLS,
                            length: timedelta = REPORT_WINDOW) -> DataFrame:
    d = Decoded(spark, data_dir, length)
    return r.dns_by_protocol_sources(d.dns, d.events, d.anchor, protocols, length).select(
        "event_hash", "src_ip", "rrname")


# Host drill-down.

def active_hosts(spark: SparkSession, data_dir: str, length: timedelta = REPORT_WINDOW,
                 k: int = 1000) -> DataFrame:
    d = Decoded(spark, data_dir, length)
    return h.active_hosts(d.events, d.anchor, length, k)


def host_directory(spark: SparkSession, data_dir: str, length: timedelta = REPORT_WINDOW,
                   search: str | None = None) -> DataFrame:
    return h.host_directory(active_hosts(spark, data_dir, length), search)


def host_breakdown(spark: SparkSession, data_dir: str, ip: str = FOCUS_HOST,
                   length: timedelta = REPORT_WINDOW, k: int = 200) -> DataFrame:
    d = Decoded(spark, data_dir, length)
    return h.host_breakdown(d.events, ip, d.anchor, length, k)


def host_app_mix(spark: SparkSession, data_dir: str, ip: str = FOCUS_HOST) -> DataFrame:
    return h.host_app_mix(host_breakdown(spark, data_dir, ip))


def host_destinations(spark: SparkSession, data_dir: str, ip: str = FOCUS_HOST) -> DataFrame:
    return h.host_destinations(host_breakdown(spark, data_dir, ip))


def host_event_matrix(spark: SparkSession, data_dir: str, ip: str = FOCUS_HOST) -> DataFrame:
    return h.host_event_matrix(host_breakdown(spark, data_dir, ip))


# Reference SQL (DuckDB dialect) over ``ids_log_lines`` registered as a view,
# stating what the decode and report jobs return.

def _js(path: str) -> str:
    return f"CASE WHEN json_type(line, '{path}') = 'VARCHAR' THEN json_extract_string(line, '{path}') END"


def _ji(path: str, dtype: str) -> str:
    return (f"CASE WHEN json_type(line, '{path}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract_string(line, '{path}') AS {dtype}) END")


def _jb(path: str) -> str:
    return f"CASE WHEN json_type(line, '{path}') = 'BOOLEAN' THEN json_extract_string(line, '{path}') = 'true' END"


def _jt(path: str) -> str:
    return f"TRY_CAST({_js(path)} AS TIMESTAMPTZ) AT TIME ZONE 'UTC'"


_VLAN = ("CASE WHEN json_type(line, '$.vlan') IN ('BIGINT', 'UBIGINT') "
         "THEN [TRY_CAST(json_extract_string(line, '$.vlan') AS INTEGER)] "
         "WHEN json_type(line, '$.vlan') = 'ARRAY' THEN (SELECT CASE WHEN list_count(v) = len(v) THEN v END FROM "
         "(SELECT list_transform(json_extract(line, '$.vlan[*]'), lambda x: CASE WHEN json_type(x) IN "
         "('BIGINT', 'UBIGINT') THEN TRY_CAST(x AS INTEGER) END) AS v)) END")

_OBJECTS = """
l AS (SELECT DISTINCT line FROM ids_log_lines),
o AS (SELECT line FROM l WHERE CASE WHEN json_valid(line) AND regexp_matches(line, '\\}[ \\t\\r\\n]*$')
                                    THEN json_type(line) = 'OBJECT' ELSE false END)"""

IDS_EVENTS_SQL = f"""
WITH {_OBJECTS},
e AS (SELECT line, sha1(line) AS event_hash, {_jt('$.timestamp')} AS timestamp, {_ji('$.flow_id', 'BIGINT')} AS flow_id,
  {_js('$.in_iface')} AS in_iface, {_js('$.event_type')} AS event_type, {_VLAN} AS vlan,
  {_js('$.src_ip')} AS src_ip, {_ji('$.src_port', 'INTEGER')} AS src_port, {_js('$.dest_ip')} AS dest_ip,
  {_ji('$.dest_port', 'INTEGER')} AS dest_port, {_ji('$.ip_v', 'SMALLINT')} AS ip_v, {_js('$.proto')} AS proto,
  {_js('$.app_proto')} AS app_proto, {_js('$.pkt_src')} AS pkt_src,
  {_js('$.alert.signature')} AS alert_signature, {_ji('$.alert.severity', 'INTEGER')} AS alert_severity FROM o)
SELECT event_hash, timestamp, flow_id, in_iface, event_type, vlan, src_ip, src_port, dest_ip, dest_port, ip_v, proto,
  app_proto, pkt_src, alert_signature, alert_severity, CAST(timestamp AS DATE) AS event_date FROM e
"""

IDS_DNS_SQL = f"""
WITH {_OBJECTS}
SELECT sha1(line) AS event_hash, {_jt('$.timestamp')} AS timestamp, {_ji('$.flow_id', 'BIGINT')} AS flow_id,
  {_js('$.src_ip')} AS src_ip, {_js('$.dest_ip')} AS dest_ip, {_js('$.dns.type')} AS dns_type,
  {_ji('$.dns.tx_id', 'INTEGER')} AS tx_id, {_ji('$.dns.id', 'INTEGER')} AS id, {_js('$.dns.flags')} AS flags,
  {_js('$.dns.rcode')} AS rcode, {_ji('$.dns.opcode', 'INTEGER')} AS opcode,
  CASE WHEN json_type(line, '$.dns.queries[0].rrname') <> 'NULL'
       THEN json_extract_string(line, '$.dns.queries[0].rrname') END AS rrname,
  CASE WHEN json_type(line, '$.dns.queries[0].rrtype') <> 'NULL'
       THEN json_extract_string(line, '$.dns.queries[0].rrtype') END AS rrtype,
  CASE WHEN coalesce(json_type(line, '$.dns.queries'), 'NULL') = 'NULL' THEN '[]'
       ELSE CAST(json_extract(line, '$.dns.queries') AS VARCHAR) END AS queries
FROM o WHERE {_js('$.event_type')} = 'dns' AND json_type(line, '$.dns') = 'OBJECT'
"""

IDS_FLOWS_SQL = f"""
WITH {_OBJECTS}
SELECT sha1(line) AS event_hash, {_jt('$.timestamp')} AS timestamp, {_ji('$.flow_id', 'BIGINT')} AS flow_id,
  {_js('$.src_ip')} AS src_ip, {_js('$.dest_ip')} AS dest_ip,
  {_ji('$.flow.pkts_toserver', 'BIGINT')} AS pkts_toserver, {_ji('$.flow.pkts_toclient', 'BIGINT')} AS pkts_toclient,
  {_ji('$.flow.bytes_toserver', 'BIGINT')} AS bytes_toserver,
  {_ji('$.flow.bytes_toclient', 'BIGINT')} AS bytes_toclient,
  {_jt('$.flow.start')} AS start, {_jt('$.flow.end')} AS "end", {_ji('$.flow.age', 'INTEGER')} AS age,
  {_js('$.flow.state')} AS state, {_js('$.flow.reason')} AS reason, {_jb('$.flow.alerted')} AS alerted,
  {_ji('$.flow.tx_cnt', 'INTEGER')} AS tx_cnt, {_js('$.app_proto')} AS app_proto
FROM o WHERE {_js('$.event_type')} = 'flow' AND json_type(line, '$.flow') = 'OBJECT'
"""


def _scoped(body: str) -> str:
    return f"""
WITH e AS ({IDS_EVENTS_SQL}), d AS ({IDS_DNS_SQL}), f AS ({IDS_FLOWS_SQL}),
a AS (SELECT max(timestamp) AS anchor FROM e),
s AS (SELECT e.* FROM e, a WHERE e.timestamp >= a.anchor - INTERVAL 24 HOUR),
nf AS (SELECT * FROM s WHERE event_type IS NOT NULL AND event_type <> 'flow'),
al AS (SELECT * FROM s WHERE event_type = 'alert' AND alert_signature IS NOT NULL
       AND alert_signature <> 'ENGINE Ethertype unknown'),
dw AS (SELECT d.* FROM d, a WHERE d.timestamp >= a.anchor - INTERVAL 24 HOUR),
b AS (SELECT event_type, coalesce(proto, '(none)') AS proto, coalesce(app_proto, '(none)') AS app_proto, dest_ip,
             dest_port, count(*) AS events
      FROM (SELECT * FROM nf WHERE src_ip = '{FOCUS_HOST}' UNION ALL SELECT * FROM nf WHERE dest_ip = '{FOCUS_HOST}')
      GROUP BY ALL ORDER BY events DESC, event_type NULLS LAST, proto NULLS LAST, app_proto NULLS LAST,
               dest_ip NULLS LAST, dest_port NULLS LAST LIMIT 200){"" if body.startswith(",") else chr(10)}{body}"""


IDS_KPIS_SQL = _scoped("SELECT (SELECT count(*) FROM nf) AS events, (SELECT count(*) FROM dw) AS dns_rows, "
                       "(SELECT count(*) FROM al) AS alerts")
IDS_TOP_TALKERS_SQL = _scoped("SELECT src_ip, count(*) AS events FROM s WHERE src_ip IS NOT NULL GROUP BY src_ip "
                              "ORDER BY events DESC, src_ip LIMIT 15")
IDS_EVENT_TYPE_MIX_SQL = _scoped("SELECT event_type, count(*) AS events FROM nf GROUP BY event_type")
IDS_TOP_ALERTS_SQL = _scoped("SELECT alert_signature, count(*) AS alerts FROM al GROUP BY alert_signature "
                             "ORDER BY alerts DESC, alert_signature LIMIT 25")
IDS_ALERT_SEVERITY_SQL = _scoped(
    "SELECT alert_severity, CASE alert_severity WHEN 1 THEN '1 High' WHEN 2 THEN '2 Medium' WHEN 3 THEN '3 Low' "
    "ELSE 'Other' END AS label, count(*) AS alerts FROM al GROUP BY alert_severity")
IDS_TRANSPORT_MIX_SQL = _scoped("SELECT coalesce(proto, '(none)') AS proto, count(*) AS events FROM nf GROUP BY 1")
IDS_TOP_APP_PROTOCOLS_SQL = _scoped(
    "SELECT coalesce(app_proto, '(unknown)') AS app_proto, count(*) AS events FROM nf GROUP BY 1 "
    "ORDER BY events DESC, app_proto LIMIT 15")
IDS_PROTOCOL_CATALOG_SQL = _scoped(
    "SELECT coalesce(app_proto, '(none)') AS app_proto, count(*) AS events FROM e GROUP BY 1")
IDS_PROTOCOL_COUNTS_SQL = _scoped(
    "SELECT coalesce(app_proto, '(none)') AS app_proto, count(*) AS events FROM nf GROUP BY 1")
IDS_THROUGHPUT_SQL = _scoped(
    "SELECT date_trunc('minute', f.timestamp) AS minute, CAST(sum(coalesce(bytes_toserver, 0)) AS BIGINT) AS tx_bytes, "
    "CAST(sum(coalesce(bytes_toclient, 0)) AS BIGINT) AS rx_bytes, sum(coalesce(bytes_toserver, 0)) / 1048576.0 "
    "AS tx_mib, sum(coalesce(bytes_toclient, 0)) / 1048576.0 AS rx_mib FROM f, a "
    "WHERE f.timestamp >= a.anchor - INTERVAL 24 HOUR GROUP BY 1")
IDS_TOP_DNS_NAMES_SQL = _scoped("SELECT rrname, count(*) AS queries FROM dw WHERE rrname IS NOT NULL GROUP BY rrname "
                                "ORDER BY queries DESC, rrname LIMIT 20")
IDS_LATEST_WINDOW_SQL = _scoped(
    "SELECT f.event_hash, f.timestamp FROM f, a WHERE a.anchor IS NULL OR f.timestamp >= a.anchor - INTERVAL 15 MINUTE")
IDS_PROTOCOL_FILTER_SQL = _scoped(
    "SELECT event_hash, app_proto FROM e WHERE coalesce(app_proto, '(none)') IN ('dns', 'tls', '(none)')")
IDS_WEB_PRESET_SQL = _scoped("SELECT event_hash, app_proto FROM s WHERE app_proto IN ('http', 'tls', 'quic')")
IDS_DNS_BY_PROTOCOL_SOURCES_SQL = _scoped(
    "SELECT event_hash, src_ip, rrname FROM dw WHERE src_ip IN "
    "(SELECT src_ip FROM s WHERE src_ip IS NOT NULL AND app_proto IN ('tls', 'quic'))")
IDS_ACTIVE_HOSTS_SQL = _scoped(
    "SELECT ip, count(*) AS events FROM (SELECT src_ip AS ip FROM nf UNION ALL SELECT dest_ip FROM nf) "
    "WHERE ip IS NOT NULL GROUP BY ip ORDER BY events DESC, ip LIMIT 1000")
IDS_HOST_BREAKDOWN_SQL = _scoped("SELECT * FROM b")
IDS_HOST_APP_MIX_SQL = _scoped("SELECT app_proto, sum(events) AS events, (SELECT sum(events) FROM b) AS total "
                               "FROM b GROUP BY app_proto")
IDS_HOST_DESTINATIONS_SQL = _scoped(
    "SELECT coalesce(dest_ip, '?') || ':' || coalesce(CAST(dest_port AS VARCHAR), '?') AS label, "
    "sum(events) AS events FROM b GROUP BY 1 ORDER BY events DESC, label LIMIT 15")
IDS_HOST_EVENT_MATRIX_SQL = _scoped("SELECT event_type, proto, sum(events) AS events FROM b GROUP BY event_type, proto")

IDS_REJECTS_SQL = """
SELECT 'ids' AS feed, file_name, line_no, line,
  CASE WHEN regexp_full_match(line, '\\s*') THEN 'blank'
       WHEN NOT json_valid(line) THEN 'invalid_json'
       WHEN json_type(line) = 'OBJECT' THEN 'invalid_json'
       ELSE 'not_object' END AS reason
FROM ids_log_lines
WHERE NOT (CASE WHEN json_valid(line) AND regexp_matches(line, '\\}[ \\t\\r\\n]*$')
                THEN json_type(line) = 'OBJECT' ELSE false END)
"""

IDS_TOP_DESTINATION_TALKERS_SQL = _scoped(
    "SELECT dest_ip, count(*) AS events FROM s WHERE dest_ip IS NOT NULL GROUP BY dest_ip "
    "ORDER BY events DESC, dest_ip LIMIT 15")
IDS_SCOPED_KPIS_SQL = _scoped("""
, chosen AS (SELECT DISTINCT coalesce(app_proto, '(none)') AS p FROM e WHERE coalesce(app_proto, '(none)') <> 'dns'),
src AS (SELECT DISTINCT src_ip FROM s WHERE src_ip IS NOT NULL AND coalesce(app_proto, '(none)') IN (SELECT p FROM chosen)),
picked AS (SELECT * FROM s WHERE coalesce(app_proto, '(none)') IN (SELECT p FROM chosen) AND src_ip IN (SELECT src_ip FROM src))
SELECT (SELECT count(*) FROM picked WHERE event_type IS NOT NULL AND event_type <> 'flow') AS events,
  (SELECT count(*) FROM dw WHERE src_ip IN (SELECT src_ip FROM src)) AS dns_rows,
  (SELECT count(*) FROM picked WHERE event_type = 'alert' AND alert_signature IS NOT NULL
     AND alert_signature <> 'ENGINE Ethertype unknown') AS alerts""".lstrip("\n"))
IDS_WINDOW_KPIS_SQL = _scoped("""
, w(name, length) AS (VALUES ('1m', INTERVAL 1 MINUTE), ('5m', INTERVAL 5 MINUTE), ('15m', INTERVAL 15 MINUTE),
  ('1h', INTERVAL 1 HOUR), ('24h', INTERVAL 24 HOUR), ('7d', INTERVAL 7 DAY), ('all', NULL)),
n AS (SELECT 'latest' AS anchor, anchor AS at FROM a UNION ALL SELECT 'now', TIMESTAMP '2024-03-11 00:00:00'),
x AS (SELECT timestamp, event_type, alert_signature, event_hash IN (SELECT event_hash FROM d) AS has_dns FROM e)
SELECT n.anchor, w.name AS window, count(*) FILTER (event_type <> 'flow') AS events, count(*) FILTER (has_dns) AS dns_rows,
  count(*) FILTER (event_type = 'alert' AND alert_signature <> 'ENGINE Ethertype unknown') AS alerts,
  count(*) FILTER (event_type = 'alert') AS alerts_all
FROM n CROSS JOIN w LEFT JOIN x ON w.length IS NULL OR n.at IS NULL OR x.timestamp >= n.at - w.length
GROUP BY n.anchor, w.name""".lstrip("\n"))


def _preset_sql(preset: str, picked: str) -> str:
    """The reports of one preset; ``picked`` is a condition on a protocol label p."""
    part = f"{picked} AND src_ip IS NOT NULL"
    whole = f"(SELECT count(*) FROM c WHERE NOT ({picked})) = 0"
    return _scoped(f"""
, c AS (SELECT DISTINCT coalesce(app_proto, '(none)') AS p FROM e),
ps AS (SELECT * FROM (SELECT s.*, coalesce(app_proto, '(none)') AS p FROM s) WHERE {whole} OR ({part})),
pn AS (SELECT * FROM ps WHERE event_type <> 'flow'),
pa AS (SELECT * FROM ps WHERE event_type = 'alert' AND alert_signature <> 'ENGINE Ethertype unknown'),
pd AS (SELECT * FROM dw WHERE {whole} OR NOT EXISTS (SELECT 1 FROM c WHERE {picked}) OR src_ip IN (SELECT src_ip FROM ps)),
x AS (
  (SELECT 'source' AS section, src_ip AS label, count(*) AS events FROM ps WHERE src_ip IS NOT NULL GROUP BY 2 ORDER BY 3 DESC, 2 LIMIT 15)
  UNION ALL (SELECT 'destination', dest_ip, count(*) FROM ps WHERE dest_ip IS NOT NULL GROUP BY 2 ORDER BY 3 DESC, 2 LIMIT 15)
  UNION ALL (SELECT 'alert', alert_signature, count(*) FROM pa GROUP BY 2 ORDER BY 3 DESC, 2 LIMIT 25)
  UNION ALL (SELECT 'severity', CASE alert_severity WHEN 1 THEN '1 High' WHEN 2 THEN '2 Medium' WHEN 3 THEN '3 Low'
             ELSE 'Other' END, count(*) FROM pa GROUP BY 2)
  UNION ALL (SELECT 'event_type', event_type, count(*) FROM pn GROUP BY 2)
  UNION ALL (SELECT 'transport', coalesce(proto, '(none)'), count(*) FROM pn GROUP BY 2)
  UNION ALL (SELECT 'app_protocol', coalesce(app_proto, '(unknown)'), count(*) FROM pn GROUP BY 2 ORDER BY 3 DESC, 2 LIMIT 15)
  UNION ALL (SELECT 'host', ip, count(*) FROM (SELECT src_ip AS ip FROM pn UNION ALL SELECT dest_ip FROM pn WHERE {whole})
             WHERE ip IS NOT NULL GROUP BY 2 ORDER BY 3 DESC, 2 LIMIT 1000)
  UNION ALL (SELECT 'dns_name', rrname, count(*) FROM pd WHERE rrname IS NOT NULL GROUP BY 2 ORDER BY 3 DESC, 2 LIMIT 20))
SELECT '{preset}' AS preset, * FROM x""".lstrip("\n"))


IDS_PRESET_REPORTS_SQL = " UNION ALL ".join(f"(SELECT * FROM ({_preset_sql(*given)}))" for given in (
    ("all", "true"), ("no_dns", "p <> 'dns'"), ("web", "p IN ('http', 'tls', 'quic')"),
    ("alerts_only", "(p = 'alert' OR NOT EXISTS (SELECT 1 FROM e WHERE app_proto = 'alert'))")))
