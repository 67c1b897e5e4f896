"""Firewall jobs over a folder of landed tables (``fw_log_lines.parquet``).

Each job decodes the raw syslog lines with Spark and runs one report. Report
jobs restrict records to the time they need before de-duplication, which
is exact because a record ID contains its time.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netlens.functions.columns import WHITESPACE
from netlens.operators import firewall as fw
from netlens.operators import threats as th
from netlens.operators import traffic as tr
from netlens.operators.scope import WINDOWS, trailing_window
from netlens.plans.params import FIREWALL_WINDOWS, FOCUS_HOST, REPORT_NOW, REPORT_WINDOW, URL_SEARCH
from netlens.session import saved
from netlens.sources.landed import landed_table

RECORD_COLUMNS = ["file_name", "line_no", "serial", "log_type", "subtype", "n_fields",
                  "timestamp", "received", "fields"]


def fw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed_table(spark, data_dir, "fw_log_lines")


def _since(now: datetime, length: timedelta | None):
    return None if length is None else trailing_window(length, now)


def traffic_table(spark, data_dir, now=None, length=None) -> DataFrame:
    return fw.fw_traffic(fw_lines(spark, data_dir), keep=_since(now, length) if now else None)


def threat_table(spark, data_dir, now=None, length=None) -> DataFrame:
    return fw.fw_threat(fw_lines(spark, data_dir), keep=_since(now, length) if now else None)


def url_table(spark, data_dir, now=None, length=None) -> DataFrame:
    return fw.fw_url(fw_lines(spark, data_dir), keep=_since(now, length) if now else None)


def system_table(spark, data_dir, now=None, length=None) -> DataFrame:
    return fw.fw_system(fw_lines(spark, data_dir), keep=_since(now, length) if now else None)


# Decode jobs.

def records_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Framing stripped and payload split, one row per line that holds a payload."""
    rec = fw.records(fw_lines(spark, data_dir))
    return rec.where(F.col("fields").isNotNull()).select(*RECORD_COLUMNS)


def traffic_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic_table(spark, data_dir)


def threat_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    return threat_table(spark, data_dir)


def url_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    return url_table(spark, data_dir)


def system_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    return system_table(spark, data_dir)


def parse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return fw.parse_report(fw_lines(spark, data_dir))


# Traffic reports.

def kpis(spark: SparkSession, data_dir: str, now: datetime = REPORT_NOW,
         length: timedelta | None = REPORT_WINDOW) -> DataFrame:
    span = length * 2 if length else None
    return tr.kpis(traffic_table(spark, data_dir, now, span), threat_table(spark, data_dir, now, span),
                   url_table(spark, data_dir, now, span), now, length)


def window_kpis(spark: SparkSession, data_dir: str, now: datetime = REPORT_NOW) -> DataFrame:
    """Headline indicators for every window of the dashboard, all data included, each against the period before."""
    return tr.window_kpis(traffic_table(spark, data_dir), threat_table(spark, data_dir), url_table(spark, data_dir),
                          now, {name: WINDOWS[name] for name in FIREWALL_WINDOWS})


def throughput(spark: SparkSession, data_dir: str, now: datetime = REPORT_NOW,
               length: timedelta = REPORT_WINDOW, bucket_seconds: int = 60) -> DataFrame:
    return tr.throughput(traffic_table(spark, data_dir, now, length), now, length, bucket_seconds)


def throughput_totals(spark: SparkSession, data_dir: str, now: datetime = REPORT_NOW,
                      length: timedelta = REPORT_WINDOW) -> DataFrame:
    return tr.throughput_totals(throughput(spark, data_dir, now, length))


def top_sources(spark: SparkSession, data_dir: str, now: datetime = REPORT_NOW,
                length: timedelta = REPORT_WINDOW, k: int = 25) -> DataFrame:
    return tr.top_sources(traffic_table(spark, data_dir, now, length), now, length, k)


def top_destinations(spark: SparkSession, data_dir: str, now: datetime = REPORT_NOW,
                     length: timedelta = REPORT_WINDOW, k: int = 25) -> DataFrame:
    return tr.top_destinations(traffic_table(spark, data_dir, now, length), now, length, k)


def top_apps(spark: SparkSession, data_dir: str, now: datetime = REPORT_NOW,
             length: timedelta = REPORT_WINDOW, k: int = 25) -> DataFrame:
    return tr.top_apps(traffic_table(spark, data_dir, now, length), now, length, k)


def action_mix(spark: SparkSession, data_dir: str, now: datetime = REPORT_NOW,
               length: timedelta = REPORT_WINDOW) -> DataFrame:
    return tr.action_mix(traffic_table(spark, data_dir, now, length), now, length)


def focus_summary(spark: SparkSession, data_dir: str, ip: str = FOCUS_HOST, now: datetime = REPORT_NOW,
                  length: timedelta = REPORT_WINDOW) -> DataFrame:
    return tr.focus_summary(traffic_table(spark, data_dir, now, length), ip, now, length)


def focus_apps(spark: SparkSession, data_dir: str, ip: str = FOCUS_HOST, now: datetime = REPORT_NOW,
               length: timedelta = REPORT_WINDOW, k: int = 10) -> DataFrame:
    return tr.focus_apps(traffic_table(spark, data_dir, now, length), ip, now, length, k)


def focus_destinations(spark: SparkSession, data_dir: str, ip: str = FOCUS_HOST,
                       now: datetime = REPORT_NOW, length: timedelta = REPORT_WINDOW,
                       k: int = 10) -> DataFrame:
    return tr.focus_destinations(traffic_table(spark, data_dir, now, length), ip, now, length, k)


def focus_actions(spark: SparkSession, data_dir: str, ip: str = FOCUS_HOST, now: datetime = REPORT_NOW,
                  length: timedelta = REPORT_WINDOW) -> DataFrame:
    return tr.focus_actions(traffic_table(spark, data_dir, now, length), ip, now, length)


def focus_threats(spark: SparkSession, data_dir: str, ip: str = FOCUS_HOST, now: datetime = REPORT_NOW,
                  length: timedelta = REPORT_WINDOW) -> DataFrame:
    return th.focus_threats(threat_table(spark, data_dir, now, length), ip, now, length)


FOCUS_COLUMNS = ["hour", "app", "name", "type", "category", "subcategory", "technology", "risk", "severity", "action",
                 "hits", "blocked", "bytes", "score"]
# How the reports name what the common columns hold.
FOCUS_NAMES = {"threat_name": "name", "url": "name", "threat_type": "type", "app_category": "category",
               "app_subcategory": "subcategory", "app_technology": "technology", "app_risk": "risk",
               "sessions": "hits", "total": "hits", "top_app": "app", "total_bytes": "bytes"}


def focus_reports(spark: SparkSession, data_dir: str, ip: str = FOCUS_HOST, now: datetime = REPORT_NOW,
                  length: timedelta = REPORT_WINDOW) -> DataFrame:
    """Application, risk, threat and URL reports of one focus host, as rows with common columns.

    The host's threat records are decoded once for the seven reports on them.
    """
    usage = tr.application_usage(traffic_table(spark, data_dir, now, length), now, length, ip=ip)
    usage = saved(usage, "focus-applications")
    threat = saved(tr.in_window(threat_table(spark, data_dir, now, length), now, length, ip), "focus-threats")
    scope = {"now": now, "length": length, "ip": ip}
    sections = {
        "application": usage, "risk_score": tr.risk_score(usage),
        "threat_type": th.threats_by_type(threat, **scope), "threat_hour": th.threat_timeline(threat, **scope),
        "threat": th.top_threats(threat, **scope), "url_action": th.url_action_mix(threat, **scope),
        "url_category": th.url_category_pivot(threat, **scope), "url_blocked": th.blocked_url_categories(threat, **scope),
        "url": th.top_urls(threat, **scope)}
    found = []
    for name, report in sections.items():
        report = report.withColumnsRenamed(FOCUS_NAMES)
        kept = [c for c in report.columns if c in FOCUS_COLUMNS]
        found.append(report.select(F.lit(name).alias("section"), *kept))
    whole = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), found)
    return whole.select("section", *FOCUS_COLUMNS)


def application_usage(spark: SparkSession, data_dir: str, now: datetime = REPORT_NOW,
                      length: timedelta = REPORT_WINDOW, k: int = 25) -> DataFrame:
    return tr.application_usage(traffic_table(spark, data_dir, now, length), now, length, k)


def risk_score(spark: SparkSession, data_dir: str, now: datetime = REPORT_NOW,
               length: timedelta = REPORT_WINDOW, k: int = 25) -> DataFrame:
    return tr.risk_score(application_usage(spark, data_dir, now, length, k))


def hourly_sessions_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.hourly_sessions_estimate(traffic_table(spark, data_dir))


def app_metadata_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.app_metadata_audit(traffic_table(spark, data_dir))


# Threat, URL and system reports.

def threats_by_type(spark: SparkSession, data_dir: str, now: datetime = REPORT_NOW,
                    length: timedelta = REPORT_WINDOW) -> DataFrame:
    return th.threats_by_type(threat_table(spark, data_dir, now, length), now, length)


def threat_timeline(spark: SparkSession, data_dir: str, now: datetime = REPORT_NOW,
                    length: timedelta = REPORT_WINDOW) -> DataFrame:
    return th.threat_timeline(threat_table(spark, data_dir, now, length), now, length)


def top_threats(spark: SparkSession, data_dir: str, now: datetime = REPORT_NOW,
                length: timedelta = REPORT_WINDOW, k: int = 15) -> DataFrame:
    return th.top_threats(threat_table(spark, data_dir, now, length), now, length, k)


def url_kpis(spark: SparkSession, data_dir: str, now: datetime = REPORT_NOW,
             length: timedelta = REPORT_WINDOW) -> DataFrame:
    return th.url_kpis(threat_table(spark, data_dir, now, length), now, length)


def url_category_pivot(spark: SparkSession, data_dir: str, now: datetime = REPORT_NOW,
                       length: timedelta = REPORT_WINDOW, k: int = 15) -> DataFrame:
    return th.url_category_pivot(threat_table(spark, data_dir, now, length), now, length, k)


def top_urls(spark: SparkSession, data_dir: str, contains: str = URL_SEARCH, now: datetime = REPORT_NOW,
             length: timedelta = REPORT_WINDOW, k: int = 15) -> DataFrame:
    return th.top_urls(threat_table(spark, data_dir, now, length), now, contains, length, k)


def url_action_mix(spark: SparkSession, data_dir: str, now: datetime = REPORT_NOW,
                   length: timedelta = REPORT_WINDOW) -> DataFrame:
    return th.url_action_mix(threat_table(spark, data_dir, now, length), now, length)


def blocked_url_categories(spark: SparkSession, data_dir: str, now: datetime = REPORT_NOW,
                           length: timedelta = REPORT_WINDOW, k: int = 15) -> DataFrame:
    return th.blocked_url_categories(threat_table(spark, data_dir, now, length), now, length, k)


def recent_system_events(spark: SparkSession, data_dir: str, now: datetime = REPORT_NOW,
                         length: timedelta = REPORT_WINDOW, k: int = 50) -> DataFrame:
    return th.recent_system_events(system_table(spark, data_dir, now, length), now, length, k)


def threat_category_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return th.threat_category_audit(threat_table(spark, data_dir))


def url_subcategory_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return th.url_subcategory_audit(threat_table(spark, data_dir))


def rule_usage(spark: SparkSession, data_dir: str, now: datetime = REPORT_NOW,
               idle_after: timedelta = REPORT_WINDOW) -> DataFrame:
    """Usage of each firewall rule over the whole history, to find idle and overly broad ones."""
    return tr.rule_usage(traffic_table(spark, data_dir), now, idle_after)


# Reference SQL (DuckDB dialect) over ``fw_log_lines`` registered as a view,
# stating what the decode and report jobs return. Field i (zero-based) is
# ``fields[i + 1]`` in DuckDB's one-based lists.

_WS = WHITESPACE
_START = "[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},"
_TOKEN = '(?:^|,)("(?:[^"]|"")*(?:"[^,]*)?|[^,]*)'
_LOCAL = r"\s*[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}\s+[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\s*"


def _f(i: int) -> str:
    return f"fields[{i + 1}]"


def _text(i: int) -> str:
    return f"coalesce({_f(i)}, '')"


def _int_sql(i: int, dtype: str = "BIGINT") -> str:
    return f"coalesce(TRY_CAST(regexp_extract({_f(i)}, '^\\s*([+-]?[0-9]+)\\s*$', 1) AS {dtype}), 0)"


def _parts(text: str) -> str:
    return (f"CASE WHEN regexp_full_match({text}, '{_LOCAL}') "
            f"THEN list_transform(regexp_extract_all({text}, '[0-9]+'), lambda v: CAST(v AS INTEGER)) END")


def _fmt(p: str, sep: str) -> str:
    return f"printf('%04d-%02d-%02d{sep}%02d:%02d:%02d', {p}[1], {p}[2], {p}[3], {p}[4], {p}[5], {p}[6])"


def _instant(p: str) -> str:
    return (f"CASE WHEN try_strptime({_fmt(p, ' ')}, '%Y-%m-%d %H:%M:%S') IS NOT NULL "
            f"THEN make_timestamptz({p}[1], {p}[2], {p}[3], {p}[4], {p}[5], {p}[6], 'America/Chicago') "
            f"AT TIME ZONE 'UTC' END")


FW_RECORDS_SQL = f"""
WITH f0 AS (SELECT file_name, line_no, line, trim(line, '{_WS}') AS s FROM fw_log_lines),
f1 AS (SELECT *, CASE WHEN starts_with(s, '<') AND strpos(s, '>') > 1 THEN substr(s, strpos(s, '>') + 1)
                      ELSE s END AS u FROM f0),
f2 AS (SELECT *, CASE WHEN regexp_matches(u, '(^|[^0-9])1,{_START}')
                      THEN regexp_extract(u, '(?s)(^|[^0-9])(1,{_START}.*)$', 2) END AS payload FROM f1),
f3 AS (SELECT *, CASE WHEN payload IS NULL THEN NULL
                      WHEN NOT contains(payload, '"') THEN string_split(payload, ',')
                      ELSE list_transform(regexp_extract_all(payload, '{_TOKEN}', 1), lambda x:
                        CASE WHEN starts_with(x, '"')
                             THEN replace(regexp_extract(x, '(?s)^"((?:[^"]|"")*)', 1), '""', '"')
                                  || regexp_extract(x, '(?s)^"(?:[^"]|"")*"(.*)$', 1)
                             ELSE x END) END AS fields FROM f2),
f4 AS (SELECT *, {_parts(f"coalesce(nullif({_f(6)}, ''), {_f(1)})")} AS ep, {_parts(_f(1))} AS rp FROM f3)
SELECT file_name, line_no, line, fields, CAST(len(fields) AS INTEGER) AS n_fields,
  {_f(2)} AS serial, {_f(3)} AS log_type, {_f(4)} AS subtype,
  {_instant('ep')} AS timestamp, {_instant('rp')} AS received, ep
FROM f4
"""
FW_PARSED_SQL = FW_RECORDS_SQL
FW_RECORDS_SQL = f"SELECT * FROM ({FW_PARSED_SQL}) WHERE fields IS NOT NULL"
FW_RECORDS_DECODE_SQL = (f"SELECT file_name, line_no, serial, log_type, subtype, n_fields, timestamp, received, "
                         f"fields FROM ({FW_RECORDS_SQL})")
FW_REJECTS_SQL = f"""
SELECT 'firewall' AS feed, file_name, line_no, line,
  CASE WHEN fields IS NULL THEN 'no_payload'
       WHEN n_fields < 7 THEN 'short_record'
       WHEN log_type NOT IN ('TRAFFIC', 'THREAT', 'URL', 'SYSTEM') OR log_type IS NULL THEN 'unhandled_type'
       WHEN n_fields < CASE log_type WHEN 'URL' THEN 33 WHEN 'SYSTEM' THEN 11 ELSE 35 END THEN 'too_few_fields'
       WHEN timestamp IS NULL THEN 'bad_timestamp' END AS reason
FROM ({FW_PARSED_SQL})
WHERE fields IS NULL OR n_fields < 7 OR log_type IS NULL OR log_type NOT IN ('TRAFFIC', 'THREAT', 'URL', 'SYSTEM')
   OR n_fields < CASE log_type WHEN 'URL' THEN 33 WHEN 'SYSTEM' THEN 11 ELSE 35 END OR timestamp IS NULL
"""

_ROUTED_SQL = f"""
WITH r AS ({FW_RECORDS_SQL}),
o AS (SELECT *, (epoch(make_timestamp(ep[1], ep[2], ep[3], ep[4], ep[5], ep[6])) - epoch(timestamp)) AS off FROM r
      WHERE timestamp IS NOT NULL AND n_fields >= 7)
SELECT *, {_fmt('ep', 'T')} || CASE WHEN off < 0 THEN '-' ELSE '+' END
          || printf('%02d:%02d', CAST(abs(off) // 3600 AS INTEGER), CAST((abs(off) % 3600) // 60 AS INTEGER)) AS id_time
FROM o
"""


def _decoded_sql(log_type: str, min_fields: int, columns: str, key_parts: str, out: str) -> str:
    return f"""
WITH rt AS ({_ROUTED_SQL}),
t AS (SELECT serial, timestamp, received, line, id_time, CAST(timestamp AS DATE) AS event_date, {columns}
      FROM rt WHERE log_type = '{log_type}' AND n_fields >= {min_fields}),
k AS (SELECT *, sha1(concat_ws('|', {key_parts})) AS event_id FROM t),
d AS (SELECT *, row_number() OVER (PARTITION BY serial, event_id
                                   ORDER BY received IS NULL, received, line) AS rn FROM k)
SELECT {out} FROM d WHERE rn = 1
"""


FW_TRAFFIC_SQL = _decoded_sql(
    "TRAFFIC", 35,
    f"{_text(7)} AS src_ip, {_text(8)} AS dest_ip, {_text(11)} AS rule, {_text(12)} AS \"user\", "
    f"{_text(14)} AS app, {_text(16)} AS src_zone, {_text(17)} AS dest_zone, {_int_sql(22)} AS session_id, "
    f"{_int_sql(24, 'INTEGER')} AS src_port, {_int_sql(25, 'INTEGER')} AS dest_port, {_text(29)} AS proto, "
    f"{_text(30)} AS action, {_int_sql(32)} AS bytes_sent, {_int_sql(33)} AS bytes_recv, "
    f"{_int_sql(34)} AS packets, {_text(105)} AS app_subcategory, {_text(106)} AS app_category, "
    f"{_text(107)} AS app_technology, {_int_sql(108, 'INTEGER')} AS app_risk",
    "'traffic', id_time, CAST(session_id AS VARCHAR), src_ip, dest_ip, CAST(src_port AS VARCHAR), "
    "CAST(dest_port AS VARCHAR)",
    "serial, event_id, timestamp, src_ip, src_zone, src_port, dest_ip, dest_zone, dest_port, app, action, "
    "bytes_sent, bytes_recv, packets, session_id, proto, rule, \"user\", app_category, app_subcategory, "
    "app_technology, app_risk, event_date")

FW_THREAT_SQL = _decoded_sql(
    "THREAT", 35,
    f"{_text(4)} AS threat_type, {_text(7)} AS src_ip, {_text(8)} AS dest_ip, {_text(14)} AS app, "
    f"{_int_sql(22)} AS session_id, {_text(30)} AS action, {_text(31)} AS threat_name, "
    f"CASE WHEN {_text(4)} = 'url' THEN {_text(33)} ELSE {_text(32)} END AS category, "
    f"CASE WHEN {_text(4)} = 'url' THEN {_text(34)} ELSE {_text(33)} END AS severity, "
    f"CASE WHEN contains({_text(75)}, ',') THEN trim(regexp_extract({_text(75)}, '(?s)^[^,]*,(.*)$', 1), "
    f"'{_WS}') ELSE '' END AS subcategory",
    "'threat', id_time, threat_name, threat_type, action, CAST(session_id AS VARCHAR), src_ip, dest_ip",
    "serial, event_id, timestamp, src_ip, dest_ip, app, threat_name, threat_type, severity, action, category, "
    "subcategory, session_id, event_date")

FW_URL_SQL = _decoded_sql(
    "URL", 33,
    f"{_text(7)} AS src_ip, {_text(8)} AS dest_ip, {_text(12)} AS \"user\", {_text(14)} AS app, "
    f"{_text(30)} AS action, {_text(31)} AS category, {_text(32)} AS url, {_int_sql(34, 'INTEGER')} AS risk",
    "'url', id_time, url, category, action, src_ip, dest_ip",
    "serial, event_id, timestamp, src_ip, dest_ip, app, category, url, action, risk, \"user\", event_date")

FW_SYSTEM_SQL = _decoded_sql(
    "SYSTEM", 11,
    f"{_text(7)} AS event_name, {_text(8)} AS severity, {_text(9)} AS module, {_text(10)} AS description",
    "'system', id_time, event_name, description",
    "serial, event_id, timestamp, severity, event_name, module, description, event_date")

_SINCE = f"TIMESTAMP '{REPORT_NOW.replace(tzinfo=None) - REPORT_WINDOW}'"
_BEFORE = f"TIMESTAMP '{REPORT_NOW.replace(tzinfo=None) - 2 * REPORT_WINDOW}'"
_BLOCKED = "action NOT IN ('allow', 'alert')"


def _over_traffic(body: str) -> str:
    return f"WITH t AS ({FW_TRAFFIC_SQL}), w AS (SELECT * FROM t WHERE timestamp >= {_SINCE})\n{body}"


def _over_threat(body: str) -> str:
    return f"WITH t AS ({FW_THREAT_SQL}), w AS (SELECT * FROM t WHERE timestamp >= {_SINCE})\n{body}"


def _volume_sql(keys: str, order: str, k: int, extra: str = "") -> str:
    return _over_traffic(
        f"SELECT {keys}{extra}, count(*) AS sessions, CAST(sum(bytes_sent + bytes_recv) AS BIGINT) AS bytes, "
        f"sum(bytes_sent + bytes_recv) / 1048576.0 AS mib FROM w GROUP BY {keys} "
        f"ORDER BY bytes DESC, {order} LIMIT {k}")


FW_TOP_SOURCES_SQL = _volume_sql("src_ip", "src_ip", 25)
FW_TOP_APPS_SQL = _volume_sql("app", "app", 25)
FW_TOP_DESTINATIONS_SQL = _over_traffic(
    "SELECT dest_ip, dest_port, dest_ip || ':' || CAST(dest_port AS VARCHAR) AS label, count(*) AS sessions, "
    "CAST(sum(bytes_sent + bytes_recv) AS BIGINT) AS bytes, sum(bytes_sent + bytes_recv) / 1048576.0 AS mib "
    "FROM w GROUP BY dest_ip, dest_port ORDER BY bytes DESC, dest_ip, dest_port LIMIT 25")
FW_ACTION_MIX_SQL = _over_traffic(
    "SELECT action, count(*) AS sessions, 100.0 * count(*) / sum(count(*)) OVER () AS share "
    "FROM w GROUP BY action")
FW_THROUGHPUT_SQL = _over_traffic(
    "SELECT date_trunc('minute', timestamp) AS minute, CAST(sum(bytes_sent) AS BIGINT) AS tx_bytes, "
    "CAST(sum(bytes_recv) AS BIGINT) AS rx_bytes, sum(bytes_sent) / 1048576.0 AS tx_mib, "
    "sum(bytes_recv) / 1048576.0 AS rx_mib FROM w GROUP BY 1")
FW_FOCUS_SUMMARY_SQL = _over_traffic(
    f"SELECT count(*) AS rows, CAST(coalesce(sum(bytes_sent + bytes_recv), 0) AS BIGINT) AS bytes, "
    f"count(DISTINCT session_id) AS sessions FROM w WHERE src_ip = '{FOCUS_HOST}' OR dest_ip = '{FOCUS_HOST}'")
FW_APPLICATION_USAGE_SQL = _over_traffic(
    "SELECT app, app_category, app_subcategory, app_technology, app_risk, count(*) AS sessions, "
    "CAST(sum(bytes_sent + bytes_recv) AS BIGINT) AS bytes, sum(bytes_sent + bytes_recv) / 1048576.0 AS mib "
    "FROM w WHERE app <> '' AND app_category <> '' "
    "GROUP BY app, app_category, app_subcategory, app_technology, app_risk "
    "ORDER BY bytes DESC, app, app_category, app_subcategory, app_technology, app_risk LIMIT 25")
FW_KPIS_SQL = f"""
WITH t AS ({FW_TRAFFIC_SQL}), h AS ({FW_THREAT_SQL}), u AS ({FW_URL_SQL}),
m AS (
  SELECT
    (SELECT count(DISTINCT session_id) FROM t WHERE timestamp >= {_SINCE}) AS sessions,
    (SELECT count(DISTINCT session_id) FROM t WHERE timestamp >= {_BEFORE} AND timestamp < {_SINCE}) AS sessions_prev,
    (SELECT count(*) FROM h WHERE timestamp >= {_SINCE} AND {_BLOCKED}) AS threats_blocked,
    (SELECT count(*) FROM h WHERE timestamp >= {_BEFORE} AND timestamp < {_SINCE} AND {_BLOCKED}) AS threats_blocked_prev,
    (SELECT count(*) FROM u WHERE timestamp >= {_SINCE} AND {_BLOCKED}) AS url_blocks,
    (SELECT count(*) FROM u WHERE timestamp >= {_BEFORE} AND timestamp < {_SINCE} AND {_BLOCKED}) AS url_blocks_prev,
    (SELECT CAST(coalesce(sum(bytes_sent + bytes_recv), 0) AS BIGINT) FROM t WHERE timestamp >= {_SINCE}) AS bytes,
    (SELECT CAST(coalesce(sum(bytes_sent + bytes_recv), 0) AS BIGINT) FROM t
       WHERE timestamp >= {_BEFORE} AND timestamp < {_SINCE}) AS bytes_prev)
SELECT sessions, sessions_prev, sessions - sessions_prev AS sessions_delta,
  threats_blocked, threats_blocked_prev, threats_blocked - threats_blocked_prev AS threats_blocked_delta,
  url_blocks, url_blocks_prev, url_blocks - url_blocks_prev AS url_blocks_delta,
  bytes, bytes_prev, bytes - bytes_prev AS bytes_delta, threats_blocked > 0 AS threat_flag, url_blocks > 0 AS url_flag
FROM m
"""
THREATS_BY_TYPE_SQL = _over_threat(
    "SELECT threat_type, count(*) AS hits FROM w WHERE threat_type <> 'url' GROUP BY threat_type")
TOP_THREATS_SQL = _over_threat(
    f"SELECT threat_name, threat_type, severity, hits, blocked, hits / max(hits) OVER () AS ratio FROM ("
    f"SELECT threat_name, threat_type, severity, count(*) AS hits, count(*) FILTER (WHERE {_BLOCKED}) AS blocked "
    f"FROM w WHERE threat_type <> 'url' GROUP BY threat_name, threat_type, severity "
    f"ORDER BY hits DESC, threat_name, threat_type, severity LIMIT 15)")
URL_KPIS_SQL = _over_threat(
    f"SELECT count(*) AS total, count(*) FILTER (WHERE action = 'allow') AS allowed, "
    f"count(*) FILTER (WHERE action = 'alert') AS alerted, count(*) FILTER (WHERE {_BLOCKED}) AS blocked "
    f"FROM w WHERE threat_type = 'url'")
URL_ACTION_MIX_SQL = _over_threat(
    "SELECT action, count(*) AS hits FROM w WHERE threat_type = 'url' GROUP BY action")
BLOCKED_URL_CATEGORIES_SQL = _over_threat(
    f"SELECT category, count(*) AS hits FROM w WHERE threat_type = 'url' AND {_BLOCKED} "
    f"GROUP BY category ORDER BY hits DESC, category LIMIT 15")
URL_CATEGORY_PIVOT_SQL = _over_threat(
    "SELECT category, subcategory, count(*) AS total, count(*) FILTER (WHERE action = 'allow') AS allow, "
    "count(*) FILTER (WHERE action = 'alert') AS alert, count(*) FILTER (WHERE action = 'block') AS block, "
    "count(*) FILTER (WHERE action = 'continue') AS \"continue\", "
    "count(*) FILTER (WHERE action = 'override') AS override "
    "FROM w WHERE threat_type = 'url' AND category <> '' GROUP BY category, subcategory "
    "ORDER BY total DESC, category, subcategory LIMIT 30")
THREAT_CATEGORY_AUDIT_SQL = f"""
WITH t AS ({FW_THREAT_SQL}),
tot AS (SELECT count(*) AS total, count(*) FILTER (WHERE category = '(9999)') AS bad,
               count(*) FILTER (WHERE category <> '' AND NOT starts_with(category, '(')) AS good FROM t),
g AS (SELECT threat_type, category, severity, action, count(*) AS hits FROM t
      GROUP BY threat_type, category, severity, action
      ORDER BY hits DESC, threat_type, category, severity, action LIMIT 8)
SELECT g.*, tot.total, tot.bad, tot.good FROM g, tot
"""

_FOCUS = f"(src_ip = '{FOCUS_HOST}' OR dest_ip = '{FOCUS_HOST}')"

FW_FOCUS_APPS_SQL = _over_traffic(
    f"SELECT app, count(*) AS sessions, CAST(sum(bytes_sent + bytes_recv) AS BIGINT) AS bytes, "
    f"sum(bytes_sent + bytes_recv) / 1048576.0 AS mib FROM w WHERE {_FOCUS} GROUP BY app "
    f"ORDER BY bytes DESC, app LIMIT 10")
FW_FOCUS_DESTINATIONS_SQL = _over_traffic(
    f"SELECT dest_ip, dest_port, count(*) AS sessions FROM w WHERE {_FOCUS} GROUP BY dest_ip, dest_port "
    f"ORDER BY sessions DESC, dest_ip, dest_port LIMIT 10")
FW_FOCUS_ACTIONS_SQL = _over_traffic(
    f"SELECT action, count(*) AS sessions FROM w WHERE {_FOCUS} GROUP BY action")
FW_FOCUS_THREATS_SQL = _over_threat(
    f"SELECT threat_type, count(*) AS hits, count(*) FILTER (WHERE {_BLOCKED}) AS blocked FROM w "
    f"WHERE {_FOCUS} GROUP BY threat_type")
FW_RISK_SCORE_SQL = f"""
WITH u AS ({FW_APPLICATION_USAGE_SQL}),
r AS (SELECT count(*) AS n, sum(app_risk * bytes) AS weighted, sum(bytes) AS total_bytes FROM u)
SELECT CASE WHEN coalesce(total_bytes, 0) = 0 THEN 0.0 ELSE weighted / total_bytes END AS score,
  CASE WHEN (CASE WHEN coalesce(total_bytes, 0) = 0 THEN 0.0 ELSE weighted / total_bytes END) <= 2 THEN 'low'
       WHEN (CASE WHEN coalesce(total_bytes, 0) = 0 THEN 0.0 ELSE weighted / total_bytes END) <= 3.5 THEN 'moderate'
       ELSE 'elevated' END AS band,
  (SELECT app FROM u ORDER BY bytes DESC, app, app_category, app_subcategory, app_technology, app_risk LIMIT 1)
    AS top_app,
  CAST(total_bytes AS BIGINT) AS total_bytes
FROM r WHERE n > 0
"""
TOP_URLS_SQL = _over_threat(
    f"SELECT threat_name AS url, category, subcategory, action, severity, count(*) AS hits FROM w "
    f"WHERE threat_type = 'url' AND contains(threat_name, '{URL_SEARCH}') "
    f"GROUP BY ALL ORDER BY hits DESC, url, category, subcategory, action, severity LIMIT 30")
THREAT_TIMELINE_SQL = _over_threat(
    "SELECT date_trunc('hour', timestamp) AS hour, threat_type, count(*) AS hits FROM w "
    "WHERE threat_type <> 'url' GROUP BY 1, 2")
RECENT_SYSTEM_EVENTS_SQL = f"""
WITH s AS ({FW_SYSTEM_SQL})
SELECT serial, event_id, timestamp, severity, event_name, module, description FROM s
WHERE timestamp >= {_SINCE} ORDER BY timestamp DESC, serial, event_id LIMIT 50
"""
APP_METADATA_AUDIT_SQL = f"""
WITH t AS ({FW_TRAFFIC_SQL}),
tot AS (SELECT count(*) AS total, count(*) FILTER (WHERE app_category <> '') AS with_category FROM t),
g AS (SELECT app, app_category, app_subcategory, app_technology, app_risk, count(*) AS rows FROM t
      WHERE app_category <> '' GROUP BY ALL
      ORDER BY rows DESC, app, app_category, app_subcategory, app_technology, app_risk LIMIT 8)
SELECT g.*, tot.total, tot.with_category FROM g, tot
"""
URL_SUBCATEGORY_AUDIT_SQL = f"""
WITH t AS ({FW_THREAT_SQL})
SELECT category, subcategory, count(*) AS hits FROM t WHERE threat_type = 'url' GROUP BY ALL
ORDER BY hits DESC, category, subcategory LIMIT 8
"""


def _readable_sql(col: str) -> str:
    cases = " ".join(f"WHEN abs({col} / {float(1024 ** i)}) < 1024 THEN printf('%.1f {u}', {col} / {float(1024 ** i)})"
                     for i, u in enumerate(["B", "KB", "MB", "GB", "TB", "PB"]))
    return f"CASE {cases} ELSE printf('%.1f EB', {col} / {float(1024 ** 6)}) END"


THROUGHPUT_TOTALS_SQL = f"""
WITH s AS ({FW_THROUGHPUT_SQL}),
t AS (SELECT CAST(coalesce(sum(tx_bytes), 0) AS BIGINT) AS tx_bytes,
             CAST(coalesce(sum(rx_bytes), 0) AS BIGINT) AS rx_bytes FROM s)
SELECT tx_bytes, rx_bytes, {_readable_sql('CAST(tx_bytes AS DOUBLE)')} AS tx_text,
  {_readable_sql('CAST(rx_bytes AS DOUBLE)')} AS rx_text FROM t
"""

FW_PARSE_REPORT_SQL = f"""
WITH p AS ({FW_PARSED_SQL}),
r AS (SELECT line,
        CASE WHEN fields IS NOT NULL AND n_fields >= 7 AND log_type IN ('TRAFFIC', 'THREAT', 'URL', 'SYSTEM')
                  AND n_fields >= CASE log_type WHEN 'URL' THEN 33 WHEN 'SYSTEM' THEN 11 ELSE 35 END
                  AND timestamp IS NOT NULL
             THEN lower(log_type) ELSE 'rejected' END AS route FROM p)
SELECT route, count(*) AS rows, min(line) AS sample FROM r GROUP BY route
UNION ALL SELECT 'lines', count(*), min(line) FROM r
"""


def _focused(sql: str) -> str:
    """A report's statement over the rows of the focus host alone."""
    return sql.replace("w AS (SELECT * FROM t WHERE", f"w AS (SELECT * FROM t WHERE {_FOCUS} AND")


def _focus_section(name: str, sql: str, columns: str) -> str:
    given = dict(part.split("=") for part in columns.split())
    types = {"hour": "TIMESTAMP", "risk": "INTEGER", "hits": "BIGINT", "blocked": "BIGINT", "bytes": "BIGINT", "score": "DOUBLE"}
    return f"SELECT '{name}' AS section, " + ", ".join(
        f"CAST({given.get(c, 'NULL')} AS {types.get(c, 'VARCHAR')}) AS {c}" for c in FOCUS_COLUMNS) + f" FROM ({_focused(sql)})"


_USAGE = "app=app category=app_category subcategory=app_subcategory technology=app_technology risk=app_risk"
FW_FOCUS_REPORTS_SQL = " UNION ALL ".join([
    _focus_section("application", FW_APPLICATION_USAGE_SQL, f"{_USAGE} hits=sessions bytes=bytes"),
    _focus_section("risk_score", FW_RISK_SCORE_SQL, "app=top_app bytes=total_bytes score=score"),
    _focus_section("threat_type", THREATS_BY_TYPE_SQL, "type=threat_type hits=hits"),
    _focus_section("threat_hour", THREAT_TIMELINE_SQL, "hour=hour type=threat_type hits=hits"),
    _focus_section("threat", TOP_THREATS_SQL, "name=threat_name type=threat_type severity=severity hits=hits blocked=blocked"),
    _focus_section("url_action", URL_ACTION_MIX_SQL, "action=action hits=hits"),
    _focus_section("url_category", URL_CATEGORY_PIVOT_SQL, "category=category subcategory=subcategory hits=total"),
    _focus_section("url_blocked", BLOCKED_URL_CATEGORIES_SQL, "category=category hits=hits"),
    _focus_section("url", TOP_URLS_SQL.replace(f" AND contains(threat_name, '{URL_SEARCH}')", ""),
                   "name=url category=category subcategory=subcategory severity=severity action=action hits=hits")])

_PERIOD = "timestamp >= b.since AND (b.until IS NULL OR timestamp < b.until)"
FW_WINDOW_KPIS_SQL = f"""
WITH t AS ({FW_TRAFFIC_SQL}), h AS ({FW_THREAT_SQL}), u AS ({FW_URL_SQL}),
l("window", length) AS (VALUES ('15m', INTERVAL 15 MINUTE), ('1h', INTERVAL 1 HOUR), ('6h', INTERVAL 6 HOUR),
                        ('24h', INTERVAL 24 HOUR), ('7d', INTERVAL 7 DAY), ('all', NULL)),
b AS (SELECT "window", false AS prev, coalesce(TIMESTAMP '2024-03-11' - length, TIMESTAMP '1900-01-01') AS since, NULL AS until FROM l
      UNION ALL SELECT "window", true, TIMESTAMP '2024-03-11' - 2 * length, TIMESTAMP '2024-03-11' - length FROM l WHERE "window" <> 'all'),
m AS (SELECT "window", prev,
  (SELECT count(DISTINCT session_id) FROM t WHERE {_PERIOD}) AS sessions,
  (SELECT count(*) FROM h WHERE {_PERIOD} AND {_BLOCKED}) AS threats_blocked,
  (SELECT count(*) FROM u WHERE {_PERIOD} AND {_BLOCKED}) AS url_blocks,
  (SELECT CAST(coalesce(sum(bytes_sent + bytes_recv), 0) AS BIGINT) FROM t WHERE {_PERIOD}) AS bytes FROM b)
SELECT c."window", {", ".join(f"c.{x}, p.{x} AS {x}_prev, c.{x} - p.{x} AS {x}_delta" for x in tr.INDICATORS)}
FROM m c LEFT JOIN m p ON c."window" = p."window" AND p.prev WHERE NOT c.prev
"""


def stored_top_sources(spark: SparkSession, data_dir: str, now: datetime = REPORT_NOW,
                       length: timedelta = REPORT_WINDOW, k: int = 25, root: str | None = None) -> DataFrame:
    """Top sources from the stored tables: ingest the landed lines once, then report
    from the date-partitioned ``fw_traffic``, reading only the window's partitions."""
    from netlens.plans.ingest import firewall_batch_ingest
    from netlens.session import run_folder
    from netlens.sources.store import read_table
    root = root or run_folder(spark, "warehouse")
    firewall_batch_ingest(spark, data_dir, root).collect()
    return tr.top_sources(read_table(spark, root, "fw_traffic"), now, length, k)

FW_RULE_USAGE_SQL = f"""
SELECT serial, rule, count(*) AS hits, count(*) FILTER (action <> 'allow') AS refused,
  CAST(sum(bytes_sent + bytes_recv) AS BIGINT) AS bytes, count(DISTINCT src_ip) AS sources,
  count(DISTINCT dest_ip) AS destinations, count(DISTINCT app) AS apps, min(timestamp) AS first_hit,
  max(timestamp) AS last_hit, max(timestamp) < TIMESTAMP '2024-03-10 00:00:00' AS idle
FROM ({FW_TRAFFIC_SQL}) GROUP BY serial, rule
"""
