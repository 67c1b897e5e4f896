"""Jobs for following up a suspicion: both feeds joined, over the whole stored history.

The daily reports say what was busy. These jobs say what belongs together: an
alert and what the firewalls did with its host, destinations and their names,
hits that form one incident, connections that repeat on a timer, names that
never occurred before, and feeds that went silent.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netlens.functions.columns import as_instant
from netlens.operators import contacts, correlation, hunting, ids, ids_reports, stretches
from netlens.operators import firewall as fw
from netlens.plans import firewall as fwp
from netlens.plans import ids as idp
from netlens.plans.params import FOCUS_HOST, LONGEST_SILENCE, REPORT_NOW, REPORT_WINDOW
from netlens.sources.landed import landed_table


def _alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unsuppressed alerts of the whole history; other lines are passed over without parsing them."""
    rows = ids.decoded(ids.lines_with(idp.ids_lines(spark, data_dir), "alert"))
    return ids.events_from(ids.distinct_events(correlation.named_alerts(rows)))


def alert_firewall_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each IDS alert, what the firewalls did with that host and connection within five minutes."""
    return correlation.alert_firewall_context(
        _alerts(spark, data_dir), fwp.traffic_table(spark, data_dir), fwp.threat_table(spark, data_dir))


def traffic_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Firewall traffic per domain name, by the DNS answers the IDS saw."""
    rows = ids.decoded(ids.lines_with(idp.ids_lines(spark, data_dir), "answers"))
    return correlation.traffic_by_domain(fwp.traffic_table(spark, data_dir), ids.dns_answers(rows))


def security_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts and threats of one source grouped into incidents."""
    return correlation.security_incidents(_alerts(spark, data_dir), fwp.threat_table(spark, data_dir))


def host_security_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """IDS events, DNS, firewall traffic, threats and URL hits of every address side by side."""
    return correlation.host_security_profile(
        ids.distinct_events(idp.Decoded(spark, data_dir).rows), fwp.traffic_table(spark, data_dir),
        fwp.threat_table(spark, data_dir))


def new_dns_names(spark: SparkSession, data_dir: str, length: timedelta = REPORT_WINDOW) -> DataFrame:
    """DNS names that the whole history before the window never had, with who asked first."""
    d = idp.Decoded(spark, data_dir)
    return ids_reports.new_dns_names(ids.dns_from(d.rows), d.anchor, length)


def beacon_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How regularly each source contacts each destination, over the whole history."""
    return contacts.beacon_candidates(fwp.traffic_table(spark, data_dir))


def feed_gaps(spark: SparkSession, data_dir: str, now: datetime = REPORT_NOW,
              longest: timedelta = LONGEST_SILENCE) -> DataFrame:
    """Stretches in which a sensor, firewall or polled device sent nothing, ongoing ones included."""
    parsed = ids.parsed(idp.ids_lines(spark, data_dir))
    sensor = F.substring_index("file_name", "/", 1)
    records = fw.records(fwp.fw_lines(spark, data_dir)).where("fields is not null and serial <> ''")
    samples = landed_table(spark, data_dir, "snmp_samples")
    times = (ids.decoded_from_parsed(parsed, "file_name").select(F.lit("ids").alias("feed"), sensor.alias("source"), "timestamp")
             .unionByName(records.select(F.lit("firewall").alias("feed"), F.col("serial").alias("source"),
                                         F.col("received").alias("timestamp")))
             .unionByName(samples.select(F.lit("health").alias("feed"), F.col("device").alias("source"),
                                         as_instant(samples, "ts").alias("timestamp"))))
    return stretches.silent_stretches(times, ["feed", "source"], now, longest)


def scan_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The widest sweep of every source: the most targets it tried within any five minutes."""
    return hunting.scan_sources(fwp.traffic_table(spark, data_dir))


def malicious_name_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients that ever looked up or visited a host name classed as malicious, in both feeds."""
    return hunting.malicious_name_contacts(
        fwp.threat_table(spark, data_dir), fwp.url_table(spark, data_dir), idp.Decoded(spark, data_dir).dns)


def dns_tunnel_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much text left in DNS names under each parent domain."""
    return hunting.dns_tunnel_domains(idp.Decoded(spark, data_dir).dns)


def user_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts and threats per user, by who held the source address at that time."""
    return hunting.user_alerts(_alerts(spark, data_dir), fwp.threat_table(spark, data_dir),
                               fwp.traffic_table(spark, data_dir), fwp.url_table(spark, data_dir))


def compromise_spread(spark: SparkSession, data_dir: str, ip: str = FOCUS_HOST) -> DataFrame:
    """Where an intruder on an alerted host could have moved, how early and through whom."""
    return hunting.compromise_spread(_alerts(spark, data_dir), fwp.traffic_table(spark, data_dir), ip)


# Reference SQL (DuckDB dialect) over the landed tables registered as views.

_ALERTS = f"""
al AS (SELECT event_hash, timestamp, src_ip, dest_ip, alert_signature FROM ({idp.IDS_EVENTS_SQL})
       WHERE event_type = 'alert' AND alert_signature <> 'ENGINE Ethertype unknown' AND timestamp IS NOT NULL)"""
_BLOCKED = "action NOT IN ('allow', 'alert')"

ALERT_FIREWALL_CONTEXT_SQL = f"""
WITH {_ALERTS}, t AS ({fwp.FW_TRAFFIC_SQL}), h AS (SELECT * FROM ({fwp.FW_THREAT_SQL}) WHERE threat_type <> 'url'),
host AS (SELECT event_hash, count(*) AS n, count(*) FILTER (action <> 'allow') AS refused FROM al JOIN t
         ON (al.src_ip = t.src_ip OR al.src_ip = t.dest_ip)
         AND abs(epoch_us(t.timestamp) - epoch_us(al.timestamp)) <= 300000000 GROUP BY 1),
pair AS (SELECT event_hash, count(*) AS n, count(*) FILTER (action <> 'allow') AS refused FROM al JOIN t
         ON ((al.src_ip = t.src_ip AND al.dest_ip = t.dest_ip) OR (al.src_ip = t.dest_ip AND al.dest_ip = t.src_ip))
         AND abs(epoch_us(t.timestamp) - epoch_us(al.timestamp)) <= 300000000 GROUP BY 1),
threat AS (SELECT event_hash, count(*) AS n FROM al JOIN h ON (al.src_ip = h.src_ip OR al.src_ip = h.dest_ip)
           AND abs(epoch_us(h.timestamp) - epoch_us(al.timestamp)) <= 300000000 GROUP BY 1)
SELECT al.*, coalesce(host.n, 0) AS host_rows, coalesce(host.refused, 0) AS host_refused,
  coalesce(pair.n, 0) AS pair_rows, coalesce(pair.refused, 0) AS pair_refused, coalesce(threat.n, 0) AS host_threats
FROM al LEFT JOIN host USING (event_hash) LEFT JOIN pair USING (event_hash) LEFT JOIN threat USING (event_hash)
"""

_A_TO_Z = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

TRAFFIC_BY_DOMAIN_SQL = f"""
WITH t AS ({fwp.FW_TRAFFIC_SQL}), d AS ({idp.IDS_DNS_SQL}), l AS (SELECT DISTINCT line FROM ids_log_lines),
x AS (SELECT d.timestamp, translate(rrname, {_A_TO_Z}) AS name, unnest(json_extract(line, '$.dns.answers[*]')) AS answer
      FROM d JOIN l ON sha1(line) = event_hash WHERE timestamp IS NOT NULL AND rrname IS NOT NULL),
n AS (SELECT json_extract_string(answer, '$.rdata') AS ip, timestamp, min(name) AS name FROM x
      WHERE json_type(answer, '$.rdata') = 'VARCHAR' GROUP BY 1, 2)
SELECT n.name AS domain, count(*) AS sessions, count(*) FILTER (action <> 'allow') AS refused,
  CAST(sum(bytes_sent + bytes_recv) AS BIGINT) AS bytes, count(DISTINCT src_ip) AS clients,
  count(DISTINCT dest_ip) AS destinations
FROM t ASOF LEFT JOIN n ON t.dest_ip = n.ip AND t.timestamp >= n.timestamp GROUP BY n.name
"""

SECURITY_INCIDENTS_SQL = f"""
WITH {_ALERTS}, hits AS (
  SELECT src_ip, timestamp, dest_ip, alert_signature AS signature, true AS alert, false AS blocked FROM al
  UNION ALL SELECT src_ip, timestamp, dest_ip, threat_name, false, {_BLOCKED} FROM ({fwp.FW_THREAT_SQL}) WHERE threat_type <> 'url'),
g AS (SELECT *, timestamp > lag(timestamp) OVER (PARTITION BY src_ip ORDER BY timestamp) + INTERVAL 30 MINUTE AS opens
      FROM hits WHERE src_ip <> ''),
i AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY src_ip ORDER BY timestamp) AS incident FROM g)
SELECT src_ip, min(timestamp) AS started, max(timestamp) AS ended, count(*) FILTER (alert) AS ids_alerts,
  count(*) FILTER (NOT alert) AS fw_threats, count(*) FILTER (blocked) AS fw_blocked,
  count(DISTINCT nullif(dest_ip, '')) AS targets, count(DISTINCT signature) AS signatures
FROM i GROUP BY src_ip, incident
"""


def _ends(table: str, columns: str) -> str:
    """Rows of a table once for each of their addresses."""
    return (f"SELECT src_ip AS ip, {columns} FROM {table} UNION ALL "
            f"SELECT dest_ip, {columns} FROM {table} WHERE dest_ip IS DISTINCT FROM src_ip")


HOST_SECURITY_PROFILE_SQL = f"""
WITH e AS ({idp.IDS_EVENTS_SQL}), d AS ({idp.IDS_DNS_SQL}), t AS ({fwp.FW_TRAFFIC_SQL}), h AS ({fwp.FW_THREAT_SQL}),
ee AS (SELECT ip, count(*) FILTER (event_type <> 'flow') AS ids_events,
         count(*) FILTER (event_type = 'alert' AND alert_signature <> 'ENGINE Ethertype unknown') AS ids_alerts
       FROM ({_ends("e", "event_type, alert_signature")}) GROUP BY ip),
dd AS (SELECT ip, count(*) AS dns_rows FROM ({_ends("d", "event_hash")}) GROUP BY ip),
tt AS (SELECT ip, count(*) AS fw_rows, CAST(sum(bytes_sent + bytes_recv) AS BIGINT) AS fw_bytes,
         count(DISTINCT session_id) AS fw_sessions FROM ({_ends("t", "bytes_sent, bytes_recv, session_id")}) GROUP BY ip),
hh AS (SELECT ip, count(*) FILTER (threat_type <> 'url') AS threats,
         count(*) FILTER (threat_type <> 'url' AND {_BLOCKED}) AS threats_blocked, count(*) FILTER (threat_type = 'url') AS url_hits,
         count(*) FILTER (threat_type = 'url' AND {_BLOCKED}) AS urls_blocked FROM ({_ends("h", "threat_type, action")}) GROUP BY ip)
SELECT ip, {", ".join(f"coalesce({c}, 0) AS {c}" for c in ["ids_events", "ids_alerts", "dns_rows", "fw_rows", "fw_bytes",
    "fw_sessions", "threats", "threats_blocked", "url_hits", "urls_blocked"])}
FROM ee FULL JOIN dd USING (ip) FULL JOIN tt USING (ip) FULL JOIN hh USING (ip) WHERE ip <> ''
"""

NEW_DNS_NAMES_SQL = f"""
WITH d AS (SELECT translate(rrname, {_A_TO_Z}) AS rrname, timestamp, src_ip FROM ({idp.IDS_DNS_SQL})
           WHERE timestamp IS NOT NULL AND rrname IS NOT NULL),
n AS (SELECT rrname, min(timestamp) AS first_seen, count(*) AS dns_rows, count(DISTINCT src_ip) AS sources FROM d GROUP BY 1)
SELECT rrname, first_seen, (SELECT min(src_ip) FROM d WHERE d.rrname = n.rrname AND d.timestamp = n.first_seen) AS first_source,
  dns_rows, sources
FROM n WHERE first_seen >= (SELECT max(timestamp) FROM ({idp.IDS_EVENTS_SQL})) - INTERVAL 24 HOUR
"""

BEACON_CANDIDATES_SQL = f"""
WITH t AS ({fwp.FW_TRAFFIC_SQL}),
c AS (SELECT src_ip, dest_ip, dest_port, timestamp, sum(bytes_sent + bytes_recv) AS bytes FROM t GROUP BY ALL),
w AS (SELECT *, epoch(timestamp) - epoch(lag(timestamp) OVER (PARTITION BY src_ip, dest_ip, dest_port ORDER BY timestamp))
        AS wait FROM c)
SELECT src_ip, dest_ip, dest_port, count(*) AS contacts, avg(wait) AS interval_s, stddev_pop(wait) / avg(wait) AS jitter,
  min(timestamp) AS first_seen, max(timestamp) AS last_seen, CAST(sum(bytes) AS BIGINT) AS bytes
FROM w GROUP BY src_ip, dest_ip, dest_port HAVING count(*) >= 4
"""

FEED_GAPS_SQL = f"""
WITH e AS ({idp.IDS_EVENTS_SQL}),
r AS (SELECT 'ids' AS feed, split_part(file_name, '/', 1) AS source, timestamp AS seen
      FROM ids_log_lines JOIN e ON event_hash = sha1(line)
      UNION ALL SELECT 'firewall', serial, received FROM ({fwp.FW_RECORDS_SQL}) WHERE serial <> ''
      UNION ALL SELECT 'health', device, ts FROM snmp_samples),
n AS (SELECT *, lead(seen) OVER (PARTITION BY feed, source ORDER BY seen) AS following FROM r
      WHERE seen <= TIMESTAMP '2024-03-11 00:00:00'),
g AS (SELECT feed, source, seen AS gap_start, coalesce(following, TIMESTAMP '2024-03-11 00:00:00') AS gap_end,
        following IS NULL AS ongoing FROM n)
SELECT feed, source, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS seconds, ongoing
FROM g WHERE gap_end - gap_start > INTERVAL 15 MINUTE
"""

SCAN_SOURCES_SQL = f"""
WITH t AS (SELECT * FROM ({fwp.FW_TRAFFIC_SQL}) WHERE src_ip <> '' AND dest_ip <> ''),
s AS (SELECT DISTINCT src_ip, timestamp AS window_start FROM t)
SELECT s.src_ip, window_start, count(DISTINCT (dest_ip, dest_port)) AS targets, count(DISTINCT dest_ip) AS hosts,
  count(DISTINCT dest_port) AS ports, count(*) AS attempts, count(*) FILTER (action <> 'allow') AS refused
FROM s JOIN t ON s.src_ip = t.src_ip AND timestamp >= window_start AND timestamp < window_start + INTERVAL 5 MINUTE
GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY s.src_ip ORDER BY targets DESC, window_start) = 1
"""

MALICIOUS_NAME_CONTACTS_SQL = f"""
WITH u AS (SELECT threat_name AS url, src_ip, timestamp, category, action FROM ({fwp.FW_THREAT_SQL}) WHERE threat_type = 'url'
           UNION ALL SELECT url, src_ip, timestamp, category, action FROM ({fwp.FW_URL_SQL})),
v AS (SELECT translate(regexp_extract(url, '^[^/:?]*'), {_A_TO_Z}) AS host, * FROM u),
c AS (SELECT host, src_ip AS client, timestamp, false AS lookup, {_BLOCKED} AS blocked FROM v
      UNION ALL SELECT translate(rrname, {_A_TO_Z}), src_ip, timestamp, true, false FROM ({idp.IDS_DNS_SQL})
      WHERE dns_type IS DISTINCT FROM 'response')
SELECT host, client, count(*) FILTER (lookup) AS lookups, count(*) FILTER (NOT lookup) AS visits,
  count(*) FILTER (blocked) AS blocked, min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM c WHERE client <> '' AND host <> ''
  AND host IN (SELECT host FROM v WHERE category IN ('malware', 'phishing', 'command-and-control')) GROUP BY ALL
"""

DNS_TUNNEL_DOMAINS_SQL = f"""
WITH d AS (SELECT translate(rrname, {_A_TO_Z}) AS lower, src_ip, rcode FROM ({idp.IDS_DNS_SQL}) WHERE rrname IS NOT NULL),
n AS (SELECT CASE WHEN suffix(lower, '.') THEN left(lower, length(lower) - 1) ELSE lower END AS name, src_ip, rcode FROM d),
l AS (SELECT *, string_split(name, '.') AS labels FROM n),
k AS (SELECT *, unnest(range(2, len(labels))) AS first FROM l),
p AS (SELECT *, array_to_string(labels[first:], '.') AS parent FROM k),
o AS (SELECT DISTINCT parent, name, length(name) - length(parent) - 1 AS sent FROM p),
s AS (SELECT parent, count(*) AS names, CAST(sum(sent) AS BIGINT) AS payload, max(sent) AS longest FROM o GROUP BY parent)
SELECT s.*, c.* EXCLUDE (parent) FROM s JOIN (
  SELECT parent, count(*) AS dns_rows, count(*) FILTER (rcode = 'NXDOMAIN') AS failed, count(DISTINCT src_ip) AS clients
  FROM p GROUP BY parent) c USING (parent)
"""

USER_ALERTS_SQL = f"""
WITH {_ALERTS},
w AS (SELECT src_ip, timestamp, "user" FROM ({fwp.FW_TRAFFIC_SQL}) UNION ALL SELECT src_ip, timestamp, "user" FROM ({fwp.FW_URL_SQL})),
s AS (SELECT src_ip, timestamp, min(translate("user", {_A_TO_Z})) AS "user" FROM w WHERE src_ip <> '' AND "user" <> '' GROUP BY 1, 2),
h AS (SELECT src_ip, timestamp, true AS alert FROM al
      UNION ALL SELECT src_ip, timestamp, false FROM ({fwp.FW_THREAT_SQL}) WHERE threat_type <> 'url')
SELECT s."user", count(*) FILTER (alert) AS ids_alerts, count(*) FILTER (NOT alert) AS fw_threats,
  count(DISTINCT h.src_ip) AS addresses, min(h.timestamp) AS first_hit, max(h.timestamp) AS last_hit
FROM (SELECT * FROM h WHERE src_ip <> '') h ASOF LEFT JOIN s ON h.src_ip = s.src_ip AND h.timestamp >= s.timestamp GROUP BY 1
"""

COMPROMISE_SPREAD_SQL = f"""
WITH RECURSIVE {_ALERTS},
l AS (SELECT DISTINCT src_ip, dest_ip, timestamp AS seen FROM ({fwp.FW_TRAFFIC_SQL}) WHERE action = 'allow' AND src_ip <> '' AND dest_ip <> ''),
r(ip, since) AS (SELECT src_ip, min(timestamp) FROM al WHERE src_ip = '{FOCUS_HOST}' GROUP BY 1
                 UNION SELECT dest_ip, seen FROM r JOIN l ON src_ip = ip AND seen > since),
f AS (SELECT ip, min(since) AS since FROM r GROUP BY ip),
v AS (SELECT dest_ip, seen, min(src_ip) AS via FROM l JOIN f ON src_ip = ip AND seen > since GROUP BY 1, 2),
w AS (SELECT ip, since, via FROM f LEFT JOIN v ON dest_ip = ip AND seen = since),
h(ip, hops) AS (SELECT ip, 0 FROM w WHERE via IS NULL UNION ALL SELECT w.ip, hops + 1 FROM h JOIN w ON via = h.ip)
SELECT w.ip, since AS first_reached, via AS reached_from, hops FROM w JOIN h USING (ip)
"""
