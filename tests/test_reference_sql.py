"""Jobs compared with their DuckDB reference SQL over the landed tables."""

from __future__ import annotations

import duckdb
import pytest

import json

from netlens.plans import firewall as fwp
from netlens.plans import ids as idp

FIREWALL_CASES = [
    (fwp.traffic_decode, fwp.FW_TRAFFIC_SQL), (fwp.threat_decode, fwp.FW_THREAT_SQL),
    (fwp.url_decode, fwp.FW_URL_SQL), (fwp.system_decode, fwp.FW_SYSTEM_SQL),
    (fwp.top_sources, fwp.FW_TOP_SOURCES_SQL), (fwp.top_apps, fwp.FW_TOP_APPS_SQL),
    (fwp.top_destinations, fwp.FW_TOP_DESTINATIONS_SQL), (fwp.action_mix, fwp.FW_ACTION_MIX_SQL),
    (fwp.throughput, fwp.FW_THROUGHPUT_SQL), (fwp.focus_summary, fwp.FW_FOCUS_SUMMARY_SQL),
    (fwp.application_usage, fwp.FW_APPLICATION_USAGE_SQL), (fwp.kpis, fwp.FW_KPIS_SQL),
    (fwp.threats_by_type, fwp.THREATS_BY_TYPE_SQL), (fwp.top_threats, fwp.TOP_THREATS_SQL),
    (fwp.url_kpis, fwp.URL_KPIS_SQL), (fwp.url_action_mix, fwp.URL_ACTION_MIX_SQL),
    (fwp.blocked_url_categories, fwp.BLOCKED_URL_CATEGORIES_SQL),
    (fwp.url_category_pivot, fwp.URL_CATEGORY_PIVOT_SQL),
    (fwp.threat_category_audit, fwp.THREAT_CATEGORY_AUDIT_SQL),
    (fwp.focus_apps, fwp.FW_FOCUS_APPS_SQL), (fwp.focus_destinations, fwp.FW_FOCUS_DESTINATIONS_SQL),
    (fwp.focus_actions, fwp.FW_FOCUS_ACTIONS_SQL), (fwp.focus_threats, fwp.FW_FOCUS_THREATS_SQL),
    (fwp.risk_score, fwp.FW_RISK_SCORE_SQL), (fwp.top_urls, fwp.TOP_URLS_SQL),
    (fwp.threat_timeline, fwp.THREAT_TIMELINE_SQL), (fwp.recent_system_events, fwp.RECENT_SYSTEM_EVENTS_SQL),
    (fwp.app_metadata_audit, fwp.APP_METADATA_AUDIT_SQL), (fwp.url_subcategory_audit, fwp.URL_SUBCATEGORY_AUDIT_SQL),
    (fwp.throughput_totals, fwp.THROUGHPUT_TOTALS_SQL), (fwp.parse_report, fwp.FW_PARSE_REPORT_SQL),
]


def duck(folder: str, sql: str, tables=("fw_log_lines",)):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


def norm(rows):
    out = []
    for r in rows:
        out.append(tuple((k, round(v, 6) if isinstance(v, float) else v) for k, v in sorted(r.items())))
    return sorted(out, key=repr)


@pytest.mark.parametrize("job,sql", FIREWALL_CASES, ids=[c[0].__name__ for c in FIREWALL_CASES])
def test_firewall_jobs_match_reference_sql(spark, odd_dir, job, sql):
    got = [r.asDict() for r in job(spark, odd_dir).collect()]
    assert norm(got) == norm(duck(odd_dir, sql))


IDS_CASES = [
    (idp.events_decode, idp.IDS_EVENTS_SQL), (idp.dns_decode, idp.IDS_DNS_SQL), (idp.flows_decode, idp.IDS_FLOWS_SQL),
    (idp.kpis, idp.IDS_KPIS_SQL), (idp.window_kpis, idp.IDS_WINDOW_KPIS_SQL), (idp.top_talkers, idp.IDS_TOP_TALKERS_SQL),
    (idp.event_type_mix, idp.IDS_EVENT_TYPE_MIX_SQL), (idp.top_alerts, idp.IDS_TOP_ALERTS_SQL),
    (idp.alert_severity, idp.IDS_ALERT_SEVERITY_SQL), (idp.transport_mix, idp.IDS_TRANSPORT_MIX_SQL),
    (idp.top_app_protocols, idp.IDS_TOP_APP_PROTOCOLS_SQL), (idp.protocol_catalog, idp.IDS_PROTOCOL_CATALOG_SQL),
    (idp.protocol_counts, idp.IDS_PROTOCOL_COUNTS_SQL), (idp.throughput, idp.IDS_THROUGHPUT_SQL),
    (idp.top_dns_names, idp.IDS_TOP_DNS_NAMES_SQL), (idp.latest_window, idp.IDS_LATEST_WINDOW_SQL),
    (idp.protocol_filter, idp.IDS_PROTOCOL_FILTER_SQL), (idp.web_preset, idp.IDS_WEB_PRESET_SQL),
    (idp.dns_by_protocol_sources, idp.IDS_DNS_BY_PROTOCOL_SOURCES_SQL), (idp.active_hosts, idp.IDS_ACTIVE_HOSTS_SQL),
    (idp.host_breakdown, idp.IDS_HOST_BREAKDOWN_SQL), (idp.host_app_mix, idp.IDS_HOST_APP_MIX_SQL),
    (idp.host_destinations, idp.IDS_HOST_DESTINATIONS_SQL), (idp.host_event_matrix, idp.IDS_HOST_EVENT_MATRIX_SQL),
    (idp.top_destination_talkers, idp.IDS_TOP_DESTINATION_TALKERS_SQL), (idp.scoped_kpis, idp.IDS_SCOPED_KPIS_SQL),
]


def _parsed_queries(rows):
    for r in rows:
        if isinstance(r.get("queries"), str):
            r["queries"] = json.dumps(json.loads(r["queries"]), sort_keys=True)
    return rows


@pytest.mark.parametrize("job,sql", IDS_CASES, ids=[c[0].__name__ for c in IDS_CASES])
def test_ids_jobs_match_reference_sql(spark, odd_dir, job, sql):
    got = _parsed_queries([r.asDict() for r in job(spark, odd_dir).collect()])
    want = _parsed_queries(duck(odd_dir, sql, ("ids_log_lines",)))
    assert norm(got) == norm(want)
