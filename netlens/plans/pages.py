"""Whole overview pages rendered from the stored tables.

A page loads its feeds once into a warehouse folder (the ingest jobs), then
renders every section from the stored, date-partitioned tables. The result
is one DataFrame with a row per section row: ``section``, ``position`` (the
row's rank inside its section) and ``row`` (the section row as JSON), so a
front end can lay the page out without further queries.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netlens.operators import health as hl
from netlens.operators import hosts as h
from netlens.operators import ids_reports as r
from netlens.operators import threats as th
from netlens.operators import traffic as tr
from netlens.plans import health as hp
from netlens.plans.ingest import firewall_batch_ingest, ids_batch_ingest
from netlens.plans.params import FOCUS_HOST, REPORT_NOW, REPORT_WINDOW, URL_SEARCH
from netlens.session import run_folder
from netlens.sources.store import read_table


def _section(name: str, df: DataFrame, order: list[str] | None = None) -> DataFrame:
    """A section's rows as (section, position, row JSON).

    Positions increase with the section's order (measures descending, then
    every column); the sort is distributed, so a long section such as a
    fleet's health history never gathers in one task.
    """
    cols = df.columns
    keys = [F.col(c).desc_nulls_last() for c in (order or [])] + [F.col(c).asc_nulls_last() for c in cols]
    return df.orderBy(*keys).select(F.lit(name).alias("section"),
                                    F.monotonically_increasing_id().alias("position"),
                                    F.to_json(F.struct(*cols)).alias("row"))


def _page(sections: list[DataFrame]) -> DataFrame:
    out = sections[0]
    for s in sections[1:]:
        out = out.unionByName(s)
    return out


def ids_overview_page(spark: SparkSession, data_dir: str, length: timedelta = REPORT_WINDOW,
                      root: str | None = None) -> DataFrame:
    """Catalog, KPIs, talkers, alerts, protocols, throughput, DNS names and the host list."""
    root = root or run_folder(spark, "ids-page")
    ids_batch_ingest(spark, data_dir, root).collect()
    events = read_table(spark, root, "ids_events").drop("ingested_at")
    dns = read_table(spark, root, "ids_dns")
    flows = read_table(spark, root, "ids_flows")
    anchor = r.newest_stored_event(events)
    alerts = r.top_alerts(events, anchor, length)
    return _page([
        _section("protocol_catalog", r.protocol_catalog(events), ["events"]),
        _section("kpis", r.kpis(events, dns, anchor, length)),
        _section("top_talkers", r.top_talkers(events, anchor, length), ["events"]),
        _section("event_type_mix", r.event_type_mix(events, anchor, length), ["events"]),
        _section("top_alerts", alerts, ["alerts"]),
        _section("alert_severity", r.alert_severity(events, anchor, length)),
        _section("transport_mix", r.transport_mix(events, anchor, length), ["events"]),
        _section("top_app_protocols", r.top_app_protocols(events, anchor, length), ["events"]),
        _section("throughput", r.throughput(flows, anchor, length)),
        _section("top_dns_names", r.top_dns_names(dns, anchor, length), ["queries"]),
        _section("host_directory", h.host_directory(h.active_hosts(events, anchor, length)).drop("position")),
    ])


def firewall_overview_page(spark: SparkSession, data_dir: str, now: datetime = REPORT_NOW,
                           length: timedelta = REPORT_WINDOW, focus_ip: str | None = FOCUS_HOST,
                           url_search: str = URL_SEARCH, root: str | None = None) -> DataFrame:
    """KPIs, traffic, applications, threats, URL filtering, health and system events."""
    root = root or run_folder(spark, "fw-page")
    firewall_batch_ingest(spark, data_dir, root).collect()
    traffic = read_table(spark, root, "fw_traffic")
    threat = read_table(spark, root, "fw_threat")
    url = read_table(spark, root, "fw_url")
    system = read_table(spark, root, "fw_system")
    metrics = hp.batch_ingest(spark, data_dir, root)
    series = tr.throughput(traffic, now, length)
    usage = tr.application_usage(traffic, now, length)
    sections = [
        _section("kpis", tr.kpis(traffic, threat, url, now, length)),
        _section("throughput", series),
        _section("throughput_totals", tr.throughput_totals(series)),
        _section("top_sources", tr.top_sources(traffic, now, length), ["bytes"]),
        _section("top_destinations", tr.top_destinations(traffic, now, length), ["bytes"]),
        _section("top_apps", tr.top_apps(traffic, now, length), ["bytes"]),
        _section("action_mix", tr.action_mix(traffic, now, length), ["sessions"]),
        _section("application_usage", usage, ["bytes"]),
        _section("risk_score", tr.risk_score(usage)),
        _section("threats_by_type", th.threats_by_type(threat, now, length), ["hits"]),
        _section("threat_timeline", th.threat_timeline(threat, now, length)),
        _section("top_threats", th.top_threats(threat, now, length), ["hits"]),
        _section("url_kpis", th.url_kpis(threat, now, length)),
        _section("url_category_pivot", th.url_category_pivot(threat, now, length), ["total"]),
        _section("top_urls", th.top_urls(threat, now, url_search, length), ["hits"]),
        _section("url_action_mix", th.url_action_mix(threat, now, length), ["hits"]),
        _section("blocked_url_categories", th.blocked_url_categories(threat, now, length), ["hits"]),
        _section("latest_health", hl.latest_health(metrics)),
        _section("health_history", hl.health_history(metrics, now, length)),
        _section("system_events", th.recent_system_events(system, now, length), ["timestamp"]),
    ]
    if focus_ip:
        sections += [
            _section("focus_summary", tr.focus_summary(traffic, focus_ip, now, length)),
            _section("focus_apps", tr.focus_apps(traffic, focus_ip, now, length), ["bytes"]),
            _section("focus_destinations", tr.focus_destinations(traffic, focus_ip, now, length), ["sessions"]),
            _section("focus_actions", tr.focus_actions(traffic, focus_ip, now, length), ["sessions"]),
            _section("focus_threats", th.focus_threats(threat, focus_ip, now, length), ["hits"]),
        ]
    return _page(sections)
