"""Threat, URL-filtering and system-log reports over typed firewall tables.

URL-filter hits live in ``fw_threat`` with ``threat_type = 'url'`` and the URL
in ``threat_name``; the other threat reports exclude them. Reports with an ``ip``
parameter can be narrowed to the rows that have this focus host at either end.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netlens.functions.columns import blocked_action, floor_time
from netlens.operators.scope import url_hit
from netlens.operators.topk import counted, top, with_totals
from netlens.operators.traffic import in_window

DAY = timedelta(hours=24)

# URL-filter actions that get their own pivot column, in display order.
URL_ACTIONS = ["allow", "alert", "block", "continue", "override"]


def non_url_threats(threat: DataFrame, now: datetime, length: timedelta | None = DAY,
                    ip: str | None = None) -> DataFrame:
    return in_window(threat, now, length, ip).where(~url_hit())


def url_hits(threat: DataFrame, now: datetime, length: timedelta | None = DAY, ip: str | None = None) -> DataFrame:
    return in_window(threat, now, length, ip).where(url_hit())


def threats_by_type(threat: DataFrame, now: datetime, length: timedelta | None = DAY, ip: str | None = None) -> DataFrame:
    return top(counted(non_url_threats(threat, now, length, ip), ["threat_type"], "hits"),
               None, ["hits"], ["threat_type"])


def threat_timeline(threat: DataFrame, now: datetime, length: timedelta | None = DAY,
                    bucket_seconds: int = 3600, ip: str | None = None) -> DataFrame:
    df = non_url_threats(threat, now, length, ip).withColumn(
        "hour", floor_time(F.col("timestamp"), bucket_seconds))
    return counted(df, ["hour", "threat_type"], "hits").orderBy("hour", "threat_type")


def top_threats(threat: DataFrame, now: datetime, length: timedelta | None = DAY, k: int = 15,
                ip: str | None = None) -> DataFrame:
    keys = ["threat_name", "threat_type", "severity"]
    grouped = non_url_threats(threat, now, length, ip).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("hits"), F.count_if(blocked_action(F.col("action"))).alias("blocked"))
    ranked = top(grouped, k, ["hits"], keys)
    # The ranked result has at most k rows, so one unpartitioned window is cheap.
    return ranked.withColumn("ratio", F.col("hits") / F.max("hits").over(Window.partitionBy()))


def url_kpis(threat: DataFrame, now: datetime, length: timedelta | None = DAY, ip: str | None = None) -> DataFrame:
    action = F.col("action")
    return url_hits(threat, now, length, ip).agg(
        F.count(F.lit(1)).alias("total"), F.count_if(action == "allow").alias("allowed"),
        F.count_if(action == "alert").alias("alerted"), F.count_if(blocked_action(action)).alias("blocked"))


def url_category_pivot(threat: DataFrame, now: datetime, length: timedelta | None = DAY,
                       k: int = 15, ip: str | None = None) -> DataFrame:
    """URL hits per category and subcategory, one column per standard action, 2k rows.

    A pivot on a fixed value list is written as conditional counts, one pass.
    """
    df = url_hits(threat, now, length, ip).where(
        F.col("category").isNotNull() & (F.col("category") != "") & F.col("subcategory").isNotNull())
    grouped = df.groupBy("category", "subcategory").agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.col("action") == a).alias(a) for a in URL_ACTIONS])
    return top(grouped, 2 * k, ["total"], ["category", "subcategory"])


URL_KEYS = ["url", "category", "subcategory", "action", "severity"]


def top_urls(threat: DataFrame, now: datetime, contains: str | None = None,
             length: timedelta | None = DAY, k: int = 15, ip: str | None = None) -> DataFrame:
    """Most frequent URL hits (2k rows); the search is a literal, case-sensitive substring."""
    df = url_hits(threat, now, length, ip).withColumnRenamed("threat_name", "url")
    term = (contains or "").strip()
    if term:
        df = df.where(F.col("url").contains(F.lit(term)))
    return top(counted(df, URL_KEYS, "hits"), 2 * k, ["hits"], URL_KEYS)


def url_action_mix(threat: DataFrame, now: datetime, length: timedelta | None = DAY, ip: str | None = None) -> DataFrame:
    return top(counted(url_hits(threat, now, length, ip), ["action"], "hits"), None, ["hits"], ["action"])


def blocked_url_categories(threat: DataFrame, now: datetime, length: timedelta | None = DAY,
                           k: int = 15, ip: str | None = None) -> DataFrame:
    df = url_hits(threat, now, length, ip).where(blocked_action(F.col("action")))
    return top(counted(df, ["category"], "hits"), k, ["hits"], ["category"])


def focus_threats(threat: DataFrame, ip: str, now: datetime, length: timedelta | None = DAY) -> DataFrame:
    """Threat-log hits involving a host, per type, URL hits included."""
    df = in_window(threat, now, length, ip)
    grouped = df.groupBy("threat_type").agg(
        F.count(F.lit(1)).alias("hits"), F.count_if(blocked_action(F.col("action"))).alias("blocked"))
    return top(grouped, None, ["hits"], ["threat_type"])


def recent_system_events(system: DataFrame, now: datetime, length: timedelta | None = DAY,
                         k: int = 50) -> DataFrame:
    df = in_window(system, now, length).select(
        "serial", "event_id", "timestamp", "severity", "event_name", "module", "description")
    return top(df, k, ["timestamp"], ["serial", "event_id"])


AUDIT_KEYS = ["threat_type", "category", "severity", "action"]


def threat_category_audit(threat: DataFrame, k: int = 8) -> DataFrame:
    """Category health after a backfill: bad '(9999)' and good categories, top combinations."""
    cat = F.col("category")
    totals = threat.agg(
        F.count(F.lit(1)).alias("total"), F.count_if(cat == "(9999)").alias("bad"),
        F.count_if((cat != "") & ~cat.startswith("(")).alias("good"))
    ranked = top(counted(threat, AUDIT_KEYS, "hits"), k, ["hits"], AUDIT_KEYS)
    return with_totals(ranked, totals).select(*AUDIT_KEYS, "hits", "total", "bad", "good")


def url_subcategory_audit(threat: DataFrame, k: int = 8) -> DataFrame:
    return top(counted(threat.where(url_hit()), ["category", "subcategory"], "hits"), k,
               ["hits"], ["category", "subcategory"])
