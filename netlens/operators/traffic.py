"""Firewall traffic reports over a typed ``fw_traffic`` DataFrame.

Each report is filter -> group -> measures -> top-k. ``sessions`` is a row
count unless it says distinct; ``bytes`` is sent + received.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netlens.functions.columns import blocked_action, floor_time, mib, readable_size
from netlens.operators.scope import host_predicate, previous_window, trailing_window
from netlens.operators.topk import counted, top, with_totals

DAY = timedelta(hours=24)


def _bytes():
    return F.col("bytes_sent") + F.col("bytes_recv")


def _volume(df: DataFrame, keys: list[str]) -> DataFrame:
    return (df.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("sessions"), F.sum(_bytes()).alias("bytes"))
            .withColumn("mib", mib(F.col("bytes"))))


def in_window(df: DataFrame, now: datetime, length: timedelta | None = DAY, ip: str | None = None) -> DataFrame:
    """Rows of the trailing window; on stored tables the date bound prunes partitions.

    With ``ip`` only rows that have this focus host at either end.
    """
    date_col = "event_date" if "event_date" in df.columns else None
    df = df.where(trailing_window(length, now, date_col=date_col))
    return df if ip is None else df.where(host_predicate(ip))


INDICATORS = ["sessions", "threats_blocked", "url_blocks", "bytes"]


def window_kpis(traffic: DataFrame, threat: DataFrame, url: DataFrame, now: datetime,
                windows: Mapping[str, timedelta | None]) -> DataFrame:
    """Headline indicators for every window, each against the period of equal length before it.

    One row per window: distinct sessions, blocked threats, blocked URL hits and bytes,
    with ``_prev`` and ``_delta``. A window of None holds all data and has no period
    before, so these two are NULL. The tables are read once: rows are first combined per
    session, which gives the distinct sessions of all windows without repeating any row.
    """
    lengths = list(windows.values())
    earliest = None if None in lengths else max(lengths) * 2

    def narrow(df: DataFrame, session: Column, **given: Column) -> DataFrame:
        rows = df if earliest is None else in_window(df, now, earliest)
        return rows.select("timestamp", session.alias("session_id"), *(
            given.get(c, F.lit(0)).cast("bigint").alias(c) for c in INDICATORS[1:]))

    none = F.lit(None).cast("bigint")
    blocked = F.coalesce(blocked_action(F.col("action")), F.lit(False))
    rows = (narrow(traffic, F.col("session_id"), bytes=_bytes())
            .unionByName(narrow(threat, none, threats_blocked=blocked))
            .unionByName(narrow(url, none, url_blocks=blocked)))

    periods = {}
    for k, length in enumerate(lengths):
        periods[f"now{k}"] = trailing_window(length, now)
        periods[f"before{k}"] = previous_window(length, now) if length else F.lit(False)
    per_session = rows.groupBy("session_id").agg(
        *(F.max(when & F.col("session_id").isNotNull()).cast("bigint").alias(f"{p}_sessions") for p, when in periods.items()),
        *(F.sum(F.when(when, F.col(c)).otherwise(0)).alias(f"{p}_{c}") for p, when in periods.items() for c in INDICATORS[1:]))
    totals = per_session.agg(*(F.coalesce(F.sum(f"{p}_{c}"), F.lit(0)).alias(f"{p}_{c}") for p in periods for c in INDICATORS))

    def measures(k: int, length: timedelta | None) -> list[Column]:
        out = []
        for c in INDICATORS:
            before = F.col(f"before{k}_{c}") if length else none
            out += [F.col(f"now{k}_{c}").alias(c), before.alias(f"{c}_prev"), (F.col(f"now{k}_{c}") - before).alias(f"{c}_delta")]
        return out

    return totals.select(F.inline(F.array(*(
        F.struct(F.lit(name).alias("window"), *measures(k, length)) for k, (name, length) in enumerate(windows.items())))))


def kpis(traffic: DataFrame, threat: DataFrame, url: DataFrame, now: datetime,
         length: timedelta | None = DAY) -> DataFrame:
    """Headline indicators for the window and the one before it, with differences and flags.

    Without ``length`` they cover all data and have no period to compare with.
    """
    return window_kpis(traffic, threat, url, now, {"window": length}).drop("window").select(
        "*", (F.col("threats_blocked") > 0).alias("threat_flag"), (F.col("url_blocks") > 0).alias("url_flag"))


def throughput(traffic: DataFrame, now: datetime, length: timedelta | None = DAY,
               bucket_seconds: int = 60, contains: str | None = None) -> DataFrame:
    """Bytes sent (tx) and received (rx) per time bucket; empty buckets are absent."""
    df = in_window(traffic, now, length)
    if contains and contains.strip():
        df = df.where(F.col("src_ip").contains(F.lit(contains.strip())))
    return (df.groupBy(floor_time(F.col("timestamp"), bucket_seconds).alias("minute"))
            .agg(F.coalesce(F.sum("bytes_sent"), F.lit(0)).cast("bigint").alias("tx_bytes"),
                 F.coalesce(F.sum("bytes_recv"), F.lit(0)).cast("bigint").alias("rx_bytes"))
            .withColumn("tx_mib", mib(F.col("tx_bytes")))
            .withColumn("rx_mib", mib(F.col("rx_bytes"))))


def throughput_totals(series: DataFrame) -> DataFrame:
    """Total tx and rx of a throughput series, raw and readable."""
    totals = series.agg(F.coalesce(F.sum("tx_bytes"), F.lit(0)).cast("bigint").alias("tx_bytes"),
                        F.coalesce(F.sum("rx_bytes"), F.lit(0)).cast("bigint").alias("rx_bytes"))
    return totals.select("tx_bytes", "rx_bytes",
                         readable_size(F.col("tx_bytes")).alias("tx_text"),
                         readable_size(F.col("rx_bytes")).alias("rx_text"))


def top_sources(traffic: DataFrame, now: datetime, length: timedelta | None = DAY, k: int = 25) -> DataFrame:
    df = in_window(traffic, now, length).where(F.col("src_ip").isNotNull())
    return top(_volume(df, ["src_ip"]), k, ["bytes"], ["src_ip"])


def top_destinations(traffic: DataFrame, now: datetime, length: timedelta | None = DAY,
                     k: int = 25) -> DataFrame:
    df = in_window(traffic, now, length).where(F.col("dest_ip").isNotNull())
    vol = _volume(df, ["dest_ip", "dest_port"]).withColumn(
        "label", F.concat(F.col("dest_ip"), F.lit(":"), F.col("dest_port").cast("string")))
    return top(vol, k, ["bytes"], ["dest_ip", "dest_port"]).select(
        "dest_ip", "dest_port", "label", "sessions", "bytes", "mib")


def top_apps(traffic: DataFrame, now: datetime, length: timedelta | None = DAY, k: int = 25) -> DataFrame:
    df = in_window(traffic, now, length).where(F.col("app").isNotNull())
    return top(_volume(df, ["app"]), k, ["bytes"], ["app"])


def _with_share(counts: DataFrame, measure: str) -> DataFrame:
    """Percentage share of each row of the total, the total being one scalar subquery."""
    total = counts.agg(F.sum(measure)).scalar()
    return counts.withColumn("share", F.col(measure) * 100.0 / total)


def action_mix(traffic: DataFrame, now: datetime, length: timedelta | None = DAY) -> DataFrame:
    counts = counted(in_window(traffic, now, length), ["action"], "sessions")
    return top(_with_share(counts, "sessions"), None, ["sessions"], ["action"])


def focus(traffic: DataFrame, ip: str, now: datetime, length: timedelta | None = DAY) -> DataFrame:
    return in_window(traffic, now, length, ip)


def focus_summary(traffic: DataFrame, ip: str, now: datetime, length: timedelta | None = DAY) -> DataFrame:
    return focus(traffic, ip, now, length).agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(_bytes()), F.lit(0)).cast("bigint").alias("bytes"),
        F.count_distinct("session_id").alias("sessions"))


def focus_apps(traffic: DataFrame, ip: str, now: datetime, length: timedelta | None = DAY,
               k: int = 10) -> DataFrame:
    df = focus(traffic, ip, now, length).where(F.col("app").isNotNull())
    return top(_volume(df, ["app"]), k, ["bytes"], ["app"])


def focus_destinations(traffic: DataFrame, ip: str, now: datetime, length: timedelta | None = DAY,
                       k: int = 10) -> DataFrame:
    df = focus(traffic, ip, now, length).where(F.col("dest_ip").isNotNull())
    return top(counted(df, ["dest_ip", "dest_port"], "sessions"), k, ["sessions"], ["dest_ip", "dest_port"])


def focus_actions(traffic: DataFrame, ip: str, now: datetime, length: timedelta | None = DAY) -> DataFrame:
    return top(counted(focus(traffic, ip, now, length), ["action"], "sessions"), None, ["sessions"], ["action"])


USAGE_KEYS = ["app", "app_category", "app_subcategory", "app_technology", "app_risk"]


def application_usage(traffic: DataFrame, now: datetime, length: timedelta | None = DAY,
                      k: int | None = 25, ip: str | None = None) -> DataFrame:
    """Usage per application and its metadata, rows with an app and a category only; optionally of one host."""
    df = in_window(traffic, now, length, ip).where(
        F.col("app").isNotNull() & (F.col("app") != "")
        & F.col("app_category").isNotNull() & (F.col("app_category") != ""))
    return top(_volume(df, USAGE_KEYS), k, ["bytes"], USAGE_KEYS)


def risk_score(usage: DataFrame) -> DataFrame:
    """Byte-weighted risk over the usage rows, its band, the top app and total bytes.

    No row when ``usage`` is empty.
    """
    order_key = F.struct(F.negative(F.col("bytes")), *[F.col(c) for c in USAGE_KEYS])
    agg = usage.agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.col("app_risk") * F.col("bytes")).alias("_weighted"),
        F.sum("bytes").alias("total_bytes"),
        F.min_by(F.col("app"), order_key).alias("top_app"))
    score = F.when(F.coalesce(F.col("total_bytes"), F.lit(0)) == 0, F.lit(0.0)).otherwise(
        F.col("_weighted").cast("double") / F.col("total_bytes").cast("double"))
    band = (F.when(F.col("score") <= 2, F.lit("low"))
            .when(F.col("score") <= 3.5, F.lit("moderate")).otherwise(F.lit("elevated")))
    return (agg.where(F.col("_n") > 0).withColumn("score", score).withColumn("band", band)
            .select("score", "band", "top_app", F.col("total_bytes").cast("bigint")))


def app_metadata_audit(traffic: DataFrame, k: int = 8) -> DataFrame:
    """Rows with a category among all traffic, and the most common metadata combinations."""
    totals = traffic.agg(F.count(F.lit(1)).alias("total"),
                         F.count_if(F.col("app_category") != "").alias("with_category"))
    combos = counted(traffic.where(F.col("app_category") != ""), ["app"] + USAGE_KEYS[1:], "rows")
    ranked = top(combos, k, ["rows"], USAGE_KEYS)
    return with_totals(ranked, totals).select(*USAGE_KEYS, "rows", "total", "with_category")


def hourly_sessions_estimate(traffic: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct sessions per device serial and UTC hour.

    Uses mergeable HLL sketches, the same measure an incremental pipeline can
    keep per hour and combine later; relative error is about 1% at lgK=14.
    """
    return (traffic.groupBy("serial", floor_time(F.col("timestamp"), 3600).alias("hour"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("session_id", lg_config_k))
                 .cast("double").alias("sessions_est")))


def rule_usage(traffic: DataFrame, now: datetime, idle_after: timedelta) -> DataFrame:
    """Hits, refusals, bytes and variety of each device's rules; ``idle`` if the last hit is older than ``idle_after``."""
    return traffic.groupBy("serial", "rule").agg(
        F.count("*").alias("hits"), F.count_if(F.col("action") != "allow").alias("refused"),
        F.sum(F.col("bytes_sent") + F.col("bytes_recv")).alias("bytes"), F.count_distinct("src_ip").alias("sources"),
        F.count_distinct("dest_ip").alias("destinations"), F.count_distinct("app").alias("apps"),
        F.min("timestamp").alias("first_hit"), F.max("timestamp").alias("last_hit"),
        (F.max("timestamp") < F.lit(now - idle_after)).alias("idle"))
