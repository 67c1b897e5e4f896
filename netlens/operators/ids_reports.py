"""IDS reports over typed ``ids_events``, ``ids_dns`` and ``ids_flows`` DataFrames.

The default IDS scope is a trailing window anchored at the newest event of
the unfiltered event table. Over raw lines the anchor is a scalar subquery,
which Spark runs once, before the report. Over stored tables it is looked up
first, so that the window also prunes date partitions. Any fixed instant can
be the anchor too.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netlens.functions.columns import ascii_lower, floor_time, mib
from netlens.operators.scope import (
    WEB_PROTOCOLS,
    alert_predicate,
    as_utc,
    filter_protocols,
    non_flow,
    protocol_label,
    scope_sources,
    trailing_window,
)
from netlens.operators.topk import counted, top

DAY = timedelta(hours=24)
UNKNOWN = "(unknown)"

# Readable labels of the numeric alert severities.
SEVERITY_LABELS = {1: "1 High", 2: "2 Medium", 3: "3 Low"}


def newest_event(events: DataFrame) -> Column:
    """The newest event time of ``events`` as a scalar subquery Column."""
    return events.agg(F.max("timestamp").alias("anchor")).scalar()


def newest_stored_event(events: DataFrame) -> datetime | Column:
    """The newest event time of a table partitioned by the UTC date of that time; a NULL Column if there is none.

    It is looked up once, in the newest date partition, as one value. Reports that
    get it as a plain instant can leave out the dates before their window.
    """
    newest_day = events.agg(F.max("event_date")).scalar()
    micros = events.where(F.col("event_date") == newest_day).agg(F.max(F.unix_micros("timestamp"))).first()[0]
    if micros is None:
        return F.lit(None).cast("timestamp")
    return datetime.fromtimestamp(0, timezone.utc) + timedelta(microseconds=micros)


def in_window(df: DataFrame, length: timedelta | None, anchor: datetime | Column) -> DataFrame:
    """Rows at or after ``anchor - length``; rows with a NULL time are out.

    With a plain instant, tables that have ``event_date`` are read from the window's first date on.
    """
    return df.where(trailing_window(length, anchor, date_col="event_date" if "event_date" in df.columns else None))


def kpis(events: DataFrame, dns: DataFrame, anchor: datetime | Column, length: timedelta | None = DAY,
         protocols: Iterable[str] | None = None, catalog: Iterable[str] | None = None) -> DataFrame:
    """Non-flow events, DNS rows and suppressed alerts of the window, in one aggregation.

    With a protocol selection the events are filtered by protocol and by the
    source scope; DNS rows are restricted by the source scope only, which is
    how a protocol choice reaches DNS.
    """
    dns = scoped_dns(dns, events, anchor, length, protocols, catalog)
    events = scoped(events, anchor, length, protocols, catalog)
    narrow = (events.select(F.lit("event").alias("kind"), non_flow().alias("nf"),
                                         alert_predicate().alias("al"))
              .unionByName(dns.select(F.lit("dns").alias("kind"), F.lit(False).alias("nf"),
                                                   F.lit(False).alias("al"))))
    kind = F.col("kind")
    return narrow.agg(
        F.count_if((kind == "event") & F.coalesce(F.col("nf"), F.lit(False))).alias("events"),
        F.count_if(kind == "dns").alias("dns_rows"),
        F.count_if((kind == "event") & F.coalesce(F.col("al"), F.lit(False))).alias("alerts"))


def window_kpis(rows: DataFrame, latest: Column, now: datetime,
                windows: Mapping[str, timedelta | None]) -> DataFrame:
    """Headline counts for every window, back from the newest event and from ``now``.

    ``rows`` are decoded events with their DNS bodies, one for each event. All
    counts come from one aggregation. ``alerts`` leaves out suppressed and
    unnamed signatures, ``alerts_all`` counts every alert. Without any event
    time the windows back from the newest event hold all rows.
    """
    flags = rows.select(
        "timestamp", latest.alias("latest"), F.lit(as_utc(now)).cast("timestamp").alias("now"),
        non_flow().alias("events"), ((F.col("event_type") == "dns") & F.col("_dns").isNotNull()).alias("dns_rows"),
        alert_predicate().alias("alerts"), alert_predicate(suppress=()).alias("alerts_all"))
    counts = []
    for anchor in ("latest", "now"):
        for name, length in windows.items():
            inside = F.col(anchor).isNull() | trailing_window(length, F.col(anchor))
            counts.append(F.struct(F.lit(anchor).alias("anchor"), F.lit(name).alias("window"), *(
                F.count_if(inside & F.col(c)).alias(c) for c in ("events", "dns_rows", "alerts", "alerts_all"))))
    return flags.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def scoped(events: DataFrame, anchor: datetime | Column, length: timedelta | None = DAY,
           protocols: Iterable[str] | None = None, catalog: Iterable[str] | None = None) -> DataFrame:
    """The events of the window, with an optional protocol selection.

    ``protocols`` are the selected ones of ``catalog``; selecting all of them is no filter.
    A proper, non-empty selection also needs a source address: every other row has its
    own source among those that sent a selected protocol.
    """
    df = in_window(events, length, anchor)
    if not narrowed(protocols, catalog):
        return df
    chosen = set(protocols)
    df = filter_protocols(df, chosen)
    return df.where(F.col("src_ip").isNotNull()) if chosen else df


def narrowed(protocols: Iterable[str] | None, catalog: Iterable[str] | None) -> bool:
    """Whether a protocol selection leaves anything of the catalog out."""
    return protocols is not None and (catalog is None or not set(protocols) >= set(catalog))


def top_talkers(events: DataFrame, anchor: datetime | Column, length: timedelta | None = DAY, k: int = 15,
                side: str = "src_ip", contains: str | None = None,
                protocols: Iterable[str] | None = None, catalog: Iterable[str] | None = None) -> DataFrame:
    """Events of every type, flows included, per non-NULL source (or destination) address."""
    df = scoped(events, anchor, length, protocols, catalog).where(F.col(side).isNotNull())
    term = (contains or "").strip()
    if term:
        df = df.where(F.col(side).contains(F.lit(term)))
    return top(counted(df, [side], "events"), k, ["events"], [side])


def event_type_mix(events: DataFrame, anchor: datetime | Column, length: timedelta | None = DAY,
                   protocols: Iterable[str] | None = None, catalog: Iterable[str] | None = None) -> DataFrame:
    df = scoped(events, anchor, length, protocols, catalog).where(non_flow())
    return top(counted(df, ["event_type"], "events"), None, ["events"], ["event_type"])


def top_alerts(events: DataFrame, anchor: datetime | Column, length: timedelta | None = DAY, k: int = 25,
               protocols: Iterable[str] | None = None, catalog: Iterable[str] | None = None) -> DataFrame:
    df = scoped(events, anchor, length, protocols, catalog).where(alert_predicate())
    return top(counted(df, ["alert_signature"], "alerts"), k, ["alerts"], ["alert_signature"])


def alert_severity(events: DataFrame, anchor: datetime | Column, length: timedelta | None = DAY,
                   protocols: Iterable[str] | None = None, catalog: Iterable[str] | None = None) -> DataFrame:
    df = scoped(events, anchor, length, protocols, catalog).where(alert_predicate())
    label = F.lit("Other")
    for level, text in sorted(SEVERITY_LABELS.items(), reverse=True):
        label = F.when(F.col("alert_severity") == level, F.lit(text)).otherwise(label)
    return (counted(df, ["alert_severity"], "alerts").withColumn("label", label)
            .select("alert_severity", "label", "alerts").orderBy(F.col("alert_severity").asc_nulls_last()))


def transport_mix(events: DataFrame, anchor: datetime | Column, length: timedelta | None = DAY,
                  protocols: Iterable[str] | None = None, catalog: Iterable[str] | None = None) -> DataFrame:
    df = scoped(events, anchor, length, protocols, catalog).where(non_flow()).withColumn("proto", protocol_label("proto"))
    return top(counted(df, ["proto"], "events"), None, ["events"], ["proto"])


def top_app_protocols(events: DataFrame, anchor: datetime | Column, length: timedelta | None = DAY,
                      k: int = 15,
                      protocols: Iterable[str] | None = None, catalog: Iterable[str] | None = None) -> DataFrame:
    df = scoped(events, anchor, length, protocols, catalog).where(non_flow()).withColumn(
        "app_proto", F.coalesce(F.col("app_proto"), F.lit(UNKNOWN)))
    return top(counted(df, ["app_proto"], "events"), k, ["events"], ["app_proto"])


def protocol_catalog(events: DataFrame) -> DataFrame:
    """Every application protocol of the whole table, flows included; NULL as '(none)'."""
    return top(counted(events.withColumn("app_proto", protocol_label()), ["app_proto"], "events"),
               None, ["events"], ["app_proto"])


def protocol_counts(events: DataFrame, anchor: datetime | Column, length: timedelta | None = DAY) -> DataFrame:
    df = in_window(events, length, anchor).where(non_flow()).withColumn("app_proto", protocol_label())
    return top(counted(df, ["app_proto"], "events"), None, ["events"], ["app_proto"])


def throughput(flows: DataFrame, anchor: datetime | Column, length: timedelta | None = DAY,
               bucket_seconds: int = 60, contains: str | None = None,
               protocols: Iterable[str] | None = None, catalog: Iterable[str] | None = None) -> DataFrame:
    """Flow bytes to server (tx) and to client (rx) per bucket of the flow record time."""
    df = scoped(flows, anchor, length, protocols, catalog)
    term = (contains or "").strip()
    if term:
        df = df.where(F.col("src_ip").contains(F.lit(term)))
    return (df.groupBy(floor_time(F.col("timestamp"), bucket_seconds).alias("minute"))
            .agg(F.sum(F.coalesce(F.col("bytes_toserver"), F.lit(0))).cast("bigint").alias("tx_bytes"),
                 F.sum(F.coalesce(F.col("bytes_toclient"), F.lit(0))).cast("bigint").alias("rx_bytes"))
            .withColumn("tx_mib", mib(F.col("tx_bytes"))).withColumn("rx_mib", mib(F.col("rx_bytes"))))


def scoped_dns(dns: DataFrame, events: DataFrame, anchor: datetime | Column, length: timedelta | None = DAY,
               protocols: Iterable[str] | None = None, catalog: Iterable[str] | None = None) -> DataFrame:
    """DNS rows of the window. A proper, non-empty protocol selection keeps those whose source sent such an event."""
    dns = in_window(dns, length, anchor)
    if not narrowed(protocols, catalog) or not set(protocols):
        return dns
    return scope_sources(dns, in_window(events, length, anchor), protocols)


def top_dns_names(dns: DataFrame, anchor: datetime | Column, length: timedelta | None = DAY, k: int = 20) -> DataFrame:
    """Most queried names; for a protocol selection pass the rows of ``scoped_dns``."""
    df = in_window(dns, length, anchor).where(F.col("rrname").isNotNull())
    return top(counted(df, ["rrname"], "queries"), k, ["queries"], ["rrname"])


def latest_window(df: DataFrame, anchor: Column, length: timedelta) -> DataFrame:
    """Rows at or after ``anchor - length``; with no anchor at all, every row."""
    return df.where(anchor.isNull() | trailing_window(length, anchor))


def web_preset(events: DataFrame, anchor: datetime | Column, length: timedelta | None = DAY) -> DataFrame:
    """Events of the window whose protocol is one of the web protocols.

    The preset picks the web protocols that occur in the catalog; every
    event's protocol occurs in the catalog, so the catalog needs no scan.
    """
    df = scoped(events, anchor, length)
    return df.where(F.col("app_proto").isin(list(WEB_PROTOCOLS)))


def dns_by_protocol_sources(dns: DataFrame, events: DataFrame, anchor: datetime | Column, protocols: Iterable[str],
                            length: timedelta | None = DAY) -> DataFrame:
    """DNS rows of the window whose source sent an event with a selected protocol in the window."""
    window_events = in_window(events, length, anchor)
    return scope_sources(in_window(dns, length, anchor), window_events, protocols)


def first_seen(dns: DataFrame) -> DataFrame:
    """Each DNS name (A-Z as a-z) with the earliest time it was seen: rrname, first_seen."""
    return (dns.where("timestamp is not null and rrname is not null")
            .groupBy(ascii_lower(F.col("rrname")).alias("rrname")).agg(F.min("timestamp").alias("first_seen")))


def new_dns_names(dns: DataFrame, anchor: datetime | Column, length: timedelta = DAY,
                  known: DataFrame | None = None) -> DataFrame:
    """Names first seen within ``length`` before ``anchor``, with who asked first; requests and responses alike.

    ``dns`` may hold copies of an event. With ``known``, the first-seen times of earlier
    batches, it needs only the rows of the window. Rows before the window shrink to one
    per name before they are shuffled, so the history costs little more than its scan.
    """
    inside = trailing_window(length, anchor)
    source = F.col("src_ip")
    seen = dns.where("timestamp is not null and rrname is not null").select(
        ascii_lower(F.col("rrname")).alias("rrname"), F.when(inside, F.col("event_hash")).alias("event_hash"),
        F.struct("timestamp", source.isNull().alias("unknown"), F.when(inside, source).alias("src_ip")).alias("row"))
    if known is not None:
        seen = seen.unionByName(known.select("rrname", F.lit(None).cast("string").alias("event_hash"), F.struct(
            F.col("first_seen").alias("timestamp"), F.lit(True).alias("unknown"), F.lit(None).cast("string").alias("src_ip")).alias("row")))
    names = (seen.groupBy("rrname", "event_hash").agg(F.min("row").alias("row")).groupBy("rrname")
             .agg(F.min("row").alias("first"), F.count("event_hash").alias("dns_rows"),
                  F.count_distinct("row.src_ip").alias("sources")))
    return (names.select("rrname", F.col("first.timestamp").alias("first_seen"), F.col("first.src_ip").alias("first_source"),
                         "dns_rows", "sources")
            .where(trailing_window(length, anchor, ts="first_seen")))
