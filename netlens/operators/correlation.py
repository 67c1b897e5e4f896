"""Both feeds together: IDS events beside firewall records.

The IDS sees what a connection carried, the firewall what became of it. These
operators join the two by address and time. Firewall records carry whole
seconds, so records are counted per address and second before any join: a busy
address then has at most one row a second, whatever its traffic.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netlens.functions.columns import blocked_action
from netlens.operators.scope import alert_predicate, non_flow, url_hit
from netlens.operators.stretches import cell, with_start
from netlens.session import saved

AROUND = timedelta(minutes=5)
PAUSE = timedelta(minutes=30)


def _flag(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False)).cast("bigint")


def named_alerts(events: DataFrame) -> DataFrame:
    """Alerts with a time and a signature that alert reports do not suppress."""
    return events.where(alert_predicate() & F.col("timestamp").isNotNull())


# Firewall context of alerts.

def _host(ip: Column) -> Column:
    return F.struct(F.lit("host").alias("scope"), ip.alias("a"), F.lit("").alias("b"))


def _pair() -> Column:
    """Both addresses in one order, so that either direction is the same pair; without one of them there is none."""
    ends = F.sort_array(F.array("src_ip", "dest_ip"))
    return F.struct(F.lit("pair").alias("scope"), ends[0].alias("a"), ends[1].alias("b"))


def alert_firewall_context(alerts: DataFrame, traffic: DataFrame, threats: DataFrame,
                           around: timedelta = AROUND) -> DataFrame:
    """What the firewalls did with an alert's source, and between its two addresses, around its time.

    Every alert keeps its row. ``host_*`` columns count firewall records with the alert's
    source at either end, ``pair_*`` columns those between its source and destination in
    either direction, at most ``around`` before or after. Addresses compare as text; a
    missing address matches nothing.

    Time is cut into cells of ``around``. An alert can only meet records of its own and
    the two neighbouring cells, so the join is on address and cell. On both sides an
    address has a bounded number of rows per cell: one a second for records, two for alerts.
    """
    reach = int(around.total_seconds())
    ends = F.array_distinct(F.array(_host(F.col("src_ip")), _host(F.col("dest_ip"))))
    refused = F.col("action") != "allow"
    records = (
        traffic.select(F.explode(F.concat(ends, F.array(_pair()))).alias("at"), F.unix_seconds("timestamp").alias("second"),
                       F.lit(1).alias("rows"), _flag(refused).alias("refused"), F.lit(0).alias("threats"))
        .unionByName(threats.where(~url_hit()).select(
            F.explode(ends).alias("at"), F.unix_seconds("timestamp").alias("second"),
            F.lit(0).alias("rows"), F.lit(0).cast("bigint").alias("refused"), F.lit(1).alias("threats"))))
    counts = ["rows", "refused", "threats"]
    records = (records.where("at.a is not null and at.b is not null").groupBy("at.scope", "at.a", "at.b", "second")
               .agg(*(F.sum(c).alias(c) for c in counts)).withColumn("cell", F.floor(F.col("second") / reach)))

    # The whole seconds that lie within reach of the alert.
    latest = F.unix_seconds("timestamp") + reach
    uneven = (F.pmod(F.unix_micros("timestamp"), F.lit(1_000_000)) > 0).cast("bigint")
    alerts = alerts.withColumn("latest", latest).withColumn("earliest", latest - 2 * reach + uneven)
    span = ["earliest", "latest"]
    asked = (alerts.select(F.explode(F.array(_host(F.col("src_ip")), _pair())).alias("at"), *span)
             .where("at.a is not null and at.b is not null").select("at.*", *span).distinct()
             .withColumn("cell", F.explode(F.sequence(F.floor(F.col("earliest") / reach), F.floor(F.col("latest") / reach)))))
    near = (asked.join(records, ["scope", "a", "b", "cell"]).where(F.col("second").between(*map(F.col, span)))
            .groupBy("scope", "a", "b", *span).agg(*(F.sum(c).alias(c) for c in counts)))

    host = near.where("scope = 'host'").select(
        F.col("a").alias("src_ip"), *span, F.col("rows").alias("host_rows"), F.col("refused").alias("host_refused"),
        F.col("threats").alias("host_threats"))
    pair = near.where("scope = 'pair'").select(
        "a", "b", *span, F.col("rows").alias("pair_rows"), F.col("refused").alias("pair_refused"))
    found = (alerts.withColumn("a", _pair()["a"]).withColumn("b", _pair()["b"])
             .join(host, ["src_ip", *span], "left").join(pair, ["a", "b", *span], "left"))
    return found.select("event_hash", "timestamp", "src_ip", "dest_ip", "alert_signature", *(
        F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
        for c in ("host_rows", "host_refused", "pair_rows", "pair_refused", "host_threats")))


# Traffic by domain name.

def traffic_by_domain(traffic: DataFrame, answers: DataFrame) -> DataFrame:
    """Firewall traffic per domain name; NULL for destinations without a known name.

    ``answers`` (timestamp, name, address) says which name an address was given and when.
    Each traffic row takes the newest name its destination had by then; of names given at
    the same time the smallest counts. Names and questions meet in the time order of one
    address, where each has at most one row a second.
    """
    micros = F.unix_micros("timestamp")
    # The first whole second at which a name is known; the newest name of a second hides the others.
    second = F.unix_seconds("timestamp") + (F.pmod(micros, F.lit(1_000_000)) > 0).cast("bigint")
    names = (answers.groupBy("address", second.alias("second"))
             .agg(F.min(F.struct((-micros).alias("age"), "name")).alias("newest"))
             .select("address", "second", F.lit(0).alias("asks"), "newest.name"))
    usage = saved(
        traffic.groupBy(F.col("dest_ip").alias("address"), F.unix_seconds("timestamp").alias("second"), "src_ip")
        .agg(F.count("*").alias("sessions"), F.sum(_flag(F.col("action") != "allow")).alias("refused"),
             F.sum(F.col("bytes_sent") + F.col("bytes_recv")).alias("bytes")), "traffic-by-domain")
    asked = usage.select("address", "second").distinct().select(
        "address", "second", F.lit(1).alias("asks"), F.lit(None).cast("string").alias("name"))
    so_far = Window.partitionBy("address").orderBy("second", "asks").rowsBetween(Window.unboundedPreceding, 0)
    known = (names.unionByName(asked).withColumn("domain", F.last("name", ignorenulls=True).over(so_far))
             .where("asks = 1 and domain is not null").select("address", "second", "domain"))
    return (usage.join(known, ["address", "second"], "left").groupBy("domain", "src_ip", "address")
            .agg(*(F.sum(c).alias(c) for c in ("sessions", "refused", "bytes")))
            .groupBy("domain").agg(*(F.sum(c).alias(c) for c in ("sessions", "refused", "bytes")),
                                   F.count_distinct("src_ip").alias("clients"),
                                   F.count_distinct("address").alias("destinations")))


# Incidents.

def security_incidents(alerts: DataFrame, threats: DataFrame, pause: timedelta = PAUSE) -> DataFrame:
    """IDS alerts and firewall threats of one source address, grouped until a pause of more than ``pause``.

    One row per incident (src_ip, started). URL-filter hits are no threats here, and hits
    without a source address are left out. Hits are first counted per time cell, target
    and signature; an incident's start is found from one row per source and cell.
    """
    hits = (alerts.select("src_ip", "dest_ip", "timestamp", F.col("alert_signature").alias("signature"),
                          F.lit(1).alias("alert"), F.lit(0).alias("threat"), F.lit(0).cast("bigint").alias("blocked"))
            .unionByName(threats.where(~url_hit()).select(
                "src_ip", "dest_ip", "timestamp", F.col("threat_name").alias("signature"),
                F.lit(0).alias("alert"), F.lit(1).alias("threat"), _flag(blocked_action(F.col("action"))).alias("blocked"))))
    counted = saved(
        hits.where("src_ip <> ''").groupBy("src_ip", cell(F.col("timestamp"), pause).alias("cell"), "dest_ip", "signature")
        .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"),
             *(F.sum(c).alias(c) for c in ("alert", "threat", "blocked"))), "security-incidents")
    bounds = counted.groupBy("src_ip", "cell").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    starts = with_start(bounds, ["src_ip"], pause).select("src_ip", "cell", "started")
    return (counted.join(starts, ["src_ip", "cell"]).groupBy("src_ip", "started")
            .agg(F.max("last").alias("ended"), F.sum("alert").alias("ids_alerts"), F.sum("threat").alias("fw_threats"),
                 F.sum("blocked").alias("fw_blocked"), F.count_distinct(F.nullif("dest_ip", F.lit(""))).alias("targets"),
                 F.count_distinct("signature").alias("signatures")))


# Address profiles.

PROFILE_COUNTS = ["ids_events", "ids_alerts", "dns_rows", "fw_rows", "fw_bytes", "threats", "threats_blocked",
                  "url_hits", "urls_blocked"]


def host_security_profile(rows: DataFrame, traffic: DataFrame, threats: DataFrame) -> DataFrame:
    """Everything both feeds say about each address, one row per address.

    ``rows`` are decoded IDS events with their DNS bodies, one for each event. A row
    counts for both its addresses, once if they are equal. All tables are counted in one
    aggregation per address and session, from which the distinct sessions follow.
    """
    def counts(df: DataFrame, session: Column, **given: Column) -> DataFrame:
        return df.select(F.explode(F.array_distinct(F.array("src_ip", "dest_ip"))).alias("ip"), session.alias("session_id"),
                         *(given.get(c, F.lit(0)).cast("bigint").alias(c) for c in PROFILE_COUNTS))

    none = F.lit(None).cast("bigint")
    blocked = blocked_action(F.col("action"))
    facts = (
        counts(rows, none, ids_events=_flag(non_flow()), ids_alerts=_flag(alert_predicate()),
               dns_rows=_flag((F.col("event_type") == "dns") & F.col("_dns").isNotNull()))
        .unionByName(counts(traffic, F.col("session_id"), fw_rows=F.lit(1), fw_bytes=F.col("bytes_sent") + F.col("bytes_recv")))
        .unionByName(counts(threats, none, threats=_flag(~url_hit()), threats_blocked=_flag(~url_hit() & blocked),
                            url_hits=_flag(url_hit()), urls_blocked=_flag(url_hit() & blocked))))
    per_session = facts.where("ip <> ''").groupBy("ip", "session_id").agg(*(F.sum(c).alias(c) for c in PROFILE_COUNTS))
    total = per_session.groupBy("ip").agg(*(F.sum(c).alias(c) for c in PROFILE_COUNTS), F.count("session_id").alias("fw_sessions"))
    return total.select("ip", *PROFILE_COUNTS[:5], "fw_sessions", *PROFILE_COUNTS[5:])
