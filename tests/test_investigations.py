"""Investigation jobs and scoped reports against their reference SQL, over the tables with odd rows."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest

from netlens.operators import correlation, hunting, ids_reports, stretches
from netlens.plans import ids as idp
from tests.test_reference_sql import norm

TABLES = ("ids_log_lines", "fw_log_lines", "snmp_samples", "snmp_interfaces", "fw_devices")


def test_windowed_ids_reports_cut_the_window_before_they_shuffle(spark, small_dir):
    plan = idp.top_talkers(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    # Lower operators stand further down; the last exchange is the one that drops copies.
    copies = plan.rindex("Exchange hashpartitioning(event_hash")
    assert "Subquery" in plan[copies:] and "timestamp" in plan[copies:].split("Subquery")[0]


def test_first_seen_times_stand_for_the_history(spark):
    start = datetime(2024, 3, 1, tzinfo=timezone.utc)
    rows = [(f"e{k}", start + timedelta(hours=k), name, ip) for k, (name, ip) in enumerate(
        [("old.example", "a"), ("OLD.example", "b"), (None, "a")] + [("x", None)] * 20 + [("New.example", None), ("new.example", "b"),
         ("old.example", "c"), ("new.example", "a"), ("new.example", "a")])]
    dns = spark.createDataFrame(rows + rows[-2:], "event_hash string, timestamp timestamp, rrname string, src_ip string")
    anchor, day = rows[-1][1], timedelta(hours=5)
    whole = ids_reports.new_dns_names(dns, anchor, day).collect()
    assert [tuple(r) for r in whole] == [("new.example", rows[23][1].replace(tzinfo=None), None, 4, 2)]
    cut = anchor - day
    known = ids_reports.first_seen(dns.where(dns.timestamp < cut))
    assert ids_reports.new_dns_names(dns.where(dns.timestamp >= cut), anchor, day, known).collect() == whole


def test_incidents_end_after_the_pause_and_cross_midnight(spark):
    day = datetime(2024, 3, 1, tzinfo=timezone.utc)
    minutes = [-40, -10, 20, 50, 81, 111]
    alerts = spark.createDataFrame([("a", "t", day + timedelta(minutes=m), "s") for m in minutes] + [(None, "t", day, "s"), ("", "t", day, "s")],
                                   "src_ip string, dest_ip string, timestamp timestamp, alert_signature string")
    threats = spark.createDataFrame([], "src_ip string, dest_ip string, timestamp timestamp, threat_name string, threat_type string, action string")
    got = correlation.security_incidents(alerts, threats).orderBy("started").collect()
    assert [(r.src_ip, r.ids_alerts, (r.ended - r.started).total_seconds() / 60) for r in got] == [("a", 4, 90), ("a", 2, 30)]


def test_a_silence_as_long_as_allowed_is_no_gap(spark):
    now = datetime(2024, 3, 1, 1, tzinfo=timezone.utc)
    times = spark.createDataFrame([("s", now - timedelta(minutes=m)) for m in (55, 40, 24, -5)] + [("s", None)], "source string, timestamp timestamp")
    got = stretches.silent_stretches(times, ["source"], now, timedelta(minutes=15)).orderBy("gap_start").collect()
    assert [(r.seconds, r.ongoing) for r in got] == [(960.0, False), (1440.0, True)]


def test_sweeps_are_found_in_any_five_minutes(spark):
    midnight = datetime(2024, 3, 2, tzinfo=timezone.utc)
    # Made-up contacts: (source, seconds after midnight, target, port).
    rows = [("a", s, f"t{k}", 1) for k, s in enumerate([-200, -100, 0, 99, 100, 350, 380])] + [("a", 99, "t0", 1)]
    rows += [("b", 0, "t", 1), ("b", 300, "u", 2), ("b", 900, "t", 1), ("c", 5, "t", 1), ("c", 5, "t", 2), ("", 5, "t", 1)]
    traffic = spark.createDataFrame([(src, midnight + timedelta(seconds=s), dest, port, "deny") for src, s, dest, port in rows],
                                    "src_ip string, timestamp timestamp, dest_ip string, dest_port int, action string")

    def widest(src):
        mine = [r for r in rows if r[0] == src]
        found = [(len({r[2:] for r in mine if start <= r[1] < start + 300}), -start) for _, start, *_ in mine]
        targets, start = max(found)
        return targets, (midnight + timedelta(seconds=-start)).replace(tzinfo=None)

    got = {r.src_ip: (r.targets, r.window_start) for r in hunting.scan_sources(traffic).collect()}
    assert got == {src: widest(src) for src in "abc"}


def test_movement_needs_later_connections_at_every_step(spark):
    start = datetime(2024, 3, 1, tzinfo=timezone.utc)
    at = lambda minutes: start + timedelta(minutes=minutes)
    alerts = spark.createDataFrame([("a", at(9)), ("a", at(5)), ("z", at(0))], "src_ip string, timestamp timestamp")
    # d is reached early by way of c and late directly; e only had connections before its source was reached.
    links = [("a", "b", 6), ("b", "c", 7), ("c", "d", 8), ("a", "d", 20), ("d", "e", 8), ("d", "f", 9), ("a", "g", 5), ("f", "a", 10),
             ("b", "h", 30), ("a", "h", 30)]
    traffic = spark.createDataFrame([(s, d, at(m), "allow") for s, d, m in links] + [("a", "x", at(7), "deny")],
                                    "src_ip string, dest_ip string, timestamp timestamp, action string")
    got = {r.ip: (r.reached_from, r.hops) for r in hunting.compromise_spread(alerts, traffic, "a").collect()}
    assert got == {"a": (None, 0), "b": ("a", 1), "c": ("b", 2), "d": ("c", 3), "f": ("d", 4), "h": ("a", 1)}
    assert hunting.compromise_spread(alerts, traffic, "b").collect() == []
