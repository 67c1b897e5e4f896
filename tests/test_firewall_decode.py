from __future__ import annotations

import hashlib
import random
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from netlens.operators import firewall as fw
from tests.conftest import lines_frame

# Made-up syslog lines for the test: invented serials, documentation addresses.
SAMPLES = [
    'Jan  5 07:54:21 fw1 1,2024/01/05 07:54:20,SN1,TRAFFIC,end,1,2024/01/05 07:54:19,10.1.0.4,198.51.100.9,,,'
    '"web, outbound",u4,,ssl,,lan,wan,,,,,501,1,50100,443,,,,tcp,allow,8000,900,7100,15',
    '<14>1 2024-01-05T07:55:01-06:00 fw1 - - - - 1,2024/01/05 07:55:01,SN1,THREAT,url,1,2024/01/05 07:55:00,'
    '10.1.0.4,198.51.100.9,,,r1,u4,,ssl,,lan,wan,,,,,501,1,50100,443,,,,tcp,block,"shop.example/a,b",(9999),'
    'shopping,informational',
    '<14>Jan  5 07:56:01 fw1 1,2024/01/05 07:56:01,SN1,THREAT,spyware,1,2024/01/05 07:56:00,10.1.0.5,'
    '198.51.100.7,,,r1,u5,,dns,,lan,wan,,,,,502,1,50101,53,,,,udp,drop,Example beacon,c2,high,',
    '1,2024/01/05 07:57:01,SN1,URL,0,1,2024/01/05 07:57:00,10.1.0.5,198.51.100.7,,,r1,u5,,ssl,,lan,wan,,,,,503,1,'
    '50102,443,,,,tcp,continue,games,play.example/',
    'Jan  5 07:58:01 fw1 1,2024/01/05 07:58:01,SN1,SYSTEM,general,1,,commit,low,config,"saved by ""ops"", no errors"',
]


def _traffic(fields: dict, n: int = 35, received="2024/03/05 10:00:01", generated="2024/03/05 10:00:00"):
    """A made-up TRAFFIC payload with ``n`` fields; ``fields`` overrides positions."""
    f = [""] * n
    f[0], f[1], f[2], f[3], f[4], f[6] = "1", received, "SN9", "TRAFFIC", "end", generated
    f[7], f[8], f[22], f[24], f[25], f[30], f[32], f[33] = "10.9.0.1", "192.0.2.1", "77", "1000", "443", "allow", "5", "6"
    for i, v in fields.items():
        f[i] = v
    return ",".join(f)


def test_samples_decode_like_the_documented_layout(spark):
    rt = fw.routed(lines_frame(spark, [("s.log", i + 1, line) for i, line in enumerate(SAMPLES)]))
    rec = {r.line_no: r for r in rt.collect()}
    assert [rec[i].n_fields for i in range(1, 6)] == [35, 35, 35, 33, 11]
    assert [rec[i].route for i in range(1, 6)] == ["traffic", "threat", "threat", "url", "system"]
    assert rec[1].timestamp == datetime(2024, 1, 5, 13, 54, 19)
    assert rec[5].timestamp == datetime(2024, 1, 5, 13, 58, 1)
    assert rec[5].fields[10] == 'saved by "ops", no errors'
    assert rec[1].fields[11] == "web, outbound"
    traffic = fw.decode_table(rt, "fw_traffic").collect()[0]
    expected = hashlib.sha1(b"traffic|2024-01-05T07:54:19-06:00|501|10.1.0.4|198.51.100.9|50100|443").hexdigest()
    assert traffic.event_id == expected
    assert (traffic.app_category, traffic.app_risk, traffic.rule) == ("", 0, "web, outbound")
    threats = {r.threat_type: r for r in fw.decode_table(rt, "fw_threat").collect()}
    assert (threats["url"].threat_name, threats["url"].category, threats["url"].severity) == \
        ("shop.example/a,b", "shopping", "informational")
    assert (threats["spyware"].category, threats["spyware"].severity) == ("c2", "high")
    url = fw.decode_table(rt, "fw_url").collect()[0]
    assert (url.category, url.url, url.risk, url.action) == ("games", "play.example/", 0, "continue")


def test_odd_lines_are_rejected_with_their_cause(spark):
    lines = [
        "Mar  5 10:00:01 relay-host: connection from collector restored",
        "",
        _traffic({}, n=34),
        _traffic({3: "CONFIG"}, n=40),
        _traffic({}, generated="2024/02/30 10:00:00"),
        "1,2024/03/05 10:00:01,SN9,TRAFFIC",
        _traffic({}),
    ]
    got = {r.line_no: r.reason for r in fw.rejects(lines_frame(spark, [("o.log", i + 1, x) for i, x in
                                                                   enumerate(lines)])).collect()}
    assert got == {1: fw.NO_PAYLOAD, 2: fw.NO_PAYLOAD, 3: fw.TOO_FEW_FIELDS, 4: fw.UNHANDLED_TYPE,
                   5: fw.BAD_TIMESTAMP, 6: fw.SHORT_RECORD}


def test_subcategory_ports_and_duplicates(spark):
    def threat(combo, session, received="2024/03/05 10:00:01"):
        f = _traffic({3: "THREAT", 4: "url", 22: session, 31: "a.example/", 33: "news", 34: "low", 75: combo},
                     n=80, received=received)
        return f

    lines = [threat("news", "1"), threat('"news,low-risk"', "2"), threat('"news, x,y "', "3"),
             _traffic({24: "http", 25: ""}),
             threat("news", "9", received="2024/03/05 10:00:09"), threat("news", "9")]
    frame = lines_frame(spark, [("t.log", i, x) for i, x in enumerate(lines)])
    subs = {r.session_id: r.subcategory for r in fw.fw_threat(frame).collect()}
    assert subs == {1: "", 2: "low-risk", 3: "x,y", 9: ""}
    traffic = fw.fw_traffic(frame).collect()
    assert [(r.src_port, r.dest_port) for r in traffic] == [(0, 0)]


def test_parse_report_routes_add_up(spark, odd_dir):
    frame = spark.read.parquet(f"{odd_dir}/fw_log_lines.parquet")
    report = {r.route: r.rows for r in fw.parse_report(frame).collect()}
    assert report["lines"] == frame.count()
    assert sum(v for k, v in report.items() if k != "lines") == report["lines"]


def test_decode_runs_the_split_once(spark, small_dir):
    frame = spark.read.parquet(f"{small_dir}/fw_log_lines.parquet")
    plan = fw.fw_traffic(frame).where(F.col("action") == "allow")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(fw.CSV_FIELD) == 1
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("partitions", [1, 13])
def test_results_do_not_depend_on_partitioning(spark, odd_dir, partitions):
    from netlens.operators import traffic as tr
    from netlens.plans.params import REPORT_NOW
    frame = spark.read.parquet(f"{odd_dir}/fw_log_lines.parquet")
    base = fw.fw_traffic(frame)
    moved = fw.fw_traffic(frame.repartition(partitions))
    assert base.exceptAll(moved).count() == 0 and moved.exceptAll(base).count() == 0
    assert tr.top_sources(base, REPORT_NOW).collect() == tr.top_sources(moved, REPORT_NOW).collect()


def test_quoted_and_plain_fields_keep_their_places(spark):
    # Made-up payloads of few characters, so that quotes and commas meet in every way.
    pick = random.Random(1)
    payloads = ["1," + "".join(pick.choices('",,a\n', k=pick.randint(0, 12))) for _ in range(3000)]

    def split(payload):
        out, rest = [], payload
        while rest is not None:
            quoted = re.match(r'"((?:[^"]|"")*+)(?:"([^,]*))?', rest)
            end = quoted.end() if quoted else len(rest.split(",")[0])
            out.append(quoted[1].replace('""', '"') + (quoted[2] or "") if quoted else rest[:end])
            rest = rest[end + 1:] if end < len(rest) else None
        return out

    rows = spark.createDataFrame([(p,) for p in payloads], "p string")
    got = rows.select("p", fw.split_csv(F.col("p")).alias("fields")).collect()
    assert [(r.p, r.fields) for r in got] == [(p, split(p)) for p in payloads]
    # The work for a quoted line follows its quoted fields, not all of them.
    line = "1," + "a," * 100 + '"b,c",' + "d," * 100
    tokens = spark.createDataFrame([(line,)], "p string").select(F.regexp_extract_all("p", F.lit(fw.CSV_FIELD), 1)).first()[0]
    assert len(tokens) == 3
