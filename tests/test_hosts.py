from __future__ import annotations

import ipaddress

from pyspark.sql import functions as F

from netlens.operators.hosts import host_directory, ip_sort_key

CASES = ["10.1.0.9", "10.1.0.10", "0.0.0.0", "255.255.255.255", "256.1.1.1", "01.2.3.4", "1.2.3", "1.2.3.4.5",
         "a.b.c.d", "::", "::1", "1::", "2001:db8::1", "2001:db8:eafe::d2a9",
         "2001:0db8:0000:0000:0000:0000:0000:0001", "1:2:3:4:5:6:7:8", "1:2:3:4:5:6:7:8:9", "1:2:3:4:5:6:7::",
         "::ffff:1.2.3.4", "::ffff:1.2.3.400", "1::2::3", "fe80::1%eth0", "12345::1", "g::1", ":1:2:3:4:5:6:7",
         "1:2:3:4:5:6:7:", "", "?", "host.example", "1.2.3.4 ", "::1.2.3.4", "1:2:3:4:5:6:1.2.3.4",
         "1:2:3:4:5:6:7:1.2.3.4", "fe80::1%", "ABCD::EF"]


def _python_key(ip: str):
    try:
        a = ipaddress.ip_address(ip)
    except ValueError:
        return (0, "")
    return (a.version, format(int(a), "032x" if a.version == 6 else "08x"))


def test_address_key_agrees_with_the_standard_library(spark):
    rows = spark.createDataFrame([(c,) for c in CASES], "ip string").select(
        "ip", ip_sort_key(F.col("ip")).alias("k")).collect()
    assert {r.ip: (r.k.family, r.k.key) for r in rows} == {c: _python_key(c) for c in CASES}


def test_directory_orders_and_searches(spark):
    active = spark.createDataFrame([("10.1.0.10", 5), ("10.1.0.9", 3), ("2001:db8::1", 9), ("?", 1),
                                    ("10.2.0.1", 2)], "ip string, events bigint")
    got = [r.ip for r in host_directory(active).orderBy("position").collect()]
    assert got == ["?", "10.1.0.9", "10.1.0.10", "10.2.0.1", "2001:db8::1"]
    found = [(r.ip, r.position) for r in host_directory(active, search=" 10.1.").orderBy("position").collect()]
    assert found == [("10.1.0.9", 1), ("10.1.0.10", 2)]
