"""IDS host drill-down: active hosts, their address order, per-host breakdowns."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netlens.operators.ids_reports import narrowed, scoped
from netlens.operators.scope import NO_PROTOCOL, filter_substring, non_flow
from netlens.operators.topk import top

DAY = timedelta(hours=24)
BREAKDOWN_KEYS = ["event_type", "proto", "app_proto", "dest_ip", "dest_port"]


def active_hosts(events: DataFrame, anchor: datetime | Column, length: timedelta | None = DAY,
                 k: int = 1000,
                 protocols: Iterable[str] | None = None, catalog: Iterable[str] | None = None) -> DataFrame:
    """Busiest addresses of scoped non-flow events, source and destination counts added.

    A selection of only some protocols counts source addresses alone.

    One scan: each event contributes its source and its destination address
    through ``explode``; counts are combined map-side before the shuffle.
    """
    df = scoped(events, anchor, length, protocols, catalog).where(non_flow())
    ends = ["src_ip"] if narrowed(protocols, catalog) else ["src_ip", "dest_ip"]
    ips = df.select(F.explode(F.array(*ends)).alias("ip")).where(
        F.col("ip").isNotNull())
    counts = ips.groupBy("ip").agg(F.count(F.lit(1)).alias("events"))
    return top(counts, k, ["events"], ["ip"])


def _hex_groups(part: Column) -> Column:
    """Colon-separated hex groups of one side of an IPv6 address; an IPv4 tail gives two groups."""
    v4_tail = part.rlike(r"(^|:)[0-9]{1,3}(\.[0-9]{1,3}){3}$")
    tail = F.regexp_extract(part, r"([0-9.]+)$", 1)
    head = F.regexp_replace(part, r"(^|:)[0-9.]+$", "")
    octets = F.split(tail, r"\.")
    v4_hex = F.array(
        F.concat(F.lpad(F.hex(F.get(octets, 0).cast("int")), 2, "0"), F.lpad(F.hex(F.get(octets, 1).cast("int")), 2, "0")),
        F.concat(F.lpad(F.hex(F.get(octets, 2).cast("int")), 2, "0"), F.lpad(F.hex(F.get(octets, 3).cast("int")), 2, "0")))
    plain = F.when(part == "", F.array().cast("array<string>")).otherwise(F.split(part, ":"))
    with_v4 = F.concat(F.when(head == "", F.array().cast("array<string>")).otherwise(F.split(head, ":")), v4_hex)
    return F.when(v4_tail, with_v4).otherwise(plain)


def _valid_v4(text: Column) -> Column:
    """Four decimal octets 0-255 without leading zeros."""
    return text.rlike(r"^((25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])\.){3}(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])$")


def ip_sort_key(ip: Column) -> Column:
    """Address family (0 not an address, 4, 6) and a fixed-width hex value for ordering.

    Built-in expressions only: IPv4 octets become 8 hex digits; IPv6 groups
    (with one '::' expanded and an IPv4 tail converted) become 32 hex digits.
    """
    v4_octets = F.split(ip, r"\.")
    v4_key = F.concat(*[F.lpad(F.hex(F.get(v4_octets, i).cast("int")), 2, "0") for i in range(4)])
    addr = F.regexp_replace(ip, "%.+$", "")
    halves = F.split(addr, "::", -1)
    compressed = F.size(halves) == 2
    left = _hex_groups(F.get(halves, 0))
    right = F.when(compressed, _hex_groups(F.get(halves, 1))).otherwise(F.array().cast("array<string>"))
    explicit = F.size(left) + F.size(right)
    fill = F.array_repeat(F.lit("0"), F.greatest(F.lit(8) - explicit, F.lit(0)))
    groups = F.when(compressed, F.concat(left, fill, right)).otherwise(left)
    group_ok = F.forall(groups, lambda g: g.rlike("^[0-9A-Fa-f]{1,4}$"))
    v4_tail_ok = ~addr.rlike(r"[0-9.]+$") | ~addr.contains(".") | _valid_v4(F.regexp_extract(addr, r"([0-9.]+)$", 1))
    v6_ok = (addr.contains(":") & (F.size(halves) <= 2) & group_ok & v4_tail_ok
             & F.when(compressed, explicit <= 7).otherwise(explicit == 8)
             & ~addr.rlike("(^:[^:])|([^:]:$)") & ~ip.rlike("%$"))
    v6_key = F.lower(F.concat_ws("", F.transform(groups, lambda g: F.lpad(g, 4, "0"))))
    family = F.when(_valid_v4(ip), F.lit(4)).when(F.coalesce(v6_ok, F.lit(False)), F.lit(6)).otherwise(F.lit(0))
    key = F.when(family == 4, F.lower(v4_key)).when(family == 6, v6_key).otherwise(F.lit(""))
    return F.struct(family.alias("family"), key.alias("key"))


def host_directory(active: DataFrame, search: str | None = None) -> DataFrame:
    """Active hosts numbered in address order: non-addresses (by text), then IPv4, then IPv6.

    Runs on the bounded active-host list; an optional literal search text
    filters that list before numbering.
    """
    keyed = filter_substring(active, "ip", search).withColumn("_k", ip_sort_key(F.col("ip")))
    order = Window.orderBy(F.col("_k.family"), F.col("_k.key"), F.col("ip"))
    return keyed.withColumn("position", F.row_number().over(order)).select("ip", "events", "position")


def host_breakdown(events: DataFrame, ip: str, anchor: datetime | Column, length: timedelta | None = DAY,
                   k: int = 200,
                   protocols: Iterable[str] | None = None, catalog: Iterable[str] | None = None) -> DataFrame:
    """Scoped non-flow events from the host plus those to it, per type, protocols and destination.

    An event from the host to itself counts twice. Written as one scan with a
    weight of 0, 1 or 2 per event instead of a union of two scans.
    """
    df = scoped(events, anchor, length, protocols, catalog).where(non_flow())
    def hit(col: str) -> Column:
        return F.coalesce((F.col(col) == F.lit(ip)).cast("int"), F.lit(0))

    df = df.withColumn("_w", hit("src_ip") + hit("dest_ip"))
    df = df.where(F.col("_w") > 0).select(
        "event_type", F.coalesce(F.col("proto"), F.lit(NO_PROTOCOL)).alias("proto"),
        F.coalesce(F.col("app_proto"), F.lit(NO_PROTOCOL)).alias("app_proto"), "dest_ip", "dest_port", "_w")
    grouped = df.groupBy(*BREAKDOWN_KEYS).agg(F.sum("_w").cast("bigint").alias("events"))
    return top(grouped, k, ["events"], BREAKDOWN_KEYS)


def host_app_mix(breakdown: DataFrame) -> DataFrame:
    """Breakdown events per application protocol, with the overall total on every row."""
    per = breakdown.groupBy("app_proto").agg(F.sum("events").cast("bigint").alias("events"))
    # At most as many rows as the breakdown (bounded by its k): one window is cheap.
    per = per.withColumn("total", F.sum("events").over(Window.partitionBy()).cast("bigint"))
    return top(per, None, ["events"], ["app_proto"])


def host_destinations(breakdown: DataFrame, k: int = 15) -> DataFrame:
    label = F.concat(F.coalesce(F.col("dest_ip"), F.lit("?")), F.lit(":"),
                     F.coalesce(F.col("dest_port").cast("string"), F.lit("?")))
    per = breakdown.groupBy(label.alias("label")).agg(F.sum("events").cast("bigint").alias("events"))
    return top(per, k, ["events"], ["label"])


def host_event_matrix(breakdown: DataFrame) -> DataFrame:
    per = breakdown.groupBy("event_type", "proto").agg(F.sum("events").cast("bigint").alias("events"))
    return top(per, None, ["events"], ["event_type", "proto"])
