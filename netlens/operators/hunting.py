"""Traces that intruders leave: sweeps, lookups of malicious names, data sent out in DNS names, and movement.

Firewall records carry whole seconds, so whatever is put in time order here has at
most one row a second for each address, however busy it is.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netlens.functions.columns import ascii_lower, blocked_action
from netlens.operators.scope import url_hit
from netlens.session import saved

SWEEP = timedelta(minutes=5)
MALICIOUS = ("malware", "phishing", "command-and-control")
DAY = 86_400


def scan_sources(traffic: DataFrame, length: timedelta = SWEEP) -> DataFrame:
    """For each source, the window of ``length`` in which it tried the most targets (address and port).

    Windows start at the source's own records, and the earliest of equal ones is returned.
    A target counts in the windows that start after its previous contact and no later than
    this one, so the targets of all windows are a running sum of entries and exits.
    It runs inside each day of a source; a day also sees the contacts that its last windows reach.
    """
    reach = int(length.total_seconds())
    target = ["dest_ip", "dest_port"]
    contacts = saved(
        traffic.where("src_ip <> '' and dest_ip <> ''").groupBy("src_ip", *target, F.unix_seconds("timestamp").alias("second"))
        .agg(F.count("*").alias("attempts"), F.count_if(F.col("action") != "allow").alias("refused")), "scan-sources")

    second, day = F.col("second"), F.col("day")
    days = contacts.withColumn("day", F.explode(F.sequence(F.floor((second - reach + 1) / DAY), F.floor(second / DAY))))
    before = F.lag("second").over(Window.partitionBy("src_ip", "day", *target).orderBy("second"))
    enters = F.greatest(before + 1, second - reach + 1, day * DAY)

    def step(at: Column, change: int, starts: Column) -> Column:
        return F.struct(at.alias("second"), F.lit(change).alias("step"), starts.alias("starts"))

    no = F.lit(False)
    steps = (days.withColumn("enters", enters)
             .select("src_ip", "day", F.explode(F.array(
                 step(F.col("enters"), 1, no), step(second, 0, second >= day * DAY), step(second + 1, -1, no))).alias("s"))
             .groupBy("src_ip", "day", "s.second").agg(F.sum("s.step").alias("step"), F.bool_or("s.starts").alias("starts")))
    so_far = Window.partitionBy("src_ip", "day").orderBy("second").rowsBetween(Window.unboundedPreceding, 0)
    widest = (steps.withColumn("targets", F.sum("step").over(so_far))
              .where(F.col("starts") & (F.col("second") < (day + 1) * DAY)).groupBy("src_ip")
              .agg(F.min(F.struct((-F.col("targets")).alias("fewer"), F.col("second").alias("start"))).alias("widest"))
              .select("src_ip", "widest.start", (-F.col("widest.fewer")).alias("targets")))

    return (contacts.join(widest, "src_ip").where(second.between(F.col("start"), F.col("start") + reach - 1))
            .groupBy("src_ip", "start", "targets")
            .agg(F.count_distinct("dest_ip").alias("hosts"), F.count_distinct("dest_port").alias("ports"),
                 F.sum("attempts").alias("attempts"), F.sum("refused").alias("refused"))
            .select("src_ip", F.timestamp_seconds("start").alias("window_start"), "targets", "hosts", "ports", "attempts", "refused"))


def malicious_name_contacts(threats: DataFrame, urls: DataFrame, dns: DataFrame,
                            categories: tuple[str, ...] = MALICIOUS) -> DataFrame:
    """Who looked up or visited a host name that any URL hit ever put into one of ``categories``.

    Contacts from before the name was classed count too. DNS answers are no lookups, and
    contacts without a client address are left out. Names compare without the case of A-Z.
    Contacts are counted per name and client before the malicious names are picked, so a
    popular name has one row for each client.
    """
    def host(url: str) -> Column:
        return ascii_lower(F.regexp_extract(url, "^[^/:?]*", 0)).alias("host")

    hits = (threats.where(url_hit()).select(host("threat_name"), "src_ip", "timestamp", "category", "action")
            .unionByName(urls.select(host("url"), "src_ip", "timestamp", "category", "action"))
            .select("host", F.col("src_ip").alias("client"), "timestamp", F.lit(0).alias("lookup"), F.lit(1).alias("visit"),
                    blocked_action(F.col("action")).cast("int").alias("blocked"),
                    F.col("category").isin(*categories).alias("malicious")))
    lookups = dns.where("rrname is not null and dns_type is distinct from 'response'").select(
        ascii_lower(F.col("rrname")).alias("host"), F.col("src_ip").alias("client"), "timestamp", F.lit(1).alias("lookup"),
        F.lit(0).alias("visit"), F.lit(0).alias("blocked"), F.lit(False).alias("malicious"))
    contacts = saved(
        hits.unionByName(lookups).where("host <> ''").groupBy("host", "client")
        .agg(F.sum("lookup").alias("lookups"), F.sum("visit").alias("visits"), F.sum("blocked").alias("blocked"),
             F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"),
             F.bool_or("malicious").alias("malicious")), "malicious-names")
    names = contacts.where("malicious").select("host").distinct()
    return contacts.where("client <> ''").join(names, "host", "left_semi").drop("malicious")


def dns_tunnel_domains(dns: DataFrame) -> DataFrame:
    """How much text clients sent out in the names under each parent domain.

    A name's parents are its endings of two labels or more, itself excluded. ``payload`` adds
    up the characters before the parent, once for each distinct name; letter case and one closing
    dot make no difference. Rows are counted per name and client before names meet in their
    parents.
    """
    lower = ascii_lower(F.col("rrname"))
    name = F.when(lower.endswith("."), F.substr(lower, F.lit(1), F.length(lower) - 1)).otherwise(lower)
    asked = saved(
        dns.where("rrname is not null").select(name.alias("name"), "src_ip", "rcode").groupBy("name", "src_ip")
        .agg(F.count("*").alias("dns_rows"), F.count_if(F.col("rcode") == "NXDOMAIN").alias("failed")), "dns-tunnels")

    def under_parents(df: DataFrame) -> DataFrame:
        labels = F.split("name", r"\.", -1)
        first = F.explode(F.sequence(F.lit(2), F.size("labels") - 1)).alias("first")
        parent = F.array_join(F.slice("labels", F.col("first"), F.size("labels")), ".")
        return (df.withColumn("labels", labels).where(F.size("labels") > 2).select("*", first)
                .withColumn("parent", parent).drop("labels", "first"))

    before = F.length("name") - F.length("parent") - 1
    names = (under_parents(asked.groupBy("name").agg(F.sum("dns_rows").alias("dns_rows"), F.sum("failed").alias("failed")))
             .groupBy("parent").agg(F.count("*").alias("names"), F.sum(before).alias("payload"), F.max(before).alias("longest"),
                                    F.sum("dns_rows").alias("dns_rows"), F.sum("failed").alias("failed")))
    clients = under_parents(asked.select("name", "src_ip")).groupBy("parent").agg(F.count_distinct("src_ip").alias("clients"))
    return names.join(clients, "parent")


def user_alerts(alerts: DataFrame, threats: DataFrame, traffic: DataFrame, urls: DataFrame) -> DataFrame:
    """IDS alerts and firewall threats per user, NULL for addresses that nobody was seen at by then.

    Traffic and URL records say who is at an address from their time on; of users seen at
    the same time the smallest counts. Users compare without the case of A-Z. Sightings and
    hits meet in the time order of an address, after both were counted per second.
    """
    seen = (traffic.select("src_ip", "timestamp", "user").unionByName(urls.select("src_ip", "timestamp", "user"))
            .where("src_ip <> '' and user <> ''").groupBy("src_ip", F.unix_seconds("timestamp").alias("second"))
            .agg(F.min(ascii_lower(F.col("user"))).alias("user")))
    hits = (alerts.select("src_ip", "timestamp", F.lit(1).alias("alert"))
            .unionByName(threats.where(~url_hit()).select("src_ip", "timestamp", F.lit(0).alias("alert")))
            .where("src_ip <> ''").groupBy("src_ip", F.unix_seconds("timestamp").alias("second"))
            .agg(F.sum("alert").alias("ids_alerts"), F.sum(1 - F.col("alert")).alias("fw_threats"),
                 F.min("timestamp").alias("first_hit"), F.max("timestamp").alias("last_hit")))
    so_far = Window.partitionBy("src_ip").orderBy("second", F.col("first_hit").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    owned = (hits.unionByName(seen, allowMissingColumns=True).withColumn("user", F.last("user", ignorenulls=True).over(so_far))
             .where("first_hit is not null"))
    return owned.groupBy("user").agg(
        F.sum("ids_alerts").alias("ids_alerts"), F.sum("fw_threats").alias("fw_threats"),
        F.count_distinct("src_ip").alias("addresses"), F.min("first_hit").alias("first_hit"), F.max("last_hit").alias("last_hit"))


def compromise_spread(alerts: DataFrame, traffic: DataFrame, ip: str) -> DataFrame:
    """Every address that an intruder on ``ip`` could have reached over allowed connections, and how early.

    ``ip`` is reached at its first alert; without one there are no rows. A connection leads on
    if it is later than the time its source was reached. Each round follows the
    connections of the addresses whose time became earlier in the round before, until none did.
    """
    links = saved(traffic.where("action = 'allow' and src_ip <> '' and dest_ip <> '' and src_ip <> dest_ip")
                  .select("src_ip", "dest_ip", F.unix_micros("timestamp").alias("at")).distinct(), "spread")
    reached = saved(alerts.where(F.col("src_ip") == ip).groupBy(F.col("src_ip").alias("ip"))
                    .agg(F.min(F.unix_micros("timestamp")).alias("since")).withColumn("earlier", F.lit(True)), "spread")
    while not reached.where("earlier").isEmpty():
        source = reached.where("earlier").select(F.col("ip").alias("src_ip"), "since")
        led = links.join(source, "src_ip").where("at > since").groupBy(F.col("dest_ip").alias("ip")).agg(F.min("at").alias("at"))
        reached = saved(reached.join(led, "ip", "full").select(
            "ip", F.least("since", "at").alias("since"), F.coalesce(F.col("at") < F.col("since"), F.col("since").isNull()).alias("earlier")),
            "spread")

    reached = reached.drop("earlier")
    source = reached.select(F.col("ip").alias("src_ip"), F.col("since").alias("source_since"))
    via = (links.join(reached.select(F.col("ip").alias("dest_ip"), F.col("since").alias("at")), ["dest_ip", "at"])
           .join(source, "src_ip").where("at > source_since").groupBy(F.col("dest_ip").alias("ip"))
           .agg(F.min("src_ip").alias("reached_from")))
    found = reached.join(via, "ip", "left")

    # Each round an address looks twice as far back along its way.
    ways = saved(found.withColumn("back", F.col("reached_from")).withColumn("hops", F.col("back").isNotNull().cast("int")), "spread")
    while not ways.where("back is not null").isEmpty():
        further = ways.select(F.col("ip").alias("back"), F.col("back").alias("further"), F.col("hops").alias("more"))
        ways = saved(ways.join(further, "back", "left").select(
            "ip", "since", "reached_from", F.col("further").alias("back"), (F.col("hops") + F.coalesce("more", F.lit(0))).alias("hops")),
            "spread")
    return ways.select("ip", F.timestamp_micros("since").alias("first_reached"), "reached_from", "hops")
