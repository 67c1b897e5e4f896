"""Firewall syslog decode: framing, positional CSV, typed tables, rejects.

A landed line carries a BSD or RFC 5424 syslog frame, or none, around a
positional CSV payload that starts ``1,<receive time>,<serial>,<type>,...``.
The jobs here turn a DataFrame of lines into:

* ``records``  - one row per line with a payload: header fields and all CSV fields;
* ``traffic`` / ``threat`` / ``url`` / ``system`` - typed, de-duplicated tables;
* ``rejects``  - every line that yields no record, with a reason code.

The CSV split is one linear regular expression over the payload, evaluated
once per line: the split result passes through a ``Generate`` so that
predicates on decoded fields cannot be pushed below it and re-run the split.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netlens.functions.columns import (
    instant_from_parts,
    iso_local_with_offset,
    lenient_int,
    local_time_parts,
    sha1_of_parts,
    strip_space,
    utc_date,
)

DEVICE_ZONE = "America/Chicago"

# Start of the payload: "1,YYYY/MM/DD HH:MM:SS," not preceded by a digit.
PAYLOAD_START = r"(?<![0-9])1,[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},"
# One quoted CSV field, or all plain fields up to the next quoted one, with the
# leading delimiter. A field opening with a double quote runs to its closing
# quote (doubled quotes inside), then to the next comma; an unclosed quote runs
# to the end of the payload.
CSV_FIELD = r'(?:^|,)("(?:[^"]++|"")*+(?:"[^,]*+)?|[^,]*+(?:,(?!")[^,]*+)*+)'
# Parts of a quoted field: the quoted content, and any text after the closing quote.
QUOTED_FIELD = r'(?s)^"((?:[^"]++|"")*+)(?:"(.*))?$'
# Minimum field count of each handled record type, and the table it feeds.
MIN_FIELDS = {"TRAFFIC": 35, "THREAT": 35, "URL": 33, "SYSTEM": 11}
ROUTES = {"TRAFFIC": "traffic", "THREAT": "threat", "URL": "url", "SYSTEM": "system"}

# Reject reason codes.
NO_PAYLOAD = "no_payload"
SHORT_RECORD = "short_record"
UNHANDLED_TYPE = "unhandled_type"
TOO_FEW_FIELDS = "too_few_fields"
BAD_TIMESTAMP = "bad_timestamp"


def strip_frame(line: Column) -> Column:
    """The CSV payload of a syslog line, or NULL when the line has none."""
    stripped = strip_space(line)
    close = F.instr(stripped, ">")
    unframed = F.when(stripped.startswith("<") & (close > 1), F.substr(stripped, close + 1)).otherwise(stripped)
    start = F.regexp_instr(unframed, F.lit(PAYLOAD_START))
    return F.when(start > 0, F.substr(unframed, start))


def split_csv(payload: Column) -> Column:
    """Comma-separated fields of a payload, quotes honoured and removed.

    A payload without any double quote is a plain comma split; the others are
    first cut at their quoted fields, and what lies between these is split.
    """
    tokens = F.regexp_extract_all(payload, F.lit(CSV_FIELD), 1)

    def fields(token: Column) -> Column:
        inner = F.replace(F.regexp_extract(token, QUOTED_FIELD, 1), F.lit('""'), F.lit('"'))
        return F.when(token.startswith('"'), F.array(F.concat(inner, F.regexp_extract(token, QUOTED_FIELD, 2)))
                      ).otherwise(F.split(token, ",", -1))

    return (F.when(F.instr(payload, '"') == 0, F.split(payload, ",", -1))
            .otherwise(F.flatten(F.transform(tokens, fields))))


def field(i: int) -> Column:
    """Zero-based CSV field ``i`` of a decoded record; NULL when absent."""
    return F.get(F.col("fields"), i)


def text_field(i: int) -> Column:
    return F.coalesce(field(i), F.lit(""))


def records(lines: DataFrame, zone: str = DEVICE_ZONE) -> DataFrame:
    """Every line with its payload decoded; lines without a payload keep NULL fields.

    Output: the input columns plus ``fields``, ``n_fields``, ``serial``,
    ``log_type``, ``subtype``, ``timestamp``, ``received`` and ``id_time`` (the
    device wall time with its UTC offset, as it enters record IDs).
    """
    # The payload is projected first, where code generation evaluates the
    # framing expressions once; the split then runs inside the Generate.
    framed = lines.select(*lines.columns, strip_frame(F.col("line")).alias("_payload"))
    split = framed.select(
        *lines.columns,
        F.inline(F.array(F.struct(split_csv(F.col("_payload")).alias("fields")))))
    event_text = F.coalesce(F.nullif(field(6), F.lit("")), field(1))
    parts = split.select(
        *lines.columns, "fields",
        F.size("fields").alias("n_fields"),
        field(2).alias("serial"), field(3).alias("log_type"), field(4).alias("subtype"),
        local_time_parts(event_text).alias("_event_parts"),
        local_time_parts(field(1)).alias("_received_parts"))
    parts = parts.withColumn("n_fields", F.when(F.col("fields").isNotNull(), F.col("n_fields")))
    # The parsed times also pass through a Generate, so filters on them are
    # not pushed below and the time parsing runs once per line.
    timed = parts.select(
        *[c for c in parts.columns if c != "_received_parts"],
        F.inline(F.array(F.struct(
            instant_from_parts(F.col("_event_parts"), zone).alias("timestamp"),
            instant_from_parts(F.col("_received_parts"), zone).alias("received")))))
    return (timed.withColumn("id_time", iso_local_with_offset(F.col("_event_parts"), F.col("timestamp")))
            .drop("_event_parts"))


def routed(lines: DataFrame, zone: str = DEVICE_ZONE) -> DataFrame:
    """Records with ``route`` (target table, NULL when rejected) and ``reason`` (NULL when accepted)."""
    rec = records(lines, zone)
    n = F.col("n_fields")
    log_type = F.col("log_type")
    min_fields = F.lit(None).cast("int")
    for name, count in MIN_FIELDS.items():
        min_fields = F.when(log_type == name, F.lit(count)).otherwise(min_fields)
    reason = (F.when(F.col("fields").isNull(), F.lit(NO_PAYLOAD))
              .when(n < 7, F.lit(SHORT_RECORD))
              .when(min_fields.isNull(), F.lit(UNHANDLED_TYPE))
              .when(n < min_fields, F.lit(TOO_FEW_FIELDS))
              .when(F.col("timestamp").isNull(), F.lit(BAD_TIMESTAMP)))
    route = F.lit(None).cast("string")
    for name, table in ROUTES.items():
        route = F.when(log_type == name, F.lit(table)).otherwise(route)
    return rec.withColumn("reason", reason).withColumn(
        "route", F.when(F.col("reason").isNull(), route))


def first_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: earliest receive time, then smallest line text, wins.

    A window limited to rank 1 lets Spark keep only the best row of each key
    inside every map task before the shuffle, so repeated copies of one hot
    record never gather in one reducer.
    """
    order = Window.partitionBy(*keys).orderBy(F.col("received").asc_nulls_last(), F.col("line").asc())
    return (df.withColumn("_rank", F.row_number().over(order))
            .where(F.col("_rank") == 1).drop("_rank"))


def _accepted(rt: DataFrame, route: str) -> DataFrame:
    return rt.where(F.col("route") == route)


TRAFFIC_COLUMNS = ["serial", "event_id", "timestamp", "src_ip", "src_zone", "src_port", "dest_ip",
                   "dest_zone", "dest_port", "app", "action", "bytes_sent", "bytes_recv", "packets",
                   "session_id", "proto", "rule", "user", "app_category", "app_subcategory",
                   "app_technology", "app_risk", "event_date"]
THREAT_COLUMNS = ["serial", "event_id", "timestamp", "src_ip", "dest_ip", "app", "threat_name",
                  "threat_type", "severity", "action", "category", "subcategory", "session_id",
                  "event_date"]
URL_COLUMNS = ["serial", "event_id", "timestamp", "src_ip", "dest_ip", "app", "category", "url",
               "action", "risk", "user", "event_date"]
SYSTEM_COLUMNS = ["serial", "event_id", "timestamp", "severity", "event_name", "module",
                  "description", "event_date"]


def traffic_rows(rt: DataFrame) -> DataFrame:
    """Typed TRAFFIC rows before de-duplication (plus ``received`` and ``line`` for ranking)."""
    df = _accepted(rt, "traffic").select(
        "serial", "timestamp", "received", "line", "id_time",
        text_field(7).alias("src_ip"), text_field(8).alias("dest_ip"),
        text_field(11).alias("rule"), text_field(12).alias("user"), text_field(14).alias("app"),
        text_field(16).alias("src_zone"), text_field(17).alias("dest_zone"),
        lenient_int(field(22)).alias("session_id"),
        lenient_int(field(24), "int").alias("src_port"), lenient_int(field(25), "int").alias("dest_port"),
        text_field(29).alias("proto"), text_field(30).alias("action"),
        lenient_int(field(32)).alias("bytes_sent"), lenient_int(field(33)).alias("bytes_recv"),
        lenient_int(field(34)).alias("packets"),
        text_field(105).alias("app_subcategory"), text_field(106).alias("app_category"),
        text_field(107).alias("app_technology"), lenient_int(field(108), "int").alias("app_risk"))
    return df.withColumn("event_id", sha1_of_parts(
        F.lit("traffic"), F.col("id_time"), F.col("session_id"), F.col("src_ip"), F.col("dest_ip"),
        F.col("src_port"), F.col("dest_port"))).withColumn("event_date", utc_date(F.col("timestamp")))


def threat_rows(rt: DataFrame) -> DataFrame:
    """Typed THREAT rows before de-duplication; URL-filter hits have subtype 'url'."""
    is_url = F.col("threat_type") == "url"
    combo = text_field(75)
    df = _accepted(rt, "threat").select(
        "serial", "timestamp", "received", "line", "id_time", "fields",
        text_field(4).alias("threat_type"), text_field(7).alias("src_ip"), text_field(8).alias("dest_ip"),
        text_field(14).alias("app"), lenient_int(field(22)).alias("session_id"),
        text_field(30).alias("action"), text_field(31).alias("threat_name"),
        F.when(combo.contains(","),
               strip_space(F.regexp_extract(combo, r"(?s)^[^,]*,(.*)$", 1)))
        .otherwise(F.lit("")).alias("subcategory"))
    df = df.select(
        "*",
        F.when(is_url, text_field(33)).otherwise(text_field(32)).alias("category"),
        F.when(is_url, text_field(34)).otherwise(text_field(33)).alias("severity")).drop("fields")
    return df.withColumn("event_id", sha1_of_parts(
        F.lit("threat"), F.col("id_time"), F.col("threat_name"), F.col("threat_type"), F.col("action"),
        F.col("session_id"), F.col("src_ip"), F.col("dest_ip"))).withColumn(
        "event_date", utc_date(F.col("timestamp")))


def url_rows(rt: DataFrame) -> DataFrame:
    """Typed URL rows before de-duplication."""
    df = _accepted(rt, "url").select(
        "serial", "timestamp", "received", "line", "id_time",
        text_field(7).alias("src_ip"), text_field(8).alias("dest_ip"), text_field(12).alias("user"),
        text_field(14).alias("app"), text_field(30).alias("action"), text_field(31).alias("category"),
        text_field(32).alias("url"), lenient_int(field(34), "int").alias("risk"))
    return df.withColumn("event_id", sha1_of_parts(
        F.lit("url"), F.col("id_time"), F.col("url"), F.col("category"), F.col("action"),
        F.col("src_ip"), F.col("dest_ip"))).withColumn("event_date", utc_date(F.col("timestamp")))


def system_rows(rt: DataFrame) -> DataFrame:
    """Typed SYSTEM rows before de-duplication."""
    df = _accepted(rt, "system").select(
        "serial", "timestamp", "received", "line", "id_time",
        text_field(7).alias("event_name"), text_field(8).alias("severity"),
        text_field(9).alias("module"), text_field(10).alias("description"))
    return df.withColumn("event_id", sha1_of_parts(
        F.lit("system"), F.col("id_time"), F.col("event_name"), F.col("description"))).withColumn(
        "event_date", utc_date(F.col("timestamp")))


@dataclass(frozen=True)
class FirewallTable:
    """How one firewall table is built from routed records."""
    name: str
    rows: Callable[[DataFrame], DataFrame]
    columns: list[str]


TABLES = {
    "fw_traffic": FirewallTable("fw_traffic", traffic_rows, TRAFFIC_COLUMNS),
    "fw_threat": FirewallTable("fw_threat", threat_rows, THREAT_COLUMNS),
    "fw_url": FirewallTable("fw_url", url_rows, URL_COLUMNS),
    "fw_system": FirewallTable("fw_system", system_rows, SYSTEM_COLUMNS),
}


def decode_table(rt: DataFrame, table: str, keep: Column | None = None) -> DataFrame:
    """One firewall table, de-duplicated on (serial, event_id).

    ``keep`` is an optional predicate on the record time. Every record ID
    contains the record time, so all copies of a key share it and filtering
    on time before de-duplication gives the same rows while shuffling fewer.
    """
    rows = TABLES[table].rows(rt)
    if keep is not None:
        rows = rows.where(keep)
    return first_per_key(rows, ["serial", "event_id"]).select(*TABLES[table].columns)


def fw_traffic(lines: DataFrame, zone: str = DEVICE_ZONE, keep: Column | None = None) -> DataFrame:
    return decode_table(routed(lines_of_type(lines, "TRAFFIC"), zone), "fw_traffic", keep)


def fw_threat(lines: DataFrame, zone: str = DEVICE_ZONE, keep: Column | None = None) -> DataFrame:
    return decode_table(routed(lines_of_type(lines, "THREAT"), zone), "fw_threat", keep)


def fw_url(lines: DataFrame, zone: str = DEVICE_ZONE, keep: Column | None = None) -> DataFrame:
    return decode_table(routed(lines_of_type(lines, "URL"), zone), "fw_url", keep)


def fw_system(lines: DataFrame, zone: str = DEVICE_ZONE, keep: Column | None = None) -> DataFrame:
    return decode_table(routed(lines_of_type(lines, "SYSTEM"), zone), "fw_system", keep)


def lines_of_type(lines: DataFrame, log_type: str) -> DataFrame:
    """Skip lines that cannot hold a record of ``log_type`` before the CSV split.

    A record's type field is the literal word, so a line without it cannot
    produce that record; the cheap substring test spares the split for most
    lines when a job reads only a minor record type.
    """
    return lines.where(F.instr(F.col("line"), log_type) > 0)


def _key_parts(route: str) -> list[Column]:
    """The parts of a record's ID, from the routed record's fields."""
    t = F.col("id_time")
    if route == "traffic":
        return [F.lit("traffic"), t, lenient_int(field(22)), text_field(7), text_field(8),
                lenient_int(field(24), "int"), lenient_int(field(25), "int")]
    if route == "threat":
        return [F.lit("threat"), t, text_field(31), text_field(4), text_field(30), lenient_int(field(22)),
                text_field(7), text_field(8)]
    if route == "url":
        return [F.lit("url"), t, text_field(32), text_field(31), text_field(30), text_field(7), text_field(8)]
    return [F.lit("system"), t, text_field(7), text_field(10)]


def record_keys(rt: DataFrame) -> DataFrame:
    """``route``, ``serial``, ``event_id`` and ``timestamp`` of every accepted record, in one pass."""
    event_id = F.lit(None).cast("string")
    for route in ROUTES.values():
        event_id = F.when(F.col("route") == route, sha1_of_parts(*_key_parts(route))).otherwise(event_id)
    return rt.where(F.col("route").isNotNull()).select("route", "serial", event_id.alias("event_id"), "timestamp")


def rejects(lines: DataFrame, zone: str = DEVICE_ZONE) -> DataFrame:
    """Firewall lines that yield no record: feed, file_name, line_no, line, reason."""
    return (routed(lines, zone).where(F.col("reason").isNotNull())
            .select(F.lit("firewall").alias("feed"), "file_name", "line_no", "line", "reason"))


def parse_report(lines: DataFrame, zone: str = DEVICE_ZONE) -> DataFrame:
    """Dry-run profile: rows per route before de-duplication, rejects and all lines, one sample each."""
    rt = routed(lines, zone).select(
        F.coalesce(F.col("route"), F.lit("rejected")).alias("route"), "line")
    per_route = rt.groupBy("route").agg(F.count(F.lit(1)).alias("rows"), F.min("line").alias("sample"))
    # The 'lines' row is derived from the few per-route rows, not from a second scan.
    total = per_route.agg(F.sum("rows").cast("bigint").alias("rows"), F.min("sample").alias("sample"))
    return per_route.unionByName(
        total.where(F.col("rows") > 0).select(F.lit("lines").alias("route"), "rows", "sample"))
