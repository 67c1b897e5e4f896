"""IDS JSON event decode: events, DNS and flow companion rows, rejects.

Each landed line is parsed once with ``from_json`` against a declared schema
(never inferred). Scalars get their column types, so a value of the wrong
JSON type reads as NULL without spoiling the rest of the event. Two fields
whose JSON shape varies are kept as VARIANT: ``vlan`` (integer, list or
junk) and ``dns.queries`` (kept whole as JSON text).

A line decodes only if it is one JSON object. Rows that the parser flagged
as corrupt are re-checked with a strict parse, so the common path parses
each line exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netlens.functions.columns import ascii_lower, utc_date

EVENT_SCHEMA = (
    "timestamp STRING, flow_id BIGINT, in_iface STRING, event_type STRING, vlan VARIANT, "
    "src_ip STRING, src_port INT, dest_ip STRING, dest_port INT, ip_v SMALLINT, proto STRING, "
    "app_proto STRING, pkt_src STRING, "
    "alert STRUCT<signature: STRING, severity: INT>, "
    "dns STRUCT<type: STRING, tx_id: INT, id: INT, flags: STRING, rcode: STRING, opcode: INT, "
    "queries: VARIANT, answers: VARIANT>, "
    "flow STRUCT<pkts_toserver: BIGINT, pkts_toclient: BIGINT, bytes_toserver: BIGINT, "
    "bytes_toclient: BIGINT, start: STRING, `end`: STRING, age: INT, state: STRING, reason: STRING, "
    "alerted: BOOLEAN, tx_cnt: INT>, "
    "_corrupt STRING")
JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt",
                "allowSingleQuotes": "false", "allowNumericLeadingZeros": "false"}

EVENT_COLUMNS = ["event_hash", "timestamp", "flow_id", "in_iface", "event_type", "vlan", "src_ip",
                 "src_port", "dest_ip", "dest_port", "ip_v", "proto", "app_proto", "pkt_src",
                 "alert_signature", "alert_severity", "event_date"]
DNS_COLUMNS = ["event_hash", "timestamp", "flow_id", "src_ip", "dest_ip", "dns_type", "tx_id", "id",
               "flags", "rcode", "opcode", "rrname", "rrtype", "queries"]
FLOW_COLUMNS = ["event_hash", "timestamp", "flow_id", "src_ip", "dest_ip", "pkts_toserver",
                "pkts_toclient", "bytes_toserver", "bytes_toclient", "start", "end", "age", "state",
                "reason", "alerted", "tx_cnt", "app_proto"]

# Reject reason codes.
BLANK = "blank"
INVALID_JSON = "invalid_json"
NOT_AN_OBJECT = "not_object"

# JSON white space, the only text allowed after an object's closing brace.
_ENDS_AS_OBJECT = r"\}[ \t\r\n]*$"
# A closing brace before anything but white space, a comma or another closing sign: in a
# string, or where one object ends and more text follows.
_GOES_ON = r"\}[ \t\r\n]*[^ \t\r\n,\]}]"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
# A text field with another value than a string or null.
_NOT_TEXT = (r'"(?:timestamp|in_iface|event_type|src_ip|dest_ip|proto|app_proto|pkt_src|signature|type|flags|rcode'
             r'|start|end|state|reason)"\s*+:\s*+(?!null)[^"]')
_HAS_OFFSET = r"T.*([+-][0-9]{2}:?[0-9]{2}|Z)\s*$"


def _goes_on(line: Column) -> Column:
    """Whether text follows the object; strings are only taken out where they may hold the brace."""
    outside = F.regexp_replace(line, _STRING, "")
    return F.when(line.rlike(_GOES_ON), outside.rlike(_GOES_ON)).otherwise(F.lit(False))


def _instant(text: Column) -> Column:
    """ISO-8601 time text with its own offset as an instant; NULL when unparsable."""
    return F.when(text.rlike(_HAS_OFFSET), text.try_cast("timestamp"))


def _text(path: str) -> Column:
    """A text field of the parsed line; NULL where the JSON value is not a string.

    The parser turns other values into text, so lines that may hold one are
    checked against their JSON types. ``not_text`` marks these few lines.
    """
    value = F.col(f"j.{path}")
    shape = F.schema_of_variant(F.try_variant_get(F.try_parse_json(F.col("line")), f"$.{path}", "variant"))
    # Nested, so that only the marked lines are parsed again.
    return F.when(F.col("not_text"), F.when(shape.isNull() | (shape == "STRING"), value)).otherwise(value)


def _with_text(body: str, fields: list[str]) -> Column:
    """A nested object of the parsed line with its text fields checked."""
    value = F.col(f"j.{body}")
    for name in fields:
        value = value.withField(name, _text(f"{body}.{name}"))
    return F.when(F.col("not_text"), value).otherwise(F.col(f"j.{body}"))


def _vlan(v: Column) -> Column:
    """An integer list as is, one integer as a one-element list, anything else NULL."""
    shape = F.schema_of_variant(v)
    as_list = F.try_variant_get(v, "$", "array<int>")
    return (F.when(shape == "BIGINT", F.array(F.try_variant_get(v, "$", "int")))
            .when((shape == "ARRAY<BIGINT>") | (shape == "ARRAY<VOID>"),
                  F.when(F.forall(as_list, lambda x: x.isNotNull()), as_list)))


def parsed(lines: DataFrame) -> DataFrame:
    """Lines with the decoded JSON struct ``j`` and the flag ``is_object``.

    The parse result passes through a ``Generate``, so predicates on it are
    not pushed below the parse and each line is parsed exactly once.
    """
    df = lines.select("*", F.inline(F.array(F.struct(
        F.from_json(F.col("line"), EVENT_SCHEMA, JSON_OPTIONS).alias("j")))))
    strict = F.try_parse_json(F.col("line"))
    # A line ending in a closing brace is never blank, so the parser always
    # returns a row for it and only the corrupt marker needs checking.
    is_object = (F.col("line").rlike(_ENDS_AS_OBJECT)
                 & F.when(F.col("j._corrupt").isNull(), ~_goes_on(F.col("line")))
                 .otherwise(F.coalesce(F.schema_of_variant(strict).startswith("OBJECT"), F.lit(False))))
    return df.withColumn("is_object", is_object)


def decoded(lines: DataFrame) -> DataFrame:
    """One typed row per line that is a JSON object (copies kept), with its raw
    ``_dns`` and ``_flow`` bodies for the companion tables."""
    return decoded_from_parsed(parsed(lines))


def decoded_from_parsed(parsed_lines: DataFrame, *keep: str) -> DataFrame:
    """The typed rows of parsed lines; ``keep`` names columns of the lines to pass through."""
    j = F.col("j")
    checked = parsed_lines.where(F.col("is_object")).withColumn("not_text", F.col("line").rlike(_NOT_TEXT))
    rows = checked.select(
        *keep, F.sha1(F.col("line")).alias("event_hash"),
        _instant(_text("timestamp")).alias("timestamp"),
        j.flow_id.alias("flow_id"), _text("in_iface").alias("in_iface"), _text("event_type").alias("event_type"),
        _vlan(j.vlan).alias("vlan"),
        _text("src_ip").alias("src_ip"), j.src_port.alias("src_port"), _text("dest_ip").alias("dest_ip"),
        j.dest_port.alias("dest_port"), j.ip_v.alias("ip_v"), _text("proto").alias("proto"),
        _text("app_proto").alias("app_proto"), _text("pkt_src").alias("pkt_src"),
        _text("alert.signature").alias("alert_signature"), j.alert.severity.alias("alert_severity"),
        _with_text("dns", ["type", "flags", "rcode"]).alias("_dns"),
        _with_text("flow", ["start", "end", "state", "reason"]).alias("_flow"))
    return rows.withColumn("event_date", utc_date(F.col("timestamp")))


def lines_with(lines: DataFrame, value: str) -> DataFrame:
    """Lines that may hold the JSON text ``value``, found without parsing them.

    JSON may spell letters as escapes, so lines with an escape stay too.
    """
    line = F.col("line")
    return lines.where(line.contains(F.lit(f'"{value}"')) | line.contains(F.lit("\\u")))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Each distinct line once. A line's decode depends on its text alone, so
    de-duplicating the raw text (a hash aggregate on one string, combined
    map-side) gives one row per event hash and skips decoding copies."""
    return lines.select("line").distinct()


def distinct_events(rows: DataFrame) -> DataFrame:
    """One row per event hash. Copies of a line decode identically, so any copy
    may stand; partial aggregation drops copies map-side before the shuffle."""
    return rows.dropDuplicates(["event_hash"])


def events_from(rows: DataFrame) -> DataFrame:
    return rows.select(*EVENT_COLUMNS)


def dns_from(rows: DataFrame) -> DataFrame:
    """DNS companion rows of decoded events: first query name and type, whole query list."""
    d = F.col("_dns")
    queries = d.queries
    no_queries = queries.isNull() | F.is_variant_null(queries)
    return rows.where((F.col("event_type") == "dns") & d.isNotNull()).select(
        "event_hash", "timestamp", "flow_id", "src_ip", "dest_ip",
        d.type.alias("dns_type"), d.tx_id.alias("tx_id"), d.id.alias("id"), d.flags.alias("flags"),
        d.rcode.alias("rcode"), d.opcode.alias("opcode"),
        F.try_variant_get(queries, "$[0].rrname", "string").alias("rrname"),
        F.try_variant_get(queries, "$[0].rrtype", "string").alias("rrtype"),
        F.when(no_queries, F.lit("[]")).otherwise(F.to_json(queries)).alias("queries"))


def dns_answers(rows: DataFrame) -> DataFrame:
    """The addresses that DNS answers gave to names: one row (timestamp, name, address) for each text ``rdata``.

    ``name`` is the queried name with A-Z in lower case. Answers of another JSON shape give no row.
    """
    answer = F.explode(F.try_variant_get(F.col("_dns.answers"), "$", "array<variant>")).alias("answer")
    data = F.try_variant_get(F.col("answer"), "$.rdata", "variant")
    return (rows.where((F.col("event_type") == "dns") & F.col("_dns").isNotNull() & F.col("timestamp").isNotNull())
            .select("timestamp", F.try_variant_get(F.col("_dns.queries"), "$[0].rrname", "string").alias("name"), answer)
            .where(F.col("name").isNotNull() & (F.schema_of_variant(data) == "STRING"))
            .select("timestamp", ascii_lower(F.col("name")).alias("name"), data.cast("string").alias("address")))


def flows_from(rows: DataFrame) -> DataFrame:
    """Flow companion rows of decoded events."""
    f = F.col("_flow")
    return rows.where((F.col("event_type") == "flow") & f.isNotNull()).select(
        "event_hash", "timestamp", "flow_id", "src_ip", "dest_ip",
        f.pkts_toserver.alias("pkts_toserver"), f.pkts_toclient.alias("pkts_toclient"),
        f.bytes_toserver.alias("bytes_toserver"), f.bytes_toclient.alias("bytes_toclient"),
        _instant(f.start).alias("start"), _instant(f["end"]).alias("end"), f.age.alias("age"),
        f.state.alias("state"), f.reason.alias("reason"), f.alerted.alias("alerted"),
        f.tx_cnt.alias("tx_cnt"), "app_proto")


def ids_events(lines: DataFrame) -> DataFrame:
    return events_from(decoded(distinct_lines(lines)))


def ids_dns(lines: DataFrame) -> DataFrame:
    return dns_from(decoded(distinct_lines(lines)))


def ids_flows(lines: DataFrame) -> DataFrame:
    return flows_from(decoded(distinct_lines(lines)))


def rejects(lines: DataFrame) -> DataFrame:
    """IDS lines that are not one JSON object: feed, file_name, line_no, line, reason."""
    return rejects_from_parsed(parsed(lines))


def rejects_from_parsed(parsed_lines: DataFrame) -> DataFrame:
    strict = F.try_parse_json(F.col("line"))
    # An object that still failed has text after its closing brace.
    reason = (F.when(F.col("line").rlike(r"^\s*$"), F.lit(BLANK))
              .when(strict.isNull() | F.schema_of_variant(strict).startswith("OBJECT"), F.lit(INVALID_JSON))
              .otherwise(F.lit(NOT_AN_OBJECT)))
    return (parsed_lines.where(~F.col("is_object"))
            .select(F.lit("ids").alias("feed"), "file_name", "line_no", "line", reason.alias("reason")))
