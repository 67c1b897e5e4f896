"""Shared column expressions.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation and never round-trips through Python.
Time handling never depends on the session time zone: instants are built
with an explicit zone and floored with integer arithmetic on microseconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MIB = 1048576.0
MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# Device wall-clock time as firewalls print it: yyyy/M/d H:m:s, fields may be unpadded.
_LOCAL_TIME = r"^\s*[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}\s+[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\s*$"

# The characters that count as white space around a value (Unicode white space).
WHITESPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004"
              "\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")

# Units of the readable byte size, in steps of 1024.
SIZE_UNITS = ["B", "KB", "MB", "GB", "TB", "PB", "EB"]


def as_instant(df, col: str) -> Column:
    """An instant column from ``col``; a zone-less timestamp is read as UTC wall time.

    Independent of the session zone: the zone-less value is printed and
    re-read with an explicit UTC offset.
    """
    dtype = df.schema[col].dataType.typeName()
    if dtype == "timestamp_ntz":
        return F.concat(F.col(col).cast("string"), F.lit("+00:00")).cast("timestamp")
    return F.col(col).cast("timestamp")


def strip_space(col: Column) -> Column:
    """The text without surrounding white space (only the ends are examined)."""
    return F.btrim(col, F.lit(WHITESPACE))


def ascii_lower(text: Column) -> Column:
    """The text with A-Z as a-z and every other character kept, as DNS names compare."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def floor_time(ts: Column, seconds: int) -> Column:
    """Instant floored to a multiple of ``seconds`` since the epoch (true UTC buckets)."""
    step = seconds * MICROS_PER_SECOND
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def local_time_parts(text: Column) -> Column:
    """The six numeric fields of a device time text, or NULL when malformed."""
    return F.when(text.rlike(_LOCAL_TIME),
                  F.transform(F.regexp_extract_all(text, F.lit("[0-9]+"), 0),
                              lambda p: p.cast("int")))


def instant_from_parts(parts: Column, zone: str) -> Column:
    """Instant of a wall-clock time in ``zone``; NULL for impossible dates or times.

    A time skipped by a daylight-saving change moves forward by the gap,
    a repeated time takes the earlier offset.
    """
    second = F.get(parts, 5)
    return F.when(second < 60, F.try_make_timestamp(
        F.get(parts, 0), F.get(parts, 1), F.get(parts, 2),
        F.get(parts, 3), F.get(parts, 4), second.cast("decimal(8,6)"), F.lit(zone)))


def iso_local_with_offset(parts: Column, instant: Column) -> Column:
    """``yyyy-MM-dd'T'HH:mm:ss±HH:MM`` of the wall clock and its UTC offset at ``instant``."""
    as_utc = F.try_make_timestamp(F.get(parts, 0), F.get(parts, 1), F.get(parts, 2),
                                  F.get(parts, 3), F.get(parts, 4),
                                  F.get(parts, 5).cast("decimal(8,6)"), F.lit("UTC"))
    offset = F.unix_seconds(as_utc) - F.unix_seconds(instant)
    magnitude = F.abs(offset)
    return F.format_string(
        "%04d-%02d-%02dT%02d:%02d:%02d%s%02d:%02d",
        F.get(parts, 0), F.get(parts, 1), F.get(parts, 2),
        F.get(parts, 3), F.get(parts, 4), F.get(parts, 5),
        F.when(offset < 0, F.lit("-")).otherwise(F.lit("+")),
        (magnitude / 3600).cast("int"), ((magnitude % 3600) / 60).cast("int"))


def lenient_int(text: Column, dtype: str = "bigint") -> Column:
    """Decimal integer text (surrounding white space allowed) as ``dtype``; 0 when empty or invalid."""
    digits = F.regexp_extract(text, r"^\s*([+-]?[0-9]+)\s*$", 1)
    return F.coalesce(digits.try_cast(dtype), F.lit(0).cast(dtype))


def sha1_of_parts(*parts: Column) -> Column:
    """Lower-case hex SHA-1 of the parts joined by '|'; parts must be non-NULL."""
    return F.sha1(F.concat_ws("|", *[p.cast("string") for p in parts]))


def mib(col: Column) -> Column:
    return col / F.lit(MIB)


def readable_size(col: Column) -> Column:
    """Byte count as text in steps of 1024 with one decimal, e.g. '1.2 KB' for 1280.

    The decimal is rounded half to even on the binary value; NULL reads as 0.
    """
    return _size_ladder(F.coalesce(col.cast("double"), F.lit(0.0)))


def _size_ladder(value: Column) -> Column:
    """Pick the first unit whose scaled magnitude is below 1024, EB otherwise."""
    branches = None
    for power, unit in enumerate(SIZE_UNITS[:-1]):
        scaled = value / F.lit(float(1024 ** power))
        text = F.format_string(f"%.1f {unit}", F.bround(scaled, 1))
        cond = F.abs(scaled) < 1024
        branches = F.when(cond, text) if branches is None else branches.when(cond, text)
    last = value / F.lit(float(1024 ** (len(SIZE_UNITS) - 1)))
    return branches.otherwise(F.format_string(f"%.1f {SIZE_UNITS[-1]}", F.bround(last, 1)))


def blocked_action(action: Column) -> Column:
    """A firewall action counts as blocked unless it is 'allow' or 'alert' ('' is blocked, NULL is not)."""
    return ~action.isin("allow", "alert")
