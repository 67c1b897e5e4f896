"""Report scope: time windows, protocol and host filters.

Every predicate is a plain Column so Catalyst can push it into the scan.
On stored tables the time window also bounds ``event_date``, which prunes
date partitions (a predicate on ``timestamp`` alone does not).
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NO_PROTOCOL = "(none)"

# Window lengths offered by the analyst pages.
WINDOWS = {
    "1m": timedelta(minutes=1), "5m": timedelta(minutes=5), "15m": timedelta(minutes=15),
    "1h": timedelta(hours=1), "6h": timedelta(hours=6), "24h": timedelta(hours=24),
    "7d": timedelta(days=7), "all": None,
}

# Application protocols of the "web" preset.
WEB_PROTOCOLS = ("http", "tls", "quic")
# Named protocol presets of the IDS scope.
PRESETS = ("all", "no_dns", "alerts_only", "web")

# The unknown-ethertype rule that alert reports suppress by default.
ETHERTYPE_UNKNOWN = "ENGINE Ethertype unknown"


def as_utc(instant: datetime) -> datetime:
    return instant if instant.tzinfo else instant.replace(tzinfo=timezone.utc)


def _ts_literal(instant) -> Column:
    if isinstance(instant, Column):
        return instant
    return F.lit(as_utc(instant)).cast("timestamp")


def window_start(length: timedelta | None, now) -> Column | None:
    """``now - length`` as a Column (``now`` may be a literal instant or a Column)."""
    if length is None or now is None:
        return None
    if isinstance(now, Column):
        micros = int(length.total_seconds() * 1_000_000)
        return F.timestamp_micros(F.unix_micros(now) - F.lit(micros))
    return _ts_literal(as_utc(now) - length)


def trailing_window(length: timedelta | None, now, ts: str = "timestamp",
                    date_col: str | None = None) -> Column:
    """``ts >= now - length`` with no upper bound; all rows when length or now is None."""
    start = window_start(length, now)
    if start is None:
        return F.lit(True)
    pred = F.col(ts) >= start
    if date_col and not isinstance(now, Column):
        first_day = (as_utc(now) - length).date()
        pred = pred & (F.col(date_col) >= F.lit(first_day))
    return pred


def previous_window(length: timedelta, now, ts: str = "timestamp") -> Column:
    """The half-open window ``[now - 2*length, now - length)``."""
    end = window_start(length, now)
    start = window_start(length * 2, now)
    return (F.col(ts) >= start) & (F.col(ts) < end)


def protocol_label(col: str = "app_proto") -> Column:
    """The application protocol with NULL read as '(none)'."""
    return F.coalesce(F.col(col), F.lit(NO_PROTOCOL))


def preset_protocols(preset: str, catalog: Iterable[str]) -> list[str]:
    """The protocols a named preset selects among the observed ``catalog``.

    'all' selects the whole catalog (no filter); 'no_dns' all but dns;
    'alerts_only' a protocol literally named 'alert' if one was observed,
    else the whole catalog; 'web' the observed web protocols.
    """
    observed = list(catalog)
    if preset == "all":
        return observed
    if preset == "no_dns":
        return [p for p in observed if p != "dns"]
    if preset == "alerts_only":
        return [p for p in observed if p == "alert"] or observed
    if preset == "web":
        return [p for p in observed if p in WEB_PROTOCOLS]
    raise ValueError(f"unknown preset {preset!r}; one of {PRESETS}")


def filter_protocols(df: DataFrame, selected: Iterable[str] | None, col: str = "app_proto") -> DataFrame:
    """Rows whose protocol (NULL read as '(none)') is selected; None means no filter, empty means no rows."""
    if selected is None:
        return df
    chosen = sorted(set(selected))
    if not chosen:
        return df.where(F.lit(False))
    return df.where(protocol_label(col).isin(chosen))


def filter_substring(df: DataFrame, col: str, text: str | None) -> DataFrame:
    """Literal, case-sensitive substring match; blank text means no filter."""
    term = (text or "").strip()
    if not term:
        return df
    return df.where(F.col(col).contains(F.lit(term)))


def host_predicate(ip: str) -> Column:
    """Rows where the address is the source or the destination, each row once."""
    return (F.col("src_ip") == F.lit(ip)) | (F.col("dest_ip") == F.lit(ip))


def non_flow() -> Column:
    """IDS events other than flow records (event type known)."""
    return F.col("event_type").isNotNull() & (F.col("event_type") != "flow")


def alert_predicate(suppress: Iterable[str] = (ETHERTYPE_UNKNOWN,)) -> Column:
    """Alert events; with suppression, signatures in the list and NULL signatures drop out."""
    pred = F.col("event_type") == "alert"
    blocked = list(suppress)
    if blocked:
        pred = pred & F.col("alert_signature").isNotNull() & ~F.col("alert_signature").isin(blocked)
    return pred


def url_hit() -> Column:
    """Threat-log rows that are URL-filter hits (the URL is in ``threat_name``)."""
    return F.col("threat_type") == "url"


def scope_sources(df: DataFrame, events: DataFrame, selected: Iterable[str]) -> DataFrame:
    """Rows whose ``src_ip`` sent any event (flows included) with a selected protocol.

    ``events`` is already restricted to the window. The source set is
    de-duplicated map-side before it is shuffled; Spark broadcasts it when its
    measured size is under the broadcast threshold and otherwise runs a shuffled
    semi-join, whose hot source keys adaptive execution splits.
    """
    chosen = sorted(set(selected))
    sources = (events.where(F.col("src_ip").isNotNull() & protocol_label().isin(chosen))
               .select("src_ip").distinct())
    return df.join(sources, "src_ip", "left_semi")
