"""Default parameters of the packaged report jobs.

The jobs under ``netlens.plans`` read a folder of landed tables and report
on a fixed instant, so that a run is reproducible and never reads the
clock. The defaults describe the archive week the jobs ship configured for;
every job takes keyword arguments to report on another instant, window,
host or search text.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

# Firewall reports: the instant "now" of the trailing windows (end of the archive week).
REPORT_NOW = datetime(2024, 3, 11, tzinfo=timezone.utc)
# Length of the trailing report window.
REPORT_WINDOW = timedelta(hours=24)
# Focus host of the per-host firewall and IDS drill-downs.
FOCUS_HOST = "10.250.0.25"
# URL search text of the URL report.
URL_SEARCH = ".example/"
# Protocol selection of the IDS protocol filter and of the DNS source scope.
PROTOCOL_SELECTION = ("dns", "tls", "(none)")
SOURCE_PROTOCOLS = ("tls", "quic")
# Windows for which the IDS headline counts are shown together.
KPI_WINDOWS = ("1m", "5m", "15m", "1h", "24h", "7d", "all")
# Windows for which the firewall's headline indicators are shown together.
FIREWALL_WINDOWS = ("15m", "1h", "6h", "24h", "7d", "all")
# A source that sends nothing for longer than this is silent.
LONGEST_SILENCE = timedelta(minutes=15)
# IDS window used when anchoring at the newest event.
IDS_LATEST_WINDOW = timedelta(minutes=15)
# First and last event date rebuilt by the partition backfill job.
REBUILD_FIRST_DAY = datetime(2024, 3, 6).date()
REBUILD_LAST_DAY = datetime(2024, 3, 8).date()
