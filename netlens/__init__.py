"""netlens: network-security log analytics on Spark.

Raw intrusion-detection JSON events, firewall syslog and device health samples
become typed, de-duplicated, date-partitioned tables, in batch or with
Structured Streaming; analyst reports are composable DataFrame operations on
those tables.

Layout:
  sources/    reading landed logs and stored tables, idempotent sinks
  functions/  shared column expressions (hashing, time parsing, formatting)
  operators/  decode jobs, scope filters, report building blocks, health math
  plans/      end-to-end jobs: ingest, reports, audits, overview pages
  streaming/  continuous ingest and incremental timelines
"""

__version__ = "0.1.0"


def _ship_with_functions() -> None:
    """Serialise this package's Python functions by value.

    Spark runs the library's one Python function, the per-device state
    function of the streaming counter rates, in worker processes; shipping it
    by value means workers need not have the package installed.
    """
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    import sys
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_functions()
