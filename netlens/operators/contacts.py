"""Who contacts whom, and how regularly."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netlens.functions.columns import utc_date

CONNECTION = ["src_ip", "dest_ip", "dest_port"]


def beacon_candidates(traffic: DataFrame, least: int = 4) -> DataFrame:
    """How regularly each source contacts each destination and port, for those with ``least`` contact times or more.

    ``interval_s`` is the mean of the seconds between neighbouring contact times and
    ``jitter`` their standard deviation relative to it: 0 is a perfect timer. Rows that
    share a time are one contact.

    Intervals are measured inside each UTC day and between the days' first and last
    contacts, so a task never sorts more than one day of a connection, and their sums are
    whole numbers, so regular contacts have a jitter of exactly 0.
    """
    times = (traffic.groupBy(*CONNECTION, "timestamp").agg(F.sum(F.col("bytes_sent") + F.col("bytes_recv")).alias("bytes"))
             .withColumn("day", utc_date(F.col("timestamp"))).withColumn("micros", F.unix_micros("timestamp")))

    def squared(micros):
        return (micros * micros).cast("decimal(38,0)")

    def wait(at, before):
        return (at - before).cast("decimal(19,0)")

    in_day = Window.partitionBy(*CONNECTION, "day").orderBy("micros")
    days = (times.withColumn("wait", wait(F.col("micros"), F.lag("micros").over(in_day))).groupBy(*CONNECTION, "day")
            .agg(F.count("*").alias("contacts"), F.min("micros").alias("first"), F.max("micros").alias("last"),
                 F.sum("bytes").alias("bytes"), F.sum(squared(F.col("wait"))).alias("squares")))
    over_days = Window.partitionBy(*CONNECTION).orderBy("day")
    total = (days.withColumn("wait", wait(F.col("first"), F.lag("last").over(over_days))).groupBy(*CONNECTION)
             .agg(F.sum("contacts").alias("contacts"), F.min("first").alias("first"), F.max("last").alias("last"),
                  F.sum("bytes").alias("bytes"),
                  (F.coalesce(F.sum("squares"), F.lit(0)) + F.coalesce(F.sum(squared(F.col("wait"))), F.lit(0))).alias("squares"))
             .where(F.col("contacts") >= least))
    span, waits = F.col("last") - F.col("first"), F.col("contacts") - 1
    # Times the squared number of intervals, the variance is a whole number.
    variance = waits * F.col("squares") - squared(span.cast("decimal(19,0)"))
    return total.select(
        *CONNECTION, "contacts", (span / waits / F.lit(1_000_000.0)).alias("interval_s"),
        (F.sqrt(variance.cast("double")) / span).alias("jitter"), F.timestamp_micros("first").alias("first_seen"),
        F.timestamp_micros("last").alias("last_seen"), "bytes")
