"""Silence and activity over time: gaps in a feed, and hits grouped until a pause.

Both questions compare neighbouring times of one key. Times that fall in the same
cell of ``length`` are never further apart than ``length``, so only the first and
last time of each cell matter. A key therefore has at most one row per cell,
however many records it has, and no busy key fills a task.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netlens.operators.scope import as_utc


def cell(ts: Column, length: timedelta) -> Column:
    """The number of the time cell of ``length`` that ``ts`` falls in."""
    micros = int(length.total_seconds() * 1_000_000)
    value = F.unix_micros(ts)
    return ((value - F.pmod(value, F.lit(micros))) / F.lit(micros)).cast("bigint")


def silent_stretches(times: DataFrame, keys: list[str], now: datetime, longest: timedelta) -> DataFrame:
    """Stretches longer than ``longest`` without a time, per key: gap_start, gap_end, seconds, ongoing.

    ``times`` has the keys and ``timestamp``. NULL times and times after ``now`` are
    ignored. A key that is silent up to ``now`` has an ongoing gap that ends there.
    """
    until = F.lit(as_utc(now)).cast("timestamp")
    bounds = (times.where(F.col("timestamp") <= until)
              .groupBy(*keys, cell(F.col("timestamp"), longest).alias("cell"))
              .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last")))
    following = F.lead("first").over(Window.partitionBy(*keys).orderBy("cell"))
    gaps = bounds.select(*keys, F.col("last").alias("gap_start"), following.alias("following")).select(
        *keys, "gap_start", F.coalesce("following", until).alias("gap_end"), F.col("following").isNull().alias("ongoing"))
    micros = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    return (gaps.where(micros > int(longest.total_seconds() * 1_000_000))
            .select(*keys, "gap_start", "gap_end", (micros / F.lit(1_000_000.0)).alias("seconds"), "ongoing"))


def with_start(bounds: DataFrame, keys: list[str], pause: timedelta) -> DataFrame:
    """``bounds`` (keys, cell, first, last) with ``started``, the first time of the stretch a cell belongs to.

    A stretch ends where the next time comes more than ``pause`` later. Cells must be ``pause`` long.
    """
    order = Window.partitionBy(*keys).orderBy("cell")
    waited = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order))
    opens = waited.isNull() | (waited > int(pause.total_seconds() * 1_000_000))
    return (bounds.withColumn("opened", F.when(opens, F.col("first")))
            .withColumn("started", F.max("opened").over(order)).drop("opened"))
