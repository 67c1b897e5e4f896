"""Ranking helpers shared by the reports.

``top`` is ``ORDER BY measures DESC, keys ASC NULLS LAST LIMIT k``; Spark plans
it as a per-partition top-k followed by one small merge, so it never sorts
the full input. Ties are always broken on the group keys, which makes every
ranked report deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ordered(df: DataFrame, desc: Sequence[str], asc: Sequence[str] = ()) -> DataFrame:
    cols = [F.col(c).desc_nulls_last() for c in desc] + [F.col(c).asc_nulls_last() for c in asc]
    return df.orderBy(*cols)


def top(df: DataFrame, k: int | None, desc: Sequence[str], asc: Sequence[str] = ()) -> DataFrame:
    """The k first rows by ``desc`` measures, ties by ``asc`` keys; all rows when k is None."""
    out = ordered(df, desc, asc)
    return out if k is None else out.limit(k)


def counted(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Row count per key (map-side partial counts, so hot keys stay cheap)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def with_totals(ranked: DataFrame, totals: DataFrame) -> DataFrame:
    """Repeat a one-row totals frame on every ranked row, as one scalar subquery."""
    packed = totals.select(F.struct(*totals.columns).alias("t")).scalar()
    return ranked.select("*", *[packed.getField(c).alias(c) for c in totals.columns])
