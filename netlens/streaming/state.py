"""Stateful counter rates on a stream of polls.

The state of each device is its last poll time and octet counters, kept in
the checkpointed state store, so a restart resumes where it stopped. Each
input row is one whole poll (a wide row), so a poll is never split across
micro-batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

OUTPUT_SCHEMA = "device STRING, ts TIMESTAMP, throughput_in BIGINT, throughput_out BIGINT"
STATE_SCHEMA = "last_ts TIMESTAMP, last_in BIGINT, last_out BIGINT"


def _rate(cur, prev, interval: int):
    if cur is None or prev is None or pd.isna(cur) or pd.isna(prev):
        return None
    return max(0, (int(cur) - int(prev)) * 8 // interval)


def rates_with_state(interval: int):
    """The per-device state function for ``applyInPandasWithState``."""
    def update(key, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        polls = pd.concat(list(frames)).sort_values("ts")
        if state.exists:
            last_ts, prev_in, prev_out = state.get
        else:
            last_ts, prev_in, prev_out = None, None, None
        out = []
        for row in polls.itertuples(index=False):
            if last_ts is not None and row.ts <= last_ts:
                continue
            cur_in = None if pd.isna(row.in_octets) else int(row.in_octets)
            cur_out = None if pd.isna(row.out_octets) else int(row.out_octets)
            out.append((key[0], row.ts, _rate(cur_in, prev_in, interval), _rate(cur_out, prev_out, interval)))
            last_ts, prev_in, prev_out = row.ts, cur_in, cur_out
        if last_ts is not None:
            state.update((last_ts, prev_in, prev_out))
        yield pd.DataFrame(out, columns=["device", "ts", "throughput_in", "throughput_out"]).astype(
            {"throughput_in": "Int64", "throughput_out": "Int64"})
    return update


def stream_counter_rates(polls: DataFrame, interval: int = 300) -> DataFrame:
    """Bits per second from a stream of polls ``(device, ts, in_octets, out_octets)``.

    A poll no newer than the device's last one is skipped; a missing reading
    gives NULL and clears the previous counter, as in the batch job.
    """
    return (polls.groupBy("device").applyInPandasWithState(
        rates_with_state(interval), OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout))
