"""Time bucketing on UTC instants, with exact integer arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Length of each candle grain in seconds.
GRAIN_SECONDS = {
    "10s": 10,
    "1m": 60,
    "5m": 300,
    "1h": 3600,
    "4h": 14400,
    "1d": 86400,
}

SNAPSHOT_SECONDS = 10


def grain_step(grain: str) -> int:
    """Seconds per slot of a grain such as ``5m`` or ``1d``."""
    if grain not in GRAIN_SECONDS:
        raise ValueError(f"unknown grain {grain!r}; expected one of {sorted(GRAIN_SECONDS)}")
    return GRAIN_SECONDS[grain]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_time(ts, seconds: int, offset_seconds: int = 0) -> Column:
    """Start of the epoch-aligned half-open slot of ``seconds`` holding ``ts``.

    ``offset_seconds`` shifts the slot boundaries (15 h gives Korean days).
    Integer microseconds keep the boundary exact.
    """
    step = seconds * 1_000_000
    us = F.unix_micros(_col(ts)) - F.lit(offset_seconds * 1_000_000)
    return F.timestamp_micros(us - F.pmod(us, F.lit(step)) + F.lit(offset_seconds * 1_000_000))


def poll_bucket(fetched_at) -> Column:
    """Bucket a poll reports on: its fetch time floored to 10 s, minus 10 s.

    A price polled just after a bucket closes serves as that bucket's close.
    """
    return floor_time(fetched_at, SNAPSHOT_SECONDS) - F.expr("INTERVAL 10 SECONDS")


def epoch_ms_to_ts(ms) -> Column:
    """Epoch milliseconds to a timestamp."""
    return F.timestamp_millis(_col(ms))


def epoch_seconds(ts) -> Column:
    """Whole epoch seconds of a timestamp, for range frames."""
    return F.unix_seconds(_col(ts))
