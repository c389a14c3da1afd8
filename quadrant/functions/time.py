"""Time bucketing on epoch microseconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_to_seconds(ts: Column, seconds: int) -> Column:
    """Start of the ``seconds``-long UTC bucket holding ``ts`` (epoch aligned)."""
    micros = F.unix_micros(ts)
    step = seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def minute_start(ts: Column) -> Column:
    return floor_to_seconds(ts, 60)
