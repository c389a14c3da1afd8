"""Approximate aggregates with bounded memory."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def approx_distinct(column: str, log_registers: int = 14) -> Column:
    """About how many distinct values a group has. The default's error is under
    1% as a rule, and small counts are exact."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, F.lit(log_registers))).cast("double")
