"""Ranking, numbering and first-of-group helpers.

``top_k`` relies on Spark's window group limit: a ``row_number() <= k`` filter
is planned as a partial per-partition limit before the shuffle, so even a group
holding a third of all rows sends at most ``k`` rows per task across the
network.

``number_in_order`` gives rows consecutive positions in a sort order, per group,
without funnelling a group through one task: range partitioning splits even a
single huge group over many tasks, and a small per-partition table of counts
supplies each partition's offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadrant.session import cut_lineage

ColumnLike = str | Column


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def top_k(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[ColumnLike],
          k: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each partition in ``order_by`` order.

    ``rank_col`` numbers them from 1. ``order_by`` must make the order total
    (add tie-breaking keys), or the kept rows are not repeatable.
    """
    order = [_col(c) for c in order_by]
    window = Window.partitionBy(*partition_by).orderBy(*order) if partition_by \
        else Window.orderBy(*order)
    return (
        df.withColumn(rank_col, F.row_number().over(window))
        .where(F.col(rank_col) <= k)
    )


def global_top_k(df: DataFrame, order_by: Sequence[ColumnLike], k: int,
                 rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of the whole table, numbered from 1.

    ``orderBy().limit()`` runs as a per-task top-k followed by a merge of at
    most ``k`` rows per task; only those ``k`` rows are then numbered.
    """
    order = [_col(c) for c in order_by]
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def preview(df: DataFrame, n: int = 10, order_by: Sequence[ColumnLike] | None = None) -> DataFrame:
    """The first ``n`` rows: in no promised order (as ``limit`` gives them),
    or, with ``order_by``, the first ``n`` in that order."""
    if order_by:
        return df.orderBy(*[_col(c) for c in order_by]).limit(n)
    return df.limit(n)


def first_by(df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnLike]) -> DataFrame:
    """One row per ``keys``: the first in ``order_by`` order (any, if tied)."""
    return top_k(df, keys, order_by, 1, rank_col="_first_rank").drop("_first_rank")


def number_in_order(df: DataFrame, order_by: Sequence[str], group_by: Sequence[str] = (),
                    name: str = "position", start: int = 0) -> DataFrame:
    """Add ``name``: the row's position within its group in ``order_by`` order.

    Positions run from ``start`` without gaps. ``group_by + order_by`` must be a
    unique key. The sorted rows are written once as a table so that the ids assigned
    while numbering cannot change if a task is re-run.
    """
    keys = [*group_by, *order_by]
    ranged = (
        df.repartitionByRange(*keys).sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    ranged = cut_lineage(ranged)
    per_part = ranged.groupBy("_pid", *group_by).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    earlier = (Window.partitionBy(*group_by) if group_by else Window).orderBy("_pid") \
        .rowsBetween(Window.unboundedPreceding, -1)
    per_part = per_part.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    return (
        ranged.join(per_part.drop("_n"), ["_pid", *group_by])
        .withColumn(name, (F.col("_offset") + F.col("_mid") - F.col("_first") + F.lit(start)).cast("long"))
        .drop("_pid", "_mid", "_first", "_offset")
    )
