"""Keys that hold a large share of a total, found in one pass and bounded memory."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrant.session import IntermediateTables


def heavy_hitters(rows: DataFrame, keys: list[str], weight: str, share: float, name: str) -> DataFrame:
    """``keys`` with at least ``share`` of all ``weight``, and their estimate ``name``.

    Each task keeps ``2 / share`` counters. When it has more keys, it takes the
    weight of the largest key left out off every counter, and notes how much.
    What all tasks took off is less than half the share of the total. Estimates
    add it again, so they lie between a key's true weight and half a share
    above. Every key with the share is returned, and none with less than half of
    it. Weights are whole numbers of 0 or more; a null key counts as a key.
    """
    counters = math.ceil(2 / share)
    rows = rows.select(*keys, F.col(weight).cast("long").alias("kept"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema) + ", taken_off long, total long"

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top, taken_off, total = None, 0, 0
        for batch in batches:
            new = pa.Table.from_batches([batch])
            total += pc.sum(new["kept"]).as_py() or 0
            merged = new if top is None else pa.concat_tables([top, new], promote_options="default")
            top = merged.group_by(keys).aggregate([("kept", "sum")])
            top = top.select([*keys, "kept_sum"]).rename_columns([*keys, "kept"])
            if top.num_rows > counters:
                weights = top["kept"].to_numpy()
                left_out = int(np.partition(weights, -counters - 1)[-counters - 1])
                taken_off += left_out
                top = top.filter(pa.array(weights > left_out))
                top = top.set_column(len(keys), "kept", pc.subtract(top["kept"], left_out))
        if top is not None:
            sums = pa.table([pa.nulls(1, field.type) for field in top.schema], names=top.column_names)
            for table, numbers in ((top, (None, None)), (sums, (taken_off, total))):
                for column, number in zip(("taken_off", "total"), numbers):
                    table = table.append_column(column, pa.array([number] * table.num_rows, pa.int64()))
                yield from table.to_batches()

    with IntermediateTables(rows.sparkSession) as tables:
        parts = tables.cut(rows.mapInArrow(summarise, schema))
        taken_off, total = parts.agg(F.sum("taken_off"), F.sum("total")).first()
        estimates = parts.where("kept IS NOT NULL").groupBy(*keys).agg(
            (F.sum("kept") + F.lit(taken_off or 0)).cast("long").alias(name))
        return tables.keep(estimates.where(F.col(name) >= share * (total or 0)))
