"""Running per-project page-view totals over hourly dumps arriving as files.

The aggregate state (one row per project) lives in the checkpoint; after
every micro-batch the complete totals table is rewritten, which is
idempotent, so a replayed batch after a restart gives the same table. The
final table equals the same aggregate computed in one batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quadrant.operators import pageviews as pv


def project_totals(records: DataFrame) -> DataFrame:
    """Valid records, total hits and latest dump hour per project (batch or stream)."""
    return pv.valid_records(records).groupBy("project_code").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.sum("num_hits").alias("total_hits"),
        F.max("dump_hour").alias("last_dump_hour"))


def start_pagecount_totals(stream: DataFrame, out: str, checkpoint: str,
                           trigger: str | None = None) -> StreamingQuery:
    """Maintain ``out`` as the running totals of dump lines in ``stream``."""
    totals = project_totals(pv.parse_pagecount_lines(stream))

    def write_totals(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    writer = (totals.writeStream.outputMode("complete").foreachBatch(write_totals)
              .option("checkpointLocation", checkpoint))
    if trigger is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()
