"""Queries that run a streaming job over a table replayed as a file stream
and return the job's final output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrant.session import scratch_path
from quadrant.sources import read_table_stream
from quadrant.sources.tables import table_path
from quadrant.streaming import pagecounts as pcs
from quadrant.streaming import statuses as sts

INGEST_COLUMNS = ["status_id", "created_at", "received_at", "user_id", "lang", "text", "is_retweet",
                  "original_id", "original_text", "retweet_count", "is_broken_retweet"]


#: Bytes of a replayed table for each part of its stream's state.
STATE_PART_BYTES = 8 << 20


def _stream_session(spark: SparkSession, folder: str) -> SparkSession:
    """A session for replays of the statuses in ``folder``. A stream's state is cut
    into as many parts as its session has shuffle partitions, for good. Each costs
    time in every batch, so there are only as many as the table needs. The state
    lies on disk, since a large replay's doesn't fit in memory."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(folder, "statuses"))
    size = path.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(path).getLength()
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", str(max(8, size // STATE_PART_BYTES)))
    session.conf.set("spark.sql.streaming.stateStore.providerClass",
                     "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    return session


def _ingested(spark: SparkSession, folder: str) -> str:
    """Ingest the status stream into a fresh folder."""
    out = scratch_path(spark, "status-ingest")
    statuses = read_table_stream(_stream_session(spark, folder), folder, "statuses")
    sts.start_status_ingest(statuses, out, f"{out}/_checkpoint").awaitTermination()
    return out


def status_ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the status stream into a fresh table and return that table."""
    return sts.read_ingested(spark, _ingested(spark, folder)).select(*INGEST_COLUMNS)


STATUS_INGEST_STREAM_SQL = """
SELECT status_id, created_at, received_at, user_id, lang, text, is_retweet,
       retweeted_status.id AS original_id, retweeted_status.text AS original_text,
       retweeted_status.retweet_count AS retweet_count,
       is_retweet AND retweeted_status IS NULL AS is_broken_retweet
FROM statuses QUALIFY row_number() OVER (PARTITION BY status_id ORDER BY received_at) = 1
"""


def pagecount_stream_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Run the running-totals job over the dump lines and return its table."""
    out = scratch_path(spark, "pagecount-totals")
    query = pcs.start_pagecount_totals(read_table_stream(spark, folder, "pagecount_lines"),
                                       f"{out}/totals", f"{out}/_checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{out}/totals").select(
        "project_code", "n_records", "total_hits", "last_dump_hour")


PAGECOUNT_STREAM_TOTALS_SQL = """
WITH parts AS (
  SELECT dump_hour, string_split(line, ' ') AS f FROM pagecount_lines
), r AS (
  SELECT dump_hour, f[1] AS project_code, f[2] AS page_title,
         CASE WHEN regexp_full_match(f[3], '[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS num_hits,
         CASE WHEN regexp_full_match(f[4], '[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS page_size,
         len(f) AS n_fields
  FROM parts
)
SELECT project_code, CAST(count(*) AS BIGINT) AS n_records, CAST(sum(num_hits) AS BIGINT) AS total_hits,
       max(dump_hour) AS last_dump_hour
FROM r WHERE n_fields = 4 AND length(project_code) > 0 AND length(page_title) > 0
         AND num_hits IS NOT NULL AND page_size IS NOT NULL
GROUP BY project_code
"""


def status_text_preview(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Replay the stream and return the first ``n`` texts of each second of arrival."""
    out = scratch_path(spark, "text-preview")
    query = sts.start_text_preview(read_table_stream(spark, folder, "statuses"), f"{out}/preview",
                                   f"{out}/_checkpoint", n, trigger=None, by_second=True)
    query.awaitTermination()
    return spark.read.parquet(f"{out}/preview").select(
        "batch", F.col("position").cast("int"), "status_id", "received_at", "text")


def _trending(spark: SparkSession, folder: str, score: str) -> DataFrame:
    """Replay the status stream through the ingest job and the leaderboard job,
    tell the latter that the stream has ended, and return all it published."""
    ingested, out, session = _ingested(spark, folder), scratch_path(spark, "trending"), _stream_session(spark, folder)
    # All of a replay is read in one batch, so the end can be marked from the start.
    sts.end_stream(session, f"{out}/marks")
    sts.start_trending(sts.read_ingested_stream(session, ingested), score, f"{out}/boards", f"{out}/_checkpoint",
                       deduplicate=False, marks=sts.read_marks(session, f"{out}/marks")).awaitTermination()
    return sts.read_leaderboards(spark, f"{out}/boards")


def trending_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per 60 s window sliding by 1 s: the five most frequent (text, counter) pairs."""
    return _trending(spark, folder, "value_counts")


def trending_counter_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Per window: the five originals whose counter rose most within it."""
    return _trending(spark, folder, "counter_spread")


def trending_retweet_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per window: the five originals retweeted most often within it."""
    return _trending(spark, folder, "retweet_counts")
