"""Status-stream queries over the ``statuses`` table (batch forms).

The leaderboards here compute, in one batch, what the streaming jobs in
``quadrant.streaming.statuses`` publish window by window; the tests check
that both agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quadrant.operators import statuses as st
from quadrant.sources import read_table


def _statuses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "statuses")


def _unique(spark: SparkSession, folder: str) -> DataFrame:
    return st.first_deliveries(_statuses(spark, folder))


def _retweets(spark: SparkSession, folder: str) -> DataFrame:
    return st.retweets(_unique(spark, folder))


# DuckDB: first deliveries and retweets, shared by the statements below.
STATUSES_BASE_SQL = """
WITH u AS (
  SELECT * FROM statuses QUALIFY row_number() OVER (PARTITION BY status_id ORDER BY received_at) = 1
), rt AS (
  SELECT status_id, created_at, user_id, retweeted_status.id AS original_id,
         retweeted_status.text AS original_text, retweeted_status.retweet_count AS retweet_count,
         retweeted_status.user_id AS original_author
  FROM u WHERE is_retweet AND retweeted_status IS NOT NULL
)
"""


def _leaderboard_sql(score: str) -> str:
    keys = "original_text, retweet_count" if score == "value_counts" else "original_text"
    if score == "retweet_counts":
        cond = "original_text IS NOT NULL"
    else:
        cond = "original_text IS NOT NULL AND retweet_count IS NOT NULL"
    agg = "max(retweet_count) - min(retweet_count)" if score == "counter_spread" else "count(*)"
    order = "score DESC, original_text COLLATE \"binary\""
    if score == "value_counts":
        order += ", retweet_count"
    return STATUSES_BASE_SQL + f"""
, w AS (
  SELECT make_timestamp((epoch_us(created_at) // 1000000 - i) * 1000000) AS window_start, {keys},
         retweet_count AS rc
  FROM rt, range(0, 60) r(i) WHERE {cond}
), s AS (
  SELECT window_start, {keys.replace('retweet_count', 'rc AS retweet_count')},
         CAST({agg.replace('retweet_count', 'rc')} AS BIGINT) AS score
  FROM w GROUP BY ALL
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_start ORDER BY {order}) AS INTEGER) AS rank FROM s
)
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, rank, {keys}, score
FROM ranked WHERE rank <= 5
"""


def trending_value_counts(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Per 60 s window sliding by 1 s: the ``k`` most frequent (text, counter) pairs."""
    return st.leaderboard(st.window_scores(_retweets(spark, folder), "value_counts"), "value_counts", k)


def trending_counter_spread(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Per window: the ``k`` originals whose counter rose most within it."""
    return st.leaderboard(st.window_scores(_retweets(spark, folder), "counter_spread"), "counter_spread", k)


def trending_retweet_counts(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Per window: the ``k`` originals retweeted most often within it."""
    return st.leaderboard(st.window_scores(_retweets(spark, folder), "retweet_counts"), "retweet_counts", k)


TRENDING_VALUE_COUNTS_SQL = _leaderboard_sql("value_counts")
TRENDING_COUNTER_SPREAD_SQL = _leaderboard_sql("counter_spread")
TRENDING_RETWEET_COUNTS_SQL = _leaderboard_sql("retweet_counts")


def status_texts(spark: SparkSession, folder: str) -> DataFrame:
    return st.status_texts(_statuses(spark, folder))


STATUS_TEXTS_SQL = STATUSES_BASE_SQL + "SELECT status_id, text FROM u"


def retweet_originals(spark: SparkSession, folder: str) -> DataFrame:
    return _retweets(spark, folder).select(
        "status_id", "created_at", "original_id", "original_text", "retweet_count")


RETWEET_ORIGINALS_SQL = STATUSES_BASE_SQL + """
SELECT status_id, created_at, original_id, original_text, retweet_count FROM rt
"""


def sliding_window_assignment(spark: SparkSession, folder: str) -> DataFrame:
    return st.assign_sliding_windows(_retweets(spark, folder))


SLIDING_WINDOW_ASSIGNMENT_SQL = STATUSES_BASE_SQL + """
SELECT status_id, make_timestamp((epoch_us(created_at) // 1000000 - i) * 1000000) AS window_start,
       make_timestamp((epoch_us(created_at) // 1000000 - i + 60) * 1000000) AS window_end
FROM rt, range(0, 60) r(i)
"""


def minute_volume(spark: SparkSession, folder: str) -> DataFrame:
    return st.minute_volume(_unique(spark, folder))


MINUTE_VOLUME_SQL = STATUSES_BASE_SQL + """
SELECT make_timestamp(epoch_us(created_at) // 60000000 * 60000000) AS minute_start,
       CAST(count(*) AS BIGINT) AS n_statuses,
       CAST(count(*) FILTER (WHERE is_retweet) AS BIGINT) AS n_retweets,
       CAST(count(DISTINCT user_id) AS BIGINT) AS n_users
FROM u GROUP BY 1
"""


def trending_hashtags(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return st.trending_hashtags(_unique(spark, folder), 300, k)


TRENDING_HASHTAGS_SQL = STATUSES_BASE_SQL + """
, tags AS (
  SELECT DISTINCT status_id, make_timestamp(epoch_us(created_at) // 300000000 * 300000000) AS window_start,
         lower(unnest(hashtags)) AS tag
  FROM u
), c AS (
  SELECT window_start, tag, CAST(count(*) AS BIGINT) AS n_statuses FROM tags
  WHERE tag IS NOT NULL AND length(tag) > 0 GROUP BY ALL
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_start
         ORDER BY n_statuses DESC, tag COLLATE "binary") AS INTEGER) AS rank FROM c
)
SELECT window_start, rank, tag, n_statuses FROM ranked WHERE rank <= 10
"""


def retweet_bursts(spark: SparkSession, folder: str) -> DataFrame:
    return st.retweet_bursts(_retweets(spark, folder), 300)


RETWEET_BURSTS_SQL = STATUSES_BASE_SQL + """
, o AS (
  SELECT original_id, created_at, retweet_count,
         CASE WHEN created_at - lag(created_at) OVER (PARTITION BY original_id ORDER BY created_at)
                   <= INTERVAL 5 MINUTE THEN 0 ELSE 1 END AS new_burst
  FROM rt
), b AS (
  SELECT *, sum(new_burst) OVER (PARTITION BY original_id ORDER BY created_at
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS burst
  FROM o
)
SELECT original_id, min(created_at) AS burst_start, max(created_at) + INTERVAL 5 MINUTE AS burst_end,
       CAST(count(*) AS BIGINT) AS n_retweets, max(retweet_count) AS max_retweet_count
FROM b GROUP BY original_id, burst
"""


def late_arrivals(spark: SparkSession, folder: str, limit_s: int = 60) -> DataFrame:
    return st.late_arrivals(_unique(spark, folder), limit_s)


LATE_ARRIVALS_SQL = STATUSES_BASE_SQL + """
SELECT make_timestamp(epoch_us(created_at) // 60000000 * 60000000) AS minute_start,
       CAST(count(*) AS BIGINT) AS n_statuses,
       CAST(count(*) FILTER (WHERE (epoch_us(received_at) - epoch_us(created_at)) / 1e6 > 60) AS BIGINT) AS n_late,
       CAST(max((epoch_us(received_at) - epoch_us(created_at)) / 1e6) AS DOUBLE) AS max_delay_seconds
FROM u GROUP BY 1
"""


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return st.duplicate_deliveries(_statuses(spark, folder))


DUPLICATE_DELIVERIES_SQL = """
SELECT status_id, CAST(count(*) AS BIGINT) AS n_deliveries, min(received_at) AS first_received_at,
       max(received_at) AS last_received_at,
       count(DISTINCT (created_at, received_at, user_id, screen_name, lang, text, is_retweet,
                       hashtags, retweeted_status)) = 1 AS identical
FROM statuses GROUP BY status_id HAVING count(*) > 1
"""


def retweeters_per_original_approx(spark: SparkSession, folder: str) -> DataFrame:
    return st.retweeters_per_original_approx(_retweets(spark, folder))


def heavy_hitter_originals_approx(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    return st.heavy_hitter_originals(_retweets(spark, folder), share)


HEAVY_HITTER_ORIGINALS_SQL = STATUSES_BASE_SQL + """
SELECT original_id, CAST(count(*) AS BIGINT) AS est_retweets FROM rt GROUP BY original_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM rt)
"""


def top_original_authors(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    return st.top_original_authors(_retweets(spark, folder), k)


TOP_ORIGINAL_AUTHORS_SQL = STATUSES_BASE_SQL + """
, a AS (
  SELECT original_author AS author_id, CAST(count(*) AS BIGINT) AS n_retweets,
         CAST(count(DISTINCT original_id) AS BIGINT) AS n_originals
  FROM rt WHERE original_author IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY n_retweets DESC, author_id) AS INTEGER) AS rank, author_id,
       n_retweets, n_originals
FROM a ORDER BY n_retweets DESC, author_id LIMIT 20
"""


def language_mix(spark: SparkSession, folder: str) -> DataFrame:
    return st.language_mix(_unique(spark, folder), 300)


LANGUAGE_MIX_SQL = STATUSES_BASE_SQL + """
SELECT make_timestamp(epoch_us(created_at) // 300000000 * 300000000) AS window_start, lang,
       CAST(count(*) AS BIGINT) AS n_statuses, CAST(count(*) FILTER (WHERE is_retweet) AS BIGINT) AS n_retweets
FROM u GROUP BY 1, 2
"""


def original_counter_range(spark: SparkSession, folder: str) -> DataFrame:
    return st.original_counter_range(_retweets(spark, folder))


ORIGINAL_COUNTER_RANGE_SQL = STATUSES_BASE_SQL + """
SELECT original_id, CAST(count(*) AS BIGINT) AS n_retweets, min(created_at) AS first_seen,
       max(created_at) AS last_seen, min(retweet_count) AS min_count, max(retweet_count) AS max_count
FROM rt GROUP BY original_id
"""


def most_active_retweeters(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    return st.most_active_retweeters(_unique(spark, folder), k)


MOST_ACTIVE_RETWEETERS_SQL = STATUSES_BASE_SQL + """
, p AS (
  SELECT user_id, CAST(count(*) FILTER (WHERE is_retweet) AS BIGINT) AS n_retweets,
         CAST(count(*) AS BIGINT) AS n_statuses,
         CAST(count(DISTINCT CASE WHEN is_retweet THEN retweeted_status.id END) AS BIGINT) AS n_originals
  FROM u GROUP BY user_id
)
SELECT CAST(row_number() OVER (ORDER BY n_retweets DESC, user_id) AS INTEGER) AS rank, user_id,
       n_retweets, n_statuses, n_originals
FROM p ORDER BY n_retweets DESC, user_id LIMIT 20
"""


def retweet_count_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return st.retweet_count_forecast(_retweets(spark, folder))


def retweet_count_forecast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """How far the counter forecast is off on the last half hour of the stream."""
    return st.retweet_count_forecast_accuracy(_retweets(spark, folder))


def coordinated_retweeters(spark: SparkSession, folder: str) -> DataFrame:
    """Users who repeatedly retweet the same posts within ten seconds of each
    other, a sign that a leaderboard is being pushed."""
    return st.coordinated_retweeters(_retweets(spark, folder))


COORDINATED_RETWEETERS_SQL = STATUSES_BASE_SQL + """
SELECT a.user_id AS user_a, b.user_id AS user_b, CAST(count(DISTINCT a.original_id) AS BIGINT) AS n_originals
FROM rt a JOIN rt b ON a.original_id = b.original_id AND a.user_id < b.user_id
  AND abs(epoch_us(a.created_at) - epoch_us(b.created_at)) <= 10000000
GROUP BY ALL HAVING count(DISTINCT a.original_id) >= 2
"""
