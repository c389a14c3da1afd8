"""Page-view dump queries over the ``pagecount_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrant.operators import pageviews as pv
from quadrant.session import scratch_path
from quadrant.sources import read_table


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "pagecount_lines")


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return pv.parse_pagecount_lines(_lines(spark, folder))


# DuckDB: the dump lines parsed into typed records, shared by the statements below.
PARSED_PAGECOUNTS_SQL = """
WITH parts AS (
  SELECT line_id, dump_hour, string_split(line, ' ') AS f FROM pagecount_lines
), records AS (
  SELECT line_id, dump_hour, f[1] AS project_code, f[2] AS page_title,
         CASE WHEN regexp_full_match(f[3], '[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS num_hits,
         CASE WHEN regexp_full_match(f[4], '[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS page_size,
         len(f) AS n_fields
  FROM parts
), parsed AS (
  SELECT line_id, dump_hour, project_code, page_title, num_hits, page_size,
         coalesce(n_fields = 4 AND length(project_code) > 0 AND length(page_title) > 0
                  AND num_hits IS NOT NULL AND page_size IS NOT NULL, false) AS valid
  FROM records
), valid AS (SELECT * FROM parsed WHERE valid)
"""


def pagecount_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every dump line; write valid records and a quarantine of bad lines.

    Returns all parsed rows, read back from the two written outputs.
    """
    out = scratch_path(spark, "pagecount_ingest")
    result = run_pagecount_ingest(_lines(spark, folder), out)
    return result["records"]


def run_pagecount_ingest(lines: DataFrame, out: str) -> dict:
    """Ingest job over ``(line_id, dump_hour, line)`` rows.

    Writes valid records as Parquet, a folder for each UTC hour, under
    ``out/records``, invalid lines (raw text and parsed fields) with their
    line_id and dump_hour under ``out/quarantine``, and the valid and invalid
    counts per dump hour under ``out/report``. Every output is overwritten,
    so a rerun replaces the previous run instead of adding to it.

    Returns ``records`` (every parsed row, read back from both outputs) and
    ``report``.
    """
    spark = lines.sparkSession
    parsed = pv.parse_pagecount_lines(lines, keep_line=True)
    # Folders are named in UTC, whatever the session's time zone, and dump_hour
    # is stored in the files: a local hour can occur twice.
    seconds = F.unix_seconds("dump_hour")
    utc_hour = F.concat(F.date_from_unix_date(F.floor(seconds / 86400).cast("int")).cast("string"), F.lit("T"),
                        F.lpad(F.floor(F.pmod(seconds, F.lit(86400)) / 3600).cast("string"), 2, "0"))
    (pv.valid_records(parsed).drop("valid", "line").withColumn("utc_hour", utc_hour)
     .hint("rebalance", "utc_hour").write.mode("overwrite").partitionBy("utc_hour").parquet(f"{out}/records"))
    (parsed.where(~F.col("valid")).drop("valid")
     .write.mode("overwrite").parquet(f"{out}/quarantine"))
    records = (spark.read.schema(pv.RECORD_SCHEMA).parquet(f"{out}/records").drop("utc_hour")
               .withColumn("valid", F.lit(True)))
    quarantine = (spark.read.parquet(f"{out}/quarantine").drop("line")
                  .withColumn("valid", F.lit(False)))
    everything = records.unionByName(quarantine).select(*pv.RECORD_COLUMNS)
    report = everything.groupBy("dump_hour").agg(
        F.count_if(F.col("valid")).cast("long").alias("n_valid"),
        F.count_if(~F.col("valid")).cast("long").alias("n_invalid"))
    report.write.mode("overwrite").parquet(f"{out}/report")
    return {"records": everything, "report": spark.read.parquet(f"{out}/report")}


# DuckDB: every line parsed, one row per line.
PAGECOUNT_INGEST_SQL = PARSED_PAGECOUNTS_SQL + """
SELECT line_id, dump_hour, project_code, page_title, num_hits, page_size, valid FROM parsed
"""


def english_hot_titles(spark: SparkSession, folder: str, code: str = "en",
                       threshold: int = 1000) -> DataFrame:
    """English titles whose hits summed over all dumps exceed ``threshold``."""
    return run_english_hot_titles(_lines(spark, folder),
                                  scratch_path(spark, "english_hot_titles"), code, threshold)


def run_english_hot_titles(lines: DataFrame, out: str, code: str = "en",
                           threshold: int = 1000) -> DataFrame:
    """The page-view exploration job: counts, histogram and hot titles.

    Writes the total and project record counts (``out/counts``), the
    per-title histogram (``out/histogram``) and the hot titles
    (``out/hot_titles``); returns the hot titles read back.
    """
    spark = lines.sparkSession
    pv.record_counts(lines, code).write.mode("overwrite").parquet(f"{out}/counts")
    histogram = pv.hits_by_title(pv.parse_pagecount_lines(lines), code)
    histogram.write.mode("overwrite").parquet(f"{out}/histogram")
    stored = spark.read.parquet(f"{out}/histogram")
    pv.hot_titles(stored, threshold).write.mode("overwrite").parquet(f"{out}/hot_titles")
    return spark.read.parquet(f"{out}/hot_titles")


ENGLISH_TITLE_HITS_SQL = PARSED_PAGECOUNTS_SQL + """
SELECT page_title, CAST(sum(num_hits) AS BIGINT) AS total_hits
FROM parsed WHERE project_code = 'en' AND num_hits IS NOT NULL GROUP BY page_title
"""

ENGLISH_HOT_TITLES_SQL = PARSED_PAGECOUNTS_SQL + """
SELECT page_title, CAST(sum(num_hits) AS BIGINT) AS total_hits
FROM parsed WHERE project_code = 'en' AND num_hits IS NOT NULL GROUP BY page_title
HAVING sum(num_hits) > 1000
"""


def pagecount_record_counts(spark: SparkSession, folder: str, code: str = "en") -> DataFrame:
    """All dump records and the records of one project."""
    return pv.record_counts(_lines(spark, folder), code)


PAGECOUNT_RECORD_COUNTS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n_records,
       CAST(count(*) FILTER (WHERE split_part(line, ' ', 1) = 'en') AS BIGINT) AS n_project_records
FROM pagecount_lines
"""


def english_title_hits(spark: SparkSession, folder: str, code: str = "en") -> DataFrame:
    """Histogram of total English page views per title across all dumps."""
    return pv.hits_by_title(_records(spark, folder), code)


def english_hot_page_rows(spark: SparkSession, folder: str, code: str = "en",
                          threshold: int = 1000) -> DataFrame:
    """Single English records with more than ``threshold`` hits."""
    return pv.hot_page_rows(_records(spark, folder), code, threshold)


ENGLISH_HOT_PAGE_ROWS_SQL = PARSED_PAGECOUNTS_SQL + """
SELECT line_id, page_title, num_hits FROM parsed
WHERE project_code = 'en' AND num_hits > 1000
"""


def project_pagecounts(spark: SparkSession, folder: str, code: str = "en") -> DataFrame:
    """Parsed records of exactly one project code, kept whole for reuse."""
    return pv.project_records(_records(spark, folder), code).select(
        "line_id", "dump_hour", "page_title", "num_hits", "page_size")


PROJECT_PAGECOUNTS_SQL = PARSED_PAGECOUNTS_SQL + """
SELECT line_id, dump_hour, page_title, num_hits, page_size FROM parsed WHERE project_code = 'en'
"""


def pagecount_preview(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The first ``n`` raw lines in file order."""
    return pv.preview_lines(_lines(spark, folder), n)


PAGECOUNT_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY line_id) AS INTEGER) AS position, line_id, dump_hour, line
FROM pagecount_lines ORDER BY line_id LIMIT 10
"""


def hourly_project_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Valid records and total hits per project and dump hour."""
    return pv.hourly_project_hits(_records(spark, folder))


HOURLY_PROJECT_HITS_SQL = PARSED_PAGECOUNTS_SQL + """
SELECT dump_hour, project_code, CAST(count(*) AS BIGINT) AS n_records,
       CAST(sum(num_hits) AS BIGINT) AS total_hits
FROM valid GROUP BY dump_hour, project_code
"""


def hourly_project_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each project's share of the valid hits of every dump hour."""
    return pv.hourly_project_share(_records(spark, folder))


HOURLY_PROJECT_SHARE_SQL = PARSED_PAGECOUNTS_SQL + """
, p AS (
  SELECT dump_hour, project_code, CAST(sum(num_hits) AS BIGINT) AS total_hits
  FROM valid GROUP BY dump_hour, project_code
)
SELECT dump_hour, project_code, total_hits,
       CAST(sum(total_hits) OVER (PARTITION BY dump_hour) AS BIGINT) AS hour_hits,
       CASE WHEN sum(total_hits) OVER (PARTITION BY dump_hour) > 0 THEN
         CAST(total_hits * 10000 // sum(total_hits) OVER (PARTITION BY dump_hour) AS BIGINT) END AS share_bp
FROM p
"""


def top_titles_per_project_hour(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most viewed titles of each project in each dump hour."""
    return pv.top_titles_per_project_hour(_records(spark, folder), k)


TOP_TITLES_PER_PROJECT_HOUR_SQL = PARSED_PAGECOUNTS_SQL + """
, sums AS (
  SELECT dump_hour, project_code, page_title, CAST(sum(num_hits) AS BIGINT) AS total_hits
  FROM valid GROUP BY ALL
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY dump_hour, project_code
         ORDER BY total_hits DESC, page_title COLLATE "binary" ASC) AS INTEGER) AS rank FROM sums
)
SELECT dump_hour, project_code, rank, page_title, total_hits FROM ranked WHERE rank <= 10
"""


def rising_english_titles(spark: SparkSession, folder: str, code: str = "en",
                          k: int = 10) -> DataFrame:
    """Per dump hour, the English titles whose hits grew most over the hour before."""
    return pv.rising_titles(_records(spark, folder), code, k)


RISING_ENGLISH_TITLES_SQL = PARSED_PAGECOUNTS_SQL + """
, hourly AS (
  SELECT page_title, dump_hour, CAST(sum(num_hits) AS BIGINT) AS hits
  FROM valid WHERE project_code = 'en' GROUP BY ALL
), growth AS (
  SELECT h.dump_hour, h.page_title, h.hits, coalesce(p.hits, 0) AS previous_hits,
         h.hits - coalesce(p.hits, 0) AS increase
  FROM hourly h LEFT JOIN hourly p
    ON p.page_title = h.page_title AND p.dump_hour = h.dump_hour - INTERVAL 1 HOUR
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY dump_hour
         ORDER BY increase DESC, page_title COLLATE "binary") AS INTEGER) AS rank
  FROM growth WHERE increase > 0
)
SELECT dump_hour, rank, page_title, hits, CAST(previous_hits AS BIGINT) AS previous_hits,
       CAST(increase AS BIGINT) AS increase
FROM ranked WHERE rank <= 10
"""


def duplicate_pagecount_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines a dump repeats verbatim."""
    return pv.duplicate_lines(_lines(spark, folder))


DUPLICATE_PAGECOUNT_LINES_SQL = """
SELECT dump_hour, line, CAST(count(*) AS BIGINT) AS n_copies, min(line_id) AS first_line_id
FROM pagecount_lines GROUP BY dump_hour, line HAVING count(*) > 1
"""


def title_hits_by_project(spark: SparkSession, folder: str) -> DataFrame:
    """Total hits, hours and records per page of every project."""
    return pv.title_hits_by_project(_records(spark, folder))


TITLE_HITS_BY_PROJECT_SQL = PARSED_PAGECOUNTS_SQL + """
SELECT project_code, page_title, CAST(sum(num_hits) AS BIGINT) AS total_hits,
       CAST(count(DISTINCT dump_hour) AS BIGINT) AS n_hours, CAST(count(*) AS BIGINT) AS n_records
FROM valid GROUP BY project_code, page_title
"""


def hot_titles_top_k(spark: SparkSession, folder: str, code: str = "en",
                     threshold: int = 1000, k: int = 5) -> DataFrame:
    """The ``k`` English titles with most total hits among those over ``threshold``."""
    return pv.hot_titles_top_k(pv.hits_by_title(_records(spark, folder), code), threshold, k)


HOT_TITLES_TOP_K_SQL = PARSED_PAGECOUNTS_SQL + """
, totals AS (
  SELECT page_title, CAST(sum(num_hits) AS BIGINT) AS total_hits
  FROM parsed WHERE project_code = 'en' AND num_hits IS NOT NULL GROUP BY page_title
  HAVING sum(num_hits) > 1000
)
SELECT CAST(row_number() OVER (ORDER BY total_hits DESC, page_title COLLATE "binary") AS INTEGER) AS rank,
       page_title, total_hits
FROM totals ORDER BY total_hits DESC, page_title COLLATE "binary" LIMIT 5
"""


def english_title_hits_decoded(spark: SparkSession, folder: str, code: str = "en") -> DataFrame:
    """English hits per title after merging percent-encoded and raw spellings."""
    return pv.decoded_title_hits(_records(spark, folder), code)


def distinct_titles_per_project_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct titles per project (HyperLogLog++)."""
    return pv.distinct_titles_approx(_records(spark, folder))


def hits_percentiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50, p90, p99 of per-record hits per project."""
    return pv.hits_percentiles_approx(_records(spark, folder))


def heavy_hitter_titles_approx(spark: SparkSession, folder: str, share: float = 0.001) -> DataFrame:
    """Pages with at least ``share`` of all hits."""
    return pv.heavy_hitter_pages(_records(spark, folder), share)


HEAVY_HITTER_TITLES_SQL = PARSED_PAGECOUNTS_SQL + """
SELECT project_code, page_title, CAST(sum(num_hits) AS BIGINT) AS est_hits
FROM valid GROUP BY project_code, page_title
HAVING sum(num_hits) >= 0.001 * (SELECT sum(num_hits) FROM valid)
"""


def pageview_next_hour_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each page's hits in the hour after the last dump."""
    return pv.next_hour_forecast(_records(spark, folder))


def pageview_next_hour_forecast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """How far the next-hour forecast is off, per project, on the last dump hour."""
    return pv.next_hour_forecast_accuracy(_records(spark, folder))
