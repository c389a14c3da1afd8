"""Page-view dump analysis.

A dump line is ``project_code page_title num_hits page_size`` separated by
single spaces. Lines are parsed once into typed records with a ``valid`` flag;
every later operator works on those columns, so Parquet scans read only
``line`` (plus ``line_id``/``dump_hour`` where needed) and everything runs in
whole-stage generated code.

Hot keys: a handful of front pages occur in every dump and about 40% of lines
belong to one project. Every aggregate here is decomposable (count, sum, min,
max, HyperLogLog, quantile sketch), so Spark combines per task before the
shuffle and a hot key costs one row per task, not one row per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quadrant.functions import approx_distinct, digits_to_long, field, percent_decode_nfc
from quadrant.operators.heavy_hitters import heavy_hitters
from quadrant.operators.ordering import global_top_k, top_k

RECORD_COLUMNS = ["line_id", "dump_hour", "project_code", "page_title", "num_hits",
                  "page_size", "valid"]

# Stored layout of valid records (the flag is implied by where they are stored).
RECORD_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("project_code", T.StringType()),
    T.StructField("page_title", T.StringType()),
    T.StructField("num_hits", T.LongType()),
    T.StructField("page_size", T.LongType()),
    T.StructField("dump_hour", T.TimestampType()),
])


def parse_pagecount_lines(lines: DataFrame, keep_line: bool = False) -> DataFrame:
    """Typed records from ``(line_id, dump_hour, line)``; one row per line.

    Fields are split on single spaces exactly as stored (no trimming, a
    trailing ``\\r`` stays in the last field). Numbers are 64-bit when the field
    is all ASCII digits, else null. ``valid`` requires exactly four fields,
    non-empty code and title, and both numbers. ``keep_line`` keeps the raw
    text, for quarantines.
    """
    parts = F.split(F.col("line"), " ", -1)
    parsed = lines.select(
        "line_id", "dump_hour", *(["line"] if keep_line else []),
        field(parts, 0).alias("project_code"),
        field(parts, 1).alias("page_title"),
        digits_to_long(field(parts, 2)).alias("num_hits"),
        digits_to_long(field(parts, 3)).alias("page_size"),
        F.size(parts).alias("_n_fields"),
    )
    valid = (
        (F.col("_n_fields") == 4)
        & (F.length("project_code") > 0)
        & (F.length("page_title") > 0)
        & F.col("num_hits").isNotNull()
        & F.col("page_size").isNotNull()
    )
    return parsed.withColumn("valid", F.coalesce(valid, F.lit(False))).drop("_n_fields")


def valid_records(records: DataFrame) -> DataFrame:
    return records.where(F.col("valid"))


def project_records(records: DataFrame, code: str = "en") -> DataFrame:
    """Records of exactly one project code (case-sensitive, untrimmed)."""
    return records.where(F.col("project_code") == F.lit(code))


def title_hits(records: DataFrame) -> DataFrame:
    """``(page_title, num_hits)`` of records whose hits parsed."""
    return records.where(F.col("num_hits").isNotNull()).select("page_title", "num_hits")


def record_counts(lines: DataFrame, code: str = "en") -> DataFrame:
    """All lines and the lines whose first space-separated field is ``code``."""
    first = F.substring_index(F.col("line"), " ", 1)
    return lines.agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(first == F.lit(code)).cast("long").alias("n_project_records"),
    )


def hits_by_title(records: DataFrame, code: str = "en") -> DataFrame:
    """Total hits per title of one project: the per-title histogram."""
    return (
        title_hits(project_records(records, code))
        .groupBy("page_title").agg(F.sum("num_hits").alias("total_hits"))
    )


def hot_titles(totals: DataFrame, threshold: int = 1000) -> DataFrame:
    """Titles whose summed hits are strictly above ``threshold``."""
    return totals.where(F.col("total_hits") > threshold)


def hot_titles_top_k(totals: DataFrame, threshold: int = 1000, k: int = 5) -> DataFrame:
    """The ``k`` hot titles with the most hits, ties by title (binary order)."""
    ranked = global_top_k(hot_titles(totals, threshold),
                          [F.col("total_hits").desc(), F.col("page_title").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "page_title", "total_hits")


def hot_page_rows(records: DataFrame, code: str = "en", threshold: int = 1000) -> DataFrame:
    """Single records (not sums) of one project with hits above ``threshold``."""
    return (
        project_records(records, code)
        .where(F.col("num_hits") > threshold)
        .select("line_id", "page_title", "num_hits")
    )


def decoded_title_hits(records: DataFrame, code: str = "en") -> DataFrame:
    """Per-title hits after merging percent-encoded and raw spellings.

    Hits are first summed per stored title, so the Python decoder only sees
    each distinct stored title once.
    """
    stored = hits_by_title(records, code)
    decoded = stored.withColumn("title", percent_decode_nfc(F.col("page_title")))
    return decoded.groupBy("title").agg(
        F.sum("total_hits").alias("total_hits"),
        F.count(F.lit(1)).alias("n_spellings"),
    )


def hourly_project_hits(records: DataFrame) -> DataFrame:
    """Valid records and total hits per (dump_hour, project_code)."""
    return valid_records(records).groupBy("dump_hour", "project_code").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.sum("num_hits").alias("total_hits"),
    )


def hourly_project_share(records: DataFrame) -> DataFrame:
    """Each project's share of all valid hits in each dump hour, in basis
    points (truncated), with the hour's total. The hour totals come from the
    same grouped rows through a window over the hour, whose partitions hold
    one row per project."""
    per_project = hourly_project_hits(records)
    hour_total = F.sum("total_hits").over(Window.partitionBy("dump_hour"))
    return per_project.select(
        "dump_hour", "project_code", "total_hits", hour_total.alias("hour_hits"),
    ).withColumn(
        "share_bp", F.when(F.col("hour_hits") > 0,
                           F.expr("total_hits * 10000 div hour_hits")).cast("long"))


def title_hits_by_project(records: DataFrame) -> DataFrame:
    """Per (project, title): total hits, hours with a record, records."""
    return valid_records(records).groupBy("project_code", "page_title").agg(
        F.sum("num_hits").alias("total_hits"),
        F.count_distinct("dump_hour").alias("n_hours"),
        F.count(F.lit(1)).alias("n_records"),
    )


def top_titles_per_project_hour(records: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most viewed titles of each project in each dump hour."""
    sums = valid_records(records).groupBy("dump_hour", "project_code", "page_title").agg(
        F.sum("num_hits").alias("total_hits"))
    ranked = top_k(sums, ["dump_hour", "project_code"],
                   [F.col("total_hits").desc(), F.col("page_title").asc()], k)
    return ranked.select("dump_hour", "project_code", F.col("rank").cast("int"),
                         "page_title", "total_hits")


def rising_titles(records: DataFrame, code: str = "en", k: int = 10) -> DataFrame:
    """Per dump hour, the titles whose hits grew most over the previous hour.

    The previous hour is joined by key (title, hour - 1 h), so every hour is
    compared with the clock hour before it, present in the data or not.
    """
    hourly = (
        project_records(valid_records(records), code)
        .groupBy("page_title", "dump_hour").agg(F.sum("num_hits").alias("hits"))
    )
    previous = hourly.select(
        "page_title",
        (F.col("dump_hour") + F.expr("INTERVAL 1 HOUR")).alias("dump_hour"),
        F.col("hits").alias("previous_hits"),
    )
    growth = (
        hourly.join(previous, ["page_title", "dump_hour"], "left")
        .withColumn("previous_hits", F.coalesce("previous_hits", F.lit(0).cast("long")))
        .withColumn("increase", F.col("hits") - F.col("previous_hits"))
        .where(F.col("increase") > 0)
    )
    ranked = top_k(growth, ["dump_hour"], [F.col("increase").desc(), F.col("page_title").asc()], k)
    return ranked.select("dump_hour", F.col("rank").cast("int"), "page_title", "hits",
                         "previous_hits", "increase")


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Lines a dump repeats verbatim: copies and the first line_id of each."""
    return (
        lines.groupBy("dump_hour", "line")
        .agg(F.count(F.lit(1)).alias("n_copies"), F.min("line_id").alias("first_line_id"))
        .where(F.col("n_copies") > 1)
    )


def preview_lines(lines: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` lines in file order (ascending line_id), numbered from 1."""
    head = global_top_k(lines.select("line_id", "dump_hour", "line"), ["line_id"], n,
                        rank_col="position")
    return head.select(F.col("position").cast("int"), "line_id", "dump_hour", "line")


def distinct_titles_approx(records: DataFrame) -> DataFrame:
    """HyperLogLog++ estimate of distinct titles per project, exact record count.

    Each group holds a fixed-size sketch, so memory does not grow with the
    number of titles. The estimate stays well inside 5%.
    """
    return valid_records(records).groupBy("project_code").agg(
        approx_distinct("page_title").alias("approx_titles"),
        F.count(F.lit(1)).alias("n_records"),
    )


def hits_percentiles_approx(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of per-record hits per project.

    ``percentile_approx`` returns values from the data; its rank error is at
    most ``1/accuracy`` of the group size, far inside the 1% tolerance.
    """
    pct = F.percentile_approx("num_hits", [0.5, 0.9, 0.99], accuracy)
    return (
        valid_records(records).groupBy("project_code")
        .agg(F.count(F.lit(1)).alias("n_records"), pct.alias("_p"))
        .select("project_code", "n_records",
                F.col("_p")[0].alias("p50_hits"), F.col("_p")[1].alias("p90_hits"),
                F.col("_p")[2].alias("p99_hits"))
    )


def heavy_hitter_pages(records: DataFrame, share: float = 0.001) -> DataFrame:
    """Pages (project, title) with at least ``share`` of all hits; see ``heavy_hitters``."""
    return heavy_hitters(valid_records(records), ["project_code", "page_title"], "num_hits", share, "est_hits")


def _hourly_levels(valid: DataFrame, first: int, hour: int, half_life_hours: float) -> DataFrame:
    """Per page the forecast for ``hour`` from the hours ``first`` to the one
    before it (both in Unix seconds), and its hits in the last of these."""
    decay = 0.5 ** (1.0 / half_life_hours)
    n_hours = (hour - first) // 3600
    age = (F.lit(hour) - F.unix_seconds("dump_hour")) / 3600 - 1
    all_weights = F.lit((1 - decay ** n_hours) / (1 - decay))
    hourly = (valid.where(F.unix_seconds("dump_hour") < hour).groupBy("project_code", "page_title", "dump_hour")
              .agg(F.sum("num_hits").alias("hits")))
    return hourly.groupBy("project_code", "page_title").agg(
        F.expm1(F.sum(F.pow(F.lit(decay), age) * F.log1p("hits")) / all_weights).alias("forecast_hits"),
        F.coalesce(F.max(F.when(age == 0, F.col("hits"))), F.lit(0).cast("long")).alias("last_hour_hits"),
        F.count(F.lit(1)).alias("n_hours_seen"))


def _dump_hours(valid: DataFrame) -> tuple[int, int]:
    """The first and last dump hour in Unix seconds; 0 and 0 without records."""
    hours = F.unix_seconds("dump_hour")
    first, last = valid.agg(F.min(hours), F.max(hours)).first()
    return first or 0, last or 0


def next_hour_forecast(records: DataFrame, half_life_hours: float = 12.0) -> DataFrame:
    """Forecast each page's hits in the hour after the last dump.

    Model: per (project, title), the weighted mean of ln(1 + hits) over all dump
    hours, hours without a record counting as 0, so that a single burst doesn't
    carry the forecast away. Weights halve every ``half_life_hours`` back from
    the last dump. Their sum over all hours is a constant, so a page only needs
    the hours where it has records.
    """
    valid = valid_records(records)
    first, last = _dump_hours(valid)
    return _hourly_levels(valid, first, last + 3600, half_life_hours).select(
        "project_code", "page_title", F.timestamp_seconds(F.lit(last + 3600)).alias("forecast_hour"),
        "forecast_hits", "last_hour_hits", "n_hours_seen")


def next_hour_forecast_accuracy(records: DataFrame, half_life_hours: float = 12.0) -> DataFrame:
    """How well ``next_hour_forecast`` would have met the last dump hour.

    The model learns from earlier hours only. Per project, ``rmse`` is the root
    mean squared error of ln(1 + hits) over the pages seen in earlier hours, and
    ``baseline_rmse`` that of repeating each page's hits of the hour before.
    Without an earlier hour there are no rows.
    """
    valid = valid_records(records)
    first, last = _dump_hours(valid)
    actual = (valid.where(F.unix_seconds("dump_hour") == last).groupBy("project_code", "page_title")
              .agg(F.sum("num_hits").alias("hits")))
    pages = _hourly_levels(valid, first, last, half_life_hours).join(actual, ["project_code", "page_title"], "left")
    error = lambda forecast: F.sqrt(F.avg(F.pow(F.log1p(forecast) - F.log1p(F.coalesce("hits", F.lit(0))), F.lit(2))))
    return pages.groupBy("project_code").agg(
        F.timestamp_seconds(F.lit(last)).alias("dump_hour"), F.count(F.lit(1)).alias("n_pages"),
        error("forecast_hits").alias("rmse"), error("last_hour_hits").alias("baseline_rmse"))
