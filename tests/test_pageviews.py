"""Page-view operators on hand-made dump lines, plus approximate queries
checked against exact brute-force answers."""

from __future__ import annotations

import datetime as dt
import math
import os
import unicodedata
from urllib.parse import unquote_to_bytes

import pytest
from pyspark.sql import functions as F

from quadrant.operators import pageviews as pv
from quadrant.plans import pageviews as plans
from quadrant.streaming.pagecounts import project_totals, start_pagecount_totals
from quadrant.sources import read_table_stream
from tests.compare import add_piece

HOUR = dt.datetime(2026, 1, 1, 0, 0, tzinfo=dt.timezone.utc)

# Hand-made dump lines covering the parsing rules: repeated lines, a title
# starting with a quote, non-numeric and missing hits, a sister project.
LINES = [
    "en Main_Page 1500 90000",
    "en Split 600 100",
    "en Split 600 100",
    "en Edge 1000 50",
    'en "Quote 3 10',
    "en.b Main_Page 5000 10",
    "de Hauptseite 2000 70",
    "en Broken x 1",
    "en Short",
    "EN Upper 5 5",
    "en Trail 7 8\r",
    "en Zero 0012 01",
    "",
    "en  5 5",
    "en Five 1 2 3",
    "en Big 9999999999 1",
]


@pytest.fixture()
def lines(spark):
    rows = [(i, HOUR, line) for i, line in enumerate(LINES)]
    return spark.createDataFrame(rows, "line_id long, dump_hour timestamp, line string")


def test_parse_rules(lines):
    got = {r["line_id"]: r for r in pv.parse_pagecount_lines(lines).collect()}
    assert got[0]["valid"] and got[0]["num_hits"] == 1500 and got[0]["page_size"] == 90000
    assert not got[7]["valid"] and got[7]["num_hits"] is None
    assert got[8]["page_title"] == "Short" and got[8]["num_hits"] is None and not got[8]["valid"]
    assert got[10]["num_hits"] == 7 and got[10]["page_size"] is None and not got[10]["valid"]
    assert got[11]["num_hits"] == 12 and got[11]["page_size"] == 1 and got[11]["valid"]
    assert got[12]["project_code"] == "" and got[12]["page_title"] is None and not got[12]["valid"]
    assert got[13]["page_title"] == "" and not got[13]["valid"]
    assert got[14]["num_hits"] == 1 and not got[14]["valid"]
    assert got[15]["num_hits"] == 9999999999 and got[15]["valid"]
    assert len(got) == len(LINES)


def test_counts_histogram_and_thresholds(lines):
    counts = pv.record_counts(lines).first()
    assert (counts["n_records"], counts["n_project_records"]) == (16, 12)
    records = pv.parse_pagecount_lines(lines)
    hist = {r["page_title"]: r["total_hits"] for r in pv.hits_by_title(records).collect()}
    assert hist["Main_Page"] == 1500 and hist["Split"] == 1200 and hist['"Quote'] == 3
    assert hist["Edge"] == 1000 and "Broken" not in hist and hist[""] == 5
    hot = {r["page_title"] for r in pv.hot_titles(pv.hits_by_title(records)).collect()}
    assert hot == {"Main_Page", "Split", "Big"}
    rows = {r["page_title"] for r in pv.hot_page_rows(records).collect()}
    assert rows == {"Main_Page", "Big"}
    top = pv.hot_titles_top_k(pv.hits_by_title(records), 1000, 2).collect()
    assert [(r["rank"], r["page_title"]) for r in top] == [(1, "Big"), (2, "Main_Page")]


def test_preview_is_file_order(lines):
    got = pv.preview_lines(lines, 3).orderBy("position").collect()
    assert [(r["position"], r["line_id"]) for r in got] == [(1, 0), (2, 1), (3, 2)]


def naive(t):
    return t.replace(tzinfo=None)


def test_rising_titles_compares_with_previous_clock_hour(spark):
    h0, h1, h3 = HOUR, HOUR + dt.timedelta(hours=1), HOUR + dt.timedelta(hours=3)
    rows = [(0, h0, "en A 10 1"), (1, h1, "en A 25 1"), (2, h1, "en B 5 1"),
            (3, h3, "en A 3 1"), (4, h1, "en C 1 1"), (5, h0, "en C 4 1")]
    df = spark.createDataFrame(rows, "line_id long, dump_hour timestamp, line string")
    got = {(r["dump_hour"].replace(tzinfo=None), r["page_title"]): (r["rank"], r["increase"])
           for r in pv.rising_titles(pv.parse_pagecount_lines(df)).collect()}
    assert got[(naive(h1), "A")] == (1, 15)
    assert got[(naive(h1), "B")] == (2, 5)
    assert got[(naive(h0), "A")] == (1, 10)
    assert got[(naive(h3), "A")] == (1, 3)
    assert (naive(h1), "C") not in got


def _decode(title: str) -> str:
    try:
        text = unquote_to_bytes(title).decode("utf-8")
    except UnicodeDecodeError:
        text = title
    return unicodedata.normalize("NFC", text)


def test_decoded_titles_merge_spellings(spark):
    rows = [(0, HOUR, "en Caf%C3%A9 2 1"), (1, HOUR, "en Café 3 1"), (2, HOUR, "en Café 4 1"),
            (3, HOUR, "en Bad%FF 1 1"), (4, HOUR, "en 100%_Pure%41 6 1"), (5, HOUR, "en A+B 1 1")]
    df = spark.createDataFrame(rows, "line_id long, dump_hour timestamp, line string")
    got = {r["title"]: (r["total_hits"], r["n_spellings"])
           for r in pv.decoded_title_hits(pv.parse_pagecount_lines(df)).collect()}
    assert got["Café"] == (9, 3)
    assert got["Bad%FF"] == (1, 1)
    assert got["100%_PureA"] == (6, 1)
    assert got["A+B"] == (1, 1)


def test_decoded_titles_match_python(spark, sf_medium):
    got = {r["title"]: r["total_hits"] for r in plans.english_title_hits_decoded(spark, sf_medium).collect()}
    expected: dict[str, int] = {}
    for r in plans.english_title_hits(spark, sf_medium).collect():
        key = _decode(r["page_title"])
        expected[key] = expected.get(key, 0) + r["total_hits"]
    assert got == expected


def test_approximate_queries_within_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    valid = pv.valid_records(pv.parse_pagecount_lines(plans._lines(spark, folder))).cache()
    exact = {r["project_code"]: r["n"] for r in
             valid.groupBy("project_code").agg(F.count_distinct("page_title").alias("n")).collect()}
    for r in plans.distinct_titles_per_project_approx(spark, folder).collect():
        assert abs(r["approx_titles"] - exact[r["project_code"]]) <= 0.05 * exact[r["project_code"]]
    hits: dict[str, list[int]] = {}
    for r in valid.select("project_code", "num_hits").collect():
        hits.setdefault(r["project_code"], []).append(r["num_hits"])
    for r in plans.hits_percentiles_approx(spark, folder).collect():
        values = sorted(hits[r["project_code"]])
        n = len(values)
        assert r["n_records"] == n
        for p, got in ((0.5, r["p50_hits"]), (0.9, r["p90_hits"]), (0.99, r["p99_hits"])):
            lo = sum(v < got for v in values)
            hi = sum(v <= got for v in values)
            ideal = p * n
            assert got in values
            assert lo - 0.01 * n <= ideal <= hi + 0.01 * n + 1


def test_forecast_beats_last_hour_on_held_out_hour(spark, data_root):
    """Train on all but the last dump hour and compare the forecast with the
    held-out hour: it must do better than assuming the mean hour repeats."""
    folder = os.path.join(data_root, "sf0.1")
    records = pv.parse_pagecount_lines(plans._lines(spark, folder))
    last = records.agg(F.max("dump_hour")).first()[0]
    train = records.where(F.col("dump_hour") < F.lit(last))
    forecast = pv.next_hour_forecast(train)
    actual = (pv.valid_records(records).where(F.col("dump_hour") == F.lit(last))
              .groupBy("project_code", "page_title").agg(F.sum("num_hits").alias("y")))
    mean_hour = (pv.valid_records(train).groupBy("project_code", "page_title")
                 .agg((F.sum("num_hits") / F.countDistinct("dump_hour")).alias("m")))
    joined = forecast.join(actual, ["project_code", "page_title"], "left").join(
        mean_hour, ["project_code", "page_title"]).fillna(0, ["y"])
    err = joined.agg(F.avg(F.abs(F.col("forecast_hits") - F.col("y"))).alias("model"),
                     F.avg(F.abs(F.col("m") - F.col("y"))).alias("baseline")).first()
    assert err["model"] < err["baseline"]


def test_forecast_accuracy_against_plain_python(spark):
    hours = [dt.datetime(2025, 3, 1, h, tzinfo=dt.timezone.utc) for h in range(4)]
    hits = {("en", "A"): [5, 0, 9, 4], ("en", "B"): [0, 3, 0, 0], ("en", "New"): [0, 0, 0, 8], ("fr", "C"): [1, 1, 1, 1]}
    rows = [(f"{p} {t} {n} 10", hours[h]) for (p, t), all_hours in hits.items() for h, n in enumerate(all_hours) if n]
    lines = spark.createDataFrame(rows, "line string, dump_hour timestamp").withColumn("line_id", F.monotonically_increasing_id())
    got = {r.project_code: r for r in pv.next_hour_forecast_accuracy(pv.parse_pagecount_lines(lines)).collect()}
    assert set(got) == {"en", "fr"} and (got["en"].n_pages, got["fr"].n_pages) == (2, 1)
    weights = [0.5 ** (age / 12) for age in (2, 1, 0)]
    errors, naive = [], []
    for page in (("en", "A"), ("en", "B")):
        *before, actual = map(math.log1p, hits[page])
        errors.append(sum(w * y for w, y in zip(weights, before)) / sum(weights) - actual)
        naive.append(before[-1] - actual)
    rms = lambda values: math.sqrt(sum(v * v for v in values) / len(values))
    assert got["en"].rmse == pytest.approx(rms(errors)) and got["en"].baseline_rmse == pytest.approx(rms(naive))
    assert got["fr"].rmse == pytest.approx(0)
    empty = pv.next_hour_forecast_accuracy(pv.parse_pagecount_lines(lines.limit(0)))
    assert empty.count() == 0


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_forecast_error_is_below_repeating_the_last_hour(spark, data_root, size):
    total = plans.pageview_next_hour_forecast_accuracy(spark, os.path.join(data_root, size)).agg(
        F.sum(F.col("n_pages") * F.col("rmse") ** 2).alias("model"),
        F.sum(F.col("n_pages") * F.col("baseline_rmse") ** 2).alias("baseline")).first()
    assert total["model"] < total["baseline"]


def test_stream_totals_equal_batch_across_restart(spark, data_root, scratch):
    """Dumps arrive as several files; the job is stopped after some of them
    and restarted on the same checkpoint; the final table equals the batch
    aggregate."""
    folder = os.path.join(data_root, "sf0.001")
    lines = plans._lines(spark, folder)
    incoming = os.path.join(scratch, "in")
    hours = sorted(r[0] for r in lines.select("dump_hour").distinct().collect())
    out, ckpt = os.path.join(scratch, "totals"), os.path.join(scratch, "ckpt")
    half = len(hours) // 2
    for i, hour in enumerate(hours[:half]):
        add_piece(lines.where(F.col("dump_hour") == F.lit(hour)),
                  os.path.join(incoming, "pagecount_lines.parquet"), f"piece-{i:03d}")
    start_pagecount_totals(read_table_stream(spark, incoming, "pagecount_lines", 2), out, ckpt).awaitTermination()
    for i, hour in enumerate(hours[half:], start=half):
        add_piece(lines.where(F.col("dump_hour") == F.lit(hour)),
                  os.path.join(incoming, "pagecount_lines.parquet"), f"piece-{i:03d}")
    start_pagecount_totals(read_table_stream(spark, incoming, "pagecount_lines", 3), out, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(out).select(
        "project_code", "n_records", "total_hits", "last_dump_hour").collect())
    want = sorted(tuple(r) for r in project_totals(pv.parse_pagecount_lines(lines)).collect())
    assert got == want


def test_ingest_keeps_repeated_local_hours(spark, scratch):
    """Made-up lines of the two hours that New York's clocks show as 1 o'clock."""
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        lines = spark.range(4).selectExpr(
            "id AS line_id", "timestamp_seconds(1762059600 + 3600 * id) AS dump_hour", "'en Page 5 100' AS line")
        got = plans.run_pagecount_ingest(lines, scratch)["records"]
        assert {(r["line_id"], r["s"]) for r in got.selectExpr("line_id", "unix_seconds(dump_hour) AS s").collect()} == {
            (k, 1762059600 + 3600 * k) for k in range(4)}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
