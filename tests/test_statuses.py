"""Status operators on hand-made statuses; streaming jobs against their
batch twins, across restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quadrant.functions import floor_to_seconds
from quadrant.operators import statuses as st
from quadrant.plans import statuses as plans
from quadrant.plans import streams
from quadrant.sources import STATUSES_SCHEMA, read_table, read_table_stream
from quadrant.streaming import statuses as sts
from tests.compare import add_piece

EPOCH = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _status(spark, rows):
    """Rows of (t seconds, is_retweet, original text, counter) as statuses."""
    data = []
    for i, (t, is_rt, text, count) in enumerate(rows):
        when = EPOCH + dt.timedelta(seconds=t)
        original = (100 + i, when, 7, text, count) if is_rt else None
        data.append((i, when, when, 1000 + i, f"user{i}", "en", f"status {i}", is_rt, [], original))
    return spark.createDataFrame(data, STATUSES_SCHEMA)


# Invented stream: three originals A, B, C with rising counters.
FIXTURE = [(0, True, "A", 10), (10, True, "A", 10), (20, True, "A", 14), (30, True, "B", 500),
           (40, True, "B", 600), (50, False, None, None), (55, True, "C", 7), (60, True, "A", 20)]


def _board(df, start_s):
    start = EPOCH + dt.timedelta(seconds=start_s)
    rows = df.where(F.col("window_start") == F.lit(start)).orderBy("rank").collect()
    return [tuple(r[c] for c in df.columns if c not in ("window_start", "window_end", "rank")) for r in rows]


def test_three_leaderboards(spark):
    rts = st.retweets(_status(spark, FIXTURE))
    vc = st.leaderboard(st.window_scores(rts, "value_counts"), "value_counts")
    assert _board(vc, 0) == [("A", 10, 2), ("A", 14, 1), ("B", 500, 1), ("B", 600, 1), ("C", 7, 1)]
    assert _board(vc, 1) == [("A", 10, 1), ("A", 14, 1), ("A", 20, 1), ("B", 500, 1), ("B", 600, 1)]
    spread = st.leaderboard(st.window_scores(rts, "counter_spread"), "counter_spread")
    assert _board(spread, 0) == [("B", 100), ("A", 4), ("C", 0)]
    assert _board(spread, 1) == [("B", 100), ("A", 10), ("C", 0)]
    counts = st.leaderboard(st.window_scores(rts, "retweet_counts"), "retweet_counts")
    assert _board(counts, 0) == [("A", 3), ("B", 2), ("C", 1)]
    assert _board(counts, 1) == [("A", 3), ("B", 2), ("C", 1)]


def test_every_retweet_in_sixty_windows(spark):
    rts = st.retweets(_status(spark, FIXTURE))
    per = st.assign_sliding_windows(rts).groupBy("status_id").count().collect()
    assert {r["count"] for r in per} == {60} and len(per) == 7


def test_leaderboard_uses_window_group_limit(spark):
    rts = st.retweets(_status(spark, FIXTURE))
    plan = st.leaderboard(st.window_scores(rts, "retweet_counts"), "retweet_counts")._jdf \
        .queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_bursts_split_on_gaps(spark):
    rows = [(0, True, "A", 1), (300, True, "A", 2), (601, True, "A", None), (2000, True, "A", 5)]
    df = _status(spark, rows).withColumn(
        "retweeted_status", F.col("retweeted_status").withField("id", F.lit(1).cast("long")))
    got = st.retweet_bursts(st.retweets(df), 300).orderBy("burst_start").collect()
    assert [(r["n_retweets"], r["max_retweet_count"]) for r in got] == [(2, 2), (1, None), (1, 5)]
    assert got[0]["burst_end"] == (EPOCH + dt.timedelta(seconds=600)).replace(tzinfo=None)


def test_first_delivery_wins(spark):
    base = _status(spark, [(0, True, "A", 1)]).first()
    later = base.asDict()
    later["received_at"] = base["received_at"] + dt.timedelta(seconds=5)
    later["text"] = "second copy"
    df = spark.createDataFrame([later, base.asDict()], STATUSES_SCHEMA)
    assert [r["text"] for r in st.status_texts(df).collect()] == [base["text"]]
    dup = st.duplicate_deliveries(df).first()
    assert dup["n_deliveries"] == 2 and dup["identical"] is False


def _write_pieces(df, folder, n_pieces):
    """Split a table into ``n_pieces`` Parquet files by arrival order."""
    ordered = df.withColumn("_piece", F.ntile(n_pieces).over(Window.orderBy("received_at", "status_id")))
    for i in range(1, n_pieces + 1):
        add_piece(ordered.where(F.col("_piece") == i).drop("_piece"),
                  os.path.join(folder, "statuses.parquet"), f"piece-{i:03d}")


def _uncommit(checkpoint):
    """Leave a checkpoint as if the stream had stopped within its last batch."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    return last


@pytest.mark.parametrize("score", ["value_counts", "counter_spread", "retweet_counts"])
def test_stream_leaderboards_equal_batch(spark, sf_small, scratch, score):
    """Replay the table as a stream in several runs on one checkpoint, one of
    which stopped within a batch. Once the end is marked, the published windows
    must equal the batch answer, each published once."""
    statuses = read_table(spark, sf_small, "statuses")
    incoming, marks = os.path.join(scratch, "in"), os.path.join(scratch, "marks")
    out, ckpt = os.path.join(scratch, "boards"), os.path.join(scratch, "ckpt")
    sts.write_marks(spark, marks, dt.datetime(2000, 1, 1))
    _write_pieces(statuses, incoming, 4)

    def run(files=None):
        sts.start_trending(read_table_stream(spark, incoming, "statuses", files), score, out, ckpt,
                           lateness="20 minutes", marks=sts.read_marks(spark, marks)).awaitTermination()

    run(2)
    published = sts.read_leaderboards(spark, out).count()
    _uncommit(ckpt)
    run(1)
    assert sts.read_leaderboards(spark, out).count() == published > 0
    sts.end_stream(spark, marks)
    run()
    got = sts.read_leaderboards(spark, out)
    want = st.leaderboard(st.window_scores(st.retweets(st.first_deliveries(statuses)), score), score)
    assert sorted(map(tuple, got.select(*want.columns).collect())) == sorted(map(tuple, want.collect()))


def test_slides_are_read_only_once_some_have_closed(spark, scratch, monkeypatch):
    incoming, marks, out = (os.path.join(scratch, name) for name in ("in", "marks", "boards"))
    add_piece(_status(spark, FIXTURE), os.path.join(incoming, "statuses.parquet"), "piece-001")
    sts.end_stream(spark, marks)
    ranked, rank = [], st.slide_leaderboards
    monkeypatch.setattr(st, "slide_leaderboards", lambda slides, *args, **limits: (
        ranked.append("parquet" in slides._jdf.queryExecution().optimizedPlan().toString())
        or rank(slides, *args, **limits)))
    sts.start_trending(read_table_stream(spark, incoming, "statuses"), "counter_spread", out,
                       os.path.join(scratch, "ckpt"), marks=sts.read_marks(spark, marks)).awaitTermination()
    assert ranked == [False, True]  # the first batch fills the state, the second closes all slides
    assert _board(sts.read_leaderboards(spark, out), 0) == [("B", 100), ("A", 4), ("C", 0)]


def test_clock_closes_windows_of_a_quiet_stream(spark, scratch):
    """One retweet arrives and nothing after it. Its windows are published all the same."""
    now = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    row = _status(spark, [(0, True, "Quiet", 3)]).withColumn("created_at", F.lit(now))
    incoming, out = os.path.join(scratch, "in"), os.path.join(scratch, "boards")
    add_piece(row, os.path.join(incoming, "statuses.parquet"), "piece-001")
    query = sts.start_trending(read_table_stream(spark, incoming, "statuses"), "retweet_counts", out,
                               os.path.join(scratch, "ckpt"), lateness="1 second", length_s=3, trigger="1 second",
                               marks=sts.clock_marks(spark))
    windows = []
    for _ in range(60):
        query.awaitTermination(1)
        if os.path.exists(os.path.join(out, "batch=0", "_SUCCESS")):
            windows = sts.read_leaderboards(spark, out).orderBy("window_start").collect()
        if len(windows) == 3:
            break
    query.stop()
    start = now.replace(tzinfo=None)
    assert [(r.window_start, r.rank, r.original_text, r.score) for r in windows] == [
        (start - dt.timedelta(seconds=k), 1, "Quiet", 1) for k in (2, 1, 0)]


def test_redeliveries_are_dropped_whatever_they_say(spark, scratch):
    """Later deliveries claim other times, and an id from long ago comes again."""
    first = _status(spark, [(t, True, "A", t) for t in range(6)])
    ids = F.when(F.col("status_id") == 5, F.col("status_id")).otherwise(F.col("status_id") + (7 << 41))
    first = first.withColumn("status_id", ids)
    later = first.withColumns({
        "received_at": F.col("received_at") + F.expr("INTERVAL 2 HOURS"), "text": F.lit("changed"),
        "created_at": F.col("created_at") + F.expr("INTERVAL 90 MINUTES")})
    new = _status(spark, [(9000, False, None, None)]).withColumn("status_id", F.lit(9 << 41))
    incoming, out = os.path.join(scratch, "in"), os.path.join(scratch, "table")
    for k, piece in enumerate([first, later, new.unionByName(later)]):
        add_piece(piece, os.path.join(incoming, "statuses.parquet"), f"piece-{k}")
        if k == 1:
            _uncommit(os.path.join(scratch, "ckpt"))
        sts.start_status_ingest(read_table_stream(spark, incoming, "statuses", 1), out,
                                os.path.join(scratch, "ckpt")).awaitTermination()
    got = sts.read_ingested(spark, out).drop("created_minute", "batch")
    want = st.flatten(first.unionByName(new))
    assert got.count() == 7 and got.exceptAll(want).count() == 0


def test_ingest_resumes_without_loss_or_duplicates(spark, sf_small, scratch):
    statuses = read_table(spark, sf_small, "statuses")
    incoming = os.path.join(scratch, "in")
    out, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    _write_pieces(statuses, incoming, 5)
    sts.start_status_ingest(read_table_stream(spark, incoming, "statuses", 2), out, ckpt).awaitTermination()
    sts.start_status_ingest(read_table_stream(spark, incoming, "statuses", 1), out, ckpt).awaitTermination()
    got = sts.read_ingested(spark, out).drop("created_minute", "batch")
    want = st.flatten(st.first_deliveries(statuses))
    assert got.count() == want.count() == statuses.select("status_id").distinct().count()
    assert got.exceptAll(want).count() == 0
    broken = sts.read_ingested(spark, out, "quarantine")
    assert broken.where("NOT is_broken_retweet").count() == 0
    assert broken.count() == want.where("is_broken_retweet").count()


def test_forecast_never_below_last_seen(spark, sf_small):
    df = plans.retweet_count_forecast(spark, sf_small)
    assert df.where(F.col("forecast_count") < F.col("last_count")).count() == 0


def test_approximate_retweeters_within_five_percent(spark, sf_small):
    rts = st.retweets(st.first_deliveries(read_table(spark, sf_small, "statuses")))
    exact = {r["original_id"]: r["n"] for r in rts.groupBy("original_id").agg(
        F.count_distinct("user_id").alias("n")).collect()}
    for r in st.retweeters_per_original_approx(rts).collect():
        assert abs(r["approx_users"] - exact[r["original_id"]]) <= 0.05 * exact[r["original_id"]]


def test_hashtags_simple_lower_case(spark):
    rows = _status(spark, [(0, False, None, None), (1, False, None, None)]).collect()
    data = []
    for r, tags in zip(rows, [["İstanbul", "ΟΔΟΣ", "Tag", ""], ["tag", "TAG"]]):
        d = r.asDict()
        d["hashtags"] = tags
        data.append(d)
    df = spark.createDataFrame(data, STATUSES_SCHEMA)
    got = {r["tag"]: r["n_statuses"] for r in st.trending_hashtags(df).collect()}
    assert got == {"istanbul": 1, "οδοσ": 1, "tag": 2}


def test_text_preview_per_micro_batch(spark, sf_small, scratch):
    statuses = read_table(spark, sf_small, "statuses")
    incoming = os.path.join(scratch, "in")
    _write_pieces(statuses, incoming, 3)
    out = os.path.join(scratch, "preview")
    sts.start_text_preview(read_table_stream(spark, incoming, "statuses", 1), out,
                           os.path.join(scratch, "ckpt"), 10, trigger=None).awaitTermination()
    got = spark.read.parquet(out)
    assert got.select("batch").distinct().count() == 3
    pieces = sorted(p for p in os.listdir(os.path.join(incoming, "statuses.parquet")) if p.endswith(".parquet"))
    for batch, piece in enumerate(pieces):
        rows = spark.read.parquet(os.path.join(incoming, "statuses.parquet", piece)) \
            .orderBy("received_at", "status_id").limit(10).collect()
        shown = got.where(F.col("batch") == batch).orderBy("position").collect()
        assert [r["status_id"] for r in shown] == [r["status_id"] for r in rows]
        assert [r["position"] for r in shown] == list(range(1, len(rows) + 1))


def test_counter_forecast_beats_last_value_on_held_out_time(spark, data_root):
    """Fit on the first 40 minutes, forecast the counters at the stream's
    end, and compare with the largest counter actually seen by then: the
    model must be closer on average than repeating the last value seen."""
    statuses = read_table(spark, os.path.join(data_root, "sf0.1"), "statuses")
    rts = st.retweets(st.first_deliveries(statuses)).cache()
    bounds = rts.agg(F.min("created_at"), F.max("created_at")).first()
    cut = bounds[0] + dt.timedelta(minutes=40)
    train = rts.where(F.col("created_at") < F.lit(cut))
    train_end = train.agg(F.max("created_at")).first()[0]
    horizon = int((bounds[1] - train_end).total_seconds())
    forecast = st.retweet_count_forecast(train, horizon)
    actual = rts.where(F.col("created_at") >= F.lit(cut)).groupBy("original_id").agg(
        F.max("retweet_count").alias("actual"))
    joined = forecast.join(actual, "original_id").where(F.col("n_observations") >= 2)
    err = joined.agg(
        F.avg(F.abs(F.col("forecast_count") - F.col("actual"))).alias("model"),
        F.avg(F.abs(F.col("last_count") - F.col("actual"))).alias("naive")).first()
    assert joined.count() > 10
    assert err["model"] < err["naive"]


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_counter_forecast_accuracy(spark, data_root, size):
    rows = plans.retweet_count_forecast_accuracy(spark, os.path.join(data_root, size)).collect()
    assert len(rows) == len({r.original_id for r in rows}) > 100
    assert all(r.error == abs(r.forecast_count - r.actual_count) for r in rows)
    assert sum(r.error for r in rows) < sum(abs(r.last_count - r.actual_count) for r in rows)


def test_text_preview_of_each_second(spark, sf_medium):
    """Compare every second of arrival with the table."""
    expected: dict = {}
    for r in sorted(read_table(spark, sf_medium, "statuses").select("received_at", "status_id").collect()):
        expected.setdefault(r.received_at.replace(microsecond=0), []).append(r.status_id)
    got: dict = {}
    for r in streams.status_text_preview(spark, sf_medium, 2).orderBy("received_at", "status_id").collect():
        got.setdefault(r.received_at.replace(microsecond=0), []).append(r.status_id)
        assert r.position == len(got[r.received_at.replace(microsecond=0)])
    assert got == {second: ids[:2] for second, ids in expected.items()}


def test_leaderboard_chained_after_ingest(spark, data_root, scratch):
    """Raw statuses (with conflicting redeliveries) are ingested, and the
    ingested table feeds the leaderboard stream; it equals the batch answer
    on the first deliveries."""
    statuses = read_table(spark, os.path.join(data_root, "odd"), "statuses")
    incoming = os.path.join(scratch, "in")
    _write_pieces(statuses, incoming, 3)
    silver = os.path.join(scratch, "silver")
    sts.start_status_ingest(read_table_stream(spark, incoming, "statuses", 1), silver,
                            os.path.join(scratch, "ckpt-ingest")).awaitTermination()
    marks = os.path.join(scratch, "marks")
    sts.end_stream(spark, marks)
    boards = os.path.join(scratch, "boards")
    sts.start_trending(sts.read_ingested_stream(spark, silver), "retweet_counts", boards,
                       os.path.join(scratch, "ckpt-boards"), deduplicate=False,
                       marks=sts.read_marks(spark, marks)).awaitTermination()
    got = sts.read_leaderboards(spark, boards)
    want = st.leaderboard(st.window_scores(st.retweets(st.first_deliveries(statuses)), "retweet_counts"),
                          "retweet_counts")
    assert sorted(map(tuple, got.select(*want.columns).collect())) == sorted(map(tuple, want.collect()))


def test_coordinated_retweeters_on_made_up_rows(spark):
    """Exactly ten seconds count, across time slots too; repeats count once."""
    rows = [(1, 7, 9.0), (1, 8, 19.0), (1, 8, 12.0), (2, 8, 100.0), (2, 7, 110.0), (3, 7, 200.0), (3, 8, 210.000001),
            (1, 9, 9.0), (2, 9, 300.0), (None, 7, 1.0), (None, 9, 1.0), (3, None, 200.0), (3, 9, 199.5), (1, 7, 9.0)]
    rts = spark.createDataFrame(rows, "original_id long, user_id long, s double").selectExpr(
        "original_id", "user_id", "timestamp_micros(bigint(round(s * 1000000))) AS created_at")
    assert sorted(map(tuple, st.coordinated_retweeters(rts).collect())) == [(7, 8, 2), (7, 9, 2)]
    assert st.coordinated_retweeters(rts.limit(0)).count() == 0


def test_one_popular_post_makes_no_pairs(spark):
    """Everybody retweets one post in the same second, and one more that nobody else does."""
    rts = spark.range(40_000).selectExpr("explode(array(-1, id)) AS original_id", "id AS user_id",
                                         "timestamp_seconds(id % 2) AS created_at")
    pair = spark.sql("SELECT o AS original_id, u AS user_id, timestamp_seconds(1) AS created_at "
                     "FROM VALUES (-1L), (-2L) AS a(o), VALUES (50000L), (50001L) AS b(u)")
    assert list(map(tuple, st.coordinated_retweeters(rts.unionByName(pair)).collect())) == [(50000, 50001, 2)]


@pytest.mark.parametrize("score", st.SCORES)
def test_leaderboards_from_slides_equal_those_of_each_window(spark, score):
    """Made-up retweets with many ties, also for other lengths and a part of the windows."""
    rts = spark.range(3_000).selectExpr(
        "timestamp_millis(pmod(xxhash64(id, 1), 200000)) AS created_at", "concat('t', pmod(xxhash64(id, 2), 40)) AS original_text",
        "pmod(xxhash64(id, 3), 4) AS retweet_count")
    for length_s, slide_s in ((60, 1), (20, 5)):
        slides = st.slide_scores(rts, score, floor_to_seconds(F.col("created_at"), slide_s)).cache()
        want = st.leaderboard(st.window_scores(rts, score, length_s, slide_s), score)
        last = F.unix_micros("window_end") - slide_s * 1_000_000
        for after, until in ((None, None), (50_000_000, 100_000_000)):
            got = st.slide_leaderboards(slides, score, 5, length_s, slide_s, after, until)
            some = want if after is None else want.where((last > after) & (last <= until))
            assert sorted(map(tuple, got.collect())) == sorted(map(tuple, some.collect()))
