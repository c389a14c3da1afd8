"""Status-stream analysis: deduplication, retweet projection, sliding-window
leaderboards and per-minute/per-window summaries.

The same functions serve batch DataFrames and streaming DataFrames wherever
Structured Streaming allows (projections, filters, time-window aggregates);
batch-only steps are marked.

Sliding windows: a 60 s window sliding by 1 s puts every retweet in 60
windows. The leaderboards first combine retweets per (second, key) — count, min
and max all merge — and only then expand to the 60 windows, so a viral post
retweeted many times a second is expanded once per second, not once per
retweet. All aggregates combine per task before the shuffle, so the viral
original (a tenth of all rows) costs one partial row per task and key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadrant.functions import approx_distinct, floor_to_seconds, minute_start
from quadrant.operators.heavy_hitters import heavy_hitters
from quadrant.operators.ordering import first_by, global_top_k, top_k
from quadrant.session import IntermediateTables

FLAT_COLUMNS = ["status_id", "created_at", "received_at", "user_id", "lang", "text",
                "is_retweet", "original_id", "original_text", "retweet_count",
                "is_broken_retweet"]


def first_deliveries(statuses: DataFrame) -> DataFrame:
    """One row per status_id: its delivery with the smallest received_at.

    Batch only. Planned as a window group limit, so each task keeps one row
    per id before the shuffle.
    """
    return first_by(statuses, ["status_id"], [F.col("received_at").asc()])


def flatten(statuses: DataFrame) -> DataFrame:
    """Lift the original post's id, text and counter to top-level columns and
    flag retweets whose original is missing. Streaming-safe."""
    rs = F.col("retweeted_status")
    return statuses.select(
        "status_id", "created_at", "received_at", "user_id", "lang", "text", "is_retweet",
        rs.getField("id").alias("original_id"),
        rs.getField("text").alias("original_text"),
        rs.getField("retweet_count").alias("retweet_count"),
        (F.col("is_retweet") & rs.isNull()).alias("is_broken_retweet"),
    )


def retweets(statuses: DataFrame) -> DataFrame:
    """Retweets with a known original: ``(status_id, created_at, user_id,
    original_id, original_text, retweet_count, original_author)``.
    Streaming-safe."""
    rs = F.col("retweeted_status")
    return statuses.where(F.col("is_retweet") & rs.isNotNull()).select(
        "status_id", "created_at", "user_id",
        rs.getField("id").alias("original_id"),
        rs.getField("text").alias("original_text"),
        rs.getField("retweet_count").alias("retweet_count"),
        rs.getField("user_id").alias("original_author"),
    )


# ------------------------------------------------------------ sliding windows

SCORES = ("value_counts", "counter_spread", "retweet_counts")


def scoring_input(rts: DataFrame, score: str) -> DataFrame:
    """Retweets that take part in a leaderboard, per scoring rule."""
    if score == "retweet_counts":
        return rts.where(F.col("original_text").isNotNull())
    if score in ("value_counts", "counter_spread"):
        return rts.where(F.col("original_text").isNotNull() & F.col("retweet_count").isNotNull())
    raise ValueError(f"unknown score {score!r}; expected one of {SCORES}")


def score_keys(score: str) -> list[str]:
    return ["original_text", "retweet_count"] if score == "value_counts" else ["original_text"]


def score_order(score: str) -> list[Column]:
    order = [F.col("score").desc(), F.col("original_text").asc()]
    if score == "value_counts":
        order.append(F.col("retweet_count").asc())
    return order


def assign_sliding_windows(rts: DataFrame, length_s: int = 60, slide_s: int = 1) -> DataFrame:
    """Every (retweet, window) with window_start <= created_at < window_end,
    windows of ``length_s`` seconds starting on multiples of ``slide_s``."""
    win = F.window("created_at", f"{length_s} seconds", f"{slide_s} seconds")
    return rts.select("status_id", win.alias("w")).select(
        "status_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"))


def slide_scores(rts: DataFrame, score: str, bucket: Column) -> DataFrame:
    """What each key adds to the windows that hold ``bucket``, one slide of time.
    ``rts`` holds what ``scoring_input`` left. Streaming-safe."""
    if score == "counter_spread":
        parts = [F.max("retweet_count").alias("_hi"), F.min("retweet_count").alias("_lo")]
    else:
        parts = [F.count(F.lit(1)).alias("_n")]
    return rts.groupBy(bucket.alias("bucket"), *score_keys(score)).agg(*parts)


def combine_slides(slides: DataFrame, score: str, length_s: int = 60, slide_s: int = 1) -> DataFrame:
    """``(window_block, window_start, window_end, *keys, score)`` of every window
    from its slides.

    As many windows as hold a slide make a block. A slide is sent to the one or
    two blocks whose windows hold it and repeated for each window only there, so
    the shuffle moves two rows per slide and key, and ranking needs no other.
    """
    n, slide = length_s // slide_s, slide_s * 1_000_000
    total = F.max("_hi") - F.min("_lo") if score == "counter_spread" else F.sum("_n")
    blocks = F.sequence(F.expr(f"floor((_last - {n - 1}) / {n})"), F.expr(f"floor(_last / {n})"))
    starts = F.sequence(F.greatest(F.expr(f"_last - {n - 1}"), F.expr(f"window_block * {n}")),
                        F.least("_last", F.expr(f"window_block * {n} + {n - 1}")))
    return (
        slides.withColumn("_last", F.expr(f"unix_micros(bucket) div {slide}"))
        .withColumn("window_block", F.explode(blocks)).repartition("window_block")
        .withColumn("_start", F.explode(starts))
        .groupBy("window_block", "_start", *score_keys(score)).agg(total.alias("score"))
        .select("window_block", F.timestamp_micros(F.col("_start") * slide).alias("window_start"),
                F.timestamp_micros(F.col("_start") * slide + length_s * 1_000_000).alias("window_end"),
                *score_keys(score), "score")
    )


def window_scores(rts: DataFrame, score: str, length_s: int = 60, slide_s: int = 1) -> DataFrame:
    """Batch: ``(window_block, window_start, window_end, *keys, score)`` for every
    window and key (see ``combine_slides``).

    ``value_counts`` counts equal (text, counter) pairs; ``counter_spread`` is
    the largest minus the smallest counter per text; ``retweet_counts`` counts
    retweets per text. Requires ``length_s`` to be a multiple of ``slide_s``.
    """
    if length_s % slide_s:
        raise ValueError("window length must be a multiple of the slide")
    slides = slide_scores(scoring_input(rts, score), score, floor_to_seconds(F.col("created_at"), slide_s))
    return combine_slides(slides, score, length_s, slide_s)


def leaderboard(scores: DataFrame, score: str, k: int = 5) -> DataFrame:
    """Top ``k`` per window: ``(window_start, window_end, rank, *keys, score)``."""
    ranked = top_k(scores, ["window_block", "window_start"], score_order(score), k)
    return ranked.select("window_start", "window_end", F.col("rank").cast("int"),
                         *score_keys(score), F.col("score").cast("long"))


def slide_leaderboards(slides: DataFrame, score: str, k: int = 5, length_s: int = 60, slide_s: int = 1,
                       after: int | None = None, until: int | None = None) -> DataFrame:
    """``leaderboard`` straight from slides, for large streams. ``after`` and
    ``until`` limit the windows by the time of their last slide, in microseconds.

    A key's score changes only where one of its slides enters or leaves the window.
    Of keys whose score stays the same over the same stretch of windows, only the
    first ``k`` can be on a leaderboard. So only they are repeated for each window,
    and a block of windows has a bounded number of stretches, however many keys.
    """
    n, slide = length_s // slide_s, slide_s * 1_000_000
    values = [name for name in ("_hi", "_lo", "_n") if name in slides.columns]
    blocks = F.sequence(F.expr(f"floor((_last - {n - 1}) / {n})"), F.expr(f"floor(_last / {n})"))
    first = f"window_block * {n}" if after is None else f"greatest(window_block * {n}, {after // slide - n + 2})"
    past = f"window_block * {n} + {n}" if until is None else f"least(window_block * {n} + {n}, {until // slide - n + 2})"
    held = f"filter(_slides, s -> s._last BETWEEN f AND f + {n - 1})"
    if score == "counter_spread":
        total = f"array_max(transform({held}, s -> s._hi)) - array_min(transform({held}, s -> s._lo))"
    else:
        total = f"nullif(aggregate({held}, 0L, (sum, s) -> sum + s._n), 0L)"
    stretches = (
        slides.withColumn("_last", F.expr(f"unix_micros(bucket) div {slide}"))
        .withColumn("window_block", F.explode(blocks))
        .groupBy("window_block", *score_keys(score)).agg(F.collect_list(F.struct("_last", *values)).alias("_slides"))
        .withColumn("_first", F.expr(first)).withColumn("_past", F.expr(past))
        .withColumn("_from", F.expr(
            f"array_sort(array_distinct(filter(flatten(transform(_slides, s -> array("
            f"greatest(s._last - {n - 1}, _first), greatest(s._last + 1, _first)))), f -> f < _past)))"))
        .select("window_block", *score_keys(score), F.expr(
            f"inline(transform(_from, (f, i) -> struct(f AS _start, coalesce(get(_from, i + 1), _past) - 1 AS _end, "
            f"{total} AS score)))"))
        .where("score IS NOT NULL"))
    kept = top_k(stretches, ["window_block", "_start", "_end"], score_order(score), k)
    windows = kept.withColumn("_start", F.explode(F.sequence("_start", "_end"))).select(
        "window_block", F.timestamp_micros(F.col("_start") * slide).alias("window_start"),
        F.timestamp_micros(F.col("_start") * slide + length_s * 1_000_000).alias("window_end"), *score_keys(score), "score")
    return leaderboard(windows, score, k)


# ------------------------------------------------------------ summaries

def status_texts(statuses: DataFrame) -> DataFrame:
    return first_deliveries(statuses).select("status_id", "text")


def minute_volume(statuses: DataFrame) -> DataFrame:
    """Statuses, retweets and distinct users per UTC minute of created_at."""
    return (
        statuses.withColumn("minute_start", minute_start(F.col("created_at")))
        .groupBy("minute_start").agg(
            F.count(F.lit(1)).alias("n_statuses"),
            F.count_if(F.col("is_retweet")).cast("long").alias("n_retweets"),
            F.count_distinct("user_id").alias("n_users"))
    )


def simple_lower(text: Column) -> Column:
    """Unicode simple lower-casing: one character to one character.

    Spark's ``lower`` applies the full mapping, which differs from the simple
    one only for capital I with dot above (full: ``i`` plus a combining dot)
    and for capital sigma at the end of a word (full: final sigma); those two
    are mapped to their simple lower case first.
    """
    return F.lower(F.translate(text, "\u0130\u03a3", "i\u03c3"))


def trending_hashtags(statuses: DataFrame, window_s: int = 300, k: int = 10) -> DataFrame:
    """The ``k`` most used tags per tumbling window (tags lower-cased with the
    simple case mapping, each counted once per status)."""
    tags = (
        statuses.select("status_id", floor_to_seconds(F.col("created_at"), window_s).alias("window_start"),
                        F.explode(F.array_distinct(F.transform("hashtags", simple_lower))).alias("tag"))
        .where(F.length("tag") > 0)
    )
    counts = tags.groupBy("window_start", "tag").agg(F.count(F.lit(1)).alias("n_statuses"))
    ranked = top_k(counts, ["window_start"], [F.col("n_statuses").desc(), F.col("tag").asc()], k)
    return ranked.select("window_start", F.col("rank").cast("int"), "tag", "n_statuses")


def language_mix(statuses: DataFrame, window_s: int = 300) -> DataFrame:
    """Statuses and retweets per tumbling window and language tag (null kept)."""
    return (
        statuses.withColumn("window_start", floor_to_seconds(F.col("created_at"), window_s))
        .groupBy("window_start", "lang").agg(
            F.count(F.lit(1)).alias("n_statuses"),
            F.count_if(F.col("is_retweet")).cast("long").alias("n_retweets"))
    )


def retweet_bursts(rts: DataFrame, gap_s: int = 300) -> DataFrame:
    """Each original's retweets grouped into bursts separated by more than
    ``gap_s`` seconds of quiet.

    Two retweets in the same ``gap_s``-long bucket are less than the gap
    apart, so they always share a burst. Retweets are therefore first
    combined per (original, bucket) with decomposable aggregates (combined
    per task before the shuffle, so a viral original costs one row per task
    and bucket), and only those bucket summaries, at most one per ``gap_s``
    of stream time per original, are ordered and split into bursts.
    """
    gap_us = gap_s * 1_000_000
    buckets = rts.groupBy("original_id", floor_to_seconds(F.col("created_at"), gap_s).alias("_b")).agg(
        F.min("created_at").alias("_lo"), F.max("created_at").alias("_hi"),
        F.count(F.lit(1)).alias("_n"), F.max("retweet_count").alias("_mx"))
    order = Window.partitionBy("original_id").orderBy("_lo")
    prev_hi = F.lag("_hi").over(order)
    starts = F.when(prev_hi.isNull() | (F.unix_micros("_lo") - F.unix_micros(prev_hi) > gap_us), 1).otherwise(0)
    numbered = buckets.withColumn("_start", starts).withColumn(
        "_burst", F.sum("_start").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("original_id", "_burst").agg(
        F.min("_lo").alias("burst_start"),
        F.timestamp_micros(F.unix_micros(F.max("_hi")) + gap_us).alias("burst_end"),
        F.sum("_n").alias("n_retweets"),
        F.max("_mx").alias("max_retweet_count"),
    ).drop("_burst")


def late_arrivals(statuses: DataFrame, limit_s: int = 60) -> DataFrame:
    """Per minute of created_at: statuses, those delayed more than ``limit_s``
    and the largest delay in seconds."""
    delay = (F.unix_micros("received_at") - F.unix_micros("created_at")) / 1e6
    return (
        statuses.select(minute_start(F.col("created_at")).alias("minute_start"), delay.alias("d"))
        .groupBy("minute_start").agg(
            F.count(F.lit(1)).alias("n_statuses"),
            F.count_if(F.col("d") > limit_s).cast("long").alias("n_late"),
            F.max("d").cast("double").alias("max_delay_seconds"))
    )


def duplicate_deliveries(statuses: DataFrame) -> DataFrame:
    """Status ids delivered more than once, and whether all copies are equal.

    Counts, arrival bounds and the smallest and largest 64-bit hash of the
    whole row are fixed-width, so the first pass is a hash aggregate combined
    per task. Copies with different hashes differ; only ids whose copies all
    hash alike are compared column by column, on their rows alone.
    """
    whole = F.struct(*[F.col(c) for c in statuses.columns])
    row_hash = F.xxhash64(*[F.col(c) for c in statuses.columns])
    stats = (
        statuses.groupBy("status_id").agg(
            F.count(F.lit(1)).alias("n_deliveries"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
            F.min(row_hash).alias("_hlo"), F.max(row_hash).alias("_hhi"))
        .where(F.col("n_deliveries") > 1)
    )
    alike = stats.where(F.col("_hlo") == F.col("_hhi")).select("status_id")
    exact = (
        statuses.join(alike, "status_id", "left_semi")
        .groupBy("status_id").agg(F.min(whole).alias("_lo"), F.max(whole).alias("_hi"))
        .select("status_id", F.col("_lo").eqNullSafe(F.col("_hi")).alias("_same"))
    )
    return stats.join(exact, "status_id", "left").select(
        "status_id", "n_deliveries", "first_received_at", "last_received_at",
        F.coalesce("_same", F.lit(False)).alias("identical"))


def retweeters_per_original_approx(rts: DataFrame) -> DataFrame:
    return rts.groupBy("original_id").agg(
        approx_distinct("user_id").alias("approx_users"),
        F.count(F.lit(1)).alias("n_retweets"))


def heavy_hitter_originals(rts: DataFrame, share: float = 0.01) -> DataFrame:
    """Originals with at least ``share`` of all retweets; see ``heavy_hitters``."""
    return heavy_hitters(rts.withColumn("one", F.lit(1)), ["original_id"], "one", share, "est_retweets")


def top_original_authors(rts: DataFrame, k: int = 20) -> DataFrame:
    per_author = (
        rts.where(F.col("original_author").isNotNull())
        .groupBy(F.col("original_author").alias("author_id")).agg(
            F.count(F.lit(1)).alias("n_retweets"),
            F.count_distinct("original_id").alias("n_originals"))
    )
    ranked = global_top_k(per_author, [F.col("n_retweets").desc(), F.col("author_id").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "author_id", "n_retweets", "n_originals")


def original_counter_range(rts: DataFrame) -> DataFrame:
    return rts.groupBy("original_id").agg(
        F.count(F.lit(1)).alias("n_retweets"),
        F.min("created_at").alias("first_seen"), F.max("created_at").alias("last_seen"),
        F.min("retweet_count").alias("min_count"), F.max("retweet_count").alias("max_count"))


def most_active_retweeters(statuses: DataFrame, k: int = 20) -> DataFrame:
    rt = F.col("is_retweet")
    per_user = statuses.groupBy("user_id").agg(
        F.count_if(rt).cast("long").alias("n_retweets"),
        F.count(F.lit(1)).alias("n_statuses"),
        F.count_distinct(F.when(rt, F.col("retweeted_status.id"))).alias("n_originals"))
    ranked = global_top_k(per_user, [F.col("n_retweets").desc(), F.col("user_id").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "user_id", "n_retweets", "n_statuses", "n_originals")


def coordinated_retweeters(rts: DataFrame, window_s: int = 10, min_originals: int = 2) -> DataFrame:
    """Pairs of users who retweeted at least ``min_originals`` same posts within
    ``window_s`` seconds of each other.

    Users who act together on two posts share that pair of posts, at about the same
    two times. So they meet by pairs of posts and time slots, and the many who meet
    on one popular post only are never paired. A user with k retweets has up to
    k * (k - 1) / 2 such pairs. The few with more than the square root of all
    retweets meet everybody on each post directly.
    """
    size, slot_size = window_s * 1_000_000, 4 * window_s * 1_000_000
    slot = lambda t: F.floor(F.col(t) / slot_size)
    slots = lambda t: F.explode(F.sequence(F.floor((F.col(t) - size) / slot_size), F.floor((F.col(t) + size) / slot_size)))
    near = lambda t, u: F.abs(F.col(t) - F.col(u)) <= size
    with IntermediateTables(rts.sparkSession) as tables:
        retweets = tables.cut(rts.where("original_id IS NOT NULL AND user_id IS NOT NULL").select(
            "original_id", "user_id", F.unix_micros("created_at").alias("t")).distinct())
        total = retweets.agg(F.count(F.lit(1))).scalar()
        users = tables.cut(
            retweets.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("original_id").alias("n_originals"))
            .where(F.col("n_originals") >= min_originals)
            .select("user_id", ((F.col("n") * F.col("n") > total) | F.lit(min_originals < 2)).alias("busy")))
        active = tables.cut(retweets.join(users, "user_id"))

        one = active.where("NOT busy").select("user_id", F.col("original_id").alias("g"), F.col("t").alias("t_g"))
        both = one.join(one.toDF("user_id", "h", "t_h"), "user_id").where("g < h")
        here = both.withColumn("slot_g", slot("t_g")).withColumn("slot_h", slot("t_h"))
        there = (both.toDF("other", "g", "s_g", "h", "s_h").withColumn("slot_g", slots("s_g"))
                 .withColumn("slot_h", slots("s_h")))
        shared = (here.join(there, ["g", "h", "slot_g", "slot_h"])
                  .where((F.col("user_id") < F.col("other")) & near("t_g", "s_g") & near("t_h", "s_h"))
                  .select(F.col("user_id").alias("user_a"), F.col("other").alias("user_b"), "g", "h")
                  .repartition("user_a", "user_b").distinct())
        # Of k shared posts there are k * (k - 1) / 2 pairs, which gives k.
        pairs = shared.groupBy("user_a", "user_b").agg(F.count(F.lit(1)).alias("n")).select(
            "user_a", "user_b", F.round((1 + F.sqrt(1 + 8 * F.col("n"))) / 2).cast("long").alias("n_originals"))

        met = (active.where("busy").select("original_id", "user_id", "t", slot("t").alias("slot"))
               .join(active.select("original_id", F.col("user_id").alias("other"), F.col("t").alias("s"), slots("t").alias("slot")),
                     ["original_id", "slot"])
               .where((F.col("user_id") != F.col("other")) & near("t", "s"))
               .select(F.least("user_id", "other").alias("user_a"), F.greatest("user_id", "other").alias("user_b"), "original_id")
               .distinct().groupBy("user_a", "user_b").agg(F.count(F.lit(1)).alias("n_originals")))
        return tables.keep(pairs.unionByName(met).where(F.col("n_originals") >= min_originals))


def _counter_lines(rts: DataFrame) -> DataFrame:
    """Per original the least-squares line of its counter against time: through
    ``(mean_t, mean_count)`` with a slope of at least 0, since the counter only
    grows. An original seen once, or at one moment, has slope 0."""
    t = _seconds("created_at")
    return rts.where("retweet_count IS NOT NULL").groupBy("original_id").agg(
        F.count(F.lit(1)).alias("n_observations"), F.max("retweet_count").alias("last_count"),
        F.avg(t).alias("mean_t"), F.avg("retweet_count").alias("mean_count"),
        F.greatest(F.regr_slope("retweet_count", t), F.lit(0.0)).alias("retweets_per_second"))


def _seconds(time: str | Column) -> Column:
    return F.unix_micros(time) / 1e6


def _counter_at(time: Column) -> Column:
    """The line's value at ``time``, and never less than the largest counter seen."""
    return F.greatest(F.col("mean_count") + F.col("retweets_per_second") * (_seconds(time) - F.col("mean_t")),
                      F.col("last_count").cast("double"))


def retweet_count_forecast(rts: DataFrame, horizon_s: int = 3600) -> DataFrame:
    """Forecast each original's lifetime counter ``horizon_s`` after the stream,
    by extending the line through its counters (see ``_counter_lines``)."""
    stream_end = rts.where("retweet_count IS NOT NULL").agg(F.max("created_at")).scalar()
    forecast_at = F.timestamp_micros(F.unix_micros(stream_end) + F.lit(horizon_s * 1_000_000))
    return _counter_lines(rts).select(
        "original_id", "n_observations", "last_count", forecast_at.alias("forecast_at"), "retweets_per_second",
        F.round(_counter_at(forecast_at)).cast("long").alias("forecast_count"))


def retweet_count_forecast_accuracy(rts: DataFrame, horizon_s: int = 1800) -> DataFrame:
    """Compare the counter forecast with counters seen later in the stream.

    The model learns from all but the last ``horizon_s`` seconds. Each original
    seen both before and in them is forecast for its latest retweet; of several
    at that moment the one with the largest counter counts.
    """
    data = rts.where("original_id IS NOT NULL AND retweet_count IS NOT NULL")
    cut = data.agg(F.max("created_at")).scalar() - F.make_dt_interval(secs=F.lit(horizon_s))
    later = data.where(F.col("created_at") >= cut).groupBy("original_id").agg(
        F.max(F.struct("created_at", "retweet_count")).alias("latest"))
    forecast = _counter_lines(data.where(F.col("created_at") < cut)).join(later, "original_id").select(
        "original_id", F.col("latest.created_at").alias("seen_at"), "last_count",
        F.col("latest.retweet_count").alias("actual_count"), _counter_at(F.col("latest.created_at")).alias("forecast_count"))
    return forecast.withColumn("error", F.abs(F.col("forecast_count") - F.col("actual_count")))
