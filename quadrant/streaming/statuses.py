"""Streaming jobs over a status stream.

* ``start_status_ingest``: fixed schema, each status once (its earliest
  delivery), retweet fields flattened, appended to a table partitioned by minute
  of created_at; broken retweets also go to a quarantine.
* ``start_trending``: the 60 s / 1 s sliding-window leaderboard. The stream's
  state adds up each key once per second, however many windows a second is part
  of. As the watermark closes seconds, their sums are put together to windows and
  ranked; each window is published once.
* ``start_text_preview``: the first texts of every micro-batch.

The watermark follows the newest retweet, so a quiet stream would keep its last
windows open. Time marks close them: rows that carry nothing but a time. They come
from a clock (``clock_marks``) while a stream is live, or from a folder
(``read_marks``), where ``end_stream`` puts them when a replay has ended.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quadrant.functions import minute_start
from quadrant.operators import statuses as st
from quadrant.session import IntermediateTables


def _trigger(writer, trigger: str | None):
    if trigger is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def deduplicated(stream: DataFrame, lateness: str = "20 minutes") -> DataFrame:
    """Drop redeliveries of a status_id seen within ``lateness`` of event time."""
    return stream.withWatermark("created_at", lateness).dropDuplicatesWithinWatermark(["status_id"])


def _path(spark: SparkSession, path: str):
    """A Hadoop path and its file system."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, path: str) -> bool:
    jpath, files = _path(spark, path)
    return files.exists(jpath)


#: Ids start with the millisecond of their status, so 2**40 of them span some four minutes.
ID_BLOCK_BITS = 40
#: A batch whose ids lie in more blocks than this looks through all of them.
MAX_BLOCKS = 1_000


def _seen_before(batch: DataFrame, folder: str, batch_id: int) -> DataFrame | None:
    """Ids that earlier batches wrote to ``folder``, from the blocks of ids that
    ``batch`` touches; None if there are none."""
    spark = batch.sparkSession
    if not _exists(spark, folder):
        return None
    blocks = batch.select(F.shiftright("status_id", ID_BLOCK_BITS)).distinct().limit(MAX_BLOCKS + 1).collect()
    paths = [folder]
    if len(blocks) <= MAX_BLOCKS:
        paths = [path for (block,) in blocks if _exists(spark, path := f"{folder}/id_block={block}")]
    if not paths:
        return None
    seen = spark.read.schema("status_id long, id_block long, batch long").option("basePath", folder).parquet(*paths)
    return seen.where(F.col("batch") < batch_id).select("status_id")


def start_status_ingest(stream: DataFrame, out: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Append each status once, flattened, to ``out/table`` and broken retweets
    to ``out/quarantine``.

    Of the deliveries in a micro-batch the one with the smallest received_at is
    kept, unless an earlier batch had the id already. Ids that were written lie
    in ``out/seen``, in blocks by value. A redelivery is found in its id's block
    however late it is and whatever else it says, and a batch reads only the
    blocks of its own ids. Each batch overwrites nothing but its own files, so
    one that is run again after a stop leaves no duplicates.

    ``trigger`` is a processing-time interval such as ``"1 second"``; None
    processes what is available and stops.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = (st.flatten(st.first_deliveries(batch))
                .withColumn("created_minute", minute_start(F.col("created_at")))
                .withColumn("batch", F.lit(batch_id).cast("long")))
        seen = _seen_before(batch, f"{out}/seen", batch_id)
        if seen is not None:
            rows = rows.join(seen, "status_id", "left_anti")
        rows = rows.persist()
        try:
            ids = rows.select("status_id", F.shiftright("status_id", ID_BLOCK_BITS).alias("id_block"), "batch")
            for name, parts, some in (("table", ["created_minute", "batch"], rows), ("seen", ["id_block", "batch"], ids),
                                      ("quarantine", ["batch"], rows.where("is_broken_retweet"))):
                (some.hint("rebalance", parts[0]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy(*parts).parquet(f"{out}/{name}"))
        finally:
            rows.unpersist()

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


INGESTED_SCHEMA = (
    "status_id bigint, created_at timestamp, received_at timestamp, user_id bigint, lang string, "
    "text string, is_retweet boolean, original_id bigint, original_text string, retweet_count bigint, "
    "is_broken_retweet boolean, created_minute timestamp, batch bigint"
)


def read_ingested(spark, out: str, name: str = "table") -> DataFrame:
    """The ingested statuses (or the quarantine) written by ``start_status_ingest``."""
    return spark.read.schema(INGESTED_SCHEMA).parquet(f"{out}/{name}")


def read_ingested_stream(spark, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The table written by ``start_status_ingest``, read as a file stream of
    nested statuses again (one row per status, earliest delivery)."""
    reader = spark.readStream.schema(INGESTED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    flat = reader.parquet(f"{out}/table")
    original = F.when(
        F.col("original_id").isNotNull() | F.col("original_text").isNotNull() | F.col("retweet_count").isNotNull()
        | (F.col("is_retweet") & ~F.col("is_broken_retweet")),
        F.struct(F.col("original_id").alias("id"), F.lit(None).cast("timestamp").alias("created_at"),
                 F.lit(None).cast("long").alias("user_id"), F.col("original_text").alias("text"),
                 F.col("retweet_count").alias("retweet_count")))
    return flat.select("status_id", "created_at", "received_at", "user_id", "lang", "text",
                       "is_retweet", original.alias("retweeted_status"))


def clock_marks(spark: SparkSession) -> DataFrame:
    """A time mark every second, for live streams."""
    return spark.readStream.format("rate").load().select(F.col("timestamp").alias("created_at"))


def read_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Time marks as they arrive in ``folder``, which may be empty but must exist."""
    return spark.readStream.schema("created_at timestamp").parquet(folder)


def write_marks(spark: SparkSession, folder: str, *times: datetime) -> None:
    """Tell the streams that read marks from ``folder`` that it is as late as ``times``."""
    marks = spark.createDataFrame([(time,) for time in times], "created_at timestamp")
    marks.coalesce(1).write.mode("append").parquet(folder)


def end_stream(spark: SparkSession, folder: str) -> None:
    """Tell the streams that read marks from ``folder`` that no status will
    follow. The first mark is the end, and the second closes it."""
    write_marks(spark, folder, datetime(9000, 1, 1), datetime(9001, 1, 1))


def start_trending(stream: DataFrame, score: str, out: str, checkpoint: str, k: int = 5,
                   lateness: str = "20 minutes", length_s: int = 60, slide_s: int = 1,
                   trigger: str | None = None, deduplicate: bool = True,
                   marks: DataFrame | None = None) -> StreamingQuery:
    """Publish each closed window's top ``k`` under ``out/batch=N``.

    ``score`` is one of ``value_counts``, ``counter_spread`` or
    ``retweet_counts`` (see ``quadrant.operators.statuses.window_scores``).
    A window closes ``lateness`` after its end, by the times of later retweets
    or of ``marks (created_at)``, a stream of time marks.

    Besides Spark's own state, the checkpoint folder keeps the closed slides of
    the last ``length_s`` seconds, which later windows need too. Each batch
    writes its own copy, so one that is run again publishes the same windows.

    On raw statuses, redeliveries are dropped within ``lateness`` by Spark's
    streaming deduplication, which keeps an arbitrary copy when two arrive in
    one micro-batch. Reading the ingested table instead
    (``read_ingested_stream``, which kept the earliest delivery) with
    ``deduplicate=False`` chains the two jobs: raw -> deduplicated -> ranked.
    """
    if length_s % slide_s:
        raise ValueError("window length must be a multiple of the slide")
    rts = st.scoring_input(st.retweets(stream), score)
    if marks is not None:
        # Marks are joined last, since Spark would move a filter on texts ahead of the watermark.
        rts = rts.unionByName(marks, allowMissingColumns=True)
    source = deduplicated(rts, lateness) if deduplicate else rts.withWatermark("created_at", lateness)
    closed = (st.slide_scores(source, score, F.window("created_at", f"{slide_s} seconds"))
              .withColumn("bucket", F.col("bucket.start")))
    recent = IntermediateTables(stream.sparkSession)
    micros = F.unix_micros("bucket")

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark, path = batch.sparkSession, f"{checkpoint}/slides/batch={batch_id}"
        before, published = f"{checkpoint}/slides/batch={batch_id - 1}", None
        if batch_id:
            earlier = spark.read.schema(batch.schema).parquet(before)
            published = earlier.agg(F.max(micros)).first()[0]
            if published is not None:
                batch = batch.unionByName(earlier.where(micros > published - (length_s - slide_s) * 1_000_000))
        written = Observation()
        batch.observe(written, F.max(micros).alias("last")).write.mode("overwrite").parquet(path)
        last = written.get.get("last")
        # A window is complete with its last slide. If no slide has closed since, nothing is read.
        slides = spark.read.schema(batch.schema).parquet(path).where(
            F.col("original_text").isNotNull() & F.lit(last != published))
        boards = st.slide_leaderboards(slides, score, k, length_s, slide_s, after=published, until=last)
        boards.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
        recent.created.append(path)
        recent.drop_oldest(2)

    writer = (closed.writeStream.outputMode("append").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()


def read_leaderboards(spark, out: str) -> DataFrame:
    """All windows published so far by ``start_trending``."""
    return spark.read.parquet(out).drop("batch")


def start_text_preview(stream: DataFrame, out: str, checkpoint: str, n: int = 10,
                       trigger: str | None = "1 second", echo: bool = False,
                       by_second: bool = False) -> StreamingQuery:
    """Write the first ``n`` texts (by arrival) of each micro-batch to
    ``out/batch=N`` as ``(position, status_id, received_at, text)``; with
    ``echo`` also print them on the console of the Spark driver.

    A replay brings many seconds in one micro-batch. ``by_second`` then keeps
    the first ``n`` texts of each second of arrival, as a live stream would.
    """

    def preview(batch: DataFrame, batch_id: int) -> None:
        head = batch.select("status_id", "received_at", "text")
        if by_second:
            second = Window.partitionBy(F.date_trunc("second", "received_at")).orderBy("received_at", "status_id")
            numbered = head.withColumn("position", F.row_number().over(second)).where(F.col("position") <= n)
        else:
            numbered = head.orderBy("received_at", "status_id").limit(n).withColumn(
                "position", F.row_number().over(Window.orderBy("received_at", "status_id")))
        numbered.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
        if echo:
            print(f"-- batch {batch_id}")
            for row in numbered.orderBy("received_at", "status_id").select("text").toLocalIterator():
                print(row["text"])

    writer = stream.writeStream.foreachBatch(preview).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()
