"""The four raw input tables, read with explicit schemas.

Each table is one Parquet dataset ``<folder>/<name>.parquet``. Reading with a
fixed schema keeps every job independent of schema inference and lets the same
schema drive the streaming readers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PAGECOUNT_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType(), False),
    T.StructField("dump_hour", T.TimestampType(), False),
    T.StructField("line", T.StringType(), False),
])

CREDIT_RECORDS_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType(), False),
    T.StructField("record", T.StringType(), False),
])

RETWEETED_STATUS_TYPE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("retweet_count", T.LongType()),
])

STATUSES_SCHEMA = T.StructType([
    T.StructField("status_id", T.LongType(), False),
    T.StructField("created_at", T.TimestampType(), False),
    T.StructField("received_at", T.TimestampType(), False),
    T.StructField("user_id", T.LongType(), False),
    T.StructField("screen_name", T.StringType(), False),
    T.StructField("lang", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("is_retweet", T.BooleanType(), False),
    T.StructField("hashtags", T.ArrayType(T.StringType())),
    T.StructField("retweeted_status", RETWEETED_STATUS_TYPE),
])

FASTQ_LINES_SCHEMA = T.StructType([
    T.StructField("line_uid", T.LongType(), False),
    T.StructField("file_name", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
])

SCHEMAS = {
    "pagecount_lines": PAGECOUNT_LINES_SCHEMA,
    "credit_records": CREDIT_RECORDS_SCHEMA,
    "statuses": STATUSES_SCHEMA,
    "fastq_lines": FASTQ_LINES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its fixed schema.

    Nullability in the schema documents the promises; Parquet reads keep the
    file's own nullability, so no row is rejected here.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_table_stream(spark: SparkSession, folder: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a file stream.

    ``folder`` may hold the table as a single file ``<name>.parquet`` or as a
    folder of that name into which Parquet files arrive over time. New files
    must land directly in that folder (sub-folders are not listed), and should
    appear atomically (written elsewhere, then moved in).
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parque[t]")
