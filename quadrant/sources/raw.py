"""Readers for the inputs in their original file formats.

* hourly page-view dumps (``pagecounts-YYYYMMDD-HHMMSS[.gz]``), one record
  per line;
* a credit list, one record per blank-line-separated block;
* FASTQ files, four lines per record;
* statuses as a file stream of JSON (or any format with the fixed schema).

Each returns the columns of the matching table, so every job runs unchanged on
either source. Numbering follows file order without sending a file through a
single task (see ``read_indexed_lines``); a gzip file is one split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrant.sources.tables import STATUSES_SCHEMA
from quadrant.sources.text import read_indexed_lines

_DUMP_STAMP = r"(\d{4})(\d{2})(\d{2})-(\d{2})(\d{2})(\d{2})"


def read_pagecount_dumps(spark: SparkSession, path: str) -> DataFrame:
    """``(line_id, dump_hour, line)`` from hourly dump files under ``path``.

    The hour comes from the file name (UTC). ``line_id`` is
    ``hour_number * 2^32 + position in the file``: unique, and increasing in
    file order within a dump. Lines keep a trailing ``\\r``.
    """
    lines = read_indexed_lines(spark, path, strip_cr=False)
    parts = [F.regexp_extract("file", _DUMP_STAMP, i).cast("int") for i in range(1, 7)]
    hour = F.make_timestamp(*parts[:5], parts[5].cast("decimal(16,6)"), F.lit("UTC"))
    return lines.select(
        ((F.unix_seconds(hour) / 3600).cast("long") * F.lit(1 << 32) + F.col("line_index")).alias("line_id"),
        hour.alias("dump_hour"),
        "line",
    )


def read_credit_list(spark: SparkSession, path: str, encoding: str = "UTF-8",
                     delimiter: str = "\n\n") -> DataFrame:
    """``(file, record_id, record)``: blank-line-separated records in file
    order, ``record_id`` being the record's position in its file. Non-UTF-8
    lists (such as Latin-1) are decoded from the raw bytes; a list with CRLF
    line endings needs ``delimiter="\r\n\r\n"`` (the carriage returns left
    inside records are stripped when credits are parsed)."""
    records = read_indexed_lines(spark, path, strip_cr=False, line_sep=delimiter)
    text = F.col("line")
    if encoding.upper().replace("-", "") != "UTF8":
        text = F.decode(text.cast("binary"), encoding)
    return records.select("file", F.col("line_index").alias("record_id"), text.alias("record"))


def read_fastq_files(spark: SparkSession, path: str) -> DataFrame:
    """``(file_name, line_no, line)`` for every FASTQ file under ``path``;
    a trailing ``\\r`` is kept here and dropped when records are built."""
    lines = read_indexed_lines(spark, path, strip_cr=False)
    return lines.select(F.col("file").alias("file_name"), F.col("line_index").alias("line_no"), "line")


def read_status_stream(spark: SparkSession, path: str, fmt: str = "json",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Statuses arriving as files in ``path``, read as a stream with the fixed
    status schema (a replayable stand-in for a live feed)."""
    reader = spark.readStream.schema(STATUSES_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)
