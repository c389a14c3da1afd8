"""Text sources: lines, blank-line-separated records, and numbered lines.

``read_indexed_lines`` numbers the lines of every file from 0 in file order
without gaps, across any number of input splits, without sending a file
through a single task. The recipe:

1. On the scan itself, tag each line with its file, the start of its split
   (``_metadata.file_block_start``) and ``monotonically_increasing_id()``, then
   write them as a table in the checkpoint folder, so the ids are fixed. Ids are
   consecutive within a task, and a
   task reads each split's lines in file order.
2. Per (file, split): count lines and take the smallest id.
3. Per file: add up the counts of the earlier splits (one row per split).
4. ``line_index = split offset + id - smallest id of the split``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quadrant.session import cut_lineage


def read_lines(spark: SparkSession, path: str, line_sep: str | None = "\n") -> DataFrame:
    """One row ``value`` per line. Gzip input is decompressed transparently.

    With ``line_sep="\\n"`` (the default) a carriage return stays in the line;
    pass ``None`` to also split on ``\\r\\n`` and ``\\r``.
    """
    reader = spark.read
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    return reader.text(path)


def read_records(spark: SparkSession, path: str, delimiter: str = "\n\n",
                 encoding: str = "UTF-8") -> DataFrame:
    """One row ``value`` per record, records being separated by ``delimiter``.

    Records are split by the text reader itself, so a multi-gigabyte list is
    read in parallel splits. Non-UTF-8 input is decoded from bytes.
    """
    df = spark.read.option("lineSep", delimiter).text(path)
    if encoding.upper().replace("-", "") != "UTF8":
        # The text reader keeps the raw bytes, so they can be decoded again.
        df = df.select(F.decode(F.col("value").cast("binary"), encoding).alias("value"))
    return df


def _basename(col: F.Column) -> F.Column:
    return F.regexp_extract(col, r"([^/]*)$", 1)


def read_indexed_lines(spark: SparkSession, path: str, strip_cr: bool = True,
                       partition_schema: str | None = None, line_sep: str = "\n") -> DataFrame:
    """Lines of every file under ``path`` as ``(file, line_index, line)``.

    ``file`` is the file name without its folder, ``line_index`` the position
    of the line in its file from 0. Lines are split on ``\n`` only; a trailing
    ``\r`` is removed when ``strip_cr`` is true. For a partitioned folder
    (``key=value`` sub-folders), ``partition_schema`` (DDL, e.g.
    ``"pair string, chunk int"``) adds those columns first, typed as given.
    ``line_sep`` may be longer than one character (``"\n\n"`` numbers
    blank-line-separated records instead of lines).
    """
    reader = spark.read.option("lineSep", line_sep)
    part_cols = []
    if partition_schema:
        reader = reader.schema(f"value string, {partition_schema}")
        part_cols = [f.name for f in T.DataType.fromDDL(partition_schema).fields]
    raw = (
        reader.text(path)
        .select(
            *part_cols,
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_id"),
            F.col("value").alias("line"),
        )
    )
    tagged = cut_lineage(raw)
    splits = tagged.groupBy("_path", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    line = F.col("line")
    if strip_cr:
        line = F.regexp_replace(line, r"\r\z", "")
    return (
        tagged.join(splits, ["_path", "_block"])
        .select(
            *part_cols,
            _basename(F.col("_path")).alias("file"),
            (F.col("_offset") + F.col("_id") - F.col("_first")).cast("long").alias("line_index"),
            line.alias("line"),
        )
    )
