"""Drop lines that other documents have too: menus, notices, signatures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SPACE = " \t\n\x0b\f\r"


def normalised(line: Column) -> Column:
    """The line without white space at its ends, with A-Z lower-cased."""
    stripped = F.btrim(line, F.lit(SPACE))
    ascii_only = F.char_length(stripped) == F.octet_length(stripped)
    return F.when(ascii_only, F.lower(stripped)).otherwise(F.translate(stripped, UPPER, UPPER.lower()))


def drop_shared_lines(docs: DataFrame, min_chars: int = 10, min_docs: int = 2) -> DataFrame:
    """Keep a line that ``min_docs`` or more documents share only in the one
    with the smallest ``doc_id``.

    Lines of ``docs`` (doc_id, text, any other columns) are compared by their
    normalised form; forms under ``min_chars`` characters are kept anywhere.
    Returns the rows with the remaining lines as ``text``, and ``n_lines``
    (before) and ``n_dropped``.

    A null text counts as one empty line and comes back as an empty text. A row
    without ``doc_id`` is returned whole and doesn't count as a document.
    Repeated rows are one document, and each loses the same lines.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = (docs.where(F.col("doc_id").isNotNull())
             .select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split(text, "\n", -1)))
             .select("doc_id", "text_hash", "pos", normalised(F.col("col")).alias("form"))
             .where(F.char_length("form") >= min_chars)
             # Together 96 bits, which don't collide by chance.
             .select("doc_id", "text_hash", "pos", F.xxhash64("form").alias("a"), F.hash("form").alias("b")))
    in_docs = F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")
    if min_docs == 2:
        shared = lines.groupBy("a", "b").agg(*in_docs).where("first_doc < last_doc")
    else:
        shared = (lines.groupBy("a", "b", "doc_id").agg(F.lit(1).alias("one"))
                  .groupBy("a", "b").agg(*in_docs, F.count("*").alias("n_docs")).where(F.col("n_docs") >= min_docs))
    dropped = (lines.join(shared.select("a", "b", "first_doc"), ["a", "b"])
               .where("doc_id > first_doc")
               .groupBy(F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_text"))
               .agg(F.collect_list("pos").alias("_dropped")))
    split = F.split(text, "\n", -1)
    places = F.sequence(F.lit(0), F.size("_lines") - 1)
    kept = F.when(F.col("_dropped").isNull(), F.col("_lines")).otherwise(
        F.transform(F.array_except(places, "_dropped"), lambda at: F.get("_lines", at)))
    return (docs.join(dropped, (docs.doc_id == F.col("_doc")) & (F.xxhash64(docs.text) == F.col("_text")), "left")
            .withColumn("_lines", split).withColumn("_kept", kept)
            .withColumns({"text": F.array_join("_kept", "\n"), "n_lines": F.size("_lines").cast("long"),
                          "n_dropped": (F.size("_lines") - F.size("_kept")).cast("long")})
            .drop("_doc", "_text", "_dropped", "_lines", "_kept"))
