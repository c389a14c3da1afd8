"""Readers of the original file formats, checked by exact round trips from
the tables: render a table as files, read them back, compare."""

from __future__ import annotations

import gzip
import os

from pyspark.sql import functions as F

from quadrant.operators import pageviews as pv
from quadrant.sources import (
    read_credit_list,
    read_fastq_files,
    read_pagecount_dumps,
    read_status_stream,
    read_table,
)


def test_pagecount_dumps_round_trip(spark, sf_small, scratch):
    table = read_table(spark, sf_small, "pagecount_lines")
    rows = table.orderBy("line_id").collect()
    by_hour: dict = {}
    for r in rows:
        by_hour.setdefault(r["dump_hour"], []).append(r["line"])
    folder = os.path.join(scratch, "dumps")
    os.makedirs(folder)
    for hour, lines in by_hour.items():
        name = f"pagecounts-{hour:%Y%m%d-%H%M%S}.gz"
        with gzip.open(os.path.join(folder, name), "wt", encoding="utf-8", newline="") as fh:
            fh.write("".join(line + "\n" for line in lines))
    back = read_pagecount_dumps(spark, folder)
    got: dict = {}
    for r in back.orderBy("line_id").collect():
        got.setdefault(r["dump_hour"], []).append(r["line"])
    assert got == by_hour
    assert back.select("line_id").distinct().count() == len(rows)
    hot_a = sorted(pv.hot_titles(pv.hits_by_title(pv.parse_pagecount_lines(table))).collect())
    hot_b = sorted(pv.hot_titles(pv.hits_by_title(pv.parse_pagecount_lines(back))).collect())
    assert hot_a == hot_b


def test_credit_list_round_trip(spark, sf_small, scratch):
    records = [r["record"] for r in read_table(spark, sf_small, "credit_records").orderBy("record_id").collect()]
    records = [r for r in records if not r.endswith("\n") and not r.startswith("\n")]
    path = os.path.join(scratch, "credits.list")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("\n\n".join(records))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        got = read_credit_list(spark, path).orderBy("record_id").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [r["record"] for r in got] == records
    assert [r["record_id"] for r in got] == list(range(len(records)))


def test_credit_list_latin1(spark, scratch):
    # Invented names with accents, stored in Latin-1 as old lists were.
    records = ["Müller, Jörg\tFilm À (1999)", "Ñúñez, Ana\tFilm À (1999)\n\t\t\tOtra (2001)"]
    path = os.path.join(scratch, "latin1.list")
    with open(path, "wb") as fh:
        fh.write("\n\n".join(records).encode("latin-1"))
    got = [r["record"] for r in read_credit_list(spark, path, encoding="ISO-8859-1").orderBy("record_id").collect()]
    assert got == records


def test_fastq_files_round_trip(spark, sf_small, scratch):
    table = read_table(spark, sf_small, "fastq_lines")
    folder = os.path.join(scratch, "fastq")
    os.makedirs(folder)
    files: dict = {}
    for r in table.orderBy("file_name", "line_no").collect():
        files.setdefault(r["file_name"], []).append(r["line"])
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(line + "\n" for line in lines))
    back = read_fastq_files(spark, folder)
    want = sorted(tuple(r) for r in table.select("file_name", "line_no", "line").collect())
    assert sorted(tuple(r) for r in back.collect()) == want


def test_status_json_stream(spark, sf_small, scratch):
    table = read_table(spark, sf_small, "statuses")
    folder = os.path.join(scratch, "json")
    table.repartition(3).write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(folder)
    stream = read_status_stream(spark, folder, max_files_per_trigger=1)
    query = (stream.writeStream.format("memory").queryName("status_json_round_trip")
             .option("checkpointLocation", os.path.join(scratch, "ckpt")).trigger(availableNow=True).start())
    query.awaitTermination()
    got = spark.table("status_json_round_trip")
    assert got.count() == table.count()
    assert got.exceptAll(table).count() == 0
    assert got.where(F.col("retweeted_status").isNotNull()).count() == \
        table.where(F.col("retweeted_status").isNotNull()).count()


def test_credit_list_crlf(spark, scratch):
    from quadrant.operators.graph import load_memberships
    # Invented records with Windows line endings.
    records = ["Ann\tT1  [x]\r\n\t\t\tT2", "Bob\tT2"]
    path = os.path.join(scratch, "crlf.list")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("\r\n\r\n".join(records) + "\r\n")
    got = read_credit_list(spark, path, delimiter="\r\n\r\n")
    rows = sorted((r["entity"], r["grp"]) for r in load_memberships(got).collect())
    assert rows == [("Ann", "T1"), ("Ann", "T2"), ("Bob", "T2")]
