"""FASTQ operators on hand-made reads, and line numbering that must not
depend on split size or compression."""

from __future__ import annotations

import glob
import gzip
import os

import pytest
from quadrant.sources import read_indexed_lines

# Invented reads: three R1 records and two R2 records; a quality line starts
# with '@' and another with '+', so only position may decide the fields.
R1 = ["@r0/1", "ACGT", "+", "@III", "@r1/1", "GGCC", "+", "+III", "@r2/1", "TTAA", "+", "IIII"]
R2 = ["@r0/2", "TGCA", "+", "IIII", "@r1/2", "CCGG", "+", "IIII"]


def _lines(spark, files: dict[str, list[str]]):
    rows = []
    uid = 0
    for name, lines in files.items():
        for no, line in enumerate(lines):
            rows.append((uid, name, no, line))
            uid += 1
    return spark.createDataFrame(rows, "line_uid long, file_name string, line_no long, line string")


def _write_files(folder: str, texts: dict[str, str], compress: bool) -> None:
    os.makedirs(folder, exist_ok=True)
    for name, text in texts.items():
        if compress:
            with gzip.open(os.path.join(folder, name + ".gz"), "wt", encoding="utf-8") as fh:
                fh.write(text)
        else:
            with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
                fh.write(text)


def test_line_numbering_independent_of_splits(spark, scratch):
    texts = {
        "a.fastq": "".join(f"line {i} of a\n" for i in range(5000)),
        "b.fastq": "".join(f"b{i}\r\n" for i in range(3000)),
        "c.fastq": "",
    }
    expected = {(name, i, line.rstrip("\r"))
                for name, text in texts.items() for i, line in enumerate(text.split("\n")[:-1])}
    for compress, max_bytes in ((False, "4096"), (False, "134217728"), (True, "4096")):
        folder = os.path.join(scratch, f"files-{compress}-{max_bytes}")
        _write_files(folder, texts, compress)
        spark.conf.set("spark.sql.files.maxPartitionBytes", max_bytes)
        try:
            got = read_indexed_lines(spark, folder).collect()
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        norm = {(r["file"].removesuffix(".gz"), r["line_index"], r["line"]) for r in got}
        assert norm == expected
        assert len(got) == len(expected)
