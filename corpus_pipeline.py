"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept. Stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrant.llm.decontamination import find_benchmark_passages
from quadrant.llm.languages import UNKNOWN, fit_languages, label_languages
from quadrant.llm.line_dedup import drop_shared_lines
from quadrant.llm.near_duplicates import group_near_duplicates
from quadrant.llm.packing import pack_documents
from quadrant.llm.queries import read, tokenizer_file
from quadrant.session import IntermediateTables


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters, and those where no language that the
    labelled documents teach has half of the letters."""
    labelled = label_languages(docs, fit_languages(docs))
    return labelled.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= 0.5)).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep a line that documents share only in the first of them. Documents
    that have nothing else go."""
    rows = drop_shared_lines(docs).where((F.col("n_dropped") == 0) | (F.btrim("text") != ""))
    return rows.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group that has four fifths of its runs
    of five words in common. Rows without an id stay."""
    groups = group_near_duplicates(docs, size=5, percent=80)
    return docs.join(groups.where("component_id != doc_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    found = find_benchmark_passages(docs, read(spark, folder, "benchmark"))
    return found.where(F.size("spans") == 0).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of all that is left, packed into sequences of 2,048."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_documents),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the stages to ``documents`` in ``folder``, writing what each keeps."""
    docs = read(spark, folder, "documents")
    with IntermediateTables(spark) as tables:
        for _, stage in STAGES[:-1]:
            docs = tables.cut(stage(spark, docs, folder))
        return tables.keep(STAGES[-1][1](spark, docs, folder))
