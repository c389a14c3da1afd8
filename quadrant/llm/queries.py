"""The text operators applied to whole tables.

Each function takes a session and the folder that holds the tables as
``<name>.parquet``. Tokenizer files come from the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrant.llm.attribution import section_token_counts
from quadrant.llm.decontamination import find_benchmark_passages
from quadrant.llm.languages import fit_languages, label_languages
from quadrant.llm.line_dedup import drop_shared_lines
from quadrant.llm.main_text import extract_main_text
from quadrant.llm.near_duplicates import group_near_duplicates
from quadrant.llm.packing import pack_documents
from quadrant.llm.passages import shared_passages
from quadrant.llm.quality import measure_quality
from quadrant.llm.token_store import read_token_store, write_token_store
from quadrant.llm.url_filter import host_and_path, judge_urls
from quadrant.session import scratch_path

URL_RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
             ("com/fr/", "allow"), ("com/de/", "block"))
#: A site is unwanted if a part of its name is one of these words.
UNWANTED_SITES = "ads adult bets casino pills spam"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each page by its URL: fixed rules first, then a list of
    unwanted sites found among the pages' own hosts."""
    pages = read(spark, folder, "pages").select("page_id", "url")
    word = "|".join(UNWANTED_SITES.split())
    site = F.regexp_extract(host_and_path(F.col("url"))[0], rf"(?:^|\.)((?:[^.]*-)?(?:{word})(?:-[^.]*)?\..*)$", 1)
    unwanted = (pages.select(site.alias("entry")).where("entry != ''").distinct()
                .select("entry", F.lit("block").alias("verdict"), F.lit(0).alias("priority")))
    rules = spark.createDataFrame([(*rule, 1) for rule in URL_RULES], unwanted.schema)
    return judge_urls(pages, rules.unionByName(unwanted)).select(
        "page_id", "host", "path", F.when(F.col("entry").isin([r for r, _ in URL_RULES]), F.col("entry")).alias("rule"),
        "verdict")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens."""
    pieces = pack_documents(read(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents read like prose: long enough, not mostly repeated
    phrases, and neither too easy nor too hard to compress."""
    measured = measure_quality(read(spark, folder, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & F.col("in_band"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document has too, up to
    small differences."""
    return shared_passages(read(spark, folder, "documents"))


def line_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses because an earlier one has them."""
    rows = drop_shared_lines(read(spark, folder, "documents").select("doc_id", "text"))
    return rows.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by nine tenths of their runs of three words."""
    return group_near_duplicates(read(spark, folder, "documents"), size=3, percent=90)


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a token store, and read each back by its key."""
    path = scratch_path(spark, "tokens")
    write_token_store(read(spark, folder, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return read_token_store(spark, path)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and of which ones."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = find_benchmark_passages(docs, read(spark, folder, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.past - s.first)
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's main language. A third of the documents, picked by a
    checksum of their id, is held out from learning, to measure accuracy."""
    docs = read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_languages(docs.where(~held_out))
    return label_languages(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def section_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens of every line of every document, as training will see them."""
    return section_token_counts(read(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page, without what surrounds it."""
    texts = extract_main_text(read(spark, folder, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
