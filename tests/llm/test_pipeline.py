"""The whole pipeline over the table data and over odd made-up rows."""

from __future__ import annotations

import os

import corpus_pipeline
from quadrant.session import scratch_path
from tests.llm.rows import ODD, documents


def test_stages_on_odd_rows(spark, sf_small):
    tables = scratch_path(spark, "tables")
    shared = "a notice that is on every page"
    texts = [*ODD, *((100 + k, f"{shared}\nThe document number {k} has words of its own, {k * 7} of them") for k in range(20)),
             (200, "same words as the next one " * 9), (201, "same words as the next one " * 9 + "end")]
    documents(spark, texts).write.parquet(f"{tables}/documents.parquet")
    item = "The document number 5 has words of its own, 35 of them"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tables}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{tables}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, tables)
        assert after.columns == docs.columns
        after.write.parquet(path := scratch_path(spark, name))
        docs = spark.read.parquet(path)
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    assert {1, 2, 3} & set(kept["language"]) == set() and {4, 7, 9, None, 100} <= set(kept["language"])
    assert [k for k, t in kept["line_dedup"].items() if shared in t] == [100]
    assert 200 in kept["near_duplicates"] and 201 not in kept["near_duplicates"]
    assert set(kept["near_duplicates"]) - set(kept["decontamination"]) == {105}
    packed = corpus_pipeline.run(spark, tables)
    assert {r.doc_id for r in packed.collect()} == set(kept["decontamination"])


def test_most_documents_stay(spark, sf_small):
    packed = corpus_pipeline.run(spark, sf_small)
    total = spark.read.parquet(os.path.join(sf_small, "documents.parquet")).count()
    assert packed.select("doc_id").distinct().count() > 0.6 * total
