"""Heavy hitters against exact sums, on skewed and on flat weights."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quadrant.operators.heavy_hitters import heavy_hitters
from quadrant.plans import pageviews as plans
from quadrant.operators import pageviews as pv


def check_bounds(exact: dict, found: dict, share: float) -> None:
    total = sum(exact.values())
    assert {k for k, n in exact.items() if n >= share * total} <= set(found)
    for key, estimate in found.items():
        assert exact[key] >= share * total / 2
        assert exact[key] <= estimate <= exact[key] + share * total / 2


@pytest.mark.parametrize("weight", ["1", "1 + 2000000 div (1 + k * k)", "k % 3", "if(k < 40, 500, 1)"])
def test_estimates_keep_their_bounds(spark, weight):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    try:
        rows = spark.range(0, 40_000, 1, 5).selectExpr("nullif(id * 7919 % 9973, 5) AS k").selectExpr(
            "k", "concat('key ', k % 7) AS text", f"coalesce({weight}, 9000) AS w")
        exact = {(r.k, r.text): r.n for r in rows.groupBy("k", "text").agg(F.sum("w").alias("n")).collect()}
        found = heavy_hitters(rows, ["k", "text"], "w", 0.01, "estimate").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(found) == len({(r.k, r.text) for r in found})
    check_bounds(exact, {(r.k, r.text): r.estimate for r in found}, 0.01)


def test_no_rows(spark):
    assert heavy_hitters(spark.createDataFrame([], "k long, w long"), ["k"], "w", 0.1, "n").count() == 0


def test_pages_keep_their_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    totals = pv.valid_records(plans._records(spark, folder)).groupBy("project_code", "page_title").agg(
        F.sum("num_hits").alias("n"))
    found = plans.heavy_hitter_titles_approx(spark, folder).collect()
    assert found
    check_bounds({(r.project_code, r.page_title): r.n for r in totals.collect()},
                 {(r.project_code, r.page_title): r.est_hits for r in found}, 0.001)
