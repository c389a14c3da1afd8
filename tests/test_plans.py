"""Physical-plan checks: scans read only the columns they need, rankings use
Spark's top-k operators, and no plan falls back to a Cartesian product or a
Python evaluation node (except the title decoder, which is Arrow-batched)."""

from __future__ import annotations

import pytest

from quadrant.plans import graph, pageviews, statuses


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_histogram_scan_reads_only_the_line(spark, sf_small):
    plan = _plan(pageviews.english_title_hits(spark, sf_small))
    assert "ReadSchema: struct<line:string>" in plan


@pytest.mark.parametrize("query", [
    pageviews.english_title_hits, pageviews.top_titles_per_project_hour, pageviews.rising_english_titles,
    pageviews.hot_titles_top_k, graph.cooccurrence_edges, graph.most_connected_entities,
    graph.repeat_collaborations, statuses.trending_value_counts, statuses.trending_counter_spread,
    statuses.retweet_bursts, statuses.most_active_retweeters,
    
])
def test_no_cartesian_or_python(spark, sf_small, query):
    plan = _plan(query(spark, sf_small))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad


@pytest.mark.parametrize("query,operator", [
    (pageviews.top_titles_per_project_hour, "WindowGroupLimit"),
    (statuses.trending_retweet_counts, "WindowGroupLimit"),
    (pageviews.hot_titles_top_k, "TakeOrderedAndProject"),
])
def test_top_k_operators(spark, sf_small, query, operator):
    assert operator in _plan(query(spark, sf_small))


def test_decoder_is_arrow_batched(spark, sf_small):
    plan = _plan(pageviews.english_title_hits_decoded(spark, sf_small))
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan


def test_duplicate_check_hash_aggregates_the_table(spark, sf_small):
    plan = _plan(statuses.duplicate_deliveries(spark, sf_small))
    assert "HashAggregate" in plan
    assert "LeftSemi" in plan
