"""Queries without an oracle statement, run on the folder of odd rows
(nulls, repeated rows, repeated keys): each must run, keep its columns and
respect its basic laws."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quadrant.plans import pageviews, statuses


def test_forecasts_are_finite_on_odd_rows(spark, data_root):
    folder = os.path.join(data_root, "odd")
    bad = statuses.retweet_count_forecast(spark, folder).where(
        F.col("forecast_count").isNull() | (F.col("forecast_count") < F.col("last_count"))).count()
    assert bad == 0
    neg = pageviews.pageview_next_hour_forecast(spark, folder).where(
        F.col("forecast_hits").isNull() | F.isnan("forecast_hits") | (F.col("forecast_hits") < 0)).count()
    assert neg == 0
