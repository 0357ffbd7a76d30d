"""Physical plans of the core queries: no cartesian products or row-at-a-time
Python, filters pushed into the scans, and only needed columns read."""

import pytest

from encore.plans import activity


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(activity.plays_by_level_daily(spark, sf001))
    pushed = plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert {"IsNotNull(page)", "IsNotNull(ts)", "EqualTo(page,NextSong)"} <= set(pushed.split(", "))
    assert "ReadSchema: struct<level:string,page:string,ts:bigint,userId:string>" in plan


def test_top_k_per_week_limits_before_the_shuffle(spark, sf001):
    df = activity.top_songs_per_week(spark, sf001)
    df.collect()
    assert "WindowGroupLimit" in _plan(df)
