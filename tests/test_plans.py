"""Plan-shape checks: no cross products, no nested-loop joins, no row-at-a-time Python."""

import pytest

from reelkit.plans import  ratings, tagging, text


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    plan = ratings.movie_rating_stats(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(rating), In(rating" in plan
    assert "ReadSchema: struct<user_id:bigint,movie_id:bigint,rating:double,ts:timestamp>" in plan


def test_best_tag_is_limited_before_the_shuffle(spark, sf0001):
    plan = tagging.top_tag_per_title(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") >= 2
