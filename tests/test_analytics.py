"""Further reports against their reference SQL."""

from __future__ import annotations

import pytest

from postpulse.plans import analytics
from tests.compare import assert_matches_reference

RUNNERS = {
    "category_counts_by_country": analytics.run_category_counts_by_country,
    "top3_categories_by_country": analytics.run_top3_categories_by_country,
    "top_poster_by_category": analytics.run_top_poster_by_category,
    "media_mix_by_category": analytics.run_media_mix_by_category,
    "posts_by_country_year": analytics.run_posts_by_country_year,
    "category_share_by_year": analytics.run_category_share_by_year,
    "users_by_age_group": analytics.run_users_by_age_group,
    "age_group_mix_by_country": analytics.run_age_group_mix_by_country,
    "median_followers_by_country": analytics.run_median_followers_by_country,
    "follower_tiers_by_country": analytics.run_follower_tiers_by_country,
    "top_tags_by_category": analytics.run_top_tags_by_category,
    "geo_cell_counts": analytics.run_geo_cell_counts,
    "monthly_posts_trend": analytics.run_monthly_posts_trend,
    "poster_activity_span": analytics.run_poster_activity_span,
    "signup_to_first_post": analytics.run_signup_to_first_post,
    "join_year_cohort_posts": analytics.run_join_year_cohort_posts,
    "poster_country_reach": analytics.run_poster_country_reach,
    "follower_growth_by_poster": analytics.run_follower_growth_by_poster,
    "enriched_events": analytics.run_enriched_events,
    "posting_hour_profile": analytics.run_posting_hour_profile,
    "poster_category_affinity": analytics.run_poster_category_affinity,
    "trending_tags_by_month": analytics.run_trending_tags_by_month,
}


@pytest.mark.parametrize("name", sorted(RUNNERS))
def test_matches_reference_sf001(spark, sf001, name):
    assert_matches_reference(RUNNERS[name](spark, sf001), sf001, name)


@pytest.mark.parametrize("name", sorted(RUNNERS))
def test_matches_reference_odd(spark, odd, name):
    assert_matches_reference(RUNNERS[name](spark, odd), odd, name)
