"""Physical plans: pruned scans, no Python outside the UDF step, no window
over a whole table, and results that do not depend on partitioning."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from postpulse.plans import analytics, reports
from postpulse.plans.reports import all_reports, load_clean
from tests.compare import assert_same_bag


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^>]*>)", plan)


def _formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_report_scans_read_only_needed_columns(spark, sf0001):
    df = reports.run_top_category_by_country(spark, sf0001)
    formatted = _formatted(df)
    schemas = _read_schemas(formatted)
    assert "struct<index:bigint,category:string>" in schemas
    assert "struct<ind:bigint,country:string>" in schemas
    assert "PushedFilters: [IsNotNull(index)]" in formatted


@pytest.mark.parametrize("name", ["top_category_by_country", "top_poster_by_country",
                                  "median_followers_by_age_group", "users_joined_by_year"])
def test_reports_run_without_python(spark, sf0001, name):
    df = getattr(reports, f"run_{name}")(spark, sf0001)
    plan = _plan(df)
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_windows_are_always_partitioned(spark, sf0001):
    posts, geo, users = load_clean(spark, sf0001)
    frames = list(all_reports(posts, geo, users).values()) + [
        analytics.top3_categories_by_country(posts, geo),
        analytics.monthly_posts_trend(posts, geo),
        analytics.media_mix_by_category(posts)]
    for df in frames:
        for window in re.findall(r"Window \[[^\n]*", _plan(df)):
            # the plan prints "Window [functions], [partition keys], [order]"
            assert "], []" not in window, window


def test_reports_do_not_depend_on_partitioning(spark, odd):
    posts, geo, users = load_clean(spark, odd)
    base = all_reports(posts, geo, users)
    shuffled = all_reports(posts.repartition(11, "category"), geo.repartition(3),
                           users.repartition(5, F.col("age")))
    for name in base:
        assert_same_bag(shuffled[name].collect(), base[name].collect())
