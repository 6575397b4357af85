"""Exact and approximate lower quantiles against a brute-force computation."""

from __future__ import annotations

import math
import random

import pytest

from postpulse.operators.quantiles import exact_lower_quantile


def _lower(values, p):
    ordered = sorted(values)
    return ordered[math.ceil(p * len(ordered)) - 1]


@pytest.fixture
def uncoalesced(spark):
    """Keeps small partitions apart, so that a group spans several of them."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    yield
    spark.conf.set(setting, before)


@pytest.mark.parametrize("p", [0.0001, 0.25, 0.5, 0.75, 0.9, 1.0])
def test_exact_quantile_matches_brute_force(spark, uncoalesced, p):
    rng = random.Random(5)
    rows = []
    # made-up groups: one hot group with many repeated values, small groups,
    # a NULL group key, a group of NULL values only and a one-value group
    for _ in range(20_000):
        rows.append(("hot", rng.choice([rng.randint(0, 50), rng.randint(0, 10 ** 6)])))
    for g in range(30):
        for _ in range(rng.randint(1, 40)):
            rows.append((f"g{g}", rng.randint(-5, 5)))
    rows += [(None, 3), (None, 1), (None, 2), ("nulls", None), ("one", 42)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(7)
    got = {r.k: r.quantile for r in exact_lower_quantile(df, ["k"], "v", p).collect()}
    groups = {}
    for k, v in rows:
        if v is not None:
            groups.setdefault(k, []).append(v)
    assert got == {k: _lower(vs, p) for k, vs in groups.items()}


def test_groups_without_values_are_absent(spark):
    df = spark.createDataFrame([("a", None), (None, None)], "k string, v int")
    assert exact_lower_quantile(df, ["k"], "v").collect() == []
