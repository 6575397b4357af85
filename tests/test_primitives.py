"""Every building block applied to the tables, against its reference SQL."""

from __future__ import annotations

import pytest

from postpulse.plans import primitives
from postpulse.plans.sql import available
from tests.compare import assert_matches_reference

WITH_SQL = sorted(n[4:] for n in dir(primitives)
                  if n.startswith("run_") and n[4:] in set(available()))


@pytest.mark.parametrize("name", WITH_SQL)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference(spark, name, folder):
    from tests.conftest import data_dir
    source = data_dir(folder)
    runner = getattr(primitives, f"run_{name}")
    assert_matches_reference(runner(spark, source), source, name)
