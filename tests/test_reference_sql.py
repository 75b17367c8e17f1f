"""Every job equals its reference SQL, on the regular tables and on the odd ones."""

from __future__ import annotations

import pytest

from eventlens.plans import jobs
from eventlens.plans import reference_sql as R
from tests.compare import assert_same, duckdb_over

NAMES = sorted(n[: -len("_SQL")].lower() for n in dir(R) if n.endswith("_SQL"))
# Approximate jobs are checked against their error bounds elsewhere.
EXACT = [n for n in NAMES if not n.startswith("approx_distinct")]


@pytest.fixture(scope="module")
def duck_sf(sf001):
    return duckdb_over(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return duckdb_over(odd_dir)


@pytest.mark.parametrize("name", EXACT)
def test_matches_reference_sf001(spark, sf001, duck_sf, name):
    assert_same(getattr(jobs, name)(spark, sf001), duck_sf, getattr(R, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", EXACT)
def test_matches_reference_odd(spark, odd_dir, duck_odd, name):
    assert_same(getattr(jobs, name)(spark, odd_dir), duck_odd, getattr(R, name.upper() + "_SQL"))
