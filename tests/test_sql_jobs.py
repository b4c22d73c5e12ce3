"""Every job that has a SQL statement of its result must equal DuckDB's answer over the same tables."""

import importlib

import pytest

from tests.helpers import assert_same

MODULES = ["firewall", "restaurants", "vehicles", "particles", "purchases", "tweets", "friendships", "images",
           "buildings"]

CASES = []
for _m in MODULES:
    try:
        _mod = importlib.import_module(f"sparkmine.plans.{_m}")
    except ModuleNotFoundError:
        continue
    for _job, _sql in getattr(_mod, "SQL_CHECKS", []):
        CASES.append(pytest.param(_job, _sql, id=f"{_m}.{_job.__name__}"))


@pytest.mark.parametrize("job,sql", CASES)
def test_small_tables(spark, small, job, sql):
    assert_same(job(spark, small), small, sql)


@pytest.mark.parametrize("job,sql", CASES)
def test_odd_tables(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)
