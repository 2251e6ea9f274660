"""Tests that each job with a reference SQL query returns the same result as that query."""

import importlib
import inspect
import pkgutil

import pytest

import lagwood.plans
from tests.support import assert_same_table, run_sql


def _discover_jobs_with_sql():
    for module_info in pkgutil.iter_modules(lagwood.plans.__path__, "lagwood.plans."):
        if module_info.name.endswith("_sql") and not module_info.name.endswith(
            "shared_sql"
        ):
            statements = vars(importlib.import_module(module_info.name))
            jobs = vars(importlib.import_module(module_info.name.removesuffix("_sql")))
            for name, job in jobs.items():
                if inspect.isfunction(job) and isinstance(
                    statements.get(name.upper()), str
                ):
                    yield pytest.param(job, statements[name.upper()], id=name)


JOBS_WITH_SQL = list(_discover_jobs_with_sql())


@pytest.mark.parametrize(("job", "sql"), JOBS_WITH_SQL)
def test_job_matches_sql_on_sample_data(spark, medium_data, job, sql):
    expected = run_sql(sql, medium_data)
    assert len(expected) > 0
    assert_same_table(job(spark, medium_data), expected)


@pytest.mark.parametrize(("job", "sql"), JOBS_WITH_SQL)
def test_job_matches_sql_on_edge_cases(spark, odd_data, job, sql):
    assert_same_table(job(spark, odd_data), run_sql(sql, odd_data))
