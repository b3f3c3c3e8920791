"""Every report with a SQL statement gives the DuckDB answer, on sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest

from lastmile import jobs
from lastmile.plans.report_sql import report_statements

from compare import assert_same

REPORTS = sorted(report_statements())


@pytest.mark.parametrize("name", REPORTS)
def test_matches_sql_sf001(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), sf001, report_statements()[name])


@pytest.mark.parametrize("name", REPORTS)
def test_matches_sql_odd(spark, odd_dir, name):
    assert_same(getattr(jobs, name)(spark, odd_dir), odd_dir, report_statements()[name])
