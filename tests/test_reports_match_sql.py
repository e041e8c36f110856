"""Every report job agrees with its DuckDB statement on the test tables, including odd rows."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, duckdb_result
from voltcast.plans import reports
from voltcast.plans.reports_sql import REPORTS_SQL

FOLDERS = ("sf0.001", "odd", "sf0.01")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(REPORTS_SQL))
def test_report_matches_sql(spark, root, folder, name):
    path = f"{root}/{folder}"
    expected = duckdb_result(path, REPORTS_SQL[name])
    assert_same(getattr(reports, name)(spark, path), expected)
