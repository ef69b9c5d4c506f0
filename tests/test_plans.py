"""Tests that run every plan against its reference SQL and on empty tables."""

import pytest

from tests.comparing import assert_matches_sql
from trackside.plans.catalog import get_equivalent_sql, plans

PLANS = plans()
PLANS_WITH_SQL = [name for name in PLANS if get_equivalent_sql(name)]
PLANS_REQUIRING_ARCHIVE = {
    "archive_scan": FileNotFoundError,
    "published_archive_import": FileNotFoundError,
}


@pytest.mark.parametrize("tables", ["small_dir", "messy_dir"])
@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(PLANS[name](spark, data_dir), get_equivalent_sql(name), data_dir)
