"""Reports return the same rows from a persisted warehouse as from its source snapshot."""

import pytest

from tests.compare import assert_same_rows, run_reference_sql
from tidebook import plain_sql
from tidebook.analytics import queries as analytics
from tidebook.plans.build import build_all
from tidebook.plans.reports import REPORTS, store_reports
from tidebook.schema import RAW_TABLES
from tidebook.sources.snapshot import Snapshot


@pytest.fixture(scope="module")
def reports(spark, awkward):
    warehouse = Snapshot(spark, awkward).sandbox(*RAW_TABLES)
    build_all(warehouse)
    return {table.name: table.read() for table in store_reports(warehouse, REPORTS)}


@pytest.mark.parametrize(
    "name", [name for name in REPORTS if plain_sql.has_statement(name)]
)
def test_stored_report_matches_reference_sql(reports, awkward, name):
    assert_same_rows(reports[name], run_reference_sql(awkward, name))


def test_price_levels_from_stored_mart_match_snapshot_query(spark, reports, awkward):
    assert_same_rows(
        reports["country_price_levels"], analytics.country_price_levels(spark, awkward)
    )
