"""Compare every query that has a SQL equivalent against DuckDB on the same tables."""

from importlib import import_module

import pytest

from tests.hostile_data import write_adversarial_dataset
from tests.support import assert_same_table, data_dir, pair_queries_with_sql, run_sql

PACKAGES = (
    "staging partners warehouse quality reports anomalies model streaming".split()
)
CASES = {
    f"{package}.{name}": case
    for package in PACKAGES
    for name, case in pair_queries_with_sql(
        import_module(f"offblock.{package}.queries"),
        import_module(f"offblock.{package}.expected_sql"),
    ).items()
}
# Upstream queries that all others depend on, plus queries with their own numeric edge cases.
ROUGH_CASES = (
    "staging.enriched_flights",
    "partners.line_audit",
    "partners.header_mapping",
    "partners.partner_flights",
    "partners.staged_partner_flights",
    "partners.partner_notices",
    "warehouse.flight_facts",
    "warehouse.weather_dimension",
    "quality.feed_field_profile",
    "quality.ambiguous_notice_keys",
    "quality.warehouse_audit",
    "reports.weather_sensitivity",
    "reports.filter_options",
    "reports.knock_on_delays",
    "anomalies.rolling_baseline",
    "model.encoded_requests",
    "model.feature_drift",
)


@pytest.fixture(scope="module")
def hostile_dir(spark, tmp_path_factory):
    return write_adversarial_dataset(spark, tmp_path_factory.mktemp("hostile"), seed=1)


@pytest.mark.dataset
@pytest.mark.parametrize("name", CASES)
def test_query_matches_reference_sql(spark, name):
    assert_matches_sql(spark, name, data_dir("sf0.01"))


def assert_matches_sql(spark, name, folder):
    query, sql = CASES[name]
    expected = run_sql(sql, folder)
    assert len(expected) > 0
    assert_same_table(query(spark, folder).toArrow(), expected)
