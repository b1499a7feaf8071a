"""Tests for reports on persisted lake layers, which should match reports on the raw data."""

import pytest

from spendlake.plans.chains import Lake, run_daily
from spendlake.plans.reporting import OptionError, run_report
from spendlake.plans.staging import extract_to_bronze
from spendlake.queries.inputs import load_staging
from tests.exports import NOON


@pytest.fixture(scope="module")
def filled_lake(spark, awkward, tmp_path_factory):
    databases = {
        "silver_database": "silver_for_reports",
        "gold_database": "gold_for_reports",
    }
    lake = Lake.under(str(tmp_path_factory.mktemp("lake")), **databases)
    extract_to_bronze(load_staging(spark, awkward), lake.bronze, NOON)
    run_daily(spark, lake, NOON)
    return lake


@pytest.mark.parametrize(
    "options", [{}, {"places": "three"}, {"places": "3", "fact": "x"}]
)
def test_run_report_rejects_invalid_options(spark, filled_lake, options):
    with pytest.raises(OptionError, match="top_units"):
        run_report(spark, filled_lake, "top_units", options)
