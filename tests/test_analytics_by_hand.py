"""Company analytics and coverage reports on a few rows whose results are worked out by hand.

The companies and figures are made up for the tests.
"""

import pytest
from finlake.operators import lookup, quality

GOLD = ("ticker string, period string, report_period string, net_revenue double, gross_profit double, net_income double, total_assets double,"
        " total_liabilities double, total_equity double, roe_pct double, roa_pct double, debt_to_equity double, gross_margin_pct double, net_margin_pct double")


@pytest.fixture(scope="module")
def gold(spark):
    return spark.createDataFrame([
        ("AAA", "year", "2024-Năm", 100.0, 40.0, 10.0, 200.0, 120.0, 80.0, 12.5, 5.0, 1.5, 40.0, 10.0),
        ("AAA", "quarter", "2025-Q1", 30.0, None, 2.0, None, None, None, 0.8, -0.5, None, 1.0, 0.0),
        ("AAA", "quarter", "2024-Q4", 25.0, 10.0, None, 190.0, 110.0, 80.0, None, None, 1.38, 40.0, None),
        ("BBB", "quarter", "2024-Q4", None, None, -3.0, 50.0, 20.0, 30.0, -10.0, -6.0, 0.67, None, None)], GOLD)


def test_company_ratios_are_numbered_years_first(gold):
    assert [(r.report_period, r.seq) for r in lookup.company_ratios(gold, " aaa ").collect()] == [("2024-Năm", 1), ("2025-Q1", 2), ("2024-Q4", 3)]
    assert lookup.company_ratios(gold, "ZZZ").count() == 0


def test_coverage_reports(spark, gold):
    dim = spark.createDataFrame([("AAA",), ("CCC",), ("DDD",)], "ticker string")
    ratios = spark.createDataFrame([("CCC",), ("CCC",), ("EEE",)], "ticker string")
    assert tuple(quality.coverage_reconciliation(dim, gold, ratios).first()) == (3, 1, 1, 2, 2)
    assert [r.ticker for r in quality.missing_statements(dim, gold).collect()] == ["CCC", "DDD"]
    assert tuple(quality.key_null_rates(gold).first()) == (4, 25.0, 25.0, 25.0, 25.0)
    assert tuple(quality.key_null_rates(gold.limit(0)).first()) == (0, None, None, None, None)
