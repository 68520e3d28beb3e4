"""A company's dossier, the source of gold figures, sector indices and valuations, by hand-worked rows.

Companies, people and figures are made up for the tests.
"""

from datetime import date, datetime

import pytest
from finlake.operators import corporate, market, statements

OLD, NEW = "2026-01-01T00:00:00+00:00", "2026-01-01T08:00:00+07:00"  # the second is one hour later

SILVER = "ticker string, statement_type string, period string, provider string, retrieved_at string, item string, item_id string, report_period string, value double"


def test_dossier_takes_newest_people_and_all_figures(spark):
    holders = spark.createDataFrame([("AAA", OLD, "Gone", 0.5), ("AAA", NEW, "Held", 0.2), ("AAA", NEW, "Held", 0.2), ("BBB", OLD, None, None)],
                                    "ticker string, retrieved_at string, share_holder string, share_own_percent double")  # update_date was dropped as empty
    officers = spark.createDataFrame([
        ("AAA", OLD, "kbs", None, None, "An", "Chair", None), ("AAA", OLD, "vci", "Old", "CEO", None, None, 0.1), ("AAA", NEW, "vci", "An", "CEO", None, None, 0.1)],
        "ticker string, retrieved_at string, _officer_source string, officer_name string, officer_position string, name string, position string, officer_own_percent double")
    gold = statements.ratios_of(spark.createDataFrame(
        [("AAA", "year", "2024-Năm", 100.0, None, 10.0, 200.0, None, None)],
        "ticker string, period string, report_period string, net_revenue double, gross_profit double, net_income double, total_assets double, total_liabilities double, total_equity double"))
    found = corporate.company_dossier(officers, holders, gold)
    assert found.columns == ["ticker", "section", "source", "name", "detail", "amount"]
    assert set(map(tuple, found.collect())) == {
        ("AAA", "holder", None, "Held", None, 0.2), ("BBB", "holder", None, None, None, None),
        ("AAA", "officer", "kbs", "An", "Chair", None), ("AAA", "officer", "vci", "An", "CEO", 0.1),
        *[("AAA", "financial", None, name, "2024-Năm", value) for name, value in
          {"net_revenue": 100.0, "net_income": 10.0, "total_assets": 200.0, "roa_pct": 5.0, "net_margin_pct": 10.0}.items()]}
    assert found.count() == 9


def test_gold_split_copies_financials_through(spark):
    union = corporate.corporate_union({
        "financials": spark.createDataFrame([("AAA", 3.5)], "ticker string, net_revenue double"),
        "officers": spark.createDataFrame([("AAA", "An")], "ticker string, name string")})
    split = corporate.split_by_dataset(union)
    assert [r.asDict() for r in split["fact_financials"].collect()] == [{"ticker": "AAA", "net_revenue": 3.5, "dataset": "financials"}]
    assert split["dim_officers"].columns == ["ticker", "dataset", "name"]


def test_lineage_names_the_line_behind_each_figure(spark):
    def line(at, item, item_id, value, kind="income_statement", period="2024-Năm"):
        return ("AAA", kind, "year", "kbs", at, item, item_id, period, value)
    silver = spark.createDataFrame([
        line(OLD, "Doanh thu thuần", "10", 90.0), line(OLD, "Doanh thu", "1", 90.0), line(NEW, "Doanh thu thuần", "10", 90.0),
        line(NEW, "Doanh thu thuần", "10b", 90.0), line(NEW, "Doanh thu thuần khác", "x", -5.0),
        line(OLD, "Vốn", "400", 7.0, "balance_sheet"), line(OLD, "Vốn", "400", 7.0, "balance_sheet", "2023-Năm")], SILVER)
    found = {r.measure: r for r in statements.gold_lineage(silver).collect()}  # 2023 has neither revenue nor assets
    assert set(found) == {"net_revenue", "total_equity"}
    assert tuple(found["net_revenue"])[3:] == ("net_revenue", 90.0, 5, -5.0, "income_statement", "10", "Doanh thu thuần", "kbs", NEW,
                                               "AAA_income_statement_year_20260101010000")
    assert (found["total_equity"].candidates, found["total_equity"].document_id) == (1, "AAA_balance_sheet_year_20260101000000")


def test_balance_sheets_must_add_up(spark):
    def sheet(period, *totals):
        return [("AAA", "balance_sheet", "year", "kbs", OLD, "x", code, period, value) for code, value in zip(("270", "300", "400"), totals)]
    silver = spark.createDataFrame(sheet("2024-Năm", 10.0, 6.0, 3.0) + sheet("2023-Năm", 10.0, 6.0, 2.0) + sheet("2022-Năm", 10.0, 6.0), SILVER)
    assert {r.report_period: (r.gap, r.balanced) for r in statements.balance_sheet_check(silver).collect()} == {
        "2024-Năm": (1.0, True), "2023-Năm": (2.0, False)}


def test_sector_index_grows_by_the_mean_return(spark):
    def bars(ticker, *closes, at=NEW):
        return [(ticker, at, datetime(2024, 1, d), c) for d, c in enumerate(closes, start=1)]
    prices = spark.createDataFrame(
        bars("AAA", 10.0, 11.0, None, 22.0) + bars("AAA", 10.0, 11.0) + bars("BBB", 10.0, 13.0, 0.0, 13.0) + bars("CCC", 5.0, 4.0)
        + bars("AAA", 1.0, 9.0, 9.0, at=OLD) + bars("CWAR24", 1.0, 9.0), "ticker string, retrieved_at string, time timestamp_ntz, close double")
    dim = spark.createDataFrame([("AAA", "Bank"), ("BBB", "Bank"), ("DDD", "Oil")], "ticker string, sector_level1 string")
    found = {(r.sector, r.time.day): (r.companies, pytest.approx(r.mean_return), pytest.approx(r.level)) for r in market.sector_indices(prices, dim).collect()}
    assert found == {("Bank", 2): (2, 0.2, 120.0), ("Bank", 4): (2, 0.5, 180.0), (market.NO_SECTOR, 2): (1, -0.2, 80.0),
                     ("ALL", 2): (3, 0.2 / 3, 100 * (1 + 0.2 / 3)), ("ALL", 4): (2, 0.5, 150 * (1 + 0.2 / 3))}


def test_valuation_knows_only_published_earnings(spark):
    days = [date(2024, 12, 31), date(2025, 1, 29), date(2025, 1, 30), date(2025, 4, 30)]
    prices = spark.createDataFrame([("AAA", datetime(d.year, d.month, d.day), 20.0) for d in days] + [("BBB", datetime(2025, 2, 1), None)],
                                   "ticker string, time timestamp_ntz, unadjusted_close double")
    ratios = spark.createDataFrame([
        ("AAA", "RATIO_TTM", "2024", 3.0, 1000.0, NEW), ("AAA", "RATIO_TTM", "2024", 3.0, 9.0, OLD), ("AAA", "RATIO_TTM", "2024", 4.0, 2000.0, OLD),
        ("AAA", "RATIO_TTM", "2025", 1.0, -5.0, OLD), ("AAA", "RATIO_TTM", "2025", 1.0, None, NEW), ("AAA", "RATIO_YEAR", "2024", None, 7.0, NEW),
        ("BBB", "RATIO_TTM", "2024", 4.0, 1.0, OLD)], "ticker string, ratio_type string, year string, quarter double, eps double, retrieved_at string")
    found = {(r.ticker, r.time.date()): tuple(r)[3:] for r in market.valuation_history(prices, ratios).collect()}
    assert found == {("AAA", days[0]): ("2024-Q3", 1000.0, 20.0), ("AAA", days[1]): ("2024-Q3", 1000.0, 20.0), ("AAA", days[2]): ("2024-Q4", 2000.0, 10.0),
                     ("AAA", days[3]): ("2025-Q1", -5.0, None), ("BBB", date(2025, 2, 1)): ("2024-Q4", 1.0, None)}
