"""Plan shape: work stays in the JVM, scans read only what they need, filters reach Parquet."""

import re

from finlake.plans import analytics, bronze, corporate, quality, statements, universe
from finlake.sources.tables import PRICE_BARS, STATEMENT_PAYLOADS, read_table
from finlake.streaming import gold_ratios, latest_prices


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_queries_run_without_python_workers(spark, sf001):
    for plan in (statements.top_roe_companies, statements.build_silver_financials, corporate.fact_daily_prices,
                 analytics.daily_returns, analytics.company_scorecard, universe.build_company_universe,
                 bronze.build_manifest, bronze.scrape_metric_pages):
        text = physical(plan(spark, sf001))
        assert "EvalPython" not in text and "PythonUDF" not in text, plan.__name__


def test_landing_prunes_old_period_columns_at_the_scan(spark, sf001):
    text = physical(statements.build_gold_ratios(spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert schemas and all("y2015" not in s and "y2016" not in s for s in schemas)


def test_ticker_lookups_push_the_filter_into_the_scan(spark, sf001):
    text = physical(corporate.entity_slice(spark, sf001, ticker="AAA"))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(ticker,AAA\)", text)


def test_price_fact_is_one_partial_aggregate_per_ticker_and_day(spark, sf001):
    text = physical(corporate.fact_daily_prices(spark, sf001))
    assert "partial_max" in text and "Window" not in text and "SortMergeJoin" not in text


def sorts_what_it_reads(df):
    return "Sort" in physical(df).rsplit("Exchange", 1)[1]


def test_price_fact_deals_bars_out_before_it_sorts(spark, sf001):
    assert not sorts_what_it_reads(corporate.fact_daily_prices(spark, sf001))


def test_latest_price_stream_deals_bars_out_before_it_sorts(spark, sf001):
    assert not sorts_what_it_reads(latest_prices.latest_bars(read_table(spark, sf001, PRICE_BARS)))


def test_gold_ratio_stream_deals_lines_out_before_it_sorts(spark, sf001):
    assert not sorts_what_it_reads(gold_ratios.best_measures(read_table(spark, sf001, STATEMENT_PAYLOADS)))


def test_restatements_shuffle_each_cell_once(spark, sf001):
    text = physical(quality.statement_restatements(spark, sf001))
    assert "Expand" not in text and text.index("Generate") > text.index("Exchange") and text.split("Generate")[0].count("Exchange") == 1
