"""Every query with reference SQL must equal DuckDB's answer over the same tables."""

import pytest

from finlake.plans import analytics as an
from finlake.plans import bronze as br
from finlake.plans import corporate as co
from finlake.plans import io
from finlake.plans import quality as qa
from finlake.plans import statements as st
from finlake.plans import universe as un
from oracle import assert_same_rows

CASES = [
    (st.land_statement_payloads, st.LANDED_STATEMENTS_SQL),
    (st.build_silver_financials, st.SILVER_FINANCIALS_SQL),
    (st.statement_for_period, st.STATEMENT_FOR_PERIOD_SQL),
    (st.compare_metric, st.COMPARE_METRIC_SQL),
    (io.scan_first_available, io.SCAN_FIRST_AVAILABLE_SQL),
    (io.load_csv_table, io.LOAD_CSV_TABLE_SQL),
    (io.scan_drifting_parquet, io.SCAN_DRIFTING_PARQUET_SQL),
    (co.union_officers, co.UNION_OFFICERS_SQL),
    (co.merge_overview, co.MERGE_OVERVIEW_SQL),
    (br.stringify_columns, br.STRINGIFY_COLUMNS_SQL),
    (st.search_items, st.SEARCH_ITEMS_SQL),
    (st.threshold_screen, st.THRESHOLD_SCREEN_SQL),
    (un.resolve_columns, un.RESOLVE_COLUMNS_SQL),
    (un.normalize_listings, un.NORMALIZE_LISTINGS_SQL),
    (un.validate_records, un.VALIDATE_RECORDS_SQL),
    (un.dedup_latest, un.DEDUP_LATEST_SQL),
    (un.stable_company_id, un.STABLE_COMPANY_ID_SQL),
    (un.identifier_history, un.IDENTIFIER_HISTORY_SQL),
    (un.ticker_changes, un.TICKER_CHANGES_SQL),
    (un.identifier_timeline, un.IDENTIFIER_TIMELINE_SQL),
    (un.ticker_worklist, un.TICKER_WORKLIST_SQL),
    (un.build_company_universe, un.BUILD_COMPANY_UNIVERSE_SQL),
    (co.fact_daily_prices, co.FACT_DAILY_PRICES_SQL),
    (co.price_lookback, co.PRICE_LOOKBACK_SQL),
    (co.entity_slice, co.ENTITY_SLICE_SQL),
    (co.filter_equity_tickers_prices, co.FILTER_EQUITY_TICKERS_SQL),
    (co.dim_company_first, co.DIM_COMPANY_FIRST_SQL),
    (co.dim_company_latest, co.DIM_COMPANY_LATEST_SQL),
    (co.canonical_ratio_view, co.CANONICAL_RATIO_VIEW_SQL),
    (co.fill_numeric_nulls, co.FILL_NUMERIC_NULLS_SQL),
    (co.drop_empty_rows, co.DROP_EMPTY_ROWS_SQL),
    (co.drop_empty_columns, co.DROP_EMPTY_COLUMNS_SQL),
    (co.ownership_structure, co.OWNERSHIP_STRUCTURE_SQL),
    (br.build_manifest, br.BUILD_MANIFEST_SQL),
    (br.pending_work, br.PENDING_WORK_SQL),
    (br.run_summary, br.RUN_SUMMARY_SQL),
    (br.collect_corporate_datasets, br.COLLECT_CORPORATE_DATASETS_SQL),
    (an.daily_returns, an.DAILY_RETURNS_SQL),
    (an.risk_return, an.RISK_RETURN_SQL),
    (an.geocode_addresses, an.GEOCODE_ADDRESSES_SQL),
    (an.company_geo_table, an.COMPANY_GEO_TABLE_SQL),
    (an.region_sector_counts, an.REGION_SECTOR_COUNTS_SQL),
    (an.dominant_sector, an.DOMINANT_SECTOR_SQL),
    (an.sector_counts, an.SECTOR_COUNTS_SQL),
    (an.company_profile, an.COMPANY_PROFILE_SQL),
    (qa.table_counts, qa.TABLE_COUNTS_SQL),
    (qa.null_profile, qa.NULL_PROFILE_SQL),
    (qa.valid_value_count, qa.VALID_VALUE_COUNT_SQL),
    (qa.period_coverage, qa.PERIOD_COVERAGE_SQL),
    (qa.schema_audit, qa.SCHEMA_AUDIT_SQL),
    (qa.statement_restatements, qa.STATEMENT_RESTATEMENTS_SQL),
    (qa.price_coverage, qa.PRICE_COVERAGE_SQL),
    (qa.provider_agreement, qa.PROVIDER_AGREEMENT_SQL),
    (qa.stale_profiles, qa.STALE_PROFILES_SQL),
    (qa.coverage_by_type, qa.COVERAGE_BY_TYPE_SQL),
    (qa.price_restatements, qa.PRICE_RESTATEMENTS_SQL),
]


@pytest.mark.parametrize("plan,sql", CASES, ids=[p.__name__ for p, _ in CASES])
def test_matches_reference_sql(spark, sf001, plan, sql):
    assert_same_rows(plan(spark, sf001), sf001, sql)


# a plan without reference SQL is an error here, not a test that silently goes missing
ODD_CASES = [(plan, dict(CASES)[plan]) for plan in (
    un.build_company_universe, co.fact_daily_prices, co.dim_company_latest, co.merge_overview,
    co.canonical_ratio_view, br.build_manifest, br.pending_work, an.daily_returns, an.geocode_addresses,
    qa.null_profile, qa.period_coverage)]


@pytest.mark.parametrize("plan,sql", ODD_CASES, ids=[p.__name__ for p, _ in ODD_CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, plan, sql):
    assert_same_rows(plan(spark, odd), odd, sql)
