"""Plans over the corporate datasets: dimensions, facts and silver cleaning steps."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.functions import to_instant, utc_date
from finlake.operators import corporate as c
from finlake.operators import dividends
from finlake.operators import lookup
from finlake.operators.statements import filter_equity_tickers
from finlake.plans.statements import gold_financial_ratios
from finlake.session import new_output_dir
from finlake.sources.sinks import export_parquet
from finlake.sources.tables import (
    COMPANY_EVENTS,
    COMPANY_OVERVIEW,
    FETCH_ATTEMPTS,
    OFFICER_LISTS,
    PRICE_BARS,
    RATIO_SNAPSHOTS,
    SHAREHOLDER_LISTS,
    read_table,
)

DEFAULT_PRICE_AS_OF = date(2026, 8, 31)
OFFICER_KEYS = ("ticker", "retrieved_at")
VCI_OFFICER_COLUMNS = ("symbol", "officer_name", "officer_position", "officer_own_percent",
                       "officer_own_quantity", "update_date")
KBS_OFFICER_COLUMNS = ("from_date", "position", "name", "position_en", "owner_code")


def fact_daily_prices(spark: SparkSession, base: str) -> DataFrame:
    """One daily bar per equity ticker and trading day, from the newest fetch holding it."""
    return c.fact_daily_prices(read_table(spark, base, PRICE_BARS))


def dividend_calendar(spark: SparkSession, base: str) -> DataFrame:
    """Announced cash dividends per ticker and ex-date, with the newest terms that can be read."""
    return dividends.dividend_calendar(read_table(spark, base, COMPANY_EVENTS))


def unreadable_dividends(spark: SparkSession, base: str) -> DataFrame:
    """Dividend announcements whose terms can't be read."""
    return dividends.unreadable_dividends(read_table(spark, base, COMPANY_EVENTS))


def dividend_adjustments(spark: SparkSession, base: str) -> DataFrame:
    """By how much later price fetches lowered earlier closes at each ex-date."""
    return dividends.dividend_adjustments(read_table(spark, base, PRICE_BARS), read_table(spark, base, COMPANY_EVENTS))


def unadjusted_prices(spark: SparkSession, base: str) -> DataFrame:
    """Closes as they were traded, and a total-return index, for every equity ticker."""
    return dividends.unadjusted_prices(read_table(spark, base, PRICE_BARS), dividend_calendar(spark, base))


def price_lookback(spark: SparkSession, base: str, as_of: date = DEFAULT_PRICE_AS_OF,
                   years: int = 5) -> DataFrame:
    """Daily bars in the lookback window ending on ``as_of``."""
    return c.price_lookback(fact_daily_prices(spark, base), as_of, years)


def filter_equity_tickers_prices(spark: SparkSession, base: str) -> DataFrame:
    """Price rows of equities only; covered warrants removed by ticker length."""
    return filter_equity_tickers(read_table(spark, base, PRICE_BARS))


def dim_company_first(spark: SparkSession, base: str) -> DataFrame:
    """Company dimension from each ticker's first profile fetch."""
    return c.dim_company_first(read_table(spark, base, COMPANY_OVERVIEW))


def dim_company(spark: SparkSession, base: str) -> DataFrame:
    return c.dim_company_latest(read_table(spark, base, COMPANY_OVERVIEW))


def dim_company_latest(spark: SparkSession, base: str) -> DataFrame:
    """Company dimension from each ticker's newest profile fetch."""
    return dim_company(spark, base)


def ratio_view(spark: SparkSession, base: str) -> DataFrame:
    return c.canonical_ratio_view(read_table(spark, base, RATIO_SNAPSHOTS))


def canonical_ratio_view(spark: SparkSession, base: str) -> DataFrame:
    """Provider ratios under canonical feature names, newest fetch per period."""
    return ratio_view(spark, base)


def fill_numeric_nulls(spark: SparkSession, base: str, value: float = 0.0) -> DataFrame:
    """Provider ratio rows with numeric nulls replaced by ``value``."""
    return c.fill_numeric_nulls(read_table(spark, base, RATIO_SNAPSHOTS), value)


def drop_empty_rows(spark: SparkSession, base: str) -> DataFrame:
    """Officer rows carrying at least one payload value."""
    return c.drop_empty_rows(read_table(spark, base, OFFICER_LISTS),
                             keep=("ticker", "retrieved_at", "_officer_source"))


def drop_empty_columns(spark: SparkSession, base: str) -> DataFrame:
    """One provider's officer rows without the columns that are null in all of them."""
    vci = read_table(spark, base, OFFICER_LISTS).filter(F.col("_officer_source") == "vci")
    return c.drop_empty_columns(vci)


def union_officers(spark: SparkSession, base: str) -> DataFrame:
    """The two providers' officer lists, each in its own shape, stacked and tagged."""
    officers = read_table(spark, base, OFFICER_LISTS)
    vci = officers.filter(F.col("_officer_source") == "vci").select(*OFFICER_KEYS, *VCI_OFFICER_COLUMNS)
    kbs = officers.filter(F.col("_officer_source") == "kbs").select(*OFFICER_KEYS, *KBS_OFFICER_COLUMNS)
    return c.union_officers(vci, kbs).select(*officers.columns)


def merge_overview(spark: SparkSession, base: str) -> DataFrame:
    """Two providers' profiles side by side, one row per ticker and fetch day with the newest of each.

    A profile fetch on which either provider logged an error fails as a whole.
    """
    overview = read_table(spark, base, COMPANY_OVERVIEW).withColumn(
        "fetch_date", utc_date(to_instant("retrieved_at")))
    keys = ("ticker", "fetch_date", "retrieved_at")
    vci = c.drop_empty_rows(c.split_provider_columns(overview, "vci", keys), keep=keys)
    kbs = c.drop_empty_rows(c.split_provider_columns(overview, "kbs", keys), keep=keys)
    attempts = read_table(spark, base, FETCH_ATTEMPTS)
    failed = (attempts.filter((F.col("dataset") == "overview") & F.col("error").isNotNull())
                      .select("ticker", utc_date(to_instant("retrieved_at")).alias("fetch_date")))
    return c.merge_overview(vci, kbs, failed, keys[:2])


def ownership_structure(spark: SparkSession, base: str) -> DataFrame:
    """Each company's major holders with their shares of the listed total."""
    return c.ownership_structure(read_table(spark, base, SHAREHOLDER_LISTS))


def corporate_datasets(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return {
        "overview": read_table(spark, base, COMPANY_OVERVIEW),
        "shareholders": read_table(spark, base, SHAREHOLDER_LISTS),
        "officers": read_table(spark, base, OFFICER_LISTS),
        "ratio_summary": read_table(spark, base, RATIO_SNAPSHOTS),
        "price_history": read_table(spark, base, PRICE_BARS),
    }


def cleaned_corporate_union(spark: SparkSession, base: str) -> DataFrame:
    """The union that the gold layer is split from: every dataset tagged, exact repeats and
    warrants removed. The dataset ``financials`` holds the gold ratio rows."""
    cleaned = {name: filter_equity_tickers(df.dropDuplicates())
               for name, df in corporate_datasets(spark, base).items()}
    return c.corporate_union(cleaned | {"financials": gold_financial_ratios(spark, base)})


def people_tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The gold tables of officers and major shareholders, by table name."""
    return c.split_by_dataset(cleaned_corporate_union(spark, base),
                              {"officers": "dim_officers", "shareholders": "dim_shareholders"})


def company_dossier(spark: SparkSession, base: str) -> DataFrame:
    """Write the gold tables of officers, shareholders and statement figures, and read each
    company's newest holders, officers and all its figures from them."""
    gold_dir = new_output_dir(spark, "dossier")
    tables = people_tables(spark, base) | {"fact_financials": gold_financial_ratios(spark, base)}
    written = {name: spark.read.parquet(export_parquet(df, f"{gold_dir}/{name}")) for name, df in tables.items()}
    return c.company_dossier(written["dim_officers"], written["dim_shareholders"], written["fact_financials"])


def split_by_dataset(spark: SparkSession, base: str) -> DataFrame:
    """Route the corporate union into gold tables; one summary row per table.

    Each routed table drops its all-null columns; the summary lists its rows and
    kept columns.
    """
    union = cleaned_corporate_union(spark, base)
    routed = c.split_by_dataset(union)
    rows = []
    for table, df in routed.items():
        rows.append(df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(table).alias("table_name"), "n_rows",
            F.lit(",".join(df.columns)).alias("columns")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def build_gold_layer(spark: SparkSession, base: str) -> DataFrame:
    """Dimension and fact tables of the gold layer, one summary row per table.

    dim_company (newest profile per ticker), dim_officers and dim_shareholders
    (routed corporate rows without all-null columns), fact_daily_prices (newest
    bar per ticker and day), fact_ratio_summary (provider ratios) and fact_financials
    (statement measures and ratios).
    """
    union = cleaned_corporate_union(spark, base)
    routed = c.split_by_dataset(union, {"officers": "dim_officers", "shareholders": "dim_shareholders",
                                        "ratio_summary": "fact_ratio_summary", "financials": "fact_financials"})
    tables = {"dim_company": dim_company(spark, base), **routed,
              "fact_daily_prices": fact_daily_prices(spark, base)}
    rows = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).alias("n_columns"))
        for name, df in tables.items()]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def entity_slice(spark: SparkSession, base: str, ticker: str | None = None, n: int | None = None) -> DataFrame:
    """One ticker's newest daily bars (default: the first equity ticker by name, all bars)."""
    prices = fact_daily_prices(spark, base)
    if ticker is None:
        row = (filter_equity_tickers(read_table(spark, base, PRICE_BARS))
               .select(F.min("ticker").alias("t")).first())
        ticker = row["t"] if row and row["t"] is not None else ""
    return lookup.entity_slice(prices, ticker, n)


PRICES_CTE = """
prices AS (
  SELECT ticker, time, open, high, low, close, volume, retrieved_at FROM price_bars
  WHERE length(ticker) <= 3
  QUALIFY row_number() OVER (PARTITION BY ticker, time
    ORDER BY CAST(retrieved_at AS TIMESTAMPTZ) DESC NULLS LAST, retrieved_at DESC) = 1
)"""

FACT_DAILY_PRICES_SQL = "WITH " + PRICES_CTE + "\nSELECT * FROM prices"

PRICE_LOOKBACK_SQL = "WITH " + PRICES_CTE + """
SELECT * FROM prices
WHERE CAST(time AS DATE) BETWEEN DATE '2026-08-31' - INTERVAL 1825 DAY AND DATE '2026-08-31'"""

FILTER_EQUITY_TICKERS_SQL = "SELECT * FROM price_bars WHERE length(ticker) <= 3"

DIM_LATEST_CTE = """
dim AS (
  SELECT ticker, coalesce(organ_name_vci, ticker) AS company_name, tax_id_kbs AS tax_id,
         address_kbs AS address, phone_kbs AS phone, email_kbs AS email, website_kbs AS website,
         ceo_name_kbs AS ceo, coalesce(market_cap_vci, 0) AS market_cap, CAST(NULL AS INTEGER) AS icb_code,
         sector_vci AS sector_level1, icb_code_lv2_vci AS industry_level2,
         icb_code_lv4_vci AS detail_industry_level4, exchange_kbs AS exchange, retrieved_at
  FROM company_overview
  QUALIFY row_number() OVER (PARTITION BY ticker
    ORDER BY TRY_CAST(retrieved_at AS TIMESTAMPTZ) DESC NULLS LAST, retrieved_at DESC) = 1
)"""

DIM_COMPANY_LATEST_SQL = "WITH " + DIM_LATEST_CTE + "\nSELECT * FROM dim ORDER BY ticker"

DIM_COMPANY_FIRST_SQL = """
SELECT ticker, organ_name_vci AS company_name, tax_id_kbs AS tax_id, address_kbs AS address,
       phone_kbs AS phone, website_kbs AS website
FROM company_overview
QUALIFY row_number() OVER (PARTITION BY ticker
  ORDER BY TRY_CAST(retrieved_at AS TIMESTAMPTZ) ASC NULLS LAST, retrieved_at ASC) = 1"""

RATIO_VIEW_CTE = """
ratio_view AS (
  SELECT ticker, ratio_type,
         CASE WHEN quarter IS NOT NULL THEN year || '-Q' || CAST(CAST(quarter AS INTEGER) AS VARCHAR)
              ELSE year || '-Năm' END AS report_period,
         CAST(CAST(year AS INTEGER) * 10 + coalesce(CAST(quarter AS INTEGER), 5) AS INTEGER) AS period_key,
         roe AS roe_pct, roa AS roa_pct, debt_to_equity, gross_margin AS gross_margin_pct,
         after_tax_profit_margin AS net_margin_pct, market_cap
  FROM ratio_snapshots
  QUALIFY row_number() OVER (PARTITION BY ticker, ratio_type, year, quarter
    ORDER BY TRY_CAST(retrieved_at AS TIMESTAMPTZ) DESC NULLS LAST, retrieved_at DESC) = 1
)"""

CANONICAL_RATIO_VIEW_SQL = "WITH " + RATIO_VIEW_CTE + "\nSELECT * FROM ratio_view"

FILL_NUMERIC_NULLS_SQL = """
SELECT ticker, retrieved_at, symbol, year, coalesce(quarter, 0) AS quarter, ratio_type,
  coalesce(market_cap, 0) AS market_cap, coalesce(pe, 0) AS pe, coalesce(pb, 0) AS pb,
  coalesce(eps, 0) AS eps, coalesce(roe, 0) AS roe, coalesce(roa, 0) AS roa,
  coalesce(debt_to_equity, 0) AS debt_to_equity, coalesce(gross_margin, 0) AS gross_margin,
  coalesce(after_tax_profit_margin, 0) AS after_tax_profit_margin, coalesce(ebit, 0) AS ebit,
  coalesce(current_ratio, 0) AS current_ratio, coalesce(quick_ratio, 0) AS quick_ratio,
  coalesce(dividend_yield, 0) AS dividend_yield, coalesce(asset_turnover, 0) AS asset_turnover
FROM ratio_snapshots"""

DROP_EMPTY_ROWS_SQL = """
SELECT * FROM officer_lists
WHERE coalesce(symbol, officer_name, officer_position, CAST(officer_own_percent AS VARCHAR),
               CAST(officer_own_quantity AS VARCHAR), update_date, from_date, position, name,
               position_en, owner_code) IS NOT NULL"""

DROP_EMPTY_COLUMNS_SQL = """
SELECT ticker, retrieved_at, _officer_source, symbol, officer_name, officer_position,
       officer_own_percent, officer_own_quantity, update_date
FROM officer_lists WHERE _officer_source = 'vci'"""

OWNERSHIP_STRUCTURE_SQL = """
WITH latest AS (
  SELECT * FROM shareholder_lists
  QUALIFY CAST(retrieved_at AS TIMESTAMPTZ)
        = max(CAST(retrieved_at AS TIMESTAMPTZ)) OVER (PARTITION BY ticker)
),
kept AS (
  SELECT ticker, share_holder,
         CASE WHEN share_own_percent IS NULL OR isnan(share_own_percent) THEN 0 ELSE share_own_percent END AS stake
  FROM latest
)
SELECT ticker, share_holder, stake, stake / sum(stake) OVER (PARTITION BY ticker) AS share
FROM kept WHERE stake > 0"""

ENTITY_SLICE_SQL = "WITH " + PRICES_CTE + """
SELECT CAST(row_number() OVER (ORDER BY time DESC) AS INTEGER) AS seq, ticker, time, open, high, low, close, volume
FROM prices WHERE ticker = (SELECT min(ticker) FROM price_bars WHERE length(ticker) <= 3)"""

UNION_OFFICERS_SQL = "SELECT * FROM officer_lists"

MERGE_OVERVIEW_SQL = """
WITH ov AS (
  SELECT *, CAST(CAST(retrieved_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE) AS fetch_date FROM company_overview
),
vci AS (
  SELECT ticker, fetch_date, organ_name_vci, market_cap_vci, sector_vci, icb_code_lv2_vci, icb_code_lv4_vci,
         history_vci, prev_insight_vci
  FROM ov WHERE coalesce(organ_name_vci, CAST(market_cap_vci AS VARCHAR), sector_vci, icb_code_lv2_vci,
                         icb_code_lv4_vci, history_vci, prev_insight_vci) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker, fetch_date ORDER BY retrieved_at DESC) = 1
),
kbs AS (
  SELECT ticker, fetch_date, tax_id_kbs, address_kbs, phone_kbs, email_kbs, website_kbs, ceo_name_kbs,
         exchange_kbs, charter_capital_kbs, established_year_kbs
  FROM ov WHERE coalesce(tax_id_kbs, address_kbs, phone_kbs, email_kbs, website_kbs, ceo_name_kbs, exchange_kbs,
                         CAST(charter_capital_kbs AS VARCHAR), established_year_kbs) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker, fetch_date ORDER BY retrieved_at DESC) = 1
),
failed AS (
  SELECT DISTINCT ticker, CAST(CAST(retrieved_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE) AS fetch_date
  FROM fetch_attempts WHERE dataset = 'overview' AND error IS NOT NULL
)
SELECT coalesce(v.ticker, k.ticker) AS ticker, coalesce(v.fetch_date, k.fetch_date) AS fetch_date,
       v.* EXCLUDE (ticker, fetch_date), k.* EXCLUDE (ticker, fetch_date)
FROM vci v FULL OUTER JOIN kbs k ON v.ticker = k.ticker AND v.fetch_date = k.fetch_date
WHERE NOT EXISTS (SELECT 1 FROM failed f WHERE f.ticker = coalesce(v.ticker, k.ticker)
                  AND f.fetch_date = coalesce(v.fetch_date, k.fetch_date))"""
