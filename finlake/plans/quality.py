"""Plans for data-quality and audit reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from finlake.operators import quality as q
from finlake.operators import statements
from finlake.plans.corporate import DIM_LATEST_CTE, PRICES_CTE, dim_company, fact_daily_prices
from finlake.plans.statements import (
    LANDED_CTE,
    SILVER_CTE,
    gold_financial_ratios,
    landed_statements,
    silver_financials,
)
from finlake.sources.tables import (
    COMPANY_EVENTS,
    INPUT_TABLES,
    LISTING_FEED,
    PLACE_NAMES,
    PRICE_BARS,
    RATIO_SNAPSHOTS,
    STATEMENT_PAYLOADS,
    TICKER_COLUMN,
    read_table,
    read_tables,
)


def table_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows and distinct tickers of every input table; distinct sectors of the profiles."""
    return q.table_counts(read_tables(spark, base), TICKER_COLUMN, {"company_overview": "sector_vci"})


def ticker_completeness(spark: SparkSession, base: str) -> DataFrame:
    """Which raw tables hold data on every ticker, and how many rows."""
    names = [name for name in (*INPUT_TABLES, COMPANY_EVENTS) if name != PLACE_NAMES]
    return q.ticker_completeness(read_tables(spark, base, names), LISTING_FEED)


def coverage_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Dimension tickers with and without statement facts and provider ratios."""
    return q.coverage_reconciliation(dim_company(spark, base), gold_financial_ratios(spark, base),
                                     read_table(spark, base, RATIO_SNAPSHOTS))


def missing_statements(spark: SparkSession, base: str) -> DataFrame:
    """Dimension tickers without statement facts."""
    return q.missing_statements(dim_company(spark, base), gold_financial_ratios(spark, base))


def key_null_rates(spark: SparkSession, base: str) -> DataFrame:
    """Null percentages of the key gold ratio columns."""
    return q.key_null_rates(gold_financial_ratios(spark, base))


def null_profile(spark: SparkSession, base: str) -> DataFrame:
    """Null count and share of every input column."""
    return q.null_profile(read_tables(spark, base))


def schema_audit(spark: SparkSession, base: str) -> DataFrame:
    """Columns and types of every input table, with ROE/ROA ambiguity warnings."""
    return q.schema_audit(spark, read_tables(spark, base))


def valid_value_count(spark: SparkSession, base: str) -> DataFrame:
    """Usable values in the provider ratio table's first gross-margin-like column."""
    return q.valid_value_count(read_table(spark, base, RATIO_SNAPSHOTS))


def period_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Statement documents and covered periods per ticker."""
    return q.period_coverage(landed_statements(spark, base))


def _count_part(name: str, tcol: str | None, scol: str | None) -> str:
    t = f"count(DISTINCT {tcol})" if tcol else "CAST(NULL AS BIGINT)"
    s = f"count(DISTINCT {scol})" if scol else "CAST(NULL AS BIGINT)"
    return f"SELECT '{name}' AS table_name, count(*) AS n_rows, {t} AS n_tickers, {s} AS n_sectors FROM {name}"


TABLE_COUNTS_SQL = "\nUNION ALL\n".join(
    _count_part(n, TICKER_COLUMN[n], "sector_vci" if n == "company_overview" else None) for n in INPUT_TABLES)

VALID_VALUE_COUNT_SQL = """
SELECT 'gross_margin' AS column_name,
  count(*) FILTER (WHERE gross_margin IS NOT NULL AND NOT isnan(gross_margin) AND gross_margin <> 0) AS n_valid
FROM ratio_snapshots"""

PERIOD_COVERAGE_SQL = "WITH " + LANDED_CTE + r""",
docs AS (
  SELECT ticker, ticker || statement_type || period || retrieved_at AS doc, * EXCLUDE (ticker)
  FROM landed
),
cells AS (
  UNPIVOT (SELECT ticker, doc, COLUMNS('^y[0-9]{4}') FROM docs) ON COLUMNS('^y[0-9]{4}')
  INTO NAME pcol VALUE value
),
doc_labels AS (
  SELECT DISTINCT ticker, doc,
    CASE WHEN pcol LIKE '%\_q%' ESCAPE '\' THEN substr(pcol, 2, 4) || '-Q' || substr(pcol, 8, 1)
         ELSE substr(pcol, 2, 4) || '-Năm' END AS label
  FROM cells
),
per_doc AS (
  SELECT d.ticker, d.doc, count(l.label) AS n FROM (SELECT DISTINCT ticker, doc FROM docs) d
  LEFT JOIN doc_labels l USING (ticker, doc) GROUP BY ALL
),
stats AS (SELECT ticker, count(*) AS n_documents, CAST(max(n) AS INTEGER) AS max_periods FROM per_doc GROUP BY ticker),
labels AS (SELECT ticker, list_sort(list(DISTINCT label)) AS s FROM doc_labels GROUP BY ticker)
SELECT ticker, n_documents, max_periods, coalesce(s[1:3], []) AS first_labels,
  coalesce(CASE WHEN len(s) <= 3 THEN s ELSE s[len(s) - 2:] END, []) AS last_labels,
  max_periods >= 8 AS has_eight
FROM stats LEFT JOIN labels USING (ticker)"""

_NULL_PART = """
SELECT '{t}' AS table_name, column_name, count(*) FILTER (WHERE v IS NULL) AS null_count,
  round(count(*) FILTER (WHERE v IS NULL) * 100.0 / count(*), 2) + 0.0 AS pct_null,
  count(*) FILTER (WHERE v IS NULL) > 0
    AND (contains(lower(column_name), 'market_cap') OR contains(lower(column_name), 'profit')
         OR contains(lower(column_name), 'income')) AS flagged
FROM (SELECT COLUMNS(*)::VARCHAR FROM {t}) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
GROUP BY column_name"""

NULL_PROFILE_SQL = "\nUNION ALL\n".join(_NULL_PART.format(t=t) for t in INPUT_TABLES)


def statement_restatements(spark: SparkSession, base: str) -> DataFrame:
    """Statement cells restated between fetches of the same provider."""
    return q.statement_restatements(silver_financials(spark, base))


def price_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Span, bar count, missing weekdays and bad bars per ticker of the daily price fact."""
    return q.price_coverage(fact_daily_prices(spark, base))

STATEMENT_RESTATEMENTS_SQL = "WITH " + SILVER_CTE + """,
cells AS (SELECT *, epoch_us(CAST(retrieved_at AS TIMESTAMPTZ)) AS t FROM silver)
SELECT ticker, statement_type, period, provider, item_id, report_period,
  count(DISTINCT retrieved_at) AS n_fetches, count(DISTINCT value) AS n_values,
  arg_min(value, (t, retrieved_at, value)) AS first_value, arg_max(value, (t, retrieved_at, value)) AS last_value,
  arg_min(retrieved_at, (t, retrieved_at, value)) AS first_retrieved_at,
  arg_max(retrieved_at, (t, retrieved_at, value)) AS last_retrieved_at
FROM cells GROUP BY ALL HAVING count(DISTINCT value) > 1"""

PRICE_COVERAGE_SQL = "WITH " + PRICES_CTE + """,
stats AS (
  SELECT ticker, min(CAST(time AS DATE)) AS first_day, max(CAST(time AS DATE)) AS last_day, count(*) AS n_bars,
    count(*) FILTER (WHERE close IS NULL) AS n_null_close, count(*) FILTER (WHERE close = 0) AS n_zero_close,
    count(*) FILTER (WHERE coalesce(volume, 0) = 0) AS n_zero_volume,
    count(DISTINCT CAST(time AS DATE)) FILTER (WHERE dayofweek(time) NOT IN (0, 6)) AS weekday_bars
  FROM prices GROUP BY ticker
),
spans AS (
  SELECT s.ticker, count(*) FILTER (WHERE dayofweek(d) NOT IN (0, 6)) AS n_weekdays
  FROM stats s, LATERAL (SELECT unnest(generate_series(s.first_day, s.last_day, INTERVAL 1 DAY)) AS d) g
  GROUP BY s.ticker
)
SELECT ticker, first_day, last_day, n_bars, n_weekdays, n_weekdays - weekday_bars AS n_missing_weekdays,
       n_null_close, n_zero_close, n_zero_volume
FROM stats JOIN spans USING (ticker)"""

SCHEMA_AUDIT_SQL = """
WITH cols AS (
  SELECT table_name, column_name, CAST(ordinal_position AS INTEGER) AS position,
    CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'BIGINT' THEN 'bigint'
      WHEN 'INTEGER' THEN 'int' WHEN 'DATE' THEN 'date' WHEN 'BOOLEAN' THEN 'boolean'
      WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
      ELSE lower(data_type) END AS data_type
  FROM information_schema.columns
  WHERE table_name IN (""" + ", ".join(f"'{t}'" for t in INPUT_TABLES) + """)
)
SELECT table_name, column_name, position, data_type,
  (contains(lower(column_name), 'roe')
     AND count(*) FILTER (WHERE contains(lower(column_name), 'roe')) OVER (PARTITION BY table_name) >= 2)
  OR (contains(lower(column_name), 'roa')
     AND count(*) FILTER (WHERE contains(lower(column_name), 'roa')) OVER (PARTITION BY table_name) >= 2)
    AS ambiguous
FROM cols"""


def provider_agreement(spark: SparkSession, base: str) -> DataFrame:
    """kbs and vci values of the same statement cell side by side, with their relative gap."""
    raw = read_table(spark, base, STATEMENT_PAYLOADS)
    return q.provider_agreement(statements.statement_cells(raw))


PROVIDER_AGREEMENT_SQL = r"""
WITH cells AS (
  UNPIVOT (SELECT ticker, statement_type, period, provider, retrieved_at, item_id, COLUMNS('^y[0-9]{4}')
           FROM statement_payloads WHERE length(ticker) <= 3 AND provider IN ('kbs', 'vci'))
  ON COLUMNS('^y[0-9]{4}') INTO NAME pcol VALUE value
),
labelled AS (
  SELECT ticker, statement_type, period, provider, retrieved_at, item_id, value,
    CASE WHEN pcol LIKE '%\_q%' ESCAPE '\' THEN substr(pcol, 2, 4) || '-Q' || substr(pcol, 8, 1)
         ELSE substr(pcol, 2, 4) || '-Năm' END AS report_period,
    epoch_us(CAST(retrieved_at AS TIMESTAMPTZ)) AS t
  FROM cells
),
newest AS (
  SELECT ticker, statement_type, period, item_id, report_period, provider,
         arg_max(value, (t, retrieved_at, value)) AS v
  FROM labelled GROUP BY ALL
),
pair AS (
  SELECT ticker, statement_type, period, item_id, report_period,
         max(v) FILTER (WHERE provider = 'kbs') AS kbs_value, max(v) FILTER (WHERE provider = 'vci') AS vci_value
  FROM newest GROUP BY ALL
)
SELECT *, abs(kbs_value - vci_value) AS abs_diff,
  abs(kbs_value - vci_value) / nullif(greatest(abs(kbs_value), abs(vci_value)), 0) AS rel_diff,
  coalesce(abs(kbs_value - vci_value) / nullif(greatest(abs(kbs_value), abs(vci_value)), 0) > 0.01, false)
    AS disagree
FROM pair WHERE kbs_value IS NOT NULL AND vci_value IS NOT NULL"""


def stale_profiles(spark: SparkSession, base: str, as_of: date = date(2026, 8, 31),
                   max_age_days: int = 30) -> DataFrame:
    """Companies whose newest profile is older than a month at the end of the fetch window."""
    return q.stale_profiles(dim_company(spark, base), as_of, max_age_days)


def coverage_by_type(spark: SparkSession, base: str) -> DataFrame:
    """Statement documents and covered periods per ticker, statement type and period type."""
    return q.coverage_by_type(landed_statements(spark, base))


STALE_PROFILES_SQL = "WITH " + DIM_LATEST_CTE + """
SELECT ticker, retrieved_at,
       CAST(date_diff('day', CAST(TRY_CAST(retrieved_at AS TIMESTAMPTZ) AS DATE), DATE '2026-08-31') AS INTEGER)
         AS age_days
FROM dim
WHERE TRY_CAST(retrieved_at AS TIMESTAMPTZ) IS NULL
   OR date_diff('day', CAST(TRY_CAST(retrieved_at AS TIMESTAMPTZ) AS DATE), DATE '2026-08-31') > 30
ORDER BY age_days DESC NULLS FIRST, ticker"""

COVERAGE_BY_TYPE_SQL = "WITH " + LANDED_CTE + r""",
cells AS (
  UNPIVOT (SELECT ticker, statement_type, period, retrieved_at, COLUMNS('^y[0-9]{4}') FROM landed)
  ON COLUMNS('^y[0-9]{4}') INTO NAME pcol VALUE value
),
labels AS (
  SELECT ticker, statement_type, period,
    CASE WHEN pcol LIKE '%\_q%' ESCAPE '\' THEN substr(pcol, 2, 4) || '-Q' || substr(pcol, 8, 1)
         ELSE substr(pcol, 2, 4) || '-Năm' END AS label
  FROM cells
),
docs AS (
  SELECT ticker, statement_type, period, count(DISTINCT ticker || statement_type || period || retrieved_at)
    AS n_documents
  FROM landed GROUP BY ALL
),
spans AS (
  SELECT ticker, statement_type, period, count(DISTINCT label) AS n_periods, min(label) AS first_period,
         max(label) AS last_period
  FROM labels GROUP BY ALL
)
SELECT d.ticker, d.statement_type, d.period, d.n_documents, coalesce(s.n_periods, 0) AS n_periods,
       s.first_period, s.last_period
FROM docs d LEFT JOIN spans s USING (ticker, statement_type, period)"""


def price_restatements(spark: SparkSession, base: str) -> DataFrame:
    """How each older price fetch's closes compare with the ticker's newest fetch."""
    return q.price_restatements(read_table(spark, base, PRICE_BARS))


PRICE_RESTATEMENTS_SQL = """
WITH rows AS (
  SELECT DISTINCT ticker, time, retrieved_at, close, epoch_us(CAST(retrieved_at AS TIMESTAMPTZ)) AS t
  FROM price_bars WHERE length(ticker) <= 3 AND close IS NOT NULL AND close <> 0
),
newest_t AS (SELECT ticker, max(t) AS t FROM rows GROUP BY ticker),
newest AS (
  SELECT r.ticker, r.time, max(r.close) AS new_close FROM rows r JOIN newest_t n USING (ticker, t) GROUP BY ALL
),
pairs AS (
  SELECT o.ticker, o.retrieved_at, n.new_close / o.close AS ratio
  FROM rows o JOIN newest_t nt ON o.ticker = nt.ticker AND o.t < nt.t
  JOIN newest n ON o.ticker = n.ticker AND o.time = n.time
)
SELECT ticker, retrieved_at, count(*) AS n_common_days,
  count(*) FILTER (WHERE abs(ratio - 1) > 1e-9) AS n_restated_days, min(ratio) AS min_ratio, max(ratio) AS max_ratio
FROM pairs GROUP BY ALL"""
