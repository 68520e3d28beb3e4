"""Plans over financial statements: bronze landing, silver, gold ratios and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.operators import lookup, statements
from finlake.sources.tables import STATEMENT_PAYLOADS, read_table


def landed_statements(spark: SparkSession, base: str) -> DataFrame:
    return statements.land_statement_payloads(read_table(spark, base, STATEMENT_PAYLOADS))


def silver_financials(spark: SparkSession, base: str) -> DataFrame:
    return statements.statements_to_long(landed_statements(spark, base))


def gold_with_detail(spark: SparkSession, base: str) -> DataFrame:
    """The gold rows with the detail statement lines beside them."""
    cells = statements.statement_cells(landed_statements(spark, base))
    return statements.gold_ratios(cells, detail=statements.DETAIL_CODES)


def gold_financial_ratios(spark: SparkSession, base: str) -> DataFrame:
    """The gold ratio table."""
    return statements.gold_ratios(statements.statement_cells(landed_statements(spark, base)))


def land_statement_payloads(spark: SparkSession, base: str) -> DataFrame:
    """Bronze statement documents: one provider per request and day, periods from 2017."""
    return landed_statements(spark, base)


def build_silver_financials(spark: SparkSession, base: str) -> DataFrame:
    """The long silver statement table."""
    return silver_financials(spark, base)


def build_gold_ratios(spark: SparkSession, base: str) -> DataFrame:
    """The gold ratio table: six measures and five ratios per ticker and period."""
    return gold_financial_ratios(spark, base)


def build_gold_ratios_zero_filled(spark: SparkSession, base: str) -> DataFrame:
    """The tolerant gold ratio table, with zeros for missing measures and ratios."""
    return statements.gold_ratios_zero_filled(statements.statement_cells(landed_statements(spark, base)))


def gold_lineage(spark: SparkSession, base: str) -> DataFrame:
    """The statement line and document behind every figure of the gold ratio table."""
    return statements.gold_lineage(silver_financials(spark, base))


def balance_sheet_check(spark: SparkSession, base: str) -> DataFrame:
    """Every reported balance sheet against total assets = liabilities + equity."""
    return statements.balance_sheet_check(silver_financials(spark, base))


def top_roe_companies(spark: SparkSession, base: str, top_n: int = 10) -> DataFrame:
    """The ten company-periods with the highest return on equity, ties broken by key."""
    return lookup.top_by_metric(gold_financial_ratios(spark, base), "roe_pct", top_n)


def top_by_metric(spark: SparkSession, base: str, column: str = "net_margin_pct",
                  top_n: int = 10) -> DataFrame:
    """Top N company-periods by any numeric ratio-table column."""
    return lookup.top_by_metric(gold_financial_ratios(spark, base), column, top_n)


def _first_ticker(df: DataFrame) -> str | None:
    row = df.select(F.min("ticker").alias("t")).first()
    return row["t"] if row else None


def company_ratios(spark: SparkSession, base: str, ticker: str | None = None) -> DataFrame:
    """All gold rows of one company, newest first (default: the first ticker by name)."""
    gold = gold_financial_ratios(spark, base)
    if ticker is None:
        ticker = _first_ticker(read_table(spark, base, STATEMENT_PAYLOADS)
                               .filter(F.length("ticker") <= 3)) or ""
    return lookup.company_ratios(gold, ticker)


def statement_for_period(spark: SparkSession, base: str, ticker: str | None = None,
                         year: int = 2024, quarter: int | None = None) -> DataFrame:
    """Every statement line of one company in one period (default: annual 2024)."""
    silver = silver_financials(spark, base)
    if ticker is None:
        ticker = _first_ticker(read_table(spark, base, STATEMENT_PAYLOADS)
                               .filter(F.length("ticker") <= 3)) or ""
    return lookup.statement_for_period(silver, ticker, year, quarter)


def search_items(spark: SparkSession, base: str, keyword: str = "tài sản") -> DataFrame:
    """Distinct line-item labels containing a keyword."""
    return lookup.search_items(silver_financials(spark, base), keyword)


def compare_metric(spark: SparkSession, base: str, item_name: str | None = None,
                   year: int = 2024, quarter: int | None = None, top_n: int = 10) -> DataFrame:
    """Top N companies by one exactly named line item (default: the total-assets label)."""
    silver = silver_financials(spark, base)
    if item_name is None:
        row = (read_table(spark, base, STATEMENT_PAYLOADS).filter(F.col("item_id") == "270")
               .select(F.min("item").alias("i")).first())
        item_name = row["i"] if row and row["i"] is not None else ""
    return lookup.compare_metric(silver, item_name, year, quarter, top_n)


def threshold_screen(spark: SparkSession, base: str, keyword: str = "lợi nhuận",
                     min_value: float = 1e9, year: int = 2024,
                     quarter: int | None = None) -> DataFrame:
    """Lines matching a keyword at or above a threshold in one period."""
    return lookup.threshold_screen(silver_financials(spark, base), keyword, min_value, year, quarter)


def statement_report(spark: SparkSession, base: str, ticker: str | None = None,
                     statement_type: str = "balance_sheet", period: str = "year",
                     unit: float = 1e6) -> DataFrame:
    """A company's newest statement, formatted for reading (default unit: millions)."""
    landed = landed_statements(spark, base)
    if ticker is None:
        ticker = _first_ticker(read_table(spark, base, STATEMENT_PAYLOADS)) or ""
    return lookup.statement_report(landed, ticker, statement_type, period, unit)


# Reference SQL (DuckDB) for the statement chain. The landed and silver steps
# are shared text so each query below is a standalone statement.
LANDED_CTE = r"""
landed_base AS (
  SELECT *, CAST(CAST(retrieved_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE) AS fetch_date,
         CASE provider WHEN 'kbs' THEN 1 WHEN 'vci' THEN 2 ELSE 3 END AS prank,
         epoch_us(CAST(retrieved_at AS TIMESTAMPTZ)) AS tus
  FROM statement_payloads
),
landed_pick AS (
  SELECT ticker, statement_type, period, fetch_date, arg_min(prank, (prank, -tus)) AS prank,
         arg_min(tus, (prank, -tus)) AS tus
  FROM landed_base GROUP BY ALL
),
landed AS (
  SELECT b.ticker, b.statement_type, b.period, b.provider, b.retrieved_at, b.fetch_date,
         b.item, b.item_id, b.item_en,
         COLUMNS('^y20(1[7-9]|2[0-9])(_q[1-4])?$')
  FROM landed_base b JOIN landed_pick p USING (ticker, statement_type, period, fetch_date, prank, tus)
)"""

SILVER_CTE = LANDED_CTE + r""",
silver_dedup AS (SELECT DISTINCT * FROM landed WHERE length(ticker) <= 3),
silver_wide AS (SELECT * EXCLUDE (fetch_date) FROM silver_dedup),
silver_cells AS (
  UNPIVOT silver_wide ON COLUMNS('^y[0-9]{4}') INTO NAME pcol VALUE value
),
silver AS (
  SELECT ticker, statement_type, period, provider, retrieved_at, item, item_id, item_en,
         CASE WHEN pcol LIKE '%\_q%' ESCAPE '\'
              THEN substr(pcol, 2, 4) || '-Q' || substr(pcol, 8, 1)
              ELSE substr(pcol, 2, 4) || '-Năm' END AS report_period,
         CAST(substr(pcol, 2, 4) AS INTEGER) AS year,
         CASE WHEN pcol LIKE '%\_q%' ESCAPE '\' THEN CAST(substr(pcol, 8, 1) AS INTEGER) END AS quarter,
         CAST(substr(pcol, 2, 4) AS INTEGER) * 10
           + coalesce(CASE WHEN pcol LIKE '%\_q%' ESCAPE '\' THEN CAST(substr(pcol, 8, 1) AS INTEGER) END, 5)
           AS period_key,
         value
  FROM silver_cells
)"""

LANDED_STATEMENTS_SQL = "WITH " + LANDED_CTE + """
SELECT ticker, statement_type, period, provider, retrieved_at, fetch_date,
       ticker || '_' || statement_type || '_' || period || '_'
         || strftime(CAST(retrieved_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC', '%Y%m%d%H%M%S') AS document_id,
       'statements_api' AS source_name,
       'https://statements-api.invalid/v1/financial-statements' AS source_url,
       item, item_id, item_en, COLUMNS('^y20')
FROM landed"""

SILVER_FINANCIALS_SQL = "WITH " + SILVER_CTE + "\nSELECT * FROM silver"

SEARCH_ITEMS_SQL = "WITH " + SILVER_CTE + """
SELECT DISTINCT item FROM silver WHERE lower(item) LIKE '%tài sản%' ORDER BY item"""

THRESHOLD_SCREEN_SQL = "WITH " + SILVER_CTE + """
SELECT ticker, item, value, report_period, retrieved_at FROM silver
WHERE lower(item) LIKE '%lợi nhuận%' AND value >= 1e9 AND year = 2024 AND quarter IS NULL"""

_FIRST_EQUITY_TICKER = "(SELECT min(ticker) FROM statement_payloads WHERE length(ticker) <= 3)"

STATEMENT_FOR_PERIOD_SQL = "WITH " + SILVER_CTE + """
SELECT ticker, statement_type, period, item, item_id, report_period, value, retrieved_at FROM silver
WHERE ticker = """ + _FIRST_EQUITY_TICKER + " AND year = 2024 AND quarter IS NULL"

COMPARE_METRIC_SQL = "WITH " + SILVER_CTE + """
SELECT CAST(row_number() OVER (ORDER BY value DESC, ticker, retrieved_at, provider) AS INTEGER) AS rank,
       ticker, item, value, report_period, retrieved_at, provider
FROM silver
WHERE item = (SELECT min(item) FROM statement_payloads WHERE item_id = '270') AND year = 2024 AND quarter IS NULL
ORDER BY value DESC, ticker, retrieved_at, provider LIMIT 10"""
