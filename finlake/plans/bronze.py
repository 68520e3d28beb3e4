"""Plans over the crawl: landed documents, manifest, pending work and scraped pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.functions import period_columns
from finlake.operators import bronze as b
from finlake.operators import universe as u
from finlake.operators.statements import PAYLOAD_TEXT_COLUMNS
from finlake.plans.corporate import corporate_datasets
from finlake.plans.statements import landed_statements
from finlake.sources.tables import (
    FETCH_ATTEMPTS,
    LISTING_FEED,
    METRIC_PAGES,
    OFFICER_LISTS,
    RATIO_SNAPSHOTS,
    read_table,
)


def manifest(spark: SparkSession, base: str) -> DataFrame:
    return b.build_manifest(read_table(spark, base, FETCH_ATTEMPTS))


def build_manifest(spark: SparkSession, base: str) -> DataFrame:
    """One outcome per request and day, folded from provider attempts."""
    return manifest(spark, base)


def _worklist(spark: SparkSession, base: str) -> DataFrame:
    return u.ticker_worklist(read_table(spark, base, LISTING_FEED))


def pending_work(spark: SparkSession, base: str) -> DataFrame:
    """Requests a restarted run still has to fetch."""
    return b.pending_work(_worklist(spark, base), manifest(spark, base))


def run_summary(spark: SparkSession, base: str) -> DataFrame:
    """Request outcomes and restart progress per dataset."""
    return b.run_summary(_worklist(spark, base), manifest(spark, base))


def collect_corporate_datasets(spark: SparkSession, base: str) -> DataFrame:
    """One row per landed corporate document, with its row count after trimming."""
    return b.corporate_documents(corporate_datasets(spark, base))


def document_hash(spark: SparkSession, base: str) -> DataFrame:
    """SHA-256 of every landed statement document's payload rows."""
    landed = landed_statements(spark, base)
    payload = [*PAYLOAD_TEXT_COLUMNS, *period_columns(landed.columns)]
    hashes = b.document_hash(landed, payload)
    docs = landed.select("document_id", "ticker", "statement_type", "period", "provider",
                         "fetch_date").distinct()
    return docs.join(hashes, "document_id")


def stringify_columns(spark: SparkSession, base: str) -> DataFrame:
    """Officer and ratio rows unioned into one bronze-safe table, mixed columns as text."""
    frames = [read_table(spark, base, OFFICER_LISTS).withColumn("dataset", F.lit("officers")),
              read_table(spark, base, RATIO_SNAPSHOTS).withColumn("dataset", F.lit("ratio_summary"))]
    return b.union_as_text(frames)


def scrape_metric_pages(spark: SparkSession, base: str) -> DataFrame:
    """EPS, P/E, P/B and BVPS per scraped quote page."""
    return b.page_metrics(read_table(spark, base, METRIC_PAGES))


MANIFEST_CTE = """
att AS (
  SELECT *, CAST(CAST(retrieved_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE) AS fetch_date,
         epoch_us(CAST(retrieved_at AS TIMESTAMPTZ)) AS tus,
         coalesce(rows > 0, false) AS is_ok, error IS NOT NULL AS is_err
  FROM (SELECT DISTINCT * FROM fetch_attempts)
),
manifest AS (
  SELECT ticker, dataset, statement_type, period, fetch_date,
    CASE WHEN bool_or(is_ok) THEN 'ok' WHEN bool_or(is_err) THEN 'error' ELSE 'empty' END AS status,
    CASE WHEN bool_or(is_ok) THEN arg_min(provider, (attempt, tus)) FILTER (WHERE is_ok) END AS provider,
    CAST(CASE WHEN bool_or(is_ok) THEN arg_min(rows, (attempt, tus)) FILTER (WHERE is_ok)
              WHEN NOT bool_or(is_err) THEN 0 END AS BIGINT) AS rows,
    CASE WHEN NOT bool_or(is_ok) AND bool_or(is_err)
         THEN arg_max(error, (tus, error)) FILTER (WHERE is_err) END AS error,
    arg_max(retrieved_at, (tus, retrieved_at)) AS retrieved_at
  FROM att GROUP BY ALL
)"""

BUILD_MANIFEST_SQL = "WITH " + MANIFEST_CTE + "\nSELECT * FROM manifest"

GRID_CTE = MANIFEST_CTE + r""",
worklist AS (
  SELECT DISTINCT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS ticker FROM listing_feed
  WHERE upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) <> ''
),
kinds AS (
  SELECT 'financial_statements' AS dataset, s AS statement_type, p AS period
  FROM (VALUES ('balance_sheet'), ('income_statement'), ('cash_flow'), ('ratio')) t(s),
       (VALUES ('year'), ('quarter')) q(p)
  UNION ALL
  SELECT d, CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR)
  FROM (VALUES ('overview'), ('shareholders'), ('officers'), ('ratio_summary'), ('price_history')) t(d)
),
grid AS (SELECT * FROM worklist, kinds),
done AS (SELECT DISTINCT ticker, dataset, statement_type, period FROM manifest WHERE status = 'ok'),
flagged AS (
  SELECT g.*, EXISTS (SELECT 1 FROM done d WHERE d.ticker = g.ticker AND d.dataset = g.dataset
      AND d.statement_type IS NOT DISTINCT FROM g.statement_type
      AND d.period IS NOT DISTINCT FROM g.period) AS is_done
  FROM grid g
)"""

PENDING_WORK_SQL = "WITH " + GRID_CTE + """
SELECT ticker, dataset, statement_type, period FROM flagged WHERE NOT is_done"""

RUN_SUMMARY_SQL = "WITH " + GRID_CTE + """,
counts AS (
  SELECT dataset, count(*) FILTER (WHERE status = 'ok') AS n_ok,
         count(*) FILTER (WHERE status = 'empty') AS n_empty,
         count(*) FILTER (WHERE status = 'error') AS n_error
  FROM manifest GROUP BY dataset
),
progress AS (
  SELECT dataset, count(*) FILTER (WHERE is_done) AS n_skipped, count(*) FILTER (WHERE NOT is_done) AS n_pending
  FROM flagged GROUP BY dataset
)
SELECT c.dataset, CAST(n_ok AS BIGINT) AS n_ok, CAST(n_empty AS BIGINT) AS n_empty,
       CAST(n_error AS BIGINT) AS n_error, CAST(coalesce(n_skipped, 0) AS BIGINT) AS n_skipped,
       CAST(coalesce(n_pending, 0) AS BIGINT) AS n_pending
FROM counts c LEFT JOIN progress p USING (dataset)"""

_DOCS_PART = """
SELECT ticker, '{ds}' AS dataset, fetch_date, arg_max(retrieved_at, tus) AS retrieved_at,
  ticker || '_{ds}_' || strftime(CAST(arg_max(retrieved_at, tus) AS TIMESTAMPTZ) AT TIME ZONE 'UTC', '%Y%m%d%H%M%S')
    AS document_id,
  CAST(arg_max(n, tus) AS BIGINT) AS rows
FROM (
  SELECT ticker, retrieved_at, epoch_us(CAST(retrieved_at AS TIMESTAMPTZ)) AS tus,
         CAST(CAST(retrieved_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE) AS fetch_date,
         {count} AS n
  FROM {table} GROUP BY ticker, retrieved_at
) GROUP BY ticker, fetch_date HAVING arg_max(n, tus) > 0"""

_PRICE_COUNT = ("count(*) FILTER (WHERE CAST(time AS DATE) BETWEEN "
                "CAST(CAST(retrieved_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE) - INTERVAL 1825 DAY "
                "AND CAST(CAST(retrieved_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE))")

COLLECT_CORPORATE_DATASETS_SQL = "\nUNION ALL\n".join(
    _DOCS_PART.format(ds=ds, table=t, count=(_PRICE_COUNT if ds == "price_history" else "count(*)"))
    for ds, t in (("overview", "company_overview"), ("shareholders", "shareholder_lists"),
                  ("officers", "officer_lists"), ("ratio_summary", "ratio_snapshots"),
                  ("price_history", "price_bars")))

STRINGIFY_COLUMNS_SQL = """
SELECT *, 'officers' AS dataset FROM officer_lists
UNION ALL BY NAME
SELECT *, 'ratio_summary' AS dataset FROM ratio_snapshots"""
