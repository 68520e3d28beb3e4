"""Plans over the listing feed: the company universe and its identifier history."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from finlake.operators import universe as u
from finlake.sources.tables import COMPANY_OVERVIEW, LISTING_FEED, read_table

# Clock and history start used when a run is given none.
DEFAULT_NOW = datetime(2026, 9, 1, tzinfo=timezone.utc)
DEFAULT_AS_OF = date(2026, 9, 1)


def _feed(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, LISTING_FEED)


def resolve_columns(spark: SparkSession, base: str) -> DataFrame:
    """Listing rows with provider column names mapped to ticker, exchange and organ_name."""
    return u.resolve_columns(_feed(spark, base))


def normalize_listings(spark: SparkSession, base: str, exchange_filter: str | None = None) -> DataFrame:
    """Listing rows with canonical ticker and exchange; unusable rows dropped."""
    return u.normalize_listings(_feed(spark, base), exchange_filter).select(
        "ordinal", "ticker", "exchange", "organ_name", "isin", "status", "source_name", "retrieved_at")


def validate_records(spark: SparkSession, base: str) -> DataFrame:
    """Every listing row with its reject reason (null when the row is valid)."""
    return u.validate_records(_feed(spark, base)).select("ordinal", "ticker", "reject_reason")


def valid_listings(spark: SparkSession, base: str) -> DataFrame:
    normal = u.normalize_listings(_feed(spark, base))
    return normal.filter(u.reject_reason("source_name", "ticker", "exchange").isNull())


def dedup_latest(spark: SparkSession, base: str) -> DataFrame:
    """The newest valid listing per (ticker, exchange)."""
    return u.dedup_latest(valid_listings(spark, base)).select(
        "ticker", "exchange", "ordinal", "retrieved_at", "organ_name", "isin")


def stable_company_id(spark: SparkSession, base: str) -> DataFrame:
    """The stable company id of every normalised listing row."""
    normal = u.normalize_listings(_feed(spark, base))
    return normal.select("ordinal", u.stable_company_id("ticker", "exchange", "isin").alias("company_id"))


def chosen_with_ids(spark: SparkSession, base: str) -> DataFrame:
    chosen = u.dedup_latest(valid_listings(spark, base))
    return chosen.withColumn("company_id", u.stable_company_id("ticker", "exchange", "isin"))


def identifier_history(spark: SparkSession, base: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Which ticker and exchange each company id used, and from when."""
    return u.identifier_history(chosen_with_ids(spark, base), as_of)


def ticker_changes(spark: SparkSession, base: str) -> DataFrame:
    """Company ids seen with more than one ticker."""
    return u.ticker_changes(identifier_history(spark, base))


def identifier_timeline(spark: SparkSession, base: str, company_id: str | None = None) -> DataFrame:
    """Identifier history per company in time order."""
    return u.identifier_timeline(identifier_history(spark, base), company_id)


def merged_universe(spark: SparkSession, base: str) -> DataFrame:
    """One company universe from the listing feed and the company profiles; a table that can't be read is skipped."""
    return u.merged_universe(u.union_sources([
        (LISTING_FEED, lambda: _feed(spark, base)),
        (COMPANY_OVERVIEW, lambda: u.profiles_as_listings(read_table(spark, base, COMPANY_OVERVIEW)))]))


def ticker_worklist(spark: SparkSession, base: str) -> DataFrame:
    """The tickers a collection run works through."""
    return u.ticker_worklist(_feed(spark, base))


def build_company_universe(spark: SparkSession, base: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """The company master: one row per stable company id."""
    master, _, _ = u.company_universe(_feed(spark, base), now)
    return master


def company_quarantine(spark: SparkSession, base: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Listing rows kept out of the master, with the reason."""
    _, _, quarantine = u.company_universe(_feed(spark, base), now)
    return quarantine



NORMAL_CTE = r"""
normal AS (
  SELECT *, upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS ticker,
    CASE WHEN contains(upper(regexp_replace(exchange, '^\s+|\s+$', '', 'g')), 'HOSE') THEN 'HOSE'
         WHEN contains(upper(regexp_replace(exchange, '^\s+|\s+$', '', 'g')), 'HNX') THEN 'HNX'
         WHEN contains(upper(regexp_replace(exchange, '^\s+|\s+$', '', 'g')), 'UPCOM') THEN 'UPCOM' END AS exch
  FROM listing_feed
),
normalized AS (
  SELECT * EXCLUDE (exchange, exch, status), exch AS exchange, 'active' AS status
  FROM normal WHERE exch IS NOT NULL AND ticker <> ''
),
valid AS (
  SELECT * FROM normalized
  WHERE coalesce(regexp_replace(source_name, '^\s+|\s+$', '', 'g'), '') <> ''
),
chosen AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY ticker, exchange ORDER BY retrieved_at DESC, ordinal DESC) = 1
),
chosen_ids AS (
  SELECT *, 'CID_' || substr(sha256(coalesce(
      nullif(upper(regexp_replace(isin, '^\s+|\s+$', '', 'g')), ''), ticker || '::' || exchange)), 1, 16)
      AS company_id
  FROM chosen
),
history AS (
  SELECT company_id, ticker, exchange, coalesce(listing_date, DATE '2026-09-01') AS valid_from,
         delisting_date AS valid_to, 'active' AS status, source_name, retrieved_at
  FROM chosen_ids
)"""

NORMALIZE_LISTINGS_SQL = "WITH " + NORMAL_CTE + """
SELECT ordinal, ticker, exchange, organ_name, isin, status, source_name, retrieved_at FROM normalized"""

VALIDATE_RECORDS_SQL = r"""
SELECT ordinal, upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS ticker,
  CASE WHEN coalesce(regexp_replace(source_name, '^\s+|\s+$', '', 'g'), '') = '' THEN 'empty source_name'
       WHEN coalesce(regexp_replace(symbol, '^\s+|\s+$', '', 'g'), '') = '' THEN 'empty ticker'
       WHEN coalesce(regexp_replace(exchange, '^\s+|\s+$', '', 'g'), '') = '' THEN 'empty exchange'
  END AS reject_reason
FROM listing_feed"""

DEDUP_LATEST_SQL = "WITH " + NORMAL_CTE + """
SELECT ticker, exchange, ordinal, retrieved_at, organ_name, isin FROM chosen"""

STABLE_COMPANY_ID_SQL = "WITH " + NORMAL_CTE + r"""
SELECT ordinal, 'CID_' || substr(sha256(coalesce(
    nullif(upper(regexp_replace(isin, '^\s+|\s+$', '', 'g')), ''), ticker || '::' || exchange)), 1, 16)
    AS company_id
FROM normalized"""

IDENTIFIER_HISTORY_SQL = "WITH " + NORMAL_CTE + "\nSELECT * FROM history"

TICKER_CHANGES_SQL = "WITH " + NORMAL_CTE + """
SELECT company_id, count(DISTINCT ticker) AS n_tickers FROM history
GROUP BY company_id HAVING count(DISTINCT ticker) > 1"""

IDENTIFIER_TIMELINE_SQL = "WITH " + NORMAL_CTE + """
SELECT company_id,
       CAST(row_number() OVER (PARTITION BY company_id ORDER BY valid_from, ticker, exchange) AS INTEGER) AS seq,
       ticker, exchange, valid_from, valid_to
FROM history"""

TICKER_WORKLIST_SQL = r"""
SELECT DISTINCT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS ticker FROM listing_feed
WHERE upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) <> '' ORDER BY ticker"""

COMPANY_MASTER_CTE = NORMAL_CTE + r""",
named AS (
  SELECT *, CASE WHEN lower(coalesce(regexp_replace(organ_name, '^\s+|\s+$', '', 'g'), '')) IN ('', 'nan')
                 THEN ticker ELSE regexp_replace(organ_name, '^\s+|\s+$', '', 'g') END AS company_name,
         nullif(upper(regexp_replace(isin, '^\s+|\s+$', '', 'g')), '') AS isin_clean
  FROM chosen_ids
),
master AS (
  SELECT company_id, ticker, company_name, exchange, isin_clean AS isin, listing_date, delisting_date,
         'active' AS status, sector, industry, website, source_name, source_url, retrieved_at,
         TIMESTAMPTZ '2026-09-01 00:00:00+00' AS created_at, TIMESTAMPTZ '2026-09-01 00:00:00+00' AS updated_at
  FROM named QUALIFY count(*) OVER (PARTITION BY company_id) = 1
)"""

BUILD_COMPANY_UNIVERSE_SQL = "WITH " + COMPANY_MASTER_CTE + "\nSELECT * FROM master"

RESOLVE_COLUMNS_SQL = """
SELECT symbol AS ticker, exchange, organ_name, * EXCLUDE (symbol, exchange, organ_name) FROM listing_feed"""
