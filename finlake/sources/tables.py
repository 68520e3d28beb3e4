"""Input tables of the lake: one Parquet dataset per raw table under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw inputs as they arrive from providers and crawlers.
LISTING_FEED = "listing_feed"
STATEMENT_PAYLOADS = "statement_payloads"
COMPANY_OVERVIEW = "company_overview"
SHAREHOLDER_LISTS = "shareholder_lists"
OFFICER_LISTS = "officer_lists"
RATIO_SNAPSHOTS = "ratio_snapshots"
PRICE_BARS = "price_bars"
FETCH_ATTEMPTS = "fetch_attempts"
METRIC_PAGES = "metric_pages"
COMPANY_EVENTS = "company_events"
PLACE_NAMES = "place_names"

INPUT_TABLES = (
    LISTING_FEED, STATEMENT_PAYLOADS, COMPANY_OVERVIEW, SHAREHOLDER_LISTS, OFFICER_LISTS,
    RATIO_SNAPSHOTS, PRICE_BARS, FETCH_ATTEMPTS, METRIC_PAGES, PLACE_NAMES,
)

# The ticker column of each input table (the listing feed calls it symbol).
TICKER_COLUMN = {
    LISTING_FEED: "symbol",
    STATEMENT_PAYLOADS: "ticker",
    COMPANY_OVERVIEW: "ticker",
    SHAREHOLDER_LISTS: "ticker",
    OFFICER_LISTS: "ticker",
    RATIO_SNAPSHOTS: "ticker",
    PRICE_BARS: "ticker",
    FETCH_ATTEMPTS: "ticker",
    METRIC_PAGES: "ticker",
    PLACE_NAMES: None,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(base, name))


def read_tables(spark: SparkSession, base: str, names=INPUT_TABLES) -> dict[str, DataFrame]:
    return {n: read_table(spark, base, n) for n in names}
