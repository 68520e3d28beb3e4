"""Plans for company, market and sector analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from finlake.operators import analytics as a
from finlake.operators import geo, market
from finlake.plans.corporate import (
    DIM_LATEST_CTE,
    PRICES_CTE,
    dim_company,
    fact_daily_prices,
    ratio_view,
    unadjusted_prices,
)
from finlake.operators.statements import GOLD_COLUMNS
from finlake.plans.statements import gold_financial_ratios, gold_with_detail
from finlake.sources.tables import PLACE_NAMES, PRICE_BARS, RATIO_SNAPSHOTS, read_table


def latest_with_detail(spark: SparkSession, base: str) -> DataFrame:
    """Latest gold row per company with its period's detail lines."""
    return a.latest_period(gold_with_detail(spark, base))


def latest(spark: SparkSession, base: str) -> DataFrame:
    return a.latest_period(gold_financial_ratios(spark, base)).select(*GOLD_COLUMNS, "period_key")


def latest_period(spark: SparkSession, base: str) -> DataFrame:
    """Each company's most recent gold ratio row, nulls read as zero."""
    return latest(spark, base)


def sector_peer_ranks(spark: SparkSession, base: str) -> DataFrame:
    """Every company's latest ratios with their rank and median in its sector."""
    return market.sector_peer_ranks(gold_financial_ratios(spark, base), dim_company(spark, base))


def roe_backtest(spark: SparkSession, base: str) -> DataFrame:
    """Share returns in the year after reporting, by fifths of return on equity."""
    return market.roe_backtest(gold_financial_ratios(spark, base), fact_daily_prices(spark, base))


def return_correlations(spark: SparkSession, base: str) -> DataFrame:
    """Correlations of the daily returns of every two companies."""
    return market.return_correlations(a.daily_returns(fact_daily_prices(spark, base)))


def sector_indices(spark: SparkSession, base: str) -> DataFrame:
    """Daily share index of every sector and of the whole market."""
    return market.sector_indices(read_table(spark, base, PRICE_BARS), dim_company(spark, base))


def valuation_history(spark: SparkSession, base: str) -> DataFrame:
    """Price/earnings ratio of every company on every trading day, by what was published then."""
    return market.valuation_history(unadjusted_prices(spark, base), read_table(spark, base, RATIO_SNAPSHOTS))


def attached(spark: SparkSession, base: str) -> DataFrame:
    return a.attach_net_income(ratio_view(spark, base), gold_financial_ratios(spark, base))


def attach_net_income(spark: SparkSession, base: str) -> DataFrame:
    """Provider ratio rows with statement net income of the same period."""
    return attached(spark, base)


def features(spark: SparkSession, base: str) -> DataFrame:
    """Feature snapshot, one row per company."""
    return a.feature_snapshot(attached(spark, base))


def feature_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Latest known value of each ratio feature and of net income per company."""
    return features(spark, base)


def series(spark: SparkSession, base: str) -> DataFrame:
    return a.performance_series(ratio_view(spark, base), gold_financial_ratios(spark, base))


def performance_series(spark: SparkSession, base: str) -> DataFrame:
    """Provider ROE and ROA beside statement revenue and income."""
    return series(spark, base)


def annual_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Quarterly performance rolled up to years."""
    return a.annual_rollup(series(spark, base))


def period_view(spark: SparkSession, base: str, mode: str = "year") -> DataFrame:
    """Performance series in yearly (default) or quarterly view, with fallbacks."""
    return a.period_view(series(spark, base), mode)


def kpi(spark: SparkSession, base: str) -> DataFrame:
    return a.kpi_snapshot(latest(spark, base))


def kpi_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Headline KPIs per company, fractional ratios shown as percent."""
    return kpi(spark, base)


def asset_structure(spark: SparkSession, base: str) -> DataFrame:
    """Latest asset mix per company."""
    return a.asset_structure(latest_with_detail(spark, base))


def capital_structure(spark: SparkSession, base: str) -> DataFrame:
    """Latest equity and liability shares per company."""
    return a.capital_structure(latest(spark, base))


def dupont(spark: SparkSession, base: str) -> DataFrame:
    """DuPont view of each company's latest period."""
    return a.dupont(latest(spark, base))


def returns(spark: SparkSession, base: str) -> DataFrame:
    return a.daily_returns(fact_daily_prices(spark, base))


def daily_returns(spark: SparkSession, base: str) -> DataFrame:
    """Daily close-to-close returns per ticker."""
    return returns(spark, base)


def risk(spark: SparkSession, base: str) -> DataFrame:
    return a.risk_return(returns(spark, base))


def risk_return(spark: SparkSession, base: str) -> DataFrame:
    """Annualised return, volatility and Sharpe ratio per ticker."""
    return risk(spark, base)


def rating(spark: SparkSession, base: str) -> DataFrame:
    return a.credit_rating(latest(spark, base))


def credit_rating(spark: SparkSession, base: str) -> DataFrame:
    """Rule-based credit rating per company."""
    return rating(spark, base)


def dcf_valuation(spark: SparkSession, base: str, wacc: float = 0.115, g: float = 0.025,
                  n: int = 5) -> DataFrame:
    """Discounted-cash-flow value per company."""
    return a.dcf_valuation(latest(spark, base), wacc, g, n)


def altman(spark: SparkSession, base: str) -> DataFrame:
    return a.altman_z(latest_with_detail(spark, base), dim_company(spark, base))


def altman_z(spark: SparkSession, base: str) -> DataFrame:
    """Altman Z-score and zone per company."""
    return altman(spark, base)


def geocoded(spark: SparkSession, base: str) -> DataFrame:
    return geo.geocode_addresses(dim_company(spark, base), read_table(spark, base, PLACE_NAMES))


def geocode_addresses(spark: SparkSession, base: str) -> DataFrame:
    """Region and coordinates of every company address."""
    return geocoded(spark, base)


def geo_table(spark: SparkSession, base: str) -> DataFrame:
    return geo.company_geo_table(dim_company(spark, base), geocoded(spark, base))


def company_geo_table(spark: SparkSession, base: str) -> DataFrame:
    """Every company with region, coordinates, sector and size."""
    return geo_table(spark, base)


def region_sector_counts(spark: SparkSession, base: str) -> DataFrame:
    """Companies per region and sector."""
    return geo.region_sector_counts(geo_table(spark, base))


def dominant_sector(spark: SparkSession, base: str) -> DataFrame:
    """Leading sector of the regions with the largest sector clusters."""
    return geo.dominant_sector(geo.region_sector_counts(geo_table(spark, base)))


def sector_counts(spark: SparkSession, base: str) -> DataFrame:
    """Companies per sector."""
    return a.sector_counts(dim_company(spark, base))


def company_profile(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned display profile per company."""
    return geo.company_profile(dim_company(spark, base), geocoded(spark, base))


def company_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """Latest KPIs, rating, DCF value, Z-score zone and price risk per company."""
    return a.company_scorecard(latest_with_detail(spark, base), dim_company(spark, base), risk(spark, base))


RETURNS_CTE = PRICES_CTE + """,
filled AS (
  SELECT ticker, time,
         last_value(close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY time
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS close_filled
  FROM prices
),
rets AS (
  SELECT ticker, time, close_filled,
    close_filled / nullif(lag(close_filled) OVER (PARTITION BY ticker ORDER BY time), 0) - 1 AS daily_return
  FROM filled
)"""

DAILY_RETURNS_SQL = "WITH " + RETURNS_CTE + "\nSELECT * FROM rets"

RISK_CTE = RETURNS_CTE + """,
risk AS (
  SELECT ticker, count(daily_return) AS n_returns, avg(daily_return) * 252 AS ann_return,
         stddev_samp(daily_return) * sqrt(252) AS volatility
  FROM rets GROUP BY ticker
)"""

RISK_RETURN_SQL = "WITH " + RISK_CTE + """
SELECT *, CASE WHEN volatility > 0 THEN (ann_return - 0.045) / volatility ELSE 0 END AS sharpe FROM risk"""

RATING_CASE = """
  CASE WHEN debt_to_equity < 1 AND (CASE WHEN roe_pct BETWEEN -1 AND 1 THEN roe_pct * 100 ELSE roe_pct END) > 15
         THEN '{a}'
       WHEN debt_to_equity < 2 AND (CASE WHEN roe_pct BETWEEN -1 AND 1 THEN roe_pct * 100 ELSE roe_pct END) > 10
         THEN '{b}'
       WHEN debt_to_equity < 3.5 THEN '{c}' ELSE '{d}' END"""

DCF_BODY = """
dcf AS (
  SELECT ticker, net_income,
    CASE WHEN net_income > 0 THEN
      (SELECT sum(0.8 * net_income * pow(1.08, i) / pow(1.115, i)) FROM range(1, 6) t(i))
      + 0.8 * net_income * pow(1.08, 5) * 1.025 / (0.115 - 0.025) / pow(1.115, 5)
    END AS value
  FROM latest
)"""

GEO_CTE = DIM_LATEST_CTE + r""",
addr AS (
  SELECT ticker, lower(address) AS a FROM dim
  WHERE address IS NOT NULL
    AND lower(regexp_replace(address, '^\s+|\s+$', '', 'g')) NOT IN ('', 'n/a', 'none', 'nan')
),
hits AS (
  SELECT a.ticker, arg_min(p.label, p.priority) AS label, arg_min(p.lat, p.priority) AS lat,
         arg_min(p.lon, p.priority) AS lon
  FROM addr a JOIN place_names p ON contains(a.a, p.place_key) GROUP BY a.ticker
),
geo AS (
  SELECT d.ticker, coalesce(h.lat, 16.0) AS lat, coalesce(h.lon, 106.0) AS lon,
         CAST(CASE WHEN h.ticker IS NULL THEN 5 ELSE 14 END AS INTEGER) AS zoom,
         coalesce(h.label, 'Khác') AS region
  FROM dim d LEFT JOIN hits h USING (ticker)
),
geo_table AS (
  SELECT d.ticker, d.company_name, coalesce(d.sector_level1, 'Chưa phân loại') AS sector,
         coalesce(d.market_cap, 100) AS market_cap, g.lat, g.lon, g.zoom, g.region
  FROM dim d LEFT JOIN geo g USING (ticker)
),
region_sector AS (SELECT region, sector, count(*) AS n FROM geo_table GROUP BY ALL)"""

GEOCODE_ADDRESSES_SQL = "WITH " + GEO_CTE + "\nSELECT * FROM geo"
COMPANY_GEO_TABLE_SQL = "WITH " + GEO_CTE + "\nSELECT * FROM geo_table"
REGION_SECTOR_COUNTS_SQL = "WITH " + GEO_CTE + "\nSELECT * FROM region_sector"
DOMINANT_SECTOR_SQL = "WITH " + GEO_CTE + """,
best AS (
  SELECT * FROM region_sector
  QUALIFY row_number() OVER (PARTITION BY region ORDER BY n DESC, sector) = 1
),
top6 AS (SELECT * FROM best ORDER BY n DESC, region LIMIT 6)
SELECT * FROM top6 WHERE region <> 'Khác' ORDER BY n DESC, region"""

SECTOR_COUNTS_SQL = "WITH " + DIM_LATEST_CTE + """
SELECT coalesce(sector_level1, 'Chưa phân ngành') AS sector, count(*) AS n FROM dim
GROUP BY 1 ORDER BY n DESC, sector"""

_CLEAN = (r"CASE WHEN lower(coalesce(regexp_replace({c}, '^\s+|\s+$', '', 'g'), '')) "
          r"IN ('', 'nan', '<na>', 'none', 'null') THEN {d} ELSE regexp_replace({c}, '^\s+|\s+$', '', 'g') END")

COMPANY_PROFILE_SQL = "WITH " + GEO_CTE + """,
prof AS (
  SELECT d.ticker, """ + _CLEAN.format(c="d.company_name", d="'Công ty Cổ phần ' || d.ticker") + """ AS company_name,
    """ + _CLEAN.format(c="d.address", d="'N/A'") + """ AS address,
    """ + _CLEAN.format(c="d.phone", d="'N/A'") + """ AS phone,
    """ + _CLEAN.format(c="d.email", d="'N/A'") + """ AS email,
    """ + _CLEAN.format(c="d.ceo", d="'N/A'") + """ AS ceo,
    """ + _CLEAN.format(c="d.website", d="'N/A'") + """ AS web,
    CAST(CASE WHEN d.market_cap > 1e6 THEN d.market_cap / 1e9 WHEN d.market_cap = 0 THEN NULL
              ELSE d.market_cap END AS DOUBLE) AS market_cap_bn,
    g.region, """ + _CLEAN.format(c="d.sector_level1", d="'N/A'") + """ AS sector
  FROM dim d LEFT JOIN geo g USING (ticker)
)
SELECT ticker, company_name, address, phone, email, ceo,
  CASE WHEN web = 'N/A' OR starts_with(web, 'http') THEN web ELSE 'http://' || web END AS website,
  market_cap_bn, region,
  CASE WHEN sector <> 'N/A' THEN 'Cụm ' || sector || ' - ' || region END AS cluster_label
FROM prof"""

_PCT = "round(CASE WHEN {c} BETWEEN -1 AND 1 AND {c} <> 0 THEN {c} * 100 ELSE {c} END, 2) + 0.0"

_SCORE_RATING = RATING_CASE.format(a="AAA", b="A+", c="BBB", d="CCC").replace(
    "debt_to_equity", "l.debt_to_equity").replace("roe_pct", "l.roe_pct")
