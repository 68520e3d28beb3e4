"""Comparisons across the market: peers of a sector, return correlations and a screen's back-test."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finlake.functions import period_key_from_label, to_instant
from finlake.operators.corporate import newest_fetch_rows
from finlake.operators.statements import RATIOS, filter_equity_tickers
from finlake.operators.universe import latest_per_key

NO_SECTOR = "Chưa phân loại"  # "not classified"
WHOLE_MARKET = "ALL"
BLOCK_COMPANIES = 256  # companies on either side of a group whose returns are compared together


def sector_peer_ranks(gold: DataFrame, dim: DataFrame) -> DataFrame:
    """Each ratio of a company's newest gold row beside those of its sector.

    ``position`` is 1 for the greatest value and shared by equal ones; ``peers`` counts
    the sector's companies with the ratio. Windows hold one row per company of a sector.
    """
    newest = latest_per_key(gold.withColumn("period_key", period_key_from_label("report_period")), ["ticker"],
                            ["period_key", "period", "report_period"])
    sectors = dim.select("ticker", F.coalesce("sector_level1", F.lit(NO_SECTOR)).alias("sector"))
    ratios = ", ".join(f"struct('{name}' AS metric, {name} AS value)" for name in RATIOS)
    values = (newest.select("ticker", F.expr(f"inline(array({ratios}))")).where("value IS NOT NULL")
              .join(sectors, "ticker", "left").fillna(NO_SECTOR, ["sector"]))
    peers = Window.partitionBy("sector", "metric")
    return values.select("ticker", "metric", "sector", "value", F.median("value").over(peers).alias("sector_median"),
                         F.rank().over(peers.orderBy(F.desc("value"))).cast("long").alias("position"),
                         F.count("*").over(peers).alias("peers"))


def roe_backtest(gold: DataFrame, prices: DataFrame) -> DataFrame:
    """Mean share return in the year after reporting, by fifths of return on equity.

    An annual report counts as known on 1 April of the next year; shares are held until
    31 March of the year after. A company needs two positive closes in that time. Years
    that end after the newest bar are left out.
    """
    reported = gold.where("period = 'year' AND roe_pct IS NOT NULL AND report_period NOT LIKE '%Q%'").select(
        "ticker", F.floor(period_key_from_label("report_period") / 10).cast("int").alias("fiscal_year"), "roe_pct")
    fiscal_year = F.year(F.add_months(F.to_date("time"), -3)) - 1
    held = (prices.where("close > 0").groupBy("ticker", fiscal_year.alias("fiscal_year"))
            .agg((F.max_by("close", "time") / F.min_by("close", "time") - 1).alias("return"), F.count("*").alias("days")).where("days > 1"))
    newest = prices.agg(F.to_date(F.max("time")).alias("newest"))
    whole = (reported.join(held, ["ticker", "fiscal_year"]).join(F.broadcast(newest), F.expr("make_date(fiscal_year + 2, 3, 31) <= newest")))
    year = Window.partitionBy("fiscal_year")
    rank = F.row_number().over(year.orderBy("roe_pct", "ticker"))
    group = (F.lit(1) + F.floor(5 * (rank - 1) / F.count("*").over(year))).cast("int")
    return whole.withColumn("roe_group", group).groupBy("fiscal_year", "roe_group").agg(
        F.count("*").alias("companies"), F.avg("roe_pct").alias("mean_roe"), F.avg("return").alias("mean_return"))


def sector_indices(bars: DataFrame, dim: DataFrame) -> DataFrame:
    """A share index per sector, and for the whole market as sector ALL, from 100 on.

    Each day it grows by the mean return of the companies that have one, every company
    counting the same. Closes come from each equity ticker's newest fetch; those that
    aren't above 0 are left out, and the next return spans them.
    """
    newest = newest_fetch_rows(filter_equity_tickers(bars), ["ticker"]).dropDuplicates(["ticker", "time"])
    closes = newest.where("close > 0 AND NOT isnan(close)").select("ticker", "time", "close")
    before = F.lag("close").over(Window.partitionBy("ticker").orderBy("time"))
    returns = closes.withColumn("return", F.col("close") / before - 1).where("return IS NOT NULL")
    placed = (returns.join(dim.select("ticker", "sector_level1"), "ticker", "left")
              .withColumn("sector", F.explode(F.array(F.coalesce("sector_level1", F.lit(NO_SECTOR)), F.lit(WHOLE_MARKET)))))
    days = placed.groupBy("sector", "time").agg(F.count("*").alias("companies"), F.avg("return").alias("mean_return"))
    # one row per sector and day is left; the product of growth factors is a sum of logarithms
    growth = F.sum(F.log1p("mean_return")).over(Window.partitionBy("sector").orderBy("time").rowsBetween(Window.unboundedPreceding, 0))
    return days.withColumn("level", 100 * F.exp(growth))


def valuation_history(prices: DataFrame, ratios: DataFrame, lag_days: int = 30) -> DataFrame:
    """Price/earnings ratio per company and day, from the latest quarter whose earnings were known.

    ``prices`` are unadjusted closes in thousand VND, ``ratios`` provider ratios, of which
    those over the last twelve months count, in their newest fetch. A quarter's earnings
    are known ``lag_days`` after its last day. The ratio is null unless both the close and
    the earnings are above 0.
    """
    year, quarter = F.col("year").try_cast("int"), F.col("quarter").cast("int")
    earned = (ratios.where("ratio_type = 'RATIO_TTM' AND quarter IN (1, 2, 3, 4) AND eps IS NOT NULL AND NOT isnan(eps)")
              .groupBy("ticker", year.alias("year"), quarter.alias("quarter"))
              .agg(F.max(F.struct(to_instant("retrieved_at").alias("at"), "eps")).alias("newest")))
    known = earned.select("ticker", F.expr(f"date_add(last_day(make_date(year, 3 * quarter, 1)), {lag_days})").alias("day"),
                          F.struct(F.format_string("%d-Q%d", "year", "quarter").alias("report_period"), "newest.eps").alias("earnings"))
    lined = prices.select("ticker", F.to_date("time").alias("day"), "time", "unadjusted_close").unionByName(known, allowMissingColumns=True)
    upto = Window.partitionBy("ticker").orderBy("day", F.col("earnings").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    dated = lined.withColumn("latest", F.last("earnings", ignorenulls=True).over(upto)).where("earnings IS NULL")
    return dated.select("ticker", "time", "unadjusted_close", "latest.report_period", "latest.eps").withColumn(
        "pe", F.expr("CASE WHEN unadjusted_close > 0 AND eps > 0 THEN 1000 * unadjusted_close / eps END"))


def correlate(days: list[np.ndarray], returns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Common days and correlations of every two series; nan where a series doesn't vary on them."""
    place = np.unique(np.concatenate(days), return_inverse=True)[1]
    row = np.repeat(np.arange(len(days)), [len(d) for d in days])
    has, value = np.zeros((2, len(days), place.max() + 1))
    has[row, place] = 1
    value[row, place] = np.concatenate([r - r.mean() for r in returns])
    count = has @ has.T
    with np.errstate(divide="ignore", invalid="ignore"):
        total, square = value @ has.T, value ** 2 @ has.T
        spread = square - total ** 2 / count
        found = (value @ value.T - total * total.T / count) / np.sqrt(spread * spread.T)
        doubtful = (count > 1) & ~((spread > 1e-6 * square) & (spread.T > 1e-6 * square.T))
    for a, b in np.argwhere(np.triu(doubtful, 1)):  # nearly constant on the common days: look at these alone
        both = (has[a] * has[b]).astype(bool)
        x, y = value[a, both], value[b, both]
        varies = np.ptp(x) > 1e-15 and np.ptp(y) > 1e-15
        found[a, b] = found[b, a] = np.corrcoef(x, y)[0, 1] if varies else np.nan
    return count.astype(np.int64), np.clip(found, -1, 1)


def return_correlations(returns: DataFrame) -> DataFrame:
    """Pearson correlation of every two companies' daily returns over their common days.

    Companies fall into blocks by a hash. Every two blocks meet in one group, whose sums
    over common days are matrix products; returns are never joined by day. Pairs with one
    common day or none are left out, and a company whose return is the same on all common
    days has no correlation.
    """
    series = (returns.where("daily_return IS NOT NULL").dropDuplicates(["ticker", "time"])
              .groupBy("ticker").agg(F.collect_list(F.struct(F.unix_date(F.to_date("time")).alias("day"), "daily_return")).alias("own"))
              .select("ticker", "own.day", F.col("own.daily_return").alias("value")))
    blocks = max(1, -(-returns.select("ticker").distinct().count() // BLOCK_COMPANIES))
    met = (series.withColumn("block", F.expr(f"cast(pmod(xxhash64(ticker), {blocks}) AS int)"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
           .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("ticker")  # Python compares text by code points
        names, block = frame["ticker"].to_numpy(), frame["block"].to_numpy()
        count, found = correlate(list(frame["day"]), list(frame["value"]))
        wanted = np.triu(count > 1, 1)
        if frame["low"].iloc[0] != frame["high"].iloc[0]:
            wanted &= block[:, None] != block
        a, b = np.nonzero(wanted)
        value = found[a, b]
        return pd.DataFrame({"ticker_a": names[a], "ticker_b": names[b], "n_days": count[a, b],
                             "correlation": pd.Series(value, dtype=object).where(~np.isnan(value), None)})

    # the groups grow with the square of the blocks; so do the parts, as each task sorts all that it gets
    dealt = met.repartition(blocks * (blocks + 1), "low", "high")
    return dealt.groupBy("low", "high").applyInPandas(compare, "ticker_a string, ticker_b string, n_days long, correlation double")
