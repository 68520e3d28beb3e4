"""Lookups, screens and top-N reports over the gold and silver tables.

Parameters are turned into literals on the driver, so ticker, year and
quarter filters reach the Parquet scan as pushed filters. Top-N reports use
``orderBy().limit()``, which Spark plans as a per-partition top-N merged in
one task (``TakeOrderedAndProject``); ranks are numbered after the limit, on at
most N rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from finlake.functions import period_columns, period_label, round2, to_instant
from finlake.functions.exprs import period_key_from_label


def _number_rows(df: DataFrame, name: str, order: Sequence) -> DataFrame:
    """Add a 1-based position; only call on results bounded by a limit or one key."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def _top_n(df: DataFrame, order: Sequence, n: int, rank_name: str = "rank") -> DataFrame:
    return _number_rows(df.orderBy(*order).limit(n), rank_name, order)


def _quarter_match(quarter: int | None):
    return F.col("quarter").isNull() if quarter is None else (F.col("quarter") == quarter)


def company_ratios(gold: DataFrame, ticker: str) -> DataFrame:
    """All gold ratio rows of one company, newest first.

    The ticker is matched after trimming and upper-casing the parameter. Rows
    are ordered by period type as text (year before quarter), then by period
    key descending.
    """
    wanted = ticker.strip().upper()
    rows = with_key(gold).filter(F.col("ticker") == wanted)
    order = [F.col("period").desc(), F.col("period_key").desc(), F.col("report_period").desc()]
    return _number_rows(rows, "seq", order).orderBy("seq")


def with_key(gold: DataFrame) -> DataFrame:
    return gold.withColumn("period_key", period_key_from_label("report_period"))


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def top_by_metric(gold: DataFrame, column: str, top_n: int = 10) -> DataFrame:
    """Top N company-periods by a numeric column across all periods (tickers may repeat).

    An unknown or non-numeric column raises ``ValueError``.
    """
    if column not in numeric_columns(gold):
        raise ValueError(f"not a numeric column of the ratio table: {column!r}")
    order = [F.col(column).desc(), F.col("ticker").asc(), F.col("period").asc(),
             F.col("report_period").asc()]
    return _top_n(gold.filter(F.col(column).isNotNull()), order, top_n).orderBy("rank")


def statement_for_period(silver: DataFrame, ticker: str, year: int,
                         quarter: int | None = None) -> DataFrame:
    """Every statement line of one company in one quarter, or in one year when quarter is None."""
    rows = silver.filter((F.col("ticker") == ticker) & (F.col("year") == year) & _quarter_match(quarter))
    return rows.select("ticker", "statement_type", "period", "item", "item_id",
                       "report_period", "value", "retrieved_at")


def like_pattern(keyword: str) -> str:
    """'%keyword%' with LIKE rules; '%' and '_' inside the keyword stay wildcards."""
    return f"%{keyword.lower()}%"


def search_items(silver: DataFrame, keyword: str) -> DataFrame:
    """Distinct line-item names containing a keyword, ignoring case, in binary order."""
    return (silver.select("item").filter(F.lower("item").like(like_pattern(keyword)))
                  .distinct().orderBy("item"))


def compare_metric(silver: DataFrame, item_name: str, year: int, quarter: int | None = None,
                   top_n: int = 10) -> DataFrame:
    """Top N companies by one exactly named line item in one period."""
    rows = silver.filter((F.col("item") == item_name) & (F.col("year") == year) & _quarter_match(quarter))
    order = [F.col("value").desc(), F.col("ticker").asc(), F.col("retrieved_at").asc(),
             F.col("provider").asc()]
    top = _top_n(rows, order, top_n)
    return top.select("rank", "ticker", "item", "value", "report_period", "retrieved_at",
                      "provider").orderBy("rank")


def threshold_screen(silver: DataFrame, keyword: str, min_value: float, year: int,
                     quarter: int | None = None) -> DataFrame:
    """Lines whose label matches a keyword with value ≥ a threshold in one period."""
    rows = silver.filter(F.lower("item").like(like_pattern(keyword)) & (F.col("value") >= min_value)
                         & (F.col("year") == year) & _quarter_match(quarter))
    return rows.select("ticker", "item", "value", "report_period", "retrieved_at").orderBy(
        F.col("value").desc())


def entity_slice(prices: DataFrame, ticker: str, n: int | None = None) -> DataFrame:
    """One ticker's newest daily bars; seq 1 is the newest."""
    rows = prices.filter(F.col("ticker") == ticker)
    order = [F.col("time").desc()]
    if n is not None:
        rows = rows.orderBy(*order).limit(n)
    return _number_rows(rows, "seq", order).select(
        "seq", "ticker", "time", "open", "high", "low", "close", "volume").orderBy("seq")


def format_amount(amount) -> F.Column:
    """Dot thousands and comma decimals; whole amounts without decimals; null as ''."""
    whole = amount == F.floor(amount)
    text = F.when(whole, F.format_number(amount, 0)).otherwise(F.format_number(amount, 2))
    return F.coalesce(F.translate(text, ",.", ".,"), F.lit(""))


def statement_report(landed: DataFrame, ticker: str, statement_type: str, period: str,
                     unit: float = 1.0) -> DataFrame:
    """A company's newest statement document, scaled to a unit and formatted for reading.

    Period columns that are null in every line of the document are dropped
    (one aggregate pass, one row to the driver); each line and remaining period
    gives a row with the amount divided by ``unit``, rounded to two places.
    """
    if unit not in (1, 1.0, 1e6, 1e9):
        raise ValueError("unit must be 1, 1e6 or 1e9")
    rows = landed.filter((F.col("ticker") == ticker) & (F.col("statement_type") == statement_type)
                         & (F.col("period") == period))
    ts = to_instant("retrieved_at")
    newest = rows.select(F.max(ts).alias("_newest"))
    doc = rows.join(F.broadcast(newest), ts == F.col("_newest")).drop("_newest")
    periods = period_columns(landed.columns)
    if not periods:
        return doc.select(F.lit(None).cast("string").alias("item"),
                          F.lit(None).cast("string").alias("report_period"),
                          F.lit(None).cast("string").alias("text")).limit(0)
    counts = doc.select(*[F.count(c).alias(c) for c in periods]).first()
    kept = [c for c in periods if counts is not None and counts[c] > 0]
    if not kept:
        return doc.select("item", F.lit(None).cast("string").alias("report_period"),
                          F.lit(None).cast("string").alias("text")).limit(0)
    cells = F.array(*[F.struct(F.lit(period_label(c)).alias("report_period"),
                               F.col(c).cast("double").alias("value")) for c in kept])
    long = doc.select("item", F.inline(cells))
    amount = round2(F.col("value") / F.lit(float(unit)))
    return long.select("item", "report_period", format_amount(amount).alias("text"))
