"""Data-quality and audit reports over the input and gold tables.

Each report is one aggregate pass per table: a null profile of every column
is a single ``agg`` (not a query per column), and per-table rows are
unpivoted and unioned lazily. Only schemas - never rows - are read on the
driver, for the schema audit.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from finlake.functions import period_columns, period_label, round2
from finlake.operators.statements import filter_equity_tickers
from finlake.operators.universe import canonical_ticker, gather_keys

FLAG_WORDS = ("market_cap", "profit", "income")
KEY_NULL_COLUMNS = (("pct_null_roe", "roe_pct"), ("pct_null_roa", "roa_pct"),
                    ("pct_null_revenue", "net_revenue"), ("pct_null_income", "net_income"))


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def table_counts(tables: Mapping[str, DataFrame], ticker_columns: Mapping[str, str | None],
                 sector_columns: Mapping[str, str] | None = None) -> DataFrame:
    """Rows and distinct tickers per table, plus distinct sectors where a sector column is named."""
    sector_columns = sector_columns or {}
    rows = []
    for name, df in tables.items():
        tcol = ticker_columns.get(name)
        scol = sector_columns.get(name)
        rows.append(df.agg(
            F.count(F.lit(1)).alias("n_rows"),
            (F.countDistinct(tcol) if tcol else F.lit(None)).cast("long").alias("n_tickers"),
            (F.countDistinct(scol) if scol else F.lit(None)).cast("long").alias("n_sectors"),
        ).select(F.lit(name).alias("table_name"), "n_rows", "n_tickers", "n_sectors"))
    return _union(rows)


# Names under which tables keep their ticker, first match first.
TICKER_NAMES = ("ticker", "symbol", "mã ck", "ma_ck", "mack", "stock_code", "code", "stock")


def ticker_column(df: DataFrame) -> str:
    """The column that holds a table's tickers, whatever its case and outer white space; KeyError if there is none."""
    names = {c.strip().lower(): c for c in reversed(df.columns)}
    for name in TICKER_NAMES:
        if name in names:
            return names[name]
    raise KeyError(f"no ticker column among {df.columns}")


def ticker_completeness(tables: Mapping[str, DataFrame], listings: str) -> DataFrame:
    """Per ticker found anywhere and per table, the table's rows with it; ``listed`` if the table ``listings`` has any.

    Each table is counted in one pass and only counts are exchanged.
    """
    counts = _union([df.select(canonical_ticker(F.col(f"`{ticker_column(df)}`")).alias("ticker")).where("ticker <> ''")
                     .groupBy("ticker").agg(F.count("*").alias("n")).withColumn("table_name", F.lit(name)) for name, df in tables.items()])
    per_table = counts.groupBy("ticker").agg(*[
        F.sum(F.when(F.col("table_name") == name, F.col("n")).otherwise(0)).alias(name) for name in tables])
    cells = F.array(*[F.struct(F.lit(name).alias("table_name"), F.col(name).alias("n_rows")) for name in tables])
    return per_table.select("ticker", F.inline(cells), (F.col(listings) > 0).alias("listed")).select("ticker", "table_name", "n_rows", "listed")


def coverage_reconciliation(dim: DataFrame, financials: DataFrame, ratios: DataFrame) -> DataFrame:
    """How many dimension tickers have statement facts and provider ratios, and how many lack each."""
    d = dim.select("ticker").distinct()
    fin = financials.select("ticker").distinct().withColumn("_fin", F.lit(True))
    rat = ratios.select("ticker").distinct().withColumn("_rat", F.lit(True))
    t = d.join(fin, "ticker", "left").join(rat, "ticker", "left")
    has_fin = F.coalesce(F.col("_fin"), F.lit(False))
    has_rat = F.coalesce(F.col("_rat"), F.lit(False))
    return t.agg(F.count(F.lit(1)).alias("n_dim"),
                 F.count_if(has_fin).alias("n_with_financials"), F.count_if(has_rat).alias("n_with_ratios"),
                 F.count_if(~has_fin).alias("n_missing_financials"),
                 F.count_if(~has_rat).alias("n_missing_ratios"))


def missing_statements(dim: DataFrame, financials: DataFrame) -> DataFrame:
    """Dimension tickers without any statement facts, ascending."""
    return (dim.select("ticker").distinct()
               .join(financials.select("ticker"), "ticker", "left_anti").orderBy("ticker"))


def key_null_rates(gold: DataFrame, columns=KEY_NULL_COLUMNS) -> DataFrame:
    """Row count and null percentages of the key ratio-table columns."""
    n = F.count(F.lit(1))
    aggs = [n.alias("n_rows")]
    for out, col in columns:
        if col in gold.columns:
            aggs.append(round2(F.try_divide(F.count_if(F.col(col).isNull()) * 100.0, n)).alias(out))
    return gold.agg(*aggs)


def null_profile(tables: Mapping[str, DataFrame], flag_words: Sequence[str] = FLAG_WORDS) -> DataFrame:
    """Null count and share of every column of every non-empty table, flagging money gaps."""
    parts = []
    for name, df in tables.items():
        cols = df.columns
        # Built as SQL text so a wide table costs one call, not several per column.
        counts = df.selectExpr("count(1) AS _n", *[f"count_if(`{c}` IS NULL) AS _c{i}" for i, c in enumerate(cols)])
        cells = F.expr("array(" + ", ".join(
            f"named_struct('column_name', '{c}', 'null_count', _c{i})" for i, c in enumerate(cols)) + ")")
        long = counts.filter(F.col("_n") > 0).select("_n", F.inline(cells))
        flagged = F.lit(False)
        for w in flag_words:
            flagged = flagged | F.lower(F.col("column_name")).contains(w)
        parts.append(long.select(
            F.lit(name).alias("table_name"), "column_name", F.col("null_count").cast("long").alias("null_count"),
            round2(F.col("null_count") * 100.0 / F.col("_n")).alias("pct_null"),
            ((F.col("null_count") > 0) & flagged).alias("flagged")))
    return _union(parts)


AUDIT_SCHEMA = StructType([
    StructField("table_name", StringType()), StructField("column_name", StringType()),
    StructField("position", IntegerType()), StructField("data_type", StringType()),
    StructField("ambiguous", BooleanType()),
])


def schema_audit(spark: SparkSession, tables: Mapping[str, DataFrame],
                 words: Sequence[str] = ("roe", "roa")) -> DataFrame:
    """Every column and type; a column is ambiguous when its table has several like it."""
    rows = []
    for name, df in tables.items():
        fields = df.schema.fields
        counts = {w: sum(w in f.name.lower() for f in fields) for w in words}
        for pos, f in enumerate(fields, start=1):
            amb = any(w in f.name.lower() and counts[w] >= 2 for w in words)
            rows.append((name, f.name, pos, f.dataType.simpleString().lower(), amb))
    return spark.createDataFrame(rows, AUDIT_SCHEMA)


def valid_value_count(ratios: DataFrame, words: Sequence[str] = ("gross", "margin")) -> DataFrame:
    """Usable values (not null, NaN or 0) in the first gross-margin-like column."""
    col = next((c for c in ratios.columns if any(w in c.lower() for w in words)), None)
    if col is None:
        raise ValueError("no gross-margin-like column")
    c = F.col(col)
    return ratios.agg(F.lit(col).alias("column_name"),
                      F.count_if(c.isNotNull() & ~F.isnan(c) & (c != 0)).cast("long").alias("n_valid"))


def period_coverage(landed: DataFrame, split_at: int = 8) -> DataFrame:
    """Per ticker: statement documents, most periods in one document, sample period labels.

    A document's periods are its period columns with a value. Labels are
    reduced to distinct (ticker, label) pairs before they are gathered, so a
    ticker's label set is bounded by the calendar, not by its document count.
    """
    periods = period_columns(landed.columns)
    per_doc = landed.groupBy("ticker", "document_id").agg(
        *[F.expr(f"count(`{c}`)").alias(f"_{i}") for i, c in enumerate(periods)])
    labels = F.expr("filter(array(" + ", ".join(
        f"CASE WHEN _{i} > 0 THEN '{period_label(c)}' END" for i, c in enumerate(periods)) + "), x -> x IS NOT NULL)")
    docs = per_doc.select("ticker", "document_id", labels.alias("_labels"))
    stats = docs.groupBy("ticker").agg(F.count(F.lit(1)).alias("n_documents"),
                                       F.max(F.size("_labels")).cast("int").alias("max_periods"))
    label_sets = (docs.select("ticker", F.explode("_labels").alias("label")).distinct()
                      .groupBy("ticker").agg(F.array_sort(F.collect_list("label")).alias("_all")))
    out = stats.join(label_sets, "ticker", "left")
    s = F.coalesce(F.col("_all"), F.array().cast("array<string>"))
    last = F.when(F.size(s) <= 3, s).otherwise(F.slice(s, -3, 3))
    return out.select("ticker", F.col("n_documents").cast("long").alias("n_documents"), "max_periods",
                      F.slice(s, 1, 3).alias("first_labels"), last.alias("last_labels"),
                      (F.col("max_periods") >= split_at).alias("has_eight"))



def statement_restatements(silver: DataFrame) -> DataFrame:
    """Statement cells whose value changed between fetches of the same provider.

    Per (ticker, statement_type, period, provider, item_id, report_period):
    the number of fetches and of distinct values, the first and the last value
    by fetch time, when there is more than one distinct value. One aggregate
    per cell key, which has a row per fetch; the ordering key is the fetch instant.
    """
    keys = ["ticker", "statement_type", "period", "provider", "item_id", "report_period"]
    inst = F.unix_micros(F.col("retrieved_at").try_cast("timestamp"))
    cells = gather_keys(silver.select(*keys, "retrieved_at", "value", inst.alias("_t")), *keys)
    distinct = lambda c: F.size(F.array_distinct(F.collect_set(c))).cast("long")  # a set may hold NaN more than once
    agg = cells.groupBy(*keys).agg(
        distinct("retrieved_at").alias("n_fetches"),
        distinct(F.col("value") + 0.0).alias("n_values"),  # -0.0 is 0.0
        F.min(F.struct("_t", "retrieved_at", "value")).alias("_first"),
        F.max(F.struct("_t", "retrieved_at", "value")).alias("_last"))
    return agg.filter(F.col("n_values") > 1).select(
        *keys, "n_fetches", "n_values",
        F.col("_first.value").alias("first_value"), F.col("_last.value").alias("last_value"),
        F.col("_first.retrieved_at").alias("first_retrieved_at"),
        F.col("_last.retrieved_at").alias("last_retrieved_at"))


def price_coverage(prices: DataFrame) -> DataFrame:
    """Per ticker of the daily price fact: span, bars, weekdays without a bar, and bad bars.

    Weekdays in the span are counted from a per-ticker date sequence (no
    calendar table, one row per ticker), so exchange holidays count as missing
    weekdays.
    """
    day = F.to_date("time")
    stats = prices.groupBy("ticker").agg(
        F.min(day).alias("first_day"), F.max(day).alias("last_day"),
        F.count(F.lit(1)).alias("n_bars"),
        F.count_if(F.col("close").isNull()).alias("n_null_close"),
        F.count_if(F.col("close") == 0).alias("n_zero_close"),
        F.count_if(F.coalesce(F.col("volume"), F.lit(0.0)) == 0).alias("n_zero_volume"))
    days = F.sequence(F.col("first_day"), F.col("last_day"))
    weekdays = F.size(F.filter(days, lambda d: ~F.dayofweek(d).isin(1, 7))).cast("long")
    weekday_bars = prices.filter(~F.dayofweek(day).isin(1, 7)).groupBy("ticker").agg(
        F.countDistinct(day).alias("_weekday_bars"))
    out = stats.join(weekday_bars, "ticker", "left")
    return out.select("ticker", "first_day", "last_day", "n_bars", weekdays.alias("n_weekdays"),
                      (weekdays - F.coalesce(F.col("_weekday_bars"), F.lit(0))).alias("n_missing_weekdays"),
                      "n_null_close", "n_zero_close", "n_zero_volume")


def provider_agreement(cells: DataFrame, providers: Sequence[str] = ("kbs", "vci"),
                       tolerance: float = 0.01) -> DataFrame:
    """Statement cells answered by both providers: newest value of each, and how far apart.

    Per (ticker, statement_type, period, item_id, report_period) and provider
    the newest fetch's value is kept (one partial aggregate); a second
    aggregate on the cell key sets the providers side by side, so no join is
    needed. rel_diff = |a − b| / max(|a|, |b|), null when both are 0;
    disagree = rel_diff above ``tolerance``.
    """
    a, b = providers
    keys = ["ticker", "statement_type", "period", "item_id", "report_period"]
    inst = F.unix_micros(F.col("retrieved_at").try_cast("timestamp"))
    newest = (cells.filter(F.col("provider").isin(a, b))
                   .select(*keys, "provider", inst.alias("_t"), "retrieved_at", "value")
                   .groupBy(*keys, "provider").agg(F.max(F.struct("_t", "retrieved_at", "value")).alias("_v")))
    pair = newest.groupBy(*keys).agg(
        F.max(F.when(F.col("provider") == a, F.col("_v.value"))).alias(f"{a}_value"),
        F.max(F.when(F.col("provider") == b, F.col("_v.value"))).alias(f"{b}_value"))
    va, vb = F.col(f"{a}_value"), F.col(f"{b}_value")
    rel = F.try_divide(F.abs(va - vb), F.greatest(F.abs(va), F.abs(vb)))
    return (pair.filter(va.isNotNull() & vb.isNotNull())
                .select(*keys, va, vb, F.abs(va - vb).alias("abs_diff"), rel.alias("rel_diff"),
                        F.coalesce(rel > tolerance, F.lit(False)).alias("disagree")))


def stale_profiles(dim: DataFrame, as_of, max_age_days: int = 30) -> DataFrame:
    """Companies whose newest profile fetch is more than ``max_age_days`` before ``as_of``.

    Unparsable fetch times count as stale (age null).
    """
    fetched = F.to_date(F.col("retrieved_at").try_cast("timestamp"))
    age = F.datediff(F.lit(as_of).cast("date"), fetched)
    return (dim.select("ticker", "retrieved_at", age.alias("age_days"))
               .filter(F.col("age_days").isNull() | (F.col("age_days") > max_age_days))
               .orderBy(F.col("age_days").desc_nulls_first(), "ticker"))


def coverage_by_type(landed: DataFrame) -> DataFrame:
    """Per ticker, statement type and period type: documents landed, distinct report
    periods with a value, and the first and last of them."""
    periods = period_columns(landed.columns)
    labels = F.expr("filter(array(" + ", ".join(
        f"CASE WHEN `{c}` IS NOT NULL THEN '{period_label(c)}' END" for c in periods) + "), x -> x IS NOT NULL)")
    keys = ["ticker", "statement_type", "period"]
    cells = landed.select(*keys, "document_id", F.explode(labels).alias("label"))
    docs = landed.groupBy(*keys).agg(F.countDistinct("document_id").alias("n_documents"))
    spans = cells.groupBy(*keys).agg(F.countDistinct("label").alias("n_periods"),
                                     F.min("label").alias("first_period"), F.max("label").alias("last_period"))
    return docs.join(spans, keys, "left").select(
        *keys, "n_documents", F.coalesce(F.col("n_periods"), F.lit(0)).alias("n_periods"),
        "first_period", "last_period")


def price_restatements(bars: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Per equity ticker and older fetch: how its closes compare with the newest fetch's.

    On the trading days both fetches hold (non-null, non-zero closes),
    ratio = newest close / older close; a day is restated when the ratio
    differs from 1 by more than ``tolerance``. The join key (ticker, day)
    spreads a much-refetched ticker over its trading days.
    """
    inst = F.unix_micros(F.col("retrieved_at").try_cast("timestamp"))
    rows = (filter_equity_tickers(bars).filter(F.col("close").isNotNull() & (F.col("close") != 0))
            .select("ticker", "time", "retrieved_at", "close", inst.alias("_t")).distinct())
    newest_t = rows.groupBy("ticker").agg(F.max("_t").alias("_t"))
    newest = (rows.join(newest_t, ["ticker", "_t"], "left_semi")
                  .groupBy("ticker", "time").agg(F.max("close").alias("_new_close")))
    older = rows.join(newest_t.withColumnRenamed("_t", "_newest_t"), "ticker").filter(F.col("_t") < F.col("_newest_t"))
    ratio = F.col("_new_close") / F.col("close")
    pairs = older.join(newest, ["ticker", "time"]).select("ticker", "retrieved_at", ratio.alias("ratio"))
    return pairs.groupBy("ticker", "retrieved_at").agg(
        F.count(F.lit(1)).alias("n_common_days"),
        F.count_if(F.abs(F.col("ratio") - 1) > tolerance).alias("n_restated_days"),
        F.min("ratio").alias("min_ratio"), F.max("ratio").alias("max_ratio"))
