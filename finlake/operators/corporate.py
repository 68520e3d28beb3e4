"""Corporate datasets: profiles, holders, officers, provider ratios and daily prices.

Cleaning helpers for the silver union (exact dedup, null filling, empty rows
and columns) and the gold split into the company dimension and the fact
tables. "Newest fetch" picks compare ``retrieved_at`` as instants.

Scale notes. Per-key newest picks are aggregates of ``max(struct(...))``, which
sort; partial aggregation shrinks hot keys before the shuffle. Price bars - the
largest table, with one very active ticker - are shuffled by (ticker, trading
day) first, so that no task sorts a whole part of the table, and a hot ticker
spreads over its days instead of landing in one task. "Rows of the
newest fetch" joins on (key, fetch instant): the hot key's rows hash by fetch
time and spread too.
"""

from __future__ import annotations

import ast
import json
from collections.abc import Mapping, Sequence

import pandas as pd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, NumericType, StringType

from finlake.functions import to_instant
from finlake.operators.statements import MEASURES, RATIOS, filter_equity_tickers
from finlake.operators.universe import gather_keys, latest_per_key

PRICE_COLUMNS = ("ticker", "time", "open", "high", "low", "close", "volume", "retrieved_at")

# Overview columns renamed for the first-fetch company dimension, where present.
FIRST_DIM_COLUMNS: Mapping[str, str] = {
    "organ_name_vci": "company_name",
    "tax_id_kbs": "tax_id",
    "address_kbs": "address",
    "phone_kbs": "phone",
    "website_kbs": "website",
}

# Provider ratio columns under the dashboard's canonical feature names.
CANONICAL_RATIO_NAMES: Mapping[str, str] = {
    "roe": "roe_pct",
    "roa": "roa_pct",
    "debt_to_equity": "debt_to_equity",
    "gross_margin": "gross_margin_pct",
    "after_tax_profit_margin": "net_margin_pct",
    "market_cap": "market_cap",
}
FEATURES = ("roe_pct", "roa_pct", "debt_to_equity", "gross_margin_pct", "net_margin_pct")


def newest_per_key(df: DataFrame, keys: Sequence[str], ts_text: str = "retrieved_at",
                   oldest: bool = False) -> DataFrame:
    """One row per key from the newest (or oldest) fetch; unparsable times lose.

    Ties on the instant fall to the raw text and then to the whole row, so the
    pick is deterministic.
    """
    inst = to_instant(ts_text)
    if oldest:
        # Smallest instant wins; null instants sort last by negating a present flag.
        order = F.struct(inst.isNotNull().alias("_p"), (-F.unix_micros(inst)).alias("_t"))
    else:
        order = F.struct(inst.isNotNull().alias("_p"), F.unix_micros(inst).alias("_t"))
    ranked = df.withColumn("_ord", order)
    return latest_per_key(ranked, keys, ["_ord", ts_text]).drop("_ord")


def newest_fetch_rows(df: DataFrame, keys: Sequence[str], ts_text: str = "retrieved_at") -> DataFrame:
    """All rows of each key's newest fetch (every row sharing the greatest instant)."""
    with_ts = df.withColumn("_inst", to_instant(ts_text))
    newest = with_ts.groupBy(*keys).agg(F.max("_inst").alias("_inst"))
    return with_ts.join(newest, [*keys, "_inst"], "left_semi").drop("_inst")


def fact_daily_prices(bars: DataFrame) -> DataFrame:
    """One bar per equity ticker and trading day, from the newest fetch that holds it."""
    equity = filter_equity_tickers(bars).select(*PRICE_COLUMNS)
    return newest_per_key(gather_keys(equity, "ticker", "time"), ["ticker", "time"]).select(*PRICE_COLUMNS)


def price_lookback(prices: DataFrame, as_of, years: int = 5) -> DataFrame:
    """Bars whose calendar day lies in [as_of − 365 × years days, as_of]."""
    day = F.to_date("time")
    end = F.lit(as_of).cast("date")
    return prices.filter((day >= F.date_sub(end, 365 * years)) & (day <= end))


def dim_company_first(overview: DataFrame, mapping: Mapping[str, str] = FIRST_DIM_COLUMNS) -> DataFrame:
    """Company dimension from each ticker's first profile fetch; absent columns are omitted."""
    first = newest_per_key(overview, ["ticker"], oldest=True)
    cols = [F.col(src).alias(dst) for src, dst in mapping.items() if src in overview.columns]
    return first.select("ticker", *cols)


def _col_or_null(df: DataFrame, name: str, dtype: str) -> Column:
    return F.col(name).cast(dtype) if name in df.columns else F.lit(None).cast(dtype)


def dim_company_latest(overview: DataFrame) -> DataFrame:
    """Company dimension from each ticker's newest profile fetch.

    Name falls back to the ticker, a null market cap to 0; fields absent from
    the profile become typed nulls.
    """
    latest = newest_per_key(overview, ["ticker"])

    def c(name, dtype="string"):
        return _col_or_null(latest, name, dtype)

    return latest.select(
        "ticker",
        F.coalesce(c("organ_name_vci"), F.col("ticker")).alias("company_name"),
        c("tax_id_kbs").alias("tax_id"), c("address_kbs").alias("address"),
        c("phone_kbs").alias("phone"), c("email_kbs").alias("email"),
        c("website_kbs").alias("website"), c("ceo_name_kbs").alias("ceo"),
        F.coalesce(c("market_cap_vci", "double"), F.lit(0.0)).alias("market_cap"),
        c("icb_code_vci", "int").alias("icb_code"),
        c("sector_vci").alias("sector_level1"),
        c("icb_code_lv2_vci").alias("industry_level2"),
        c("icb_code_lv4_vci").alias("detail_industry_level4"),
        c("exchange_kbs").alias("exchange"),
        "retrieved_at",
    ).orderBy("ticker")


def ratio_report_period() -> Column:
    q = F.col("quarter").cast("int")
    return F.when(F.col("quarter").isNotNull(), F.concat(F.col("year"), F.lit("-Q"), q.cast("string"))
                  ).otherwise(F.concat(F.col("year"), F.lit("-Năm")))


def canonical_ratio_view(ratios: DataFrame,
                         names: Mapping[str, str] = CANONICAL_RATIO_NAMES) -> DataFrame:
    """Provider ratios under canonical names, one row per ticker, type and period.

    The newest fetch of each (ticker, ratio_type, year, quarter) is kept. A
    missing provider column becomes a null feature. Values are not rescaled.
    """
    latest = newest_per_key(ratios, ["ticker", "ratio_type", "year", "quarter"])
    year = F.col("year").try_cast("int")
    key = year * 10 + F.coalesce(F.col("quarter").cast("int"), F.lit(5))
    feats = [(_col_or_null(latest, src, "double")).alias(dst) for src, dst in names.items()]
    return latest.select("ticker", "ratio_type", ratio_report_period().alias("report_period"),
                         key.cast("int").alias("period_key"), *feats).select(
        "ticker", "ratio_type", "report_period", "period_key", *FEATURES, "market_cap")


def fill_numeric_nulls(df: DataFrame, value: float = 0.0) -> DataFrame:
    """Replace nulls in numeric columns; NaN and text columns stay as they are."""
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, NumericType):
            out.append(F.coalesce(F.col(f.name), F.lit(value).cast(f.dataType)).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def drop_empty_rows(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Drop rows whose columns other than ``keep`` are all null."""
    payload = [c for c in df.columns if c not in keep]
    if not payload:
        return df
    any_value = F.lit(False)
    for c in payload:
        any_value = any_value | F.col(c).isNotNull()
    return df.filter(any_value)


def non_empty_columns(df: DataFrame) -> list[str]:
    """Columns holding at least one non-null value (one aggregate; one row to the driver)."""
    if not df.columns:
        return []
    counts = df.select(*[F.count(F.col(c)).alias(f"_{i}") for i, c in enumerate(df.columns)]).first()
    return [c for i, c in enumerate(df.columns) if counts[f"_{i}"] > 0]


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Drop the columns that are null in every row; rows stay unchanged."""
    return df.select(*non_empty_columns(df))


def union_officers(vci: DataFrame | None, kbs: DataFrame | None) -> DataFrame:
    """Stack two differently shaped officer lists, tagged by provider; no name matching.

    A provider that failed is passed as None and contributes nothing.
    """
    parts = []
    for tag, df in (("vci", vci), ("kbs", kbs)):
        if df is not None:
            parts.append(df.withColumn("_officer_source", F.lit(tag)))
    if not parts:
        raise ValueError("both officer lists are missing")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def split_provider_columns(df: DataFrame, suffix: str, keys: Sequence[str]) -> DataFrame:
    """The key columns and one provider's suffixed columns, with the suffix removed."""
    cols = [c for c in df.columns if c.endswith(f"_{suffix}")]
    return df.select(*keys, *[F.col(c).alias(c[: -len(suffix) - 1]) for c in cols])


def merge_overview(vci: DataFrame, kbs: DataFrame, failed: DataFrame,
                   keys: Sequence[str] = ("ticker", "fetch_date")) -> DataFrame:
    """Set two providers' profiles side by side, columns suffixed by provider.

    Gives one row per key: of several profiles of one provider, the newest by
    ``retrieved_at`` counts, where the sides have that column. ``failed`` lists the keys
    on which either provider raised an error; those records fail as a whole. A provider
    with no data (but no error) leaves its columns null.
    """
    def suffixed(df, sfx):
        if "retrieved_at" in df.columns:
            df = newest_per_key(df, keys).drop("retrieved_at")
        return df.select(*keys, *[F.col(c).alias(f"{c}_{sfx}") for c in df.columns if c not in keys])
    merged = suffixed(vci, "vci").join(suffixed(kbs, "kbs"), list(keys), "full_outer")
    return merged.join(failed.select(*keys).distinct(), list(keys), "left_anti")


def ownership_structure(shareholders: DataFrame) -> DataFrame:
    """Major holders' stakes in each ticker's newest list, with shares of the listed total."""
    latest = newest_fetch_rows(shareholders, ["ticker"])
    pct = F.col("share_own_percent")
    stake = F.when(pct.isNull() | F.isnan(pct), F.lit(0.0)).otherwise(pct)
    kept = latest.select("ticker", "share_holder", stake.alias("stake")).filter(F.col("stake") > 0)
    total = F.sum("stake").over(Window.partitionBy("ticker"))
    return kept.withColumn("share", F.col("stake") / total)


def corporate_union(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Stack the corporate datasets into one sparse table tagged by ``dataset``."""
    out = None
    for name, df in datasets.items():
        tagged = df.withColumn("dataset", F.lit(name))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


# Gold tables fed by each corporate dataset.
SPLIT_TARGETS: Mapping[str, str] = {
    "officers": "dim_officers",
    "shareholders": "dim_shareholders",
    "price_history": "fact_daily_prices",
    "ratio_summary": "fact_ratio_summary",
    "financials": "fact_financials",
}


def split_by_dataset(union: DataFrame, targets: Mapping[str, str] = SPLIT_TARGETS,
                     drop_empty: bool = True) -> dict[str, DataFrame]:
    """Route the corporate union to one table per dataset, dropping all-null columns.

    The filter on ``dataset`` prunes whole partitions when the union is stored
    partitioned by dataset.
    """
    out = {}
    for dataset, table in targets.items():
        part = union.filter(F.col("dataset") == dataset)
        out[table] = drop_empty_columns(part) if drop_empty else part
    return out


def company_dossier(officers: DataFrame, shareholders: DataFrame, financials: DataFrame) -> DataFrame:
    """Each company's newest major holders and officers, and its statement figures, in one long table.

    Officers are those of each provider's newest fetch; people aren't matched between
    providers. A column that one of the gold tables has dropped as empty reads as null.
    Holders and officers equal in every column count once.
    """
    def lines(df: DataFrame, section: str, source: Column, name: Column, detail: Column, amount: Column) -> DataFrame:
        return df.select("ticker", F.lit(section).alias("section"), source.cast("string").alias("source"), name.alias("name"),
                         detail.alias("detail"), amount.alias("amount"))

    def either(df: DataFrame, *names: str) -> Column:
        return F.coalesce(*[_col_or_null(df, name, "string") for name in names])

    held = newest_fetch_rows(shareholders.dropDuplicates(), ["ticker"])
    people = newest_fetch_rows(officers.dropDuplicates(), ["ticker", "_officer_source"])
    figures = ", ".join(f"struct('{c}' AS name, {c} AS amount)" for c in (*MEASURES, *RATIOS))
    numbers = financials.select("ticker", "report_period", F.expr(f"inline(array({figures}))")).where("amount IS NOT NULL")
    none = F.lit(None)
    return (lines(held, "holder", none, either(held, "share_holder"), either(held, "update_date"),
                  _col_or_null(held, "share_own_percent", "double"))
            .unionByName(lines(people, "officer", F.col("_officer_source"), either(people, "officer_name", "name"),
                               either(people, "officer_position", "position"), _col_or_null(people, "officer_own_percent", "double")))
            .unionByName(lines(numbers, "financial", none, F.col("name"), F.col("report_period"), F.col("amount"))))



def _literal_to_json(texts):
    """Python-literal dictionary text to JSON text; anything else gives null."""
    def one(t):
        if t is None:
            return None
        s = t.strip()
        if not s.startswith("{"):
            return None
        try:
            value = ast.literal_eval(s)
        except (ValueError, SyntaxError, MemoryError, RecursionError):
            return None
        if not isinstance(value, dict):
            return None
        return json.dumps({str(k): v for k, v in value.items()}, default=str, ensure_ascii=False)

    return pd.Series([one(t) for t in texts], dtype=object)


def decode_nested_text(df: DataFrame, columns: Sequence[str], schema=None) -> DataFrame:
    """Decode text cells holding Python-literal dictionaries into typed fields.

    Cells starting with '{' are parsed as Python literals (so None, True,
    False and single quotes are understood) in an Arrow-batched pandas UDF,
    then typed with ``from_json``; malformed text becomes null. ``schema``
    defaults to a map of text values. Each column gets a ``<name>_decoded``
    companion.
    """
    to_json_text = F.pandas_udf(_literal_to_json, "string")
    target = schema or MapType(StringType(), StringType())
    out = df
    for c in columns:
        text = F.col(c)
        js = F.when(F.ltrim(text).startswith("{"), to_json_text(text))
        out = out.withColumn(f"{c}_decoded", F.from_json(js, target))
    return out
