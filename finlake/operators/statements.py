"""Financial statements: bronze landing, the long silver table and the gold ratios.

Statements arrive wide: one row per line item per provider response, one DOUBLE
column per reported period (``y2024`` for a year, ``y2024_q1`` for a quarter).
Landing picks one provider response per request and day; silver turns period
columns into rows; gold folds line items into six measures and five ratios.

Scale notes. Landing picks one response per request (ticker, statement type,
period type, fetch day) with a narrow aggregate of (provider rank, fetch time)
and a semi join back; the choice table has one row per request, so adaptive
execution broadcasts it and the wide payload rows are never shuffled for the
pick (on a sort-merge fallback the join keys include the fetch time, so a hot
ticker spreads). The unpivot is a narrow ``inline`` of literal structs. Gold
is a single hash aggregate with map-side partial aggregation on (ticker,
period, report_period); it skips the silver exact-row dedup, which cannot
change a maximum.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finlake.functions import (
    period_columns,
    period_label,
    period_parts,
    provider_rank,
    round2,
    to_instant,
    utc_compact,
    utc_date,
)

# Providers in the order their statement responses are preferred.
PROVIDER_PRIORITY = ("kbs", "vci")
STATEMENTS_SOURCE_NAME = "statements_api"
STATEMENTS_SOURCE_URL = "https://statements-api.invalid/v1/financial-statements"
STATEMENT_KEYS = ("ticker", "statement_type", "period")
PAYLOAD_TEXT_COLUMNS = ("item", "item_id", "item_en")

# Measures of the gold ratio table. A line counts for a measure when its
# lower-cased label contains the phrase or its item_id is one of the codes of
# the national chart of accounts; the measure is the largest such value.
ACCOUNT_RULES: Mapping[str, tuple[str, tuple[str, ...]]] = {
    "net_revenue": ("doanh thu thuần", ("10", "1")),
    "gross_profit": ("lợi nhuận gộp", ("20", "11")),
    "net_income": ("lợi nhuận sau thuế", ("60", "61", "21")),
    "total_assets": ("tổng tài sản", ("100", "270")),
    "total_liabilities": ("nợ phải trả", ("300", "310")),
    "total_equity": ("vốn chủ sở hữu", ("400", "410")),
}
MEASURES = tuple(ACCOUNT_RULES)

# Balance-sheet and income detail lines kept beside the gold measures (largest
# value of the lines with that statement code), for the asset mix and the
# Altman Z-score; they ride along in the same aggregate, so no second pass.
DETAIL_CODES: Mapping[str, str] = {
    "cash_and_equivalents": "110",
    "short_term_investments": "120",
    "receivables": "130",
    "inventory": "140",
    "fixed_assets": "220",
    "other_assets_reported": "150",
    "current_assets": "100",
    "current_liabilities": "310",
    "retained_earnings": "421",
    "ebit": "30",
}
RATIOS = ("roe_pct", "roa_pct", "debt_to_equity", "gross_margin_pct", "net_margin_pct")
GOLD_KEYS = ("ticker", "period", "report_period")
GOLD_COLUMNS = GOLD_KEYS + MEASURES + RATIOS


def document_id() -> Column:
    """Id of the landed document that a statement row belongs to."""
    return F.concat_ws("_", *STATEMENT_KEYS, utc_compact(to_instant("retrieved_at")))


def land_statement_payloads(payloads: DataFrame, *, first_year: int = 2017,
                            provider_priority: Sequence[str] = PROVIDER_PRIORITY,
                            source_name: str = STATEMENTS_SOURCE_NAME,
                            source_url: str = STATEMENTS_SOURCE_URL) -> DataFrame:
    """Land provider statement responses as bronze documents.

    A request is (ticker, statement_type, period, fetch_date), fetch_date being
    the UTC day of ``retrieved_at``. Only the highest-priority provider that
    answered the request is kept and, of its responses that day, the newest (a
    same-day refetch replaces the earlier one). Period columns of years before
    ``first_year`` are dropped; rows are kept verbatim, repeats included.
    """
    ts = to_instant("retrieved_at")
    keyed = payloads.select("*", utc_date(ts).alias("fetch_date"),
                            provider_rank("provider", provider_priority).alias("_rank"),
                            (-F.unix_micros(ts)).alias("_neg_t"))
    request = ["ticker", "statement_type", "period", "fetch_date"]
    # One narrow aggregate picks (best provider, its newest response) per request;
    # the join back keeps only that response's rows.
    choice = (keyed.select(*request, "_rank", "_neg_t").groupBy(*request)
                   .agg(F.min(F.struct("_rank", "_neg_t")).alias("_c"))
                   .select(*request, F.col("_c._rank").alias("_rank"), F.col("_c._neg_t").alias("_neg_t")))
    periods = period_columns(payloads.columns, first_year)
    landed = keyed.join(choice, [*request, "_rank", "_neg_t"], "left_semi")
    return landed.select(
        *STATEMENT_KEYS, "provider", "retrieved_at", "fetch_date",
        document_id().alias("document_id"),
        F.lit(source_name).alias("source_name"),
        F.lit(source_url).alias("source_url"),
        *PAYLOAD_TEXT_COLUMNS, *periods)


def period_cells(columns: Sequence[str]) -> tuple[list[str], F.Column]:
    """One ``array(named_struct(...))`` over the period columns, parsed in the JVM as a
    single expression (building it column by column from Python costs a call per part)."""
    periods = period_columns(columns)
    parts = []
    for c in periods:
        year, quarter = period_parts(c)
        q = str(quarter) if quarter else "CAST(NULL AS INT)"
        parts.append(f"named_struct('report_period', '{period_label(c)}', 'year', {year}, "
                     f"'quarter', {q}, 'period_key', {year * 10 + (quarter or 5)}, "
                     f"'value', CAST(`{c}` AS DOUBLE))")
    return periods, F.expr(f"array({', '.join(parts)})")


def dedup_exact(df: DataFrame) -> DataFrame:
    """Drop rows equal in every column; refetches with a new retrieved_at survive."""
    return df.dropDuplicates()


def filter_equity_tickers(df: DataFrame, column: str = "ticker", max_len: int = 3) -> DataFrame:
    """Keep equity rows (tickers of at most three characters), dropping covered warrants."""
    if column not in df.columns:
        return df
    return df.filter(F.length(column) <= max_len)


def statements_to_long(landed: DataFrame) -> DataFrame:
    """The long silver statement table: one row per line item and reported period.

    Exact repeats are dropped, warrants removed, and every non-null period cell
    becomes a row with its label, year, quarter (null for annual) and
    ``period_key`` = year × 10 + quarter (annual = 5). Texts are copied as is.
    """
    return _long_cells(filter_equity_tickers(dedup_exact(landed)))


def statement_cells(landed: DataFrame) -> DataFrame:
    """The silver cells without the exact-row dedup, for consumers that take a MAX.

    A maximum does not change when a row repeats, so the gold measures skip
    the dedup (a hash aggregate over every column) and stay equal to the
    measures of the deduplicated silver table.
    """
    return _long_cells(filter_equity_tickers(landed))


def _long_cells(deduped: DataFrame) -> DataFrame:
    _, cells = period_cells(deduped.columns)
    ids = [*STATEMENT_KEYS, "provider", "retrieved_at", *PAYLOAD_TEXT_COLUMNS]
    long = deduped.select(*ids, F.inline(cells))
    return long.filter(F.col("value").isNotNull()).select(
        *ids, "report_period", "year", "quarter", "period_key", "value")


def measure_line(phrase: str, codes: Sequence[str]) -> str:
    """SQL condition: whether a line counts for a measure, by its label or statement code."""
    quoted = ", ".join("'" + c.replace("'", "''") + "'" for c in codes)
    text = phrase.replace("'", "''")
    return f"(contains(lower(item), '{text}') OR item_id IN ({quoted}))"


def account_measures(silver: DataFrame,
                     rules: Mapping[str, tuple[str, Sequence[str]]] = ACCOUNT_RULES,
                     keys: Sequence[str] = GOLD_KEYS,
                     detail: Mapping[str, str] | None = None) -> DataFrame:
    """Per key, the largest value among the lines matching each measure's rule,
    plus the largest value of each ``detail`` statement code."""
    aggs = [F.expr(f"max(CASE WHEN {measure_line(phrase, codes)} THEN value END)").alias(name)
            for name, (phrase, codes) in rules.items()]
    for name, code in (detail or {}).items():
        aggs.append(F.expr(f"max(CASE WHEN item_id = '{code}' THEN value END)").alias(name))
    return silver.groupBy(*keys).agg(*aggs)


def _ratio(num, den, scale: float = 1.0):
    return round2(F.try_divide(num, den) * F.lit(scale))


def gold_ratios(silver: DataFrame,
                rules: Mapping[str, tuple[str, Sequence[str]]] = ACCOUNT_RULES,
                detail: Mapping[str, str] | None = None) -> DataFrame:
    """Six measures and five ratios per (ticker, period, report_period).

    A ratio is null when an input is null or the divisor is zero; ratios are
    rounded half away from zero to two places. Rows without revenue and without
    total assets are dropped. ``detail`` codes are carried as extra columns.
    """
    return ratios_of(account_measures(silver, rules, detail=detail), list(detail or {}))


def ratios_of(measures: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """The gold ratio rows of one row of measures per (ticker, period, report_period)."""
    ni, eq, ta = F.col("net_income"), F.col("total_equity"), F.col("total_assets")
    rev, tl, gp = F.col("net_revenue"), F.col("total_liabilities"), F.col("gross_profit")
    return (measures.filter(rev.isNotNull() | ta.isNotNull())
             .select(*GOLD_KEYS, *MEASURES,
                     _ratio(ni, eq, 100.0).alias("roe_pct"),
                     _ratio(ni, ta, 100.0).alias("roa_pct"),
                     _ratio(tl, eq).alias("debt_to_equity"),
                     _ratio(gp, rev, 100.0).alias("gross_margin_pct"),
                     _ratio(ni, rev, 100.0).alias("net_margin_pct"), *carried))


def gold_ratios_zero_filled(silver: DataFrame,
                            rules: Mapping[str, tuple[str, Sequence[str]]] = ACCOUNT_RULES
                            ) -> DataFrame:
    """The tolerant gold table: missing measures and undefined ratios are 0.

    Rows whose revenue and total assets are both 0 are dropped; no column is null.
    """
    m = account_measures(silver, rules)
    filled = m.select(*GOLD_KEYS, *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in MEASURES])
    ni, eq, ta = F.col("net_income"), F.col("total_equity"), F.col("total_assets")
    rev, tl, gp = F.col("net_revenue"), F.col("total_liabilities"), F.col("gross_profit")

    def ratio(num, den, scale=1.0):
        return F.coalesce(_ratio(num, den, scale), F.lit(0.0))

    return (filled.filter((rev != 0) | (ta != 0))
                  .select(*GOLD_KEYS, *MEASURES,
                          ratio(ni, eq, 100.0).alias("roe_pct"),
                          ratio(ni, ta, 100.0).alias("roa_pct"),
                          ratio(tl, eq).alias("debt_to_equity"),
                          ratio(gp, rev, 100.0).alias("gross_margin_pct"),
                          ratio(ni, rev, 100.0).alias("net_margin_pct")))


def gold_lineage(silver: DataFrame, rules: Mapping[str, tuple[str, Sequence[str]]] = ACCOUNT_RULES) -> DataFrame:
    """For every measure in the gold ratio table, the statement line and document it was taken from.

    ``candidates`` counts the lines that match the measure's rule and ``lowest`` is the
    smallest of them: a gap to ``value`` hints at a line matched by mistake. Of several
    lines with the measure's value the newest counts, then the first by statement type,
    code and label. One aggregate finds the lines of all measures.
    """
    line = silver.withColumn("line", F.struct(
        (~F.isnan("value")).alias("is_number"), (-F.col("value")).alias("negated"), (-F.unix_micros(to_instant("retrieved_at"))).alias("age"),
        "statement_type", "item_id", "item", "provider", "retrieved_at"))
    aggs = []
    for name, (phrase, codes) in rules.items():
        match = measure_line(phrase, codes)
        aggs.append(F.expr(f"struct('{name}' AS measure, max(CASE WHEN {match} THEN value END) AS value, count_if({match}) AS candidates,"
                           f" min(CASE WHEN {match} THEN value END) AS lowest, min(CASE WHEN {match} THEN line END) AS line)").alias(name))
    found = line.groupBy(*GOLD_KEYS).agg(*aggs).where("net_revenue.value IS NOT NULL OR total_assets.value IS NOT NULL")
    return (found.select(*GOLD_KEYS, F.inline(F.array(*rules))).where("value IS NOT NULL")
            .select("ticker", "period", "report_period", "measure", "value", "candidates", "lowest", "line.statement_type",
                    "line.item_id", "line.item", "line.provider", "line.retrieved_at")
            .withColumn("document_id", document_id()))


def balance_sheet_check(silver: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Whether each reported balance sheet's assets equal its liabilities and equity, within ``tolerance`` VND.

    Sheets that lack one of the three totals are left out.
    """
    total = lambda code: F.max(F.when(F.col("item_id") == code, F.col("value")))
    sheets = silver.where("statement_type = 'balance_sheet' AND item_id IN ('270', '300', '400')").groupBy(
        "ticker", "period", "provider", "retrieved_at", "report_period").agg(
        total("270").alias("total_assets"), total("300").alias("total_liabilities"), total("400").alias("total_equity"))
    gap = F.col("total_assets") - F.col("total_liabilities") - F.col("total_equity")
    return sheets.dropna(subset=["total_assets", "total_liabilities", "total_equity"]).withColumn("gap", gap).withColumn(
        "balanced", F.abs("gap") <= tolerance)
