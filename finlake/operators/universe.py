"""Company universe: listings to a company master with stable ids and identifier history.

Raw listing rows from several feeds are normalised (canonical ticker and
exchange), validated (bad rows are quarantined with a reason instead of
failing the batch), reduced to the newest row per (ticker, exchange), given a
stable company id, and merged into the master and identifier-history tables
with whole-row upserts.

Scale notes. The newest-row pick is an aggregate of ``max(struct(...))`` per
(ticker, exchange) with map-side partial aggregation: a hot ticker is reduced
on the map side before it is shuffled. Upserts are one anti
join plus a union; the batch key check and the batch size are one-row
aggregates.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finlake.functions import blank_to_null, is_blank_or_nan, strip_ws, to_instant, utc_date
from finlake.session import stored

# Recognised exchanges, tested as substrings of the upper-cased raw value in this order.
EXCHANGES = ("HOSE", "HNX", "UPCOM")

# Canonical listing columns and the provider spellings that may carry them,
# first candidate first, matched case-insensitively.
LISTING_COLUMN_CANDIDATES: Mapping[str, tuple[str, ...]] = {
    "ticker": ("symbol", "ticker"),
    "exchange": ("exchange", "board", "comgroupcode", "group"),
    "organ_name": ("organ_name", "organname", "company_name", "companyname"),
}

MASTER_COLUMNS = (
    "company_id", "ticker", "company_name", "exchange", "isin", "listing_date", "delisting_date",
    "status", "sector", "industry", "website", "source_name", "source_url", "retrieved_at",
    "created_at", "updated_at",
)
HISTORY_COLUMNS = ("company_id", "ticker", "exchange", "valid_from", "valid_to", "status",
                   "source_name", "retrieved_at")
GATHERED_PARTS = 200  # the most that Spark's shuffle writes without sorting, unless configured otherwise
HISTORY_KEY = ("company_id", "ticker", "exchange", "valid_from")


def resolve_columns(df: DataFrame, candidates: Mapping[str, Sequence[str]] = LISTING_COLUMN_CANDIDATES,
                    required: Sequence[str] = ("ticker", "exchange")) -> DataFrame:
    """Rename drifting provider columns to canonical names.

    For each canonical name the first candidate present (compared
    case-insensitively) is used; other columns are kept. A required canonical
    column with no candidate present raises ``KeyError``.
    """
    by_lower = {}
    for c in df.columns:
        by_lower.setdefault(c.lower(), c)
    chosen = {}
    for canonical, names in candidates.items():
        for name in names:
            if name.lower() in by_lower:
                chosen[canonical] = by_lower[name.lower()]
                break
        else:
            if canonical in required:
                raise KeyError(f"no column for {canonical!r} among {list(names)}")
    used = set(chosen.values())
    rest = [F.col(c) for c in df.columns if c not in used and c not in chosen]
    return df.select(*[F.col(src).alias(dst) for dst, src in chosen.items()], *rest)


def canonical_ticker(c: str | Column) -> Column:
    """Ticker without surrounding white space, upper-cased."""
    return F.upper(strip_ws(c))


def canonical_exchange(c: str | Column) -> Column:
    """The first of HOSE, HNX, UPCOM found in the upper-cased value, else null."""
    ex = F.upper(strip_ws(c))
    out = None
    for name in EXCHANGES:
        out = (F.when(ex.contains(name), F.lit(name)) if out is None
               else out.when(ex.contains(name), F.lit(name)))
    return out


def normalize_listings(feed: DataFrame, exchange_filter: str | None = None,
                       symbol_col: str = "symbol") -> DataFrame:
    """Canonical ticker and exchange; rows without either are dropped; status 'active'."""
    out = (feed.withColumn("ticker", canonical_ticker(symbol_col))
               .withColumn("exchange", canonical_exchange("exchange"))
               .filter(F.col("exchange").isNotNull() & (F.col("ticker") != ""))
               .withColumn("status", F.lit("active")))
    if exchange_filter:
        out = out.filter(F.col("exchange") == exchange_filter.strip().upper())
    return out


def reject_reason(source_name: str | Column = "source_name", symbol: str | Column = "symbol",
                  exchange: str | Column = "exchange") -> Column:
    """First failed required field, in order source_name, ticker, exchange; else null."""
    def empty(c):
        return F.coalesce(strip_ws(c) == "", F.lit(True))
    return (F.when(empty(source_name), F.lit("empty source_name"))
             .when(empty(symbol), F.lit("empty ticker"))
             .when(empty(exchange), F.lit("empty exchange")))


def validate_records(feed: DataFrame, symbol_col: str = "symbol") -> DataFrame:
    """Every row with its trimmed, upper-cased ticker and reject reason (null when valid)."""
    return feed.withColumn("ticker", canonical_ticker(symbol_col)).withColumn(
        "reject_reason", reject_reason("source_name", symbol_col, "exchange"))


class RejectedRecordError(ValueError):
    """Raised in strict mode when a record lacks a required field."""


def assert_valid(validated: DataFrame) -> DataFrame:
    """Strict mode: fail on the first rejected row (one row reaches the driver)."""
    bad = validated.filter(F.col("reject_reason").isNotNull()).limit(1).collect()
    if bad:
        raise RejectedRecordError(f"rejected record: {bad[0].asDict()}")
    return validated


def company_name(organ_name: str | Column, ticker: str | Column) -> Column:
    """Trimmed name, or the ticker when the name is null, blank or 'nan'."""
    name = organ_name if isinstance(organ_name, Column) else F.col(organ_name)
    return F.when(is_blank_or_nan(name), F.col(ticker) if isinstance(ticker, str) else ticker
                  ).otherwise(strip_ws(name))


def backfill_names(listings: DataFrame, names: DataFrame) -> DataFrame:
    """Give listings a company name from a second symbol list, else the ticker.

    Each ticker's name is taken from its names row with the greatest ordinal
    (last wins, even when that name is null).
    """
    last = (names.groupBy("ticker")
                 .agg(F.max(F.struct("ordinal", "organ_name")).alias("_last"))
                 .select("ticker", F.col("_last.organ_name").alias("_name")))
    joined = listings.join(last, "ticker", "left")
    return joined.withColumn("company_name", company_name("_name", "ticker")).drop("_name")


def gather_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Shuffle rows by ``keys`` before an aggregate of structs or texts by them.

    Such an aggregate sorts. Without this, each task first sorts all that it has read,
    and compact files hold many rows. For keys with few rows each: these don't shrink
    before the shuffle. Adaptive execution would join the parts to few large ones, so
    their number is fixed.
    """
    return df.repartition(GATHERED_PARTS, *keys)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row greatest in ``order`` (later columns break ties).

    An aggregate of ``max(struct(order..., rest...))``: partial aggregation shrinks
    hot keys before the shuffle.
    """
    cols = df.columns
    rest = [c for c in cols if c not in keys and c not in order]
    packed = F.expr("max(struct(" + ", ".join(f"`{c}`" for c in [*order, *rest]) + "))")
    picked = df.groupBy(*keys).agg(packed.alias("_row"))
    return picked.selectExpr(*[f"`{c}`" if c in keys else f"_row.`{c}` AS `{c}`" for c in cols])


def dedup_latest(clean: DataFrame) -> DataFrame:
    """The newest record per (ticker, exchange); ties go to the greater ordinal."""
    return latest_per_key(clean, ["ticker", "exchange"], ["retrieved_at", "ordinal"])


def clean_isin(c: str | Column = "isin") -> Column:
    return F.upper(blank_to_null(c))


def stable_company_id(ticker: str | Column = "ticker", exchange: str | Column = "exchange",
                      isin: str | Column = "isin") -> Column:
    """'CID_' + first 16 hex digits of SHA-256 of the ISIN, else of 'TICKER::EXCHANGE'."""
    t = canonical_ticker(ticker)
    e = F.upper(strip_ws(exchange))
    basis = F.coalesce(clean_isin(isin), F.concat(t, F.lit("::"), e))
    return F.concat(F.lit("CID_"), F.substring(F.sha2(basis, 256), 1, 16))


def identifier_history(chosen: DataFrame, as_of) -> DataFrame:
    """Which ticker and exchange each company id used, from when (open rows: valid_to null)."""
    return chosen.select(
        "company_id", "ticker", "exchange",
        F.coalesce(F.col("listing_date"), F.lit(as_of).cast("date")).alias("valid_from"),
        F.col("delisting_date").alias("valid_to"),
        F.lit("active").alias("status"), "source_name", "retrieved_at")


def company_universe(feed: DataFrame, now) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Build (master, chosen rows with ids, quarantine) from raw listing rows.

    Rows with a blank source are quarantined; the newest row per (ticker,
    exchange) is kept; rows whose company id is shared by another kept row
    are quarantined too, so the master has one row per company id.
    """
    normal = normalize_listings(feed).withColumn(
        "reject_reason", reject_reason("source_name", "ticker", "exchange"))
    valid = normal.filter(F.col("reject_reason").isNull()).drop("reject_reason")
    bad_source = normal.filter(F.col("reject_reason").isNotNull())
    chosen = (dedup_latest(valid)
              .withColumn("company_name", company_name("organ_name", "ticker"))
              .withColumn("isin", clean_isin("isin"))
              .withColumn("company_id", stable_company_id("ticker", "exchange", "isin")))
    shared = Window.partitionBy("company_id")
    counted = chosen.withColumn("_n", F.count(F.lit(1)).over(shared))
    now_ts = F.lit(now).cast("timestamp")
    master = (counted.filter(F.col("_n") == 1)
              .withColumn("status", F.lit("active"))
              .withColumn("created_at", now_ts).withColumn("updated_at", now_ts)
              .select(*MASTER_COLUMNS))
    quarantine = (bad_source.select("ordinal", "ticker", "exchange",
                                    F.lit(None).cast("string").alias("company_id"), "reject_reason")
                  .unionByName(counted.filter(F.col("_n") > 1).select(
                      "ordinal", "ticker", "exchange", "company_id",
                      F.lit("duplicate company_id").alias("reject_reason"))))
    return master, chosen, quarantine


def ticker_worklist(feed: DataFrame, symbol_col: str = "symbol") -> DataFrame:
    """Distinct non-blank upper-cased tickers, ascending; warrant codes stay."""
    t = canonical_ticker(symbol_col)
    return feed.select(t.alias("ticker")).filter(F.col("ticker") != "").distinct().orderBy("ticker")


def ticker_list(spark, text: str) -> DataFrame:
    """A worklist from a comma-separated ticker list: trimmed, upper-cased, distinct, sorted."""
    one = spark.createDataFrame([(text,)], "t string")
    return (one.select(F.explode(F.split("t", ",")).alias("s")).select(canonical_ticker("s").alias("ticker"))
               .filter(F.col("ticker") != "").distinct().orderBy("ticker"))


LOG = logging.getLogger("finlake.universe")


def read_sources(loaders: Sequence[tuple[str, Callable[[], DataFrame]]]) -> tuple[dict[str, DataFrame], dict[str, str]]:
    """Read each listing source whole; returns the rows by source, and what went wrong by failed source.

    A source may fail when it is opened or only while its rows are read (a damaged file).
    So its rows are stored here, before any of them is merged, and the others go on.
    """
    found, failed = {}, {}
    for name, load in loaders:
        try:
            found[name] = stored(load())
        except Exception as err:
            LOG.warning("listing source %s failed: %s", name, err)
            failed[name] = f"{type(err).__name__}: {err}".splitlines()[0]
    return found, failed


def union_sources(loaders: Sequence[tuple[str, Callable[[], DataFrame]]]) -> DataFrame | None:
    """Stack listing sources in order, tagging each row with its source position.

    A source that fails contributes nothing and is logged. None when every source failed.
    """
    found, out = read_sources(loaders)[0], None
    for position, (name, _) in enumerate(loaders):
        if name in found:
            tagged = found[name].withColumn("source_position", F.lit(position))
            out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


LISTING_FIELDS = "source_name string, symbol string, exchange string, organ_name string, isin string, listing_date date, retrieved_at timestamp, ordinal long"


def profiles_as_listings(overview: DataFrame) -> DataFrame:
    """Company profiles in the shape of listing rows, as the source ``profiles``; they know no ISIN or listing date."""
    return overview.select(F.lit("profiles").alias("source_name"), F.col("ticker").alias("symbol"), F.col("exchange_kbs").alias("exchange"),
                           F.col("organ_name_vci").alias("organ_name"), to_instant("retrieved_at").alias("retrieved_at"))


def merged_universe(listings: DataFrame) -> DataFrame:
    """One row per ticker and exchange over all sources, each field from the newest row that knows it.

    Takes rows with the columns of LISTING_FIELDS, of which all but the first three may
    be missing or null. Rows without a source, a ticker or a recognised exchange are
    dropped. Equal times go to the greater ordinal; rows without an ordinal lose. A
    company is known from its earliest listing date, else from the day it was first seen.
    """
    typed = [field.split() for field in LISTING_FIELDS.split(", ")]
    rows = listings.select(*[(F.col(name) if name in listings.columns else F.lit(None)).cast(kind).alias(name) for name, kind in typed])
    known = normalize_listings(rows).withColumn("source_name", blank_to_null("source_name")).where("source_name IS NOT NULL")
    newest = lambda value: F.max(F.when(value.isNotNull(), F.struct("retrieved_at", "ordinal", value.alias("value"))))["value"]
    name = F.when(~is_blank_or_nan("organ_name"), strip_ws("organ_name"))
    merged = known.groupBy("ticker", "exchange").agg(
        newest(name).alias("name"), newest(clean_isin("isin")).alias("isin"),
        F.coalesce(F.min("listing_date"), utc_date(F.min("retrieved_at"))).alias("valid_from"),
        F.countDistinct("source_name").alias("n_sources"))
    return merged.select(stable_company_id().alias("company_id"), "ticker", "exchange", F.coalesce("name", "ticker").alias("company_name"),
                         "isin", "valid_from", "n_sources")


def ticker_changes(history: DataFrame) -> DataFrame:
    """Company ids used with more than one distinct ticker."""
    return (history.groupBy("company_id").agg(F.countDistinct("ticker").alias("n_tickers"))
                   .filter(F.col("n_tickers") > 1))


def identifier_timeline(history: DataFrame, company_id: str | None = None) -> DataFrame:
    """Each company's identifier rows in time order, numbered from 1."""
    rows = history if company_id is None else history.filter(F.col("company_id") == company_id)
    w = Window.partitionBy("company_id").orderBy("valid_from", "ticker", "exchange")
    return rows.select("company_id", F.row_number().over(w).cast("int").alias("seq"),
                       "ticker", "exchange", "valid_from", "valid_to")


class DuplicateBatchKeyError(ValueError):
    """Raised when an upsert batch repeats a key."""


def require_unique(batch: DataFrame, keys: Sequence[str]) -> None:
    """Raise DuplicateBatchKeyError if a batch has a key twice."""
    dup = batch.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateBatchKeyError(f"batch repeats key {dup[0].asDict()}")


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Whole-row upsert: target rows whose key is not in the batch, plus the batch.

    A batch that repeats a key is rejected (one-row check). Null key parts
    match each other, as a stored key would. An empty batch leaves the target
    as it is; applying the same batch twice gives the same result.
    """
    require_unique(batch, keys)
    cond = [target[k].eqNullSafe(batch[k]) for k in keys]
    kept = target.join(batch.select(*keys), cond, "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def active_by_exchange(master: DataFrame) -> DataFrame:
    """Active companies per exchange, most first."""
    return (master.filter(F.col("status") == "active").groupBy("exchange")
                  .agg(F.count(F.lit(1)).alias("n_active"))
                  .orderBy(F.col("n_active").desc(), F.col("exchange")))


def duplicate_keys(master: DataFrame) -> DataFrame:
    """Active (ticker, exchange) pairs held by more than one master row."""
    return (master.filter(F.col("status") == "active").groupBy("ticker", "exchange")
                  .agg(F.count(F.lit(1)).alias("n_rows")).filter(F.col("n_rows") > 1))


def _missing_required() -> Column:
    return F.col("company_name").isNull() | F.col("exchange").isNull() | F.col("source_name").isNull()


def missing_required(master: DataFrame) -> DataFrame:
    """Master rows of any status lacking a name, exchange or source."""
    return master.filter(_missing_required()).select(
        "company_id", "ticker", "exchange", "company_name", "source_name")


def quality_summary(master: DataFrame) -> DataFrame:
    """One-row quality report; every count is 0 on an empty master.

    One grouped pass over (ticker, exchange, active) feeds a single global
    aggregate, so the report costs one shuffle of pre-aggregated counts.
    """
    active = F.coalesce(F.col("status") == "active", F.lit(False))
    groups = (master.groupBy("ticker", "exchange", active.alias("_active"))
                    .agg(F.count(F.lit(1)).alias("_n"),
                         F.count_if(_missing_required()).alias("_missing")))

    def total(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col("_n")).otherwise(F.lit(0))), F.lit(0)).cast("long")

    return groups.agg(
        total(F.lit(True)).alias("total_rows"),
        total(F.col("_active") & (F.col("exchange") == "HOSE")).alias("active_hose"),
        total(F.col("_active") & (F.col("exchange") == "HNX")).alias("active_hnx"),
        total(F.col("_active") & (F.col("exchange") == "UPCOM")).alias("active_upcom"),
        F.count_if(F.col("_active") & (F.col("_n") > 1)).cast("long").alias("duplicate_pairs"),
        F.coalesce(F.sum("_missing"), F.lit(0)).cast("long").alias("missing_required"))
