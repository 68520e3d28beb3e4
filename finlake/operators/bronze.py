"""Bronze: landed corporate documents, the fetch manifest, work still to do, scraped pages.

Collectors append raw responses and one log row per provider attempt; these
operators turn that into bronze documents with provenance, a manifest with
one outcome per request and day, the list of requests a restarted run still
has to fetch, and metrics extracted from scraped quote pages.

Scale notes. The manifest is one hash aggregate per request key. The work grid
is generated per ticker with ``inline`` over a literal array of the 13
request kinds (a narrow operator, no join); finished requests are removed by
one anti join. Page metrics are extracted with regular expressions and
higher-order array functions inside each row, so pages are never exploded or
shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from finlake.functions import to_instant, utc_compact, utc_date

STATEMENT_TYPES = ("balance_sheet", "income_statement", "cash_flow", "ratio")
STATEMENT_PERIODS = ("year", "quarter")
CORPORATE_DATASETS = ("overview", "shareholders", "officers", "ratio_summary", "price_history")
REQUEST_KEY = ("ticker", "dataset", "statement_type", "period")
CORPORATE_SOURCE_NAME = "corporate_api"
CORPORATE_SOURCE_URL = "https://corporate-api.invalid/v1"
PRICE_LOOKBACK_DAYS = 1825

# Metric labels of the quote page, tested in this order against the first cell.
PAGE_METRICS = (("EPS", "eps"), ("P/E", "pe"), ("P/B", "pb"), ("BVPS", "bvps"))


def request_grid() -> list[tuple[str, str | None, str | None]]:
    """The 13 request kinds per ticker: 4 statements × 2 period types, then 5 datasets."""
    grid = [("financial_statements", s, p) for s in STATEMENT_TYPES for p in STATEMENT_PERIODS]
    return grid + [(d, None, None) for d in CORPORATE_DATASETS]


def build_manifest(attempts: DataFrame) -> DataFrame:
    """One outcome per request (ticker, dataset, statement_type, period, fetch day).

    ok when an attempt returned rows, else error when one failed, else empty.
    The winning provider and its row count come from the ok attempt tried
    first; the error is the newest failure's. Repeated log rows change nothing.
    """
    inst = to_instant("retrieved_at")
    ok = F.coalesce(F.col("rows") > 0, F.lit(False))
    failed = F.col("error").isNotNull()
    grouped = (attempts.withColumn("fetch_date", utc_date(inst))
               .groupBy(*REQUEST_KEY, "fetch_date")
               .agg(F.max(ok).alias("_ok"), F.max(failed).alias("_failed"),
                    F.min(F.when(ok, F.struct(F.col("attempt"), F.unix_micros(inst).alias("t"),
                                              F.col("provider"), F.col("rows")))).alias("_win"),
                    F.max(F.when(failed, F.struct(F.unix_micros(inst).alias("t"), F.col("error"))))
                     .alias("_err"),
                    F.max(F.struct(F.unix_micros(inst).alias("t"), F.col("retrieved_at"))).alias("_last")))
    status = F.when(F.col("_ok"), "ok").when(F.col("_failed"), "error").otherwise("empty")
    return grouped.select(
        *REQUEST_KEY, "fetch_date", status.alias("status"),
        F.when(F.col("_ok"), F.col("_win.provider")).alias("provider"),
        F.when(F.col("_ok"), F.col("_win.rows")).when(~F.col("_failed"), F.lit(0)).cast("long")
         .alias("rows"),
        F.when(~F.col("_ok") & F.col("_failed"), F.col("_err.error")).alias("error"),
        F.col("_last.retrieved_at").alias("retrieved_at"))


def work_grid(worklist: DataFrame) -> DataFrame:
    """Every worklist ticker × the 13 request kinds (generated per row, no join)."""
    kinds = F.array(*[F.struct(F.lit(d).alias("dataset"), F.lit(s).cast("string").alias("statement_type"),
                               F.lit(p).cast("string").alias("period")) for d, s, p in request_grid()])
    return worklist.select("ticker", F.inline(kinds))


def _done_requests(manifest: DataFrame) -> DataFrame:
    return manifest.filter(F.col("status") == "ok").select(*REQUEST_KEY).distinct()


def _key_match(left: DataFrame, right: DataFrame) -> Column:
    cond = None
    for k in REQUEST_KEY:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def pending_work(worklist: DataFrame, manifest: DataFrame) -> DataFrame:
    """Requests still to fetch: grid combinations without an ok manifest row on any day."""
    grid = work_grid(worklist)
    done = _done_requests(manifest)
    return grid.join(done, _key_match(grid, done), "left_anti")


def run_summary(worklist: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per dataset in the manifest: ok, empty and error rows; grid requests skipped or pending."""
    counts = manifest.groupBy("dataset").agg(
        F.count_if(F.col("status") == "ok").alias("n_ok"),
        F.count_if(F.col("status") == "empty").alias("n_empty"),
        F.count_if(F.col("status") == "error").alias("n_error"))
    grid = work_grid(worklist)
    done = _done_requests(manifest).withColumn("_done", F.lit(True))
    flagged = grid.join(done, [grid[k].eqNullSafe(done[k]) for k in REQUEST_KEY], "left").select(
        grid["dataset"], F.coalesce(done["_done"], F.lit(False)).alias("_done"))
    progress = flagged.groupBy("dataset").agg(
        F.count_if(F.col("_done")).alias("n_skipped"), F.count_if(~F.col("_done")).alias("n_pending"))
    out = counts.join(progress, "dataset", "left")
    return out.select("dataset", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                   for c in ("n_ok", "n_empty", "n_error", "n_skipped", "n_pending")])


def _fetch_rows(df: DataFrame, dataset: str, lookback_days: int) -> DataFrame:
    """(ticker, retrieved_at, in_window) per input row; price bars outside the lookback are out."""
    inst = to_instant("retrieved_at")
    day = utc_date(inst)
    if dataset == "price_history" and "time" in df.columns:
        bar = F.to_date("time")
        inside = (bar >= F.date_sub(day, lookback_days)) & (bar <= day)
    else:
        inside = F.lit(True)
    return df.select("ticker", "retrieved_at", inside.alias("_in"))


def corporate_documents(datasets: Mapping[str, DataFrame],
                        lookback_days: int = PRICE_LOOKBACK_DAYS) -> DataFrame:
    """One row per landed corporate document (ticker, dataset, fetch day).

    The newest fetch of each (ticker, dataset, fetch day) is landed; its row
    count is taken after the price lookback trim; fetches left with no rows
    produce no document. Rows are first reduced to one per fetch by a partial
    aggregate, so the per-day pick works on fetch counts, not rows.
    """
    out = None
    for name, df in datasets.items():
        per_fetch = (_fetch_rows(df, name, lookback_days)
                     .groupBy("ticker", "retrieved_at")
                     .agg(F.count_if(F.col("_in")).alias("rows")))
        inst = to_instant("retrieved_at")
        newest = (per_fetch.withColumn("fetch_date", utc_date(inst))
                  .groupBy("ticker", "fetch_date")
                  .agg(F.max(F.struct(F.unix_micros(inst).alias("t"), F.col("retrieved_at"),
                                      F.col("rows"))).alias("_f")))
        docs = newest.select(
            "ticker", F.lit(name).alias("dataset"), "fetch_date",
            F.col("_f.retrieved_at").alias("retrieved_at"),
            F.concat_ws("_", F.col("ticker"), F.lit(name), utc_compact(to_instant(F.col("_f.retrieved_at"))))
             .alias("document_id"),
            F.col("_f.rows").cast("long").alias("rows")).filter(F.col("rows") > 0)
        out = docs if out is None else out.unionByName(docs)
    return out


def land_corporate_dataset(df: DataFrame, dataset: str, documents: DataFrame,
                           source_name: str = CORPORATE_SOURCE_NAME,
                           source_url: str = CORPORATE_SOURCE_URL,
                           lookback_days: int = PRICE_LOOKBACK_DAYS) -> DataFrame:
    """The rows of a dataset's landed documents, stamped with provenance.

    Joined to the documents on (ticker, retrieved_at); price bars outside the
    lookback are trimmed.
    """
    docs = documents.filter(F.col("dataset") == dataset).select(
        "ticker", "retrieved_at", "dataset", "fetch_date", "document_id")
    rows = df
    if dataset == "price_history" and "time" in df.columns:
        day = utc_date(to_instant("retrieved_at"))
        bar = F.to_date("time")
        rows = df.filter((bar >= F.date_sub(day, lookback_days)) & (bar <= day))
    return (rows.join(docs, ["ticker", "retrieved_at"], "inner")
                .withColumn("source_name", F.lit(source_name))
                .withColumn("source_url", F.lit(source_url)))


def row_text(columns: Sequence[str]) -> Column:
    """Canonical JSON text of a row's payload columns (nulls kept as JSON null)."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})


def document_hash(landed: DataFrame, payload: Sequence[str], document: str = "document_id") -> DataFrame:
    """SHA-256 of each document's payload rows, order-independent.

    Row texts are sorted before hashing, so the digest does not depend on
    partitioning. A document is one provider response, so its rows are bounded.
    """
    texts = landed.select(document, row_text(payload).alias("_t"))
    return texts.groupBy(document).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sha2(F.array_join(F.array_sort(F.collect_list("_t")), "\n"), 256).alias("document_hash"))


def stringify_columns(df: DataFrame, all_columns: bool = False,
                      columns: Sequence[str] | None = None) -> DataFrame:
    """Nested columns become JSON text and the chosen columns plain text; nulls stay null.

    ``all_columns`` is the fallback that makes every column text.
    """
    chosen = set(columns or ())
    out = []
    for f in df.schema.fields:
        nested = isinstance(f.dataType, (StructType, ArrayType, MapType))
        if nested:
            out.append(F.to_json(F.col(f.name)).alias(f.name))
        elif (all_columns or f.name in chosen) and not isinstance(f.dataType, StringType):
            out.append(F.col(f.name).cast("string").alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def mixed_columns(frames: Sequence[DataFrame]) -> list[str]:
    """Columns whose type differs between the frames to be unioned."""
    seen: dict[str, set] = {}
    for df in frames:
        for f in df.schema.fields:
            seen.setdefault(f.name, set()).add(f.dataType.simpleString())
    return [n for n, types in seen.items() if len(types) > 1]


def union_as_text(frames: Sequence[DataFrame]) -> DataFrame:
    """Union by name after turning mixed and nested columns into text."""
    mixed = mixed_columns(frames)
    out = None
    for df in frames:
        s = stringify_columns(df, columns=mixed)
        out = s if out is None else out.unionByName(s, allowMissingColumns=True)
    return out


_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


# Parts of a page that hold no elements, and rows and cells as a parser reads them: an
# attribute may lack a value or hold any text in quotes, and end tags may be left out.
_NO_ELEMENTS = r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>"
_ATTRIBUTE = r"""[^\s=>/]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"']++))?+"""
_ROW_WITH_ID = (rf"""(?is)<tr(?:[\s/]++(?!id[\s=>/]){_ATTRIBUTE})*+[\s/]++id(?=[\s=>/])(?:"[^"]*+"|'[^']*+'|[^"'>])*+>"""
                r"(.*?)(?=</tr\b|<tr[\s>/]|</table\b|\z)")
_CELL = r"""(?is)<td(?=[\s>/])(?:"[^"]*+"|'[^']*+'|[^"'>])*+>(.*?)(?=</td\b|<t[dh][\s>/]|\z)"""
_ENTITY = r"&#[0-9]+;?|&#[xX][0-9a-fA-F]+;?|&[a-z]+;|[^&]+|&"
ENTITIES = {"&amp;": "&", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&apos;": "'", "&nbsp;": "\u00a0"}


def _decoded(c: Column) -> Column:
    """Text with numbered and the most common named character references replaced."""
    def one(part: Column) -> Column:
        digits = F.regexp_extract(part, "^&#[xX]?([0-9a-fA-F]+)", 1)
        code = F.when(part.rlike("^&#[xX]"), digits).when(part.startswith("&#"), F.hex(digits.try_cast("long")))
        found = F.when(F.length(code) <= 6, F.decode(F.unhex(F.lpad(code, 8, "0")), "UTF-32"))
        for name, character in ENTITIES.items():
            found = found.when(part == name, F.lit(character))
        return F.coalesce(found, part)
    return F.when(c.contains("&"), F.array_join(F.transform(F.regexp_extract_all(c, F.lit(_ENTITY), F.lit(0)), one), "")).otherwise(c)


def _cell_text(c: Column) -> Column:
    no_tags = F.regexp_replace(c, r"<[^>]*>", "")
    return F.regexp_replace(_decoded(no_tags), r"^[\s\u00a0]+|[\s\u00a0]+$", "")


def page_metrics(pages: DataFrame, metrics: Sequence[tuple[str, str]] = PAGE_METRICS) -> DataFrame:
    """EPS, P/E, P/B and BVPS from quote pages with HTTP status 200, one row per page.

    Rows are ``<tr>`` elements with an id and at least two cells, outside comments and
    scripts; end tags may be missing and characters written as references. The first
    cell's text picks the metric (first label it contains, case-sensitive);
    the second cell, without commas, is the value, null when blank or not a
    number. The last row for a metric wins, even when its value is null.
    """
    ok = pages.filter(F.col("http_status") == 200)
    rows = F.regexp_extract_all(F.regexp_replace("html", _NO_ELEMENTS, ""), F.lit(_ROW_WITH_ID), F.lit(1))
    cells = F.transform(rows, lambda r: F.regexp_extract_all(r, F.lit(_CELL), F.lit(1)))
    usable = F.filter(cells, lambda cs: F.size(cs) >= 2)

    def label_of(cs):
        first = _cell_text(cs[0])
        out = None
        for text, name in metrics:
            out = (F.when(first.contains(text), F.lit(name)) if out is None
                   else out.when(first.contains(text), F.lit(name)))
        return out

    def value_of(cs):
        v = F.regexp_replace(_cell_text(cs[1]), ",", "")
        return F.when(v.rlike(_NUMBER), v.cast("double"))

    tagged = F.transform(usable, lambda cs: F.struct(label_of(cs).alias("m"), value_of(cs).alias("v")))
    out = ok.select("page_id", F.upper("ticker").alias("ticker"), "fetched_at", tagged.alias("_rows"))
    def is_metric(name):
        return lambda x: x["m"] == F.lit(name)

    picks = []
    for _, name in metrics:
        hits = F.filter(F.col("_rows"), is_metric(name))
        picks.append(F.when(F.size(hits) > 0, F.element_at(hits, -1)["v"]).alias(name))
    return out.select("page_id", "ticker", "fetched_at", *picks)
