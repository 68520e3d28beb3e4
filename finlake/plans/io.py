"""Plans that write and read the lake's folders: bronze landing, scans, catalog tables, streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from finlake.operators import bronze as b
from finlake.operators import corporate as c
from finlake.plans.corporate import corporate_datasets, dim_company, fact_daily_prices
from finlake.plans.statements import LANDED_STATEMENTS_SQL, gold_financial_ratios, landed_statements
from finlake.session import is_directory, new_output_dir, stored, work_dir
from finlake.sources import scans, sinks
from finlake.sources.tables import COMPANY_OVERVIEW, LISTING_FEED, PRICE_BARS, STATEMENT_PAYLOADS, read_table, table_path
from finlake.streaming import gold_ratios, latest_prices

BRONZE_STATEMENT_PARTITIONS = ("statement_type", "period", "fetch_date")
BRONZE_CORPORATE_PARTITIONS = ("dataset", "fetch_date")


def write_bronze_statements(spark: SparkSession, base: str, root: str) -> str:
    """Land statement documents under ``root``, partitioned by type, period type and fetch day."""
    return sinks.write_requests(landed_statements(spark, base), root, BRONZE_STATEMENT_PARTITIONS, ["ticker"])


def write_bronze_corporate(spark: SparkSession, base: str, root: str) -> str:
    """Land the five corporate datasets under ``root``, partitioned by dataset and fetch day."""
    datasets = corporate_datasets(spark, base)
    docs = stored(b.corporate_documents(datasets))
    for name, df in datasets.items():
        rows = b.land_corporate_dataset(df, name, docs)
        sinks.write_requests(rows, root, BRONZE_CORPORATE_PARTITIONS, ["ticker"])
    return root


def scan_drifting_parquet(spark: SparkSession, base: str) -> DataFrame:
    """Land statements in bronze, then read every file under the per-type roots back as one table."""
    root = new_output_dir(spark, "bronze_statements")
    write_bronze_statements(spark, base, root)
    types = [r["statement_type"] for r in
             landed_statements(spark, base).select("statement_type").distinct().collect()]
    roots = [f"{root}/statement_type={t}" for t in sorted(types)]
    out = scans.scan_drifting_parquet(spark, roots)
    if out is None:
        return spark.createDataFrame([], "document_id string")
    return out


def scan_partitioned_by_name(spark: SparkSession, base: str) -> DataFrame:
    """Land the corporate datasets in bronze, then load each with partition discovery and union them."""
    root = new_output_dir(spark, "bronze_corporate")
    write_bronze_corporate(spark, base, root)
    out = scans.scan_partitioned_by_name(spark, root, b.CORPORATE_DATASETS)
    if out is None:
        return spark.createDataFrame([], "dataset string")
    return out


def scan_first_available(spark: SparkSession, base: str) -> DataFrame:
    """The statement table from the first location that exists: silver, CSV, then the raw Parquet."""
    candidates = [(f"{work_dir(spark)}/silver/{STATEMENT_PAYLOADS}", "parquet"),
                  (f"{base.rstrip('/')}/{STATEMENT_PAYLOADS}.csv", "csv"),
                  (table_path(base, STATEMENT_PAYLOADS), "parquet")]
    return scans.scan_first_available(spark, candidates)


def load_csv_table(spark: SparkSession, base: str) -> DataFrame:
    """Export the listing feed as CSV, then load it with its declared schema into a catalog table."""
    feed = read_table(spark, base, LISTING_FEED)
    path = scans.export_csv(feed, new_output_dir(spark, "listing_csv"))
    db = _database(spark, "staging")
    return scans.load_csv_table(spark, path, feed.schema, f"{db}.listing_feed")


def _database(spark: SparkSession, name: str) -> str:
    """A catalog database for published tables, stored in a fresh folder under the shared
    folder when this session's catalog does not know it yet, so table folders left by an
    earlier session never collide with new managed tables."""
    if not spark.catalog.databaseExists(name):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{new_output_dir(spark, 'catalog-' + name)}'")
    return name


def publish_gold_tables(spark: SparkSession, base: str) -> DataFrame:
    """Export the gold tables as Parquet, publish one catalog table per export, copy them to a
    second catalog database, and report each published table with its row count."""
    gold_dir = new_output_dir(spark, "gold")
    exports = {
        "gold_financial_ratios": gold_financial_ratios(spark, base),
        "fact_daily_prices": fact_daily_prices(spark, base),
        "dim_company": dim_company(spark, base),
    }
    paths = [sinks.export_parquet(df, f"{gold_dir}/{name}.parquet") for name, df in exports.items()]
    published = sinks.publish_parquet_exports(spark, paths, _database(spark, "gold"))
    names = [p.split(".", 1)[1] for p in published]
    _database(spark, "gold_mirror")
    copies = sinks.copy_tables(spark, names, "gold", "gold_mirror")
    rows = [spark.table(t).agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(t).alias("table_name"), "n_rows") for t in [*published, *copies]]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def decode_nested_text(spark: SparkSession, base: str) -> DataFrame:
    """Dictionary-shaped text cells of the company profiles, decoded; one row per such cell."""
    overview = read_table(spark, base, COMPANY_OVERVIEW)
    text_cols = [f.name for f in overview.schema.fields
                 if isinstance(f.dataType, StringType) and f.name not in ("ticker", "retrieved_at")]
    decoded = c.decode_nested_text(overview, text_cols)
    cells = F.array(*[F.struct(F.lit(col).alias("column_name"), F.col(col).alias("raw"),
                               F.col(f"{col}_decoded").alias("decoded")) for col in text_cols])
    return (decoded.select("ticker", "retrieved_at", F.inline(cells))
                   .filter(F.ltrim(F.col("raw")).startswith("{")))


def _streamed(spark: SparkSession, base: str, name: str, start, read) -> DataFrame:
    """Run a stream over one input table to completion and read its result table."""
    out_root, source = new_output_dir(spark, f"streamed-{name}"), table_path(base, name)
    schema = read_table(spark, base, name).schema
    folder, glob = (source, None) if is_directory(spark, source) else source.rsplit("/", 1)
    start(spark, folder, schema, out_root, f"{out_root}/checkpoint", glob=glob).awaitTermination()
    return read(spark, out_root)


def stream_latest_prices(spark: SparkSession, base: str) -> DataFrame:
    """Run the latest-bar stream over the price fetches to completion and read the result table."""
    return _streamed(spark, base, PRICE_BARS, latest_prices.start_latest_prices, latest_prices.read_latest_prices)


def stream_gold_ratios(spark: SparkSession, base: str) -> DataFrame:
    """Run the gold-ratio stream over the statement responses to completion and read the gold table."""
    return _streamed(spark, base, STATEMENT_PAYLOADS, gold_ratios.start_gold_ratios, gold_ratios.read_gold_ratios)


LOAD_CSV_TABLE_SQL = "SELECT * FROM listing_feed"

SCAN_FIRST_AVAILABLE_SQL = "SELECT * FROM statement_payloads"

SCAN_DRIFTING_PARQUET_SQL = ("WITH landed_docs AS (" + LANDED_STATEMENTS_SQL + ")\n"
                             "SELECT * EXCLUDE (statement_type, period, fetch_date), statement_type, period, fetch_date "
                             "FROM landed_docs")
