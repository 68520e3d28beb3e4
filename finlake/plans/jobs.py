"""Jobs that persist results: snapshot upserts and the layer-by-layer batch run.

``run_batch`` is what a scheduled run executes: it lands bronze documents,
appends the fetch manifest, the document manifests (row counts and SHA-256
hashes) and the scraped ratios, writes the silver
statement table and the gold tables, exports the lists analysts read, and
upserts the company master and identifier history snapshots.

    python -m finlake.plans.jobs --input /data/raw --output /data/lake
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from finlake.operators import quality as q
from finlake.operators import universe as u
from finlake.plans import bronze, corporate, io, statements
from finlake.session import build_session, stored
from finlake.sources import sinks
from finlake.sources.tables import LISTING_FEED, read_table


def upsert_snapshot(spark: SparkSession, root: str, batch: DataFrame,
                    keys: Sequence[str]) -> tuple[str, int]:
    """Merge a batch into the newest snapshot under ``root`` and write the next snapshot.

    Returns (path of the new snapshot, batch size). With no snapshot yet the
    batch becomes the first one. An empty batch leaves the table as it is.
    """
    batch = batch.cache()
    size = batch.count()
    current = sinks.read_latest(spark, root)
    if current is None:
        u.require_unique(batch, keys)
        merged = batch
    elif size == 0:
        batch.unpersist()
        return sinks.latest_snapshot(spark, root), 0
    else:
        merged = u.upsert(current, batch, keys)
    path = sinks.write_snapshot(merged, root)
    batch.unpersist()
    return path, size


def run_universe(spark: SparkSession, feed: DataFrame, now: datetime, as_of,
                 master_root: str, history_root: str, quarantine_path: str) -> dict:
    """Build the universe from one listing batch and upsert master and history snapshots."""
    master, chosen, quarantine = u.company_universe(feed, now)
    history = u.identifier_history(chosen, as_of)
    sinks.append_rows(quarantine, quarantine_path)
    master_path, master_n = upsert_snapshot(spark, master_root, master, ["company_id"])
    history_path, history_n = upsert_snapshot(spark, history_root, history, list(u.HISTORY_KEY))
    return {"master": master_path, "master_batch": master_n,
            "history": history_path, "history_batch": history_n}


def run_batch(spark: SparkSession, base: str, out: str, now: datetime | None = None,
              as_of: date | None = None) -> dict[str, str]:
    """Run every layer once over the raw tables in ``base``, writing under ``out``."""
    now = now or datetime.now(timezone.utc)
    as_of = as_of or now.date()
    paths = {
        "bronze_statements": f"{out}/bronze/financial_statements",
        "bronze_corporate": f"{out}/bronze/corporate",
        "manifest": f"{out}/bronze/manifest",
        "statement_documents": f"{out}/bronze/statement_documents",
        "corporate_documents": f"{out}/bronze/corporate_documents",
        "silver_financials": f"{out}/silver/silver_financials",
        "gold_financial_ratios": f"{out}/gold/gold_financial_ratios",
        "gold_financial_ratios_export": f"{out}/exports/gold_financial_ratios.parquet",
        "gold_financial_ratios_zero_filled": f"{out}/gold/gold_financial_ratios_zero_filled",
        "dim_company": f"{out}/gold/dim_company",
        "dim_officers": f"{out}/gold/dim_officers",
        "dim_shareholders": f"{out}/gold/dim_shareholders",
        "fact_daily_prices": f"{out}/gold/fact_daily_prices",
        "fact_ratio_summary": f"{out}/gold/fact_ratio_summary",
        "fact_scraped_ratios": f"{out}/gold/fact_scraped_ratios",
        "missing_statements_export": f"{out}/exports/missing_statements.parquet",
        "company_master": f"{out}/silver/company_master",
        "company_identifier_history": f"{out}/silver/company_identifier_history",
        "company_quarantine": f"{out}/silver/company_quarantine",
    }
    io.write_bronze_statements(spark, base, paths["bronze_statements"])
    io.write_bronze_corporate(spark, base, paths["bronze_corporate"])
    sinks.append_rows(bronze.manifest(spark, base), paths["manifest"])
    sinks.append_rows(bronze.document_hash(spark, base), paths["statement_documents"])
    sinks.append_rows(bronze.collect_corporate_datasets(spark, base), paths["corporate_documents"])
    sinks.write_partitioned(statements.silver_financials(spark, base), paths["silver_financials"],
                            ["statement_type"])
    gold = stored(statements.gold_financial_ratios(spark, base))
    sinks.export_parquet(gold, paths["gold_financial_ratios"])
    sinks.export_parquet(gold, paths["gold_financial_ratios_export"])
    sinks.export_parquet(statements.build_gold_ratios_zero_filled(spark, base),
                         paths["gold_financial_ratios_zero_filled"])
    dim = corporate.dim_company(spark, base)
    sinks.export_parquet(dim, paths["dim_company"])
    for name, table in corporate.people_tables(spark, base).items():
        sinks.export_parquet(table, paths[name])
    sinks.export_parquet(corporate.fact_daily_prices(spark, base), paths["fact_daily_prices"])
    sinks.export_parquet(corporate.ratio_view(spark, base), paths["fact_ratio_summary"])
    sinks.append_rows(bronze.scrape_metric_pages(spark, base), paths["fact_scraped_ratios"])
    sinks.export_parquet(q.missing_statements(dim, gold), paths["missing_statements_export"])
    result = run_universe(spark, read_table(spark, base, LISTING_FEED), now, as_of,
                          paths["company_master"], paths["company_identifier_history"],
                          paths["company_quarantine"])
    paths["company_master_snapshot"] = result["master"]
    paths["company_identifier_history_snapshot"] = result["history"]
    return paths


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run the lake's batch layers once.")
    parser.add_argument("--input", required=True, help="folder holding the raw tables")
    parser.add_argument("--output", required=True, help="lake root to write under")
    parser.add_argument("--master", default=None, help="Spark master (omit on a cluster)")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master, app_name="finlake-batch")
    for name, path in run_batch(spark, args.input.rstrip("/"), args.output.rstrip("/")).items():
        print(f"{name}\t{path}")


if __name__ == "__main__":
    main()
