"""Run one query by name over a folder of raw tables and write its result as Parquet.

    python -m finlake.plans.run top_roe_companies --input /data/raw --output /data/reports/top_roe
    python -m finlake.plans.run --list
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from finlake.plans import analytics, bronze, corporate, io, ml, quality, statements, universe
from finlake.session import build_session
from finlake.sources import sinks

_MODULES = (statements, universe, corporate, bronze, analytics, quality, ml, io)
_HELPERS = {"landed_statements", "silver_financials", "gold_financial_ratios", "gold_with_detail",
            "valid_listings", "chosen_with_ids", "company_quarantine", "dim_company", "ratio_view",
            "corporate_datasets", "cleaned_corporate_union", "filter_equity_tickers_prices", "manifest",
            "latest", "latest_with_detail", "attached", "features", "series", "kpi", "returns", "risk",
            "rating", "altman", "geocoded", "geo_table", "standardized", "write_bronze_statements",
            "write_bronze_corporate"}


def available() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Query name → plan function, from the plan modules' public functions."""
    out = {}
    for mod in _MODULES:
        for name in dir(mod):
            fn = getattr(mod, name)
            if (callable(fn) and not name.startswith("_") and name not in _HELPERS
                    and getattr(fn, "__module__", "") == mod.__name__ and name.islower()):
                out[name] = fn
    out["filter_equity_tickers"] = corporate.filter_equity_tickers_prices
    return out


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run one finlake query and write its result.")
    parser.add_argument("query", nargs="?", help="query name (see --list)")
    parser.add_argument("--input", help="folder holding the raw tables")
    parser.add_argument("--output", help="Parquet folder for the result (replaced)")
    parser.add_argument("--master", default=None, help="Spark master (omit on a cluster)")
    parser.add_argument("--list", action="store_true", help="list the query names")
    args = parser.parse_args(argv)
    queries = available()
    if args.list or not args.query:
        print("\n".join(sorted(queries)))
        return
    if args.query not in queries:
        parser.error(f"unknown query {args.query!r}")
    if not (args.input and args.output):
        parser.error("--input and --output are required")
    spark = build_session(master=args.master, app_name=f"finlake-{args.query}")
    sinks.export_parquet(queries[args.query](spark, args.input.rstrip("/")), args.output)


if __name__ == "__main__":
    main()
