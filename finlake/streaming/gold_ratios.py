"""Keep the gold ratio table current while provider statement responses stream in.

Of all responses to one request (ticker, statement type, period type, fetch day) only
the best counts: that of the preferred provider, then the newest. Responses arrive in
any order and in pieces, so a figure may have to be taken back when a better response
turns up, also where that response has no figure of its own.

The state holds, per request and reported period, the greatest (response order, value)
of each measure. A better response wins whatever its value, even a missing one; pieces
of one response add up to the greatest value among them; repeats and late responses that
were displaced before they came change nothing. So the state only ever grows in that
order, and one row per key is enough to take figures back.

In update mode a micro-batch emits the keys it changed. They go to a change log
partitioned by batch id, and a batch that runs again after a stop replaces its own
partition. ``read_gold_ratios`` folds the log into the table. A cluster should set the
RocksDB state store provider for large state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from finlake.functions import period_columns, provider_rank, to_instant, utc_date
from finlake.operators.statements import (
    ACCOUNT_RULES,
    GOLD_KEYS,
    MEASURES,
    PROVIDER_PRIORITY,
    filter_equity_tickers,
    measure_line,
    period_cells,
    ratios_of,
)
from finlake.operators.universe import gather_keys
from finlake.sources import sinks

REQUEST_KEYS = (*GOLD_KEYS, "statement_type", "fetch_date")


def best_measures(payloads: DataFrame, first_year: int = 2017) -> DataFrame:
    """Per request and reported period, each measure of the best response; works on a stream or a batch.

    Empty cells count too: they say that the response reports no such figure. Each line
    becomes a row per period, so lines are dealt to many tasks before that, those of a
    response together.
    """
    fetched = to_instant("retrieved_at")
    equity = gather_keys(filter_equity_tickers(payloads).where(fetched.isNotNull()), "ticker", "period", "statement_type", "retrieved_at")
    _, cells = period_cells(period_columns(payloads.columns, first_year))
    order = F.struct((-provider_rank("provider", PROVIDER_PRIORITY)).alias("preference"), F.unix_micros(fetched).alias("fetched"))
    lines = equity.select("ticker", "period", "statement_type", utc_date(fetched).alias("fetch_date"), order.alias("response"),
                          *[F.expr(measure_line(*rule)).alias(name) for name, rule in ACCOUNT_RULES.items()], F.inline(cells))
    best = [F.expr(f"max(struct(response, if({name}, value, NULL) AS value))").alias(name) for name in MEASURES]
    return lines.groupBy(*REQUEST_KEYS).agg(*best)


def start_gold_ratios(spark: SparkSession, source: str, schema: StructType, out_root: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, glob: str | None = None, available_now: bool = True):
    """Start the stream from Parquet files under ``source``; returns the streaming query."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        sinks.write_partitioned(batch.withColumn("batch_id", F.lit(batch_id)), f"{out_root}/changes", ["batch_id"])

    writer = (best_measures(reader.parquet(source)).writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_gold_ratios(spark: SparkSession, out_root: str) -> DataFrame:
    """The gold ratio table as of the last finished micro-batch."""
    changes = gather_keys(spark.read.parquet(f"{out_root}/changes"), *REQUEST_KEYS)
    current = changes.groupBy(*REQUEST_KEYS).agg(*[F.max(name).alias(name) for name in MEASURES])
    return ratios_of(current.groupBy(*GOLD_KEYS).agg(*[F.max(f"{name}.value").alias(name) for name in MEASURES]))


def compact_gold_ratios(spark: SparkSession, out_root: str) -> str:
    """Write the current table as a snapshot; returns its path."""
    return sinks.write_snapshot(read_gold_ratios(spark, out_root), f"{out_root}/snapshots")
