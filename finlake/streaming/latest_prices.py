"""Keep the latest daily bar per ticker and trading day while price fetches stream in.

The stream is a Structured Streaming aggregation: per (ticker, time) the state
keeps the bar of the newest fetch, ordered by the fetch instant (then the raw
text). A late fetch older than the stored one loses the comparison and emits
nothing; a repeated row changes nothing. In update mode each micro-batch
emits only the keys whose bar changed; ``foreachBatch`` writes them to a
change log partitioned by batch id with dynamic partition overwrite, so a
batch replayed after a restart rewrites its own partition instead of being
applied twice. The state and the source offsets live in the checkpoint.

The result table is the change log read back with the same newest-wins rule
(``read_latest_prices``); ``compact_latest_prices`` folds it into one
snapshot. State size is one row per (ticker, trading day) - the size of the
fact table, not of the raw feed. A cluster should set the RocksDB state store
provider (``spark.sql.streaming.stateStore.providerClass``) for large state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from finlake.functions import to_instant
from finlake.operators.corporate import PRICE_COLUMNS
from finlake.operators.statements import filter_equity_tickers
from finlake.operators.universe import gather_keys
from finlake.sources import sinks

BAR_VALUES = ("open", "high", "low", "close", "volume")


def _packed():
    inst = to_instant("retrieved_at")
    return F.struct(inst.isNotNull().alias("_p"), F.unix_micros(inst).alias("_t"),
                    F.col("retrieved_at"), *[F.col(c) for c in BAR_VALUES])


def latest_bars(bars: DataFrame) -> DataFrame:
    """Newest-fetch bar per equity (ticker, time); works on a stream or a batch."""
    equity = gather_keys(filter_equity_tickers(bars), "ticker", "time")
    return equity.groupBy("ticker", "time").agg(F.max(_packed()).alias("_bar"))


def _flatten(agg: DataFrame) -> DataFrame:
    return agg.select("ticker", "time", *[F.col(f"_bar.{c}").alias(c) for c in BAR_VALUES],
                      F.col("_bar.retrieved_at").alias("retrieved_at"),
                      F.col("_bar._p").alias("_p"), F.col("_bar._t").alias("_t"))


def start_latest_prices(spark: SparkSession, source: str, schema: StructType, out_root: str,
                        checkpoint: str, max_files_per_trigger: int | None = None,
                        glob: str | None = None, available_now: bool = True):
    """Start the stream from Parquet files under ``source``; returns the streaming query."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    stream = reader.parquet(source)
    changes = f"{out_root}/changes"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = _flatten(batch).withColumn("batch_id", F.lit(batch_id))
        sinks.write_partitioned(rows, changes, ["batch_id"])

    writer = (latest_bars(stream).writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_latest_prices(spark: SparkSession, out_root: str) -> DataFrame:
    """The result table: per (ticker, time) the newest bar among all applied changes."""
    changes = gather_keys(spark.read.parquet(f"{out_root}/changes"), "ticker", "time")
    packed = F.struct(F.col("_p"), F.col("_t"), F.col("retrieved_at"), *[F.col(c) for c in BAR_VALUES])
    best = changes.groupBy("ticker", "time").agg(F.max(packed).alias("_bar"))
    return best.select("ticker", "time", *[F.col(f"_bar.{c}").alias(c) for c in BAR_VALUES],
                       F.col("_bar.retrieved_at").alias("retrieved_at")).select(*PRICE_COLUMNS)


def compact_latest_prices(spark: SparkSession, out_root: str) -> str:
    """Fold the change log into a snapshot of the result table; returns its path."""
    return sinks.write_snapshot(read_latest_prices(spark, out_root), f"{out_root}/snapshots")
