"""Writers: exports, appends, partitioned bronze folders, table snapshots, catalog tables.

Parquet has no MERGE and Spark cannot overwrite a folder it is reading, so
tables that change by upsert are kept as numbered snapshot folders: each run
writes the next snapshot and readers take the newest complete one (a single
writer is assumed). Bronze folders are partitioned by dataset keys and fetch
day and written with dynamic partition overwrite, so rewriting a day replaces
only that day.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from finlake.session import path_exists

_SNAPSHOT = re.compile(r"snapshot=(\d+)$")


def export_parquet(df: DataFrame, path: str) -> str:
    """Write a Parquet export, replacing the previous one."""
    df.write.mode("overwrite").parquet(path)
    return path


def append_rows(df: DataFrame, path: str) -> str:
    """Append rows to a Parquet table, creating it when absent; no deduplication."""
    df.write.mode("append").parquet(path)
    return path


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str]) -> str:
    """Write partitioned by ``partition_by``; partitions present in ``df`` are replaced whole,
    all others stay (dynamic partition overwrite)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by).parquet(path))
    return path


def write_requests(df: DataFrame, path: str, partition_by: Sequence[str], request: Sequence[str]) -> str:
    """Write documents, replacing only what ``df`` fetched again.

    In a partition that ``df`` touches, stored rows of other requests are carried over:
    a batch with some of a day's tickers leaves the day's other tickers alone.
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        before = spark.read.option("mergeSchema", "true").schema(df.schema).parquet(path)
        touched = df.select(*partition_by).distinct()
        again = df.select(*dict.fromkeys([*partition_by, *request])).distinct()
        carried = (before.join(touched, list(partition_by), "left_semi")
                   .join(again, again.columns, "left_anti"))
        df = df.unionByName(carried)
    return write_partitioned(df, path, partition_by)


def _list_dirs(spark: SparkSession, root: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(root)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]


def snapshot_numbers(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the complete snapshots under a table root, ascending."""
    out = []
    for name in _list_dirs(spark, root):
        m = _SNAPSHOT.match(name)
        if m and path_exists(spark, f"{root}/{name}/_SUCCESS"):
            out.append(int(m.group(1)))
    return sorted(out)


def latest_snapshot(spark: SparkSession, root: str) -> str | None:
    nums = snapshot_numbers(spark, root)
    return f"{root}/snapshot={nums[-1]}" if nums else None


def write_snapshot(df: DataFrame, root: str) -> str:
    """Write ``df`` as the next snapshot of the table under ``root``; returns its path."""
    spark = df.sparkSession
    nums = snapshot_numbers(spark, root)
    path = f"{root}/snapshot={(nums[-1] + 1) if nums else 1}"
    df.write.mode("errorifexists").parquet(path)
    return path


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest complete snapshot under a table root, or None when there is none."""
    path = latest_snapshot(spark, root)
    if path is None:
        return None
    return spark.read.parquet(path)


def publish_tables(spark: SparkSession, tables: Mapping[str, DataFrame],
                   database: str | None = None) -> list[str]:
    """Create or replace one catalog table per DataFrame, named by its key."""
    names = []
    for name, df in tables.items():
        full = f"{database}.{name}" if database else name
        df.write.mode("overwrite").saveAsTable(full)
        names.append(full)
    return names


def publish_parquet_exports(spark: SparkSession, paths: Sequence[str],
                            database: str | None = None) -> list[str]:
    """One catalog table per Parquet export, named by the file or folder stem."""
    tables = {}
    for p in paths:
        stem = p.rstrip("/").rsplit("/", 1)[-1]
        stem = stem[:-len(".parquet")] if stem.endswith(".parquet") else stem
        tables[stem] = spark.read.parquet(p)
    return publish_tables(spark, tables, database)


def copy_tables(spark: SparkSession, names: Sequence[str], source_db: str, target_db: str) -> list[str]:
    """Copy catalog tables from one existing database to another, replacing the copies."""
    return publish_tables(spark, {n: spark.table(f"{source_db}.{n}") for n in names}, target_db)
