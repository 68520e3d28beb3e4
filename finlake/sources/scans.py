"""Readers for bronze folders: drifting Parquet, partitioned trees, fallbacks, CSV.

Schema drift is handled by reading files whose schemas merge together, and
unioning by column name after unifying types: integral and fractional numbers
widen to double, anything else that disagrees becomes text. Unreadable files are
skipped with ``ignoreCorruptFiles``.
"""

from __future__ import annotations

from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, NumericType, StringType, StructType

from finlake.session import path_exists

# What resolving a schema raises: Spark wraps only some of its own errors.
SCHEMA_ERRORS = (PySparkException, Py4JJavaError)

# CSV options that make exports read back exactly: microsecond times, and a
# null marker so that empty text and null stay apart.
CSV_OPTIONS = {
    "nullValue": "\\N",
    "header": "true",
    "multiLine": "true",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def _unified_type(types: set[DataType]) -> DataType:
    if len(types) == 1:
        return next(iter(types))
    if all(isinstance(t, NumericType) for t in types):
        return DoubleType()
    return StringType()


def union_drifting(frames: Sequence[DataFrame]) -> DataFrame:
    """Union by column name; a column whose type differs between frames is cast to a common type."""
    seen: dict[str, set] = {}
    for df in frames:
        for f in df.schema.fields:
            seen.setdefault(f.name, set()).add(f.dataType)
    target = {name: _unified_type(types) for name, types in seen.items()}
    out = None
    for df in frames:
        cast = df.select(*[F.col(f.name).cast(target[f.name]).alias(f.name)
                           if f.dataType != target[f.name] else F.col(f.name) for f in df.schema.fields])
        out = cast if out is None else out.unionByName(cast, allowMissingColumns=True)
    return out


def _list_parquet_files(spark: SparkSession, root: str) -> list[str]:
    """All Parquet files under a folder, oldest first."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(root)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = []
    if not fs.exists(hpath):
        return files
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        status = it.next()
        p = status.getPath()
        name = p.getName()
        if name.endswith(".parquet") and not name.startswith((".", "_")):
            files.append((status.getModificationTime(), p.toString()))
    return [path for _, path in sorted(files)]


def _read_merged(spark: SparkSession, base: str, paths: Sequence[str]) -> DataFrame | None:
    """Paths under one merged schema, or None where their schemas don't merge."""
    reader = spark.read.option("basePath", base).option("mergeSchema", "true").option("ignoreCorruptFiles", "true")
    try:
        return reader.parquet(*paths)
    except SCHEMA_ERRORS:
        return None


def _read_apart(spark: SparkSession, base: str, files: Sequence[str]) -> list[DataFrame]:
    """Read files whose schemas conflict: halve them until each part merges.

    Types drift over time and files come oldest first, so a few parts are enough. A
    file that can't be read even alone is skipped.
    """
    merged = _read_merged(spark, base, files)
    if merged is not None:
        return [merged]
    half = len(files) // 2
    return _read_apart(spark, base, files[:half]) + _read_apart(spark, base, files[half:]) if half else []


def read_parquet_root(spark: SparkSession, root: str) -> DataFrame | None:
    """Every Parquet file below a root, with the columns that ``name=value`` folders hold."""
    files = _list_parquet_files(spark, root)
    if not files:
        return None
    parts = root.rstrip("/").split("/")
    base = "/".join(parts[:next((i for i, p in enumerate(parts) if "=" in p), len(parts))])
    whole = _read_merged(spark, base, sorted({f.rpartition("/")[0] for f in files}))
    frames = [whole] if whole is not None else _read_apart(spark, base, files)
    return union_drifting(frames) if frames else None


def scan_drifting_parquet(spark: SparkSession, roots: Sequence[str]) -> DataFrame | None:
    """Every Parquet file under several roots, unioned by column name across drifting types.

    ``name=value`` folders, in the roots' own paths too, become columns.
    Unreadable files are skipped; roots with no files contribute nothing; no
    files at all gives None.
    """
    frames = [df for df in (read_parquet_root(spark, r) for r in roots) if df is not None]
    return union_drifting(frames) if frames else None


def scan_partitioned_by_name(spark: SparkSession, root: str, datasets: Sequence[str],
                             partition: str = "dataset") -> DataFrame | None:
    """Each dataset's folder tree read with partition discovery, then unioned by name.

    A dataset that is missing or fails to read is skipped.
    """
    frames = []
    for d in datasets:
        path = f"{root}/{partition}={d}"
        try:
            df = (spark.read.option("basePath", root).option("mergeSchema", "true")
                  .option("ignoreCorruptFiles", "true").parquet(path))
            df.schema
        except SCHEMA_ERRORS:
            continue
        frames.append(df)
    return union_drifting(frames) if frames else None


def scan_first_available(spark: SparkSession, candidates: Sequence[tuple[str, str]],
                         csv_schema: StructType | None = None) -> DataFrame:
    """Read the first candidate (path, format) that exists; formats are parquet or csv.

    Raises ``FileNotFoundError`` when none exists.
    """
    for path, fmt in candidates:
        if not path_exists(spark, path):
            continue
        if fmt == "parquet":
            return spark.read.parquet(path)
        if fmt == "csv":
            reader = spark.read.options(**CSV_OPTIONS)
            reader = reader.schema(csv_schema) if csv_schema is not None else reader.option("inferSchema", "true")
            return reader.csv(path)
        raise ValueError(f"unknown format {fmt!r}")
    raise FileNotFoundError("none of the candidate locations exists: " + ", ".join(p for p, _ in candidates))


def export_csv(df: DataFrame, path: str) -> str:
    """Write a headered CSV export, replacing the previous one; padding inside values is kept."""
    (df.write.mode("overwrite").options(**CSV_OPTIONS)
       .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
       .csv(path))
    return path


def load_csv_table(spark: SparkSession, path: str, schema: StructType, table: str) -> DataFrame:
    """Read a headered CSV with a declared schema and replace a catalog table with it."""
    df = spark.read.options(**CSV_OPTIONS).option("mode", "PERMISSIVE").schema(schema).csv(path)
    df.write.mode("overwrite").saveAsTable(table)
    return spark.table(table)
