"""DataFrame steps that several corpus operators share."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def join_groups(rows: DataFrame, groups: DataFrame, *keys: str) -> DataFrame:
    """Join rows with one row per group; a group of any size can be split between tasks.

    Adaptive execution splits a large group only where both sides are exchanged for
    the join. ``groups`` stems from an aggregation by the same whole-number keys and
    would be joined where it lies; comparing the keys' complements has Spark exchange
    it too, which is cheap as it has one row per group.
    """
    others = [c for c in groups.columns if c not in keys]
    groups = groups.select(*[F.expr(f"~{k}").alias(f"_{k}") for k in keys], *others)
    same = [F.expr(f"~{k} = _{k}") for k in keys]
    return rows.join(groups, same).drop(*[f"_{k}" for k in keys])


def number_rows(df: DataFrame, group: str, order: Column, ties: Iterable[Column], name: str, chunks: int = 256) -> DataFrame:
    """Number each group's rows from 0 without gaps, by a hash ``order`` (long).

    The order is taken by remainder of ``chunks`` first: these parts of a group
    are sorted and numbered apart, and a table of at most groups x chunks counts
    holds where each begins. So one large group is spread over many tasks.
    """
    df = df.withColumn("_order", order).withColumn("_chunk", F.expr(f"pmod(_order, {chunks})"))
    sizes = df.groupBy(group, "_chunk").count()
    upto = Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    begins = sizes.select(group, "_chunk", F.coalesce(F.sum("count").over(upto), F.lit(0)).alias("_begin"))
    within = Window.partitionBy(group, "_chunk").orderBy("_order", *ties)
    return (df.withColumn("_place", F.row_number().over(within) - 1)
            .join(F.broadcast(begins), [group, "_chunk"])
            .withColumn(name, F.col("_begin") + F.col("_place"))
            .drop("_order", "_chunk", "_begin", "_place"))


def add_next(rows: DataFrame, key: str, value: str, name: str, span_rows: int = 1024, most_spans: int = 8192) -> DataFrame:
    """Add as ``name`` the ``value`` of the row that follows by ``key`` (a number); the last is followed by the first.

    Rows fall into spans of about ``span_rows`` successive keys, bounded by quantiles, so
    that gaps between keys don't matter. The first rows of each span also go to the span
    before it, so each row moves once. There are never more than ``most_spans`` spans
    (larger tables have larger ones), which bounds what is sent to all tasks. Rows with a
    null key come first; rows with equal keys follow each other in no set order. An
    existing column ``name`` is replaced.
    """
    rows = rows.drop(name)
    spans = max(1, min(rows.count() // span_rows, most_spans))
    cuts = rows.approxQuantile(key, [i / spans for i in range(1, spans)], 0.5 / spans) if spans > 1 else []
    bounds = [-math.inf, *sorted(set(cuts) or {0.0}), math.inf]
    at = F.coalesce(F.col(key).cast("double"), F.lit(-math.inf))
    placed = Bucketizer(splits=bounds, inputCol="_at", outputCol="_span").transform(rows.withColumn("_at", at)).drop("_at")
    firsts = placed.groupBy("_span").agg(F.min(F.struct(F.col(key).isNotNull(), key)).alias("_first"))
    before = F.coalesce(F.lag("_span").over(Window.orderBy("_span")), F.max("_span").over(Window.partitionBy()))
    guests = firsts.select(F.col(f"_first.{key}").alias("_key"), before.alias("_before"))
    own = placed.join(F.broadcast(guests), F.col(key).eqNullSafe(F.col("_key")), "left").drop("_key")
    seats = F.expr("if(_before IS NULL, array(struct(_span AS span, 0 AS guest)),"
                   " array(struct(_span AS span, 0 AS guest), struct(_before AS span, 1 AS guest)))")
    order = Window.partitionBy("_seat.span").orderBy("_seat.guest", key)
    return (own.withColumn("_seat", F.explode(seats)).withColumn(name, F.lead(value).over(order))
            .where("_seat.guest = 0").drop("_seat", "_span", "_before"))


def map_groups(df: DataFrame, key: str, work: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``work`` to frames of many whole groups, sorted by ``key``.

    For groups of bounded size: a group that an Arrow batch cuts waits for the
    rest of its rows. Cheaper than one call per group where groups are small.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: list[pd.DataFrame] = []
        for frame in frames:
            keys = frame[key].to_numpy()
            if not len(keys):
                continue
            cut = int((keys != keys[-1]).sum())
            if cut or (kept and kept[-1][key].iloc[-1] != keys[-1]):
                yield work(pd.concat([*kept, frame.iloc[:cut]], ignore_index=True))
                kept = []
            kept.append(frame.iloc[cut:])
        if kept:
            yield work(pd.concat(kept, ignore_index=True))

    return df.repartition(key).sortWithinPartitions(key).mapInPandas(run, schema)
