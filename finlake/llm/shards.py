"""A uniform shuffle of rows into shards of exact sizes.

The counts come first: how many rows each part of the table sends to each shard
is drawn once, from the law that a uniform permutation of all rows gives these
counts (a table with fixed margins, multivariate hypergeometric). Each part then
permutes its own rows and deals them out by those counts, and each shard permutes
what it received. The result is distributed as a shuffle of the whole table, yet
no row's place depends on a sort of all rows.
"""

from __future__ import annotations

import random
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from finlake.llm.frames import number_rows

PARTS = 256  # parts of the table that are counted and permuted apart, at least
PART_ROWS = 2 ** 18  # rows of a part, about, in larger tables


def hypergeometric(rng: random.Random, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` rows taken without replacement are among the ``good``.

    Exact inversion: weights relative to the most likely count, followed outwards
    until they vanish, which takes a few standard deviations of steps.
    """
    low, high = max(0, draws - bad), min(good, draws)
    mode = min(max((good + 1) * (draws + 1) // (good + bad + 2), low), high)
    counts, weights = [mode], [1.0]
    for step, end in ((1, high), (-1, low)):
        at, weight = mode, 1.0
        while at != end and weight > 1e-18:
            k = at if step > 0 else at - 1
            ratio = (good - k) * (draws - k) / ((k + 1) * (bad - draws + k + 1))
            weight *= ratio if step > 0 else 1 / ratio
            at += step
            counts.append(at)
            weights.append(weight)
    return rng.choices(counts, weights)[0]


def communication_matrix(sizes: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows that each part sends to each shard; shard totals differ by one at most."""
    rng, total = random.Random(seed), sum(sizes)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = []
    for size in sizes:
        sent, left, rest = [], size, sum(room)
        for s in range(shards):
            rest -= room[s]
            sent.append(hypergeometric(rng, room[s], rest, left))
            left -= sent[-1]
            room[s] -= sent[-1]
        matrix.append(sent)
    return matrix


def row_hash(rows: DataFrame, seed: int) -> Column:
    """A hash of all columns that can be hashed; maps and variants can't."""
    kinds = [(c, kind) for c, kind in rows.dtypes if "map<" not in kind and "variant" not in kind]
    return F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c, _ in kinds])


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 1) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (0, 1, ... within the shard).

    Shard sizes differ by one at most, whatever the rows hold. The result depends
    on the rows, ``shards`` and ``seed`` alone, so a task that runs again after a
    lost executor deals the same rows to the same places. Nulls are values like
    others; rows equal in all columns are interchangeable. An empty table gives an
    empty result. Input columns named ``shard`` or ``slot`` are replaced.
    """
    rows = rows.drop("shard", "slot")
    whole = rows.select(F.struct("*").alias("row"), row_hash(rows, 3 * seed).alias("key"),
                        row_hash(rows, 3 * seed + 1).alias("first"), row_hash(rows, 3 * seed + 2).alias("second"))
    n_parts = max(PARTS, -(-rows.count() // PART_ROWS))
    parts = whole.withColumn("part", F.expr(f"pmod(key, {n_parts})"))
    counted = {r["part"]: r["n"] for r in parts.groupBy("part").agg(F.count("*").alias("n")).collect()}
    matrix = communication_matrix([counted.get(p, 0) for p in range(n_parts)], shards, seed)
    ends = rows.sparkSession.createDataFrame(
        [(p, list(accumulate(sent))) for p, sent in enumerate(matrix)], "part bigint, ends array<bigint>")
    dealt = (parts.withColumn("place", F.row_number().over(Window.partitionBy("part").orderBy("first", "key")) - 1)
             .join(F.broadcast(ends), "part")
             .withColumn("shard", F.expr("size(filter(ends, e -> e <= place))")))
    return number_rows(dealt, "shard", F.col("second"), [F.col("key")], "slot").select("row.*", "shard", "slot")
