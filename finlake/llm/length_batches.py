"""Training batches of documents of similar length, with the least padding.

Every document in a bucket is padded to the bucket's longest. Dynamic programming
over the histogram of all lengths finds the bucket boundaries that waste the
fewest tokens; each bucket's documents are then shuffled and cut into batches that
stay within a token budget, padding included.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finlake.llm.frames import number_rows
from finlake.llm.shards import row_hash
from finlake.session import stored

PRECISION = 7  # binary digits of a length that the histogram keeps apart


def bucket_ends(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper ends of at most ``buckets`` buckets with the least total padding.

    ``lengths`` ascend. Adding one more bucket never costs, and the best cut for
    each prefix is found among all earlier cuts.
    """
    if not len(lengths):
        return []
    upto = np.concatenate([[0], np.cumsum(counts)]).astype(np.float64)
    padded = lengths.astype(np.float64)
    cost, cuts = padded * upto[1:], []
    for _ in range(min(buckets, len(lengths)) - 1):
        # total[i, j]: lengths up to j - 1 in the earlier buckets, j to i in the last
        earlier = np.concatenate([[0.0], cost[:-1]])
        total = earlier[None, :] + padded[:, None] * (upto[1:, None] - upto[None, :-1])
        total[np.triu_indices(len(lengths), 1)] = np.inf
        cuts.append(total.argmin(axis=1))
        cost = total.min(axis=1)
    ends, at = [], len(lengths) - 1
    for cut in reversed(cuts):
        ends.append(int(lengths[at]))
        at = int(cut[at]) - 1
        if at < 0:
            return ends[::-1]
    return [int(lengths[at]), *ends[::-1]]


def pack(rows: DataFrame, length: str, buckets: int = 16, budget: int = 65536, seed: int = 1) -> DataFrame:
    """Assign every row to a batch of its length bucket.

    Adds ``padded_length`` (what the row is padded to), ``batch`` (numbered within
    the bucket) and ``slot`` (place in the batch). A batch holds as many rows as
    fit the ``budget`` of padded tokens; a row longer than the budget is a batch of
    its own. A null length counts as 0. The histogram's bins keep the longest and
    the number of their rows; a bin is one length up to 128 and at most 1/64 wide
    beyond, so their number follows the range of lengths, not the rows.
    """
    rows = rows.drop("padded_length", "batch", "slot")
    sized = stored(rows.select(F.struct("*").alias("row"), F.coalesce(F.col(length).cast("long"), F.lit(0)).alias("tokens"),
                                    row_hash(rows, seed).alias("key")))
    digits = f"greatest(0, length(bin(tokens)) - {PRECISION})"
    bins = (sized.groupBy(F.expr(f"shiftright(tokens, {digits})").alias("head"), F.expr(digits).alias("shift"))
            .agg(F.max("tokens").alias("longest"), F.count("*").alias("n")).orderBy("longest").collect())
    ends = bucket_ends(np.array([b["longest"] for b in bins]), np.array([b["n"] for b in bins]), buckets)
    fits = F.array_min(F.filter(F.array(*[F.lit(e) for e in ends or [0]]).cast("array<bigint>"), lambda e: e >= F.col("tokens")))
    placed = number_rows(sized.withColumn("padded_length", fits), "padded_length", F.col("key"), [F.col("tokens")], "place")
    return (placed.withColumn("per_batch", F.expr(f"greatest(1, {budget} div greatest(1, padded_length))"))
            .select("row.*", "padded_length", F.expr("place div per_batch").alias("batch"),
                    F.expr("place % per_batch").alias("slot")))
