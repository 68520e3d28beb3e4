"""Links between similar rows: comparing groups in tiles, counting links, and classes.

No pair of rows is ever a row of a DataFrame. A task compares the rows of a tile,
and returns for each how many others it links with and the smallest id it reaches.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finlake.llm.frames import join_groups, map_groups
from finlake.session import stored

TILE_ROWS = 512  # rows of a group on either side of a tile


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the pairs (a, b): one row (id, root) per linked id.

    ``root`` is the smallest id that links reach. Rounds of joining each id's
    larger, then smaller, neighbours to its smallest one, until nothing changes.
    A round only takes minima and equi-joins, so a hub with any number of links
    is pre-aggregated and its rows can be split between tasks.
    """
    pairs = edges.where("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct()
    pairs, seen = stored(pairs), None
    while True:
        both = pairs.union(pairs.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).selectExpr("a", "least(a, low) AS low")
        large = join_groups(both, lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = join_groups(large, lowest, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                                                 F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        pairs = stored(small.select("e.*").where("a > b").distinct())
        state = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            return pairs.select(F.col("a").alias("id"), F.col("b").alias("root")).union(
                pairs.selectExpr("b AS id", "b AS root").distinct())
        seen = state


def tiles(rows: DataFrame, group: str, size: str) -> DataFrame:
    """Spread each group over tiles, so that every two of its rows meet in one.

    A group's rows fall into blocks of about TILE_ROWS by the hash of ``id``; a tile
    holds one or two blocks. Adds ``tile`` and the row's ``block``.
    """
    blocks = f"cast(ceil({size} / {TILE_ROWS}) AS int)"
    return (rows.withColumn("block", F.expr(f"cast(pmod(xxhash64(id), {blocks}) AS int)"))
            .withColumn("other", F.explode(F.expr(f"sequence(0, {blocks} - 1)")))
            .withColumn("tile", F.expr(f"xxhash64({group}, least(block, other), greatest(block, other))"))
            .drop("other", size))


def compare_tiles(rows: DataFrame, link: Callable[[pd.DataFrame], np.ndarray]) -> DataFrame:
    """Compare the rows of each tile with each other.

    ``link`` takes a tile's rows and returns a symmetric boolean matrix. Returns
    rows (id, links, near): the ``copies`` of the rows linked with ``id`` in this
    tile, and the smallest id that the tile's links reach. A tile of two blocks
    counts only links between them.
    """
    def work(frame: pd.DataFrame) -> pd.DataFrame:
        found = []
        tile = frame["tile"].to_numpy()
        begins = np.flatnonzero(np.concatenate([[True], tile[1:] != tile[:-1]]))
        for a, b in zip(begins, [*begins[1:], len(tile)]):
            if b - a < 2:
                continue
            own = frame.iloc[a:b]
            block, ids = own["block"].to_numpy(), own["id"].to_numpy()
            linked = link(own)
            np.fill_diagonal(linked, False)
            if block.min() != block.max():
                linked &= block[:, None] != block
            some = np.flatnonzero(linked.any(axis=1))
            if len(some):
                linked = linked[np.ix_(some, some)]
                found.append(pd.DataFrame({"id": ids[some], "links": linked @ own["copies"].to_numpy()[some],
                                           "near": lowest_reached(ids[some], linked)}))
        return pd.concat(found) if found else pd.DataFrame({"id": [], "links": [], "near": []}).astype("int64")

    return map_groups(rows, "tile", work, "id long, links long, near long")


def lowest_reached(ids: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """The smallest id in each row's connected component of a boolean matrix."""
    lowest, left = ids.copy(), np.ones(len(ids), bool)
    for first in np.argsort(ids):
        if left[first]:
            reached = np.zeros(len(ids), bool)
            reached[first], edge = True, np.array([first])
            while len(edge):
                fresh = linked[edge].any(axis=0) & ~reached
                reached |= fresh
                edge = np.flatnonzero(fresh)
            lowest[reached], left[reached] = ids[first], False
    return lowest


def classes(units: DataFrame, found: DataFrame) -> DataFrame:
    """Sum up tiles: per unit (id, copies), its ``n_links`` and ``class_id``.

    ``n_links`` counts the other rows linked with any of the unit's equal rows,
    their own copies included.
    """
    found = stored(found.groupBy("id", "near").agg(F.sum("links").alias("links")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    roots = components(found.selectExpr("id AS a", "near AS b"))
    return (units.join(links, "id", "left").join(roots, "id", "left")
            .select("id", F.expr("copies - 1 + coalesce(links, 0)").alias("n_links"), F.expr("coalesce(root, id)").alias("class_id")))
