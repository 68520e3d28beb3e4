"""Near-duplicate texts: a similarity join on the Jaccard index of word shingles.

Candidates come from a chosen-path search. A text's shingles are sampled as a row
of minima under random orders, so that two texts agree in each place with their
Jaccard index as probability. Starting from all texts, a node is split by the
tokens in one or two sampled places; texts that share a chosen path of tokens stay
together until their node is small enough to compare all of it. Whole runs are
repeated until pairs at the threshold are found with the wanted recall. The texts
that candidates connect are then compared by their full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finlake.llm.frames import join_groups
from finlake.llm.links import TILE_ROWS, classes, compare_tiles, components, tiles
from finlake.llm.words import Words, mix, sliced_words
from finlake.session import stored

SHINGLE = 5
PLACES = 64  # sampled tokens per text
DEPTH = 4  # splits before a node is compared whatever its size
_FACTORS = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, (2, PLACES), dtype=np.uint64) | np.uint64(1)


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles and the first of each row; fewer words make one shingle."""
    counts = np.diff(words.first)
    keep, hashes = words.whole(SHINGLE), words.windows(SHINGLE)
    found, row = hashes[keep], words.row[:len(hashes)][keep]
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    if len(short):
        value = mix(counts[short].astype(np.uint64))
        for k in range(SHINGLE - 1):
            more = counts[short] > k
            value[more] = mix(value[more] + words.hashes[words.first[short[more]] + k])
        found, row = np.concatenate([found, value]), np.concatenate([row, short])
        order = np.argsort(row, kind="stable")
        found, row = found[order], row[order]
    return found, np.searchsorted(row, np.arange(len(counts) + 1))


def _per_row(values: np.ndarray, first: np.ndarray, combine: np.ufunc) -> np.ndarray:
    return combine.reduceat(values, first[:-1]) if len(first) > 1 else values[:0]


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text) to (id, digest of the words in two parts, sampled tokens); texts without words go."""
    for batch in batches:
        for at, _, words in sliced_words(batch.column("text")):
            some = np.flatnonzero(np.diff(words.first))
            if not len(some):
                continue
            full = Words(words.hashes, np.append(words.first[some], len(words.hashes)))
            place = (np.arange(len(full.hashes)) - np.repeat(full.first[:-1], np.diff(full.first))).astype(np.uint64)
            digest = [_per_row(mix(full.hashes * f + place), full.first, np.add).view(np.int64) for f in _FACTORS[1, :2]]
            found, first = shingles(full)
            tokens = np.empty((len(some), PLACES), np.int32)
            for p in range(PLACES):
                tokens[:, p] = mix(_per_row(found * _FACTORS[0, p] + _FACTORS[1, p], first, np.minimum)).astype(np.uint32).view(np.int32)
            rows = pa.ListArray.from_arrays(np.arange(0, tokens.size + 1, PLACES, dtype=np.int32), tokens.ravel())
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(some + at)), *map(pa.array, digest), rows],
                                             ["id", "digest", "digest2", "tokens"])


def _split(nodes: DataFrame, threshold: float) -> DataFrame:
    """Children of (node, id, tokens): one for each sampled place, 1 / threshold of them on average."""
    child = "xxhash64(node, {0}, tokens[pmod(xxhash64(node, {0}), {1})])"
    second = f"pmod(xxhash64(node), 1000) < {round(1000 / threshold) - 1000}"
    return nodes.withColumn("node", F.explode(F.expr(
        f"if({second}, array({child.format(1, PLACES)}, {child.format(2, PLACES)}), array({child.format(1, PLACES)}))")))


def _candidates(texts: DataFrame, threshold: float, recall: float) -> DataFrame:
    """Pairs (a, b) that connect all texts whose sampled tokens agree well enough."""
    runs = math.ceil(math.log(1 - recall) / math.log(1 - threshold ** DEPTH))
    tokens = texts.select("id", "tokens")
    nodes = _split(tokens.withColumn("node", F.explode(F.sequence(F.lit(1), F.lit(runs)))), threshold).select("node", "id")
    leaves = None
    for depth in range(1, DEPTH + 1):
        sizes = nodes.groupBy("node").agg(F.count("*").alias("size")).where("size > 1")
        nodes = stored(join_groups(nodes, sizes, "node"))
        done = nodes if depth == DEPTH else nodes.where(f"size <= {TILE_ROWS}")
        leaves = done if leaves is None else leaves.union(done)
        nodes = nodes.where(f"size > {TILE_ROWS}")
        if depth == DEPTH or nodes.isEmpty():
            break
        nodes = _split(nodes.join(tokens, "id"), threshold).select("node", "id")
    margin = 4 * math.sqrt(threshold * (1 - threshold) / PLACES)
    least = math.floor((threshold - margin) * PLACES)

    def agree(rows: pd.DataFrame) -> np.ndarray:
        own = np.stack(rows["tokens"].to_numpy())
        count = np.zeros((len(own), len(own)), np.uint8)
        for place in own.T:
            count += place[:, None] == place
        return count >= least

    tiled = tiles(leaves, "node", "size").join(tokens.withColumn("copies", F.lit(1)), "id")
    return compare_tiles(tiled, agree).where("id <> near").select(F.col("id").alias("a"), F.col("near").alias("b"))


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the texts by their distinct shingle hashes, as bytes."""
    for batch in batches:
        for at, to, words in sliced_words(batch.column("text")):
            found, first = shingles(words)
            sets = [np.unique(found[a:b]).tobytes() for a, b in zip(first, first[1:])]
            part = batch.slice(at, to - at)
            yield pa.RecordBatch.from_arrays([*[part.column(c) for c in ("id", "root", "size", "copies")], pa.array(sets, pa.binary())],
                                             ["id", "root", "size", "copies", "shingles"])


def _jaccard(threshold: float):
    def link(rows: pd.DataFrame) -> np.ndarray:
        sets = [np.frombuffer(x, np.uint64) for x in rows["shingles"]]
        sizes = np.array([len(x) for x in sets])
        token = np.unique(np.concatenate(sets), return_inverse=True)[1]
        owner = np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(token, kind="stable")
        token, owner = token[order], owner[order]
        shared, wide = np.zeros((len(sets), len(sets))), max(1, (1 << 22) // len(sets))
        for low in range(0, int(token[-1]) + 1, wide):
            a, b = np.searchsorted(token, [low, low + wide])
            has = np.zeros((len(sets), min(wide, int(token[-1]) + 1 - low)), np.float32)
            has[owner[a:b], token[a:b] - low] = 1
            shared += has @ has.T
        return shared / (sizes[:, None] + sizes - shared) >= threshold

    return link


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", threshold: float = 0.8, recall: float = 0.99) -> DataFrame:
    """Classes of texts linked by a Jaccard index of ``threshold`` or more.

    Shingles are five successive words, split at white space. Returns one row per
    input row: ``id``, ``class_id`` (the smallest id that links reach), ``n_links``
    (other rows linked directly, exact copies included) and ``kept`` (whether the
    row's id is its class's). ``recall`` bounds the share of pairs at the threshold
    that the search finds, in nodes split to the full depth; most pairs are found
    far more surely, and no pair below the threshold is linked. Texts with one to
    four words are one shingle; null texts and those without words link with
    nothing, and neither do rows without an id. Other columns are ignored.
    """
    docs = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    signed = stored(docs.where("id IS NOT NULL").mapInArrow(_sign, "id long, digest long, digest2 long, tokens array<int>"))
    texts = stored(signed.groupBy("digest", "digest2").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.any_value("tokens").alias("tokens")))
    groups = components(_candidates(texts, threshold, recall))
    sizes = groups.groupBy("root").agg(F.count("*").alias("size"))
    members = join_groups(groups, sizes, "root").join(texts.select("id", "copies"), "id")
    sets = docs.join(members, "id").select("id", "root", "size", "copies", "text").mapInArrow(
        _sets, "id long, root long, size long, copies long, shingles binary")
    found = classes(texts.select("id", "copies"), compare_tiles(tiles(sets, "root", "size"), _jaccard(threshold)))
    copies = join_groups(signed.select(F.col("id").alias("own"), "digest", "digest2"), texts.select("id", "digest", "digest2"), "digest", "digest2")
    linked = join_groups(copies, found, "id").select(F.col("own").alias("id"), "class_id", "n_links")
    wordless = docs.where(F.expr(r"id IS NULL OR NOT coalesce(text rlike '[^\\x20\\x09-\\x0D]', false)"))
    return linked.union(wordless.select("id", "id", F.lit(0).cast("long"))).select(
        F.col("id").alias(id), "class_id", "n_links", F.expr("coalesce(class_id = id, true)").alias("kept"))
