"""Near-duplicate embeddings: pairs with a cosine of at least 0.95, from binary codes.

Each unit vector is rotated at random into CODE_BITS dimensions and only the signs
are kept, with one correction factor: how well the signs point along the vector.
The signs' inner product with another rotated vector, divided by that factor,
estimates the cosine without bias, and its error has a known bound. Only pairs whose
bound reaches the threshold are computed again in double precision, which decides.
Vectors meet when they agree in a sample of code bits; enough samples are taken
that pairs at the threshold are missed once in a million.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finlake.llm.frames import join_groups
from finlake.llm.links import classes, compare_tiles, tiles
from finlake.session import stored

CODE_BITS = 256
DEVIATIONS = 5.0  # half width of the confidence interval of an estimate
MISSED = 1e-6
NODE_ROWS = 256  # vectors that agree in one sample of bits, on average


@cache
def rotation(size: int) -> np.ndarray:
    """Orthonormal columns that turn vectors of ``size`` into CODE_BITS dimensions or more."""
    rng = np.random.Generator(np.random.PCG64(size))
    return np.linalg.qr(rng.standard_normal((max(CODE_BITS, size), size)))[0]


def _code(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add the signs of the rotated vectors as bytes, and the correction factors."""
    for frame in frames:
        codes, factors = [], []
        for vector in frame["vector"]:
            unit = np.asarray(vector, np.float64)
            unit = unit / np.abs(unit).max()
            turned = rotation(len(vector)) @ (unit / np.linalg.norm(unit))
            codes.append(np.packbits(turned > 0).tobytes())
            factors.append(np.abs(turned).sum() / math.sqrt(len(turned)))
        yield frame.assign(code=codes, factor=factors)


def _meetings(threshold: float, bits: int) -> int:
    """How many samples of ``bits`` code bits miss a pair at ``threshold`` with a chance of MISSED at most.

    All samples are drawn from the same codes, so a pair whose codes differ a lot is
    likely to fail in each of them. The chance is therefore averaged over the number
    of bits in which the codes may differ.
    """
    turned, differing = math.acos(threshold) / math.pi, range(CODE_BITS + 1)
    chance = np.array([math.comb(CODE_BITS, d) * turned ** d * (1 - turned) ** (CODE_BITS - d) for d in differing])
    apart = np.array([1 - math.comb(CODE_BITS - d, bits) / math.comb(CODE_BITS, bits) for d in differing])
    return bisect_left(range(1 << 40), True, key=lambda meetings: bool(chance @ apart ** meetings <= MISSED))


def near_duplicates(rows: DataFrame, id: str = "vec_id", vector: str = "embedding", threshold: float = 0.95) -> DataFrame:
    """Classes of vectors linked by a cosine of ``threshold`` or more.

    Returns one row per input row: ``id``, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest id that links reach) and ``kept`` (whether that is
    the row's own). Null, empty and zero vectors and those with a null or non-finite
    component link with nothing, and vectors of different lengths don't link. Rows
    without an id link with nothing. Equal vectors are compared once, for all.
    """
    rows = rows.select(F.col(id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    usable = F.coalesce(F.expr("id IS NOT NULL AND size(vector) > 0 AND exists(vector, x -> x <> 0)"
                               " AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf'))"), F.lit(False))
    sound = rows.where(usable)
    units = stored(sound.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
                        .mapInPandas(_code, "vector array<double>, id long, copies long, code binary, factor double"))
    bits = max(1, round(math.log2(max(2, units.count() / NODE_ROWS))))
    meetings = _meetings(threshold, bits)
    rng = np.random.Generator(np.random.PCG64(bits))
    samples = np.stack([rng.choice(CODE_BITS, bits, replace=False) for _ in range(meetings)])

    def keys(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            own = np.stack([np.unpackbits(np.frombuffer(c, np.uint8))[:CODE_BITS] for c in frame["code"]])
            for meeting, sample in enumerate(samples):
                key = own[:, sample].astype(np.int64) @ (1 << np.arange(bits))
                yield pd.DataFrame({"id": frame["id"], "meeting": meeting, "node": key * meetings + meeting})

    def link(frame: pd.DataFrame) -> np.ndarray:
        sizes = frame["vector"].map(len).to_numpy()
        linked = np.zeros((len(frame), len(frame)), bool)
        for size in np.unique(sizes):
            own = np.flatnonzero(sizes == size)
            unit = np.stack(frame["vector"].to_numpy()[own]).astype(np.float64)
            unit /= np.abs(unit).max(axis=1, keepdims=True)
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            turned = (unit @ rotation(size).T).astype(np.float32)
            width = turned.shape[1]
            code = np.stack([np.unpackbits(np.frombuffer(c, np.uint8))[:width] for c in frame["code"].to_numpy()[own]])
            factor = frame["factor"].to_numpy()[own]
            signs = code.astype(np.float32) * 2 - 1
            error = DEVIATIONS * np.sqrt((1 - factor ** 2) / factor ** 2 / max(1, width - 1))
            # estimate + error >= threshold, with all factors on the side that has one value per row
            least = ((threshold - error) * factor * math.sqrt(width)).astype(np.float32)
            a, b = np.divmod(np.flatnonzero(signs @ turned.T >= least[:, None]), len(own))
            a, b = a[a < b], b[a < b]
            # a pair counts where it meets first
            first = np.full(len(a), True)
            for sample in samples[:int(frame["meeting"].iloc[0])]:
                first[first] = (code[a[first]][:, sample] != code[b[first]][:, sample]).any(axis=1)
            a, b = a[first], b[first]
            for at in range(0, len(a), 1 << 16):
                x, y = a[at:at + (1 << 16)], b[at:at + (1 << 16)]
                near = np.einsum("ij,ij->i", unit[x], unit[y]) >= threshold
                linked[own[x[near]], own[y[near]]] = linked[own[y[near]], own[x[near]]] = True
        return linked

    nodes = units.select("id", "code").mapInPandas(keys, "id long, meeting int, node long")
    sizes = nodes.groupBy("node").agg(F.count("*").alias("size")).where("size > 1")
    met = tiles(join_groups(nodes, sizes, "node"), "node", "size").join(units, "id")
    found = classes(units.select("id", "copies"), compare_tiles(met, link))
    # a hash as second key has both sides exchanged, so that copies in any number can be split between tasks
    hashed = F.xxhash64("vector").alias("hash")
    copies = sound.select("*", hashed).join(units.select("vector", hashed, F.col("id").alias("unit")), ["hash", "vector"])
    linked = join_groups(copies, found.withColumnRenamed("id", "unit"), "unit")
    alone = rows.where(~usable).select("id", F.lit(0).cast("long"), "id")
    return linked.select("id", "n_links", "class_id").union(alone).select(
        F.col("id").alias(id), "n_links", F.col("class_id").alias("component_id"), F.expr("coalesce(class_id = id, true)").alias("kept"))
