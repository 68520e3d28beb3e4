"""Stretches in which a text repeats itself with a fixed period of words.

Periods are taken by octave. For each octave a document is covered by overlapping
tiles, a few times as wide as its periods, so that tiles stay small for short periods
and few for long ones. A tile is solved on its own: from the word at its middle, the
Z-values at every distance of the octave tell how far the text agrees with itself
that distance later, to the right and to the left. What a tile finds of a stretch may
end at the tile's edge; the fragments are shuffled by document and period and
stitched where they touch.

Tiles are laid out in the task that reads the document: sending them to others would
ship every text once per octave.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from finlake.llm.words import sliced_words, text_bytes, word_spans

LEAST_LENGTH = 12  # words; shorter stretches don't count
FIRST_OCTAVES = 8  # periods below this share one set of tiles
PRIMES = (2147483647, 2147483629)  # moduli of the two hashes that compare word sequences
BASES = (1103515245, 1566083941)


def smallest_factors(upto: int) -> np.ndarray:
    """The smallest prime factor of every number up to ``upto``."""
    found = np.arange(upto + 1)
    for prime in range(2, int(upto ** 0.5) + 1):
        if found[prime] == prime:
            multiples = found[prime * prime::prime]
            np.minimum(multiples, prime, out=multiples)
    return found


class Sequence:
    """Word hashes with prefix sums, to compare any two stretches in one step."""

    def __init__(self, hashes: np.ndarray):
        self.powers, self.sums = [], []
        for prime, base, values in zip(PRIMES, BASES, (hashes >> np.uint64(32), hashes & np.uint64(0xFFFFFFFF))):
            powers = np.ones(1, np.int64)
            while len(powers) <= len(hashes):
                powers = np.concatenate([powers, powers * (int(powers[-1]) * base % prime) % prime])
            terms = values.astype(np.int64) % prime * powers[:len(hashes)] % prime
            self.powers.append(powers)
            self.sums.append(np.concatenate([[0], np.cumsum(terms)]))

    def same(self, at: np.ndarray, later: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether ``length`` words from ``at`` on equal those ``later`` words after them."""
        equal = np.ones(len(at), bool)
        for prime, powers, sums in zip(PRIMES, self.powers, self.sums):
            here = (sums[at + length] - sums[at]) % prime * powers[later] % prime
            equal &= here == (sums[at + later + length] - sums[at + later]) % prime
        return equal

    def agree(self, at: np.ndarray, later: np.ndarray, room: np.ndarray, side: int) -> np.ndarray:
        """Z-values: how many words from ``at`` on (side 1) or before it (side -1) equal those ``later`` words after them."""
        found = np.zeros(len(at), np.int64)
        step = 1 << int(room.max(initial=0)).bit_length()
        while step := step >> 1:
            fits = np.flatnonzero(found + step <= room)
            from_ = at[fits] + found[fits] if side > 0 else at[fits] - found[fits] - step
            found[fits[self.same(from_, later[fits], np.full(len(fits), step))]] += step
        return found


def tile_fragments(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """What the tiles of all rows find: row, period, and from which word to which the text agrees with itself one period later.

    Row r has the words ``hashes[first[r]:first[r + 1]]``.
    """
    sizes, found = np.diff(first), []
    words, factors = None, smallest_factors(int(sizes.max(initial=0)) // 2 + 1)
    padded = np.concatenate([hashes, np.zeros(3, np.uint64)])  # before the first word, after the last
    low = 1
    while 2 * low <= sizes.max(initial=0):
        # a stretch with a period of this octave holds one middle, at least ``apart`` words before its last period
        high, apart = (FIRST_OCTAVES, LEAST_LENGTH // 2) if low == 1 else (2 * low, low)
        reach = 2 * high
        middles = np.maximum(-(-(sizes - low) // apart), 0) * (sizes >= max(2 * low, LEAST_LENGTH))
        row = np.repeat(np.arange(len(sizes)), middles)
        middle = first[row] + apart * (np.arange(len(row)) - np.repeat(np.cumsum(middles) - middles, middles))
        periods = np.minimum(high, first[row + 1] - middle) - low
        at = np.repeat(middle, periods)
        period = low + np.arange(len(at)) - np.repeat(np.cumsum(periods) - periods, periods)
        hit = np.flatnonzero(hashes[at] == hashes[at + period])
        near = [padded[at[hit] + k] == padded[at[hit] + period[hit] + k] for k in (-3, -2, -1, 1, 2)]
        hit = hit[near[0] & near[1] & near[2] | near[3] & near[4]]  # the text agrees over half the least length
        if len(hit):
            words = words or Sequence(hashes)
            at, period, row = at[hit], period[hit], np.repeat(row, periods)[hit]
            start = at - words.agree(at, period, np.minimum(reach, at - first[row]), -1)
            end = at + words.agree(at, period, np.minimum(reach, first[row + 1] - at - period), 1)
            keep = end - start >= np.maximum(period, LEAST_LENGTH - period)
            rest = np.where(keep, period, 1)
            while (open_ := np.flatnonzero(rest > 1)).size:  # a part of the period may do as well
                prime = factors[rest[open_]]
                part = period[open_] // prime
                less = words.same(start[open_], part, end[open_] - start[open_] + period[open_] - part)
                keep[open_[less]] = False
                rest[open_] = np.where(less, 1, rest[open_] // prime)
            found.append((row[keep], period[keep], (start - first[row])[keep], (end - first[row])[keep]))
        low = high
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 4


def _fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, _, words in sliced_words(batch.column("text")):
            row, *numbers = tile_fragments(words.hashes, words.first)
            own = pa.array(row + at)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(own), batch.column("key").take(own), *map(pa.array, numbers)],
                ["id", "key", "period", "from", "to"])


def _stitched(fragments: DataFrame) -> DataFrame:
    """(id, key, runs): fragments that touch make one run; runs by start, then period."""
    own = Window.partitionBy("id", "key", "period").orderBy("from", "to")
    before = F.max("to").over(own.rowsBetween(Window.unboundedPreceding, -1))
    whole = (fragments.distinct().withColumn("begins", F.coalesce(F.col("from") > before, F.lit(True)).cast("int"))
             .withColumn("run", F.sum("begins").over(own))
             .groupBy("id", "key", "period", "run").agg(F.min("from").alias("start"), F.max("to").alias("end")))
    run = F.struct("start", (F.col("end") - F.col("start") + F.col("period")).alias("length"), "period")
    return whole.groupBy("id", "key").agg(F.sort_array(F.collect_list(run)).alias("runs"))


def _collapse(columns: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                data, offsets = text_bytes(part.column("text"))
                starts, ends = word_spans(data, offsets)
                first, texts = np.searchsorted(starts, offsets), part.column("text").to_pylist()
                for n, found in enumerate(part.column("runs").to_pylist()):
                    if found:
                        begins, stops = starts[first[n]:first[n + 1]], ends[first[n]:first[n + 1]]
                        change = np.zeros(len(begins) + 1, np.int64)
                        for r in found:
                            change[r["start"] + r["period"]] += 1
                            change[r["start"] + r["length"]] -= 1
                        edges = np.flatnonzero(np.diff(np.cumsum(change)[:-1] == 0, prepend=False, append=False))
                        texts[n] = b" ".join(data[begins[a]:stops[b - 1]].tobytes() for a, b in zip(edges[::2], edges[1::2])).decode()
                yield pa.RecordBatch.from_arrays(
                    [*[part.column(c) for c in columns], pa.array(texts, pa.string()), pa.array(np.diff(first))],
                    [*columns, "text", "n_words"])
    return run


def collapse_runs(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Find all runs of every text and keep of each its first period only.

    A run is a stretch of at least twelve words, and at least two periods, in which
    words one period apart are equal; its period is the smallest such, and it can't be
    extended. Words are split at ASCII white space and compared unchanged.

    The rows come back with their columns, the text without the words that a run
    repeats (stretches that stay keep their layout and are joined by a space),
    ``n_words`` of the input, and ``runs``: an array of (start, length, period) by
    start, then period, counted in words from 0. Texts without runs come back as they
    are, null texts too, with an empty array. Rows that repeat an id, and rows without
    one, are judged each by its own text. Input columns named ``n_words`` or ``runs`` go.
    """
    others = [c for c in docs.columns if c not in (id, text, "n_words", "runs")]
    names = {id: "id", text: "text"} | {c: f"column{n}" for n, c in enumerate(others)}
    whole = docs.select([F.col(f"`{c}`").alias(new) for c, new in names.items()]).withColumn("key", F.xxhash64("text"))
    schema = T.StructType([whole.schema["id"], *[T.StructField(c, T.LongType()) for c in ("key", "period", "from", "to")]])
    runs = _stitched(whole.select("id", "key", "text").mapInArrow(_fragments, schema)).withColumnsRenamed({"id": "run_id", "key": "run_key"})
    joined = (whole.join(runs, F.expr("id <=> run_id AND key = run_key"), "left")
              .withColumn("runs", F.expr("coalesce(runs, array())")).drop("run_id", "run_key", "key"))
    kept = [c for c in joined.columns if c != "text"]
    schema = T.StructType([*[joined.schema[c] for c in kept], T.StructField("text", T.StringType()), T.StructField("n_words", T.LongType())])
    made = joined.mapInArrow(_collapse(kept), schema)
    return made.select([F.col(names[c]).alias(c) for c in docs.columns if c in names] + ["n_words", "runs"])
