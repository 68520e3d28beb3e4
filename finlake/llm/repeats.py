"""Removal of passages that earlier documents already hold.

A window of words that begins in an earlier document too is removed wherever it
occurs again. Windows are found by doubling: short windows come first, and only where
one of them recurs in another document is one of twice its length built and compared,
until the full length is reached or nothing recurs. A window needs just one of its
halves looked up, the one with the smallest hash, which is the same in every copy of
the window; neighbouring windows mostly share it, so about a quarter of all positions
are exchanged. Rows whose whole text came before need no windows at all.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finlake.llm.frames import join_groups
from finlake.llm.words import Words, sliced_words
from finlake.session import stored

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
SHORTEST = 6  # words; windows are doubled from at least this length on


def lengths(window: int) -> list[int]:
    """The lengths that doubling goes through, at least the half and the whole of ``window``."""
    found = [(window + 1) // 2, window]
    while found[0] >= 2 * SHORTEST:
        found.insert(0, (found[0] + 1) // 2)
    return found


def chosen_halves(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each window within a row: its start, and its half with the smallest hash.

    Returns the starts, the position of each start's half, and all halves' hashes.
    """
    half = (window + 1) // 2
    halves, whole = words.windows(half), words.whole(window)
    best, at = halves[:len(whole)].copy(), np.arange(len(whole))
    for k in range(1, window - half + 1):
        less = halves[k:k + len(whole)] < best
        best[less] = halves[k:k + len(whole)][less]
        at[less] = np.flatnonzero(less) + k
    starts = np.flatnonzero(whole)
    return starts, at[starts], halves


def _recurring(batch: pa.RecordBatch, row: int, to: int, words: Words) -> np.ndarray:
    """Whether a window that recurs elsewhere begins at each word, by the rows' ``places``."""
    seen = np.zeros(len(words.hashes) + 1, bool)
    mine = batch.column("places").slice(row, to - row)
    places = mine.flatten().to_numpy() + np.repeat(words.first[:-1], mine.value_lengths().fill_null(0).to_numpy())
    seen[np.minimum(places, len(words.hashes))] = True
    return seen


def _halves(window: int):
    """The halves by which windows are looked up; with ``places``, those whose own halves recur."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = batch.column("id").to_numpy(), batch.column("key").to_numpy()
            for row, to, words in sliced_words(batch.column("text")):
                _, at, halves = chosen_halves(words, window)
                at = np.unique(at)
                if "places" in batch.schema.names:
                    starts, quarters, _ = chosen_halves(words, (window + 1) // 2)
                    at = at[_recurring(batch, row, to, words)[quarters[np.searchsorted(starts, at)]]]
                own = words.row[at]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[own + row]), pa.array(keys[own + row]), pa.array(halves[at].view(np.int64)),
                     pa.array((at - words.first[own]).astype(np.int32))], ["id", "key", "half", "place"])
    return run


def _windows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column("places").is_valid())
            ids = batch.column("id").to_numpy()
            for row, to, words in sliced_words(batch.column("text")):
                starts, at, _ = chosen_halves(words, window)
                starts = starts[_recurring(batch, row, to, words)[at]]
                own = words.row[starts]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[own + row]), pa.array(words.windows(window)[starts].view(np.int64)),
                     pa.array(words.windows(window, 1)[starts].astype(np.uint32).view(np.int32)), pa.array((starts - words.first[own]).astype(np.int32))], ["id", "hash", "hash2", "place"])
    return run


def _without(text: str, places: np.ndarray, window: int) -> tuple[str, int, int]:
    """The text without the words of the windows that begin at ``places``; words, words removed."""
    data = text.encode()
    spans = np.array([m.span() for m in WORD.finditer(data)]).reshape(-1, 2)
    change = np.zeros(len(spans) + window + 1, np.int64)
    places = np.unique(places[places + window <= len(spans)])
    change[places] += 1
    change[places + window] -= 1
    keep = np.cumsum(change)[:len(spans)] == 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], keep, [False]]).astype(np.int8)))
    runs = [data[spans[a, 0]:spans[b - 1, 1]] for a, b in zip(edges[::2], edges[1::2])]
    return b" ".join(runs).decode(), len(spans), int(len(spans) - keep.sum())


def _remove(window: int, columns: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part, made = batch.slice(at, 256), []
                for text, places in zip(part.column("text").to_pylist(), part.column("places")):
                    count = len((text or "").encode().split())
                    if not places.is_valid:
                        made.append((text, count, 0))
                    elif not len(places.values):  # the text as a whole is in an earlier row
                        made.append(("", count, count) if count >= window else (text, count, 0))
                    else:
                        made.append(_without(text, places.values.to_numpy(), window))
                new = [pa.array(x, kind) for x, kind in zip(zip(*made), (pa.string(), pa.int64(), pa.int64()))]
                yield pa.RecordBatch.from_arrays([*[part.column(c) for c in columns], *new], [*columns, "text", "n_words", "n_removed"])
    return run


def _later_copies(docs: DataFrame) -> DataFrame:
    """Ids of rows whose whole text an earlier row has."""
    texts = docs.selectExpr("id", "xxhash64(text) AS key", "xxhash64(1, text) AS key2")
    firsts = texts.groupBy("key", "key2").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    return join_groups(texts, firsts, "key", "key2").where("id > first").select("id").distinct()


def _candidates(docs: DataFrame, copies: DataFrame, window: int) -> DataFrame:
    """Per id, the places of half windows that another text holds as well, found by doubling."""
    texts, places = docs.selectExpr("id", "text", "xxhash64(text) AS key"), None
    for longer in lengths(window)[1:]:
        left = texts if places is None else texts.join(places, "id")
        halves = left.mapInArrow(_halves(longer), "id long, key long, half long, place int")
        shared = (halves.groupBy("half").agg(F.min("key").alias("least"), F.max("key").alias("most"))
                  .where("least < most").select("half"))
        places = stored(join_groups(halves.select("id", "half", "place"), shared, "half")
                        .groupBy("id").agg(F.collect_list("place").alias("places")))
        if places.isEmpty():
            break
    return places.join(copies, "id", "left_anti")


def remove_repeats(docs: DataFrame, id: str = "doc_id", text: str = "text", window: int = 13) -> DataFrame:
    """Remove each word covered by a window that also begins in a row of smaller id.

    Words are split at ASCII white space and compared unchanged; windows are judged
    on the input, not on what is left of it. The rows come back with their columns,
    the text without the removed words (stretches that stay keep their layout and
    are joined by a space), ``n_words`` and ``n_removed``. Null texts stay null and
    have no words. Rows without an id are left alone and remove nothing. Rows that
    repeat an id count as copies of one document and remove nothing from each other.
    """
    columns = {id: "id", text: "text"} | {c: f"column{n}" for n, c in enumerate(docs.columns) if c not in (id, text)}
    whole = docs.select([F.col(f"`{c}`").cast("long").alias(new) if new == "id" else F.col(f"`{c}`").alias(new) for c, new in columns.items()])
    known = whole.select("id", "text").where("id IS NOT NULL AND text IS NOT NULL")
    copies = stored(_later_copies(known))
    places = _candidates(known, copies, window)
    # both joins take all columns, so the texts are exchanged once for the two
    windows = whole.join(places, "id", "left").mapInArrow(_windows(window), "id long, hash long, hash2 int, place int")
    firsts = windows.groupBy("hash", "hash2").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").drop("last")
    removed = (join_groups(windows, firsts, "hash", "hash2").where("id > first")
               .groupBy("id").agg(F.collect_list("place").alias("places"))
               .union(copies.withColumn("places", F.array().cast("array<int>"))))
    kept = [c for c in whole.columns if c != "text"]
    schema = T.StructType([*[whole.schema[c] for c in kept], T.StructField("text", T.StringType()),
                           T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    cleaned = whole.join(removed, "id", "left").mapInArrow(_remove(window, kept), schema)
    return cleaned.select([F.col(columns[c]).alias(c) for c in docs.columns if c not in ("n_words", "n_removed")] + ["n_words", "n_removed"])
