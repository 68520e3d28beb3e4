"""Phrases whose words occur together far more often than their parts would by chance.

The corpus is cut into shards of a few million words, and each shard gets an FM-index
over word ids: the suffixes of its pieces in order, as the step from each suffix to
the one a word later or earlier. Every phrase of k words is an interval of that order.
Stepping all intervals one word to the left gives those of k + 1 words at once. No text is read again.

A shard lists the intervals of its longest phrases only, each once with its count, so
there is at most one for each word of the corpus. A phrase ends before a word that is
itself too rare to be part of a frequent one. They travel compressed, many to a row.
Those that begin with the same two words meet in one task in order, where every shorter phrase is a stretch of neighbours whose
counts are added up. Only frequent phrases leave that task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from finlake.llm.frames import number_rows
from finlake.llm.words import hash_words, mix, row_slices, text_bytes, word_spans
from finlake.session import stored

SHARD_WORDS = 500_000  # a shard ends after the row with which it reaches this number
ROWS_AT_ONCE = 1 << 17  # rows of phrases handed to Spark together
LONGEST = 5  # words in a phrase
SENT_PAIRS = 500_000  # pairs of a frequent word's key and number that are sent to every executor; more are joined with the shards' words
PARTS = 512  # phrases are dealt out by their first words into so many parts, each compressed as a whole
PASSES = 2  # so many times the shards are read, each time for other first words; halves the disk that is needed at once
COMMON = 0.02  # a word with a larger share of all words is very common
NUMBERS = [f"word{k}" for k in range(LONGEST)]

# Texts are read with A-Z in lower case and every mark that ends a piece as a new line.
READ_AS = np.arange(256, dtype=np.uint8)
READ_AS[ord("A"):ord("Z") + 1] += 32
READ_AS[list(b".,;:!?\n\x0b\x0c\r")] = ord("\n")


def suffix_ranks(symbols: np.ndarray) -> np.ndarray:
    """The place of each suffix in the order of all. The last symbol and any long repeat's end must be unique."""
    bits = int(symbols.max()).bit_length()
    reach = max(1, 62 // bits)  # symbols compared at first; then twice as many each time
    key = np.zeros(len(symbols), np.int64)
    for k in range(reach):
        key = key << bits | np.roll(symbols, -k)
    open_, rank = np.arange(len(symbols)), np.zeros(len(symbols), np.int64)
    while len(open_):
        order = np.argsort(key)
        open_, key = open_[order], key[order]
        begins = np.flatnonzero(np.diff(key, prepend=-1))
        sizes = np.diff(begins, append=len(key))
        groups = rank[open_]
        tops = np.flatnonzero(np.diff(groups, prepend=-1))  # where the suffixes that were equal so far begin
        rank[open_] = groups + np.repeat(begins, sizes) - np.repeat(tops, np.diff(tops, append=len(key)))
        open_ = open_[np.repeat(sizes > 1, sizes)]
        key = rank[open_] << 32 | rank[(open_ + reach) % len(rank)]
        reach *= 2
    return rank


def pack(later: np.ndarray) -> bytes:
    """Compress the steps to later suffixes, which grow within each word: differences, byte by byte."""
    return pa.compress(np.diff(later, prepend=0).astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 4 * size, "zstd", asbytes=True), np.uint8).reshape(4, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<i4").ravel(), dtype=np.int32)


def pack_phrases(words: list[np.ndarray], counts: np.ndarray) -> Iterator[tuple[int, int, bytes]]:
    """Phrases and their counts as (part, how many, compressed numbers), those that begin with the same two words in one part.

    Pairs of very common words are dealt out by the third word too.
    """
    common = words[0] & words[1] & 1
    keys = (words[0] << 32 | words[1]).view(np.uint64) ^ mix((words[2] * common).view(np.uint64))
    parts = (mix(keys) % np.uint64(PARTS)).astype(np.uint16)
    order = np.argsort(parts, kind="stable")
    table = np.stack([*words, counts]).astype("<i4")[:, order]
    ends = np.cumsum(np.bincount(parts, minlength=PARTS))
    for part, (at, to) in enumerate(zip(np.append(0, ends), ends)):
        if to > at:
            planes = np.ascontiguousarray(table[:, at:to]).view(np.uint8).reshape(-1, 4).T
            yield part, int(to - at), pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack_phrases(data: bytes, size: int) -> np.ndarray:
    """The phrases of a part, a row for each of their words and one for the counts."""
    rows = LONGEST + 1
    planes = np.frombuffer(pa.decompress(data, 4 * rows * size, "zstd", asbytes=True), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<i4").reshape(rows, size).astype(np.int64)


class ShardIndex:
    """One shard's suffixes in order: first the ends of pieces, then by their first word, the second and so on."""

    def __init__(self, later: np.ndarray, counts: np.ndarray):
        self.later = later  # the place of the suffix that begins a word later
        self.word = np.repeat(np.arange(-1, len(counts), dtype=np.int32), np.concatenate([[len(later) - counts.sum()], counts]))

    def step_left(self, phrase: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Put every ``allowed`` word before every phrase that it precedes.

        ``phrase`` numbers the phrase at the start of each suffix, or is -1 where there is
        none. Returns the same for the phrases that are a word longer, and the beginnings
        and sizes of their intervals.
        """
        rest = phrase[self.later]
        begins = allowed & ((np.diff(self.word, prepend=-2) != 0) | (np.diff(rest, prepend=-2) != 0))
        number = np.where(allowed, np.cumsum(begins, dtype=np.int32) - 1, -1)
        return number, np.flatnonzero(begins), np.bincount(number[allowed], minlength=int(begins.sum()))

    def longest(self, numbers: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """All phrases of LONGEST words, or as many as come before a word without a number, and their counts.

        ``numbers`` has those of the shard's words, or 0. A phrase is given by its words'
        numbers, and 0 beyond its end; single words are left out.
        """
        number = np.append(numbers, 0)[self.word]  # the end of a piece is word -1
        phrase = np.full(len(number), -1, np.int32)
        for _ in range(LONGEST):
            phrase, at, sizes = self.step_left(phrase, number > 0)
        pairs = number[self.later[at]] > 0
        at, sizes = at[pairs], sizes[pairs]
        found = [number[at]]
        for _ in range(LONGEST - 1):
            at = self.later[at]
            found.append(np.where(found[-1] > 0, number[at], 0))
        return found, sizes


def _build(parts: list[tuple]) -> pa.RecordBatch:
    """Index the words of a shard, given as (keys, whether a piece ends after each, bytes, starts, ends, row's language, languages)."""
    keys, ends = (np.concatenate([p[k] for p in parts]) for k in (0, 1))
    codes, distinct = pd.factorize(keys)
    stops = np.cumsum(ends)
    text = np.zeros(len(keys) + stops[-1], np.int64)
    text[np.arange(len(keys)) + stops - ends] = codes + stops[-1]
    text[np.flatnonzero(ends) + stops[ends]] = np.arange(stops[-1])
    rank = suffix_ranks(text)
    later = np.empty_like(rank)
    later[rank] = np.roll(rank, -1)

    first = np.empty(len(distinct), np.int64)
    first[codes[::-1]] = np.arange(len(codes))[::-1]
    names, languages, at = [], [], 0
    order = np.argsort(first)  # factorize numbers words as they come, so this is the order of codes
    for own, _, data, starts, stop, language, known in parts:
        mine = first[order[np.searchsorted(first, at):np.searchsorted(first, at + len(own))]] - at
        names += [data[a:b].tobytes().decode() for a, b in zip(starts[mine], stop[mine])]
        languages += [known[n] for n in language[mine]]
        at += len(own)
    return distinct, np.bincount(codes), names, languages, later


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts, held, made = [], 0, 0
    columns = ["shard", "later", "size", "keys", "counts", "words", "langs", "known", "totals"]

    def index() -> pa.RecordBatch:
        keys, counts, names, languages, later = _build(parts)
        shard = (TaskContext.get().partitionId() << 32) + made
        langs = pa.array(languages, pa.string()).dictionary_encode()
        totals = np.zeros(len(langs.dictionary), np.int64)
        np.add.at(totals, langs.indices.to_numpy(), counts)
        return pa.RecordBatch.from_arrays(
            [pa.array([shard]), pa.array([pack(later)], pa.binary()), pa.array([len(later)]), pa.array([keys.view(np.int64)]),
             pa.array([counts.astype(np.int32)]), pa.array(["\n".join(names)]), pa.array([langs.indices.to_numpy()]),
             pa.array([langs.dictionary.to_pylist()]), pa.array([totals])], columns)

    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        languages = batch.column("lang").dictionary_encode()
        known = languages.dictionary.to_pylist()
        salts = np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in known], np.uint64)
        for at, to in row_slices(offsets):
            mine, rows = READ_AS[data[offsets[at]:offsets[to]]], offsets[at:to + 1] - offsets[at]
            starts, ends = word_spans(mine, rows)
            if not len(starts):
                continue
            words = hash_words(mine, rows)
            language = languages.indices.to_numpy()[at:to][words.row]
            lines = np.cumsum(np.concatenate([[0], mine == ord("\n")]))
            last = np.ones(len(starts), bool)  # of a piece
            last[:-1] = (lines[starts[1:]] > lines[ends[:-1]]) | (words.row[1:] != words.row[:-1])
            parts.append((mix(words.hashes ^ salts[language]), last, mine, starts, ends, language, known))
            held += len(starts)
            if held >= SHARD_WORDS:
                yield index()
                parts, held, made = [], 0, made + 1
    if parts:
        yield index()


def _opened(batch: pa.RecordBatch) -> Iterator[tuple[dict, ShardIndex, np.ndarray]]:
    for n in range(batch.num_rows):
        row = {c: batch.column(c)[n] for c in batch.schema.names}
        keys, counts = (row[c].values.to_numpy() for c in ("keys", "counts"))
        yield row, ShardIndex(unpack(row["later"].as_py(), row["size"].as_py()), counts), keys


class WordNumbers:
    """Numbers of frequent words, few enough to be sent to every executor."""

    def __init__(self, keys: np.ndarray, numbers: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.numbers = keys[order], numbers[order]

    def of(self, keys: np.ndarray) -> np.ndarray:
        """The number of each word, or 0."""
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.numbers[at], 0)


def _longest(sent: Broadcast | None, turn: int):
    """List each shard's longest phrases of words numbered by ``sent`` or by the shard's own ``numbers``.

    Each ``turn`` of PASSES has those that begin with other words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, index, keys in _opened(batch):
                if sent is None:
                    places, known = (row["numbers"].values.field(c).to_numpy() for c in ("place", "number"))
                    numbers = np.zeros(len(keys), np.int64)
                    numbers[places] = known
                else:
                    numbers = sent.value.of(keys)
                words, counts = index.longest(numbers)
                mine = (words[0] >> 1) % PASSES == turn
                packed = list(pack_phrases([w[mine] for w in words], counts[mine]))
                if packed:
                    parts, sizes, data = zip(*packed)
                    yield pa.RecordBatch.from_arrays([pa.array(parts), pa.array(sizes), pa.array(data, pa.binary())], ["part", "size", "phrases"])
    return run


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each phrase. Two words share a long number, and the last one shares it with the count."""
    def rows(tables: list[np.ndarray]) -> pa.RecordBatch:
        first, second, third, fourth, fifth, counts = np.hstack(tables)
        return pa.RecordBatch.from_arrays(
            [pa.array(first << 32 | second), pa.array(third << 32 | fourth), pa.array(fifth << 32 | counts)], ["head", "middle", "tail"])

    held, size = [], 0
    for batch in batches:
        for n in range(batch.num_rows):
            held.append(unpack_phrases(batch.column("phrases")[n].as_py(), batch.column("size")[n].as_py()))
            size += held[-1].shape[1]
            if size >= ROWS_AT_ONCE:
                yield rows(held)
                held, size = [], 0
    if held:
        yield rows(held)


def _frequent(least: int):
    """Add up the counts of all phrases of two words and more that the sorted longest ones begin with.

    Phrases below ``least`` are dropped, except where others of their occurrences may be
    elsewhere: at both ends of a batch, and pairs of very common words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            head, middle, tail = (c.to_numpy() for c in batch.columns)
            low = (1 << 32) - 1
            words, counts = np.stack([head >> 32, head & low, middle >> 32, middle & low, tail >> 32]), tail & low
            changes = np.diff(words, axis=1, prepend=-1) != 0
            found = []
            for size in range(2, LONGEST + 1):
                begins = np.flatnonzero(changes[:size].any(axis=0))
                sums = np.add.reduceat(counts, begins)
                kept = sums >= least
                kept[[0, -1]] = True
                if size == 2:
                    kept |= (words[:2, begins] & 1).all(axis=0)
                kept &= words[size - 1, begins] > 0
                phrase = words[:, begins[kept]]
                phrase[size:] = 0
                found.append(np.vstack([phrase, sums[kept]]))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.hstack(found)], [*NUMBERS, "n"])
    return run


def _numbered(words: DataFrame, total: int) -> DataFrame:
    """Give each word a number from 2 on that is odd for those very common among ``total`` words."""
    words = words.withColumn("_all", F.lit(0))
    placed = number_rows(words, "_all", F.col("key"), ["lang", "word"], "place").drop("_all")
    return placed.withColumn("number", F.col("place") * 2 + 2 + (F.col("a") > COMMON * total).cast("long")).drop("place")


def count_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 100) -> DataFrame:
    """All phrases of 1 to 5 words that occur at least ``least`` times in a language: lang, words, a, n.

    ``a`` counts every occurrence, overlapping ones too; ``n`` is the number of words of
    the language. See ``collocations`` for how texts are read. Words are told apart by
    64-bit hashes within a language; their own counts are by spelling.
    """
    read = docs.select(F.col(f"`{text}`").alias("text"), F.coalesce(F.col(f"`{lang}`").cast("string"), F.lit("und")).alias("lang"))
    shards = stored(read.mapInArrow(
        _shards, "shard long, later binary, size long, keys array<long>, counts array<int>, words string, langs array<int>, known array<string>, totals array<long>"))
    every = (shards.select(F.expr("transform(langs, n -> known[n])").alias("langs"), F.split("words", "\n").alias("words"), "keys", "counts")
             .select(F.explode(F.arrays_zip("langs", "words", "keys", "counts")).alias("w"))
             .groupBy(F.col("w.langs").alias("lang"), F.col("w.words").alias("word")).agg(F.sum("w.counts").alias("a"), F.first("w.keys").alias("key")))
    totals = (shards.select(F.explode(F.arrays_zip("known", "totals")).alias("t"))
              .groupBy(F.col("t.known").alias("lang")).agg(F.sum("t.totals").alias("n")))
    words = stored(_numbered(stored(every.where(F.col("a") >= least)), totals.agg(F.sum("n")).first()[0] or 0))

    index = shards.select("shard", "later", "size", "keys", "counts")
    few = words.select("key", "number").limit(SENT_PAIRS + 1).toArrow()
    sent = None
    if 0 < len(few) <= SENT_PAIRS:
        sent = docs.sparkSession.sparkContext.broadcast(WordNumbers(*(few.column(k).to_numpy() for k in ("key", "number"))))
    else:  # each shard gets the numbers of its own words
        own = (shards.select("shard", F.posexplode("keys").alias("place", "key")).join(words.select("key", "number"), "key")
               .groupBy("shard").agg(F.collect_list(F.struct("place", "number")).alias("numbers")))
        index = index.join(own, "shard")
    phrases = None
    for turn in range(PASSES):
        longest = (index.mapInArrow(_longest(sent, turn), "part long, size long, phrases binary").repartition("part")
                   .mapInArrow(_unpacked, "head long, middle long, tail long").sortWithinPartitions("head", "middle", "tail"))
        found = stored(longest.mapInArrow(_frequent(least), ", ".join(f"{k} long" for k in [*NUMBERS, "n"]))
                       .groupBy(*NUMBERS).agg(F.sum("n").alias("a")).where(F.col("a") >= least)
                       .select(F.expr(f"filter(array({', '.join(NUMBERS)}), k -> k <> 0)").alias("numbers"), "a"))
        phrases = phrases.union(found) if phrases else found
    spelled = (phrases.select("numbers", "a", F.posexplode("numbers").alias("place", "number")).join(words.select("number", "lang", "word"), "number")
               .groupBy("numbers", "a").agg(F.first("lang").alias("lang"), F.expr("sort_array(collect_list(struct(place, word))).word").alias("words")))
    return words.select("lang", F.array("word").alias("words"), "a").union(spelled.select("lang", "words", "a")).join(totals, "lang")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts suggest.

    Texts are read with A-Z in lower case, cut into pieces at ``.,;:!?`` and line ends, and
    these into words at spaces and tabs; a phrase lies within one piece. Null texts have
    no words; a null language is ``und``.

    A phrase of 2 to 5 words that occurs ``a >= least`` times scores, where it is cut in two
    parts that occur l and r times among n words, floor(1000 a n / (l r)), and keeps the cut
    with the lowest score, the first of equals. Phrases that occur only inside one longer
    phrase are left out. Returns lang, rank (from 1), phrase, a, l, r, n, score. Equal
    scores rank by a, then by the phrase's bytes. An empty table gives no rows.
    """
    counted = stored(count_phrases(docs, text, lang, least))
    joined = F.concat_ws(" ", "words")
    parts = counted.select("lang", joined.alias("part"), "a")
    cut = (counted.where("size(words) > 1").withColumn("k", F.explode(F.expr("sequence(1, size(words) - 1)")))
           .select("lang", "n", "a", joined.alias("phrase"), F.size("words").alias("size"), "k",
                   F.expr("concat_ws(' ', slice(words, 1, k))").alias("left"), F.expr("concat_ws(' ', slice(words, k + 1, size(words)))").alias("right"))
           .join(parts.select("lang", F.col("part").alias("left"), F.col("a").alias("l")), ["lang", "left"])
           .join(parts.select("lang", F.col("part").alias("right"), F.col("a").alias("r")), ["lang", "right"]))
    whole = lambda c: f"cast({c} AS decimal(19, 0))"  # products may pass 64 bits
    cut = stored(cut.withColumn("score", F.expr(f"({whole('a')} * {whole('n')} * 1000BD) div ({whole('l')} * {whole('r')})")))
    # a phrase that occurs only inside a longer one does so inside one that is a word longer
    inside = cut.where("k = size - 1 AND l = a").select("lang", F.col("left").alias("phrase")).union(
        cut.where("k = 1 AND r = a").select("lang", F.col("right").alias("phrase")))
    best = (cut.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
            .join(inside, ["lang", "phrase"], "left_anti").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
