"""Byte-pair encoding and decoding of whole texts with a given vocabulary.

Merging only ever joins neighbouring bytes that stand side by side in some
vocabulary token. Where two bytes never do, a cut is certain: the sides can be
encoded apart and their ids joined. Texts are cut into short fragments before white
space, which no token holds after other text. Fragments repeat a lot, so a worker
encodes each once: it cuts all new fragments of a batch at every byte pair that is
in no token, and merges the pieces together in numpy.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

KEPT_FRAGMENTS = 500_000  # remembered per worker; then the memory starts afresh
KEPT_COUNTS = 1_000_000  # the same where only numbers of tokens are remembered
TEXT_AT_ONCE = 1 << 20  # characters whose new fragments are merged together
LONG_PIECE = 200  # bytes; longer pieces are merged with a heap, one by one

# How byte-level vocabularies split text before merging: contractions, runs of
# letters, digits or other marks with one space before them, and white space.
WORDS = regex.compile(r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                      r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
WHITE = "\t-\r \x85\xa0  -     　"
FRAGMENTS = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")


def byte_characters() -> dict[str, int]:
    """The character by which a vocabulary file writes each byte.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from 256 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


class Vocabulary:
    """A byte-level vocabulary, from the JSON text of its tokenizer file."""

    def __init__(self, definition: str):
        model, characters = json.loads(definition), byte_characters()
        vocab = model["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        tokens = [b""] * (1 + max([*vocab.values(), *self.special.values()]))
        for token, at in vocab.items():
            if token not in self.special:
                tokens[at] = bytes(characters[c] for c in token)
        self.joined = np.zeros(1 << 16, bool)  # byte pairs that some token holds
        self.joined[[t[i] << 8 | t[i + 1] for t in tokens for i in range(len(t) - 1)]] = True
        for token, at in self.special.items():
            tokens[at] = token.encode()
        self.sizes = np.array([len(t) for t in tokens])
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.byte_ids = np.zeros(256, np.int64)
        for c, b in characters.items():
            self.byte_ids[b] = vocab[c]
        pairs = [p.split(" ") if isinstance(p, str) else p for p in model["model"]["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs])
        order = np.argsort(keys)
        self.pairs, self.ranks = keys[order], order
        self.results = np.array([vocab[a + b] for a, b in pairs])
        self.never = len(pairs)
        self.specials = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.known: dict[str, bytes] = {}
        self.counts: dict[str, int] = {}

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """When each pair of ids is merged; ``never`` if it isn't."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, keys), self.never - 1)
        return np.where(self.pairs[at] == keys, self.ranks[at], self.never)

    def merge(self, data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge many pieces: their ids, one after another, and the piece of each id.

        Each round merges in every piece the pair that comes first, leftmost first.
        """
        ids, piece = self.byte_ids[data], np.repeat(np.arange(len(begins)), np.diff(begins, append=len(data)))
        ranks = np.full(len(ids), self.never)
        inner = np.flatnonzero(piece[1:] == piece[:-1])
        ranks[inner] = self.rank(ids[inner], ids[inner + 1])
        done = []
        while len(ids):
            best = np.minimum.reduceat(ranks * len(ids) + np.arange(len(ids)), begins)
            over = best >= self.never * len(ids)
            if over.any():
                ends = np.repeat(over, np.diff(begins, append=len(ids)))
                done.append((ids[ends], piece[ends]))
                best = (best // len(ids))[~over] * 0 + (best % len(ids))[~over]
                best -= np.cumsum(ends)[best]
                ids, piece, ranks = ids[~ends], piece[~ends], ranks[~ends]
            else:
                best %= len(ids)
            if not len(ids):
                break
            ids[best] = self.results[ranks[best]]
            stay = np.ones(len(ids), bool)
            stay[best + 1] = False
            best -= np.arange(len(best))  # each earlier piece has lost one id
            ids, piece, ranks = ids[stay], piece[stay], ranks[stay]
            begins = np.flatnonzero(np.concatenate([[True], piece[1:] != piece[:-1]]))
            for at in (best, best - 1):
                at = at[(at >= 0) & (at < len(ids) - 1)]
                within = piece[at] == piece[at + 1]
                ranks[at] = self.never
                at = at[within]
                ranks[at] = self.rank(ids[at], ids[at + 1])
            ranks[np.append(begins[1:], len(ids)) - 1] = self.never
        ids, piece = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(piece, kind="stable")
        return ids[order], piece[order]

    def merge_long(self, piece: bytes) -> list[int]:
        """Merge one long piece, such as base64, in time n log n."""
        ids, end = self.byte_ids[np.frombuffer(piece, np.uint8)].tolist(), len(piece)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        ranks = self.rank(np.array(ids[:-1]), np.array(ids[1:]))
        waiting = [(int(ranks[i]), i, ids[i], ids[i + 1]) for i in np.flatnonzero(ranks < self.never).tolist()]
        heapq.heapify(waiting)
        while waiting:
            rank, i, left, right = heapq.heappop(waiting)
            j = after[i]
            if ids[i] != left or j >= end or ids[j] != right:
                continue
            ids[i], ids[j], after[i] = int(self.results[rank]), -1, after[j]
            if after[i] < end:
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < end:
                    found = int(self.rank(np.int64(ids[k]), np.int64(ids[after[k]])))
                    if found < self.never:
                        heapq.heappush(waiting, (found, k, ids[k], ids[after[k]]))
        return [i for i in ids if i >= 0]

    def merge_fragments(self, fragments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all fragments, one after another, and where each fragment's begin (and the last one's end)."""
        words, owner = [], []
        for n, fragment in enumerate(fragments):
            if fragment[1:].isalpha() and (fragment[0] == " " or fragment[0].isalpha()):
                words.append(fragment)
                owner.append(n)
            else:
                found = WORDS.findall(fragment)
                words += found
                owner += [n] * len(found)
        encoded = [w.encode() for w in words]
        data, sizes = np.frombuffer(b"".join(encoded), np.uint8), np.array([len(w) for w in encoded])
        begin = np.zeros(len(data), bool)
        begin[np.cumsum(sizes) - sizes] = True
        begin[1:] |= ~self.joined[data[:-1].astype(np.int64) << 8 | data[1:]]
        begins, owner = np.flatnonzero(begin), np.repeat(owner, sizes)
        lengths = np.diff(begins, append=len(data))
        long = np.repeat(lengths > LONG_PIECE, lengths)
        short = np.flatnonzero(begin[~long])
        ids, piece = self.merge(data[~long], short) if len(short) else (np.zeros(0, np.int64),) * 2
        at = begins[lengths <= LONG_PIECE][piece]
        for b in np.flatnonzero(lengths > LONG_PIECE):
            more = self.merge_long(data[begins[b]:begins[b] + lengths[b]].tobytes())
            ids, at = np.append(ids, more), np.append(at, np.full(len(more), begins[b]))
        order = np.argsort(at, kind="stable")
        return ids[order], np.searchsorted(owner[at[order]], np.arange(len(fragments) + 1))

    def learn(self, fragments: list[str]) -> None:
        """Encode new fragments and remember their ids."""
        ids, cuts = self.merge_fragments(fragments)
        data, cuts = ids.astype("<u4").tobytes(), (cuts * 4).tolist()
        self.known.update(zip(fragments, map(data.__getitem__, map(slice, cuts, cuts[1:]))))

    def count(self, texts: list[str]) -> list[int]:
        """How many tokens each text has. Only the numbers of fragments are remembered, and no ids are joined."""
        parts, specials = [], []
        for text in texts:
            found = [m.span() for m in self.specials.finditer(text)]
            cuts = [0, *(x for span in found for x in span), len(text)]
            parts.append([f for a, b in zip(cuts[::2], cuts[1::2]) for f in FRAGMENTS.findall(text, a, b)] if found else FRAGMENTS.findall(text))
            specials.append(len(found))
        if len(self.counts) > KEPT_COUNTS:
            self.counts.clear()
        if new := list(set().union(*parts) - self.counts.keys()):
            self.counts.update(zip(new, np.diff(self.merge_fragments(new)[1]).tolist()))
        find = self.counts.__getitem__
        return [sum(map(find, own), more) for own, more in zip(parts, specials)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        parts, made = [], []
        for text in texts:
            cuts = [0, *(x for m in self.specials.finditer(text) for x in m.span()), len(text)]
            parts.append([(FRAGMENTS.findall(text, a, b), text[b:c]) for a, b, c in zip(cuts[::2], cuts[1::2], [*cuts[2::2], len(text)])])
        if len(self.known) > KEPT_FRAGMENTS:
            self.known.clear()
        if new := {f for own in parts for fragments, _ in own for f in fragments} - self.known.keys():
            self.learn(list(new))
        find = self.known.__getitem__
        for own in parts:
            made.append(b"".join(x for fragments, special in own for x in (
                b"".join(map(find, fragments)), self.special[special].to_bytes(4, "little") if special else b"")))
        return made

    def decode(self, coded: list[bytes]) -> list[str]:
        """The text of ids, special tokens included; bytes that aren't UTF-8 become U+FFFD."""
        texts = []
        for ids in (np.frombuffer(x, "<u4") for x in coded):
            sizes = self.sizes[ids]
            ends = np.cumsum(sizes)
            places = np.arange(ends[-1] if len(ids) else 0) + np.repeat(self.begins[ids] - ends + sizes, sizes)
            texts.append(self.bytes[places].tobytes().decode("utf-8", "replace"))
        return texts


class SharedVocabulary:
    """A tokenizer file, read where the job starts and sent to each executor once."""

    _loaded: dict[str, Vocabulary] = {}

    def __init__(self, spark: SparkSession, path: str):
        with open(path, encoding="utf-8") as file:
            self.definition = spark.sparkContext.broadcast(file.read())
        self.path = path

    def get(self) -> Vocabulary:
        """The vocabulary, built once per worker."""
        if self.path not in self._loaded:
            self._loaded[self.path] = Vocabulary(self.definition.value)
        return self._loaded[self.path]


def _batches(column: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges of about TEXT_AT_ONCE bytes; a longer row stands alone."""
    ends = np.cumsum([len(x or "") for x in column.to_pylist()])
    at = 0
    while at < len(ends):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + TEXT_AT_ONCE)))
        yield at, to
        at = to


def _map(df: DataFrame, source: str, target: str, kind: T.DataType, arrow: pa.DataType, vocabulary: SharedVocabulary, work: str) -> DataFrame:
    others = [c for c in df.columns if c not in (source, target)]
    schema = T.StructType([*[df.schema[c] for c in others], T.StructField(target, kind)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = getattr(vocabulary.get(), work)
        for batch in batches:
            for at, to in _batches(batch.column(source)):
                part = batch.slice(at, to - at)
                made = pa.array(apply(part.column(source).to_pylist()), arrow)
                yield pa.RecordBatch.from_arrays([*[part.column(c) for c in others], made], [*others, target])

    return df.mapInArrow(run, schema)


def encode(df: DataFrame, text: str, ids: str, vocabulary: SharedVocabulary) -> DataFrame:
    """Replace the column ``text`` by ``ids``: binary, four little-endian bytes per token.

    Null texts count as empty and give no ids. Strings of special tokens in a text
    give the special token. Other columns stay as they are; one named ``ids`` goes.
    """
    return _map(df.fillna("", [text]), text, ids, T.BinaryType(), pa.binary(), vocabulary, "encode")


def decode(df: DataFrame, ids: str, text: str, vocabulary: SharedVocabulary) -> DataFrame:
    """Replace the column ``ids``, as ``encode`` makes it, by its ``text``."""
    return _map(df, ids, text, T.StringType(), pa.string(), vocabulary, "decode")


def count(df: DataFrame, text: str, tokens: str, vocabulary: SharedVocabulary) -> DataFrame:
    """Replace the column ``text`` by ``tokens``, the number of ids that ``encode`` would give: long, 0 for null texts."""
    return _map(df.fillna("", [text]), text, tokens, T.LongType(), pa.int64(), vocabulary, "count")
