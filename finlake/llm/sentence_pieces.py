"""Encoding and decoding of whole texts with a SentencePiece model of merge type.

Encoding starts from single characters. An agenda holds every pair of neighbouring
symbols that together make a piece; the pair whose piece has the highest score is
merged first, the leftmost among equals, and its new neighbours join the agenda.
Characters that end in no piece become one piece per byte.

No piece holds a space after other text, so words with the white space before them are
encoded apart. A worker remembers them, and runs the agendas of all new words of a
batch in step, one row of a matrix each.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from finlake.llm.words import row_slices, text_bytes

SPACE = "▁"  # how pieces write a space
KEPT_WORDS = 500_000  # remembered per worker; then the memory starts afresh
LONG_WORD = 128  # characters; longer words have an agenda of their own
NEVER = np.int64(1) << 62


class Pieces:
    """The pieces of a model, from the bytes of its file."""

    def __init__(self, definition: bytes):
        self.library = SentencePieceProcessor(model_proto=definition)
        numbers = range(self.library.get_piece_size())
        names = [self.library.id_to_piece(i) for i in numbers]
        plain = [i for i in numbers if not (self.library.is_byte(i) or self.library.is_control(i) or self.library.is_unknown(i))]
        self.end = self.library.eos_id()
        self.bytes = np.array([self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        if any(SPACE in names[i].lstrip(SPACE) for i in plain) or not all(map(self.library.is_byte, self.bytes.tolist())):
            raise ValueError("the model must have a piece for every byte, and none with a space after other text")

        spelled = [b""] * len(names)
        for b, i in enumerate(self.bytes):
            spelled[i] = bytes([b])
        for i in plain:
            spelled[i] = names[i].replace(SPACE, " ").encode()
        spelled[self.library.unk_id()] = " ⁇ ".encode()
        self.sizes = np.array([len(x) for x in spelled])
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.spelled = np.frombuffer(b"".join(spelled), np.uint8)

        # a character without a piece of its own is a symbol too: its code point after the pieces
        self.symbols = len(names) + np.arange(0x110000)
        symbol = {names[i]: i for i in plain}
        for name, i in symbol.items():
            if len(name) == 1:
                self.symbols[ord(name)] = i
        self.symbols[ord(" ")] = self.symbols[ord(SPACE)]
        find = lambda part: symbol.get(part, int(self.symbols[ord(part)]) if len(part) == 1 else None)
        pairs = {}
        for name, i in symbol.items():
            for k in range(1, len(name)):
                left, right = find(name[:k]), find(name[k:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = i
        keys, made = np.array([*pairs, NEVER]), np.array([*pairs.values(), 0])
        order = np.argsort(keys)
        self.pairs, self.made = keys[order], made[order]
        # pieces from the highest score down; equal scores share a rank
        _, ranks = np.unique([-self.library.get_score(int(i)) for i in self.made], return_inverse=True)
        self.ranks = ranks.astype(np.int64)
        self.known: dict[str, bytes] = {}

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each pair of symbols: the rank of its piece, NEVER if there is none, and the piece."""
        keys = left << 32 | right
        at = np.searchsorted(self.pairs, keys)
        return np.where(self.pairs[at] == keys, self.ranks[at], NEVER), self.made[at]

    def merge_all(self, symbols: np.ndarray) -> np.ndarray:
        """Merge rows of symbols, padded with -1; merged symbols leave a -1.

        Every step takes the best pair of each row's agenda.
        """
        rows, width = symbols.shape
        done, own = np.empty_like(symbols), np.arange(rows)
        agenda, pieces = np.full((rows, width), NEVER), np.zeros((rows, width), np.int64)
        agenda[:, :-1], pieces[:, :-1] = self.look_up(symbols[:, :-1], symbols[:, 1:])
        agenda[:, :-1][symbols[:, 1:] < 0] = NEVER
        after = np.tile(np.arange(1, width + 2), (rows, 1))  # of each symbol; place ``width`` stands for none
        before = np.tile(np.arange(-1, width), (rows, 1))
        while len(own):
            best = agenda.argmin(1)
            row = np.arange(len(own))
            live = agenda[row, best] < NEVER
            if not live.all():
                done[own[~live]] = symbols[~live]
                own, symbols, agenda, pieces, after, before, best = (
                    x[live] for x in (own, symbols, agenda, pieces, after, before, best))
                row = np.arange(len(own))
            right = after[row, best]
            symbols[row, best] = pieces[row, best]
            symbols[row, right] = -1
            agenda[row, right] = NEVER
            after[row, best] = follows = after[row, right]
            before[row, follows] = best
            for left, right in ((best, follows), (before[row, best], best)):
                inside = np.flatnonzero((left >= 0) & (right < width))
                at = inside, left[inside]
                agenda[row[left >= 0], left[left >= 0]] = NEVER
                agenda[at], pieces[at] = self.look_up(symbols[at], symbols[inside, right[inside]])
                agenda[inside[symbols[inside, right[inside]] < 0], left[inside][symbols[inside, right[inside]] < 0]] = NEVER
        return done

    def merge_one(self, symbols: np.ndarray) -> np.ndarray:
        """Merge one long word with a heap as its agenda, in time n log n."""
        ids, end = symbols.tolist(), len(symbols)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        ranks, pieces = self.look_up(symbols[:-1], symbols[1:])
        agenda = [(int(ranks[i]), i, int(pieces[i]), ids[i], ids[i + 1]) for i in np.flatnonzero(ranks < NEVER).tolist()]
        heapq.heapify(agenda)
        while agenda:
            _, i, piece, left, right = heapq.heappop(agenda)
            j = after[i]
            if ids[i] != left or j >= end or ids[j] != right:
                continue  # one of the two has been merged since
            ids[i], ids[j], after[i] = piece, -1, after[j]
            if after[i] < end:
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < end:
                    rank, made = self.look_up(np.int64(ids[k]), np.int64(ids[after[k]]))
                    if rank < NEVER:
                        heapq.heappush(agenda, (int(rank), k, int(made), ids[k], ids[after[k]]))
        return np.array(ids)

    def spread(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of symbols, one per byte where a character has no piece, and how many each gives."""
        strange = np.flatnonzero(symbols >= len(self.sizes))
        counts = np.ones(len(symbols), np.int64)
        encoded = [chr(c).encode() for c in (symbols[strange] - len(self.sizes)).tolist()]
        counts[strange] = [len(x) for x in encoded]
        ids = np.repeat(symbols, counts)
        ids[ids >= len(self.sizes)] = self.bytes[np.frombuffer(b"".join(encoded), np.uint8)]
        return ids, counts

    def learn(self, words: list[str]) -> None:
        """Encode new words and remember their ids."""
        sizes = np.array([len(w) for w in words])
        symbols = self.symbols[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        begins, width = np.cumsum(sizes) - sizes, 4
        for n in np.flatnonzero(sizes > LONG_WORD):
            self.keep([words[n]], self.merge_one(symbols[begins[n]:begins[n] + sizes[n]])[None])
        while width < LONG_WORD:
            width *= 2
            mine = np.flatnonzero((sizes <= width) & (sizes > (width // 2 if width > 8 else 0)))
            if len(mine):
                place = np.arange(width + 1)
                inside = place < sizes[mine, None]
                rows = np.where(inside, symbols[np.where(inside, begins[mine, None] + place, 0)], -1)
                self.keep([words[n] for n in mine.tolist()], self.merge_all(rows))

    def keep(self, words: list[str], merged: np.ndarray) -> None:
        row, at = np.nonzero(merged >= 0)
        ids, counts = self.spread(merged[row, at])
        ends = (4 * np.cumsum(np.bincount(row, counts, len(words)).astype(np.int64))).tolist()
        data = ids.astype("<i4").tobytes()
        self.known.update(zip(words, map(data.__getitem__, map(slice, [0, *ends], ends))))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers, with the end id."""
        end, parts = int(self.end).to_bytes(4, "little"), [WORDS.findall(f" {text}") if text else [] for text in texts]
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        if new := {w for words in parts for w in words} - self.known.keys():
            self.learn(list(new))
        find = self.known.__getitem__
        return [b"".join(map(find, words)) + end for words in parts]

    def decode(self, ids: np.ndarray) -> str:
        """The text of one row's ids; end and start ids say nothing, bytes that aren't UTF-8 become U+FFFD."""
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        places = np.arange(ends[-1] if len(ids) else 0) + np.repeat(self.begins[ids] - ends + sizes, sizes)
        return self.spelled[places].tobytes().decode("utf-8", "replace").removeprefix(" ")


WORDS = re.compile(f"[ {SPACE}]*[^ {SPACE}]+|[ {SPACE}]+")


class SharedPieces:
    """A model file, read where the job starts and sent to each executor once."""

    _loaded: dict[str, Pieces] = {}

    def __init__(self, spark: SparkSession, path: str):
        with open(path, "rb") as file:
            self.definition = spark.sparkContext.broadcast(file.read())
        self.path = path

    def get(self) -> Pieces:
        """The pieces, set up once per worker."""
        if self.path not in self._loaded:
            self._loaded[self.path] = Pieces(self.definition.value)
        return self._loaded[self.path]


def _map(df: DataFrame, source: str, target: str, kind: T.DataType, work) -> DataFrame:
    """Replace a column slice by slice; ``work`` turns an Arrow array into another."""
    others = [c for c in df.columns if c not in (source, target)]
    schema = T.StructType([*[df.schema[c] for c in others], T.StructField(target, kind)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(source)
            sizes = text_bytes(column)[1] if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else 4 * column.offsets.to_numpy().astype(np.int64)
            for at, to in row_slices(sizes):
                part = batch.slice(at, to - at)
                yield pa.RecordBatch.from_arrays([*[part.column(c) for c in others], work(part.column(source))], [*others, target])

    return df.mapInArrow(run, schema)


def encode(df: DataFrame, text: str, ids: str, pieces: SharedPieces) -> DataFrame:
    """Replace the column ``text`` by ``ids``, an array of the text's piece ids with the end id last.

    Null and empty texts have the end id only. Strings that look like control pieces
    are ordinary text. Other columns stay as they are; one named ``ids`` goes.
    """
    def work(texts: pa.Array) -> pa.Array:
        made = pieces.get().encode(texts.to_pylist())
        ends = np.cumsum([0, *map(len, made)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.frombuffer(b"".join(made), "<i4")))

    return _map(df, text, ids, T.ArrayType(T.IntegerType()), work)


def decode(df: DataFrame, ids: str, text: str, pieces: SharedPieces) -> DataFrame:
    """Replace the column ``ids``, as ``encode`` makes it, by its ``text``; null ids give an empty text."""
    def work(rows: pa.Array) -> pa.Array:
        own, values, ends = pieces.get(), rows.flatten().to_numpy(), np.cumsum(rows.value_lengths().fill_null(0).to_numpy()).tolist()
        return pa.array([own.decode(values[a:b]) for a, b in zip([0, *ends], ends)], pa.string())

    return _map(df, ids, text, T.StringType(), work)


def disagreements(df: DataFrame, text: str, pieces: SharedPieces) -> DataFrame:
    """Rows that the sentencepiece library encodes differently, with its ids as ``expected``: none for a supported model.

    Encodes every text twice; meant for trying a new model file on a table.
    """
    def work(texts: pa.Array) -> pa.Array:
        library = pieces.get().library
        return pa.array([library.encode(t or "", add_eos=True) for t in texts.to_pylist()], pa.list_(pa.int32()))

    both = encode(df.withColumn("_text", F.col(text)), "_text", "ids", pieces).withColumn("_text", F.col(text))
    return _map(both, "_text", "expected", T.ArrayType(T.IntegerType()), work).where("ids <> expected")
