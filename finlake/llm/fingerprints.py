"""Document fingerprints: the k smallest hashes of a text's word shingles.

Fingerprints of parts merge into that of the whole, and two of them estimate how
alike two texts are, how much of one the other holds, and how many shingles differ.
A fingerprint is binary: its hashes ascend, eight big-endian bytes each, so that the
same set of shingles always has the same bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from finlake.llm.near_texts import shingles
from finlake.llm.words import sliced_words

KEPT = 128  # hashes in a fingerprint; a likeness is off by 1 / sqrt(KEPT) / 2 at most, as a standard deviation


def _smallest(hashes: np.ndarray, kept: int) -> np.ndarray:
    if len(hashes) > 8 * kept:  # hashes are uniform: nearly all can be left out unsorted
        few = hashes[hashes < np.uint64(int(4 * kept / len(hashes) * 2**64))]
        found = np.unique(few)[:kept]
        if len(found) == kept:
            return found
    return np.unique(hashes)[:kept]


def sketches(column: pa.Array, kept: int = KEPT) -> list[bytes]:
    """The fingerprint of each whole text; null and wordless texts have an empty one."""
    made = []
    for _, _, words in sliced_words(column):
        hashes, first = shingles(words)
        made += [_smallest(hashes[a:b], kept).astype(">u8").tobytes() for a, b in zip(first, first[1:])]
    return made


def merge(*prints: bytes, kept: int = KEPT) -> bytes:
    """The fingerprint of the texts' shingles taken together."""
    return np.unique(np.concatenate([np.frombuffer(p, ">u8") for p in prints]))[:kept].astype(">u8").tobytes()


def distinct(found: bytes, kept: int = KEPT) -> float:
    """How many different shingles the text has: exact below ``kept``, else an estimate."""
    hashes = np.frombuffer(found, ">u8")
    return float(len(hashes)) if len(hashes) < kept else (kept - 1) / (float(hashes[-1]) / 2**64)


def resemblance(a: bytes, b: bytes, kept: int = KEPT) -> float:
    """Estimated Jaccard index of the two shingle sets; 1 for equal fingerprints, empty ones too."""
    if a == b:
        return 1.0
    both = np.concatenate([np.frombuffer(a, ">u8"), np.frombuffer(b, ">u8")]).astype(np.uint64)
    both.sort()
    again = both[1:] == both[:-1]
    fresh = np.concatenate([[True], ~again])
    places = np.cumsum(fresh)
    union = min(kept, int(places[-1]))
    return int((again & (places[1:] <= union)).sum()) / union


def containment(a: bytes, b: bytes, kept: int = KEPT) -> float:
    """Estimated share of a's shingles that b has too."""
    alike, union = resemblance(a, b, kept), distinct(merge(a, b, kept=kept), kept)
    return min(1.0, alike * union / distinct(a, kept)) if a else 1.0


def add_fingerprints(df: DataFrame, texts: dict[str, str], likeness: dict[str, tuple[str, str]] | None = None,
                     kept: int = KEPT) -> DataFrame:
    """Replace text columns by their fingerprints, and compare some of them.

    ``texts`` maps each text column to the name of its fingerprint; ``likeness`` maps
    a new column to the two fingerprints whose resemblance it gives. Shingles are five
    successive words of the whole text (fewer words make one shingle).
    """
    likeness = likeness or {}
    others = [c for c in df.columns if c not in {*texts, *texts.values(), *likeness}]
    schema = T.StructType([*[df.schema[c] for c in others], *[T.StructField(c, T.BinaryType()) for c in texts.values()],
                           *[T.StructField(c, T.DoubleType()) for c in likeness]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = {name: sketches(batch.column(text), kept) for text, name in texts.items()}
            alike = [[resemblance(a, b, kept) for a, b in zip(made[x], made[y])] for x, y in likeness.values()]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in others], *[pa.array(m, pa.binary()) for m in made.values()], *[pa.array(x, pa.float64()) for x in alike]],
                schema.names)

    return df.mapInArrow(run, schema)
