"""Language identification of whole texts by averaged subword embeddings.

A text is the average of the embeddings of its hashed subwords (three and four
successive bytes, letter case and marks folded); a linear softmax over the average
gives the languages' probabilities. Both are trained together by stochastic gradient
descent in numpy, on a bounded sample of labelled texts. Part of the sample is held
back to scale the probabilities and to set the score below which a text is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finlake.llm.words import row_slices, text_bytes

BUCKETS = 1 << 14
WIDTH = 16
UNDETERMINED = "und"

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[:128] = [ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(128)]


@dataclass
class Model:
    """Languages, their weight for each subword bucket and overall, and the lowest score accepted."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    floor: float


def subwords(data: np.ndarray) -> list[np.ndarray]:
    """Buckets of the subwords that begin at each byte, for both lengths."""
    folded = _FOLD[data]
    three = folded[:-2] | folded[1:-1] << 8 | folded[2:] << 16
    four = three[:-1] | folded[3:] << 24
    return [(x * np.uint32(0x9E3779B1) ^ np.uint32(salt)) >> np.uint32(18) for salt, x in ((0, three), (0x5BD1E995, four))]


def _totals(buckets: list[np.ndarray], offsets: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row, the sum of its subwords' weights and the number of subwords."""
    total, count = np.zeros((len(offsets) - 1, weights.shape[1])), np.zeros(len(offsets) - 1)
    for found, size in zip(buckets, (3, 4)):
        begin = np.minimum(offsets[:-1], len(found))
        end = np.clip(offsets[1:] - size + 1, begin, len(found))
        for k in range(weights.shape[1]):
            upto = np.concatenate([[0.0], np.cumsum(weights[:, k][found], dtype=np.float64)])
            total[:, k] += upto[end] - upto[begin]
        count += end - begin
    return total, count


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, text) to (lang, buckets, share of each bucket), the last two as bytes."""
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        found, shares = [], []
        for a, b in zip(offsets, offsets[1:]):
            counts = sum(np.bincount(x, minlength=BUCKETS) for x in subwords(data[a:b])) if b - a > 3 else np.zeros(BUCKETS)
            used = np.flatnonzero(counts)
            found.append(used.astype("<u2").tobytes())
            shares.append((counts[used] / max(1, counts.sum())).astype("<f4").tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(found, pa.binary()), pa.array(shares, pa.binary())],
                                         ["lang", "buckets", "shares"])


def _softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def fit(rows: list, passes: int = 8, rate: float = 150.0, batch: int = 32, error: float = 0.01, seed: int = 1) -> Model:
    """Train on (lang, buckets, shares) rows; every fifth is held back for calibration."""
    languages = sorted({r["lang"] for r in rows})
    if not languages:
        return Model([], np.zeros((BUCKETS, 0)), np.zeros(0), 1.0)
    rng = np.random.Generator(np.random.PCG64(seed))
    label = np.array([languages.index(r["lang"]) for r in rows])
    order = rng.permutation(len(rows))
    held, used = order[::5], np.setdiff1d(order, order[::5])
    embedding = rng.normal(0, 0.1, (BUCKETS, WIDTH)).astype(np.float32)
    output, bias = np.zeros((WIDTH, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    output += rng.normal(0, 0.1, output.shape)

    def dense(chosen: np.ndarray) -> np.ndarray:
        x = np.zeros((len(chosen), BUCKETS), np.float32)
        for n, at in enumerate(chosen):
            x[n, np.frombuffer(rows[at]["buckets"], "<u2")] = np.frombuffer(rows[at]["shares"], "<f4")
        return x

    for step in range(passes):
        used = rng.permutation(used)
        pace = rate * (1 - step / passes)
        for at in range(0, len(used), batch):
            chosen = used[at:at + batch]
            x = dense(chosen)
            mean = x @ embedding
            wrong = _softmax(mean @ output + bias)
            wrong[np.arange(len(chosen)), label[chosen]] -= 1
            wrong /= len(chosen)
            embedding -= pace * (x.T @ (wrong @ output.T))
            output -= pace / 20 * (mean.T @ wrong)
            bias -= pace / 200 * wrong.sum(axis=0)
    weights = embedding @ output
    logits = np.concatenate([dense(held[a:a + 256]) @ weights + bias for a in range(0, len(held), 256)])
    truth = label[held]
    scale = min(np.geomspace(0.1, 3, 40), key=lambda s: -np.log(_softmax(s * logits)[np.arange(len(held)), truth] + 1e-12).mean())
    scores = _softmax(scale * logits)
    best, right = scores.max(axis=1), scores.argmax(axis=1) == truth
    ranked = np.argsort(-best)
    safe = np.flatnonzero(np.cumsum(~right[ranked]) <= error * np.arange(1, len(held) + 1))
    # accept as far down as errors stay rare, and never where the other languages together are likelier
    floor = 0.5 if len(safe) and safe[-1] == len(held) - 1 else float(best[ranked[safe[-1]]]) if len(safe) else 1.0
    return Model(languages, weights * scale, bias * scale, max(0.5, floor))


def train(labelled: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang", sample: int = 3000) -> Model:
    """Train on at most ``sample`` rows with a language and a text, drawn by a hash of ``id``.

    Each sampled text counts whole, as the shares of its subwords; only these come
    to the driver.
    """
    usable = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(id).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    drawn = usable.select("id").distinct().orderBy(F.xxhash64("id"), "id").limit(sample)
    rows = (usable.join(F.broadcast(drawn), "id").select("lang", "text")
            .mapInArrow(_features, "lang string, buckets binary, shares binary").collect())
    return fit(sorted(rows, key=lambda r: (r["lang"], r["buckets"], r["shares"])))


def predict(rows: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, its probability ``score`` and ``accepted``.

    Texts that are null or hold no letter are ``und`` with score 0, and rejected.
    ``accepted`` is false too where the score is below the model's calibrated floor.
    Input columns of these names are replaced.
    """
    columns = [c for c in rows.columns if c not in ("lang_pred", "score", "accepted")]
    shared = rows.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([*[rows.schema[c] for c in columns], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            data, offsets = text_bytes(batch.column(text))
            for at, to in row_slices(offsets):
                span = offsets[at:to + 1] - offsets[at]
                part = data[offsets[at]:offsets[to]]
                total, count = _totals(subwords(part), span, own.weights) if len(part) > 3 else (np.zeros((to - at, len(own.languages))), np.zeros(to - at))
                if own.languages:
                    scores = _softmax(total / np.maximum(count, 1)[:, None] + own.bias)
                    found, score = [own.languages[k] for k in scores.argmax(axis=1)], scores.max(axis=1)
                else:
                    found, score = [UNDETERMINED] * (to - at), np.zeros(to - at)
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(c).slice(at, to - at) for c in columns], pa.array(found, pa.string()), pa.array(score, pa.float64())],
                    [*columns, "lang_pred", "score"])

    lettered = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return (rows.select(*columns).mapInArrow(run, schema)
            .withColumn("score", F.when(lettered, F.col("score")).otherwise(0.0))
            .withColumn("lang_pred", F.when(lettered, F.col("lang_pred")).otherwise(UNDETERMINED))
            .withColumn("accepted", F.col("score") >= model.floor))
