"""Phrase collocations, periodic runs and piece encoding against plain Python and the library.

All texts here are made up for the tests.
"""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from finlake.llm import periodic_runs, phrases, sentence_pieces

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def invented_rows():
    """Few different words, so that phrases recur; odd marks, nulls, copies and one text that is a single long loop."""
    rng = random.Random(4)
    words = ["The", "cat", "sat", "on", "a", "mat", "É", "x-y", "|", "über"]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "! "]) for _ in range(n))
    rows = [(i, text(rng.randrange(60)), rng.choice(["en", "de", None]), "r", 1) for i in range(150)]
    return rows + rows[:5] + [(900, None, "en", "r", 1), (901, "", None, None, 1), (902, ".,\n", "en", "r", 1), (903, "on a " * 700, "en", "r", 1)]


@pytest.fixture(scope="module")
def docs(spark):  # with columns whose names the operators use themselves
    return spark.createDataFrame(invented_rows(), "doc_id long, text string, lang string, runs string, n int").repartition(3)


def expected_collocations(rows, least, top):
    counts, made = defaultdict(Counter), []
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(words[k:k + size]) for k in range(len(words) - size + 1))
    for lang, own in counts.items():
        n = sum(count for phrase, count in own.items() if len(phrase) == 1)
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1)
                  if j - i < len(p) and a >= own[p[i:j]]}
        scored = []
        for phrase, a in frequent.items():
            if phrase not in inside:
                score, _, l, r = min((1000 * a * n // (own[phrase[:k]] * own[phrase[k:]]), k, own[phrase[:k]], own[phrase[k:]])
                                     for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), l, r))
        made += [(lang, rank, p.decode(), -a, l, r, n, -score) for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(made)


@pytest.mark.parametrize("shard_words, sent_pairs", [(2_000_000, 500_000), (150, 0)])
def test_collocations_equal_plain_counting(spark, docs, monkeypatch, shard_words, sent_pairs):
    monkeypatch.setattr(phrases, "SHARD_WORDS", shard_words)
    monkeypatch.setattr(phrases, "SENT_PAIRS", sent_pairs)
    expected = expected_collocations(invented_rows(), 5, 40)
    assert len(expected) > 80 and max(len(row[2].split()) for row in expected) == 5
    assert sorted(map(tuple, phrases.collocations(docs, least=5, top=40).collect())) == expected
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_collocation_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    counted = spark.createDataFrame([("en", ["a"], 3 * 10 ** 12, 10 ** 13), ("en", ["b"], 4 * 10 ** 12, 10 ** 13),
                                     ("en", ["a", "b"], 2 * 10 ** 12 + 1, 10 ** 13)], "lang string, words array<string>, a long, n long")
    monkeypatch.setattr(phrases, "count_phrases", lambda *_: counted)
    assert [r.score for r in phrases.collocations(counted).collect()] == [1000 * (2 * 10 ** 12 + 1) * 10 ** 13 // (12 * 10 ** 24)]


def test_suffixes_are_ordered_whole():
    rng = random.Random(1)
    for size in (1, 2, 50, 400):
        text = [rng.randrange(3, 5) for _ in range(size)] + [2, 3, 3, 3, 1, 0]
        ranks = phrases.suffix_ranks(np.array(text))
        assert np.argsort(ranks).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_a_shard_lists_one_phrase_for_each_word_at_most():
    rng = random.Random(3)
    text = "".join(rng.choices("abcd", k=3000))
    ends = np.array([rng.random() < 0.1 for _ in text[1:]] + [True])
    at = np.arange(len(text))
    part = (np.frombuffer(text.encode(), np.uint8).astype(np.uint64), ends, np.frombuffer(text.encode(), np.uint8), at, at + 1, at * 0, ["en"])
    keys, counts, _, _, later = phrases._build([part])
    numbers = {"a": 2, "b": 5, "c": 6, "d": 0}  # d is too rare to be part of a phrase
    words, sizes = phrases.ShardIndex(later, counts).longest(np.array([numbers[chr(k)] for k in keys]))
    expected = Counter()
    for i in at:
        piece = text[i:i + 1 + int(np.argmax(ends[i:]))][:5].split("d")[0]
        if len(piece) > 1:
            expected[tuple(numbers[c] for c in piece.ljust(5, "d"))] += 1
    found = Counter()
    for phrase, size in zip(zip(*(w.tolist() for w in words)), sizes.tolist()):
        found[phrase] += size
    assert found == expected and len(sizes) <= len(text)


def test_phrases_travel_in_less_than_half_their_size():
    rng = np.random.default_rng(2)
    words = list(2 * np.minimum(rng.zipf(1.3, (5, 200_000)), 300_000))
    words = [w[np.lexsort(words[::-1])] for w in words]
    words[0] |= words[0] < 5  # two very common words
    words[1] |= words[1] < 5
    counts = rng.integers(1, 50, 200_000)
    packed = list(phrases.pack_phrases(words, counts))
    assert sum(len(data) for _, _, data in packed) < 200_000 * 24 / 2
    tables = [phrases.unpack_phrases(data, size) for _, size, data in packed]
    assert Counter(zip(*np.hstack(tables).tolist())) == Counter(zip(*np.stack([*words, counts]).tolist()))
    homes = defaultdict(set)
    for (part, _, _), table in zip(packed, tables):
        for first, second in set(zip(*table[:2].tolist())):
            homes[first, second].add(part)
    assert all((len(parts) > 1) <= (first & second & 1) for (first, second), parts in homes.items()) and len(homes[5, 5] | homes[3, 3]) > 1


def expected_runs(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at < len(words) - period:
            start = at
            while at < len(words) - period and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            if length >= max(12, 2 * period):
                found.setdefault((start, length), period)
            at += 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_brute_force(spark):
    rng = random.Random(7)
    texts = [None, "", " \n", "a", "a " * 11, "a " * 12, " a\tb" * 6, "x " * 3000, "a b " * 9 + "a " * 20 + "b a " * 9]
    for n in range(120):  # loops of all sizes between other words, some broken once
        words = rng.choices("abcdefgh" if n % 2 else "ab", k=rng.randrange(1, 40))
        loop = rng.choices("abcdefgh", k=rng.randrange(1, 90))
        words += (loop * 9)[:rng.randrange(len(loop), 9 * len(loop))] + rng.choices("ab", k=9)
        if n % 3 == 0:
            words[rng.randrange(len(words))] = "é"
        texts.append("  ".join(words))
    rows = [(i // 2 if i % 7 else None, text, "r") for i, text in enumerate(texts)] + [(1, texts[-1], "r")] * 3  # ids repeat
    made = periodic_runs.collapse_runs(spark.createDataFrame(rows, "doc_id int, text string, runs string"))
    assert made.columns == ["doc_id", "text", "n_words", "runs"]
    expected = Counter()
    for i, text, _ in rows:
        words = WORD.findall(text or "")
        runs = expected_runs(words)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        expected[i, len(words), tuple(runs), tuple(w for k, w in enumerate(words) if k not in gone)] += 1
    got = made.collect()
    assert Counter((r.doc_id, r.n_words, tuple(map(tuple, r.runs)), tuple(WORD.findall(r.text or ""))) for r in got) == expected
    assert {r.text for r in got if not r.runs} == {t for t in texts if not expected_runs(WORD.findall(t or ""))}
    assert periodic_runs.collapse_runs(made.limit(0)).count() == 0


@pytest.fixture(scope="module")
def pieces(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return sentence_pieces.SharedPieces(spark, os.path.join(folder, "piece_bpe_32k.model"))


def test_pieces_match_the_library_and_come_back(spark, docs, pieces):
    rng = random.Random(5)
    odd = [" a", "  a b ", "▁x", "a\tb\n\n", " ", "日本語\U0001F600", "\x00a", "</s> <s> <0x0A> <unk>", "ﬁ ½ é é", "\r\n",
           "ab" * 3000 + " " * 700 + "q", "=" * 129 + "the" * 50]
    odd += ["".join(rng.choice("ab eé▁\n日the ") for _ in range(rng.randrange(400))) for _ in range(100)]
    texts = docs.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(odd, 5000)), "doc_id long, text string"))
    library = pieces.get().library
    coded = sentence_pieces.encode(texts, "text", "ids", pieces)
    back = {r.doc_id: (r.ids, r.text) for r in sentence_pieces.decode(coded.selectExpr("*", "ids AS coded"), "coded", "text", pieces).collect()}
    for r in texts.collect():
        ids = library.encode(r.text or "", add_eos=True)
        assert back[r.doc_id] == (ids, library.decode(ids))
    assert sentence_pieces.disagreements(texts, "text", pieces).count() == 0
    assert sentence_pieces.encode(texts.limit(0), "text", "ids", pieces).count() == 0
