"""Packing: tokens equal those of the tokenizer itself, nothing is lost, and few sequences are used.  All texts are made up."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from segkit.llm import packing

SPACES = [" ", "  ", "\n", "\t ", "\r\n\n", " ", "   ", " ", "　 ", "\u0085", "\x1c ", "​ ", "  "]


def _text(r):
    words = ["the", "Été", "it's", "’s", "42", "語", "x" * 30, "!?", "don't", "<|endoftext|>", "é", "\x00", "a", "🙂", "ß1"]
    return "".join(r.choice(words) if r.random() < 0.6 else r.choice(SPACES) for _ in range(r.randint(0, 80)))


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_tokens_of_words_are_those_of_whole_texts(tokenizer):
    r = random.Random(1)
    texts = [_text(r) for _ in range(3000)] + [None, ""] + [s + w + s for s in SPACES for w in ("a", "é", "\n")]
    known = {}
    packing.token_ids(pa.array(texts[:900]), tokenizer, known)
    ids, first = packing.token_ids(pa.array(["skipped", *texts])[1:], tokenizer, known)
    assert len(first) == len(texts) + 1 and first[-1] == len(ids)
    for text, a, b in zip(texts, first, first[1:]):
        assert ids[a:b].tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [0], repr(text)


def test_documents_are_packed_whole(spark, tmp_path, tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "NUMBERED", 50)
    r = random.Random(2)
    rows = [(i, _text(r)) for i in range(300)] + [(400, None), (401, ""), (402, "a b " * 900), (402, "a b " * 900), (None, "x"), (403, "a" * 5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as length", "2 as share", "3 as nth")
    packed = packing.pack_documents(docs.repartition(4), str(tmp_path / "pieces"), capacity=64, keep_ids=True)
    found, pieces = packed.collect(), defaultdict(list)
    places = defaultdict(list)
    for p in found:
        assert p["ids_crc32"] == zlib.crc32(np.array(p["ids"], "<u4")) and len(p["ids"]) == p["length"] <= 64
        pieces[p["doc_id"]].append(p)
        places[p["sequence_id"]].append((p["offset"], p["length"]))
    want = defaultdict(list)
    for i, text in rows:
        want[i].append(tokenizer.encode(text or "", add_special_tokens=False).ids + [0])
    for i, expected in want.items():
        mine = sorted(pieces[i], key=lambda p: p["piece"])
        assert sum((p["ids"] for p in mine[::len(expected)]), []) == expected[0]
        assert len(mine) == len(expected) * -(-len(expected[0]) // 64) and all(p["length"] == 64 for p in mine if p["piece"])
        assert [p["start"] for p in mine[::len(expected)]] == np.cumsum([0] + [p["length"] for p in mine[::len(expected)]]).tolist()[:-1]
    for parts in places.values():
        ends = 0
        for offset, length in sorted(parts):
            assert offset == ends
            ends += length
        assert ends <= 64
    assert sorted(places) == list(range(len(places)))
    assert Counter(t for s in packing.sequences(packed).collect() for t in s["ids"]) == Counter(t for v in want.values() for e in v for t in e)
    assert packing.pack_documents(docs.limit(0), str(tmp_path / "none")).count() == 0


def _fewest(sizes, capacity):
    """Fewest bins, by trying every packing."""
    @cache
    def bins(left):
        if not left:
            return 0
        first, rest, best = left[-1], left[:-1], len(left)
        for chosen in range(1 << len(rest)):
            part = [s for i, s in enumerate(rest) if chosen >> i & 1]
            if first + sum(part) <= capacity:
                best = min(best, 1 + bins(tuple(s for i, s in enumerate(rest) if not chosen >> i & 1)))
        return best
    return bins(tuple(sorted(sizes)))


def _check(solution, counts, capacity):
    packed = Counter()
    for filling, times in solution:
        assert times > 0 and sum(s * n for s, n in filling) <= capacity
        for s, n in filling:
            packed[s] += n * times
    assert packed == Counter(counts)
    return sum(times for _, times in solution)


def test_small_packings_are_the_best_possible():
    r = random.Random(4)
    for _ in range(60):
        sizes = [r.randint(2, 15) for _ in range(r.randint(1, 9))]
        counts = Counter(sizes)
        got = _check(packing.complete_bins(counts, 20), counts, 20)
        assert got == _fewest(sizes, 20)
    counts = {6: 1, 4: 2, 3: 3}  # best-fit starts with 6 + 4 and needs a third sequence
    assert [_check(solve(counts, 12), counts, 12) for solve in (packing.best_fit, packing.complete_bins)] == [3, 2]


def test_many_pieces_take_few_fillings():
    r = random.Random(6)
    counts = {s: r.randint(1, 10 ** 9) for s in range(1, 400)}
    solution = packing.complete_bins(counts, 512)
    total = sum(s * n for s, n in counts.items())
    assert _check(solution, counts, 512) <= 1.001 * max(total / 512, sum(n for s, n in counts.items() if s > 256)) + 1
    assert len(solution) < 5000
