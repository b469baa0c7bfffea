"""Runs of repeated words against a search of every start and period."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import numpy as np

from logtide.llm.periodic_runs import collapse_runs, find_runs, run_digest, word_numbers


def _all_runs(words, min_words=24, min_repeats=3):
    found = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(min_words, min_repeats * period):
                found.setdefault((start, end + period - start), period)  # the smallest period comes first
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def _periodic_text(rng):
    words = []
    for _ in range(rng.randint(1, 5)):
        words += rng.choices("abc", k=rng.randint(0, 12))
        words += rng.choices("abcde", k=rng.randint(1, 14)) * rng.randint(1, 9)
        words = words[:len(words) - rng.randint(0, 5)]
    return words


def test_runs_match_a_search_of_every_period():
    rng = random.Random(12)
    texts = [_periodic_text(rng) for _ in range(400)] + [["a"] * n for n in (0, 1, 23, 24, 25, 100)]
    for words in texts:
        names = word_numbers([[w.encode() for w in words]])
        assert list(map(tuple, find_runs(names).tolist())) == _all_runs(words), words
        assert list(map(tuple, find_runs(names, 5, 4).tolist())) == _all_runs(words, 5, 4), words


def test_texts_of_one_block_do_not_mix():
    one = [b"x", b"y"] * 20
    both = find_runs(word_numbers([one, one, [], one]))
    assert both.tolist() == [[0, 40, 2], [41, 40, 2], [83, 40, 2]]
    assert not len(find_runs(np.empty(0, np.int64)))


def _digest(words):
    runs = _all_runs(words)
    best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None)
    dropped = {k for s, n, p in runs for k in range(s + p, s + n)}
    text = " ".join(w for k, w in enumerate(words) if k not in dropped)
    lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
    return (len(runs), *(best or (None,) * 3), 1000 * best[1] // best[2] if best else None,
            hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(text.encode()).hexdigest())


def test_digest_of_odd_rows(spark):
    rng = random.Random(3)
    texts = [None, "", " \t\n", "é " * 30, "a\x0bb\x0cc " * 10, "a b " * 30] + [
        rng.choice(" \n\t").join(_periodic_text(rng)) for _ in range(60)]
    texts += texts[-3:] + ["long " + "w x y z " * 30_000]
    rows = [(k if k else None, text, k) for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = {r.doc_id: tuple(r)[1:8] for r in run_digest(docs).collect()}
    for doc_id, text, _ in rows[:-1]:
        assert got[doc_id] == _digest([w.decode() for w in (text or "").encode().split()]), text
    assert got[len(texts) - 1][:5] == (1, 1, 120_000, 4, 30_000_000)
    collapsed = {r.doc_id: r.text for r in collapse_runs(docs).collect()}
    assert collapsed[len(texts) - 1] == "long w x y z" and collapsed[3] == "é"
    assert run_digest(docs.limit(0)).count() == 0
