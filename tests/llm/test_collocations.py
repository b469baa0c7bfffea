"""Collocations against a count of every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logtide.llm import collocations as c


def _lower(text):
    return "".join(x.lower() if "A" <= x <= "Z" else x for x in text)


def _expected(rows, min_count, max_words, top):
    counts, total = Counter(), Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", _lower(text or "")):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for n in range(1, max_words + 1):
                counts.update((lang or "und", *words[k:k + n]) for k in range(len(words) - n + 1))
    phrases = {p: a for p, a in counts.items() if len(p) > 2 and a >= min_count}
    absorbed = {(p[0], *p[i:j]) for p, a in phrases.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
                if j - i < len(p) - 1 and a >= counts[(p[0], *p[i:j])]}
    found = {}
    for p, a in phrases.items():
        if p not in absorbed:
            lang, n = p[0], total[p[0]]
            cuts = [(counts[p[:k]], counts[(lang, *p[k:])]) for k in range(2, len(p))]
            score, _, left, right = min((1000 * a * n // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
            found.setdefault(lang, []).append((-score, -a, " ".join(p[1:]).encode(), left, right, n))
    return sorted((lang, rank, p.decode(), -a, left, right, n, -score) for lang, rows in found.items()
                  for rank, (score, a, p, left, right, n) in enumerate(sorted(rows)[:top], 1))


def _corpus():
    rng = random.Random(13)
    rows = [(None, "en"), ("", "en"), (" .\n", None), ("ab " * 400, "en"), ("ab cd ef gh ij kl. " * 40, "en"),
            ("a\x01 b\x00 a\x01 b\x00", "en"), ("é x Éa é x", None)]
    for _ in range(150):
        words = rng.choices(["The", "the", "of", "new", "york", "état", "x1", "ab", "\x01", "-"], [9, 9, 6, 2, 2, 2, 1, 1, 1, 1],
                            k=rng.randint(1, 120))
        rows.append(("".join(w + rng.choice([" ", " ", " ", "  ", "\t", ", ", "\n", ".", "\x0b"]) for w in words),
                     rng.choice(["en", "en", "en", "de", None])))
    return rows + rows[-20:]


@pytest.mark.parametrize("part_rows, top", [(10, 40), (1 << 18, 2000)])
def test_phrases_match_a_count_of_all(spark, part_rows, top):
    rows = _corpus()
    docs = spark.createDataFrame(rows, "text string, lang string").withColumn("n", F.lit("x")).repartition(5)
    got = sorted(map(tuple, c.collocations(docs, 6, 5, top, part_rows).collect()))
    assert got == _expected(rows, 6, 5, top)
    assert max(r[1] for r in got) <= top


def test_longer_phrases_are_sought_only_between_frequent_ones():
    vocabulary = pa.table({"lang": ["en", "en"], "word": pa.array([b"a", b"b"])})
    words, places = pa.array([b"a", b"b", b"."]), np.array([0, 1, 0, 1, 2, 0])
    a_b, b_a = 1, 2
    for shorter, expected in (([], [a_b, b_a, a_b, -1, -1]), ([[a_b]], [-1] * 4), ([[a_b, b_a]], [0, 3, -1, -1])):
        got = c._numbers("en", words, places, vocabulary, [np.array(numbers) for numbers in shorter])
        assert got.tolist() == expected


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right, n = 10**12 + 39, 3 * 10**12 + 7, 2 * 10**12 + 9, 10**15 + 3
    words = spark.createDataFrame([("en", "x", left), ("en", "y", right), ("en", "", n)], "lang string, phrase string, n long")
    phrases = spark.createDataFrame([("en", "x y", a)], "lang string, phrase string, n long")
    assert tuple(c.scored_phrases(phrases, words).first()) == (
        "en", "x y", a, left, right, n, 1000 * a * n // (left * right))


def test_no_texts(spark):
    docs = spark.createDataFrame([], "text string, lang string")
    assert c.collocations(docs).count() == 0
