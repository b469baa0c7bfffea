"""Toxicity scores: the term automaton against edit distances, and labels held out from learning.

All texts, insults included, are made up for these tests.
"""

from __future__ import annotations

import random
import zlib

from logtide.llm import toxicity
from logtide.llm.term_automaton import TermAutomaton, allowed_mistakes


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, above[j] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_automaton_matches_edit_distances():
    rng = random.Random(11)
    terms = ["abc", "abcab", "bacca", "cabbabcab", "abcabcabca", "cab*", "bbbb*"]
    automaton = TermAutomaton(terms)
    for _ in range(20_000):
        word = "".join(rng.choices("abcd", [5, 5, 5, 1], k=rng.randint(0, 12)))
        meant = []
        for number, term in enumerate(terms):
            if term.endswith("*"):
                mistakes = 0 if word.startswith(term[:-1]) else 9
            else:
                mistakes = _distance(word, term)
            if mistakes <= allowed_mistakes(term):
                meant.append((mistakes, -len(term), number))
        best = min(meant, default=None)
        assert automaton.find(word) == (best and (best[0], best[2])), word


def _corpus(spark, rows=700):
    rng = random.Random(4)
    plain = ["".join(rng.choices("aeioulmnrst", k=rng.randint(2, 8))) for _ in range(800)]
    docs, labels = [], []
    for doc_id in range(rows):
        toxic = int(rng.random() < 0.2)
        words = rng.choices(plain, k=rng.randint(20, 200))
        for _ in range(3 + len(words) // 30 if toxic else 0):
            term = rng.choice(["blockhead", "nitwit", "numpty", "zwerk" + rng.choice(plain)])
            if rng.random() < 0.2 and not term.startswith("zwerk"):
                k = rng.randrange(len(term))
                term = term[:k] + "x" + term[k + 1:]
            words.insert(rng.randrange(len(words)), term)
        docs.append((doc_id, " ".join(words), "x"))
        labels.append((doc_id, toxic))
    return (spark.createDataFrame(docs, "doc_id long, text string, score string"),
            spark.createDataFrame(labels, "doc_id long, toxic int"), dict(labels))


def test_held_out_documents_are_told_apart(spark):
    docs, labels, truth = _corpus(spark)
    model = toxicity.fit_toxicity(docs, labels)
    assert {"blockhead", "nitwit", "numpty"} <= set(model.terms) and any(t.startswith("zwerk") for t in model.terms)
    rows = toxicity.score_toxicity(docs, model).collect()
    held = [r for r in rows if r.held_out]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    assert sum(r.predicted == truth[r.doc_id] for r in held) >= 0.97 * len(held) > 100
    odd = spark.createDataFrame(
        [(1, None), (1, ""), (None, "nitwit blockhead numpty"), (2, 'they call this a blockhead'),
         (3, 'they call this a "blockhead"'), (4, "they call this a blockhaed"), (5, "word " * 300_000)],
        "doc_id long, text string")
    got = toxicity.score_toxicity(odd, model).collect()
    score = {r.doc_id: r.score for r in got}
    assert got[0].score == got[1].score < 0.5 and score[None] > 0.5 and got[2].held_out
    assert score[1] < score[3] < score[2] and score[5] <= score[1]
    assert [r.terms for r in got][3:6] == [["blockhead"]] * 3


def test_without_toxic_labels_nothing_is_toxic(spark):
    docs, labels, _ = _corpus(spark, 30)
    for known in (labels.where("toxic = 0"), labels.limit(0)):
        scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, known))
        assert {r.predicted for r in scored.collect()} == {0}
    assert toxicity.score_toxicity(docs.limit(0), toxicity.fit_toxicity(docs, labels)).count() == 0
