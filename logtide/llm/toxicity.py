"""How likely a document is abusive, from the abusive terms in it and what stands around them.

The lexicon is learned from labelled documents: words, and stems with many endings,
that toxic documents have far more often than others.  Each word of a text is run
through the automata of all terms, which find misspelled ones as well.  A term speaks
for abuse by the ratio of its rates in toxic and other documents; misspellings have a
ratio of their own.  The words and quotation marks in a window around it raise or lower
that, so that a quoted term counts less than an abuse.  A logistic regression turns the
sum, and its share of the text, into a probability.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.llm.tables import slices
from logtide.llm.term_automaton import TermAutomaton
from logtide.session import checkpointed, ship_package

#: Labelled documents of each kind, at most, that everything here is learned from.
TRAINING_ROWS = 4000
#: A term's least log-likelihood ratio statistic, the least ratio of its rates, and terms in the lexicon at most.
MIN_EVIDENCE, MIN_RATIO, MAX_TERMS = 30.0, 4.0, 500
#: Letters of a stem.
STEM_LETTERS = range(4, 11)
#: Words on either side of a term that count as its context, and buckets that they are hashed into.
WINDOW, BUCKETS = 6, 1 << 12
#: Context words that the average context stands for before any is seen, and bounds of what a context may add.
PRIOR_WORDS, CONTEXT_BOUNDS = 5000.0, (-2.0, 1.0)
#: What a quotation mark near a term adds before any is seen, and how many marks that is worth.
QUOTATION, PRIOR_MARKS = -1.0, 20.0
QUOTES = "\"“”„«»"
_TOKEN = re.compile(rf"[^\W_]+|[{QUOTES}]")
#: Words whose terms a task remembers.
REMEMBERED = 1 << 20


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by a hash of doc_id, whose labels nothing is learned from; a null id is one of them."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def training_documents(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """``text, toxic`` of at most ``rows`` documents of each kind that are not held out, drawn by a hash of doc_id."""
    known = labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "toxic").distinct()
    order = (F.xxhash64("doc_id"), F.col("doc_id"))
    chosen = (known.where("toxic = 1").orderBy(*order).limit(rows)
              .unionByName(known.where("toxic = 0").orderBy(*order).limit(rows)))
    return docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def learn_terms(training: DataFrame) -> list[tuple[str, int, int]]:
    """``term, toxic uses, other uses`` of the words and stems that mark toxic documents; stems end in ``*``.

    A use counts once with the same word before it, so that copies of a document and
    repeated lines don't make a term.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"([\p{L}\p{N}]+)"))
    uses = (training.select("toxic", words.alias("words"))
            .select("toxic", F.explode(F.arrays_zip(F.concat(F.array(F.lit("")), "words").alias("before"),
                                                    F.col("words").alias("word"))).alias("use"))
            .select("toxic", "use.before", "use.word").where("word is not null and word != before").distinct()
            .groupBy("word").agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("other")))
    uses = checkpointed(uses)
    total = uses.agg(F.sum("toxic"), F.sum("other")).first()
    if not total[0] or not total[1]:
        return []
    stems = F.filter(F.array(*(F.when(F.length("word") >= n, F.concat(F.substring("word", 1, n), F.lit("*")))
                               for n in STEM_LETTERS)), lambda stem: stem.isNotNull())
    terms = (uses.select("toxic", "other", F.explode(F.concat(F.array("word"), stems)).alias("term"))
             .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")))
    share = total[0] / (total[0] + total[1])
    n = F.col("toxic") + F.col("other")
    evidence = 2 * (F.col("toxic") * F.log(F.col("toxic") / (n * share))
                    + F.when(F.col("other") > 0, F.col("other") * F.log(F.col("other") / (n * (1 - share)))).otherwise(0))
    ratio = (F.col("toxic") / total[0]) / ((F.col("other") + 0.5) / total[1])
    found = (terms.where("toxic > 0").withColumn("evidence", evidence)
             .where((F.col("evidence") >= MIN_EVIDENCE) & (ratio >= MIN_RATIO))
             .orderBy(F.desc("evidence"), F.col("term").endswith("*"), F.desc(F.length("term")), "term")
             .limit(20 * MAX_TERMS).collect())
    chosen: list[tuple[str, int, int]] = []
    for row in found:  # the best of each family of words and stems
        plain = row["term"].rstrip("*")
        if len(chosen) < MAX_TERMS and not any(plain.startswith(t.rstrip("*")) or t.startswith(plain) for t, _, _ in chosen):
            # A stem that is mostly one word has the rest from its misspellings.
            word = next((w for w in found if not w["term"].endswith("*") and w["term"].startswith(plain)
                         and 2 * w["toxic"] >= row["toxic"]), row)
            chosen.append((word["term"], word["toxic"], word["other"]))
    return chosen


class TermFinder:
    """Terms in texts, and the hashed words around them."""

    def __init__(self, terms: list[str]) -> None:
        self.automaton = TermAutomaton(terms)
        self.known: dict[str, tuple[int, int] | None] = {}

    def find(self, text: str) -> tuple[int, list[tuple[int, int, list[int]]]]:
        """The number of words, and ``term, misspelled, context`` of each term."""
        words = _TOKEN.findall(text.lower())
        if len(self.known) > REMEMBERED:
            self.known.clear()
        for word in set(words).difference(self.known):
            self.known[word] = self.automaton.find(word)
        known, found = self.known, []
        for k in [k for k, word in enumerate(words) if known[word]]:
            mistakes, term = known[words[k]]
            around = words[max(0, k - WINDOW):k] + words[k + 1:k + 1 + WINDOW]
            found.append((term, int(mistakes > 0), [context_bucket(word) for word in around if not known[word]]))
        return len(words), found


def context_bucket(word: str) -> int:
    """A bucket for a word; all quotation marks share the first one."""
    return 0 if word in QUOTES else 1 + zlib.crc32(word.encode()) % (BUCKETS - 1)


@dataclass(frozen=True)
class ToxicityModel:
    """Terms with a weight each when spelled right and wrong, weights of context words, and of a document's features."""

    terms: list[str]
    weights: np.ndarray
    context: np.ndarray
    coefficients: np.ndarray

    def features(self, n_words: int, found: list[tuple[int, int, list[int]]]) -> list[float]:
        total, by_term = 0.0, {}
        for term, misspelled, around in found:
            context = np.clip(self.context[around].sum(), *CONTEXT_BOUNDS)
            value = max(0.0, self.weights[term, misspelled] + context)
            total += value
            by_term[term] = by_term.get(term, 0.0) + value
        return [1.0, np.log1p(total), np.log1p(100 * total / (n_words + 20)), np.log1p(max(by_term.values(), default=0.0)),
                float(total > 0)]

    def score(self, n_words: int, found: list[tuple[int, int, list[int]]]) -> float:
        return float(1 / (1 + np.exp(-np.dot(self.coefficients, self.features(n_words, found)))))


def _log_ratio(toxic: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.log(toxic / toxic.sum()) - np.log(other / other.sum())


def _context_weights(found: list[tuple[int, list]]) -> np.ndarray:
    """How much more often each context word stands near terms in toxic than in other documents."""
    counts = np.zeros((2, BUCKETS))
    for toxic, terms in found:
        for _, _, around in terms:
            np.add.at(counts[toxic], around, 1)
    average = (counts.sum(axis=0) + 1) / (counts.sum() + BUCKETS)
    weights = _log_ratio(counts[1] + PRIOR_WORDS * average, counts[0] + PRIOR_WORDS * average)
    marks = counts[:, 0].sum()
    weights[0] = (QUOTATION * PRIOR_MARKS + weights[0] * marks) / (PRIOR_MARKS + marks)
    return weights


def logistic_regression(features: np.ndarray, labels: np.ndarray, weights: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Coefficients by Newton's method; the first feature, a constant, has no penalty."""
    found = np.zeros(features.shape[1])
    shrink = np.full(len(found), penalty)
    shrink[0] = 1e-6
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(features @ found, -30, 30)))
        slope = features.T @ (weights * (labels - p)) - shrink * found
        found = found + np.linalg.solve((features.T * (weights * np.maximum(p * (1 - p), 1e-6))) @ features + np.diag(shrink), slope)
    return found


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn terms, contexts and their weights from a bounded sample of labelled documents.

    If toxic or other documents are missing, there are no terms, and every
    document's score is the share of toxic ones: 0 or 1, or 0 without labels.
    """
    ship_package(docs.sparkSession)
    training = checkpointed(training_documents(docs, labels, rows))
    kinds = {r["toxic"]: r["count"] for r in labels.where(~held_out(F.col("doc_id"))).groupBy("toxic").count().collect()}
    learned = learn_terms(training)
    terms = [term for term, _, _ in learned]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = TermFinder(terms)
        for batch in slices(batches):
            found = [finder.find(text.as_py()) for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1).cast(pa.int32()), pa.array([n for n, _ in found], pa.int64()),
                 pa.array([[{"term": t, "misspelled": m, "around": a} for t, m, a in f] for _, f in found], pa.list_(
                     pa.struct([("term", pa.int32()), ("misspelled", pa.int32()), ("around", pa.list_(pa.int32()))])))],
                ["toxic", "n_words", "found"])

    rows_found = training.select("text", F.col("toxic").cast("int").alias("toxic")).mapInArrow(
        run, "toxic int, n_words long, found array<struct<term:int,misspelled:int,around:array<int>>>").toArrow().to_pylist()
    found = [(r["toxic"], r["n_words"], [(m["term"], m["misspelled"], m["around"]) for m in r["found"]]) for r in rows_found]
    toxic = np.array([kind for kind, _, _ in found], float)
    if not terms or toxic.min() == toxic.max():
        certain = 30.0 if kinds.get(1) and not kinds.get(0) else -30.0
        return ToxicityModel([], np.zeros((0, 2)), np.zeros(BUCKETS), np.array([certain, 0, 0, 0, 0]))
    exact = np.array([[n + 0.5 for n in counts] for _, *counts in learned])
    wrong = 0.02 * exact  # unseen misspellings speak for abuse as much as the term itself
    for kind, _, matches in found:
        for term, misspelled, _ in matches:
            wrong[term, 1 - kind] += misspelled
    words = [sum(n for kind, n, _ in found if kind == k) + 1 for k in (1, 0)]
    weights = np.column_stack([np.log(uses[:, 0] / words[0]) - np.log(uses[:, 1] / words[1]) for uses in (exact, wrong)])
    model = ToxicityModel(terms, np.maximum(weights, 0.0), _context_weights([(k, f) for k, _, f in found]), np.zeros(5))
    features = np.array([model.features(n, f) for _, n, f in found])
    # The sample has as many documents of each kind as it may; their weights restore the shares among all labels.
    share = np.where(toxic == 1, kinds[1] / toxic.sum(), kinds[0] / (1 - toxic).sum())
    coefficients = logistic_regression(features, toxic, share / share.mean())
    return ToxicityModel(model.terms, model.weights, model.context, coefficients)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, held_out, score, predicted, terms`` of every row, in place: no row is shuffled.

    ``terms`` has the terms found in the text, repeats included.  A null text is an
    empty one and has the score of a text without any term.  Repeated rows are scored
    alike; other columns are left out.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        finder = TermFinder(model.terms)
        for batch in slices(batches):
            found = [finder.find(text.as_py() or "") for text in batch.column(2)]
            scores = [model.score(n, terms) for n, terms in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(scores, pa.float64()),
                 pa.array([int(s >= 0.5) for s in scores], pa.int32()),
                 pa.array([[model.terms[t] for t, _, _ in terms] for _, terms in found], pa.list_(pa.string()))],
                ["doc_id", "held_out", "score", "predicted", "terms"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out(F.col("doc_id")).alias("held_out"), "text")
    return rows.mapInArrow(run, "doc_id long, held_out boolean, score double, predicted int, terms array<string>")
