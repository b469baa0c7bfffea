"""Quality rules for documents: plain text statistics and a likelihood ratio.

Words and word pairs are hashed into a fixed number of buckets.  Two
multinomials over the buckets, one from trusted documents and one from the
whole corpus, give each bucket the logarithm of the ratio of its likelihoods.
A document's score is the mean over its words and pairs, so that length
doesn't count.  Text unlike the trusted documents scores low, and every
document under one threshold is rejected.

A few abusive words hardly move such a mean.  So each word also has the ratio of
its shares of trusted and of toxic documents, and the word that speaks most for a
toxic document decides.  How much it has to is chosen on labelled documents of
both kinds that the ratios were not fitted on.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.llm.tables import slices, text_bytes
from logtide.session import checkpointed, ship_package

#: Buckets for words, and as many for word pairs.
BUCKETS = 1 << 16
#: Added to each bucket's count.
SMOOTHING = 0.5
#: Buckets for words that mark toxic documents; many, as a rare word must not share one with a common word.
MARKER_BUCKETS = 1 << 20
#: Labelled documents of each kind, at most, that the ratios and thresholds are fitted on.
TRUSTED_ROWS = 20_000
#: Share of trusted documents, not used for the multinomial, that the threshold may reject.
REJECTED_TRUSTED = 0.002
#: The same for the threshold of toxic words, which rejects as many toxic documents as it can within that.
REJECTED_AS_TOXIC = 0.01
#: Fewer words than this, or a larger share of them in repeated windows, fail a document whatever its score.
MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50
SYMBOLS = b"#*$%&|<>"
COLUMNS = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
           "n_repeat_words long, base_failed boolean, score double, kept boolean")


@dataclass(frozen=True)
class QualityModel:
    """Log likelihood ratio of each bucket, and the score that a document needs; the same for its most toxic word."""

    ratios: np.ndarray
    threshold: float
    markers: np.ndarray
    marker_threshold: float

    def scores(self, words: list[bytes]) -> tuple[float, float]:
        """The mean ratio, and the least one of a word in toxic documents; zero without words."""
        if not words:
            return 0.0, 0.0
        codes = word_codes(words)
        return float(self.ratios[hashed_grams(codes)].mean()), float(self.markers[codes % MARKER_BUCKETS].min())

    def accepts(self, score: float, marker: float) -> bool:
        return score >= self.threshold and marker >= self.marker_threshold


def word_codes(words: list[bytes]) -> np.ndarray:
    """A hash of each word, A-Z lower-cased."""
    codes = {w: zlib.crc32(w.lower()) for w in set(words)}
    return np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))


def hashed_grams(one: np.ndarray, buckets: int = BUCKETS) -> np.ndarray:
    """A bucket for each word code, and one over ``buckets`` for each pair of neighbours."""
    two = (one[:-1] * np.uint64(0x9E3779B97F4A7C15) + one[1:] * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(32)
    return np.concatenate([one % buckets, buckets + two % buckets]).astype(np.int64)


def repeated_words(words: list[bytes]) -> int:
    """Words in three-word windows that the text has at least twice."""
    if len(words) < 4:
        return 0
    ids: dict[bytes, int] = {}
    code = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words))
    pair = np.unique(code[:-1] * len(ids) + code[1:], return_inverse=True)[1]
    _, window, times = np.unique(pair[:-1] * len(ids) + code[2:], return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[window] > 1)
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[starts + k] = True
    return int(covered.sum())


def text_statistics(text: bytes, words: list[bytes]) -> tuple[int, int, int, int]:
    """``word_chars, n_symbols, n_dup_lines, n_repeat_words``."""
    joined = np.frombuffer(b"".join(words), np.uint8)
    characters = len(joined) - int(np.count_nonzero((joined & 0xC0) == 0x80))
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (characters, sum(text.count(bytes([s])) for s in SYMBOLS), len(lines) - len(set(lines)),
            repeated_words(words))


def distinct_words(codes: np.ndarray) -> np.ndarray:
    """The marker buckets that a document has, once each."""
    return np.unique(codes % MARKER_BUCKETS).astype(np.int64)


def gram_counts(docs: DataFrame, grams_of: Callable[[np.ndarray], np.ndarray] = hashed_grams,
                buckets: int = 2 * BUCKETS) -> np.ndarray:
    """How often the documents have each bucket that ``grams_of`` gives for their word codes.

    A task sums up its own documents, so the shuffle and the driver get a row
    per bucket, whatever the size of the corpus.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in slices(batches):
            grams = [grams_of(word_codes(text.as_py().split())) for text in batch.column(0)]
            if grams:
                total += np.bincount(np.concatenate(grams), minlength=buckets)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    rows = docs.select(text_bytes().alias("text")).mapInArrow(run, "bucket long, n long")
    found = rows.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


def labelled_documents(docs: DataFrame, labels: DataFrame, kind: str, rows: int = TRUSTED_ROWS) -> DataFrame:
    """``text, held_out`` of at most ``rows`` documents with labels of a kind, drawn by a hash of doc_id."""
    chosen = (labels.where(kind).where("doc_id is not null")
              .select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("text", (F.pmod(F.hash("doc_id"), F.lit(2)) == 0).alias("held_out")))


def toxic_word_ratios(trusted: DataFrame, toxic: DataFrame) -> np.ndarray:
    """For each marker bucket, the logarithm of its share of trusted documents by that of toxic ones."""
    def log_shares(docs: DataFrame) -> np.ndarray:
        return np.log((gram_counts(docs, distinct_words, MARKER_BUCKETS) + SMOOTHING) / (docs.count() + 2 * SMOOTHING))
    return (log_shares(trusted) - log_shares(toxic)).astype(np.float32)


def separating_threshold(trusted: np.ndarray, toxic: np.ndarray, rejected_trusted: float) -> float:
    """The least score needed so that the fewest toxic documents pass and at most that share of trusted ones fails."""
    if not len(trusted) or not len(toxic):
        return -np.inf
    most = np.sort(trusted)[int(rejected_trusted * len(trusted))]
    below = toxic[toxic < most]
    return float(np.nextafter(below.max(), np.inf)) if len(below) else -np.inf


def fit_quality(docs: DataFrame, labels: DataFrame, trusted_rows: int = TRUSTED_ROWS,
                rejected_trusted: float = REJECTED_TRUSTED) -> QualityModel:
    """Fit the ratios on half of the labelled documents and the thresholds on the other half.

    The corpus side counts every document.  Without trusted documents no
    document is rejected by its score, without toxic ones none by a toxic word.
    """
    trusted = checkpointed(labelled_documents(docs, labels, "quality = 1 and coalesce(toxic, 0) = 0", trusted_rows))
    toxic = checkpointed(labelled_documents(docs, labels, "toxic = 1", trusted_rows))
    target, corpus = gram_counts(trusted.where("not held_out")), gram_counts(docs)
    if not target.any():
        return QualityModel(np.zeros(2 * BUCKETS), -np.inf, np.zeros(MARKER_BUCKETS, np.float32), -np.inf)

    def log_shares(counts: np.ndarray) -> np.ndarray:
        halves = counts.reshape(2, BUCKETS) + SMOOTHING
        return np.log(halves / halves.sum(axis=1, keepdims=True)).reshape(-1)

    markers = toxic_word_ratios(trusted.where("not held_out"), toxic.where("not held_out"))
    model = QualityModel(log_shares(target) - log_shares(corpus), -np.inf, markers, -np.inf)
    clean, abusive = (held_out_scores(kind.where("held_out"), model) for kind in (trusted, toxic))
    if not len(clean):
        return model
    return replace(model, threshold=float(np.quantile(clean[:, 0], rejected_trusted)),
                   marker_threshold=separating_threshold(clean[:, 1], abusive[:, 1], REJECTED_AS_TOXIC))


def base_failed(words: list[bytes], repeated: int) -> bool:
    """Whether a document fails whatever its scores."""
    return len(words) < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * len(words)


def held_out_scores(docs: DataFrame, model: QualityModel) -> np.ndarray:
    """Both scores of each document that doesn't fail anyway; a row for each of a few labelled documents."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [text.as_py().split() for text in batch.column(0)]
            scores = [shared.value.scores(words) for words in texts if not base_failed(words, repeated_words(words))]
            yield pa.RecordBatch.from_arrays([pa.array([s[k] for s in scores], pa.float64()) for k in (0, 1)],
                                             ["score", "marker"])

    found = docs.select(text_bytes().alias("text")).mapInArrow(run, "score double, marker double").toArrow()
    return np.column_stack([found["score"].to_numpy(), found["marker"].to_numpy()])


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The statistics, score and verdict of every document, as ``COLUMNS``.

    A null text is an empty one; it has no words and so fails.  Each row is
    judged by its own text alone, repeated or not.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for value in batch.column(1):
                text = value.as_py()
                words = text.split()
                statistics = text_statistics(text, words)
                failed = base_failed(words, statistics[-1])
                score, marker = shared.value.scores(words)
                rows.append((len(words), *statistics, failed, score,
                             not failed and shared.value.accepts(score, marker)))
            columns = [pa.array(c) for c in zip(*rows, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    names = [c.split()[0] for c in COLUMNS.split(", ")]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text"))
    return rows.mapInArrow(run, COLUMNS)


def keep_good_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The documents that pass, with all their columns and in place: no row is shuffled."""
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("boolean")
    def passes(texts: pd.Series) -> pd.Series:
        def one(text: bytes) -> bool:
            words = text.split()
            return not base_failed(words, repeated_words(words)) and shared.value.accepts(*shared.value.scores(words))
        return texts.map(one).astype(bool)

    return docs.where(passes(text_bytes()))
