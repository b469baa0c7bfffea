"""Phrases whose words stand together far more often than chance would have it.

Counting goes by length.  A phrase can only be frequent if the two phrases in it that
are a word shorter are, so those are counted first, and only places where two of them
overlap are looked at for the next length.  Frequent words and phrases are numbered, and
a longer phrase is the number of its beginning with that of its last word: counts are
exact, and no text is passed on until the frequent phrases are known.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtide.llm.tables import text_blocks, text_bytes
from logtide.session import checkpointed, ship_package

#: Least count of a phrase, its most words, and phrases reported for each language.
MIN_COUNT, MAX_WORDS, TOP = 100, 5, 2000
#: A phrase goes if a longer one that contains it has at least this percentage of its count.
ABSORBED_PERCENT = 100
#: Places whose phrases a task adds up before it passes their counts on, at least.
PART_ROWS = 1 << 22
#: Bytes of text that a task takes apart at once.
BLOCK_BYTES = 1 << 23
_SEPARATORS = b".,;:!?\n\x0b\x0c\r"
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" + _SEPARATORS,
                         b"abcdefghijklmnopqrstuvwxyz" + b"." * len(_SEPARATORS))


def _words_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array, np.ndarray]]:
    """For texts of one language: the different words, and which of them stand where.

    A full stop ends each piece of text; it is no word.
    """
    for block in text_blocks(batches, BLOCK_BYTES):
        for lang in block.column(0).unique():
            texts = block.column(1).filter(pc.equal(block.column(0), lang))
            joined = b".".join(text.as_py() for text in texts).translate(_PLAIN)
            words = pa.array(joined.replace(b".", b" . ").split() + [b"."], pa.binary()).dictionary_encode()
            yield lang.as_py(), words.dictionary, words.indices.to_numpy()


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, word, n``; an empty word has the count of all words."""
    for lang, words, places in _words_by_language(batches):
        counts = np.bincount(places, minlength=len(words))
        counts[words.index(b".").as_py()] = 0
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * (len(words) + 1)), pa.concat_arrays([words, pa.array([b""], pa.binary())]),
             pa.array(np.append(counts, counts.sum()))], ["lang", "word", "n"])


def _numbers(lang: str, words: pa.Array, places: np.ndarray, vocabulary: pa.Table, shorter: list[np.ndarray]) -> np.ndarray:
    """The number of the phrase that may be frequent at each place, one word longer than the last of ``shorter``; else -1.

    ``vocabulary`` has the frequent words of all languages, and ``shorter`` the sorted
    numbers of the frequent phrases of 2, 3... words.
    """
    own = np.flatnonzero(pc.equal(vocabulary["lang"], lang).to_numpy())
    found = pc.index_in(words, vocabulary["word"].take(own)).fill_null(-1).to_numpy()
    word = np.append(own, -1)[found][places]
    phrase = word
    for length in range(1, len(shorter) + 2):
        longer = np.full(max(len(word) - length, 0), -1)
        at = np.flatnonzero((phrase[:-1] >= 0) & (phrase[1:] >= 0))
        longer[at] = phrase[at] * len(vocabulary) + word[at + length]
        if length > len(shorter):
            return longer
        known = shorter[length - 1]
        row = np.searchsorted(known, longer[at])
        longer[at] = np.where(known[np.minimum(row, len(known) - 1)] == longer[at], row, -1)
        phrase = longer


def _frequent_phrases(texts: DataFrame, vocabulary: Broadcast, shorter: Broadcast, min_count: int,
                      part_rows: int) -> DataFrame:
    """``number, n`` of the frequent phrases that are one word longer than the last of ``shorter``."""

    def counted(numbers: list[np.ndarray]) -> pa.RecordBatch:
        found, n = np.unique(np.concatenate(numbers), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["number", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []
        for lang, words, places in _words_by_language(batches):
            numbers = _numbers(lang, words, places, vocabulary.value, shorter.value)
            waiting.append(numbers[numbers >= 0])
            if sum(map(len, waiting)) > part_rows:
                yield counted(waiting)
                waiting = []
        if waiting:
            yield counted(waiting)

    return (texts.mapInArrow(run, "number long, n long").groupBy("number").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= min_count))


def _spelled_out(phrases: DataFrame, vocabulary: Broadcast, shorter: Broadcast) -> DataFrame:
    """``lang, phrase, n`` of numbered phrases."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, size = vocabulary.value, len(vocabulary.value)
        for batch in batches:
            number, words = batch.column(0).to_numpy(), []
            for numbers in reversed(shorter.value):
                words.insert(0, number % size)
                number = numbers[number // size]
            words = [number // size, number % size, *words]
            texts = [known["word"].take(word).combine_chunks().cast(pa.string()) for word in words]
            yield pa.RecordBatch.from_arrays([known["lang"].take(words[0]).combine_chunks(),
                                              pc.binary_join_element_wise(*texts, " "), batch.column(1)],
                                             ["lang", "phrase", "n"])

    return phrases.mapInArrow(run, "lang string, phrase string, n long")


def phrase_counts(texts: DataFrame, words: DataFrame, min_count: int, max_words: int, part_rows: int) -> DataFrame:
    """``lang, phrase, n`` of every phrase of 2 to ``max_words`` words that occurs at least ``min_count`` times.

    ``words`` has the same columns for frequent words.  Only they and the numbers of
    frequent phrases are sent to all tasks.
    """
    context = texts.sparkSession.sparkContext
    frequent = words.where("phrase != ''").select("lang", F.col("phrase").cast("binary").alias("word"))
    vocabulary = context.broadcast(frequent.toArrow().combine_chunks())
    found, shorter = words.where("false"), []
    for _ in range(2, max_words + 1):
        known = context.broadcast(list(shorter))
        phrases = checkpointed(_frequent_phrases(texts, vocabulary, known, min_count, part_rows))
        numbers = np.sort(phrases.select("number").toArrow()["number"].to_numpy())
        if not len(numbers):
            break
        found = found.unionByName(_spelled_out(phrases, vocabulary, known))
        shorter.append(numbers)
    return found


def scored_phrases(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """``lang, phrase, a, l, r, n, score`` of every phrase, by its cut in two that gives the lowest score.

    ``phrases`` and ``words`` have ``lang, phrase, n``, the count of an empty word
    being that of all words.  The score compares ``a``, the count of the phrase, with
    what the counts ``l`` and ``r`` of the two parts give by chance, in thousandths.
    """
    counts = phrases.unionByName(words)
    parts = F.split("phrase", " ")
    cuts = (phrases.select("lang", "phrase", F.col("n").alias("a"), parts.alias("words"))
            .select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
            .select("lang", "phrase", "a", "k", F.array_join(F.slice("words", 1, F.col("k")), " ").alias("left"),
                    F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("right")))
    for side in ("left", "right"):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(side[0])), ["lang", side])
    totals = words.where("phrase = ''").select("lang", "n")
    whole = {name: F.col(name).cast("decimal(38,0)") for name in ("a", "l")}
    score = F.call_function("div", 1000 * whole["a"] * F.col("n"), whole["l"] * F.col("r"))
    best = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("best")
    return (cuts.join(F.broadcast(totals), "lang").groupBy("lang", "phrase", "a", "n").agg(best)
            .select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score"))


def without_absorbed(phrases: DataFrame, percent: int = ABSORBED_PERCENT) -> DataFrame:
    """The phrases that no phrase one word longer holds with nearly all of their occurrences.

    One word more is enough: what holds a phrase with all its occurrences holds one
    of these, too.
    """
    inner = F.explode(F.array(F.regexp_replace("phrase", r" [^ ]*\z", ""), F.regexp_replace("phrase", r"\A[^ ]* ", "")))
    longer = phrases.select("lang", inner.alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("most"))
    return (phrases.join(longer, ["lang", "phrase"], "left")
            .where(F.col("most").isNull() | (100 * F.col("most") < percent * F.col("n"))).drop("most"))


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, top: int = TOP,
                 part_rows: int = PART_ROWS) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score`` of each language's phrases with the highest scores.

    Words are runs of anything but spaces and tabs, A-Z lower-cased, and no phrase
    goes past a line or a mark of punctuation.  Ties in score go to the more frequent
    phrase, then to the first one by its bytes.  A null text is an empty one and a null
    language ``und``.  Repeated rows count as often as they occur; other columns are
    ignored, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), text_bytes().alias("text"))
    words = texts.mapInArrow(_word_counts, "lang string, word binary, n long")
    words = checkpointed(words.groupBy("lang", F.col("word").cast("string").alias("phrase")).agg(F.sum("n").alias("n"))
                         .where((F.col("n") >= min_count) | (F.col("phrase") == "")))
    phrases = checkpointed(phrase_counts(texts, words, min_count, max_words, part_rows))
    kept = scored_phrases(phrases, words).join(without_absorbed(phrases).select("lang", "phrase"), ["lang", "phrase"])
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
