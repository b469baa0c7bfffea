"""Stretches of a text that repeat the same few words over and over, found and collapsed.

The factors of a text, its stretches of 1, 2, 4, 8... words, get names so that
equal factors have equal names; a factor's name follows from those of its halves.
Inside a run of period q, a factor of at least q words occurs again exactly q words
on, and not before.  So neighbouring factors whose next occurrence lies equally far
away form an arithmetic progression, and together with the words of the last
occurrence they are the whole run.  Each period is read from the shortest factors
that are no shorter than itself, so that every run is found once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.llm.tables import text_blocks, text_bytes
from logtide.session import ship_package

#: A run has at least this many words, and its period at least this many times.
MIN_WORDS, MIN_REPEATS = 24, 3
#: Bytes of text whose factors are named at once; a longer text is taken whole.
BLOCK_BYTES = 1 << 20
COLUMNS = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, text binary"


def word_numbers(texts: list[list[bytes]]) -> np.ndarray:
    """A number for each word of all texts; equal words have the same one only within a text.

    A number that nothing else has stands after each text.
    """
    numbers, used = [], 0
    for words in texts:
        known: dict[bytes, int] = {}
        numbers.extend([used + known.setdefault(word, len(known)) for word in words])
        used += len(known) + 1
        numbers.append(used - 1)
    return np.array(numbers, np.int64)


def find_runs(names: np.ndarray, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> np.ndarray:
    """``start, length, period`` of every maximal run of the named words, by start and period.

    ``min_repeats`` is 3 or more: a run of fewer periods may hold no factor that tells its period.
    """
    found, at, size = [np.empty((0, 3), np.int64)], np.arange(len(names)), 1
    while len(at):
        # Sorted by name and place, a factor stands right before its next occurrence.
        order = np.argsort(names, kind="stable")
        same = names[order[1:]] == names[order[:-1]]
        here, after = at[order[:-1]][same], at[order[1:]][same]
        near = (after - here <= size) & (2 * (after - here) > size)
        by_place = np.argsort(here[near])
        start, period = here[near][by_place], (after - here)[near][by_place]
        first = np.flatnonzero(np.diff(start, prepend=-2) + np.abs(np.diff(period, prepend=0)) != 1)
        last = np.append(first[1:], len(start))[:len(first)] - 1
        length = start[last] - start[first] + size + period[first]
        long = length >= np.maximum(min_words, min_repeats * period[first])
        found.append(np.column_stack([start[first], length, period[first]])[long])
        # Only factors that occur again can be halves of longer ones that do.
        again = np.zeros(len(names), bool)
        again[order[:-1]] |= same
        again[order[1:]] |= same
        at, names = at[again], names[again]
        right = np.searchsorted(at, at + size)
        whole = right < len(at)
        whole[whole] = at[right[whole]] == at[whole] + size
        pairs = names[whole] * (names.max(initial=0) + 1) + names[right[whole]]
        at, names, size = at[whole], np.unique(pairs, return_inverse=True)[1], 2 * size
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _runs_of_texts(batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = [text.as_py().split() for text in batch.column(1)]
    starts = np.cumsum([0] + [len(words) + 1 for words in texts])
    runs = find_runs(word_numbers(texts))
    text_of = np.searchsorted(starts, runs[:, 0], "right") - 1
    mine: list[list[dict]] = [[] for _ in texts]
    for k, (start, length, period) in zip(text_of.tolist(), runs.tolist()):
        mine[k].append({"start": start - int(starts[k]), "length": length, "period": period})
    kept = []
    for words, found in zip(texts, mine):
        if found:
            keep = np.ones(len(words), bool)
            for run in found:
                keep[run["start"] + run["period"]:run["start"] + run["length"]] = False
            words = [words[k] for k in np.flatnonzero(keep)]
        kept.append(b" ".join(words))
    struct = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    return pa.RecordBatch.from_arrays(
        [batch.column(0), pa.array(map(len, texts), pa.int64()), pa.array(mine, struct), pa.array(kept, pa.binary())],
        ["doc_id", "n_words", "runs", "text"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, runs, text`` of every row of ``docs``, in place: no row is shuffled.

    ``runs`` has ``start, length, period`` in words, by start and period.  ``text``
    has each run's first period only, and single spaces between words.  A null text
    is an empty one: no words, no runs and an empty text.  Each row, repeated or
    not, is looked at by itself; other columns are left out.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(_runs_of_texts, text_blocks(batches, BLOCK_BYTES))

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text"))
    return rows.mapInArrow(run, COLUMNS).withColumn("text", F.col("text").cast("string"))


def run_digest(docs: DataFrame) -> DataFrame:
    """A row per document that tells its runs and its collapsed text apart from others.

    The run with the greatest exact ``length / period`` stands for the document;
    ties go to the smallest start, then period.  Without runs its columns are null.
    """
    longer = F.reduce("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    lines = F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "")
    rows = collapse_runs(docs).withColumn("best", longer)
    return rows.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(F.try_divide(1000 * F.col("best.length") - F.pmod(1000 * F.col("best.length"), F.col("best.period")),
                             F.col("best.period"))).alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"), "n_words")
