"""Reading corpus tables and small helpers that several steps share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Rows that a side of a join may have to be sent whole to every executor.
BROADCAST_ROWS = 50_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def bounded_side(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it is counted to have at most ``rows`` rows.

    Beyond that it comes back unmarked, and the join shuffles both sides.
    Give it narrow rows that are cheap to count (a checkpointed frame).
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def shuffled_side(df: DataFrame) -> DataFrame:
    """``df`` marked to be joined by shuffling and sorting, for a side that grows with the corpus.

    Spark would otherwise broadcast it for as long as its compressed size is below the
    threshold.  Jobs of many joins, as for connected components, then fill the driver with
    the hash tables of all rounds.
    """
    return df.hint("merge")


def text_bytes(column: str = "text") -> Column:
    """A text column as its UTF-8 bytes, a null as no bytes."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that few whole texts are Python objects at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def text_blocks(batches: Iterator[pa.RecordBatch], size: int, column: int = 1) -> Iterator[pa.RecordBatch]:
    """The same rows in blocks of about ``size`` bytes of text; a longer text is taken whole."""
    for batch in batches:
        if batch.num_rows:
            ends = np.cumsum([len(text.as_buffer()) for text in batch.column(column)]) // size
            cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), batch.num_rows]
            for start, end in zip(cuts, cuts[1:]):
                yield batch.slice(start, end - start)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once.

    A lambda function over an array otherwise computes every outside expression
    in its body anew for each element.
    """
    return F.transform(F.array(value), body)[0]
