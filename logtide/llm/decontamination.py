"""Documents that contain passages of a benchmark.

Passages are found by windows as long as the benchmark's items.  A window can
only resemble an item if it shares a shingle of five words with one, so windows
are laid where such a shingle occurs, aligned with its place in the item.  Each
window gets a SimHash fingerprint, which is looked up among those of all items:
of four 16-bit blocks one differs in at most a quarter of the allowed bits, so an
index of every block with so many bits changed holds all items within the radius.
Candidates are then compared exactly, by shingles weighted by how often they occur.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.llm.tables import BROADCAST_ROWS, bounded_side, let
from logtide.session import checkpointed

SHINGLE_WORDS = 5
#: Least share of weighted shingles that a window and an item have in common.
MIN_SIMILARITY = 0.8
#: Bits that fingerprints of such a window and item may differ in: about 10 are expected, with a deviation of 3.
#: Three deviations, as what is beyond is never compared exactly.
RADIUS = 19
BLOCK_BITS, BLOCKS = 16, 4


def shingle_hashes(text: Column) -> Column:
    """Hashes of each five consecutive words; case and marks don't count."""
    words = F.regexp_extract_all(F.lower(text), F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0))

    def shingles(words: Column) -> Column:
        last = F.size(words) - SHINGLE_WORDS + 1
        starts = F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda start: F.xxhash64(F.slice(words, start, SHINGLE_WORDS)))

    return let(words, shingles)


def simhash(hashes: Column) -> Column:
    """The bits set in over half of the hashes."""
    def bit(k: int) -> Column:
        ones = F.size(F.filter(hashes, lambda h: F.getbit(h, F.lit(k)) == 1))
        return F.when(2 * ones > F.size(hashes), F.lit((1 << k) - (1 << 64) * (k == 63))).otherwise(F.lit(0))
    return reduce(Column.bitwiseOR, (bit(k).cast("long") for k in range(64)))


def _blocks(fp: Column) -> Column:
    """Each block of a fingerprint with its number above the bits."""
    return F.array(*[F.shiftrightunsigned(fp, BLOCK_BITS * k).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1))
                     .bitwiseOR(F.lit(k << BLOCK_BITS)) for k in range(BLOCKS)])


def _changes() -> Column:
    """Every way to change at most so many bits of a block as one of the blocks may differ in."""
    most = RADIUS // BLOCKS
    return F.filter(F.sequence(F.lit(0), F.lit((1 << BLOCK_BITS) - 1)), lambda x: F.bit_count(x) <= most)


def _weighted_similarity(a: Column, b: Column) -> Column:
    """Shingles in common, repeats included, as a share of those in either."""
    def times(hashes: Column, one: Column) -> Column:
        return F.size(F.filter(hashes, lambda h: h == one))
    common = F.aggregate(F.array_distinct(a), F.lit(0),
                         lambda total, one: total + F.least(times(a, one), times(b, one)))
    return common / (F.size(a) + F.size(b) - common)


def _item_windows(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id, start, length`` of the windows that share a shingle with an item at its place in it."""
    places = (items.select(F.size("item_hashes").alias("length"), F.posexplode("item_hashes").alias("offset", "hash"))
              .distinct())
    found = (docs.select("doc_id", F.posexplode(shingle_hashes(F.col("text"))).alias("place", "hash"))
             .join(bounded_side(checkpointed(places)), "hash"))
    return found.select("doc_id", F.greatest(F.lit(0), F.col("place") - F.col("offset")).alias("start"),
                        "length").distinct()


def benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, similarity, start_word``: documents with a passage of an item, and the most similar one.

    Items of fewer than five words have no shingle and are never found, nor is
    anything in a null or empty text.  Documents without doc_id can't be named
    and are left out.  Items may repeat; each item_id is reported once a document.
    """
    return _passages(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null"),
                     benchmark)


def _passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The passages by ``doc_id`` of any type; rows that share one count as one document."""
    items = checkpointed(benchmark.select("item_id", shingle_hashes(F.coalesce("text", F.lit(""))).alias("item_hashes"))
                         .where(F.size("item_hashes") > 0).withColumn("item_fp", simhash(F.col("item_hashes"))))

    windows = checkpointed(_item_windows(docs, items))
    wanted = windows.groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias("windows"))
    if windows.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    def lay(hashes: Column) -> Column:
        return F.transform("windows", lambda w: F.struct(
            w["start"].alias("start"), F.slice(hashes, w["start"] + 1, w["length"]).alias("hashes")))

    laid = (docs.join(wanted, "doc_id").select("doc_id", F.explode(let(shingle_hashes(F.col("text")), lay)).alias("w"))
            .select("doc_id", "w.start", "w.hashes").where(F.size("hashes") > 0))
    prints = checkpointed(laid.withColumn("fp", simhash(F.col("hashes"))))

    index = (items.select("item_id", "item_fp", "item_hashes", F.explode(_blocks(F.col("item_fp"))).alias("block"))
             .select("item_id", "item_fp", F.explode(F.transform(_changes(), lambda change: F.col("block").bitwiseXOR(
                 change.cast("long")))).alias("block")))
    near = (prints.select("doc_id", "start", "fp", F.explode(_blocks(F.col("fp"))).alias("block"))
            .join(index, "block").where(F.bit_count(F.col("fp").bitwiseXOR(F.col("item_fp"))) <= RADIUS)
            .select("doc_id", "start", "fp", "item_fp").distinct())
    compared = (prints.join(near, ["doc_id", "start", "fp"]).join(bounded_side(items), "item_fp")
                .withColumn("similarity", _weighted_similarity(F.col("item_hashes"), F.col("hashes")))
                .where(F.col("similarity") >= MIN_SIMILARITY))
    return (compared.groupBy("doc_id", "item_id")
            .agg(F.max("similarity").alias("similarity"), F.max_by("start", "similarity").alias("start_word")))


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all their columns, that hold no passage of an item.

    Each row is judged by its own text, whatever its doc_id, and a null text stays.
    """
    text_id = F.md5(F.col("text").cast("binary"))
    found = checkpointed(_passages(docs.select(text_id.alias("doc_id"), "text").where("text is not null"), benchmark)
                         .select(F.col("doc_id").alias("found_id")).distinct())
    return docs.join(bounded_side(found), F.coalesce(text_id, F.lit("")) == F.col("found_id"), "left_anti")
