"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

A fingerprint has 64 bits; two texts are near copies if theirs differ in at
most three.  The bits are cut into six segments laid out as a ring.  If two
fingerprints differ in d bits, some segment starts a chain along the ring
whose first n segments hold at most n/6 of the d differences, for every n at
once.  For d of 3 such a chain has three segments without any difference, so
near copies agree on three of six segments: those 32 bits are the join key.
The chain is then checked segment by segment, before the whole distance.

Groups of copies may be large, so members of one key are never paired with
each other.  Equal texts count once.  Each member is first compared with one
hub of its key, the fingerprint that most documents have; links to hubs join
most of a group.  Only members of one key that are still in different groups
are then compared.  Where many unlinked fingerprints share a key, they are filed
anew by a second ring whose segments each take every sixth bit.  Near copies
agree on three of those, too, but a family of similar texts that has one key in
the first ring is spread over many in the second.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.llm.components import connected_components
from logtide.llm.tables import shuffled_side, slices, text_bytes
from logtide.session import checkpointed, ship_package

#: Words in a shingle, and the seed of its 64-bit hash.
SHINGLE_WORDS, HASH_SEED = 3, 42
#: Fingerprints that differ in at most so many bits are near copies.
MAX_DISTANCE = 3
#: First bit and width of the ring's segments.
SEGMENTS = [(0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10)]
#: Members of one key up to which comparing all is cheaper than filing each under the 20 keys of the second ring.
CROWDED = 64
#: Shingle hashes whose bits are summed at a time, to bound memory on very long texts.
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles, A-Z lower-cased; 0 without words.

    Repeated shingles count each time; a text with fewer words than a shingle
    is one shingle.  A bit is set if it is set in over half of the hashes.
    """
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    counts = np.zeros(64, np.int64)
    for start in range(0, n, HASHES_AT_ONCE):
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle_words]), HASH_SEED)
                           for i in range(start, min(n, start + HASHES_AT_ONCE))], np.dtype("<u8"))
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fp`` for every row; ``fp`` is the fingerprint as a signed long."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))],
                                             ["doc_id", "fp"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text"))
    return rows.mapInArrow(run, "doc_id long, fp long")


def _segment(fp: Column, k: int) -> Column:
    first, width = SEGMENTS[k]
    return F.shiftrightunsigned(fp, first).bitwiseAND(F.lit((1 << width) - 1))


def _keys(fp: Column) -> Column:
    """A key for each three segments: which ones, and their bits."""
    keys = []
    for number, chosen in enumerate(combinations(range(len(SEGMENTS)), 3)):
        key = F.lit(number).cast("long")
        for k in chosen:
            key = F.shiftleft(key, SEGMENTS[k][1]).bitwiseOR(_segment(fp, k))
        keys.append(key)
    return F.array(*keys)


def _bits(mask: int) -> Column:
    """64 bits as a signed long."""
    return F.lit(mask - (mask >> 63 << 64))


def _near(a: Column, b: Column) -> Column:
    """Whether two fingerprints have a chain within budget, and then are within the distance.

    Only lengths after which the budget rises are tested: a shorter chain with
    the same budget can't have more differences.
    """
    xor = a.bitwiseXOR(b)
    n = len(SEGMENTS)
    masks = [(1 << width) - 1 << first for first, width in SEGMENTS]
    budget = [length * MAX_DISTANCE // n for length in range(n + 1)]

    def chain(start: int) -> Column:
        return reduce(Column.__and__, (
            F.bit_count(xor.bitwiseAND(_bits(sum(masks[(start + k) % n] for k in range(length))))) <= budget[length]
            for length in range(1, n) if budget[length] < budget[length + 1]))

    return reduce(Column.__or__, map(chain, range(n))) & (F.bit_count(xor) <= MAX_DISTANCE)


def _split_keys(fp: Column) -> Column:
    """A key for each three segments of the second ring: the fingerprint with all other bits cleared, and which ones."""
    n = len(SEGMENTS)
    keys = []
    for number, chosen in enumerate(combinations(range(n), 3)):
        mask = sum(1 << bit for bit in range(64) if bit % n in chosen)
        keys.append(F.struct(F.lit(number).alias("ring"), fp.bitwiseAND(_bits(mask)).alias("bits")))
    return F.array(*keys)


def _joined_by_hubs(keyed: DataFrame, links: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Groups that links to the hub of each key make, and the members of keys that are still in several groups.

    ``keyed`` has ``key, fp, copies``.  The groups are ``node, root`` and include
    ``links`` (``fp, other``); the members are ``key, fp, copies, root, members``.
    """
    hubs = (keyed.groupBy("key").agg(F.count("*").alias("members"), F.max_by("fp", "copies").alias("hub"))
            .where("members > 1").select("key", "hub"))
    shared = checkpointed(keyed.join(shuffled_side(hubs), "key").select("key", "fp", "copies", "hub"))
    to_hubs = shared.where(_near(F.col("fp"), F.col("hub"))).select("fp", F.col("hub").alias("other"))
    groups = checkpointed(connected_components(to_hubs if links is None else to_hubs.unionByName(links), "fp", "other"))
    member = (shared.join(shuffled_side(groups), shared.fp == groups.node, "left")
              .select("key", "fp", "copies", F.coalesce("root", "fp").alias("root")))
    apart = (member.groupBy("key").agg(F.min("root").alias("a"), F.max("root").alias("b"), F.count("*").alias("members"))
             .where("a < b").select("key", "members"))
    return groups, checkpointed(member.join(shuffled_side(apart), "key"))


def _links_across(member: DataFrame) -> DataFrame:
    """``fp, other``: roots of different groups that have near copies under one key."""
    left, right = member.alias("l"), member.alias("r")
    return (left.join(shuffled_side(right), (F.col("l.key") == F.col("r.key")) & (F.col("l.root") < F.col("r.root"))
                      & _near(F.col("l.fp"), F.col("r.fp")))
            .select(F.col("l.root").alias("fp"), F.col("r.root").alias("other")))


def fingerprint_groups(prints: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """``fp, root`` for every fingerprint that has another one within the distance, directly or by a chain of links.

    Keys with more than ``crowded`` members are filed anew; the result is the same for any value.
    """
    distinct = prints.groupBy("fp").agg(F.count("*").alias("copies"))
    groups, member = _joined_by_hubs(distinct.select("fp", "copies", F.explode(_keys(F.col("fp"))).alias("key")))
    across = _links_across(member.where(F.col("members") <= crowded))
    links = groups.select(F.col("node").alias("fp"), F.col("root").alias("other")).unionByName(across)
    many = member.where(F.col("members") > crowded)
    if many.limit(1).count():
        split = many.select("fp", "copies").distinct().select("fp", "copies", F.explode(_split_keys(F.col("fp"))).alias("key"))
        groups, member = _joined_by_hubs(split, links)
        links = groups.select(F.col("node").alias("fp"), F.col("root").alias("other")).unionByName(_links_across(member))
    return connected_components(links, "fp", "other").withColumnsRenamed({"node": "fp"})


def _grouped_rows(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, fp, root, component_id`` for every row; ``root`` tells groups apart even if doc_ids repeat."""
    prints = checkpointed(fingerprints(docs, shingle_words))
    groups = fingerprint_groups(prints)
    rooted = (prints.groupBy("fp").agg(F.min("doc_id").alias("least"))
              .join(shuffled_side(groups), "fp", "left").select("fp", "least", F.coalesce("root", "fp").alias("root")))
    names = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    by_print = rooted.join(shuffled_side(names), "root").select("fp", "root", "component_id")
    return prints.join(shuffled_side(by_print), "fp").select("doc_id", "fp", "root", "component_id")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document.

    ``fingerprint`` is 16 hex digits and ``component_id`` the smallest doc_id
    that links reach.  Null and empty texts have fingerprint zero and are
    copies of each other.  A row without doc_id takes part in its group but
    can't name it; in a group of such rows component_id is null.  Rows that
    repeat a doc_id are fingerprinted one by one.
    """
    return _grouped_rows(docs, shingle_words).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The documents, with all their columns, that have the smallest doc_id of their group.

    Rows that repeat a doc_id are judged one by one, by their own texts; of those
    in one group one stays.  Rows without doc_id all stay, as nothing tells them
    apart.
    """
    found = checkpointed(_grouped_rows(docs, shingle_words))
    dropped = found.where("doc_id != component_id").select("doc_id").distinct()
    repeated = checkpointed(found.where("doc_id is not null").groupBy("doc_id").count().where("count > 1")
                            .select("doc_id"))
    if not repeated.limit(1).count():
        return docs.join(shuffled_side(dropped), "doc_id", "left_anti").select(*docs.columns)

    @F.pandas_udf("long")
    def print_of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(text, shingle_words) for text in texts], np.uint64).view(np.int64))

    once = docs.join(shuffled_side(dropped.unionByName(repeated)), "doc_id", "left_anti").select(*docs.columns)
    first = (found.join(shuffled_side(repeated), "doc_id", "left_semi").where("doc_id = component_id")
             .select(F.col("doc_id").alias("id"), F.col("fp").alias("print"), "root").distinct())
    rows = (docs.join(shuffled_side(repeated), "doc_id", "left_semi")
            .select(F.struct(*docs.columns).alias("row"), print_of(text_bytes()).alias("print")))
    several = (rows.join(shuffled_side(first), (F.col("row.doc_id") == F.col("id")) & (rows["print"] == first["print"]))
               .dropDuplicates(["root"]).select("row.*"))
    return once.unionByName(several)
