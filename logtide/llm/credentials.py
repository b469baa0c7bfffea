"""Secrets in documents, with parts of credentials linked to each other.

Some strings are secrets by their look alone: assignments to a password or
token, access key ids, long hexadecimal numbers.  Others - account names,
unassigned random strings, service addresses - are weak candidates, common in
harmless text.  They count only if the parts that complete a credential stand
nearby.  To find out, a document is cut into cells as wide as the reach; each
candidate is joined with summaries of the cells that it covers and of one more
to either side, so a text full of candidates never has its parts paired.  A
part counts in every cell that it covers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.llm.tables import let
from logtide.session import checkpointed

_ASSIGNED = r"""["']?\x20*[:=]\x20*["']?"""
#: Kinds that are always reported, in the order of the report: pattern, the part whose length counts, least length.
STRONG = {
    "assign": (rf"(?:(?i:password|passwd|secret|token|api_?key){_ASSIGNED})([A-Za-z0-9+/_.=-]+)", 1, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),  # shorter runs are in most words
}
#: Kinds that are reported next to complementary parts.
WEAK = {
    "account": (rf"(?i:user(?:name)?|login|account|client_?id){_ASSIGNED}([A-Za-z0-9@._-]+)", 1, 3),
    "random": (r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])[A-Za-z0-9+/]{32,64}"
               r"(?![A-Za-z0-9+/])", 0, 32),
    "endpoint": (r"""(?:https?|ftp|jdbc:[a-z0-9]+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s"'<>]+""", 0, 10),
}
#: What each kind is in a credential, and the roles of which a weak kind needs one nearby; an endpoint needs both.
ROLES = {"assign": "secret", "access": "name", "hex": "secret",
         "account": "name", "random": "secret", "endpoint": "place"}
#: Code points between parts that belong together, at most.
REACH = 400
KINDS = [*STRONG, *WEAK]


def running_totals(sizes: Column) -> Column:
    """The sum of an array of ints up to each place, in as many passes as its length has binary digits."""
    def add(totals: Column, step: Column) -> Column:
        return F.transform(totals, lambda total, k: total + F.when(k >= step, F.get(totals, k - step)).otherwise(0))

    steps = F.transform(F.sequence(F.lit(0), F.length(F.bin(F.size(sizes))) - 1), lambda k: F.pow(2, k).cast("int"))
    return F.aggregate(steps, sizes, add)


def pattern_spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """``start, kind_no, end`` of each match in order, in code points, as an array.

    Matches don't overlap; one whose group is shorter than ``least`` is dropped
    after it has been passed over.
    """
    def lengths(strings: Column) -> Column:
        return F.transform(strings, F.length)

    def located(matches: Column) -> Column:
        counted = matches if not group else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
        gaps = F.slice(F.split(text, pattern, -1), 1, F.size(matches))
        parts = F.arrays_zip(lengths(gaps).alias("gap"), lengths(matches).alias("size"),
                             lengths(counted).alias("counted"))
        return F.when(F.size(matches) > 0, let(parts, placed)).otherwise(
            F.array().cast("array<struct<start:int,kind_no:int,end:int>>"))

    def placed(parts: Column) -> Column:
        ends = running_totals(F.transform(parts, lambda p: p["gap"] + p["size"]))
        spans = F.zip_with(parts, ends, lambda p, end: F.struct(
            (end - p["size"]).alias("start"), F.lit(KINDS.index(kind)).alias("kind_no"), end.alias("end"),
            (p["counted"] >= least).alias("counts")))
        return F.transform(F.filter(spans, lambda s: s["counts"]), lambda s: s.dropFields("counts"))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), located)


def linked_candidates(parts: DataFrame, reach: int = REACH) -> DataFrame:
    """``row, start, kind_no, end`` of the weak candidates that have complementary parts within reach.

    ``parts`` has those columns for all kinds.  A name needs a secret, a secret
    a name or a place, and a place both a name and a secret.
    """
    role = F.element_at(F.array(*[F.lit(ROLES[k]) for k in KINDS]), F.col("kind_no") + 1)
    first_cell, last_cell = F.floor(F.col("start") / reach), F.floor(F.col("end") / reach)
    parts = parts.withColumn("role", role)
    summary = (parts.withColumn("cell", F.explode(F.sequence(first_cell, last_cell)))
               .groupBy("row", "cell", F.col("role").alias("other"))
               .agg(F.min(F.greatest("start", F.col("cell") * reach)).alias("first"),
                    F.max(F.least("end", (F.col("cell") + 1) * reach)).alias("last")))
    weak = (parts.where(F.col("kind_no") >= len(STRONG))
            .select("row", "start", "kind_no", "end", "role",
                    F.explode(F.sequence(first_cell - 1, last_cell + 1)).alias("cell")))
    near = (weak.join(summary, ["row", "cell"])
            .where((F.col("other") != F.col("role")) & (F.col("first") <= F.col("end") + reach)
                   & (F.col("last") >= F.col("start") - reach)))
    roles = near.groupBy("row", "start", "kind_no", "end", "role").agg(F.collect_set("other").alias("others"))
    has = {name: F.array_contains("others", name) for name in ("name", "secret", "place")}
    complete = (F.when(F.col("role") == "name", has["secret"]).when(F.col("role") == "secret", has["name"] | has["place"])
                .otherwise(has["name"] & has["secret"]))
    return roles.where(complete).select("row", "start", "kind_no", "end")


def secret_scan(docs: DataFrame, reach: int = REACH) -> DataFrame:
    """Counts and spans of secrets for every document.

    Spans are ``kind:start:end`` in code points, the end exclusive, by start and
    then kind.  ``base_sha256`` is the digest of the spans of the first three
    kinds.  A null or empty text has none.  Every row is scanned by itself,
    whether or not its doc_id repeats or is null.
    """
    text = F.coalesce("text", F.lit(""))

    def spans(kinds: dict) -> Column:
        return F.sort_array(F.concat(*[pattern_spans(text, kind, *rule) for kind, rule in kinds.items()]))

    scanned = checkpointed(docs.select(F.monotonically_increasing_id().alias("row"),
                                       F.col("doc_id").cast("long").alias("doc_id"),
                                       spans(STRONG).alias("strong"), spans(WEAK).alias("weak")))
    parts = (scanned.where(F.size("weak") > 0)
             .select("row", F.explode(F.concat("strong", "weak")).alias("part")).select("row", "part.*"))
    linked = (linked_candidates(parts, reach).groupBy("row")
              .agg(F.collect_list(F.struct("start", "kind_no", "end")).alias("linked")))

    def listed(spans: Column) -> Column:
        name = F.array(*map(F.lit, KINDS))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.element_at(name, s["kind_no"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("strong", lambda s: s["kind_no"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    both = F.when(F.col("linked").isNull(), F.col("strong")).otherwise(F.sort_array(F.concat("strong", "linked")))
    return (scanned.join(linked, "row", "left")
            .select("doc_id", *map(count, STRONG), F.sha2(listed(F.col("strong")), 256).alias("base_sha256"),
                    listed(both).alias("spans")))
