"""Mixing the documents of several sources to target weights.

Each source gets a word budget.  It is filled with complete copies of the
source first; the rest is a weighted sample without replacement by the method
of Efraimidis and Spirakis: a document of weight w has the key u ** (1/w) for a
uniform u, which orders documents as exponential keys -log(u)/w do, and those
with the largest keys are taken until the budget is full.

No source is sorted as a whole.  Its words are summed up in equal steps of the
key, the steps are summed from the top, and only the step in which the budget
runs out is sorted.  What is left is one cut for each source, and every
document is compared with its source's cut where it lies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtide.llm.tables import WORD, bounded_side
from logtide.session import checkpointed

#: Weights of the sources in code-point order, null last; they repeat.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
#: Words in the mix, and the most of one source, as multiples of what there is.
TOTAL_SHARE, MOST_COPIES = 1.5, 2.0
#: Documents that a step of the key holds on average.
STEP_DOCUMENTS = 2_000
SEED = 17


def quality_weight(text: Column) -> Column:
    """1 to 3: higher the more of a text's characters are neither digits nor marks.

    Weights have to be at least 1; only their ratios matter.
    """
    marks = F.regexp_count(text, F.lit(r"[!-@\[-`{-~]"))
    return F.coalesce(3.0 - 2.0 * F.least(F.lit(1.0), 4 * marks / F.greatest(F.length(text), F.lit(1))), F.lit(1.0))


def sampling_key(doc_id: Column, weight: Column, seed: int = SEED) -> Column:
    """u ** (1/weight) for a u in (0, 1) that depends on doc_id alone."""
    u = (F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 11).cast("double") + 0.5) / F.lit(float(1 << 53))
    return F.pow(u, 1.0 / weight)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS,
                   total_share: float = TOTAL_SHARE, most_copies: float = MOST_COPIES) -> DataFrame:
    """``source, source_size, docs, target`` from ``source, source_size, docs``, one row per source.

    The total is shared out by weight; no target exceeds ``most_copies`` times
    its source, and the excess goes to the others by weight until none does.
    That is the same as one level of words per weight at which every source is
    filled to the level or to its limit.  Sources, not documents, are sorted in
    one task here.
    """
    in_order = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    place = F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights))).cast("int")
    weight = F.element_at(F.array(*map(F.lit, weights)), place + 1)
    limited = (sizes.withColumn("weight", weight)
               .withColumn("limit", most_copies * F.col("source_size"))
               .withColumn("total", total_share * F.sum("source_size").over(Window.partitionBy())))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").cast("binary"))
    filled = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    level = F.max("reached").over(Window.partitionBy())
    return (limited.withColumn("reached", (F.col("total") - filled) / open_weight)
            .select("source", "source_size", "docs",
                    F.least(F.col("limit"), F.col("weight") * level).alias("target")))


def sized_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size, key`` of every document; size counts words."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", "source", F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
                       sampling_key(F.col("doc_id"), quality_weight(text)).alias("key"))


def _with_source(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left join of a table with one row per source, null equal to null."""
    right = right.withColumnRenamed("source", "its_source")
    return left.join(right, left.source.eqNullSafe(right.its_source), "left").drop("its_source")


def source_cuts(sized: DataFrame, **how) -> DataFrame:
    """What decides on every document of a source, one row per source.

    ``source, source_size, target, copies, steps, end_step, cut``: a document
    is taken ``copies`` times, and once more if it lies in a step above
    ``end_step``, or in that step with a key of at least ``cut``.  The cut is
    at the document that brings the words taken nearest to the target.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    targets = checkpointed(
        source_targets(sizes, **how).withColumn("copies", copies)
        .withColumn("budget", F.greatest(F.lit(0.0), F.col("target") - F.col("copies") * F.col("source_size")))
        .withColumn("steps", F.ceil(F.col("docs") / STEP_DOCUMENTS)))

    stepped = (_with_source(sized, bounded_side(targets.select("source", "budget", "steps")))
               .withColumn("step", F.floor(F.col("key") * F.col("steps"))))
    from_top = Window.partitionBy("source").orderBy(F.desc("step"))
    above = F.sum("words").over(from_top) - F.col("words")
    ends = checkpointed(
        stepped.groupBy("source", "step", "budget").agg(F.sum("size").alias("words"))
        .withColumn("above", above)
        .where((F.col("above") < F.col("budget")) & (F.col("above") + F.col("words") >= F.col("budget")))
        .select("source", F.col("step").alias("end_step"), "above"))
    last_step = _with_source(stepped, bounded_side(ends)).where("step = end_step")
    falling = Window.partitionBy("source").orderBy(F.desc("key"))
    cuts = (last_step.withColumn("before", F.col("above") + F.sum("size").over(falling) - F.col("size"))
            .where(F.col("before") + F.col("size") / 2 <= F.col("budget"))
            .groupBy("source").agg(F.min("key").alias("cut")))
    return checkpointed(_with_source(_with_source(targets, ends.drop("above")), cuts)
                        .select("source", "source_size", "target", "copies", "steps", "end_step", "cut"))


def times_taken() -> Column:
    """How often the mix has a document, from its key and the cuts of its source."""
    step = F.floor(F.col("key") * F.col("steps"))
    once_more = (step > F.col("end_step")) | ((step == F.col("end_step")) & (F.col("key") >= F.col("cut")))
    return F.col("copies") + F.coalesce(once_more, F.lit(False)).cast("long")


def mix_sizes(docs: DataFrame, **how) -> DataFrame:
    """``doc_id, source, size, source_size, target, taken`` of every document.

    ``taken`` counts its words in the mix, repeats included.  A null text has
    no words; a null source is a source of its own.  Rows that repeat both
    doc_id and text are taken or left together.
    """
    sized = checkpointed(sized_documents(docs))
    cuts = source_cuts(sized, **how)
    return (_with_source(sized, bounded_side(cuts))
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.col("size") * times_taken()).alias("taken")))


def mixed_documents(docs: DataFrame, **how) -> DataFrame:
    """The documents of the mix, with all their columns, each as often as it is taken."""
    cuts = source_cuts(checkpointed(sized_documents(docs)), **how)
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("source", sampling_key(F.col("doc_id"), quality_weight(text)).alias("key"),
                        F.struct("*").alias("document"))
    taken = _with_source(keyed, bounded_side(cuts)).select("document", times_taken().alias("times"))
    return (taken.select("document", F.explode(F.array_repeat(F.lit(0), F.col("times").cast("int"))))
            .select("document.*"))
