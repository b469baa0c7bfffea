"""From raw documents to packed training tokens, in five stages.

Each stage takes what the one before it kept and passes its own decisions on;
in between the documents are written as Parquet to the shared folder, so a
lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtide.llm import decontamination, mixing, quality_rules, simhash_dedup, token_files
from logtide.llm.queries import tokenizer_file
from logtide.llm.tables import read_table
from logtide.session import shared_dir


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    model = quality_rules.fit_quality(docs, read_table(spark, folder, "labels"))
    return quality_rules.keep_good_documents(docs, model)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash_dedup.keep_one_of_each_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.without_benchmark_passages(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source gets its share of words."""
    return mixing.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the mix into packed binary files; returns what they hold by document."""
    return token_files.token_file_digest(docs, tokenizer_file())


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicate removal", keep_one_copy),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    root = shared_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
