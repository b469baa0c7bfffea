"""Ready-to-run jobs: each takes a session and the folder of corpus tables.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from logtide.llm import (collocations, credentials, decontamination, license_templates, main_text, mixing,
                         quality_rules, simhash_dedup, token_files, toxicity, url_templates, warc_archive)
from logtide.llm.tables import read_table


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that documents name or quote, to leave out text that may not be used."""
    return license_templates.license_scan(read_table(spark, folder, "documents"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Places of passwords, keys and other parts of credentials in documents, to be masked."""
    return credentials.secret_scan(read_table(spark, folder, "documents"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How often a mix by source weights takes each document, and the words that gives."""
    return mixing.mix_sizes(read_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics, likelihood-ratio score and verdict of every document."""
    docs = read_table(spark, folder, "documents")
    model = quality_rules.fit_quality(docs, read_table(spark, folder, "labels"))
    return quality_rules.score_documents(docs, model)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, so that they can be left out of training."""
    return decontamination.benchmark_passages(read_table(spark, folder, "documents"),
                                              read_table(spark, folder, "benchmark"))


def archive_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as compressed WARC files and describe what reading them back gives."""
    return warc_archive.archive_digest(read_table(spark, folder, "pages"))


def main_text_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, without what surrounds it."""
    return main_text.extract_pages(read_table(spark, folder, "pages"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to allow or block by their URL."""
    return url_templates.url_verdicts(read_table(spark, folder, "pages"))


def token_file_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize all documents into packed binary files and describe what reading them back gives."""
    return token_files.token_file_digest(read_table(spark, folder, "documents"), tokenizer_file())


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and its group of near copies."""
    return simhash_dedup.near_duplicates(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is abusive, learned from labelled documents."""
    docs = read_table(spark, folder, "documents")
    return toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, read_table(spark, folder, "labels")))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Phrases of each language whose words belong together, to find names, idioms and boilerplate."""
    return collocations.collocations(read_table(spark, folder, "documents"))
