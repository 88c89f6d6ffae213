"""Corpus pipeline: from raw documents to token ids, one operator per stage.

Each stage takes the documents that its predecessor kept and returns what goes on. All
but the last return the columns of ``documents``. ``run`` writes every stage's result as
a Parquet table in shared storage and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cnpguard.llm import ngram_jaccard, perplexity_filter, sentencepiece_scan, source_mixture, tokenizer_fertility
from cnpguard.sources.tables import read_table, write_and_reload


def keep_fluent_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose perplexity is out of line with trusted text of their language."""
    return perplexity_filter.keep_fluent(docs, read_table(spark, sf_dir, "labels"))


def keep_regular_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short and repetitive documents and those that a public tokenizer splits in unusual ways."""
    vocabulary = tokenizer_fertility.default_vocabulary()
    bands = tokenizer_fertility.trusted_bands(docs, read_table(spark, sf_dir, "labels"), vocabulary)
    return tokenizer_fertility.keep_accepted(docs, vocabulary, bands)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return ngram_jaccard.keep_one_per_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or sample documents so that the sources have their target shares of words."""
    return source_mixture.mix_documents(docs, read_table(spark, sf_dir, "labels"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix; long documents have a row per part."""
    encoded = sentencepiece_scan.encode_texts(
        docs, sentencepiece_scan.default_vocabulary(), keep=["doc_id", "lang", "source"])
    return encoded.select("document.*", "part", "token_ids", F.size("token_ids").alias("n_tokens"))


STAGES = [
    ("quality_classifier", keep_fluent_documents),
    ("quality_rules", keep_regular_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("source_mixture", mix_sources),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_reload(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
