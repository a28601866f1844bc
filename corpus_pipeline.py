"""From raw documents to tokens: the stages that prepare a training corpus.

Every stage works on all documents that the stage before it kept. All but the
last return rows with the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.llm import byte_pairs, exact_dedup, language_id, mixing, near_dedup
from pickwise.session import cut_lineage, load_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language (null texts and those without letters); fill in missing languages."""
    return language_id.keep_known(docs)


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.keep_last_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dedup.keep_firsts(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources come near their target weights."""
    return mixing.repeat_taken(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, ``ids`` (little-endian, 32 bits each) and ``n_tokens`` of every document of the mix."""
    return byte_pairs.encode(docs).withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("language", known_language),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("source mix", mixed_sources),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each result stored and read again by the next stage."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
