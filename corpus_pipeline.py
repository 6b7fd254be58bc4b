"""Prepares a corpus for training: from raw documents to the final mix of sources.

Each stage reads what its predecessor kept and returns documents with
unchanged columns. ``run`` writes every stage's result to the session's shared
work folder, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelens.llm.exact_copies import exact_copies
from quotelens.llm.jobs import held_out, table
from quotelens.llm.language_id import identify, train
from quotelens.llm.near_copies import near_copies
from quotelens.llm.phrase_index import build_index, find_passages
from quotelens.llm.source_mix import mix_sources
from quotelens.llm.tables import saved, without


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters (nulls too) and texts whose language can't be told. Documents without an id stay."""
    judged = identify(docs, train(docs.where(~held_out(5))), returned=["doc_id"])
    return without(docs, judged.where("NOT accepted").select("doc_id"))


def one_of_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the largest id of those with the same text."""
    return without(docs, exact_copies(docs, keep="largest").where("NOT kept").select("doc_id"))


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of those linked by similar fingerprints."""
    return without(docs, near_copies(docs).where("component_id <> doc_id").select("doc_id"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item, or a whole item of five to nine. Shorter ones are common phrases."""
    items = table(spark, sf_dir, "benchmark").where(F.regexp_count("text", F.lit(r"\S+")) >= 5)
    found = find_passages(build_index(docs), items)
    return without(docs, found.where("n_hit > 0").select("doc_id"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin each source's documents to its target share."""
    return mix_sources(docs)


STAGES = [
    ("language", known_language),
    ("exact copies", one_of_copies),
    ("near copies", one_of_near_copies),
    ("benchmarks", without_benchmarks),
    ("mix", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix made from the folder's documents."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
