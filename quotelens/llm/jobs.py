"""Corpus jobs over a folder of tables: one function per job, taking a session and the folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelens.llm import exact_copies, language_id, near_copies, page_text, perplexity, perspectives, phrase_index, repeated_passages, source_mix, text_scores, url_rules


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(folds: int) -> Column:
    """Whether a document belongs to the fold that models don't learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == 0


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document consists of benchmark passages of ten words, and of which items."""
    index = phrase_index.build_index(table(spark, folder, "documents"))
    found = phrase_index.find_passages(index, table(spark, folder, "benchmark"))
    items = F.col("items")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(F.array_sort(items), ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from the known languages of four fifths of them."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language_id.train(docs.where(~held_out(5)))
    return language_id.identify(docs.withColumn("held_out", held_out(5)), model, returned=["doc_id", "held_out"])


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the URL rules allow or block each page."""
    rules = spark.createDataFrame(url_rules.RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(table(spark, folder, "pages"), rules)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix with weighted sources."""
    return source_mix.mixing_plan(table(spark, folder, "documents")).drop("copies")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of identical documents, each kept once by its largest id."""
    return exact_copies.exact_copies(table(spark, folder, "documents"), keep="largest")


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingles give almost the same fingerprint."""
    return near_copies.near_copies(table(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, less the passages that an earlier one already has."""
    docs = table(spark, folder, "documents")
    return repeated_passages.without_passages(docs, repeated_passages.repeated_passages(docs))


def conversation_views(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as a training text from each participant's point of view."""
    return perspectives.speaker_views(table(spark, folder, "conversations"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, by a model trained on documents set in common page layouts."""
    texts = page_text.sample_texts(table(spark, folder, "documents"))
    return page_text.extract(table(spark, folder, "pages"), page_text.train(page_text.marked_pages(texts)))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable each document is under a model of nine tenths of them."""
    docs = table(spark, folder, "documents")
    return text_scores.score_texts(docs, ~held_out(10)).withColumn("held_out", held_out(10))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are well formed and read like their language."""
    return perplexity.quality(table(spark, folder, "documents"))
