"""Queries that apply the corpus operators to the tables of a data folder.

Each takes ``(spark, data_dir)`` and runs over whole tables: ``documents`` (doc_id, text,
lang, source, n_chars), ``benchmark`` (item_id, text), ``labels`` (doc_id, quality) and
``pages`` (page_id, url, html).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fennec.llm import byte_pairs, decontamination, exact_dedup, html_text, jaccard_join, katz, pseudonyms
from fennec.llm import lexical_search, quality, sharding, substring_dedup, vector_search
from fennec.session import query
from fennec.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


@query
def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    return html_text.extract_main_text(read_table(spark, data_dir, "pages"))


@query
def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the document of equal text that stays, and how many share the text."""
    return exact_dedup.duplicate_groups(read_table(spark, data_dir, "documents"))


@query
def pseudonymised_documents(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """Every document with its personal numbers, dates and addresses replaced by pseudonyms.

    The key comes from the argument or the environment variable PSEUDONYM_KEY; without
    either a key is drawn for this call alone, so that nobody can reverse its result.
    """
    key = key or os.environ.get("PSEUDONYM_KEY") or os.urandom(16).hex()
    return pseudonyms.pseudonymise(read_table(spark, data_dir, "documents").select("doc_id", "text"), key)


@query
def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, and whether it is good enough to keep."""
    return quality.quality_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


@query
def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats passages of the benchmark."""
    return decontamination.contamination_report(read_table(spark, data_dir, "documents"),
                                                read_table(spark, data_dir, "benchmark"))


@query
def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in one of eight shards of nearly equal bytes."""
    return sharding.balanced_shards(read_table(spark, data_dir, "documents"))


@query
def token_round_trip(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token count and digests of the token ids and of the decoded text of every document."""
    return byte_pairs.round_trip_digests(read_table(spark, data_dir, "documents"), tokenizer or default_tokenizer())


@query
def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is left once passages of 35 words that occur again are removed."""
    return substring_dedup.remove_repeats(read_table(spark, data_dir, "documents"), with_text=False)


@query
def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of documents that share at least 80 % of their five-word sequences, for every document."""
    return jaccard_join.near_duplicate_groups(read_table(spark, data_dir, "documents"))


@query
def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a Katz model of six sevenths of them.

    A document is held out when the CRC-32 of its id, written as text, leaves 2 modulo 7;
    one without an id is not.
    """
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7 == 2
    return katz.score_texts(read_table(spark, data_dir, "documents"), held_out)


@query
def best_documents_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, by word search."""
    return lexical_search.best_documents(read_table(spark, data_dir, "documents"),
                                         read_table(spark, data_dir, "benchmark"))


@query
def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors of highest inner product for every 50th vector, in steps of 1/256."""
    return vector_search.nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0,
                                         scale=256.0)
