"""Prepares a document corpus for training: five filters and the tokenizer, one after the other.

Each stage is a function of (spark, docs, data folder). Its result is written as Parquet
and read again as the next stage's documents, so a stopped run loses one stage at most.

1. quality: documents that the co-trained classifier rejects go;
2. exact duplicates: of equal texts the smallest id stays;
3. near duplicates: of each group that shares 80 % of its word 5-grams one document stays;
4. benchmark: documents with a passage of a test item go;
5. tokens: texts are encoded, and the text column is what the token ids decode to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fennec.llm import byte_pairs, decontamination, exact_dedup, jaccard_join, quality
from fennec.llm.queries import default_tokenizer
from fennec.session import new_work_dir, prepare
from fennec.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    prepare(spark)
    return quality.keep_good(docs, read_table(spark, data_dir, "labels"))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    prepare(spark)
    return exact_dedup.drop_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    prepare(spark)
    return jaccard_join.drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    prepare(spark)
    return decontamination.remove_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    prepare(spark)
    return byte_pairs.encode(docs, default_tokenizer(), decoded=True)


STAGES = [
    ("quality", keep_good_quality),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_passages),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    folder = new_work_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for step, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{step}")
        docs = spark.read.parquet(f"{folder}/{step}")
    return docs
