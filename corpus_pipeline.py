"""From raw documents to training tokens.

Toxic documents go, then lines and documents that repeat earlier ones, then benchmark
passages; what is left is encoded. Each stage works on what the one before has kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm import decontaminate, lines, simhash, tokens, toxicity
from pemonth.session import materialize


def without_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the labelled ones do not show to be toxic."""
    return toxicity.remove_toxic(docs, spark.read.parquet(f"{root}/labels.parquet"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the lines that an earlier line resembles."""
    return lines.drop_repeated_lines(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with every passage of the benchmark cut out."""
    return decontaminate.remove_benchmark(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def tokenized(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with their packed token ids, and whether these decode to the exact text."""
    ranks = tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], tokens.RANK_FILE))
    decoded = tokens.encode_and_decode(docs, ranks)
    exact = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return decoded.withColumn("exact", exact).drop("decoded")


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeated_lines),
    ("near-duplicates", without_near_duplicates),
    ("benchmark passages", without_benchmarks),
    ("tokens", tokenized),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over `<root>/documents.parquet`, each written to the shared folder."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
