"""Cleaning a document table for training, from raw documents to packed sequences.

Each stage takes the documents that the stage before it kept. ``run`` writes
the result of every stage as Parquet and reads it again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetqc.llm import decontamination, packing, queries, simhash, surrogates, toxicity
from fleetqc.llm.tables import read
from fleetqc.session import new_run_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that their nearest labelled examples call toxic."""
    labels = read(spark, folder, "labels").select("doc_id", "toxic")
    return toxicity.without_toxic(docs, toxicity.train(docs, labels))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints are linked."""
    return simhash.one_of_each(docs, width=3, radius=3)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that share ten words in a row with a benchmark item."""
    key = F.xxhash64("doc_id", "text")
    found = decontamination.benchmark_hits(docs.select(key.alias("key"), "text"), read(spark, folder, "benchmark"), id_col="key")
    hit = found.where("contaminated").select(F.col("doc_id").alias("_hit")).distinct()
    return docs.join(hit, key == F.col("_hit"), "left_anti")


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put surrogates in place of personal data; ``n_chars`` follows the new text."""
    others = F.struct(*[c for c in docs.columns if c != "text"])
    new = surrogates.replace_personal_data(
        docs.select(others.alias("others"), "text"), queries.surrogate_key(), id_col="others"
    )
    columns = [F.col("text") if c == "text" else F.col("doc_id")[c].alias(c) for c in docs.columns]
    new = new.select(*columns)
    return new.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else new


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into training sequences of at most 1,024."""
    return packing.pack(docs, queries.byte_bpe_tokenizer(), capacity=1024)


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("personal data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the packed pieces."""
    docs, folder = read(spark, sf_dir, "documents"), new_run_dir(spark, "corpus_pipeline")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
