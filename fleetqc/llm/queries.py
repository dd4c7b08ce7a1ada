"""The operators applied to a folder of corpus tables, one function for each job.

Tokenizer files are looked up in the folder that the environment variable
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetqc.llm import (
    decontamination,
    language,
    language_model,
    neighbours,
    packing,
    secret_scan,
    simhash,
    surrogates,
    token_counts,
    toxicity,
    warc,
)
from fleetqc.llm.tables import read
from fleetqc.session import new_run_dir


def byte_bpe_tokenizer() -> str:
    """Path of the byte-level BPE tokenizer with 50,257 ids."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def fold(folds: int) -> Column:
    """The fold of a document, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; fold 2 of 4 is held out of training."""
    docs = read(spark, folder, "documents")
    held_out = fold(4) == 2
    found = language.identify(docs, language.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where all documents lie in training sequences of at most 1,024 tokens, with checksums of their token ids."""
    return packing.pack(read(spark, folder, "documents"), byte_bpe_tokenizer(), capacity=1024).drop("ids")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; fold 0 of 5 is held out of training."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    held_out = fold(5) == 0
    found = toxicity.score(docs, toxicity.train(docs, labels.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted", "evidence")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1,024 tokens."""
    return token_counts.count_tokens(read(spark, folder, "documents"), byte_bpe_tokenizer(), limit=1024)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(read(spark, folder, "documents"), width=3, radius=3)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in ten-word runs of benchmark items, and those items."""
    found = decontamination.benchmark_hits(read(spark, folder, "documents"), read(spark, folder, "benchmark"), span=10)
    items = F.sha2(F.array_join("items", ","), 256)
    n_items = F.size("items").cast("long")
    return found.select("doc_id", "n_words", "n_hit", n_items.alias("n_items"), items.alias("items_sha256"), "contaminated")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = read(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind, and their places as ``kind:start:end``."""
    docs = read(spark, folder, "documents")
    found = secret_scan.find_secrets(docs, secret_scan.train(secret_scan.samples(docs)))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in secret_scan.KINDS],
        F.sha2(places(F.filter("secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        places(F.col("secrets")).alias("spans"),
    )


def surrogate_key() -> str:
    """The secret key of the surrogates, from the environment variable ``SURROGATE_KEY``.

    Without it every run takes a new random key: nobody can work out the
    surrogates, and those of different runs do not match.
    """
    return os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)


def documents_with_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with surrogates in place of personal data."""
    return surrogates.replace_personal_data(read(spark, folder, "documents"), surrogate_key())


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document by the n-gram counts of all documents."""
    return language_model.score(read(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """How each page lies in web archives: its payload's size and digest, and the page it repeats.

    Writes the archives, reads them back and returns the index of their captures.
    """
    archive = f"{new_run_dir(spark, 'warc')}/archive"
    warc.write(read(spark, folder, "pages"), archive)
    return warc.capture_index(warc.read(spark, archive)).select(
        F.col("id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
        "url_key",
    )
