"""Each training-data operator over a folder of tables, with the settings used in production."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.byte_pairs import decode_documents, encode_documents
from eventlake.llm.collocations import collocations
from eventlake.llm.embedding_dedup import embedding_groups
from eventlake.llm.exact_dedup import exact_duplicates
from eventlake.llm.language import language_model, text_languages
from eventlake.llm.licenses import licence_statements
from eventlake.llm.packing import packed_sequences
from eventlake.llm.personal_data import personal_data
from eventlake.llm.quality import quality_sample
from eventlake.llm.simhash_dedup import simhash_groups


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file, a few megabytes that go along with the tasks."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def exact_document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents are the same text, and which one of them stays."""
    return exact_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))


def near_document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose fingerprints over 3-word shingles differ in two bits or fewer."""
    return simhash_groups(spark.read.parquet(f"{tables}/documents.parquet"), shingle_words=3, max_bits=2)


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Where each document has personal data."""
    return personal_data(spark.read.parquet(f"{tables}/documents.parquet"))


def document_token_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's byte-level tokens and the text decoded from them, as digests."""
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    return decode_documents(encode_documents(documents, tokenizer), tokenizer).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256")
    )


def document_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return packed_sequences(spark.read.parquet(f"{tables}/documents.parquet"), tokenizer_file("word_bpe_49k.json"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents are drawn as good text, by the labels of some of them."""
    return quality_sample(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/labels.parquet"))


def near_embedding_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of embeddings at a cosine of 0.95 or more."""
    return embedding_groups(spark.read.parquet(f"{tables}/embeddings.parquet"))


def document_licences(spark: SparkSession, tables: str) -> DataFrame:
    """The licences that each document states."""
    return licence_statements(spark.read.parquet(f"{tables}/documents.parquet"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The main language of each document. A quarter of the documents is held out: nothing is learned from them."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = text_languages(documents, language_model(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score")


def document_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """The 2000 phrases of each language that stand out most."""
    return collocations(spark.read.parquet(f"{tables}/documents.parquet"))
