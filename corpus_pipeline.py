"""From raw documents to packed training sequences, in five stages.

Each stage works on what the one before it kept, and its result is written before the next begins.
All but the last return documents with the columns that they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.exact_dedup import exact_duplicates
from eventlake.llm.packing import packed_sequences
from eventlake.llm.personal_data import mask_personal_data
from eventlake.llm.quality import quality_sample
from eventlake.llm.queries import tokenizer_file
from eventlake.llm.shared import settle
from eventlake.llm.simhash_dedup import simhash_groups


def only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in the single column of ``kept``. Rows that share a doc_id stay together."""
    return docs.join(kept.toDF("kept_id"), docs["doc_id"] == F.col("kept_id"), "left_semi")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier draws as good text."""
    drawn = quality_sample(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return only(docs, drawn.where("kept").select("doc_id"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with the same text."""
    return only(docs, exact_duplicates(docs).where("kept").select("doc_id"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with nearly the same fingerprint."""
    groups = simhash_groups(docs, shingle_words=3, max_bits=2)
    return only(docs, groups.where("doc_id = component_id").select("doc_id"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the kind of personal data in its place."""
    return mask_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where the tokens of each document go in the training sequences."""
    return packed_sequences(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = settle(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
