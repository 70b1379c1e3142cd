"""Exact duplicates of documents, through an extendible-hash index kept in shared files.

Every distinct text has one entry in the index, under the 64-bit hash of the text. The index is cut
into buckets by the leading bits of the hash. A directory says which bucket holds which leading
bits: where a bucket has too many entries, the directory doubles and the bucket splits. Each task
owns a range of hashes and writes the buckets in it. Different texts with one hash stand
behind each other in the same bucket, told apart by their bytes.

All work is done by DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions.storage import new_folder
from eventlake.llm.shared import settle, text_of

WHITE_SPACE = r"[\x20\x09-\x0D]+"

#: Leading hash bits that the directory can tell apart at most, so that it has 65,536 rows at most.
MAX_DEPTH = 16


def normalised(text: Column) -> Column:
    """The text with every run of white space as one space."""
    return F.regexp_replace(text, WHITE_SPACE, " ")


def leading_bits(key: Column, depth: int) -> Column:
    """The first ``depth`` bits of a 64-bit key, as a number from 0."""
    return F.shiftrightunsigned(key, 64 - depth).cast("int") if depth else F.lit(0)


def split_directory(entries: DataFrame, bucket_entries: int) -> DataFrame:
    """The directory of an index: one row ``(slot, bucket)`` for each value of the leading 16 bits.

    It begins as one bucket for all keys. As long as a bucket has more than ``bucket_entries``
    entries, it splits in two by the next bit. ``bucket`` is the first slot that the bucket covers.
    """
    slots = entries.groupBy(leading_bits(F.col("key"), MAX_DEPTH).alias("slot")).agg(F.count("*").alias("entries"))
    # 65,536 rows at most, however many entries there are.
    counts = [0] * (1 << MAX_DEPTH)
    for row in slots.collect():
        counts[row["slot"]] = row["entries"]
    rows = []
    overfull = [(0, 1 << MAX_DEPTH)]
    while overfull:
        first, width = overfull.pop()
        if width > 1 and sum(counts[first : first + width]) > bucket_entries:
            overfull += [(first, width // 2), (first + width // 2, width // 2)]
        else:
            rows.append((first, width))
    buckets = entries.sparkSession.createDataFrame(rows, "bucket int, width int")
    return buckets.select(F.explode(F.sequence("bucket", F.col("bucket") + F.col("width") - 1)).alias("slot"), "bucket")


def build_index(documents: DataFrame, bucket_entries: int = 1 << 20, key_bits: int = 64) -> tuple[DataFrame, DataFrame]:
    """Index the distinct texts of ``documents`` (doc_id, text); returns the index and its directory.

    The index has the columns key, digest, keep_id, group_size and bucket. Copies are counted in
    the tasks that read them, before anything is shuffled, so a text with very many copies is no
    heavier than another. Grouping by the text itself compares its bytes. ``key_bits`` below 64
    shortens the hash, which makes different texts collide.
    """
    texts = documents.select("doc_id", normalised(text_of(documents)).alias("content"))
    classes = texts.groupBy("content").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    entries = settle(
        classes.select(
            text_key(F.col("content"), key_bits).alias("key"),
            F.sha2("content", 256).alias("digest"),
            "keep_id",
            "group_size",
        ),
        "text-entries",
    )
    directory = split_directory(entries, bucket_entries)
    path = new_folder(documents.sparkSession, "text-index")
    placed = entries.withColumn("slot", leading_bits(F.col("key"), MAX_DEPTH)).join(F.broadcast(directory), "slot").drop("slot")
    placed.repartitionByRange("key", "digest").sortWithinPartitions("bucket", "key").write.partitionBy("bucket").parquet(path)
    schema = entries.schema.add("bucket", "integer")
    return documents.sparkSession.read.schema(schema).parquet(path), directory


def text_key(content: Column, key_bits: int = 64) -> Column:
    """The key of a text in the index: its hash, of which the first ``key_bits`` bits count."""
    return F.xxhash64(content) if key_bits == 64 else F.shiftleft(F.shiftrightunsigned(F.xxhash64(content), 64 - key_bits), 64 - key_bits)


def exact_duplicates(documents: DataFrame, bucket_entries: int = 1 << 20, key_bits: int = 64) -> DataFrame:
    """For each row of ``documents`` (doc_id, text), the group of equal texts that it belongs to.

    Returns doc_id, keep_id (the smallest doc_id of the group), group_size, kept and text_sha256.
    Texts are equal when they are the same bytes after each run of white space has become one space.
    A null text counts as empty, and all empty texts are one group. Rows that share a doc_id each
    count. Other columns are ignored. No rows give no rows.
    """
    index, directory = build_index(documents, bucket_entries, key_bits)
    content = normalised(text_of(documents))
    rows = documents.select("doc_id", text_key(content, key_bits).alias("key"), F.sha2(content, 256).alias("digest"))
    rows = rows.withColumn("slot", leading_bits(F.col("key"), MAX_DEPTH)).join(F.broadcast(directory), "slot")
    return rows.join(index, ["bucket", "key", "digest"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
