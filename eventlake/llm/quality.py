"""A quality classifier by importance resampling with hashed n-gram models.

Two generative models of text are counted: one over documents labelled good, one over all
documents. A document's importance is the ratio of its probabilities under the two. Documents are
then drawn without replacement in proportion to their importance, as the top k of log importance
plus Gumbel noise, where k is the number of documents that the model of good text explains well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.shared import settle, text_of

TOKEN = re.compile(r"\w+|[^\w\s]+")

#: Stands for a token that repeats the one before it, whichever token it is.
REPEAT = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xD6E8FEB86659FD93)

#: Token hashes that a task remembers at most; it starts anew beyond that.
REMEMBERED = 400_000


class TokenHashes(dict):
    """The hash of each token met so far."""

    def __missing__(self, token: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[token] = value = xxhash.xxh3_64_intdigest(token)
        return value


def ngram_buckets(text: str, hashes: TokenHashes, bucket_bits: int) -> np.ndarray:
    """The bucket of each token and of each pair of neighbouring tokens of a text."""
    tokens = TOKEN.findall(text)
    single = np.fromiter(map(hashes.__getitem__, tokens), np.uint64, len(tokens))
    single[1:][single[1:] == single[:-1]] = REPEAT
    pairs = (single[:-1] * MIX) ^ single[1:]
    return ((np.concatenate([single, pairs]) * MIX) >> np.uint64(64 - bucket_bits)).astype(np.int64)


def ngram_model(documents: DataFrame, good: DataFrame, bucket_bits: int) -> np.ndarray:
    """For each bucket, the log of its probability in good text over that in all text.

    ``good`` is a small table of the doc_id of good documents. Every task counts its own documents
    and passes on one row for each bucket, so that a fixed number of sums reaches the driver.
    """
    size = 1 << bucket_bits

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts = TokenHashes(), np.zeros((2, size), np.int64)
        for batch in batches:
            for text, is_good in zip(batch["text"], batch["good"].to_pylist(), strict=True):
                found = np.bincount(ngram_buckets(text.as_py(), hashes, bucket_bits), minlength=size)
                counts[0] += found
                if is_good:
                    counts[1] += found
        used = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[0][used]), pa.array(counts[1][used])], ["bucket", "raw", "target"])

    flagged = good.select(F.col("doc_id").alias("good_id")).distinct()
    rows = documents.select("doc_id", text_of(documents).alias("text"))
    rows = rows.join(F.broadcast(flagged), F.col("doc_id") == F.col("good_id"), "left")
    sums = (
        rows.select("text", F.col("good_id").isNotNull().alias("good"))
        .mapInArrow(counted, "bucket long, raw long, target long")
        .groupBy("bucket")
        .agg(F.sum("raw"), F.sum("target"))
        .collect()
    )
    counts = np.ones((2, size))
    for bucket, raw, target in sums:
        counts[:, bucket] += raw, target
    raw, target = counts / counts.sum(axis=1, keepdims=True)
    return np.log(target / raw)


def good_sample(labels: DataFrame, most: int) -> DataFrame:
    """About ``most`` of the documents labelled as of good quality and not toxic, or all if there are fewer.

    The choice goes by a hash of doc_id, so that it is the same in each run.
    """
    good = labels.where((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).select("doc_id")
    steps = 1 << 30
    share = min(1.0, most / max(1, good.count()))
    return good.where(F.pmod(F.xxhash64("doc_id"), F.lit(steps)) < int(share * steps))


def kth_largest(scores: DataFrame, column: str, k: int, bins: int = 4096) -> int:
    """The k-th largest of a column of whole numbers.

    Each pass counts the values in equal bins and goes on in the bin that holds the k-th, so the
    driver sees a few thousand counts however many rows there are.
    """
    low, high = scores.agg(F.min(column), F.max(column)).first()
    while low < high:
        width = (high - low) // bins + 1
        rows = scores.where(F.col(column).between(low, high)).groupBy(F.expr(f"({column} - ({low})) div {width}").alias("bin")).count()
        for number, count in sorted(rows.collect(), reverse=True):
            if k <= count:
                break
            k -= count
        low, high = low + number * width, min(high, low + (number + 1) * width - 1)
    return low


def quality_sample(documents: DataFrame, labels: DataFrame, bucket_bits: int = 14, labelled: int = 50_000, margin: float = 5.0, temperature: float = 1.0, seed: int = 7) -> DataFrame:
    """Draw the good documents from ``documents`` (doc_id, text), given ``labels`` (doc_id, quality, toxic).

    Returns for each row doc_id, log_importance, sampling_key and kept. The model of good text is
    fitted on about ``labelled`` good documents at most, all else on all rows. k counts the
    documents that have a token and are at most e^``margin`` times less likely as good text than as any text.
    ``temperature`` scales the noise: 1 draws in proportion to importance, and the nearer to 0, the
    surer the most important documents are drawn. Rows whose sampling
    key ties with the last one drawn are all kept. A text that is null or has no tokens has a null
    log importance and isn't kept. Without good labels nothing tells good from bad, and
    all documents with a token are kept. Other columns are ignored; no rows give no rows.
    """
    good = good_sample(labels, labelled)
    if good.isEmpty():
        return documents.select(
            "doc_id", F.lit(0.0).alias("log_importance"), F.lit(0.0).alias("sampling_key"), text_of(documents).rlike(r"\S").alias("kept")
        )
    ratios = documents.sparkSession.sparkContext.broadcast(ngram_model(documents, good, bucket_bits))

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = TokenHashes()
        for batch in batches:
            buckets = (ngram_buckets(text.as_py(), hashes, bucket_bits) for text in batch["text"])
            sums = [float(ratios.value[found].sum()) if len(found) else None for found in buckets]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sums, pa.float64())], ["doc_id", "log_importance"])

    texts = documents.select(F.col("doc_id").cast("long"), text_of(documents).alias("text"))
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    scores = texts.mapInArrow(weighed, "doc_id long, log_importance double")
    scores = scores.withColumn("sampling_key", F.round((F.col("log_importance") - temperature * F.log(-F.log(uniform))) * 1e6).cast("long"))
    scores = settle(scores, "importance")
    k = scores.where(F.col("log_importance") > -margin).count()
    last = kth_largest(scores, "sampling_key", k) if k else 0
    kept = F.coalesce(F.col("sampling_key") >= last, F.lit(False)) if k else F.lit(False)
    return scores.select("doc_id", "log_importance", (F.col("sampling_key") / 1e6).alias("sampling_key"), kept.alias("kept"))
