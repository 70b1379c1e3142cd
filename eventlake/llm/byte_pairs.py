"""Byte-pair encoding and decoding of texts with a public byte-level vocabulary."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.merges import LETTER, NUMBER, SIGN, MergeTable, WordEncoder, byte_letters
from eventlake.llm.shared import small_batches, text_of

#: How the vocabulary splits a text into words: the pattern published with it, and the same for Latin texts.
WORD = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LATIN_WORD = rf"""'s|'t|'re|'ve|'m|'ll|'d| ?{LETTER}+| ?{NUMBER}+| ?{SIGN}+|\s+(?!\S)|\s+"""

#: Words that a Python process remembers. Encoding and decoding in one go takes two processes for each task.
REMEMBERED = 150_000


class BytePairs:
    """Encoder for the vocabulary in the text of a tokenizer file."""

    def __init__(self, tokenizer: str):
        content = json.loads(tokenizer)
        added = {token["content"]: token["id"] for token in content["added_tokens"]}
        merges = MergeTable(content["model"])
        self.encode = WordEncoder(merges, re.compile(LATIN_WORD), regex.compile(WORD), added, remembered=REMEMBERED).encode


class TokenBytes:
    """Decoder for the vocabulary in the text of a tokenizer file."""

    def __init__(self, tokenizer: str):
        content = json.loads(tokenizer)
        added = {token["content"]: token["id"] for token in content["added_tokens"]}
        letters = {letter: b for b, letter in byte_letters().items()}
        self.tokens = {number: bytes(letters[c] for c in token) for token, number in content["model"]["vocab"].items()}
        self.tokens |= {number: token.encode() for token, number in added.items()}

    def decode(self, ids: bytes) -> str:
        """The text of token ids; bytes that aren't valid UTF-8 become the replacement character."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def byte_pairs(tokenizer: str) -> BytePairs:
    """The encoder of a vocabulary. A Python process keeps it, with the words that it has met, for its next tasks."""
    return BytePairs(tokenizer)


@lru_cache(maxsize=1)
def token_bytes(tokenizer: str) -> TokenBytes:
    """The decoder of a vocabulary, kept likewise."""
    return TokenBytes(tokenizer)


def encode_documents(documents: DataFrame, tokenizer: str) -> DataFrame:
    """The tokens of each row of ``documents`` (doc_id, text), for the vocabulary in ``tokenizer``.

    ``tokenizer`` is the text of a byte-level tokenizer file. Returns doc_id, n_tokens and ids, the
    token ids as little-endian unsigned 32-bit numbers. A null text counts as empty and has no
    tokens. Rows that share a doc_id each give a row; other columns are ignored.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(tokenizer)
        for batch in small_batches(batches):
            ids = list(pairs.encode(batch["text"].to_pylist()))
            counts = pa.array([len(each) // 4 for each in ids], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], counts, pa.array(ids, pa.binary())], ["doc_id", "n_tokens", "ids"])

    texts = documents.select(F.col("doc_id").cast("long"), text_of(documents).alias("text"))
    return texts.mapInArrow(encoded, "doc_id long, n_tokens long, ids binary")


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded``, as made by encode_documents, with the column text decoded from ids."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = token_bytes(tokenizer)
        for batch in small_batches(batches):
            texts = pa.array([vocabulary.decode(ids.as_py()) for ids in batch["ids"]], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], ["doc_id", "n_tokens", "ids", "text"])

    columns = encoded.select("doc_id", "n_tokens", "ids")
    return columns.mapInArrow(decoded, "doc_id long, n_tokens long, ids binary, text string")
