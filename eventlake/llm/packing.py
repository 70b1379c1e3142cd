"""Packing tokenised documents into as few sequences of a fixed length as possible.

Documents are dealt to groups, and each group is packed by best fit, longest pieces first. Lower
bounds from dual feasible functions tell how many sequences a group needs at least. Where a group
used more than that, it gives up its emptiest sequences, several for each one too many; every group
gives up its emptiest one, since the last sequence of a group is seldom full. Groups exchange
what they gave up and pack it again, until no sequence is saved.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventlake.llm.merges import LETTER, NUMBER, SIGN, MergeTable, WordEncoder
from eventlake.llm.shared import settle, text_of

#: How the vocabulary splits a lower-case text into words, and the same for Latin texts.
WORD = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
LATIN_WORD = rf"'s|'t|'re|'ve|'m|'ll|'d|{LETTER}+|{NUMBER}|{SIGN}+"

#: Sequences that a group gives up for each one that it used beyond its lower bound.
EXCHANGED = 8


@lru_cache(maxsize=1)
def word_encoder(tokenizer: str) -> WordEncoder:
    """The encoder for the lower-case word vocabulary in the text of a tokenizer file.

    A Python process keeps it, with the words that it has met, for its next tasks.
    """
    content, normalizer = json.loads(tokenizer), Tokenizer.from_str(tokenizer).normalizer

    def normalised(text: str, is_latin: bool) -> str:
        return text.lower() if is_latin else normalizer.normalize_str(text)

    added = {token["content"]: token["id"] for token in content["added_tokens"]}
    return WordEncoder(MergeTable(content["model"]), re.compile(LATIN_WORD), regex.compile(WORD), added, normalised)


def cut_pieces(documents: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Each document's tokens, followed by ``end_id``, cut into pieces of ``capacity`` tokens."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = word_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), words.encode(batch["text"].to_pylist()), strict=True):
                ids += end
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[start : start + 4 * capacity]
                    rows.append((doc_id, piece, start // 4, len(part) // 4, zlib.crc32(part)))
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    texts = documents.select(F.col("doc_id").cast("long"), text_of(documents).alias("text"))
    return texts.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces by best fit, longest first: the sequence of each piece and its place there."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]  # open sequences by free places
    room = 0  # bit r is 1 if some sequence has r free places
    opened = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = room >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            target = with_room[free].pop()
            if not with_room[free]:
                room &= ~(1 << free)
        else:
            free, target, opened = capacity, opened, opened + 1
        sequence[i], offset[i] = target, capacity - free
        left = free - length
        if left:
            with_room[left].append(target)
            room |= 1 << left
    return sequence, offset


def fewest_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing can go below.

    A dual feasible function changes lengths so that whatever fits together still does; the sum of
    changed lengths, in sequences, is then a lower bound. Two families are tried: one rounds pieces
    that leave less than ``small`` places up to a whole sequence and drops those shorter than
    ``small``; one rounds lengths down to k-ths of a sequence, unless they are whole (k+1)-ths.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    total = np.concatenate([[0], np.cumsum(counts * sizes)])
    number = np.concatenate([[0], np.cumsum(counts)])
    small = np.arange(capacity // 2 + 1)
    whole = number[-1] - number[capacity - small + 1]
    between = total[capacity - small + 1] - total[small]
    best = int((whole + -(-between // capacity)).max())
    for k in range(1, 64):
        scaled = (k + 1) * sizes
        exact = scaled % capacity == 0
        # In units of 1 / (k * (k + 1)) of a sequence.
        changed = np.where(exact, scaled // capacity * k, scaled // capacity * (k + 1))
        best = max(best, -(-int((counts * changed).sum()) // (k * (k + 1))))
    return best


def pack_group(lengths: np.ndarray, capacity: int, last: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack one group: the sequence and offset of each piece, and which pieces the group gives up."""
    sequence, offset = best_fit(lengths, capacity)
    used = np.bincount(sequence, weights=lengths)
    if last:
        return sequence, offset, np.zeros(len(lengths), bool)
    surplus = len(used) - fewest_sequences(lengths, capacity)
    emptiest = np.argsort(used, kind="stable")[: 1 + EXCHANGED * surplus]
    given_up = np.zeros(len(used), bool)
    given_up[emptiest[used[emptiest] < capacity]] = True
    return sequence, offset, given_up[sequence]


def group_packer(capacity: int, turn: int, last: bool) -> Callable[[pa.Table], pa.Table]:
    """The function that packs one group of pieces in the given round."""

    def packed(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        sequence, offset, given_up = pack_group(table["length"].to_numpy(), capacity, last)
        number = (turn << 52) + (table["group"][0].as_py() << 24) + sequence
        for name, values in (("sequence_id", number), ("offset", offset), ("given_up", given_up)):
            table = table.append_column(name, pa.array(values))
        return table.drop_columns("group")

    return packed


def pack(pieces: DataFrame, capacity: int, group_pieces: int = 50_000) -> DataFrame:
    """Give each row of ``pieces`` (doc_id, piece, length and others) a sequence_id and an offset.

    A group has about ``group_pieces`` pieces. What the groups give up is dealt to new groups and
    packed again. That goes on until one group holds all that is left, or until a round saves no
    sequence; what it had exchanged then keeps its former place.
    """
    columns = pieces.columns
    placed = exchanged = None
    turn, left, given = 0, pieces.count(), 0
    while True:
        groups = -(-left // group_pieces) or 1
        dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", F.lit(turn)), F.lit(groups)))
        schema = pieces.schema.simpleString()[7:-1] + ",sequence_id:bigint,offset:bigint,given_up:boolean"
        done = settle(dealt.groupBy("group").applyInArrow(group_packer(capacity, turn, groups == 1), schema), "packed")
        # Each sequence has one piece at offset 0.
        sequences, left, next_given = done.agg(
            F.count_if(F.col("offset") == 0), F.count_if("given_up"), F.count_if(F.col("given_up") & (F.col("offset") == 0))
        ).first()
        if exchanged is not None and sequences >= given:
            return placed.unionByName(exchanged)
        final = done.where("not given_up").drop("given_up")
        placed = final if placed is None else placed.unionByName(final)
        if not left:
            return placed
        exchanged, given = done.where("given_up").drop("given_up"), next_given
        pieces = exchanged.select(columns)
        turn += 1


def packed_sequences(documents: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack the tokens of ``documents`` (doc_id, text) into sequences of ``capacity`` tokens at most.

    ``tokenizer`` is the content of a tokenizer file whose tokens don't cross white space. Returns a
    row for each piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset. Only
    documents longer than a sequence are cut. A text that is null or empty is one piece that holds
    ``end_id`` alone. Rows that share a doc_id are packed each; other columns are ignored.
    """
    return pack(settle(cut_pieces(documents, tokenizer, capacity, end_id), "pieces"), capacity)
