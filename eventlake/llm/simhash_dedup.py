"""Near duplicates of documents by the distance of their 64-bit SimHash fingerprints.

Fingerprints at most two bits apart agree in at least six of their eight bytes. Each distinct
fingerprint is therefore filed under the 28 choices of six bytes, and only fingerprints in one file
are compared. The other two bytes can take 65,536 values, so no file is ever larger, whatever the
documents are like.

Inside a file the fingerprints lie bit by bit: one long integer per bit position, with a lane for
each fingerprint. Comparing one fingerprint with the whole file takes a few operations on these
integers, which count the differing bits of all lanes at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.components import components
from eventlake.llm.shared import settle, sorted_groups, text_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ASCII_LOWER = str.maketrans(UPPER, LOWER)

#: Shingles whose bits are summed at once, which bounds the memory that a long text takes.
SHINGLE_BLOCK = 1 << 16


def fingerprint(text: str, shingle_words: int) -> int:
    """The SimHash of a text: a bit is 1 if it is 1 in over half of the hashes of its word shingles."""
    words = WORD.findall(text.translate(ASCII_LOWER))
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(" ".join(run).encode(), 42) for run in runs), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLE_BLOCK):
        block = hashes[start : start + SHINGLE_BLOCK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``documents`` (doc_id, text) as rows of doc_id and fingerprint, the latter a signed 64-bit number."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(text.as_py(), shingle_words) for text in batch["text"]), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    texts = documents.select(F.col("doc_id").cast("long"), text_of(documents).alias("text"))
    return texts.mapInArrow(hashed, "doc_id long, fingerprint long")


def bit_planes(prints: list[int], positions: list[int]) -> list[int]:
    """For each bit position one integer, whose bit i is that bit of the i-th fingerprint."""
    planes = []
    for position in positions:
        digits = "".join("1" if value >> position & 1 else "0" for value in reversed(prints))
        planes.append(int(digits, 2))
    return planes


def within(planes: list[int], positions: list[int], value: int, lanes: int, radius: int) -> int:
    """Those of the wanted ``lanes`` that differ from ``value`` in at most ``radius`` bits.

    ``counts[k]`` holds the lanes with more than k differing bits so far; a carry moves a lane up.
    The planes that are left are skipped once no wanted lane is inside the radius.
    """
    counts = [0] * (radius + 1)
    for plane, position in zip(planes, positions, strict=True):
        carry = (~plane if value >> position & 1 else plane) & lanes
        for k in range(radius + 1):
            counts[k], carry = counts[k] | carry, counts[k] & carry
        lanes &= ~counts[radius]
        if not lanes:
            break
    return lanes


def linked_lanes(prints: list[int], positions: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that connect all fingerprints of one file that are connected through steps within the radius.

    Each lane is compared once with those not reached yet, so there are fewer links than lanes.
    """
    planes = bit_planes(prints, positions)
    left = (1 << len(prints)) - 1
    links = []
    while left:
        root = (left & -left).bit_length() - 1
        left &= left - 1
        reached = [root]
        while reached and left:
            found = within(planes, positions, prints[reached.pop()], left, radius)
            left &= ~found
            for lane in lanes_of(found):
                links.append((root, lane))
                reached.append(lane)
    return links


def lanes_of(bits: int) -> list[int]:
    """The positions of the bits that are 1."""
    if bits.bit_count() < 8:
        lanes = []
        while bits:
            lanes.append((bits & -bits).bit_length() - 1)
            bits &= bits - 1
        return lanes
    raw = np.frombuffer(bits.to_bytes(bits.bit_length() // 8 + 1, "little"), np.uint8)
    return np.flatnonzero(np.unpackbits(raw, bitorder="little")).tolist()


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` between the nodes of distinct fingerprints that are ``max_bits`` apart at most.

    ``prints`` has the columns node and fingerprint. Links that follow from others may be left out,
    so that dense groups give no more links than they have members.
    """
    choices = list(combinations(range(8), max_bits))
    files = F.array(
        *(
            F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(_kept_bytes(left_out))).alias("kept"))
            for i, left_out in enumerate(choices)
        )
    )
    filed = prints.select("node", "fingerprint", F.explode(files).alias("file")).select("file.choice", "file.kept", "node", "fingerprint")
    positions = [[8 * byte + bit for byte in left_out for bit in range(8)] for left_out in choices]

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in sorted_groups(batches, ["choice", "kept"]):
            values = [value & (1 << 64) - 1 for value in file["fingerprint"].to_pylist()]
            links = linked_lanes(values, positions[file["choice"][0].as_py()], max_bits)
            nodes, pairs = file["node"].to_numpy(), np.array(links, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(nodes[pairs[:, 0]]), pa.array(nodes[pairs[:, 1]])], ["a", "b"])

    return filed.repartition("choice", "kept").sortWithinPartitions("choice", "kept").mapInArrow(compared, "a long, b long")


def _kept_bytes(left_out: tuple[int, ...]) -> int:
    """A mask, as a signed 64-bit number, of all bytes but those left out."""
    mask = (1 << 64) - 1
    for byte in left_out:
        mask &= ~(255 << 8 * byte)
    return mask - (1 << 64) if mask >> 63 else mask


def simhash_groups(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """For each row of ``documents`` (doc_id, text) its fingerprint and its group of near duplicates.

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id, the smallest doc_id that can
    be reached over fingerprints ``max_bits`` apart or less. A text with fewer words than a shingle
    is one shingle; a null text or one without words has fingerprint zero and is linked like any
    other. Letters A to Z count as lower case. Other columns are ignored, and no rows give no rows.
    """
    prints = settle(fingerprints(documents, shingle_words), "fingerprints")
    distinct = settle(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    groups = components(fingerprint_links(distinct, max_bits))
    named = settle(
        distinct.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id")),
        "fingerprint-groups",
    )
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
