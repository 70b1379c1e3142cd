"""Stretches of a text that repeat a sequence of words three times or more.

In a stretch with period q, each word equals the one q places on. Such a stretch is at least three
periods and 24 words long, so the words that have an equal one q places on are 2q in a row, and 16
or more. A sequence of that length therefore occurs again at distance q. The sequences of a text are
indexed, equal ones in it are paired, and each pair is extended both ways as long as words agree.

Pairs are taken by ranges of distances. In each range a sequence is paired with its nearest
occurrence only: if an even nearer one than at distance q had the same words, the stretch would
have a shorter period than q, since two periods of a long enough text have a common one.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.shared import small_batches, text_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")

#: The shortest stretch in words, and in periods.
SHORTEST, PERIODS = 24, 3

#: Every stretch has equal sequences of this many words at a distance of one period.
SEED = 16

MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93))
RUN = "struct<start: long, length: long, period: long>"


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A hash for each pair of hashes."""
    both = (left * MIX[0]) ^ (right + MIX[1])
    both ^= both >> np.uint64(32)
    both *= MIX[1]
    return both ^ (both >> np.uint64(29))


class Sequences:
    """Hashes of all sequences of a given length in a row of word numbers."""

    def __init__(self, words: np.ndarray):
        single = words.astype(np.uint64)
        self.doubled = [joined(single, single)]

    def of(self, length: int) -> np.ndarray:
        """The hash of the sequence that begins at each word, as far as there is a whole one."""
        power = length.bit_length() - 1
        while len(self.doubled) <= power:
            half = 1 << (len(self.doubled) - 1)
            last = self.doubled[-1]
            self.doubled.append(joined(last[:-half], last[half:]))
        part, rest = self.doubled[power], length - (1 << power)
        return joined(part[: len(part) - rest], part[rest:])


def agreeing(left: np.ndarray, right: np.ndarray) -> int:
    """How many words agree from the beginning."""
    most, done, step = min(len(left), len(right)), 0, 64
    while done < most:
        differs = left[done : min(done + step, most)] != right[done : min(done + step, most)]
        if differs.any():
            return done + int(differs.argmax())
        done, step = done + step, step * 2
    return most


def repeats_within(words: np.ndarray, start: int, period: int) -> bool:
    """Whether the ``period`` words from ``start`` are themselves a repeated shorter sequence."""
    once = words[start : start + period]
    return any(period % part == 0 and (once[part:] == once[:-part]).all() for part in range(1, period // 2 + 1))


def periodic_stretches(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and shortest period of each stretch that can't be extended, by start, then period."""
    n, found = len(words), []
    if n < SHORTEST:
        return found
    sequences, covered = Sequences(words), defaultdict(int)
    nearest, furthest = 1, SHORTEST // PERIODS
    while nearest * PERIODS <= n:
        hashes = sequences.of(max(SEED, 2 * nearest))
        order = np.argsort(hashes, kind="stable")
        ranked = hashes[order]
        same = ranked[1:] == ranked[:-1]
        if not same.any():
            break  # Longer sequences don't occur twice either.
        # Number equal sequences alike, so that number and place together sort as one key.
        number = np.concatenate([[0], (~same).cumsum()])
        keys = number * n + order
        partner = np.searchsorted(keys, keys + nearest)
        inside = partner < len(keys)
        at, to = np.flatnonzero(inside), partner[inside]
        pairs = (number[at] == number[to]) & (order[to] - order[at] <= furthest)
        begins = order[at[pairs]]
        lags = order[to[pairs]] - begins
        turn = np.lexsort((begins, lags))
        begins, lags = begins[turn], lags[turn]
        # A pair one word behind another of the same distance is in the same stretch.
        new = np.ones(len(turn), bool)
        new[1:] = (np.diff(begins) != 1) | (np.diff(lags) != 0)
        for begin, lag in zip(begins[new].tolist(), lags[new].tolist(), strict=True):
            if begin < covered[lag]:
                continue
            start = begin - agreeing(words[:begin][::-1], words[lag : begin + lag][::-1])
            end = begin + agreeing(words[begin:], words[begin + lag :])
            covered[lag] = max(end, begin + 1)
            length = end - start + lag
            if length >= max(SHORTEST, PERIODS * lag) and not repeats_within(words, start, lag):
                found.append((start, length, lag))
        nearest = furthest + 1
        furthest = nearest + nearest // 2
    return sorted(found, key=lambda run: (run[0], run[2]))


def periodic_runs(documents: DataFrame) -> DataFrame:
    """Repeated stretches of ``documents`` (doc_id, text), and the text with each sequence once.

    Returns for each row doc_id, runs and text. ``runs`` has the number of the first word (from 0), the
    length and the shortest period of each stretch, in words, by start, then period. ``text`` has the
    words that are in no stretch behind its first period, with one space between them. A null text
    counts as empty and has no runs. Other columns are ignored; no rows give no rows.
    """

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
        for batch in small_batches(batches):
            runs, texts, numbers = [], [], defaultdict()
            numbers.default_factory = numbers.__len__
            for text in batch["text"]:
                words = WORD.findall(text.as_py())
                found = periodic_stretches(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
                if found:
                    kept = np.ones(len(words), bool)
                    for start, length, period in found:
                        kept[start + period : start + length] = False
                    words = [words[i] for i in np.flatnonzero(kept)]
                runs.append([{"start": start, "length": length, "period": period} for start, length, period in found])
                texts.append(" ".join(words))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(runs, pa.list_(run)), pa.array(texts, pa.string())], ["doc_id", "runs", "text"])

    texts = documents.select(F.col("doc_id").cast("long"), text_of(documents).alias("text"))
    return texts.mapInArrow(searched, f"doc_id long, runs array<{RUN}>, text string")
