"""The languages of a text, span by span.

Each word gets a score for each language from the character sequences in it. Its script narrows
the languages down first: only those that were seen to use that script can have the word. The
sequence of languages with the best sum of scores, less a penalty for each switch, labels the words.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.shared import small_batches, text_of

#: Words, and what stands between them.
PARTS = re.compile(r"[^\W\d_]+|[\W\d_]+")
WORD = re.compile(r"[^\W\d_]+")

#: First and last code point of the letters of each script.
SCRIPT_RANGES = {
    "latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)],
    "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F)],
    "armenian": [(0x530, 0x58F)],
    "hebrew": [(0x590, 0x5FF)],
    "arabic": [(0x600, 0x6FF), (0x750, 0x77F)],
    "devanagari": [(0x900, 0x97F)],
    "bengali": [(0x980, 0x9FF)],
    "tamil": [(0xB80, 0xBFF)],
    "telugu": [(0xC00, 0xC7F)],
    "thai": [(0xE00, 0xE7F)],
    "georgian": [(0x10A0, 0x10FF)],
    "ethiopic": [(0x1200, 0x137F)],
    "kana": [(0x3040, 0x30FF)],
    "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
}
SCRIPTS = [*SCRIPT_RANGES, "other"]

#: A language uses a script if at least this share of its letters is in it.
SCRIPT_SHARE = 0.01

#: No word counts for more than this against a language, in units of log probability.
LOWEST = -8.0

#: Words whose scores a task remembers; it starts anew with the next text beyond that.
REMEMBERED = 200_000

MIX = np.uint64(0x9E3779B97F4A7C15)
SPAN = "struct<start: int, end: int, lang: string>"


def letter_tables() -> tuple[np.ndarray, np.ndarray]:
    """For each code point, whether it is a letter, and the number of its script."""
    letters = np.fromiter((chr(code).isalpha() for code in range(0x110000)), bool, 0x110000)
    scripts = np.full(0x110000, SCRIPTS.index("other"), np.uint8)
    for name, ranges in SCRIPT_RANGES.items():
        for first, last in ranges:
            scripts[first : last + 1] = SCRIPTS.index(name)
    return letters, scripts


class WordShapes:
    """What is counted in each of some words: sequences of characters, letters and the script."""

    def __init__(self, words: list[str], tables: tuple[np.ndarray, np.ndarray], buckets: int):
        codes = np.frombuffer("".join(f"<{word}>" for word in words).lower().encode("utf-32-le"), np.uint32)
        begins = codes == ord("<")
        number = begins.cumsum() - 1
        found, hashes = [], codes.astype(np.uint64)
        for n in (2, 3, 4):
            hashes = (hashes[:-1] * MIX) ^ codes[n - 1 :]
            inside = number[: len(hashes)] == number[n - 1 :]
            found.append((number[: len(hashes)][inside], ((hashes[inside] * MIX) >> np.uint64(33)) % np.uint64(buckets)))
        #: The word and the bucket of each sequence of two to four characters, the ends of the word included.
        self.words = np.concatenate([words for words, _ in found])
        self.buckets = np.concatenate([values for _, values in found]).astype(np.int64)
        self.letters = np.bincount(number, tables[0][codes], len(words)).astype(np.int64)
        #: A word's script is that of its first character.
        self.scripts = tables[1][codes[1:][begins[:-1]]]


@dataclass
class LanguageModel:
    """What tells languages apart: one column for each language, in the order of their names."""

    languages: list[str]
    sequences: np.ndarray  # log probability of each bucket of character sequences
    scripts: np.ndarray  # whether the language uses each script


def language_model(labelled: DataFrame, most: int = 10_000, buckets: int = 1 << 15) -> LanguageModel:
    """Learn from ``labelled`` (text, lang). Rows without a language or a text are ignored.

    About ``most`` texts of each language are used, chosen by a hash of the text.
    The driver gets one row at most for each language and bucket.
    """
    texts = labelled.where("text is not null and lang is not null").select("text", "lang")
    sizes = {row["lang"]: row["count"] for row in texts.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((buckets, 0)), np.zeros((len(SCRIPTS), 0), bool))
    steps = 1 << 30
    shares = F.create_map(*(F.lit(v) for lang, n in sizes.items() for v in (lang, int(min(1.0, most / n) * steps))))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, tables = defaultdict(lambda: np.zeros(buckets + len(SCRIPTS))), letter_tables()
        for batch in small_batches(batches):
            words = defaultdict(Counter)
            for text, lang in zip(batch["text"], batch["lang"].to_pylist(), strict=True):
                words[lang].update(WORD.findall(text.as_py()))
            for lang, found in words.items():
                if found:
                    shapes, n = WordShapes(list(found), tables, buckets), np.fromiter(found.values(), np.int64)
                    counts[lang][:buckets] += np.bincount(shapes.buckets, n[shapes.words], buckets)
                    counts[lang][buckets:] += np.bincount(shapes.scripts, n * shapes.letters, len(SCRIPTS))
        for lang, found in counts.items():
            used = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(found[used].astype(np.int64))], ["lang", "bucket", "n"])

    chosen = texts.where(F.pmod(F.xxhash64("text"), F.lit(steps)) < shares[F.col("lang")])
    sums = chosen.mapInArrow(counted, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(sizes)
    counts = np.zeros((buckets + len(SCRIPTS), len(languages)))
    counts[sums["bucket"].to_numpy(np.int64), [languages.index(lang) for lang in sums["lang"]]] = sums["n"].to_numpy(np.int64)
    sequences, letters = counts[:buckets] + 0.5, counts[buckets:]
    return LanguageModel(languages, np.log(sequences / sequences.sum(axis=0)), letters >= np.maximum(1, SCRIPT_SHARE * letters.sum(axis=0)))


class WordScores(dict):
    """The row that each word met so far has in ``scores`` (one column a language) and ``letters``."""

    def __init__(self, model: LanguageModel):
        self.model, self.tables = model, letter_tables()
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.scores, self.letters = np.zeros((0, len(self.model.languages))), np.zeros(0, np.int64)

    def learn(self, words: set[str]) -> None:
        """Score those of ``words`` that are new: the log probability of each language, all being equally frequent."""
        if len(self) > REMEMBERED:
            self.forget()
        new = list(words - self.keys())
        if not new:
            return
        shapes = WordShapes(new, self.tables, len(self.model.sequences))
        scores = np.stack([np.bincount(shapes.words, column[shapes.buckets], len(new)) for column in self.model.sequences.T], axis=1)
        able = self.model.scripts[shapes.scripts]
        scores[~able & able.any(axis=1, keepdims=True)] = -np.inf
        scores -= scores.max(axis=1, keepdims=True)
        scores = np.maximum(scores - np.log(np.exp(scores).sum(axis=1, keepdims=True)), LOWEST)
        scores[shapes.letters == 0] = 0
        self.update(zip(new, range(len(self), len(self) + len(new))))
        self.scores, self.letters = np.concatenate([self.scores, scores]), np.concatenate([self.letters, shapes.letters])


def best_labels(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The label of each row for which the sum of scores, less ``penalty`` for each switch, is largest.

    ``scores`` has a column for each label. Most texts have one label throughout. Others can only pay in
    stretches where they gain more than the switches cost, so the search is confined to those.
    """
    n, single = len(scores), int(scores.sum(axis=0).argmax())
    labels, others = np.full(n, single), scores.copy()
    others[:, single] = -1e9
    gains = (others.max(axis=1) - scores[:, single]).cumsum()
    # What other labels gain up to each row, from wherever it is best. From the first row on, they need one switch less.
    gained = gains - np.minimum.accumulate(np.minimum(gains, -penalty))
    edges = np.flatnonzero(np.diff(np.concatenate([[False], gained > 0, [False]])))
    for start, end in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
        if gained[start:end].max() > 2 * penalty or (end == n and gained[-1] > penalty):
            labels[start:end] = best_path(scores[start:end], penalty, single if start else None, single if end < n else None)
    return labels


def best_path(scores: np.ndarray, penalty: float, label_before: int | None, label_behind: int | None) -> np.ndarray:
    """The best labels of neighbouring rows between two labels that are given, by the Viterbi algorithm."""
    every = np.arange(scores.shape[1])
    before = np.empty(scores.shape, np.int64)
    total = scores[0] - (0 if label_before is None else penalty * (every != label_before))
    for i in range(1, len(scores)):
        best = total.argmax()
        switched = total[best] - penalty
        before[i] = np.where(total < switched, best, every)
        total = np.maximum(total, switched) + scores[i]
    labels = np.empty(len(scores), np.int64)
    labels[-1] = (total - (0 if label_behind is None else penalty * (every != label_behind))).argmax()
    for i in range(len(scores) - 1, 0, -1):
        labels[i - 1] = before[i, labels[i]]
    return labels


def text_languages(documents: DataFrame, model: LanguageModel, penalty: float = 12.0) -> DataFrame:
    """The languages of ``documents`` (doc_id, text), as learned in ``model``.

    Returns for each row doc_id, lang, score and spans. ``spans`` gives the stretches of one
    language, from the first to behind the last character of their words. ``lang`` is the one with most
    letters in them (of equals, the first by name), and ``score`` its share of the letters.
    A text that is null or has no letter is ``und`` with a score of 0 and no spans; so is each
    text if the model knows no language. Other columns are ignored; no rows give no rows.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def labelled(parts: list[str], first: int, words: WordScores) -> tuple[str, float, list[dict]]:
        rows = np.fromiter(map(words.__getitem__, parts[first::2]), np.int64)
        letters = words.letters[rows]
        if not letters.any():
            return "und", 0.0, []
        labels = best_labels(words.scores[rows], penalty)
        ends = np.fromiter(map(len, parts), np.int64, len(parts)).cumsum()
        starts = np.concatenate([[0], ends[:-1]])[first::2]
        changes = np.flatnonzero(np.diff(labels)) + 1
        names = words.model.languages
        spans = [
            {"start": start, "end": end, "lang": names[label]}
            for start, end, label in zip(
                starts[np.concatenate([[0], changes])].tolist(),
                ends[first::2][np.concatenate([changes, [len(labels)]]) - 1].tolist(),
                labels[np.concatenate([[0], changes])].tolist(),
                strict=True,
            )
        ]
        sums = np.bincount(labels, letters, len(names))
        return names[sums.argmax()], float(sums.max() / letters.sum()), spans

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordScores(shared.value)
        span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])
        for batch in small_batches(batches):
            texts = [text.as_py() if shared.value.languages else "" for text in batch["text"]]
            parts = [(PARTS.findall(text), 0 if WORD.match(text) else 1) for text in texts]
            words.learn(set().union(*(found[first::2] for found, first in parts)))
            found = [labelled(*text, words) for text in parts]
            langs, scores, spans = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(spans, pa.list_(span))],
                ["doc_id", "lang", "score", "spans"],
            )

    texts = documents.select(F.col("doc_id").cast("long"), text_of(documents).alias("text"))
    return texts.mapInArrow(identified, f"doc_id long, lang string, score double, spans array<{SPAN}>")
