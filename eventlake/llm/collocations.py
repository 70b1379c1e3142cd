"""Phrases whose words stand together more often than by chance.

A phrase can only be frequent if its parts are. So words are counted first, then pairs of frequent words, then
phrases of three and four words made of frequent pairs, and so on, each time in a pass over the text. A frequent
phrase has a number, its place among those of its length, and a longer phrase is told by the numbers of its two parts.
So what is shuffled for each part of the text is numbers and their counts, and only frequent phrases are ever spelled out,
once each. Words are told by 64-bit hashes.

The counts are then kept in two orders. By beginning, the counts of a phrase's first words stand before it, and a
longer phrase that goes on to the right behind it. By ending, the same holds for its last words and for what it is
preceded by. Both streams are merged on the phrase.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.llm.shared import settle, small_batches, text_of

#: A word, or a break between pieces.
TOKEN = re.compile(rb"[^\x20\x09.,;:!?\x0A-\x0D]+|[.,;:!?\x0A-\x0D]+")
BREAKS = frozenset(b".,;:!?\x0a\x0b\x0c\x0d")

#: Spreads the keys of phrases evenly; a product with the second number undoes one with the first.
MIX, UNMIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

#: Stands behind all keys, so that a search among them always ends at one.
LAST_KEY = np.uint64(2**64 - 1)

#: Words whose hashes or counts, and keys of phrases, that a task holds at most before it starts anew.
REMEMBERED, HELD = 400_000, 4_000_000


class TokenHashes(dict):
    """The hash of each token met so far; 0 for a break."""

    def __missing__(self, token: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[token] = value = 0 if token[0] in BREAKS else xxhash.xxh3_64_intdigest(token) | 1
        return value


def token_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """For each language of each small batch, the tokens of its texts."""
    for batch in small_batches(batches):
        texts = {}
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary()), strict=True):
            texts.setdefault(lang, []).append(text.as_py())
        for lang, found in texts.items():
            # Bytes change the case of A to Z only. A line break ends a piece.
            yield lang, TOKEN.findall(b"\n".join(found).lower())


def word_keys(lang: str, tokens: Collection[bytes], hashes: TokenHashes) -> np.ndarray:
    """The key of each token as a word of its language; 0 for a break."""
    keys = np.fromiter(map(hashes.__getitem__, tokens), np.uint64, len(tokens))
    # With another seed than that of words, since a word may be spelled like a language.
    return np.where(keys == 0, keys, keys ^ np.uint64(xxhash.xxh3_64_intdigest(lang, seed=1) & ~1))


def word_counts(texts: DataFrame, least: int) -> DataFrame:
    """Words (lang, word, key, a) that occur ``least`` times or more; the empty word counts all words of a language."""

    def listed(lang: str, counts: Counter, hashes: TokenHashes) -> pa.RecordBatch:
        words = [word for word in counts if word[0] not in BREAKS]
        numbers = [counts[word] for word in words]
        keys = np.append(word_keys(lang, words, hashes), np.uint64(0)).view(np.int64)
        columns = [pa.array([lang] * len(keys), pa.string()), pa.array([*words, b""], pa.binary()).cast(pa.string()), pa.array(keys), pa.array([*numbers, sum(numbers)], pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["lang", "word", "key", "a"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, hashes = {}, TokenHashes()
        for lang, tokens in token_rows(batches):
            counts.setdefault(lang, Counter()).update(tokens)
            if len(counts[lang]) > REMEMBERED:
                yield listed(lang, counts.pop(lang), hashes)
        for lang, found in counts.items():
            yield listed(lang, found, hashes)

    parts = texts.mapInArrow(counted, "lang string, word string, key long, a long")
    return parts.groupBy("lang", "word", "key").agg(F.sum("a").alias("a")).where((F.col("a") >= least) | (F.col("word") == ""))


def first_part(n_words: int) -> int:
    """How many words the first part of a phrase has: the largest power of two that leaves some."""
    return 1 << ((n_words - 1).bit_length() - 1)


def places(keys: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The place of each key among the frequent ones, -1 for others."""
    found = np.searchsorted(frequent, keys)
    return np.where(frequent[found] == keys, found, -1)


def phrase_keys(words: np.ndarray, frequent: dict[int, np.ndarray], longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """The keys of all phrases whose parts are frequent, for each number of words that ``frequent`` doesn't have yet."""
    numbers = {1: places(words, frequent[1])}
    for n in range(2, longest + 1):
        k = first_part(n)
        first, second = numbers[k][: max(0, len(words) - n + 1)], numbers[n - k][k:]
        likely = np.flatnonzero((first >= 0) & (second >= 0))
        keys = ((first[likely] << 32) | second[likely]).view(np.uint64) * MIX
        if n in frequent:
            numbers[n] = np.full(len(first), -1)
            numbers[n][likely] = places(keys, frequent[n])
        else:
            yield n, keys


def words_of(keys: np.ndarray, n_words: int, frequent: dict[int, np.ndarray]) -> np.ndarray:
    """The keys of the words of each phrase, a row for each."""
    if n_words == 1:
        return keys[:, None]
    k, parts = first_part(n_words), keys * UNMIX
    first, second = frequent[k][parts >> np.uint64(32)], frequent[n_words - k][parts & np.uint64(0xFFFFFFFF)]
    return np.hstack([words_of(first, k, frequent), words_of(second, n_words - k, frequent)])


def count_phrases(texts: DataFrame, known: Broadcast, longest: int, least: int, bits: int) -> DataFrame:
    """Phrases of up to ``longest`` words, longer than the ``known`` ones, that occur ``least`` times or more.

    Returns rows of many phrases each: n_words, and their keys and counts as 64-bit numbers.
    """

    def dealt(held: dict[int, list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for n_words, parts in held.items():
            keys, counts = np.unique(np.concatenate(parts), return_counts=True)
            groups, starts = np.unique(keys >> np.uint64(64 - bits), return_index=True)
            ends = np.append(starts[1:], len(keys))
            columns = [pa.array([x[i:j].tobytes() for i, j in zip(starts, ends, strict=False)], pa.binary()) for x in (keys, counts.astype(np.uint32))]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(groups), n_words)), pa.array(groups.view(np.int64)), *columns], ["n_words", "part", "keys", "counts"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, hashes = {}, 0, TokenHashes()
        for lang, tokens in token_rows(batches):
            for n_words, keys in phrase_keys(word_keys(lang, tokens, hashes), known.value, longest):
                if len(keys):
                    held.setdefault(n_words, []).append(keys)
                    size += len(keys)
            if size > HELD:
                yield from dealt(held)
                held, size = {}, 0
        yield from dealt(held)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
        for (n_words, _), parts in groupby(rows, itemgetter(0, 1)):
            _, _, keys, counts = zip(*parts)
            keys, counts = np.frombuffer(b"".join(keys), np.uint64), np.frombuffer(b"".join(counts), np.uint32)
            order = np.argsort(keys)
            keys = keys[order]
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            sums = np.add.reduceat(counts[order], starts, dtype=np.int64)
            often = sums >= least
            if often.any():
                yield pa.RecordBatch.from_arrays([pa.array([n_words]), pa.array([keys[starts[often]].tobytes()]), pa.array([sums[often].tobytes()])], ["n_words", "keys", "counts"])

    parts = texts.mapInArrow(counted, "n_words long, part long, keys binary, counts binary")
    return parts.repartition("n_words", "part").sortWithinPartitions("n_words", "part").mapInArrow(summed, "n_words long, keys binary, counts binary")


def phrase_counts(texts: DataFrame, longest: int, least: int, bits: int) -> DataFrame:
    """Phrases (lang, phrase, a) that occur ``least`` times or more, each word followed by a space.

    The empty phrase counts all words of a language.
    """
    words = settle(word_counts(texts, least), "frequent-words")
    keys = words.where("word != ''").select("key").toArrow()["key"].to_numpy().view(np.uint64)
    frequent, counted = {1: np.append(np.sort(keys), LAST_KEY)}, []
    while len(frequent) < longest:
        known = texts.sparkSession.sparkContext.broadcast(dict(frequent))
        upto = min(longest, 2 * len(frequent))
        counted.append(settle(count_phrases(texts, known, upto, least, bits), "frequent-phrases"))
        found = {n: [np.zeros(0, np.uint64)] for n in range(len(frequent) + 1, upto + 1)}
        for n_words, keys in counted[-1].select("n_words", "keys").collect():
            found[n_words].append(np.frombuffer(keys, np.uint64))
        frequent |= {n: np.append(np.sort(np.concatenate(parts)), LAST_KEY) for n, parts in found.items()}
    single = words.select("lang", F.when(F.col("word") == "", "").otherwise(F.concat("word", F.lit(" "))).alias("phrase"), "a")
    if not counted:
        return single
    known = texts.sparkSession.sparkContext.broadcast(frequent)

    def taken_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n_words, keys, counts in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                found = words_of(np.frombuffer(keys, np.uint64), n_words, known.value).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.list_(pa.int64())), pa.array(np.frombuffer(counts, np.int64))], ["words", "a"])

    several = reduce(DataFrame.unionAll, counted).mapInArrow(taken_apart, "words array<long>, a long")
    spelled = several.select("words", "a", F.posexplode("words").alias("i", "key")).join(words.where("word != ''").select("lang", "word", "key"), "key")
    in_order = F.array_sort(F.collect_list(F.struct("i", "word")))["word"]
    several = spelled.groupBy("lang", "words", "a").agg(F.concat(F.array_join(in_order, " "), F.lit(" ")).alias("phrase"))
    return single.unionAll(several.select("lang", "phrase", "a"))


def first_words(phrase: Column, n: Column) -> Column:
    """The first ``n`` words of a phrase, each followed by a space."""
    return F.when(n == 0, "").otherwise(F.concat(F.call_function("substring_index", phrase, F.lit(" "), n), F.lit(" ")))


def counts_in_order(phrases: DataFrame, order: str, longest: int, name: str) -> DataFrame:
    """Follow a stream of phrases in the order of the column ``order``, which holds the words of each.

    Returns lang, phrase, a, n_words, ``{name}_counts``, the counts of the first 0, 1, ... words in that order, and
    ``{name}_extended``, whether a phrase that is one word longer occurs as often. Then it is the only one
    that begins so, and the next of the stream. The stream is cut into ranges of about equal size; what a range
    needs from others is the counts of the first words of its first phrase, and the first phrase of the next.
    """
    stream = phrases.repartitionByRange("lang", order).withColumn("part", F.spark_partition_id())
    stream = settle(stream, f"phrases-by-{name}")
    row = F.struct("lang", F.col(order).alias("words"), "n_words", "a")
    firsts = stream.groupBy("part").agg(F.min(row).alias("first"))
    needed = firsts.where("first.n_words > 0").select("part", "first", F.explode(F.sequence(F.lit(0), F.col("first.n_words") - 1)).alias("n"))
    needed = needed.select("part", "n", F.col("first.lang").alias("lang"), first_words(F.col("first.words"), F.col("n")).alias(order))
    known = needed.join(stream.select("lang", order, "a"), ["lang", order]).groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct("n", "a"))).alias("known"))
    firsts = firsts.withColumn("next", F.lead("first").over(Window.orderBy("part"))).join(known, "part", "left")
    in_order = Window.partitionBy("part").orderBy("lang", order)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = [F.last(F.when(F.col("n_words") == n, F.col("a")), ignorenulls=True).over(so_far) for n in range(longest)]
    stream = stream.select("*", F.array(*counts).alias("seen"), F.lead(row).over(in_order).alias("following")).join(F.broadcast(firsts.drop("first")), "part")
    following = F.coalesce("following", "next")
    extended = (following["lang"] == F.col("lang")) & following["words"].startswith(F.col(order)) & (following["a"] == F.col("a"))
    return stream.select(
        "lang",
        "phrase",
        "a",
        "n_words",
        F.transform("seen", lambda count, n: F.coalesce(count, F.try_element_at("known", n))).alias(f"{name}_counts"),
        F.coalesce(extended, F.lit(False)).alias(f"{name}_extended"),
    )


def collocations(documents: DataFrame, longest: int = 5, least: int = 100, top: int = 2000, bits: int = 9) -> DataFrame:
    """The phrases of ``documents`` (text, lang) that stand out most, for each language.

    Letters A to Z count as small ones, and no phrase goes across a mark ``.,;:!?`` or a line break. A
    phrase has 2 to ``longest`` words and occurs ``least`` times or more. Cut into two parts, it scores
    1000 times its count ``a`` over the one expected if the parts, with counts ``l`` and ``r``, were independent among
    the ``n`` words of the language. The cut with the lowest score counts, of equals the first. Phrases
    inside a longer one that occurs as often are left out.

    Returns lang, rank, phrase, a, l, r, n and score for the ``top`` phrases of each language; of equal
    scores the more frequent phrase comes first, then the one that sorts first. A null text counts as empty, a null
    language as ``und``. Other columns are ignored; no rows, or no frequent phrase, give no rows.

    Phrases are counted in 2^``bits`` groups, each of which has to fit into a task.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), text_of(documents).alias("text"))
    words = F.slice(F.split("phrase", " "), 1, F.col("n_words"))
    phrases = phrase_counts(texts, longest, least, bits).withColumn("n_words", F.length(F.regexp_replace("phrase", "[^ ]", "")))
    phrases = settle(phrases.withColumn("backwards", F.concat(F.array_join(F.reverse(words), " "), F.when(F.col("n_words") > 0, " ").otherwise(""))), "phrases")
    by_beginning = counts_in_order(phrases.withColumn("forwards", F.col("phrase")), "forwards", longest, "left")
    by_ending = counts_in_order(phrases, "backwards", longest, "right").drop("a", "n_words")
    both = by_beginning.hint("merge").join(by_ending, ["lang", "phrase"]).where("n_words > 1 and not left_extended and not right_extended")

    def cut(k: Column) -> Column:
        left, right = F.element_at("left_counts", k + 1), F.element_at("right_counts", F.col("n_words") - k + 1)
        return F.struct(left.alias("l"), right.alias("r"), k.cast("long").alias("k"))

    # Products may need more than 64 bits.
    score = "cast(1000 as decimal(4, 0)) * cast(a as decimal(16, 0)) * cast(n as decimal(17, 0)) div (cast(cut.l as decimal(16, 0)) * cast(cut.r as decimal(16, 0)))"
    cuts = both.select("lang", "phrase", "a", F.element_at("left_counts", 1).alias("n"), F.explode(F.transform(F.sequence(F.lit(1), F.col("n_words") - 1), cut)).alias("cut"))
    lowest = F.min(F.struct(F.expr(score).alias("score"), "cut.k", "cut.l", "cut.r")).alias("lowest")
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(lowest).select("lang", F.rtrim("phrase").alias("phrase"), "a", "lowest.l", "lowest.r", "n", "lowest.score")
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each part first, so that no task sorts a whole language.
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    scored = scored.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*best))).where(F.col("rank") <= top)
    ranked = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
