"""Byte-pair merges over many words at once, and texts encoded word by word.

Short words lie in one array, a row for each: the parts of the word and, next to them, the ranks of
joining neighbouring parts. Each step finds the lowest rank of every row, drops the boundary between
the two parts, and refreshes the ranks on both sides.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import regex

#: Bytes of a word up to which looking through all its ranks is quick.
SHORT = 64

#: The rank of parts that don't join.
NONE = 1 << 30


def byte_letters() -> dict[int, str]:
    """The letters that stand for bytes in byte-level vocabularies: printable ones for themselves, others from U+0100 on."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class MergeTable:
    """The merges of a byte-pair model, given as in a tokenizer file."""

    def __init__(self, model: dict):
        ids, suffix, letters = model["vocab"], model["end_of_word_suffix"] or "", byte_letters()
        pairs = [merge if isinstance(merge, list) else merge.split(" ") for merge in model["merges"]]
        self.first = np.array([ids[letters[b]] for b in range(256)])
        self.last = np.array([ids[letters[b] + suffix] for b in range(256)])
        self.joined = np.array([ids[left + right] for left, right in pairs] + [0])
        self.size = max(ids.values()) + 1
        keys = np.array([ids[left] * self.size + ids[right] for left, right in pairs])
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]
        self.rank_of_key = dict(zip(keys.tolist(), range(len(keys))))

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of joining each left part with its right one."""
        wanted = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.order[at], NONE)

    def encode(self, words: list[bytes]) -> list[bytes]:
        """The token ids of each word, as little-endian unsigned 32-bit numbers."""
        found: list[bytes] = [b""] * len(words)
        by_width: dict[int, list[int]] = {}
        for i, word in enumerate(words):
            by_width.setdefault(-(-len(word) // 4) * 4, []).append(i)
        for width, members in by_width.items():
            if width > SHORT:
                for i in members:
                    found[i] = self._merge_long(words[i])
            elif width:
                for i, ids in zip(members, self._merge_short([words[i] for i in members], width), strict=True):
                    found[i] = ids
        return found

    def _merge_short(self, words: list[bytes], width: int) -> list[bytes]:
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        raw = np.frombuffer(b"".join(word.ljust(width, b"\0") for word in words), np.uint8).reshape(-1, width)
        parts = self.first[raw]
        row, column = np.arange(len(words)), np.arange(width - 1)
        parts[row, sizes - 1] = self.last[raw[row, sizes - 1]]
        ranks = np.where(column < sizes[:, None] - 1, self.ranks(parts[:, :-1], parts[:, 1:]), NONE)
        done, counts, open_rows = np.zeros((len(words), width), "<u4"), sizes.copy(), row
        while len(open_rows):
            at = ranks.argmin(axis=1)
            lowest = ranks[np.arange(len(at)), at]
            joins = lowest != NONE
            if not joins.all():
                done[open_rows[~joins]], counts[open_rows[~joins]] = parts[~joins], sizes[~joins]
                open_rows, parts, ranks, sizes, at, lowest = (x[joins] for x in (open_rows, parts, ranks, sizes, at, lowest))
            row, behind = np.arange(len(at)), column > at[:, None]
            parts[row, at] = self.joined[lowest]
            parts[:, :-1] = np.where(behind, parts[:, 1:], parts[:, :-1])
            ranks[:, :-1] = np.where(behind[:, 1:], ranks[:, 1:], ranks[:, :-1])
            ranks[:, -1] = NONE
            sizes = sizes - 1
            ranks[row, np.minimum(at, width - 2)] = NONE
            for some, left in ((at + 1 < sizes, at), (at > 0, at - 1)):
                here, left = row[some], left[some]
                ranks[here, left] = self.ranks(parts[here, left], parts[here, left + 1])
        raw = done.tobytes()
        return [raw[start : start + 4 * count] for start, count in zip(range(0, len(raw), 4 * width), counts.tolist())]

    def _merge_long(self, word: bytes) -> bytes:
        """The same for a long word, with the ranks in a heap and the parts in a linked list."""
        parts = self.first[np.frombuffer(word, np.uint8)].tolist()
        parts[-1] = int(self.last[word[-1]])
        after, before = [*range(1, len(parts)), -1], [*range(-1, len(parts) - 1)]
        heap: list[tuple[int, int, int, int]] = []

        def offer(left: int) -> None:
            right = after[left] if left >= 0 else -1
            if right >= 0:
                rank = self.rank_of_key.get(parts[left] * self.size + parts[right])
                if rank is not None:
                    heapq.heappush(heap, (rank, left, parts[left], parts[right]))

        for i in range(len(parts)):
            offer(i)
        while heap:
            rank, left, one, other = heapq.heappop(heap)
            right = after[left]
            if parts[left] != one or right < 0 or parts[right] != other:
                continue  # one of the two parts has changed since
            parts[left], parts[right] = int(self.joined[rank]), -1
            after[left] = after[right]
            if after[left] >= 0:
                before[after[left]] = left
            offer(before[left])
            offer(left)
        return np.array([part for part in parts if part >= 0], "<u4").tobytes()


#: Texts in which Python's own patterns tell letters, numbers and white space apart as tokenizers do.
LATIN = re.compile(r"[\t-\r -~\xa0-\u012f\u0132-\u024f]*")
LETTER, NUMBER, SIGN = r"[^\W\d_\xb2\xb3\xb9\xbc-\xbe]", r"[\d\xb2\xb3\xb9\xbc-\xbe]", r"(?:[^\s\w]|_)"


class WordEncoder:
    """Encodes texts word by word, and each word once as long as it is remembered.

    ``latin`` finds the words of a text of Latin letters, ``general`` those of any text, more slowly.
    ``added`` has the ids of strings that are tokens wherever they stand. ``normalised`` is applied
    to the text between them. At most ``remembered`` words are kept, and none over 60 characters.
    """

    def __init__(
        self,
        merges: MergeTable,
        latin: re.Pattern,
        general: regex.Pattern,
        added: dict[str, int],
        normalised: Callable[[str, bool], str] = lambda text, is_latin: text,
        remembered: int = 400_000,
    ):
        self.merges, self.latin, self.general, self.added = merges, latin, general, added
        self.normalised, self.remembered = normalised, remembered
        self.marks = re.compile(f"({'|'.join(map(re.escape, sorted(added, key=len, reverse=True))) or '(?!)'})")
        self.known: dict[str, bytes] = {}

    def split(self, text: str) -> list[str]:
        """The words of a text, and the added tokens in it."""
        words: list[str] = []
        for i, part in enumerate(self.marks.split(text)):
            if i % 2:
                words.append(part)
            else:
                is_latin = bool(LATIN.fullmatch(part))
                words += (self.latin if is_latin else self.general).findall(self.normalised(part, is_latin))
        return words

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The token ids of each text, as little-endian unsigned 32-bit numbers."""
        start = 0
        while start < len(texts):
            end, size = start, 0
            while end < len(texts) and size < 1 << 20:
                size += len(texts[end])
                end += 1
            yield from self._encode_some(texts[start:end])
            start = end

    def _encode_some(self, texts: list[str]) -> list[bytes]:
        split = [self.split(text) for text in texts]
        wanted = set(chain.from_iterable(split))
        missing = list(wanted.difference(self.known))
        if len(self.known) + len(missing) > self.remembered:
            self.known.clear()
            missing = list(wanted)
        self.known.update(zip(missing, self.merges.encode([word.encode() for word in missing]), strict=True))
        self.known.update((mark, np.array([number], "<u4").tobytes()) for mark, number in self.added.items())
        found = [b"".join(map(self.known.__getitem__, words)) for words in split]
        for word in missing:
            if len(word) > 60:
                del self.known[word]
        return found
