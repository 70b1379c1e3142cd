"""Personal data in texts, found by anchor expansion.

One pass of an Aho-Corasick automaton finds the anchors: at-signs, address schemes, plus signs,
digits and words that announce an account number. At each anchor a small parser expands to both
sides and checks what it has found.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.shared import text_of

#: Kinds of spans, in the order in which spans that start together are listed. The last two are found by their cues only.
KINDS = ("email", "ip", "card", "phone", "login", "iban")
BASE_KINDS = KINDS[:4]

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
DIGITS = re.compile(r"[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LOGIN = re.compile(r"://[^\s/@:\"'<>]+(?::[^\s/@\"'<>]*)?@[A-Za-z0-9.-]+(?::[0-9]+)?[^\s\"'<>]*")
SCHEME = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*\Z")
IBAN = re.compile(r"(?i:iban)[\x20:#]{0,3}([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?)(?![A-Za-z0-9])")

Span = tuple[int, int, int]


def anchors() -> ahocorasick.Automaton:
    """The automaton of all anchors, each with the parser that it calls for."""
    automaton = ahocorasick.Automaton()
    for anchor in ("@", "+", "://", "IBAN", "Iban", "iban", *"0123456789"):
        automaton.add_word(anchor, ("digit" if anchor.isdigit() else anchor.lower(), len(anchor)))
    automaton.make_automaton()
    return automaton


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit of a card number."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def passes_iban(account: str) -> bool:
    """Whether the check digits of an international account number are right."""
    account = account.replace(" ", "")
    return 15 <= len(account) <= 34 and int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def find_spans(text: str, automaton: ahocorasick.Automaton) -> list[Span]:
    """All spans of personal data in a text, as (start, number of the kind, end), in order.

    Spans of one kind don't overlap: each search goes on where the last match ended, also if that
    match failed its check.
    """
    spans: list[Span] = []
    after = dict.fromkeys(KINDS, 0)
    for last, (anchor, length) in automaton.iter(text):
        at = last - length + 1
        if anchor == "digit":
            if at >= after["ip"]:
                if match := IP.match(text, at):
                    if all(int(part[-4:]) <= 255 and not part[:-4].strip("0") for part in match.groups()):
                        spans.append((at, 1, match.end()))
                    after["ip"] = match.end()
                else:
                    after["ip"] = DIGITS.match(text, at).end()
            if at >= after["card"]:
                if match := CARD.match(text, at):
                    digits = match[0].replace(" ", "").replace("-", "")
                    if 14 <= len(digits) <= 19 and passes_luhn(digits):
                        spans.append((at, 2, match.end()))
                    after["card"] = match.end()
        elif anchor == "@":
            start = at
            while start > after["email"] and text[start - 1] in LOCAL_PART:
                start -= 1
            if start < at and (match := DOMAIN.match(text, at + 1)):
                spans.append((start, 0, match.end()))
                after["email"] = match.end()
        elif anchor == "+":
            if at >= after["phone"] and (match := PHONE.match(text, at)):
                if 10 <= sum(map(str.isdigit, match[0])) <= 15:
                    spans.append((at, 3, match.end()))
                after["phone"] = match.end()
        elif anchor == "://":
            if at >= after["login"] and (match := LOGIN.match(text, at)) and (scheme := SCHEME.search(text[max(0, at - 20) : at])):
                spans.append((at - len(scheme[0]), 4, match.end()))
                after["login"] = match.end()
        elif at >= after["iban"] and (match := IBAN.match(text, at)) and passes_iban(match[1]):
            spans.append((match.start(1), 5, match.end()))
            after["iban"] = match.end()
    return sorted(spans)


def written(spans: list[Span]) -> str:
    """Spans as ``kind:start:end``, joined by commas."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def masked(text: str, spans: list[Span]) -> str:
    """The text with each span, or run of overlapping spans, replaced by the kind in angle brackets."""
    parts, done = [], 0
    for start, kind, end in spans:
        if start >= done:
            parts += [text[done:start], f"<{KINDS[kind]}>"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def personal_data(documents: DataFrame) -> DataFrame:
    """The personal data in each row of ``documents`` (doc_id, text).

    Returns doc_id, the number of spans of each base kind (n_email, n_ip, n_card, n_phone),
    base_sha256 (of the base spans as text) and spans (all spans as text). Positions count code
    points and ends are exclusive. A null text counts as empty, and a text without personal data
    has empty spans. Rows that share a doc_id each give a row; other columns are ignored.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = anchors()
        for batch in batches:
            each = [find_spans(text.as_py(), automaton) for text in batch["text"]]
            counts = [pa.array([sum(s[1] == kind for s in spans) for spans in each], pa.int64()) for kind in range(4)]
            digests = [hashlib.sha256(written([s for s in spans if s[1] < 4]).encode()).hexdigest() for spans in each]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *counts, pa.array(digests, pa.string()), pa.array(map(written, each), pa.string())], names
            )

    names = ["doc_id", *(f"n_{kind}" for kind in BASE_KINDS), "base_sha256", "spans"]
    texts = documents.select(F.col("doc_id").cast("long"), text_of(documents).alias("text"))
    return texts.mapInArrow(found, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with every span of personal data in text replaced by its kind, such as ``<email>``.

    All columns stay; n_chars, where there is one, becomes the new length. A null text stays null.
    """

    @F.pandas_udf("string")
    def mask(texts):
        automaton = anchors()
        return texts.map(lambda text: masked(text, find_spans(text, automaton)), na_action="ignore")

    changed = documents.withColumn("text", mask("text"))
    if "n_chars" in documents.columns:
        changed = changed.withColumn("n_chars", F.char_length("text").cast(documents.schema["n_chars"].dataType))
    return changed
