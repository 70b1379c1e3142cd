"""Languages, phrases and repeated stretches against plain versions, over rows made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from eventlake.llm import shared
from eventlake.llm.collocations import collocations
from eventlake.llm.language import best_labels, language_model, text_languages
from eventlake.llm.repetition import periodic_runs, periodic_stretches

SCHEMA = "doc_id long, text string, lang string, n int, a string, score double, runs int"
ODD = [None, "", " ", "\n\n", "..!", "12 34", "²", "one", "x" * 70_000, "word " * 9_000, "a\x00b a\x01 b\x00", "ÀÉ 漢字 😀 é́"]


def table(spark, rows):
    """Documents with columns whose names clash with those that operators use."""
    return spark.createDataFrame([(i, text, lang, 1, "x", 0.5, 3) for i, (text, lang) in enumerate(rows)], SCHEMA)


def sentences(pick, words, n):
    return " ".join(pick.choice(words) for _ in range(n))


WORDS = {
    "en": "the night was long and they walked through which every house whether water should think".split(),
    "de": "der schöne nacht zwischen häuser nicht über wasser durch jedes welche gegangen schließen und".split(),
    "ru": "ночь была длинная они пошли через каждый дом вода должна думать который".split(),
}


@pytest.fixture(scope="module")
def labelled(spark):
    pick = random.Random(1)
    rows = [(sentences(pick, WORDS[lang], 30), lang) for lang in WORDS for _ in range(40)]
    return table(spark, [*rows, ("nonsense", None), (None, "en")])


def test_languages_of_texts_and_spans(spark, labelled):
    pick = random.Random(2)
    mixed = [sentences(pick, WORDS["de"], 40), sentences(pick, WORDS["en"], 20), sentences(pick, WORDS["ru"], 12)]
    texts = [*(sentences(pick, words, 8) for words in WORDS.values()), "– " + ". ".join(mixed)]
    rows = {r["doc_id"]: r for r in text_languages(table(spark, [(text, None) for text in texts + ODD]), language_model(labelled)).collect()}
    assert [rows[i]["lang"] for i in range(4)] == [*WORDS, "de"]
    assert all(rows[i]["score"] == 1 for i in range(3)) and 0.4 < rows[3]["score"] < 0.8
    assert [(span["lang"], texts[3][span["start"] : span["end"]]) for span in rows[3]["spans"]] == list(zip(["de", "en", "ru"], mixed))
    unknown = [rows[4 + i] for i, text in enumerate(ODD) if not any(map(str.isalpha, text or ""))]
    assert len(unknown) == 7 and {(r["lang"], r["score"], len(r["spans"])) for r in unknown} == {("und", 0.0, 0)}
    assert len(rows) == len(texts) + len(ODD)


def test_languages_without_labels_or_rows(spark, labelled):
    nothing = language_model(labelled.where("false"))
    assert {(r["lang"], r["score"]) for r in text_languages(labelled, nothing).collect()} == {("und", 0.0)}
    assert text_languages(labelled.where("false"), nothing).count() == 0


def test_best_labels():
    pick = np.random.default_rng(3)
    for _ in range(60):
        scores = pick.normal(size=(6, 3)) * 2
        penalty = pick.choice([0.5, 2.0, 5.0])
        every = np.stack(np.meshgrid(*[range(3)] * 6), -1).reshape(-1, 6)
        totals = scores[np.arange(6), every].sum(axis=1) - penalty * (np.diff(every) != 0).sum(axis=1)
        assert best_labels(scores, penalty).tolist() == every[totals.argmax()].tolist()


def plain_phrases(rows, longest, least, top):
    counts = {}
    for text, lang in rows:
        found = counts.setdefault(lang or "und", Counter())
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            found.update(tuple(words[i : i + n]) for n in range(longest + 1) for i in range(len(words) - n + (n > 0)))
    result = []
    for lang, found in counts.items():
        n, ranked = found[()], []
        often = {phrase: a for phrase, a in found.items() if len(phrase) > 1 and a >= least}
        inner = {long[i : i + k] for long, a in often.items() for k in range(2, len(long)) for i in range(len(long) - k + 1) if a >= found[long[i : i + k]]}
        for phrase, a in often.items():
            if phrase not in inner:
                score, _, l, r = min((1000 * a * n // (found[phrase[:k]] * found[phrase[k:]]), k, found[phrase[:k]], found[phrase[k:]]) for k in range(1, len(phrase)))
                ranked.append((-score, -a, " ".join(phrase).encode(), l, r))
        result += [(lang, i, phrase.decode(), -a, l, r, n, -s) for i, (s, a, phrase, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return result


@pytest.mark.parametrize(("least", "top", "bits"), [(3, 2000, 16), (2, 7, 4), (1, 50, 12)])
def test_collocations(spark, least, top, bits):
    pick = random.Random(least)
    words = ["the", "The", "of", "ÉA", "éa", "new", "york", "a\x01", "a", "b.", "c,d", "x\ny", "漢字"]
    rows = [(sentences(pick, words, pick.randint(0, 30)), pick.choice(["en", "en", "de", None])) for _ in range(150)]
    rows += [("in new york city hall, new york city hall", "en")] * 5 + [(text, "de") for text in ODD if text != "word " * 9_000] + [("word " * 90, "fr")]
    got = collocations(table(spark, rows).repartition(5), least=least, top=top, bits=bits).collect()
    assert sorted(map(tuple, got)) == sorted(plain_phrases(rows, 5, least, top))


def test_phrases_are_written_once_however_the_text_is_dealt_out(spark, monkeypatch):
    written = []

    def settle(df, name):
        table = shared.settle(df, name)
        written.append(table.count())
        return table

    monkeypatch.setattr("eventlake.llm.collocations.settle", settle)
    text = ". ".join(f"new{i} york{i}" for i in range(100))
    assert collocations(table(spark, [(text, "en")] * 40).repartition(20), least=3).count() == 100
    # 100 phrases, their 200 words and the number of all words.
    assert max(written) == 301


def test_words_spelled_like_languages(spark):
    rows = [("de en es. es de de", "en"), ("en de es. en es es", "de"), ("es en de. de en en", "es")] * 3
    assert sorted(map(tuple, collocations(table(spark, rows), least=3).collect())) == sorted(plain_phrases(rows, 5, 3, 2000))


def test_collocations_without_rows(spark):
    assert collocations(table(spark, []), bits=10).count() == 0
    assert collocations(table(spark, [("a b", "en")]), bits=10).count() == 0


def plain_runs(words):
    found, n = [], len(words)
    for period in range(1, n // 3 + 1):
        i = 0
        while i + period < n:
            j = i
            while j + period < n and words[j] == words[j + period]:
                j += 1
            length = j - i + period
            if length >= max(24, 3 * period) and not any(
                all(words[x] == words[x + q] for x in range(i, i + length - q)) for q in range(1, period)
            ):
                found.append((i, length, period))
            i = j + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def made_runs(seed):
    """Words from a small alphabet, with sequences repeated inside and next to others."""
    pick, words = random.Random(seed), []
    for _ in range(pick.randint(1, 5)):
        part = [pick.randint(0, pick.choice([1, 3, 50])) for _ in range(pick.randint(1, 40))]
        words += (part * pick.randint(1, 9))[: pick.randint(1, 200)]
        if pick.random() < 0.4:
            words = (words[-60:] * pick.randint(2, 4))[: len(words) * 3]
    return words


def test_periodic_stretches():
    made = [made_runs(seed) for seed in range(400)]
    expected = [plain_runs(words) for words in made]
    assert sum(map(len, expected)) > 300 and max(period for runs in expected for _, _, period in runs) > 40
    assert [periodic_stretches(np.array(words, np.int64)) for words in made] == expected


def test_periodic_runs_and_text_without_repeats(spark):
    made = [" ".join(map(str, made_runs(seed))) for seed in range(30)]
    rows = {r["doc_id"]: r for r in periodic_runs(table(spark, [(text, None) for text in made + ODD])).collect()}
    assert len(rows) == len(made) + len(ODD)
    for i, text in enumerate(made + ODD):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words) if len(words) < 5000 else [(0, 9000, 1)]
        dropped = {x for start, length, period in runs for x in range(start + period, start + length)}
        assert [tuple(run) for run in rows[i]["runs"]] == runs
        assert rows[i]["text"] == " ".join(word for x, word in enumerate(words) if x not in dropped)
    assert periodic_runs(table(spark, [])).count() == 0
