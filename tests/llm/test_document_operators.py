"""Operators on documents against plain versions of themselves, over small rows made up for the tests."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer
from eventlake.llm.byte_pairs import decode_documents, encode_documents
from eventlake.llm.exact_dedup import exact_duplicates
from eventlake.llm.licenses import licence_statements
from eventlake.llm.packing import best_fit, fewest_sequences, pack, packed_sequences
from eventlake.llm.personal_data import mask_personal_data, passes_luhn, personal_data
from eventlake.llm.quality import quality_sample
from eventlake.llm.queries import tokenizer_file
from eventlake.llm.shared import settle
from eventlake.llm.simhash_dedup import fingerprint, simhash_groups

SCHEMA = "doc_id long, text string, key string, component_id int, keep_id int, n_chars int"
ODD = [None, "", " ", "\n\n", "one", "one", "One  two", "one\ttwo", "ÀÉ 漢字 😀 é́ <|endoftext|>", "x" * 70_000, "word " * 9_000]


def table(spark, texts):
    """Documents with columns whose names clash with those that operators use."""
    return spark.createDataFrame([(i, text, "k", 1, 2, len(text or "")) for i, text in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(4)
    words = ["the", "of", "Day", "night,", "sea.", "über", "7", "it's", "<|endoftext|>", "a@b.co"]
    made = [" ".join(pick.choice(words) for _ in range(pick.randint(1, 60))) for _ in range(120)]
    return ODD + made + made[:10] + [made[3].replace(" ", "\n ")]


def test_exact_groups(spark, texts):
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    expected = {
        (i, ids[0], len(ids), i == ids[0], hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids
    }
    assert {tuple(r) for r in exact_duplicates(table(spark, texts)).collect()} == expected
    # Small buckets split, and a short hash makes different texts collide.
    assert {tuple(r) for r in exact_duplicates(table(spark, texts), bucket_entries=5, key_bits=4).collect()} == expected


def test_simhash_groups(spark, texts):
    pick = random.Random(5)
    long = [pick.choice(["a", "b", "c"]) + str(pick.randint(0, 50)) for _ in range(3000)]
    texts = texts + [" ".join(long[:i] + ["x"] + long[i:]) for i in range(0, 3000, 100)]
    prints = [fingerprint(text or "", 3) for text in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2)
    rows = simhash_groups(table(spark, texts)).collect()
    assert {tuple(r) for r in rows} == {(i, f"{prints[i]:016x}", group[i]) for i in range(len(texts))}


def test_personal_data(spark):
    patterns = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
        ("card", r"[0-9]([\x20-]?[0-9])+"),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]"),
    ]

    def valid(kind, found):
        digits = re.sub(r"\D", "", found)
        if kind == "ip":
            return all(int(part) <= 255 for part in found.split("."))
        if kind == "card":
            return 14 <= len(digits) <= 19 and passes_luhn(digits)
        return kind == "email" or 10 <= len(digits) <= 15

    pick = random.Random(6)
    texts = ODD + ["".join(pick.choice("12345 -.+@a(é)") for _ in range(pick.randint(1, 70))) for _ in range(3000)]
    texts += ["mail to ann@example.org, 10.0.0.1, card 4111 1111 1111 1111 or +1 (212) 555-0100"]
    rows = {r["doc_id"]: r for r in personal_data(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        spans = [
            (m.start(), k, m.end()) for k, (kind, pattern) in enumerate(patterns) for m in re.finditer(pattern, text or "") if valid(kind, m[0])
        ]
        joined = ",".join(f"{patterns[k][0]}:{start}:{end}" for start, k, end in sorted(spans))
        assert rows[i]["base_sha256"] == hashlib.sha256(joined.encode()).hexdigest(), text
        assert rows[i]["n_email"] == sum(k == 0 for _, k, _ in spans)
    hidden = mask_personal_data(table(spark, texts)).where(f"doc_id = {len(texts) - 1}").first()
    assert hidden["text"] == "mail to <email>, <ip>, card <card> or <phone>" and hidden["n_chars"] == len(hidden["text"])
    # Made up: an account with right check digits, and an address with a name and password in it.
    more = personal_data(table(spark, ["IBAN DE89 3704 0044 0532 0130 00, https://me:secret@host.example/x"])).first()["spans"]
    assert "iban:5:32" in more and "login:34:" in more


def test_byte_pairs_match_the_library(spark, texts):
    content = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_str(content)
    for row in decode_documents(encode_documents(table(spark, texts), content), content).collect():
        ids = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids and row["n_tokens"] == len(ids)
        assert row["text"] == library.decode(ids, skip_special_tokens=False)


def test_packing(spark, texts):
    content = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_str(content)
    rows = packed_sequences(table(spark, texts), content, capacity=128).collect()
    pieces, filled = {}, {}
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        for piece, start in enumerate(range(0, len(ids), 128)):
            part = ids[start : start + 128]
            pieces[i, piece] = (start, len(part), zlib.crc32(part.tobytes()))
    assert {(r["doc_id"], r["piece"]): (r["start"], r["length"], r["ids_crc32"]) for r in rows} == pieces
    for r in rows:
        filled.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in filled.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 128


def test_groups_exchange_pieces_until_they_pack_as_well_as_one(spark):
    # Many pieces of a little over a third of a sequence: small groups leave much room on their own.
    lengths = np.random.default_rng(5).choice([700, 760, 900, 330, 1400, 2048], 6000, p=[0.3, 0.2, 0.2, 0.1, 0.1, 0.1])
    pieces = spark.createDataFrame([(i, 0, int(n)) for i, n in enumerate(lengths)], "doc_id long, piece int, length long")
    rows = pack(pieces, 2048, group_pieces=300).collect()
    assert sorted((r["doc_id"], r["length"]) for r in rows) == list(enumerate(lengths))
    sequences = {}
    for row in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == sequences.get(row["sequence_id"], 0)
        sequences[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(sequences.values()) <= 2048
    assert len(sequences) <= best_fit(lengths, 2048)[0].max() + 1 + 3


def test_bounds_never_exceed_a_packing():
    pick = np.random.default_rng(7)
    for _ in range(300):
        lengths = pick.integers(1, pick.integers(2, 41), pick.integers(1, 60))
        assert fewest_sequences(lengths, 40) <= best_fit(lengths, 40)[0].max() + 1
    assert fewest_sequences(np.array([21] * 9), 40) == 9


def test_quality_on_held_out_labels(spark):
    pick = random.Random(8)
    word = lambda: pick.choice(["sun", "rain", "wind", "snow"]) + pick.choice(["fall", "y", "ing"])
    good = [" ".join(word() for _ in range(pick.randint(5, 80))) for _ in range(400)]
    bad = [" ".join(word().upper() + "!!" for _ in range(pick.randint(5, 80))) for _ in range(100)]
    texts = good + bad + [None, ""]
    labels = spark.createDataFrame([(i, int(i < 400), 0) for i in range(0, 500, 2)], "doc_id long, quality int, toxic int")
    kept = {r["doc_id"]: r["kept"] for r in quality_sample(table(spark, texts), labels).collect()}
    held_out = [i for i in range(1, 500, 2)]
    assert np.mean([kept[i] == (i < 400) for i in held_out]) > 0.99
    assert len(kept) == len(texts) and not kept[500] and not kept[501]


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        new = [i + 1]
        for j, y in enumerate(b):
            new.append(min(row[j] + (x != y), row[j + 1] + 1, new[-1] + 1))
        row = new
    return row[-1]


def test_licences(spark):
    notice = """# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:
# 1. Redistributions of source code must retain the above copyright notice, this
#    list of conditions and the following disclaimer."""
    texts = ["Text. Released under the MIT License.\nMore", notice, None, "", "The MIT License is short.", "All rights reserved. Licensed under CC BY 4.0."]
    rows = {r["doc_id"]: r["licences"] for r in licence_statements(table(spark, texts)).collect()}
    assert rows == {0: ["MIT"], 1: [], 2: [], 3: [], 4: [], 5: ["CC-BY-4.0", "LicenseRef-all-rights-reserved"]}


def test_licences_between_lines_without_end_marks(spark):
    apache = """Copyright 2020 The Authors

Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at
{}
Unless required by applicable law or agreed to in writing, software"""
    url = "http://www.apache.org/licenses/LICENSE-2.0"
    texts = [
        "Copyright 2020 The Authors\nReleased under the MIT License.",
        "A heading\nReleased under\nthe MIT License\nMore text",
        "It was never Released under the MIT License.",
        "Released under\n\nthe MIT License.",
        apache.format(f"\n    {url}\n"),
        "\n".join(f"# {line}" for line in apache.format(f"\n    {url}\n").split("\n")),
        apache.format(url),
        apache.replace("\n{}", " {}").format(url),
        apache.format("\n    http://www.example.org\n"),
    ]
    rows = {r["doc_id"]: r["licences"] for r in licence_statements(table(spark, texts)).collect()}
    assert rows == {0: ["MIT"], 1: ["MIT"], 2: [], 3: [], 4: ["Apache-2.0"], 5: ["Apache-2.0"], 6: ["Apache-2.0"], 7: ["Apache-2.0"], 8: []}


def test_stages_keep_columns(spark, texts, tmp_path):
    import corpus_pipeline

    docs = table(spark, texts)
    spark.createDataFrame([(20, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).schema.names == docs.schema.names
    kept = corpus_pipeline.drop_copies(spark, docs, str(tmp_path))
    assert max(Counter(re.sub(r"\s+", " ", r["text"] or "") for r in kept.collect()).values()) == 1
    assert os.environ["TOKENIZER_DIR"]


def test_quality_draw_is_the_top_of_importance_with_noise(spark):
    # Labels have nothing to do with the words, so all texts are nearly as likely to be good as not.
    pick = random.Random(8)
    texts = [" ".join(pick.choice(["fine", "prose", "reads", "well", "zz", "qq", "xx", "vv"]) for _ in range(6)) for _ in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(150)], "doc_id long, quality int, toxic int")
    documents = table(spark, texts)
    margin = -float(np.median([r["log_importance"] for r in quality_sample(documents, labels).collect()]))
    rows = quality_sample(documents, labels, margin=margin, seed=3).collect()
    hashes = documents.selectExpr("doc_id", f"pmod(xxhash64(doc_id, 3), {1 << 52}) as h").collect()
    noise = {r["doc_id"]: -np.log(-np.log((r["h"] + 0.5) / (1 << 52))) for r in hashes}
    drawn = sorted(rows, key=lambda r: -(r["log_importance"] + noise[r["doc_id"]]))[: sum(r["log_importance"] > -margin for r in rows)]
    kept = {r["doc_id"] for r in rows if r["kept"]}
    assert kept == {r["doc_id"] for r in drawn}
    assert kept != {r["doc_id"] for r in rows if r["log_importance"] > -margin}
