"""Operators on links, embeddings and messages against plain versions, over rows made up for the tests."""

import random

import numpy as np
import pytest

from eventlake.llm.components import components
from eventlake.llm.embedding_dedup import CapFilters, embedding_groups, unit_rows
from eventlake.llm.quotations import replies, reply_ordered


def test_components(spark):
    pick = random.Random(1)
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(200, 300)] + [(7, 7)]
    links += [(pick.randint(1000, 1300), pick.randint(1000, 1300)) for _ in range(120)]
    root = {n: n for link in links for n in link if link[0] != link[1]}
    for _ in links:
        for a, b in links:
            if a != b:
                root[a] = root[b] = min(root[a], root[b])
    pick.shuffle(links)
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert got == root


def test_embeddings(spark):
    pick = np.random.default_rng(2)
    centres = pick.standard_normal((60, 24))
    vectors = (centres[pick.integers(0, 60, 900)] + 0.12 * pick.standard_normal((900, 24))).tolist()
    vectors += [vectors[0], vectors[0], None, [0.0] * 24, [float("nan")] * 24, [None] * 24, [1.0], []]
    table = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, node int")
    units = np.array(vectors[:902])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    exact = (units @ units.T >= 0.95).sum(axis=1) - 1
    for tile in (1024, 16):
        rows = sorted(embedding_groups(table, tile=tile).collect())
        found = np.array([r["n_links"] for r in rows])
        assert len(rows) == len(vectors) and (found[902:] == 0).all() and (found[:902] <= exact).all()
        assert found.sum() >= 0.9 * exact.sum()
        assert rows[901]["component_id"] == rows[900]["component_id"] == rows[0]["component_id"]
    assert embedding_groups(table.where("false")).count() == 0


@pytest.mark.parametrize("count", [2_000, 1_000_000, 50_000_000])
def test_near_vectors_share_a_filter_in_tables_of_any_size(count):
    pick = np.random.default_rng(4)
    one, noise = unit_rows(pick.standard_normal((400, 64))), pick.standard_normal((400, 64))
    noise = unit_rows(noise - (noise * one).sum(axis=1, keepdims=True) * one)
    other = 0.95 * one + np.sqrt(1 - 0.95**2) * noise
    filters = CapFilters(64, count, passed=14, shared=16, seed=11)
    found = [len(np.intersect1d(a, b)) > 0 for a, b in zip(filters.passed(one), filters.passed(other))]
    assert np.mean(found) >= 0.97


def test_very_large_and_small_embeddings(spark):
    vectors = [[1e200, 2e200, 0.0], [1e-200, 2e-200, 0.0], [1.0, 2.0, 0.0], [1e-310, 0.0, 0.0]]
    rows = sorted(embedding_groups(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")).collect())
    assert [(r["n_links"], r["component_id"]) for r in rows] == [(2, 0), (2, 0), (2, 0), (0, 3)]


def test_embeddings_of_several_lengths(spark):
    pick = np.random.default_rng(3)
    short, long = pick.standard_normal(24).tolist(), pick.standard_normal(32).tolist()
    vectors = [short, [2 * x for x in short], long, [3 * x for x in long], pick.standard_normal(100).tolist()]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    rows = sorted(embedding_groups(table, passed=60).collect())
    assert [(r["n_links"], r["component_id"]) for r in rows] == [(1, 0), (1, 0), (1, 2), (1, 2), (0, 4)]


def test_replies(spark):
    # Chat turns made up for the test.
    rows = [
        (1, 0, "user", "How deep is the sea?"),
        (1, 1, "assistant", "> how deep  is the sea?\nVery deep."),
        (1, 2, "user", "Another matter: is it salty?"),
        (1, 3, "user", "> > How deep is the sea?\n> Very deep.\nThanks"),
        (1, 4, None, "> Another matter: is it salty?\nYes"),
        (1, 5, "user", None),
        (2, 0, "user", "> Very deep.\nQuoted from elsewhere"),
    ]
    table = spark.createDataFrame([(*r, 9) for r in rows], "conv_id long, turn long, role string, text string, thread int")
    got = {(r["conv_id"], r["turn"]): (r["thread"], r["depth"], r["reply_to"], r["content"]) for r in reply_ordered(table).collect()}
    assert got == {
        (1, 0): (0, 0, None, "How deep is the sea?"),
        (1, 1): (0, 1, 0, "Very deep."),
        (1, 2): (2, 0, None, "Another matter: is it salty?"),
        (1, 3): (0, 2, 1, "Thanks"),
        (1, 4): (2, 1, 2, "Yes"),
        (1, 5): (5, 0, None, ""),
        (2, 0): (0, 0, None, "Quoted from elsewhere"),
    }


def test_long_threads(spark):
    # Messages made up for the test: one long chain of replies, and one message that all others answer.
    rows = [(1, i, f"> line {i - 1}\nline {i}") for i in range(40)] + [(2, 0, "start")] + [(2, i, f"> start\nanswer {i}") for i in range(1, 30)]
    table = spark.createDataFrame([(c, t, "user", text) for c, t, text in rows], "conv_id long, turn long, role string, text string")
    got = {(r["conv_id"], r["turn"]): (r["thread"], r["depth"]) for r in reply_ordered(table).collect()}
    assert got == {(1, i): (0, i) for i in range(40)} | {(2, i): (0, min(i, 1)) for i in range(30)}


def test_replies_go_to_the_latest_message_that_has_the_line(spark):
    # Chat turns made up for the test.
    rows = [(0, "Thanks"), (1, "Sure"), (2, "Thanks"), (3, "> Thanks\nWelcome"), (4, "> > Thanks\n> lost message\nMe too"), (5, "> Later\nNo"), (6, "Later")]
    table = spark.createDataFrame([(1, turn, text) for turn, text in rows], "conv_id long, turn long, text string")
    assert {r["turn"]: r["reply_to"] for r in replies(table).collect()} == {3: 2, 4: 2}


def test_replies_against_a_plain_version(spark):
    # Chat turns made up for the test, with few different lines so that many messages share them.
    pick = random.Random(5)
    rows = []
    for conv in range(12):
        for turn in range(40):
            lines = ["> " * pick.choice([0, 0, 1, 1, 2, 3]) + f"line {pick.randrange(25)}" for _ in range(pick.randrange(5))]
            rows.append((conv, None if pick.random() < 0.03 else turn, "\n".join(lines) if lines else None))
    rows += rows[:30]
    expected = {}
    own = {(conv, turn, line) for conv, turn, text in rows if turn is not None for line in (text or "").split("\n") if line and line[0] != ">"}
    for conv, turn in {row[:2] for row in rows if row[1] is not None}:
        votes = {}
        for line in [line for c, t, text in rows if (c, t) == (conv, turn) for line in (text or "").split("\n")]:
            level, plain = line.count(">"), line.replace("> ", "")
            earlier = [t for t in range(turn) if (conv, t, plain) in own]
            if level and earlier:
                votes[level, earlier[-1]] = votes.get((level, earlier[-1]), 0) + 1
        if votes:
            expected[conv, turn] = max((-level, count, original) for (level, original), count in votes.items())[2]
    table = spark.createDataFrame(rows, "conv_id long, turn long, text string")
    for block_turns in (7, 10_000):
        assert {(r["conv_id"], r["turn"]): r["reply_to"] for r in replies(table, block_turns).collect()} == expected
    assert reply_ordered(table.withColumn("role", table["text"]).where("false")).count() == 0
