"""Periodic runs against a search through all periods."""

from __future__ import annotations

import random

import pytest

from ledgerflow.llm import periodic_runs


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, length, period) by comparing the words with those a period later, for every period."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(12, 2 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted(((start, end - start, period) for (start, end), period in found.items()), key=lambda run: (run[0], run[2]))


def plain_collapse(words: list[str]) -> str:
    dropped = {k for start, length, period in plain_runs(words) for k in range(start + period, start + length)}
    return " ".join(word for k, word in enumerate(words) if k not in dropped)


def repetitive(chance: random.Random) -> str:
    words: list[str] = []
    for _ in range(chance.randint(1, 6)):
        part = [f"w{chance.randint(0, chance.choice([1, 2, 40]))}" for _ in range(chance.choice([1, 2, 3, 5, 8, 13, 40, 170]))]
        words += (part * chance.randint(1, 6))[: chance.randint(1, 900)]
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    chance = random.Random(3)
    block = " ".join(f"v{k}" for k in range(1500))  # longer than a tile
    odd = [None, "", " \n\t ", "a", "ha " * 11, "ha " * 12, "ha " * 3000, "x y " * 6, f"{block} {block} {block}", f"{block} {block} x", "é é " * 20]
    return odd + [repetitive(chance) for _ in range(60)]


def test_runs_and_collapsed_texts(spark, texts):
    rows = [(text, 7, "mine") for text in texts + texts[:9]]  # repeated ids and texts
    docs = spark.createDataFrame(rows, "text string, doc_id int, runs string").repartition(5)
    split = lambda text: [word for word in (text or "").replace("\t", " ").replace("\n", " ").split(" ") if word]
    expected = {plain_collapse(split(text)): plain_runs(split(text)) for text in texts if plain_runs(split(text))}
    found = periodic_runs.periodic_texts(docs).collect()
    assert {row.collapsed: [tuple(run) for run in row.runs] for row in found} == expected
    digests = periodic_runs.digests(docs).collect()
    assert len(digests) == len(rows)
    assert sum(row.n_runs for row in digests) == sum(len(plain_runs(split(text))) for text, *_ in rows)
    assert all((row.start is None) == (row.n_runs == 0) for row in digests)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert periodic_runs.periodic_texts(docs).count() == periodic_runs.digests(docs).count() == 0
