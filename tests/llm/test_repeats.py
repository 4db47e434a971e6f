"""Periodic runs against trying every period at every word."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from shelfwatch.llm import repeats
from tests.llm.odd_rows import TEXTS, documents, no_documents


def every_run(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(24, 3 * period):
                    found.setdefault((start, end), period)
                start = end - period + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def looping_text(pick: random.Random) -> str:
    words: list[str] = []
    while len(words) < 150:
        unit = [pick.choice("abcdefgh"[: pick.randrange(1, 9)]) for _ in range(pick.randrange(1, 40))]
        words += (unit * 7)[: pick.randrange(1, 200)]
    return " ".join(words)


def test_transform_and_back():
    rows = np.random.default_rng(1).integers(0, repeats.PRIME, (3, 64))
    assert (repeats.inverse_transform(repeats.transform(rows)) == rows).all()


def test_runs_equal_brute_force(spark):
    pick = random.Random(1)
    texts = [looping_text(pick) for _ in range(120)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.id: row for row in repeats.find_runs(df).collect()}
    narrow = {row.id: row for row in repeats.strongest_runs(repeats.find_runs(df)).collect()}
    assert sum(len(row.runs) for row in found.values()) > 100
    for n, text in enumerate(texts):
        words, runs = text.split(), every_run(text.split())
        assert [tuple(run) for run in found[n].runs] == runs and found[n].n_words == len(words)
        gone = {at for start, length, period in runs for at in range(start + period, start + length)}
        assert found[n].collapsed == " ".join(word for at, word in enumerate(words) if at not in gone)
        top = min(runs, key=lambda run: (-run[1] / run[2], run[0], run[2]), default=(None,) * 3)
        lines = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
        assert tuple(narrow[n]) == (
            n, len(runs), *top, top[1] and 1000 * top[1] // top[2], hashlib.sha256(lines.encode()).hexdigest(),
            hashlib.sha256(found[n].collapsed.encode()).hexdigest())


def test_odd_documents(spark):
    found = {row.id: row for row in repeats.find_runs(documents(spark)).collect()}
    assert {n: [tuple(run) for run in row.runs] for n, row in found.items() if row.runs} == {7: [(0, 30_000, 1)]}
    assert found[7].collapsed == "word" and found[8].collapsed == "x" * 20_000
    assert [found[n].collapsed for n in (1, 2, 3)] == ["", "", ""]
    assert found[5].collapsed == b" ".join(TEXTS[5].encode().split()).decode() and len(found) == len(TEXTS)
    assert repeats.strongest_runs(repeats.find_runs(no_documents(spark))).count() == 0
    twice = documents(spark).where("doc_id = 7")
    assert repeats.find_runs(twice.union(twice)).count() == 2
