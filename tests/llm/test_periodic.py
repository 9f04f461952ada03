"""Periodic runs against trying every period at every place; all texts are made up for the tests."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest

from hirestream.llm import periodic
from hirestream.llm.words import hashes


def plain_runs(words):
    """For each period, the maximal stretches; equal stretches keep the smallest period."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(12, 2 * q):
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted((a, b - a, q) for (a, b), q in found.items())


def looped(n, seed, vocabulary):
    """Random words in which a few stretches repeat with a period."""
    rng = random.Random(seed)
    words = [f"w{rng.randrange(vocabulary)}".encode() for _ in range(n)]
    for _ in range(3):
        a, p = rng.randrange(n), rng.randrange(1, n // 3 + 2)
        for i in range(a + p, min(n, a + p * rng.randrange(2, 6) + rng.randrange(p))):
            words[i] = words[i - p]
    return words


@pytest.mark.parametrize("largest", [64, 4096])
def test_runs_equal_all_periods_tried(monkeypatch, largest):
    monkeypatch.setattr(periodic, "LARGEST_TRANSFORM", largest)
    texts = [looped(n, seed, size) for seed in range(60) for n, size in ((13 + seed * 7, 2), (20 + seed * 5, 10**6), (300, 5))]
    texts += [[], [b"a"], [b"a"] * 11, [b"a"] * 12, [b"a"] * 1000, [b"a", b"b"] * 300 + [b"a"] * 40, [b"x", b"x", b"y"] * 4]
    found = periodic.runs_in([hashes(words) for words in texts])
    for words, own in zip(texts, found):
        assert sorted(own) == plain_runs(words)


@pytest.mark.parametrize("size", [8, 64, 256, 4096])
def test_transform_multiplies_exactly(size):
    rng = np.random.default_rng(size)
    a, b = rng.integers(0, periodic.PRIME, (2, 3, size))
    assert (periodic.restore(periodic.transform(a.astype(float))) == a).all()
    product = periodic.restore(periodic.modulo(periodic.transform(a.astype(float)) * periodic.transform(b.astype(float))))
    for k in (0, 1, size - 1):
        assert product[0, k] == sum(int(a[0, i]) * int(b[0, (k - i) % size]) for i in range(size)) % periodic.PRIME


def test_very_long_loops_take_seconds():
    began = time.monotonic()
    text = hashes([b"same"] * 300_000 + [b"%d" % (i % 7001) for i in range(300_000)])
    assert periodic.runs_in([text]) == [[(0, 300_000, 1), (300_000, 300_000, 7001)]]
    assert time.monotonic() - began < 60


def test_column_function_lists_runs_and_collapses_them(spark):
    texts = [None, "", " \n", "one  loop " + "a b\n" * 9 + "end", "a " * 12, "no loop here"]
    docs = spark.createDataFrame([(text, 1) for text in texts], "text string, runs int").coalesce(1)
    rows = docs.select("text", periodic.repeats()("text").alias("found")).collect()
    assert {row.text: ([tuple(run) for run in row.found.runs], row.found.collapsed) for row in rows} == {
        None: ([], ""), "": ([], ""), " \n": ([], ""), texts[3]: ([(2, 18, 2)], "one loop a b end"),
        texts[4]: ([(0, 12, 1)], "a"), texts[5]: ([], texts[5])}
    assert docs.limit(0).select(periodic.repeats()("text")).count() == 0
