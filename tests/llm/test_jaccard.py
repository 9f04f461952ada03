"""Groups of near-equal n-gram sets against comparing all pairs; all texts are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from hirestream.llm import jaccard


def plain_groups(rows, n, percent):
    """Set sizes, and groups by comparing every pair of texts."""
    sets = []
    for _, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(found[i:i + n]) for i in range(max(1, len(found) - n + 1))} if found else set())
    label = [doc_id for doc_id, _ in rows]
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    return sorted((doc_id, len(s), group) for (doc_id, _), s, group in zip(rows, sets, label))


def changed(text, edits, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    base = [" ".join(f"w{rng.randrange(size)}" for _ in range(n)) for n, size in ((200, 90), (700, 10**5), (90, 10**5), (40, 6))]
    texts = [None, "", " \n", "a", "A", "a b", "a b c", "A b\nc", "a b c d", "É b c", "same " * 500, "same " * 3]
    texts += [changed(text, edits, seed) for text in base for seed, edits in enumerate((0, 0, 1, 1, 2, 3, 5, 8, 12, 20))]
    chain = base[1]
    for seed in range(6):  # each is near the one before, the ends are far apart
        chain = changed(chain, 8, seed)
        texts.append(chain)
    texts += [" ".join(base[0].split()[:n]) for n in (181, 182, 183, 190)]
    rng.shuffle(texts)
    return list(enumerate(texts, 5))


@pytest.mark.parametrize("block_chars, group_bytes", [(10**6, 10**8), (2000, 3000)])
def test_groups_equal_all_pairs_compared(spark, rows, block_chars, group_bytes):
    docs = spark.createDataFrame([(*row, 1, "s") for row in [*rows, rows[0]]], "doc_id long, text string, id int, set_hash string")
    found = jaccard.near_equal_sets(docs, block_chars=block_chars, group_bytes=group_bytes)
    assert sorted(map(tuple, found.collect())) == sorted([*plain_groups(rows, 3, 90), plain_groups(rows[:1], 3, 90)[0][:2] + tuple(
        group for doc_id, _, group in plain_groups(rows, 3, 90) if doc_id == rows[0][0])])


def test_rows_without_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (None, None), (7, "x y z"), (None, "x y z")], "doc_id long, text string")
    found = jaccard.near_equal_sets(docs).collect()
    assert sorted(map(str, map(tuple, found))) == ["(7, 1, 7)", "(None, 0, None)", "(None, 1, 7)", "(None, 1, None)", "(None, 1, None)"]
    assert jaccard.near_equal_sets(docs.limit(0)).count() == 0
