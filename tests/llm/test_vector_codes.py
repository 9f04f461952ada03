"""Codebooks and codes against plain Python's unbounded integers; all vectors are made up for the tests."""

from __future__ import annotations

import math
import random

import pytest

from hirestream.llm import vector_codes


def plain(rows, rounds, parts=4, entries=256):
    """The codebooks, and (id, code, error) of every row."""
    kept = sorted(((key, [math.floor(x * 1024) for x in v]) for key, v in rows
                   if v and all(x is not None and math.isfinite(x) for x in v)), key=lambda row: row[0])
    width = len(kept[0][1]) // parts
    cut = [[v[i * width:(i + 1) * width] for i in range(parts)] for _, v in kept]
    books = [[v[i] for v in cut[:entries]] for i in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        for i, book in enumerate(books):
            members = {}
            for v in cut:
                members.setdefault(nearest(v[i], book)[1], []).append(v[i])
            for entry, own in members.items():
                book[entry] = [sum(x) // len(own) for x in zip(*own)]
    found = [[nearest(part, book) for part, book in zip(v, books)] for v in cut]
    return books, sorted((key, bytes(i for _, i in f), min(sum(d for d, _ in f), 2 ** 63 - 1)) for (key, _), f in zip(kept, found))


@pytest.mark.parametrize("huge", [[], [3e4, 5e12, -1e30]])
def test_codes_equal_plain_arithmetic(spark, huge):
    rng = random.Random(4)
    rows = [(i, [rng.gauss(0, 1) + 3 * (i % 7) for _ in range(8)]) for i in range(1, 400)]
    rows += [(i, [1.5] * 8) for i in range(400, 600)]  # a third are copies
    rows += [(900, None), (901, []), (902, [1.0] * 7 + [None]), (903, [float("nan")] * 8), (-5, [float("inf")] * 8), (0, [0.0] * 8)]
    rows += [(910 + i, [x] * 4 + [0.5] * 4) for i, x in enumerate(huge)]
    docs = spark.createDataFrame([(*row, "c", 1) for row in rows], "vec_id long, embedding array<double>, code string, error int")
    coded, books = vector_codes.compress(docs.repartition(5), rounds=4)
    wanted_books, wanted = plain(rows, 4)
    assert [book.tolist() for book in books] == wanted_books
    found = coded.selectExpr("row.vec_id", "code", "error", "row.code").collect()
    assert sorted((r[0], bytes(r[1]), r[2]) for r in found) == wanted and {r[3] for r in found} == {"c"}


def test_few_uneven_and_no_vectors(spark):
    docs = spark.createDataFrame([(2, [1.0] * 4), (2, [1.0] * 4), (3, [1.0] * 8), (4, [2.0] * 4)], "vec_id int, embedding array<float>")
    found = vector_codes.compress(docs)[0].selectExpr("row.vec_id", "hex(code)", "error").collect()
    assert sorted(map(tuple, found)) == [(2, "00000000", 0), (2, "00000000", 0), (4, "02020202", 0)]
    assert vector_codes.compress(docs.limit(0))[0].count() == 0
    assert vector_codes.compress(docs.selectExpr("vec_id", "slice(embedding, 1, 3) embedding"))[0].count() == 0
