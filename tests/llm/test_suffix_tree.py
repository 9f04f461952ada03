"""The suffix tree against a plain one that counts every context by itself."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark import SparkContext

from hirestream.llm import suffix_tree

LEAST_COUNT, LEAST_GAIN = 5, 3.0


class PlainTree:
    """Contexts as tuples, latest word last; None ends a text and "?" stands for every rare word."""

    def __init__(self, training):
        self.counts = Counter(word for text in training for word in text)
        self.size = sum(self.counts.values()) + len(self.counts) + 1
        rare = [n for n in self.counts.values() if n < LEAST_COUNT]
        self.rare_mass = sum(rare) + len(rare) + 1
        self.kept = {}
        length = 1
        while True:
            after = defaultdict(Counter)
            for text in training:
                for i, word in enumerate(text):
                    context = self.context(text, i, length)
                    if length == 1 or context[1:] in self.kept:
                        after[context][self.symbol(word)] += 1
            new = {context: seen for context, seen in after.items() if self.tells(context, seen)}
            if not new:
                break
            self.kept |= new
            length += 1

    def symbol(self, word):
        return word if self.counts[word] >= LEAST_COUNT else "?"

    def context(self, text, i, length):
        before = [None] * length + text[:i]
        return tuple(self.symbol(word) for word in before[len(before) - length:])

    def tells(self, context, seen):
        n = sum(seen.values())
        gain = sum(k * math.log(k / n) - (k - 1) * math.log(self.p(context[1:], word)) for word, k in seen.items())
        return n >= LEAST_COUNT and gain >= LEAST_GAIN

    def p(self, context, symbol):
        if not context:
            return (self.rare_mass if symbol == "?" else self.counts[symbol] + 1) / self.size
        seen = self.kept[context]
        return (max(seen[symbol] - 1, 0) + len(seen) * self.p(context[1:], symbol)) / sum(seen.values())

    def score(self, text):
        total = 0
        for i, word in enumerate(text):
            length = 0
            while self.context(text, i, length + 1) in self.kept:
                length += 1
            total += math.log10(self.p(self.context(text, i, length), self.symbol(word)))
            if self.symbol(word) == "?":
                total += math.log10((self.counts[word] + 1) / self.rare_mass)
        return total


def phrases(rng, n):
    return " ".join(rng.choice(["a b c d", "x b c e", "the", "of", "b", f"Rare{rng.randrange(40)}"]) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    rows = [(i, phrases(rng, rng.randrange(30)), i % 5 == 2) for i in range(60)]
    rows += [(60, None, False), (61, "", True), (62, " \t\n", False), (63, "never seen words \u0436 \u4e2d", True), rows[0], rows[0]]
    return spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")


def test_scores_equal_a_plain_tree(docs):
    split = lambda row: [*(row.text or "").lower().split(), None]
    plain = PlainTree([split(row) for row in docs.collect() if not row.held_out])
    assert max(map(len, plain.kept)) >= 2
    found = suffix_tree.score(docs, block_chars=700, least_count=LEAST_COUNT, least_gain=LEAST_GAIN).collect()
    expected = sorted((row.doc_id, round(plain.score(split(row)), 4)) for row in docs.collect())
    assert sorted((row.doc_id, row.score) for row in found) == [(i, pytest.approx(s, abs=1e-3)) for i, s in expected]
    unseen = [row for row in found if row.held_out]
    assert sum(row.score for row in unseen) > sum(row.base_score for row in unseen)


def test_every_state_predicts_with_a_total_of_one(docs):
    tree = suffix_tree.train(docs, LEAST_COUNT, LEAST_GAIN)
    symbols = np.arange(len(tree.words) + 1)
    for state in range(len(tree.other)):
        assert (10 ** tree.next_log10(np.full(len(symbols), state), symbols)).sum() == pytest.approx(1, abs=1e-5)


def test_without_training_documents_every_score_is_zero(docs):
    rows = suffix_tree.score(docs.where("held_out")).collect()
    assert rows and all((row.train_tokens, row.n_known, row.base_score, row.score) == (0, 0, 0, 0) for row in rows)


def test_scores_need_no_machine_that_holds_the_whole_tree(docs, monkeypatch):
    def refuse(*_):
        raise AssertionError("the tree grows with the corpus and must stay in parts")

    monkeypatch.setattr(SparkContext, "broadcast", refuse)
    assert suffix_tree.score(docs, block_chars=700, least_count=LEAST_COUNT, least_gain=LEAST_GAIN).count() == docs.count()


def test_longer_contexts_take_no_further_jobs(spark):
    """After so many equal words the next one depends on all of them, so contexts grow to that length."""
    def jobs(length):
        texts = spark.createDataFrame([(i, ("start" + " again" * length + " stop ") * 40, False) for i in range(20)],
                                      "doc_id long, text string, held_out boolean")
        group = f"contexts of {length} words"
        spark.sparkContext.setJobGroup(group, group)
        try:
            assert suffix_tree.score(texts, least_count=LEAST_COUNT, least_gain=LEAST_GAIN).count() == 20
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    assert jobs(9) == jobs(4) > 0
