"""Language-model scores from a probabilistic suffix tree over words.

The tree's states are contexts of different lengths, the words just before a
position.  A longer context is kept only where the corpus shows that the next
word depends on it (a divergence test against the context without its oldest
word).  Each state's distribution is smoothed with that of the next shorter
state, and a text is scored from the longest state that matches at every
position.  The empty context is a word count model over the same training
documents, which is also returned as the baseline.

Contexts grow by a word in each step, and only beyond those that were kept,
until none is kept any more; so their number and length follow the
corpus.  Words too rare to be a context share one symbol in the tree and are told
apart by their counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import contexts
from .blocks import BLOCK_CHARS
from .words import LOWER, hashes, utf8

#: A context needs so many occurrences, and so many nats gained over the shorter context on all of them together.
LEAST_COUNT, LEAST_GAIN = 50, 25.0
#: The symbol of every rare word; the frequent ones follow.
RARE = 0
PIECE_BYTES = 8_000_000


class Tokens:
    """Hashes of the words of some texts in lower case (A-Z); the hash of no bytes closes each text."""

    def __init__(self, documents: list[bytes]):
        found = [hashes([*text.translate(LOWER).split(), b""]) for text in documents]
        self.values = np.concatenate([np.empty(0, np.uint64), *found])
        self.lengths = np.array([len(words) for words in found], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.offsets = np.arange(len(self.values)) - np.repeat(self.starts, self.lengths)


def places(values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the wanted numbers stand in sorted values, and which of them do."""
    if not len(values):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(values, wanted), len(values) - 1)
    return at, values[at] == wanted


@dataclass
class Tree:
    """A trained tree; state 0 is the empty context.

    ``words`` are the hashes of the frequent words, rising.  ``contexts[k]``
    holds the states of k + 1 words, each as the state without its oldest word and
    that word's symbol in one number, rising; states are numbered in this order.
    ``keys`` (state and next symbol in one number, rising) and ``log10`` give the
    symbols seen after each state.  Any other symbol costs ``other[state]`` on top
    of what ``shorter[state]`` gives it.
    """

    words: np.ndarray
    total: int
    distinct: int
    rare_log10: float
    contexts: list[np.ndarray]
    keys: np.ndarray
    log10: np.ndarray
    other: np.ndarray
    shorter: np.ndarray

    def symbols(self, hashed: np.ndarray) -> np.ndarray:
        place, known = places(self.words, hashed)
        return np.where(known, place + 1, RARE)

    def states(self, tokens: Tokens, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The longest state at every position; and the positions where the tree can still grow, with codes of the next contexts."""
        state, at, first = np.zeros(len(symbols), np.int64), np.arange(len(symbols)), 1
        end = self.symbols(hashes([b""]))[0]
        for back in range(1, len(self.contexts) + 2):
            before = np.where(tokens.offsets[at] >= back, symbols[at - back], end)
            codes = state[at] << 32 | before
            if back > len(self.contexts):
                return state, at, codes
            place, known = places(self.contexts[back - 1], codes)
            at = at[known]
            state[at] = first + place[known]
            first += len(self.contexts[back - 1])

    def next_log10(self, state: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """log10 probability of each symbol after a state."""
        found, at = np.zeros(len(state)), np.arange(len(state))
        while len(at):
            place, known = places(self.keys, state << 32 | symbols)
            found[at] += np.where(known, self.log10[place], self.other[state])
            at, state, symbols = at[~known], self.shorter[state[~known]], symbols[~known]
        return found

    def gains(self, contexts: np.ndarray, n: np.ndarray, owner: np.ndarray, symbols: np.ndarray, seen: np.ndarray) -> np.ndarray:
        """Nats that each context's own distribution saves, after paying for naming each symbol seen after it once.

        ``owner``, ``symbols`` and ``seen`` hold the context, symbol and count of
        those that occur again; one that occurs once saves nothing.
        """
        ln_p = self.next_log10(contexts[owner] >> 32, symbols) * np.log(10)
        return np.bincount(owner, seen * np.log(seen) - (seen - 1) * ln_p, len(contexts)) - n * np.log(n)

    def grow(self, contexts: np.ndarray, n: np.ndarray, distinct: np.ndarray, owner: np.ndarray, symbols: np.ndarray,
             seen: np.ndarray) -> None:
        """Add states a word longer than the longest (see ``gains``).

        One occurrence of each different symbol goes to the shorter state's distribution.
        """
        shorter = contexts >> 32
        p = distinct[owner] * 10 ** self.next_log10(shorter[owner], symbols)
        self.contexts.append(contexts)
        self.keys = np.concatenate([self.keys, owner + len(self.other) << 32 | symbols])
        self.log10 = np.concatenate([self.log10, np.log10((seen - 1 + p) / n[owner]).astype(np.float32)])
        self.other = np.concatenate([self.other, np.log10(distinct / n).astype(np.float32)])
        self.shorter = np.concatenate([self.shorter, shorter])


def columns(found: pa.Table) -> tuple[np.ndarray, ...]:
    """The arrays that ``Tree.grow`` takes, from rows of context, n, distinct and next."""
    following = found["next"].combine_chunks()
    owner = np.repeat(np.arange(len(found)), following.value_lengths().to_numpy())
    entries = following.flatten()
    return (*(found[name].to_numpy() for name in ("context", "n", "distinct")), owner,
            entries.field("symbol").to_numpy(), entries.field("n").to_numpy())


def pieces(source: Iterator[pa.RecordBatch]) -> Iterator[Tokens]:
    """The texts of Arrow batches, some megabytes at a time, since a text takes many times its size while it is worked on."""
    held, size = [], 0
    for batch in source:
        for text in utf8(batch["text"]):
            held.append(text or b"")
            size += len(held[-1])
            if size > PIECE_BYTES:
                yield Tokens(held)
                held, size = [], 0
    if held:
        yield Tokens(held)


def word_counts(docs: DataFrame, least_count: int) -> Tree:
    """The tree with only the empty context, which predicts a word by its count plus one."""
    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in pieces(source):
            words, n = np.unique(tokens.values, return_counts=True)
            yield pa.record_batch({"word": pa.array(words.view(np.int64)), "n": pa.array(n, pa.int64())})

    counts = docs.select("text").mapInArrow(batches, "word long, n long").repartition("word").groupBy("word").agg(F.sum("n").alias("n")) \
        .groupBy(F.when(F.col("n") >= least_count, F.col("word")).alias("word")) \
        .agg(F.sum("n").alias("n"), F.count("*").alias("words")).toArrow()
    frequent, rare = counts.filter(counts["word"].is_valid()), counts.filter(counts["word"].is_null())
    words, n = frequent["word"].to_numpy().view(np.uint64), frequent["n"].to_numpy()
    total, distinct = (sum(counts[name].to_pylist()) for name in ("n", "words"))
    rare_mass = sum(rare["n"].to_pylist()) + sum(rare["words"].to_pylist()) + 1
    order = np.argsort(words)
    root = np.concatenate([[rare_mass], n[order] + 1]) / (total + distinct + 1)
    return Tree(words[order], total, distinct, float(np.log10(rare_mass)), [], np.arange(len(root)), np.log10(root),
                np.zeros(1), np.zeros(1, np.int64))


def train(docs: DataFrame, least_count: int = LEAST_COUNT, least_gain: float = LEAST_GAIN) -> Tree:
    """Learn a tree from the texts of all given documents, to look at it.

    The driver holds this tree, so it is for corpora whose tree is small; ``score``
    learns the same contexts in parts and needs no such memory.

    A context is kept if its own distribution shortens the corpus by
    ``least_gain`` nats against that of the shorter context, after paying for
    naming each word seen after it once.  Counts are taken and tested in Spark.
    The driver and the tasks hold the frequent words and the kept contexts; each
    of them stands for ``least_count`` occurrences or more, but their number has no
    limit and grows with the corpus.
    """
    tree = word_counts(docs, least_count)
    while True:
        so_far = docs.sparkSession.sparkContext.broadcast(tree)

        def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for tokens in pieces(source):
                symbols = so_far.value.symbols(tokens.values)
                _, at, codes = so_far.value.states(tokens, symbols)
                contexts, place = np.unique(codes, return_inverse=True)
                pairs, n = np.unique(place << 32 | symbols[at], return_counts=True)
                yield pa.record_batch({"context": pa.array(contexts[pairs >> 32], pa.int64()),
                                       "symbol": pa.array(pairs & 0xFFFFFFFF, pa.int64()), "n": pa.array(n, pa.int64())})

        def telling(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, source):
                contexts, n, _, *following = columns(pa.table(batch))
                yield batch.filter(pa.array(so_far.value.gains(contexts, n, *following) >= least_gain))

        again = F.when(F.col("n") > 1, F.struct("symbol", "n"))
        # the rows of a task are sorted and hardly repeat, so they are sent as they are: they pack well, and combining them first saves nothing
        found = docs.select("text").mapInArrow(batches, "context long, symbol long, n long").repartition("context", "symbol") \
            .groupBy("context", "symbol").agg(F.sum("n").alias("n")).groupBy("context") \
            .agg(F.sum("n").alias("n"), F.count("*").alias("distinct"), F.array_sort(F.collect_list(again)).alias("next")) \
            .where((F.col("n") >= least_count) & (F.size("next") > 0))
        found = found.mapInArrow(telling, found.schema).orderBy("context").toArrow()
        if not len(found):
            return tree
        tree.grow(*columns(found))


def score(docs: DataFrame, block_chars: int = BLOCK_CHARS, least_count: int = LEAST_COUNT,
          least_gain: float = LEAST_GAIN) -> DataFrame:
    """Score every document by models learned from those whose column ``held_out`` is false.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens
    that occur in training documents), train_tokens, base_score (log10
    probability by smoothed word counts) and score (by the suffix tree).  Both
    models give all words that training documents lack one common share.  A null
    text counts as empty and is scored as an end alone.  Without training
    documents every score is 0.
    """
    return contexts.score(docs, block_chars, least_count, least_gain)
