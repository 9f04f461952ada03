"""Scores by a suffix tree that no machine holds as a whole.

The words of the texts are kept in blocks.  A block knows the part of the tree
that its own texts touch, and learns it from all blocks together: it sends its
distinct rows (words, or contexts with the next word) with their counts, dealt
into parts by what must meet; each part works on the rows of all blocks and
answers every block.  Nothing but a few totals reaches the driver.

Words are compared by 64-bit hashes: among n of them about n^2 / 2^65 pairs are
taken for equal by chance.  The frequent ones get numbers, and so do frequent
pairs of words, so contexts are compared exactly and pack well.

Contexts of one and two words can be very frequent.  Their rows are dealt by
context and next word, and a second exchange adds them up for each context.
Longer contexts are rare enough for all rows of one to meet in one part, with
everything that may become a still longer context, so ``FURTHER`` more words
are settled by one exchange.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import mixed, utf8, word_hashes

#: The key of the end of a text.
END = np.uint64(0x2545F4914F6CDD1D)
PIECE_TEXTS = 50
#: Words by which contexts grow in one exchange, once they have two.
FURTHER = 8
LOW = np.uint64(0xFFFFFFFF)
#: Pairs of a context and a word go to one part if they differ in so many low bits only: near numbers pack well.
NEAR = np.uint64(8)


def packed(value: object) -> tuple[int, bytes]:
    data = pickle.dumps(value, protocol=5)
    return len(data), pa.compress(data, "zstd", asbytes=True)


def unpacked(value: tuple[int, bytes]) -> object:
    return pickle.loads(pa.decompress(value[1], value[0], "zstd", asbytes=True))


def narrow(values: np.ndarray) -> np.ndarray:
    """Whole numbers from 0 on in the smallest type that holds them; other values as they are."""
    if not len(values) or values.dtype.kind == "f" and ((values % 1).any() or values.min() < 0):
        return values
    return values.astype(np.min_scalar_type(int(values.max())))


def sent(keys: np.ndarray) -> bytes:
    """Keys as their steps, equal bytes of all steps together: where keys rise, the high ones are zero and pack well."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def received(data: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel(), dtype=np.uint64)


def apart(values: np.ndarray) -> tuple[str, bytes]:
    """Numbers with the first bytes of all of them together, then the second ones and so on, which packs better."""
    values = narrow(values)
    return values.dtype.str, values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def together(dtype: str, data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(dtype).itemsize, -1).T).view(dtype).ravel()


def joined(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Two numbers below 2^32 in one."""
    return high.astype(np.uint64) << np.uint64(32) | low.astype(np.uint64)


def by_part(meet: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of rows by part, and where each part ends; rows with equal numbers in ``meet`` share a part."""
    part = ((mixed(meet) >> np.uint64(32)) % np.uint64(parts)).astype(np.min_scalar_type(parts))
    return np.argsort(part, kind="stable"), np.cumsum(np.bincount(part, minlength=parts))


def exchange(asked: RDD, parts: int, work: Callable[..., list[np.ndarray]]) -> RDD:
    """What ``work(part, keys, *values)`` gives for the rows of all blocks in a part, dealt to the blocks that sent them (see ``answered``).

    ``asked`` has for each block an array that says which rows must meet, the keys and a list of value arrays.
    """
    def send(row):
        block, (meet, keys, values) = row
        order, ends = by_part(meet, parts)
        keys, values, start = keys[order], [x[order] for x in values], 0
        for part, end in enumerate(ends.tolist()):
            if start < end:
                yield part, (block, packed((sent(keys[start:end]), [apart(x[start:end]) for x in values])))
            start = end

    return served(asked.flatMap(send), parts, asked.getNumPartitions(), work)


def served(messages: RDD, parts: int, n: int, work: Callable[..., list[np.ndarray]]) -> RDD:
    """The answers to messages, which are dealt by part, dealt to ``n`` partitions by block."""
    def serve(row):
        part, messages = row
        blocks, messages = zip(*((block, unpacked(message)) for block, message in sorted(messages)))
        keys = [received(keys) for keys, _ in messages]
        values = [np.concatenate([together(*x) for x in column]) for column in zip(*(values for _, values in messages))]
        answers, end = work(part, np.concatenate(keys), *values), 0
        for block, own in zip(blocks, keys):
            start, end = end, end + len(own)
            yield block, (part, packed([apart(x[start:end]) for x in answers]))

    return messages.groupByKey(parts).flatMap(serve).partitionBy(n)


def in_turn(answers: list) -> list[np.ndarray]:
    """The answers to a block, one part after the other."""
    return [np.concatenate([together(*x) for x in column]) for column in zip(*(unpacked(answer) for _, answer in sorted(answers)))]


def answered(answers: list, meet: np.ndarray, parts: int) -> list[np.ndarray]:
    """The answers for the rows of a block, in the order in which it has them."""
    order, _ = by_part(meet, parts)
    found = in_turn(answers)
    for i, values in enumerate(found):
        found[i] = np.empty_like(values)
        found[i][order] = values
    return found


def side_by_side(n: int, *parts: RDD) -> RDD:
    """For every block the values that each of the parts has for it; parts dealt to ``n`` partitions by block stay where they are."""
    def marked(i: int, part: RDD) -> RDD:
        return part.mapValues(lambda value: (i, value))

    width = len(parts)

    def collected(values) -> list[list]:
        found = [[] for _ in range(width)]
        for i, value in values:
            found[i].append(value)
        return found

    return reduce(RDD.union, [marked(i, part) for i, part in enumerate(parts)]).groupByKey(n).mapValues(collected)


def steps(rising: np.ndarray) -> np.ndarray:
    """Which of some rising numbers differ from the one before."""
    return np.concatenate([np.ones(min(len(rising), 1), bool), rising[1:] != rising[:-1]])


def contexts_of(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct contexts of rising pairs of context and next word, and the place of each pair's context among them."""
    context = pairs >> np.uint64(32)
    new = steps(context)
    return context[new], np.cumsum(new) - 1


def counted(keys: np.ndarray, learned: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys, rising, the place of each key among them, and how many of each are learned from."""
    order = np.argsort(keys)
    rising = keys[order]
    new = steps(rising)
    place = np.empty(len(keys), np.int64)
    place[order] = np.cumsum(new) - 1
    distinct = rising[new]
    return distinct, place, np.bincount(place[learned], minlength=len(distinct))


def totals(parts: int, least_count: int) -> Callable[..., list[np.ndarray]]:
    """Work for ``exchange``: the sum for each key, whether a row is the first with its key, and a number from 1 on for keys that reach ``least_count``."""
    def work(part: int, keys: np.ndarray, n: np.ndarray) -> list[np.ndarray]:
        place, distinct = pd.factorize(keys)
        total = np.bincount(place, n).astype(np.int64)
        first = np.empty(len(distinct), np.int64)
        first[place[::-1]] = np.arange(len(place))[::-1]
        new = np.zeros(len(place), bool)
        new[first] = True
        # frequent keys get low numbers, which pack well
        order = np.argsort(-total, kind="stable")[:(total >= least_count).sum()]
        number = np.zeros(len(distinct), np.int64)
        number[order] = np.arange(len(order)) * parts + part + 1
        return [total[place], new, number[place]]

    return work


def saved(seen: np.ndarray, log10: np.ndarray) -> np.ndarray:
    """Nats that words seen so often after a context save against their log10 probability after the shorter one, but for its own count."""
    return seen * np.log(seen) - (seen - 1) * log10 * np.log(10)


def smoothed(seen: np.ndarray, different: np.ndarray, n: np.ndarray, log10: np.ndarray) -> np.ndarray:
    """log10 probability after a context; one occurrence of each different word goes to the shorter context's distribution."""
    return np.log10((np.maximum(seen.astype(float) - 1, 0) + different * 10 ** log10.astype(float)) / n)


class Test(NamedTuple):
    """What a context needs to be kept."""

    least_count: int
    least_gain: float

    def __call__(self, n: np.ndarray, saved: np.ndarray) -> np.ndarray:
        return (n >= self.least_count) & (saved - n * np.log(np.maximum(n, 1)) >= self.least_gain)

    def sums(self, part: int, keys: np.ndarray, n: np.ndarray, different: np.ndarray, saved: np.ndarray) -> list[np.ndarray]:
        """Work for ``exchange``: occurrences of each context and different words after it; 0 if it is not kept."""
        place, _ = pd.factorize(keys)
        n, different, saved = (np.bincount(place, x) for x in (n, different, saved))
        kept = self(n, saved)
        return [(n * kept)[place], (different * kept)[place]]

    def longer(self, parts: int) -> Callable[..., list[np.ndarray]]:
        """Work for ``exchange``: log10 probabilities after the longest kept contexts, and a number for those that may grow beyond the words given.

        Keys are a context and the next word; then come its count, its log10
        probability so far, and the words before the context, latest first, as
        their numbers plus 1; 0 ends them.
        """
        def work(part: int, keys: np.ndarray, n: np.ndarray, log10: np.ndarray, *before: np.ndarray) -> list[np.ndarray]:
            state, following, log10 = keys >> np.uint64(32), keys & LOW, log10.astype(float)
            at = np.arange(len(keys))
            for word in before:
                at = at[word[at] > 0]
                owner, contexts = pd.factorize(joined(state[at], word[at]))
                pair, pairs = pd.factorize(joined(owner, following[at]))
                one = np.empty(len(pairs), np.int64)
                one[pair] = np.arange(len(at))
                seen, total = np.bincount(pair, n[at], len(pairs)), np.bincount(owner, n[at], len(contexts))
                again = seen > 1
                gain = np.bincount(owner[one[again]], saved(seen[again], log10[at[one[again]]]), len(contexts))
                different = np.bincount(owner[one], seen > 0, len(contexts))
                on = self(total, gain)[owner]
                at, owner, seen = at[on], owner[on], seen[pair[on]]
                log10[at] = smoothed(seen, different[owner], total[owner], log10[at])
                state[at] = owner
            number = np.zeros(len(keys), np.int64)
            number[at] = state[at].astype(np.int64) * parts + part + 1
            return [log10.astype(np.float32), number]

        return work


def in_blocks(docs: DataFrame, block_chars: int) -> tuple[RDD, RDD]:
    """Blocks of texts by number, as places of words; and messages with the distinct words of each block and their counts (see ``served``).

    Each part has a range of the words' hashes, so answers in turn are in the order of the block's words.
    The texts must come in the same order if they are read again, as from files.
    """
    n = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_chars + 1

    def block(rows: list[tuple]) -> bytes:
        found, lengths = [], []
        for i in range(0, len(rows), PIECE_TEXTS):
            keys, words = word_hashes([text or b"" for *_, text in rows[i:i + PIECE_TEXTS]])
            found.append(np.insert(keys, np.cumsum(words), END))
            lengths.append(words + 1)
        lengths = np.concatenate(lengths)
        words, place, counts = counted(np.concatenate(found), np.repeat([not held_out for _, held_out, _ in rows], lengths))
        # frequent words come first, as low places pack well
        order = np.argsort(-np.bincount(place), kind="stable")
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        cuts = [0, *np.searchsorted(words, np.array([(i << 64) // n for i in range(1, n)], np.uint64)).tolist(), len(words)]
        return pickle.dumps((packed(([row[:2] for row in rows], narrow(lengths), sent(order.astype(np.uint64)), apart(rank[place]))),
                             [(part, packed((sent(words[i:j]), [apart(counts[i:j])]))) for part, (i, j) in enumerate(zip(cuts, cuts[1:])) if i < j]))

    def pack(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def blocks() -> Iterator[bytes]:
            rows, size = [], 0
            for batch in source:
                for row in zip(batch["doc_id"].to_pylist(), batch["held_out"].to_pylist(), utf8(batch["text"])):
                    rows.append(row)
                    size += len(row[2] or b"")
                    if size >= block_chars:
                        yield block(rows)
                        rows, size = [], 0
            if rows:
                yield block(rows)

        for found in blocks():
            yield pa.record_batch({"data": pa.array([found], pa.binary())})

    rows = docs.select("doc_id", "held_out", "text").mapInArrow(pack, "data binary").rdd
    sources = rows.getNumPartitions()

    def deal(source: int, found: Iterator) -> Iterator[tuple]:
        for k, (data,) in enumerate(found):
            number, (texts, messages) = source + sources * k, pickle.loads(data)
            yield number, (True, texts)
            for part, message in messages:
                yield part, (False, (number, message))

    dealt = rows.mapPartitionsWithIndex(deal).partitionBy(n)
    return tuple(dealt.filter(lambda row, texts=texts: row[1][0] == texts).mapValues(lambda value: value[1]) for texts in (True, False))


class Texts(NamedTuple):
    """The texts of a block; ``symbols`` has the number of each word, 0 for every rare one, and ``counts`` its training count."""

    rows: list[tuple]
    lengths: np.ndarray
    symbols: np.ndarray
    counts: np.ndarray
    learned: np.ndarray
    offset: np.ndarray

    def per_text(self, at: np.ndarray | slice, values: np.ndarray) -> np.ndarray:
        """Sums over the tokens ``at`` of each text."""
        return np.bincount(np.repeat(np.arange(len(self.lengths)), self.lengths)[at], values, len(self.lengths))

    def before(self, at: np.ndarray, back: int) -> np.ndarray:
        """The symbols so many words before each token; an end stands before the start of a text."""
        return np.where(self.offset[at] >= back, self.symbols[np.maximum(at - back, 0)], self.symbols[-1])


class Growing(NamedTuple):
    """What is settled of the scores, and the tokens ``at`` whose context may still grow, with its number and their log10 probability so far.

    ``often`` has a bit for each token: whether it follows the word before it often enough for both to be in a context.
    """

    settled: np.ndarray
    often: np.ndarray
    at: np.ndarray
    context: np.ndarray
    log10: np.ndarray


class Scorer(NamedTuple):
    """What blocks do between exchanges; ``found`` has the data of a block and the answers to it so far."""

    parts: int
    size: int = 0
    rare_mass: int = 0

    def own_totals(self, found: list, least_count: int) -> np.ndarray:
        """Training tokens, distinct words and weight of rare words among the words that this block is first to have."""
        counts, first, _ = in_turn(found[1])
        own = counts[first.astype(bool) & (counts > 0)].astype(np.int64)
        few = own[own < least_count]
        return np.array([own.sum(), len(own), few.sum() + len(few)])

    def texts(self, found: list) -> Texts:
        (rows, lengths, order, place), (counts, _, number) = unpacked(found[0][0]), in_turn(found[1])
        lengths, place, order = lengths.astype(np.int64), together(*place), received(order)
        offset = np.arange(len(place)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        return Texts(rows, lengths, number[order].astype(np.int64)[place], counts[order].astype(np.int64)[place],
                     np.repeat([not held_out for _, held_out in rows], lengths), offset)

    def first_step(self, texts: Texts) -> tuple:
        """All tokens after contexts of one word, with their log10 probability by counts alone."""
        at = np.arange(len(texts.symbols))
        return at, texts.before(at, 1), np.log10(np.where(texts.symbols > 0, texts.counts + 1, self.rare_mass) / self.size)

    def grown(self, texts: Texts, step: tuple, pairs: list, contexts: list) -> tuple:
        """For the tokens of a step: which contexts are kept, log10 probabilities, and the numbers of frequent pairs."""
        at, context, log10 = step
        keys, place, _ = counted(joined(context, texts.symbols[at]), texts.learned[at])
        seen, _, number = answered(pairs, keys >> NEAR, self.parts)
        keys, owner = contexts_of(keys)
        n, different = (x[owner] for x in answered(contexts, keys, self.parts))
        kept, found = n > 0, np.empty(len(owner))
        found[place] = log10
        found[kept] = smoothed(seen[kept], different[kept], n[kept], found[kept])
        return kept[place], found[place], number[place].astype(np.int64)

    def second_step(self, texts: Texts, pairs: list, contexts: list) -> tuple:
        """The tokens after contexts of two words that may be kept; and log10 probabilities and frequent pairs of all tokens."""
        kept, log10, number = self.grown(texts, self.first_step(texts), pairs, contexts)
        # a context that goes on before the start of a text saves one nat at most, which is never worth keeping
        at = np.flatnonzero(kept & (texts.offset >= 1) & (np.roll(number, 1) > 0))
        return (at, number[at - 1], log10[at]), log10, number > 0

    def step(self, found: list) -> tuple[Texts, tuple]:
        texts = self.texts(found)
        return texts, self.second_step(texts, *found[2:4])[0] if len(found) > 3 else self.first_step(texts)

    def ask_pairs(self, found: list) -> tuple:
        texts, (at, context, _) = self.step(found)
        keys, _, n = counted(joined(context, texts.symbols[at]), texts.learned[at])
        return keys >> NEAR, keys, [n]

    def ask_contexts(self, found: list) -> tuple:
        *found, pairs = found
        texts, (at, context, log10) = self.step(found)
        keys, place, n = counted(joined(context, texts.symbols[at]), texts.learned[at])
        if not len(keys):
            return keys, keys, [n, n, n]
        seen, first, _ = answered(pairs, keys >> NEAR, self.parts)
        one = np.empty(len(keys), np.int64)
        one[place] = np.arange(len(place))
        contexts, owner = contexts_of(keys)
        new, again = (first > 0) & (seen > 0), (first > 0) & (seen > 1)
        return contexts, contexts, [np.bincount(owner, n), np.bincount(owner[new], minlength=len(contexts)),
                                    np.bincount(owner[again], saved(seen[again].astype(float), log10[one[again]]), len(contexts))]

    def after_two(self, found: list) -> tuple:
        """The state of a block when contexts of two words are settled."""
        texts = self.texts(found)
        step, every, often = self.second_step(texts, *found[2:4])
        rare = texts.symbols == 0
        every[rare] += np.log10(texts.counts[rare] + 1) - np.log10(self.rare_mass)
        settled = texts.per_text(slice(None), every)
        at, context, before = step
        if not len(at):
            return 0, packed(Growing(settled, np.packbits(often), at, context, before))
        kept, log10, _ = self.grown(texts, step, *found[4:6])
        return self.going_on(texts, Growing(settled + texts.per_text(at, log10 - before), often, at, context, log10), kept, 2)

    def going_on(self, texts: Texts, growing: Growing, kept: np.ndarray, length: int) -> tuple:
        settled, often, at, context, log10 = growing
        on = kept & (self.further(texts, often, at, length) > 0)
        return int(on.sum()), packed(Growing(settled, np.packbits(often), narrow(at[on]), narrow(context[on]), log10[on].astype(np.float32)))

    def further(self, texts: Texts, often: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
        """The number plus 1 of the word before a context of so many words; 0 if that cannot make a longer one."""
        return np.where((texts.offset[at] >= length) & often[np.maximum(at - length, 0)], texts.before(at, length + 1) + 1, 0)

    def windows(self, found: list, length: int) -> tuple:
        """The distinct tokens that may grow, with the words before their contexts; what must meet, and the place of each token among them."""
        texts, growing = self.texts(found), Growing(*unpacked(found[2][0]))
        often = np.unpackbits(growing.often, count=len(texts.symbols)).astype(bool)
        at = growing.at.astype(np.int64)
        growing = growing._replace(often=often, at=at)
        keys = joined(growing.context, texts.symbols[at])
        before, (place, _) = [], pd.factorize(keys)
        for i in range(FURTHER):
            word = self.further(texts, often, at, length + i)
            before.append(np.where(before[-1] > 0, word, 0) if before else word)
            place, _ = pd.factorize(joined(place, before[-1]))
        one = np.empty(place.max(initial=-1) + 1, np.int64)
        one[place] = np.arange(len(place))
        order = np.argsort(keys[one], kind="stable")
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        one, place = one[order], rank[place]
        return texts, growing, place, joined(growing.context[one], before[0][one]), keys[one], \
            [np.bincount(place[texts.learned[at]], minlength=len(one)), growing.log10[one], *(x[one] for x in before)]

    def ask_longer(self, found: list, length: int) -> tuple:
        return self.windows(found, length)[3:]

    def after_longer(self, found: list, length: int) -> tuple:
        texts, growing, place, meet, *_ = self.windows(found, length)
        if not len(place):
            return 0, found[2][0]
        log10, number = (x[place] for x in answered(found[3], meet, self.parts))
        settled = growing.settled + texts.per_text(growing.at, log10.astype(float) - growing.log10)
        return self.going_on(texts, growing._replace(settled=settled, context=number, log10=log10), number > 0, length + FURTHER)


def score(docs: DataFrame, block_chars: int, least_count: int, least_gain: float) -> DataFrame:
    """See ``suffix_tree.score``."""
    (blocks, words), test = in_blocks(docs, block_chars), Test(least_count, least_gain)
    n = blocks.getNumPartitions()
    scorer, count = Scorer(n), totals(n, least_count)

    known = [blocks, served(words, n, n, count)]
    total, distinct, rare = side_by_side(n, *known).map(lambda row: scorer.own_totals(row[1], least_count)) \
        .fold(np.zeros(3, np.int64), np.add).tolist()
    scorer = Scorer(n, total + distinct + 1, rare + 1)
    texts = known[:]
    for _ in range(2):
        pairs = exchange(side_by_side(n, *known).mapValues(scorer.ask_pairs), n, count)
        known += [pairs, exchange(side_by_side(n, *known, pairs).mapValues(scorer.ask_contexts), n, test.sums)]
    step, length = side_by_side(n, *known).mapValues(scorer.after_two).persist(StorageLevel.DISK_ONLY), 2
    while step.map(lambda row: row[1][0]).sum():
        growing = step.mapValues(lambda block: block[1])
        longer = exchange(side_by_side(n, *texts, growing).mapValues(lambda found, at=length: scorer.ask_longer(found, at)), n, test.longer(n))
        last, step = step, side_by_side(n, *texts, growing, longer) \
            .mapValues(lambda found, at=length: scorer.after_longer(found, at)).persist(StorageLevel.DISK_ONLY)
        length += FURTHER

    def rows(block):
        texts, growing = scorer.texts(block[1]), Growing(*unpacked(block[1][2][0]))
        base = texts.per_text(slice(None), np.log10(texts.counts + 1.0)) - texts.lengths * np.log10(scorer.size)
        known = texts.per_text(slice(None), texts.counts > 0).astype(np.int64)
        for row, *values in zip(texts.rows, *(x.tolist() for x in (texts.lengths, known, base, growing.settled))):
            yield (*row, *values[:2], total, *values[2:])

    return docs.sparkSession.createDataFrame(
        side_by_side(n, *texts, step.mapValues(lambda block: block[1])).flatMap(rows),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, n_tokens long, n_known long, "
        "train_tokens long, base_score double, score double", verifySchema=False)
