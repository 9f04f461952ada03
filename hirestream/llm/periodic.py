"""Stretches of text that repeat with a fixed period, such as looping generations and pasted lists.

Words become numbers, and texts are searched at dyadic scales.  At each scale,
blocks of a text are slid along the words that follow them: the sum of squared
differences at every distance comes from one convolution, by a number-theoretic
transform, and is zero where the block occurs again.  The distance of such an
occurrence is a candidate period, which is extended to both sides as far as
words at that distance stay equal.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from .words import hashes, utf8

#: Repeats count as a run from this many words on.
LEAST_WORDS = 12
#: Fermat prime; 3 generates its multiplicative group, so transforms of every power of two up to 65536 exist.
PRIME = 65537
GENERATOR = 3
LEAST_BLOCK = 4
LARGEST_TRANSFORM = 4096
#: Transforms up to this size are one matrix product.
DIRECT = 64
#: Numbers that are transformed, and words that are searched, at a time.
CHUNK = 1 << 18


def modulo(x: np.ndarray) -> np.ndarray:
    """Remainders of whole floating-point numbers below 2^52."""
    return x - PRIME * np.floor(x / PRIME)


@cache
def roots(size: int, rows: int, columns: int, inverse: bool) -> np.ndarray:
    """Powers w^(i * j) of a ``size``-th root of unity w."""
    w = pow(GENERATOR, (PRIME - 1) // size * (-1 if inverse else 1), PRIME)
    powers = [1]
    for _ in range(size - 1):
        powers.append(powers[-1] * w % PRIME)
    return np.array(powers, np.float64)[np.outer(np.arange(rows), np.arange(columns)) % size]


def transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of every row, with the frequencies in the order that ``restore`` reads."""
    size = rows.shape[1]
    if size <= DIRECT:
        return modulo(rows @ roots(size, size, size, False))
    rest = size // DIRECT
    columns = modulo(roots(DIRECT, DIRECT, DIRECT, False) @ rows.reshape(-1, DIRECT, rest))
    return modulo(modulo(columns * roots(size, DIRECT, rest, False)) @ roots(rest, rest, rest, False)).reshape(-1, size)


def restore(rows: np.ndarray) -> np.ndarray:
    """The inverse of ``transform``."""
    size = rows.shape[1]
    share = pow(size, -1, PRIME)
    if size <= DIRECT:
        return modulo(modulo(rows @ roots(size, size, size, True)) * share)
    rest = size // DIRECT
    columns = modulo(rows.reshape(-1, DIRECT, rest) @ roots(rest, rest, rest, True))
    columns = modulo(columns * roots(size, DIRECT, rest, True))
    return modulo(modulo(roots(DIRECT, DIRECT, DIRECT, True) @ columns) * share).reshape(-1, size)


def occurrences(numbers: np.ndarray, blocks: np.ndarray, block: int, near: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where blocks of ``block`` words occur again ``near`` or more words on, in windows of ``size`` words.

    Gives the starts of the blocks and the distances.  Squared differences are
    summed modulo a prime, so a chance zero is possible and no true one is missed.
    """
    windows = numbers[blocks[:, None] + near + np.arange(size)]
    own = numbers[blocks[:, None] + np.arange(block)]
    reverse = np.zeros_like(windows)
    reverse[:, (-np.arange(block)) % size] = own  # a block written backwards turns the convolution into products at each distance
    products = restore(modulo(transform(windows) * transform(reverse)))[:, :size - block + 1]
    squares = np.cumsum(np.pad(windows ** 2, ((0, 0), (1, 0))), axis=1)
    differences = (own ** 2).sum(axis=1)[:, None] + squares[:, block:] - squares[:, :-block] - 2 * products
    place, distance = np.nonzero(modulo(differences + 2 * PRIME) == 0)
    return blocks[place], distance + near


def reach(words: np.ndarray, start: int, distance: int, step: int) -> int:
    """How many words from ``start`` on (or back, for step -1) equal the word ``distance`` further on."""
    count, width = 0, 16
    while True:
        if step > 0:
            ahead = words[start + count + distance:start + count + distance + width]
            same = words[start + count:start + count + len(ahead)] == ahead
        else:
            end = start - count + 1
            first = max(0, end - width)
            same = (words[first:end] == words[first + distance:end + distance])[::-1] if end > 0 else np.empty(0, bool)
        if not same.all():
            return count + int(same.argmin())
        count += len(same)
        if len(same) < width:
            return count
        width *= 2


class Runs:
    """The runs found so far, in one sequence of texts: (start, end) -> period."""

    def __init__(self) -> None:
        self.found: dict[tuple[int, int], int] = {}

    def unknown(self, starts: np.ndarray, distances: np.ndarray, block: int) -> np.ndarray:
        """Which repeated blocks no known run explains; a run explains repeats at multiples of its period."""
        if not self.found:
            return np.ones(len(starts), bool)
        runs = np.array(sorted((a, b, p) for (a, b), p in self.found.items()))
        furthest = np.maximum.accumulate(runs[:, 1] * len(runs) + np.arange(len(runs))) % len(runs)
        place = np.searchsorted(runs[:, 0], starts, "right") - 1
        _, end, period = runs[furthest[np.maximum(place, 0)]].T
        return (place < 0) | (end < starts + distances + block) | (distances % period != 0)

    def extend(self, words: np.ndarray, starts: np.ndarray, distances: np.ndarray) -> None:
        """Extend repeated blocks to both sides, and keep what is long enough."""
        done_distance, done = 0, 0
        for k in np.lexsort((starts, distances)):
            start, distance = int(starts[k]), int(distances[k])
            if distance == done_distance and start < done:
                continue  # in the stretch that was extended last
            right = reach(words, start, distance, 1)
            done_distance, done = distance, start + right
            first = start - reach(words, start - 1, distance, -1)
            end = start + right + distance
            if end - first >= max(LEAST_WORDS, 2 * distance):
                self.found[first, end] = min(distance, self.found.get((first, end), distance))


def likely(words: np.ndarray, starts: np.ndarray, distances: np.ndarray, needed: np.ndarray) -> np.ndarray:
    """Which repeats can reach the length needed, by looking at up to ``DIRECT`` words on each side."""
    total, open_ = np.zeros(len(starts), np.int64), len(words) - 1
    for step in (1, -1):
        alive, at = np.arange(len(starts)), starts - (step < 0)
        for _ in range(DIRECT):
            here = at[alive]
            ahead = here + distances[alive]
            same = (here >= 0) & (ahead <= open_)
            same[same] = words[here[same]] == words[ahead[same]]
            alive = alive[same]
            if not len(alive):
                break
            total[alive] += 1
            at[alive] += step
            alive = alive[total[alive] < needed[alive]]
    return total >= np.minimum(needed, DIRECT)


def runs_in(texts: list[np.ndarray]) -> list[list[tuple[int, int, int]]]:
    """Start, length and smallest period of every run in each text, given as word hashes.

    A run is a stretch of at least ``LEAST_WORDS`` words and two periods that no
    neighbouring word extends.
    """
    lengths = np.array([len(text) for text in texts])
    ends = np.cumsum(lengths + 1)
    # a number of its own ends each text, so no repeat goes beyond it
    words = np.concatenate([x for i, text in enumerate(texts) for x in (text, np.array([i], np.uint64))] or [np.empty(0, np.uint64)])
    numbers = np.pad((words % PRIME).astype(np.float64), (0, 2 * LARGEST_TRANSFORM))
    text_end = np.repeat(ends - 1, lengths + 1)
    runs, near, size = Runs(), 1, 4 * LEAST_BLOCK
    while 2 * near <= lengths.max(initial=0):
        block = max(LEAST_BLOCK, size // 8)
        reachable = size - block + 1
        beyond = near + reachable if size < LARGEST_TRANSFORM else 2 * near
        needed = max(near, LEAST_WORDS // 2)  # a run holds this many words that occur again one period on
        blocks = np.arange(0, len(words), needed - block + 1)
        blocks = blocks[text_end[blocks] - blocks >= near + block]
        for chunk in np.array_split(blocks, len(blocks) * size // CHUNK + 1):
            for offset in range(near, beyond, reachable):
                inside = chunk[text_end[chunk] - chunk >= offset + block]
                starts, distances = occurrences(numbers, inside, block, offset, size)
                keep = (distances < beyond) & (starts + distances + block <= text_end[starts])
                keep[keep] = runs.unknown(starts[keep], distances[keep], block)
                starts, distances = starts[keep], distances[keep]
                keep = likely(words, starts, distances, np.maximum(distances, LEAST_WORDS - distances))
                runs.extend(words, starts[keep], distances[keep])
        near, size = beyond, min(2 * size, LARGEST_TRANSFORM)
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for (start, end), period in sorted(runs.found.items()):
        text = int(np.searchsorted(ends, start, "right"))
        found[text].append((start - int(ends[text] - lengths[text] - 1), end - start, period))
    return found


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words with one period left of every run, joined by single spaces."""
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return b" ".join(words[i] for i in np.flatnonzero(keep))


RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def repeats() -> Callable[[Column], Column]:
    """A column function from text to its runs, and the text with one period left of each.

    ``runs`` are ordered by start, then period; a text that is null or has no
    word has none, and its collapsed text is empty.  Overlapping runs are all
    listed, and a word goes if any of them repeats it.
    """

    @F.arrow_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            runs, short = [], []
            for part in parts(texts):
                split = [(text or b"").split() for text in utf8(part)]
                found = [sorted(own, key=lambda run: (run[0], run[2])) for own in runs_in([hashes(words) for words in split])]
                runs += [[{"start": a, "length": n, "period": p} for a, n, p in own] for own in found]
                short += [collapsed(words, own).decode() for words, own in zip(split, found)]
            yield pa.StructArray.from_arrays([pa.array(runs, pa.list_(RUN)), pa.array(short, pa.string())], ["runs", "collapsed"])

    return find


def parts(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in slices of about ``CHUNK`` bytes, or one text if that is longer."""
    sizes = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False))
    cuts = [0, *np.flatnonzero(np.diff(sizes // CHUNK)) + 1, len(texts)]
    for a, b in zip(cuts, cuts[1:]):
        yield texts.slice(a, b - a)
