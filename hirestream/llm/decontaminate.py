"""Benchmark decontamination: find test questions and answers inside documents.

One Aho-Corasick automaton holds every window of the benchmark's normalised
words; each document is normalised the same way and scanned once, and hits are
mapped back to character offsets of the original text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .words import utf8

WINDOW_WORDS = 13
#: A document is contaminated if at least one word in this many is hit.
WORDS_PER_HIT = 20
#: Characters of benchmark text in one automaton; a larger benchmark is scanned for in several passes.
BLOCK_CHARS = 8_000_000

#: Words are runs of letters, digits and anything beyond ASCII, in lower case.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
NORMAL = bytes(b if b > 127 or chr(b).isdigit() or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32
               for b in range(256))

HITS = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("hits", T.ArrayType(T.StructType([
        T.StructField("first_word", T.IntegerType()), T.StructField("last_word", T.IntegerType()),
        T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()),
        T.StructField("item_id", T.StringType())])))])
ARROW_HITS = pa.struct([
    ("n_words", pa.int64()),
    ("hits", pa.list_(pa.struct([("first_word", pa.int32()), ("last_word", pa.int32()), ("start", pa.int32()),
                                 ("end", pa.int32()), ("item_id", pa.string())])))])

Items = tuple[tuple[str | None, str | None], ...]


def normalise(text: bytes) -> list[bytes]:
    return text.translate(NORMAL).split()


class Matcher:
    """Finds windows of ``width`` consecutive item words; an item with fewer words is one window."""

    def __init__(self, items: Items, width: int = WINDOW_WORDS):
        windows: dict[bytes, tuple[int, set[str | None]]] = {}
        for item_id, text in items:
            words = normalise((text or "").encode())
            for i in range(max(1, len(words) - width + 1) if words else 0):
                window = words[i:i + width]
                windows.setdefault(b" %s " % b" ".join(window), (len(window), set()))[1].add(item_id)
        self.automaton = ahocorasick.Automaton()
        for window, (n_words, ids) in windows.items():
            self.automaton.add_word(window.decode("latin-1"), (n_words, tuple(ids)))
        self.automaton.make_automaton()

    def find(self, text: bytes) -> dict:
        """Number of words, and the runs of words that each item's windows cover."""
        words = normalise(text)
        result = {"n_words": len(words), "hits": []}
        line = b" %s " % b" ".join(words)
        found = list(self.automaton.iter(line.decode("latin-1"))) if len(self.automaton) else []
        if found:
            gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)  # word k stands between gaps k and k + 1
            runs: dict[str | None, list[list[int]]] = {}
            for last, (end, (n_words, ids)) in zip(np.searchsorted(gaps, [end for end, _ in found]) - 1, found):
                for item_id in ids:
                    own = runs.setdefault(item_id, [])
                    if own and last - n_words + 1 <= own[-1][1] + 1:
                        own[-1] = [min(own[-1][0], int(last) - n_words + 1), int(last)]
                    else:
                        own.append([int(last) - n_words + 1, int(last)])
            spans = [m.span() for m in WORD.finditer(text.decode())]
            result["hits"] = [{"first_word": a, "last_word": b, "start": spans[a][0], "end": spans[b][1], "item_id": k}
                              for k, own in runs.items() for a, b in own]
        return result


@lru_cache(maxsize=2)
def _matcher(items: Items, width: int) -> Matcher:
    """One automaton for each block of items and Python process."""
    return Matcher(items, width)


def finder(spark: SparkSession, items: Items, width: int = WINDOW_WORDS) -> Callable[[Column], Column]:
    """A column function from text to its word count and benchmark hits; a null text has no words."""
    shared = spark.sparkContext.broadcast(items)

    @F.arrow_udf(HITS)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = _matcher(shared.value, width)
        for texts in batches:
            yield pa.array([matcher.find(text or b"") for text in utf8(texts)], ARROW_HITS)

    return find.asNondeterministic()  # keeps the planner from scanning once for each use of the result


def item_blocks(benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> Iterator[Items]:
    """The distinct (item_id, text) pairs of a benchmark, in blocks of about ``block_chars`` characters."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").distinct()
    n = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars + 1
    for k in range(n):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k)
        yield tuple(sorted(map(tuple, block.collect()), key=str))


def find_contamination(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS,
                       block_chars: int = BLOCK_CHARS) -> DataFrame:
    """What each document's text holds of the benchmark: columns doc (the whole input row) and found.

    Fields of found: n_words; n_hit, the words inside any occurrence of a
    window; items, the sorted ids (as strings) of the items with occurring
    windows; hits, the covered runs with word numbers, character offsets (end
    exclusive) and item; contaminated, whether n_hit > 0 and
    20 * n_hit >= n_words.

    A null text has no words.  An item without words has no window; one without
    an id marks words but is not listed.  Repeated items count once.
    """
    passes = [finder(docs.sparkSession, items, width)("text") for items in item_blocks(benchmark, block_chars)]
    seen = docs.select(F.struct("*").alias("doc"), F.array(*passes).alias("seen"))
    merged = seen.select("doc", F.col("seen")[0]["n_words"].alias("n_words"), F.flatten("seen.hits").alias("hits"))
    counted = merged.withColumn("n_hit", F.size(F.array_distinct(F.flatten(F.transform(
        "hits", lambda hit: F.sequence(hit["first_word"], hit["last_word"]))))).cast("long"))
    return counted.select("doc", F.struct(
        "n_words", "n_hit", F.array_sort(F.array_distinct(F.array_compact("hits.item_id"))).alias("items"), "hits",
        ((F.col("n_hit") > 0) & (WORDS_PER_HIT * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
    ).alias("found"))
