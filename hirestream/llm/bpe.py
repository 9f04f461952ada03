"""Byte-level BPE encoding and decoding by tree reduction.

Encodings of neighbouring pieces of text can be joined without encoding both
again: only the tokens near the seam may differ.  So a text is cut in halves
until the pieces are small, the pieces are encoded, and neighbours are joined
up the tree.  Decoding is plain concatenation up the same kind of tree.

**Why a join is exact.**  The split pattern never puts a white-space character
after a visible one into the same match, and it looks at most one character
past a match that ends in white space.  A position between a visible character
and a following space or line feed therefore is a match boundary in every text
that contains it, and what stands on one side of it cannot change the tokens
on the other side.  A join re-encodes the stretch from the last such position
before the seam to the first one after it; the window grows until it finds
them, in a text without white space up to the whole text.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The pattern that the vocabulary was made with; matches are encoded one by one.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 1024
LEAF_TOKENS = 1 << 14
#: A visible character before a space or line feed.
BREAK = re.compile(r"\S(?=[ \n])")


class Codec:
    """Encoder and decoder of one rank file (lines of base64 token and rank)."""

    def __init__(self, ranks: bytes, leaf_chars: int = LEAF_CHARS):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.leaf_chars = max(1, leaf_chars)
        self.tokens = {rank: token for token, rank in table.items()}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})

    def encode(self, text: str) -> list[int]:
        return self._encode(text, 0, len(text))

    def _encode(self, text: str, start: int, end: int) -> list[int]:
        if end - start <= self.leaf_chars:
            return self.encoding.encode_ordinary(text[start:end])
        seam = (start + end) // 2
        left, right = self._encode(text, start, seam), self._encode(text, seam, end)
        low, high = last_break(text, start, seam), next_break(text, seam, end)
        del left[len(left) - self._count(reversed(left), text[low:seam]):]
        skip = self._count(right, text[seam:high])
        left += self.encoding.encode_ordinary(text[low:high])
        left += right[skip:] if skip else right
        return left

    def _count(self, ids: Iterable[int], text: str) -> int:
        """How many of the ids, from the first on, make up the text (whose far end is a match boundary)."""
        rest, count = len(text.encode()), 0
        for token in ids:
            if rest <= 0:
                break
            rest -= len(self.tokens[token])
            count += 1
        return count

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= LEAF_TOKENS:
            return b"".join(map(self.tokens.__getitem__, ids))
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


def last_break(text: str, start: int, end: int) -> int:
    """The last position in (start, end) between a visible character and white space, else start."""
    width = 32
    while True:
        low = max(start, end - width)
        for found in reversed([m.end() for m in BREAK.finditer(text, low, end)]):
            return found
        if low == start:
            return start
        width *= 2


def next_break(text: str, start: int, end: int) -> int:
    """The first such position in (start, end), else end."""
    found = BREAK.search(text, start, end)
    return found.end() if found else end


@lru_cache(maxsize=2)
def codec(ranks: bytes) -> Codec:
    """One codec for each vocabulary and Python process."""
    return Codec(ranks)


def encoder(spark: SparkSession, rank_file: str) -> Callable[[Column], Column]:
    """A column function from text to its token ids (array<int>); a null text counts as empty.

    The rank file is read where the session runs and sent to the executors;
    its size is that of the vocabulary, whatever the size of the texts.
    """
    ranks = _ranks(spark, rank_file)

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode_text = codec(ranks.value).encode
        for texts in batches:
            yield _lists([np.array(encode_text(text.as_py() or ""), np.int32) for text in texts])

    return encode.asNondeterministic()  # keeps the planner from encoding once for each use of the ids


def decoder(spark: SparkSession, rank_file: str) -> Callable[[Column], Column]:
    """A column function from token ids to the bytes they stand for; null ids give null."""
    ranks = _ranks(spark, rank_file)

    @F.arrow_udf(T.BinaryType())
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode_ids = codec(ranks.value).decode
        for lists in batches:
            yield pa.array((None if not ids.is_valid else decode_ids(ids.values.to_numpy().tolist()) for ids in lists),
                           pa.binary())

    return decode.asNondeterministic()


def _ranks(spark: SparkSession, rank_file: str):
    with open(rank_file, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def _lists(ids: list[np.ndarray]) -> pa.Array:
    """Arrays of ids as one Arrow array; unlike lists of Python numbers they take four bytes an id."""
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *ids])))
