"""Words of a text, as bytes.

White space is the six ASCII characters space, tab, line feed, vertical tab,
form feed and carriage return; everything between them is a word.  This is
what ``bytes.split()`` does, so texts are handled as their UTF-8 bytes: a word
boundary is never inside a character, and bytes are cheaper than characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

#: A-Z to a-z, every other byte unchanged.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def utf8(texts: pa.Array) -> Iterator[bytes | None]:
    """The texts of an Arrow string array as UTF-8 bytes, one at a time; null stays None."""
    for value in texts.cast(pa.binary()):
        yield value.as_py()


def hashes(words: list[bytes]) -> np.ndarray:
    """XXH64 of every word."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hash of every run of ``width`` consecutive values.

    The hash is the polynomial sum(value * BASE^position) modulo 2^64.  Prefix
    sums give the polynomial of any run; multiplying by a power of the inverse
    of BASE moves it to position 0, so equal runs get equal hashes anywhere.
    """
    n = len(values)
    if n < width:
        return np.empty(0, np.uint64)
    prefix = np.zeros(n + 1, np.uint64)
    np.cumsum(values * _powers(BASE, n), out=prefix[1:])
    return (prefix[width:] - prefix[:-width]) * _powers(INVERSE, n)[: n - width + 1]


BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
_tables: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64; the table grows to the longest text seen."""
    table = _tables.get(base)
    if table is None or len(table) < n:
        steps = np.full(max(n, 1 << 15), base, np.uint64)
        steps[0] = 1
        table = _tables[base] = np.multiply.accumulate(steps)
    return table[:n]


def mixed(values: np.ndarray) -> np.ndarray:
    """The values with their bits spread, so that hashes made by sums and products fall evenly into ranges."""
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(32)


def word_hashes(documents: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in lower case (A-Z), one text after the other, and the number of words of each."""
    data = np.frombuffer(b" " + b" ".join(documents).translate(LOWER) + b" ", np.uint8)
    edges = np.flatnonzero(np.diff(SPACE[data]))
    start, stop = edges[::2] + 1, edges[1::2] + 1
    prefix = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTES[data] * _powers(BASE, len(data)), out=prefix[1:])
    found = mixed((prefix[stop] - prefix[start]) * _powers(INVERSE, len(data))[start])
    ends = np.cumsum([len(text) + 1 for text in documents])
    return found, np.diff(np.searchsorted(start, ends, side="right"), prepend=0)


SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
BYTES = hashes([bytes([b]) for b in range(256)])
