"""Removal of long passages that occur more than once in a corpus.

Every window of ``width`` consecutive words gets a Rabin-Karp hash; hashes are
counted over the whole corpus, and overlapping windows that occur again
anywhere, in the same document too, merge into maximal removal intervals.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .blocks import BLOCK_CHARS, in_blocks, with_totals
from .words import hashes, utf8, window_hashes

WIDTH = 35


def covered(repeated: np.ndarray, n_words: int, width: int) -> np.ndarray:
    """Which words stand in a repeated window, from a flag for each window start."""
    edges = np.zeros(n_words + 1, np.int32)
    edges[:len(repeated)] += repeated
    edges[width:width + len(repeated)] -= repeated
    return np.cumsum(edges[:-1]) > 0


def intervals(inside: np.ndarray) -> list[dict[str, int]]:
    """Maximal runs of true flags as first word and end (exclusive)."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], inside.astype(np.int8), [0]))))
    return [{"start": int(a), "end": int(b)} for a, b in edges.reshape(-1, 2)]


def remove_repeats(docs: DataFrame, width: int = WIDTH, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Cut every passage of ``width`` words or more that also starts elsewhere.

    Returns a row for each document: doc_id, n_words, n_removed, removed (the
    maximal intervals as word numbers, end exclusive) and kept_text (the words
    left, joined by single spaces).  All occurrences go, none is kept as the
    first.  Words are compared unchanged; a null text has none.  A document with
    fewer than ``width`` words keeps them all.

    Windows are compared by 64-bit hashes: among n windows about n^2 / 2^65
    pairs are taken for equal by chance.
    """

    def windows(documents: pa.Table):
        per_text = [window_hashes(hashes(text.split()), width) for text in texts(documents)]
        return np.concatenate([np.empty(0, np.uint64), *per_text]), [len(w) for w in per_text]

    def keys_of(documents: pa.Table):
        keys, counts = np.unique(windows(documents)[0], return_counts=True)
        return keys, np.minimum(counts, 2)

    def finish(documents: pa.Table, totals: np.ndarray, _: np.ndarray) -> pa.Table:
        found, lengths = windows(documents)
        place = np.unique(found, return_inverse=True)[1]
        repeated = np.split((totals > 1)[place], np.cumsum(lengths)[:-1])
        rows: dict[str, list] = {"n_words": [], "n_removed": [], "removed": [], "kept_text": []}
        for text, flags in zip(texts(documents), repeated):
            words = text.split()
            inside = covered(flags, len(words), width)
            rows["n_words"].append(len(words))
            rows["n_removed"].append(int(inside.sum()))
            rows["removed"].append(intervals(inside))
            rows["kept_text"].append(b" ".join(compress(words, ~inside)).decode())
        return pa.table({"doc_id": documents["doc_id"], "n_words": pa.array(rows["n_words"], pa.int64()),
                         "n_removed": pa.array(rows["n_removed"], pa.int64()),
                         "removed": pa.array(rows["removed"], INTERVALS),
                         "kept_text": pa.array(rows["kept_text"], pa.string())})

    blocks, n = in_blocks(docs.select("doc_id", "text"), block_chars)
    return with_totals(blocks, n, keys_of, finish,
                       f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_removed long, "
                       "removed array<struct<start: int, end: int>>, kept_text string")


INTERVALS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def texts(documents: pa.Table) -> list[bytes]:
    return [text or b"" for chunk in documents["text"].chunks for text in utf8(chunk)]
