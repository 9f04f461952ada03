"""Totals of 64-bit keys over a whole corpus, looked up for every document.

A corpus has about as many word windows, and most words, as it has words; one
row for each would cost far more than the keys.  So documents are dealt into
blocks of a few million characters, and a block exchanges packed arrays:

1. every block sends its distinct keys with their weights, sorted and cut by
   key range (one row for each range);
2. every range adds up the weights of equal keys over all blocks;
3. every block gets the totals back, in the order in which it sent the keys.

A key that occurs in a third of all documents is sent once by each block, so no
range holds more of it than there are blocks.  Blocks are dealt by a hash of the
whole row, so copies of one text spread out, and a lost task deals the same
rows to the same blocks again.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_CHARS = 8_000_000
#: Set in the total that goes to the first block with a key.
FIRST = np.uint64(1 << 63)

#: The distinct keys of a block in rising order, and the weight of each.
Keys = tuple[np.ndarray, np.ndarray]


def in_blocks(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> tuple[DataFrame, int]:
    """The documents (doc_id, text and any other columns) with a block number, and the number of blocks."""
    n = (docs.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars + 1
    return docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n))), n


def with_totals(blocks: DataFrame, ranges: int, keys_of: Callable[[pa.Table], Keys],
                finish: Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table], schema: str) -> DataFrame:
    """``finish(documents, totals, first)`` for every block of documents.

    ``keys_of(documents)`` gives the keys and weights of a block and must give
    the same when called again; ``totals`` holds the sum of the weights over
    all blocks for each of these keys, and ``first`` says which of them no block
    with a lower number has, so that adding them up counts every key once.
    """
    width = (1 << 64) // ranges + 1

    def send(documents: pa.Table) -> pa.Table:
        keys, weights = keys_of(documents)
        cuts = np.searchsorted(keys, np.array([i * width for i in range(1, ranges)], np.uint64))
        parts = [(i, k, w) for i, (k, w) in enumerate(zip(np.split(keys, cuts), np.split(weights, cuts))) if len(k)]
        return pa.table({
            "part": pa.array([i for i, _, _ in parts], pa.int64()),
            "block": pa.array([documents["block"][0].as_py()] * len(parts), pa.int64()),
            "keys": pa.array([k.tobytes() for _, k, _ in parts], pa.binary()),
            "weights": pa.array([w.astype(np.uint32).tobytes() for _, _, w in parts], pa.binary())})

    def add(sent: pa.Table) -> pa.Table:
        sent = sent.sort_by("block")
        keys = [np.frombuffer(k.as_py(), np.uint64) for k in sent["keys"]]
        weights = np.concatenate([np.frombuffer(w.as_py(), np.uint32) for w in sent["weights"]])
        _, first, place = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        totals = np.bincount(place, weights).astype(np.uint64)[place]
        totals[first] |= FIRST
        back = np.split(totals, np.cumsum([len(k) for k in keys])[:-1])
        return pa.table({"block": sent["block"], "part": sent["part"],
                         "totals": pa.array([t.tobytes() for t in back], pa.binary())})

    def receive(documents: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("part")
        parts = [np.frombuffer(t.as_py(), np.uint64) for t in answers["totals"]]
        totals = np.concatenate(parts) if parts else np.empty(0, np.uint64)
        return finish(documents, totals & ~FIRST, totals & FIRST != 0)

    sent = blocks.groupBy("block").applyInArrow(send, "part long, block long, keys binary, weights binary")
    totals = sent.groupBy("part").applyInArrow(add, "block long, part long, totals binary")
    return blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(receive, schema)
