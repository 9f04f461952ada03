"""Quality rules with a ledger: measure once, decide as often as needed.

Every rule is evaluated once for every document.  The ledger keeps the
measurements and one bit for each rule that the document fails.  Policies are
sets of bits, so a new version of a policy, or a policy without one of its
rules, is a bitwise operation on the ledger and never reads a text again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .substrings import covered
from .words import hashes, window_hashes

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
REPEAT_WINDOW = 8

#: Rule i fails where its condition on the measurements holds, and then sets bit i.  Only append, so old ledgers stay valid.
RULES = (
    ("few_words", "n_words < 20"),
    ("repeated_words", "100 * n_repeat_words > 30 * n_words"),
    ("many_symbols", "10 * n_symbols > n_words"),
    ("repeated_lines", "n_lines > 3 and 10 * n_dup_lines > 3 * n_lines"),
    ("odd_word_length", "word_chars < 2 * n_words or word_chars > 20 * n_words"),
)


@dataclass(frozen=True)
class Policy:
    """A named set of rules; a document that fails none of them is kept."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << i for i, (name, _) in enumerate(RULES) if name in self.rules)


BASE = Policy("base", ("few_words", "repeated_words"))
STANDARD = Policy("standard-1", tuple(name for name, _ in RULES))


def measure(text: str) -> tuple[int, ...]:
    """The measurements of one text, in the order of MEASURES."""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    windows = window_hashes(hashes(words), REPEAT_WINDOW) if len(words) > REPEAT_WINDOW else np.empty(0, np.uint64)
    repeated = 0
    if len(windows):
        _, place, counts = np.unique(windows, return_inverse=True, return_counts=True)
        if counts.max() > 1:
            repeated = int(covered(counts[place] > 1, len(words), REPEAT_WINDOW).sum())
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)), len(lines),
            len(lines) - len(set(lines)), repeated)


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in MEASURES]))
def _measures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        rows = np.array([measure(text.as_py() or "") for text in texts], np.int64).reshape(-1, len(MEASURES))
        yield pa.StructArray.from_arrays([pa.array(column) for column in rows.T], MEASURES)


def ledger(docs: DataFrame) -> DataFrame:
    """Measurements and failure bits: columns doc (the whole input row), measures and failed.

    A null or empty text has no words and fails the rules that ask for some.
    """
    measured = docs.select(F.struct("*").alias("doc"), _measures.asNondeterministic()("text").alias("measures"))
    bits = [F.when(F.expr(condition), 1 << i).otherwise(0).cast("long") for i, (_, condition) in enumerate(RULES)]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.select("doc", "measures", "measures.*").select("doc", "measures", failed.alias("failed"))


def passes(policy: Policy):
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failed").bitwiseAND(F.lit(policy.mask)) == 0


def ablation(rows: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of a policy does alone: rule, n_failed, n_only (documents that only this rule rejects).

    Works on the number of rows for each combination of failure bits, of which
    there are no more than rules allow, however many documents there are.
    """
    counts = rows.groupBy("failed").agg(F.count(F.lit(1)).alias("n"))
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(1 << i).cast("long").alias("bit"))
                      for i, (name, _) in enumerate(RULES) if name in policy.rules])
    return (counts.select("failed", "n", F.inline(rules))
            .groupBy("rule").agg(
                F.sum(F.when(F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
                F.sum(F.when(F.col("failed").bitwiseAND(F.lit(policy.mask)) == F.col("bit"), F.col("n")).otherwise(0))
                .alias("n_only")))
