"""Severity of toxic language by cumulative-link ordinal regression.

The severity grades are ordered: 0 harmless, 1 toxic, 2 strongly toxic.  One
weight for each text feature moves a document along a single scale, and one
threshold for each pair of neighbouring grades cuts the scale.  The model gives
the probability of each grade and the expected severity.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .words import LOWER, utf8

#: Labelled documents of each kind that the model is fitted on, about.
SAMPLE = 5_000
#: Features must occur in so many toxic ones, and in such a share of them; the most telling ones are used.
LEAST_DOCS, LEAST_SHARE, FEATURES = 4, 0.01, 2_000
#: Standard deviations by which toxic documents with a feature exceed what the harmless ones predict.
LEAST_EXCESS = 4.0
PREFIXES = (4, 5, 6)
PENALTY, STEPS, RATE = 1e-4, 400, 0.3
#: Documents with at least this expected severity are rejected.
REJECT = 0.3

STRIP = b".,;:!?\"'()[]{}#$%&*|<>"


def features(text: bytes) -> set[bytes]:
    """The words of a text without marks around them, and how longer words begin (closed by an asterisk)."""
    words = {word.strip(STRIP) for word in set(text.translate(LOWER).split())}
    return words.union(*({word[:n] + b"*" for word in words if len(word) >= n} for n in PREFIXES))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Model:
    weights: dict[bytes, float]
    thresholds: np.ndarray

    def severity(self, text: bytes) -> float:
        """Expected grade: the sum over thresholds of the probability to lie above."""
        place = sum(map(self.weights.get, features(text) & self.weights.keys()))
        return float(sigmoid(place - self.thresholds).sum())


def fit(samples: list[tuple[bool, bytes]], stands_for: dict[bool, float] | None = None) -> Model:
    """Fit a model on pairs (toxic, text).

    ``stands_for`` says how many labelled documents a sample of either kind
    stands for, one without it.  Samples weigh as much, so that a severity means
    the same whatever part of the documents was sampled.

    Features are ranked by how many more toxic documents have them than by chance.
    Labels only say whether a text is toxic, so toxic documents are graded by
    how many of the telling features they hold: the upper half gets grade 2.
    Without toxic samples every severity is 0.
    """
    toxic = np.array([label for label, _ in samples], bool)
    if not toxic.any():
        return Model({}, np.full(2, np.inf))
    often = Counter(f for label, text in samples if label for f in features(text))
    often = {f: n for f, n in often.items() if n >= max(LEAST_DOCS, LEAST_SHARE * toxic.sum())}
    harmless = Counter(f for label, text in samples if not label for f in features(text) & often.keys())
    n_toxic, n_harmless = max(1, int(toxic.sum())), max(1, int((~toxic).sum()))
    chance = {f: (harmless[f] + 0.5) * n_toxic / n_harmless for f in often}
    telling = {f: (n - chance[f]) / np.sqrt(chance[f] + 1) for f, n in often.items()}
    chosen = sorted((f for f in telling if telling[f] > LEAST_EXCESS), key=lambda f: (-telling[f], f))[:FEATURES]
    column = {f: i for i, f in enumerate(chosen)}
    rows = [np.array(sorted(column[f] for f in features(text) & column.keys()), np.int64) for _, text in samples]
    sizes = np.array([len(row) for row in rows], np.int64)
    strong = sizes > (np.median(sizes[toxic]))
    grade = toxic.astype(int) + (toxic & strong)

    weight = np.where(toxic, *((stands_for or {}).get(kind, 1.0) for kind in (True, False)))
    weight /= weight.sum()

    # gradient steps on the likelihood of the grades; pairs (document, feature) in two flat arrays
    flat = np.concatenate([np.empty(0, np.int64), *rows])
    owner = np.repeat(np.arange(len(rows)), sizes)
    weights, thresholds = np.zeros(len(chosen)), np.array([0.0, 1.0])
    squares = [np.full(len(chosen), 1e-8), np.full(2, 1e-8)]
    for _ in range(STEPS):
        place = np.bincount(owner, weights[flat], len(rows))
        above = sigmoid(place[:, None] - thresholds)
        below, over = np.where(grade > 0, above[np.arange(len(rows)), grade - 1], 1), np.where(
            grade < 2, above[np.arange(len(rows)), np.minimum(grade, 1)], 0)
        chance = np.maximum(below - over, 1e-9)
        slope = above * (1 - above)
        lower = np.where(grade > 0, slope[np.arange(len(rows)), grade - 1], 0) / chance * weight
        upper = np.where(grade < 2, slope[np.arange(len(rows)), np.minimum(grade, 1)], 0) / chance * weight
        steps = [np.bincount(flat, (upper - lower)[owner], len(chosen)) + PENALTY * weights,
                 np.array([lower[grade == k + 1].sum() - upper[grade == k].sum() for k in range(2)])]
        for values, step, square in zip((weights, thresholds), steps, squares):
            square += step ** 2
            values -= RATE * step / np.sqrt(square)
        thresholds.sort()
    return Model({f: float(w) for f, w in zip(chosen, weights) if w}, thresholds)


def sample(docs: DataFrame, labels: DataFrame, per_kind: int = SAMPLE) -> tuple[list[tuple[bool, bytes]], dict[bool, float]]:
    """About ``per_kind`` labelled texts of each kind, and how many labelled documents one of either kind stands for.

    They are chosen by a hash of their ids; rows without id, text or label are left out.
    """
    usable = labels.where("toxic in (0, 1)").select("doc_id", "toxic").distinct()
    counts = {row["toxic"]: row["count"] for row in usable.groupBy("toxic").count().collect()}
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    share = F.lit(0.0)
    for kind, n in counts.items():
        share = F.when(F.col("toxic") == kind, per_kind / n).otherwise(share)
    chosen = F.broadcast(usable.where(place < share))  # about 2 * per_kind ids
    rows = docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(chosen, "doc_id").select("toxic", "text").distinct()
    return (sorted((bool(row["toxic"]), row["text"].encode()) for row in rows.toLocalIterator()),
            {bool(kind): max(1.0, n / per_kind) for kind, n in counts.items()})


def grader(spark: SparkSession, model: Model) -> Callable[[Column], Column]:
    """A column function from text to expected severity (0 to 2); a null text is graded like an empty one."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(T.DoubleType())
    def severity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([shared.value.severity(text or b"") for text in utf8(texts)], pa.float64())

    return severity.asNondeterministic()  # keeps the planner from grading once for each use of the result
