"""Language identification with a string kernel.

The kernel counts the byte n-grams of one to three letters that two texts have
in common (presence, not frequency), scaled by how many each has.  Labelled
texts serve as Nystroem landmarks: a text is described by its kernel values
with them.  One ridge regression for each language tells it from the rest.  A
batch of texts is scored by two matrix products.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .words import utf8

#: Labelled texts of each language that the model is fitted on, about; the first of them are landmarks.
SAMPLE, LANDMARKS = 400, 30
RIDGE = 1e-2
UNKNOWN = "und"
CHUNK = 256

#: Letters in lower case, and everything beyond ASCII; the rest separates words.
LETTERS = bytes(b if b > 127 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def grams(text: bytes) -> list[np.ndarray]:
    """All n-grams of one, two and three bytes, as numbers that differ between the lengths."""
    line = np.frombuffer(b" %s " % b" ".join(text.translate(LETTERS).split()), np.uint8).astype(np.int32)
    pairs = line[:-1] << 8 | line[1:]
    return [line, pairs, pairs[:-1] << 8 | line[2:]]  # no byte is 0, so longer n-grams have larger numbers


@dataclass
class Model:
    languages: list[str]
    #: All n-grams of the landmarks in rising order; other n-grams do not count.
    known: np.ndarray
    landmarks: np.ndarray
    weights: np.ndarray

    @cached_property
    def column(self) -> np.ndarray:
        """Column of every n-gram in a presence matrix; the last column takes unknown ones."""
        table = np.full(1 << 24, len(self.known), np.int32)
        table[self.known] = np.arange(len(self.known))
        return table

    def kernel(self, texts: list[bytes]) -> np.ndarray:
        """Scaled number of n-grams that each text shares with each landmark."""
        present = np.zeros((len(texts), len(self.known) + 1), np.float32)
        for row, text in zip(present, texts):
            for numbers in grams(text):
                row[self.column[numbers]] = 1
        present = present[:, :-1]
        size = np.sqrt(np.maximum(present.sum(axis=1, keepdims=True), 1))
        return present @ self.landmarks.T / size

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """For each text and language about 1 if it is in the language, else about 0."""
        return self.kernel(texts) @ self.weights[:-1] + self.weights[-1]

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        readable = [i for i, text in enumerate(texts) if text and any(map(str.isalpha, text))]
        found = [(UNKNOWN, 0.0)] * len(texts)
        for start in range(0, len(readable) if self.languages else 0, CHUNK):
            part = readable[start:start + CHUNK]
            scores = self.scores([texts[i].encode() for i in part])
            for i, best, value in zip(part, scores.argmax(axis=1), scores.max(axis=1)):
                found[i] = (self.languages[best], float(min(max(value, 0), 1)))
        return found


def fit(samples: list[tuple[str, str]], landmarks: int = LANDMARKS, ridge: float = RIDGE) -> Model:
    """Fit a model on (language, text) pairs; without any it knows no language."""
    languages = sorted({language for language, _ in samples})
    marks = [text.encode() for k in languages for text in [t for language, t in samples if language == k][:landmarks]]
    known = np.unique(np.concatenate([np.empty(0, np.int32), *(g for text in marks for g in grams(text))]))
    model = Model(languages, known, np.eye(len(known), dtype=np.float32), np.zeros((1, len(languages)), np.float32))
    if not samples:
        return model
    model.landmarks = model.kernel(marks)
    texts = [text.encode() for _, text in samples]
    seen = np.concatenate([model.kernel(texts[i:i + CHUNK]) for i in range(0, len(texts), CHUNK)]).astype(np.float64)
    # kernel ridge regression restricted to the landmarks: the penalty is the norm in the kernel's space
    between = model.kernel(marks).astype(np.float64)
    wanted = np.array([[language == k for k in languages] for language, _ in samples], np.float64)
    centre, mean = seen.mean(axis=0), wanted.mean(axis=0)
    left = (seen - centre).T @ (seen - centre) + ridge * len(samples) * (between + 1e-6 * np.eye(len(marks)))
    weights = np.linalg.solve(left, (seen - centre).T @ (wanted - mean))
    model.weights = np.vstack([weights, mean - centre @ weights]).astype(np.float32)
    return model


def sample(labelled: DataFrame, per_language: int = SAMPLE) -> list[tuple[str, str]]:
    """About ``per_language`` texts of every language (columns lang and text), chosen by a hash."""
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {row["lang"]: row["count"] for row in usable.groupBy("lang").count().collect()}
    if not counts:
        return []
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_language / n))])
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / float(1 << 20)
    return sorted((row["lang"], row["text"]) for row in usable.where(place < share[F.col("lang")]).select("lang", "text").distinct().collect())


def identifier(spark: SparkSession, model: Model) -> Callable[[Column], Column]:
    """A column function from text to struct(lang, score).

    A text that is null or holds no letter, and any text if the model knows no
    language, gets ``und`` with score 0.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())]))
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = shared.value.predict(texts.to_pylist())
            yield pa.StructArray.from_arrays([pa.array([k for k, _ in found], pa.string()),
                                              pa.array([s for _, s in found], pa.float64())], ["lang", "score"])

    return identify.asNondeterministic()  # keeps the planner from predicting once for each use of the result
