"""Secret scans: known forms of credentials, and strings that look random.

Two character Markov models, one of random strings and one of ordinary
identifiers and words, are trained from labelled samples.  A string whose
characters follow each other more as in the first than as in the second, by
log-likelihood ratio, is a secret without any known form.  Everything runs as
column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import spans

#: kind, pattern, group whose length counts, least length, hint that every match contains.
FORMS = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12,
     r"""[:=]\x20*["']?[A-Za-z0-9+/_.=-]{12}"""),
    ("access", r"AKIA[A-Z0-9]{14,}+", 0, 18, r"AKIA[A-Z0-9]{14}"),
    ("hex", r"[0-9a-f]{16,}+", 0, 16, r"[0-9a-f]{16}"),
)
#: Strings worth a look: 20 characters or more, with a digit and a letter.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_=-]{20,}+"
#: Least log-likelihood ratio, in nats.
LEAST_RATIO = 30.0
SAMPLE_DOCS = 500
SIZE = 128


def labelled_samples(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """Strings (value, random) to learn from: digests are random; words, names, paths, times and UUIDs are not.

    The words come from about ``sample_docs`` documents chosen by a hash of
    their rows, alone and joined into identifiers of the forms that programs,
    cameras and file systems give their names.
    """
    every = max(1, docs.count() // sample_docs)
    chosen = docs.where(F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(every)) == 0).select("doc_id", "text")
    words = chosen.select(F.xxhash64("text").alias("seed"), F.regexp_extract_all("text", F.lit("[A-Za-z]{3,}"), 0).alias("w"))
    ordinary = words.select(F.explode(F.concat("w", F.flatten(F.transform(F.sequence(F.lit(0), F.lit(15)), _names)))).alias("value"))
    digests = F.array(*[F.base64(F.unhex(F.sha2(F.concat_ws(":", F.lit(i), F.xxhash64("text")), 256))) for i in range(48)])
    random = chosen.select(F.explode(digests).alias("value"))
    return ordinary.select("value", F.lit(False).alias("random")).unionByName(
        random.select("value", F.lit(True).alias("random")))


def _names(i: Column) -> Column:
    """Identifiers made of a few of a document's words (w) and numbers drawn by its hash (seed)."""
    few = F.slice("w", i * 4 + 1, 4)
    number = F.pmod(F.xxhash64("seed", i), F.lit(10**9))
    camel = F.array_join(F.transform(few, F.initcap), "")
    time = F.timestamp_seconds(number * 2)
    digits = F.md5(number.cast("string").cast("binary"))
    return F.array(
        F.concat(camel, number % 10), F.concat(F.lower(F.substring(camel, 1, 1)), F.substring(camel, 2, 100), number % 100),
        F.concat(F.lower(F.array_join(few, "/")), F.lit("/v"), number % 10, F.lit("/"), camel),
        F.concat(F.lower(F.array_join(few, "_")), F.lit("_"), number % 1000), F.concat(F.array_join(few, "-"), F.lit("-"), number % 100),
        F.concat(F.upper(F.array_join(F.slice(few, 1, 2), "_")), F.date_format(time, "_yyyyMMdd_HHmmss_"), F.lpad((number % 10000).cast("string"), 4, "0")),
        F.concat(F.date_format(time, "yyyy-MM-dd'T'HH-mm-ss-SSS'Z'-"), F.lower(F.array_join(F.slice(few, 1, 2), "-"))),
        F.regexp_replace(digits, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"))


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of every pair of ASCII characters, random against ordinary.

    The result has one entry for each pair, at 128 * first + second; pairs
    are smoothed by one count, so without samples all ratios are 0.
    """
    value = F.col("value")
    pairs = samples.where(F.length("value") > 1).select("random", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("value") - 1),
        lambda i: F.ascii(F.substring(value, i, 1)) * SIZE + F.ascii(F.substring(value, i + F.lit(1), 1)))).alias("pair"))
    counts = {True: [1.0] * SIZE * SIZE, False: [1.0] * SIZE * SIZE}
    for row in pairs.where(F.col("pair") < SIZE * SIZE).groupBy("random", "pair").count().collect():
        counts[row["random"]][row["pair"]] += row["count"]
    from math import log
    sums = {label: [sum(c[i:i + SIZE]) for i in range(0, SIZE * SIZE, SIZE)] for label, c in counts.items()}
    return [log(counts[True][i] / sums[True][i // SIZE] * sums[False][i // SIZE] / counts[False][i])
            for i in range(SIZE * SIZE)]


def ratio(value: Column, model: list[float]) -> Column:
    """How much more the string looks random than ordinary, in nats."""
    table = F.split(F.lit(",".join(f"{x:.3f}" for x in model)), ",").cast("array<double>")
    code = lambda i: F.ascii(F.substring(value, i, 1))
    return F.aggregate(F.sequence(F.lit(2), F.length(value)), F.lit(0.0),
                       lambda total, i: total + F.get(table, code(i - F.lit(1)) * SIZE + code(i)))


def find_secrets(docs: DataFrame, model: list[float], least_ratio: float = LEAST_RATIO) -> DataFrame:
    """Secrets in each document: columns doc (the whole input row), known and secrets.

    Both are arrays of spans in rising order.  ``known`` has those of FORMS;
    ``secrets`` adds, as kind ``random``, strings that the model takes for
    random and that known ones do not cover completely; spans may overlap.  A null text has none.
    """
    text = F.coalesce("text", F.lit(""))
    known = F.array_sort(F.concat(*[
        spans.spans(text, kind, rank, pattern, lambda value, least=least: F.length(value) >= least, hint, group)
        for rank, (kind, pattern, group, least, hint) in enumerate(FORMS)]))
    # how far known spans, in rising order, cover a span without a gap
    covered = lambda span: F.aggregate("known", span["start"], lambda at, other: F.when(
        other["start"] <= at, F.greatest(at, other["end"])).otherwise(at)) >= span["end"]
    found = docs.select(F.struct("*").alias("doc"), known.alias("known"), spans.spans(
        text, "random", len(FORMS), CANDIDATE, lambda value: ratio(value, model) >= least_ratio, CANDIDATE).alias("random"))
    return found.select("doc", "known", F.array_sort(F.concat("known", F.filter(
        "random", lambda span: ~covered(span)))).alias("secrets"))


def redact(found: DataFrame) -> DataFrame:
    """The documents with every secret replaced by its kind in brackets, and n_chars, if there is one, brought up to date."""
    text = F.when(F.size("secrets") > 0, spans.cut(F.col("doc.text"), F.col("secrets"), lambda kind: F.concat(
        F.lit("["), kind, F.lit("]")))).otherwise(F.col("doc.text"))
    fields = found.schema["doc"].dataType.names
    clean = found.select("doc", text.alias("clean"))
    changed = {"text": F.col("clean"), "n_chars": F.length("clean").cast("long")}
    return clean.select(*[changed.get(name, F.col("doc")[name]).alias(name) for name in fields])
