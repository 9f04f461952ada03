"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; texts with many shingles in common differ in few of
them.  Cut into ``BLOCKS`` blocks, two fingerprints at ``max_bits`` differing
bits or fewer agree in at least ``BLOCKS - max_bits`` whole blocks, so a join on
each choice of that many blocks meets every close pair (pigeonhole principle).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir
from .components import connected
from .words import LOWER, utf8

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
BLOCKS = 7
#: More distinct fingerprints than this with the same blocks are linked through midpoints, not pair by pair.
LARGE_BUCKET = 512


def fingerprint_of(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint as a signed 64-bit number; 0 if the text has no word."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    gaps = [-1, *np.flatnonzero(np.frombuffer(line, np.uint8) == 32).tolist(), len(line)]
    spans = list(zip(gaps, gaps[shingle_words:])) or [(-1, len(line))]
    shingles = np.fromiter((xxhash.xxh64_intdigest(line[a + 1:b], SEED) for a, b in spans), np.uint64, len(spans))
    ones = np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(spans)).view(np.int64)[0])


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Callable[[Column], Column]:
    """A column function from text to fingerprint; a null text has no words."""

    @F.arrow_udf("long")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([fingerprint_of(text or b"", shingle_words) for text in utf8(texts)], pa.int64())

    return fingerprints


def links(fingerprints: DataFrame, max_bits: int = MAX_BITS, blocks: int = BLOCKS,
          large_bucket: int = LARGE_BUCKET) -> DataFrame:
    """Edges (src, dst) between distinct fingerprints that join all within ``max_bits`` of each other.

    ``fingerprints`` has one row for each distinct value fp.  Each close pair is
    found once, in the first choice of blocks on which it agrees.  Buckets with
    more than ``large_bucket`` fingerprints give links that connect the same
    fingerprints without listing their pairs (see ``midpoint_links``).
    """
    cuts = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [((1 << (b - a)) - 1) << a for a, b in zip(cuts, cuts[1:])]
    choices = [F.struct(F.lit(sum(1 << i for i in choice)).alias("choice"),
                        F.lit((2 << choice[-1]) - 1).alias("up_to"),
                        F.col("fp").bitwiseAND(F.lit(_signed(sum(masks[i] for i in choice)))).alias("bits"))
               for choice in combinations(range(blocks), blocks - max_bits)]
    keyed = fingerprints.select("fp", F.explode(F.array(*choices)).alias("key")).select("fp", "key.*")
    large = keyed.groupBy("choice", "bits").count().where(F.col("count") > large_bucket).drop("count")

    usual = keyed.join(large, ["choice", "bits"], "left_anti")
    differing = F.col("a.fp").bitwiseXOR(F.col("b.fp"))
    agreed = sum((F.when(differing.bitwiseAND(F.lit(_signed(mask))) == 0, 1 << i).otherwise(0) for i, mask in enumerate(masks)),
                 F.lit(0))
    pairs = usual.alias("a").join(
        usual.alias("b"),
        (F.col("a.choice") == F.col("b.choice")) & (F.col("a.bits") == F.col("b.bits")) & (F.col("a.fp") < F.col("b.fp"))
        & (F.bit_count(differing) <= max_bits) & (agreed.bitwiseAND(F.col("a.up_to")) == F.col("a.choice")))
    crowded = keyed.join(large, ["choice", "bits"], "left_semi").select("fp").distinct()
    return (pairs.select(F.col("a.fp").alias("src"), F.col("b.fp").alias("dst"))
            .unionByName(midpoint_links(crowded, max_bits)))


def midpoint_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges that connect dense groups, in proportion to their size instead of its square.

    Two fingerprints differ in at most ``max_bits`` bits exactly if some value
    is within half of that (rounded down) from one and half (rounded up) from
    the other.  So each fingerprint names the values around it, and all that
    name a value are linked to the first one that stands near it.
    """
    def around(size: int) -> DataFrame:
        flips = F.array(*[F.lit(_signed(sum(1 << i for i in bits)))
                          for n in range(size + 1) for bits in combinations(range(64), n)])
        return fingerprints.select(
            "fp", F.explode(F.transform(flips, lambda flip: F.col("fp").bitwiseXOR(flip))).alias("middle"))

    hubs = around(max_bits // 2).groupBy("middle").agg(F.min("fp").alias("src"))
    return (around(max_bits - max_bits // 2).join(hubs, "middle").where("fp != src")
            .select("src", F.col("fp").alias("dst")).distinct())


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and group of every document: doc_id, text_hash, fp, fp_group, component_id.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    component_id is the smallest doc_id that links lead to, the document's own
    included (null only if no linked document has an id); fp_group is the
    smallest fingerprint of the group.  Texts that are null
    or hold no word have fingerprint 0 and are linked like any other.  Repeated
    rows stay repeated.  Fingerprints are computed once and written to the
    checkpoint folder, so a lost executor does not compute them again.
    """
    shared_dir(docs.sparkSession)
    prints = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprint(shingle_words)("text").alias("fp")) \
        .checkpoint()
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    edges = links(distinct.select("fp"), max_bits).checkpoint()
    labels = connected(edges).withColumnRenamed("node", "fp")
    labelled = distinct.join(labels, "fp", "left").withColumn("label", F.coalesce("label", "fp"))
    groups = labelled.groupBy("label").agg(F.min("first_id").alias("component_id"))
    return prints.join(labelled.join(groups, "label").select("fp", F.col("label").alias("fp_group"), "component_id"), "fp")


def one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without near duplicates: one row of each group stays, with all its columns.

    The document with the smallest id stays (of several rows with that id, one);
    rows without an id stay only where no linked document has one.
    """
    found = near_duplicates(docs, shingle_words, max_bits)
    first = found.groupBy("fp_group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("first"))
    stay = first.select(F.col("first.doc_id").alias("stay_id"), F.col("first.text_hash").alias("stay_hash"))
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", F.xxhash64("text").alias("text_hash"))
    return (rows.join(stay, F.col("doc_id").eqNullSafe(F.col("stay_id")) & (F.col("text_hash") == F.col("stay_hash")), "left_semi")
            .dropDuplicates(["doc_id", "text_hash"]).select("doc.*"))
