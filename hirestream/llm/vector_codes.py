"""Short codes for vectors: each quarter of a vector is replaced by its nearest codebook entry.

Codebooks come from Lloyd's algorithm with resident members.  The parts of all
vectors are partitioned by (position, entry, salt), so an entry's members lie
with its owners, which add them up where they are.  After an update only the
parts whose nearest entry has changed move to new owners; the others stay in
their partition and are never shuffled again.  The salt spreads an entry that
has very many members over all partitions.
"""

from __future__ import annotations

import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
#: Up to this size of components, products of two parts are exact as floating-point numbers.
SMALL = 1 << 20
#: Parts that a task compares with the codebook at a time.
CHUNK = 16_384
LARGEST = (1 << 63) - 1

#: Position, entry and salt, and the parts that belong there.
Members = tuple[tuple[int, int, int], np.ndarray]


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    """floor(SCALE * x) of every component: small ones in few bytes, huge ones as Python's unbounded integers."""
    scaled = np.floor(vectors * SCALE) if np.abs(vectors).max(initial=0) < SMALL else None
    if scaled is None or np.abs(scaled).max(initial=0) >= SMALL:
        exact = [int(x) * SCALE if abs(x) > 1 << 52 else math.floor(x * SCALE) for x in vectors.ravel().tolist()]
        return np.array(exact, object).reshape(vectors.shape)
    return scaled.astype(np.int16 if np.abs(scaled).max(initial=0) < 1 << 15 else np.int32)


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every part by squared distance, the first of equally near ones, and that distance."""
    if object in (parts.dtype, entries.dtype):
        distances = np.array([((entries - part.astype(object)) ** 2).sum(axis=1) for part in parts], object).reshape(len(parts), -1)
    else:
        a, b = parts.astype(np.float64), entries.astype(np.float64)
        distances = (a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)
    found = distances.argmin(axis=1).astype(np.int64) if len(parts) else np.empty(0, np.int64)
    return found, distances[np.arange(len(parts)), found]


def by_entry(position: int, salt: int, parts: np.ndarray, entries: np.ndarray) -> Iterator[Members]:
    """The parts, dealt to the owners of their nearest entries."""
    found = nearest(parts, entries)[0]
    order = np.argsort(found, kind="stable")
    used, starts = np.unique(found[order], return_index=True)
    for entry, members in zip(used, np.split(parts[order], starts[1:])):
        yield (position, int(entry), salt), members


def gathered(members: Iterable[Members]) -> Iterator[Members]:
    """The same parts in fewer, larger arrays; no more than about ``CHUNK`` parts are held at a time."""
    held, size = defaultdict(list), 0
    for owner, parts in members:
        held[owner].append(parts)
        size += len(parts)
        if size >= CHUNK:
            yield from ((owner, np.concatenate(arrays)) for owner, arrays in held.items())
            held, size = defaultdict(list), 0
    yield from ((owner, np.concatenate(arrays)) for owner, arrays in held.items())


def partition_of(owner: tuple[int, int, int]) -> int:
    """Neighbouring entries, and the salts of one entry, lie in different partitions."""
    position, entry, salt = owner
    return position * ENTRIES + entry + salt


def usable(vectors: DataFrame, key: str, column: str) -> DataFrame:
    """The rows that get a code: without null or non-finite components, and as long as the vector with the smallest key.

    Vectors of another length cannot be compared with the rest.  No row is
    usable if that length cannot be cut into equal parts.
    """
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.coalesce(finite, F.lit(False)) & (F.size(column) > 0))
    first = rows.orderBy(F.asc_nulls_last(key), column).select(F.size(column)).first()
    return rows.where((F.size(column) == (first[0] if first else 0)) & (F.size(column) % PARTS == 0))


def matrix(vectors: pa.Array) -> np.ndarray:
    """The vectors of an Arrow list array, one a row, as whole numbers."""
    return whole_numbers(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1))


def migrated(members: RDD, codebooks: list[np.ndarray], partitions: int) -> tuple[RDD, RDD]:
    """Every part with the owner of its nearest entry: only those with a new owner are shuffled.

    The second result holds the comparisons that the first one reads; it may be
    dropped from the cache when the round after is done.
    """

    def compare(own: Iterator[Members]) -> Iterator[tuple[tuple, Members]]:
        for owner, parts in gathered(own):
            yield from ((owner, item) for item in by_entry(owner[0], owner[2], parts, codebooks[owner[0]]))

    compared = members.mapPartitions(compare, preservesPartitioning=True).persist(StorageLevel.MEMORY_AND_DISK)
    resident = compared.mapPartitions(lambda rows: (item for owner, item in rows if item[0] == owner), preservesPartitioning=True)
    leaving = compared.filter(lambda row: row[0] != row[1][0]).values().partitionBy(partitions, partition_of)
    return resident.union(leaving), compared


def updated(codebooks: list[np.ndarray], members: RDD) -> list[np.ndarray]:
    """Every entry replaced by the rounded-down mean of its members; entries without members stay."""
    own = members.map(lambda item: (item[0][:2], (len(item[1]), item[1].sum(axis=0))))
    codebooks = [entries.astype(object) for entries in codebooks]
    for (position, entry), (count, total) in own.reduceByKey(lambda a, b: (a[0] + b[0], a[1] + b[1])).collect():
        codebooks[position][entry] = total // count  # one row for each entry comes to the driver
    small = all(abs(x) < SMALL for entries in codebooks for x in entries.ravel())
    return [entries.astype(np.int64) for entries in codebooks] if small else codebooks


def fit(vectors: DataFrame, key: str = "vec_id", column: str = "embedding", rounds: int = ROUNDS) -> list[np.ndarray]:
    """The codebook of every position, learned from all rows of ``vectors``, which are ``usable``.

    Codebooks start as the parts of the vectors with the ``ENTRIES`` smallest
    keys (rows with a repeated key count separately).
    """
    first = vectors.select(key, column).orderBy(F.asc_nulls_last(key), column).limit(ENTRIES).collect()
    if not first:
        return []
    codebooks = np.split(whole_numbers(np.array([row[1] for row in first], np.float64)), PARTS, axis=1)
    start, partitions = codebooks, int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salt = TaskContext.get().partitionId()
        for batch in batches:
            dealt = [item for position, parts in enumerate(np.split(matrix(batch.column(0)), PARTS, axis=1))
                     for item in by_entry(position, salt, parts, start[position])]
            yield pa.RecordBatch.from_pydict({"members": pa.array([pickle.dumps(item) for item in dealt], pa.binary())})

    members = (vectors.select(column).mapInArrow(deal, "members binary").rdd.map(lambda row: pickle.loads(row.members))
               .partitionBy(partitions, partition_of))
    codebooks, before = updated(codebooks, members), None
    for _ in range(rounds - 1):
        members, compared = migrated(members, codebooks, partitions)
        codebooks = updated(codebooks, members)
        if before:
            before.unpersist()
        before = compared
    if before:
        before.unpersist()
    return codebooks


def encoder(codebooks: list[np.ndarray]) -> Callable[[Column], Column]:
    """A column function from vector to its code (one byte for each part) and the squared distance to what it stands for.

    A distance beyond the largest 64-bit integer is given as that integer.
    """

    @F.arrow_udf("code binary, error long")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            found = [nearest(parts, entries) for parts, entries in zip(np.split(matrix(vectors), PARTS, axis=1), codebooks)]
            codes = np.column_stack([entry for entry, _ in found]).astype(np.uint8)
            errors = [min(int(error), LARGEST) for error in sum(distance for _, distance in found)]
            yield pa.StructArray.from_arrays([pa.array([code.tobytes() for code in codes], pa.binary()),
                                              pa.array(errors, pa.int64())], ["code", "error"])

    return encode


def compress(vectors: DataFrame, key: str = "vec_id", column: str = "embedding",
             rounds: int = ROUNDS) -> tuple[DataFrame, list[np.ndarray]]:
    """The ``usable`` rows with ``code`` and ``error`` in place of the vector, and the codebooks that the codes refer to."""
    rows = usable(vectors, key, column)
    codebooks = fit(rows, key, column, rounds)
    others = [F.col(f"row.`{name}`") for name in vectors.columns if name != column]
    coded = rows.select(F.struct(*vectors.columns).alias("row"), encoder(codebooks)(column).alias("coded"))
    return coded.select(F.struct(*others).alias("row"), "coded.code", "coded.error"), codebooks
