"""Tables that grow by appended files, and changes that become visible as a whole.

No file is ever changed or removed.  A change writes the groups of rows that it
touches (the postings of a run, a hash bucket of a table) to a folder of its
own; then one small record names, for each of these groups, the folder that
counts from now on.  Readers see only what records name, so a change that fails
half-way leaves everything as it was, and untouched groups are not copied.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Log:
    """Rows appended by micro-batches; repeated appends of the same rows are up to the reader."""

    def __init__(self, spark: SparkSession, root: str, name: str, schema: str):
        self.spark, self.path, self.schema = spark, f"{root.rstrip('/')}/{name}", schema

    def append(self, rows: DataFrame) -> None:
        rows.write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        try:
            return self.spark.read.schema(self.schema).parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], self.schema)  # nothing has been appended yet


class Publications:
    """Tables under one folder whose groups of rows are replaced together, or not at all.

    ``key`` names and types the column that tells the groups apart, such as
    ``run_ts timestamp``.  If a group is written again, the new attempt takes
    its place in all tables at once.
    """

    def __init__(self, spark: SparkSession, root: str, key: str = "run_ts timestamp"):
        self.spark, self.root, self.key = spark, root.rstrip("/"), key.split(" ")[0]
        self.records = Log(spark, root, "published", f"batch bigint, attempt string, {key}")

    def published(self, batch: int) -> bool:
        return not self.records.read().where(F.col("batch") == batch).isEmpty()

    def attempt(self) -> "Attempt":
        return Attempt(self, uuid.uuid4().hex)

    def read(self, table: str, schema: str) -> DataFrame:
        """The published rows of all groups; ``schema`` must have the key column."""
        rows = Log(self.spark, self.root, table, f"{schema}, attempt string").read()
        return rows.join(F.broadcast(self.current()), [self.key, "attempt"], "left_semi").drop("attempt")

    def current(self) -> DataFrame:
        """The attempt that counts, for each group: one small row for each run or bucket."""
        return self.records.read().groupBy(self.key).agg(F.max_by("attempt", "batch").alias("attempt"))


class Attempt:
    """One try at writing a change."""

    def __init__(self, to: Publications, name: str):
        self.to, self.name = to, name

    def write(self, table: str, rows: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Write one output table of this attempt, and read it back."""
        path = f"{self.to.root}/{table}/attempt={self.name}"
        rows.write.partitionBy(*partition_by).parquet(path)
        return self.to.spark.read.schema(rows.schema).parquet(path)

    def publish(self, batch: int, groups: DataFrame) -> None:
        record = groups.select(F.lit(batch).cast("bigint").alias("batch"), F.lit(self.name).alias("attempt"), self.to.key)
        self.to.records.append(record.coalesce(1))  # one file, so it appears whole


class KeyedTable:
    """A stored table in hash buckets of its key, changed by rewriting only the buckets that a change touches."""

    def __init__(self, spark: SparkSession, root: str, schema: str, key: str = "url", buckets: int = 64):
        self.parts = Publications(spark, root, "bucket int")
        self.schema, self.bucket = schema, F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int").alias("bucket")

    def read(self) -> DataFrame:
        return self._rows().drop("bucket")

    def _rows(self) -> DataFrame:
        return self.parts.read("rows", f"{self.schema}, bucket int")

    def create(self, rows: DataFrame) -> None:
        """Store the first rows."""
        self._replace(rows, rows.select(self.bucket).distinct())

    def upsert(self, batch: DataFrame, change: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Replace the buckets that hold keys of ``batch`` by ``change(their rows, batch)``; deletes work the same way."""
        touched = batch.select(self.bucket).distinct()
        self._replace(change(self._rows().join(F.broadcast(touched), "bucket", "left_semi").drop("bucket"), batch), touched)

    def delete_where(self, listed: DataFrame, column: str, change: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """As ``upsert``, for a change by another column than the key: buckets without a listed value stay."""
        touched = self._rows().join(listed.select(column).distinct(), column, "left_semi").select("bucket").distinct()
        self._replace(change(self._rows().join(F.broadcast(touched), "bucket", "left_semi").drop("bucket"), listed), touched)

    def _replace(self, rows: DataFrame, touched: DataFrame) -> None:
        version = self.parts.records.read().agg(F.max("batch")).first()[0]
        attempt = self.parts.attempt()
        attempt.write("rows", rows.withColumn("bucket", self.bucket).hint("rebalance", "bucket"), ("bucket",))
        attempt.publish(0 if version is None else version + 1, touched)
