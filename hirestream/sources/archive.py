"""An archive of captures in folders by run, source and kind, so that a job on one run reads only that run's files."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import SCHEMAS

#: Largest number of captures in a file; a hot run and source goes to several.
FILE_ROWS = 50_000
#: The run in microseconds, and a hash of source and kind: either may hold what a folder name cannot.
FOLDERS = "run bigint, part bigint"


def run_folder(run_ts: F.Column) -> F.Column:
    return F.unix_micros(run_ts)


def part_folder(source: F.Column, kind: F.Column) -> F.Column:
    return F.xxhash64(source, kind)


def archive_captures(captures: DataFrame, folder: str, file_rows: int = FILE_ROWS) -> None:
    """Add the captures that the archive does not hold yet, each ``fetch_id`` once.

    Files are only added: those of other runs are neither read nor touched.
    Captures that came late go to the run they belong to.
    """
    spark = captures.sparkSession
    placed = captures.select("*", run_folder(F.col("run_ts")).alias("run"), part_folder(F.col("source"), F.col("kind")).alias("part"))
    runs = placed.select("run").distinct()
    known = _stored(spark, folder).join(F.broadcast(runs), "run", "left_semi").select("fetch_id")  # one row for each run
    new = placed.join(known, "fetch_id", "left_anti").dropDuplicates(["fetch_id"]).select(*captures.columns, "run", "part")
    (new.hint("rebalance", "run", "part").write.mode("append").partitionBy("run", "part")
     .option("maxRecordsPerFile", file_rows).parquet(folder))


def read_archive(spark: SparkSession, folder: str, run_ts=None, source: str | None = None, kind: str | None = None) -> DataFrame:
    """Archived captures, of one run or of one source and kind if given: other folders are not opened."""
    rows = _stored(spark, folder)
    if run_ts is not None:
        rows = rows.where(F.col("run") == run_folder(F.lit(run_ts).cast("timestamp")))
    if source is not None and kind is not None:
        rows = rows.where(F.col("part") == part_folder(F.lit(source), F.lit(kind)))
    return rows.drop("run", "part")


def _stored(spark: SparkSession, folder: str) -> DataFrame:
    schema = f"{SCHEMAS['fetches']}, {FOLDERS}"
    try:
        return spark.read.schema(schema).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
