"""Merging the three job sources: bag union in priority order and first-wins deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import vocab

UNION_COLUMNS = ("run_ts", "cif", "url", "title", "company", "location", "tags", "workmode", "salary",
                 "status", "source", "source_rank", "page_no", "pos")

_TYPES = {
    "run_ts": "timestamp", "cif": "string", "url": "string", "title": "string", "company": "string",
    "location": "array<string>", "tags": "array<string>", "workmode": "string", "salary": "string",
    "status": "string", "source": "string", "source_rank": "int", "page_no": "int", "pos": "int",
}


def _shape(df: DataFrame, source: str) -> DataFrame:
    cols = []
    for c in UNION_COLUMNS:
        if c == "source":
            cols.append(F.lit(source).alias("source"))
        elif c == "source_rank":
            cols.append(F.lit(vocab.SOURCE_RANK[source]).cast("int").alias("source_rank"))
        elif c in df.columns:
            cols.append(F.col(c).cast(_TYPES[c]).alias(c))
        else:
            cols.append(F.lit(None).cast(_TYPES[c]).alias(c))
    return df.select(*cols)


def union_sources(ats: DataFrame | None, board: DataFrame | None, cards: DataFrame | None) -> DataFrame:
    """Bag union of the sources' raw postings, tagged with source priority.

    Columns a source lacks are null; a missing (failed) source adds nothing.
    No shuffle: this is a plain union of the three plans.
    """
    parts = [_shape(df, name) for name, df in (("ats", ats), ("board", board), ("cards", cards))
             if df is not None]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dedupe_first_wins(df: DataFrame, key: str = "url",
                      order=("source_rank", "page_no", "pos", "cif"), within=()) -> DataFrame:
    """Keep, per exact key, the row with the smallest ``order``; null or '' keys are rejected.

    ``within`` names extra grouping columns (``("run_ts",)`` deduplicates
    each run on its own).  Implemented as a grouped ``min_by`` so partial
    aggregation collapses repeats map-side before the shuffle on the key
    (unlike ``dropDuplicates``, the survivor is defined by data, not arrival).
    """
    cols = list(df.columns)
    keys = [*within, key]
    valid = df.where(F.col(key).isNotNull() & (F.col(key) != ""))
    others = [c for c in cols if c not in keys]
    best = (valid.groupBy(*keys)
            .agg(F.min_by(F.struct(*others), F.struct(*order)).alias("w")))
    return best.select(*[F.col(c) if c in keys else F.col(f"w.{c}").alias(c) for c in cols])


def empty_url_rejects(df: DataFrame) -> DataFrame:
    """Raw postings whose URL is null or empty."""
    return df.where(F.col("url").isNull() | (F.col("url") == ""))
