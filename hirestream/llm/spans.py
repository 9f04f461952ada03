"""Spans of regular expressions in a text, as column expressions.

A span is a struct of start, rank, end and kind: offsets in code points from 0,
the end exclusive; rank orders the kinds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start: int, rank: int, end: int, kind: string>"


def none() -> Column:
    return F.array().cast(f"array<{SPAN}>")


def matches(text: Column, pattern: str, group: int = 0, holds=None) -> Column:
    """Leftmost non-overlapping matches: array of struct(start, end, value), value being the given group.

    Only matches whose value satisfies ``holds`` are returned, all without it.
    Splitting the text at its matches gives what stands between them; the
    lengths of both, added up, are the offsets.
    """
    match = F.regexp_extract_all(text, F.lit(pattern), 0).alias("match")
    value = [F.regexp_extract_all(text, F.lit(pattern), group).alias("value")] if group else []
    parts = F.arrays_zip(match, *value, F.split(text, pattern, -1).alias("before"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, end: int, value: string>>").alias("found"))

    def step(state: Column, part: Column) -> Column:
        first = state["at"] + F.length(part["before"])
        last = first + F.length(part["match"])
        value = part["value" if group else "match"]
        found = F.array_append(state["found"], F.struct(first.alias("start"), last.alias("end"), value.alias("value")))
        # appending copies the array, so matches that do not hold are dropped before it
        return F.struct(last.alias("at"), (F.when(holds(value), found).otherwise(state["found"]) if holds else found).alias("found"))

    # the piece after the last match has no match beside it
    return F.aggregate(F.filter(parts, lambda part: part["match"].isNotNull()), start, step, lambda state: state["found"])


def spans(text: Column, kind: str, rank: int, pattern: str, holds, hint: str, group: int = 0) -> Column:
    """Spans of one kind: matches whose value satisfies ``holds``.

    ``hint`` is a cheaper pattern that every text with such a match contains;
    texts without it are not searched further.
    """
    found = F.transform(matches(text, pattern, group, holds), lambda m: F.struct(
        m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind")))
    return F.when(text.rlike(hint), found).otherwise(none())


def overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda other: (span["start"] < other["end"]) & (other["start"] < span["end"]))


def count(found: Column, kind: str) -> Column:
    return F.size(F.filter(found, lambda span: span["kind"] == kind)).cast("long")


def written(found: Column) -> Column:
    """kind:start:end of every span, joined by commas."""
    return F.array_join(F.transform(found, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")


def cut(text: Column, found: Column, replacement) -> Column:
    """The text with every span, in rising order, replaced by ``replacement(kind)``; overlapping spans count as one."""
    state = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(acc: Column, span: Column) -> Column:
        before = F.substring(text, acc["at"] + 1, F.greatest(span["start"] - acc["at"], F.lit(0)))
        return F.struct(F.greatest(acc["at"], span["end"]).alias("at"), F.when(
            span["start"] >= acc["at"], F.concat(acc["out"], before, replacement(span["kind"]))).otherwise(acc["out"]).alias("out"))

    return F.aggregate(found, state, step, lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text))))
