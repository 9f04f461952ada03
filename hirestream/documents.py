"""JSON documents too large for one value, written as numbered files that form one document when read in order."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_documents(heads: DataFrame, lists: dict[str, DataFrame], path: str) -> None:
    """Write one JSON object for each row of ``heads`` to ``<path>/cif=<cif>``.

    ``heads`` has a ``cif`` and the struct ``head`` with the object's plain
    fields (one at least).  Each of ``lists`` becomes a further field, an array
    with the struct ``item`` of its rows that have the same ``cif``, in the
    order of ``place``, which no two of them share.  Null fields are left out.

    Items are sorted across tasks and written line by line, so no task holds
    the whole document of a large employer: it spans several files, and their
    text joined in the order of their names is the document.
    """
    place = next(iter(lists.values())).schema["place"].dataType

    def for_each_head(section: int, text: F.Column) -> DataFrame:
        return heads.select("cif", F.lit(section).alias("section"), F.lit(None).cast(place).alias("place"), text.alias("line"))

    parts = [for_each_head(0, F.regexp_replace(F.to_json("head"), r"\}\z", ""))]
    for number, (name, rows) in enumerate(lists.items()):
        own = rows.join(heads.select("cif"), "cif", "left_semi")
        first = own.groupBy("cif").agg(F.min("place").alias("first"))
        comma = F.when(F.col("place") == F.col("first"), "").otherwise(",")
        parts += [for_each_head(2 * number + 1, F.lit(f'{"]" if number else ""},"{name}":[')),
                  own.join(first, "cif").select("cif", F.lit(2 * number + 2).alias("section"), "place",
                                                F.concat(comma, F.to_json("item")).alias("line"))]
    parts.append(for_each_head(2 * len(lists) + 1, F.lit("]}")))
    order = ["cif", "section", "place"]
    # a key that is never null, or the writer would sort the lines once more by it alone
    lines = reduce(DataFrame.unionByName, parts).withColumn("cif", F.coalesce("cif", F.lit("")))
    (lines.repartitionByRange(*order).sortWithinPartitions(*order).select("cif", "line")
     .write.partitionBy("cif").text(path))
