"""Groups of documents whose sets of word n-grams are nearly equal, by a prefix-tree join.

Every set is put in one global order, rarest n-gram first.  Two sets that are
similar enough then share an n-gram near their beginnings, so only sets with a
beginning that occurs elsewhere can have a partner.  Those meet in groups; a
group stores its sets in a tree of shared beginnings, and each set walks down
the tree once, adding up its overlap and leaving a branch as soon as what
remains there cannot reach the overlap needed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir
from .blocks import BLOCK_CHARS, in_blocks, with_totals
from .components import connected
from .words import LOWER, hashes, utf8, window_hashes

SHINGLE_WORDS = 3
PERCENT = 90
#: Bytes of sets that one task joins; larger groups are cut into parts that meet in pairs.
GROUP_BYTES = 8_000_000
#: Depths at which the tree branches; below the last one, every further multiple of it.
DEPTHS = (8, 16, 32, 64, 128, 256, 512)
NO_ID = (1 << 63) - 1
UNCOUNTED = 1 << 62


def shingle_set(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Distinct word n-grams of a lower-cased text as rising 64-bit hashes; a shorter text is one n-gram."""
    words = hashes((text or b"").translate(LOWER).split())
    return np.unique(window_hashes(words, min(shingle_words, len(words)))) if len(words) else np.empty(0, np.uint64)


def counted(members: np.ndarray) -> np.ndarray:
    """The n-grams whose uses are counted: those with an even hash, in every set.

    That is half the exchange.  The others come last in the global order, so
    only in sets of a few n-grams do they stand near the beginning.
    """
    return members[members % 2 == 0]


@dataclass
class Level:
    """The tree between two depths: one node for each different beginning."""

    tokens: np.ndarray   # node x depth: numbers of the n-grams on the way from the parent, -1 where a set has ended
    parent: np.ndarray   # node -> node of the level above
    longest: np.ndarray  # node -> size of the largest set below
    shortest: np.ndarray


def tree(sets: list[np.ndarray]) -> tuple[list[Level], np.ndarray]:
    """The levels of the tree over ordered sets, and the node of the last level at which each set ends."""
    sizes = np.array([len(s) for s in sets])
    node, depth, levels = np.zeros(len(sets), np.int64), 0, []
    while depth < sizes.max():
        end = next((d for d in DEPTHS if d > depth), depth + DEPTHS[-1])
        ways = np.full((len(sets), end - depth), -1, np.int32)
        for way, members in zip(ways, sets):
            part = members[depth:end]
            way[:len(part)] = part
        rows = np.ascontiguousarray(np.column_stack([node.astype(np.int32), ways]))
        _, first, below = np.unique(rows.view(f"V{rows.shape[1] * 4}").ravel(), return_index=True, return_inverse=True)
        longest, shortest = np.zeros(len(first), np.int64), np.full(len(first), sizes.max())
        np.maximum.at(longest, below, sizes)
        np.minimum.at(shortest, below, sizes)
        levels.append(Level(ways[first], node[first], longest, shortest))
        node, depth = below, end
    return levels, node


def similar(levels: list[Level], inside: np.ndarray, size: int, percent: int) -> np.ndarray:
    """Which last nodes hold sets similar to the one whose n-grams are flagged in ``inside``.

    Similar means 100 * intersection >= percent * union, which is
    (100 + percent) * intersection >= percent * (both sizes added up).
    """
    overlap, alive, depth = np.zeros(1, np.int64), np.ones(1, bool), 0
    for level in levels:
        depth += level.tokens.shape[1]
        reached = np.flatnonzero(alive[level.parent])
        total = np.zeros(len(level.parent), np.int64)
        total[reached] = overlap[level.parent[reached]] + inside[level.tokens[reached]].sum(axis=1)
        best = total + np.minimum(np.maximum(level.longest - depth, 0), size - total)
        alive = np.zeros(len(level.parent), bool)
        alive[reached] = ((100 + percent) * best >= percent * (size + level.shortest))[reached]
        overlap = total
    return alive


def spanning_links(ids: np.ndarray, sets: list[np.ndarray], percent: int, stored: np.ndarray, walking: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of ids that join all similar sets, one ``stored`` and one ``walking``, without listing every pair.

    The last two arguments number the sets that the tree holds and those that walk down it.
    """
    tokens, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    numbered = np.split(numbers.astype(np.int32), np.cumsum([len(s) for s in sets])[:-1])
    levels, ends = tree([numbered[i] for i in stored])
    label, links = np.arange(len(sets)), []
    inside = np.zeros(len(tokens) + 1, bool)  # the last one stands for -1
    for i in walking:
        inside[numbered[i]] = True
        near = stored[similar(levels, inside, len(numbered[i]), percent)[ends]]
        inside[numbered[i]] = False
        joined, first = np.unique(label[near], return_index=True)
        links += [(int(ids[i]), int(ids[j])) for j, other in zip(near[first], joined) if other != label[i]]
        label[np.isin(label, joined)] = label[i]
    return links


def near_equal_sets(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT,
                    block_chars: int = BLOCK_CHARS, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Size and group of every document: doc_id, n_shingles, component_id.

    Two documents are linked when their sets of distinct word n-grams have a
    Jaccard similarity of ``percent`` / 100 or more; component_id is the
    smallest doc_id that links lead to, the document's own included (null only
    if no linked document has an id).  A text that is null or has no word has
    an empty set and is linked with nothing.  Repeated rows stay repeated.

    Equal sets, told by 64-bit hashes, count as one, so copies cost no comparisons.  A
    group of more than ``group_bytes`` is cut into parts, and every two parts
    are joined in a task of their own: no task grows, and no link is lost.
    """
    shared_dir(docs.sparkSession)

    def sets_of(documents: pa.Table) -> list[np.ndarray]:
        return [shingle_set(text, shingle_words) for chunk in documents["text"].chunks for text in utf8(chunk)]

    def keys_of(documents: pa.Table):
        return np.unique(np.concatenate([np.empty(0, np.uint64), *map(counted, sets_of(documents))]), return_counts=True)

    def finish(documents: pa.Table, totals: np.ndarray, _: np.ndarray) -> pa.Table:
        sets = sets_of(documents)
        keys = np.unique(np.concatenate([np.empty(0, np.uint64), *map(counted, sets)]))
        hashed, starts, ordered = [], [], []
        for members in sets:
            uses = np.full(len(members), UNCOUNTED, np.uint64)
            uses[members % 2 == 0] = totals[np.searchsorted(keys, counted(members))]
            order = np.lexsort((members, uses))
            start = order[:len(members) - -(-percent * len(members) // 100) + 1]
            shared = members[start[uses[start] > 1]]
            hashed.append(xxhash.xxh64_intdigest(members.tobytes()) - (1 << 63) if len(members) else None)
            starts.append(shared.view(np.int64))
            ordered.append(members[order].tobytes() if len(shared) else None)
        return pa.table({"doc_id": documents["doc_id"], "n_shingles": pa.array(map(len, sets), pa.int64()),
                         "set_hash": pa.array(hashed, pa.int64()), "starts": pa.array(starts, pa.list_(pa.int64())),
                         "ordered": pa.array(ordered, pa.binary())})

    blocks, n = in_blocks(docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text"), block_chars)
    found = with_totals(blocks, n, keys_of, finish, "doc_id long, n_shingles long, set_hash long, starts array<long>, "
                                                    "ordered binary").checkpoint()
    first = found.where("n_shingles > 0").groupBy("set_hash").agg(F.min("doc_id").alias("id"))
    links = join_groups(found.where("ordered is not null"), percent, group_bytes).checkpoint()
    groups = first.join(connected(links).withColumnRenamed("node", "id"), "id", "left").select(
        "set_hash", F.coalesce("label", "id").alias("component_id"))
    return found.join(groups, "set_hash", "left").select(
        F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "n_shingles",
        F.nullif(F.coalesce("component_id", "doc_id"), F.lit(NO_ID)).alias("component_id"))


def join_groups(found: DataFrame, percent: int, group_bytes: int) -> DataFrame:
    """Links (src, dst) between the first documents of similar sets.

    All sets with an n-gram in common at their beginnings go to one group, named
    by the smallest hash among them.  Near copies share most of their rare
    n-grams, so a set goes to few groups, however many n-grams it has.
    """
    uses = found.select("set_hash", F.explode("starts").alias("start")).distinct()
    leaders = uses.groupBy("start").agg(F.min("set_hash").alias("leader"), F.max("set_hash").alias("last")).where("leader < last")
    members = uses.join(leaders, "start").select("leader", "set_hash").distinct().checkpoint()
    sets = (found.join(members.select("set_hash").distinct(), "set_hash", "left_semi")
            .groupBy("set_hash").agg(F.min("doc_id").alias("id"), F.first("ordered").alias("ordered")))
    sizes = members.join(found.groupBy("set_hash").agg(F.first("n_shingles").alias("size")), "set_hash")
    parts = sizes.groupBy("leader").agg(F.ceil(F.sum("size") * 8 / group_bytes).alias("parts"))
    own = F.pmod(F.xxhash64("set_hash"), F.col("parts"))
    dealt = members.join(parts, "leader").select(
        "leader", "set_hash", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))

    def link(group: pa.Table) -> pa.Table:
        ids, own, other = (group[name].to_numpy() for name in ("id", "own", "other"))
        sets = [np.frombuffer(members.as_py(), np.uint64) for members in group["ordered"]]
        stored, walking = np.flatnonzero(own >= other), np.flatnonzero(own <= other)  # all, where a part meets itself
        links = spanning_links(ids, sets, percent, stored, walking) if len(stored) and len(walking) else []
        return pa.table({"src": pa.array([min(pair) for pair in links], pa.int64()),
                         "dst": pa.array([max(pair) for pair in links], pa.int64())})

    return (dealt.join(sets, "set_hash").groupBy("leader", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
            .applyInArrow(link, "src long, dst long").distinct())
