"""Near-duplicate texts and repost clusters checked against brute force on made-up rows."""

from __future__ import annotations

import itertools
import random

from hirestream.operators import similarity


def _jaccard(a, b, k=5):
    def sh(t):
        w = t.lower().split()
        return {" ".join(w[i:i + k]) for i in range(len(w) - k + 1)}
    x, y = sh(a), sh(b)
    return len(x & y) / len(x | y) if x and y else 0.0


def test_near_duplicates_match_brute_force(spark):
    rnd = random.Random(7)
    vocab = [f"w{i}" for i in range(300)]
    base = [" ".join(rnd.choice(vocab) for _ in range(200)) for _ in range(6)]
    docs = []
    for i, b in enumerate(base):
        words = b.split()
        docs.append(("c1", f"u{i}a", b))
        near = words[:]
        near[100] = "changed"
        docs.append(("c1", f"u{i}b", " ".join(near)))
        far = words[:60] + [rnd.choice(vocab) for _ in range(140)]
        docs.append(("c1", f"u{i}c", " ".join(far)))
    docs.append(("c2", "u0a", base[0]))          # same text, another employer: never paired across
    docs.append(("c1", "short", "too few words"))
    docs.append(("c1", "empty", None))
    df = spark.createDataFrame(docs, "cif string, url string, text string")
    got = {(r.cif, r.url_a, r.url_b): r.similarity for r in similarity.near_duplicate_pairs(df).collect()}
    by_cif = {}
    for cif, url, text in docs:
        if text and len(text.split()) >= 5:
            by_cif.setdefault(cif, []).append((url, text))
    for cif, items in by_cif.items():
        for (ua, ta), (ub, tb) in itertools.combinations(sorted(items), 2):
            j = _jaccard(ta, tb)
            key = (cif, ua, ub)
            if j >= 0.9:
                assert key in got and abs(got[key] - j) < 1e-9
            if j < 0.7:
                assert key not in got
    assert all(k[0] == "c1" for k in got)


def test_shingles_are_never_sorted_or_moved_as_rows(spark):
    docs = spark.createDataFrame([("c1", f"u{i}", " ".join(f"w{i * j}" for j in range(9))) for i in range(9)], "cif string, url string, text string")
    plan = similarity.near_duplicate_pairs(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert "collect_set" not in plan and "explode(regexp_extract_all" not in plan


def test_connected_components_match_union_find(spark):
    edges = [("a", "b"), ("b", "c"), ("d", "e"), ("f", "f"), ("g", "c")]
    nodes = ["a", "b", "c", "d", "e", "f", "g", "h"]
    e = spark.createDataFrame(edges, "src string, dst string")
    n = spark.createDataFrame([(x,) for x in nodes], "node string")
    got = {r.node: r.label for r in similarity.connected_components(e, n).collect()}
    parent = {x: x for x in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for x in nodes:
        comps.setdefault(find(x), []).append(x)
    expected = {x: min(members) for members in comps.values() for x in members}
    assert got == expected


def test_repost_clusters(spark):
    board = spark.createDataFrame([("b1", "a1"), ("b2", "a1"), ("b3", None), ("b4", "")],
                                  "url string, outbound_url string")
    ats = spark.createDataFrame([("a1",), ("a2",)], "url string")
    got = {r.url: (r.cluster_id, r.cluster_size) for r in similarity.repost_clusters(board, ats).collect()}
    assert got == {"a1": ("a1", 3), "b1": ("a1", 3), "b2": ("a1", 3), "b3": ("b3", 1), "b4": ("b4", 1),
                   "a2": ("a2", 1)}
