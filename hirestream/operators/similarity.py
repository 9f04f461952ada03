"""Near-duplicate posting texts (MinHash with banding) and repost clusters (connected components)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import WS_CLASS
from ..session import stored


def shingles(text: F.Column, size: int = 5) -> F.Column:
    """Word ``size``-grams of the lower-cased text, in one regular-expression pass.

    Whitespace runs are collapsed to single spaces first; a zero-width match
    at every word start captures the next ``size`` words.
    """
    norm = F.btrim(F.regexp_replace(F.lower(text), WS_CLASS + "+", " "), F.lit(" "))
    gram = " ".join(["\\S+"] * size)
    return F.regexp_extract_all(norm, F.lit(f"(?<!\\S)(?=({gram}))"), 1)


def near_duplicate_pairs(docs: DataFrame, bands: int = 10, rows_per_band: int = 5,
                         threshold: float = 0.8, shingle_size: int = 5) -> DataFrame:
    """Pairs of distinct URLs of one cif whose texts have Jaccard similarity >= ``threshold``.

    ``docs`` has ``cif, url, text``, each URL of a cif once.  A text's shingles
    are hashed to a set, and its MinHash signature (``bands * rows_per_band``
    seeded minimums) is all that is kept of the set.  Candidates are pairs
    that share a whole band (with 10 bands of 5, a pair at J = 0.9 becomes a
    candidate with probability > 0.999, one at J = 0.3 with about 0.02); each
    candidate's similarity is then computed exactly on the two shingle sets, so
    no pair below the threshold is reported.  Only the texts of candidates are
    read a second time for that.

    Postings with the same shingles are compared once, through the first of
    them by URL; their pairs are put back at the end.
    """
    docs = stored(docs.select("cif", "url", "text"), "posting_texts")
    hashes = F.array_distinct(F.transform(shingles(F.col("text"), shingle_size), lambda gram: F.xxhash64(gram))).alias("h")
    hashed = docs.select("cif", "url", hashes)

    def minimum(seed: int) -> F.Column:
        return F.array_min(F.transform("h", lambda h: F.xxhash64(h, F.lit(seed))))

    band_keys = F.array(*[F.struct(F.lit(b).alias("band"),
                                   F.xxhash64(*[minimum(b * rows_per_band + j) for j in range(rows_per_band)]).alias("key"))
                          for b in range(bands)])
    every = stored(hashed.select("cif", "url", F.size("h").alias("shingles"), F.xxhash64(F.array_sort("h")).alias("same"),
                                 band_keys.alias("bks")), "posting_signatures").where("shingles > 0")
    sets = every.groupBy("cif", "same").agg(F.min_by(F.struct("url", "bks"), "url").alias("r")).select("cif", "r.*")
    copies = every.select("cif", "same", "url").join(
        every.groupBy("cif", "same").agg(F.min("url").alias("first")), ["cif", "same"]).select("cif", "first", "url")
    buckets = sets.select("cif", "url", F.explode("bks").alias("bk")).select("cif", "url", "bk.band", "bk.key")
    a = buckets.alias("a")
    b = buckets.alias("b")
    cands = (a.join(b, (F.col("a.cif") == F.col("b.cif")) & (F.col("a.band") == F.col("b.band"))
                    & (F.col("a.key") == F.col("b.key")) & (F.col("a.url") < F.col("b.url")))
             .select(F.col("a.cif").alias("cif"), F.col("a.url").alias("url_a"), F.col("b.url").alias("url_b"))
             .distinct())
    cands = stored(cands, "posting_candidates")
    wanted = cands.select("cif", F.explode(F.array("url_a", "url_b")).alias("url")).distinct()
    compared = docs.join(wanted, ["cif", "url"], "left_semi").select("cif", "url", hashes)
    ha = compared.select("cif", F.col("url").alias("url_a"), F.col("h").alias("ha"))
    hb = compared.select("cif", F.col("url").alias("url_b"), F.col("h").alias("hb"))
    scored = cands.join(ha, ["cif", "url_a"]).join(hb, ["cif", "url_b"])
    inter = F.size(F.array_intersect("ha", "hb"))
    union = F.size(F.array_union("ha", "hb"))
    sim = (inter / union).cast("double")
    alike = (scored.select("cif", "url_a", "url_b", sim.alias("similarity")).where(F.col("similarity") >= threshold)
             .unionByName(sets.select("cif", F.col("url").alias("url_a"), F.col("url").alias("url_b"),
                                      F.lit(1.0).alias("similarity"))))
    one = copies.select("cif", F.col("first").alias("url_a"), F.col("url").alias("x"))
    other = copies.select("cif", F.col("first").alias("url_b"), F.col("url").alias("y"))
    within = F.col("url_a") == F.col("url_b")
    return (alike.join(one, ["cif", "url_a"]).join(other, ["cif", "url_b"]).where(~within | (F.col("x") < F.col("y")))
            .select("cif", F.least("x", "y").alias("url_a"), F.greatest("x", "y").alias("url_b"), "similarity"))


def connected_components(edges: DataFrame, nodes: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Label every node with the smallest node of its component (undirected), to a fixed point.

    Min-label propagation with pointer jumping; each round's labels are
    checkpointed (reliable checkpoint under the session's checkpoint folder)
    so the lineage stays short and a lost executor only redoes one round.
    Returns ``node, label``.
    """
    both = (edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))
            .unionByName(edges.select(F.col("dst").alias("a"), F.col("src").alias("b")))
            .where(F.col("a") != F.col("b")).distinct())
    labels = nodes.select(F.col("node"), F.col("node").alias("label")).distinct().checkpoint()
    for _ in range(max_rounds):
        via_edges = both.join(labels.withColumnRenamed("node", "b"), "b").select(
            F.col("a").alias("node"), "label")
        hop = labels.join(labels.select(F.col("node").alias("label"), F.col("label").alias("label2")), "label") \
            .select("node", F.col("label2").alias("label"))
        new = (labels.unionByName(via_edges).unionByName(hop)
               .groupBy("node").agg(F.min("label").alias("label"))).checkpoint()
        changed = new.join(labels.withColumnRenamed("label", "old"), "node") \
            .where(F.col("label") != F.col("old")).limit(1).count()
        labels = new
        if changed == 0:
            return labels
    raise RuntimeError(f"components did not converge in {max_rounds} rounds")


def repost_clusters(board_details: DataFrame, ats_detail_urls: DataFrame) -> DataFrame:
    """Clusters of posting URLs linked by board outbound links, with the cluster's smallest URL.

    ``board_details`` has ``url, outbound_url`` (all board detail captures,
    outbound null where absent); ``ats_detail_urls`` has ``url``.
    """
    edges = (board_details.where(F.col("outbound_url").isNotNull() & (F.col("outbound_url") != ""))
             .select(F.col("url").alias("src"), F.col("outbound_url").alias("dst")).distinct())
    nodes = (board_details.select(F.col("url").alias("node"))
             .unionByName(edges.select(F.col("dst").alias("node")))
             .unionByName(ats_detail_urls.select(F.col("url").alias("node")))
             .where(F.col("node").isNotNull()).distinct())
    labels = connected_components(edges, nodes)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(F.col("node").alias("url"), F.col("label").alias("cluster_id"),
                                              F.col("cluster_size").cast("bigint"))
