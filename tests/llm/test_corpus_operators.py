"""Corpus operators against plain Python on small rows.

All texts are made up for the tests, credentials, addresses and numbers
included.  Every corpus holds nulls, empty texts, copies, repeated rows, and
columns whose names the operators use themselves.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash

from hirestream.llm import (bpe, components, decontaminate, language, pii, quality, secrets, simhash, spans, substrings,
                            suffix_tree, toxicity)
from pyspark.sql import functions as F

SPACES = r"[^\x20\x09-\x0D]+"


def words(n, seed, size=40):
    rng = random.Random(seed)
    return [f"w{rng.randrange(size)}" for _ in range(n)]


def corpus(spark, texts):
    rows = [(i, text, "x", 1, 2, "d") for i, text in enumerate(texts)] + [(0, texts[0], "x", 1, 2, "d"), (None, None, None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, block int, fp int, doc string")


@pytest.fixture(scope="module")
def texts():
    passage, hot = " ".join(words(60, 1, 10**6)), " ".join(words(40, 2, 10**6))
    odd = ["", " \n\t ", "É ß  one\x1ctwo", "don't  stop'll   \n\n 12345 $$$ it's\n", "a" * 5000, "same same " * 100]
    return [passage + " end", "start " + passage, hot, hot, hot + " x", *odd, *(" ".join(words(n, n)) for n in range(3, 90, 7))]


def test_tokens_equal_a_plain_encoder_and_round_trip(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    codec = bpe.Codec(open(path, "rb").read(), leaf_chars=5)
    plain = tiktoken.Encoding("plain", pat_str=bpe.SPLIT_PATTERN, special_tokens={},
                              mergeable_ranks={token: rank for rank, token in codec.tokens.items()})
    rng = random.Random(3)
    mixed = ["".join(rng.choice("ab're \n\té1$ ") for _ in range(rng.randrange(60))) for _ in range(2000)]
    for text in [*texts, *mixed]:
        assert codec.encode(text) == plain.encode_ordinary(text)
    rows = corpus(spark, texts).select("text", bpe.encoder(spark, path)("text").alias("ids"))
    for row in rows.select("text", "ids", bpe.decoder(spark, path)("ids").alias("back")).collect():
        assert list(row.ids) == plain.encode_ordinary(row.text or "") and bytes(row.back).decode() == (row.text or "")


@pytest.mark.parametrize("block_chars", [300, 10**6])
def test_repeated_passages_go_wherever_their_blocks_are(spark, texts, block_chars):
    docs, width = corpus(spark, texts), 35
    split = [(row.doc_id, re.findall(SPACES, row.text or "")) for row in docs.collect()]
    counts = Counter(tuple(w[i:i + width]) for _, w in split for i in range(len(w) - width + 1))
    wanted = []
    for doc_id, w in split:
        keep = [True] * len(w)
        for i in range(len(w) - width + 1):
            if counts[tuple(w[i:i + width])] > 1:
                keep[i:i + width] = [False] * width
        wanted.append((doc_id, len(w), keep.count(False), " ".join(x for x, k in zip(w, keep) if k)))
    found = substrings.remove_repeats(docs, width, block_chars).select("doc_id", "n_words", "n_removed", "kept_text")
    assert sorted(map(tuple, found.collect()), key=str) == sorted(wanted, key=str)


def test_fingerprints_link_like_all_pairs_compared(spark, texts):
    near = [" ".join(words(400, 9, 10**6)[:-i] + ["z"] * i) for i in range(1, 12)]
    docs = corpus(spark, texts + near)
    found = simhash.near_duplicates(docs).select("doc_id", "fp", "component_id").collect()
    text_of = {row.doc_id: row.text or "" for row in docs.collect()}
    for row in found:
        w = text_of[row.doc_id].encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(w[i:i + 4]), 42) for i in range(max(1, len(w) - 3))] if w else []
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert row.fp % (1 << 64) == bits
    group = {row.fp: row.fp for row in found}
    for _ in found:
        for a in group:
            for b in group:
                if ((a ^ b) % (1 << 64)).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    first = {g: min((r.doc_id for r in found if group[r.fp] == g and r.doc_id is not None), default=None) for g in group.values()}
    assert all(row.component_id == first[group[row.fp]] for row in found) and len(set(first.values())) < len(group)
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(first.values()))


@pytest.mark.parametrize("large_bucket", [0, 1000])
def test_crowded_buckets_give_the_same_groups(spark, large_bucket):
    rng = random.Random(5)
    values = {rng.getrandbits(64)}
    while len(values) < 40:
        values.add(rng.choice(sorted(values)) ^ sum(1 << rng.randrange(64) for _ in range(rng.choice((2, 4, 7)))))
    signed = [int(np.uint64(v).view(np.int64)) for v in values]
    labels = {v: v for v in signed}
    for _ in signed:
        for a in signed:
            for b in signed:
                if ((a ^ b) % (1 << 64)).bit_count() <= 4:
                    labels[a] = labels[b] = min(labels[a], labels[b])
    edges = simhash.links(spark.createDataFrame([(v,) for v in signed], "fp long"), large_bucket=large_bucket)
    found = {row.node: row.label for row in components.connected(edges.checkpoint()).collect()}
    assert {v: found.get(v, v) for v in signed} == labels


@pytest.mark.parametrize("block_chars", [50, 10**6])
def test_benchmark_items_are_found_with_their_offsets(spark, texts, block_chars):
    long_item, short = " ".join(words(30, 21, 10**6)), "Quite; SHORT question"
    items = spark.createDataFrame([("i1", long_item), ("i1", long_item), ("i2", short), (None, "no id here"), ("i3", None), ("i4", "?!")],
                                  "item_id string, text string")
    hit = "before " + long_item.upper().replace(" ", ", ", 3) + " after"
    docs = corpus(spark, [*texts, hit, "is it a quite short... question", "has no id here", "quite shorts question"])
    rows = {r.doc.doc_id: r.found for r in decontaminate.find_contamination(docs, items, block_chars=block_chars).collect()}
    n = len(texts)
    assert (rows[n].n_words, rows[n].n_hit, rows[n].items, rows[n].contaminated) == (32, 30, ["i1"], True)
    assert hit[rows[n].hits[0].start:rows[n].hits[0].end] == hit[7:-6]
    assert (rows[n + 1].n_hit, rows[n + 1].items) == (3, ["i2"]) and (rows[n + 2].n_hit, rows[n + 2].items) == (3, [])
    assert all(not found.contaminated and found.n_hit == 0 for k, found in rows.items() if k not in (n, n + 1, n + 2))
    nothing = decontaminate.find_contamination(docs, items.limit(0)).where("found.n_hit > 0")
    assert nothing.count() == 0


def test_quality_ledger_answers_policies_without_texts(spark, texts):
    rows = quality.ledger(corpus(spark, [*texts, "a | b\na | b\n" * 20])).select("doc.text", "measures.*", "failed").collect()
    for row in rows:
        text = row.text or ""
        w, lines = re.findall(SPACES, text), [x for x in text.split("\n") if re.search(SPACES, x)]
        counts = Counter(tuple(w[i:i + 8]) for i in range(len(w) - 7))
        hit = {j for i in range(len(w) - 7) if counts[tuple(w[i:i + 8])] > 1 for j in range(i, i + 8)}
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(hit))
        assert bool(row.failed & 1) == (len(w) < 20) and bool(row.failed & 2) == (100 * len(hit) > 30 * len(w))
    ledger = spark.createDataFrame([(row.failed,) for row in rows], "failed long")
    mask = quality.STANDARD.mask
    for row in quality.ablation(ledger, quality.STANDARD).collect():
        bit = 1 << [name for name, _ in quality.RULES].index(row.rule)
        assert row.n_failed == sum(bool(r.failed & bit) for r in rows) and row.n_only == sum(r.failed & mask == bit for r in rows)


def test_secrets_of_known_and_unknown_forms(spark, texts):
    digest = hashlib.sha512(b"made up").digest()
    random_string = "Zk3" + "".join(c for c in __import__("base64").b64encode(digest).decode() if c.isalnum())[:40]
    docs = corpus(spark, ["some ordinary words about nothing in particular, with ordinary_identifier_names2 " * 5, *texts,
                          'é Token = "abcdefghijkl" token:token:abcdefghijkl AKIA' + "B" * 14, "key " + random_string])
    ordinary = [f"{i} some ordinary words about nothing in particular, with the names of others" for i in range(100)]
    model = secrets.train(secrets.labelled_samples(corpus(spark, ordinary)))
    found = {r.doc_id: r for r in secrets.find_secrets(docs, model).select(
        "doc.doc_id", spans.written(F.col("known")).alias("known"), spans.written(F.col("secrets")).alias("all")).collect()}
    n = len(texts) + 1
    assert found[n].known == "assign:2:23,access:50:68"
    assert found[n + 1].all == f"random:4:{4 + len(random_string)}" and found[n + 1].known == ""
    assert all("random" not in r.all for k, r in found.items() if k != n + 1)
    clean = secrets.redact(secrets.find_secrets(docs, model))
    assert clean.columns == docs.columns and clean.where(F.col("doc_id") == n + 1).first()["text"] == "key [random]"


def test_personal_data_and_words_that_disclose_it(spark, texts):
    filler = [" ".join(words(30, 100 + i, 10**6)).translate(str.maketrans("0123456789", "abcdefghij")) for i in range(700)]
    known = "write to a.b@mail.example.com, 10.0.0.255 or 10.0.0.256 or 4111 1111-1111 1111 or +1 (555) 010-9999 now"
    letters = [f"{filler[i]} Zaphod me@x.example.org {filler[i + 50]}" for i in range(5)]
    others = [f"{filler[100 + i]} u{i}@x.example.org {filler[400 + i]}" for i in range(300)]
    rows = {r.doc_id: r for r in pii.find_personal_data(corpus(spark, [known, *texts, *letters, *others])).select(
        "doc_id", spans.written(F.col("known")).alias("known"), spans.written(F.col("private")).alias("private")).collect()}
    cut = [known[int(a):int(b)] for _, a, b in (part.split(":") for part in rows[0].known.split(","))]
    assert cut == ["a.b@mail.example.com", "10.0.0.255", "4111 1111-1111 1111", "+1 (555) 010-9999"]
    start = len(filler[0]) + 1
    assert rows[len(texts) + 1].private == f"email:{start + 7}:{start + 23},term:{start}:{start + 6}"
    assert rows[len(texts) + 7].private == rows[len(texts) + 7].known and rows[1].private == ""


def test_words_disclose_by_all_their_uses_and_are_marked_everywhere(spark):
    filler = [" ".join(words(30, 100 + i, 10**6)).translate(str.maketrans("0123456789", "abcdefghij")) for i in range(700)]
    letters = [f"{filler[i]} Zaphod ordinary me@x.example.org {filler[i + 50]}" for i in range(5)]
    elsewhere = [f"{filler[100 + i]} ordinary {filler[300 + i]}" for i in range(300)]
    far = [f"{filler[690]} said ZAPHOD, twice", f"me@x.example.org {filler[691]} zaphod"]
    rows = {r.doc_id: r.private for r in pii.find_personal_data(corpus(spark, [*letters, *elsewhere, *far, *[far[0]] * 20])).select(
        "doc_id", spans.written(F.col("private")).alias("private")).collect()}
    start, first, last = len(filler[0]) + 1, len(filler[690]) + 6, len(filler[691]) + 18
    assert rows[0] == f"email:{start + 16}:{start + 32},term:{start}:{start + 6}"
    assert all(rows[i] == "" for i in range(5, 305))
    assert rows[305] == rows[307] == f"term:{first}:{first + 6}" and rows[306] == f"email:0:16,term:{last}:{last + 6}"


def test_sanitized_texts_hold_no_personal_data(spark):
    filler = [" ".join(words(30, 100 + i, 10**6)).translate(str.maketrans("0123456789", "abcdefghij")) for i in range(60)]
    texts = [f"{text} Zaphod, me@x.example.org +1 (555) 010-9999!" if i < 5 else text for i, text in enumerate(filler)]
    docs = corpus(spark, [*texts, "é ask ZAPHOD"]).withColumn("n_chars", F.length("text").cast("long"))
    clean = pii.sanitize(pii.find_personal_data(docs))
    assert clean.columns == docs.columns
    rows = {r.doc_id: r for r in clean.collect()}
    assert all(rows[i].text == (f"{text} [term], [email] [phone]!" if i < 5 else text) for i, text in enumerate(filler))
    assert rows[60].text == "é ask [term]" and rows[60].n_chars == 12 and rows[None].text is None


def test_names_disclose_a_frequent_address(spark):
    filler = [" ".join(words(30, 100 + i, 10**6)).translate(str.maketrans("0123456789", "abcdefghij")) for i in range(60)]
    name = lambda i: "Zaphod" if i < 10 else "Trillian" if i < 12 else "nobody"
    texts = [f"{text} {name(i)} {'hot@x.example.org' if i < 20 else 'none'}" for i, text in enumerate(filler)]
    rows = {r.doc_id: r.private for r in pii.find_personal_data(corpus(spark, texts)).select("doc_id", F.col("private.kind").alias("private")).collect()}
    assert all(rows[i] == (["email", "term"] if i < 10 else ["email"] if i < 20 else []) for i in range(60))


def test_language_model_counts_and_probabilities(spark, texts):
    docs = corpus(spark, texts).select("doc_id", "text", (F.coalesce("doc_id", F.lit(1)) % 4 == 2).alias("held_out"))
    rows = suffix_tree.score(docs, block_chars=400).collect()
    split = {r.doc_id: re.findall(SPACES, (r.text or "").lower()) + [None] for r in docs.collect()}
    counts = Counter(w for r in docs.collect() if not r.held_out for w in split[r.doc_id])
    total = sum(counts.values())
    for row in rows:
        tokens = split[row.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(counts[w] > 0 for w in tokens), total)
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens))
        assert row.score < 0
    assert suffix_tree.score(docs.limit(0)).count() == 0


def test_languages_of_unseen_texts(spark):
    rng = random.Random(1)
    letters = {"aa": ["the", "ing", "wh", "ould"], "bb": ["sch", "ü", "keit", "z"], "cc": ["ción", "ll", "ado", "que"]}
    make = lambda k: " ".join("".join(rng.choices(letters[k], k=3)) for _ in range(30))
    model = language.fit([(k, make(k)) for k in letters for _ in range(20)])
    unseen = [(k, make(k)) for k in letters for _ in range(20)]
    assert [k for k, _ in model.predict([text for _, text in unseen])] == [k for k, _ in unseen]
    rows = corpus(spark, [unseen[0][1], "12 34", ""]).select(language.identifier(spark, model)("text").alias("f")).collect()
    assert [r.f.lang for r in rows] == ["aa", "und", "und", "aa", "und"] and all(0 <= r.f.score <= 1 for r in rows)
    assert language.fit([]).predict(["text"]) == [("und", 0.0)] and language.sample(corpus(spark, [""]).limit(0)) == []


def test_toxic_texts_get_higher_grades():
    rng = random.Random(2)
    make = lambda bad: " ".join(words(50, rng.random(), 500) + rng.choices(["vilea", "vileb", "awful"], k=bad)).encode()
    model = toxicity.fit([(i % 4 == 0, make(0 if i % 4 else 1 + i % 8)) for i in range(400)])
    assert max(model.severity(make(0)) for _ in range(50)) < toxicity.REJECT < min(model.severity(make(2)) for _ in range(50))
    assert toxicity.fit([]).severity(b"any") < 1e-9


def test_severity_does_not_depend_on_the_sampled_share(spark):
    rng = random.Random(4)
    make = lambda bad: " ".join(words(30, rng.random(), 500) + ["awful"] * (rng.random() < (0.7 if bad else 0.1)))
    rows = [(i, make(i % 10 == 0), int(i % 10 == 0)) for i in range(4000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    whole, part = (toxicity.sample(table.drop("toxic"), table.drop("text"), n) for n in (4000, 400))
    assert whole[1] == {True: 1, False: 1} and part[1] == {True: 1, False: 9} and len(part[0]) < 1000 < len(whole[0])
    for text in (b"w1 w2 awful", b"w1 w2"):
        assert toxicity.fit(*part).severity(text) == pytest.approx(toxicity.fit(*whole).severity(text), abs=0.1)


def test_keys_with_a_known_part_are_redacted_whole(spark):
    # both keys are made up for the test
    key, digits = "Zk3QxV9tLw7RbJ2mXqP8" + "0123456789abcdef" + "HgT5yNc4KzW6vD1s", "0123456789abcdef01234567"
    ordinary = [f"{i} some ordinary words about nothing in particular, with the names of others" for i in range(100)]
    model = secrets.train(secrets.labelled_samples(corpus(spark, ordinary)))
    found = secrets.find_secrets(corpus(spark, [f"key {key} end", f"key {digits} end"]), model, least_ratio=0.0)
    rows = {r.doc_id: r.text for r in secrets.redact(found).collect()}
    assert rows[0] == "key [random] end" and rows[1] == "key [hex] end"
