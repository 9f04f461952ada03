"""The work-mode classifier beats the majority baseline on held-out rows of made-up postings."""

from __future__ import annotations

import random

from hirestream.operators import learn


def test_workmode_classifier_beats_majority(spark):
    rnd = random.Random(3)
    filler = [f"w{i}" for i in range(200)]
    modes = {"remote": "remote", "hybrid": "hybrid", "office": "on-site"}
    rows = []
    for i in range(900):
        word = rnd.choice(list(modes)) if rnd.random() < 0.8 else rnd.choice(filler)
        label = modes.get(word, rnd.choice(list(modes.values())))
        text = f"title:{word} title:analyst " + " ".join(rnd.choice(filler) for _ in range(60))
        rows.append((f"https://jobs.example.com/{i}", text, label))
    labelled = spark.createDataFrame(rows, "url string, features_text string, workmode string")
    targets = spark.createDataFrame([("https://jobs.example.com/t1", "title:remote title:dev")],
                                    "url string, features_text string")
    pred = learn.workmode_classifier(labelled, targets)
    got = {r.url: r for r in pred.collect()}
    assert got["https://jobs.example.com/t1"].workmode == "remote"
    assert all(0.0 <= r.probability <= 1.0 for r in got.values())
    acc = learn.holdout_accuracy(labelled, pred).first()
    assert acc.held_out > 100 and acc.accuracy >= acc.baseline + 0.10
