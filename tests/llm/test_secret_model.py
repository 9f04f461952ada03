"""The secret model on names and keys that it has not seen; all of them are made up for the test."""

from __future__ import annotations

import random
import string
import uuid

from pyspark.sql import functions as F

from hirestream.llm import secrets

NAMES = ["getUserAccountByEmailAddress2", "com/example/service/v2/UserController", "IMG_20240115_103000_HDR_0001",
         "2024-01-15T10-30-00-000Z-backup-file", "3f2504e0-4f89-41d3-9a0c-0305e82c3301"]
WORDS = ("account user service controller handler invoice report customer payment client message queue worker parser index cache "
         "storage region archive image video profile address schema").split()


def name(rng):
    words, n = [rng.choice(WORDS) for _ in range(4)], rng.randrange(1000)
    return rng.choice(["".join(map(str.title, words)) + str(n), words[0] + "".join(map(str.title, words[1:])) + str(n), "/".join(words) + f"/v{n}",
                       "_".join(words) + f"_{n}", f"DSC_202401{n % 28 + 1:02d}_{n:06d}_0001", str(uuid.UUID(int=rng.getrandbits(128)))])


def test_names_stay_and_random_keys_are_found(spark, smallest):
    rng = random.Random(2)
    keys = ["".join(rng.choices(string.ascii_letters + string.digits, k=rng.randrange(24, 60))) for _ in range(300)]
    names = NAMES + [name(rng) for _ in range(1000)]
    model = secrets.train(secrets.labelled_samples(spark.read.parquet(f"{smallest}/documents.parquet")))
    docs = spark.createDataFrame([(i, f"see {value} there") for i, value in enumerate(names + keys)], "doc_id int, text string")
    flagged = {r[0] for r in secrets.find_secrets(docs, model).where(F.size("secrets") > 0).select("doc.doc_id").collect()}
    assert not flagged & set(range(len(NAMES)))
    assert sum(i < len(names) for i in flagged) <= 0.01 * len(names)
    assert sum(i >= len(names) for i in flagged) >= 0.9 * len(keys)
