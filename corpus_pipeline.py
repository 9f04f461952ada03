"""Cleaning and tokenising a document corpus, stage by stage.

Each stage is a function of (spark, docs, sf_dir): ``docs`` is what the stage
before has kept, ``sf_dir`` the folder with the corpus tables.  All stages but
the last return documents with the columns that they came with.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirestream.llm import bpe, decontaminate, secrets, simhash, toxicity
from hirestream.llm.queries import RANK_FILE
from hirestream.session import shared_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents by expected severity; the model learns from the labelled documents."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    severity = toxicity.grader(spark, toxicity.fit(*toxicity.sample(docs, labels)))
    return docs.where(severity("text") < toxicity.REJECT)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that hold benchmark questions or answers."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontaminate.find_contamination(docs, benchmark).where(~F.col("found.contaminated")).select("doc.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts; no document goes."""
    return secrets.redact(secrets.find_secrets(docs, secrets.train(secrets.labelled_samples(docs))))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, ready for training: doc_id, lang, source, n_tokens and ids."""
    encode = bpe.encoder(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    return docs.select("doc_id", "lang", "source", encode("text").alias("ids")).select(
        "doc_id", "lang", "source", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``.

    Every stage's result is written to a new folder under the shared one, and
    the next stage reads it, so a failure costs one stage at most.
    """
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
