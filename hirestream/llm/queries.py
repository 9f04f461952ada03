"""Ready-to-run jobs over a folder of corpus tables, each a function of (spark, root).

Every job applies its operator to all rows and whole texts of ``documents`` and
returns one row per document; long results (token ids, removed passages,
spans) are summarised as SHA-256 digests, so that two runs can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import shared_dir
from . import bpe, decontaminate, jaccard, language, periodic, pii, quality, secrets, simhash, spans, substrings, suffix_tree, toxicity, vector_codes

RANK_FILE = "byte_bpe_50k.tiktoken"


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def fold(parts: int) -> Column:
    """Part of a corpus split by CRC-32 of the id as text; rows without an id count as if it were empty."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % parts


def digest(values: Column, separator: str) -> Column:
    """SHA-256 (lower-case hex) of the array's values, joined by the separator."""
    return F.sha2(F.array_join(values.cast("array<string>"), separator), 256)


def quality_checked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Measurements and failure bits of every document, and the verdicts of two policies on them."""
    rows = quality.ledger(documents(spark, root).select("doc_id", "text"))
    return rows.select("doc.doc_id", "measures.*", "failed").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality.passes(quality.BASE)).alias("base_failed"), quality.passes(quality.STANDARD).alias("kept"), "failed")


def documents_with_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document: counts of the known forms, and all spans with those that look random."""
    docs = documents(spark, root).select("doc_id", "text")
    found = secrets.find_secrets(docs, secrets.train(secrets.labelled_samples(docs)))
    return found.select("doc.doc_id", *[spans.count(F.col("known"), form[0]).alias(f"n_{form[0]}") for form in secrets.FORMS],
                        F.sha2(spans.written(F.col("known")), 256).alias("base_sha256"),
                        spans.written(F.col("secrets")).alias("spans"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """log10 probability of every document, learned from six sevenths of them."""
    return suffix_tree.score(documents(spark, root).select("doc_id", "text", (fold(7) == 2).alias("held_out")))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from the labels of three quarters of them."""
    docs = documents(spark, root).select("doc_id", "text", "lang", (fold(4) == 2).alias("held_out"))
    identify = language.identifier(spark, language.fit(language.sample(docs.where(~F.col("held_out")))))
    return docs.select("doc_id", "held_out", identify("text").alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Expected severity (0 harmless, 1 toxic, 2 strongly toxic) of every document, its grade, and whether it is rejected."""
    docs = documents(spark, root)
    grade = toxicity.grader(spark, toxicity.fit(*toxicity.sample(docs, spark.read.parquet(f"{root}/labels.parquet"))))
    return docs.select("doc_id", grade("text").alias("severity")).select(
        "doc_id", "severity", F.round("severity").cast("int").alias("grade"),
        (F.col("severity") >= toxicity.REJECT).alias("toxic"))


def documents_with_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts of the known forms, all spans with the words that disclose them, and the text without them."""
    found = pii.find_personal_data(documents(spark, root).select("doc_id", "text"))
    clean = pii.sanitize(found.select(F.struct("doc.*", "known", "private").alias("doc"), "private"))
    return clean.select("doc_id", *[spans.count(F.col("known"), kind).alias(f"n_{kind}") for kind in pii.KINDS],
                        F.sha2(spans.written(F.col("known")), 256).alias("base_sha256"),
                        spans.written(F.col("private")).alias("spans"), F.sha2("text", 256).alias("clean_sha256"))


def tokenized_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Byte-level BPE token ids of every document, and the text decoded from them."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    encoded = documents(spark, root).select("doc_id", bpe.encoder(spark, ranks)("text").alias("ids"))
    decoded = encoded.select("doc_id", "ids", bpe.decoder(spark, ranks)("ids").alias("decoded"))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          digest(F.col("ids"), " ").alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the passages of 35 words or more that occur elsewhere too."""
    return substrings.remove_repeats(documents(spark, root)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), "removed")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near duplicates that it belongs to."""
    return simhash.near_duplicates(documents(spark, root)).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items inside every document, and whether they contaminate it."""
    benchmark = spark.read.parquet(f"{root}/benchmark.parquet")
    found = decontaminate.find_contamination(documents(spark, root).select("doc_id", "text"), benchmark)
    return found.select(
        "doc.doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
        digest(F.col("found.items"), ",").alias("items_sha256"), "found.contaminated")


def documents_with_near_equal_wording(spark: SparkSession, root: str) -> DataFrame:
    """Number of distinct word triples of every document, and the group of documents that share nearly all of them."""
    return jaccard.near_equal_sets(documents(spark, root).select("doc_id", "text"))


def compressed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Code of every vector, how far it is from what the code stands for, and that error summed over its label."""
    shared_dir(spark)
    coded, codebooks = vector_codes.compress(spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding", "label"))
    coded = coded.select("row.vec_id", "row.label", F.lower(F.hex("code")).alias("code"), "error").checkpoint()
    total = F.least(F.sum(F.col("error").cast("decimal(38, 0)")), F.lit(vector_codes.LARGEST)).cast("long")
    labels = coded.groupBy(F.col("label").alias("of_label")).agg(total.alias("label_error"))
    entries = ",".join(str(x) for codebook in codebooks for entry in codebook.tolist() for x in entry)
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.sha2(F.lit(entries).cast("binary"), 256).alias("codebooks_sha256"))


def looping_documents(docs: DataFrame) -> DataFrame:
    """The periodic runs of every document (number, the longest one, digest of all), and its text with one period left of each."""
    found = docs.select("doc_id", periodic.repeats()("text").alias("found"))
    longest = F.array_min(F.transform("found.runs", lambda run: F.struct((-run["length"]).alias("less"), run["start"], run["period"])))
    lines = F.transform("found.runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.select("doc_id", F.size("found.runs").cast("long").alias("n_runs"), longest.alias("longest"),
                        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                        F.sha2("found.collapsed", 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", "longest.start", (-F.col("longest.less")).alias("length"), "longest.period",
        F.floor(-1000 * F.col("longest.less") / F.col("longest.period")).alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
