"""Learned classifiers over posting text, trained and applied with Spark ML.

Both models are multinomial logistic regressions on hashed bags of words:
Spark ML builds the features and trains, and prediction is a plain
``transform`` over any number of rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOLDOUT_BUCKETS = 5


def holdout_flag(key: F.Column, buckets: int = HOLDOUT_BUCKETS) -> F.Column:
    """True for a fixed 1/``buckets`` share of keys, chosen by a hash of the key."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)) == 0


def _text_pipeline(num_features: int, label_col: str | None, model: str) -> Pipeline:
    stages = [
        RegexTokenizer(inputCol="features_text", outputCol="tokens", pattern="[^\\p{L}\\p{N}+#:-]+",
                       toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features, binary=True),
    ]
    if label_col:
        stages.insert(0, StringIndexer(inputCol=label_col, outputCol="label", stringOrderType="alphabetAsc"))
    if model == "logistic":
        stages.append(LogisticRegression(featuresCol="features", labelCol="label", maxIter=30, regParam=0.01,
                                         family="multinomial", probabilityCol="prob_vector"))
    else:
        stages.append(NaiveBayes(featuresCol="features", labelCol="label", smoothing=1.0,
                                 modelType="multinomial", probabilityCol="prob_vector"))
    return Pipeline(stages=stages)


def train_text_classifier(labelled: DataFrame, label_col: str, num_features: int = 1 << 16,
                          model: str = "logistic"):
    """Fit a hashed binary bag-of-words classifier on ``features_text`` and ``label_col``.

    ``logistic`` (default) learns to ignore uninformative words, which
    matters when a few title words carry the signal inside long
    descriptions; ``bayes`` is a single counting pass.
    """
    return _text_pipeline(num_features, label_col, model).fit(labelled)


def predict_text(model, rows: DataFrame, out_col: str) -> DataFrame:
    """Predicted label and its probability for each row of ``rows`` (needs ``features_text``)."""
    labels = model.stages[0].labels
    scored = model.transform(rows)
    label_arr = F.array(*[F.lit(x) for x in labels])
    prob = F.array_max(vector_to_array("prob_vector"))
    return scored.withColumn(out_col, F.get(label_arr, F.col("prediction").cast("int"))) \
        .withColumn("probability", prob.cast("double"))


def workmode_classifier(labelled: DataFrame, targets: DataFrame) -> DataFrame:
    """Learn work mode from titles and descriptions, then predict it for ``targets``.

    ``labelled`` has ``url, features_text, workmode`` (board postings whose
    stated work type normalises to a mode); a fixed fifth of its URLs, by
    hash, is held out of training and predicted with the targets.
    ``targets`` has ``url, features_text``.  One row per URL.
    """
    flagged = labelled.withColumn("held_out", holdout_flag(F.col("url")))
    train = flagged.where(~F.col("held_out"))
    model = train_text_classifier(train, "workmode")
    held = flagged.where(F.col("held_out")).select("url", "features_text")
    todo = targets.select("url", "features_text").unionByName(held).dropDuplicates(["url"])
    return predict_text(model, todo, "workmode").select("url", "workmode", "probability")


def holdout_accuracy(labelled: DataFrame, predicted: DataFrame) -> DataFrame:
    """Accuracy on the held-out labelled URLs beside the majority-label baseline of the training part."""
    flagged = labelled.withColumn("held_out", holdout_flag(F.col("url")))
    majority = (flagged.where(~F.col("held_out")).groupBy("workmode").count()
                .orderBy(F.col("count").desc(), F.col("workmode")).first()["workmode"])
    held = (flagged.where(F.col("held_out")).select("url", F.col("workmode").alias("truth"))
            .join(predicted.select("url", F.col("workmode").alias("pred")), "url")
            .withColumn("majority", F.lit(majority)))
    return held.agg(
        F.avg((F.col("truth") == F.col("pred")).cast("double")).alias("accuracy"),
        F.avg((F.col("truth") == F.col("majority")).cast("double")).alias("baseline"),
        F.count(F.lit(1)).alias("held_out"))


def expiry_outcomes(history: DataFrame) -> DataFrame:
    """What later checks tell about each capture: (capture_id, outcome), outcome null where they leave it open.

    A page is ``expired`` if it is gone or the next check finds it gone, and
    ``active`` if the next two checks still get a page.  Failed requests say
    nothing.  Only ids, times and status codes are shuffled.
    """
    gone, found = F.col("http_status").isin(404, 410), F.col("http_status").between(200, 299)
    seen = history.where(gone | found).select("capture_id", "url", "checked_at", gone.alias("gone")).dropDuplicates(["capture_id"])
    later = Window.partitionBy("url").orderBy("checked_at", "capture_id")
    first, second = F.lead("gone", 1).over(later), F.lead("gone", 2).over(later)
    return seen.select("capture_id", F.when(F.col("gone") | first, "expired").when(~first & ~second, "active").alias("outcome"))


def expiry_classifier(pages: DataFrame) -> DataFrame:
    """Learn to recognise expired pages from what became of them, and score every capture.

    ``pages`` has ``capture_id, url, http_status, text, rule_status, outcome``.
    The phrase list behind ``rule_status`` is no input of the model, so it
    finds notices in other words.  The pages of a fixed fifth of the URLs are
    held out of training.
    """
    code = F.concat(F.lit(" http_status_"), F.col("http_status").cast("string"))
    rows = pages.withColumn("features_text", F.concat(F.coalesce("text", F.lit("")), code)) \
        .withColumn("held_out", holdout_flag(F.col("url")))
    model = train_text_classifier(rows.where(F.col("outcome").isNotNull() & ~F.col("held_out")), "outcome")
    at = model.stages[0].labels.index("expired")
    return predict_text(model, rows, "predicted").select(
        "capture_id", "url", "http_status", "rule_status", "outcome", "held_out", "predicted",
        vector_to_array("prob_vector")[at].alias("p_expired"))
