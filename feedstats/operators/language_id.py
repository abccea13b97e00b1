"""Language identification from text, learned from statuses with a known code.

A multinomial naive Bayes model over hashed text features, trained and
applied with Spark ML. Features are the text's tokens and the character
trigrams of each token (with word-boundary marks), which also separate
languages written without spaces. The hashed feature space has a fixed size,
so the model broadcast to score rows is bounded by
``NUM_FEATURES x number of languages`` whatever the data size.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedstats.functions.text import tokens

NUM_FEATURES = 1 << 16
SMOOTHING = 0.1
UNDETERMINED = "und"


def text_features(text: Column | str) -> Column:
    """Tokens (prefixed ``w:``) and boundary-marked character trigrams."""
    tok = tokens(text)
    trigrams = F.flatten(
        F.transform(
            tok,
            lambda w: F.transform(
                F.sequence(F.lit(1), F.greatest(F.length(F.concat(F.lit("^"), w, F.lit("$"))) - 2, F.lit(1))),
                lambda i: F.substring(F.concat(F.lit("^"), w, F.lit("$")), i, 3),
            ),
        )
    )
    words = F.transform(tok, lambda w: F.concat(F.lit("w:"), w))
    return F.coalesce(F.concat(words, trigrams), F.array().cast("array<string>"))


def fit_language_model(labelled: DataFrame, text_col: str = "text", label_col: str = "lang"):
    """Train on rows with a known code; returns (indexer model, features, bayes model)."""
    indexer = StringIndexer(inputCol=label_col, outputCol="_label", stringOrderType="alphabetAsc").fit(
        labelled.select(label_col)
    )
    hashing = HashingTF(inputCol="_features_raw", outputCol="_features", numFeatures=NUM_FEATURES)
    featurized = hashing.transform(indexer.transform(labelled.withColumn("_features_raw", text_features(text_col))))
    # The training passes read hashed sparse vectors, not the texts again.
    train = featurized.select("_label", "_features").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bayes = NaiveBayes(featuresCol="_features", labelCol="_label", modelType="multinomial", smoothing=SMOOTHING).fit(train)
    finally:
        train.unpersist()
    return indexer, hashing, bayes


def predict_language(model, rows: DataFrame, text_col: str = "text", out: str = "predicted") -> DataFrame:
    """``rows`` with ``out``: the most likely code among the training codes."""
    indexer, hashing, bayes = model
    feats = hashing.transform(rows.withColumn("_features_raw", text_features(text_col)))
    scored = bayes.setPredictionCol("_prediction").setProbabilityCol("_probability").setRawPredictionCol("_raw").transform(feats)
    named = IndexToString(inputCol="_prediction", outputCol=out, labels=indexer.labels).transform(scored)
    return named.drop("_features_raw", "_features", "_prediction", "_probability", "_raw")


def guess_language(statuses: DataFrame, holdout_modulus: int = 10) -> DataFrame:
    """Train on labelled statuses outside the holdout; predict the holdout
    (``seq % holdout_modulus = 0``) and every status without a code."""
    known = F.col("lang").isNotNull() & (F.col("lang") != F.lit(UNDETERMINED))
    holdout = F.pmod(F.col("seq"), F.lit(holdout_modulus)) == 0
    train = statuses.filter(known & ~holdout).select("text", "lang")
    model = fit_language_model(train)
    targets = statuses.filter((known & holdout) | ~F.coalesce(known, F.lit(False))).select("seq", "lang", "text")
    return predict_language(model, targets).select("seq", "lang", "predicted")
