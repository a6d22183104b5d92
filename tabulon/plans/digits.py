"""RBF-kernel support vector classification of the 8x8 digit images.

Training uses the leading half of the valid digits by image_id, testing the
trailing half; the features are the 64 raw pixel values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.operators import metrics
from tabulon.operators.kernel import fit_rbf_svm, load_rbf_svm, predict_rbf_svm, save_rbf_svm
from tabulon.plans.images import digits_of, ordered_split_of
from tabulon.session import fresh_path
from tabulon.sources.tables import read_table

GAMMA = 0.001
C = 10.0
LANDMARKS = 300
SEED = 42
DIGITS = 10


def rbf_svm_predictions(spark: SparkSession, input_root: str, model_path: str) -> DataFrame:
    """Fit on the training half, save the model, reload it and predict the held-out half."""
    digits = digits_of(read_table(spark, input_root, "images")).select("image_id", "label", "pixels")
    split = ordered_split_of(digits, "image_id", 0.5).checkpoint(eager=True)
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    # Only digits that training has get a classifier; they are numbered without gaps for it.
    seen = sorted(r["label"] for r in train.select("label").distinct().collect())
    if len(seen) > 1:
        position = F.array_position(F.array(*map(F.lit, seen)), F.col("label")) - 1
        numbered = train.withColumn("label", position.cast("int"))
        mapping, model = fit_rbf_svm(numbered, "image_id", "pixels", "label", GAMMA, C, LANDMARKS, SEED)
        save_rbf_svm(spark, mapping, model, model_path)
        mapping, model = load_rbf_svm(spark, model_path)
        scored = predict_rbf_svm(test, mapping, model, "image_id", "pixels", ["image_id", "label"])
        return scored.withColumn("prediction", F.array(*map(F.lit, seen))[F.col("prediction")])
    return test.withColumn("prediction", F.lit(seen[0] if seen else None).cast("int"))


def rbf_svm_report(spark: SparkSession, input_root: str, model_path: str) -> DataFrame:
    """Held-out metrics of the classifier.

    A digit that neither the test half nor a prediction has gets a row of zeros.
    """
    scored = rbf_svm_predictions(spark, input_root, model_path)
    report = metrics.classification_report(scored, "label", "prediction")
    absent = spark.range(DIGITS).select(F.col("id").cast("string").alias("class")).join(report, "class", "left_anti")
    zeros = [F.lit(0.0).alias(c) for c in ("precision", "recall", "f1")]
    return report.unionByName(absent.select("class", *zeros, F.lit(0).cast("bigint").alias("support")))


def digits_rbf_svm(spark: SparkSession, root: str) -> DataFrame:
    return rbf_svm_report(spark, root, fresh_path(spark, "digits-svm"))


def digits_svm_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """True against predicted digits of the held-out half: 100 rows, zeros included."""
    scored = rbf_svm_predictions(spark, root, fresh_path(spark, "digits-svm"))
    return metrics.numbered_confusion_matrix(scored, DIGITS)
