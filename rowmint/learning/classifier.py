"""Predict a column's method from a set of text features."""

from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame

from rowmint.functions.sql import literal, index_of
from rowmint.sinks.stores import store
from rowmint.storage import new_scratch_dir

NUM_HASH_FEATURES = 2**14
SMOOTHING = 0.03
HOLDOUT_MODULUS = 5


@dataclass(frozen=True)
class MethodClassifier:
    """Naive Bayes classifier over hashed features.

    Training is a single aggregation of integer counts, so the result does not depend on partitioning. The model has
    one row per method and a fixed width regardless of data volume, and prediction requires no join.
    """

    methods: list[str]
    model: NaiveBayesModel | None

    @classmethod
    def fit(cls, examples: DataFrame) -> "MethodClassifier":
        """Train on materialized rows with `features` (an array of strings) and a nullable `true_method`."""
        labelled = examples.filter("true_method IS NOT NULL")
        # Safe to collect: labels are methods from valid specs, so their number is bounded by the catalog size.
        methods = sorted(
            row.true_method
            for row in labelled.select("true_method").distinct().collect()
        )
        if not methods:
            return cls(methods, None)
        training = labelled.selectExpr(
            "features", f"double({index_of('true_method', methods)}) AS label"
        )
        estimator = NaiveBayes(
            featuresCol="hashed",
            smoothing=SMOOTHING,
            probabilityCol="",
            rawPredictionCol="",
        )
        return cls(methods, estimator.fit(_hash_features(training)))

    def predict(self, examples: DataFrame) -> DataFrame:
        """Replace `features` with `predicted_method`, which is NULL only if there was no labelled training data."""
        passthrough_columns = [name for name in examples.columns if name != "features"]
        if self.model is None:
            return examples.selectExpr(
                *passthrough_columns, "string(NULL) AS predicted_method"
            )
        prediction_expr = (
            f"{literal(self.methods)}[int(prediction)] AS predicted_method"
        )
        return self.model.transform(_hash_features(examples)).selectExpr(
            *passthrough_columns, prediction_expr
        )


def predict_holdout(examples: DataFrame, split_key: str) -> DataFrame:
    """Predict the holdout set (`split_key` divisible by five) with a model trained on the rest, to measure accuracy."""
    split = examples.selectExpr(
        "*", f"int({split_key} % {HOLDOUT_MODULUS} = 0) AS held_out"
    )
    materialized = store(
        split, new_scratch_dir(examples.sparkSession, "examples"), "held_out"
    )
    classifier = MethodClassifier.fit(materialized.filter("held_out = 0"))
    return classifier.predict(materialized.filter("held_out = 1").drop("held_out"))


def _hash_features(examples: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="features",
        outputCol="hashed",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    )
    return hashing_tf.transform(examples)
