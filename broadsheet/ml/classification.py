"""Binary classification of a 0/1 ``label``. Models are saved and loaded together with their category codes."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.ml.evaluation import accuracy
from broadsheet.ml.features import FeatureEncoder, FeatureSpec, fit_encoder
from broadsheet.ml.training import choose_partition_count, build_training_set
from broadsheet.operators.ranking import DEFAULT_SEED

MIN_ACCURACY = 0.55
BOOSTED_TREES = 50
BOOSTED_TREE_DEPTH = 5

_NUMERIC_BINS = 32
_MIN_ROWS_PER_LEAF = 20


@dataclass(frozen=True)
class Classifier:
    """A fitted estimator and its feature encoder."""

    encoder: FeatureEncoder
    estimator: Transformer

    def save(self, path: str) -> None:
        self.encoder.codes.write.parquet(f"{path}/codes")
        PipelineModel([self.estimator]).save(f"{path}/estimator")

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, features: FeatureSpec
    ) -> "Classifier":
        (estimator,) = PipelineModel.load(f"{path}/estimator").stages
        one_hot = isinstance(estimator, LogisticRegressionModel)
        return cls(
            FeatureEncoder(features, spark.read.parquet(f"{path}/codes"), one_hot),
            estimator,
        )


Trainer = Callable[[DataFrame, FeatureSpec, str], Classifier]


def fit_logistic(
    training: DataFrame, features: FeatureSpec, row_id: str | None = None
) -> Classifier:
    """Fit unregularized logistic regression with one-hot encoding. It does no sampling, so ``row_id`` is unused."""
    num_partitions = choose_partition_count(training)
    encoder = fit_encoder(training, features)
    examples = (
        encoder.transform(training).select("features", "label").coalesce(num_partitions)
    )
    model = LogisticRegression(family="binomial").fit(examples)
    # Clear the training summary: it references the session, which is not serializable once it has observed a metric.
    model._java_obj.setSummary(training.sparkSession._jvm.scala.Option.empty())
    return Classifier(encoder, model)


def fit_boosted_trees(
    training: DataFrame,
    features: FeatureSpec,
    row_id: str,
    trees: int = BOOSTED_TREES,
    depth: int = BOOSTED_TREE_DEPTH,
) -> Classifier:
    """Fit gradient-boosted trees. They split on sets of categories, so one-hot encoding is not needed."""
    encoder = fit_encoder(training, features, one_hot=False)
    gbt = GBTClassifier(
        maxIter=trees,
        maxDepth=depth,
        maxBins=max([_NUMERIC_BINS, *encoder.sizes.values()]),
        minInstancesPerNode=_MIN_ROWS_PER_LEAF,
        seed=DEFAULT_SEED,
    )
    return Classifier(
        encoder, gbt.fit(build_training_set(training, encoder, row_id, "label"))
    )


def predict(model: Classifier, df: DataFrame) -> DataFrame:
    """Add ``chance``, the probability of label 1, and ``prediction``.

    Both are null for rows with missing features or unseen categories.
    """
    probability = F.when(F.col("encodable"), vector_to_array("probability")[1])
    scored = model.estimator.transform(model.encoder.transform(df)).select(
        *df.columns, probability.alias("chance")
    )
    return scored.withColumn("prediction", (F.col("chance") > 0.5).cast("int"))


def classify(
    df: DataFrame, features: FeatureSpec, row_id: str, trainer: Trainer
) -> tuple[DataFrame, float | None]:
    """Train on rows where ``is_test`` is false; return all rows with a ``prediction``, and the test accuracy."""
    training = df.filter(~F.col("is_test"))
    if training.isEmpty():
        return df.withColumn("prediction", F.lit(None).cast("int")), None
    predictions = predict(trainer(training, features, row_id), df).drop("chance")
    return predictions, accuracy(predictions.filter("is_test"))


def classify_with_fallback(
    df: DataFrame,
    features: FeatureSpec,
    row_id: str,
    min_accuracy: float = MIN_ACCURACY,
    fallback: Trainer = fit_boosted_trees,
) -> DataFrame:
    """Predict with logistic regression, falling back to boosted trees if test accuracy is below ``min_accuracy``.

    The fallback's results are returned even if they are no better. Adds ``prediction``, ``model`` and ``accuracy``.
    """
    model_name = "logistic"
    predictions, test_accuracy = classify(df, features, row_id, fit_logistic)
    if test_accuracy is not None and test_accuracy < min_accuracy:
        model_name = "boosted"
        predictions, test_accuracy = classify(df, features, row_id, fallback)
    return predictions.withColumns(
        {"model": F.lit(model_name), "accuracy": F.lit(test_accuracy).cast("double")}
    )
