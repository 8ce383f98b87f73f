"""Score a stream of flights with a saved delay model."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.ml.classification import Classifier, predict
from broadsheet.ml.flights import DELAY_FEATURES
from broadsheet.operators.flights import with_delay_columns
from broadsheet.streaming.job import FileSinkJob


@dataclass
class FlightScoring(FileSinkJob):
    """Score each flight with a delay probability (``late_chance``) and a ``prediction``.

    Both are null if a feature is missing or a category is unseen. ``label`` is the actual outcome, set only for
    flights with the complete features required for training.
    """

    model_path: str

    schema = "flight_id bigint, label int, late_chance double, prediction int"

    def transform(self, stream: DataFrame) -> DataFrame:
        model = Classifier.load(self.spark, self.model_path, DELAY_FEATURES)
        return predict(model, with_delay_columns(stream)).select(
            "flight_id",
            F.when(DELAY_FEATURES.are_complete(), F.col("label")).alias("label"),
            F.col("chance").alias("late_chance"),
            "prediction",
        )
