"""Categorical encoding and feature vector assembly."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.numbers import is_finite
from broadsheet.operators.sequence import with_global_row_number
from broadsheet.sources.tables import empty_table
from broadsheet.workspace import materialize


@dataclass(frozen=True)
class FeatureSpec:
    """The ordered input ``columns`` of a feature vector; those not listed in ``categorical`` are numeric."""

    columns: tuple[str, ...]
    categorical: tuple[str, ...] = ()

    def are_complete(self) -> Column:
        """Return whether all features are non-null and all numeric features are finite."""
        is_complete = F.lit(True)
        for name in self.columns:
            is_complete &= (
                F.col(name).isNotNull()
                if name in self.categorical
                else is_finite(F.col(name))
            )
        return is_complete


def _count_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    unpivoted = df.unpivot([], list(columns), "feature", "category_value").dropna()
    return unpivoted.groupBy("feature", "category_value").agg(
        F.count("*").alias("rows")
    )


def index_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count (``rows``) and ``category_index`` for each ``feature`` and non-null ``category_value``.

    Indices start at 0 and follow descending frequency, with ties in code point order. All columns are counted in
    a single pass.
    """
    ranked = with_global_row_number(
        _count_categories(df, columns), ["feature", F.desc("rows"), "category_value"]
    )
    offsets = ranked.groupBy("feature").agg(F.min("position").alias("start"))
    index = (F.col("position") - F.col("start")).cast("int").alias("category_index")
    return ranked.join(F.broadcast(offsets), "feature").select(
        "feature", "category_value", "rows", index
    )


@dataclass(frozen=True)
class FeatureEncoder:
    """Builds feature vectors by joining rows to ``codes``, the materialized output of :func:`index_categories`.

    With ``one_hot``, a column of k categories takes k - 1 slots and its last category is encoded as all zeros.
    Otherwise it takes one slot holding the category index, which trees can split on directly.
    """

    features: FeatureSpec
    codes: DataFrame
    one_hot: bool = True

    @cached_property
    def sizes(self) -> dict[str, int]:
        """The cardinality of each categorical column, or 1 if it has no categories."""
        counts = dict(self.codes.groupBy("feature").count().collect())
        return {name: counts.get(name, 1) for name in self.features.categorical}

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``features`` and ``encodable``, which is true if the features are complete and no category is unseen.

        Non-encodable rows are kept, but their vectors are not meaningful. ``df`` may be a streaming DataFrame.
        """
        is_encodable = self.features.are_complete()
        value_exprs = {}
        for name in self.features.columns:
            if name in self.sizes:
                codes = self.codes.filter(F.col("feature") == name).select(
                    "category_value", "category_index"
                )
                df = df.join(codes.toDF(name, f"_{name}_code"), name, "left")
                is_encodable &= F.col(f"_{name}_code").isNotNull()
                metadata = {
                    "ml_attr": {"type": "nominal", "num_vals": self.sizes[name]}
                }
                value_exprs[name] = F.coalesce(f"_{name}_code", F.lit(0.0)).alias(
                    f"_{name}_value", metadata=metadata
                )
            else:
                value_exprs[name] = (
                    F.when(is_finite(F.col(name)), F.col(name))
                    .otherwise(0.0)
                    .alias(f"_{name}_value")
                )
        encoded = df.select("*", is_encodable.alias("encodable"), *value_exprs.values())
        inputs = {
            name: f"_{name}_value"
            for name in value_exprs
            if not self.one_hot or self.sizes.get(name) != 1
        }
        if self.one_hot and (
            one_hot_cols := {
                name: f"_{name}_slots" for name in inputs if name in self.sizes
            }
        ):
            encoder = OneHotEncoder(
                inputCols=[inputs[name] for name in one_hot_cols],
                outputCols=list(one_hot_cols.values()),
            )
            encoded, inputs = (
                encoder.fit(encoded).transform(encoded),
                inputs | one_hot_cols,
            )
        return VectorAssembler(
            inputCols=list(inputs.values()), outputCol="features"
        ).transform(encoded)


def fit_encoder(
    df: DataFrame, features: FeatureSpec, one_hot: bool = True
) -> FeatureEncoder:
    """Fit category codes on ``df``. They are stored as a DataFrame, so there is no limit on cardinality."""
    if not features.categorical:
        return FeatureEncoder(
            features, empty_table(df.sparkSession, "feature string"), one_hot
        )
    return FeatureEncoder(
        features, materialize(index_categories(df, features.categorical)), one_hot
    )


def build_feature_vectors(df: DataFrame, features: FeatureSpec) -> DataFrame:
    """Return the complete rows with one-hot encoded ``features``. The encoder is fitted on all rows."""
    return (
        fit_encoder(df, features)
        .transform(df.filter(features.are_complete()))
        .select(*df.columns, "features")
    )


def sparse_vector_columns(vector_column: str) -> list[Column]:
    """Unpack a vector into ``vector_size`` and its non-zero indices (``positions``) and values (``amounts``)."""
    vector_struct = F.unwrap_udt(vector_column)
    values = vector_struct["values"]
    size = F.coalesce(vector_struct["size"], F.array_size(values))
    indices = F.coalesce(vector_struct["indices"], F.sequence(F.lit(0), size - 1))
    return [
        size.alias("vector_size"),
        F.filter(indices, lambda _, i: values[i] != 0).alias("positions"),
        F.filter(values, lambda value: value != 0).alias("amounts"),
    ]
