"""Helpers for preparing MLlib training data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def build_feature_vector(feature_exprs: Sequence[str]) -> Column:
    """Build the `features` vector column from non-null numeric or boolean SQL expressions."""
    elements_sql = ", ".join(f"double({expr})" for expr in feature_exprs)
    return array_to_vector(F.expr(f"array({elements_sql})")).alias("features")


def with_prior_examples(
    df: DataFrame, num_features: int, labels: Sequence[float]
) -> DataFrame:
    """Add one all-zero example per label as a weak prior, so training works even on empty input."""
    label = F.explode(F.lit([float(label) for label in labels])).alias("label")
    single_row_df = df.sparkSession.range(1, numPartitions=1)
    prior_examples = single_row_df.select(
        build_feature_vector(["0"] * num_features), label
    )
    return df.unionByName(prior_examples, allowMissingColumns=True)
