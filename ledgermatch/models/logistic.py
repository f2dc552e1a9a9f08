"""Logistic regression on discretised features."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, lit

from ledgermatch.sources.scratch import materialize


def train(
    examples: DataFrame, features: Mapping[str, Column], label: Column, path: str
) -> None:
    """Fit a model and save it at ``path``.

    Features are rounded to one decimal and identical examples are aggregated into weights, so the
    input is scanned once and the solver iterates over a table whose size depends only on the
    features. One all-zero example per label keeps the model defined on single-class or empty data.
    """
    vector = array(
        *(F.round(feature.cast("double"), 1) for feature in features.values())
    )
    counts = examples.groupBy(
        vector.alias("vector"), label.cast("double").alias("label")
    ).count()
    dummy_examples = examples.sparkSession.range(2, numPartitions=1).select(
        lit([0.0] * len(features)), col("id").cast("double"), lit(1)
    )
    # Sort into a single partition so that the fit is exactly reproducible.
    ordered = (
        counts.union(dummy_examples)
        .repartition(1)
        .sortWithinPartitions("vector", "label", "count")
    )
    weighted = materialize(ordered).withColumn("features", array_to_vector("vector"))
    LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-4).fit(weighted).save(
        path
    )


def predict_probability(features: Mapping[str, Column], path: str) -> Column:
    """Return the probability predicted by the model at ``path`` as a native column expression."""
    model = LogisticRegressionModel.load(path)
    terms = zip(model.coefficients.toArray().tolist(), features.values(), strict=True)
    margin = sum(
        (weight * feature.cast("double") for weight, feature in terms), model.intercept
    )
    return 1 / (1 + exp(-margin))
