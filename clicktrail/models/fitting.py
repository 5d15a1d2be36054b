"""Training, persistence and scoring of linear models over named feature columns.

Models are fitted with Spark ML and saved as JSON with one weight per feature, so scoring is a plain
column expression that works on both batch and streaming DataFrames.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.sources.files import Folder, scratch_dir, store

Features = Mapping[str, Column]

_WEIGHTS_FILE = "weights.json"
_REGULARISATION = 1e-3
_PRIOR_WEIGHT = 1e-3

# Classifier features are logarithms and flags, so examples in the same bin differ by at most about 20%.
_BINS_PER_UNIT = 5


def bin_examples(examples: DataFrame, bins_per_unit: int) -> DataFrame:
    """Bin the rows on all columns and return each bin's mean, with its row count as ``weight``.

    An iterative fit then scans the examples only once. It iterates over the bins, whose number plateaus as
    the data grows, and every example still contributes.
    """
    bin_keys = [F.floor(F.col(name) * bins_per_unit) for name in examples.columns]
    means = [F.avg(name).alias(name) for name in examples.columns]
    return (
        examples.groupBy(*bin_keys)
        .agg(*means, F.count("*").alias("weight"))
        .select(*examples.columns, "weight")
    )


def fit_classifier(
    examples: DataFrame, features: Features, label: Column, path: str
) -> None:
    """Fit a logistic regression on a boolean label and save it under ``path``."""
    estimator = LogisticRegression(
        regParam=_REGULARISATION, tol=1e-5, weightCol="weight"
    )
    binned = bin_examples(
        _to_numeric_columns(examples, features, label), _BINS_PER_UNIT
    )
    _fit(estimator, binned, list(features), prior_labels=(0.0, 1.0), path=path)


def fit_regression(
    examples: DataFrame,
    features: Features,
    target: Column,
    bounds: tuple[float, float],
    path: str,
) -> None:
    """Fit a linear regression on a target that lies within ``bounds`` and save it under ``path``."""
    estimator = LinearRegression(
        regParam=_REGULARISATION, solver="normal", weightCol="weight"
    )
    weighted = _to_numeric_columns(examples, features, target).withColumn(
        "weight", F.lit(1.0)
    )
    _fit(estimator, weighted, list(features), prior_labels=bounds, path=path)


def linear_predictor(spark: SparkSession, features: Features, path: str) -> Column:
    """Return the intercept plus the weighted sum of the features, using the model saved at ``path``."""
    model = json.loads(Folder(spark, path).read_note(_WEIGHTS_FILE))
    if set(model["weights"]) != set(features):
        raise ValueError(
            f"The model at {path} was fitted on other features: {', '.join(model['weights'])}"
        )
    terms = [
        features[name].cast("double") * weight
        for name, weight in model["weights"].items()
    ]
    return sum(terms, F.lit(model["intercept"]))


def probability(spark: SparkSession, features: Features, path: str) -> Column:
    """Return the positive-class probability from the classifier saved at ``path``."""
    return 1 / (1 + F.exp(-linear_predictor(spark, features, path)))


def _to_numeric_columns(
    examples: DataFrame, features: Features, label: Column
) -> DataFrame:
    return examples.select(
        *[
            value.cast("double").alias(name)
            for name, value in {**features, "label": label}.items()
        ]
    )


def _fit(
    estimator: Estimator,
    examples: DataFrame,
    feature_names: list[str],
    prior_labels: Sequence[float],
    path: str,
) -> None:
    """Fit and save the model. Two low-weight prior rows keep the fit well-defined on empty or constant data."""
    spark = examples.sparkSession
    prior = spark.range(1, numPartitions=1).select(
        *[F.lit(0.0).alias(name) for name in feature_names],
        F.explode(F.lit(list(prior_labels))).alias("label"),
        F.lit(_PRIOR_WEIGHT).alias("weight"),
    )
    with scratch_dir(spark, "examples") as scratch:
        training = store(examples.unionByName(prior), scratch)
        model = estimator.fit(
            VectorAssembler(inputCols=feature_names, outputCol="features").transform(
                training
            )
        )
    weights = dict(
        zip(feature_names, model.coefficients.toArray().tolist(), strict=True)
    )
    Folder(spark, path).write_note(
        _WEIGHTS_FILE, json.dumps({"intercept": model.intercept, "weights": weights})
    )
