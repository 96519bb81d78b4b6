"""Shared model utilities: time-based holdout splits and logistic regression scoring."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listenlake.sources.workspace import materialize_with_metrics

# Minimum L2 regularization strength, regardless of training set size.
MIN_REG_PARAM = 0.01


def is_before(cutoff: date, time: str = "event_ts") -> Column:
    """Check whether a timestamp is before midnight UTC at the start of ``cutoff``."""
    return F.col(time) < F.lit(cutoff).cast("timestamp_ntz")


def split_holdout(
    df: DataFrame, days: int, time: str = "event_ts"
) -> tuple[DataFrame, date]:
    """Materialize raw or aggregated events and find the start date of the last ``days`` days."""
    df, metrics = materialize_with_metrics(df, "history", last=F.to_date(F.max(time)))
    return df, (metrics["last"] or date(1970, 1, 1)) - timedelta(days - 1)


def predict_probability(
    training_df: DataFrame, df: DataFrame, features: Sequence[Column]
) -> DataFrame:
    """Fit a logistic regression to ``training_df.label`` and add ``probability`` to ``df``.

    The prior is one pseudo-example per class at the feature means, plus a standard normal on each
    weight. This works for any training set size: predictions stay near the smoothed base rate
    with few examples, and are 0.5 with none.
    """
    feature_array = F.array(*[feature.cast("double") for feature in features])
    feature_means = [
        F.zeroifnull(F.avg(F.col("values")[i])) for i in range(len(features))
    ]
    examples, metrics = materialize_with_metrics(
        training_df.select(
            feature_array.alias("values"), F.col("label").cast("double")
        ),
        "examples",
        count=F.count("*"),
        average=F.array(*feature_means),
    )
    prior = df.sparkSession.range(0, 2, 1, 1).select(
        F.lit(metrics["average"]), F.col("id") * 1.0
    )
    regression = LogisticRegression(
        regParam=MIN_REG_PARAM + 1 / (metrics["count"] + 2), maxIter=20, tol=1e-4
    )
    model = regression.fit(
        examples.union(prior).withColumn("features", array_to_vector("values"))
    )
    # Avoid model.transform, which would serialize the training summary and its SparkSession.
    terms = zip(model.coefficients.toArray().tolist(), features)
    logit = sum(
        (coef * feature.cast("double") for coef, feature in terms),
        F.lit(model.intercept),
    )
    return df.withColumn("probability", 1 / (1 + F.exp(-logit)))
