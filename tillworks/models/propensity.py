"""Repeat-purchase propensity model."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.operators.purchases import filter_with_buyer
from tillworks.workspace import materialize_and_measure


def repeat_propensity(
    purchases: DataFrame, cutoff_date: str, horizon_days: int = 14
) -> DataFrame:
    """Predict each buyer's ``probability`` of purchasing within the horizon after ``cutoff_date``.

    A logistic regression is trained one horizon earlier, where labels are already known, and is
    applied to the same features as of ``cutoff_date``. ``bought_again`` is the observed outcome; it
    is included for evaluation only and is never a model input.
    """
    age = F.col("age")
    daily_counts = (
        filter_with_buyer(purchases)
        .groupBy("ip_address", "dt")
        .count()
        .withColumn(
            "age",
            F.datediff(
                F.lit(date.fromisoformat(cutoff_date)), F.col("dt").cast("date")
            ),
        )
    )
    is_training_row = F.col("earlier_features").isNotNull()
    buyers, label_counts = materialize_and_measure(
        daily_counts.groupBy("ip_address")
        .agg(
            F.sum(F.when(age >= 0, F.col("count"))).alias("purchase_count"),
            F.max(F.when(age >= 0, F.col("dt").cast("date")))
            .cast("string")
            .alias("last_dt"),
            F.bool_or(age.between(-horizon_days, -1)).alias("bought_again"),
            _features(age, horizon_days).alias("features"),
            _features(age - horizon_days, horizon_days).alias("earlier_features"),
            F.bool_or(age.between(0, horizon_days - 1)).alias("came_back"),
        )
        .filter(F.col("purchase_count").isNotNull()),
        all=F.count_if(is_training_row),
        positive=F.count_if(is_training_row & F.col("came_back")),
    )
    if 0 < label_counts["positive"] < label_counts["all"]:
        training_df = buyers.filter(is_training_row).select(
            array_to_vector("earlier_features").alias("features"),
            F.col("came_back").cast("double").alias("label"),
        )
        model = LogisticRegression(regParam=1e-3, tol=1e-4, maxIter=30).fit(training_df)
        terms = (
            F.col("features")[index] * float(weight)
            for index, weight in enumerate(model.coefficients)
        )
        probability = 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    else:
        # Fitting requires both classes, so fall back to the Laplace-smoothed base rate.
        probability = F.lit((label_counts["positive"] + 1) / (label_counts["all"] + 2))
    return buyers.select(
        "ip_address",
        "purchase_count",
        "last_dt",
        "bought_again",
        probability.alias("probability"),
    )


def _features(age: Column, horizon_days: int) -> Column:
    """Build recency and frequency features from a buyer's days with non-negative ``age``; null if there are none."""
    observed_age = F.when(age >= 0, age)
    recency = F.min(observed_age) / horizon_days
    log_active_days = F.log(F.count(observed_age))
    log_recent_days = F.log1p(F.count_if(observed_age < horizon_days))
    # Inactivity is a stronger signal for frequent buyers than for occasional ones, hence the interaction term.
    return F.when(
        recency.isNotNull(),
        F.array(recency, log_active_days, recency * log_active_days, log_recent_days),
    )
