"""RFM scoring and cohort retention. Buyers are identified by IP address, compared as a string."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.numbers import (
    count_and_spend,
    floor_div,
    sum_or_zero,
    sum_columns,
)
from tillworks.functions.times import to_epoch_day, week_start
from tillworks.operators.purchases import filter_with_buyer
from tillworks.operators.ranking import with_totals_before
from tillworks.workspace import materialize_and_measure

SCORE_LEVELS = 5


def compute_rfm_scores(purchases: DataFrame) -> DataFrame:
    """Score each buyer's recency, frequency and spend by exact quintile, based on the share of buyers below them.

    Only the four quintile boundaries are computed per measure; buyers are then scored by
    comparison with those constants.
    """
    buyers, metrics = materialize_and_measure(
        filter_with_buyer(purchases)
        .groupBy("ip_address")
        .agg(F.max(to_epoch_day(F.col("dt"))).alias("last_day"), *count_and_spend()),
        buyers=F.count("*"),
    )
    score_to_measure = {
        "recency_score": "last_day",
        "frequency_score": "purchase_count",
        "spend_score": "spend",
    }
    boundaries = _quintile_boundaries(
        buyers, metrics["buyers"], list(score_to_measure.values())
    )

    def score_measure(measure: str) -> Column:
        return sum(
            (
                (F.col(measure) > boundary).cast("int")
                for boundary in boundaries[measure]
            ),
            F.lit(1),
        )

    return buyers.select(
        "ip_address",
        F.date_from_unix_date("last_day").cast("string").alias("last_dt"),
        "purchase_count",
        "spend",
        *(
            score_measure(measure).alias(name)
            for name, measure in score_to_measure.items()
        ),
    )


def _quintile_boundaries(
    buyers: DataFrame, buyer_count: int, measures: list[str]
) -> dict[str, list[float]]:
    """Return the inclusive upper bounds of the lowest four quintiles for each measure."""
    positions = [
        -(-level * buyer_count // SCORE_LEVELS) for level in range(1, SCORE_LEVELS)
    ]
    histogram = (
        buyers.unpivot([], measures, "measure", "value")
        .groupBy("measure", "value")
        .count()
    )
    boundary_rows = (
        with_totals_before(histogram, ["measure"], ["value"], below=F.col("count"))
        .withColumn("position", F.explode(F.lit(positions)))
        .filter(
            F.col("position").between(
                F.col("below") + 1, F.col("below") + F.col("count")
            )
        )
        .collect()
    )
    return {
        measure: [row.value for row in boundary_rows if row.measure == measure]
        for measure in measures
    }


def cohort_retention(purchases: DataFrame) -> DataFrame:
    """Compute weekly retention and spend for buyer cohorts defined by first purchase week."""
    weekly_activity = (
        filter_with_buyer(purchases)
        .groupBy("ip_address", week_start(F.col("dt")).alias("week"))
        .agg(sum_or_zero("price").alias("spend"))
        .withColumn("first_week", F.min("week").over(Window.partitionBy("ip_address")))
    )
    # Every buyer is active in the cohort's first week, so the maximum equals the cohort size.
    cohort_size = F.max("active_buyers").over(Window.partitionBy("cohort_week"))
    return (
        weekly_activity.groupBy(
            F.col("first_week").cast("string").alias("cohort_week"),
            floor_div(F.datediff("week", "first_week"), 7)
            .cast("int")
            .alias("weeks_since"),
        )
        .agg(F.count("*").alias("active_buyers"), *sum_columns("spend"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("active_buyers") / F.col("cohort_size"))
        .select(
            "cohort_week",
            "weeks_since",
            "active_buyers",
            "cohort_size",
            "retention",
            "spend",
        )
    )
