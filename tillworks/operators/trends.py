"""Sales trends. Purchases are aggregated to daily or weekly totals before any window function is applied."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.numbers import count_and_spend
from tillworks.functions.times import to_epoch_day, week_start
from tillworks.operators.ranking import with_totals_before
from tillworks.workspace import materialize

WEEK_DAYS = 7


def daily_category_trend(purchases: DataFrame) -> DataFrame:
    """Return daily totals per category, with trailing seven-day, cumulative and same-day-last-week spend."""
    window = Window.partitionBy("category").orderBy("day")

    def sum_spend_between(start: int, end: int):
        return F.sum("spend").over(window.rangeBetween(start, end))

    return (
        purchases.groupBy("category", "dt")
        .agg(*count_and_spend())
        .withColumn("day", to_epoch_day(F.col("dt")))
        .withColumns(
            {
                "spend_7d": sum_spend_between(1 - WEEK_DAYS, 0),
                "spend_to_date": sum_spend_between(Window.unboundedPreceding, 0),
                "spend_week_before": sum_spend_between(-WEEK_DAYS, -WEEK_DAYS),
            }
        )
        .drop("day")
    )


def weekly_rank_moves(purchases: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top products per week and category, with their rank and purchase count in the previous week.

    The previous rank can exceed ``limit``, so all products are ranked, using range partitions rather than one task.
    """
    group_keys = ["week_start", "category"]
    counts = (
        purchases.dropna(subset=["category", "product_name"])
        .groupBy(
            week_start(F.col("dt")).alias("week_start"), "category", "product_name"
        )
        .agg(F.count("*").alias("purchase_count"))
    )
    ranked = with_totals_before(
        counts, group_keys, [F.desc("purchase_count"), "product_name"], ahead=F.lit(1)
    )
    ranked = ranked.withColumn("place", (F.col("ahead") + 1).cast("int"))
    previous_week = ranked.select(
        F.date_add("week_start", WEEK_DAYS).alias("week_start"),
        "category",
        "product_name",
        F.col("place").alias("previous_place"),
        F.col("purchase_count").alias("previous_count"),
    )
    return (
        ranked.filter(F.col("place") <= limit)
        .join(previous_week, [*group_keys, "product_name"], "left")
        .withColumn("week_start", F.col("week_start").cast("string"))
        .select(
            *group_keys,
            "place",
            "product_name",
            "purchase_count",
            "previous_place",
            "previous_count"
        )
    )


def daily_anomalies(purchases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the days on which a catalog category's purchase count is an outlier for that weekday.

    An outlier deviates from the median by more than ``median / 2 + 3 * sqrt(median)``, which allows for
    Poisson noise. A category with no sales on a day when others had some is counted as 0.
    """
    counts = materialize(
        purchases.groupBy("category", "dt").agg(F.count("*").alias("purchase_count"))
    )
    days = counts.select(
        "dt", F.weekday(F.col("dt").cast("date")).alias("weekday")
    ).distinct()
    weekdays = F.explode(F.sequence(F.lit(0), F.lit(WEEK_DAYS - 1))).alias("weekday")
    baseline = F.col("usual_count")
    deviation = F.col("purchase_count") - baseline
    return (
        catalog.select("category")
        .distinct()
        .select("category", weekdays)
        .join(days, "weekday")
        .join(counts, ["category", "dt"], "left")
        .fillna(0, ["purchase_count"])
        .withColumn(
            "usual_count",
            F.median("purchase_count").over(Window.partitionBy("category", "weekday")),
        )
        .filter(F.abs(deviation) > baseline / 2 + 3 * F.sqrt(baseline))
        .withColumn("direction", F.when(deviation > 0, "high").otherwise("low"))
        .drop("weekday")
    )
