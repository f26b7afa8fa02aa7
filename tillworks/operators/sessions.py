"""Sessionization and purchase burst detection.

Purchases are pre-aggregated by address and time bucket, before the shuffle for hot keys. Window
partition size is therefore bounded by the time range rather than by purchase volume: a gateway
with a third of all purchases still has only 48 half-hour buckets per day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.numbers import count_and_spend, floor_div, sum_columns
from tillworks.functions.times import DAY, MINUTE
from tillworks.operators.grouping import reduce_by_key
from tillworks.operators.purchases import filter_with_buyer_and_time

SESSION_GAP_SECONDS = 30 * MINUTE
SESSION_COLUMNS = (
    "ip_address",
    "start_seconds",
    "end_seconds",
    "purchase_count",
    "spend",
)


def build_partial_sessions(
    timed_purchases: DataFrame, gap_seconds: int, *extra_keys: str
) -> DataFrame:
    """Aggregate purchases by address and ``gap_seconds``-wide time bucket. A bucket never spans two sessions."""
    seconds = F.col("purchase_seconds")
    return (
        timed_purchases.groupBy(
            "ip_address", floor_div(seconds, gap_seconds), *extra_keys
        )
        .agg(
            F.min(seconds).alias("start_seconds"),
            F.max(seconds).alias("end_seconds"),
            *count_and_spend(),
        )
        .select(*SESSION_COLUMNS, *extra_keys)
    )


def merge_sessions(
    sessions: DataFrame, gap_seconds: int, *aggregates: Column
) -> DataFrame:
    """Merge each address's partial or complete sessions that overlap or are at most ``gap_seconds`` apart."""
    window = Window.partitionBy("ip_address").orderBy("start_seconds")
    idle_seconds = F.col("start_seconds") - F.max("end_seconds").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn("follows_pause", idle_seconds > gap_seconds)
        .withColumn("session", F.count_if("follows_pause").over(window))
        .groupBy("ip_address", "session")
        .agg(
            F.min("start_seconds").alias("start_seconds"),
            F.max("end_seconds").alias("end_seconds"),
            *sum_columns("purchase_count", "spend"),
            *aggregates,
        )
        .drop("session")
    )


def address_sessions(
    purchases: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Sessionize purchases by address, starting a new session after more than ``gap_seconds`` of inactivity."""

    def sessionize(df: DataFrame) -> DataFrame:
        partial_sessions = build_partial_sessions(
            filter_with_buyer_and_time(df), gap_seconds, "category"
        )
        return merge_sessions(
            partial_sessions,
            gap_seconds,
            F.count_distinct("category").alias("category_count"),
        )

    return reduce_by_key(purchases, ["ip_address"], sessionize)


def purchase_bursts(
    purchases: DataFrame, span_seconds: int = MINUTE, min_purchases: int = 5
) -> DataFrame:
    """Return the peak window of each address with at least ``min_purchases`` within ``span_seconds``.

    The sliding window is partitioned by address and day. Rows from the start of a day are replicated
    into the previous day's partition so that windows crossing midnight are complete.
    """
    if not 0 < span_seconds <= DAY:
        raise ValueError("a span must last from one second to one day")
    seconds = F.col("purchase_seconds")
    purchase_day = floor_div(seconds, DAY)
    window = (
        Window.partitionBy("ip_address", "day")
        .orderBy(seconds)
        .rangeBetween(0, span_seconds - 1)
    )
    peak = F.max_by(
        F.struct(seconds.alias("start_seconds"), "peak_count", "peak_spend"),
        F.struct("peak_count", -seconds),
    )
    return (
        filter_with_buyer_and_time(purchases)
        .groupBy("ip_address", seconds)
        .agg(*count_and_spend())
        .withColumn(
            "day",
            F.explode(
                F.sequence(floor_div(seconds - span_seconds + 1, DAY), purchase_day)
            ),
        )
        .withColumns(
            {
                "peak_count": F.sum("purchase_count").over(window),
                "peak_spend": F.sum("spend").over(window),
            }
        )
        .filter(F.col("day") == purchase_day)
        .groupBy("ip_address")
        .agg(peak.alias("peak"), *sum_columns("purchase_count"))
        .select("ip_address", "peak.*", "purchase_count")
        .filter(F.col("peak_count") >= min_purchases)
    )
