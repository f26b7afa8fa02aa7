"""Parse raw feed lines into purchases. Parsing supports both batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.lines import (
    parse_event_date,
    extract_event_date_string,
    parse_fields_sql,
)
from tillworks.functions.numbers import floor_div, sum_or_zero
from tillworks.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    epoch_seconds,
    to_utc_date,
)
from tillworks.operators.columns import with_column_once
from tillworks.schemas import LINE_FIELDS

# A purchase may reach the collector up to a week after it was made.
MAX_DELAY_SECONDS = 168 * HOUR


def parse_complete_lines(lines: DataFrame, is_table_dump: bool = False) -> DataFrame:
    """Parse ``line`` by position into five typed columns and add ``field_count``.

    Set ``is_table_dump`` for files exported from a table, which encode nulls with a null marker.
    """
    split = with_column_once(lines, "_fields", F.split("line", ","))
    return split.selectExpr(
        "*", "size(_fields) AS field_count", *parse_fields_sql("_fields", is_table_dump)
    ).drop("_fields")


def has_all_fields() -> Column:
    """Return whether a parsed line has exactly the five purchase fields."""
    return F.col("field_count") == len(LINE_FIELDS)


def complete_lines(lines: DataFrame) -> DataFrame:
    """Parse lines and keep those with exactly five fields."""
    return parse_complete_lines(lines).filter(has_all_fields())


def with_event_day(lines: DataFrame) -> DataFrame:
    """Add the partition date ``dt`` from ``line``; null if the line has no valid event date."""
    return with_column_once(lines, "dt", parse_event_date(F.col("line")).cast("string"))


def with_purchase_seconds(purchases: DataFrame) -> DataFrame:
    """Add ``purchase_seconds``, the epoch seconds of ``purchase_dt``; null if the timestamp is malformed."""
    return with_column_once(
        purchases, "purchase_seconds", epoch_seconds(F.col("purchase_dt"))
    )


def delay_micros() -> Column:
    """Return the ingestion delay from ``purchase_seconds`` to ``received_at``, in microseconds."""
    return F.unix_micros("received_at") - F.col("purchase_seconds") * MICROS_PER_SECOND


def parse_and_flag_lines(lines: DataFrame) -> DataFrame:
    """Parse lines and add ``fault``: ``malformed``, ``future``, ``stale``, or null for an on-time line."""
    reject_reason = (
        F.when(~has_all_fields() | F.col("purchase_seconds").isNull(), "malformed")
        .when(delay_micros() < 0, "future")
        .when(delay_micros() > MAX_DELAY_SECONDS * MICROS_PER_SECOND, "stale")
    )
    return with_purchase_seconds(parse_complete_lines(lines)).withColumn(
        "fault", reject_reason
    )


def tag_event_dates(lines: DataFrame) -> DataFrame:
    """Return each line's event date, its UTC midnight in epoch milliseconds, and the parse outcome."""
    date_str = F.col("matched_text")
    date = F.col("date")
    outcome = (
        F.when(date_str.isNull(), "no_match")
        .when(F.length(F.substring_index(date_str, "-", 1)) < 4, "short_year")
        .when(date.isNull(), "impossible")
        .otherwise("dated")
    )
    return (
        lines.withColumn("matched_text", extract_event_date_string(F.col("line")))
        .withColumn("date", date_str.try_cast("date"))
        .select(
            "line_id",
            "matched_text",
            outcome.alias("outcome"),
            date.cast("string").alias("dt"),
            (F.unix_date(date).cast("bigint") * DAY * 1000).alias("day_millis"),
        )
    )


def lateness_profile(lines: DataFrame) -> DataFrame:
    """Aggregate line count and spend by arrival date and whole days late, with the cumulative share of lines."""
    counts = (
        with_purchase_seconds(complete_lines(lines))
        .filter(F.col("purchase_seconds").isNotNull())
        .groupBy(
            to_utc_date(F.unix_seconds("received_at")).alias("arrival_date"),
            floor_div(delay_micros(), DAY * MICROS_PER_SECOND)
            .cast("int")
            .alias("days_late"),
        )
        .agg(F.count("*").alias("line_count"), sum_or_zero("price").alias("spend"))
    )
    date_window = Window.partitionBy("arrival_date")
    cumulative_lines = F.sum("line_count").over(date_window.orderBy("days_late"))
    return counts.withColumn(
        "cumulative_share", cumulative_lines / F.sum("line_count").over(date_window)
    )
