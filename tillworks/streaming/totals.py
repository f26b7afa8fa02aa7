"""Running totals computed with stateful aggregations. Each micro-batch upserts only the updated keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.numbers import count_and_spend, floor_div
from tillworks.functions.times import HOUR, MINUTE, to_utc_date
from tillworks.operators.countries import CountryLookup
from tillworks.operators.feed import complete_lines
from tillworks.operators.quality import check_lines, failed_rules
from tillworks.sources.tables import DayTable, Table
from tillworks.streaming.ingest import timely_purchases, with_purchase_watermark
from tillworks.streaming.runner import StreamRunner


def track_country_spend(
    runner: StreamRunner, lines: DataFrame, countries: CountryLookup
) -> Table:
    """Maintain the ``country_spend`` table: purchase count and spend per country in the live feed."""
    totals_df = (
        countries.located(complete_lines(lines))
        .groupBy("country")
        .agg(*count_and_spend())
    )
    table = Table(lines.sparkSession, runner.path("country_spend"), totals_df.schema)
    _upsert_batches(runner, totals_df, "country_spend", table, ["country"])
    return table


def track_sliding_sales(
    runner: StreamRunner,
    lines: DataFrame,
    span_seconds: int = HOUR,
    step_seconds: int = 15 * MINUTE,
) -> DayTable:
    """Maintain the ``sliding_sales`` table: totals per category over sliding windows of purchase time.

    Lines must be in arrival order. A window is evicted from state once no on-time line can fall within it.
    """
    window = F.window(
        "purchased_at", f"{span_seconds} seconds", f"{step_seconds} seconds"
    )
    start = F.unix_seconds("window.start")
    totals_df = (
        with_purchase_watermark(timely_purchases(runner, lines))
        .groupBy(window, "category")
        .agg(*count_and_spend())
        .select(
            start.alias("start_seconds"),
            "category",
            "purchase_count",
            "spend",
            to_utc_date(start).alias("dt"),
        )
    )
    table = DayTable(lines.sparkSession, runner.path("sliding_sales"), totals_df.schema)
    _upsert_batches(
        runner, totals_df, "sliding_sales", table, ["start_seconds", "category"]
    )
    return table


def monitor_quality(
    runner: StreamRunner, lines: DataFrame, catalog: DataFrame, alert_percent: int = 10
) -> Table:
    """Maintain the ``hourly_quality`` table: invalid lines per arrival hour, flagging rates above ``alert_percent``.

    Invalid lines are written to ``quarantine``. The state and table grow by only one row per hour, so
    state is never evicted and lines may arrive in any order.
    """
    validated_df = check_lines(lines, catalog)
    is_invalid = ~F.col("is_valid")
    runner.append(
        validated_df.filter(is_invalid).select(
            "line_id", "line", failed_rules().alias("failed_rules")
        ),
        "quarantine",
    )
    hourly_df = (
        validated_df.groupBy(
            (floor_div(F.unix_seconds("received_at"), HOUR) * HOUR).alias(
                "start_seconds"
            )
        )
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(is_invalid).alias("invalid_lines"),
        )
        .withColumn(
            "alert", F.col("invalid_lines") * 100 > F.col("line_count") * alert_percent
        )
    )
    table = Table(lines.sparkSession, runner.path("hourly_quality"), hourly_df.schema)
    _upsert_batches(runner, hourly_df, "hourly_quality", table, ["start_seconds"])
    return table


def _upsert_batches(
    runner: StreamRunner,
    totals_df: DataFrame,
    name: str,
    table: Table | DayTable,
    keys: Sequence[str],
) -> None:
    runner.apply_batches(
        totals_df,
        name,
        table,
        lambda batch_df, label: table.upsert(batch_df, keys, label),
        "update",
    )
