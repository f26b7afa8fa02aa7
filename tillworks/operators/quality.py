"""Data quality checks for the feed: line validation, failures per sender and upload reconciliation."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.addresses import ipv4_to_long, is_ipv6
from tillworks.functions.numbers import sum_columns
from tillworks.functions.times import MICROS_PER_SECOND
from tillworks.operators.feed import (
    MAX_DELAY_SECONDS,
    delay_micros,
    has_all_fields,
    parse_complete_lines,
    with_purchase_seconds,
)
from tillworks.operators.joins import Lookup

RULES = ("fields_ok", "price_ok", "time_ok", "recent_ok", "category_ok", "ip_ok")


def check_lines(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Parse batch or streaming lines and add a flag per validation rule plus ``is_valid``. Flags are never null."""
    categories = Lookup.of(
        catalog.select("category", F.lit(True).alias("category_ok")).distinct()
    )
    parsed = categories.join_to(
        with_purchase_seconds(parse_complete_lines(lines)), ["category"], "left"
    )
    is_recent = delay_micros().between(0, MAX_DELAY_SECONDS * MICROS_PER_SECOND)
    flags = {
        "fields_ok": has_all_fields(),
        "price_ok": F.col("price").isNotNull(),
        "time_ok": F.col("purchase_seconds").isNotNull(),
        "recent_ok": F.coalesce(is_recent, F.lit(False)),
        "category_ok": F.col("category_ok").isNotNull(),
        "ip_ok": ipv4_to_long("ip_address").isNotNull() | is_ipv6(F.col("ip_address")),
    }
    return parsed.withColumns(flags).withColumn(
        "is_valid", reduce(and_, map(F.col, RULES))
    )


def failed_rules() -> Column:
    """Return the names of the rules that a validated line fails."""
    return F.array_remove(
        F.array(*(F.when(F.col(rule), "").otherwise(rule) for rule in RULES)), ""
    )


def failures_per_rule(validated_lines: DataFrame) -> DataFrame:
    """Count total and failed lines for each rule and for ``is_valid``."""
    rules = (*RULES, "is_valid")
    totals = validated_lines.agg(
        F.count("*").alias("line_count"),
        *(F.count_if(~F.col(r)).alias(r) for r in rules)
    )
    return totals.unpivot("line_count", rules, "rule", "failed_lines").select(
        "rule", "line_count", "failed_lines"
    )


def failures_per_sender(validated_lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Count rule failures per sending shop. Lines are pre-aggregated by run to avoid join skew."""
    metric_to_rule = {
        "bad_fields": "fields_ok",
        "bad_price": "price_ok",
        "bad_time": "recent_ok",
        "bad_category": "category_ok",
        "bad_ip": "ip_ok",
        "invalid_lines": "is_valid",
    }
    failure_counts = [
        F.count_if(~F.col(rule)).alias(metric)
        for metric, rule in metric_to_rule.items()
    ]
    return (
        validated_lines.groupBy("run_id")
        .agg(F.count("*").alias("line_count"), *failure_counts)
        .join(runs.select("run_id", "sender"), "run_id", "left")
        .groupBy("sender")
        .agg(*sum_columns("line_count", *metric_to_rule))
    )


def reconcile_runs(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Compare received and expected line counts for every run in either input."""
    received = (
        lines.groupBy("run_id", "line")
        .count()
        .groupBy("run_id")
        .agg(
            F.sum("count").alias("received_lines"), F.count("*").alias("distinct_lines")
        )
    )
    expected = runs.select("run_id", "expected_lines", F.lit(True).alias("announced"))
    count_diff = F.col("received_lines") - F.col("expected_lines")
    status = (
        F.when(F.col("announced").isNull(), "unknown_run")
        .when(count_diff.isNull(), "no_expectation")
        .when(count_diff < 0, "short")
        .when(count_diff > 0, "over")
        .otherwise("complete")
    )
    return (
        expected.join(received, "run_id", "full")
        .fillna(0, ["received_lines", "distinct_lines"])
        .select(
            "run_id",
            "expected_lines",
            "received_lines",
            "distinct_lines",
            status.alias("status"),
        )
    )
