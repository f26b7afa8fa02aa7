"""Queries that load and maintain the stored purchases."""

from datetime import date
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.lines import format_purchase_line
from tillworks.functions.numbers import count_and_spend, sum_or_zero
from tillworks.functions.times import validate_date_string
from tillworks.jobs import upkeep
from tillworks.operators.feed import with_event_day
from tillworks.operators.products import best_sellers
from tillworks.operators.purchases import daily_inventory, deduplicate, normalize_times
from tillworks.plans.rehearsal import (
    new_day_folders,
    new_warehouse,
    create_purchases_copy,
)
from tillworks.sources.dataset import Dataset
from tillworks.sources.tables import DayTable, Table
from tillworks.sources.text_files import write_lines
from tillworks.workspace import scratch_folder


def attach_day_locations(
    spark: SparkSession, data_dir: str, external_start_date: str = "2024-03-17"
) -> DataFrame:
    """Register directories outside the table root as partitions, then aggregate by date, category and location."""
    lines_df = Dataset(spark, data_dir).purchases.withColumn(
        "line", format_purchase_line()
    )
    is_external = F.col("dt") >= validate_date_string(external_start_date)
    root = new_day_folders(spark)
    external = new_day_folders(spark)
    warehouse = new_warehouse(spark)
    root.append(lines_df.filter(~is_external), day=F.col("dt"))
    external.append(lines_df.filter(is_external), day=F.col("dt"))
    warehouse.register_purchases(root, dumped=True)
    for folder in external.folders():
        warehouse.attach_day(root, folder.replace("/", "-"), external.path(folder))
    store_col = F.when(
        F.input_file_name().contains(f"/{basename(root.location)}/"), "root"
    ).otherwise("outside")
    by_store = (
        warehouse.read("purchases")
        .withColumn("store", store_col)
        .groupBy("dt", "category", "store")
    )
    return by_store.agg(*count_and_spend())


def refile_misfiled_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move misplaced purchases to the correct date partition and return a daily reconciliation."""
    dataset = Dataset(spark, data_dir)
    table = create_purchases_copy(dataset)
    moves_df = upkeep.repair_partitions(table)
    return (
        _compare_daily_totals(dataset.purchases, table)
        .join(
            moves_df.groupBy("dt").agg(F.sum("rows").alias("moved_out")), "dt", "left"
        )
        .join(
            moves_df.groupBy(F.col("right_day").alias("dt")).agg(
                F.sum("rows").alias("moved_in")
            ),
            "dt",
            "left",
        )
        .fillna(0)
        .select(
            "dt", "rows_before", "moved_out", "moved_in", "rows_after", "spend_after"
        )
    )


def expire_old_partitions(
    spark: SparkSession, data_dir: str, retention_start_date: str = "2024-02-26"
) -> DataFrame:
    """Replace expired purchase partitions with archived totals, and return both live and archived totals."""
    table = create_purchases_copy(Dataset(spark, data_dir))
    archive = DayTable(
        spark, scratch_folder(spark, "archive"), upkeep.ARCHIVED_TOTALS_SCHEMA
    )
    upkeep.archive_expired_partitions(table, archive, retention_start_date)
    return upkeep.get_daily_category_totals(table, archive)


def upsert_daily_product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally upsert daily product totals from each day's new records, without recomputing history."""
    dataset = Dataset(spark, data_dir)
    totals = DayTable(
        spark, scratch_folder(spark, "product_totals"), upkeep.PRODUCT_TOTALS_SCHEMA
    )
    upkeep.initialize_product_totals(totals, dataset.purchases)
    # The stored feed is static, so every day in it is complete.
    upkeep.update_product_totals(
        totals, dataset.purchase_lines, last_whole_day=date.max.isoformat()
    )
    return totals.read()


def deduplicate_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the purchases with duplicate deliveries removed."""
    deduplicated_df = deduplicate(Dataset(spark, data_dir).purchases)
    table = DayTable(
        spark, scratch_folder(spark, "unique_purchases"), deduplicated_df.schema
    )
    table.append(deduplicated_df)
    return table.read()


def top_products_for_date_range(
    spark: SparkSession,
    data_dir: str,
    start_date: str = "2024-03-17",
    end_date: str = "2024-03-24",
) -> DataFrame:
    """Return the ten best-selling products in a date range, reading only the partitions in that range."""
    return best_sellers(
        create_purchases_copy(Dataset(spark, data_dir)).read_between(
            start_date, end_date
        )
    )


def partition_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each calendar day has a partition and how complete its rows are."""
    return daily_inventory(Dataset(spark, data_dir).purchases)


def normalize_purchase_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert local purchase times to instants that are comparable across time zones."""
    return normalize_times(Dataset(spark, data_dir).purchases)


def _compare_daily_totals(original_df: DataFrame, table: DayTable) -> DataFrame:
    before = original_df.groupBy("dt").agg(F.count("*").alias("rows_before"))
    after = (
        table.read()
        .groupBy("dt")
        .agg(
            F.count("*").alias("rows_after"), sum_or_zero("price").alias("spend_after")
        )
    )
    return before.join(after, "dt", "full").fillna(0)
