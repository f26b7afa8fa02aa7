"""Recurring reports and their export."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.times import validate_date_string
from tillworks.operators.countries import CountryLookup
from tillworks.operators.joins import join_null_safe
from tillworks.plans.rehearsal import (
    export_target,
    new_day_folders,
    new_storage,
    new_warehouse,
    create_table_replay,
)
from tillworks.sources.database import Database
from tillworks.sources.dataset import Dataset
from tillworks.workspace import scratch_folder

_EDITION = "first"


def _union_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    tagged_dfs = [df.withColumn("report", F.lit(name)) for name, df in reports.items()]
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )
    return combined_df.select(
        "report",
        "category",
        "product_name",
        "country",
        "purchase_count",
        "total_money_sum",
    )
