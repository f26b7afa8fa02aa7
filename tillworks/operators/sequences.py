"""Transitions between each buyer's consecutive purchases."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.numbers import floor_div, sum_columns
from tillworks.functions.times import HOUR
from tillworks.operators.columns import named_struct
from tillworks.operators.graphs import page_rank
from tillworks.operators.joins import Lookup
from tillworks.operators.products import ProductIds
from tillworks.operators.purchases import filter_with_buyer, filter_with_buyer_and_time
from tillworks.workspace import materialize

_HOT_KEY_SHARE = 0.002


def count_transitions(purchases: DataFrame, item_col: str) -> DataFrame:
    """Count transitions between consecutive ``item_col`` values in each buyer's purchases, ordered by time and item.

    Returns ``source``, ``target``, ``times`` and the total ``gap_seconds``. A buyer's first purchase has a
    null source. Most buyers are sorted in a single window partition. To limit skew, hot keys are split by hour,
    and only each hour's first and last purchase go through the per-buyer window.
    """
    # freqItems needs no shuffle and returns at most 1 / _HOT_KEY_SHARE addresses.
    is_hot_key = F.col("ip_address").isin(
        filter_with_buyer(purchases)
        .freqItems(["ip_address"], _HOT_KEY_SHARE)
        .first()[0]
    )
    seconds = F.col("purchase_seconds")
    copies = F.col("copies")
    current = F.col("current")
    previous = F.col("before")
    hot_key_hour = F.when(is_hot_key, floor_div(seconds, HOUR))
    slice_window = Window.partitionBy("ip_address", "slice").orderBy(seconds, "item")
    buyer_window = Window.partitionBy("ip_address").orderBy(seconds, "item")
    lagged = (
        filter_with_buyer_and_time(purchases.filter(F.col(item_col).isNotNull()))
        .groupBy("ip_address", seconds, F.col(item_col).alias("item"))
        .agg(F.count("*").alias("copies"))
        .withColumns({"slice": hot_key_hour, "current": F.struct(seconds, "item")})
        .withColumns(
            {
                "before": F.lag(current).over(slice_window),
                "ends_slice": F.lead(seconds).over(slice_window).isNull(),
            }
        )
    )
    is_interior = F.col("slice").isNull() | previous.isNotNull() & ~F.col("ends_slice")
    boundaries = lagged.filter(~is_interior).withColumn(
        "before", F.coalesce(previous, F.lag(current).over(buyer_window))
    )
    transition = named_struct(
        source=previous["item"],
        times=F.lit(1),
        gap_seconds=seconds - previous["purchase_seconds"],
    )
    self_transitions = named_struct(
        source=F.col("item"), times=copies - 1, gap_seconds=F.lit(0)
    )
    return (
        lagged.filter(is_interior)
        .unionByName(boundaries)
        .select(
            F.col("item").alias("target"),
            F.inline(F.array(transition, self_transitions)),
        )
        .filter(F.col("times") > 0)
        .groupBy("source", "target")
        .agg(*sum_columns("times", "gap_seconds"))
    )


def category_transitions(purchases: DataFrame) -> DataFrame:
    """Return the count, probability and mean time gap of each category-to-category transition."""
    transitions = materialize(
        count_transitions(purchases, "category").filter(F.col("source").isNotNull())
    )
    source_totals = Lookup.of(
        transitions.groupBy("source").agg(F.sum("times").alias("departures"))
    )
    return source_totals.join_to(transitions, ["source"]).select(
        F.col("source").alias("from_category"),
        F.col("target").alias("to_category"),
        F.col("times").alias("transition_count"),
        (F.col("times") / F.col("departures")).alias("probability"),
        (F.col("gap_seconds") / F.col("times")).alias("mean_gap_seconds"),
    )


def product_flow_rank(
    purchases: DataFrame, catalog: DataFrame, iterations: int = 20
) -> DataFrame:
    """Compute PageRank over purchased catalog products, with edges weighted by transition count."""
    product_ids = ProductIds(catalog)
    transitions = materialize(
        count_transitions(product_ids.encode(purchases), "product")
    )
    is_edge = F.col("source") != F.col("target")
    products = transitions.groupBy(F.col("target").alias("node")).agg(
        F.count_if(is_edge).alias("incoming_links")
    )
    edges = transitions.filter(is_edge).select(
        "source", "target", F.col("times").alias("weight")
    )
    scores = page_rank(products.select("node"), edges, iterations)
    decoded = product_ids.decode(scores.join(products, "node"), "node", "product_name")
    return decoded.select("product_name", "score", "incoming_links")
