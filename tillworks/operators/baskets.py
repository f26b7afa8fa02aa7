"""Market basket analysis. A basket is the set of catalog products purchased by one buyer on one day."""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.joins import Lookup
from tillworks.operators.products import ProductIds
from tillworks.operators.purchases import filter_with_buyer
from tillworks.operators.ranking import top_per_group
from tillworks.sources.tables import store
from tillworks.workspace import materialize_and_measure, scratch_folder

_ITEMS_PER_CHUNK = 4_000_000


def build_baskets(purchases: DataFrame, product_ids: ProductIds) -> DataFrame:
    """Return one row per basket, with sorted product ids in ``items``. Basket size is bounded by catalog size."""
    items = F.sort_array(F.collect_set("product")).alias("items")
    return (
        product_ids.encode(filter_with_buyer(purchases))
        .groupBy("ip_address", "dt")
        .agg(items)
        .select("items")
    )


def co_occurrences(
    baskets: DataFrame, items_per_chunk: int = _ITEMS_PER_CHUNK
) -> DataFrame:
    """Return the ``basket_count`` for each co-occurring pair of ``product`` and ``partner`` ids.

    Self-pairs give each product's basket count, and one row with both ids null gives the total basket count.
    This is the product of the sparse basket matrix with its transpose. Each task computes it for its
    baskets one matrix row at a time and emits partial sums, so per-basket pairs are never exploded into rows.
    """
    schema = pa.schema(
        [(name, pa.int64()) for name in ("product", "partner", "basket_count")]
    )

    def count_pairs(chunk: list[pa.ListArray]) -> Iterator[pa.RecordBatch]:
        item_lists = pa.concat_arrays(chunk)
        items = item_lists.flatten().to_numpy()
        sort_indices = np.argsort(items, kind="stable")
        products, offsets = np.unique(items[sort_indices], return_index=True)
        baskets_by_product = np.split(
            pc.list_parent_indices(item_lists).to_numpy()[sort_indices], offsets[1:]
        )
        yield pa.record_batch([[None], [None], [len(item_lists)]], schema=schema)
        for product, basket_indices in zip(products, baskets_by_product):
            partners, counts = pc.value_counts(
                item_lists.take(basket_indices).flatten()
            ).flatten()
            yield pa.record_batch(
                [np.full(len(counts), product), partners, counts], schema=schema
            )

    def count_pairs_in_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, item_count = [], 0
        for batch in batches:
            chunk.append(batch["items"])
            item_count += len(batch["items"].flatten())
            if item_count >= items_per_chunk:
                yield from count_pairs(chunk)
                chunk, item_count = [], 0
        if item_count:
            yield from count_pairs(chunk)

    partial_counts = baskets.mapInArrow(
        count_pairs_in_chunks, "product BIGINT, partner BIGINT, basket_count BIGINT"
    )
    return partial_counts.groupBy("product", "partner").agg(
        F.sum("basket_count").alias("basket_count")
    )


def bought_together(
    purchases: DataFrame, catalog: DataFrame, limit: int = 5
) -> DataFrame:
    """Return the top ``limit`` co-purchased products for each product, with ``confidence`` and ``lift``."""
    product_ids = ProductIds(catalog)
    product = F.col("product")
    partner = F.col("partner")
    basket_count = F.col("basket_count")
    counts, metrics = materialize_and_measure(
        co_occurrences(build_baskets(purchases, product_ids)),
        baskets=F.max(basket_count),
    )
    item_counts = product_ids.decode(
        counts.filter(product == partner), "product", "name"
    )
    confidence = basket_count / F.col("product_baskets")
    lift = confidence / (F.col("partner_baskets") / F.lit(metrics["baskets"]))
    top_pairs = top_per_group(
        counts.filter(product != partner),
        ["product"],
        [basket_count.desc(), partner],
        limit,
    )
    for role in ("product", "partner"):
        top_pairs = top_pairs.join(
            item_counts.select(role, "name", basket_count).toDF(
                role, f"{role}_name", f"{role}_baskets"
            ),
            role,
        )
    return top_pairs.select(
        "product_name",
        "place",
        "partner_name",
        basket_count,
        confidence.alias("confidence"),
        lift.alias("lift"),
    )


def frequent_sets(
    purchases: DataFrame,
    catalog: DataFrame,
    min_baskets: int = 10,
    support_denominator: int = 1000,
) -> DataFrame:
    """Return itemsets of size 2+ with at least ``min_baskets`` baskets and support >= ``1 / support_denominator``."""
    product_ids = ProductIds(catalog)
    baskets, metrics = materialize_and_measure(
        build_baskets(purchases, product_ids), baskets=F.count("*")
    )
    min_count = max(min_baskets, -(-metrics["baskets"] // support_denominator))
    exploded_itemsets = _grow_frequent_itemsets(
        baskets.filter(F.size("items") > 1), min_count
    ).withColumn("product", F.explode("items"))
    return (
        product_ids.decode(exploded_itemsets, "product", "name")
        .groupBy("items", "basket_count")
        .agg(F.array_join(F.sort_array(F.collect_list("name")), ",").alias("products"))
        .select(
            "products",
            F.size("items").alias("set_size"),
            "basket_count",
            (F.col("basket_count") / metrics["baskets"]).alias("support"),
        )
    )


def _grow_frequent_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    """Return ``items`` and ``basket_count`` for frequent itemsets, extending frequent pairs one item at a time.

    Each projected basket represents ``weight`` baskets containing a frequent ``prefix``, and retains
    only the suffix ``items`` that extend it to a frequent itemset. Identical projections are merged,
    reducing the work at each level. Spark's FP-growth is unsuitable here: it serialises its trees
    recursively, and a gateway IP's basket of a thousand products overflows the executor's stack.
    """
    scratch_dir = scratch_folder(baskets.sparkSession, "frequent_sets")
    is_frequent = F.col("basket_count") >= min_count
    pairs = co_occurrences(baskets).filter(F.col("product") < F.col("partner"))
    counts = pairs.select(
        F.array("product").alias("prefix"),
        F.col("partner").alias("item"),
        "basket_count",
    )
    projected_baskets = baskets.select(
        F.array().cast("array<bigint>").alias("prefix"),
        "items",
        F.lit(1).alias("weight"),
    )
    extensions = F.collect_list(F.struct("item", "basket_count")).alias("next")
    levels = []
    while True:
        frequent_lookup = Lookup.of(
            counts.filter(is_frequent).groupBy("prefix").agg(extensions),
            most_extensions=F.max(F.size("next")),
        )
        levels.append(frequent_lookup.rows)
        # A larger itemset requires two frequent itemsets that differ only in their last item.
        if (frequent_lookup.measures["most_extensions"] or 0) < 2:
            break
        projected_baskets = store(
            frequent_lookup.join_to(_extend_prefixes(projected_baskets), ["prefix"])
            .withColumn("items", F.array_intersect("items", "next.item"))
            .groupBy("prefix", "items")
            .agg(F.sum("weight").alias("weight"))
            .filter(F.size("items") > 1),
            f"{scratch_dir}/level_{len(levels)}",
        )
        counts = (
            _extend_prefixes(projected_baskets)
            .withColumn("item", F.explode("items"))
            .groupBy("prefix", "item")
            .agg(F.sum("weight").alias("basket_count"))
        )
    itemsets = reduce(DataFrame.union, levels).select("prefix", F.inline("next"))
    return itemsets.select(
        F.array_append("prefix", F.col("item")).alias("items"), "basket_count"
    )


def _extend_prefixes(projected_baskets: DataFrame) -> DataFrame:
    """Emit one row per item, appending it to ``prefix`` and keeping only the subsequent ``items``."""
    return projected_baskets.select(
        "*", F.posexplode("items").alias("place", "item")
    ).select(
        F.array_append("prefix", F.col("item")).alias("prefix"),
        F.slice("items", F.col("place") + 2, F.size("items")).alias("items"),
        "weight",
    )
