"""Product recommendations based on category affinity and product popularity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.operators.grouping import reduce_by_key, spread_by_key
from tillworks.operators.joins import Lookup
from tillworks.operators.products import ProductIds
from tillworks.operators.purchases import filter_with_buyer
from tillworks.operators.ranking import top_per_group
from tillworks.workspace import materialize_and_measure

# Pseudocount, in products, that smooths a buyer's category affinity toward the shop-wide average.
PRIOR_PRODUCTS = 3.0
_ALL_CATEGORIES_ID = -1


def recommend(history: DataFrame, catalog: DataFrame, limit: int = 5) -> DataFrame:
    """Return each buyer's top ``limit`` catalog products among those purchased only by other buyers.

    A product's ``score`` is the probability that the buyer picks its category, times the product's
    share of that category's buyers. To avoid a buyer-product cross join, products are ranked by
    popularity per category and globally. The top results must be among the first ``limit``
    unpurchased products in the global ranking or in a category the buyer has purchased from.
    """
    product_ids = ProductIds(catalog)
    sales = product_ids.encode(
        filter_with_buyer(history).select("ip_address", "product_name")
    )
    interactions, metrics = materialize_and_measure(
        reduce_by_key(sales, sales.columns, lambda df: df.distinct()),
        pairs=F.count("*"),
    )
    rankings = Lookup.of(
        _rank_by_popularity(interactions, product_ids, max(metrics["pairs"], 1))
    )

    # All later steps are keyed by buyer, with at most two rows per buyer and catalog product.
    by_buyer = spread_by_key(interactions, ["ip_address"], 2 * metrics["pairs"])
    num_purchased = F.size("taken")
    candidate_ranks = F.slice(
        F.array_except(F.sequence(F.lit(1), num_purchased + limit), "taken"), 1, limit
    )
    candidates = (
        rankings.join_to(by_buyer, ["product"])
        .groupBy("ip_address", "shelf")
        .agg(F.collect_list("position").alias("taken"))
        .withColumns(
            {
                "bought_here": num_purchased,
                "bought": F.max(num_purchased).over(Window.partitionBy("ip_address")),
            }
        )
        .withColumn("position", F.explode(candidate_ranks))
    )
    affinity = F.when(F.col("shelf") == _ALL_CATEGORIES_ID, 0).otherwise(
        F.col("bought_here") * F.col("shelf_share")
    )
    score = (affinity + PRIOR_PRODUCTS * F.col("shop_share")) / (
        F.col("bought") + PRIOR_PRODUCTS
    )
    scored = (
        rankings.join_to(candidates, ["shelf", "position"])
        .groupBy("ip_address", "product")
        .agg(F.max(score).alias("score"))
    )
    top_products = top_per_group(
        scored, ["ip_address"], [F.desc("score"), "product"], limit
    )
    return product_ids.decode(top_products, "product", "product_name").select(
        "ip_address", "place", "product_name", "score"
    )


def _rank_by_popularity(
    interactions: DataFrame, product_ids: ProductIds, pair_count: int
) -> DataFrame:
    """Rank products by buyer count per category and globally, with their share of each ranking and of the total."""
    ranking_window = Window.partitionBy("shelf")
    buyer_count = F.col("count")
    return (
        product_ids.products.join_to(
            interactions.groupBy("product").count(), ["product"]
        )
        .withColumn(
            "category_shelf",
            F.min("product").over(Window.partitionBy("first_category")),
        )
        .withColumn(
            "shelf", F.explode(F.array("category_shelf", F.lit(_ALL_CATEGORIES_ID)))
        )
        .select(
            "shelf",
            "product",
            F.row_number()
            .over(ranking_window.orderBy(buyer_count.desc(), "product"))
            .alias("position"),
            (buyer_count / F.sum(buyer_count).over(ranking_window)).alias(
                "shelf_share"
            ),
            (buyer_count / pair_count).alias("shop_share"),
        )
    )
