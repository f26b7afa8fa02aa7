"""Unsupervised anomaly scoring of IP addresses against typical buyer behaviour."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.numbers import floor_div, sum_columns
from tillworks.functions.times import MINUTE, epoch_seconds, extract_local_hour
from tillworks.operators.columns import named_struct, with_column_once
from tillworks.operators.joins import Lookup
from tillworks.operators.purchases import filter_with_buyer
from tillworks.workspace import materialize, materialize_and_measure

RISK_FEATURES = ("pace", "prices", "hours", "products")
# Smooth per-address averages with this many typical purchases, so a single outlier does not flag an address.
_PRIOR_PURCHASES = 10
# Cap on the log price deviation, reached at a price of zero or about a factor of 20 from the list price.
_MAX_LOG_PRICE_GAP = 3.0
# Lower bound on a feature's scale, for features that barely vary across addresses.
_MIN_SPREAD = 0.1


def score_addresses(purchases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per buyer with per-feature scores, a combined ``score`` and its ``main_reason``.

    The features are purchases per minute, deviation from the list price, rarity of local purchase
    hours, and product rarity or repetition. Each feature score is the excess over the median across
    addresses, scaled by the distance from the median to the 95th percentile. Using quantiles keeps
    bots from skewing the baseline.
    """
    facts = _with_product(filter_with_buyer(purchases), catalog)
    global_counts = materialize(
        facts.groupBy(
            extract_local_hour(F.col("purchase_dt")).alias("hour"), "product"
        ).count()
    )
    addresses = materialize(
        _time_features(filter_with_buyer(purchases), global_counts).join(
            _product_features(facts, global_counts), "ip_address"
        )
    )
    quantiles = addresses.agg(
        *(
            F.percentile_approx(feature, [0.5, 0.95]).alias(feature)
            for feature in RISK_FEATURES
        )
    ).first()

    def score_feature(feature: str) -> Column:
        median, p95 = quantiles[feature] or (0.0, 0.0)
        return F.greatest(
            (F.col(feature) - median) / max(p95 - median, _MIN_SPREAD), F.lit(0.0)
        )

    scores = {feature: F.col(f"{feature}_score") for feature in RISK_FEATURES}
    top_feature = F.greatest(
        *(
            named_struct(score=score, trait=F.lit(feature))
            for feature, score in scores.items()
        )
    )
    return addresses.select(
        "ip_address",
        "purchase_count",
        *(
            score_feature(feature).alias(f"{feature}_score")
            for feature in RISK_FEATURES
        ),
    ).withColumns(
        {
            "score": F.sqrt(sum(score * score for score in scores.values())),
            "main_reason": F.when(top_feature["score"] > 0, top_feature["trait"]),
        }
    )


def _smoothed_average(total: Column) -> Column:
    return F.coalesce(F.sum(total), F.lit(0.0)) / (F.sum("count") + _PRIOR_PURCHASES)


def _build_rarity_lookup(global_counts: DataFrame, key: str) -> Lookup:
    """Build a lookup of each key's ``shop_share`` and ``rarity`` (surprisal minus the mean over all purchases)."""
    count = F.col("count")
    counts, metrics = materialize_and_measure(
        global_counts.groupBy(key).agg(*sum_columns("count")).dropna(),
        purchases=F.sum(count),
        usual_log_count=F.sum(count * F.log(count)) / F.sum(count),
    )
    share = count / F.lit(metrics["purchases"])
    rarity = F.lit(metrics["usual_log_count"]) - F.log(count)
    return Lookup.of(
        counts.select(key, share.alias("shop_share"), rarity.alias("rarity"))
    )


def _time_features(purchases: DataFrame, global_counts: DataFrame) -> DataFrame:
    purchase_time = F.col("purchase_dt")
    count = F.col("count")
    facts = with_column_once(purchases, "hour", extract_local_hour(purchase_time))
    purchases_in_minute = F.when(F.col("minute").isNotNull(), count).otherwise(1.0)
    return (
        _build_rarity_lookup(global_counts, "hour")
        .join_to(facts, ["hour"], "left")
        .groupBy(
            "ip_address",
            floor_div(epoch_seconds(purchase_time), MINUTE).alias("minute"),
        )
        .agg(F.count("*").alias("count"), *sum_columns("rarity"))
        .groupBy("ip_address")
        .agg(
            F.sum(count).alias("purchase_count"),
            (F.sum(count * purchases_in_minute) / F.sum(count)).alias("pace"),
            _smoothed_average(F.col("rarity")).alias("hours"),
        )
    )


def _with_product(purchases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``list_price`` and ``product``. Unlisted names share one key, so catalog size bounds groups per address."""
    list_prices = Lookup.of(
        catalog.groupBy("product_name").agg(F.min("price").alias("list_price"))
    )
    facts = list_prices.join_to(purchases, ["product_name"], "left")
    return facts.withColumn(
        "product",
        F.when(F.col("list_price").isNotNull(), F.col("product_name")).otherwise(""),
    )


def _product_features(facts: DataFrame, global_counts: DataFrame) -> DataFrame:
    price = F.col("price")
    list_price = F.col("list_price")
    count = F.col("count")
    log_deviation = F.least(
        F.abs(F.log(F.try_divide(price, list_price))), F.lit(_MAX_LOG_PRICE_GAP)
    )
    expected_count = 1 + F.sum(count).over(Window.partitionBy("ip_address")) * F.col(
        "shop_share"
    )
    buyer_product_stats = facts.groupBy("ip_address", "product").agg(
        F.count("*").alias("count"),
        F.sum(F.when(price != list_price, log_deviation)).alias("price_gaps"),
    )
    return (
        _build_rarity_lookup(global_counts, "product")
        .join_to(buyer_product_stats, ["product"])
        .withColumn("oddity", F.col("rarity") + F.log(count / expected_count))
        .groupBy("ip_address")
        .agg(
            _smoothed_average(F.col("price_gaps")).alias("prices"),
            _smoothed_average(count * F.col("oddity")).alias("products"),
        )
    )
