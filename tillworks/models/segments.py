"""Segments of buyers with a similar mix of categories."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.models.categories import get_category_names
from tillworks.operators.joins import Lookup
from tillworks.operators.purchases import filter_with_buyer
from tillworks.operators.ranking import top_overall
from tillworks.workspace import materialize, materialize_and_measure

_PROFILES_PER_TASK = 50_000
_MAX_FIT_ATTEMPTS = 10


def segment_buyers(
    purchases: DataFrame, catalog: DataFrame, segments: int = 8, seed: int = 0
) -> DataFrame:
    """Each buyer's ``segment_id``, by k-means on the fraction of its purchases in each catalog category.

    Equal profiles are clustered once, with their number of buyers as weight. They are dealt to tasks
    by their content, so the same data gives the same segments on any cluster.
    """
    names = get_category_names(catalog)
    profile = F.array(
        *(F.count_if(F.col("category") == name) / F.count("*") for name in names)
    )
    buyers = materialize(
        filter_with_buyer(purchases)
        .filter(F.col("category").isin(names))
        .groupBy("ip_address")
        .agg(F.count("*").alias("purchase_count"), profile.alias("profile"))
    )
    profiles, size = materialize_and_measure(
        buyers.groupBy("profile").agg(F.count("*").alias("buyers")),
        profiles=F.count("*"),
    )
    if size["profiles"] <= segments:
        own_segments = top_overall(profiles, ["profile"], segments).withColumn(
            "segment_id", F.col("place") - 1
        )
        assigned = Lookup.of(own_segments).join_to(buyers, ["profile"])
    else:
        features = array_to_vector("profile").alias("features")
        dealt = profiles.repartition(
            size["profiles"] // _PROFILES_PER_TASK + 1, "profile"
        )
        model = _fit_kmeans_with_retries(
            dealt.sortWithinPartitions("profile").select(features, "buyers"),
            segments,
            seed,
        )
        assigned = model.transform(buyers.select("*", features))
    return assigned.select("ip_address", "purchase_count", "segment_id")


def _fit_kmeans_with_retries(
    profiles: DataFrame, segments: int, seed: int
) -> KMeansModel:
    """K-means may leave a segment empty; then it starts again from the next seed."""
    for attempt in range(_MAX_FIT_ATTEMPTS):
        model = KMeans(
            k=segments,
            weightCol="buyers",
            predictionCol="segment_id",
            seed=seed + attempt,
            initSteps=2 + attempt,
            maxIter=50,
            tol=0.005,
        ).fit(profiles)
        if sum(size > 0 for size in model.summary.clusterSizes) == segments:
            return model
    raise RuntimeError(
        f"k-means left a segment empty in all {_MAX_FIT_ATTEMPTS} attempts"
    )
