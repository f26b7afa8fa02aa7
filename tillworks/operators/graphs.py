"""Iterative graph algorithms on edge tables. Every iteration is checkpointed to shared storage."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.columns import named_struct
from tillworks.operators.joins import Lookup
from tillworks.sources.tables import store
from tillworks.workspace import materialize, materialize_and_measure, scratch_folder


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from edges with ``source``, ``target`` and ``weight``.

    Dangling nodes distribute their score across all nodes. Each score is tracked as the sum of incoming
    contributions plus a uniform base score: the remaining probability mass divided by the node count.
    """
    nodes, metrics = materialize_and_measure(nodes, nodes=F.count("*"))
    node_count = max(metrics["nodes"], 1)
    out_weights = Lookup.of(
        edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    )
    damped_weight = damping * F.col("weight") / F.col("outgoing")
    transitions = materialize(
        out_weights.join_to(edges, ["source"]).select(
            "source", "target", damped_weight.alias("share")
        )
    )

    def compute_score(base_score: float):
        return F.coalesce("received", F.lit(0.0)) + base_score

    contributions = Lookup.of(
        nodes.select(F.col("node").alias("source"), F.lit(0.0).alias("received"))
    )
    base_score = 1 / node_count
    for _ in range(iterations):
        contributions = Lookup.of(
            contributions.join_to(transitions, ["source"], "left")
            .groupBy(F.col("target").alias("source"))
            .agg(F.sum(compute_score(base_score) * F.col("share")).alias("received")),
            total=F.sum("received"),
        )
        base_score = (1 - (contributions.measures["total"] or 0)) / node_count
    scored = contributions.join_to(
        nodes.withColumn("source", F.col("node")), ["source"], "left"
    )
    return scored.select("node", compute_score(base_score).alias("score"))


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge between ``a`` and ``b`` in both directions."""
    a, b = F.col("a"), F.col("b")
    return edges.select(
        F.inline(F.array(named_struct(a=a, b=b), named_struct(a=b, b=a)))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node in its ``component``, given edges between ``a`` and ``b``.

    Alternates the large-star and small-star steps of Kiveris et al. (2014) until every component is
    a star centred on its smallest node. Long chains shrink geometrically and the edge count never grows.
    """
    scratch_dir = scratch_folder(edges.sparkSession, "components")
    high, low = F.col("high"), F.col("low")
    edges = edges.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    ).filter(high != low)
    for step in count():
        # Unlike a checkpoint, writing a table also resets the optimizer's size estimate, which each join squares.
        edges = store(edges.distinct(), f"{scratch_dir}/step_{step}")
        adjacency = symmetrize_edges(edges.toDF("a", "b")).toDF("node", "other")
        neighbourhoods = Lookup.of(
            adjacency.groupBy("node").agg(
                F.min(F.least("node", "other")).alias("least"),
                F.count("*").alias("degree"),
            ),
            matches="degree",
            unsettled=F.count_if(
                (F.col("least") < F.col("node")) & (F.col("degree") > 1)
            ),
        )
        if not neighbourhoods.measures["unsettled"]:
            return neighbourhoods.rows.select("node", F.col("least").alias("component"))
        larger_neighbours = neighbourhoods.join_to(
            adjacency.filter(F.col("other") > F.col("node")), ["node"]
        )
        edges = _small_star(
            larger_neighbours.select(
                F.col("other").alias("high"), F.col("least").alias("low")
            )
        )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest node among them."""
    edges = materialize(edges.distinct())
    min_neighbours = Lookup.of(
        edges.groupBy("high").agg(
            F.min("low").alias("least"), F.count("*").alias("degree")
        ),
        matches="degree",
    )
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return min_neighbours.join_to(edges, ["high"]).select(
        new_high.alias("high"), F.col("least").alias("low")
    )
