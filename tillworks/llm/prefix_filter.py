"""Exact set similarity join that finds the missing edges between clusters.

A cluster (the ``family`` column) is a set of nodes already known to be connected. Three filters, none of
which produces false negatives, avoid an all-pairs comparison:

- Prefix and positional filter: shingles are ordered from rare to common. From the first shingle that two
  similar sets share, the suffix length (``rest``) of each must allow the required overlap (Xiao et al., 2008).
  A passage shared by many documents sorts last, so it generates no candidate pairs.
- Bitmap filter: the Hamming distance between the parity bitmaps of two sets is at most the size of their
  symmetric difference (Sandes et al., 2020).
- Incremental verification: pairs are verified in growing batches and skipped once both nodes are in one cluster.
"""

from collections.abc import Callable, Iterator
from functools import partial
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.llm.corpus import stored
from tillworks.llm.tasks import get_shuffle_partitions
from tillworks.operators.graphs import symmetrize_edges
from tillworks.operators.joins import GrowingLookup, ShuffledLookup

# Initial number of cross-cluster comparisons per node and shingle, and its growth factor per iteration.
_INITIAL_BATCH_SIZE = 8
_BATCH_GROWTH_FACTOR = 32
_HOSTS_PER_TILE = 2048
_COMPARISONS_PER_TASK = 2_000_000
_BITMAP_COLUMNS = [f"bits_{word}" for word in range(16)]


def find_cross_cluster_keys(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Return each ``key`` that occurs in more than one cluster, with its row count in ``holders``."""
    spans_clusters = (F.min("family") != F.max("family")).alias("mixed")
    return (
        df.groupBy(key)
        .agg(F.count("*").alias("holders"), spans_clusters, *aggregates)
        .filter("mixed")
        .drop("mixed")
    )


def find_cross_cluster_edges(
    shingle_sets: DataFrame,
    percent: int,
    verify_pairs: Callable[[DataFrame], DataFrame],
) -> Iterator[DataFrame]:
    """Yield DataFrames of edges that connect the clusters of any two sets with a similarity of at least ``percent``.

    ``shingle_sets`` has ``node``, ``family``, ``size`` and ``shingles``. ``verify_pairs`` filters candidate
    (``node``, ``other``) pairs to the similar ones. When a shingle would generate many pairs, its nodes are
    hash-partitioned into blocks according to the batch size. Edges found within the blocks merge clusters,
    and the shingle is reprocessed with a larger batch size until it fits in a single block.
    """
    prefixes = _build_prefix_index(shingle_sets, percent)
    batch_size = _INITIAL_BATCH_SIZE
    while (candidates := _find_candidate_shingles(prefixes, batch_size)).size_bytes:
        entries = candidates.join_to(prefixes, ["shingle"])
        num_partitions = min(
            ceil(candidates.measures["meetings"] / _COMPARISONS_PER_TASK),
            get_shuffle_partitions(shingle_sets.sparkSession),
        )
        yield (
            edges := stored(
                verify_pairs(
                    _generate_candidate_pairs(entries, percent, num_partitions)
                ),
                "links",
            )
        )
        if not candidates.measures["unfinished"]:
            break
        prefixes = _merge_clusters(
            entries.filter(F.col("blocks") > 1).select(*prefixes.columns), edges
        )
        batch_size *= _BATCH_GROWTH_FACTOR


def _meets_jaccard_threshold(
    percent: int, overlap: Column, size: Column, other_size: Column
) -> Column:
    """Check whether sets of these sizes that share ``overlap`` elements reach a Jaccard similarity of ``percent``."""
    return (100 + percent) * overlap >= percent * (size + other_size)


def _build_prefix_index(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Index each node by the shingles that could be the first it shares with a similar node in another cluster.

    Only shingles that occur in multiple clusters can overlap; ``shared`` counts them per node. In a similar
    pair, at least the smaller node has ``is_long`` set: its suffix is long enough to match a set of its own size.
    """
    size = F.col("size")
    suffix_len = F.col("rest")
    shingle = F.col("shingle")
    postings = shingle_sets.select(
        "node", "family", "size", F.explode("shingles").alias("shingle")
    )
    shared_shingles = find_cross_cluster_keys(
        postings, "shingle", F.min(size).alias("smallest")
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("holders"), shingle)
    node_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    word_index = F.pmod(F.shiftright(shingle, 6), F.lit(len(_BITMAP_COLUMNS)))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(shingle, F.lit(64)).cast("int")
    )
    parities = (
        F.bit_xor(F.when(word_index == i, bit_mask).otherwise(0))
        for i in range(len(_BITMAP_COLUMNS))
    )
    prefixes = (
        ShuffledLookup.of(shared_shingles, matches="holders")
        .join_to(postings, ["shingle"])
        .select(
            "*",
            F.row_number().over(frequency_window).cast("bigint").alias("rest"),
            F.count("*").over(node_window).alias("shared"),
            *(
                parity.over(node_window).alias(name)
                for name, parity in zip(_BITMAP_COLUMNS, parities)
            ),
        )
        .filter(
            (100 * suffix_len >= percent * size)
            & _meets_jaccard_threshold(percent, suffix_len, size, F.col("smallest"))
        )
        .withColumn(
            "is_long", _meets_jaccard_threshold(percent, suffix_len, size, size)
        )
    )
    return stored(prefixes.drop("holders", "smallest"), "prefixes")


def _find_candidate_shingles(prefixes: DataFrame, batch_size: int) -> GrowingLookup:
    """Return the shingles that generate pairs, each with its largest cluster (``leader``) and number of ``blocks``."""
    n_nodes = F.col("holders")
    n_long_nodes = F.col("long_holders")
    n_long_probes = (n_long_nodes - F.col("leading.long")).cast("double")
    n_short_probes = n_nodes - F.col("leading.count") - n_long_probes
    shingles = (
        prefixes.groupBy("shingle", "family")
        .agg(F.count("*").alias("count"), F.count_if("is_long").alias("long"))
        .groupBy("shingle")
        .agg(
            F.max(F.struct("count", "family", "long")).alias("leading"),
            F.sum("count").alias("holders"),
            F.sum("long").alias("long_holders"),
        )
        .withColumns(
            {
                "leader": F.col("leading.family"),
                "pairs": n_long_probes * n_nodes + n_short_probes * n_long_nodes,
            }
        )
        .filter(F.col("pairs") > 0)
        .withColumn("blocks", F.ceil(F.col("pairs") / n_nodes / batch_size))
    )
    return GrowingLookup.of(
        shingles.drop("leading"),
        matches="holders",
        meetings=F.sum(F.col("pairs") / F.col("blocks")),
        unfinished=F.count_if(F.col("blocks") > 1),
    )


def _generate_candidate_pairs(
    entries: DataFrame, percent: int, num_partitions: int
) -> DataFrame:
    """Return the cross-cluster node pairs that share a shingle and block and pass the filters.

    Every entry is assigned to one tile on the index side (``host``) of a self-join. Entries outside the
    largest cluster are also replicated across tiles on the probe side (``guest``); those without ``is_long``
    probe only the tiles of long entries. The partition count is explicit because adaptive query execution
    would derive it from the join's input size, which is a poor estimate of its cost.
    """
    is_long = F.col("is_long")
    n_blocks = F.col("blocks")
    n_long_tiles = F.ceil(F.col("long_holders") / n_blocks / _HOSTS_PER_TILE)
    n_short_tiles = F.ceil(
        (F.col("holders") - F.col("long_holders")) / n_blocks / _HOSTS_PER_TILE
    )
    index_tile = F.when(is_long, F.pmod("node", n_long_tiles)).otherwise(
        n_long_tiles + F.pmod("node", n_short_tiles)
    )
    probe_tile = F.explode(
        F.sequence(
            F.lit(0), n_long_tiles + F.when(is_long, n_short_tiles).otherwise(0) - 1
        )
    )
    entry = F.struct("node", "family", "size", "rest", "shared", *_BITMAP_COLUMNS)
    join_keys = ["shingle", "block", "tile"]
    entries = entries.withColumn(
        "block", F.pmod(F.xxhash64("node", "shingle", "blocks"), n_blocks)
    )
    in_largest = F.col("family") == F.col("leader")
    index_side = entries.select(
        "shingle",
        "block",
        index_tile.alias("tile"),
        entry.alias("host"),
        in_largest.alias("leads"),
    )
    probe_side = entries.filter(~in_largest).select(
        "shingle", "block", probe_tile.alias("tile"), entry.alias("guest")
    )

    indexed, probe = F.col("host"), F.col("guest")
    hamming_distance = sum(
        F.bit_count(indexed[name].bitwiseXOR(probe[name])) for name in _BITMAP_COLUMNS
    )
    meets_threshold = partial(
        _meets_jaccard_threshold,
        percent,
        size=indexed["size"],
        other_size=probe["size"],
    )
    return (
        index_side.repartition(num_partitions, *join_keys)
        .join(
            probe_side.repartition(num_partitions, *join_keys).hint("merge"), join_keys
        )
        .filter(
            (F.col("leads") | (indexed.node < probe.node))
            & (indexed.family != probe.family)
        )
        .filter(
            meets_threshold(F.least(indexed.rest, probe.rest))
            & meets_threshold((indexed.shared + probe.shared - hamming_distance) / 2)
        )
        .select(probe.node, probe.family, indexed.node, indexed.family)
        .toDF("node", "family", "other", "other_family")
        .distinct()
    )


def _merge_clusters(prefixes: DataFrame, edges: DataFrame) -> DataFrame:
    """Relabel each cluster with the id of its largest neighbour, if that neighbour is larger than the cluster."""
    neighbours = symmetrize_edges(
        edges.select("family", "other_family").toDF("a", "b")
    ).toDF("family", "other")
    merge_targets = neighbours.withColumn(
        "other", F.explode(F.array("family", "other"))
    )
    cluster_sizes = GrowingLookup.of(
        prefixes.groupBy(F.col("family").alias("other")).count(), matches="count"
    )
    largest = F.max(F.struct("count", "other"))["other"].alias("largest")
    own_size = F.max(F.when(F.col("other") == F.col("family"), F.col("count"))).alias(
        "entries"
    )
    cluster_mapping = (
        cluster_sizes.join_to(merge_targets, ["other"])
        .groupBy("family")
        .agg(largest, own_size)
    )
    relabelled = GrowingLookup.of(cluster_mapping, matches="entries").join_to(
        prefixes, ["family"], "left"
    )
    return stored(
        relabelled.withColumn("family", F.coalesce("largest", "family")).select(
            *prefixes.columns
        ),
        "prefixes",
    )
