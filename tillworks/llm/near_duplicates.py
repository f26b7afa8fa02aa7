"""Near-duplicate detection using MinHash LSH with tensored banding.

1. Sketch every text in a single pass. Documents with identical shingle sets are deduplicated into one *node*.
2. Drop half keys that occur in only one node, and combine the rest pairwise into LSH bucket keys.
3. Verify each bucket member against the bucket's most central member. This connects a cluster of
   any size with one comparison per member.
4. For buckets that still span multiple clusters, `find_cross_cluster_edges` generates and verifies
   the remaining candidate pairs. Buckets are never truncated.
5. Compute connected components over the verified edges to get the duplicate groups.

Only the texts of nodes that share a bucket take part in verification.
"""

from collections.abc import Iterator
from functools import lru_cache, partial, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tillworks.llm.corpus import (
    doc_id,
    filter_by_decisions,
    row_key,
    stored,
    text_bytes,
)
from tillworks.llm.prefix_filter import (
    find_cross_cluster_keys,
    find_cross_cluster_edges,
)
from tillworks.llm.shingles import TensoredBanding, shingle_hashes, shingle_set
from tillworks.llm.tasks import map_rows
from tillworks.operators.graphs import connected_components
from tillworks.operators.joins import GrowingLookup, ShuffledLookup


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    banding: TensoredBanding = TensoredBanding(),
) -> DataFrame:
    """Group documents connected, directly or transitively, by a Jaccard similarity of at least ``min_percent``.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the group's smallest id),
    ``kept`` (whether the row has that id) and ``row_key``. Edges between distinct shingle sets are verified
    on the full texts, regardless of length. The default banding has a false negative rate of 1 in 77,000 at
    exactly 80% similarity, and less above it. For a lower threshold, choose a banding by its ``miss_probability``.

    Null texts and texts without words never match. Rows with a null id never match either, and are kept
    with a null component. Rows that share an id are treated as one document with the edges of all its
    texts. Empty input returns an empty DataFrame.
    """
    texts = docs.select(doc_id(), row_key(), text_bytes())
    schema = "doc_id bigint, row_key bigint, size bigint, digest binary, halves array<bigint>"
    sketches = stored(
        map_rows(texts, partial(_compute_sketches, shingle_words, banding), schema),
        "sketches",
    )
    valid_sketches = sketches.filter(F.col("doc_id").isNotNull() & (F.col("size") > 0))
    nodes = _deduplicate_shingle_sets(valid_sketches)
    duplicates = GrowingLookup.of(
        nodes.filter(F.col("copies") > 1).select(
            "digest", F.col("doc_id").alias("b"), "copies"
        ),
        matches="copies",
    )
    exact_edges = duplicates.join_to(
        valid_sketches.select("digest", F.col("doc_id").alias("a")), ["digest"]
    ).select("a", "b")
    near_edges = _find_near_duplicate_edges(
        nodes, texts.withColumnRenamed("row_key", "node"), shingle_words, min_percent
    )
    components = connected_components(exact_edges.union(near_edges)).toDF(
        "doc_id", "component"
    )
    component_id = F.coalesce("component", "doc_id")
    return sketches.join(components, "doc_id", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep the document with the smallest id in each `find_near_duplicate_groups` group, with all its columns."""
    return filter_by_decisions(
        docs, find_near_duplicate_groups(docs, shingle_words, min_percent)
    )


def _compute_sketches(
    width: int, banding: TensoredBanding, rows: Iterator[tuple]
) -> Iterator[tuple]:
    for document_id, key, text in rows:
        shingles = shingle_hashes(text, width)
        half_keys = banding.half_keys(shingles) if len(shingles) else None
        yield document_id, key, len(shingles), xxh3_128_digest(
            shingles.tobytes()
        ), half_keys


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    representative = F.min(
        F.struct("doc_id", F.col("row_key").alias("node"), "size", "halves")
    )
    distinct_sets = sketches.groupBy("digest").agg(
        representative.alias("first"), F.count("*").alias("copies")
    )
    return stored(distinct_sets.select("digest", "copies", "first.*"), "shingle_sets")


def _find_near_duplicate_edges(
    nodes: DataFrame, texts: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return enough verified edges (document ids ``a``, ``b``) to connect all similar nodes that share a bucket."""
    candidates = _with_shared_half_keys(nodes)
    pairs = _pair_with_bucket_centres(_assign_lsh_buckets(candidates))
    paired_nodes = GrowingLookup.of(
        pairs.select(F.explode(F.array("node", "other")).alias("node")).distinct()
    )
    texts = stored(
        paired_nodes.join_to(texts, ["node"], "semi").dropDuplicates(
            ["node", "doc_id"]
        ),
        "candidate_texts",
    )
    size_filtered = pairs.filter(
        100 * F.least("size", "other_size")
        >= percent * F.greatest("size", "other_size")
    )
    centre_edges = stored(
        _verified(size_filtered, texts, width, percent), "central_links"
    )

    unresolved = _find_unresolved_nodes(
        _assign_clusters(candidates, centre_edges)
    ).join(texts, "node")
    shingle_sets = map_rows(
        unresolved.select("node", "family", "text"),
        lambda rows: (
            (node, cluster, shingle_hashes(text, width).view(np.int64))
            for node, cluster, text in rows
        ),
        "node bigint, family bigint, shingles array<bigint>",
    )
    shingle_sets = stored(
        shingle_sets.withColumn("size", F.size("shingles").cast("bigint")),
        "undecided_sets",
    )
    cross_edges = find_cross_cluster_edges(
        shingle_sets, percent, lambda batch: _verified(batch, texts, width, percent)
    )
    return reduce(
        DataFrame.union,
        (edges.select("a", "b") for edges in (centre_edges, *cross_edges)),
    )


def _with_shared_half_keys(nodes: DataFrame) -> DataFrame:
    """Return the nodes that can collide in an LSH table, with their shared half keys in ``halves``.

    ``centrality`` sums the node counts of those keys, so it is highest near the centre of a cluster.
    """
    half_keys = nodes.select("node", "size", F.explode("halves").alias("half"))
    shared_keys = GrowingLookup.of(
        half_keys.groupBy("half").count().filter(F.col("count") > 1), matches="count"
    )
    candidates = (
        shared_keys.join_to(half_keys, ["half"])
        .groupBy("node", "size")
        .agg(
            F.sort_array(F.collect_list("half")).alias("halves"),
            F.sum("count").alias("centrality"),
        )
    )
    return stored(candidates.filter(F.size("halves") > 1), "shared_halves")


def _assign_lsh_buckets(candidates: DataFrame) -> DataFrame:
    """Return one row per node and LSH table, where ``bucket`` is the hash of two of the node's half keys."""
    remaining_keys = F.slice("halves", F.col("place") + 2, F.size("halves"))
    return (
        candidates.select("*", F.posexplode("halves").alias("place", "first"))
        .withColumn("second", F.explode(remaining_keys))
        .withColumn("bucket", F.xxhash64("first", "second"))
        .drop("halves", "place", "first", "second")
    )


def _pair_with_bucket_centres(bucket_entries: DataFrame) -> DataFrame:
    """Pair each ``node`` with the most central node (``other``) in each of its buckets, excluding self-pairs."""
    centre = F.max(
        F.struct(
            "centrality",
            F.col("node").alias("other"),
            F.col("size").alias("other_size"),
        )
    )
    buckets = bucket_entries.groupBy("bucket").agg(
        centre.alias("centre"), F.count("*").alias("members")
    )
    centres = ShuffledLookup.of(
        buckets.filter(F.col("members") > 1).select(
            "bucket", "members", "centre.other", "centre.other_size"
        ),
        matches="members",
    )
    pairs = centres.join_to(bucket_entries.drop("centrality"), ["bucket"]).filter(
        F.col("node") != F.col("other")
    )
    return stored(
        pairs.select("node", "size", "other", "other_size").distinct(), "central_pairs"
    )


def _verified(
    pairs: DataFrame, texts: DataFrame, width: int, percent: int
) -> DataFrame:
    """Filter (``node``, ``other``) pairs by exact Jaccard similarity and add their document ids ``a`` and ``b``.

    Both joins read plain shuffles, so adaptive query execution can split the skewed partition of a high-degree node.
    """
    node_texts = texts.select("node", "doc_id", "text")
    joined = pairs.join(node_texts.toDF("node", "a", "text").hint("merge"), "node")
    joined = joined.join(
        node_texts.toDF("other", "b", "other_text").hint("merge"), "other"
    )
    edges = joined.select(*pairs.columns, "a", "b")
    with_texts = joined.select(*edges.columns, "text", "other_text")
    return map_rows(
        with_texts, partial(_filter_similar_pairs, width, percent), edges.schema.toDDL()
    )


def _filter_similar_pairs(
    width: int, percent: int, rows: Iterator[tuple]
) -> Iterator[tuple]:
    get_shingles = lru_cache(maxsize=4)(partial(shingle_set, width=width))
    for *pair, text, other_text in rows:
        left = get_shingles(text)
        right = get_shingles(other_text)
        overlap = len(left & right)
        if 100 * overlap >= percent * (len(left) + len(right) - overlap):
            yield tuple(pair)


def _assign_clusters(candidates: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the cluster id ``family``: the node's most central match, or itself if none. Each cluster is connected."""
    centres = candidates.select(F.col("node").alias("other"), "centrality")
    best = (
        edges.join(centres, "other")
        .groupBy("node")
        .agg(F.max(F.struct("centrality", "other")).alias("best"))
    )
    labelled = candidates.join(best, "node", "left").withColumn(
        "family", F.coalesce("best.other", "node")
    )
    return stored(labelled.select("node", "family", "halves"), "families")


def _find_unresolved_nodes(clusters: DataFrame) -> DataFrame:
    """Return the nodes in buckets that may contain undiscovered edges. Two-node buckets are already fully verified."""
    bucket_entries = _assign_lsh_buckets(clusters)
    mixed_buckets = GrowingLookup.of(
        find_cross_cluster_keys(bucket_entries, "bucket").filter("holders > 2"),
        matches="holders",
    )
    return (
        mixed_buckets.join_to(bucket_entries, ["bucket"], "semi")
        .select("node", "family")
        .distinct()
    )
