"""Fuzzy-match misspelt product names to the catalog by edit distance, without a cross join.

Each catalog name is split into ``k + 1`` segments. Any ``k`` edits leave at least one segment intact and
shift it by a bounded offset, so an equi-join on segments generates candidates with no false negatives
(Li, Deng, Wang and Feng, "Pass-Join", 2011).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.operators.columns import named_struct
from tillworks.operators.joins import Lookup
from tillworks.workspace import materialize

_SEGMENT_KEY = ["listed_length", "segment", "segment_text"]


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name and trim surrounding spaces."""
    return F.lower(F.trim(name))


def _segment_text(text: Column, shift: Column, num_segments: int) -> Column:
    """Extract ``segment`` from ``text`` using the boundaries for ``listed_length``, offset by ``shift``."""
    start, end = (
        F.floor(F.col("listed_length") * (F.col("segment") + step) / num_segments)
        for step in (0, 1)
    )
    return text.substr(F.greatest(start + shift, F.lit(0)) + 1, end - start)


def _candidate_alignments(max_distance: int) -> list[tuple[int, int, int]]:
    """Return every (length difference, segment, shift) combination to probe for an intact segment.

    At least one intact segment has no more edits than segments on each side of it, which bounds
    the shifts that need checking.
    """
    return [
        (length_diff, segment, shift)
        for length_diff in range(-max_distance, max_distance + 1)
        for segment in range(max_distance + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_distance - segment
    ]


def nearest_catalog_names(
    names: DataFrame, catalog: DataFrame, max_distance: int
) -> DataFrame:
    """Return the closest ``catalog_name`` and its ``distance`` per ``product_name``, if within ``max_distance``."""
    num_segments = max_distance + 1
    catalog_text = F.col("listed")
    query_text = F.col("text")
    segment_index = Lookup.of(
        catalog.select(F.col("product_name").alias("catalog_name"))
        .distinct()
        .withColumn("listed", normalize_name("catalog_name"))
        .withColumn("listed_length", F.length(catalog_text))
        .withColumn("segment", F.explode(F.sequence(F.lit(0), F.lit(max_distance))))
        .withColumn("segment_text", _segment_text(catalog_text, F.lit(0), num_segments))
    )
    alignments = [
        named_struct(
            extra_length=F.lit(length_diff), segment=F.lit(segment), shift=F.lit(shift)
        )
        for length_diff, segment, shift in _candidate_alignments(max_distance)
    ]
    probes = (
        names.select("product_name", normalize_name("product_name").alias("text"))
        .select("*", F.inline(F.array(*alignments)))
        .withColumn("listed_length", F.length(query_text) - F.col("extra_length"))
        .withColumn(
            "segment_text", _segment_text(query_text, F.col("shift"), num_segments)
        )
    )
    return (
        segment_index.join_to(probes, _SEGMENT_KEY)
        .withColumn("distance", F.levenshtein(query_text, catalog_text, max_distance))
        .filter(F.col("distance") >= 0)
        .groupBy("product_name")
        .agg(F.min(F.struct("distance", "catalog_name")).alias("best"))
        .select("product_name", "best.catalog_name", "best.distance")
    )


def match_unlisted_names(
    purchases: DataFrame, catalog: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return purchased product names missing from the catalog, with their purchase count and closest match, if any."""
    unlisted = materialize(
        purchases.filter(F.col("product_name").isNotNull())
        .groupBy("product_name")
        .agg(F.count("*").alias("purchase_count"))
        .join(catalog.select("product_name", "product_code"), "product_name", "left")
        .filter(F.col("product_code").isNull())
        .drop("product_code")
    )
    return unlisted.join(
        nearest_catalog_names(unlisted, catalog, max_distance), "product_name", "left"
    )
