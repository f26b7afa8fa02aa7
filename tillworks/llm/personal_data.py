"""Detect personal data (PII) by bootstrapping context patterns.

A single pass extracts each text's *mentions*: candidate identifiers and the lexical patterns around them.
Mentions with a known format are the seeds. Spark then scores the pattern-instance graph iteratively: a
pattern is trusted for a kind of PII if most of its distinct instances are of that kind, and its remaining
instances become evidence for the next iteration. Trusted patterns detect identifiers that match no known
format, such as a phone number without its country code. Instances are stored as hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.corpus import doc_id, stored, text_bytes
from tillworks.llm.mentions import MENTION_SCHEMA, find_mentions, hash_identifier
from tillworks.llm.tasks import map_rows
from tillworks.operators.columns import named_struct
from tillworks.operators.joins import GrowingLookup

# Pseudocount of non-PII instances added to every pattern when computing its confidence.
_CONFIDENCE_SMOOTHING = 2
# Weight of a learned instance relative to its pattern's confidence. Limits semantic drift across iterations.
_CONFIDENCE_DECAY = 0.9


@dataclass(frozen=True)
class Findings:
    """PII detection results.

    ``documents`` has ``doc_id`` and ``spans``. ``patterns`` has each trusted ``pattern`` with its ``kind``
    and ``confidence``.
    """

    documents: DataFrame
    patterns: DataFrame


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    turns: int = 3,
    min_confidence: float = 0.6,
    min_support: int = 5,
) -> Findings:
    """Find PII spans in the full text of each document, regardless of length.

    A span has ``start`` and ``end`` (code points, end exclusive), ``kind``, ``confidence`` and ``learned``
    (true if inferred from context, false if validated by format). Learned spans never overlap other spans.
    ``seeds`` (``kind``, ``value``) adds known entities and may introduce new kinds. A pattern needs
    ``min_support`` distinct instances of its kind. Ties between kinds go to the name that sorts last.

    Returns one row per input row, including duplicates and rows with a null id; duplicates add no evidence.
    Null or empty texts have no spans. Empty input returns empty results.
    """
    scanned = map_rows(
        docs.select(doc_id(), text_bytes()),
        _scan_mentions,
        f"doc_id bigint, mentions array<{MENTION_SCHEMA}>",
    )
    scanned = stored(
        scanned.withColumn("row", F.monotonically_increasing_id()), "mentions"
    )
    mentions = scanned.select("row", F.inline("mentions"))
    occurrences = mentions.withColumn("pattern", F.explode("patterns"))

    seed_instances = mentions.filter(F.col("kind").isNotNull()).select(
        "instance", "kind"
    )
    if seeds is not None:
        user_seeds = seeds.select("value", "kind").dropna()
        seed_instances = seed_instances.union(
            map_rows(user_seeds, _hash_seeds, "instance bigint, kind string")
        )
    trusted = _bootstrap_patterns(
        occurrences.select("pattern", "instance"),
        seed_instances,
        turns,
        min_confidence,
        min_support,
    )

    unvalidated = occurrences.filter(~F.col("validated")).select(
        "row", "start", "end", "pattern"
    )
    span = F.struct(
        "start", "end", "best.kind", "best.confidence", F.lit(True).alias("learned")
    )
    learned_spans = (
        trusted.join_to(unvalidated, ["pattern"])
        .groupBy("row", "start", "end")
        .agg(_highest_confidence_kind())
        .groupBy("row")
        .agg(F.collect_list(span).alias("learned"))
    )
    validated_spans = F.transform(
        F.filter("mentions", lambda mention: mention.validated),
        lambda m: named_struct(
            start=m.start,
            end=m.end,
            kind=m.kind,
            confidence=F.lit(1.0),
            learned=F.lit(False),
        ),
    )
    documents = scanned.select(
        "row", "doc_id", validated_spans.alias("validated")
    ).join(learned_spans, "row", "left")
    spans = F.sort_array(F.concat("validated", F.coalesce("learned", F.array())))
    return Findings(
        documents.select("doc_id", spans.alias("spans")),
        trusted.rows.drop("uses", "support"),
    )


def _scan_mentions(rows: Iterator[tuple]) -> Iterator[tuple]:
    return (
        (document_id, find_mentions(text.decode(errors="replace")))
        for document_id, text in rows
    )


def _hash_seeds(rows: Iterator[tuple]) -> Iterator[tuple]:
    return ((hash_identifier(value), kind) for value, kind in rows)


def _highest_confidence_kind() -> Column:
    return F.max(F.struct("confidence", "kind")).alias("best")


def _bootstrap_patterns(
    occurrences: DataFrame,
    seed_instances: DataFrame,
    turns: int,
    min_confidence: float,
    min_support: int,
) -> GrowingLookup:
    """Return the trusted patterns after at most ``turns`` iterations, stopping early if total support is unchanged."""
    if turns < 1:
        raise ValueError("patterns must be scored at least once")
    edges = stored(
        occurrences.groupBy("pattern", "instance").agg(F.count("*").alias("uses")),
        "contexts",
    )
    pattern_counts = edges.groupBy("pattern").agg(
        F.count("*").alias("instances"), F.sum("uses").alias("uses")
    )
    frequent_patterns = GrowingLookup.of(
        pattern_counts.filter(F.col("instances") >= min_support), matches="instances"
    )
    edges = stored(
        frequent_patterns.join_to(edges.drop("uses"), ["pattern"]), "pattern_graph"
    )
    seeds = stored(
        seed_instances.distinct().withColumn("confidence", F.lit(1.0)), "seeds"
    )

    evidence, previous_support = seeds, 0
    for _ in range(turns):
        best_kinds = (
            evidence.groupBy("instance")
            .agg(_highest_confidence_kind())
            .select("instance", "best.*")
        )
        labels = GrowingLookup.of(
            best_kinds.join(edges.groupBy("instance").count(), "instance"),
            matches="count",
        )
        confidence = F.sum("confidence") / (F.col("instances") + _CONFIDENCE_SMOOTHING)
        scored = (
            labels.join_to(edges, ["instance"])
            .groupBy("pattern", "kind", "instances", "uses")
            .agg(
                F.round(confidence, 9).alias("confidence"),
                F.count("*").alias("support"),
            )
            .filter(
                (F.col("confidence") >= min_confidence)
                & (F.col("support") >= min_support)
            )
        )
        trusted = GrowingLookup.of(
            scored.drop("instances"), matches="uses", support=F.sum("support")
        )
        if (support := trusted.measures["support"] or 0) == previous_support:
            break
        extracted = trusted.join_to(edges.select("pattern", "instance"), ["pattern"])
        evidence = seeds.union(
            extracted.select(
                "instance", "kind", _CONFIDENCE_DECAY * F.col("confidence")
            )
        )
        previous_support = support
    return trusted
