"""Mix sources to target weights using deterministic hash-based sampling.

Every document has a stable hash. Each source is sampled in up to ``max_repeats`` passes. A pass has a word
budget and selects the documents whose hash is below its threshold. Thresholds are computed from word count
histograms by source and hash bucket, so documents are never sorted, and a smaller budget always selects a
subset of a larger one.

A very long document at a threshold can leave a source far from its target. If a tolerance is set, that
document is excluded and a second threshold tops up the sample with the next short documents in hash order.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.llm.corpus import doc_id, stored
from tillworks.operators.columns import named_struct
from tillworks.operators.joins import Lookup
from tillworks.operators.ranking import with_totals_before
from tillworks.workspace import materialize, materialize_and_measure

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
HASH_BITS = 60
_BITS_PER_LEVEL = 12
_TOP_UP_SCHEMA = "struct<after: bigint, before: bigint, longest: bigint>"

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class Mix:
    """A sampling plan: per-document word counts (``sizes``) and per-source ``thresholds`` with optional top-ups."""

    docs: DataFrame
    sizes: DataFrame
    thresholds: Lookup
    seed: int

    def report(self) -> DataFrame:
        """Return sampling statistics for each input row.

        Columns: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (words sampled), ``copies``, ``source``.
        """
        return self._with_copies(self.sizes, F.col("size")).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (F.col("size") * F.col("copies")).alias("taken"),
            "copies",
            "origin.source",
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus with all input columns, emitting each row once per time it is sampled."""
        df = self.docs.select(
            _null_safe_source_key(),
            _sampling_hash(self.seed),
            F.struct("*").alias("row"),
        )
        return self._with_copies(df, _count_words("row.text")).select(
            F.inline(F.array_repeat("row", F.col("copies")))
        )

    def _with_copies(self, df: DataFrame, size: Column) -> DataFrame:
        """Add the ``copies`` column. ``size`` is evaluated only for rows whose hash is in a top-up range."""
        doc_hash, top_up = F.col("hash"), F.col("top_up")
        in_top_up = (
            (doc_hash > top_up.after)
            & (doc_hash < top_up.before)
            & (size <= top_up.longest)
        )
        copies = F.size(
            F.filter("thresholds", lambda limit: doc_hash < limit)
        ) + F.when(in_top_up, 1).otherwise(0)
        return self.thresholds.join_to(df, ["origin"]).withColumn("copies", copies)


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_repeats: int = 1,
    seed: int = 0,
    tolerance: float | None = None,
) -> Mix:
    """Plan a mix of ``total_share`` times the word count of ``docs``, allocated to each ``source`` by weight.

    ``weights`` is either a mapping from source to weight (default 0) or a sequence assigned cyclically to
    the sources in code point order, nulls last. Each target is capped at ``max_repeats`` times the source's
    size, and the excess is redistributed by weight. Documents are never split, so a source deviates from its
    target by at most half the document at its threshold, however long that is. An error above ``tolerance``
    times the target is reduced as far as possible using shorter documents, which a larger mix may not contain.

    Null is treated as its own source. Null or empty text counts as zero words. Sampling depends only on id,
    text and ``seed``: reruns are deterministic, null ids are safe, and rows with the same id and text are
    sampled together, like one long document. Empty input produces an empty mix.
    """
    sizes = stored(
        docs.select(
            doc_id(),
            _null_safe_source_key(),
            _sampling_hash(seed),
            _count_words("text").alias("size"),
        ),
        "sizes",
    )
    sources = materialize(
        sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    )
    targets = _with_target(_with_weight(sources, weights), total_share, max_repeats)
    passes = targets.withColumn(
        "earlier", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1)))
    )
    budgets = passes.withColumn(
        "budget", F.col("target") - F.col("earlier") * F.col("source_size")
    )
    cutoffs = compute_hash_thresholds(sizes, budgets).withColumn(
        "top_up", F.lit(None).cast(_TOP_UP_SCHEMA)
    )
    if tolerance is not None:
        cutoffs = _add_top_ups(sizes, cutoffs, tolerance)
    # At most one pass per source is partial, so there is at most one top-up.
    thresholds = cutoffs.groupBy("origin", "source_size", "target").agg(
        F.collect_list("threshold").alias("thresholds"), F.max("top_up").alias("top_up")
    )
    return Mix(docs, sizes, Lookup.of(thresholds), seed)


def compute_hash_thresholds(sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """For each ``origin`` and ``budget``, add the hash ``threshold`` whose sampled word count is closest to the budget.

    ``sizes`` needs ``origin``, ``hash`` and ``size``; ``budgets`` also needs ``source_size``. Each level sums
    word counts by the next bits of the hash, refining only the buckets where a budget is exhausted, until such
    a bucket holds a single hash. That hash is returned as ``boundary``, and the budget remaining before it as
    ``left``; both are null if all or no documents are selected. ``miss`` is the absolute difference between
    the budget and the sampled word count.
    """
    budget = F.col("budget")
    remaining = F.col("left")
    words = F.col("words")
    trivial = F.when(budget <= 0, 0).when(
        budget >= F.col("source_size"), 1 << HASH_BITS
    )
    trivial_error = F.greatest(budget - F.col("source_size"), -budget)
    resolved = [
        budgets.withColumns({"threshold": trivial, "miss": trivial_error}).filter(
            trivial.isNotNull()
        )
    ]
    pending = budgets.filter(trivial.isNull()).withColumns(
        {"parent": F.lit(0).cast("bigint"), "left": budget}
    )
    preceding = (
        Window.partitionBy("origin", "parent")
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    for shift in range(HASH_BITS - _BITS_PER_LEVEL, -1, -_BITS_PER_LEVEL):
        boundaries = Lookup.of(pending)
        non_empty = sizes.filter(F.col("size") > 0).withColumn(
            "parent", F.shiftright("hash", shift + _BITS_PER_LEVEL)
        )
        histogram = (
            boundaries.join_to(non_empty, ["origin", "parent"], "semi")
            .groupBy("origin", "parent", F.shiftright("hash", shift).alias("bucket"))
            .agg(
                F.sum("size").alias("words"),
                F.min("hash").alias("lowest"),
                F.max("hash").alias("highest"),
            )
            .withColumn("before", F.coalesce(F.sum(words).over(preceding), F.lit(0)))
        )
        cutoff = F.when(
            F.col("lowest") == F.col("highest"),
            F.col("lowest") + (2 * remaining >= words).cast("bigint"),
        )
        boundary_buckets, metrics = materialize_and_measure(
            boundaries.join_to(histogram, ["origin", "parent"])
            .withColumn("left", remaining - F.col("before"))
            .filter((remaining >= 0) & (remaining < words))
            .withColumns(
                {
                    "threshold": cutoff,
                    "miss": F.least(remaining, words - remaining),
                    "boundary": F.col("lowest"),
                }
            )
            .select(
                *budgets.columns,
                "threshold",
                "miss",
                "boundary",
                "left",
                F.col("bucket").alias("parent")
            ),
            unsettled=F.count_if(F.col("threshold").isNull()),
        )
        resolved.append(
            boundary_buckets.filter(F.col("threshold").isNotNull()).drop("parent")
        )
        if not metrics["unsettled"]:
            break
        pending = boundary_buckets.filter(F.col("threshold").isNull()).drop(
            "threshold", "miss", "boundary"
        )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), resolved)


def _add_top_ups(sizes: DataFrame, cutoffs: DataFrame, tolerance: float) -> DataFrame:
    """Add a ``top_up`` to cutoffs whose error exceeds the tolerance, iterating while the error decreases.

    Each attempt uses only documents no longer than the current error, halving it if there are enough of them.
    """
    error, boundary = F.col("miss"), F.col("boundary")
    needs_top_up = (
        F.col("improving") & (error >= 1) & (error > tolerance * F.col("target"))
    )
    is_improved = needs_top_up & (F.col("tried.miss") < error)
    cutoffs = cutoffs.withColumn("improving", boundary.isNotNull())
    while True:
        cutoffs, metrics = materialize_and_measure(
            cutoffs, too_far=F.count_if(needs_top_up)
        )
        if not metrics["too_far"]:
            return cutoffs
        gaps = Lookup.of(
            cutoffs.filter(needs_top_up).select(
                "origin", "boundary", "left", F.floor(error).alias("longest")
            )
        )
        is_candidate = (F.col("hash") > boundary) & (F.col("size") <= F.col("longest"))
        candidates = gaps.join_to(sizes, ["origin"], where=is_candidate)
        budgets = candidates.groupBy("origin", "longest", F.col("left").alias("budget"))
        budgets = materialize(budgets.agg(F.sum("size").alias("source_size")))
        attempts = compute_hash_thresholds(
            candidates.select(*sizes.columns), budgets
        ).select("origin", F.struct("*").alias("tried"))
        top_up = named_struct(
            after=boundary,
            before=F.col("tried.threshold"),
            longest=F.col("tried.longest"),
        )
        updates = {"threshold": boundary, "top_up": top_up, "miss": F.col("tried.miss")}
        cutoffs = (
            cutoffs.join(attempts, "origin", "left")
            .withColumn("improving", is_improved)
            .withColumns(
                {
                    name: F.when(is_improved, value).otherwise(F.col(name))
                    for name, value in updates.items()
                }
            )
            .drop("tried")
        )


def _count_words(text_col: str) -> Column:
    return F.coalesce(F.regexp_count(text_col, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("origin")


def _sampling_hash(seed: int) -> Column:
    doc_hash = F.xxhash64(F.lit(seed), F.col("doc_id").cast("bigint"), "text")
    return F.shiftrightunsigned(doc_hash, 64 - HASH_BITS).alias("hash")


def _with_weight(sources: DataFrame, weights: Weights) -> DataFrame:
    source = F.col("origin.source")
    if isinstance(weights, Mapping):
        weight_exprs = [
            F.when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*weight_exprs, F.lit(0.0)))
    indexed = with_totals_before(sources, [], [source.asc_nulls_last()], place=F.lit(1))
    weight_array = F.lit([float(weight) for weight in weights])
    return indexed.withColumn(
        "weight", weight_array[F.col("place") % len(weights)]
    ).drop("place")


def _with_target(sources: DataFrame, total_share: float, max_repeats: int) -> DataFrame:
    """Allocate targets by water-filling: each source gets ``min(capacity, level * weight)`` for a common level.

    Sources saturate in order of capacity per unit weight. Assuming that exactly the sources before a given one
    are saturated yields a lower bound on the level. The bound is tight for one source, so the maximum is used.
    """
    weight = F.col("weight")
    capacity = F.col("source_size") * max_repeats
    sources, totals = materialize_and_measure(
        sources, words=F.sum("source_size"), weight=F.sum(weight)
    )
    cumulative = with_totals_before(
        sources.filter(weight > 0),
        [],
        [capacity / weight, "origin"],
        full_words=capacity,
        full_weight=weight,
    )
    remaining = total_share * (totals["words"] or 0) - F.col("full_words")
    level = cumulative.agg(
        F.max(F.try_divide(remaining, (totals["weight"] or 0) - F.col("full_weight")))
    ).first()[0]
    target = F.least(capacity.cast("double"), (level or 0.0) * weight)
    return sources.select("origin", "source_size", target.alias("target"))
