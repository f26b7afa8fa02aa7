"""Deterministic stratified sampling that depends only on the data and seed, not on row order or partitioning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.operators.joins import Lookup, join_null_safe
from tillworks.operators.ranking import top_per_group

_FRACTION_BITS = 53


def stratified_sample(
    rows: DataFrame, stratum_col: str, size: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` rows per stratum without replacement, adding an inverse-probability ``weight``.

    Each row gets an exponentially distributed sort key from its content hash, and the smallest keys are
    selected. Duplicates need independent keys, so they are grouped and only their first ``size`` order
    statistics are generated: with ``n`` copies left, the gap to the next key is exponential with rate ``n``.
    Only the stratum and a 128-bit hash are shuffled; a second scan fetches the sampled rows.
    """
    # xxhash64 skips nulls, so include each column's null flag in the hash.
    hash_inputs = [*rows.columns, *(F.col(name).isNull() for name in rows.columns)]
    hash_cols = ["high", "low"]
    hashed = rows.select(
        F.col(stratum_col).alias("stratum"),
        *(
            F.xxhash64(F.lit(seed), F.lit(hash_col), *hash_inputs).alias(hash_col)
            for hash_col in hash_cols
        ),
        F.struct("*").alias("row"),
    )
    copies = F.col("copies")

    def draw_exponential_gap(index: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64("high", index), 64 - _FRACTION_BITS)
        return -F.log((bits + 1) / 2**_FRACTION_BITS) / (copies - index)

    zero = F.lit(0).cast("bigint")
    copy_index = F.col("copy")
    sort_key = F.aggregate(
        F.sequence(zero, copy_index),
        F.lit(0.0),
        lambda acc, i: acc + draw_exponential_gap(i),
    )
    candidates = (
        hashed.groupBy("stratum", *hash_cols)
        .agg(F.count("*").alias("copies"))
        .withColumn(
            "copy", F.explode(F.sequence(zero, F.least(copies, F.lit(size)) - 1))
        )
        .withColumn("due", sort_key)
    )
    sampled = (
        top_per_group(candidates, ["stratum"], ["due", *hash_cols, "copy"], size)
        .groupBy("stratum", *hash_cols)
        .count()
    )
    weights = hashed.groupBy("stratum").agg(
        F.greatest(F.count("*") / size, F.lit(1.0)).alias("weight")
    )
    sample_lookup = Lookup.of(
        join_null_safe(sampled, weights, ["stratum"]).drop("stratum")
    )
    sampled_rows = (
        sample_lookup.join_to(hashed, hash_cols)
        .select("row", "count", "weight")
        .distinct()
    )
    return sampled_rows.select(
        F.inline(F.array_repeat("row", F.col("count").cast("int"))), "weight"
    )
