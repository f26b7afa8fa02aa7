"""Exact deduplication using salted aggregation to handle data skew.

Identical texts are grouped in three stages. Each compares the full content; the digest is only used for routing.

1. Locally, within each input batch.
2. By digest and salt, so that a text with a billion copies is spread across all tasks.
3. Globally, across the salted groups' representatives, at most one per text and salt.

A first pass that omits the content finds the digests shared by multiple local groups. All other groups are
final after the first stage, and their texts are not passed downstream.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.llm.corpus import (
    doc_id,
    filter_by_decisions,
    row_key,
    stored,
    text_bytes,
)
from tillworks.llm.tasks import map_rows, get_shuffle_partitions
from tillworks.operators.joins import GrowingLookup

_LOCAL_GROUPS_SCHEMA = "digest bigint, text_sha256 string, content binary, members array<struct<doc_id: bigint, row_key: bigint>>"


def find_exact_duplicate_groups(
    docs_df: DataFrame, num_salts: int | None = None, digest_bytes: int = 8
) -> DataFrame:
    """Group documents whose texts are identical after lowercasing A-Z, marking the largest id in each group as kept.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` of the
    lowercased text, and ``row_key``. Null and empty texts form one group; texts of any length are compared
    in full. Null ids sort lowest. Rows with the same id and text all count towards ``group_size`` and share
    the same ``kept`` value; ties between case variants are broken by the larger ``row_key``. Empty input
    returns no rows.

    ``num_salts`` defaults to the session's shuffle partition count. Neither it nor ``digest_bytes`` (1 to 8)
    affects the result.
    """
    texts_df = docs_df.select(doc_id(), row_key(), text_bytes())

    def build_local_groups(with_content: bool) -> DataFrame:
        return map_rows(
            texts_df,
            partial(_combine_locally, digest_bytes, with_content),
            _LOCAL_GROUPS_SCHEMA,
        )

    digests_df = stored(build_local_groups(with_content=False), "local_groups")
    shared_digests = GrowingLookup.of(
        digests_df.groupBy("digest").count().filter(F.col("count") > 1), matches="count"
    )
    unique_groups_df = shared_digests.join_to(digests_df, ["digest"], "anti").select(
        "text_sha256",
        "members",
        F.array_max("members").alias("winner"),
        F.size("members").alias("group_size"),
    )
    candidates_df = shared_digests.join_to(
        build_local_groups(with_content=True), ["digest"], "semi"
    )
    merged_df = _combine_globally(
        _merge_salted(
            candidates_df, num_salts or get_shuffle_partitions(docs_df.sparkSession)
        )
    )
    return (
        merged_df.unionByName(unique_groups_df)
        .withColumn("member", F.explode("members"))
        .select(
            "member.doc_id",
            F.col("winner.doc_id").alias("keep_id"),
            "group_size",
            (F.col("member") == F.col("winner")).alias("kept"),
            "text_sha256",
            "member.row_key",
        )
    )


def drop_exact_duplicates(docs_df: DataFrame) -> DataFrame:
    """Keep one row, with all its columns, from each group found by `find_exact_duplicate_groups`."""
    return filter_by_decisions(docs_df, find_exact_duplicate_groups(docs_df))


def _combine_locally(
    digest_bytes: int, with_content: bool, rows: Iterator[tuple]
) -> Iterator[tuple]:
    groups = defaultdict(list)
    for document_id, key, text in rows:
        groups[text.lower()].append((document_id, key))
    for content, members in groups.items():
        checksum = sha256(content).digest()
        digest = int.from_bytes(checksum[:digest_bytes], "big", signed=True)
        yield digest, checksum.hex(), content if with_content else None, members


def _merge_salted(local_groups_df: DataFrame, num_salts: int) -> DataFrame:
    """Assign one ``salt_group`` to local groups with the same content and salt; only its first row keeps the content."""
    salt_window = Window.partitionBy("digest", "salt", "content")
    merged_df = (
        local_groups_df.withColumn(
            "salt", F.pmod(F.xxhash64("members"), F.lit(num_salts))
        )
        .repartition("digest", "salt")
        .withColumn("serial", F.monotonically_increasing_id())
        .withColumns(
            {
                "salt_group": F.min("serial").over(salt_window),
                "salt_winner": F.max(F.array_max("members")).over(salt_window),
                "salt_size": F.sum(F.size("members")).over(salt_window),
            }
        )
        .withColumn(
            "content", F.when(F.col("serial") == F.col("salt_group"), F.col("content"))
        )
    )
    return stored(merged_df.drop("salt", "serial"), "salt_groups")


def _combine_globally(salted_df: DataFrame) -> DataFrame:
    window = Window.partitionBy("digest", "content")
    global_groups_df = salted_df.filter(F.col("content").isNotNull()).select(
        "salt_group",
        F.max("salt_winner").over(window).alias("winner"),
        F.sum("salt_size").over(window).alias("group_size"),
    )
    return (
        salted_df.select("salt_group", "text_sha256", "members")
        .join(global_groups_df, "salt_group")
        .drop("salt_group")
    )
