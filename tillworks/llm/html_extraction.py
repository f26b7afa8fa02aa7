"""Extract the main text of web pages using wrapper induction.

Pages are parsed before the shuffle, so only their compressed block trees are shuffled. Each host's pages
are hash-partitioned into cohorts of bounded size to avoid skew from very large hosts. A wrapper is induced
from all pages in a cohort and then applied to each of them.
"""

import pickle
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.corpus import text_bytes
from tillworks.llm.page_tree import parse_page
from tillworks.llm.tasks import (
    Batches,
    ddl_to_arrow_schema,
    to_record_batch,
    map_batches,
    map_rows,
    tuples_of,
)
from tillworks.llm.urls import extract_host
from tillworks.llm.wrappers import extract_article_texts
from tillworks.operators.joins import GrowingLookup

_MAX_PAGE_GROUP_BYTES = 16 * 1024 * 1024
_TEXTS_SCHEMA = "page_id bigint, url string, text string, copies int"


def extract_main_text(pages: DataFrame, cohort_pages: int = 64) -> DataFrame:
    """Return ``page_id``, ``url``, ``text`` and ``n_chars`` for every input row, including duplicates and null ids.

    The text contains the article's blocks in page order, one per line, with character references decoded and
    whitespace collapsed. HTML is parsed in full, even if very long or malformed; null or empty HTML yields
    empty text. A page with no host, or the only page on its host, is extracted from its markup alone.
    Duplicates of a page do not cause its article to be treated as boilerplate. Empty input returns no rows.

    ``cohort_pages`` is the target number of pages used to induce each wrapper for a large host.
    """
    url = F.col("url").cast("string")
    with_host = pages.select(
        F.col("page_id").cast("bigint"),
        url,
        extract_host(url).alias("host"),
        text_bytes("html"),
    )
    large_hosts = GrowingLookup.of(
        with_host.groupBy("host").count().filter(F.col("count") > cohort_pages),
        matches="count",
    )
    trees = map_rows(
        with_host,
        _parse_pages,
        "page_id bigint, url string, host string, copies int, tree binary",
    )
    num_cohorts = F.coalesce(F.ceil(F.col("count") / cohort_pages), F.lit(1))
    partitioned = (
        large_hosts.join_to(trees, ["host"], "left")
        .withColumn("lot", F.xxhash64("page_id", "url", "tree"))
        .withColumn(
            "cohort",
            F.when(F.col("host") == "", F.col("lot")).otherwise(
                F.pmod("lot", num_cohorts)
            ),
        )
        .repartition("host", "cohort")
        .sortWithinPartitions("host", "cohort", "lot")
        .select("host", "cohort", "page_id", "url", "copies", "tree")
    )
    texts = map_batches(
        partitioned,
        partial(_extract_text_batches, ddl_to_arrow_schema(_TEXTS_SCHEMA)),
        _TEXTS_SCHEMA,
    )
    exploded = texts.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return exploded.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def _parse_pages(rows: Iterator[tuple]) -> Iterator[tuple]:
    compressor = zstandard.ZstdCompressor(level=1)
    for (*metadata, html), copies in Counter(rows).items():
        yield *metadata, copies, compressor.compress(
            pickle.dumps(parse_page(html.decode(errors="replace")))
        )


def _iter_page_groups(batches: Batches) -> Iterator[list[tuple]]:
    """Yield each cohort's pages with their deserialized trees, splitting cohorts that exceed the memory limit."""
    decompressor = zstandard.ZstdDecompressor()
    for _, rows in groupby(
        chain.from_iterable(map(tuples_of, batches)), key=lambda row: row[:2]
    ):
        group, group_bytes = [], 0
        for _, _, *metadata, compressed in rows:
            if group_bytes > _MAX_PAGE_GROUP_BYTES:
                yield group
                group, group_bytes = [], 0
            pickled_tree = decompressor.decompress(compressed)
            group.append((*metadata, pickle.loads(pickled_tree)))
            group_bytes += len(pickled_tree)
        yield group


def _extract_text_batches(schema: pa.Schema, batches: Batches) -> Batches:
    for group in _iter_page_groups(batches):
        page_ids, urls, copies, trees = zip(*group)
        yield to_record_batch(
            zip(page_ids, urls, extract_article_texts(trees), copies), schema
        )
