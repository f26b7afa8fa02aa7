"""Score document quality with a conditional random field (CRF) over lines.

The model is fitted on a bounded sample of labelled documents. Scoring is a single pass with no
shuffle, and uses only the text of each document.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.llm.corpus import doc_id, row_key, text_bytes
from tillworks.llm.line_chain import LineModel
from tillworks.llm.line_features import FEATURES, LineBatch, extract_line_features
from tillworks.llm.tasks import (
    byte_lengths,
    map_rows,
    prepare_workers,
    release_memory,
    slice_by_bytes,
)

# Feature extraction uses tens of bytes of memory per byte of text.
_SLICE_BYTES = 2 * 1024 * 1024


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 5000,
    max_lines: int = 150_000,
    max_doc_lines: int = 2000,
) -> LineModel:
    """Fit the CRF on the documents listed in ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Samples the first ``max_documents`` ordered by id hash, excludes those with more than ``max_doc_lines``
    lines, and caps the total at ``max_lines`` lines. Only features are collected to the driver. Null or
    conflicting labels, labels without an id and blank texts are ignored. If no training data remains,
    the model scores every line 0.5.
    """
    valid_labels = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
        .groupBy(doc_id())
        .agg(F.avg("quality").alias("label"))
        .filter(F.col("label").isin(0, 1))
    )
    sampled_labels = (
        valid_labels.withColumn("lot", F.xxhash64("doc_id"))
        .orderBy("lot")
        .limit(max_documents)
    )
    examples = docs.select(doc_id(), row_key(), text_bytes()).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    featurized = map_rows(
        examples.select("lot", "row_key", "label", "text"),
        _featurize_examples,
        "lot bigint, row_key bigint, label double, n_lines bigint, features binary, lengths binary",
        _SLICE_BYTES,
    )
    sort_keys = ["lot", "row_key"]
    sample = (
        featurized.filter(F.col("n_lines").between(1, max_doc_lines))
        .orderBy(*sort_keys)
        .limit(max_documents)
        .withColumn(
            "so_far",
            F.sum("n_lines").over(
                Window.orderBy(*sort_keys).rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .filter(F.col("so_far") <= max_lines)
        .collect()
    )
    lines = LineBatch(
        np.frombuffer(b"".join(row.features for row in sample), np.float32).reshape(
            -1, len(FEATURES)
        ),
        np.frombuffer(b"".join(row.lengths for row in sample), np.int64),
        np.array([row.n_lines for row in sample], np.int64),
    )
    return LineModel.fit(lines, np.array([row.label for row in sample]))


def quality_score(
    spark: SparkSession, model: LineModel, column: str = "text"
) -> Column:
    """Return a score from 0 to 1: the length-weighted mean of each line's marginal probability of being good.

    Every line is scored, regardless of text length. Null, empty or blank texts score 0, and identical
    texts get the same score.
    """
    prepare_workers(spark)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batches = slice_by_bytes(byte_lengths(texts), _SLICE_BYTES)
        scores = [
            model.quality(extract_line_features(texts[batch].to_pylist()))
            for batch in batches
        ]
        release_memory()
        return pa.array(np.concatenate([np.zeros(0), *scores]))

    return score(text_bytes(column))


def filter_by_quality_score(
    docs: DataFrame, model: LineModel, threshold: float
) -> DataFrame:
    """Keep rows whose `quality_score` is at least ``threshold``, preserving all columns and duplicates."""
    return docs.filter(quality_score(docs.sparkSession, model) >= threshold)


def label_lines(docs: DataFrame, model: LineModel) -> DataFrame:
    """Return one row per non-blank line: ``doc_id``, ``line_no``, ``length``, ``p_good`` and ``good``.

    ``line_no`` is 1-based and counts only non-blank lines.
    """
    schema = "doc_id bigint, line_no bigint, length bigint, p_good double"
    lines = map_rows(
        docs.select(doc_id(), text_bytes()),
        partial(_label_lines, model),
        schema,
        _SLICE_BYTES,
    )
    return lines.withColumn("good", F.col("p_good") >= 0.5)


def _featurize_examples(rows: Iterator[tuple]) -> Iterator[tuple]:
    id_hashes, keys, labels, texts = zip(*rows)
    lines = extract_line_features(texts)
    offsets = np.cumsum(lines.per_text)[:-1]
    by_text = zip(np.split(lines.features, offsets), np.split(lines.lengths, offsets))
    for id_hash, key, label, (features, lengths) in zip(
        id_hashes, keys, labels, by_text
    ):
        yield id_hash, key, label, len(lengths), features.tobytes(), lengths.tobytes()


def _label_lines(model: LineModel, rows: Iterator[tuple]) -> Iterator[tuple]:
    document_ids, texts = zip(*rows)
    lines = extract_line_features(texts)
    line_keys = (
        (document_id, i + 1)
        for document_id, count in zip(document_ids, lines.per_text)
        for i in range(count)
    )
    for line_key, length, p_good in zip(
        line_keys, lines.lengths.tolist(), model.good_probabilities(lines).tolist()
    ):
        yield *line_key, length, p_good
