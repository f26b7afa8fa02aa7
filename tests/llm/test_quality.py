"""Test the line model against brute-force enumeration and check its accuracy on held-out documents."""

import random
import textwrap
from itertools import product
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal
from tests.helpers import create_df
from tests.llm.helpers import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    read_rows,
    sentence,
)
from tillworks.llm import queries
from tillworks.llm.corpus import Corpus
from tillworks.llm.line_chain import ChainBatch, LineModel, build_document_loss
from tillworks.llm.line_features import FEATURES, extract_line_features
from tillworks.llm.quality import (
    fit_line_model,
    filter_by_quality_score,
    label_lines,
    quality_score,
)

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


@pytest.fixture(scope="module")
def model(spark, medium_dir) -> LineModel:
    return queries.fit_quality_model(Corpus(spark, medium_dir))


def junk(draw: random.Random) -> str:
    """Generate a deliberately corrupted line by appending symbols to each word."""
    return " ".join(
        word + draw.choice("*$%&#") * 3 for word in sentence(draw, 30).split()
    )


def test_marginals_match_brute_force_enumeration():
    line_counts = np.array([3, 0, 1, 6])
    coupling = 0.7
    unary_scores = np.random.default_rng(0).normal(0, 2, line_counts.sum())
    expected = []
    for doc_scores in np.split(unary_scores, np.cumsum(line_counts)[:-1]):
        labellings = np.array(list(product((0, 1), repeat=len(doc_scores))))
        weights = np.exp(
            labellings @ doc_scores
            + coupling * (labellings[:, 1:] == labellings[:, :-1]).sum(axis=1)
        )
        expected.extend(weights @ labellings / weights.sum())
    assert ChainBatch(line_counts).marginals(unary_scores, coupling) == pytest.approx(
        expected
    )


def test_gradient_matches_finite_differences():
    rng = random.Random(1)
    texts = [
        "\n".join(rng.choice([junk, sentence])(rng) for _ in range(num_lines)).encode()
        for num_lines in (1, 4, 2, 7)
    ]
    loss = build_document_loss(extract_line_features(texts), np.array([1, 0, 0, 1]))
    params = np.random.default_rng(1).normal(0, 0.2, 3 * len(FEATURES) + 4)
    numerical_gradient = [
        (loss(params + step)[0] - loss(params - step)[0]) / 2e-6
        for step in 1e-6 * np.eye(len(params))
    ]
    assert loss(params)[1] == pytest.approx(numerical_gradient, abs=1e-6)


def test_extracts_line_features():
    lines = extract_line_features([b"", " Éa Éa Éa 1!!\r\n\n x".encode()])
    assert list(lines.per_text) == [0, 2] and list(lines.lengths) == [12, 1]
    assert lines.features[0] == pytest.approx(
        [np.log(12), 3 / 12, 1 / 12, 0, 1 / 12, 2 / 4, 1 / 4, 1]
    )


def test_held_out_predictions_meet_minimum_recall(spark, medium_dir):
    labels = dict(read_rows(medium_dir, "labels", "doc_id", "quality"))
    rows = queries.document_quality(spark, medium_dir).collect()
    assert sorted((row.doc_id,) for row in rows) == sorted(
        read_rows(medium_dir, "documents", "doc_id")
    )
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    for label, min_recall in ((1, 0.98), (0, 0.85)):
        predicted = [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predicted and predicted.count(label) / len(predicted) >= min_recall


def test_held_out_labels_do_not_leak_into_training(spark, medium_dir, model, tmp_path):
    corpus = Corpus(spark, medium_dir)
    flipped_label = F.when(queries.held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    corpus.labels.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    corpus.documents.select("doc_id", "text").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert list(
        queries.fit_quality_model(Corpus(spark, str(tmp_path))).weights
    ) == list(model.weights)


def test_lines_are_labelled_individually_and_weighted_by_length(spark, model):
    rng = random.Random(2)
    text = "\n".join(
        [sentence(rng, 40) for _ in range(3000)] + [junk(rng) for _ in range(3000)]
    )
    docs = create_documents_df(spark, [(1, text)])
    lines = label_lines(docs, model).toPandas()
    assert (lines.good == (lines.line_no <= 3000)).mean() > 0.98
    weighted_score = (lines.p_good * lines.length).sum() / lines.length.sum()
    assert docs.select(quality_score(spark, model)).first()[0] == pytest.approx(
        weighted_score
    )


def test_clean_prose_scores_high_when_lowercased_or_hard_wrapped(model):
    rng = random.Random(3)
    text = " ".join(sentence(rng) for _ in range(30))
    variants = [text, text.lower().replace(". ", "\n"), textwrap.fill(text, 60)]
    assert (
        model.quality(extract_line_features([variant.encode() for variant in variants]))
        > 0.9
    ).all()


def test_scores_edge_cases_and_drops_blank_documents(spark, model):
    docs = create_documents_df(spark, EDGE_CASE_DOCUMENTS)
    scores = docs.select("text", quality_score(spark, model)).collect()
    assert len(scores) == len(EDGE_CASE_DOCUMENTS) and len(set(scores)) == len(
        {text for _, text in EDGE_CASE_DOCUMENTS}
    )
    assert all(
        0 < score <= 1 if (text or "").strip() else score == 0 for text, score in scores
    )
    filtered_df = filter_by_quality_score(docs, model, 0.3)
    assert filtered_df.columns == docs.columns
    assert_rows_equal(
        filtered_df.select("doc_id", "text"),
        [row for row in EDGE_CASE_DOCUMENTS if dict(scores)[row[1]] >= 0.3],
    )
    assert filter_by_quality_score(create_documents_df(spark, []), model, 0.3).isEmpty()


@pytest.mark.parametrize(
    "labels", [[], [(4, 0), (4, 1), (5, None), (None, 1), (1, 1), (99, 0)]]
)
def test_score_defaults_to_half_without_usable_labels(spark, labels):
    model = fit_line_model(
        create_documents_df(spark, EDGE_CASE_DOCUMENTS),
        create_df(spark, labels, LABELS_SCHEMA),
    )
    assert model.quality(extract_line_features([b"Any\ntext."])) == pytest.approx([0.5])


@pytest.mark.parametrize(
    ("bound", "at", "size"),
    [("max_documents", 7, 7), ("max_lines", 9, 4), ("max_chain", 1, 0)],
)
def test_training_sample_respects_size_limits(spark, monkeypatch, bound, at, size):
    monkeypatch.setattr(LineModel, "fit", lambda lines, labels: len(labels))
    docs = create_documents_df(
        spark, [(doc_id, "Two\nlines.") for doc_id in range(50)] * 2
    )
    assert (
        fit_line_model(
            docs,
            create_df(spark, [(doc_id, 1) for doc_id in range(50)], LABELS_SCHEMA),
            **{bound: at},
        )
        == size
    )
