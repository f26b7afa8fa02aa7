"""End-to-end corpus pipeline tests: each stage operates on the output of the previous stage."""

import random
import shutil
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.helpers import (
    EDGE_CASE_DOCUMENTS,
    lower_ascii,
    sentence,
    with_conflicting_columns,
    split_words,
)
from tillworks.llm.corpus import Corpus, stored


def write_corpus(output_dir, labelled_dir, rows, with_labelled_documents=True):
    labelled = pq.read_table(f"{labelled_dir}/documents.parquet")
    added = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows], labelled.schema
    )
    pq.write_table(
        pa.concat_tables([labelled] * with_labelled_documents + [added]),
        output_dir / "documents.parquet",
    )
    shutil.copyfile(f"{labelled_dir}/labels.parquet", output_dir / "labels.parquet")


def test_injected_documents_are_dropped_at_expected_stage(spark, medium_dir, tmp_path):
    rng = random.Random(1)
    first, second, clean = (
        "\n".join(sentence(rng, 25) for _ in range(8)) for _ in range(3)
    )
    # The first text is corrupted on purpose.
    injected_texts = [
        clean.upper().replace(" ", "!! "),
        first.lower(),
        first,
        second,
        f"{second} One more.",
        clean,
    ]
    edge_cases = [
        (doc_id and doc_id + 10**7, text) for doc_id, text in EDGE_CASE_DOCUMENTS[:-1]
    ]
    write_corpus(
        tmp_path, medium_dir, [*enumerate(injected_texts, start=10**6), *edge_cases]
    )

    docs = with_conflicting_columns(Corpus(spark, str(tmp_path)).documents)
    results = [docs.collect()]
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, str(tmp_path)), name)
        results.append(docs.collect())
    raw, filtered, exact_deduped, near_deduped, mixed, encoded = results

    retained_ids = [
        {row.doc_id - 10**6 for row in rows if row.text in injected_texts}
        for rows in (filtered, exact_deduped, near_deduped)
    ]
    assert retained_ids == [{1, 2, 3, 4, 5}, {2, 3, 4, 5}, {2, 3, 5}]
    assert Counter(raw) > Counter(filtered) > Counter(exact_deduped) > Counter(
        near_deduped
    ) and set(mixed) <= set(near_deduped)
    assert sorted(lower_ascii(row.text) for row in exact_deduped) == sorted(
        {lower_ascii(row.text) for row in filtered}
    )
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in rows)
        for rows in (near_deduped, mixed)
    )
    assert (
        1.45 < words_after / words_before < 1.55 and max(Counter(mixed).values()) == 2
    )
    digests = Counter(
        (row.doc_id, sha256(row.text.encode()).hexdigest()) for row in mixed
    )
    assert Counter((row.doc_id, row.decoded_sha256) for row in encoded) == digests


def test_empty_corpus_produces_empty_output(spark, small_dir, tmp_path):
    write_corpus(tmp_path, small_dir, [], with_labelled_documents=False)
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
