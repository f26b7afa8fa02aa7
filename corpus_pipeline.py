"""Convert raw documents to token IDs for training: filter, deduplicate, mix and encode.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All stages except
the last return input rows unmodified. To run the pipeline: ``spark-submit corpus_pipeline.py CORPUS OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm.byte_pairs import encode_documents
from tillworks.llm.corpus import Corpus, stored
from tillworks.llm.exact_duplicates import drop_exact_duplicates
from tillworks.llm.near_duplicates import drop_near_duplicates
from tillworks.llm.quality import filter_by_quality_score
from tillworks.llm.queries import (
    QUALITY_THRESHOLD,
    RANK_FILE,
    fit_quality_model,
    plan_training_mix,
)
from tillworks.llm.word_cache import resolve_vocabulary_path
from tillworks.session import build_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a line-level model fitted on the corpus's labelled documents."""
    return filter_by_quality_score(
        docs, fit_quality_model(Corpus(spark, sf_dir)), QUALITY_THRESHOLD
    )


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by text, keeping the largest ID in each group."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ID in each near-duplicate group (at least 80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, returning one row for each time a document is sampled."""
    return plan_training_mix(docs).documents()


def encode_byte_pairs(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as packed token ``ids``, with SHA-256 digests of the IDs and the decoded bytes."""
    return encode_documents(
        docs, resolve_vocabulary_path(RANK_FILE), round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("mix_sources", mix_sources),
    ("byte_pair_encoding", encode_byte_pairs),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each stage's output as Parquet."""
    docs = Corpus(spark, sf_dir).documents
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a corpus into token ids for training."
    )
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
