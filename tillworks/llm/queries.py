"""Predefined queries that run each operator on a corpus directory with its production settings."""

from collections.abc import Callable
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm.byte_pairs import encode_documents
from tillworks.llm.corpus import Corpus
from tillworks.llm.exact_duplicates import find_exact_duplicate_groups
from tillworks.llm.html_extraction import extract_main_text
from tillworks.llm.line_chain import LineModel
from tillworks.llm.max_score import quantize_embeddings, find_top_k_inner_products
from tillworks.llm.mentions import PII_DETECTORS
from tillworks.llm.mixing import Mix, plan_mix
from tillworks.llm.near_duplicates import find_near_duplicate_groups
from tillworks.llm.personal_data import find_personal_data
from tillworks.llm.quality import fit_line_model, quality_score
from tillworks.llm.token_store import TokenStore
from tillworks.llm.tokenizing import TextEncoder
from tillworks.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from tillworks.llm.word_cache import read_vocabulary, resolve_vocabulary_path
from tillworks.plans.index import Query
from tillworks.workspace import scratch_folder

QUALITY_THRESHOLD = 0.3
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def held_out() -> Column:
    """Check whether a document is in the 20% holdout set, whose labels are never used for training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def fit_quality_model(corpus: Corpus) -> LineModel:
    """Fit the line model on the corpus labels, excluding the holdout set."""
    return fit_line_model(corpus.documents, corpus.labels.filter(~held_out()))


def plan_training_mix(docs: DataFrame) -> Mix:
    """Plan a mix of 1.5x the word count, weighting sources 3, 1 and 2 in turn and using each document at most twice."""
    return plan_mix(
        docs, weights=(3, 1, 2), total_share=1.5, max_repeats=2, tolerance=0.01
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with the line model and flag the documents in the holdout set."""
    corpus = Corpus(spark, data_dir)
    score = quality_score(spark, fit_quality_model(corpus))
    scored = corpus.documents.select(
        "doc_id", held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with at least 80% Jaccard similarity on four-word shingles, marking the smallest id as kept."""
    return find_near_duplicate_groups(
        Corpus(spark, data_dir).documents, shingle_words=4, min_percent=80
    ).drop("row_key")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_main_text(Corpus(spark, data_dir).pages)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list each document's PII spans. Spans learned from context are listed last, as ``identifier``."""

    def format_spans(kind: str, predicate: Callable[[Column], Column]) -> Column:
        return F.transform(
            F.filter("spans", predicate),
            lambda span: F.concat_ws(":", F.lit(kind), span.start, span.end),
        )

    def format_validated_spans(kind: str) -> Column:
        return format_spans(kind, lambda span: ~span.learned & (span.kind == kind))

    validated_spans = F.concat(*map(format_validated_spans, PII_DETECTORS))
    return find_personal_data(Corpus(spark, data_dir).documents).documents.select(
        "doc_id",
        *(
            F.size(format_validated_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PII_DETECTORS
        ),
        F.sha2(F.array_join(validated_spans, ","), 256).alias("base_sha256"),
        F.array_join(
            F.concat(
                validated_spans, format_spans("identifier", lambda span: span.learned)
            ),
            ",",
        ).alias("spans"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical ignoring ASCII case, marking the largest id as kept."""
    return find_exact_duplicate_groups(Corpus(spark, data_dir).documents).drop(
        "row_key"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to its host's reputation in the link graph."""
    return classify_urls(Corpus(spark, data_dir).pages, URL_RULES)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 other vectors by integer inner product for every 100th vector."""
    vectors = quantize_embeddings(Corpus(spark, data_dir).embeddings, scale=1024)
    return find_top_k_inner_products(
        vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and the decoded bytes."""
    rank_file = resolve_vocabulary_path(RANK_FILE, tokenizer_dir)
    return encode_documents(
        Corpus(spark, data_dir).documents, rank_file, round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix."""
    return plan_training_mix(Corpus(spark, data_dir).documents).report()


def token_files(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store, then read it back and return each document's offset and checksum."""
    encoder = TextEncoder(
        read_vocabulary(resolve_vocabulary_path(TOKENIZER_FILE, tokenizer_dir)),
        by_word=True,
    )
    store = TokenStore(spark, scratch_folder(spark, "tokens"))
    store.write(Corpus(spark, data_dir).documents, encoder, END_OF_DOCUMENT_ID)
    return store.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def equivalent_sql(query: Query) -> str | None:
    """Return the query's equivalent DuckDB statement over the corpus tables, or None if there is none."""
    sql_file = resources.files(__package__) / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
