"""Predict a product's category from its name, using a model trained on the catalog."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, IndexToString, StringIndexerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.operators.joins import Lookup
from tillworks.operators.name_matching import normalize_name
from tillworks.workspace import materialize


def get_category_names(catalog: DataFrame) -> list[str]:
    """Return the catalog's sorted, distinct categories, for models that need one class or dimension per category."""
    rows = catalog.select("category").distinct().orderBy("category").collect()
    if not rows:
        raise ValueError("the catalog has no categories")
    return [row.category for row in rows]


def _extract_terms(name: Column | str) -> Column:
    """Extract words, digit-masked words and, for typo tolerance, character 4-grams."""
    text = normalize_name(name)
    words = F.split(text, r"\s+")
    masked_words = F.split(F.regexp_replace(text, "-?[0-9]+", "#"), r"\s+")
    char_ngrams = F.regexp_extract_all(
        F.concat(F.lit(" "), text, F.lit(" ")), F.lit("(?s)(?=(.{4}))."), 1
    )
    return F.array_distinct(F.concat(words, masked_words, char_ngrams))


def _train(catalog: DataFrame, categories: list[str]) -> PipelineModel:
    """Fit a Naive Bayes pipeline that maps a product name's ``terms`` to a ``predicted_category`` in ``categories``."""
    training_data = catalog.select(
        "category", _extract_terms("product_name").alias("terms")
    )
    term_count = training_data.agg(F.sum(F.size("terms"))).first()[0]
    stages = [
        StringIndexerModel.from_labels(
            categories, inputCol="category", outputCol="label"
        ),
        CountVectorizer(inputCol="terms", outputCol="features", vocabSize=term_count),
        NaiveBayes(smoothing=0.1),
        IndexToString(
            inputCol="prediction", outputCol="predicted_category", labels=categories
        ),
    ]
    return Pipeline(stages=stages).fit(training_data)


def classify_unlisted(purchases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the predicted and most often recorded category for each purchased product name not in the catalog."""
    categories = get_category_names(catalog)
    listed_names = Lookup.of(catalog.select("product_name").distinct())
    counts = listed_names.join_to(
        purchases.filter(F.col("product_name") != ""), ["product_name"], "anti"
    )
    counts = counts.groupBy("product_name", "category").count()
    sort_key = F.when(
        F.col("category").isin(categories), F.struct(-F.col("count"), "category")
    )
    unlisted = materialize(
        counts.groupBy("product_name").agg(
            F.min_by("category", sort_key).alias("recorded_category")
        )
    )
    predictions = _train(catalog, categories).transform(
        unlisted.withColumn("terms", _extract_terms("product_name"))
    )
    return predictions.select("product_name", "predicted_category", "recorded_category")
