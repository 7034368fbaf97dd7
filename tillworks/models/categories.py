"""Predict missing product categories."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.money import to_cents
from tillworks.functions.text import normalize_code
from tillworks.operators.cleaning import drop_missing
from tillworks.schemas import LOADED_AT
from tillworks.workspace import materialize

# Normalized values that indicate a missing category.
_MISSING_CATEGORY_VALUES = ("", "UNKNOWN")

# The model is collected and broadcast, with one weight per category and hash bucket.
_MAX_WEIGHTS = 1 << 25


def predict_categories(
    products: DataFrame, holdout_every: int = 5, hash_buckets: int = 1 << 15
) -> DataFrame:
    """Predict categories for raw products using naive Bayes on name tokens and price bucket.

    Returns the products without a ``known_category``, plus those whose id is divisible by
    ``holdout_every``. The latter are held out of training so they can be used to measure accuracy.
    Feature hashing keeps the model size independent of the catalogue size. Raises ``ValueError``
    if there are too many categories for ``hash_buckets`` (more than 1,024 by default).
    """
    category = normalize_code("category")
    latest = F.max(F.struct(LOADED_AT, "name", to_cents("price_usd").alias("cents")))
    is_training = F.col("known_category").isNotNull() & (
        F.col("product_id") % holdout_every != 0
    )
    catalogue = materialize(
        drop_missing(products, ["product_id", "name"])
        .groupBy("product_id")
        .agg(
            F.min(F.when(~category.isin(*_MISSING_CATEGORY_VALUES), category)).alias(
                "known_category"
            ),
            _extract_terms(latest["name"], latest["cents"]).alias("terms"),
        )
    )
    training_df = catalogue.filter(is_training)
    scoring_df = catalogue.filter(~is_training)
    num_categories = training_df.select("known_category").distinct().count()
    if num_categories * hash_buckets > _MAX_WEIGHTS:
        raise ValueError(
            f"{num_categories} categories need fewer than {hash_buckets} hash buckets."
        )
    if not num_categories:
        predictions = scoring_df.withColumn(
            "predicted_category", F.lit(None).cast("string")
        )
    else:
        label_indexer = StringIndexer(inputCol="known_category", outputCol="label").fit(
            training_df
        )
        stages = [
            HashingTF(inputCol="terms", outputCol="features", numFeatures=hash_buckets),
            # Most buckets are empty, so add-one smoothing would outweigh the observed counts.
            NaiveBayes(smoothing=0.01),
            IndexToString(
                inputCol="prediction",
                outputCol="predicted_category",
                labels=label_indexer.labels,
            ),
        ]
        predictions = (
            Pipeline(stages=stages)
            .fit(label_indexer.transform(training_df))
            .transform(scoring_df)
        )
    return predictions.select("product_id", "known_category", "predicted_category")


def _extract_terms(name: Column, price_cents: Column) -> Column:
    """Return the full name's distinct words and a log-scale price bucket (prices within 41%)."""
    words = F.array_distinct(
        F.regexp_extract_all(F.lower(name), F.lit(r"([\p{L}\p{M}]+)"))
    )
    price_bucket = F.floor(2 * F.log2(price_cents)).cast("string")
    return F.array_append(words, F.concat_ws(":", F.lit("$"), price_bucket))
