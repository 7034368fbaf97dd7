"""Repeat purchase prediction, spend forecasting and customer segmentation.

``bought`` is the output of ``history.extract_purchases``. If it extends past ``as_of``, actual
outcomes are returned alongside the predictions, so the run also serves as a backtest.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.money import to_dollars
from tillworks.models.history import (
    build_snapshots,
    build_training_and_scoring_sets,
    with_features,
)
from tillworks.session import run_concurrently
from tillworks.workspace import materialize

# Keeps coefficients finite on small or perfectly separable training sets, with negligible bias.
_RIDGE_PENALTY = 1e-3

# Prior weight, in orders, for shrinking a customer's mean order value towards the global mean.
_PRIOR_ORDERS = 10


def repeat_purchase_scores(
    bought: DataFrame, as_of: date, horizon_days: int = 90
) -> DataFrame:
    """Predict each existing customer's probability of purchasing within the horizon.

    Uses logistic regression. If the history is too short to train on, every score is 0.5.
    """
    training_df, scoring_df = build_training_and_scoring_sets(
        bought, as_of, horizon_days
    )
    bought_again = F.col("next_purchases") > 0
    score = F.lit(0.5)
    if not training_df.isEmpty():
        regression = LogisticRegression(
            family="binomial", regParam=_RIDGE_PENALTY, tol=1e-5
        )
        model = regression.fit(
            training_df.withColumn("label", bought_again.cast("double"))
        )
        scoring_df = model.transform(scoring_df)
        score = vector_to_array("probability")[1]
    return scoring_df.select(
        "customer_id",
        F.col("purchases").alias("past_purchases"),
        bought_again.alias("bought_again"),
        score.alias("score"),
    )


def value_forecast(bought: DataFrame, as_of: date, horizon_days: int = 90) -> DataFrame:
    """Forecast each existing customer's spend in the horizon as expected orders times order value.

    Order counts come from a Poisson regression. Estimating count and value separately limits the
    effect of a one-off bulk order. If the training set has no repeat purchases, the forecast is 0.
    """
    training_df, scoring_df = build_training_and_scoring_sets(
        bought, as_of, horizon_days
    )
    predicted_value = F.lit(0.0)
    if not training_df.filter(F.col("next_purchases") > 0).isEmpty():
        regression = GeneralizedLinearRegression(
            family="poisson",
            labelCol="next_purchases",
            regParam=_RIDGE_PENALTY,
            tol=1e-3,
        )
        global_mean_cents = scoring_df.agg(F.sum("cents") / F.sum("purchases")).first()[
            0
        ]
        smoothed_order_count = F.col("purchases") + _PRIOR_ORDERS
        order_value = (
            F.col("cents") + _PRIOR_ORDERS * global_mean_cents
        ) / smoothed_order_count
        scoring_df = regression.fit(training_df).transform(scoring_df)
        predicted_value = to_dollars(F.col("prediction") * order_value)
    return scoring_df.select(
        "customer_id",
        to_dollars("cents").alias("past_value"),
        to_dollars("next_cents").alias("actual_value"),
        predicted_value.alias("predicted_value"),
    )


def segment_customers(
    bought: DataFrame, as_of: date, num_segments: int = 5, starts: int = 4
) -> DataFrame:
    """Cluster customers by k-means on standardized log recency, frequency and monetary value (RFM).

    k-means can converge to a poor local optimum, so it is run with ``starts`` different seeds and
    the lowest-cost model is used. If all customers have the same RFM values, they form segment 0.
    """
    rfm_cols = {
        "recency_days": F.col("recency_days"),
        "frequency": F.col("purchases"),
        "monetary": to_dollars("cents"),
    }
    profiles = materialize(
        build_snapshots(bought, [as_of])
        .withColumns(rfm_cols)
        .select("customer_id", *rfm_cols)
    )
    if not any(profiles.agg(*(F.min(name) < F.max(name) for name in rfm_cols)).first()):
        return profiles.withColumn("segment", F.lit(0))
    log_features_df = with_features(profiles, [F.log1p(name) for name in rfm_cols])
    scaler = StandardScaler(inputCol="features", outputCol="point", withMean=True)
    scaled_df = scaler.fit(log_features_df).transform(log_features_df)

    def fit_kmeans(seed: int):
        kmeans = KMeans(
            featuresCol="point", predictionCol="segment", k=num_segments, seed=seed
        )
        return kmeans.fit(scaled_df)

    models = run_concurrently(bought.sparkSession, fit_kmeans, range(starts)).values()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled_df).select(*profiles.columns, "segment")
