"""Forecast daily sales."""

from datetime import date, timedelta

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.analytics.sales import daily_revenue
from tillworks.functions.money import to_cents, to_dollars
from tillworks.models.history import YEAR_DAYS, with_features
from tillworks.operators.frames import collect_aggregates
from tillworks.workspace import materialize

# Regularization strength, expressed in days of data, so a short history gives a near-flat forecast.
_PRIOR_DAYS = 2


def forecast_daily_sales(
    orders: DataFrame, start: date, horizon_days: int = 28
) -> DataFrame:
    """Return forecast and actual sales for ``horizon_days`` days beginning at ``start``.

    The model is trained on earlier cleaned orders and multiplies a trend by weekday and month
    factors. Sample weights have a half-life of one year. Days without sales are treated as outages
    and excluded from training.

    ``baseline_sales`` is the mean over the ``horizon_days`` before ``start`` and is the benchmark
    for the forecast. With no sales history, the forecast is zero.
    """
    age_days = F.datediff(F.lit(start), "sales_date")
    is_training_day = (age_days > 0) & (F.col("daily_revenue") > 0)
    recent_cents = F.sum(
        F.when(age_days.between(1, horizon_days), to_cents("daily_revenue"))
    )
    history = materialize(daily_revenue(orders))
    stats = collect_aggregates(
        history,
        baseline=to_dollars(F.zeroifnull(recent_cents)) / horizon_days,
        trading_days=F.count_if(is_training_day),
        newest_age=F.min(F.when(is_training_day, age_days)),
    )
    forecast_dates = F.sequence(
        F.lit(start), F.lit(start + timedelta(days=horizon_days - 1))
    )
    horizon = orders.sparkSession.range(1).select(
        F.explode(forecast_dates).alias("sales_date")
    )
    forecast = F.lit(0.0)
    if stats.trading_days:
        # Clamp the trend at its last observed level to avoid unbounded extrapolation.
        age_years = F.greatest(age_days - stats.newest_age, F.lit(0)) / YEAR_DAYS
        reg_param = _PRIOR_DAYS / stats.trading_days
        horizon = _fit_and_predict(
            history.filter(is_training_day), horizon, age_years, reg_param
        )
        forecast = F.col("forecast")
    return horizon.join(history, "sales_date", "left").select(
        "sales_date",
        F.zeroifnull("daily_revenue").alias("actual_sales"),
        F.lit(stats.baseline).alias("baseline_sales"),
        forecast.alias("forecast_sales"),
    )


def _fit_and_predict(
    history: DataFrame, horizon: DataFrame, age_years: Column, reg_param: float
) -> DataFrame:
    """Add a ``forecast`` to ``horizon``. Fitting log revenue limits the influence of bulk orders."""
    features = [age_years, *_calendar_indicators()]
    training = with_features(history, features).withColumns(
        {"label": F.log("daily_revenue"), "weight": F.pow(0.5, age_years)}
    )
    model = LinearRegression(
        weightCol="weight", regParam=reg_param, solver="normal"
    ).fit(training)
    # Back-transformed log predictions underestimate the mean; rescale them to match past totals.
    predicted_revenue = F.exp("prediction")
    weight = F.col("weight")
    bias_correction = F.sum(weight * F.col("daily_revenue")) / F.sum(
        weight * predicted_revenue
    )
    scale = collect_aggregates(model.transform(training), scale=bias_correction).scale
    return model.transform(with_features(horizon, features)).withColumn(
        "forecast", predicted_revenue * scale
    )


def _calendar_indicators() -> list[Column]:
    weekdays = [F.weekday("sales_date") == weekday for weekday in range(7)]
    months = [F.month("sales_date") == month for month in range(1, 13)]
    return [indicator.cast("double") for indicator in weekdays + months]
