"""Least-squares forecasts. Fitting needs only sums, which Spark aggregates across tasks."""

from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    datediff,
    greatest,
    inline,
    lag,
    least,
    lit,
    struct,
    try_divide,
    var_pop,
    when,
)

from tidebook.columns import AMOUNT, CATEGORY, DATE, TOTAL, Keys, amount_columns, column
from tidebook.functions.amounts import safe_divide
from tidebook.models.moments import compute_moments
from tidebook.operators.periods import (
    date_window,
    filter_trailing_years,
    full_series_window,
)
from tidebook.session import materialize
from tidebook.settings import DEFAULT_CHART_SETTINGS

# Growth is clipped to this limit, since larger changes are one-offs rather than a lasting trend.
GROWTH_LIMIT = 0.01
GROWTH_LAGS = 4

_FEATURE_COLUMNS = ["last_growth", "mean_growth"]
# Floating-point tolerances for detecting zero variance and collinear features.
_VARIANCE_EPSILON = 1e-30
_COLLINEARITY_EPSILON = 1e-12


@dataclass(frozen=True)
class GrowthModel:
    """Linear model of the next growth rate, given the last rate and the mean of the last four."""

    intercept: float
    last_weight: float
    mean_weight: float

    def predicted_total(self) -> Column:
        """Return the predicted total for a row of :func:`build_growth_features`."""
        last_growth, mean_growth = map(col, _FEATURE_COLUMNS)
        growth = (
            self.intercept
            + self.last_weight * last_growth
            + self.mean_weight * mean_growth
        )
        return col("previous_total") * (1 + growth)


def build_growth_features(series: DataFrame, keys: Keys = ()) -> DataFrame:
    """Compute the clipped growth rate and its lag features for rows with a positive total."""
    previous_total = lag(TOTAL).over(date_window(keys))
    growth = safe_divide(col(TOTAL) - previous_total, previous_total)
    clipped = greatest(lit(-GROWTH_LIMIT), least(lit(GROWTH_LIMIT), growth))
    lags = [
        lag("growth", offset + 1).over(date_window(keys))
        for offset in range(GROWTH_LAGS)
    ]
    return (
        series.where(col(TOTAL) > 0)
        .select(
            *keys,
            DATE,
            TOTAL,
            previous_total.cast("double").alias("previous_total"),
            when(previous_total.isNotNull(), clipped).alias("growth"),
        )
        .withColumns({"last_growth": lags[0], "mean_growth": sum(lags) / GROWTH_LAGS})
        .where(col("mean_growth").isNotNull())
    )


def fit_growth_model(train_df: DataFrame) -> GrowthModel | None:
    """Fit a least-squares model to all rows, or return None if there is no unique solution."""
    moments = compute_moments(train_df, [*_FEATURE_COLUMNS, "growth"])
    if moments is None:
        return None
    feature_cov = moments.covariance[:2, :2]
    target_cov = moments.covariance[:2, 2]
    variances = np.diag(feature_cov)
    is_collinear = np.linalg.det(feature_cov) < _COLLINEARITY_EPSILON * variances.prod()
    if is_collinear or variances.min() < _VARIANCE_EPSILON:
        return None
    weights = np.linalg.solve(feature_cov, target_cov)
    return GrowthModel(
        float(moments.mean[2] - weights @ moments.mean[:2]), *weights.tolist()
    )


def forecast_totals(series: DataFrame, cutoff: date, keys: Keys = ()) -> DataFrame:
    """Train on all series before the cutoff, and predict each remaining total one step ahead."""
    features_df = materialize(build_growth_features(series, keys))
    model = fit_growth_model(features_df.where(col(DATE) < cutoff))
    prediction = model.predicted_total() if model else lit(None).cast("double")
    holdout_df = features_df.where(col(DATE) >= cutoff)
    return holdout_df.select(*keys, DATE, TOTAL, prediction.alias("predicted_total"))


def project_trends(
    snapshots: DataFrame,
    keys: Keys = (),
    years: int = DEFAULT_CHART_SETTINGS.years,
    weeks_ahead: int = 52,
) -> DataFrame:
    """Fit a linear trend to each amount over the trailing years and extrapolate ``weeks_ahead``.

    Null amounts are excluded rather than treated as 0, so pass deduplicated rows with nulls intact.
    """
    days_from_last = datediff(DATE, F.max(DATE).over(full_series_window(keys))).cast(
        "long"
    )
    recent_df = filter_trailing_years(
        snapshots.withColumn("_day", days_from_last), keys, years
    )
    # Unlike unpivot, a generator keeps the window's partitioning, so grouping needs no shuffle.
    amount_structs = [
        struct(lit(name).alias(CATEGORY), column(name).alias(AMOUNT))
        for name in amount_columns(snapshots, keys)
    ]
    points_df = recent_df.select(*keys, "_day", inline(array(*amount_structs)))

    # The sums are exact, so even trillions keep cent precision and a flat line has exactly 0 slope.
    x = col("_day")
    y = col(AMOUNT)
    n = count("*")
    scaled_covariance = n * F.sum(x * y) - F.sum(x) * F.sum(y)
    slope_per_day = try_divide(scaled_covariance.cast("double"), n * n * var_pop(x))
    projected = F.sum(y).cast("double") / n + slope_per_day * (7 * weeks_ahead - avg(x))
    return (
        points_df.where(y.isNotNull())
        .groupBy(*keys, CATEGORY)
        .agg(
            n.alias("n_points"),
            (7 * slope_per_day).alias("slope_per_week"),
            projected.alias("projected_amount"),
        )
        .where(col("n_points") >= 2)
    )
