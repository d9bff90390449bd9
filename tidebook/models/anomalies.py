"""Anomaly scoring of snapshots against the distribution across all series."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    asinh,
    coalesce,
    col,
    datediff,
    element_at,
    greatest,
    lit,
    sqrt,
)

from tidebook.columns import DATE, TOTAL, Keys, column, component_columns
from tidebook.functions.amounts import safe_divide, row_sum
from tidebook.models.moments import Moments, compute_moments
from tidebook.operators.periods import date_window
from tidebook.operators.trends import weekly_change
from tidebook.session import materialize

FACTORS = ("growth", "mix_shift", "short_share", "gap")

_SCALED_FACTORS = [f"_{name}" for name in FACTORS]
# Ratios below this are treated as noise; above it, factors are compared on a log scale.
_NOISE_FLOOR = 0.002
# Variance floor, so that a tiny change in a near-constant factor does not get an extreme score.
_MIN_VARIANCE = 0.25


def compute_anomaly_factors(series: DataFrame, keys: Keys = ()) -> DataFrame:
    """Compute each snapshot's anomaly factors as ratios, comparable across series of any scale.

    ``growth`` is the change in total and ``mix_shift`` the share that moved between components,
    both per week. ``short_share`` is the share held as negative amounts, and ``gap`` the difference
    between the sum of the components and the total.
    """
    components = component_columns(series, keys)
    amounts = [column(name).cast("double") for name in components]
    total = col(TOTAL).cast("double")
    gross_df = series.withColumn("_gross", sum(map(F.abs, amounts), lit(0.0)))
    shares = {
        f"_share_{index}": safe_divide(amount, col("_gross"))
        for index, amount in enumerate(amounts)
    }

    def lag(value: Column) -> Column:
        return F.lag(value).over(date_window(keys))

    weeks = greatest(datediff(DATE, lag(col(DATE))) / 7, lit(1.0))
    growth = safe_divide(weekly_change(keys), greatest(F.abs(total), F.abs(lag(total))))
    mix_shift = (
        sum((F.abs(share - lag(share)) for share in map(col, shares)), lit(0.0)) / 2
    )
    short_share = sum(
        (greatest(-share, lit(0.0)) for share in map(col, shares)), lit(0.0)
    )
    gap = safe_divide(
        row_sum(components) - col(TOTAL), greatest(F.abs(total), "_gross")
    )
    return gross_df.withColumns(shares).select(
        *keys,
        DATE,
        (growth / weeks).alias("growth"),
        coalesce(mix_shift / weeks, lit(0.0)).alias("mix_shift"),
        short_share.alias("short_share"),
        gap.alias("gap"),
    )


def score_snapshots(
    series: DataFrame, keys: Keys = (), threshold: float = 5.0
) -> DataFrame:
    """Return each snapshot's factors, anomaly ``score`` and top contributor, ``main_factor``.

    The score is the Mahalanobis distance from a typical week. Outliers would inflate a covariance
    fitted to all snapshots and mask each other. The model is therefore refitted to the snapshots of
    at most average distance, and then again to all inliers of that stricter model.
    """
    scaled_factors = {f"_{name}": asinh(col(name) / _NOISE_FLOOR) for name in FACTORS}
    factors_df = materialize(
        compute_anomaly_factors(series, keys).withColumns(scaled_factors)
    )
    model = compute_moments(factors_df, _SCALED_FACTORS) or Moments(
        np.zeros(len(FACTORS)), np.eye(len(FACTORS))
    )
    for squared_limit in (len(FACTORS), threshold**2):
        model = (
            compute_moments(
                factors_df.where(sum(_parts(model)) <= squared_limit), _SCALED_FACTORS
            )
            or model
        )

    contributions = col("_parts")
    score = sqrt(sum(contributions[index] for index in range(len(FACTORS))))
    main_factor_pos = array_position(contributions, array_max(contributions)).cast(
        "int"
    )
    return factors_df.withColumn("_parts", array(*_parts(model))).select(
        *keys,
        DATE,
        score.alias("score"),
        (score > threshold).alias("is_anomaly"),
        element_at(lit(list(FACTORS)), main_factor_pos).alias("main_factor"),
        *FACTORS,
    )


def _parts(model: Moments) -> list[Column]:
    """Decompose the squared distance into per-factor contributions by symmetric (ZCA) whitening."""
    eigenvalues, eigenvectors = np.linalg.eigh(model.covariance)
    whitening = (
        eigenvectors / np.sqrt(np.maximum(eigenvalues, _MIN_VARIANCE)) @ eigenvectors.T
    )
    centred = [
        col(name) - mean
        for name, mean in zip(_SCALED_FACTORS, model.mean.tolist(), strict=True)
    ]
    return [
        sum(weight * value for weight, value in zip(row, centred, strict=True)) ** 2
        for row in whitening.tolist()
    ]
