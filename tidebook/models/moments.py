"""Means and covariances of a few columns, computed in one distributed aggregation."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, count, covar_pop


@dataclass(frozen=True)
class Moments:
    """The mean vector and the population covariance matrix."""

    mean: np.ndarray
    covariance: np.ndarray


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments | None:
    """Compute the moments of columns that contain no nulls, or return None if ``df`` is empty."""
    upper_indices = np.triu_indices(len(columns))
    covariance_exprs = (
        covar_pop(columns[i], columns[j]) for i, j in zip(*upper_indices, strict=True)
    )
    n_rows, mean, upper_values = df.agg(
        count("*"), array(*map(avg, columns)), array(*covariance_exprs)
    ).first()
    if n_rows == 0:
        return None
    covariance = np.zeros((len(columns), len(columns)))
    covariance[upper_indices] = covariance.T[upper_indices] = upper_values
    return Moments(np.array(mean), covariance)
