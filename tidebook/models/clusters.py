"""K-means clustering of series by their latest composition.

Unlike MLlib's k-means, this one is deterministic regardless of input partitioning and never
returns an empty cluster. Each iteration is one aggregation, and only centroids reach the driver.
"""

import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    expr,
    lit,
    log,
    max_by,
    pmod,
    sqrt,
    struct,
    try_divide,
    xxhash64,
)

from tidebook.columns import DATE, TOTAL, Keys, column, component_columns
from tidebook.errors import SchemaError
from tidebook.functions.amounts import safe_divide
from tidebook.operators.dedupe import keep_last
from tidebook.session import materialize

Centroids = list[list[float]]

_MIX = "mix"
# Round centroids to this many significant digits so that summation order does not affect them.
_CENTRE_DIGITS = 12
_CHANCE_STEPS = 2**40


def get_latest_composition(series: DataFrame, keys: Keys) -> DataFrame:
    """Return the component shares of each series' latest row with a positive total."""
    components = component_columns(series, keys)
    if not components:
        raise SchemaError(
            f"a mix needs components, but the columns are {series.columns}"
        )
    # Integer cents are exact as doubles, so equal proportions give equal shares at any scale.
    shares = [safe_divide(column(name) * 100, col(TOTAL) * 100) for name in components]
    latest_df = keep_last(series.where(col(TOTAL) > 0), keys, [DATE])
    return latest_df.select(*keys, DATE, array(*shares).alias(_MIX))


def cluster_compositions(
    series: DataFrame, keys: Keys, n_clusters: int = 5, tolerance: float = 0.001
) -> DataFrame:
    """Return each series' ``cluster`` and its ``distance`` from that cluster's mean.

    No other cluster's mean is nearer by more than ``tolerance``. Clusters are numbered from 1 in
    order of their minimum key, and their count is capped at the number of distinct compositions.
    """
    compositions_df = materialize(get_latest_composition(series, keys))
    centres, clusters = _run_kmeans(
        compositions_df, keys, _add_centres(compositions_df, [], n_clusters), tolerance
    )
    min_keys = sorted(cluster.lowest for cluster in clusters)
    cluster_ids = [min_keys.index(cluster.lowest) + 1 for cluster in clusters]
    centroid_index = col("_centre")
    return compositions_df.withColumn("_centre", _nearest_centroid(centres)).select(
        *keys,
        DATE,
        lit(cluster_ids).cast("array<int>")[centroid_index].alias("cluster"),
        sqrt(
            _squared_distances([cluster.mean for cluster in clusters])[centroid_index]
        ).alias("distance"),
    )


def _run_kmeans(
    mixes: DataFrame, keys: Keys, centres: Centroids, tolerance: float
) -> tuple[Centroids, list[Row]]:
    """Run Lloyd's algorithm to convergence and return the centroids and cluster statistics."""
    while centres:
        clusters = _compute_cluster_stats(mixes, keys, centres)
        means = [
            [float(f"{x:.{_CENTRE_DIGITS}g}") for x in cluster.mean]
            for cluster in clusters
        ]
        if len(means) < len(centres):
            means = _add_centres(mixes, means, len(centres))
        elif max(map(math.dist, centres, means)) < tolerance / 2:
            # The difference between any two distances has then changed by less than the tolerance.
            return centres, clusters
        centres = means
    return [], []


def _compute_cluster_stats(
    mixes: DataFrame, keys: Keys, centres: Centroids
) -> list[Row]:
    """Collect the ``mean`` composition and ``lowest`` key of each non-empty cluster."""
    mean = array(*(avg(col(_MIX)[index]) for index in range(len(centres[0]))))
    stats_df = mixes.groupBy(_nearest_centroid(centres).alias("centre")).agg(
        mean.alias("mean"), F.min(struct(*keys)).alias("lowest")
    )
    return sorted(stats_df.collect(), key=lambda cluster: cluster.centre)


def _add_centres(mixes: DataFrame, centres: Centroids, wanted: int) -> Centroids:
    """Sample more centroids with k-means++, using each composition's hash as its random number."""
    while len(centres) < wanted:
        weight = array_min(_squared_distances(centres)) if centres else lit(1.0)
        hash_bucket = pmod(xxhash64(_MIX, lit(len(centres))), lit(_CHANCE_STEPS))
        priority = try_divide(log((hash_bucket + 1) / (_CHANCE_STEPS + 1)), weight)
        new_centroid = mixes.agg(max_by(_MIX, priority)).first()[0]
        if new_centroid is None:
            break
        centres = [*centres, new_centroid]
    return centres


def _nearest_centroid(centres: Centroids) -> Column:
    distances = _squared_distances(centres)
    return array_position(distances, array_min(distances)).cast("int") - 1


def _squared_distances(centres: Centroids) -> Column:
    """Return the squared distance to each centroid.

    Uses plain arithmetic because higher-order functions do not support code generation.
    """

    def squared_distance_to(centroid: list[float]) -> Column:
        diffs = (
            f"({_MIX}[{index}] - {mean!r}D)" for index, mean in enumerate(centroid)
        )
        return expr(" + ".join(f"{diff} * {diff}" for diff in diffs))

    return array(*map(squared_distance_to, centres)).cast("array<double>")
