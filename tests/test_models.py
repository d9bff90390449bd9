"""Brute-force, property-based and holdout tests for results that have no SQL equivalent."""

import random
from collections import defaultdict
from datetime import date, timedelta
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pytest

from tests.builders import MONEY, create_df, values
from tests.comparison import run_sql
from tidebook.models import clusters as clustering
from tidebook.models.anomalies import score_snapshots
from tidebook.models.clusters import cluster_compositions
from tidebook.models.forecast import forecast_totals, project_trends
from tidebook.models.scans import simplify_polyline, find_segment_bounds
from tidebook.queries import models, quality, trends
from tidebook.queries.dataset import AMOUNTS, COMPONENTS, KEYS, load_holdings
from tidebook.queries.dataset_sql import SERIES_CTE

TWO_COMPONENT_SCHEMA = f"fund int, as_of_date date, a {MONEY}, b {MONEY}, total {MONEY}"


def get_week_date(week):
    return date(2023, 1, 4) + timedelta(weeks=week)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def histories(data_dir):
    """Return each portfolio's zero-filled rows, ordered by date."""
    grouped = defaultdict(list)
    for row in run_sql(
        f"WITH {SERIES_CTE} FROM series ORDER BY as_of_date", data_dir
    ).to_pylist():
        grouped[row["portfolio_id"]].append(row)
    return grouped


def reference_segmentation(changes, min_size=13):
    def cost(segment):
        return sum(x * x for x in segment) - Fraction(sum(segment) ** 2, len(segment))

    splits = range(min_size, len(changes) - min_size + 1)
    candidates = [
        (cost(changes[:split]) + cost(changes[split:]), split) for split in splits
    ]
    if not candidates or min(candidates)[0] >= Fraction(9, 10) * cost(changes):
        return [changes]
    _, split = min(candidates)
    parts = (changes[:split], changes[split:])
    return [
        segment for part in parts for segment in reference_segmentation(part, min_size)
    ]


def test_breakpoints_match_brute_force_search(spark, data_dir, histories):
    expected = []
    for portfolio, history in sorted(histories.items()):
        rows = [row for row in history if row["total"] > 0]
        change_cents = [
            int(100 * (curr["total"] - prev["total"])) for prev, curr in pairwise(rows)
        ]
        dates = [str(row["as_of_date"]) for row in rows[1:]]
        for segment_id, segment in enumerate(
            reference_segmentation(change_cents) if change_cents else [], start=1
        ):
            mean = pytest.approx(sum(segment) / len(segment) / 100)
            expected.append(
                (
                    portfolio,
                    segment_id,
                    dates[0],
                    dates[len(segment) - 1],
                    len(segment),
                    mean,
                )
            )
            dates = dates[len(segment) :]
    assert values(models.trend_breakpoints(spark, data_dir)) == expected


def test_segmentation_breaks_ties_by_earliest_split():
    rng = random.Random(5)
    for _ in range(500):
        changes = [rng.randrange(2) for _ in range(rng.randrange(1, 16))]
        segments = [
            changes[start:end]
            for start, end in pairwise(find_segment_bounds(changes, 2, 10))
        ]
        assert segments == reference_segmentation(changes, 2)


def assert_minimal_downsampling(days, totals, indices):
    tolerance = Fraction(max(totals) - min(totals)) / 100

    def is_within_tolerance(start, end):
        slope = Fraction(totals[end] - totals[start]) / (days[end] - days[start])
        return all(
            abs(Fraction(totals[i] - totals[start]) - slope * (days[i] - days[start]))
            <= tolerance
            for i in range(start, end)
        )

    assert (indices[0], indices[-1]) == (0, len(days) - 1)
    assert all(is_within_tolerance(start, end) for start, end in pairwise(indices))
    assert not any(
        is_within_tolerance(start, end) for start, end in zip(indices, indices[2:])
    )


def test_downsampling_is_minimal_and_within_tolerance(spark, data_dir, histories):
    downsampled = defaultdict(list)
    for portfolio, day, total in values(models.chart_downsample(spark, data_dir)):
        downsampled[portfolio].append((day, total))
    assert downsampled.keys() == histories.keys()
    for portfolio, rows in histories.items():
        points = [(str(row["as_of_date"]), float(row["total"])) for row in rows]
        assert_minimal_downsampling(
            [row["as_of_date"].toordinal() for row in rows],
            [row["total"] for row in rows],
            [points.index(point) for point in downsampled[portfolio]],
        )


def test_downsampling_tolerance_is_inclusive():
    rng = random.Random(6)
    for _ in range(500):
        totals = [100, 0, *(rng.randrange(4) for _ in range(12))]
        days = sorted(rng.sample(range(20), len(totals)))
        assert_minimal_downsampling(days, totals, simplify_polyline(days, totals, 1))


def test_compositions_are_assigned_to_nearest_centroid(spark, data_dir, histories):
    latest = {
        p: row
        for p, rows in sorted(histories.items())
        for row in rows
        if row["total"] > 0
    }
    shares = [
        [row[name] / row["total"] for name in COMPONENTS] for row in latest.values()
    ]
    features = np.array(shares, dtype=float)
    actual = values(models.composition_clusters(spark, data_dir))
    portfolios, dates, clusters, distances = zip(*actual, strict=True)
    assert list(zip(portfolios, dates)) == [
        (p, str(row["as_of_date"])) for p, row in latest.items()
    ]
    assert list(dict.fromkeys(clusters)) == [1, 2, 3, 4, 5]

    labels = np.array(clusters) - 1
    centroids = np.array([features[labels == index].mean(axis=0) for index in range(5)])
    distance_matrix = np.linalg.norm(features[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        distances, distance_matrix[range(len(labels)), labels], atol=1e-9
    )
    assert (np.array(distances) <= distance_matrix.min(axis=1) + 0.001).all()


def test_clusters_do_not_depend_on_partitioning(spark, sample_dir):
    series = load_holdings(spark, sample_dir)
    single_partition_df, multi_partition_df = (
        cluster_compositions(series.repartition(n, *KEYS), KEYS) for n in (1, 7)
    )
    assert values(single_partition_df, *KEYS, "cluster") == values(
        multi_partition_df, *KEYS, "cluster"
    )


def test_one_cluster_per_distinct_composition_when_fewer_than_k(spark):
    rows = [(1, "0.1", "0.2", "0.3"), (2, 9, 0, 9), (3, 1, 2, 3), (4, 1, 1, 0)]
    series = create_df(
        spark,
        TWO_COMPONENT_SCHEMA,
        *((fund, get_week_date(0), *amounts) for fund, *amounts in rows),
    )
    clusters_df = cluster_compositions(series, ["fund"])
    assert values(clusters_df, "fund", "cluster", "distance") == [
        (1, 1, 0),
        (2, 2, 0),
        (3, 1, 0),
    ]
    assert (
        values(cluster_compositions(create_df(spark, TWO_COMPONENT_SCHEMA), ["fund"]))
        == []
    )


def test_empty_cluster_is_reseeded(spark, monkeypatch):
    original_add_centres = clustering._add_centres

    def seed_with_outlier_centroid(features, centroids, k):
        return original_add_centres(features, centroids or [[99.0, 99.0]], k)

    monkeypatch.setattr(clustering, "_add_centres", seed_with_outlier_centroid)
    series = create_df(
        spark,
        TWO_COMPONENT_SCHEMA,
        *((a, get_week_date(0), a, 9 - a, 9) for a in range(9)),
    )
    assert {
        row[0] for row in values(cluster_compositions(series, ["fund"], 3), "cluster")
    } == {1, 2, 3}


def test_forecast_error_is_close_to_true_model_for_autoregressive_growth(spark):
    rng = random.Random(8)
    rows = []
    true_model_predictions = {}
    for fund in range(20):
        total, growth = 1e9, 0.0
        for week in range(80):
            true_model_predictions[fund, str(get_week_date(week))] = total * (
                1 + 0.8 * growth
            )
            growth = 0.8 * growth + rng.gauss(0, 0.001)
            total *= 1 + growth
            rows.append((fund, get_week_date(week), 0, 0, round(total, 2)))
    holdout_rows = values(
        forecast_totals(
            create_df(spark, TWO_COMPONENT_SCHEMA, *rows), get_week_date(60), ["fund"]
        )
    )
    optimal_predictions = [true_model_predictions[row[:2]] for row in holdout_rows]
    actual, predicted = np.array([row[2:] for row in holdout_rows]).T
    assert (
        np.abs(predicted - actual).mean()
        < 1.01 * np.abs(optimal_predictions - actual).mean()
    )


@pytest.mark.parametrize(
    "total", [lambda n: 100, lambda n: 2**n, lambda n: 100 + 50 * (n % 2)]
)
def test_prediction_is_null_without_unique_fit(spark, total):
    series = create_df(
        spark,
        TWO_COMPONENT_SCHEMA,
        *((1, get_week_date(n), 0, 0, total(n)) for n in range(20)),
    )
    assert (
        values(forecast_totals(series, get_week_date(18), ["fund"]), "predicted_total")
        == [(None,)] * 2
    )


def test_projections_preserve_cent_precision_and_zero_slopes_for_large_amounts(spark):
    rows = [
        (1, get_week_date(n), "7000000000000.33", None, f"9000000000000000.0{n}")
        for n in range(9)
    ]
    projections_df = project_trends(
        create_df(spark, TWO_COMPONENT_SCHEMA, *rows), ["fund"]
    )
    slopes = values(projections_df, "category", "slope_per_week")
    assert slopes == [("a", 0), ("total", pytest.approx(0.01, rel=1e-12))]


def generate_baseline_rows():
    rng, rows = random.Random(9), {}
    for fund in range(30):
        a, b = (10 ** (5 + fund % 7) * rng.uniform(1, 2) for _ in range(2))
        for week in range(40):
            a = a * rng.gauss(1, 0.003)
            b = b * rng.gauss(1, 0.003)
            rows[fund, week] = (a, b, a + b)
    return rows


def detect_anomalies(spark, rows):
    series = create_df(
        spark,
        TWO_COMPONENT_SCHEMA,
        *((f, get_week_date(n), *amounts) for (f, n), amounts in rows.items()),
    )
    return score_snapshots(series, ["fund"]).where("is_anomaly")


def test_frequent_anomalies_do_not_mask_each_other(spark):
    rows = {
        (fund, week): (a, b, total) if week % 7 else (a * 0.8, b * 0.8, total)
        for (fund, week), (a, b, total) in generate_baseline_rows().items()
    }
    expected = [
        (fund, str(get_week_date(week))) for fund, week in rows if week % 7 == 0
    ]
    assert values(detect_anomalies(spark, rows), "fund", "as_of_date") == expected


def test_injected_anomalies_are_flagged_with_correct_main_factor(spark):
    rows = generate_baseline_rows()
    injectors = {
        "growth": lambda a, b: (2 * a, 2 * b, 2 * (a + b)),
        "mix_shift": lambda a, b: (a + b, 0, a + b),
        "gap": lambda a, b: (a / 2, b / 2, a + b),
    }
    for fund, inject_anomaly in enumerate(injectors.values()):
        rows[fund, 39] = inject_anomaly(*rows[fund, 39][:2])
    assert values(
        detect_anomalies(spark, rows), "fund", "as_of_date", "main_factor"
    ) == [
        (fund, str(get_week_date(39)), factor) for fund, factor in enumerate(injectors)
    ]


def test_every_snapshot_gets_a_finite_score(spark, data_dir, histories):
    scores = models.anomaly_scores(spark, data_dir).toArrow()["score"].to_numpy()
    assert len(scores) == sum(map(len, histories.values()))
    assert np.isfinite(scores).all()


def test_approx_change_quantiles_are_within_rank_error_bound(
    spark, data_dir, histories
):
    changes_by_group = defaultdict(list)
    for prev, curr in (pair for rows in histories.values() for pair in pairwise(rows)):
        for name in AMOUNTS:
            changes_by_group[curr["as_of_date"].year, name].append(
                float(curr[name] - prev[name])
            )
    actual = values(trends.approx_change_quantiles(spark, data_dir))
    percentiles = (1, 5, 25, 50, 75, 95, 99)
    assert [row[:3] for row in actual] == [
        (*key, p) for key in sorted(changes_by_group) for p in percentiles
    ]
    for year, name, percentile, size, value in actual:
        changes = np.array(changes_by_group[year, name])
        assert size == len(changes)
        assert value in changes
        assert (changes < value).sum() <= (percentile / 100 + 0.001) * size + 1
        assert (changes <= value).sum() >= (percentile / 100 - 0.001) * size - 1


def test_approx_profile_is_within_five_percent(spark, data_dir):
    exact_sql = """
        SELECT period, count(*), count(DISTINCT portfolio_id), count(DISTINCT category),
               count(DISTINCT (portfolio_id, category)) FILTER (category IS NOT NULL)
        FROM (SELECT *, unnest([coalesce(year(as_of_date)::VARCHAR, 'undated'), 'all']) AS period
              FROM holdings_long)
        GROUP BY period ORDER BY period"""
    expected = [
        (period, n_rows, *(pytest.approx(count, rel=0.05, abs=2) for count in counts))
        for period, n_rows, *counts in map(
            dict.values, run_sql(exact_sql, data_dir).to_pylist()
        )
    ]
    assert values(quality.approx_long_profile(spark, data_dir)) == expected
