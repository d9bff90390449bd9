"""Change point detection and polyline simplification, run sequentially per series on executors.

Both evaluate ties and thresholds in cents with arbitrary-precision integers, since squares of large
amounts exceed the precision of both doubles and Spark's decimals.
"""

import sys
from collections.abc import Sequence
from itertools import accumulate

import pandas as pd
from pyspark import cloudpickle

# Pickle these functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_segment_bounds(
    changes: Sequence[int], min_size: int, min_gain_percent: int
) -> list[int]:
    """Run binary segmentation by mean; return each segment's start index, then the input length."""
    prefix_sums = [0, *accumulate(changes)]
    prefix_squares = [0, *accumulate(change * change for change in changes)]
    bounds = [0, len(changes)]
    pending_segments = [(0, len(changes))]
    while pending_segments:
        start, end = pending_segments.pop()
        size = end - start
        total = prefix_sums[end] - prefix_sums[start]
        # A split lowers the cost by gain / weight / size; the cost itself is scaled_cost / size.
        best_split, best_gain, best_weight = None, 0, 1
        for left_size in range(min_size, size - min_size + 1):
            gain = (
                size * (prefix_sums[start + left_size] - prefix_sums[start])
                - left_size * total
            ) ** 2
            weight = left_size * (size - left_size)
            if gain * best_weight > best_gain * weight:
                best_split = start + left_size
                best_gain = gain
                best_weight = weight
        scaled_cost = (
            size * (prefix_squares[end] - prefix_squares[start]) - total * total
        )
        if 100 * best_gain > min_gain_percent * scaled_cost * best_weight:
            bounds.append(best_split)
            pending_segments += [(start, best_split), (best_split, end)]
    return sorted(bounds)


def simplify_polyline(
    days: Sequence[int], cents: Sequence[int], error_percent: int
) -> list[int]:
    """Return the indices of vertices that approximate the series within the error tolerance.

    Each segment extends to the farthest feasible point, so no vertex is redundant.
    """
    tolerance = error_percent * (max(cents) - min(cents))
    vertices = [0]
    while vertices[-1] < len(days) - 1:
        start = end = vertices[-1]
        # Slope bounds (rise, run) that keep all visited points in tolerance; initially unbounded.
        low_rise = -1
        low_run = 0
        high_rise = 1
        high_run = 0
        for index in range(start + 1, len(days)):
            rise = 100 * (cents[index] - cents[start])
            run = days[index] - days[start]
            if low_rise * run <= rise * low_run and rise * high_run <= high_rise * run:
                end = index
            if (rise - tolerance) * low_run > low_rise * run:
                low_rise, low_run = rise - tolerance, run
            if (rise + tolerance) * high_run < high_rise * run:
                high_rise, high_run = rise + tolerance, run
            if low_rise * high_run > high_rise * low_run:
                break
        vertices.append(end)
    return vertices


def segment_batch(
    changes: pd.Series, min_size: int, min_gain_percent: int
) -> pd.Series:
    """Apply :func:`find_segment_bounds` to a batch of series."""
    return changes.map(
        lambda cents: find_segment_bounds(
            _to_int_list(cents), min_size, min_gain_percent
        )
    )


def downsample_batch(
    days: pd.Series, totals: pd.Series, error_percent: int
) -> pd.Series:
    """Apply :func:`simplify_polyline` to a batch of series."""
    pairs = zip(days.map(_to_int_list), totals.map(_to_int_list), strict=True)
    return pd.Series(
        [simplify_polyline(x, y, error_percent) for x, y in pairs], dtype=object
    )


def _to_int_list(values: Sequence) -> list[int]:
    return list(map(int, values))
