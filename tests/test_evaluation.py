"""Intervals, calibration and the register of models, against plain calculations on made-up rows."""

import random
import shutil
from fractions import Fraction

import numpy as np
import pytest

from polarmine.operators import calibration, intervals


def f1(rows, verdict):
    right = sum(row[0] and row[verdict] for row in rows)
    return 2 * right / (sum(row[0] for row in rows) + sum(row[verdict] for row in rows)) if right else None


def test_intervals_agree_with_resampled_rows(spark):
    rng = random.Random(5)
    rows = [(n, n ^ (rng.random() < 0.3), n ^ (rng.random() < 0.2)) for n in (rng.random() < 0.4 for _ in range(300))]
    df = spark.createDataFrame(rows, "negative boolean, first boolean, second boolean")
    tallies = intervals.paired_tallies(df, "negative", "first", "second")
    assert tallies == intervals.paired_tallies(df.repartition(7, "first"), "negative", "first", "second")
    assert sum(tallies) == len(rows)
    first, second = intervals.paired_f1(np.array([tallies]))
    assert first[0] == pytest.approx(f1(rows, 1)) and second[0] == pytest.approx(f1(rows, 2))

    drawn = intervals.paired_f1(intervals.resample(tallies))
    gaps = []
    for _ in range(4000):
        sample = rng.choices(rows, k=len(rows))
        gaps.append(f1(sample, 2) - f1(sample, 1))
    low, high = intervals.bounds(drawn[1] - drawn[0])
    plain_low, plain_high = np.quantile(gaps, [0.025, 0.975])
    assert abs(low - plain_low) < 0.1 * (high - low) and abs(high - plain_high) < 0.1 * (high - low)


def test_intervals_without_negatives_or_rows():
    nothing = [0] * len(intervals.CELLS)
    only_positives = [5] + nothing[1:]
    for tallies in (nothing, only_positives):
        assert np.isnan(intervals.paired_f1(np.array([tallies]))[0][0])
        assert intervals.bounds(intervals.paired_f1(intervals.resample(tallies))[0]) == (None, None)


@pytest.mark.parametrize("size, margins", [(1, 1), (40, 5), (400, 300)])
def test_curve_is_the_isotonic_regression(spark, size, margins):
    rng = random.Random(size)
    places = [rng.randrange(margins) / 8 - 2 for _ in range(size)]
    rows = [(m, float(rng.random() < (m + 2) / (margins / 8 + 1))) for m in places]
    curve = calibration.monotone_curve(spark.createDataFrame(rows, "margin double, label double").repartition(6), 5, 3).collect()

    # The regression at a margin is the largest, over starts up to it, of the smallest weighted mean over ends from it on.
    points = sorted(set(places))
    weights = [[sum(5 for m, y in rows if m == p and y), sum(3 for m, y in rows if m == p and not y)] for p in points]
    sums = np.vstack([[0, 0], np.cumsum(weights, axis=0)]).tolist()

    def mean(a, b):
        positive, negative = (sums[b + 1][k] - sums[a][k] for k in (0, 1))
        return Fraction(positive, positive + negative)

    smallest = {}
    for a in range(len(points)):
        low = None
        for b in reversed(range(a, len(points))):
            low = mean(a, b) if low is None else min(low, mean(a, b))
            smallest[a, b] = low
    expected = {p: float(max(smallest[a, i] for a in range(i + 1))) for i, p in enumerate(points)}
    levels = sorted(curve, key=lambda r: r["margin_from"])
    got = {p: r["probability"] for p in points for r in levels if r["margin_from"] <= p <= r["margin_to"]}
    assert got == pytest.approx(expected)
    heights = [r["probability"] for r in levels]
    assert heights == sorted(set(heights))
    assert sum(r["positives"] + r["negatives"] for r in levels) == size


def test_margins_become_probabilities(spark):
    curve = spark.createDataFrame([(2.0, 3.0, 3, 1, 0.75), (-1.0, 0.0, 1, 3, 0.25)], calibration.CURVE_SCHEMA)
    margins = spark.createDataFrame([(-9.0,), (-0.5,), (1.0,), (2.0,), (9.0,), (None,)], "margin double")
    got = [r["probability"] for r in calibration.with_probability(margins, curve).collect()]
    assert got == [0.25, 0.25, 0.5, 0.75, 0.75, None]
    with pytest.raises(ValueError):
        calibration.with_probability(margins, curve.limit(0))
