"""Confidence intervals of scores that depend only on a few tallies.

Two rules judge the same documents.  Whatever is said about them, F1 or the gain
of one over the other, depends only on how many documents fall into each of eight
cells: the label and the two verdicts.  Drawing as many documents with replacement
is then one multinomial draw of the eight tallies.  So the documents are read once,
whatever the number of resamples, and the order or partitioning of the rows cannot
change a bound.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DRAWS = 200_000
CELLS = [(negative, first, second) for negative in (False, True) for first in (False, True) for second in (False, True)]


def paired_tallies(df: DataFrame, negative: str, first: str, second: str) -> list[int]:
    """Documents in each of ``CELLS``, from three boolean columns: label and both verdicts, true where negative."""
    cells = [(F.col(negative) == a) & (F.col(first) == b) & (F.col(second) == c) for a, b, c in CELLS]
    return list(df.agg(*(F.count_if(cell).alias(f"n{i}") for i, cell in enumerate(cells))).first())


def resample(tallies: Sequence[int], draws: int = DRAWS, seed: int = 42) -> np.ndarray:
    """Tallies of ``draws`` resamples, one in each row."""
    counts = np.asarray(tallies, dtype=np.int64)
    if counts.sum() == 0:
        return np.zeros((0, len(counts)), dtype=np.int64)
    return np.random.default_rng(seed).multinomial(counts.sum(), counts / counts.sum(), size=draws)


def paired_f1(tallies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """F1 of the negative class for both rules, for each row of tallies; NaN where a denominator is zero."""
    cells = np.array(CELLS)
    negative = cells[:, 0]

    def f1(verdict: np.ndarray) -> np.ndarray:
        right = tallies @ (negative & verdict)
        with np.errstate(invalid="ignore", divide="ignore"):
            precision, recall = right / (tallies @ verdict), right / (tallies @ negative)
            return 2 * precision * recall / (precision + recall)

    return f1(cells[:, 1]), f1(cells[:, 2])


def bounds(values: np.ndarray, level: float = 0.95) -> tuple[float | None, float | None]:
    """The middle ``level`` of the values that exist; nulls if none does."""
    known = values[~np.isnan(values)]
    if not len(known):
        return None, None
    low, high = np.quantile(known, [(1 - level) / 2, (1 + level) / 2])
    return float(low), float(high)
