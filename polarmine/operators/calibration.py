"""From margins to probabilities: the monotone curve that fits labelled margins best.

The curve is the weighted isotonic regression of the labels.  Neighbouring margins
are pooled into levels wherever a lower one has the higher share of positives.
Pooling within ranges of margins first, then over what is left of them, gives the
same levels.  Levels of one range have different shares, so n documents leave
fewer than 3 n^(2/3) of them: a thousand million documents give at most some three
million levels, in practice a few hundred.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEVEL_SCHEMA = "margin_from double, margin_to double, positives bigint, negatives bigint"
CURVE_SCHEMA = f"{LEVEL_SCHEMA}, probability double"


def pool_levels(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pool levels that come in the order of their margins until the share of positives rises strictly.

    Shares are compared by whole numbers; the weights of the classes do not change their order.
    """
    levels: list[tuple[float, float, int, int]] = []
    for batch in batches:
        for start, end, positives, negatives in zip(*(batch[name].tolist() for name in batch.columns)):
            while levels and levels[-1][2] * negatives >= positives * levels[-1][3]:
                start, _, more_positives, more_negatives = levels.pop()
                positives, negatives = positives + more_positives, negatives + more_negatives
            levels.append((start, end, positives, negatives))
    if levels:
        yield pd.DataFrame(levels, columns=["margin_from", "margin_to", "positives", "negatives"])


def monotone_curve(scored: DataFrame, positive_weight: int = 1, negative_weight: int = 1) -> DataFrame:
    """Levels of the curve from ``margin`` and ``label`` (1.0 or 0.0), each with its probability of a positive."""
    margins = scored.groupBy("margin").agg(
        F.count_if(F.col("label") == 1.0).alias("positives"), F.count_if(F.col("label") == 0.0).alias("negatives"))
    points = margins.select(F.col("margin").alias("margin_from"), F.col("margin").alias("margin_to"), "positives", "negatives")
    ranges = points.repartitionByRange("margin_from").sortWithinPartitions("margin_from").mapInPandas(pool_levels, LEVEL_SCHEMA)
    levels = ranges.repartition(1).sortWithinPartitions("margin_from").mapInPandas(pool_levels, LEVEL_SCHEMA)
    positives, negatives = positive_weight * F.col("positives"), negative_weight * F.col("negatives")
    return levels.withColumn("probability", positives / (positives + negatives))


def with_probability(scored: DataFrame, curve: DataFrame) -> DataFrame:
    """Add ``probability``: that of the margin's level, between two levels on the straight line from one to the other.

    Margins beyond the curve get the probability of its nearest end; null margins get null.
    """
    levels = curve.select("margin_from", "margin_to", "probability").toPandas().sort_values("margin_from")
    if levels.empty:
        raise ValueError("the curve has no levels")
    edges = levels[["margin_from", "margin_to"]].to_numpy().ravel()
    heights = np.repeat(levels["probability"].to_numpy(), 2)

    @F.pandas_udf("double")
    def probability(margin: pd.Series) -> pd.Series:
        found = pd.Series(np.interp(margin, edges, heights), index=margin.index)
        return found.where(margin.notna(), None)

    return scored.withColumn("probability", probability("margin"))
