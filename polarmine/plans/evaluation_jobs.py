"""Jobs that tell how far to trust the classifier: against the lexicon rule, and as a probability."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarmine.operators import intervals
from polarmine.operators.calibration import monotone_curve
from polarmine.plans import training
from polarmine.plans.bundle import load_curve, save_curve

# The split keeps a fifth of the positive and a third of the negative reviews for validation.
POSITIVE_WEIGHT, NEGATIVE_WEIGHT = 5, 3
FIGURES = ("lexicon_f1", "model_f1", "gain")


def compare_model_with_lexicon(spark: SparkSession, folder: str, draws: int = intervals.DRAWS) -> DataFrame:
    """F1 of the classifier and of the lexicon rule on the validation reviews, and their gap, with 95% intervals.

    The lexicon rule calls a review positive when its domain-lexicon scores sum up to
    more than 0.5; the sum is one of the stored features.
    """
    scored = training.validation_scores(training.trained_model(spark, folder))
    verdicts = scored.select((F.col("label") == 0.0).alias("negative"), (~(F.col("d_total") > 0.5)).alias("lexicon"),
                             (F.col("prediction") == 0.0).alias("model"))
    tallies = intervals.paired_tallies(verdicts, "negative", "lexicon", "model")

    def figures(rows):
        by_lexicon, by_model = intervals.paired_f1(rows)
        return by_lexicon, by_model, by_model - by_lexicon

    seen = figures(np.array([tallies]))
    drawn = figures(intervals.resample(tallies, draws))
    row: list = [sum(tallies)]
    for value, values in zip(seen, drawn):
        row += [None if np.isnan(value[0]) else float(value[0]), *intervals.bounds(values)]
    row.append(row[-2] is not None and row[-2] > 0)
    columns = ", ".join(f"{name} double, {name}_low double, {name}_high double" for name in FIGURES)
    return spark.createDataFrame([tuple(row)], f"test_rows bigint, {columns}, model_better boolean")


def calibrate_margins(spark: SparkSession, folder: str) -> DataFrame:
    """The curve from margins to the probability of a positive text, saved with the model's bundle."""
    trained = training.trained_model(spark, folder)
    save_curve(monotone_curve(training.validation_scores(trained), POSITIVE_WEIGHT, NEGATIVE_WEIGHT), trained.bundle_path)
    return load_curve(spark, trained.bundle_path)
