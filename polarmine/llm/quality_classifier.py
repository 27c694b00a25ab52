"""Quality classifier: naive Bayes features under a linear support vector machine.

A text is the set of its byte trigrams and of the lengths of its runs of one
repeated word.  Each of these indicators is scaled by the log ratio of its
frequencies in good and bad texts.  Dual coordinate descent then fits a linear
hinge-loss model to the scaled indicators, and a sigmoid turns its margins into
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polarmine.llm.tables import map_batches, utf8

BITS = 18
SIZE = 1 << BITS
LONGEST_RUN = 8
EPOCHS = 15
COST = 1.0


class Indicators:
    """Turns raw texts into the numbers of the indicators that they show."""

    def __init__(self):
        self.place = np.zeros(SIZE, np.int64)

    def __call__(self, raw: bytes) -> np.ndarray:
        units = np.frombuffer(b"\n" + raw + b"\n", np.uint8).astype(np.uint32)
        grams = (units[:-2] | units[1:-1] << np.uint32(8) | units[2:] << np.uint32(16)) * np.uint32(0x9E3779B1)
        grams >>= np.uint32(32 - BITS)
        order = np.arange(len(grams))
        self.place[grams] = order  # the last place of each gram
        distinct = grams[self.place[grams] == order]
        words = raw.split()
        same = list(map(eq, words, words[1:]))
        if any(same):
            longest = max(sum(run) for _, run in groupby(same))
            # The first numbers also stand for a few trigrams, which does no harm.
            distinct = np.union1d(distinct, np.arange(min(longest, LONGEST_RUN), dtype=np.uint32))
        return distinct


def descend(rows: list[np.ndarray], labels: np.ndarray, ratio: np.ndarray, seed: int = 7) -> np.ndarray:
    """Weights of the hinge-loss model by dual coordinate descent; a row's scaled indicators have unit length."""
    weights, duals = np.zeros(len(ratio)), np.zeros(len(rows))
    scale = [ratio[row] / max(np.linalg.norm(ratio[row]), 1e-9) for row in rows]
    share = np.where(labels > 0, (labels < 0).mean(), (labels > 0).mean()) * 2  # both classes weigh the same
    rng = np.random.default_rng(seed)
    for _ in range(EPOCHS):
        for i in rng.permutation(len(rows)):
            margin = labels[i] * weights[rows[i]].dot(scale[i])
            dual = min(max(duals[i] + 1 - margin, 0.0), COST * share[i])
            if dual != duals[i]:
                weights[rows[i]] += (dual - duals[i]) * labels[i] * scale[i]
                duals[i] = dual
    return weights


def sigmoid_fit(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through held-out margins, by Newton steps."""
    design = np.column_stack([margins, np.ones(len(margins))])
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    curve = np.array([1.0, 0.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(design @ curve, -30, 30)))
        slope = design.T @ (chance - target) + 1e-3 * curve
        curve -= np.linalg.solve(design.T @ (design * (chance * (1 - chance) + 1e-6)[:, None]) + 1e-3 * np.eye(2), slope)
    return float(max(curve[0], 1e-3)), float(curve[1])


def fit(rows: list[np.ndarray], good: np.ndarray) -> tuple[np.ndarray, float, float]:
    """Fit ratios and weights on four fifths of the rows and the sigmoid on the others."""
    held = np.arange(len(rows)) % 5 == 4
    if len(set(good[~held])) < 2 or len(set(good[held])) < 2:
        return np.zeros(SIZE, np.float32), 1.0, 1.0 if good.mean() >= 0.5 else -1.0
    seen = np.ones((2, SIZE))
    for row, label, out in zip(rows, good, held):
        if not out:
            seen[int(label), row] += 1
    seen /= np.array([[(~good[~held]).sum() + 2], [good[~held].sum() + 2]])
    ratio = np.log(seen[1] / seen[0])
    trained = np.flatnonzero(~held)
    weights = descend([rows[i] for i in trained], np.where(good[trained], 1.0, -1.0), ratio)
    model = margins_of([rows[i] for i in np.flatnonzero(held)], weights, ratio)
    return np.stack([weights, ratio]).astype(np.float32), *sigmoid_fit(model, good[held])


def margins_of(rows: list[np.ndarray], weights: np.ndarray, ratio: np.ndarray) -> np.ndarray:
    return np.array([weights[row].dot(ratio[row]) / max(np.linalg.norm(ratio[row]), 1e-9) for row in rows])


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    indicators, examples = Indicators(), []
    for batch in batches:
        examples += zip(batch.column("doc_id").to_pylist(), batch.column("quality").to_pylist(),
                        map(indicators, utf8(batch.column("text"))))
    examples.sort(key=lambda example: (example[0], example[1], len(example[2])))
    if examples:
        model, slope, offset = fit([row for _, _, row in examples], np.array([q == 1 for _, q, _ in examples]))
        yield pa.RecordBatch.from_arrays([pa.array([model.tobytes()]), pa.array([slope]), pa.array([offset])],
                                         ["model", "slope", "offset"])


def learn_quality(examples: DataFrame, labels: DataFrame, max_examples: int = 8000) -> tuple[np.ndarray, float, float]:
    """Fit the model to labelled texts.

    ``examples`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and ``quality``.
    Labels that are null are skipped.  At most ``max_examples`` labelled rows are
    used, chosen by a hash of the id, so one task can hold them on any corpus.
    """
    chosen = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "quality")
              .distinct().orderBy(F.xxhash64("doc_id"), "quality").limit(max_examples))
    # At most max_examples rows of two numbers are broadcast.
    texts = examples.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    fitted = texts.repartition(1).mapInArrow(_fit, "model binary, slope double, offset double").collect()
    if not fitted:
        return np.zeros((2, SIZE), np.float32), 1.0, 0.0
    model = np.frombuffer(fitted[0]["model"], np.float32)
    return np.resize(model, (2, SIZE)), fitted[0]["slope"], fitted[0]["offset"]


def _scorer(model: np.ndarray, slope: float, offset: float):
    weights, ratio, indicators = *model, Indicators()

    def score(texts: pa.Array) -> np.ndarray:
        rows = map(indicators, utf8(texts))
        margins = np.fromiter((weights[row].dot(ratio[row]) / max(np.linalg.norm(ratio[row]), 1e-9) for row in rows),
                              np.float64, len(texts))
        return 1 / (1 + np.exp(-np.clip(slope * margins + offset, -30, 30)))

    return score


def _score(*model):
    score = _scorer(*model)

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score(batch.column("text")))],
                                          ["doc_id", "score"])

    return convert


def score_quality(docs: DataFrame, model: tuple[np.ndarray, float, float]) -> DataFrame:
    """``doc_id`` and ``score``, the chance that a whole text is good, for every row.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null text
    counts as empty and is scored like one.
    """
    return map_batches(docs.select("doc_id", "text"), partial(_score, *model), "doc_id long, score double")


def _select(least: float, *model):
    score = _scorer(*model)

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pa.array(score(batch.column("text")) >= least))

    return convert


def select_good(docs: DataFrame, model: tuple[np.ndarray, float, float], least: float = 0.5) -> DataFrame:
    """The documents with a score of at least ``least``, with all their columns."""
    return map_batches(docs, partial(_select, least, *model), docs.schema)
