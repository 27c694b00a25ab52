"""Periodic runs of words, found with string synchronising sets.

A run is a longest stretch of words that repeats itself with a period, at least
three times.  For each scale, a power of two, hashes of the windows of that many
words choose a few positions: those where a window has the smallest hash of its
surroundings.  Whether a position is chosen depends only on the words after it, so
positions one period apart are chosen together.  Two neighbouring chosen positions
with equal words after them propose their distance as a period, which is then
checked and extended word by word.

Stretches with a period far below the scale would flood the choice with equal
hashes.  They are left out of it: small periods are detected by direct comparison
and larger ones at the scales before.

A batch of texts is searched as one sequence, with a word of its own after each text.
"""

from __future__ import annotations

from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polarmine.llm.tables import map_batches, utf8

SMALLEST_SCALE = 4
REPEATS = 3


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hashes of pairs of hashes."""
    both = (a ^ a >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + b
    both = (both ^ both >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return both ^ both >> np.uint64(32)


def window_least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest value of each window of ``width``, by minima from both ends of blocks of that size."""
    size = -(-len(values) // width) * width
    blocks = np.full(size, np.iinfo(np.uint64).max, np.uint64)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    left = np.minimum.accumulate(blocks, axis=1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(right[:count], left[width - 1:width - 1 + count])


def stretches(equal: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begins and ends of the stretches of true values."""
    edges = np.flatnonzero(np.diff(np.r_[False, equal, False].view(np.int8)))
    return edges[::2], edges[1::2]


def extended(words: np.ndarray, at: np.ndarray, period: np.ndarray, step: int, limit: np.ndarray, block: int) -> np.ndarray:
    """Move each position in direction ``step``, to ``limit`` at most, while its word equals the one ``period`` later."""
    at, active = at.copy(), np.arange(len(at))
    while len(active):
        places = at[active, None] + step * np.arange(block)
        later = places + period[active, None]
        inside = (step * places < step * limit[active, None]) & (later < len(words))
        same = inside & (words[places * inside] == words[later * inside])
        moved = np.where(same.all(axis=1), block, same.argmin(axis=1))
        at[active] += step * moved
        active = active[moved == block]
    return at


def proposals(context: np.ndarray, chosen: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Chosen positions whose words next occur ``low`` to ``high - 1`` later, and that distance."""
    chosen = chosen[chosen < len(context)]
    order = np.argsort(context[chosen], kind="stable")
    at, same = chosen[order], context[chosen][order]
    distance = at[1:] - at[:-1]
    found = (same[1:] == same[:-1]) & (distance >= low) & (distance < high)
    return at[:-1][found], distance[found]


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """``start, end, period`` of every stretch that repeats at least three times, by start.

    ``words`` are numbers of words.  No text in it is longer than ``longest`` words.
    """
    found = [np.zeros((0, 3), np.int64)]
    for period in range(1, min(2 * SMALLEST_SCALE, longest // REPEATS + 1)):
        start, end = stretches(words[period:] == words[:-period])
        found.append(np.column_stack([start, end + period, np.full(len(start), period)]))
        found[-1] = found[-1][found[-1][:, 1] - found[-1][:, 0] >= REPEATS * period]
    scale, hashes = 1, mixed(words.astype(np.uint64), np.uint64(1))
    while 2 * REPEATS * scale <= longest:
        if scale >= SMALLEST_SCALE:
            found.append(runs_of_scale(words, hashes, scale, np.concatenate(found)))
        hashes = mixed(hashes[:-scale], hashes[scale:])
        scale *= 2
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A multiple of a stretch's period gives the same stretch again.
    return runs[np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1)]] if len(runs) else runs


def runs_of_scale(words: np.ndarray, hashes: np.ndarray, scale: int, known: np.ndarray) -> np.ndarray:
    """The runs with periods of 2 to 4 times ``scale``; ``hashes`` are those of windows of ``scale`` words."""
    if len(hashes) <= 3 * scale:
        return known[:0]
    small = known[(REPEATS * known[:, 2] <= scale) & (known[:, 1] - known[:, 0] >= scale)]
    periodic = np.zeros(len(hashes) + 1, np.int32)
    np.add.at(periodic, small[:, 0], 1)
    np.add.at(periodic, small[:, 1] - scale + 1, -1)
    ranks = np.where(np.cumsum(periodic)[:-1] > 0, np.iinfo(np.uint64).max, hashes)
    least = window_least(ranks, scale + 1)
    ends = (ranks[:len(least)] == least) | (ranks[scale:] == least)
    chosen = np.flatnonzero(ends & (least < np.iinfo(np.uint64).max))
    double = mixed(hashes[:-scale], hashes[scale:])
    contexts = (mixed(double[:-scale], hashes[2 * scale:]), 2, 3), (mixed(double[:-2 * scale], double[2 * scale:]), 3, 4)
    at, period = map(np.concatenate, zip(*(proposals(c, chosen, low * scale, high * scale) for c, low, high in contexts)))
    if not len(at):
        return known[:0]
    order = np.lexsort((at, period))
    at, period = at[order], period[order]
    # Proposals this close belong to one run; of those further apart, the words between them decide.
    apart = (period[1:] != period[:-1]) | (at[1:] - at[:-1] > 2 * scale)
    first, last, period = at[np.r_[True, apart]], at[np.r_[apart, True]], period[np.r_[True, apart]]
    limit = np.r_[np.where(period[1:] == period[:-1], first[1:], len(words)), len(words)]
    end = extended(words, last, period, 1, limit, scale)
    apart = (period[1:] != period[:-1]) | (end[:-1] < limit[:-1])
    first, end, period = first[np.r_[True, apart]], end[np.r_[apart, True]], period[np.r_[True, apart]]
    start = extended(words, first, period, -1, np.full(len(first), -1), scale) + 1
    runs = np.column_stack([start, end + period, period])
    return runs[runs[:, 1] - runs[:, 0] >= REPEATS * runs[:, 2]]


def runs_of_texts(texts: list[list[bytes]], least: int) -> list[np.ndarray]:
    """``start, length, period`` of each text's runs of at least ``least`` words, by start and period."""
    found: list[np.ndarray] = [np.zeros((0, 3), np.int64)] * len(texts)
    order = sorted((i for i, text in enumerate(texts) if len(text) >= least), key=lambda i: len(texts[i]))
    # Texts of similar length go together, as only long ones need the large scales.
    for _, similar in groupby(order, lambda i: len(texts[i]).bit_length()):
        together = list(similar)
        for i, runs in zip(together, runs_together([texts[i] for i in together], least)):
            found[i] = runs
    return found


def runs_together(texts: list[list[bytes]], least: int) -> list[np.ndarray]:
    """The same for texts that are searched as one sequence."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    begins = np.r_[0, np.cumsum(sizes + 1)]
    numbers = pa.array([word for text in texts for word in text], pa.binary()).dictionary_encode().indices.to_numpy()
    words = np.empty(begins[-1], np.int64)
    ends = begins[1:] - 1
    inside = np.ones(len(words), bool)
    inside[ends] = False
    words[inside], words[ends] = numbers, -1 - np.arange(len(texts))
    runs = find_runs(words, int(sizes.max()))
    runs = runs[runs[:, 1] - runs[:, 0] >= least]
    text = np.searchsorted(begins, runs[:, 0], "right") - 1
    rows = np.column_stack([runs[:, 0] - begins[text], runs[:, 1] - runs[:, 0], runs[:, 2]])
    rows = rows[np.lexsort((rows[:, 2], rows[:, 0], text))]
    return np.split(rows, np.searchsorted(text, np.arange(1, len(texts))))


def collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by single spaces, without those that only repeat a run's first period."""
    if len(runs):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0)]
    return b" ".join(words)


def _find(least: int):
    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [text.split() for text in utf8(batch.column("text"))]  # bytes split at ASCII white space only
        found = runs_of_texts(texts, least)
        rows = [[dict(zip(("start", "length", "period"), run)) for run in runs.tolist()] for runs in found]
        short = pa.array(map(collapsed, texts, found), pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, kind), short],
                                          ["doc_id", "runs", "collapsed"])

    return convert


def find_periodic_runs(docs: DataFrame, least: int = 24) -> DataFrame:
    """``doc_id, runs, collapsed`` for every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  ``runs`` lists
    the ``start, length, period`` of each longest stretch of at least ``least`` words
    that repeats its smallest period three times or more, by start and period.
    ``collapsed`` is the text without the repetitions: of each run the first period
    stays, and words are joined by single spaces.  A null text has no words.  Every row
    gives a row.
    """
    return map_batches(docs.select("doc_id", "text"), partial(_find, least),
                       "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """Per document the number of runs, the one with most repetitions, and digests of all runs and of the collapsed text."""
    # Fractions are compared by cross-multiplication, so that no rounding decides.
    best = F.expr("""aggregate(runs, CAST(NULL AS struct<start: bigint, length: bigint, period: bigint>), (best, run) ->
        IF(best IS NULL OR run.length * best.period > best.length * run.period, run, best))""")
    lines = F.expr("array_join(transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\\n')), '')")
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length DIV best.period").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
