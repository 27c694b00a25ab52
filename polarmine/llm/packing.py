"""Packing of tokenised documents into fixed windows by non-negative least squares.

Documents are cut into full windows and one remainder each.  The histogram of
the remainders, which never has more entries than a window has tokens, is all
that the plan needs.  Shallow combinations of lengths that fill a window are
enumerated, non-negative least squares finds how often to repeat each so that
together they match the histogram, and the counts are rounded down.  What is
left is packed greedily, longest first with the best fit.  Each remainder then
finds its place by its rank among the remainders of its length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from polarmine.llm.stretches import spread
from polarmine.llm.tables import loaded, map_batches, tokenizer_file, written
from polarmine.llm.word_cache import LowerCaseWords

WINDOW = 2048
END_OF_DOCUMENT = 1
DEPTH = 6
SWEEPS = 40
PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, part int, rank long"


def load(path: str) -> LowerCaseWords:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return LowerCaseWords(Tokenizer.from_file(path))


def _pieces(path: str, window: int):
    ids_of, part = loaded(load, path), TaskContext.get().partitionId()
    seen = np.zeros(window + 1, np.int64)

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns: list[list] = [[] for _ in range(6)]
        for doc_id, ids in zip(batch.column("doc_id").to_pylist(), spread(batch.column("text"), ids_of)):
            ids = np.append(ids, np.uint32(END_OF_DOCUMENT)).astype("<u4", copy=False)
            for start in range(0, len(ids), window):
                piece = ids[start:start + window]
                row = (doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids), seen[len(piece)])
                seen[len(piece)] += 1
                for column, value in zip(columns, row):
                    column.append(value)
        arrays = [pa.array(column, pa.int64()) for column in columns]
        arrays.insert(5, pa.array(np.full(len(columns[0]), part, np.int32)))
        return pa.RecordBatch.from_arrays(
            arrays, ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "part", "rank"])

    return convert


def combinations(present: list[int], window: int) -> Iterator[dict[int, int]]:
    """Combinations ``k * a + b`` and ``k * a + b + c`` of present lengths that fill ``window``."""
    lengths = set(present)
    for a in present:
        for k in range(1, DEPTH):
            rest = window - k * a
            if rest <= 0:
                break
            if rest in lengths and rest != a:
                yield {a: k, rest: 1}
            b = next((b for b in (rest // 2 - k, rest // 3, rest // 5) if b in lengths and rest - b in lengths), None)
            if b and len({a, b, rest - b}) == 3:
                yield {a: k, b: 1, rest - b: 1}


def repeat_counts(columns: list[dict[int, int]], counts: np.ndarray) -> np.ndarray:
    """Non-negative least squares by coordinate descent: how often to use each combination."""
    rest = counts.astype(float).tolist()
    repeats = [0.0] * len(columns)
    norms = [sum(k * k for k in column.values()) for column in columns]
    for _ in range(SWEEPS):
        for j, column in enumerate(columns):
            step = max(sum(k * rest[a] for a, k in column.items()) / norms[j], -repeats[j])
            if step:
                repeats[j] += step
                for a, k in column.items():
                    rest[a] -= k * step
    return np.array(repeats)


def plan(counts: np.ndarray, window: int) -> list[tuple[list[int], int]]:
    """Patterns ``(lengths, repeats)`` that use every length exactly ``counts[length]`` times."""
    left = counts.copy()
    patterns = [([window], int(left[window]))] if left[window] else []
    left[window] = 0
    columns = list(combinations(np.flatnonzero(left).tolist(), window))
    for column, repeat in zip(columns, repeat_counts(columns, left)):
        times = min(int(repeat), *(int(left[a]) // k for a, k in column.items()))
        if times > 0:
            patterns.append(([a for a, k in column.items() for _ in range(k)], times))
            for a, k in column.items():
                left[a] -= k * times
    while left.any():
        lengths, space, free = [], window, left.copy()
        while space and (fit := np.flatnonzero(free[:space + 1])).size:
            lengths.append(int(fit[-1]))
            free[fit[-1]] -= 1
            space -= int(fit[-1])
        used = np.bincount(lengths, minlength=window + 1)
        times = int((left[used > 0] // used[used > 0]).min())
        patterns.append((lengths, times))
        left -= used * times
    return patterns


def slots(patterns: list[tuple[list[int], int]], window: int) -> list[tuple[int, int, int, int, int]]:
    """``(length, first rank, end rank, first sequence, offset)`` of every place in the patterns."""
    taken, places, sequence = [0] * (window + 1), [], 0
    for lengths, times in patterns:
        offset = 0
        for length in lengths:
            places.append((length, taken[length], taken[length] + times, sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    return places


def pack_documents(docs: DataFrame, vocabulary: str | None = None, window: int = WINDOW) -> DataFrame:
    """Cut and pack all documents into sequences of at most ``window`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null text
    counts as empty and consists of the end-of-document token.  Returns a row for each
    piece: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``.
    Repeated rows are packed as often as they occur.
    """
    path = vocabulary or tokenizer_file("word_bpe_49k.json")
    spark = docs.sparkSession
    pieces = written(map_batches(docs.select("doc_id", "text"), partial(_pieces, path, window), PIECE), "pieces")
    by_part = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    counts = np.zeros(window + 1, np.int64)
    for length, n in by_part.groupBy("length").agg(F.sum("n")).collect():  # at most one row per length
        counts[length] = n
    places = spark.createDataFrame(slots(plan(counts, window), window),
                                   "length long, low long, high long, sequence long, offset long")
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = by_part.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("begin"))
    ranked = pieces.join(begins, ["part", "length"]).withColumn("rank", F.col("rank") + F.col("begin"))
    # A plan has a few places per length whatever the number of documents.
    return (
        ranked.join(F.broadcast(places), "length")
        .where((F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high")))
        .select("doc_id", "start", "length", "ids_crc32", "doc_tokens",
                (F.col("sequence") + F.col("rank") - F.col("low")).alias("sequence_id"), "offset")
    )
