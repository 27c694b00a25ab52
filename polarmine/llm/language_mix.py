"""Language identification of texts that may mix several languages.

A text is cut into short spans.  Each language gives a span a likelihood from
its letter trigrams, and expectation-maximisation finds the language
proportions that explain all spans best.  Languages are then added from the
largest proportion down, and each text gets the number of them that has the best
likelihood less a penalty for each language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polarmine.llm.tables import map_batches

BUCKETS = 1 << 14
SPAN = 48
ROUNDS = 15
PENALTY = 4.0
UNKNOWN = "und"


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For each UTF-16 unit: itself if it is a letter or half of a pair, else 0."""
    return np.array([c if 0xD800 <= c < 0xE000 or chr(c).isalpha() else 0 for c in range(1 << 16)], np.uint32)


def trigrams(text: str) -> np.ndarray:
    """Hashed trigrams of the lower-cased letters; anything between letters counts as one kind of gap."""
    units = letters()[np.frombuffer(f" {text.lower()} ".encode("utf-16-le"), np.uint16)]
    within = units[1:-1] > 0
    mixed = units[:-2] * np.uint32(0x9E3779B1) + units[1:-1] * np.uint32(0x85EBCA77) + units[2:] * np.uint32(0xC2B2AE3D)
    mixed ^= mixed >> np.uint32(15)
    return (mixed * np.uint32(0x27D4EB2F) >> np.uint32(18))[within]


def has_letter(text: str, grams: np.ndarray) -> bool:
    return grams.size > 0 and (text.isascii() or any(map(str.isalpha, text)))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            counts = np.bincount(trigrams(text.as_py()), minlength=BUCKETS)
            totals[lang] = totals.get(lang, 0) + counts
    for lang, counts in totals.items():
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(counts[used], pa.int64())],
            ["lang", "bucket", "n"])


def learn_languages(examples: DataFrame, per_language: int = 5000) -> tuple[list[str], np.ndarray]:
    """Languages and their log-likelihoods per trigram bucket.

    ``examples`` needs ``doc_id``, ``text`` and ``lang``; rows without text or
    language are skipped.  About ``per_language`` texts of each language are used,
    chosen by a hash of the id, so the fit costs the same on any corpus.  What
    comes back to the driver has at most ``BUCKETS`` numbers for each language.
    """
    usable = examples.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("doc_id", "lang", "text")
    sizes = usable.groupBy("lang").count().collect()  # one row per language
    if not sizes:
        return [], np.zeros((BUCKETS, 0), np.float32)
    names = sorted(row["lang"] for row in sizes)
    share = F.create_map(*(F.lit(value) for row in sizes
                           for value in (row["lang"], min(1.0, per_language / row["count"]))))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    counted = chosen.select("lang", "text").mapInArrow(_count, "lang string, bucket int, n long")
    counts = np.full((BUCKETS, len(names)), 0.1)
    for lang, bucket, n in counted.groupBy("lang", "bucket").agg(F.sum("n")).collect():
        counts[bucket, names.index(lang)] += n
    return names, np.log(counts / counts.sum(axis=0)).astype(np.float32)


def proportions(likelihood: np.ndarray, starts: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """EM over all texts at once: mixture weights and log-likelihood of each text.

    ``likelihood`` has a row per span, ``starts`` the first span of each text and
    ``begin`` the weights to start from.
    """
    spans = np.diff(np.append(starts, len(likelihood)))
    weights = begin
    for _ in range(ROUNDS):
        shares = likelihood * np.repeat(weights, spans, axis=0)
        shares /= shares.sum(axis=1, keepdims=True)
        weights = np.add.reduceat(shares, starts) / spans[:, None]
    explained = np.log((likelihood * np.repeat(weights, spans, axis=0)).sum(axis=1))
    return weights, np.add.reduceat(explained, starts)


def mixtures(texts: list[str], model: np.ndarray, penalty: float = PENALTY) -> np.ndarray:
    """Language proportions of each text; a row of zeros where it has no letter."""
    out = np.zeros((len(texts), model.shape[1]))
    rows, scores = [], []
    for row, text in enumerate(texts):
        grams = trigrams(text)
        if has_letter(text, grams) and model.shape[1]:
            rows.append(row)
            scores.append(np.add.reduceat(model[grams], np.arange(0, len(grams), SPAN)))
    if not rows:
        return out
    starts = np.cumsum([0, *map(len, scores[:-1])])
    logs = np.concatenate(scores).astype(np.float64)
    # Far below the best language a likelihood only needs to stay above zero.
    likelihood = np.exp(np.maximum(logs - logs.max(axis=1, keepdims=True), -60))
    full, _ = proportions(likelihood, starts, np.full((len(rows), model.shape[1]), 1 / model.shape[1]))
    place = np.argsort(np.argsort(-full, axis=1, kind="stable"), axis=1)
    best, best_value = full, np.full(len(rows), -np.inf)
    for size in range(1, model.shape[1] + 1):
        inside = np.where(place < size, np.maximum(full, 1e-6), 0)
        weights, value = proportions(np.maximum(likelihood, 1e-26), starts, inside / inside.sum(axis=1, keepdims=True))
        value -= penalty * size
        better = value > best_value
        best = np.where(better[:, None], weights, best)
        best_value = np.maximum(value, best_value)
    out[rows] = best
    return out


def _predict(names: list[str], model: np.ndarray):
    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = mixtures([value.as_py() or "" for value in batch.column("text")], model)
        top = found.argmax(axis=1) if names else np.zeros(len(found), int)
        score = found.max(axis=1, initial=0)
        return pa.RecordBatch.from_arrays([
            batch.column("doc_id"),
            pa.array([names[t] if s else UNKNOWN for t, s in zip(top, score)], pa.string()),
            pa.array(np.minimum(score, 1.0)),
            pa.array([[{"lang": names[j], "share": float(row[j])} for j in np.flatnonzero(row > 0.01)]
                      for row in found], pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))),
        ], ["doc_id", "lang_pred", "score", "mixture"])

    return convert


def identify_languages(docs: DataFrame, names: list[str], model: np.ndarray) -> DataFrame:
    """Predict the main language and the language mixture of every whole text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  ``score`` is
    the proportion of the main language.  A text that is null or has no letter is
    ``und`` with score 0, as is every text if no language was learned.  Every row
    gives a row.
    """
    return map_batches(docs.select("doc_id", "text"), partial(_predict, names, model),
                       "doc_id long, lang_pred string, score double, mixture array<struct<lang string, share double>>")
