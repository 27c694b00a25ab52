"""Quality rules on words and on how well a public vocabulary fits a text.

A vocabulary spells ordinary prose in few tokens, rarely needs its byte
fallback, and uses many different tokens.  Symbols, shouting, word lists and
repetition move characters per token, the byte-fallback share or the token
entropy away from what is usual for a language.  Symbols take tokens but do not
count as characters, or runs of them would pass for ordinary words.  The usual
band of each language, or script where the language is unknown, is measured over
all documents: its median and quartiles, widened by a width for each measure.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polarmine.llm.stretches import spread
from polarmine.llm.tables import loaded, tokenizer_file, unused_name, with_results, written
from polarmine.llm.word_cache import WordIds

WHITE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
# How many quartile distances beyond the quartiles are still usual: about the narrowest bands that hold
# practically all clean texts of a labelled sample.
WIDTHS = {"chars_per_token": 3.0, "byte_share": 1.75, "entropy": 2.75}
MEASURES = tuple(WIDTHS)
MIN_WORDS = 50
SAMPLE_WORDS = 400
# So many documents give a language a band of its own.
LEAST_DOCS = 20
MEASURED = ("lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "script string, chars_per_token double, byte_share double, entropy double")
# First code points of Unicode ranges and the script that most letters from there on belong to.
SCRIPTS = {
    0x0000: "latin", 0x0370: "greek", 0x0400: "cyrillic", 0x0530: "armenian", 0x0590: "hebrew", 0x0600: "arabic",
    0x0900: "indic", 0x0E00: "thai", 0x0E80: "other", 0x10A0: "georgian", 0x1100: "hangul", 0x1200: "other",
    0x1E00: "latin", 0x1F00: "greek", 0x2000: "other", 0x3040: "kana", 0x3400: "han", 0xA000: "other",
    0xAC00: "hangul", 0xD7B0: "other", 0xF900: "han", 0xFB00: "other", 0x20000: "han",
}
STARTS, NAMES = np.array(list(SCRIPTS), np.uint32), list(SCRIPTS.values())


def script_of(text: str) -> str:
    """The script with the most characters, not counting ASCII unless there is nothing else."""
    if text.isascii():
        return "latin"
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    beyond = codes[codes > 0x7F]
    counts = np.bincount(np.searchsorted(STARTS, beyond, "right") - 1, minlength=len(NAMES))
    counts[0] += sum(map(str.isalpha, text)) - len(beyond) if counts.max() < len(codes) / 4 else 0
    return NAMES[int(counts.argmax())]


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a window of three words that the text has twice or more."""
    n = len(words)
    if n < 4:
        return 0
    number = dict(zip(words, range(n)))
    ids = np.fromiter(map(number.__getitem__, words), np.int64, n)
    pairs = ids[:-1] * n + ids[1:]
    if n > 2_000_000:  # three numbers of this size do not fit in 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * n + ids[2:]
    order = np.sort(windows)
    twice = order[1:][order[1:] == order[:-1]]
    if not twice.size:
        return 0
    begins = np.isin(windows, twice)
    covered = np.zeros(n, bool)
    for shift in range(3):
        covered[shift:n - 2 + shift] |= begins
    return int(covered.sum())


def load(path: str) -> tuple[WordIds, np.ndarray]:
    """The encoder of a SentencePiece model and which of its ids stand for single bytes."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    single = np.array([model.IsByte(i) for i in range(model.GetPieceSize())])
    return WordIds(lambda words: [np.array(ids, np.uint32).tobytes() for ids in model.encode(words, num_threads=1)]), single


def _measures(path: str):
    ids_of, single = loaded(load, path)

    def measure(text: str, ids: np.ndarray) -> tuple:
        raw = text.encode()
        words = raw.split()
        letters = len(text) - (len(raw) - len(raw.translate(None, WHITE)))
        symbols = len(raw) - len(raw.translate(None, SYMBOLS))
        lines = [line for line in raw.split(b"\n") if line.strip()]
        counts = np.unique(ids, return_counts=True)[1]
        entropy = float(np.log2(max(len(ids), 1)) - (counts * np.log2(counts)).sum() / max(len(ids), 1))
        return (len(words), letters, symbols, len(lines) - len(set(lines)), repeated_words(words), script_of(text),
                (letters - symbols) / len(ids) if len(ids) else 0.0, float(single[ids].mean()) if len(ids) else 0.0,
                entropy / np.log2(len(ids)) if len(ids) > 1 else 0.0)

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column("text")
        rows = [measure(value.as_py() or "", ids) for value, ids in zip(texts, spread(texts, ids_of))]
        kinds = [pa.int64()] * 5 + [pa.string()] + [pa.float64()] * 3
        columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
        return pa.RecordBatch.from_arrays(
            [batch.column("lang"), *columns],
            ["lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "script", *MEASURES])

    return convert


def _bands(measured: DataFrame, of: str) -> DataFrame:
    """The quartiles of each measure and the number of documents, for each language or script."""
    return measured.where(~F.col("base_failed")).groupBy(F.col(of).alias("of")).agg(
        F.count(F.lit(1)).alias("n"),
        *(F.percentile_approx(name, [0.25, 0.5, 0.75], 1000).alias(name) for name in MEASURES))


def _rated(docs: DataFrame, carry: list[str], name: str, vocabulary: str | None, widths: dict[str, float] | None) -> DataFrame:
    """The columns ``carry`` and a struct ``name`` of the measures and the decision for each document."""
    path = vocabulary or tokenizer_file("piece_bpe_32k.model")
    measured = with_results(docs, partial(_measures, path), MEASURED, name, carry)
    few = F.col(f"{name}.n_words") < MIN_WORDS
    repeated = 100 * F.col(f"{name}.n_repeat_words") > 50 * F.col(f"{name}.n_words")
    measured = written(measured.withColumn(name, F.col(name).withField("base_failed", few | repeated)), "quality-measures")
    alone = measured.select(f"{name}.*")
    by_lang, by_script = unused_name(docs, "by_lang"), unused_name(docs, "by_script")
    # One row for each language tag or script, however many documents there are.
    for of, bands in (("lang", by_lang), ("script", by_script)):
        own = _bands(alone, of).select(F.struct("*").alias(bands))
        measured = measured.join(F.broadcast(own), F.col(f"{name}.{of}") == F.col(f"{bands}.of"), "left")
    band = F.when(F.col(f"{by_lang}.n") >= LEAST_DOCS, F.col(by_lang)).otherwise(F.col(by_script))
    usual = F.lit(True)
    for measure, width in (WIDTHS | (widths or {})).items():
        spread = width * F.sqrt(1 + SAMPLE_WORDS / F.greatest(F.col(f"{name}.n_words"), F.lit(1)))
        low, middle, high = (band[measure][i] for i in range(3))
        least = F.greatest(middle / 100, F.lit(0.005))
        usual &= F.col(f"{name}.{measure}").between(low - spread * F.greatest(middle - low, least),
                                                    high + spread * F.greatest(high - middle, least))
    kept = ~F.col(f"{name}.base_failed") & F.coalesce(usual, F.lit(True))
    return measured.select(*(F.col(f"`{column}`") for column in carry), F.col(name).withField("kept", kept).alias(name))


def apply_quality_rules(docs: DataFrame, vocabulary: str | None = None,
                        widths: dict[str, float] | None = None) -> DataFrame:
    """Measure every document and decide which to keep.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``, which may be null; other columns
    are ignored.  A document fails the base rule with under 50 words, or if more than half of its words
    repeat earlier three-word windows.  The others are kept if each measure lies
    within the band of its language, or of its script where fewer than ``LEAST_DOCS``
    documents have the language: from the lower quartile less its width times
    the distance to the median, to the upper quartile plus the same on its side,
    with a distance of at least a hundredth of the median.  Texts of under a few
    hundred words get wider bands, as their measures vary more.  ``widths`` replaces
    the widths of the measures that it names.  ``entropy`` is a share of
    the highest possible value.  A null text has no words.  Every row gives a row.
    """
    rated = _rated(docs.select("doc_id", "text", "lang"), ["doc_id"], "rated", vocabulary, widths)
    return rated.select("doc_id", *(f"rated.{name}" for name in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "script", *MEASURES)))


def passing(docs: DataFrame, vocabulary: str | None = None, widths: dict[str, float] | None = None) -> DataFrame:
    """The documents that ``apply_quality_rules`` keeps, with all their columns."""
    name = unused_name(docs, "rated")
    return _rated(docs, docs.columns, name, vocabulary, widths).where(f"{name}.kept").drop(name)
