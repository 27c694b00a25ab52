"""Suffix-rule stemming as Spark expressions.

Stemming rule: let ``v`` be the 0-based index of the first vowel of a word;
a word without a vowel is unchanged.  Cut points ``i = v + 2 .. len - 1``
are tried in rising order, and at the first one whose tail ``word[i:]`` is a
rule suffix the stem is ``word[:i] + replacement``.  The longest matching
suffix therefore wins, and the first vowel and the character after it always
survive.  Lengths count code points.

Two equivalent implementations:

* ``stem_array`` / ``stem_word`` inline the rule table into the expression
  (suffix membership is a hash ``INSET``), so stemming is row-local and needs
  no shuffle.  Use it when the rule table is small enough to inline, which is
  the normal case for a language resource.
* ``stem_dictionary`` stems a table of distinct words by exploding their cut
  points and joining them with the rule table, for rule tables too large to
  inline.  Work grows with the number of distinct words, not occurrences.
"""

from __future__ import annotations

import zlib
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polarmine.functions import sqltext

# The vowels of the review language, in the order the stemmer lists them.
DEFAULT_VOWELS = "аъоуеиюя"
RULES_PER_BUCKET = 8


def vowel_class(vowels: str) -> str:
    """A Java regex character class matching any of ``vowels``."""
    escaped = "".join("\\" + ch if ch in "\\]^-[" else ch for ch in vowels)
    return f"[{escaped}]"


def _cut_points(word: Column, vowels: str) -> Column:
    """Allowed 0-based cut points of ``word``, or null when there are none."""
    first = F.char_length(F.regexp_extract(word, f"^[^{vowel_class(vowels)[1:]}*", 0)) + 1
    n = F.char_length(word)
    return F.when(first + 1 <= n - 1, F.sequence(first + 1, n - 1))


def _first_cut_sql(word: str, rules: Mapping[str, str], vowels: str) -> str:
    """SQL for the first allowed cut point whose tail is a rule suffix, else null.

    Suffixes are tried by length, the longest first.  Only where one fits is the rest
    searched for a vowel with a character behind it, which must survive.
    """
    by_length: dict[int, list[str]] = {}
    for suffix in sorted(rules):
        by_length.setdefault(len(suffix), []).append(suffix)
    survives = sqltext.string_literal(f"(?s){vowel_class(vowels)}.")
    tried = " ".join(
        f"WHEN substr({word}, -{n}) IN ({sqltext.string_list(by_length[n])}) "
        f"AND substr({word}, 1, char_length({word}) - {n}) RLIKE {survives} THEN char_length({word}) - {n}"
        for n in sorted(by_length, reverse=True))
    return f"CASE {tried} END"


def _replacement_sql(suffix: str, rules: Mapping[str, str]) -> str:
    """SQL for the replacement of a suffix, searched in one of many small maps.

    Spark looks a key up in a map by going through its entries, so a checksum
    of the suffix first picks the map with the few rules that share it.
    """
    buckets: list[dict[str, str]] = [{} for _ in range(len(rules) // RULES_PER_BUCKET + 1)]
    for known, replacement in rules.items():
        buckets[zlib.crc32(known.encode()) % len(buckets)][known] = replacement
    maps = ", ".join(sqltext.string_map(bucket) if bucket else "CAST(map() AS MAP<STRING, STRING>)" for bucket in buckets)
    picked = f"CAST(crc32(CAST({suffix} AS BINARY)) % {len(buckets)} AS INT) + 1"
    return f"try_element_at(element_at(array({maps}), {picked}), {suffix})"


def _apply_cut_sql(word: str, cut: str, rules: Mapping[str, str]) -> str:
    replacement = _replacement_sql(f"substr({word}, {cut} + 1)", rules)
    return f"CASE WHEN {cut} IS NULL THEN {word} ELSE concat(substr({word}, 1, {cut}), {replacement}) END"


def stem_word(word_sql: str, rules: Mapping[str, str], vowels: str = DEFAULT_VOWELS) -> Column:
    """Stem one string given as SQL text; the whole string is treated as one word."""
    if not rules:
        return F.expr(word_sql)
    return F.expr(
        f"transform(array({word_sql}), w_ -> {_apply_cut_sql('w_', _first_cut_sql('w_', rules, vowels), rules)})[0]"
    )


def applied_suffix(word_sql: str, rules: Mapping[str, str], vowels: str = DEFAULT_VOWELS) -> Column:
    """The rule suffix that stemming replaces in a word, or null if it is unchanged."""
    if not rules:
        return F.lit(None).cast("string")
    cut = _first_cut_sql("w_", rules, vowels)
    return F.expr(
        f"transform(array({word_sql}), w_ -> transform(array({cut}), c_ -> "
        f"CASE WHEN c_ IS NOT NULL THEN substr(w_, c_ + 1) END)[0])[0]"
    )


def stem_array(words_sql: str, rules: Mapping[str, str], vowels: str = DEFAULT_VOWELS) -> Column:
    """Stem every element of an array of words (SQL text), keeping order and repeats.

    The rule table is inlined: suffix membership is a hash set lookup and
    the replacement is looked up once per stemmed word.
    """
    if not rules:
        return F.expr(words_sql)
    cuts = f"transform({words_sql}, w_ -> {_first_cut_sql('w_', rules, vowels)})"
    return F.expr(f"zip_with({words_sql}, {cuts}, (w_, c_) -> {_apply_cut_sql('w_', 'c_', rules)})")


def stem_dictionary(
    words: DataFrame, rules: DataFrame, word_col: str = "word", vowels: str = DEFAULT_VOWELS
) -> DataFrame:
    """Stem a table of distinct words with a join against the rule table.

    ``rules`` has columns ``suffix`` and ``replacement`` with one row per
    suffix.  Returns ``word_col``, ``stem`` and ``suffix`` (the replaced
    suffix, null when the word is unchanged).  The candidate rows are one
    per allowed cut point; the join picks the matching suffixes and
    ``min_by`` keeps the earliest cut, i.e. the longest suffix.
    """
    w = F.col(word_col)
    candidates = words.select(w, F.explode(_cut_points(w, vowels)).alias("cut")).withColumn(
        "suffix", F.substr(w, F.col("cut") + 1)
    )
    matched = candidates.join(rules.select("suffix", "replacement"), "suffix")
    best = matched.groupBy(word_col).agg(
        F.min_by(F.struct("cut", "suffix", "replacement"), F.col("cut")).alias("best")
    )
    return (
        words.select(word_col)
        .join(best, word_col, "left")
        .select(
            w,
            F.when(F.col("best").isNull(), w)
            .otherwise(F.concat(F.substr(w, F.lit(1), F.col("best.cut")), F.col("best.replacement")))
            .alias("stem"),
            F.col("best.suffix").alias("suffix"),
        )
    )
