"""Language resources: stop list, stem rules, emoticons, foreign lexicon.

Resources arrive as raw numbered lines (``line_no``, ``line``).  Parsing is
a projection plus, where the last line must win, one aggregation keyed by
the entry, so it runs distributed however large the files are.  Line
numbers make "the later line wins" explicit instead of depending on the
order in which partitions happen to be read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polarmine.functions import stemming, text

# A rule line: suffix, one white-space character, '==>', one white-space
# character, replacement, one white-space character, decimal count.
RULE_LINE = r"^([а-я]+)\s==>\s([а-я]+)\s([0-9]+)\z"


def load_stop_words(lines: DataFrame) -> DataFrame:
    """Distinct non-empty stop words exactly as stored."""
    return lines.select("word").where(F.col("word").isNotNull() & (F.col("word") != "")).distinct()


def load_stem_rules(lines: DataFrame, min_count: int = 2) -> DataFrame:
    """Well-formed rules with count >= ``min_count``; the largest line_no wins per suffix."""
    parsed = lines.where(F.col("line").rlike(RULE_LINE)).select(
        "line_no",
        F.regexp_extract("line", RULE_LINE, 1).alias("suffix"),
        F.regexp_extract("line", RULE_LINE, 2).alias("replacement"),
        F.regexp_extract("line", RULE_LINE, 3).alias("digits"),
    )
    # Compare the count as a digit string so that any length is exact.
    significant = F.regexp_replace("digits", "^0+", "")
    bound = str(min_count)
    at_least = (F.length(significant) > len(bound)) | (
        (F.length(significant) == len(bound)) & (significant >= bound)
    )
    kept = parsed.where(at_least).withColumn("count", F.col("digits").try_cast("bigint"))
    return kept.groupBy("suffix").agg(
        F.max_by(F.struct("replacement", "count", "line_no"), "line_no").alias("w")
    ).select("suffix", "w.replacement", "w.count", "w.line_no")


def load_emoticon_lexicon(lines: DataFrame) -> DataFrame:
    """``term<TAB>score`` lines; the score is trimmed; the largest line_no wins."""
    fields = F.split("line", "\t", -1)
    parsed = lines.select(
        "line_no",
        fields.getItem(0).alias("term"),
        F.size(fields).alias("n_fields"),
        text.trim_space(F.try_element_at(fields, F.lit(2))).try_cast("double").alias("score"),
    ).where((F.col("n_fields") >= 2) & F.col("score").isNotNull())
    return parsed.groupBy("term").agg(
        F.max_by(F.struct("score", "line_no"), "line_no").alias("w")
    ).select("term", "w.score", "w.line_no")


def load_foreign_lexicon(lines: DataFrame) -> DataFrame:
    """Four tab-separated fields per line, kept per line_no; missing fields are null."""
    fields = F.split("line", "\t", -1)
    return lines.select(
        "line_no",
        fields.getItem(0).alias("term"),
        F.try_element_at(fields, F.lit(2)).try_cast("double").alias("score"),
        F.try_element_at(fields, F.lit(3)).alias("extra1"),
        F.try_element_at(fields, F.lit(4)).alias("extra2"),
    )


def align_by_line(foreign_lines: DataFrame, translation_lines: DataFrame) -> DataFrame:
    """Pair line i of the lexicon with line i of the translations (inner join)."""
    source = foreign_lines.select("line_no", F.substring_index("line", "\t", 1).alias("source_term"))
    return source.join(
        translation_lines.select("line_no", F.col("line").alias("translation")), "line_no"
    )


def translate_lexicon(
    foreign_lines: DataFrame,
    translation_lines: DataFrame,
    rules: dict[str, str],
    vowels: str = stemming.DEFAULT_VOWELS,
) -> DataFrame:
    """Carry the foreign lexicon into the review language.

    Each translated line is lower-cased and stemmed as one whole string (so
    multi-word or padded entries keep their spaces and can never match a
    stem), blank translations are dropped, and score and the two extra
    fields come from the foreign line.  Repeated terms stay.
    """
    foreign = load_foreign_lexicon(foreign_lines).drop("term")
    pairs = foreign.join(translation_lines.select("line_no", F.col("line").alias("translation")), "line_no")
    kept = pairs.where(~F.col("translation").rlike(r"^\s*\z"))
    return kept.select(
        "line_no",
        stemming.stem_word("lower(translation)", rules, vowels).alias("term"),
        "score",
        "extra1",
        "extra2",
    )


def lowest_score_per_term(lexicon: DataFrame) -> DataFrame:
    """One row per term carrying the lowest score among its lines."""
    return lexicon.where(F.col("score").isNotNull()).groupBy("term").agg(F.min("score").alias("score"))


@dataclass(frozen=True)
class TextResources:
    """The small language resources that text analysis inlines.

    ``stop_words`` are lower-cased; ``rules`` maps suffix to replacement.
    """

    stop_words: tuple[str, ...]
    rules: dict[str, str]
    vowels: str = stemming.DEFAULT_VOWELS

    @staticmethod
    def collect(stop_words: DataFrame, rules: DataFrame, vowels: str = stemming.DEFAULT_VOWELS) -> "TextResources":
        """Collect the loaded stop list and rule table; both describe a language and do not grow with its texts."""
        words = stop_words.select("word").collect()
        rule_rows = rules.select("suffix", "replacement").collect()
        return TextResources(
            stop_words=tuple(text.normalise_stop_words(r[0] for r in words)),
            rules={r[0]: r[1] for r in rule_rows},
            vowels=vowels,
        )


@dataclass(frozen=True)
class EmoticonSets:
    """Emoticons scoring exactly +1 and exactly -1."""

    positive: tuple[str, ...]
    negative: tuple[str, ...]

    @staticmethod
    def collect(lexicon: DataFrame) -> "EmoticonSets":
        rows = lexicon.select("term", "score").collect()
        return EmoticonSets(
            positive=tuple(sorted(r[0] for r in rows if r[1] == 1.0)),
            negative=tuple(sorted(r[0] for r in rows if r[1] == -1.0)),
        )
