"""Text expressions: cleaning, tokenising, stop words, bigrams, emoticons.

Every function returns a ``Column`` and works on one row at a time, so the
text path is a narrow, shuffle-free projection that Spark pipelines with the
scan.  Sets of words are inlined as literals; Spark turns a long ``IN`` list
into a hash set (``INSET``) even inside lambda functions, so a lookup costs
the same for ten words or ten thousand.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from polarmine.functions import sqltext

# Maximal runs of Unicode letters (category L) and decimal digits (Nd).
TOKEN_PATTERN = r"[\p{L}\p{Nd}]+"

# One of : = ; then optionally one of o O - then one of D d ( ) [ ] / \ O p P.
EMOTICON_PATTERN = r"[:=;][oO-]?[Dd()\[\]/\\OpP]"

# Characters at or below U+0020 that Java's String.trim strips.
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+\z"
_CONTROL = r"[\x00-\x1f]"

def empty_strings() -> Column:
    """An empty ``array<string>`` literal."""
    return F.array().cast("array<string>")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_message(text: Column | str, joiner: str = "") -> Column:
    """Flatten a multi-line message onto one line.

    Splits on line feeds, strips each piece of leading and trailing
    characters at or below U+0020, deletes the remaining control characters
    and joins the pieces with ``joiner``.  The default joins with nothing,
    so the last word of a line fuses with the first word of the next.
    A null message becomes the empty string.
    """
    pieces = F.split(F.coalesce(_col(text), F.lit("")), "\n", -1)
    cleaned = F.transform(
        pieces,
        lambda p: F.regexp_replace(F.regexp_replace(p, _EDGE_CONTROL, ""), _CONTROL, ""),
    )
    return F.array_join(cleaned, joiner)


def tokenize(text: Column | str) -> Column:
    """Lower-case the text and keep every maximal run of letters and digits.

    A null text gives an empty array.
    """
    lowered = F.lower(F.coalesce(_col(text), F.lit("")))
    return F.regexp_extract_all(lowered, F.lit(TOKEN_PATTERN), F.lit(0))


def normalise_stop_words(words: Iterable[str | None]) -> list[str]:
    """Distinct non-empty stop words, lower-cased for comparison with tokens."""
    return sorted({w.lower() for w in words if w})


def remove_stop_words(tokens_sql: str, stop_words: Iterable[str]) -> Column:
    """Drop every token equal to a stop word; order and repeats are kept.

    ``tokens_sql`` is SQL text for an array of tokens (typically a column
    name).  ``stop_words`` must already be lower-cased (see
    ``normalise_stop_words``); tokens are lower-case by construction, so this
    compares ignoring case.
    """
    stops = list(stop_words)
    if not stops:
        return F.expr(tokens_sql)
    return F.expr(f"filter({tokens_sql}, t_ -> NOT t_ IN ({sqltext.string_list(stops)}))")


def bigrams(stems: Column | str) -> Column:
    """Adjacent pairs joined by one space; fewer than two stems give none."""
    s = _col(stems)
    n = F.size(s)
    pairs = F.zip_with(
        F.slice(s, 1, n - 1), F.slice(s, 2, n - 1), lambda a, b: F.concat(a, F.lit(" "), b)
    )
    return F.when(n > 1, pairs).otherwise(empty_strings())


def terms(stems: Column | str) -> Column:
    """Bag-of-words terms: the stems followed by their bigrams."""
    return F.concat(_col(stems), bigrams(stems))


def emoticons(text: Column | str) -> Column:
    """Left-to-right, non-overlapping, case-sensitive emoticon matches in raw text."""
    raw = F.coalesce(_col(text), F.lit(""))
    return F.regexp_extract_all(raw, F.lit(EMOTICON_PATTERN), F.lit(0))


def emoticons_sql(text_sql: str) -> str:
    """SQL text of ``emoticons`` for a text given as SQL text."""
    return f"regexp_extract_all(coalesce({text_sql}, ''), {sqltext.string_literal(EMOTICON_PATTERN)}, 0)"


def count_in(matches_sql: str, members: Iterable[str]) -> Column:
    """Number of elements of an array (SQL text) that belong to ``members``; repeats count."""
    items = list(members)
    if not items:
        return F.lit(0)
    return F.expr(f"size(filter({matches_sql}, m_ -> m_ IN ({sqltext.string_list(items)})))")


def split_value(seed: int, key: Column | str) -> Column:
    """Uniform value in [0, 1) from the first 8 hex digits of md5('<seed>:<key>').

    The value depends only on the seed and the key, never on partitioning,
    so a stratified split built on it is repeatable on any cluster.
    """
    text = F.concat(F.lit(f"{seed}:"), _col(key).cast("string"))
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("double") / F.lit(float(2**32))


def trim_space(text: Column | str) -> Column:
    """Strip leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(text), r"^\s+|\s+\z", "")
