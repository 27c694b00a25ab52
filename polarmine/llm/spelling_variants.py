"""Spelling variants: words that differ by one letter, found over the nodes of two tries.

One trie holds the words read forward, the other holds them read backward.  A word
that leaves out position ``i`` is a pair of integers: the node of the letters before
``i`` and the backward node of the letters after it.  Two words with the same pair
differ in that letter only.  A word also has a pair for each gap between its letters;
where another word leaves out a letter and gets that pair, it has one letter more.
So neighbours meet in one equality join of integer pairs and no texts are compared.

At most one word and its one-letter variations share a pair, however large the
vocabulary is, so no group grows with the data.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from polarmine.llm.tables import map_batches, written

RUN = re.compile("[A-Za-zÀ-ÿ]+")
# Letters number 1 to 90: a to z, then À to ÿ.
LETTERS = {chr(c): n for n, c in enumerate([*range(97, 123), *range(0xC0, 0x100)], 1)}
BASE = len(LETTERS) + 1
PRIME = (1 << 61) - 1
# What a word does at a pair: nothing is left out; a letter is; the last of equal letters in a row is.
WHOLE, WITHOUT, WITHOUT_LAST = 0, 1, 2


def trie_nodes(letters: list[int]) -> list[int]:
    """Numbers of the nodes from the root down to the end of a word.

    A node's number is its path in base 91.  It is exact down to nine letters;
    deeper ones are taken modulo a prime of 61 bits.
    """
    return list(accumulate(letters, lambda node, letter: (node * BASE + letter) % PRIME, initial=0))


def node_pairs(word: str) -> list[tuple[int, int, int]]:
    """``before, after, kind`` for each letter that ``word`` can leave out and each gap that it has."""
    letters = [LETTERS[letter] for letter in word]
    before, after = trie_nodes(letters), trie_nodes(letters[::-1])[::-1]
    pairs = [(a, b, WHOLE) for a, b in zip(before, after)]
    # Leaving out any of several equal letters in a row gives the same word, which counts once.
    kinds = [WITHOUT if a == b else WITHOUT_LAST for a, b in zip(letters, [*letters[1:], 0])]
    return pairs + list(zip(before, after[1:], kinds))


def _count():
    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        runs, words = Counter(), Counter()
        for text in batch.column("text"):
            runs.update(RUN.findall(text.as_py() or ""))
        for run, n in runs.items():
            words[run.encode().lower()] += n  # lower-cases A to Z only
        return pa.RecordBatch.from_arrays(
            [pa.array(list(words), pa.binary()).cast(pa.string()), pa.array(list(words.values()), pa.int64())], ["word", "n"])

    return convert


def count_words(docs: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """``word, n`` for the runs of Latin letters in all texts, with A to Z in lower case."""
    counts = map_batches(docs.select("text"), _count, "word string, n long")
    return (counts.where(F.length("word") >= least_length).groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= least_count))


def _pairs():
    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [node_pairs(word) for word in batch.column("word").to_pylist()]
        columns = zip(*(pair for pairs in found for pair in pairs)) if found else ((), (), ())
        ids = np.repeat(batch.column("id").to_numpy(), [len(pairs) for pairs in found])
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), *(pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.int64(), pa.int8())))],
            ["id", "before", "after", "kind"])

    return convert


def near_words(words: DataFrame) -> DataFrame:
    """``id, n_near, best`` for every word with a neighbour.

    ``best`` is the smallest id among the neighbours, or null if all have larger ids
    than the word itself.
    """
    pairs = map_batches(words.select("id", "word"), _pairs, "id long, before long, after long, kind byte")
    same = Window.partitionBy("before", "after")
    kind, without, last = F.col("kind"), F.col("kind") > WHOLE, F.col("kind") == WITHOUT_LAST
    whole = F.max(F.when(kind == WHOLE, F.col("id"))).over(same)  # one word at most
    longer = F.sum(last.cast("int")).over(same)
    replaced = F.sum(without.cast("int")).over(same) - 1
    met = pairs.select(
        "id",
        F.when(without, replaced + F.when(last & whole.isNotNull(), 1).otherwise(0)).otherwise(longer).alias("n_near"),
        F.when(without, F.least(F.min(F.when(without, F.col("id"))).over(same), F.when(last, whole)))
        .otherwise(F.min(F.when(last, F.col("id"))).over(same)).alias("best"))
    return (met.where("n_near > 0").groupBy("id").agg(
        F.sum("n_near").alias("n_near"), F.min(F.when(F.col("best") < F.col("id"), F.col("best"))).alias("best")))


def follow_forms(forms: DataFrame) -> DataFrame:
    """``id, root`` for rows ``id, root`` that name the next form; each round doubles the steps taken."""
    while True:
        further = forms.select(F.col("id").alias("root"), F.col("root").alias("next"))
        forms = written(forms.join(further, "root", "left").select(
            "id", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        if forms.where("moved").isEmpty():
            return forms.select("id", "root")


def group_variants(docs: DataFrame, least_length: int = 5, least_count: int = 3, times: int = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every frequent word of the texts.

    ``docs`` needs ``text``; other columns are ignored and null texts have no words.
    Words are runs of Latin letters with at least ``least_length`` letters and
    ``least_count`` occurrences.  A word's form is its most frequent neighbour at one
    inserted, deleted or replaced letter, the first in code-point order of equally
    frequent ones, if that occurs at least ``times`` as often (2 or more); else it is null.
    ``root`` is where the forms lead to.
    """
    # Ids rise from the most frequent word on, so the best of some words has the smallest id.
    words = written(count_words(docs, least_length, least_count).orderBy(F.desc("n"), "word")
                    .withColumn("id", F.monotonically_increasing_id()), "frequent-words")
    best = words.select(F.col("id").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    linked = written(
        words.join(near_words(words), "id").join(best, "best", "left")
        .select("id", "n_near", *(F.when(F.col("form_n") >= times * F.col("n"), F.col(c)).alias(c)
                                  for c in ("best", "form", "form_n"))), "word-forms")
    roots = follow_forms(linked.where("best IS NOT NULL").select("id", F.col("best").alias("root")))
    named = roots.join(words.select(F.col("id").alias("root"), F.col("word").alias("root_word")), "root")
    return words.join(linked, "id", "left").join(named.select("id", "root_word"), "id", "left").select(
        "word", "form", F.coalesce("root_word", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
