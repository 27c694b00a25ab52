"""Words looked up in tables that are too large to send to every task."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from polarmine.operators import lookup


@pytest.fixture
def occurrences(spark):
    """A word of every text, another one that no table knows, rare words and texts without words."""
    texts = [(i, ["often", "unknown", f"rare{i % 50}"] if i % 3 else []) for i in range(3000)]
    df = spark.createDataFrame(texts, "id int, words array<string>")
    return df.select("id", F.posexplode_outer("words").alias("pos", "term"))


@pytest.fixture
def scores(spark):
    entries = [("often", 1.5), ("absent", 2.0)] + [(f"rare{i}", float(-i)) for i in range(0, 50, 2)]
    return spark.createDataFrame(entries, "term string, score double")


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("small", [lookup.SMALL_TABLE, 0])
def test_look_up_equals_a_dictionary(occurrences, scores, how, small):
    known = dict(scores.collect())
    expected = Counter((r["id"], r["pos"], r["term"], known.get(r["term"])) for r in occurrences.collect()
                       if how == "left" or r["term"] in known)
    found = lookup.look_up(occurrences, scores, "term", ["id", "pos"], how, small=small)
    assert Counter(map(tuple, found.select("id", "pos", "term", "score").collect())) == expected


def test_frequent_words_meet_in_no_single_task(spark, occurrences, scores):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.shuffle.partitions": "16"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = lookup.look_up(occurrences, scores, "term", ["id", "pos"], small=0)
        placed = found.groupBy("term", F.spark_partition_id().alias("task")).count().collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    for word, rows in (("often", 2000), ("unknown", 2000), (None, 1000)):
        assert max(r["count"] for r in placed if r["term"] == word) < rows / 3


def test_an_empty_table_is_small(scores):
    assert lookup.is_small(scores.limit(0), "term", 0)
    assert not lookup.is_small(scores, "term", 100)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_copies_of_a_large_table_are_never_broadcast(occurrences, scores, how):
    found = lookup.look_up(occurrences, scores, "term", ["id", "pos"], how, small=0)
    found.collect()
    assert "SortMergeJoin" in found._jdf.queryExecution().executedPlan().toString()
