"""Stream jobs over a landing folder: redeliveries, late rows, and a restart mid-feed."""

import datetime as dt

from polarmine.operators import corpus
from polarmine.operators.resources import EmoticonSets, TextResources
from polarmine.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 5, 1, 10, 0, 0)

# Comments made up for the test.  The second file redelivers comment 2 and
# carries comment 5, which arrives five hours after it was sent.
FIRST = [
    (1, T0, T0 + dt.timedelta(seconds=1), "web", "книгите добре :)"),
    (2, T0 + dt.timedelta(minutes=5), T0 + dt.timedelta(minutes=5, seconds=2), None, "лошо :( книгите"),
    (3, T0 + dt.timedelta(minutes=9), T0 + dt.timedelta(minutes=9, seconds=1), "ios", None),
]
SECOND = [
    FIRST[1],
    (4, T0 + dt.timedelta(hours=2), T0 + dt.timedelta(hours=2, seconds=3), "web", "добре добре =)"),
    (5, T0 + dt.timedelta(hours=1), T0 + dt.timedelta(hours=6), "email", "книгите :("),
]
RESOURCES = TextResources(stop_words=("и",), rules={"ите": "и"})
EMOTICONS = EmoticonSets(positive=(":)", "=)"), negative=(":(",))


def land(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMAS["comment_stream"]).coalesce(1).write.mode("append").parquet(folder)


def test_dedupe_reviews_by_projection_keeps_one_row_per_key(spark):
    rows = [(1, 5, "a"), (1, 5, "a"), (2, 4, "b")]
    df = spark.createDataFrame(rows, "review_id bigint, rating int, message string")
    assert sorted(tuple(r) for r in corpus.dedupe_reviews(df, columns=["rating"]).collect()) == [(1, 5), (2, 4)]
