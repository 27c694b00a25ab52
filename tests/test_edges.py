"""Edge cases of text, rules and files, and reuse of resources after a table changed; all texts are made up."""

import shutil

import pytest
from pyspark.sql import functions as F

from polarmine.functions import stemming, text
from polarmine.operators import resources
from polarmine.sources import delimited


def test_stemming_counts_code_points(spark):
    words = spark.createDataFrame([("кинте",), ("𝒳кинте",), ("👍 кинте",)], "word string")
    stems = [row[0] for row in words.select(stemming.stem_word("word", {"те": "а"})).collect()]
    assert stems == ["кина", "𝒳кина", "👍 кина"]


def test_rule_line_with_a_carriage_return_is_no_rule(spark):
    lines = spark.createDataFrame([(0, "ите ==> и 5\r"), (1, "ото ==> о 5")], "line_no long, line string")
    assert [row["suffix"] for row in resources.load_stem_rules(lines).collect()] == ["ото"]


def test_cleaning_keeps_a_space_before_a_next_line_character(spark):
    assert spark.range(1).select(text.clean_message(F.lit("food \u0085"))).first()[0] == "food \u0085"


@pytest.mark.parametrize("message", ["a\r\nb", "a\rb", "a\nb", 'a~"b'])
def test_messages_with_line_breaks_come_back(spark, tmp_path, message):
    delimited.write_delimited(spark.createDataFrame([(5, message)], "rating int, message string"),
                              str(tmp_path / "set"), ["rating", "message"])
    assert [tuple(row) for row in delimited.read_labeled(spark, str(tmp_path / "set")).collect()] == [(5, message)]
