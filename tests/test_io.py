"""Readers and writers: the XML export, tilde files and lexicon lines."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from polarmine.operators import dataset
from polarmine.sources import delimited, xml
from polarmine.sources.lines import number_lines

EXPORT = """<dump>
  <business>
    <id>1</id><name> Cafe </name><category>food</category>
    <cities><city>Sofia</city><city>Varna</city></cities>
    <reviews>
      <review><date>2016-01-28</date><user_id>7</user_id><rating>5</rating><message>Great food</message></review>
      <review><date>2016-01-29</date><user_id>8</user_id><rating></rating><message/></review>
      <review><date>2016-01-30</date><user_id>9</user_id><rating>4.5</rating><message>odd</message></review>
    </reviews>
  </business>
  <business><id>2</id><name>Spa</name><category>care</category><cities/><reviews/></business>
</dump>"""


def test_xml_export_reads_types_and_flattens(spark, tmp_path):
    path = tmp_path / "export.xml"
    path.write_text(EXPORT)
    businesses = xml.read_business_xml(spark, str(path))
    rows = {r["business_id"]: r for r in businesses.collect()}
    assert rows[1]["name"] == " Cafe " and rows[1]["cities"] == ["Sofia", "Varna"]
    assert rows[2]["cities"] is None and rows[2]["reviews"] is None
    typed = {r["business_id"]: r for r in dataset.type_businesses(businesses).collect()}
    assert [r["rating"] for r in typed[1]["reviews"]] == [5, -1] and typed[1]["bad_reviews"] == 1
    assert typed[2]["reviews"] == [] and typed[2]["cities"] == []
    flat = dataset.flatten_reviews(businesses).orderBy("review_pos").collect()
    assert [(r["user_id"], r["rating"], r["message"]) for r in flat] == [(7, 5, "Great food"), (8, -1, "")]
    bad = dataset.quarantined_reviews(businesses).collect()
    assert [(r["business_id"], r["position"], r["rating_text"]) for r in bad] == [(1, 2, "4.5")]


def test_quarantine_keeps_reviews_of_different_rows_of_a_business(spark):
    review = [("2016-01-30", 9, "4.5", "odd")]
    rows = [(1, "Cafe", review), (1, "Cafe", review), (1, "Cafe Two", review)]
    dump = spark.createDataFrame(rows, "business_id bigint, name string, reviews array<struct<"
                                 "review_date:string,user_id:bigint,rating:string,message:string>>")
    found = dataset.quarantined_reviews(dump, distinct_rows=True).collect()
    assert [tuple(row) for row in found] == [(1, 0, "4.5")] * 2
    assert dataset.quarantined_reviews(dump).count() == 3


# Messages made up for the test, holding the characters the format must survive.
AWKWARD = ['plain', 'a ~ tilde', 'say "hi"', '  padded  ', 'two\nlines', 'back\\slash', '~', '"', 'crlf\r\nend']


def test_tilde_files_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(i % 5 + 1, m) for i, m in enumerate(AWKWARD)], "rating int, message string")
    out = str(tmp_path / "labelled")
    delimited.write_delimited(df, out, ["rating", "message"])
    back = delimited.read_labeled(spark, out)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_labelled_reader_fails_fast(spark, tmp_path):
    path = tmp_path / "bad.txt"
    path.write_text("5~good\nfive~bad\n")
    with pytest.raises(Exception):
        delimited.read_labeled(spark, str(path)).collect()


def test_lexicon_lines_round_trip_in_rank_order(spark, tmp_path):
    ranked = spark.createDataFrame(
        [(f"t{i}", float(-i), i + 1) for i in range(50)], "term string, score double, rank int"
    ).repartition(5)
    out = str(tmp_path / "lexicon")
    delimited.write_lexicon(ranked, out, ["term", "score"])
    lines = number_lines(spark, out).orderBy("line_no").collect()
    assert [r["line"] for r in lines] == [f"t{i}\t{float(-i)}" for i in range(50)]


def test_resource_files_read_back(spark, tmp_path):
    from polarmine.operators import resources

    folder = tmp_path / "res"
    folder.mkdir()
    (folder / "stop.txt").write_text("и\nНЕ\n\nи\n")
    (folder / "rules.txt").write_text("ите ==> и 5\nен ==> е 3\nен ==> н 4\nnot a rule\n")
    (folder / "foreign.txt").write_text("a\t2.0\t1\t2\nb\t1.0\t3\t4\nc\t-1.0\t5\t6\nd\t-3.0\t7\t8\n")
    (folder / "translations.txt").write_text("Книгите\n \nкнигите\n")
    stops = sorted(r["word"] for r in delimited.read_stop_words(spark, str(folder / "stop.txt")).collect())
    assert stops == ["НЕ", "и"]
    rules = {r["suffix"]: r["replacement"] for r in delimited.read_stem_rules(spark, str(folder / "rules.txt")).collect()}
    assert rules == {"ите": "и", "ен": "н"}
    translated = resources.translate_lexicon(
        number_lines(spark, str(folder / "foreign.txt")), delimited.read_translations(spark, str(folder / "translations.txt")), rules
    )
    ranked = translated.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("score"), "line_no")))
    out = str(tmp_path / "translated")
    delimited.write_lexicon(ranked, out, ["term", "score", "extra1", "extra2"])
    back = {r["term"]: r["score"] for r in delimited.read_lexicon(spark, out).collect()}
    assert back == {"книги": -1.0}


def test_flattened_export_round_trips_through_tilde_files(spark, sf001, tmp_path):
    from polarmine.sources.tables import read_table

    flat = dataset.flatten_reviews(read_table(spark, sf001, "business_dump"))
    out = str(tmp_path / "flat")
    delimited.write_delimited(flat, out, ["user_id", "rating", "business_id", "message"])
    back = delimited.read_reviews(spark, out)
    # The reader skips reviews whose message is empty, as a flat review needs one.
    want = sorted(tuple(r) for r in flat.where("message != ''").select("user_id", "rating", "business_id", "message").collect())
    got = sorted(tuple(r) for r in back.collect())
    assert got == want
    assert any("~" in r[3] or '"' in r[3] for r in want)
