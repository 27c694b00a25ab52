"""PMI induction and the eight lexicon statistics, worked by hand."""

import pytest

from polarmine.operators import lexicon


def test_pmi_scores_and_cut(spark):
    counts = spark.createDataFrame(
        [("good", 6, 2), ("great", 6, 0), ("okay", 4, 3), ("awful", 0, 6), ("bad", 1, 5), ("rare", 3, 2)],
        "term string, pos_count bigint, neg_count bigint",
    ).where("pos_count + neg_count > 5")
    totals = lexicon.class_totals(counts).first()
    assert (totals["pos_total"], totals["neg_total"], totals["total"], totals["terms"]) == (17, 16, 33, 5)
    scores = {r["term"]: r["score"] for r in lexicon.pmi_lexicon(counts).collect()}
    expected = {"good": 1.497500, "great": 0.956931, "okay": 0.327575, "awful": -1.044394, "bad": -2.409391}
    assert scores.keys() == expected.keys()
    for term, score in expected.items():
        assert scores[term] == pytest.approx(score, abs=1e-6)
    assert scores["great"] < scores["good"]


def test_class_counts_count_occurrences_and_cut(spark):
    docs = spark.createDataFrame(
        [(5, ["a", "a", "a", "b"]), (1, ["a", "a", "a"]), (4, ["b"])], "rating int, stems array<string>"
    )
    got = {r["term"]: (r["pos_count"], r["neg_count"]) for r in lexicon.class_term_counts(docs).collect()}
    assert got == {"a": (3, 3)}


def test_totals_of_no_terms_are_zero(spark):
    empty = spark.createDataFrame([], "term string, pos_count bigint, neg_count bigint")
    row = lexicon.class_totals(empty).first()
    assert tuple(row) == (0, 0, 0, 0)


def test_lexicon_statistics(spark):
    lex = spark.createDataFrame([("good", 1.5), ("bad", -2.0), ("meh", 0.0), ("poor", -0.5)], "term string, score double")
    docs = spark.createDataFrame(
        [(1, "good bad meh xyz".split()), (2, "bad poor".split()), (3, "good good bad".split()), (4, ["xyz"]), (5, [])],
        "id int, stems array<string>",
    )
    rows = {r["id"]: tuple(r[c] for c in lexicon.STAT_NAMES) for r in lexicon.lexicon_features(docs, "id", lex).collect()}
    assert rows[1] == (2, 1, 0.0, 1.5, -2.0, -0.5, 1.5, 0.0)
    assert rows[2] == (0, 2, -0.5, 0.0, -2.5, -2.5, -0.5, 0.0)
    assert rows[3] == (2, 1, -2.0, 3.0, -2.0, 1.0, 1.5, 1.5)
    assert rows[4] == (0, 0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0)
    assert rows[5] == (0, 0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0)


def test_rank_is_dense_and_breaks_ties_by_term(spark):
    lex = spark.createDataFrame(
        [(f"t{i:03d}", float(i % 7)) for i in range(300)], "term string, score double"
    ).repartition(9)
    ranked = lexicon.rank_lexicon(lex).collect()
    ranks = sorted(r["rank"] for r in ranked)
    assert ranks == list(range(1, 301))
    order = sorted(ranked, key=lambda r: r["rank"])
    assert [(r["score"], r["term"]) for r in order] == sorted(
        ((r["score"], r["term"]) for r in ranked), key=lambda x: (-x[0], x[1])
    )
