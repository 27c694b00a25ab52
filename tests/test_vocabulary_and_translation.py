"""Vocabulary pruning and ids, bag of words, and lexicon translation."""

from pyspark.sql import functions as F

from polarmine.operators import resources, vocabulary
from polarmine.sources.lines import number_lines


def test_vocabulary_counts_occurrences_and_prunes(spark):
    docs = spark.createDataFrame(
        [(1, ["aa", "aa", "aa", "bb"]), (2, ["bb", "c", "c", "c"]), (3, ["bb", "dd"])], "id int, terms array<string>"
    )
    stops = spark.createDataFrame([("xx",)], "word string")
    vocab = {r["term"]: (r["freq"], r["term_id"]) for r in vocabulary.build_vocabulary(docs, stops).collect()}
    assert vocab == {"aa": (3, 0), "bb": (3, 1)}
    probe = spark.createDataFrame([(9, ["aa", "aa", "zz"]), (8, [])], "id int, terms array<string>")
    bow = {r["id"]: r["term_ids"] for r in vocabulary.bag_of_words(probe, "id", vocabulary.build_vocabulary(docs, stops)).collect()}
    assert bow == {9: [0], 8: []}


def test_vocabulary_drops_exact_stop_words(spark):
    docs = spark.createDataFrame([(1, ["ab"] * 3 + ["cd"] * 3)], "id int, terms array<string>")
    stops = spark.createDataFrame([("ab",), ("CD",)], "word string")
    terms = {r["term"] for r in vocabulary.build_vocabulary(docs, stops).collect()}
    assert terms == {"cd"}


def test_term_ids_are_dense_over_many_partitions(spark):
    docs = spark.createDataFrame([(i, [f"t{i % 500}"] * 3) for i in range(2000)], "id int, terms array<string>")
    vocab = vocabulary.build_vocabulary(docs.repartition(7), spark.createDataFrame([], "word string"))
    ids = sorted(r["term_id"] for r in vocab.collect())
    assert ids == list(range(500))


def lines(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "line_no bigint, line string")


def test_translation_pairs_lines_stems_and_keeps_repeats(spark):
    foreign = lines(spark, ["a\t2.0\t1\t2", "b\t1.0\t3\t4", "c\t-1.0\t5\t6", "d\t-3.0\t7\t8"])
    translations = lines(spark, ["Книгите", "   ", "книгите"])
    out = resources.translate_lexicon(foreign, translations, {"ите": "и"}).orderBy(F.desc("score")).collect()
    assert [(r["term"], r["score"], r["extra1"]) for r in out] == [("книги", 2.0, "1"), ("книги", -1.0, "5")]
    assert {r["term"]: r["score"] for r in resources.lowest_score_per_term(
        resources.translate_lexicon(foreign, translations, {"ите": "и"})).collect()} == {"книги": -1.0}


def test_foreign_lexicon_fields(spark):
    rows = resources.load_foreign_lexicon(lines(spark, ["#tag\t0.5\t1\t2", "@x\t-1", "y\tnan?\t1"])).orderBy("line_no").collect()
    assert [(r["term"], r["score"], r["extra1"], r["extra2"]) for r in rows] == [
        ("#tag", 0.5, "1", "2"), ("@x", -1.0, None, None), ("y", None, "1", None)]


def test_emoticon_lexicon_last_line_wins_and_score_is_trimmed(spark):
    lex = resources.load_emoticon_lexicon(lines(spark, [":P\t1", ":)\t 1", ":P\t-1", "\t1", "bad", ":(\tx"]))
    got = {r["term"]: r["score"] for r in lex.collect()}
    assert got == {":P": -1.0, ":)": 1.0, "": 1.0}


def test_number_lines_follows_file_order_across_splits(spark, tmp_path):
    folder = tmp_path / "text"
    folder.mkdir()
    expected = []
    for f in range(3):
        values = [f"file{f}-line{i}" for i in range(2000)]
        (folder / f"part-{f:05d}.txt").write_text("\n".join(values) + "\n")
        expected += values
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = [r["line"] for r in number_lines(spark, str(folder)).orderBy("line_no").collect()]
        nos = [r["line_no"] for r in number_lines(spark, str(folder)).collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == expected
    assert sorted(nos) == list(range(len(expected)))


def test_split_is_repeatable_and_merges_by_bag_union(spark):
    from polarmine.operators import dataset

    rows = [(i, 5 if i % 3 else 1, "m") for i in range(1, 400)]
    df = dataset.select_polar_reviews(spark.createDataFrame(rows, "review_id bigint, rating int, message string"))
    one = {r["review_id"]: r["split"] for r in dataset.stratified_split(df).collect()}
    other = {r["review_id"]: r["split"] for r in dataset.stratified_split(df.repartition(7)).collect()}
    assert one == other
    parts = [dataset.stratified_split(df).where(f"stratum = '{s}' AND split = 'training'") for s in ("negative", "positive")]
    merged = dataset.merge_strata(*parts, parts[0])
    assert merged.count() == sum(p.count() for p in parts) + parts[0].count()


def test_hashed_counters_lose_no_frequent_term(spark):
    rows = [([f"t{i}" for i in range(k, 400, k)],) for k in range(1, 60)] + [([],), (None,)]
    df = spark.createDataFrame(rows, "terms array<string>").repartition(4)
    stop_words = spark.createDataFrame([("t12",)], "word string")
    plain = vocabulary.build_vocabulary(df, stop_words).collect()
    assert sorted(plain) == sorted(vocabulary.build_vocabulary(df, stop_words, stored=True).collect())
    rare = vocabulary.term_counts(df).where("freq < 3").count()
    for bits in (7, 20):  # few counters, shared by many terms, and enough for each
        left = vocabulary.candidate_terms(df, 3, counter_bits=bits).groupBy("term").count()
        assert left.where("count >= 3").count() == vocabulary.term_counts(df).where("freq >= 3").count()
    assert rare > 0 and left.where("count < 3").count() == 0


def test_reviews_are_read_once_for_their_bag_of_words(spark):
    docs = spark.range(0, 77).select("id", F.when(F.col("id") % 2 == 0, F.array(F.lit("known"), F.lit("other"))).otherwise(
        F.array().cast("array<string>")).alias("terms"))
    entries = spark.createDataFrame([("known", 9, 4)], "term string, freq long, term_id int")
    bags = vocabulary.bag_of_words(docs, "id", entries)
    assert bags._jdf.queryExecution().optimizedPlan().toString().count("Range (0, 77") == 1
    assert {r["id"]: r["term_ids"] for r in bags.collect()} == {i: [] if i % 2 else [4] for i in range(77)}
