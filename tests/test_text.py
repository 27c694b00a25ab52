"""Hand-worked cases for cleaning, tokens, stop words, stems, bigrams and emoticons."""

import pytest
from pyspark.sql import functions as F

from polarmine.functions import stemming, text
from polarmine.operators import corpus, resources

RULE_LINES = [
    "ите ==> и 5",
    "ните ==> н 9",
    "ата ==> а 7",
    "ото ==> о 1",
    "ен ==> е 3",
    "ен ==> н 4",
    "not a rule",
]


def one(spark, value, expr, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first()["out"]


@pytest.mark.parametrize(
    "raw, cleaned",
    [(" very good \n  food\t!\r\n", "very goodfood!"), ("\n", ""), (None, ""), ("a\x01b", "ab")],
)
def test_clean_message(spark, raw, cleaned):
    assert one(spark, raw, text.clean_message("v")) == cleaned


def test_clean_message_with_space_joiner(spark):
    assert one(spark, "very\ngood", text.clean_message("v", joiner=" ")) == "very good"


@pytest.mark.parametrize(
    "raw, words",
    [
        ("!!Не е ДОБРЕ, 5_звезди :D", ["не", "е", "добре", "5", "звезди", "d"]),
        ("...", []),
        ("", []),
        (None, []),
        ("ﬁne  café", ["ﬁne", "cafe"]),  # a ligature stays, a combining mark splits
    ],
)
def test_tokenize(spark, raw, words):
    assert one(spark, raw, text.tokenize("v")) == words


def test_stop_words_compare_ignoring_case_and_keep_repeats(spark):
    stops = text.normalise_stop_words(["НЕ", "е ", "", None, "и"])
    df = spark.createDataFrame([(["не", "е", "добре", "не", "и", "добре"],)], "w array<string>")
    assert df.select(text.remove_stop_words("w", stops).alias("f")).first()["f"] == ["е", "добре", "добре"]


@pytest.mark.parametrize(
    "stems, pairs",
    [(["не", "е", "добре"], ["не е", "е добре"]), (["супер"], []), ([], [])],
)
def test_bigrams(spark, stems, pairs):
    assert one(spark, stems, text.bigrams("v"), "v array<string>") == pairs


def rules_df(spark, lines):
    return resources.load_stem_rules(spark.createDataFrame(list(enumerate(lines)), "line_no bigint, line string"))


def test_rule_loading_keeps_well_formed_and_later_lines(spark):
    rules = {r["suffix"]: (r["replacement"], r["count"]) for r in rules_df(spark, RULE_LINES).collect()}
    assert rules == {"ите": ("и", 5), "ните": ("н", 9), "ата": ("а", 7), "ен": ("н", 4)}


def test_rule_loading_rejects_malformed_lines(spark):
    lines = [
        "# comment", "", "ите ==>и 5", "ите  ==> и 5", " ите ==> и 5", "ите ==> и 5 ", "ite ==> i 5",
        "ИТЕ ==> и 5", "ите ==>  5", "ите ==> и x", "ите ==> и 0", "ите ==> и 01", "ата ==> а 002",
    ]
    rules = {r["suffix"]: r["replacement"] for r in rules_df(spark, lines).collect()}
    assert rules == {"ата": "а"}


STEM_CASES = [
    ("отличните", "отличн"),
    ("книгите", "книги"),
    ("храната", "храна"),
    ("отличен", "отличн"),
    ("дните", "дните"),
    ("ската", "ската"),
    ("мястото", "мястото"),
    ("super", "super"),
    ("да", "да"),
    ("", ""),
]


def test_inline_stemming(spark):
    rules = {r["suffix"]: r["replacement"] for r in rules_df(spark, RULE_LINES).collect()}
    words = [w for w, _ in STEM_CASES]
    df = spark.createDataFrame([(words,)], "w array<string>")
    assert df.select(stemming.stem_array("w", rules).alias("s")).first()["s"] == [s for _, s in STEM_CASES]


def test_join_stemming_agrees_with_inline(spark):
    rules = rules_df(spark, RULE_LINES)
    words = spark.createDataFrame([(w,) for w, _ in STEM_CASES], "word string")
    got = {r["word"]: r["stem"] for r in stemming.stem_dictionary(words, rules).collect()}
    assert got == dict(STEM_CASES)


def test_stem_by_dictionary_keeps_order_and_empty_rows(spark):
    rules = rules_df(spark, RULE_LINES)
    df = spark.createDataFrame([(1, ["книгите", "да", "книгите"]), (2, [])], "id int, words array<string>")
    got = {r["id"]: r["stems"] for r in corpus.stem_by_dictionary(df, "id", "words", rules).collect()}
    assert got == {1: ["книги", "да", "книги"], 2: []}


def test_stem_word_treats_the_whole_string_as_one_word(spark):
    rules = {"ите": "и"}
    assert one(spark, "две книгите", stemming.stem_word("v", rules)) == "две книги"
    assert one(spark, "книгите ", stemming.stem_word("v", rules)) == "книгите "


EMOTICON_CASES = [
    (":))) :-(", [":)", ":-("], 1, 1),
    (":=) =[", ["=)", "=["], 1, 1),
    (";-) :d http://x", [";-)", ":d", ":/"], 0, 0),
    ("note:Data", [":D"], 1, 0),
    (None, [], 0, 0),
]


@pytest.mark.parametrize("raw, matches, pos, neg", EMOTICON_CASES)
def test_emoticons(spark, raw, matches, pos, neg):
    from polarmine.operators.features import emoticon_features
    from polarmine.operators.resources import EmoticonSets

    sets = EmoticonSets(positive=(":)", ":D", "=)"), negative=(":-(", "=["))
    df = spark.createDataFrame([(raw,)], "message string")
    row = emoticon_features(df.select("message", text.emoticons("message").alias("m")), sets).first()
    assert row["m"] == matches
    assert (row["pos_emoticons"], row["neg_emoticons"]) == (pos, neg)


def test_split_value_matches_known_hash(spark):
    value = one(spark, 7, text.split_value(42, "v"), "v bigint")
    assert value == 1409445407 / 2**32


def test_join_based_stop_word_removal_agrees_with_inline(spark):
    stop_rows = [("НЕ",), ("е ",), ("",), ("и",)]
    stops = spark.createDataFrame(stop_rows, "word string")
    docs = spark.createDataFrame(
        [(1, ["не", "е", "добре", "не", "и", "добре"]), (2, ["и"]), (3, [])], "id int, words array<string>"
    )
    inline = text.normalise_stop_words(r[0] for r in stop_rows)
    want = {r["id"]: r["f"] for r in docs.select("id", text.remove_stop_words("words", inline).alias("f")).collect()}
    got = {r["id"]: r["filtered"] for r in corpus.remove_stop_words_by_join(docs, "id", "words", stops).collect()}
    assert got == want == {1: ["е", "добре", "добре"], 2: [], 3: []}


@pytest.mark.parametrize(
    "word, stem, suffix",
    [
        ("каните", "канx", "ите"),  # the longer suffix would take the character after the vowel
        ("канините", "каниy", "ните"),
        ("бните", "бните", None),  # no vowel would survive
        ("ите", "ите", None),
        (None, None, None),
    ],
)
def test_a_shorter_suffix_is_cut_where_the_longest_would_take_too_much(spark, word, stem, suffix):
    rules = {"ните": "y", "ите": "x"}
    assert one(spark, word, stemming.stem_word("v", rules)) == stem
    assert one(spark, word, stemming.applied_suffix("v", rules)) == suffix
