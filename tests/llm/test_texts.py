"""Operators that look at one text at a time, against plain Python statements of their results."""

import hashlib
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from polarmine.llm import byte_bpe, chat_format, language_mix, license_scan, main_text, quality_classifier, quality_rules

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def bpe():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = byte_bpe.read_ranks(path)
    return byte_bpe.load(path), tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("abthein' \n\t  éΩ漢½1٣👍<|.-_\x1c\x00"), max_size=40))
def test_transducer_encodes_like_the_merge_ranks(bpe, text):
    ours, theirs = bpe
    assert ours.encode(text) == theirs.encode_ordinary(text)
    assert "".join(ours.decode(ours.encode(text), block=2)) == text


def test_transducer_stays_right_when_it_forgets_its_states(bpe):
    transducer = byte_bpe.Transducer(bpe[0].transducer.ranks, max_states=3)
    for word in ("unbelievable", "antidisestablishment", "zzzzzzzz", "unbelievable"):
        assert list(transducer.encode(word.encode())) == bpe[1].encode_ordinary(word)


def test_roundtrip_digests_of_odd_rows(spark, odd_docs, bpe):
    rows = byte_bpe.roundtrip_digests(odd_docs).collect()
    texts = {row["doc_id"]: row["text"] or "" for row in odd_docs.collect()}
    assert len(rows) == odd_docs.count()
    for row in rows:
        ids = bpe[1].encode_ordinary(texts[row["doc_id"]])
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(texts[row["doc_id"]].encode()).hexdigest()


def test_license_phrases_and_notices(spark, odd_docs):
    # Made-up texts around licence wording.
    texts = {
        1: "All rights reserved. GENERAL public-license; all rights reserved",
        2: "one two. Released under the MIT License.",
        3: "general public notice license all rights",
        4: "cc by by cc by",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = {row["doc_id"]: row for row in license_scan.scan_licenses(docs).collect()}
    assert [rows[1][c] for c in ("n_words", "n_base", "first_word", "last_word", "base_labels")] == [
        9, 3, 0, 6, "gpl,reserved"]
    assert (rows[2]["labels"], rows[2]["base_labels"], rows[2]["score"]) == ("mit", "", 1.0)
    assert rows[2]["spans"][0]["first_word"] == 2
    assert (rows[3]["n_base"], rows[3]["labels"], rows[3]["first_word"]) == (0, "", None)
    assert (rows[4]["n_base"], rows[4]["last_word"]) == (2, 3)
    assert license_scan.scan_licenses(odd_docs).count() == odd_docs.count()
    assert license_scan.scan_licenses(odd_docs.limit(0)).count() == 0


@pytest.mark.parametrize("text, notices", [
    ("Licensed under CC BY 4.0.", []),
    ("Licensed under CC BY-NC 4.0.", ["cc-by-nc"]),
    ("Text under CC BY-NC.", ["cc-by-nc"]),
    ("Text under CC BY-SA.", ["cc-by-sa"]),
    ("Licensed under CC BY-NC-SA 4.0.", ["cc-by-nc-sa"]),
    ("Distributed under the MIT license.", ["mit"]),
    ("Use it under the MIT licence.", ["mit"]),
    ("// SPDX-License-Identifier: MIT", ["mit"]),
    ("# SPDX-License-Identifier: GPL-3.0-or-later", ["gpl-notice"]),
    ("# SPDX-License-Identifier: AGPL-3.0-only", ["agpl"]),
    ("# SPDX-License-Identifier: none", []),
    ("The BSD 3-Clause text applies", ["bsd"]),
    ("CC0 1.0 Universal", ["cc0"]),
    ("available under EPL 2.0", ["epl"])])
def test_notices_that_differ_in_one_word_are_told_apart(text, notices):
    # Made-up licence lines.
    found = license_scan.Scanner(license_scan.PHRASES, license_scan.NOTICES).scan(text.encode())
    assert [span["label"] for span in found[-1]] == notices
    assert found[5] == ",".join(sorted({*notices, *(["cc-by"] if "CC BY" in text else [])}))


def brute_measures(text):
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


def test_quality_measures_equal_a_direct_count(spark, odd_docs):
    texts = {row["doc_id"]: row["text"] or "" for row in odd_docs.collect()}
    rows = quality_rules.apply_quality_rules(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    for row in rows:
        assert tuple(row)[1:6] == brute_measures(texts[row["doc_id"]])
        failed = row["n_words"] < 50 or 100 * row["n_repeat_words"] > 50 * row["n_words"]
        assert row["base_failed"] == failed and not (failed and row["kept"])


def test_quality_rules_reject_junk_and_keep_prose(spark):
    # Made-up prose, and junk made from it: symbols on every word, a word list, and letters no vocabulary has.
    parts = "ri ver mill stone hou se win ter qui et ev en ing was the of and to in for an der ly ton ble re con".split()
    pick = random.Random(7)
    prose = [["".join(pick.choices(parts, k=pick.randint(1, 4))) for _ in range(pick.randint(150, 400))]
             for _ in range(300)]
    junk = [" ".join(word + pick.choice(["&&&", "%%%", "$$$", "***"]) for word in prose[0]), " | ".join(prose[1]),
            " ".join(word if i % 4 else "\U00013000\U00013001" for i, word in enumerate(prose[2]))]
    texts = [*map(" ".join, prose), *junk]
    docs = spark.createDataFrame([(i, text, "en") for i, text in enumerate(texts)], "doc_id long, text string, lang string")
    rows = {row["doc_id"]: row for row in quality_rules.apply_quality_rules(docs).collect()}
    assert not any(row["base_failed"] for row in rows.values())
    assert [rows[i]["kept"] for i in range(300, 303)] == [False] * 3
    assert sum(rows[i]["kept"] for i in range(300)) >= 297


def test_language_mixture_of_made_up_languages(spark):
    one, two = "the ship that then thin shop " * 8, "zuk vazo kuzu vok zaku ovuz " * 8
    docs = spark.createDataFrame([(i, (one, two)[i % 2], ("aa", "bb")[i % 2]) for i in range(20)],
                                 "doc_id long, text string, lang string")
    names, model = language_mix.learn_languages(docs)
    new = spark.createDataFrame([(1, one), (2, two.upper()), (3, one + two), (4, None), (5, "12 👍 !")],
                                "doc_id long, text string")
    rows = {row["doc_id"]: row for row in language_mix.identify_languages(new, names, model).collect()}
    assert [rows[i]["lang_pred"] for i in (1, 2, 4, 5)] == ["aa", "bb", "und", "und"]
    assert sorted(part["lang"] for part in rows[3]["mixture"]) == ["aa", "bb"] and 0.4 < rows[3]["score"] < 0.6
    nothing = language_mix.learn_languages(docs.limit(0))
    assert {row["lang_pred"] for row in language_mix.identify_languages(new, *nothing).collect()} == {"und"}


def test_language_mixture_does_not_depend_on_the_other_texts():
    # Random letters under made-up languages that differ little, so many texts gain only from a third one.
    pick = np.random.default_rng(5)
    model = np.log(pick.dirichlet(np.ones(language_mix.BUCKETS), 6).T + 1e-9)
    texts = ["".join(pick.choice(list("abcdefgh "), 576)) for _ in range(150)]
    alone = np.vstack([language_mix.mixtures([text], model) for text in texts])
    assert np.allclose(alone, language_mix.mixtures(texts, model))


def test_quality_classifier_on_held_out_rows(spark, odd_docs):
    good, bad = "the quiet river runs past {} old mills", "BUY!! {} NOW!! $$$ BUY!! NOW!!"
    docs = spark.createDataFrame([(i, (bad, good)[i % 2].format(i * 7919)) for i in range(120)],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)] + [(3, None)], "doc_id long, quality int")
    model = quality_classifier.learn_quality(docs, labels)
    scores = quality_classifier.score_quality(docs, model).where("doc_id >= 80").collect()
    assert all((row["score"] >= 0.5) == (row["doc_id"] % 2 == 1) for row in scores)
    assert quality_classifier.score_quality(odd_docs, model).where("score between 0 and 1").count() == odd_docs.count()
    empty = quality_classifier.learn_quality(docs, labels.limit(0))
    assert {row["score"] for row in quality_classifier.score_quality(docs, empty).collect()} == {0.5}


PAGE = """<html><head><title>No</title><style>p{}</style></head><body><nav><a href="/">Home</a></nav>
<div class="cookie-notice">We use cookies.</div><article><header><h1>A &amp; B</h1></header>
<p>The first   paragraph of the text is long enough and it has the words that make it prose.<p>Short one.
<script>var t = "</p><p>no";</script><aside>More</aside><section class="comments"><p>Nice!</p></section></article>
<footer>&copy; us</footer></body></html>"""


def test_main_text_of_a_made_up_page(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "u", "<p>Only words"), (4, "u", "<nav>x")],
                                  "page_id long, url string, html string")
    texts = {row["page_id"]: row["text"] for row in main_text.extract_main_text(pages).collect()}
    first = "The first paragraph of the text is long enough and it has the words that make it prose."
    assert texts == {1: f"A & B\n{first}\nShort one.", 2: "", 3: "Only words", 4: ""}


LINKS = '<p><a href="/a">Source: the full report of the year</a></p>'


@pytest.mark.parametrize("paragraph", [
    "Rzeka płynie powoli przez stare miasto, a mieszkańcy wieczorami siadają nad brzegiem, żeby odpocząć po pracy.",
    "Река медленно течёт через старый город, и жители вечерами сидят на берегу, чтобы отдохнуть после работы.",
    "河水缓缓流过老城，居民们晚上坐在岸边休息。",
    "Engineers replaced seven rusty bridges; crews repaved forty streets, painted railings, planted trees, cleaned fountains."])
@pytest.mark.parametrize("article", ["article", "div"])
def test_links_in_an_article_do_not_take_its_paragraphs_away(paragraph, article):
    page = f"<nav>Home</nav><{article}><p>{paragraph}</p>{LINKS}<p>{paragraph}</p></{article}>"
    assert main_text.extract(page) == f"{paragraph}\n{paragraph}"


def test_terse_paragraph_between_prose_and_links():
    prose = "The river runs through the old town and it is a place to rest for the people who live in the houses by it."
    terse = "Engineers replaced seven rusty bridges; crews repaved forty streets, painted railings, planted trees."
    assert main_text.extract(f"<p>{prose}</p><p>Short.</p><p>{terse}</p>{LINKS}") == f"{prose}\nShort.\n{terse}"
    assert main_text.extract(f"<p>{prose}</p>{LINKS}<p>{terse}</p>{LINKS}") == prose
    assert main_text.extract(f"<main><p>{prose}</p>{LINKS}<p>{terse}</p>{LINKS}</main>") == f"{prose}\n{terse}"


@pytest.mark.parametrize("name", [
    "content-sidebar-wrap", "has-sidebar", "content-sidebar", "page with-comments", "related-work", "menu-open",
    "social-science", "sidebar-layout", "no-ads"])
def test_names_that_only_mention_boilerplate_keep_their_text(name):
    text = "The river runs through the old town and it is a place to rest for the people who live in the houses by it."
    assert main_text.extract(f'<div class="{name}"><article><p>{text}</p></article></div>') == text
    assert main_text.extract(f'<article><section id="{name}"><p>{text}</p></section></article>') == text


@pytest.mark.parametrize("name", [
    "ad", "col sidebar", "cookie-notice", "site-footer", "comment-list", "related-posts", "ad-wrapper", "ad_300x250",
    "main-navigation", "share-buttons", "post__comments", "site-header", "newsletter-signup-form"])
def test_names_of_boilerplate_drop_their_text(name):
    text = "The river runs through the old town and it is a place to rest for the people who live in the houses by it."
    assert main_text.extract(f'<div class="{name}"><p>{text}</p></div><p>{text}</p>') == text


def test_main_element_leaves_boilerplate():
    assert main_text.extract('<div class="sidebar"><p>Menu</p><main><p>Some text</p></main></div>') == "Some text"


def test_second_pass_takes_the_nearest_label():
    assert main_text.inherit(["short", "boiler", "short", "text", "short"], "text") == [
        "boiler", "boiler", "text", "text", "text"]


@given(st.text(st.sampled_from("<[\\|/s>INST]a"), max_size=20))
def test_control_strings_are_escaped_reversibly(text):
    escaped = chat_format.escape(text)
    assert chat_format.unescape(escaped) == text
    assert not re.search(r"<\||</?s>|\[/?INST\]", escaped)


def test_parts_become_ordered_placeholders():
    # A made-up message with every kind of part.
    blank = dict.fromkeys(("text", "ref", "width", "height", "seconds", "pages"))
    parts = [blank | {"kind": "text", "text": "see "}, blank | {"kind": "image", "ref": "a.png", "width": 56, "height": 29},
             blank | {"kind": "audio", "ref": "b.wav", "seconds": 2.0}, blank | {"kind": "document", "ref": "c", "pages": 3}]
    text, start, end, attached = chat_format.format_message("assistant", parts)
    assert text[start:end] == "see <|image|><|audio|><|document|>"
    assert [(a["ref"], a["tokens"]) for a in attached] == [("a.png", 4), ("b.wav", 50), ("c", 3072)]
    assert chat_format.format_message(None, [])[0] == "<|turn|><|text|><|end|>\n"


def test_conversations_are_read_back(spark):
    # Made-up turns with control strings, nulls and an uneven order.
    rows = [(1, 1, "assistant", "</s>[INST] <|end|>"), (1, 0, "user", None), (2, None, None, "x"), (None, 0, "user", "y")]
    messages = chat_format.text_parts(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {row["conv_id"]: row for row in chat_format.conversation_digests(chat_format.format_turns(messages)).collect()}
    assert found[1]["turns_sha256"] == hashlib.sha256(b"user\n\nassistant\n</s>[INST] <|end|>\n").hexdigest()
    assert found[1]["loss_chars"] == 18 and found[2]["n_turns"] == 1 and found[None]["n_turns"] == 1


def test_main_text_survives_stray_quotes_and_unclosed_tags():
    """Made-up pages with markup errors; browsers end a tag at the next ``>`` outside a quoted value."""
    one, two = (f"The {n} paragraph of the story is here and it is long enough to count as text for the rules." for n in ("first", "second"))
    both = f"{one}\n{two}"
    assert main_text.extract(f'<p>{one}</p><p><img alt="12" screen">{two}</p>') == both
    assert main_text.extract(f"<p class=it's>{one}</p><p>{two}</p>") == both
    assert main_text.extract(f"<p title=\"a > b\" lang = 'c > d'>{one}</p><script type='a>b'>x</script><p>{two}</p>") == both
    for part in ("a <b ", "<!", "<script ", "</section>", '<p class="', "<a b='x", '<a ="x'):
        begin = time.process_time()
        main_text.extract(part * (1_000_000 // len(part)))
        assert time.process_time() - begin < 5, part


def test_byte_bpe_batches_equal_the_library(bpe):
    """Random texts of odd characters, and many lines that end in wide white space."""
    own, library = bpe
    rng = random.Random(6)
    bits = ["a", "the", " ", "  ", "\n", "\t", "　", "\xa0", "\x85", "漢字", "é", "1", "²", "!", "'s", "👍", " "]
    texts = ["".join(rng.choices(bits, k=rng.randint(0, 40))) for _ in range(3000)]
    texts += ["漢字　\n漢　" * 200] * 300
    found = own.encode_batch(pa.array(texts))
    for text, ids in zip(texts, found):
        assert ids.tolist() == library.encode_ordinary(text)
        assert "".join(own.decode(ids, block=3)) == text
