"""Operators that relate documents to one another, against brute force on small made-up corpora."""

import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from polarmine.llm import components, exact_dedup, near_duplicates, packing


def test_exact_duplicates(spark, odd_docs):
    groups = defaultdict(list)
    for row in odd_docs.select("doc_id", "text").collect():
        groups[re.sub("[\x20\x09-\x0d]+", " ", row["text"] or "")].append(row["doc_id"])
    rows = exact_dedup.exact_duplicates(odd_docs, fan_in=2, levels=3).collect()
    assert len(rows) == len({row["doc_id"] for row in odd_docs.collect()})
    for row in rows:
        group = next(ids for ids in groups.values() if row["doc_id"] in ids)
        keep = min((i for i in group if i is not None), default=None)
        assert (row["keep_id"], row["group_size"], row["kept"]) == (keep, len(group), row["doc_id"] == keep)
    assert exact_dedup.exact_duplicates(odd_docs.limit(0)).count() == 0


def test_digest_runs_are_merged_in_order(spark, odd_docs):
    levels = 2
    plan = exact_dedup.exact_duplicates(odd_docs, fan_in=2, levels=levels)._jdf.queryExecution().executedPlan().toString()
    steps = [line.lstrip(" :+-*|(0123456789)").split("(")[0].split(" ")[0] for line in plan.splitlines()]
    below = [steps[at + 1] for at, step in enumerate(steps) if step == "SortAggregate"]
    assert len(below) >= 2 * (levels + 1) and set(below) == {"Sort"}


def linked(texts, similar=75):
    """Components by comparing every pair."""
    sets = {}
    for i, text in texts.items():
        words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= similar * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i)) for i in sets}


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = rng.choices(vocabulary, k=30)
    texts = {0: None, 1: "", 2: " \n", 3: "Ab cd", 4: "aB  cd", 5: "ab"}
    for family in range(25):
        words = rng.choices(vocabulary, k=rng.choice((5, 12, 60, 150)))
        words += passage if family % 3 == 0 else []
        for _ in range(rng.choice((1, 2, 8))):
            copy = list(words)
            for _ in range(rng.randint(0, max(1, len(words) // 30))):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts[len(texts)] = " ".join(copy)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    found = {row["doc_id"]: (row["n_shingles"], row["component_id"])
             for row in near_duplicates.near_duplicates(docs).collect()}
    assert found == linked(texts)


def test_near_duplicates_of_odd_and_of_no_rows(spark, odd_docs):
    assert near_duplicates.near_duplicates(odd_docs).count() == odd_docs.count()
    assert near_duplicates.near_duplicates(odd_docs.limit(0)).count() == 0


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(1, 30)] + [(100, i) for i in range(101, 120)] + [(7, 7)]
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {row["node"]: row["root"] for row in found} == {**{i: 1 for i in range(2, 31)}, **{i: 100 for i in range(101, 120)}}


def check_packing(rows, texts, window):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    sequences, pieces = defaultdict(list), defaultdict(list)
    for row in rows:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
        pieces[row["doc_id"]].append(row)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= window
    for doc_id, text in texts.items():
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        end = 0
        for row in sorted(pieces[doc_id], key=lambda row: row["start"]):
            assert row["start"] == end and row["doc_tokens"] == len(ids)
            end += row["length"]
            assert row["ids_crc32"] == zlib.crc32(ids[row["start"]:end].tobytes())
        assert end == len(ids)
    return len(sequences)


@pytest.mark.parametrize("window", [16, 64])
def test_packing_places_every_token_once(spark, window):
    rng = random.Random(3)
    odd = [None, "", "½ x² <|endoftext|> don't", "Σας ΑΣ", "a" * 500]
    texts = dict(enumerate(odd + ["cat " * int(rng.expovariate(0.1)) for _ in range(300)]))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    rows = packing.pack_documents(docs, window=window).collect()
    used = check_packing(rows, texts, window)
    assert used * window < 1.05 * sum(row["length"] for row in rows) + window
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_decisions_stay_with_rows_of_null_and_repeated_ids(spark):
    # Made-up texts of numbered words.
    def text(start, *more):
        return " ".join([*(f"word{i}" for i in range(start, start + 80)), *more])

    def left(stage, rows):
        docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
        return sorted((row["doc_id"] or 0, row["text"]) for row in stage(spark, docs, "").collect())

    long, other, short = text(0), text(500), "too short"
    for i in (None, 7):
        assert left(corpus_pipeline.pass_quality_rules, [(i, long, "en"), (i, short, "en")]) == [(i or 0, long)]
        rows = [(1, long, "en"), (i, long, "en"), (i, other, "en"), (i, other, "en")]
        assert left(corpus_pipeline.drop_exact_duplicates, rows) == [(1, long), (i or 0, other)][::1 if i else -1]
        rows = [(1, long, "en"), (i, text(0, "end"), "en"), (i, other, "en")]
        assert left(corpus_pipeline.drop_near_duplicates, rows) == [(1, long), (i or 0, other)][::1 if i else -1]


def test_one_large_group_of_near_copies_among_small_ones(spark):
    rng = random.Random(12)
    common = rng.choices([f"w{i}" for i in range(300)], k=60)
    texts = {}
    for _ in range(250):  # copies that each differ from the original
        copy = list(common)
        copy[rng.randrange(60)] = f"x{rng.randrange(10 ** 6)}"
        texts[len(texts)] = " ".join(copy)
    for _ in range(120):  # others share half of its words
        texts[len(texts)] = " ".join(common[:30] + [f"y{rng.randrange(10 ** 6)}" for _ in range(30)])
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    found = {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in near_duplicates.near_duplicates(docs).collect()}
    assert found == linked(texts)


def test_pipeline_from_documents_to_sequences(spark, tmp_path):
    """Made-up prose, rejected junk, copies and near copies, with columns named like those that stages add."""
    rng = random.Random(2)
    words = "the of and to in river stone walks under bright old house while many small boats drift past green hills".split()

    def prose():
        return " ".join(rng.choice(words) + rng.choice(("", "", "", ".", ",")) for _ in range(150))

    good = [prose() for _ in range(60)]
    bad = ["$$$ ### " * 40 + prose()[:300].upper() for _ in range(40)]
    near = [text + " end" for text in good[:5]]
    texts = [*good, *good[:10], *near, *bad, "too short", None, ""]
    rows = [(i, text, "en", i, True) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, kept_key int, rated boolean")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(text in good)) for i, text in enumerate(texts) if text]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "kept_key", "rated"], name
    assert {row["doc_id"] for row in docs.collect()} == set(range(len(good)))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    check_packing(pieces, dict(enumerate(good)), 2048)
    assert corpus_pipeline.run(spark, str(tmp_path)).columns == list(pieces[0].asDict())
