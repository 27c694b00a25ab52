"""Laws of the trained classifier: set sizes, width, threshold sweep and bundle reload."""

import os
import shutil

import pytest

from polarmine.operators import features, vocabulary
from polarmine.plans import  training
from polarmine.plans.context import RESOURCE_TABLES


def test_weights_cover_every_slot(spark, sf0001):
    trained = training.trained_model(spark, sf0001)
    ids = sorted(r["feature_id"] for r in trained.bundle.weights.collect())
    assert ids == list(range(18 + trained.bundle.vocabulary_size))


def test_saved_bundle_outlives_a_deleted_one(spark, tmp_path, sf0001):
    folder = str(tmp_path / "tables")
    shutil.copytree(sf0001, folder, ignore=lambda _, names: [n for n in names if n.split(".")[0] not in ("review_archive", *RESOURCE_TABLES)])
    with pytest.raises(LookupError):
        training.saved_bundle(spark, folder, max_iter=5, train_missing=False)
    first = training.trained_model(spark, folder, max_iter=5).bundle_path
    assert training.saved_bundle(spark, folder, max_iter=5, train_missing=False).vocabulary_size > 0
    os.rename(f"{first}/weights", f"{first}/lost")
    with pytest.raises(LookupError):
        training.saved_bundle(spark, folder, max_iter=5, train_missing=False)
    assert training.saved_bundle(spark, folder, max_iter=5).weights.count() > 18
    assert training.saved_bundle(spark, folder, max_iter=5, train_missing=False).weights.count() > 18


def test_stored_vectors_hold_every_slot(spark, sf0001):
    trained = training.trained_model(spark, sf0001)
    some = trained.features.orderBy("review_id").limit(30)
    expected = [{} for _ in range(30)]
    places = {row["review_id"]: i for i, row in enumerate(some.collect())}
    for row in features.long_form(some, "review_id").collect():
        expected[places[row["review_id"]]][row["feature_id"]] = row["value"]
    stored = [row["features"] for row in features.stored_vectors(some, trained.bundle.vocabulary_size).collect()]
    assert all(v.size == trained.bundle.feature_count for v in stored)
    key = lambda slots: sorted(slots.items())
    assert sorted((dict(zip(v.indices.tolist(), v.values.tolist())) for v in stored), key=key) == sorted(expected, key=key)
