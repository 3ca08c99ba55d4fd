"""Held-out accuracy of the classifiers, and disguised words."""

import os
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from settlekit.llm.quality_classifier import class_prior, score_quality
from settlekit.llm import toxicity
from settlekit.llm.toxicity import character_model, restore, score_toxicity, separate


def _tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "long " * 30000)], "doc_id bigint, text string")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").unionByName(odd)
    return docs, spark.read.parquet(f"{folder}/labels.parquet")


def _accuracy(scores, labels, label):
    rows = scores.filter("held_out").join(labels, "doc_id").select("predicted", label).collect()
    return np.mean([p == y for p, y in rows])


def test_quality(spark, data_dir):
    docs, labels = _tables(spark, data_dir)
    scores = score_quality(docs.withColumn("label", F.lit("of the source")), labels).cache()
    assert scores.count() == docs.count() and scores.filter("score is null or score < 0 or score > 1").isEmpty()
    assert _accuracy(scores, labels, "quality") > 0.95


def test_quality_needs_good_labels_only(spark, data_dir):
    docs, labels = _tables(spark, data_dir)
    scores = score_quality(docs, labels.filter("quality = 1")).cache()
    assert _accuracy(scores, labels, "quality") > 0.95
    assert scores.join(labels.filter("quality = 0"), "doc_id").filter("held_out and predicted = 1").count() <= 2
    assert score_quality(docs, labels.limit(0)).select("score").distinct().collect() == [(0.5,)]


def test_class_prior():
    rng = np.random.default_rng(3)
    draw = lambda n, middle: np.hstack([rng.normal(middle, 1, (n, 2)), np.ones((n, 1))])
    for share in (0.2, 0.5, 0.9):
        n = int(4000 * share)
        assert abs(class_prior(draw(1500, 2.0), np.vstack([draw(n, 2.0), draw(4000 - n, -2.0)])) - share) < 0.05


def test_toxicity(spark, data_dir):
    docs, labels = _tables(spark, data_dir)
    scores = score_toxicity(docs, labels).cache()
    assert scores.count() == docs.count() and scores.filter("score is null or score < 0 or score > 1").isEmpty()
    assert _accuracy(scores, labels, "toxic") > 0.9
    assert score_toxicity(docs.limit(3), labels.limit(0)).filter("predicted = 1").isEmpty()


def test_disguised_words_are_restored(spark):
    text = "the little garden is behind the old house and the garden has flowers " * 20
    model = character_model(spark.createDataFrame([(text,), (None,)], "text string"))
    assert [restore(w, model) for w in ("g4rden", "gaaaarden", "fl0w3r5", "h-o-u-s-e")] == ["garden", "garden", "flowers", "house"]
    assert character_model(spark.createDataFrame([], "text string")).shape == (27, 27, 27)
    assert separate("theg4rdenisbeh1nd", model) == ["the", "garden", "is", "behind"] and separate("", model) == []


def test_toxic_word_in_a_spaced_out_phrase(spark):
    # "blorg" is a made-up word that stands for a toxic one.
    clean = ["you are an early guest in the old garden", "an old house and a river are near", "the guest and you are in a house"] * 40
    toxic = ["you are an old blorg", "the blorg and a guest", "blorg is in the garden"] * 10
    docs = spark.createDataFrame(list(enumerate(clean + toxic)) + [(900, "Y O U A R E A N B L O R G"), (901, "Y O U A R E A N G U E S T"), (902, "a b l o r g")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i >= len(clean))) for i in range(len(clean + toxic))], "doc_id bigint, toxic int")
    got = {r["doc_id"]: r["predicted"] for r in score_toxicity(docs, labels).filter("doc_id >= 900").collect()}
    assert got == {900: 1, 901: 0, 902: 1}


def test_toxic_word_in_another_script(spark):
    # The Greek words are ordinary ones; "βλοργκ" is made up and stands for a toxic one.
    clean, toxic = ["ο κήπος είναι παλιός", "το σπίτι και ο κήπος"] * 40, ["ο βλοργκ είναι εδώ", "το σπίτι, βλοργκ!"] * 15
    docs = spark.createDataFrame(list(enumerate(clean + toxic)) + [(900, "Βλοργκ και κήπος"), (901, "ο κήπος και το σπίτι")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i >= len(clean))) for i in range(len(clean + toxic))], "doc_id bigint, toxic int")
    got = {r["doc_id"]: r["predicted"] for r in score_toxicity(docs, labels).filter("doc_id >= 900").collect()}
    assert got == {900: 1, 901: 0}


def test_trigrams_are_counted_across_slices(monkeypatch):
    monkeypatch.setattr(toxicity, "SLICE", 50)
    texts = ["ab", None, "", "the garden " * 30, "x" * 120, "end"]
    got = next(toxicity._trigrams(iter([pd.DataFrame({"text": texts})])))
    want = Counter(a + b + c for t in texts if t for s in [f"  {t} "] for a, b, c in zip(s, s[1:], s[2:]) if c != " " or b != " ")
    letters = " abcdefghijklmnopqrstuvwxyz"
    found = {letters[k // 729] + letters[k // 27 % 27] + letters[k % 27]: n for k, n in zip(got["code"], got["n"])}
    assert {k: n for k, n in found.items() if k[1:] != "  "} == want
