"""Toxicity: the kernel against a plain version, held-out accuracy, disguised insults, odd rows.

The insults and sentences are made up for the tests.
"""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from dialtone.llm import toxicity

INSULTS = ["blockhead", "numbskull", "dimwit", "nitwit"]
CLEAN = ["morning", "garden", "window", "letter", "summer", "kitchen", "bread", "river", "wither", "blocks", "dimmer", "skull"]


def plain_features(word):
    found = Counter()
    for i, j, k in itertools.combinations(range(len(word)), 3):
        if k - i < toxicity.SPAN:
            found[word[i] + word[j] + word[k]] += toxicity.GAP ** (k - i + 1)
    return found


def plain_similarity(a, b):
    a, b = plain_features(a), plain_features(b)
    dot = sum(v * b[k] for k, v in a.items())
    return (dot / (sum(v * v for v in a.values()) * sum(v * v for v in b.values())) ** 0.5) ** toxicity.SHARPNESS if dot else 0.0


def test_similarity_follows_its_definition():
    words = ["idiot", "idiiot", "banana", "bananas", "an", "", "trash"]
    found = toxicity.Similarity(["idiot", "banana", "trash"])(words)
    expected = [[plain_similarity(w, m) for m in ("idiot", "banana", "trash")] for w in words[:3] + words[4:]]
    assert np.delete(found, 3, 0) == pytest.approx(np.array(expected), abs=1e-9)


def test_lone_letters_are_joined():
    assert "idiot" in toxicity.words_of("what an i d i o t here")
    assert toxicity.words_of("a b c") == {"a", "b", "c", ""}
    assert toxicity.words_of(None) == {""}


def sentence(rng, toxic, words=30):
    out = [rng.choice(CLEAN) for _ in range(words)]
    for _ in range(2 * toxic):
        out.insert(rng.randrange(len(out)), rng.choice(INSULTS))
    return " ".join(out)


def labelled(spark, make_docs, rows=400):
    rng = random.Random(3)
    toxic = [i % 5 == 0 for i in range(rows)]
    docs = make_docs(*[(i, sentence(rng, t)) for i, t in enumerate(toxic)])
    return docs, spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic)] + [(9999, None)], "doc_id long, toxic int")


def test_held_out_texts_and_odd_rows(spark, make_docs):
    model = toxicity.learn_toxicity(*labelled(spark, make_docs))
    rng = random.Random(4)
    tests = [(i, sentence(rng, i % 2 == 0)) for i in range(100)]
    disguised = [(200, "garden b-l-o-c-k-h-e-a-d letter"), (201, "window n u m b s k u l l river"), (202, "BLOCKxHEAD")]
    odd = [(300, None), (301, ""), (302, "garden " * 50_000)]
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(make_docs(*tests, *disguised, *odd), model).collect()}
    assert np.mean([(scores[i] >= toxicity.TOXIC_FROM) == (i % 2 == 0) for i in range(100)]) >= 0.98
    assert min(scores[i] for i in (200, 201, 202)) >= toxicity.TOXIC_FROM > max(scores[i] for i in (300, 301, 302))


def test_nothing_to_learn_from(spark, make_docs):
    docs, labels = labelled(spark, make_docs, 20)
    assert toxicity.learn_toxicity(docs, labels.where("toxic = 0")) is None
    assert toxicity.learn_toxicity(docs, labels.limit(0)) is None
    assert {r["score"] for r in toxicity.score_toxicity(docs, None).collect()} == {0.0}
    assert toxicity.score_toxicity(docs.limit(0), None).count() == 0


def test_toxic_texts_that_are_all_long_are_learned_from(spark, make_docs):
    rng = random.Random(6)
    docs = make_docs(*[(i, sentence(rng, i % 5 == 0, 4000 if i % 5 == 0 else 30)) for i in range(200)])
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, labels)
    assert docs.where("doc_id % 5 = 0 and length(text) > 20000").count() == 40
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(
        make_docs((1, sentence(rng, True)), (2, sentence(rng, False))), model).collect()}
    assert scores[1] >= toxicity.TOXIC_FROM > scores[2]
