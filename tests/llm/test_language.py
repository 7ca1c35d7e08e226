"""Language identification: exact messages, held-out accuracy, code-switched text, odd rows."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from dialtone.llm import language
from dialtone.llm.sampling import labelled_sample

WORDS = {
    "en": ["the", "house", "stands", "where", "which", "thing", "nothing", "further", "weather", "should"],
    "de": ["das", "haus", "steht", "wo", "welche", "nichts", "weiter", "wetter", "sollte", "zwischen"],
    "es": ["la", "casa", "está", "donde", "cual", "cosa", "nada", "adelante", "tiempo", "debería"],
}


def text_in(lang, rng, words=80):
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "", ",", "."]) for _ in range(words))


@pytest.fixture(scope="module")
def field():
    rng = random.Random(1)
    return language.fit_field([(lang, text_in(lang, rng)) for lang in WORDS for _ in range(40)])


def test_probabilities_equal_those_of_all_labelings():
    rng = np.random.default_rng(2)
    emissions, transitions = rng.normal(size=(7, 3)).astype(np.float32), rng.normal(size=(3, 3)).astype(np.float32)
    starts = np.array([1, 0, 0, 0, 1, 0, 0], bool)
    expected = np.zeros((7, 3))
    for labels in itertools.product(range(3), repeat=7):
        score = sum(emissions[i, s] for i, s in enumerate(labels))
        score += sum(transitions[labels[i - 1], labels[i]] for i in range(1, 7) if not starts[i])
        expected[range(7), labels] += np.exp(score)
    expected /= expected.sum(1, keepdims=True)
    assert language.Chain(emissions, starts, transitions).run() == pytest.approx(expected, abs=1e-4)


def test_blocks_do_not_change_the_result(monkeypatch):
    rng = np.random.default_rng(3)
    emissions, transitions = rng.normal(size=(500, 4)).astype(np.float32), 2 * np.eye(4, dtype=np.float32)
    starts = rng.random(500) < 0.05
    starts[0] = True
    whole = language.Chain(emissions, starts, transitions).run()
    monkeypatch.setattr(language, "BLOCK", 8)
    assert language.Chain(emissions, starts, transitions).run() == pytest.approx(whole, abs=1e-4)


def test_words_of_mixed_text_keep_their_languages(field):
    rng = random.Random(5)
    words = [(lang, w.encode()) for lang in ("en", "de", "en", "es") for w in text_in(lang, rng, 15).split()]
    chances, = language.label_words([[w for _, w in words]], language.WordScores(field))
    hits = [field.languages[c.argmax()] == lang for c, (lang, _) in zip(chances, words, strict=True)]
    assert np.mean(hits) > 0.95


def test_held_out_documents_and_odd_rows(make_docs):
    rng = random.Random(6)
    langs = list(WORDS)
    train = make_docs(*[(i, text_in(langs[i % 3], rng), langs[i % 3]) for i in range(150)], (999, "no language", None))
    texts = [(i, text_in(langs[i % 3], rng), None) for i in range(60)]
    odd = [(100, None, None), (101, "", None), (102, "12 34 ²!", None), (103, "the " * 50_000, None)]
    found = {r["doc_id"]: r for r in language.identify_languages(
        make_docs(*texts, *odd), language.learn_languages(train)).collect()}
    assert np.mean([found[i]["lang_pred"] == langs[i % 3] for i in range(60)]) >= 0.97
    assert [found[i]["lang_pred"] for i in (100, 101, 102, 103)] == ["und", "und", "und", "en"]
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_every_label_is_sampled(make_docs):
    docs = make_docs(*[(i, "some text", f"l{i % 250}") for i in range(750)], (999, "no language", None))
    assert labelled_sample(docs, "lang", "doc_id", 100).select("lang").distinct().count() == 250


def test_nothing_to_learn_from(make_docs):
    docs = make_docs((1, "some text", None))
    row, = language.identify_languages(docs, language.learn_languages(docs)).collect()
    assert row["lang_pred"] == "und"
    assert language.identify_languages(docs.limit(0), None).count() == 0


def test_a_language_with_only_long_texts_is_learned(make_docs):
    # Invented sentences in two languages; the Spanish ones are repeated to a very long text.
    english = "the house stands near the river and we walk there every day with our old dog "
    spanish = "la casa está cerca del río y caminamos allí todos los días con nuestro perro viejo "
    docs = make_docs(*[(i, english * 3, "en") for i in range(10)], *[(i + 10, spanish * 400, "es") for i in range(5)])
    found = language.identify_languages(docs, language.learn_languages(docs)).collect()
    assert all(r["lang_pred"] == ("en" if r["doc_id"] < 10 else "es") for r in found)
