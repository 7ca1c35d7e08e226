"""Quality rules: counts against a plain version, the n-gram model, and verdicts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from dialtone.llm import ngram_model, quality, word_order

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words = WORD.findall(text)
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    covered = {j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def prose(rng, words, vocabulary=("the", "river", "runs", "under", "old", "stone", "bridges", "and", "turns", "east")):
    return " ".join("".join(rng.sample(vocabulary, 2)) if rng.random() < 0.4 else rng.choice(vocabulary) for _ in range(words))


ODD_TEXTS = ["a b c a b c", "a a a a", "x y z\x85w", "line one\nline one\n \n \nline one ", "# * $ % & | < > ##",
             "é 中文 🙂 é 中文 🙂 é", "\n\n", "one two", "w " * 3000, "\t\v\f tabs\r\nand\tmore"]


def test_counts_equal_a_plain_version(make_docs):
    docs = make_docs(*enumerate(ODD_TEXTS), (100, None), (101, ""))
    rows = {r["doc_id"]: r for r in quality.judge_quality(docs).collect()}
    for i, text in [*enumerate(ODD_TEXTS), (100, ""), (101, "")]:
        r = rows[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == plain_counts(text)
        assert r["base_failed"] == (r["n_words"] < 50 or 100 * r["n_repeat_words"] > 50 * r["n_words"])
        assert not (r["base_failed"] and r["kept"])


def test_counted_grams_equal_a_plain_count(make_docs):
    texts = ["abcab", "ab", "", "Zz 1!"]
    found = {(r["lang"], r["gram"]): r["count"] for r in ngram_model.gram_counts(
        make_docs(*[(i, t, "en" if i else None) for i, t in enumerate(texts)], (9, None))).collect()}
    expected = Counter()
    for i, text in enumerate(texts):
        symbols = [0, 0, 0, *ngram_model.SYMBOLS[list(text.encode())].tolist()]
        for j in range(len(text)):
            a, b, c, d = symbols[j:j + 4]
            expected["en" if i else None, ((a * 64 + b) * 64 + c) * 64 + d] += 1
    assert found == expected


def test_probabilities_after_a_context_add_up_to_one():
    rng = random.Random(4)
    keys, counts = ngram_model._runs(ngram_model.grams(prose(rng, 3000).encode()))
    model = ngram_model.KneserNey(keys, counts)
    for text in (b"the", b"riv", b"zzq", b"a 7"):  # seen and unseen contexts
        context = int(ngram_model.grams(text)[-1]) & (1 << 18) - 1
        chances = np.exp(model.log_chances(np.array([context << 6 | s for s in range(64)], np.uint32)).astype(float))
        assert chances.sum() == pytest.approx(1, abs=1e-3)


def test_prose_stays_and_noise_goes_in_each_language(make_docs):
    rng = random.Random(8)
    german = ("der", "fluss", "läuft", "unter", "alten", "brücken", "und", "dreht", "nach", "osten")
    rows = [(i, prose(rng, rng.randrange(60, 400)), "en") for i in range(150)]
    rows += [(200 + i, prose(rng, rng.randrange(60, 400), german), "de") for i in range(150)]
    # Made-up noise: random characters, and prose with signs after every word.
    noise = {1000 + i: " ".join("".join(rng.choices("qxzjkvw019#", k=6)) for _ in range(200)) for i in range(4)}
    noise |= {1010: " ".join(w + "%%%" for w in prose(rng, 200).split())}
    docs = make_docs(*rows, *[(k, t, "en") for k, t in noise.items()])
    kept = {r["doc_id"] for r in quality.judge_quality(docs).collect() if r["kept"]}
    assert not kept & noise.keys()
    assert len(kept) >= 0.97 * 300
    assert {r["doc_id"] for r in quality.keep_good(docs).collect()} == kept


def test_a_good_text_with_many_copies_stays(make_docs):
    rng = random.Random(11)
    vocabulary = ["".join(rng.choices("abcdefghijklmnoprstuvw", k=rng.randrange(3, 9))) for _ in range(3000)]
    texts = [" ".join(rng.choices(vocabulary, k=150)) for _ in range(201)]
    docs = make_docs(*enumerate(texts), *[(1000 + i, texts[0]) for i in range(100)])
    kept = {r["doc_id"] for r in quality.keep_good(docs).collect()}
    assert {0, *range(1000, 1100)} <= kept
    assert len(kept) >= 295


def ordered_prose(rng, words, vocabulary):
    """Made-up prose in which a few words can follow each word."""
    at, out = rng.randrange(len(vocabulary)), []
    for _ in range(words):
        out.append(vocabulary[at])
        at = (at * 7 + rng.choice((1, 2, 3, 5, 11))) % len(vocabulary)
    return out


def test_prose_with_shuffled_words_goes(make_docs):
    rng = random.Random(12)
    vocabulary = ["".join(rng.choices("abcdefghijklmnoprstuvw", k=rng.randrange(3, 9))) for _ in range(300)]
    texts = [ordered_prose(rng, rng.randrange(80, 300), vocabulary) for _ in range(220)]
    shuffled = {i: rng.sample(words, len(words)) for i, words in enumerate(texts[:20])}
    docs = make_docs(*[(i, " ".join(shuffled.get(i, words))) for i, words in enumerate(texts)])
    kept = {r["doc_id"] for r in quality.judge_quality(docs).collect() if r["kept"]}
    assert len(kept & shuffled.keys()) <= 1
    assert len(kept) >= 196


def plain_order(texts):
    """The mean log chance of the order of each text's pairs, by counting all other texts."""
    pairs = [{p for p in zip(words, words[1:], strict=False) if p[0] != p[1]} for words in map(WORD.findall, texts)]
    pairs = [{(a, b) for a, b in own if (b, a) not in own} for own in pairs]
    held = Counter(p for own in pairs for p in own)
    return [(len(own), sum(np.log(2 * (held[a, b] - 0.5) / (held[a, b] + held[b, a])) for a, b in own) / max(len(own), 1))
            for own in pairs]


@pytest.mark.parametrize("block", [200, 1 << 20])
def test_word_order_equals_a_plain_count(make_docs, monkeypatch, block):
    monkeypatch.setattr(word_order, "BYTES_IN_A_BLOCK", block)
    rng = random.Random(13)
    texts = [" ".join(rng.choices(["a", "b", "ça", "中文", "x" * 5000, "e"], k=rng.randrange(1, 12))) for _ in range(40)]
    texts = list(dict.fromkeys([*texts, " a  b\n", "b\ta", "one", " \n ", "a b"]))
    docs = make_docs(*enumerate(texts), *[(100 + i, t) for i, t in enumerate(texts[:5])], (200, None), (201, ""))
    found = {r["doc_id"]: r["word_order"] for r in quality.judge_quality(docs).collect()}
    for i, (_, expected) in enumerate(plain_order(texts)):
        assert found[i] == pytest.approx(expected, abs=1e-3)
    assert [found[100 + i] for i in range(5)] == [found[i] for i in range(5)]
    assert found[200] == found[201] == 0


def test_rows_without_language_or_id(make_docs):
    rng = random.Random(9)
    good = [(i, prose(rng, 100), None) for i in range(30)]
    docs = make_docs(*good, (None, good[0][1], None), (None, "too short", "en"), (None, None)).withColumn("key", F.lit(1))
    kept = quality.keep_good(docs.withColumn("rejected", F.lit("x")))
    assert kept.columns == [*docs.columns, "rejected"]
    texts = [r["text"] for r in kept.where("doc_id is null").collect()]
    assert texts == [good[0][1]]
    assert kept.count() == 31


def test_texts_that_share_an_id_follow_their_own_verdicts(make_docs):
    rng = random.Random(10)
    docs = make_docs(*[(i, prose(rng, 100)) for i in range(30)], (3, "too short"), (4, None), (5, ""))
    kept = quality.keep_good(docs).collect()
    assert sorted(r["doc_id"] for r in kept) == list(range(30))
    assert all(len(r["text"]) > 100 for r in kept)


def test_empty_table(make_docs):
    assert quality.judge_quality(make_docs((1, "a")).limit(0)).count() == 0
