"""Credentials: the rules against a plain version, learned formats, masks.

All credentials in this file are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from dialtone.llm import credentials
from dialtone.llm.automata import Automaton

PLAIN = {
    "assign": re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]+"),
}


def plain_spans(text):
    found = {(m.start(), m.end(), "assign") for m in PLAIN["assign"].finditer(text) if len(m[2]) >= 12}
    found |= {(m.start(), m.end(), "access") for m in PLAIN["access"].finditer(text) if len(m[0]) >= 18}
    return found | {(m.start(), m.end(), "hex") for m in PLAIN["hex"].finditer(text) if len(m[0]) >= 16}


def test_rules_equal_a_plain_version_on_random_mixes():
    rng = random.Random(1)
    parts = ["token", "ſecret", "SECRET", "api_key", "apikey", "passwd", "=", ":", " ", "'", '"', "AKIA", "AKIAAKIA",
             "0123456789abcdef", "abcdef", "ABCDEFGH12", "é🙂", "\n", "short", "K"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randrange(14)))
        assert {s for s, _ in credentials.rule_spans(text)} == plain_spans(text), text


def test_automata_keep_prefixes_alphabets_and_lengths():
    rng = random.Random(2)

    def make(length=20):
        return "KEY-" + "".join(rng.choices("0123456789", k=length))

    known = Automaton([make() for _ in range(200)])
    assert known.states == 25  # one for each place, and the end
    good, letters, cut = (known.likelihood(t) for t in (make(), "KEY-" + "abcdefghijklmnopqrst", make()[4:]))
    assert good > letters + 1
    assert good > cut
    least = sorted(known.likelihood(make()) for _ in range(200))[20]  # a tenth is below, as for a kind's threshold
    for length in (12, 19, 21, 30):
        assert max(known.likelihood(make(length)) for _ in range(50)) < least


def test_parts_of_any_length_become_loops():
    rng = random.Random(3)

    def make():
        text = "id:"
        while len(text) < 5 or rng.random() < 0.9:
            text += rng.choice("abcdef")
        return text

    known = Automaton([make() for _ in range(400)])
    assert known.states < 12
    longest = "id:" + "".join(rng.choices("abcdef", k=200))  # far longer than any example
    assert known.likelihood(longest) > known.likelihood("id:" + "x" * 10)


def test_likelihood_equals_a_plain_computation():
    known = Automaton(["ab"] * 60 + ["ac"] * 40)  # three states: start, after a, end
    shares = {"a": 100 / 300, "b": 60 / 300, "c": 40 / 300, "": 100 / 300}

    def chance(symbol, seen, visits=100):
        return math.log((seen + 5 * shares[symbol]) / (visits + 5))

    assert known.states == 3
    assert known.likelihood("ab") == pytest.approx((chance("a", 100) + chance("b", 60) + chance("", 100)) / 3)
    assert known.likelihood("a") == pytest.approx((chance("a", 100) + chance("", 0)) / 2)
    assert known.likelihood("abc") == pytest.approx((chance("a", 100) + chance("b", 60) + chance("c", 0) + chance("", 100)) / 4)


def corpus(make_docs):
    rng = random.Random(3)
    words = ["summer", "garden", "window-seat", "understanding", "river", "longwinded", "internationalization"]

    def key():
        return "AKIA" + "".join(rng.choices(string.ascii_uppercase + string.digits, k=16))

    def value():
        return "zz9_" + "".join(rng.choices(string.ascii_letters + string.digits, k=28))

    rows = [" ".join(rng.choices(words, k=40)) for _ in range(300)]
    rows += [f"{rng.choice(words)} token = {value()} {rng.choice(words)} {key()}" for _ in range(300)]
    return make_docs(*enumerate(rows)), value


def test_learned_formats_add_spans_and_leave_clean_texts_alone(make_docs):
    docs, value = corpus(make_docs)
    formats = credentials.learn_formats(docs)
    bare = value()  # stands alone, so no rule finds it
    texts = {1: f"see {bare} there", 2: "the internationalization of longwinded-understanding in 2024", 3: None, 4: "",
             5: "call +1-555-0100-2000-3000", 6: "🙂 password: abcdefghijkl and more", 7: "word " * 50_000}
    found = {r["doc_id"]: [tuple(s) for s in r["spans"]]
             for r in credentials.find_credentials(make_docs(*texts.items()), formats).collect()}
    assert found[1] == [("assign" + credentials.LEARNED, 4, 4 + len(bare))]
    assert found[6] == [("assign", 2, 24)]
    assert [found[i] for i in (2, 3, 4, 7)] == [[]] * 4
    for text in filter(None, texts.values()):
        assert plain_spans(text) <= set(formats.spans(text))


def test_formats_of_many_values_know_every_beginning(make_docs):
    rng = random.Random(12)

    def value():
        return "".join(rng.choices(string.ascii_letters + string.digits, k=24))

    docs = make_docs(*[(i, "\n".join(f"garden summer token = {value()}" for _ in range(200))) for i in range(100)])
    formats = credentials.learn_formats(docs)
    bare = [value() for _ in range(400)]
    found = sum(formats.spans(f"see {v} there") == [(4, 28, "assign" + credentials.LEARNED)] for v in bare)
    assert found >= 0.8 * len(bare)


@pytest.mark.parametrize(("alphabet", "length"), [
    (string.ascii_letters + string.digits, 12), (string.ascii_letters, 20), (string.ascii_uppercase + string.digits + ".", 24)])
def test_short_dotted_and_digitless_credentials_are_found(make_docs, alphabet, length):
    rng = random.Random(13)
    words = ["summer", "garden", "window-seat", "understanding", "longwinded", "internationalization", "www.example.org/path",
             "2024-05-17", "192.168.10.250", "responsibilities", "and/or", "well-established"]

    def value():
        return "x" + "".join(rng.choices(alphabet, k=length - 2)) + "x"

    docs = make_docs(*[(i, f"{' '.join(rng.choices(words, k=20))} secret: {value()}") for i in range(2000)])
    formats = credentials.learn_formats(docs)
    found = [formats.spans(f"see {value()}.") == [(4, 4 + length, "assign" + credentials.LEARNED)] for _ in range(200)]
    assert sum(found) >= 160
    assert formats.spans(" ".join(words)) == []


def test_masks_replace_credentials_only(make_docs):
    docs, _ = corpus(make_docs)
    formats = credentials.learn_formats(docs)
    texts = make_docs((1, "a secret=0123456789abcdef0123 b"), (2, None), (3, "clean text")).withColumn("spans", F.lit(7))
    masked = credentials.mask_credentials(texts, formats)
    assert masked.columns == texts.columns
    assert [r["text"] for r in masked.orderBy("doc_id").collect()] == [f"a {credentials.MASK} b", None, "clean text"]
    assert credentials.mask_spans("abcdef", [(0, 3, "x"), (2, 4, "y")], "*") == "*ef"


@pytest.mark.parametrize("rows", [[(1, None)], [(1, "nothing here")]])
def test_no_examples_and_no_rows(make_docs, rows):
    docs = make_docs(*rows)
    formats = credentials.learn_formats(docs)
    assert credentials.find_credentials(docs, formats).first()["spans"] == []
    assert credentials.find_credentials(docs.limit(0), credentials.learn_formats(docs.limit(0))).count() == 0
