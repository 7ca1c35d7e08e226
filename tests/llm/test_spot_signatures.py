"""Spot signatures equal a plain version and follow how much text documents share."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from dialtone.llm import spot_signatures as spots

WORDS = [f"w{i}" for i in range(3000)]


def prose(seed, words=400):
    pick = random.Random(seed)
    return " ".join(pick.choice(spots.COMMON_WORDS) if pick.random() < 0.3 else pick.choice(WORDS)
                    for _ in range(words))


def plain_signatures(text, spare):
    """The chains of a text; ``spare`` holds the words that are anchors by their hash."""
    words = [w for w in re.split(r"[\x01\x20\x09-\x0D.,;:!?]+", text.lower()) if w]
    content = [w for w in words if w not in spots.COMMON_WORDS]
    found, seen, after_anchor = set(), 0, True
    for w in words:
        if w in spots.COMMON_WORDS:
            after_anchor = True
            continue
        if after_anchor or w in spare:
            found.add(tuple(content[seen:seen + 2]))
        seen, after_anchor = seen + 1, False
    return found or ({()} if words else set())


def test_signatures_equal_a_plain_version(spark):
    texts = [prose(1), "", "the", "the of, and.", "Quick", "quick brown. Fox", "the \x01 a\tquick\n\nBROWN, fox; the dog!",
             "東京 大阪 京都 " * 5, "x " * 5000, "... , !"]
    words = spark.createDataFrame([(w,) for t in texts for w in set(re.split(r"[\s\x01.,;:!?]+", t.lower()))], "w string")
    spare = {r["w"] for r in words.where(F.pmod(F.hash("w"), F.lit(spots.SPARE_ANCHORS)) == 0).collect()}
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string").select("i", spots.signatures(F.col("t")).alias("s"))
    for row in rows.collect():
        chains = [("".join(w + " " for w in c),) for c in plain_signatures(texts[row["i"]], spare)]
        expected = spark.createDataFrame(chains, "c string").select(F.hash("c").alias("h")).collect()
        assert row["s"] == sorted({r["h"] for r in expected}), texts[row["i"]][:50]


def test_likeness_is_the_jaccard_likeness(spark):
    rows = [([1, 2, 3], [2, 3, 4], 0.5), ([1], [1], 1.0), ([], [], 1.0), ([], [1], 0.0), ([1], list(range(65)), 0.0),
            ([1], list(range(64)), 1 / 64)]
    found = spark.createDataFrame(rows, "a array<int>, b array<int>, want double").select(
        spots.likeness(F.col("a"), F.col("b")).alias("got"), "want").collect()
    assert [r["got"] for r in found] == pytest.approx([r["want"] for r in found])


def compared(docs):
    return {r["doc_id"]: r for r in spots.compare_with_next(docs).collect()}


def test_edited_texts_and_neighbours(spark, make_docs):
    texts = {7: prose(7), 5: "é" * 11, 4: None, 3: prose(3), 2: prose(3).replace(" w10", " other"), 1: prose(1)}
    found = compared(make_docs(*texts.items()))
    order = sorted(texts, reverse=True)
    for doc, after in zip(order, order[1:] + order[:1], strict=True):
        text, row = texts[doc] or "", found[doc]
        half = len(text) // 2
        assert row["n_chars"] == len(text)
        assert row["edited"] == text[:len(text) - half] + (texts[after] or "")[:half]
    assert found[3]["near_next"] > 0.6 > 0.02 > found[2]["near_next"]
    assert 0.2 < found[7]["near_edited"] and 0.2 < found[1]["near_edited"] < 0.6


def test_few_edits_keep_a_text_alike_and_copies_equal(spark, make_docs):
    text = prose(9, 1000).split(" ")
    edited = [("new" if i % 50 == 0 else w) for i, w in enumerate(text)]
    found = compared(make_docs((3, " ".join(text)), (2, " ".join(edited)), (1, " ".join(edited)), (0, prose(5))))
    assert found[3]["near_next"] > 0.8
    assert found[2]["near_next"] == 1.0 and found[1]["near_next"] < 0.02
    assert found[2]["signatures"] == found[1]["signatures"]


def test_odd_rows(spark, make_docs):
    docs = make_docs((1, "one text"), (1, "one text"), (1, "other text"), (None, "no id"), (2, "")).selectExpr(
        "*", "1 as key", "2 as next", "3 as previous")
    found = spots.compare_with_next(docs).collect()
    assert sorted((str(r["doc_id"]), r["n_chars"]) for r in found) == [
        ("1", 8), ("1", 8), ("1", 10), ("2", 0), ("None", 5)]
    alone = spots.compare_with_next(make_docs((1, "just one"))).first()
    assert alone["edited"] == "just" + "just" and alone["near_next"] == 1.0
    assert spots.compare_with_next(docs.limit(0)).count() == 0


def test_fingerprint_text_holds_every_signature(spark):
    row = spark.range(1).select(spots.as_text(F.array(F.lit(-1), F.lit(1))).alias("t")).first()
    assert row["t"] == "ffffffff00000001"
