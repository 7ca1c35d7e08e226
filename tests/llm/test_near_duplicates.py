"""Near duplicates: fingerprints, the trees' completeness, components and what stays."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from dialtone.llm import near_duplicates as nd
from dialtone.llm.components import component_roots


def plain_simhash(text, shingle=4):
    words = (text or "").lower().split(" ") if text else []
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + shingle]), 42) for i in range(max(1, len(words) - shingle + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if words else 0


def plain_components(marks, most=4):
    names = dict.fromkeys(marks)
    for key in sorted(marks):
        if names[key] is None:
            open_ = [key]
            while open_:
                one = open_.pop()
                if names[one] is None:
                    names[one] = key
                    open_ += [k for k in marks if (int(marks[k]) ^ int(marks[one])).bit_count() <= most]
    return names


@pytest.mark.parametrize("text", [None, "", "one", "A b c d e f g", "x " * 500 + "y", "é ß ñ 中 文"])
def test_fingerprint_follows_its_definition(text):
    assert nd.simhash(text) == plain_simhash(text and text.strip())


def test_long_texts_are_hashed_in_parts(monkeypatch):
    text = " ".join(map(str, range(300)))
    whole = nd.simhash(text)
    monkeypatch.setattr(nd, "HASHES_AT_ONCE", 7)
    assert nd.simhash(text) == whole


def test_every_close_pair_meets_in_a_leaf():
    rng = np.random.default_rng(3)
    marks = rng.integers(0, 1 << 64, 3000, dtype=np.uint64)
    close = marks.copy()
    for _ in range(4):
        close ^= np.uint64(1) << rng.integers(0, 64, len(marks), dtype=np.uint64)
    met = np.zeros(len(marks), bool)
    for tree in nd.plant_trees(100_000, marks[:1000], 4, leaf=50):
        one, two = (set(zip(*(a.tolist() for a in tree.leaves(m)), strict=True)) for m in (marks, close))
        met[[at for at, _ in one & two]] = True
    assert met.all()


def planted(spark, rows=4000):
    """Random fingerprints with chains of close ones among them."""
    rng = np.random.default_rng(5)
    marks = rng.integers(0, 1 << 64, rows, dtype=np.uint64)
    for i in range(1, rows // 2):
        if i % 7:  # each differs from the one before it in up to four bits
            marks[i] = marks[i - 1] ^ np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, i % 5, dtype=np.uint64))
    distinct = {int(m): i for i, m in reversed(list(enumerate(marks)))}
    table = spark.createDataFrame([(i, int(np.uint64(m).view(np.int64))) for m, i in distinct.items()],
                                  "node long, fingerprint long")
    return table, {i: m for m, i in distinct.items()}


@pytest.mark.parametrize("leaf_most", [8000, 60])
def test_components_equal_those_of_all_pairs(spark, leaf_most):
    table, marks = planted(spark, 1500)
    roots = component_roots(nd.close_links(table, leaf=40, leaf_most=leaf_most))
    found = {r["node"]: r["root"] for r in roots.collect()}
    assert {k: found.get(k, k) for k in marks} == plain_components(marks)


def test_long_chains_and_hubs_become_stars(spark):
    chain = [(i + 1, i) for i in range(0, 200)]
    hub = [(i, 1000) for i in range(1001, 1400)]
    found = component_roots(spark.createDataFrame(chain + hub + hub, "high long, low long")).collect()
    assert sorted((r["node"], r["root"]) for r in found) == [(i, 0) for i in range(1, 201)] + [(i, 1000) for i in range(1001, 1400)]


def test_copies_nulls_and_repeated_rows(make_docs):
    text = " ".join(f"word{i}" for i in range(60))
    docs = make_docs((5, text), (3, text.upper()), (9, None), (8, ""), (7, "alone in here with words"), (7, "alone in here with words"))
    found = {r["doc_id"]: r["component_id"] for r in nd.near_duplicate_components(docs).collect()}
    assert found == {5: 3, 3: 3, 9: 8, 8: 8, 7: 7}
    assert sorted(r["doc_id"] for r in nd.keep_one_of_each(docs).collect()) == [3, 7, 8]


def test_different_texts_with_one_id_all_survive(make_docs):
    texts = [" ".join(f"{kind}{i}" for i in range(80)) for kind in "abc"]
    docs = make_docs((7, texts[0]), (7, texts[1]), (7, texts[2]), (5, texts[1]), (9, texts[2]))
    kept = {(r["doc_id"], r["text"]) for r in nd.keep_one_of_each(docs).collect()}
    assert kept == {(7, texts[0]), (5, texts[1]), (7, texts[2])}


def test_rows_without_an_id_stay_and_other_columns_too(make_docs):
    docs = make_docs((None, "a b c d e"), (None, "a b c d e"), (1, "a b c d e")).select(
        "text", "doc_id", F.lit("kept").alias("fingerprint"), F.lit(0).alias("kept_id"))
    kept = nd.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["fingerprint"]) for r in kept.collect()) == [(0, "kept"), (0, "kept"), (1, "kept")]


def test_empty_table(make_docs):
    empty = make_docs((1, "a")).limit(0)
    assert nd.near_duplicate_components(empty).count() == 0
    assert nd.keep_one_of_each(empty).count() == 0
