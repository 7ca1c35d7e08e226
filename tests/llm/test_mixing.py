"""Source mixing: targets against plain resharing, copies, odd rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dialtone.llm import mixing


def plain_targets(sizes, weights=(5, 2, 1), share=1.5, most=2.0):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, rest = {}, share * sum(sizes.values())
    while True:
        open_ = [s for s in order if s not in full]
        level = rest / sum(weight[s] for s in open_) if open_ else 0
        above = {s: most * sizes[s] for s in open_ if level * weight[s] > most * sizes[s]}
        if not above:
            return full | {s: level * weight[s] for s in open_}
        full |= above
        rest -= sum(above.values())


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 100, "c": 100, "d": 1}, {"b": 10, "B": 20, "é": 30, None: 40}, {"one": 7}, {"a": 0, "b": 50},
    {f"s{i}": (i * 37) % 101 + 1 for i in range(40)}])
def test_targets_equal_plain_resharing(spark, sizes):
    rows = [(s, n // 2) for s, n in sizes.items()] + [(s, n - n // 2) for s, n in sizes.items()]
    found = mixing.source_targets(spark.createDataFrame(rows, "source string, size long")).collect()
    assert {r["source"]: r["target"] for r in found} == pytest.approx(plain_targets(sizes))


def corpus(make_docs, rows=3000):
    rng = random.Random(1)
    return make_docs(*[(i, "w " * rng.randrange(1, 60), "en", rng.choice("aaaabcd")) for i in range(rows)])


def test_taken_words_come_near_the_targets_and_reruns_agree(make_docs):
    docs = corpus(make_docs)
    drawn = mixing.draw_copies(docs).select("doc.doc_id", "doc.source", "size", "target", "copies").collect()
    taken, target = Counter(), {}
    for r in drawn:
        taken[r["source"]] += r["size"] * r["copies"]
        target[r["source"]] = r["target"]
        assert 0 <= r["copies"] <= 2
    assert dict(taken) == pytest.approx(target, rel=0.08)
    assert {(r["doc_id"], r["copies"]) for r in drawn} == {
        (r["doc_id"], r["copies"]) for r in mixing.draw_copies(docs.repartition(3)).select("doc.doc_id", "copies").collect()}
    mixed = Counter(r["doc_id"] for r in mixing.mix_sources(docs).collect())
    assert mixed == Counter({r["doc_id"]: r["copies"] for r in drawn if r["copies"]})


def test_odd_rows_and_clashing_columns(make_docs):
    docs = make_docs((1, None, "en", None), (2, "", "en", "a"), (3, "x \t\v y\x85z", "en", "a"), (3, "x \t\v y\x85z", "en", "a"),
                     (None, "some words", None, "b"), (4, "w " * 100_000, "en", "c"))
    docs = docs.withColumns({c: F.lit(-1) for c in ("size", "source_size", "target", "copies", "position", "doc", "col")})
    drawn = {r["doc"]["doc_id"]: r for r in mixing.draw_copies(docs).collect()}
    assert [drawn[i]["size"] for i in (1, 2, 3, None, 4)] == [0, 0, 2, 2, 100_000]
    assert drawn[1]["target"] == 0
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    assert {r["size"] for r in mixed.collect()} == {-1}


def test_empty_table(make_docs):
    empty = make_docs((1, "a")).limit(0)
    assert mixing.draw_copies(empty).count() == 0
    assert mixing.mix_sources(empty).columns == empty.columns


def test_plan_holds_no_python(make_docs):
    plan = mixing.mix_sources(corpus(make_docs, 50))._jdf.queryExecution().executedPlan().toString()
    assert not any(word in plan for word in ("Python", "Arrow", "Pandas"))
