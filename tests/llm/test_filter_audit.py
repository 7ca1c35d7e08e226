"""The filter audit equals a plain run of all orders of the filters."""

from __future__ import annotations

import re
from itertools import permutations

import numpy as np
import pytest

from dialtone.llm.filter_audit import FILTERS, failure_counts, filter_interactions, removal_steps

PROSE = " ".join(f"word{i}" for i in range(120))
LABELS = "doc_id long, quality int, toxic int"


def failures(doc_id, text, rows):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {letter for letter, failed in zip(FILTERS, (
        len(words) < 100, 100 * len(set(words)) < 80 * len(words),
        100 * len(re.findall("[A-Z]", text)) > 10 * len(text), re.search(r"[#$%&*|]", text),
        doc_id is not None and any((t or "") == text and i is not None and i < doc_id for i, t, *_ in rows),
    ), strict=True) if failed}


def plain_audit(rows, labels):
    good = {i for i, q, _ in labels if q == 1}
    toxic = {i for i, _, t in labels if t == 1}
    docs = [(lang or "", failures(i, t or "", rows), i in good, i in toxic) for i, t, lang in rows]
    out, by_filter = {}, {}
    for part in {d[0] for d in docs}:
        for order in permutations(FILTERS):
            left, gone = [d for d in docs if d[0] == part], []
            for step, letter in enumerate(order, start=1):
                here = [d for d in left if letter in d[1]]
                redundant = sum(letter in d[1] for d in gone)
                left, gone = [d for d in left if letter not in d[1]], gone + here
                alone = sum(d[0] == part and d[1] == {letter} for d in docs)
                by_filter[part, letter] = by_filter.get((part, letter), 0) + len(here)
                out[part, "".join(order), step] = [len(left), len(here), redundant, alone,
                                                   sum(d[2] for d in here), sum(d[3] for d in here)]
    return {k: (*v, by_filter[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def audited(spark, make_docs, rows, labels):
    found = filter_interactions(make_docs(*rows), spark.createDataFrame(labels, LABELS)).collect()
    assert len(found) == len({r[:3] for r in found})
    return {tuple(r[:3]): tuple(r[3:]) for r in found}


def test_all_orders_equal_a_plain_run(spark, make_docs):
    rows = [(1, PROSE, "en"), (2, PROSE, "de"), (3, PROSE, "en"), (3, PROSE, "en"), (4, None, "en"), (5, "", None),
            (6, "same " * 150, "en"), (7, PROSE.upper(), "en"), (8, PROSE + " #", "de"), (9, "SHORT & LOUD", "en"),
            (10, "SHORT & LOUD", ""), (None, PROSE, "en"), (None, "few words", "en"), (11, "é" * 30 + "ABC", "de"),
            (12, "x y " * 20_000, "de"), (1, PROSE + " other", "en")]
    labels = [(1, 1, 0), (3, 1, 1), (3, 0, None), (9, 0, 1), (8, None, None), (99, 1, 1)]
    assert audited(spark, make_docs, rows, labels) == plain_audit(rows, labels)


def test_every_part_has_a_row_for_each_order_and_step(spark, make_docs):
    found = audited(spark, make_docs, [(1, PROSE, "en"), (2, "a", "fr")], [])
    assert len(found) == 2 * 120 * 5
    assert found["en", "ABCDE", 5] == (1, 0, 0, 0, 0, 0, 0)


def test_a_text_that_most_rows_share_stays_a_few_rows(spark, make_docs):
    counts = failure_counts(make_docs(*[(i, PROSE, "en") for i in range(500)]), spark.createDataFrame([], LABELS))
    assert {(r["failed"], r["documents"]) for r in counts.collect()} == {(0, 1), (16, 499)}


def test_removal_steps_are_the_first_failing_filter():
    steps = removal_steps(["AB", "BA"], "AB")
    assert steps.tolist() == [[np.inf, np.inf], [1, 2], [2, 1], [1, 1]]


@pytest.mark.parametrize("extra", ["part", "digest", "failed", "good", "first"])
def test_clashing_columns_and_empty_tables(spark, make_docs, extra):
    docs = make_docs((1, PROSE, "en")).selectExpr("*", f"'x' as {extra}")
    assert filter_interactions(docs, spark.createDataFrame([], LABELS)).count() == 600
    assert filter_interactions(docs.limit(0), spark.createDataFrame([], LABELS)).count() == 0
