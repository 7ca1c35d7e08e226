"""Divergences equal a plain computation with Python's integers."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from dialtone.llm import source_divergence as sd

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain_divergence(rows, top=200):
    docs = [(lang or "", source or "", [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")])
            for _, text, lang, source in rows]
    out = set()
    for lang in {d[0] for d in docs}:
        spread = Counter(t for d in docs if d[0] == lang for t in set(d[2]))
        kept = sorted(t for t, n in spread.items() if n >= 3)
        counts = defaultdict(Counter)
        for _, source, terms in (d for d in docs if d[0] == lang):
            counts[source].update(t for t in terms if t in set(kept))
        whole = sum(counts.values(), Counter())

        def share(count):
            n = sum(count.values()) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // n for t in kept}

        def ranked(part, source, values):
            order = sorted(values.items(), key=lambda v: (-v[1], v[0].encode()))
            out.update((lang, source, part, item, value, i) for i, (item, value) in enumerate(order, start=1))

        for source in counts:
            p = share(counts[source])
            ranked("pair", source, {o: sum((p[t] - q) ** 2 // q for t, q in share(counts[o]).items())
                                    for o in counts if o != source})
            best = {t: (p[t] - q) ** 2 // q for t, q in share(whole).items() if counts[source][t] and p[t] > q}
            ranked("term", source, dict(sorted(best.items(), key=lambda v: (-v[1], v[0].encode()))[:top]))
    return out


def odd_rows():
    pick = random.Random(3)
    words = ["The", "the", "über", "Über", "東京", "a1b", "x-y", "don't", "É", "zz"] + [f"w{chr(97 + i)}" for i in range(26)]
    rows = [(i, " ".join(pick.choices(words, k=pick.randrange(40))), pick.choice(["en", "de", None]),
             pick.choice(["web", "news", "", None])) for i in range(120)]
    return rows + [rows[0], (None, None, "en", "mute"), (200, "one two", "fr", "web"), (201, "", "fr", "news"),
                   (202, "the w\na " * 3000, "en", "long")]


@pytest.mark.parametrize("most", [sd.MOST_STRIPES, 20])
def test_divergences_equal_a_plain_computation(spark, make_docs, monkeypatch, most):
    monkeypatch.setattr(sd, "MOST_STRIPES", most)  # 20: stripes are sent on many times
    rows = odd_rows()
    found = sd.source_divergence(make_docs(*rows).repartition(5)).collect()
    assert len(found) == len({tuple(r) for r in found})
    assert {tuple(r) for r in found} == plain_divergence(rows)


def test_only_the_top_terms_are_returned(spark, make_docs):
    rows = odd_rows()
    found = {tuple(r) for r in sd.source_divergence(make_docs(*rows), top=2).collect()}
    assert found == plain_divergence(rows, top=2)


def test_merging_goes_on_over_batch_borders():
    import pyarrow as pa
    rows = [("en", "a", 1, ["web"], [2]), ("en", "a", 1, ["news"], [1]), ("en", "a", 1, ["web"], [5]),
            ("en", "b", 1, ["web"], [1]), ("fr", "b", 3, ["web", "news"], [4, 4])]
    batches = [pa.RecordBatch.from_pylist([dict(zip(sd.STRIPE_TYPES.names, r, strict=True))], sd.STRIPE_TYPES)
               for r in rows]
    found = [r for b in sd.merged_stripes(iter(batches)) for r in b.to_pylist()]
    assert [(r["lang"], r["term"], r["documents"], dict(zip(r["sources"], r["counts"], strict=True))) for r in found] == [
        ("en", "a", 3, {"web": 7, "news": 1}), ("fr", "b", 3, {"web": 4, "news": 4})]


def test_shares_of_huge_counts_are_exact():
    counts, total = [0, 10**12, 7 * 10**14], 9 * 10**14 + 7
    assert sd.shares(np.array(counts), total).tolist() == [1 + 10**9 * (c + 1) // total for c in counts]


def test_empty_tables_and_clashing_columns(spark, make_docs):
    docs = make_docs((1, "a b", "en", "web"), (2, "a", "en", "news")).selectExpr("*", "1 as term", "2 as value")
    assert {(r["source"], r["item"], r["value"]) for r in sd.source_divergence(docs).collect()} == {
        ("web", "news", 0), ("news", "web", 0)}
    assert sd.source_divergence(docs.limit(0)).count() == 0
