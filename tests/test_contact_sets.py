"""Contact sets and daily summaries on small invented logs, against plain versions."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from dialtone.plans import contact_sets
from dialtone.sources.schemas import TABLE_SCHEMAS

START = {"call_log": ("call_start_time", "call_opp_num"), "sms_log": ("sms_start_time", "sms_opp_num")}


def log(spark, name, *rows):
    """A log with rows of (uid, number, day, seconds of a call)."""
    at, number = START[name]
    filled = [{"uid": u, number: n, at: day * 1_000_000, "call_end_time": day * 1_000_000 + (rest or [0])[0],
               "call_in_out": 0, "sms_in_out": 0} for u, n, day, *rest in rows]
    schema = TABLE_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in filled], schema)


def users(spark, *uids):
    return spark.createDataFrame([(u, "train") for u in uids], "uid string, split string")


def test_contacts_enter_and_leave_the_week(spark):
    calls = log(spark, "call_log", ("u1", "A", 1), ("u1", "A", 5), ("u1", "A", 5), ("u2", "C", 0), ("u2", "C", 7), ("gone", "A", 3))
    texts = log(spark, "sms_log", ("u1", "B", 3), ("u1", None, 3), ("u2", "C", 45))
    found = {(r["uid"], r["day"]): r["contacts"] for r in contact_sets.rolling_contacts(
        calls, texts, users(spark, "u1", "u2", "silent")).collect()}
    week = [1, 1, *[2] * 7, 1, 1, *[0] * 34]
    assert [found["u1", d] for d in range(1, 46)] == week
    assert [found["u2", d] for d in range(1, 46)] == [*[1] * 13, *[0] * 31, 1]
    assert len(found) == 3 * 45 and not any(found["silent", d] for d in range(1, 46))


@pytest.mark.parametrize("seed", range(3))
def test_similar_sets_equal_all_pairs(spark, seed):
    pick = random.Random(seed)
    contacts = {}
    for group in range(25):
        core = pick.sample(range(400), pick.choice([1, 2, 3, 5, 9, 17, 40, 90]))
        for i in range(4):
            own = set(pick.sample(core, max(1, int(len(core) * pick.uniform(0.5, 1))))) | set(
                pick.sample(range(400), pick.randrange(1 + len(core) // 3)))
            contacts[f"u{group}-{i}"] = own | ({"hot"} if pick.random() < 0.7 else set())
    contacts |= {f"only{i}": {"hot"} for i in range(6)} | {f"one{i}": {"hot", f"x{i}"} for i in range(6)}
    rows = [(u, str(n), 1) for u, own in contacts.items() for n in own]
    found = {tuple(r) for r in contact_sets.similar_contact_sets(
        log(spark, "call_log", *rows[::2], *rows[:9]), log(spark, "sms_log", *rows[1::2], ("none", None, 2))).collect()}
    want = set()
    for a, b in combinations(sorted(contacts), 2):
        shared, either = len(contacts[a] & contacts[b]), len(contacts[a] | contacts[b])
        if 2 * shared >= either:
            want.add((a, b, shared, len(contacts[a]), len(contacts[b]), shared / either))
    assert found == want and len(want) > 60


def test_a_common_number_joins_only_the_sets_that_need_it(spark):
    sets = spark.createDataFrame([(f"s{i}", [f"x{i}", f"y{i}", "hot"]) for i in range(50)], "id string, items array<string>")
    assert contact_sets.similar_sets(sets).count() == 0
    kept = contact_sets.join_keys(sets)
    assert kept.where(F.col("item") == "hot").count() == 0


def test_join_keys_leave_out_what_no_other_set_has(spark):
    sets = spark.createDataFrame([("a", ["x", "y", "p", "q"], 2), ("b", ["z", "p", "q", "r"], 1)], "id string, items array<string>, alone int")
    keys = contact_sets.join_keys(sets)
    assert {(r["id"], r["item"]) for r in keys.collect()} == {("a", "p"), ("b", "p"), ("b", "q")}
    everything = contact_sets.join_keys(sets.drop("alone"))
    assert {(r["id"], r["item"]) for r in everything.collect()} == {("a", i) for i in "xyp"} | {("b", i) for i in "zpq"}


def test_size_classes_are_listed_once_for_each_set(spark):
    sets = spark.createDataFrame([("a", ["x", "y"])], "id string, items array<string>")
    generators = [line for line in contact_sets.join_keys(sets)._jdf.queryExecution().optimizedPlan().toString().splitlines()
                  if "Generate explode" in line]
    assert len(generators) == 2 and "sequence" in generators[1] and "sequence" not in generators[0]


def test_risk_solves_the_equations(spark):
    pick = random.Random(5)
    pairs = sorted({(f"u{pick.randrange(40)}", f"c{int(pick.paretovariate(0.5)) % 30}") for _ in range(150)})
    labels = {f"u{i}": pick.randrange(2) for i in range(0, 40, 3)}
    roster = [f"u{i}" for i in range(42)]
    found = {r["uid"]: r for r in contact_sets.spread_risk(
        log(spark, "call_log", *[(u, c, 1) for u, c in pairs], ("gone", "c1", 1)), log(spark, "sms_log", *[(u, c, 2) for u, c in pairs[:50]]),
        users(spark, *roster), spark.createDataFrame(list(labels.items()), "uid string, label int")).collect()}
    met = np.array([[(u, f"c{c}") in set(pairs) for c in range(30)] for u in roster], float)
    seed = np.array([labels.get(u, np.mean(list(labels.values()))) for u in roster])
    mean = (met / np.maximum(met.sum(1, keepdims=True), 1)) @ (met / np.maximum(met.sum(0), 1)).T
    alone = met.sum(1) == 0
    want = np.where(alone, seed, np.linalg.solve(np.eye(42) - mean / 2, seed / 2))
    assert np.abs([found[u]["risk"] for u in roster] - want).max() < 1e-6
    assert [found[u]["contacts"] for u in roster] == met.sum(1).tolist()


def test_two_users_share_their_only_contact(spark):
    labels = spark.createDataFrame([("u1", 1), ("u2", 0)], "uid string, label int")
    calls = log(spark, "call_log", ("u1", "A", 1), ("u2", "A", 1))
    found = contact_sets.spread_risk(calls, log(spark, "sms_log"), users(spark, "u1", "u2"), labels).collect()
    assert {r["uid"]: round(r["risk"], 6) for r in found} == {"u1": 0.75, "u2": 0.25}
    nobody = contact_sets.spread_risk(calls, log(spark, "sms_log"), users(spark, "u1", "u2"), labels.limit(0)).collect()
    assert {r["risk"] for r in nobody} == {0.0}


def _exact(calls, uids, first, last):
    own = calls[calls.uid.isin(uids) & calls.day.between(first, last)]
    return own.call_opp_num.nunique(), own.seconds.to_numpy()


def test_risk_spreads_in_few_rounds(spark, monkeypatch):
    """A chain of subscribers, each sharing one contact with the next, with labels at its ends."""
    stored = []
    monkeypatch.setattr(contact_sets, "materialize", lambda df, keep=contact_sets.materialize: stored.append(df) or keep(df))
    chain = [(f"u{i}", f"c{i + side}", 1) for i in range(12) for side in (0, 1)]
    labels = spark.createDataFrame([("u0", 1), ("u11", 0)], "uid string, label int")
    found = contact_sets.spread_risk(log(spark, "call_log", *chain), log(spark, "sms_log"),
                                     users(spark, *[f"u{i}" for i in range(12)]), labels)
    risk = {r["uid"]: r["risk"] for r in found.collect()}
    assert risk["u0"] + risk["u11"] == pytest.approx(1, abs=1e-6) and risk["u0"] > risk["u1"] > 0.5
    assert len(stored) <= 5 + 2 * 12
