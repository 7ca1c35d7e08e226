"""Joins by time and contact sessions on small invented logs, against plain versions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from dialtone.operators.intervals import next_match, overlaps
from dialtone.sources.schemas import TABLE_SCHEMAS
from dialtone.streaming.contact_sessions import contact_session_stream, current_sessions, open_sessions


@pytest.mark.parametrize("chunk", [7, 50, 10_000])
def test_next_match_with_ties_and_repeats(spark, chunk):
    pick = random.Random(chunk)
    rows = [(pick.choice("ab"), pick.choice(["x", "y", None]), pick.randrange(200), pick.random() < 0.3) for _ in range(300)]
    rows += rows[:20] + [("hot", "x", t, t % 40 == 39) for t in range(150)]
    found = next_match(spark.createDataFrame(rows, "u string, n string, at long, out boolean"), ["u", "n"], "at",
                       F.col("out"), "next", chunk).collect()
    want = [(u, n, at, out, min((t for v, m, t, o in rows if o and (v, m) == (u, n) and t >= at), default=None))
            for u, n, at, out in rows]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, want))


@pytest.mark.parametrize("chunk", [10, 64, 3_600])
def test_overlaps_equal_counting_every_second(spark, chunk):
    pick = random.Random(chunk)
    rows = [(pick.choice("abcd"), pick.choice("xy"), start, start + pick.randrange(-5, 40))
            for start in (pick.randrange(300) for _ in range(60))] + [("a", "z", 5, 9), ("b", "z", 9, 12), ("c", "z", 3, 3)]
    found = {(r["u"], r["n"]): (r["covered"], r["shared"], r["most"]) for r in overlaps(
        spark.createDataFrame(rows, "u string, n string, s long, e long"), "u", "n", "s", "e", chunk).collect()}
    on = {(u, n): {t for v, m, s, e in rows if (v, m) == (u, n) for t in range(s, e)} for u, n, *_ in rows}
    for (u, n), seconds in on.items():
        others = set().union(*[s for (v, m), s in on.items() if m == n and v != u])
        if seconds:
            assert found[u, n][:2] == (len(seconds), len(seconds & others))
    for number in "xyz":
        present = [t for (_, m), s in on.items() if m == number for t in s]
        assert max(r[2] for (_, m), r in found.items() if m == number) == max(map(present.count, present))


def _packed(seconds):
    day, rest = divmod(seconds, 86_400)
    return day * 1_000_000 + rest // 3600 * 10_000 + rest // 60 % 60 * 100 + rest % 60


class Logs:
    """Folders of log files that a stream reads, and the table that it keeps."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        for name in ("call_log", "sms_log"):
            self.add(name)

    def add(self, name, *rows):
        start, number = ("call_start_time", "call_opp_num") if name == "call_log" else ("sms_start_time", "sms_opp_num")
        filled = [{"uid": u, start: _packed(at), number: n, "call_end_time": 0, "call_in_out": 0, "sms_in_out": 0}
                  for u, at, n in rows]
        schema = TABLE_SCHEMAS[name]
        self.spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in filled], schema).coalesce(
            1).write.mode("append").parquet(f"{self.folder}/{name}")

    def update(self):
        contact_session_stream(self.spark, {n: f"{self.folder}/{n}" for n in ("call_log", "sms_log")},
                               f"{self.folder}/table", f"{self.folder}/state").awaitTermination()
        return {tuple(r) for r in current_sessions(self.spark, f"{self.folder}/table").collect()}

    def kept_open(self):
        return {(r["uid"], r["session_start"]) for r in open_sessions(self.spark, f"{self.folder}/table").collect() if r["uid"]}


def test_late_rows_extend_and_join_finished_sessions(spark, tmp_path):
    logs, day = Logs(spark, tmp_path), 86_400
    logs.add("call_log", ("u1", 100, "x"), ("u1", 699, "y"), ("u1", 1299, "x"), ("u2", 50, None))
    logs.add("sms_log", ("u1", 699, "x"), ("u1", 699, "x"))
    first = {("u1", 100, 699, 2, 2, 2), ("u1", 1299, 1299, 1, 0, 1), ("u2", 50, 50, 1, 0, 0)}
    assert logs.update() == first
    assert logs.kept_open() == {("u1", 100), ("u1", 1299), ("u2", 50)}
    logs.add("call_log", ("u1", 5 * day, "x"))
    later = {("u1", 5 * day, 5 * day, 1, 0, 1)}
    assert logs.update() == first | later
    assert logs.kept_open() == {("u1", 5 * day)}  # the finished sessions have left the running state
    logs.add("sms_log", ("u1", 1000, "z"), ("u2", 649, "x"))  # days late
    joined = {("u1", 100, 1299, 3, 3, 3), ("u2", 50, 649, 1, 1, 1)} | later
    assert logs.update() == joined
    assert logs.update() == joined


def test_a_replayed_batch_counts_once(spark, tmp_path):
    logs = Logs(spark, tmp_path)
    logs.add("call_log", ("u1", 100, "x"), ("u1", 90_000 * 3, "x"))
    logs.update()
    logs.add("call_log", ("u1", 200, "y"), ("u1", 90_000 * 3 + 1, "y"))
    want = logs.update()
    assert want == {("u1", 100, 200, 2, 0, 2), ("u1", 270_000, 270_001, 2, 0, 2)}
    # As if the query had failed after writing its last batch, before it was marked as done.
    last = max(int(p.name) for p in (tmp_path / "state" / "commits").iterdir() if p.name.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        (tmp_path / "state" / "commits" / name).unlink()
    assert logs.update() == want
