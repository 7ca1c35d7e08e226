"""Packed text exports: round trips of awkward values, days left unopened, and streams that are restarted."""

from __future__ import annotations

from collections import Counter

from dialtone.sources.exports import read_exports, write_exports
from dialtone.sources.schemas import TABLE_SCHEMAS

# Made-up numbers with everything that a text format could get wrong.
AWKWARD = [None, "", "null", "\\N", "\\", "\\\\n", "\\t", "a\tb", "a\nb", "a\r\nb", " 007 ", '"q"', "\\s\\", "Ünï 中 ", "x" * 5000]


def calls(spark, texts, day):
    rows = [(f"u{i}", text, text, i if i % 2 else None, day * 1_000_000 + i, day * 1_000_000, None, 0) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, TABLE_SCHEMAS["call_log"])


def rows_of(df):
    return Counter(map(tuple, df.collect()))


def test_all_values_return_unchanged(spark, tmp_path):
    log = calls(spark, AWKWARD, 0).union(calls(spark, AWKWARD, 12)).union(calls(spark, AWKWARD[:4], 12))
    write_exports(log, "call_log", str(tmp_path / "x"))
    found = read_exports(spark, "call_log", str(tmp_path / "x"))
    assert found.schema == log.schema and rows_of(found) == rows_of(log)


def test_other_days_stay_unopened(spark, tmp_path):
    for day in (3, 4, 5, 11):
        write_exports(calls(spark, ["a", "b"], day), "call_log", str(tmp_path))
    for name in ("day=3", "day=11"):  # a file that can't be read fails any query that opens it
        for part in (tmp_path / name).glob("part-*"):
            part.write_bytes(b"changed after its checksum was taken")
    found = read_exports(spark, "call_log", str(tmp_path), days=(4, 10))
    assert {r["call_start_time"] // 1_000_000 for r in found.collect()} == {4, 5}


def test_a_restarted_stream_reads_every_row_once(spark, tmp_path):
    def update():
        stream = read_exports(spark, "call_log", str(tmp_path / "in"), stream=True)
        (stream.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "state"))
               .trigger(availableNow=True).start(str(tmp_path / "out")).awaitTermination())
        return rows_of(spark.read.schema(TABLE_SCHEMAS["call_log"]).parquet(str(tmp_path / "out")))

    first, late = calls(spark, AWKWARD, 2), calls(spark, ["late", None], 1)
    write_exports(first, "call_log", str(tmp_path / "in"))
    assert update() == rows_of(first)
    write_exports(late, "call_log", str(tmp_path / "in"))
    assert update() == rows_of(first) + rows_of(late)
    assert update() == rows_of(first) + rows_of(late)
