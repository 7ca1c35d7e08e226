"""Rules for inputs that are valid but unusual: undecodable seconds, one direction only, several input folders."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dialtone.operators.gaps import inter_event_gaps
from dialtone.plans import models, runners
from dialtone.session import table_path
from dialtone.sources.ingest import UID_PATTERN


def test_gaps_follow_the_seconds_and_not_the_packed_day(spark):
    # 23:99:00 on day 1 is second 88740 of day 1, which is 00:39:00 on day 2.
    starts = [86_400 + 23 * 3600 + 99 * 60, 2 * 86_400 + 60]
    row = inter_event_gaps(spark.createDataFrame([("u1", s) for s in starts], "uid string, sec long"), "x_").first()
    assert (row["x_during_min"], row["x_during_max"], row["x_during_zero"]) == (2280, 2280, 1)


@pytest.mark.parametrize("direction", [0, 1])
def test_popularity_of_an_absent_direction_is_zero(spark, small_dir, tmp_path, direction):
    calls = spark.read.parquet(f"{small_dir}/call_log.parquet").where(F.col("call_in_out") == direction)
    calls.write.parquet(f"{tmp_path}/call_log.parquet")
    spark.read.parquet(f"{small_dir}/subscribers.parquet").write.parquet(f"{tmp_path}/subscribers.parquet")
    found = runners.call_popularity_features(spark, str(tmp_path))
    other = next(c for c in found.columns if c.endswith(("in_opp_num_hot_value", "out_opp_num_hot_value")[direction]))
    assert {r[0] for r in found.select(F.coalesce(F.col(other), F.lit(0.0))).distinct().collect()} == {0.0}


def test_inputs_have_outputs_of_their_own(spark):
    one, two = (table_path(spark, folder, "features") for folder in ("/data/one", "/data/two"))
    assert one != two
    assert one == table_path(spark, "/data/one/", "features")


def test_uids_with_a_line_end_are_no_uids(spark):
    rows = spark.createDataFrame([("u1",), ("u1\n",), ("u",)], "uid string")
    assert [r["uid"] for r in rows.where(F.col("uid").rlike(UID_PATTERN)).collect()] == ["u1"]


def test_training_rows_are_shuffled_into_a_fixed_number_of_partitions(spark):
    for rows in (10, 10_000):
        dealt = models.training_set(spark.range(rows).select(F.col("id").cast("string").alias("uid")))
        plan = dealt._jdf.queryExecution().executedPlan().toString()
        assert dealt.rdd.getNumPartitions() == models.TRAINING_PARTITIONS
        assert "Coalesce" not in plan
