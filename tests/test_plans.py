"""Physical plans: no Python evaluation in the feature plans, and scans read only the columns they need."""

from __future__ import annotations

import pytest

from dialtone.plans import calls, runners, sms, web
from dialtone.sources.readers import TableSource


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", [
    lambda src: calls.call_features(src.calls(), src.subscribers()),
    lambda src: sms.sms_features(src.sms(), src.subscribers()),
    lambda src: web.web_features(src.web(), src.subscribers()),
])
def test_feature_plans_stay_in_the_jvm(spark, small_dir, build):
    plan = _plan(build(TableSource(spark, small_dir)))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(runners.web_site_count_older(spark, small_dir))
    web_scans = [line for line in plan.splitlines() if "web_log" in line and "ReadSchema" in line]
    assert web_scans and all("visit_dura" not in s and "down_flow" not in s for s in web_scans)


def test_direction_filter_reaches_the_scan(spark, small_dir):
    from pyspark.sql import functions as F
    df = TableSource(spark, small_dir).calls().where(F.col("call_in_out") == 0).select("uid")
    assert "PushedFilters: [IsNotNull(call_in_out), EqualTo(call_in_out,0)]" in _plan(df)


@pytest.mark.parametrize("build, table, most", [
    (lambda src: calls.call_features(src.calls(), src.subscribers()), "call_log.parquet", 8),
    (lambda src: sms.sms_features(src.sms(), src.subscribers()), "sms_log.parquet", 10),
])
def test_shared_aggregates_are_not_rederived(spark, small_dir, build, table, most):
    df = build(TableSource(spark, small_dir))
    df.write.format("noop").mode("overwrite").save()
    plan = _plan(df)
    scans = [line for line in plan.splitlines() if "FileScan" in line and table in line]
    assert 0 < len(scans) <= most
    windows = [line for line in plan.splitlines() if line.strip().lstrip("+- :").startswith("Window ")]
    assert all("], [], [" not in w for w in windows)


def test_web_features_reduce_the_raw_log_twice(spark, small_dir, monkeypatch):
    plans = []

    def recorded(df, keep=web.materialize):
        plans.append(_plan(df))
        return keep(df)

    monkeypatch.setattr(web, "materialize", recorded)
    src = TableSource(spark, small_dir)
    plans.append(_plan(web.web_features(src.web(), src.subscribers())))
    scans = [line for plan in plans for line in plan.splitlines() if "FileScan" in line and "web_log.parquet" in line]
    assert len(scans) == 2
    assert not any("Expand" in plan for plan in plans)


def test_rows_in_buckets_are_grouped_and_joined_without_a_shuffle(spark):
    from pyspark.sql import functions as F

    from dialtone.session import materialize_by

    rows = spark.range(500).select((F.col("id") % 7).cast("string").alias("uid"), F.col("id").alias("n"))
    stored = materialize_by(rows, "uid")
    sums = materialize_by(stored.groupBy("uid", "n").agg(F.count(F.lit(1)).alias("c")), "uid").groupBy("uid").agg(F.sum("c").alias("c"))
    joined = stored.groupBy("uid").agg(F.max("n").alias("n")).hint("merge").join(sums, "uid")
    assert "Exchange" not in _plan(joined)
    assert sorted(map(tuple, joined.collect())) == [(str(i), 497 + i if i < 3 else 490 + i, 72 if i < 3 else 71) for i in range(7)]


def test_gaps_of_rows_in_buckets_need_no_shuffle(spark):
    from dialtone.operators.gaps import inter_event_gaps
    from dialtone.session import materialize_by

    stored = materialize_by(spark.range(60).selectExpr("cast(id % 3 as string) uid", "id * id sec"), "uid")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        assert "Exchange" not in _plan(inter_event_gaps(stored, "x_"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_daily_web_profiles_read_the_totals_by_date_once(spark, small_dir):
    log = TableSource(spark, small_dir).web()
    plan = _plan(web.daily_profiles(web.WebAggregates(log, store=lambda df: df)))
    assert sum("FileScan" in line for line in plan.splitlines()) == 1
    assert "Join" not in plan


def test_few_rows_fill_few_buckets(spark):
    from dialtone.session import buckets_for

    cores = spark.sparkContext.defaultParallelism
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 500)
    try:
        assert buckets_for(spark.range(10), "id") == ("id", cores)
        assert buckets_for(spark.range(30_000_000), "id") == ("id", 300)
        assert buckets_for(spark.range(900_000_000), "id") == ("id", 500)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_features_take_each_log_once_from_storage(spark, small_dir, monkeypatch):
    """All features of a log come from one copy that is dealt out by user."""
    from dialtone.plans import matrix

    dealt = []
    monkeypatch.setattr(matrix, "materialize_by", lambda df, key, keep=matrix.materialize_by: dealt.append(_plan(df)) or keep(df, key))
    tables = matrix.build_feature_tables(spark, TableSource(spark, small_dir), with_profiles=True)
    assert list(tables) == ["call_features", "call_profile_features", "sms_features", "web_features"]
    for log in ("call_log", "sms_log", "web_log"):
        assert sum(f"{log}.parquet" in plan for plan in dealt) == 1


def test_hot_keys_join_like_a_plain_left_join(spark):
    from pyspark.sql import functions as F

    from dialtone.operators.popularity import lookup_join

    # made-up facts: one key holds a third of the rows, the rest are spread thin, some keys are unknown
    facts = spark.range(3000).select(
        F.concat(F.lit("u"), F.col("id").cast("string")).alias("uid"),
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 500).cast("string")))
        .alias("key"))
    dictionary = (facts.where(F.col("key") != "k7").groupBy("key")
                  .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("uid").alias("users")))
    got = lookup_join(facts, dictionary, "key", "rows", max_hot_keys=100)
    want = facts.join(dictionary, "key", "left")
    cols = ["uid", "key", "rows", "users"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, want.select(*cols).collect()))
