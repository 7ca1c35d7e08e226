"""The per-user feature matrix: call, SMS and web features joined on the roster."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtone.operators.roster import attach_features, fill_missing
from dialtone.plans.call_profiles import call_profile_features
from dialtone.plans.calls import call_features
from dialtone.plans.sms import sms_features
from dialtone.plans.web import web_features
from dialtone.session import buckets_for, materialize_by, table_path
from dialtone.sources.readers import TableSource
from dialtone.sources.tables import write_feature_table

FEATURE_TABLES = ("call_features", "sms_features", "web_features")


def feature_names(df: DataFrame, exclude=("uid", "label", "split")) -> list[str]:
    return [c for c in df.columns if c not in exclude]


def build_feature_tables(spark: SparkSession, src: TableSource, with_profiles: bool = False) -> dict[str, DataFrame]:
    """Compute and write the per-channel feature tables; return them read back from storage.

    Nearly all features group a log by user, so each log is dealt out by user once and stays that way.
    """
    roster = src.subscribers().select("uid")

    def by_user(log: DataFrame) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
        """The log in buckets of users, and what stores its aggregates in the same buckets."""
        buckets = buckets_for(log, "uid")

        def store(df: DataFrame) -> DataFrame:
            return materialize_by(df, buckets)

        return store(log), store

    def write(name: str, features: DataFrame) -> tuple[str, DataFrame]:
        return name, write_feature_table(features, table_path(spark, src.base_dir, name))

    def call_tables() -> list[tuple[str, DataFrame]]:
        calls, store = by_user(src.calls())
        profiles = [write("call_profile_features", call_profile_features(calls, roster))] if with_profiles else []
        return [write("call_features", call_features(calls, roster, store)), *profiles]

    def sms_table() -> list[tuple[str, DataFrame]]:
        messages, store = by_user(src.sms())
        return [write("sms_features", sms_features(messages, roster, store))]

    def web_table() -> list[tuple[str, DataFrame]]:
        visits, store = by_user(src.web())
        return [write("web_features", web_features(visits, roster, store))]

    # The channels are independent; submitting them together lets the scheduler fill the
    # cluster with one channel's tasks while another waits on a shuffle.
    channels = [call_tables, sms_table, web_table]
    with ThreadPoolExecutor(max_workers=len(channels)) as pool:
        return dict(table for tables in pool.map(lambda build: build(), channels) for table in tables)


def user_feature_matrix(roster: DataFrame, tables: list[DataFrame]) -> DataFrame:
    """Left-join feature tables onto the roster and fill every missing value with 0."""
    wide = attach_features(roster.select("uid"), tables)
    return fill_missing(wide, 0)


def materialized_matrix(spark: SparkSession, src: TableSource, with_profiles: bool = False) -> DataFrame:
    """Build, write and read back the zero-filled matrix (lineage cut at the written table)."""
    tables = build_feature_tables(spark, src, with_profiles)
    matrix = user_feature_matrix(src.subscribers(), list(tables.values()))
    return write_feature_table(matrix, table_path(spark, src.base_dir, "user_feature_matrix"))


def training_rows(matrix: DataFrame, labels: DataFrame) -> DataFrame:
    """Matrix rows of labelled users with their label (labels of unknown users drop out)."""
    lab = labels.select("uid", F.col("label").cast("int").alias("label"))
    return matrix.join(lab, "uid", "inner")
