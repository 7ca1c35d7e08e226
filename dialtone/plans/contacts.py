"""Counterparty-level views: the popularity dictionary and the user-counterparty graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialtone.functions.timecode import packed_day
from dialtone.operators.events import decode_call_times, decode_sms_times
from dialtone.operators.popularity import lookup_join, row_totals
from dialtone.operators.roster import attach_features
from dialtone.session import materialize


def counterparty_popularity(calls: DataFrame) -> DataFrame:
    """One row per non-null counterparty: calls, share, calls by direction, callers, active days.

    Callers and active days are distinct counts; each comes from its own
    pre-aggregated grain (counterparty-user, counterparty-day), so a hot
    number is reduced map-side before any shuffle.
    """
    c = calls.where(F.col("call_opp_num").isNotNull()).select(
        F.col("call_opp_num"), "uid", F.col("call_in_out").alias("io"),
        packed_day("call_start_time").alias("day"))
    by_day = c.groupBy("call_opp_num", "day").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("io") == 0, 1).otherwise(0)).alias("n_out"),
        F.sum(F.when(F.col("io") == 1, 1).otherwise(0)).alias("n_in"))
    per_key = by_day.groupBy("call_opp_num").agg(
        F.sum("n").alias("calls"), F.sum("n_out").alias("out_calls"),
        F.sum("n_in").alias("in_calls"), F.count(F.lit(1)).alias("active_days"))
    users = (c.select("call_opp_num", "uid").distinct()
              .groupBy("call_opp_num").agg(F.count(F.lit(1)).alias("users")))
    d = per_key.join(users, "call_opp_num")
    (total,) = row_totals(c, F.col("call_opp_num").isNotNull())
    return d.select(
        "call_opp_num",
        F.col("calls").cast("bigint").alias("calls"),
        (F.col("calls") / total).alias("share"),
        F.col("out_calls").cast("bigint").alias("out_calls"),
        F.col("in_calls").cast("bigint").alias("in_calls"),
        F.col("users").cast("bigint").alias("users"),
        F.col("active_days").cast("bigint").alias("active_days"),
    )


def call_time_decode(calls: DataFrame) -> DataFrame:
    d = decode_call_times(calls)
    return d.select(*calls.columns, "start_day", "start_hour", "day_hour", "start_sec", "end_sec",
                    F.col("duration").cast("bigint").alias("duration"), "weekday", "week")


def sms_time_decode(sms: DataFrame) -> DataFrame:
    d = decode_sms_times(sms)
    return d.select(*sms.columns, "day", "hour", "day_hour", "start_sec", "weekday", "week")


def user_contact_edges(calls: DataFrame, sms: DataFrame, subscribers: DataFrame) -> DataFrame:
    """One row per (user, counterparty) seen in either log, with per-log counts and active days."""
    c = (calls.where(F.col("call_opp_num").isNotNull())
              .select("uid", F.col("call_opp_num").alias("opp_num"), packed_day("call_start_time").alias("day"),
                      F.lit(1).alias("calls"), F.when(F.col("call_in_out") == 0, 1).otherwise(0).alias("out_calls"),
                      F.lit(0).alias("messages"), F.lit(0).alias("sent_messages")))
    s = (sms.where(F.col("sms_opp_num").isNotNull())
            .select("uid", F.col("sms_opp_num").alias("opp_num"), packed_day("sms_start_time").alias("day"),
                    F.lit(0).alias("calls"), F.lit(0).alias("out_calls"),
                    F.lit(1).alias("messages"), F.when(F.col("sms_in_out") == 0, 1).otherwise(0).alias("sent_messages")))
    measures = ["calls", "out_calls", "messages", "sent_messages"]
    per_day = (c.unionByName(s).groupBy("uid", "opp_num", "day")
                .agg(*[F.sum(m).alias(m) for m in measures]))
    edges = per_day.groupBy("uid", "opp_num").agg(
        *[F.sum(m).cast("bigint").alias(m) for m in measures],
        F.min("day").cast("int").alias("first_day"),
        F.max("day").cast("int").alias("last_day"),
        F.count(F.lit(1)).cast("bigint").alias("active_days"))
    return edges.join(subscribers.select("uid"), "uid", "left_semi")


def contact_risk_exposure(calls: DataFrame, sms: DataFrame, roster: DataFrame, labels: DataFrame) -> DataFrame:
    """How far each subscriber's counterparties are shared with other subscribers known to be risky.

    A contact counts once per subscriber, whichever log it is in.  Labels are
    first summed per contact; a subscriber's own label is then taken off
    again, so no pairs of subscribers are formed and nobody's own label
    affects their own row.  ``exposure`` is the mean, over contacts with
    another labelled subscriber, of the share of those who are risky (NULL
    without such contacts).
    """
    both = calls.select("uid", F.col("call_opp_num").alias("contact")).unionByName(
        sms.select("uid", F.col("sms_opp_num").alias("contact")))
    known = labels.select("uid", F.lit(1).alias("own"), (F.col("label") == 1).cast("int").alias("own_risky"))
    pairs = materialize(both.where(F.col("contact").isNotNull()).distinct().join(known, "uid", "left")
                        .na.fill(0, ["own", "own_risky"]))
    per_contact = materialize(pairs.groupBy("contact").agg(
        F.count(F.lit(1)).alias("users"), F.sum("own").alias("labelled"), F.sum("own_risky").alias("risky")))
    shared = lookup_join(pairs, per_contact, "contact", "users")
    others, risky = F.col("labelled") - F.col("own"), F.col("risky") - F.col("own_risky")
    block = shared.groupBy("uid").agg(
        F.count(F.lit(1)).alias("contacts"), F.count(F.when(others > 0, 1)).alias("labelled_contacts"),
        F.count(F.when(risky > 0, 1)).alias("risky_contacts"),
        F.avg(F.when(others > 0, risky / others)).alias("exposure"))
    counts = ["contacts", "labelled_contacts", "risky_contacts"]
    return attach_features(roster.select("uid"), [block]).na.fill(0, counts)
