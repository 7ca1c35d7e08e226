"""SMS features: counts, contacts and popularity, peaks, time profiles and gaps.

Most per-user counts come from a user-day-hour aggregate (at most 47x24
rows per user), which is reduced map-side from the raw log; distinct
and peak statistics are then small second-level aggregates of it.
Counterparty, prefix and length statistics share one pair aggregate per
key.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialtone.functions.ratios import null_safe_total, ratio_a, ratio_b
from dialtone.operators.events import sms_events
from dialtone.operators.gaps import inter_event_gaps
from dialtone.operators.popularity import lookup_join
from dialtone.operators.profiles import DAYS, HOURS, ProfileSpec, multi_profile, profile_arrays, spread
from dialtone.operators.roster import attach_features
from dialtone.session import materialize

P = "user_sms_"
OUT, IN = 0, 1

HOURLY = ProfileSpec("hour", None, HOURS, P + "2_num_at_hour")
DAILY = ProfileSpec("day", None, DAYS, P + "2_num_at_day")
DAILY_CONTACTS = ProfileSpec("day", "v", DAYS, P + "2_different_people_num_at_day")
HOURLY_CONTACTS = ProfileSpec("hour", "v", HOURS, P + "2_different_people_num_at_hour")
TIME_PROFILES = [HOURLY, DAILY, DAILY_CONTACTS]
SENT_DAILY = ProfileSpec("day", None, DAYS, P + "0_num_at_day")
RECEIVED_DAILY = ProfileSpec("day", None, DAYS, P + "1_num_at_day")


class SmsAggregates:
    """Shared aggregates over decoded messages; ``store`` keeps those with a row per user or more."""

    def __init__(self, events: DataFrame, store=materialize):
        self.ev, self.store = events, store

    @cached_property
    def cube(self) -> DataFrame:
        """Per (user, day, hour): message counts by direction, length and prefix."""
        io, ln, hd = F.col("io"), F.col("len"), F.col("head")
        has_len = ln.isNotNull()
        return self.store(self.ev.groupBy("uid", "day", "hour").agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.when(io == OUT, 1).otherwise(0)).alias("n_out"),
            F.sum(F.when(io == IN, 1).otherwise(0)).alias("n_in"),
            F.count("len").alias("n_len"),
            F.sum(F.when(has_len & (io == OUT), 1).otherwise(0)).alias("n_len_out"),
            F.sum(F.when(has_len & (io == IN), 1).otherwise(0)).alias("n_len_in"),
            F.sum(F.when(hd == 0, 1).otherwise(0)).alias("head0"),
            F.sum(F.when(ln == 11, 1).otherwise(0)).alias("len11"),
            F.sum(F.when(ln == 13, 1).otherwise(0)).alias("len13"),
            F.sum(F.when(ln == 9, 1).otherwise(0)).alias("len9"),
            F.sum(F.when(ln.isNull() | ~ln.isin(11, 13, 9), 1).otherwise(0)).alias("len_other"),
            F.count("opp").alias("opp_rows"),
            F.count("head").alias("head_rows"),
        ))

    @cached_property
    def per_user(self) -> DataFrame:
        c = self.cube
        days = c.groupBy("uid", "day").agg(
            F.sum("n_out").alias("d_out"), F.sum("n_in").alias("d_in"), F.sum("n_len").alias("d_len"),
            F.sum("n_len_out").alias("d_len_out"), F.sum("n_len_in").alias("d_len_in"))
        per_days = days.groupBy("uid").agg(
            F.count(F.lit(1)).alias("day_num"),
            F.count(F.when(F.col("d_in") > 0, 1)).alias("in_day_num"),
            F.max("d_len").alias("max_num_one_day"),
            F.max(F.when(F.col("d_out") > 0, F.col("d_len_out"))).alias("out_max_num_one_day"),
            F.max(F.when(F.col("d_in") > 0, F.col("d_len_in"))).alias("in_max_num_one_day"))
        def nz(col):
            return F.when(F.sum(col) > 0, F.sum(col))

        per_hours = c.groupBy("uid").agg(
            nz("n_out").alias("out_num"), nz("n_in").alias("in_num"),
            F.count_distinct("hour").alias("hour_num"),
            nz("head0").alias("opp_head_0_num"), nz("len11").alias("opp_len_11"),
            nz("len13").alias("opp_len_13"), nz("len9").alias("opp_len_9"),
            nz("len_other").alias("opp_len_other"),
            F.max("n").alias("max_num_one_hour"))
        return per_hours.join(per_days, "uid")

    def pairs(self, key: str) -> DataFrame:
        io = F.col("io")
        return self.store(self.ev.where(F.col(key).isNotNull()).groupBy("uid", key).agg(
            F.count(F.lit(1)).alias("n"),
            F.count("len").alias("n_len"),
            F.sum(F.when(io == OUT, 1)).alias("n_out"),
            F.sum(F.when(io == IN, 1)).alias("n_in")))

    @cached_property
    def opp_pairs(self) -> DataFrame:
        return self.pairs("opp")

    @cached_property
    def head_pairs(self) -> DataFrame:
        return self.pairs("head")

    @cached_property
    def len_pairs(self) -> DataFrame:
        return self.pairs("len")

    def share_enriched(self, pairs: DataFrame, key: str) -> DataFrame:
        """Pairs with ``share`` = the key's rows over all rows with a non-null key, and raw ``cnt``."""
        dic = materialize(pairs.groupBy(key).agg(F.sum("n").alias("cnt"), F.count(F.lit(1)).alias("users")))
        rows_col = {"opp": "opp_rows", "head": "head_rows", "len": "n_len"}[key]
        t_cnt = self.cube.select(F.sum(rows_col).cast("double")).scalar()
        e = lookup_join(pairs, dic, key, "users", total=t_cnt)
        return e.withColumn("share", F.col("cnt") / t_cnt)


def counts_and_ratios(a: SmsAggregates) -> DataFrame:
    u = a.per_user
    heads = a.head_pairs.groupBy("uid").agg(F.count(F.lit(1)).alias("heads"))
    j = u.join(heads, "uid", "left")
    num = null_safe_total("out_num", "in_num")
    return j.select(
        "uid",
        F.col("out_num").cast("bigint").alias(P + "out_num"),
        F.col("in_num").cast("bigint").alias(P + "in_num"),
        num.cast("bigint").alias(P + "num"),
        F.col("hour_num").cast("bigint").alias(P + "hour_num"),
        F.col("day_num").cast("bigint").alias(P + "day_num"),
        F.when(F.col("in_num").isNotNull(), F.col("in_day_num")).cast("bigint").alias(P + "in_day_num"),
        F.coalesce(F.col("heads"), F.lit(0)).cast("bigint").alias(P + "opp_head_cate_num"),
        F.col("opp_head_0_num").cast("bigint").alias(P + "opp_head_0_num"),
        F.col("opp_len_11").cast("bigint").alias(P + "opp_len_11"),
        F.col("opp_len_13").cast("bigint").alias(P + "opp_len_13"),
        F.col("opp_len_9").cast("bigint").alias(P + "opp_len_9"),
        F.col("opp_len_other").cast("bigint").alias(P + "opp_len_other"),
        ratio_b("out_num", "in_num").alias(P + "out_in_num_ratio"),
        ratio_b("out_num", num).alias(P + "out_ratio"),
        ratio_b("in_num", num).alias(P + "in_ratio"),
        ratio_b(F.when(F.col("in_num").isNotNull(), F.col("in_day_num")), "day_num").alias(P + "in_day_num_ratio"),
    )


def _distinct_key_share(e: DataFrame, name: str) -> list:
    return [
        F.sum("share").alias(P + name),
        F.sum(F.when(F.col("n_out") > 0, F.col("share"))).alias(P + "out_" + name),
        F.sum(F.when(F.col("n_in") > 0, F.col("share"))).alias(P + "in_" + name),
    ]


def contact_features(a: SmsAggregates) -> DataFrame:
    opp = a.share_enriched(a.opp_pairs, "opp")
    days = (a.ev.where(F.col("opp").isNotNull()).groupBy("uid", "opp")
              .agg(F.count_distinct("day").alias("days"))
              .groupBy("uid").agg(F.max("days").alias("max_days")))
    opp_u = opp.groupBy("uid").agg(
        *_distinct_key_share(opp, "opp_num_hot_value"),
        F.max("n_len").alias("max_len_n"),
        F.count(F.lit(1)).alias("dp"), F.count("n_out").alias("dp_out"), F.count("n_in").alias("dp_in"))
    head = a.share_enriched(a.head_pairs, "head")
    head_u = head.groupBy("uid").agg(*_distinct_key_share(head, "opp_head_hot_value"))
    ln = a.share_enriched(a.len_pairs, "len")
    len_u = ln.groupBy("uid").agg(F.sum(F.col("n") * F.col("share")).alias(P + "opp_len_hot_value"))
    users = a.per_user.select("uid", "out_num", "in_num")
    j = users.join(opp_u, "uid", "left").join(days, "uid", "left").join(head_u, "uid", "left").join(len_u, "uid", "left")
    dp_out = F.when(F.col("dp_out") > 0, F.col("dp_out"))
    dp_in = F.when(F.col("dp_in") > 0, F.col("dp_in"))
    return j.select(
        "uid",
        *[F.col(P + c).cast("double").alias(P + c) for c in (
            "opp_num_hot_value", "out_opp_num_hot_value", "in_opp_num_hot_value",
            "opp_head_hot_value", "out_opp_head_hot_value", "in_opp_head_hot_value", "opp_len_hot_value")],
        F.col("max_len_n").cast("bigint").alias(P + "max_num_one_opp_num"),
        F.col("max_days").cast("bigint").alias(P + "max_day_num_one_opp_num"),
        F.col("dp").cast("bigint").alias(P + "different_people_num"),
        dp_out.cast("bigint").alias(P + "out_different_people_num"),
        dp_in.cast("bigint").alias(P + "in_different_people_num"),
        ratio_b("dp", null_safe_total("out_num", "in_num")).alias(P + "different_people_num_ratio"),
        ratio_b(dp_out, dp_in).alias(P + "out_in_different_people_num_ratio"),
    )


def peak_counts(a: SmsAggregates) -> DataFrame:
    per_time = (a.ev.groupBy("uid", "t").agg(F.count("len").alias("n"))
                  .groupBy("uid").agg(F.max("n").alias("max_time")))
    heads = a.head_pairs.groupBy("uid").agg(
        F.max("n_len").alias("max_head"), F.min("n_len").alias("min_head"))
    u = a.per_user.select("uid", "max_num_one_day", "out_max_num_one_day", "in_max_num_one_day", "max_num_one_hour")
    j = u.join(per_time, "uid", "left").join(heads, "uid", "left")
    return j.select(
        "uid",
        F.col("max_num_one_day").cast("bigint").alias(P + "max_num_one_day"),
        F.col("out_max_num_one_day").cast("bigint").alias(P + "out_max_num_one_day"),
        F.col("in_max_num_one_day").cast("bigint").alias(P + "in_max_num_one_day"),
        F.col("max_time").cast("bigint").alias(P + "max_num_one_time"),
        F.col("max_num_one_hour").cast("bigint").alias(P + "max_num_one_hour"),
        F.col("max_head").cast("bigint").alias(P + "max_num_one_opp_head"),
        F.col("min_head").cast("bigint").alias(P + "min_num_one_opp_head"),
    )


def time_profile_arrays(a: SmsAggregates) -> DataFrame:
    counts = profile_arrays(a.ev, [HOURLY, DAILY])
    per_day = a.ev.groupBy("uid", "day").agg(F.count_distinct("opp").alias("v"))
    return counts.join(profile_arrays(per_day, [DAILY_CONTACTS]), "uid")


def time_profiles(a: SmsAggregates) -> DataFrame:
    return spread(time_profile_arrays(a), TIME_PROFILES)


def hourly_contacts_profile(a: SmsAggregates) -> DataFrame:
    """Distinct counterparties in each hour of day, over all days; a counterparty counts in every hour it occurs."""
    met = a.ev.select("uid", "hour", "opp").distinct()
    return multi_profile(met.groupBy("uid", "hour").agg(F.count("opp").alias("v")), [HOURLY_CONTACTS])


def direction_profiles(a: SmsAggregates) -> DataFrame:
    sent = multi_profile(a.ev.where(F.col("io") == OUT), [SENT_DAILY])
    received = multi_profile(a.ev.where(F.col("io") == IN), [RECEIVED_DAILY])
    return sent.join(received, "uid", "full")


def gap_stats(a: SmsAggregates) -> DataFrame:
    return inter_event_gaps(a.ev, P)


COUNT_RATIOS = [P + "out_in_num_ratio", P + "out_ratio", P + "in_ratio", P + "in_day_num_ratio"]
CONTACT_RATIOS = [P + "different_people_num_ratio", P + "out_in_different_people_num_ratio"]


def finish(wide: DataFrame, ratio_b_cols: list[str], zero_cols: list[str] = ()) -> DataFrame:
    """Silent users: smoothed ratios become 1.0 and totals 0."""
    return wide.select(*[
        F.coalesce(F.col(c), F.lit(1.0)).alias(c) if c in ratio_b_cols
        else F.coalesce(F.col(c), F.lit(0)).alias(c) if c in zero_cols
        else F.col(c)
        for c in wide.columns])


def sms_features(sms: DataFrame, roster: DataFrame, store=materialize) -> DataFrame:
    """The 169 SMS features per roster user (NULLs kept, ratios smoothed)."""
    a = SmsAggregates(sms_events(sms), store)
    blocks = [counts_and_ratios(a), contact_features(a), peak_counts(a), time_profile_arrays(a), gap_stats(a)]
    wide = attach_features(roster.select("uid"), blocks)
    return finish(spread(wide, TIME_PROFILES), COUNT_RATIOS + CONTACT_RATIOS, [P + "num"])


def sms_block(sms: DataFrame, roster: DataFrame, which: str) -> DataFrame:
    a = SmsAggregates(sms_events(sms))
    builders = {"counts": counts_and_ratios, "contacts": contact_features, "peaks": peak_counts,
                "time_profiles": time_profiles, "direction_profiles": direction_profiles, "gaps": gap_stats,
                "hourly_contacts": hourly_contacts_profile}
    wide = attach_features(roster.select("uid"), [builders[which](a)])
    return finish(wide, COUNT_RATIOS + CONTACT_RATIOS, [P + "num"])


def carrier_tagging(sms: DataFrame, carriers: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Messages per (user, carrier of the counterparty prefix); unknown prefixes are carrier 0."""
    tagged = (sms.join(carriers, sms["sms_opp_head"] == carriers["prefix"], "left")
                 .select("uid", F.coalesce(F.col("carrier"), F.lit(0)).cast("int").alias("carrier"), "sms_in_out"))
    agg = tagged.groupBy("uid", "carrier").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.when(F.col("sms_in_out") == 0, 1).otherwise(0)).cast("bigint").alias("sent"),
        F.sum(F.when(F.col("sms_in_out") == 1, 1).otherwise(0)).cast("bigint").alias("received"))
    return agg.join(subscribers.select("uid"), "uid", "left_semi")


def _raw_count(a: SmsAggregates, pairs: DataFrame, key: str, name: str, scopes=("", "out_", "in_")) -> DataFrame:
    e = a.share_enriched(pairs, key)
    exprs = {"": F.sum("cnt"), "out_": F.sum(F.when(F.col("n_out") > 0, F.col("cnt"))),
             "in_": F.sum(F.when(F.col("n_in") > 0, F.col("cnt")))}
    return e.groupBy("uid").agg(*[exprs[s].cast("bigint").alias(P + s + name) for s in scopes])


def popularity_raw_counts(sms: DataFrame, roster: DataFrame) -> DataFrame:
    a = SmsAggregates(sms_events(sms))
    blocks = [_raw_count(a, a.opp_pairs, "opp", "opp_num_hot_value"),
              _raw_count(a, a.head_pairs, "head", "opp_head_hot_value", ("", "in_")),
              _raw_count(a, a.len_pairs, "len", "opp_len_hot_value", ("",))]
    out = attach_features(roster.select("uid"), blocks)
    return out.select("uid", *[P + c for c in (
        "opp_num_hot_value", "out_opp_num_hot_value", "in_opp_num_hot_value",
        "opp_head_hot_value", "in_opp_head_hot_value", "opp_len_hot_value")])


OLDER_BASE = ["out_num", "in_num", "out_in_num_ratio", "num", "in_num_ratio",
              "opp_num_hot_value", "out_opp_num_hot_value", "in_opp_num_hot_value",
              "different_people_num", "out_different_people_num", "in_different_people_num",
              "out_in_different_people_num_ratio", "opp_head_hot_value", "in_opp_head_hot_value",
              "opp_head_cate_num", "opp_head_0_num", "opp_len_hot_value",
              "opp_len_11", "opp_len_13", "opp_len_9", "opp_len_other"]
OLDER_EXTENDED = ["out_opp_head_hot_value", "opp_len_cate_num", "day_num", "out_day_num", "in_day_num",
                  "hour_num", "num_per_day"]


def older_sms_features(sms: DataFrame, roster: DataFrame, extended: bool = False) -> DataFrame:
    """The older recipe's 21 SMS features (28 with ``extended``): raw-count popularity, ``a/(b+0.1)`` ratios."""
    a = SmsAggregates(sms_events(sms))
    pop = [_raw_count(a, a.opp_pairs, "opp", "opp_num_hot_value"),
           _raw_count(a, a.head_pairs, "head", "opp_head_hot_value"),
           _raw_count(a, a.len_pairs, "len", "opp_len_hot_value", ("",))]
    dp = a.opp_pairs.groupBy("uid").agg(F.count(F.lit(1)).alias("dp"), F.count("n_out").alias("dp_out"),
                                        F.count("n_in").alias("dp_in"))
    lens = a.len_pairs.groupBy("uid").agg(F.count(F.lit(1)).alias("lens"))
    out_days = (a.cube.where(F.col("n_out") > 0).groupBy("uid")
                  .agg(F.count_distinct("day").alias("out_day_num")))
    counts = counts_and_ratios(a)
    j = attach_features(roster.select("uid"), [counts, dp, lens, out_days] + pop)
    num = F.coalesce(F.col(P + "num"), F.lit(0))

    def distinct(rows, count):  # 0 for messages without a counterparty, NULL without messages
        return F.when(F.col(P + rows) > 0, F.coalesce(F.col(count), F.lit(0))).cast("bigint")

    cols = {
        "out_num": F.col(P + "out_num"), "in_num": F.col(P + "in_num"), "num": num.cast("bigint"),
        "out_in_num_ratio": ratio_a(P + "out_num", P + "in_num"),
        "in_num_ratio": ratio_a(P + "in_num", num),
        "different_people_num": distinct("num", "dp"),
        "out_different_people_num": distinct("out_num", "dp_out"),
        "in_different_people_num": distinct("in_num", "dp_in"),
        "out_in_different_people_num_ratio": ratio_a("dp_out", "dp_in"),
        "opp_head_cate_num": F.col(P + "opp_head_cate_num"),
        "opp_head_0_num": F.col(P + "opp_head_0_num"),
        "opp_len_11": F.col(P + "opp_len_11"), "opp_len_13": F.col(P + "opp_len_13"),
        "opp_len_9": F.col(P + "opp_len_9"), "opp_len_other": F.col(P + "opp_len_other"),
        "opp_len_cate_num": F.when(F.col(P + "num") > 0, F.coalesce(F.col("lens"), F.lit(0))).cast("bigint"),
        "day_num": F.col(P + "day_num"),
        "out_day_num": F.col("out_day_num").cast("bigint"),
        "in_day_num": F.col(P + "in_day_num"),
        "hour_num": F.col(P + "hour_num"),
        "num_per_day": ratio_a(num, P + "day_num"),
    }
    for c in ("opp_num_hot_value", "out_opp_num_hot_value", "in_opp_num_hot_value",
              "opp_head_hot_value", "in_opp_head_hot_value", "out_opp_head_hot_value", "opp_len_hot_value"):
        cols[c] = F.col(P + c)
    names = OLDER_BASE + (OLDER_EXTENDED if extended else [])
    return j.select("uid", *[cols[n].alias(P + n) for n in names])
