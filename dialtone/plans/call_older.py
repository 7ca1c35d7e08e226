"""The older call recipe: minute durations, raw-count popularity, ``a/(b+0.1)`` ratios.

Raw-count popularity sums, over a user's distinct counterparties (or
prefixes) in a scope, how many calls the whole log has with each of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialtone.functions.ratios import null_safe_total, ratio_a
from dialtone.operators.events import MINUTES, call_events, decode_call_times
from dialtone.operators.popularity import lookup_join
from dialtone.operators.profiles import WEEKDAYS, ProfileSpec, multi_profile
from dialtone.operators.roster import attach_features
from dialtone.session import materialize

P = "user_call_"
OUT, IN = 0, 1


def _key_pairs(ev: DataFrame, key: str) -> DataFrame:
    io = F.col("io")
    return (ev.where(F.col(key).isNotNull()).groupBy("uid", key)
              .agg(F.count(F.lit(1)).alias("n"),
                   F.sum(F.when(io == OUT, 1)).alias("n_out"),
                   F.sum(F.when(io == IN, 1)).alias("n_in")))


def raw_count_popularity(pairs: DataFrame, key: str, name: str) -> DataFrame:
    """``<name>``, ``out_<name>``, ``in_<name>``: sums of global key counts over distinct keys per scope."""
    dic = materialize(pairs.groupBy(key).agg(F.sum("n").alias("cnt"), F.count(F.lit(1)).alias("users")))
    t_rows = pairs.select(F.sum("n").cast("double")).scalar()
    e = lookup_join(pairs, dic, key, "users", total=t_rows)
    return e.groupBy("uid").agg(
        F.sum("cnt").cast("bigint").alias(P + name),
        F.sum(F.when(F.col("n_out") > 0, F.col("cnt"))).cast("bigint").alias(P + "out_" + name),
        F.sum(F.when(F.col("n_in") > 0, F.col("cnt"))).cast("bigint").alias(P + "in_" + name),
    )


def popularity_raw_counts(calls: DataFrame, roster: DataFrame) -> DataFrame:
    ev = call_events(calls)
    blocks = [raw_count_popularity(materialize(_key_pairs(ev, "opp")), "opp", "opp_num_hot_value"),
              raw_count_popularity(materialize(_key_pairs(ev, "head")), "head", "opp_head_hot_value")]
    return attach_features(roster.select("uid"), blocks)


def _older_user_block(ev: DataFrame) -> DataFrame:
    """Counts, days and minutes per user, from one row per (user, day)."""
    io, ln, t, d = F.col("io"), F.col("len"), F.col("ctype"), F.col("duration")
    per_day = ev.groupBy("uid", "day").agg(
        F.count(F.lit(1)).alias("num"),
        F.sum(F.when(io == OUT, 1)).alias("out_num"),
        F.sum(F.when(io == IN, 1)).alias("in_num"),
        F.sum(F.when(io == OUT, d)).alias("out_total_time"),
        F.sum(F.when(io == IN, d)).alias("in_total_time"),
        F.sum(F.when(t == 1, 1)).alias("type_1"),
        F.sum(F.when(t.isin(2, 4, 5), 1)).alias("type_other"),
        F.sum(F.when(t == 3, 1)).alias("type_3"),
        F.sum(F.when(ln == 11, 1)).alias("opp_len_11"),
        F.sum(F.when(ln == 12, 1)).alias("opp_len_12"),
        F.sum(F.when(ln == 5, 1)).alias("opp_len_5"),
        F.sum(F.when(ln.isNull() | ~ln.isin(11, 12, 5), 1)).alias("opp_len_other"),
        F.sum(F.when((io == OUT) & (t == 1), 1)).alias("out_call_type_1"),
        F.sum(F.when((io == OUT) & (t.isNull() | (t != 1)), 1)).alias("out_call_type_other"),
        F.sum(F.when((io == OUT) & (ln == 11), 1)).alias("out_opp_len_11"),
        F.sum(F.when((io == OUT) & (ln == 12), 1)).alias("out_opp_len_12"),
        F.sum(F.when((io == OUT) & (ln.isNull() | ~ln.isin(11, 12)), 1)).alias("out_opp_len_other"),
        F.sum(F.when((io == IN) & (ln == 11), 1)).alias("in_opp_len_11"),
        F.sum(F.when((io == IN) & (ln == 12), 1)).alias("in_opp_len_12"),
        F.sum(F.when((io == IN) & (ln.isNull() | ~ln.isin(11, 12)), 1)).alias("in_opp_len_other"),
    )
    totals = [F.sum(c).alias(c) for c in per_day.columns if c not in ("uid", "day")]
    return per_day.groupBy("uid").agg(
        *totals, F.count("day").alias("day_num"),
        F.count("out_num").alias("out_day_num_raw"), F.count("in_num").alias("in_day_num_raw"))


def _distinct_block(pairs: DataFrame, prefix: str) -> DataFrame:
    return pairs.groupBy("uid").agg(
        F.count(F.lit(1)).alias(prefix + "all"),
        F.count("n_out").alias(prefix + "out"),
        F.count("n_in").alias(prefix + "in"),
        F.max("n_out").alias(prefix + "max_out"),
    )


OLDER_BASE = [
    "opp_num_hot_value", "out_opp_num_hot_value", "in_opp_num_hot_value", "in_opp_num_hot_value_ratio",
    "different_people_num", "out_different_people_num", "in_different_people_num", "in_different_people_num_ratio",
    "num", "out_num",
    "opp_head_hot_value", "out_opp_head_hot_value", "in_opp_head_hot_value",
    "opp_head_cate_num", "out_opp_head_cate_num",
    "day_num", "out_day_num", "in_day_num",
    "out_total_time", "in_total_time", "total_time",
    "type_1", "type_other",
    "opp_len_11", "opp_len_12", "opp_len_5", "opp_len_other",
    "mean_time",
]

OLDER_EXTENDED = [
    "in_num", "total_num", "type_3", "other_max_num", "out_call_type_1", "out_call_type_other",
    "out_num_ratio", "type_1_ratio", "out_in_ratio", "out_in_day_num_ratio", "out_in_total_time_ratio",
    "out_in_different_people_num_ratio",
    "out_opp_len_11", "out_opp_len_12", "out_opp_len_other", "in_opp_len_11", "in_opp_len_12", "in_opp_len_other",
]


def older_call_features(calls: DataFrame, roster: DataFrame, extended: bool = False) -> DataFrame:
    """The older recipe's 28 call features (46 with ``extended``), durations in minutes."""
    ev = call_events(calls, unit=MINUTES)
    u = _older_user_block(ev)
    opp_pairs, head_pairs = materialize(_key_pairs(ev, "opp")), materialize(_key_pairs(ev, "head"))
    opp = _distinct_block(opp_pairs, "o_")
    head = _distinct_block(head_pairs, "h_")
    pop_opp = raw_count_popularity(opp_pairs, "opp", "opp_num_hot_value")
    pop_head = raw_count_popularity(head_pairs, "head", "opp_head_hot_value")
    j = attach_features(roster.select("uid"), [u, opp, head, pop_opp, pop_head])

    def present(flag, value):
        return F.when(F.col(flag).isNotNull(), F.coalesce(F.col(value), F.lit(0))).cast("bigint")

    cols = {
        "opp_num_hot_value": F.col(P + "opp_num_hot_value"),
        "out_opp_num_hot_value": F.col(P + "out_opp_num_hot_value"),
        "in_opp_num_hot_value": F.col(P + "in_opp_num_hot_value"),
        "different_people_num": present("num", "o_all"),
        "out_different_people_num": present("out_num", "o_out"),
        "in_different_people_num": present("in_num", "o_in"),
        "in_opp_num_hot_value_ratio": ratio_a(P + "in_opp_num_hot_value", P + "opp_num_hot_value"),
        "in_different_people_num_ratio": ratio_a("o_in", "o_all"),
        "num": F.col("num").cast("bigint"),
        "out_num": F.col("out_num").cast("bigint"),
        "opp_head_hot_value": F.col(P + "opp_head_hot_value"),
        "out_opp_head_hot_value": F.col(P + "out_opp_head_hot_value"),
        "in_opp_head_hot_value": F.col(P + "in_opp_head_hot_value"),
        "opp_head_cate_num": present("num", "h_all"),
        "out_opp_head_cate_num": present("out_num", "h_out"),
        "day_num": F.col("day_num").cast("bigint"),
        "out_day_num": F.when(F.col("out_num").isNotNull(), F.col("out_day_num_raw")).cast("bigint"),
        "in_day_num": F.when(F.col("in_num").isNotNull(), F.col("in_day_num_raw")).cast("bigint"),
        "out_total_time": F.col("out_total_time").cast("double"),
        "in_total_time": F.col("in_total_time").cast("double"),
        "total_time": null_safe_total("out_total_time", "in_total_time").cast("double"),
        "type_1": F.col("type_1").cast("bigint"),
        "type_other": F.col("type_other").cast("bigint"),
        "opp_len_11": F.col("opp_len_11").cast("bigint"),
        "opp_len_12": F.col("opp_len_12").cast("bigint"),
        "opp_len_5": F.col("opp_len_5").cast("bigint"),
        "opp_len_other": F.col("opp_len_other").cast("bigint"),
        "mean_time": ratio_a(null_safe_total("out_total_time", "in_total_time"), "num"),
    }
    names = list(OLDER_BASE)
    if extended:
        total_num = null_safe_total("out_num", "in_num")
        cols.update({
            "in_num": F.col("in_num").cast("bigint"),
            "total_num": total_num.cast("bigint"),
            "type_3": F.col("type_3").cast("bigint"),
            "other_max_num": F.col("o_max_out").cast("bigint"),
            "out_call_type_1": F.col("out_call_type_1").cast("bigint"),
            "out_call_type_other": F.col("out_call_type_other").cast("bigint"),
            "out_num_ratio": ratio_a("out_num", "num"),
            "type_1_ratio": ratio_a("type_1", total_num),
            "out_in_ratio": ratio_a("out_num", "in_num"),
            "out_in_day_num_ratio": ratio_a(F.col("out_day_num_raw"), F.col("in_day_num_raw")),
            "out_in_total_time_ratio": ratio_a("out_total_time", "in_total_time"),
            "out_in_different_people_num_ratio": ratio_a("o_out", "o_in"),
        })
        for c in ("out_opp_len_11", "out_opp_len_12", "out_opp_len_other",
                  "in_opp_len_11", "in_opp_len_12", "in_opp_len_other"):
            cols[c] = F.col(c).cast("bigint")
        names += OLDER_EXTENDED
    return j.select("uid", *[cols[n].alias(P + n) for n in names])


def direction_ratios(calls: DataFrame, roster: DataFrame) -> DataFrame:
    """Older recipe's outgoing-versus-incoming ratios; never NULL (0 for silent users)."""
    ev = call_events(calls, unit=MINUTES)
    u = _older_user_block(ev)
    opp = _distinct_block(_key_pairs(ev, "opp"), "o_")
    j = attach_features(roster.select("uid"), [u, opp])
    return j.select(
        "uid",
        ratio_a("out_num", "num").alias(P + "out_num_ratio"),
        ratio_a("out_num", "in_num").alias(P + "out_in_ratio"),
        ratio_a("out_day_num_raw", "in_day_num_raw").alias(P + "out_in_day_num_ratio"),
        ratio_a("out_total_time", "in_total_time").alias(P + "out_in_total_time_ratio"),
        ratio_a("o_out", "o_in").alias(P + "out_in_different_people_num_ratio"),
        ratio_a("o_in", "o_all").alias(P + "in_different_people_num_ratio"),
        ratio_a(null_safe_total("out_total_time", "in_total_time"), "num").alias(P + "mean_time"),
    )


WEEKDAY_CALLS = ProfileSpec("weekday", None, WEEKDAYS, P + "nums_at_weekday", ("max", "min", "mean", "std"))


def weekday_profile(calls: DataFrame, roster: DataFrame) -> DataFrame:
    """Calls per weekday 1..7 with max, min, mean and std; calls of day 0 belong to no weekday."""
    ev = decode_call_times(calls, day0_weekday=None)
    return attach_features(roster.select("uid"), [multi_profile(ev, [WEEKDAY_CALLS])])
