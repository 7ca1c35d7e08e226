"""Call-log features: counts, contacts, popularity, durations and gaps.

Every block returns one row per user with calls; ``call_features`` joins
them onto the roster so silent users keep a row of NULLs.  Intermediate
aggregates (per user, per user-day, per user-counterparty) are built
once in ``CallAggregates`` and shared by the blocks; within one plan
Spark reuses their shuffles.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialtone.functions.ratios import ratio_b
from dialtone.operators.distribution import histogram, histogram_stats
from dialtone.operators.events import call_events
from dialtone.operators.gaps import inter_event_gaps
from dialtone.operators.popularity import lookup_join
from dialtone.session import materialize
from dialtone.operators.roster import attach_features

P = "user_call_"
OUT, IN = 0, 1


def _when(cond, value=1):
    return F.when(cond, value)


class CallAggregates:
    """Shared aggregates over decoded call events (columns of ``call_events``); ``store`` keeps those with a row per user or more."""

    def __init__(self, events: DataFrame, store=materialize):
        self.ev, self.store = events, store

    @cached_property
    def per_user(self) -> DataFrame:
        io, ln, d = F.col("io"), F.col("len"), F.col("duration")
        has_opp = F.col("opp").isNotNull()
        return self.store(self.ev.groupBy("uid").agg(
            F.count(F.lit(1)).alias("num"),
            F.sum(_when(io == OUT)).alias("out_num"),
            F.sum(_when(io == IN)).alias("in_num"),
            F.sum(_when(F.col("ctype") == 1)).alias("type_1"),
            F.sum(_when(F.col("ctype") == 2)).alias("type_2"),
            F.sum(_when(F.col("ctype").isin(3, 4, 5))).alias("type_3"),
            F.sum(F.when(F.length("head") < 2, 1).otherwise(0)).alias("in_opp_head_cate_1"),
            F.sum(_when(ln == 11)).alias("opp_len_11"),
            F.sum(_when(ln == 12)).alias("opp_len_12"),
            F.sum(_when(ln == 5)).alias("opp_len_5"),
            F.sum(_when(ln == 8)).alias("opp_len_8"),
            F.sum(_when(ln.isNull() | ~ln.isin(11, 12, 5, 8))).alias("opp_len_other"),
            F.sum(_when((io == OUT) & (ln == 12))).alias("out_opp_len_12"),
            F.sum(_when((io == IN) & (ln == 12))).alias("in_opp_len_12"),
            F.sum(d).alias("total_time"),
            F.sum(_when(io == OUT, d)).alias("out_total_time"),
            F.sum(_when(io == IN, d)).alias("in_total_time"),
            F.max(d).alias("max_time"),
            F.count("opp").alias("opp_rows"),
            F.count(F.when(has_opp & (io == OUT), 1)).alias("opp_rows_out"),
            F.count(F.when(has_opp & (io == IN), 1)).alias("opp_rows_in"),
            F.count("head").alias("head_rows"),
        ))

    @cached_property
    def per_day(self) -> DataFrame:
        per = self.ev.groupBy("uid", "day").agg(
            F.count(F.lit(1)).alias("n"), F.sum(_when(F.col("io") == OUT)).alias("n_out"))
        return per.groupBy("uid").agg(
            F.count(F.lit(1)).alias("day_num"),
            F.max("n").alias("max_num_one_day"),
            F.max("n_out").alias("out_max_num_one_day"),
        )

    @cached_property
    def pairs(self) -> DataFrame:
        """``(uid, opp)`` with calls in each direction; null numbers dropped."""
        io = F.col("io")
        return self.store(self.ev.where(F.col("opp").isNotNull())
                           .groupBy("uid", "opp").agg(
                               F.count(F.lit(1)).alias("n"),
                               F.sum(_when(io == OUT)).alias("n_out"),
                               F.sum(_when(io == IN)).alias("n_in")))

    @cached_property
    def head_pairs(self) -> DataFrame:
        io = F.col("io")
        return self.store(self.ev.where(F.col("head").isNotNull())
                           .groupBy("uid", "head").agg(
                               F.count(F.lit(1)).alias("n"),
                               F.sum(_when(io == OUT)).alias("n_out"),
                               F.sum(_when(io == IN)).alias("n_in")))

    @cached_property
    def opp_dictionary(self) -> DataFrame:
        """Per counterparty: calls by direction, active days by direction, callers."""
        io = F.col("io")
        by_day = (self.ev.where(F.col("opp").isNotNull())
                  .groupBy("opp", "day").agg(
                      F.count(F.lit(1)).alias("n"),
                      F.sum(_when(io == OUT)).alias("n_out"),
                      F.sum(_when(io == IN)).alias("n_in")))
        per_key = by_day.groupBy("opp").agg(
            F.sum("n").alias("cnt"),
            F.coalesce(F.sum("n_out"), F.lit(0)).alias("cnt_out"),
            F.coalesce(F.sum("n_in"), F.lit(0)).alias("cnt_in"),
            F.count(F.lit(1)).alias("days_all"),
            F.count("n_out").alias("days_out"),
            F.count("n_in").alias("days_in"),
        )
        users = self.pairs.groupBy("opp").agg(F.count(F.lit(1)).alias("users"))
        return materialize(per_key.join(users, "opp"))

    @cached_property
    def head_dictionary(self) -> DataFrame:
        d = self.head_pairs.groupBy("head").agg(F.sum("n").alias("cnt"), F.count(F.lit(1)).alias("users"))
        return materialize(d)

    def totals(self, *cols: str) -> list:
        """Scalar subqueries summing per-user columns over all users (share denominators)."""
        return [self.per_user.select(F.sum(c).cast("double")).scalar() for c in cols]


def activity_counts(agg: CallAggregates) -> DataFrame:
    u, d = agg.per_user, agg.per_day
    j = u.join(d, "uid")
    cols = ["num", "out_num", "in_num", "day_num", "max_num_one_day", "out_max_num_one_day",
            "type_1", "type_2", "type_3", "in_opp_head_cate_1", "opp_len_11", "opp_len_12",
            "opp_len_5", "opp_len_8", "opp_len_other", "out_opp_len_12", "in_opp_len_12"]
    return j.select(
        "uid",
        *[F.col(c).cast("bigint").alias(P + c) for c in cols],
        ratio_b("out_num", "num").alias(P + "out_num_ratio"),
        ratio_b("opp_len_12", "num").alias(P + "opp_len_12_ratio"),
        ratio_b("out_opp_len_12", "out_num").alias(P + "out_opp_len_12_ratio"),
    )


def contact_diversity(agg: CallAggregates) -> DataFrame:
    pairs = agg.pairs.groupBy("uid").agg(
        F.max("n").alias("max_n"), F.max("n_out").alias("max_out"), F.max("n_in").alias("max_in"),
        F.count(F.lit(1)).alias("opp_all"), F.count("n_out").alias("opp_out"), F.count("n_in").alias("opp_in"))
    heads = agg.head_pairs.groupBy("uid").agg(
        F.count(F.lit(1)).alias("head_all"), F.count("n_out").alias("head_out"), F.count("n_in").alias("head_in"))
    u = agg.per_user.select("uid", "num", "out_num", "in_num")
    j = u.join(pairs, "uid", "left").join(heads, "uid", "left")

    def guarded(present, value):
        return F.when(F.col(present).isNotNull(), F.coalesce(F.col(value), F.lit(0))).cast("bigint")

    return j.select(
        "uid",
        F.col("max_n").cast("bigint").alias(P + "max_num_one_opp_num"),
        F.col("max_out").cast("bigint").alias(P + "out_max_num_one_opp_num"),
        F.col("max_in").cast("bigint").alias(P + "in_max_num_one_opp_num"),
        guarded("num", "opp_all").alias(P + "different_opp_num"),
        guarded("out_num", "opp_out").alias(P + "out_different_opp_num"),
        guarded("in_num", "opp_in").alias(P + "in_different_opp_num"),
        guarded("num", "head_all").alias(P + "opp_num_cate_num"),
        guarded("out_num", "head_out").alias(P + "out_opp_num_cate_num"),
        guarded("in_num", "head_in").alias(P + "in_opp_num_cate_num"),
        ratio_b("max_n", "num").alias(P + "max_num_one_opp_num_ratio"),
        ratio_b(guarded("out_num", "opp_out"), guarded("num", "opp_all")).alias(P + "out_different_opp_num_ratio"),
    )


def popularity_features(agg: CallAggregates) -> DataFrame:
    """Global counterparty and prefix popularity summed over each user's calls."""
    dic = agg.opp_dictionary
    t_all, t_out, t_in, t_head = agg.totals("opp_rows", "opp_rows_out", "opp_rows_in", "head_rows")
    enriched = lookup_join(agg.pairs, dic, "opp", "users", total=t_all)
    opp = enriched.groupBy("uid").agg(
        F.sum(F.try_divide(F.col("n") * F.col("cnt"), t_all)).alias("hot_all"),
        F.sum(F.try_divide(F.col("n") * F.col("cnt_out"), t_out)).alias("hot_out"),
        F.sum(F.try_divide(F.col("n") * F.col("cnt_in"), t_in)).alias("hot_in"),
        F.max("days_all").alias("days_all"),
        F.max(F.when(F.col("days_out") > 0, F.col("days_out"))).alias("days_out"),
        F.max(F.when(F.col("days_in") > 0, F.col("days_in"))).alias("days_in"),
    )
    hdic = agg.head_dictionary
    henr = lookup_join(agg.head_pairs, hdic, "head", "users", total=t_head)
    head = henr.groupBy("uid").agg(
        F.sum(F.try_divide(F.col("n") * F.col("cnt"), t_head)).alias("h_all"),
        F.sum(F.try_divide(F.col("n_out") * F.col("cnt"), t_head)).alias("h_out"),
        F.sum(F.try_divide(F.col("n_in") * F.col("cnt"), t_head)).alias("h_in"),
    )
    u = agg.per_user.select("uid", "num", "out_num", "in_num")
    j = u.join(opp, "uid", "left").join(head, "uid", "left")

    def present(flag, value):
        return F.when(F.col(flag).isNotNull(), F.coalesce(F.col(value), F.lit(0.0))).cast("double")

    return j.select(
        "uid",
        present("num", "hot_all").alias(P + "opp_num_hot_value"),
        present("num", "hot_out").alias(P + "out_opp_num_hot_value"),
        present("num", "hot_in").alias(P + "in_opp_num_hot_value"),
        present("num", "h_all").alias(P + "opp_head_hot_value"),
        present("out_num", "h_out").alias(P + "out_opp_head_hot_value"),
        present("in_num", "h_in").alias(P + "in_opp_head_hot_value"),
        F.col("days_all").cast("bigint").alias(P + "max_day_num_one_opp_num"),
        F.col("days_out").cast("bigint").alias(P + "out_max_day_num_one_opp_num"),
        F.col("days_in").cast("bigint").alias(P + "in_max_day_num_one_opp_num"),
    )


def duration_features(agg: CallAggregates) -> DataFrame:
    med = histogram_stats(histogram(agg.ev, ["uid"], "duration"), ["uid"], "duration").select("uid", "median")
    u = agg.per_user.join(med, "uid", "left")
    return u.select(
        "uid",
        F.col("total_time").cast("bigint").alias(P + "total_time"),
        F.col("out_total_time").cast("bigint").alias(P + "out_total_time"),
        F.col("in_total_time").cast("bigint").alias(P + "in_total_time"),
        F.col("max_time").cast("bigint").alias(P + "max_time"),
        ratio_b("total_time", "num").alias(P + "mean_time"),
        ratio_b("out_total_time", "out_num").alias(P + "out_mean_time"),
        ratio_b("in_total_time", "in_num").alias(P + "in_mean_time"),
        F.col("median").cast("double").alias(P + "median_time"),
    )


def gap_stats(agg: CallAggregates) -> DataFrame:
    return inter_event_gaps(agg.ev, P)


def _with_roster(roster: DataFrame, block: DataFrame) -> DataFrame:
    """Roster join for a single block; ratio columns of silent users take their smoothed value."""
    out = attach_features(roster.select("uid"), [block])
    return out


def fill_silent_ratios(df: DataFrame, ratio_cols: list[str], value: float) -> DataFrame:
    """Ratios are never NULL: users without rows get the ratio of two zeros."""
    return df.select(*[F.coalesce(F.col(c), F.lit(value)).alias(c) if c in ratio_cols else F.col(c)
                       for c in df.columns])


ACTIVITY_RATIOS = [P + "out_num_ratio", P + "opp_len_12_ratio", P + "out_opp_len_12_ratio"]
DIVERSITY_RATIOS = [P + "max_num_one_opp_num_ratio", P + "out_different_opp_num_ratio"]
DURATION_RATIOS = [P + "mean_time", P + "out_mean_time", P + "in_mean_time"]
RATIO_B_SILENT = 1.0


def roster_block(roster: DataFrame, block: DataFrame, ratio_cols: list[str]) -> DataFrame:
    return fill_silent_ratios(_with_roster(roster, block), ratio_cols, RATIO_B_SILENT)


def call_features(calls: DataFrame, roster: DataFrame, store=materialize) -> DataFrame:
    """The 54 call features per roster user (NULLs kept, ratios smoothed)."""
    agg = CallAggregates(call_events(calls), store)
    blocks = [activity_counts(agg), contact_diversity(agg), popularity_features(agg),
              duration_features(agg), gap_stats(agg)]
    wide = attach_features(roster.select("uid"), blocks)
    return fill_silent_ratios(wide, ACTIVITY_RATIOS + DIVERSITY_RATIOS + DURATION_RATIOS, RATIO_B_SILENT)

