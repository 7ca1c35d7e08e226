"""Call time profiles: activity per day, hour, week and weekday, and day gaps.

Profiles that count or sum raw call rows share one aggregation pass;
distinct-count profiles first reduce to one row per (user, day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialtone.operators.events import call_events
from dialtone.operators.gaps import active_day_gaps
from dialtone.operators.popularity import lookup_join
from dialtone.operators.profiles import DAYS, HOURS, WEEKDAYS, WEEKS, ProfileSpec, multi_profile
from dialtone.operators.roster import attach_features
from dialtone.session import materialize

P = "user_call_2_"
GAP_PREFIX = "user_call_"

DAILY_COUNT = ProfileSpec("day", None, DAYS, P + "num_at_day")
HOURLY_COUNT = ProfileSpec("hour", None, HOURS, P + "num_at_hour")
WEEKLY_COUNT = ProfileSpec("week", None, WEEKS, P + "num_at_week", ("median", "max", "std", "var"))
WEEKDAY_COUNT = ProfileSpec("weekday", None, WEEKDAYS, P + "num_at_weekday")
DAILY_MINUTES = ProfileSpec("day", "CAST(duration AS DOUBLE) / 60", DAYS, P + "time_at_day")
DAILY_LONG_NUMBER = ProfileSpec("day", "CASE WHEN len = 12 THEN 1 ELSE 0 END", DAYS, P + "opp_len_12_at_day")
DAILY_CONTACTS = ProfileSpec("day", "v", DAYS, P + "different_people_num_at_day")
DAILY_ACTIVE_HOURS = ProfileSpec("day", "v", DAYS, P + "hour_num_at_day")
DAILY_POPULARITY = ProfileSpec("day", "v", DAYS, P + "opp_num_hot_value_at_day")


OUT_DAILY = ProfileSpec("day", None, DAYS, "user_call_0_num_at_day")
IN_DAILY = ProfileSpec("day", None, DAYS, "user_call_1_num_at_day")


def direction_daily_profiles(calls: DataFrame, roster: DataFrame) -> DataFrame:
    """Calls per day by direction (0 outgoing, 1 incoming), one row per roster user.

    A direction's columns are NULL for a user without calls in it.
    """
    ev = call_events(calls)
    out = multi_profile(ev.where(F.col("io") == 0), [OUT_DAILY])
    inc = multi_profile(ev.where(F.col("io") == 1), [IN_DAILY])
    return attach_features(roster.select("uid"), [out, inc])


def daily_distinct_profile(ev: DataFrame, col: str, spec: ProfileSpec) -> DataFrame:
    """Distinct values of ``col`` per (user, day), profiled over days."""
    per_day = ev.groupBy("uid", "day").agg(F.count_distinct(col).alias("v"))
    return multi_profile(per_day, [spec])


def daily_popularity_profile(ev: DataFrame) -> DataFrame:
    """Per day, the sum over the user's calls of the counterparty's global call count."""
    per = materialize(ev.groupBy("uid", "day", "opp").agg(F.count(F.lit(1)).alias("n")))
    dic = materialize(per.where(F.col("opp").isNotNull()).groupBy("opp")
                      .agg(F.sum("n").alias("cnt"), F.count(F.lit(1)).alias("rows")))
    t_rows = dic.select(F.sum("cnt").cast("double")).scalar()
    # Calls without a counterparty add nothing; in the join they would all meet in one partition.
    enriched = lookup_join(per.where(F.col("opp").isNotNull()), dic, "opp", "rows", total=t_rows)
    unknown = per.where(F.col("opp").isNull()).select("uid", "day", F.lit(0).cast("long").alias("v"))
    per_day = (enriched.select("uid", "day", (F.col("n") * F.col("cnt")).alias("v")).unionByName(unknown)
                       .groupBy("uid", "day").agg(F.coalesce(F.sum("v"), F.lit(0)).alias("v")))
    return multi_profile(per_day, [DAILY_POPULARITY])


def day_gaps(ev: DataFrame, horizon: int = 45) -> DataFrame:
    return active_day_gaps(ev, GAP_PREFIX, horizon)


def call_profile_features(calls: DataFrame, roster: DataFrame, horizon: int = 45) -> DataFrame:
    """The 150 call profile and day-gap features, one row per roster user."""
    ev = call_events(calls)
    counts = multi_profile(ev, [DAILY_COUNT, WEEKLY_COUNT, HOURLY_COUNT, WEEKDAY_COUNT])
    contacts = daily_distinct_profile(ev, "opp", DAILY_CONTACTS)
    gaps = day_gaps(ev, horizon)
    wide = attach_features(roster.select("uid"), [counts, gaps, contacts])
    return wide.select("uid", *profile_feature_names())


def profile_feature_names() -> list[str]:
    return (DAILY_COUNT.columns() + WEEKLY_COUNT.columns()
            + [GAP_PREFIX + "max_time_delta", GAP_PREFIX + "mean_time_delta"]
            + HOURLY_COUNT.columns() + DAILY_CONTACTS.columns() + WEEKDAY_COUNT.columns())


def single_profile(calls: DataFrame, roster: DataFrame, which: str) -> DataFrame:
    """One named call profile per roster user."""
    ev = call_events(calls)
    if which == "daily_count":
        block = multi_profile(ev, [DAILY_COUNT])
    elif which == "hourly":
        block = multi_profile(ev, [HOURLY_COUNT])
    elif which == "weekly":
        block = multi_profile(ev, [WEEKLY_COUNT])
    elif which == "weekday":
        block = multi_profile(ev, [WEEKDAY_COUNT])
    elif which == "daily_minutes":
        block = multi_profile(ev, [DAILY_MINUTES])
    elif which == "daily_long_number":
        block = multi_profile(ev, [DAILY_LONG_NUMBER])
    elif which == "daily_contacts":
        block = daily_distinct_profile(ev, "opp", DAILY_CONTACTS)
    elif which == "daily_active_hours":
        block = daily_distinct_profile(ev, "hour", DAILY_ACTIVE_HOURS)
    elif which == "daily_popularity":
        block = daily_popularity_profile(ev)
    elif which == "active_day_gaps":
        block = day_gaps(ev)
    else:
        raise ValueError(f"unknown call profile {which!r}")
    return attach_features(roster.select("uid"), [block])
