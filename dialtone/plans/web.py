"""Web and app usage features, daily usage profiles and name popularity.

Type scopes: ``web`` is ``wa_type`` 0, ``app`` is 1, ``wa`` (or no
marker) is every row.  Names compare as stored: case, trailing spaces
and Unicode form all make names distinct.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialtone.functions.ratios import ratio_b
from dialtone.operators.popularity import lookup_join
from dialtone.operators.profiles import DAYS, ProfileSpec, profile_arrays, spread
from dialtone.operators.roster import attach_features
from dialtone.session import materialize

P = "user_visit_"
WEB, APP = 0, 1
SCOPES = {"web": WEB, "app": APP}


def _measure(c: str):
    return F.coalesce(F.col(c), F.lit(0))


class WebAggregates:
    """The two reductions of the log that all web features read, each computed once on first use.

    ``by_day`` has a row per (user, type, date) and ``by_name`` one per
    (user, type, name), with rows ``n`` and the totals of visits ``c``,
    duration ``d``, download ``f`` and upload ``u``.  Missing types, dates
    and names are groups of their own.  ``store`` takes the place of ``materialize``.
    """

    def __init__(self, web: DataFrame, store=None):
        self.web, self.store = web, store or materialize

    def _reduce(self, key: str) -> DataFrame:
        return self.store(self.web.groupBy("uid", "wa_type", key).agg(
            F.count(F.lit(1)).alias("n"), F.sum(_measure("visit_cnt")).alias("c"),
            F.sum(_measure("visit_dura")).alias("d"), F.sum(_measure("down_flow")).alias("f"),
            F.sum(_measure("up_flow")).alias("u")))

    @cached_property
    def by_day(self) -> DataFrame:
        return self._reduce("date")

    @cached_property
    def by_name(self) -> DataFrame:
        return self._reduce("wa_name")


def usage_features(a: WebAggregates) -> DataFrame:
    """The 28 scalar usage features per user with web rows."""
    t = F.col("wa_type")
    per_date = a.by_day.groupBy("uid", "date").agg(
        F.sum("n").alias("rows"),
        *[F.sum(F.when(t == v, F.col(m))).alias(f"{s}_{m}") for s, v in SCOPES.items() for m in "ncdfu"])
    dated = F.col("date").isNotNull()
    days = per_date.groupBy("uid").agg(
        F.coalesce(F.sum(F.when(dated, F.col("rows"))), F.lit(0)).alias("num"),
        F.count("date").alias("day_num"),
        *[e for s in SCOPES for e in (
            F.sum(f"{s}_n").alias(f"{s}_rows"),
            F.coalesce(F.sum(F.when(dated, F.col(f"{s}_n"))), F.lit(0)).alias(f"{s}_num"),
            F.count(F.when(dated, F.col(f"{s}_n"))).alias(f"{s}_day_num"),
            F.sum(f"{s}_c").alias(f"{s}_total_cnt"), F.sum(f"{s}_d").alias(f"{s}_total_time"),
            F.sum(f"{s}_f").alias(f"{s}_down_flow"), F.sum(f"{s}_u").alias(f"{s}_up_flow"))])
    named = a.by_name.where(F.col("wa_name").isNotNull()).groupBy("uid", "wa_name").agg(
        F.sum("n").alias("rows"),
        *[F.sum(F.when(t == v, F.col(m))).alias(f"{s}_{m}") for s, v in SCOPES.items() for m in "ncdf"])
    names = named.groupBy("uid").agg(
        F.count(F.lit(1)).alias("wa_cate_num"),
        *[e for s in SCOPES for e in (
            F.count(f"{s}_n").alias(f"{s}_cate_num"), F.max(f"{s}_c").alias(f"{s}_max_cnt"),
            F.max(f"{s}_d").alias(f"{s}_max_time"), F.max(f"{s}_f").alias(f"{s}_max_down_flow"))])
    j = days.join(names, "uid", "left").join(name_hot_values(named), "uid", "left")

    def scoped(s, c):
        return F.when(F.col(f"{s}_rows").isNotNull(), F.coalesce(F.col(c), F.lit(0)))

    sel = [
        scoped("web", "web_cate_num").alias(P + "web_cate_num"),
        scoped("app", "app_cate_num").alias(P + "app_cate_num"),
        F.coalesce(F.col("wa_cate_num"), F.lit(0)).alias(P + "wa_cate_num"),
        F.col("num").alias(P + "num"),
        scoped("app", "app_num").alias(P + "app_num"),
        scoped("web", "web_num").alias(P + "web_num"),
        scoped("app", "app_day_num").alias(P + "app_day_num"),
        scoped("web", "web_day_num").alias(P + "web_day_num"),
        F.col("day_num").alias(P + "day_num"),
    ]
    for m in ("total_cnt", "total_time", "down_flow", "up_flow", "max_cnt", "max_time", "max_down_flow"):
        for s in ("app", "web"):
            sel.append(F.col(f"{s}_{m}").alias(f"{P}{s}_{m}"))
    return j.select("uid", *[c.cast("bigint") for c in sel],
                    ratio_b(scoped("web", "web_num"), "num").alias(P + "web_num_ratio"),
                    F.coalesce(F.col("app_hot"), F.lit(0.0)).alias(P + "app_hot_value"),
                    F.coalesce(F.col("web_hot"), F.lit(0.0)).alias(P + "web_hot_value"),
                    ratio_b("app_total_time", "app_total_cnt").alias(P + "app_mean_time"),
                    ratio_b("web_total_time", "web_total_cnt").alias(P + "web_mean_time"))


def name_hot_values(named: DataFrame) -> DataFrame:
    """Sum over all of a user's rows of the name's row share within each type.

    ``named`` has a row per (user, name).  A row of the log contributes its
    name's share in the app (web) dictionary, or 0 when the name never
    occurs as an app (web) row; the type of the row itself does not matter.
    """
    dic = materialize(named.groupBy("wa_name").agg(
        F.sum("app_n").alias("app_cnt"), F.sum("web_n").alias("web_cnt"), F.sum("rows").alias("all_cnt"),
        F.count(F.lit(1)).alias("pairs")))
    # Share denominators; the number of named rows bounds the pair count that decides hot names.
    t_app, t_web, t_pairs = [dic.select(F.sum(c).cast("double")).scalar() for c in ("app_cnt", "web_cnt", "all_cnt")]
    e = lookup_join(named.select("uid", "wa_name", "rows"), dic, "wa_name", "pairs", total=t_pairs)
    return e.groupBy("uid").agg(
        F.sum(F.col("rows") * F.coalesce(F.col("app_cnt"), F.lit(0)) / t_app).alias("app_hot"),
        F.sum(F.col("rows") * F.coalesce(F.col("web_cnt"), F.lit(0)) / t_web).alias("web_hot"))


def _of_scope(scope: int, family: str, total: str) -> ProfileSpec:
    """A total by date over the rows of one type; NULL for users without such rows."""
    return ProfileSpec("date", f"CASE WHEN wa_type = {scope} THEN {total} END", DAYS, f"{P}{scope}_{family}_at_day",
                       null_without_values=True)


DAILY_PROFILES = [*[_of_scope(scope, family, total) for family, total in (("num", "n"), ("time", "d"), ("flow", "f"))
                    for scope in (WEB, APP)], ProfileSpec("date", "u", DAYS, P + "2_up_flow_at_day")]


def daily_profiles(a: WebAggregates) -> DataFrame:
    """Arrays of the per-day rows, time and download by type, and upload over all rows.

    Only rows with a date count; a user with no dated row in a scope is
    NULL in that scope's profiles.
    """
    return profile_arrays(a.by_day.where(F.col("date").isNotNull()), DAILY_PROFILES)


def web_features(web: DataFrame, roster: DataFrame, store=None) -> DataFrame:
    """The 371 web features per roster user (NULLs kept, ratios smoothed)."""
    a = WebAggregates(web, store)
    wide = spread(attach_features(roster.select("uid"), [usage_features(a), daily_profiles(a)]), DAILY_PROFILES)
    ratios = [P + "web_num_ratio", P + "app_mean_time", P + "web_mean_time"]
    return wide.select(*[F.coalesce(F.col(c), F.lit(1.0)).alias(c) if c in ratios else F.col(c)
                         for c in wide.columns])


def usage_block(web: DataFrame, roster: DataFrame) -> DataFrame:
    wide = attach_features(roster.select("uid"), [usage_features(WebAggregates(web))])
    ratios = [P + "web_num_ratio", P + "app_mean_time", P + "web_mean_time"]
    return wide.select(*[F.coalesce(F.col(c), F.lit(1.0)).alias(c) if c in ratios else F.col(c)
                         for c in wide.columns])


def profiles_block(web: DataFrame, roster: DataFrame) -> DataFrame:
    return spread(attach_features(roster.select("uid"), [daily_profiles(WebAggregates(web))]), DAILY_PROFILES)


def name_popularity(web: DataFrame) -> DataFrame:
    """One row per (type, name): rows, share within the type, users and measure totals."""
    named = web.where(F.col("wa_type").isNotNull() & F.col("wa_name").isNotNull())
    per_user = named.groupBy("wa_type", "wa_name", "uid").agg(
        F.count(F.lit(1)).alias("n"), F.sum(_measure("visit_cnt")).alias("c"),
        F.sum(_measure("visit_dura")).alias("d"), F.sum(_measure("down_flow")).alias("f"),
        F.sum(_measure("up_flow")).alias("u"))
    per_name = per_user.groupBy("wa_type", "wa_name").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("users"),
        F.sum("c").alias("total_cnt"), F.sum("d").alias("total_time"),
        F.sum("f").alias("total_down_flow"), F.sum("u").alias("total_up_flow"))
    per_type = per_name.groupBy("wa_type").agg(F.sum("rows").alias("type_rows"))
    j = per_name.join(per_type, "wa_type")
    return j.select(
        "wa_type", "wa_name", F.col("rows").cast("bigint").alias("rows"),
        (F.col("rows") / F.col("type_rows")).alias("share"),
        F.col("users").cast("bigint").alias("users"),
        *[F.col(c).cast("bigint").alias(c) for c in ("total_cnt", "total_time", "total_down_flow", "total_up_flow")])


def site_count_older(web: DataFrame, roster: DataFrame) -> DataFrame:
    """The older recipe's single web feature: distinct names per user (0 if all null)."""
    per = web.groupBy("uid").agg(F.count_distinct("wa_name").cast("bigint").alias("wa_name"))
    return attach_features(roster.select("uid"), [per])
