"""Subscribers' sets of contacts: how they change over time, and who shares theirs with whom.

A contact is a counterparty number in either log, in either direction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialtone.functions.timecode import packed_day
from dialtone.operators.popularity import lookup_join
from dialtone.session import materialize

DAYS = 45


def contact_days(calls: DataFrame, sms: DataFrame) -> DataFrame:
    """``uid, contact, day``: each day on which a subscriber was in touch with a contact, once."""
    both = calls.select("uid", F.col("call_opp_num").alias("contact"), packed_day("call_start_time").alias("day")).unionByName(
        sms.select("uid", F.col("sms_opp_num").alias("contact"), packed_day("sms_start_time").alias("day")))
    return both.where(F.col("contact").isNotNull()).distinct()


def rolling_contacts(calls: DataFrame, sms: DataFrame, roster: DataFrame, days: int = 7) -> DataFrame:
    """Per subscriber and day 1..45 the distinct ``contacts`` of the last ``days`` days.

    A contact adds one on the day it enters the window and takes one off on the day
    it leaves, so a running total counts the distinct ones and no window is recounted.
    """
    met = Window.partitionBy("uid", "contact").orderBy("day")
    enters = F.coalesce(F.col("day") - F.lag("day").over(met) > days, F.lit(True))
    leaves = F.coalesce(F.lead("day").over(met) - F.col("day") > days, F.lit(True))
    stays = contact_days(calls, sms).select("uid", "day", enters.alias("enters"), leaves.alias("leaves"))
    changes = stays.select("uid", F.inline(F.array(
        F.struct("day", F.col("enters").cast("int").alias("change")),
        F.struct((F.col("day") + days).alias("day"), (-F.col("leaves").cast("int")).alias("change")))))
    every_day = roster.select("uid", F.explode(F.sequence(F.lit(1), F.lit(DAYS))).alias("day"), F.lit(0).alias("change"))
    totals = changes.join(roster.select("uid"), "uid", "left_semi").unionByName(every_day).groupBy("uid", "day").agg(
        F.sum("change").alias("change"))
    so_far = Window.partitionBy("uid").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return totals.select("uid", "day", F.sum("change").over(so_far).alias("contacts")).where(F.col("day").between(1, DAYS))


def _size_class(size: Column) -> Column:
    """The size rounded down to three leading binary digits: exact up to 8, four classes an octave above."""
    step = F.greatest(F.lit(1), F.pow(F.lit(2), F.floor(F.log2(size)) - 2).cast("long"))
    return (size - size % step).cast("long")


def _partner_classes(size: Column) -> Column:
    """Size classes of all sets that are at least half and at most twice as large."""
    return F.array_distinct(F.transform(F.sequence(F.ceil(size / 2), size * 2), _size_class))


def join_keys(sets: DataFrame) -> DataFrame:
    """``id, item, own, other``: the items by which a set has to be compared with those of each size class.

    Sets of n and m items must share a third of n + m.  Then the first item they share, in
    order of rarity, is at most n minus that many places into the one set, and likewise in
    the other.  Later items are left out, so a very common one matters only to the few
    sets that have hardly any others.  The first ``alone`` items, if there is such a
    column, are in no other set and are left out too.
    """
    alone = F.col("alone") if "alone" in sets.columns else F.lit(0)
    sized = sets.select("id", "items", alone.alias("alone"), F.size("items").cast("long").alias("n"))
    # Classes follow from the size alone, so they are listed once for each set and not for each of its items.
    classes = sized.select("*", _size_class(F.col("n")).alias("own"), F.explode(_partner_classes(F.col("n"))).alias("other"))
    # Of a class, the smallest size that can match asks for the least.
    needed = F.ceil((F.col("n") + F.greatest(F.col("other"), F.ceil(F.col("n") / 2))) / 3)
    count = F.greatest(F.col("n") - needed + 1 - F.col("alone"), F.lit(0)).cast("int")
    return classes.select("id", F.explode(F.slice("items", F.col("alone") + 1, count)).alias("item"), "own", "other")


def similar_sets(sets: DataFrame) -> DataFrame:
    """Pairs of ``sets`` (``id``, ``items`` ordered from rare to common) that share half of their union or more."""
    keys = join_keys(sets)
    mirrored = keys.select(F.col("id").alias("id_b"), "item", F.col("own").alias("other"), F.col("other").alias("own"))
    candidates = keys.withColumnRenamed("id", "id_a").join(mirrored, ["item", "own", "other"]).where(
        F.col("id_a") < F.col("id_b")).select("id_a", "id_b").distinct()
    a, b = (sets.select(F.col("id").alias(f"id_{s}"), F.col("items").alias(f"items_{s}")) for s in "ab")
    n_a, n_b = F.size("items_a"), F.size("items_b")
    counted = candidates.join(a, "id_a").join(b, "id_b").select(
        "id_a", "id_b", F.size(F.array_intersect("items_a", "items_b")).alias("shared"), n_a.alias("n_a"), n_b.alias("n_b"))
    return counted.where(F.col("shared") * 3 >= F.col("n_a") + F.col("n_b"))


def similar_contact_sets(calls: DataFrame, sms: DataFrame) -> DataFrame:
    """Pairs of subscribers who share at least half of their contacts.

    Subscribers with the same contacts are one set in the search, and become pairs again at the end.
    """
    pairs = materialize(contact_days(calls, sms).select("uid", "contact").distinct())
    known_by = materialize(pairs.groupBy("contact").agg(F.count(F.lit(1)).alias("users")))
    ranked = lookup_join(pairs, known_by, "contact", "users")
    by_user = ranked.groupBy("uid").agg(F.sort_array(F.collect_list(F.struct("users", "contact"))).alias("s")).select(
        "uid", F.col("s.contact").alias("items"), F.size(F.filter("s", lambda c: c["users"] == 1)).alias("alone"))
    users = materialize(by_user.select("uid", F.sha2(F.to_json("items"), 256).alias("id"), "items", "alone"))
    members = users.select("id", "uid", F.size("items").alias("n"))
    similar = similar_sets(users.groupBy("id").agg(F.min("items").alias("items"), F.min("alone").alias("alone")))
    between = (similar.join(members.select(F.col("id").alias("id_a"), F.col("uid").alias("one")), "id_a")
                      .join(members.select(F.col("id").alias("id_b"), F.col("uid").alias("two")), "id_b")
                      .select((F.col("one") < F.col("two")).alias("ordered"), "one", "two", "shared", "n_a", "n_b"))
    same = members.withColumnRenamed("uid", "one").join(members.select("id", F.col("uid").alias("two")), "id").where(
        F.col("one") < F.col("two")).select(F.lit(True).alias("ordered"), "one", "two", F.col("n").alias("shared"),
                                            F.col("n").alias("n_a"), F.col("n").alias("n_b"))
    found = between.unionByName(same)

    def pick(first: str, second: str) -> Column:
        return F.when(F.col("ordered"), F.col(first)).otherwise(F.col(second))

    return found.select(
        pick("one", "two").alias("uid_a"), pick("two", "one").alias("uid_b"), F.col("shared").cast("bigint").alias("shared"),
        pick("n_a", "n_b").cast("bigint").alias("contacts_a"), pick("n_b", "n_a").cast("bigint").alias("contacts_b"),
        (F.col("shared") / (F.col("n_a") + F.col("n_b") - F.col("shared"))).alias("similarity"))


def spread_risk(calls: DataFrame, sms: DataFrame, roster: DataFrame, labels: DataFrame, tolerance: float = 5e-7) -> DataFrame:
    """Per subscriber ``contacts``, ``seed`` and ``risk``, spread from known labels through shared contacts.

    A contact's risk is the mean of its subscribers'; a subscriber's is half the own seed and half
    the mean of the contacts'.  The seed of an unlabelled subscriber is the share of risky labels.
    One such update at least halves the distance to the solution, so the distance after it is at most the
    largest change it makes; rounds end when that is below ``tolerance``.  Chebyshev steps take about half
    as many rounds as repeating the update.  A contact of a single subscriber returns that
    subscriber's own risk, so only shared contacts are joined, by number instead of by text.
    """
    known = roster.select("uid").join(labels.select("uid", "label"), "uid", "left")
    share = F.coalesce(known.select(F.avg((F.col("label") == 1).cast("double"))).scalar(), F.lit(0.0))
    users = known.select("uid", F.coalesce((F.col("label") == 1).cast("double"), share).alias("seed"))
    pairs = materialize(contact_days(calls, sms).select("uid", "contact").distinct().join(roster.select("uid"), "uid", "left_semi"))
    numbers = materialize(pairs.groupBy("contact").agg(F.count(F.lit(1)).alias("users")).select(
        "*", F.monotonically_increasing_id().alias("c")))
    met = materialize(lookup_join(pairs, numbers, "contact", "users", total=F.lit(pairs.count())).select("uid", "c", "users"))
    sizes = met.groupBy("uid").agg(F.count(F.lit(1)).alias("contacts"), F.count_if(F.col("users") == 1).alias("own"))
    people = materialize(users.join(sizes, "uid", "left").select("*", F.monotonically_increasing_id().alias("u")))
    links = materialize(met.where(F.col("users") > 1).join(people.select("uid", "u"), "uid").select("u", "c"))
    total = links.count()

    def updated(state: DataFrame) -> DataFrame:
        rated = links.join(state.select("u", "risk"), "u").groupBy("c").agg(F.avg("risk").alias("mean"), F.count(F.lit(1)).alias("users"))
        others = lookup_join(links, materialize(rated), "c", "users", total=F.lit(total)).groupBy("u").agg(F.sum("mean").alias("others"))
        mean = (F.col("own") * F.col("risk") + F.coalesce("others", F.lit(0.0))) / F.col("contacts")
        return materialize(state.join(others, "u", "left").select(*state.columns, (F.col("seed") / 2 + mean / 2).alias("next")))

    # The update's matrix has its eigenvalues between 0 and 1/2, which fixes the step lengths.
    state = people.where("contacts > 0").select("u", "seed", "contacts", "own", F.col("seed").alias("risk"), F.lit(0.0).alias("step"))
    keep, weight, change = 0.0, 4 / 3, F.col("next") - F.col("risk")
    factor = 1 / 3
    while ((found := updated(state)).agg(F.max(F.abs(change))).first()[0] or 0.0) > tolerance:
        step = keep * F.col("step") + weight * change
        state = found.select("u", "seed", "contacts", "own", (F.col("risk") + step).alias("risk"), step.alias("step"))
        following = 1 / (6 - factor)
        keep, weight, factor = following * factor, 8 * following, following
    risk = F.least(F.greatest("next", F.lit(0.0)), F.lit(1.0))
    return people.join(found.select("u", risk.alias("risk")), "u", "left").select(
        "uid", F.coalesce("contacts", F.lit(0)).cast("bigint").alias("contacts"), "seed", F.coalesce("risk", "seed").alias("risk"))
