"""What calls have to do with each other in time: calling back, and being on the same number at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialtone.functions.timecode import packed_seconds
from dialtone.operators.intervals import next_match, overlaps
from dialtone.operators.popularity import lookup_join
from dialtone.session import materialize


def call_back_delay(calls: DataFrame) -> DataFrame:
    """Per incoming call the seconds until the subscriber's next call to the same number; NULL if there is none."""
    rows = calls.select("uid", "call_opp_num", "call_start_time", "call_end_time", "call_in_out",
                        packed_seconds("call_start_time").alias("at"))
    back = (F.col("call_in_out") == 0) & F.col("call_opp_num").isNotNull()
    answered = next_match(rows, ["uid", "call_opp_num"], "at", back, "back_at").where(F.col("call_in_out") == 1)
    return answered.select("uid", "call_opp_num", "call_start_time", "call_end_time",
                           (F.col("back_at") - F.col("at")).alias("delay_sec"))


def simultaneous_calls(calls: DataFrame) -> DataFrame:
    """Per subscriber and number: seconds on it, those with another subscriber on it too, and the number's peak."""
    known = calls.where(F.col("call_opp_num").isNotNull()).select(
        "uid", "call_opp_num", packed_seconds("call_start_time").alias("start"), packed_seconds("call_end_time").alias("end"))
    silent = known.select("uid", "call_opp_num").distinct().select("*", *[
        F.lit(0).cast("long").alias(c) for c in ("covered", "shared", "most")])
    pairs = overlaps(known, "uid", "call_opp_num", "start", "end").unionByName(silent).groupBy("uid", "call_opp_num").agg(
        F.sum("covered").alias("talk_seconds"), F.sum("shared").alias("shared_seconds"), F.max("most").alias("most"))
    pairs = materialize(pairs)
    peaks = pairs.groupBy("call_opp_num").agg(F.max("most").alias("peak_subscribers"), F.count(F.lit(1)).alias("users"))
    return lookup_join(pairs, peaks, "call_opp_num", "users").select(
        "uid", "call_opp_num", "talk_seconds", "shared_seconds", "peak_subscribers")
