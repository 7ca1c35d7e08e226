"""Group each subscriber's calls and messages into sessions of activity while both logs arrive.

A session is a run of events less than GAP seconds apart.  Each micro-batch joins its
events to the open sessions, the ones that ended within LATENESS of the latest time
seen, and writes those that fall behind to the table.  So the running state, a small table in
shared storage, holds about a day of sessions however long the query runs.

A row may still arrive later than that.  It is then written as a part of a session, and
``current_sessions`` joins parts that lie close together, so late rows extend sessions or
join two into one.  A batch replayed after a failure reads the same open sessions and
replaces what it wrote, and a restarted query goes on from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dialtone.functions.timecode import packed_seconds
from dialtone.operators.intervals import number_runs
from dialtone.streaming.ingest import read_log_stream

GAP = 600
LATENESS = 86_400
PARTS = ("uid string, session_start bigint, session_end bigint, calls bigint, messages bigint, "
         "numbers array<string>, batch bigint")


def contact_events(calls: DataFrame, sms: DataFrame) -> DataFrame:
    """Rows of both logs as ``uid, at, calls, messages, number``."""
    def events(log: DataFrame, time: str, number: str, is_call: int) -> DataFrame:
        return log.select("uid", packed_seconds(time).alias("at"), F.lit(is_call).alias("calls"),
                          F.lit(1 - is_call).alias("messages"), F.col(number).alias("number"))

    return events(calls, "call_start_time", "call_opp_num", 1).unionByName(
        events(sms, "sms_start_time", "sms_opp_num", 0))


def session_parts(events: DataFrame) -> DataFrame:
    """One part per subscriber and GAP seconds of the clock: events in it always belong together.

    Even a subscriber with very many events then has few parts to put in order.
    """
    return events.groupBy("uid", F.floor(F.col("at") / GAP)).agg(
        F.min("at").alias("session_start"), F.max("at").alias("session_end"), F.sum("calls").alias("calls"),
        F.sum("messages").alias("messages"), F.collect_set("number").alias("numbers")).select(
            "uid", "session_start", "session_end", "calls", "messages", "numbers")


def joined_parts(parts: DataFrame) -> DataFrame:
    """Parts less than GAP seconds apart become one."""
    runs = number_runs(parts, ["uid"], "session_start", "session_end", GAP)
    return runs.groupBy("uid", "run").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("calls").alias("calls"), F.sum("messages").alias("messages"),
        F.array_distinct(F.flatten(F.collect_list("numbers"))).alias("numbers")).drop("run")


def sessions(parts: DataFrame) -> DataFrame:
    """``uid, session_start, session_end, calls, messages, contacts`` of whole sessions."""
    return joined_parts(parts).select("uid", "session_start", "session_end", "calls", "messages",
                                      F.size("numbers").cast("bigint").alias("contacts"))


def _open_path(table: str, batch: int) -> str:
    return f"{table}/open/slot={batch % 2}"


def _update(table: str):
    def run(arrived: DataFrame, batch: int) -> None:
        spark = arrived.sparkSession
        before = spark.createDataFrame([], PARTS)
        if batch > 0:
            before = spark.read.schema(PARTS).parquet(_open_path(table, batch - 1))
        mark = F.col("uid").isNull()  # the row without uid keeps the latest time seen
        parts = before.where(~mark).drop("batch").unionByName(session_parts(arrived.where(~mark)))
        joined = joined_parts(parts).persist()
        latest = joined.select("session_end").unionByName(before.select("session_end")).agg(F.max("session_end")).first()[0]
        is_open: Column = F.col("session_end") >= (latest or 0) - LATENESS
        joined.where(~is_open).write.mode("overwrite").parquet(f"{table}/finished/batch={batch}")
        seen = spark.createDataFrame([(None, latest, latest, 0, 0, [], batch)], PARTS)
        joined.where(is_open).withColumn("batch", F.lit(batch).cast("bigint")).unionByName(seen).write.mode(
            "overwrite").parquet(_open_path(table, batch))
        joined.unpersist()
    return run


def contact_session_stream(spark: SparkSession, folders: dict[str, str], table: str, checkpoint: str,
                           available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the query on the folders of ``call_log`` and ``sms_log``; it updates ``table``."""
    logs = [read_log_stream(spark, name, folders[name], max_files_per_trigger=max_files_per_trigger)
            for name in ("call_log", "sms_log")]
    writer = contact_events(*logs).writeStream.foreachBatch(_update(table)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def open_sessions(spark: SparkSession, table: str) -> DataFrame:
    """The running state after the last finished batch."""
    slots = spark.read.schema(PARTS).parquet(f"{table}/open").drop("slot")
    return slots.where(F.col("batch") == slots.select(F.max("batch")).scalar())


def current_sessions(spark: SparkSession, table: str) -> DataFrame:
    """All sessions as of the last finished batch."""
    latest = open_sessions(spark, table)
    finished = spark.read.schema(PARTS).parquet(f"{table}/finished")
    finished = finished.where(F.col("batch") <= latest.select(F.max("batch")).scalar())
    return sessions(latest.where(F.col("uid").isNotNull()).unionByName(finished).drop("batch"))
