"""Keep one table of every subscriber's daily activity current while the three logs arrive.

The logs are read as one stream and summed per (user, day) in the query's
state, which is kept without a time limit, so a late row still corrects its
own day.  Each micro-batch writes the days that it changed to a folder of its
own, and the newest version of a day is the valid one.  A batch replayed after a
failure overwrites its folder, and a restarted query goes on from its checkpoint:
rows are neither lost nor counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dialtone.functions.timecode import packed_day, packed_seconds
from dialtone.streaming.ingest import read_log_stream

MEASURES = ("calls", "out_calls", "call_seconds", "messages", "sent_messages", "web_rows", "visit_dura", "up_flow",
            "down_flow")
TABLE_SCHEMA = "uid string, day int, " + ", ".join(f"{m} bigint" for m in MEASURES)


def _events(log: DataFrame, day, **measures) -> DataFrame:
    zero = F.lit(0).cast("bigint")
    return log.select("uid", day.cast("int").alias("day"), *[
        F.coalesce(measures[m].cast("bigint"), zero).alias(m) if m in measures else zero.alias(m) for m in MEASURES])


def activity_events(calls: DataFrame, sms: DataFrame, web: DataFrame) -> DataFrame:
    """Rows of all logs as (uid, day, measures); web rows without a date are left out."""
    one = F.lit(1)
    return _events(
        calls, packed_day("call_start_time"), calls=one, out_calls=(F.col("call_in_out") == 0).cast("int"),
        call_seconds=packed_seconds("call_end_time") - packed_seconds("call_start_time"),
    ).unionByName(_events(
        sms, packed_day("sms_start_time"), messages=one, sent_messages=(F.col("sms_in_out") == 0).cast("int"),
    )).unionByName(_events(
        web.where(F.col("date").isNotNull()), F.col("date"), web_rows=one, visit_dura=F.col("visit_dura"),
        up_flow=F.col("up_flow"), down_flow=F.col("down_flow")))


def daily_activity_stream(spark: SparkSession, folders: dict[str, str], table: str, checkpoint: str,
                          available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the query on the folders of ``call_log``, ``sms_log`` and ``web_log``; it updates ``table``.

    With ``available_now`` it reads every file present and stops; otherwise
    it keeps polling.
    """
    logs = [read_log_stream(spark, name, folders[name], max_files_per_trigger=max_files_per_trigger)
            for name in ("call_log", "sms_log", "web_log")]
    totals = activity_events(*logs).groupBy("uid", "day").agg(*[F.sum(m).alias(m) for m in MEASURES])

    def write_changed_days(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    # The state grows with subscribers and days, so it is kept on disk.
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    writer = (totals.writeStream.outputMode("update").foreachBatch(write_changed_days)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_activity(spark: SparkSession, table: str) -> DataFrame:
    """The table as of the last finished batch: the newest version of every (user, day)."""
    versions = spark.read.schema(f"{TABLE_SCHEMA}, batch bigint").parquet(table)
    newest = versions.groupBy("uid", "day").agg(F.max_by(F.struct(*MEASURES), "batch").alias("m"))
    return newest.select("uid", "day", "m.*")
