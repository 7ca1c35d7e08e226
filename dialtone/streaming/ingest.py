"""Structured Streaming ingest: validate log files as they arrive.

Each micro-batch of new files goes through the batch validators of
``dialtone.sources.ingest``; valid rows and quarantined rows are
appended to two Parquet tables.  The checkpoint keeps track of the
files already read, so a restarted query resumes where it stopped and
no file is ingested twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dialtone.sources import ingest
from dialtone.sources.schemas import TABLE_SCHEMAS

VALIDATORS = {
    "call_log": ingest.validate_call_log,
    "sms_log": ingest.validate_sms_log,
    "web_log": ingest.validate_web_log,
}


def read_log_stream(spark: SparkSession, name: str, folder: str, fmt: str = "parquet", sep: str = "\t",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the files of log ``name`` in ``folder``, with its declared schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "parquet":
        return reader.parquet(folder)
    return reader.option("sep", sep).option("header", False).csv(folder)


def ingest_stream(spark: SparkSession, name: str, folder: str, valid_path: str, quarantine_path: str,
                  checkpoint_path: str, fmt: str = "parquet", available_now: bool = True) -> StreamingQuery:
    """Start a query that validates new files of ``name`` and adds them to the two tables, a folder per batch.

    With ``available_now`` the query processes every file present and
    stops; otherwise it keeps polling the folder.
    """
    validate = VALIDATORS[name]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        valid, bad = validate(batch)
        # A batch that is replayed after a failure replaces what its first attempt wrote.
        valid.write.mode("overwrite").parquet(f"{valid_path}/batch={batch_id}")
        bad.write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")

    writer = (read_log_stream(spark, name, folder, fmt).writeStream
              .foreachBatch(write_batch).option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
