"""Packed text exports of a log: no header, one row per line, tabs between values, one folder per day.

A backslash starts an escape: ``\\s`` is a backslash, ``\\t`` a tab and ``\\n`` a line break
inside a value, and ``\\N`` alone is NULL.  So empty text, the text "null" and NULL
stay different, and a line never spans two rows, which keeps large files splittable.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtone.functions.timecode import packed_day
from dialtone.sources.schemas import TABLE_SCHEMAS

DAY = "day"
#: The backslash is escaped first and restored last, so that no escape can be mistaken for text.
ESCAPES = (("\\", "\\s"), ("\t", "\\t"), ("\n", "\\n"))
NULL = "\\N"
START_TIME = {"call_log": "call_start_time", "sms_log": "sms_start_time"}


def _escaped(value: Column) -> Column:
    text = reduce(lambda c, pair: F.replace(c, F.lit(pair[0]), F.lit(pair[1])), ESCAPES, value.cast("string"))
    return F.coalesce(text, F.lit(NULL))


def _restored(text: Column) -> Column:
    value = reduce(lambda c, pair: F.replace(c, F.lit(pair[1]), F.lit(pair[0])), reversed(ESCAPES), text)
    return F.when(text != NULL, value)


def write_exports(rows: DataFrame, name: str, path: str, mode: str = "append") -> None:
    """Write rows of log ``name`` as text files, in one folder per start day."""
    line = F.concat_ws("\t", *[_escaped(F.col(c)) for c in TABLE_SCHEMAS[name].fieldNames()])
    by_day = rows.select(line.alias("value"), packed_day(START_TIME[name]).alias(DAY))
    by_day.write.mode(mode).partitionBy(DAY).option("lineSep", "\n").text(path)


def read_exports(spark: SparkSession, name: str, path: str, days: tuple[int, int] | None = None,
                 stream: bool = False) -> DataFrame:
    """Rows of log ``name`` from its exports, of all start days or from the first to the last of ``days``.

    Folders of other days aren't opened.  With ``stream`` the result is a
    stream, which takes up each file once as it arrives.
    """
    reader = spark.readStream if stream else spark.read
    lines = reader.schema(f"value string, {DAY} int").option("lineSep", "\n").text(path)
    if days:
        lines = lines.where(F.col(DAY).between(*days))
    values = F.split("value", "\t", -1)
    return lines.select(*[_restored(values[i]).cast(f.dataType).alias(f.name) for i, f in enumerate(TABLE_SCHEMAS[name])])
