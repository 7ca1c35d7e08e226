"""Reading the logs and side tables with their declared schemas.

Inputs may be Parquet (the default) or headerless delimited text, as the
raw exports are.  A folder of tables is laid out as ``<base>/<name>.parquet``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtone.functions.timecode import packed_day
from dialtone.sources.schemas import TABLE_SCHEMAS

DATE_COLUMNS = {"call_log": "call_start_time", "sms_log": "sms_start_time", "web_log": "date"}


def table_location(base_dir: str, name: str, fmt: str = "parquet") -> str:
    ext = {"parquet": "parquet", "csv": "csv", "tsv": "tsv"}.get(fmt, fmt)
    return f"{base_dir.rstrip('/')}/{name}.{ext}"


def read_table(spark: SparkSession, name: str, paths: str | Sequence[str],
               fmt: str = "parquet", sep: str = "\t", header: bool = False) -> DataFrame:
    """Read table ``name`` from one or more paths with its declared schema.

    Several paths are read as one UNION ALL (for example the train and
    test exports of one log).
    """
    schema = TABLE_SCHEMAS[name]
    path_list = [paths] if isinstance(paths, str) else list(paths)
    if fmt == "parquet":
        df = spark.read.schema(schema).parquet(*path_list)
    elif fmt in ("csv", "tsv", "text"):
        df = spark.read.csv(path_list, schema=schema, sep=sep, header=header, mode="PERMISSIVE")
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return df.select(*[f.name for f in schema.fields])


class TableSource:
    """Resolves table names to files in one folder."""

    def __init__(self, spark: SparkSession, base_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.base_dir = base_dir
        self.fmt = fmt

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, name, table_location(self.base_dir, name, self.fmt), self.fmt)

    def calls(self) -> DataFrame:
        return self.read("call_log")

    def sms(self) -> DataFrame:
        return self.read("sms_log")

    def web(self) -> DataFrame:
        return self.read("web_log")

    def subscribers(self) -> DataFrame:
        return self.read("subscribers")

    def labels(self) -> DataFrame:
        return self.read("risk_labels")

    def carriers(self) -> DataFrame:
        return self.read("carrier_prefixes")


class FirstDays(TableSource):
    """The tables of ``source`` with only those log rows that are dated up to ``last_day``."""

    def __init__(self, source: TableSource, last_day: int):
        # The folder name keeps tables derived from these rows apart from those of the whole logs.
        super().__init__(source.spark, f"{source.base_dir}/first-{last_day}-days", source.fmt)
        self.source, self.last_day = source, last_day

    def read(self, name: str) -> DataFrame:
        rows, date = self.source.read(name), DATE_COLUMNS.get(name)
        if date is None:
            return rows
        return rows.where((F.col(date) if name == "web_log" else packed_day(date)) <= self.last_day)


def read_call_log(spark, paths, fmt="parquet", sep="\t"):
    return read_table(spark, "call_log", paths, fmt, sep)


def read_sms_log(spark, paths, fmt="parquet", sep="\t"):
    return read_table(spark, "sms_log", paths, fmt, sep)


def read_web_log(spark, paths, fmt="parquet", sep="\t"):
    return read_table(spark, "web_log", paths, fmt, sep)


def read_labels(spark, paths, fmt="parquet", sep="\t", header=False):
    """True labels (headerless TSV) or pseudo-labels (CSV with a header)."""
    return read_table(spark, "risk_labels", paths, fmt, sep, header)
