"""Writing and reading feature tables and result files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: str | None = None) -> None:
    """Write ``df`` to ``path``, replacing earlier content."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(partition_by)
    if fmt == "parquet":
        w.parquet(path)
    elif fmt == "csv":
        w.option("header", True).csv(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")


def read_table_back(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """Read a written table with its declared schema."""
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    return spark.read.schema(schema).option("header", True).csv(path)


def write_feature_table(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write a per-user feature table and return it read back from storage."""
    write_table(df, path, fmt)
    return read_table_back(df.sparkSession, path, df.schema, fmt)


def write_delimited(df: DataFrame, path: str, header: bool = False, sep: str = ",") -> None:
    """Delimited text; a globally sorted ``df`` keeps its order across part files."""
    df.write.mode("overwrite").option("header", header).option("sep", sep).csv(path)


def read_delimited_in_file_order(spark: SparkSession, path: str, schema, sep: str = ",") -> DataFrame:
    """Read headerless delimited text back as rows sorted in file order.

    Part files of a globally sorted write are named in order, and each
    file split is read by one task in offset order, so (file name, split
    start, position within the task) reproduces the written order without
    funnelling the rows through a single task.
    """
    raw = spark.read.schema(schema).option("sep", sep).csv(path)
    cols = raw.columns
    tagged = raw.select("*", F.col("_metadata.file_name").alias("_file"),
                        F.col("_metadata.file_block_start").alias("_start"),
                        F.monotonically_increasing_id().alias("_pos"))
    return tagged.orderBy("_file", "_start", "_pos").select(*cols)
