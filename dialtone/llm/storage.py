"""Tables that operators write once to the shared folder and read several times.

A written table cuts the lineage, so a lost executor costs one more read
and never a recomputation, and its file sizes tell Spark which join fits.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame

from dialtone.session import ensure_checkpoint_dir

FOLDER = "corpus-tables"


def new_folder(spark, name: str) -> str:
    """A path in the shared folder that no other run uses."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{FOLDER}/{name}-{uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under a path of its own and return a DataFrame that reads it.

    The files stay until the shared folder is cleared, because the
    returned DataFrame and those derived from it still read them.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
