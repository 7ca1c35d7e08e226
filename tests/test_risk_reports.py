"""Calibration, reasons for scores, feature documents and early detection, against plain versions."""

from __future__ import annotations

import json
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from dialtone.plans import documents
from dialtone.sources.readers import FirstDays, TableSource


def test_documents_keep_every_feature(spark, tmp_path):
    users = spark.createDataFrame([("u1",), ("u2",), ("silent",)], "uid string")
    calls = spark.createDataFrame([("u1", 3, None), ("u2", None, 0.1 + 0.2)], "uid string, n long, share double")
    web = spark.createDataFrame([("u1", 2.5e300)], "uid string, n double")
    documents.feature_documents(users, {"calls": calls, "web": web}).write.parquet(str(tmp_path / "d"))
    stored = spark.read.parquet(str(tmp_path / "d"))
    found = {r["uid"]: (json.loads(r["text"]), r["calls_values"], r["web_values"]) for r in stored.withColumn(
        "text", F.to_json("document")).drop("document").collect()}
    assert found == {"u1": ({"calls": {"n": 3, "share": None}, "web": {"n": 2.5e300}}, 1, 1),
                     "u2": ({"calls": {"n": None, "share": 0.1 + 0.2}, "web": {"n": None}}, 1, 0),
                     "silent": ({"calls": {"n": None, "share": None}, "web": {"n": None}}, 0, 0)}
    looked_up = stored.select("uid", documents.feature("calls", "share"), documents.feature("web", "missing")).collect()
    assert {r[0]: r[1:] for r in looked_up} == {"u1": (None, None), "u2": (0.1 + 0.2, None), "silent": (None, None)}


def test_early_rows_are_all_that_counts(spark, small_dir):
    early = FirstDays(TableSource(spark, small_dir), 7)
    assert early.calls().agg(F.max("call_start_time")).first()[0] < 8_000_000
    assert early.sms().agg(F.max("sms_start_time")).first()[0] < 8_000_000
    assert early.web().agg(F.max("date"), F.count_if(F.col("date").isNull())).first()[:] == (7, 0)
    assert early.labels().count() == TableSource(spark, small_dir).labels().count()
