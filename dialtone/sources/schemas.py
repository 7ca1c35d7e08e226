"""Declared schemas of the input logs and side tables."""

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

CALL_LOG = StructType([
    StructField("uid", StringType()),
    StructField("call_opp_num", StringType()),
    StructField("call_opp_head", StringType()),
    StructField("call_opp_len", IntegerType()),
    StructField("call_start_time", LongType()),
    StructField("call_end_time", LongType()),
    StructField("call_type", IntegerType()),
    StructField("call_in_out", IntegerType()),
])

SMS_LOG = StructType([
    StructField("uid", StringType()),
    StructField("sms_opp_num", StringType()),
    StructField("sms_opp_head", IntegerType()),
    StructField("sms_opp_len", IntegerType()),
    StructField("sms_start_time", LongType()),
    StructField("sms_in_out", IntegerType()),
])

WEB_LOG = StructType([
    StructField("uid", StringType()),
    StructField("wa_name", StringType()),
    StructField("visit_cnt", LongType()),
    StructField("visit_dura", LongType()),
    StructField("up_flow", LongType()),
    StructField("down_flow", LongType()),
    StructField("wa_type", IntegerType()),
    StructField("date", IntegerType()),
])

SUBSCRIBERS = StructType([
    StructField("uid", StringType()),
    StructField("split", StringType()),
])

RISK_LABELS = StructType([
    StructField("uid", StringType()),
    StructField("label", IntegerType()),
])

CARRIER_PREFIXES = StructType([
    StructField("prefix", IntegerType()),
    StructField("carrier", IntegerType()),
])

TABLE_SCHEMAS = {
    "call_log": CALL_LOG,
    "sms_log": SMS_LOG,
    "web_log": WEB_LOG,
    "subscribers": SUBSCRIBERS,
    "risk_labels": RISK_LABELS,
    "carrier_prefixes": CARRIER_PREFIXES,
}
