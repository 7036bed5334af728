"""Declared schemas and readers for the input tables.

Every job reads its tables with an explicit schema, so a file whose columns
drift is rejected instead of silently re-typed, and Parquet column pruning
and filter push-down apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# One row per delivery of an event to the stream.
ARRIVALS_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("type", T.IntegerType()),
    T.StructField("event_ms", T.LongType()),
    T.StructField("tagged_late", T.BooleanType()),
    T.StructField("arrival_ms", T.LongType()),
    T.StructField("log_offset", T.LongType()),
    T.StructField("payload", T.StringType()),
])

# The stream's watermark log: at processing time at_ms the source announced
# that events before watermark_ms have arrived.
WATERMARK_SCHEMA = T.StructType([
    T.StructField("at_ms", T.LongType()),
    T.StructField("watermark_ms", T.LongType()),
])

# Named windowing policies.
POLICY_SCHEMA = T.StructType([
    T.StructField("policy_id", T.LongType()),
    T.StructField("policy_name", T.StringType()),
    T.StructField("window_kind", T.StringType()),
    T.StructField("size_ms", T.LongType()),
    T.StructField("early_delay_ms", T.LongType()),
    T.StructField("count_thresholds", T.ArrayType(T.LongType())),
    T.StructField("fires_on_time", T.BooleanType()),
    T.StructField("fires_late", T.BooleanType()),
    T.StructField("allowed_lateness_ms", T.LongType()),
    T.StructField("accumulating", T.BooleanType()),
    T.StructField("notes", T.StringType()),
])

# Raw text lines of earlier pane-report runs.
REPORT_LINES_SCHEMA = T.StructType([
    T.StructField("run_dir", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS = {
    "event_arrivals": ARRIVALS_SCHEMA,
    "watermark_steps": WATERMARK_SCHEMA,
    "window_policies": POLICY_SCHEMA,
    "report_lines": REPORT_LINES_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "event_arrivals")


def read_watermarks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "watermark_steps")


def read_policies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "window_policies")


def read_report_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "report_lines")
