"""Readers for the export and its companion tables, with explicit schemas.

Every reader names its schema so that a scan never infers types from data,
and so that column pruning and filter pushdown reach the Parquet files.
Paths are arguments; ``table_path`` only joins a folder and a table name.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PARAM_VALUE = T.StructType(
    [
        T.StructField("string_value", T.StringType()),
        T.StructField("int_value", T.LongType()),
        T.StructField("double_value", T.DoubleType()),
    ]
)
EVENT_PARAMS = T.ArrayType(
    T.StructType([T.StructField("key", T.StringType()), T.StructField("value", PARAM_VALUE)])
)

APP_EVENTS = T.StructType(
    [
        T.StructField("shard_day", T.StringType()),
        T.StructField("event_date", T.StringType()),
        T.StructField("event_timestamp", T.TimestampNTZType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("app_version", T.StringType()),
        T.StructField("geo_country", T.StringType()),
        T.StructField("event_params", EVENT_PARAMS),
        T.StructField("event_value_usd", T.DoubleType()),
    ]
)

APP_USERS = T.StructType(
    [
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("first_touch_ts", T.TimestampNTZType()),
        T.StructField("platform", T.StringType()),
        T.StructField("geo_country", T.StringType()),
        T.StructField("plan", T.StringType()),
        T.StructField("ltv_usd", T.DoubleType()),
    ]
)

RAW_HITS = T.StructType(
    [
        T.StructField("hit_id", T.LongType()),
        T.StructField("received_ts", T.TimestampNTZType()),
        T.StructField("stream_id", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

WEB_CHECKOUTS = T.StructType(
    [
        T.StructField("checkout_id", T.LongType()),
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("checkout_ts", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("plan", T.StringType()),
        T.StructField("amount_usd", T.DoubleType()),
    ]
)

EVENT_ROLES = T.StructType(
    [
        T.StructField("event_name", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("step_no", T.IntegerType()),
        T.StructField("step", T.StringType()),
    ]
)

REPORT_PERIODS = T.StructType(
    [
        T.StructField("period", T.StringType()),
        T.StructField("n_days", T.IntegerType()),
        T.StructField("label", T.StringType()),
    ]
)

SCHEMAS = {
    "app_events": APP_EVENTS,
    "app_users": APP_USERS,
    "raw_hits": RAW_HITS,
    "web_checkouts": WEB_CHECKOUTS,
    "event_roles": EVENT_ROLES,
    "report_periods": REPORT_PERIODS,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def app_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "app_events")


def app_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "app_users")


def raw_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_hits")


def web_checkouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "web_checkouts")


def event_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "event_roles")


def report_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "report_periods")
