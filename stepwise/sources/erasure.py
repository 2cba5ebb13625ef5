"""Privacy requests: all data of given accounts and of their devices leaves every table.

An erased device stands beside a listed account on any row of the export or the user
table; links go no further. The tables are written anew into a folder of their own,
checked, and only then named as the current ones, all at once: a run that fails
leaves the tables before it whole, and readers never see some tables with the data
and others without it. Hits whose body isn't valid JSON can't be judged; they stay
and are listed for review.

Requests and devices are joined, never collected; Spark broadcasts them only while
they are small, and otherwise splits the rows of an account or device that has many.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwise.session import stored_table
from stepwise.sources.tables import read_table
from stepwise.streaming.hits import json_value

TABLES = ("app_events", "app_users", "raw_hits", "web_checkouts")


def hit_devices(hits: DataFrame) -> DataFrame:
    """Hits with ``readable`` and the ``user_pseudo_id`` of those whose body is an object with such a string."""
    hits.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    value = json_value(F.col("body"))
    device = F.variant_get(value, "$.user_pseudo_id", "variant")
    found = F.when(F.schema_of_variant(device) == "STRING", F.variant_get(device, "$", "string"))
    return hits.select("*", value.isNotNull().alias("readable"), found.alias("user_pseudo_id"))


def erased_devices(accounts: DataFrame, events: DataFrame, users: DataFrame) -> DataFrame:
    """(user_pseudo_id) of every device that stands beside one of ``accounts`` (user_id)."""
    linked = events.select("user_id", "user_pseudo_id").unionByName(users.select("user_id", "user_pseudo_id"))
    return linked.where("user_pseudo_id IS NOT NULL").join(accounts, "user_id", "left_semi").select("user_pseudo_id").distinct()


def rows_of(table: DataFrame, accounts: DataFrame, devices: DataFrame, kind: str) -> DataFrame:
    """``table`` joined with the erased ids: ``left_anti`` gives what stays."""
    rows = table.join(devices, "user_pseudo_id", kind)
    return rows.join(accounts, "user_id", kind) if "user_id" in table.columns else rows


def erase_accounts(spark: SparkSession, tables_dir: str, accounts: DataFrame, path: str) -> DataFrame:
    """Write the four tables of ``tables_dir`` to a new folder under ``path`` without the data of ``accounts`` (user_id).

    Returns table_name, rows_before, rows_removed and rows_unreadable, one row for each table.
    """
    run = f"{path}/run={time.time_ns()}"
    accounts = stored_table(spark, accounts.select("user_id").where("user_id IS NOT NULL").distinct(), "erased-accounts")
    before = {name: read_table(spark, tables_dir, name) for name in TABLES}
    devices = stored_table(spark, erased_devices(accounts, before["app_events"], before["app_users"]), "erased-devices")
    report = []
    for name, table in before.items():
        known = hit_devices(table) if name == "raw_hits" else table
        rows_of(known, accounts, devices, "left_anti").select(*table.columns).write.parquet(f"{run}/{name}.parquet")
        after = read_table(spark, run, name)
        unreadable = 0
        if name == "raw_hits":
            after = hit_devices(after)
            after.where("NOT readable").select(*table.columns).write.parquet(f"{run}/unreadable_hits")
            unreadable = spark.read.schema(table.schema).parquet(f"{run}/unreadable_hits").count()
        left = after.join(devices, "user_pseudo_id", "left_semi")
        if not left.isEmpty() or ("user_id" in table.columns and not after.join(accounts, "user_id", "left_semi").isEmpty()):
            raise RuntimeError(f"{name} still holds data of erased accounts; the tables before stay current")
        n = table.count()
        report.append((name, n, n - after.count(), unreadable))
    spark.createDataFrame([(run,)], "tables_dir string").write.mode("append").parquet(f"{path}/current")
    return spark.createDataFrame(report, "table_name string, rows_before long, rows_removed long, rows_unreadable long")


def current_tables(spark: SparkSession, path: str) -> str:
    """The folder of the tables that the last complete run under ``path`` wrote."""
    return spark.read.schema("tables_dir string").parquet(f"{path}/current").agg(F.max("tables_dir")).first()[0]
