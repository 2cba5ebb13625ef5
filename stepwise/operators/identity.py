"""Identity stitching: devices linked through shared signed-in accounts.

Each account links its devices to the smallest of them; connected components of
these links are the persons, however long a chain of shared accounts is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwise.operators.components import connected_components
from stepwise.session import reliable_checkpoint


def device_account_edges(ev: DataFrame, users: DataFrame) -> DataFrame:
    both = F.col("user_pseudo_id").isNotNull() & F.col("user_id").isNotNull()
    a = ev.where(both).select("user_pseudo_id", "user_id")
    b = users.where(both).select("user_pseudo_id", "user_id")
    return a.unionByName(b).distinct()


def components(spark: SparkSession, ev: DataFrame, users: DataFrame) -> DataFrame:
    """(user_pseudo_id, person_id, devices, accounts) for every known device."""
    edges = reliable_checkpoint(spark, device_account_edges(ev, users))
    nodes = (
        ev.where(F.col("user_pseudo_id").isNotNull()).select("user_pseudo_id")
        .unionByName(users.where(F.col("user_pseudo_id").isNotNull()).select("user_pseudo_id"))
        .distinct()
    )
    first = edges.groupBy("user_id").agg(F.min("user_pseudo_id").alias("b"))
    groups = connected_components(edges.join(first, "user_id").select(F.col("user_pseudo_id").alias("a"), "b"))
    labels = nodes.join(groups.toDF("user_pseudo_id", "label"), "user_pseudo_id", "left")
    labels = reliable_checkpoint(spark, labels.withColumn("label", F.coalesce("label", "user_pseudo_id")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("devices"))
    accounts = edges.join(labels, "user_pseudo_id").groupBy("label").agg(F.count_distinct("user_id").alias("accounts"))
    out = labels.join(sizes, "label").join(accounts, "label", "left").fillna(0, subset=["accounts"])
    return out.select("user_pseudo_id", F.col("label").alias("person_id"), "devices", "accounts")
