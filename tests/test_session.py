"""Checkpoints leave nothing behind but themselves."""

from __future__ import annotations

import os
import tempfile
import time
from pathlib import Path

from stepwise.session import SHUFFLE_CLEANUP, reliable_checkpoint


def shuffle_files(spark) -> set[Path]:
    folders = os.environ.get("SPARK_LOCAL_DIRS") or spark.conf.get("spark.local.dir", None) or tempfile.gettempdir()
    return {p for folder in folders.split(",") for p in Path(folder).glob("blockmgr-*/*/shuffle_*")}


def test_checkpoint_removes_its_shuffle_files(spark):
    setting = spark.conf.get(SHUFFLE_CLEANUP, "false")
    before = shuffle_files(spark)
    kept = reliable_checkpoint(spark, spark.range(1000).selectExpr("id % 7 AS k").groupBy("k").count())
    until = time.monotonic() + 10
    while (left := shuffle_files(spark) - before) and time.monotonic() < until:
        time.sleep(0.2)
    assert not left
    assert kept.count() == 7 and spark.conf.get(SHUFFLE_CLEANUP, "false") == setting
