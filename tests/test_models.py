"""Learned scores on held-out data: train before a cut date, score a window whose outcome is known."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from stepwise import jobs
from stepwise.operators import models

CUT = dt.date(2027, 1, 3)


def brier(df, score: str, label: str) -> tuple[float, float]:
    """(Brier score of the model, Brier score of always predicting the observed rate)."""
    row = df.agg(F.avg((F.col(score) - F.col(label)) ** 2).alias("b"), F.avg(label).alias("rate")).first()
    base = df.agg(F.avg((F.lit(row["rate"]) - F.col(label)) ** 2).alias("b")).first()["b"]
    return row["b"], base


def test_upgrade_propensity_is_calibrated_on_held_out_clicks(spark, sf01):
    c = jobs.context(spark, sf01, dt.date(2027, 1, 10), with_periods=False)
    scored = models.upgrade_propensity(c.events, c.spec, CUT)
    labels = models.upgrade_examples(c.events, c.spec).select(
        "user_pseudo_id", F.col("ref_day").alias("click_day"), F.col("paid").alias("label")
    )
    held_out = scored.join(labels, ["user_pseudo_id", "click_day"])
    assert held_out.count() == scored.count() > 0
    model, base = brier(held_out, "score", "label")
    assert model <= 1.1 * base


def test_churn_risk_ranks_held_out_devices(spark, sf01):
    c = jobs.context(spark, sf01, dt.date(2027, 1, 10), with_periods=False)
    scored = models.churn_risk(c.events, c.users, c.spec, CUT)
    back = c.events.where(F.col("event_date").between("20270103", "20270109")).select("user_pseudo_id").distinct()
    held_out = scored.join(back.withColumn("back", F.lit(1.0)), "user_pseudo_id", "left").select(
        "churn_risk", (1.0 - F.coalesce("back", F.lit(0.0))).alias("label")
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="churn_risk", labelCol="label").evaluate(held_out)
    assert auc >= 0.6
    model, base = brier(held_out, "churn_risk", "label")
    assert model <= base


def test_jobs_score_the_latest_window(spark, sf001):
    up = jobs.upgrade_propensity_model(spark, sf001).collect()
    assert all(dt.date(2027, 1, 2) <= r["click_day"] <= dt.date(2027, 1, 9) and 0.0 <= r["score"] <= 1.0 for r in up)
    churn = jobs.churn_risk_scores(spark, sf001).collect()
    active = jobs.context(spark, sf001).events.where(F.col("event_date").between("20270103", "20270109")).where(
        F.col("user_pseudo_id").isNotNull()
    ).select("user_pseudo_id").distinct().count()
    assert len(churn) == active and len({r["user_pseudo_id"] for r in churn}) == active
