"""Learned device scores with Spark MLlib: upgrade propensity and churn risk.

Both are logistic regressions trained on executors (``pyspark.ml``) over
device-level features built with joins and aggregations:

* features are counts of a device's events by role over a trailing window,
  log-scaled, plus its platform; they are aggregated per (device, day)
  first and then summed over the window through an equi-join on
  (device, day), so no device history is collected anywhere;
* labels are only taken where the outcome window is fully observed, and
  the model scores the examples whose outcome lies in the future;
* training reads its examples several times, so they are stored first and
  the export is not read again for each pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwise.functions.dates import parse_day, shard_key
from stepwise.session import stored_table
from stepwise.spec import FunnelSpec

FEATURE_ROLES = ("exposure", "add", "preview", "save", "use", "back", "manual_select", "save_description", "upgrade_click", "paid")
PLATFORMS = ("ANDROID", "IOS", "WEB")


def device_days(ev: DataFrame, spec: FunnelSpec) -> DataFrame:
    """(device, day) -> rows per role and in total; the base of every feature."""
    rows = ev.where(F.col("user_pseudo_id").isNotNull()).withColumn("day", parse_day("event_date"))
    rows = rows.where(F.col("day").isNotNull())
    role_counts = []
    for role in FEATURE_ROLES:
        names = spec.step_names_of(1) if role == "exposure" else spec.names(role)
        role_counts.append(F.count_if(F.col("event_name").isin(names)).alias(f"n_{role}"))
    return rows.groupBy("user_pseudo_id", "day").agg(
        F.count(F.lit(1)).alias("n_events"),
        *role_counts,
        F.max_by("platform", "event_timestamp").alias("platform"),
    )


def window_features(examples: DataFrame, days: DataFrame, back_days: int, include_ref_day: bool = True) -> DataFrame:
    """Sum each example's device-day counts over ``ref_day - back_days .. ref_day``.

    Without ``include_ref_day`` the window ends the day before ``ref_day``,
    so nothing that happened on the reference day (such as a purchase
    after an upgrade click) can leak into the features. Each example is
    copied to its window days and equi-joined on (device, day); the result
    has one row per example.
    """
    last = F.col("ref_day") if include_ref_day else F.date_sub("ref_day", 1)
    spread = examples.select("*", F.explode(F.sequence(F.date_sub("ref_day", back_days), last)).alias("day"))
    joined = spread.join(days, ["user_pseudo_id", "day"], "left")
    counts = ["n_events"] + [f"n_{r}" for r in FEATURE_ROLES]
    keys = [c for c in examples.columns]
    agg = joined.groupBy(*keys).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts],
        F.count("n_events").alias("active_days"),
        F.max_by("platform", "day").alias("platform"),
    )
    feats = [F.log1p(F.col(c)).alias(f"f_{c}") for c in counts] + [F.col("active_days").cast("double").alias("f_active_days")]
    feats += [(F.col("platform") == p).cast("double").alias(f"f_{p.lower()}") for p in PLATFORMS]
    return agg.select(*keys, *feats)


def feature_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.startswith("f_")]


def fit_and_score(train: DataFrame, score: DataFrame, label: str = "label") -> DataFrame:
    """Train a logistic regression on ``train`` and add ``score`` (probability of 1) to ``score``."""
    cols = feature_columns(train)
    assembler = VectorAssembler(inputCols=cols, outputCol="features", handleInvalid="keep")
    model = Pipeline(stages=[assembler, LogisticRegression(featuresCol="features", labelCol=label, regParam=0.01, maxIter=50)])
    fitted = model.fit(train.fillna(0.0, subset=cols))
    scored = fitted.transform(score.fillna(0.0, subset=cols))
    keep = [c for c in score.columns if not c.startswith("f_")]
    return scored.select(*keep, vector_to_array("probability")[1].alias("score"))


def upgrade_examples(ev: DataFrame, spec: FunnelSpec, horizon_days: int = 7) -> DataFrame:
    """One example per device and day with an upgrade click; label = paid within ``horizon_days``.

    Payments are reduced to the first and last of each device and day, and each
    click meets the days of its outcome window. Only the ends of that window cut
    a day, so the first and last payment of a day decide for all of it.
    """
    known = ev.where(F.col("user_pseudo_id").isNotNull())
    clicks = known.where(F.col("event_name").isin(spec.names("upgrade_click"))).groupBy(
        "user_pseudo_id", parse_day("event_date").alias("ref_day")
    ).agg(F.min("event_timestamp").alias("click_ts"))
    clicks = clicks.where(F.col("ref_day").isNotNull())
    paid = known.where(F.col("event_name").isin(spec.names("paid"))).groupBy(
        "user_pseudo_id", F.to_date("event_timestamp").alias("day")
    ).agg(F.min("event_timestamp").alias("first_paid"), F.max("event_timestamp").alias("last_paid"))
    first_day = F.to_date("click_ts")
    spread = clicks.select("*", F.explode_outer(F.sequence(first_day, F.date_add(first_day, horizon_days))).alias("day"))
    until = F.col("click_ts") + F.expr(f"INTERVAL {horizon_days} DAYS")
    within = (F.col("last_paid") >= F.col("click_ts")) & (F.col("first_paid") <= until)
    return spread.join(paid, ["user_pseudo_id", "day"], "left").groupBy("user_pseudo_id", "ref_day", "click_ts").agg(
        F.max(F.when(within, 1.0).otherwise(0.0)).alias("paid")
    )


def upgrade_propensity(ev: DataFrame, spec: FunnelSpec, as_of: dt.date, horizon_days: int = 7, back_days: int = 7) -> DataFrame:
    """Score upgrade clickers by their chance of a paid event within ``horizon_days``.

    Clicks whose whole outcome window ends before ``as_of`` are the training
    set; the clicks of the last ``horizon_days`` days are scored.
    """
    examples = upgrade_examples(ev, spec, horizon_days)
    feats = window_features(
        examples.select("user_pseudo_id", "ref_day", "paid"), device_days(ev, spec), back_days, include_ref_day=False
    )
    feats = stored_table(ev.sparkSession, feats, "click-features")
    observed = F.col("ref_day") <= F.lit(as_of - dt.timedelta(days=horizon_days + 1))
    recent = F.col("ref_day") > F.lit(as_of - dt.timedelta(days=horizon_days + 1))
    train = feats.where(observed).withColumnRenamed("paid", "label")
    score = feats.where(recent & (F.col("ref_day") < F.lit(as_of)))
    out = fit_and_score(train, score.drop("paid"))
    return out.select("user_pseudo_id", F.col("ref_day").alias("click_day"), "score")


def churn_examples(ev: DataFrame, start: dt.date, days: int) -> DataFrame:
    """Devices active in ``start .. start + days - 1``, with ref_day the window's last day."""
    rows = ev.where(F.col("user_pseudo_id").isNotNull()).withColumn("day", parse_day("event_date"))
    active = rows.where(F.col("day").between(F.lit(start), F.lit(start + dt.timedelta(days=days - 1))))
    return active.select("user_pseudo_id").distinct().withColumn("ref_day", F.lit(start + dt.timedelta(days=days - 1)))


def churn_risk(ev: DataFrame, users: DataFrame, spec: FunnelSpec, as_of: dt.date, days: int = 7) -> DataFrame:
    """Score devices active in the last ``days`` days by risk of no activity in the next ``days``.

    Training: devices active in the window before, labelled by whether they
    were inactive in the last ``days`` days. Features are the window's
    activity plus the device's age since first touch.
    """
    train_start = as_of - dt.timedelta(days=2 * days)
    ev = ev.where(F.col("shard_day") >= shard_key(train_start))  # late rows sit in later shards, never in earlier ones
    rows = ev.where(F.col("user_pseudo_id").isNotNull()).withColumn("day", parse_day("event_date"))
    dd = device_days(ev, spec)
    score_start = as_of - dt.timedelta(days=days)
    later = rows.where(F.col("day").between(F.lit(score_start), F.lit(as_of - dt.timedelta(days=1)))).select("user_pseudo_id").distinct()
    train = churn_examples(ev, train_start, days).join(later.withColumn("back", F.lit(1.0)), "user_pseudo_id", "left")
    train = train.select("user_pseudo_id", "ref_day", (1.0 - F.coalesce("back", F.lit(0.0))).alias("label"))
    score = churn_examples(ev, score_start, days)
    tenure = users.select("user_pseudo_id", "first_touch_ts")

    def with_tenure(df: DataFrame) -> DataFrame:
        out = df.join(tenure, "user_pseudo_id", "left")
        age = F.datediff("ref_day", F.to_date("first_touch_ts"))
        return out.withColumn("f_tenure_days", F.log1p(F.greatest(F.coalesce(age, F.lit(0)), F.lit(0)).cast("double"))).drop("first_touch_ts")

    train_f = stored_table(ev.sparkSession, with_tenure(window_features(train, dd, days - 1)), "churn-features")
    score_f = with_tenure(window_features(score, dd, days - 1))
    return fit_and_score(train_f, score_f).select("user_pseudo_id", F.col("score").alias("churn_risk"))
