"""Short-horizon forecast of a daily series: linear trend plus weekday effect.

The model is fitted on every complete day before the report date: a
least-squares line over day number, then the mean residual of each weekday. The
forecast for a day is line + weekday effect, with a band of +-1.96 residual
standard deviations. The series has one row per day, so the windows that spread
the fitted sums over those rows hold no event rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def weekly_trend_forecast(daily: DataFrame, as_of: dt.date, horizon: int = 7) -> DataFrame:
    """``daily`` (event_day, users) -> forecast for ``as_of .. as_of + horizon - 1``."""
    train = daily.where(F.col("event_day") < F.lit(as_of)).select(
        F.datediff("event_day", F.lit(as_of)).alias("t"),
        F.dayofweek("event_day").alias("dow"),
        F.col("users").cast("double").alias("y"),
    )
    whole = Window.partitionBy(F.lit(0))
    n = F.count("y").over(whole)
    st, sy = F.sum("t").over(whole), F.sum("y").over(whole)
    sty, stt = F.sum(F.col("t") * F.col("y")).over(whole), F.sum(F.col("t") * F.col("t")).over(whole)
    den = n * stt - st * st
    slope = F.when(den != 0, (n * sty - st * sy) / den).otherwise(F.lit(0.0))
    fitted = train.withColumn("b", slope).withColumn("a", (sy - F.col("b") * st) / n).withColumn("n", n)
    fitted = fitted.withColumn("resid", F.col("y") - (F.col("a") + F.col("b") * F.col("t")))
    effects = F.array(*[F.coalesce(F.avg(F.when(F.col("dow") == d, F.col("resid"))), F.lit(0.0)) for d in range(1, 8)])
    model = fitted.groupBy("a", "b", "n").agg(F.stddev_pop("resid").alias("sd"), effects.alias("effects"))
    days = F.sequence(F.lit(as_of), F.lit(as_of + dt.timedelta(days=horizon - 1)))
    out = model.select("*", F.explode(days).alias("forecast_day")).withColumn("dow", F.dayofweek("forecast_day"))
    line = F.col("a") + F.col("b") * F.datediff("forecast_day", F.lit(as_of))
    out = out.withColumn("forecast_users", line + F.element_at("effects", F.col("dow")))
    band = 1.96 * F.coalesce(F.col("sd"), F.lit(0.0))
    return out.select(
        "forecast_day",
        ((F.col("dow") + 5) % 7 + 1).alias("weekday"),
        "forecast_users",
        (F.col("forecast_users") - band).alias("lower"),
        (F.col("forecast_users") + band).alias("upper"),
        F.col("n").cast("int").alias("trained_days"),
    )
