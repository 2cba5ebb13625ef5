"""The save forecast on held-out days: close to what happened, and better than the mean where days differ by a rule."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stepwise import jobs
from stepwise.operators import forecast, trends


def test_held_out_week(spark, sf01):
    c = jobs.context(spark, sf01, dt.date(2027, 1, 10), with_periods=False)
    daily = trends.daily_step_counts(c.events, c.spec).where(F.col("step_no") == 4).select("event_day", "users")
    actual = {r["event_day"]: r["users"] for r in daily.collect()}
    cut = dt.date(2027, 1, 3)
    got = forecast.weekly_trend_forecast(daily, cut, horizon=7).collect()
    assert len(got) == 7 and all(r["trained_days"] == sum(day < cut for day in actual) for r in got)
    train = [users for day, users in actual.items() if day < cut]
    mean = sum(train) / len(train)
    errors = [abs(r["forecast_users"] - actual[r["forecast_day"]]) for r in got]
    naive = [abs(mean - actual[r["forecast_day"]]) for r in got]
    assert sum(errors) / 7 <= 0.25 * mean
    assert sum(errors) <= 1.5 * sum(naive)
    assert all(r["lower"] <= r["forecast_users"] <= r["upper"] for r in got)


def test_beats_the_mean_on_a_series_with_trend_and_weekdays(spark):
    """A made-up series: growth, quiet weekends and a little noise; the last week is held out."""
    cut = dt.date(2026, 6, 1)
    users = {cut + dt.timedelta(days=k): 500 + 2 * k - 90 * ((cut + dt.timedelta(days=k)).weekday() >= 5) + k * k % 7 for k in range(-100, 7)}
    daily = spark.createDataFrame(list(users.items()), "event_day date, users long")
    got = {r["forecast_day"]: r["forecast_users"] for r in forecast.weekly_trend_forecast(daily, cut).collect()}
    mean = sum(n for day, n in users.items() if day < cut) / 100
    assert len(got) == 7
    assert sum(abs(n - users[day]) for day, n in got.items()) < 0.2 * sum(abs(mean - users[day]) for day in got)


def test_job_forecasts_from_the_report_date(spark, sf01):
    rows = jobs.daily_save_forecast(spark, sf01).orderBy("forecast_day").collect()
    assert [r["forecast_day"] for r in rows] == [dt.date(2027, 1, 10) + dt.timedelta(days=k) for k in range(7)]
