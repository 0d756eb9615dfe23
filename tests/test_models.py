from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from crashlens.plans import models
from crashlens.plans.etl import final_collisions


@pytest.fixture(scope="module")
def final(spark, odd):
    return final_collisions(spark, odd, start_year=2015).cache()


def test_classifier_learns_a_planted_rule(final):
    # Severity made a function of location type, so a fitted model must recover it on held-out rows.
    planted = final.withColumn(
        "severity",
        F.when(F.col("location_type") == "intersection", "Injury")
        .when(F.col("location_type") == "mid_block", "No Casualty")
        .otherwise("Fatal"),
    )
    scored = models.severity_classifier.report(planted)
    held = scored.where("holdout").agg(F.avg((F.col("severity") == F.col("predicted_severity")).cast("double"))).first()[0]
    assert held > 0.98
    assert scored.count() == planted.count()


def test_classifier_beats_nothing_worse_than_majority(final):
    scored = models.severity_classifier.report(final).where("holdout").cache()
    n = scored.count()
    majority = scored.groupBy("severity").count().agg(F.max("count")).first()[0] / n
    acc = scored.agg(F.avg((F.col("severity") == F.col("predicted_severity")).cast("double"))).first()[0]
    assert acc >= majority - 0.02
    probs = scored.select((F.col("p_fatal") + F.col("p_injury") + F.col("p_no_casualty")).alias("s")).collect()
    assert all(abs(r.s - 1) < 1e-6 for r in probs)


def test_kmeans_recovers_separated_centres(spark):
    rnd = random.Random(5)
    centres = [(-74.0, 40.6), (-73.8, 40.8), (-73.95, 40.9)]
    rows = []
    for cx, cy in centres:
        for _ in range(200):
            rows.append((cx + rnd.gauss(0, 0.003), cy + rnd.gauss(0, 0.003), 1))
    pts = spark.createDataFrame(rows, "longitude double, latitude double, total_injured long")
    out = models.kmeans_hotspots.report(pts, k=3).collect()
    assert sorted(r.collisions for r in out) == [200, 200, 200]
    for cx, cy in centres:
        assert min(math.hypot(r.center_lon - cx, r.center_lat - cy) for r in out) < 0.002


def test_poisson_recovers_planted_effects(spark):
    # Invented daily counts with a planted holiday effect of exp(0.5) and a Saturday effect of exp(-0.3).
    start = dt.date(2021, 1, 1)
    rows = []
    for i in range(3 * 365):
        day = start + dt.timedelta(days=i)
        holiday = 1 if (day.month, day.day) in {(1, 1), (7, 4), (12, 25), (11, 11)} else 0
        rate = 40.0 * math.exp(0.5 * holiday - 0.3 * (day.weekday() == 5))
        rows.append((day, holiday, round(rate)))
    days = spark.createDataFrame(rows, "day date, is_public_holiday int, collisions long")
    coef = {r.term: r.coef for r in models.fit_holiday_poisson(days).collect()}
    assert abs(coef["holiday"] - 0.5) < 0.03
    assert abs(coef["weekday_Saturday"] + 0.3) < 0.03
    assert abs(coef["intercept"] - math.log(40)) < 0.03
    assert abs(coef["month_July"]) < 0.03


def test_forecast_of_a_short_history_is_its_weekday_mean(final):
    end = final.agg(F.max("crash_date")).first()[0]
    short = final.where(F.col("crash_date") > F.lit(end - dt.timedelta(days=300)))
    rows = short.select("BoroName", "crash_date").collect()
    daily = defaultdict(int)
    for r in rows:
        daily[(r.BoroName, r.crash_date)] += 1
    first, last = min(r.crash_date for r in rows), max(r.crash_date for r in rows)
    out = models.daily_count_forecast.report(short).collect()
    assert len(out) == 28 * len({r.BoroName for r in rows})
    assert {f.forecast_date for f in out} == {last + dt.timedelta(days=k) for k in range(1, 29)}
    for f in out:
        days = [last - dt.timedelta(days=k) for k in range((last - first).days + 1)]
        days = [d for d in days if d.weekday() == f.forecast_date.weekday()]
        expected = sum(daily.get((f.BoroName, d), 0) for d in days) / len(days)
        assert abs(f.forecast - expected) < 1e-9


def test_forecast_follows_a_planted_yearly_season(spark):
    # Invented counts: a yearly wave, fewer on Sundays, and a lower level in the last year.
    def rate(day):
        return 30 + 15 * math.sin(2 * math.pi * day.timetuple().tm_yday / 365.25) - 6 * (day.weekday() == 6)

    last = dt.date(2023, 3, 31)
    days = [last - dt.timedelta(days=k) for k in range(4 * 365)]
    counts = [("Bronx", d, round(rate(d) + 10 * (k >= 365))) for k, d in enumerate(days)]
    made = spark.createDataFrame(counts, "BoroName string, crash_date date, n int").select("BoroName", "crash_date", F.explode(F.sequence(F.lit(1), "n")))
    out = models.daily_count_forecast.report(made, horizon=90).collect()
    assert len(out) == 90
    assert max(abs(f.forecast - rate(f.forecast_date)) for f in out) < 1.5


def test_severity_metrics_of_known_predictions(spark):
    F_, I, N = "Fatal", "Injury", "No Casualty"
    held = [(N, N)] * 5 + [(I, N)] * 2 + [(I, I)] + [(N, I)] + [(F_, N)]
    rows = [(*r, True) for r in held] + [(I, I, False)] * 3 + [(N, I, False)] * 3
    scored = spark.createDataFrame(rows, "severity string, predicted_severity string, holdout boolean")
    got = {r.severity: tuple(r)[1:] for r in models.severity_metrics(scored).collect()}
    # Injury and No Casualty were learned from equally often; the first by code point is the usual guess.
    assert got == {
        F_: (1, 0, 0, None, 0.0, 0.6, 0.3),
        I: (3, 2, 1, 0.5, 1 / 3, 0.6, 0.3),
        N: (6, 8, 5, 5 / 8, 5 / 6, 0.6, 0.3),
    }
    assert models.severity_metrics(scored.where("holdout")).isEmpty()
    assert models.severity_metrics(scored.where("not holdout")).isEmpty()


def test_severity_metrics_of_the_model(final):
    rows = models.severity_classifier_metrics.report(final).collect()
    n = final.where("collision_id % 5 = 0").count()
    assert sum(r.held_out for r in rows) == sum(r.predicted for r in rows) == n
    assert rows[0].accuracy >= rows[0].baseline - 0.02 - 2 / math.sqrt(n)
    few = final.limit(40).withColumn("severity", F.when(F.col("collision_id") % 5 == 0, "Fatal").otherwise("Injury"))
    assert {r.predicted for r in models.severity_classifier_metrics.report(few).collect() if r.severity == "Fatal"} <= {0}


def test_backtest_knows_nothing_of_the_days_it_is_judged_on(spark, final):
    tested = models.forecast_backtest.report(final).collect()
    last = final.agg(F.max("crash_date")).first()[0]
    start = last - dt.timedelta(days=27)
    assert {r.crash_date for r in tested} == {start + dt.timedelta(days=k) for k in range(28)}
    # The last days are emptied but for one collision per zone, which keeps the end of the history.
    emptied = final.where(F.col("crash_date") < F.lit(start)).unionByName(final.dropDuplicates(["BoroName"]).withColumn("crash_date", F.lit(last)))
    again = {(r.BoroName, r.crash_date): r.forecast for r in models.forecast_backtest.report(emptied).collect()}
    assert {(r.BoroName, r.crash_date): r.forecast for r in tested} == pytest.approx(again)
    zones = {r.BoroName: (r.zone_mae, r.naive_mae) for r in tested}
    mean = lambda k: sum(z[k] for z in zones.values()) / len(zones)
    assert mean(0) <= 1.25 * mean(1) + 0.1
    for name, (mae, _) in zones.items():
        errors = [abs(r.forecast - r.collisions) for r in tested if r.BoroName == name]
        assert mae == pytest.approx(sum(errors) / 28)
    assert models.forecast_backtest.report(final.where(F.col("crash_date") >= F.lit(start))).isEmpty()
