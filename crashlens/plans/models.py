"""Statistical models fitted with Spark ML on the final collision table.

Fitting is distributed (IRLS, L-BFGS and k-means|| run as Spark jobs over
the partitions); only model parameters (a few dozen numbers) reach the
driver, and they are returned as small DataFrames. Scoring is a row-local
transform.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.dates import MONTH_NAMES, WEEKDAY_NAMES
from crashlens.functions.text import fold_vehicle
from crashlens.plans.common import over_final, over_final_and
from crashlens.plans.etl import calendar_for
from crashlens.plans.trends import calendar_days, daily_counts_on_days, rolling_counts
from crashlens.sources import staged


@over_final_and(calendar_for)
def holiday_effect_poisson(final: DataFrame, calendar: DataFrame) -> DataFrame:
    """Poisson regression of daily collisions on weekday, month and holiday.

    Days are the calendar's full years (days without collisions count 0).
    Monday and January are the baselines; a term whose indicator is constant
    over the days is not identifiable and is left out.
    """
    return fit_holiday_poisson(daily_counts_on_days(final, calendar_days(calendar)))


def fit_holiday_poisson(days: DataFrame) -> DataFrame:
    """Fit the model to ``days(day, is_public_holiday, collisions)``."""
    spark = days.sparkSession
    terms = {f"weekday_{d}": F.date_format("day", "EEEE") == d for d in WEEKDAY_NAMES[1:]}
    terms.update({f"month_{m}": F.date_format("day", "MMMM") == m for m in MONTH_NAMES[1:]})
    terms["holiday"] = F.col("is_public_holiday") == 1
    design = days.select(
        F.col("collisions").cast("double").alias("collisions"),
        *[c.cast("double").alias(name) for name, c in terms.items()],
    )
    sums = design.agg(F.count("*").alias("_n"), *[F.sum(n).alias(n) for n in terms]).first()
    schema = "term string, coef double, rate_ratio double"
    if not sums or not sums["_n"]:
        return spark.createDataFrame([], schema)
    n = sums["_n"]
    kept = [name for name in terms if 0 < (sums[name] or 0) < n]
    if not kept:
        mean = design.agg(F.avg("collisions")).first()[0]
        rows = [("intercept", math.log(mean), mean)] if mean and mean > 0 else []
        return spark.createDataFrame(rows, schema)
    assembled = VectorAssembler(inputCols=kept, outputCol="features").transform(design)
    glm = GeneralizedLinearRegression(
        family="poisson", link="log", labelCol="collisions", featuresCol="features", maxIter=100, regParam=0.0
    )
    model = glm.fit(assembled)
    rows = [("intercept", float(model.intercept), math.exp(model.intercept))]
    rows += [(name, float(c), math.exp(c)) for name, c in zip(kept, model.coefficients.toArray())]
    return spark.createDataFrame(rows, schema)


SCORE_SCHEMA = (
    "collision_id bigint, ingested_at timestamp_ntz, BoroName string, severity string, "
    "predicted_severity string, p_fatal double, p_injury double, p_no_casualty double, holdout boolean"
)
SEVERITY_CATEGORICAL = ("crash_day", "crash_month", "BoroName", "location_type", "factor", "vehicle", "hour")
SEVERITY_NUMERIC = ("vehicles", "holiday")
#: Width of the hashed features. Free text (causes, vehicle types) has no bound
#: on its distinct values; the model's size must not follow it.
SEVERITY_FEATURES = 4096


def severity_features(final: DataFrame) -> DataFrame:
    """Inputs known at report time: time, place, vehicles, causes, holiday.

    No casualty count is among them, since severity follows from those. Every
    fifth collision number is held out, with all its versions and zones.
    """
    return final.select(
        "collision_id",
        "ingested_at",
        "severity",
        *("crash_day", "crash_month", "BoroName", "location_type"),
        F.coalesce(F.col("crash_hour").cast("string"), F.lit("unknown")).alias("hour"),
        F.coalesce("contributing_factor_vehicle_1", F.lit("none")).alias("factor"),
        F.coalesce(fold_vehicle("vehicle_type_code_1"), F.lit("none")).alias("vehicle"),
        F.col("Number_of_involved_Vehicles").cast("double").alias("vehicles"),
        F.col("is_public_holiday").cast("double").alias("holiday"),
        (F.col("collision_id") % 5 == 0).alias("holdout"),
    )


@over_final
def severity_classifier(final: DataFrame) -> DataFrame:
    """Multinomial logistic regression of severity, trained on the collisions
    whose number is not divisible by 5 and scored on every row.

    Columns: collision_id, ingested_at, BoroName, severity, predicted_severity,
    p_fatal, p_injury, p_no_casualty, holdout. No rows if none can be trained on.
    """
    data = staged(severity_features(final), "severity-features")
    known = data.where(~F.col("holdout")).select("severity").distinct().orderBy("severity")
    labels = [r.severity for r in known.collect()]
    if not labels:
        return final.sparkSession.createDataFrame([], SCORE_SCHEMA)
    names = F.array(*[F.lit(x) for x in labels])
    hasher = FeatureHasher(
        inputCols=[*SEVERITY_CATEGORICAL, *SEVERITY_NUMERIC],
        categoricalCols=list(SEVERITY_CATEGORICAL),
        numFeatures=SEVERITY_FEATURES,
        outputCol="features",
    )
    hashed = hasher.transform(data)
    train = hashed.where(~F.col("holdout")).select("features", (F.array_position(names, F.col("severity")) - 1).cast("double").alias("label"))
    model = LogisticRegression(family="multinomial", maxIter=100, regParam=0.01, elasticNetParam=0.0).fit(train)
    scored = model.transform(hashed).withColumn("_p", vector_to_array("probability"))
    chance = {"Fatal": "p_fatal", "Injury": "p_injury", "No Casualty": "p_no_casualty"}
    return scored.select(
        "collision_id",
        "ingested_at",
        "BoroName",
        "severity",
        F.element_at(names, F.col("prediction").cast("int") + 1).alias("predicted_severity"),
        *[(F.col("_p")[labels.index(k)] if k in labels else F.lit(0.0)).alias(v) for k, v in chance.items()],
        "holdout",
    )


def severity_metrics(scored: DataFrame) -> DataFrame:
    """Precision and recall per severity and accuracy over the held-out rows of
    ``scored(severity, predicted_severity, holdout)``, beside the accuracy of
    always naming the severity most frequent among the rows learned from.

    No rows if no row was held out or none was learned from.
    """
    matrix = scored.groupBy("severity", "predicted_severity", "holdout").agg(F.count("*").alias("n"))
    rows_if = lambda condition: F.when(condition, F.col("n")).otherwise(0)
    right = F.col("severity") == F.col("predicted_severity")
    none = F.lit(0).cast("bigint")
    parts = F.array(
        F.struct(
            F.col("severity"), rows_if(F.col("holdout")).alias("held_out"), none.alias("predicted"),
            rows_if(F.col("holdout") & right).alias("correct"), rows_if(~F.col("holdout")).alias("learned"),
        ),
        F.struct(
            F.col("predicted_severity").alias("severity"), none.alias("held_out"), rows_if(F.col("holdout")).alias("predicted"),
            none.alias("correct"), none.alias("learned"),
        ),
    )
    counts = ("held_out", "predicted", "correct", "learned")
    per = matrix.select(F.inline(parts)).groupBy("severity").agg(*[F.sum(c).alias(c) for c in counts])
    # One row per severity from here on.
    everywhere = Window.partitionBy(F.lit(0))
    total = lambda c: F.sum(c).over(everywhere)
    usual = F.first("held_out").over(everywhere.orderBy(F.desc("learned"), "severity"))
    measured = per.select(
        "severity", "held_out", "predicted", "correct",
        F.try_divide("correct", "predicted").alias("precision"),
        F.try_divide("correct", "held_out").alias("recall"),
        F.try_divide(total("correct"), total("held_out")).alias("accuracy"),
        F.try_divide(usual, total("held_out")).alias("baseline"),
        total("learned").alias("_learned"),
    )
    return measured.where((F.col("_learned") > 0) & F.col("accuracy").isNotNull()).drop("_learned")


@over_final
def severity_classifier_metrics(final: DataFrame) -> DataFrame:
    """How well the severity model does on the collisions it did not learn from."""
    return severity_metrics(severity_classifier.report(final))


FORECAST_SCHEMA = "BoroName string, forecast_date date, horizon int, forecast double"
YEAR_DAYS = 365.2425


def _calendar_terms(day: np.ndarray, last: int, years: int) -> np.ndarray:
    """Weekday, level of each year back from ``last`` and, from one full year on, yearly season."""
    angle = 2 * np.pi * day / YEAR_DAYS
    back = np.clip((last - day) // YEAR_DAYS, 0, years)
    season = [wave(k * angle) for k in (1, 2, 3) for wave in (np.sin, np.cos)] if years else []
    return np.column_stack([day[:, None] % 7 == np.arange(7), back[:, None] == np.arange(years + 1), *season]).astype(float)


def forecast_days(daily: DataFrame, horizon: int) -> DataFrame:
    """Forecast each zone's ``horizon`` days after the last of its series
    ``daily(BoroName, crash_date, collisions)``, which has every day once.

    Weekday and yearly season are fitted by least squares to the zone's whole
    series (zero days included), around a level of its own for each year back
    from the last day; the forecast stands on the latest level. A history of
    less than a year shows no yearly season, so its weekday means are used, and
    one of less than four weeks only its mean.
    """

    def fit(series: pa.Table) -> pa.Table:
        day = series.column("day").to_numpy()
        seen = series.column("collisions").to_numpy().astype(float)
        last = int(day.max())
        ahead = np.arange(1, horizon + 1)
        if len(day) < 28:
            counts = np.full(horizon, seen.mean())
        else:
            years = int((last - int(day.min()) + 1) // YEAR_DAYS)
            weights = np.linalg.lstsq(_calendar_terms(day, last, years), seen, rcond=None)[0]
            counts = np.maximum(_calendar_terms(last + ahead, last, years) @ weights, 0.0)
        dates = pa.array((last + ahead).astype(np.int32)).cast(pa.date32())
        zone = pa.array([series.column("BoroName")[0].as_py()] * horizon, pa.string())
        return pa.table({"BoroName": zone, "forecast_date": dates, "horizon": pa.array(ahead.astype(np.int32)), "forecast": pa.array(counts)})

    series = daily.select("BoroName", F.unix_date("crash_date").alias("day"), "collisions")
    return series.groupBy("BoroName").applyInArrow(fit, FORECAST_SCHEMA)


@over_final
def daily_count_forecast(final: DataFrame, horizon: int = 28) -> DataFrame:
    """Seasonal forecast per zone for each of the next ``horizon`` days after
    the last crash date, with a Poisson 95% band."""
    fc = F.col("forecast")
    return forecast_days(rolling_counts(final), horizon).select(
        "BoroName",
        "forecast_date",
        "horizon",
        F.date_format("forecast_date", "EEEE").alias("weekday"),
        "forecast",
        F.greatest(F.lit(0.0), fc - F.lit(1.96) * F.sqrt(fc)).alias("lower_95"),
        (fc + F.lit(1.96) * F.sqrt(fc)).alias("upper_95"),
    )


@over_final
def forecast_backtest(final: DataFrame, horizon: int = 28) -> DataFrame:
    """Error of the daily forecast on the last ``horizon`` days of history, when
    nothing but the days before them is known.

    ``naive_mae`` is the error of forecasting the zone's mean of those earlier
    days. No rows if there are no earlier days.
    """
    daily = staged(rolling_counts(final).select("BoroName", "crash_date", "collisions"), "daily-counts")
    cut = F.date_sub(daily.agg(F.max("crash_date")).scalar(), horizon)
    before = daily.where(F.col("crash_date") <= cut)
    usual = before.groupBy("BoroName").agg(F.avg("collisions").alias("usual"))
    ahead = forecast_days(before, horizon).select("BoroName", F.col("forecast_date").alias("crash_date"), "forecast")
    error = F.col("forecast") - F.col("collisions")
    zone = Window.partitionBy("BoroName")
    return daily.join(ahead, ["BoroName", "crash_date"]).join(usual, "BoroName").select(
        "BoroName",
        "crash_date",
        "collisions",
        "forecast",
        error.alias("error"),
        F.avg(F.abs(error)).over(zone).alias("zone_mae"),
        F.avg(F.abs(F.col("usual") - F.col("collisions"))).over(zone).alias("naive_mae"),
    )


@over_final
def kmeans_hotspots(final: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """k-means centres of collision locations, with collisions and injuries
    per centre. Longitude is scaled by cos(latitude) so distances are
    roughly isotropic in the city."""
    pts = final.select("longitude", "latitude", "total_injured")
    if pts.isEmpty():
        return final.sparkSession.createDataFrame(
            [], "cluster_id int, center_lon double, center_lat double, collisions bigint, injured bigint"
        )
    scale = math.cos(math.radians(40.7))
    feats = pts.withColumn("_x", F.col("longitude") * F.lit(scale))
    data = VectorAssembler(inputCols=["_x", "latitude"], outputCol="features").transform(feats)
    model = KMeans(k=k, seed=seed, featuresCol="features", maxIter=50).fit(data)
    assigned = model.transform(data)
    per = assigned.groupBy(F.col("prediction").alias("cluster_id")).agg(
        F.count("*").alias("collisions"),
        F.sum("total_injured").cast("bigint").alias("injured"),
        F.avg("longitude").alias("center_lon"),
        F.avg("latitude").alias("center_lat"),
    )
    return per.select("cluster_id", "center_lon", "center_lat", "collisions", "injured")
