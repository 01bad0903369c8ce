"""Forecast daily users per view with a damped trend and multiplicative weekly seasonality."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.dates import ONE_DAY, DateRange
from footfall.operators.report import build_report
from footfall.plans.run import AD_HOC_RUN, Run
from footfall.sources.hits import read_hits
from footfall.sources.tables import DataDir

# Upper and lower bounds for clipping daily users, as multiples of the rolling median.
_PEAK, _SLUMP = 1.5, 1 / 3
# Pseudo-count that shrinks the seasonal factor of a rarely observed weekday towards one.
_PRIOR_DAYS = 1
# Ridge penalty that shrinks the slope towards zero; equivalent to two weeks of flat history.
_PRIOR_SPREAD = 200
# Weekly seasonality changes much more slowly than the level.
_SEASONALITY_HALF_LIFE_DAYS = 365

HALF_LIFE_DAYS = 28
DAMPING_DAYS = 84


def fit_trends(daily_users: DataFrame, half_life: float = HALF_LIFE_DAYS) -> DataFrame:
    """Fit each view's `level` at `last_day`, daily `slope` and day-of-week seasonal `factors`.

    Uses the full history, with weights that halve every `half_life` days. Outliers relative to a
    centered two-week rolling median are clipped and down-weighted proportionally, so a one-day
    sales spike skews neither trend nor seasonality. Days without hits are treated as missing data.
    """
    view_window = Window.partitionBy("view_name")
    rolling_users = F.sort_array(
        F.collect_list("users").over(view_window.orderBy("day").rangeBetween(-7, 7))
    )
    dow_window = Window.partitionBy("view_name", F.pmod("day", F.lit(7)))
    seasonal_decay = F.pow(
        0.5,
        (F.col("age") - F.min("age").over(dow_window)) / _SEASONALITY_HALF_LIFE_DAYS,
    )
    observed_days = F.count("*").over(dow_window)
    lift_sum = F.sum(F.expr("lasting * lift")).over(dow_window) / F.avg("lasting").over(
        dow_window
    )
    weighted_days = (
        daily_users.withColumn("day", F.unix_date("date"))
        .withColumn("last_day", F.max("day").over(view_window))
        .withColumn("age", F.expr("double(last_day - day)"))
        .withColumn("around", rolling_users)
        .withColumn("usual", F.expr("around[int(size(around) / 2)]"))
        .withColumn(
            "lift", F.expr(f"greatest(least(users / usual, {_PEAK}), {_SLUMP})")
        )
        .withColumn("trust", F.expr("exp(-abs(ln(users / (usual * lift))))"))
        .withColumn("weight", F.col("trust") * F.pow(0.5, F.col("age") / half_life))
        .withColumn("lasting", F.col("trust") * seasonal_decay)
        .withColumn("factor", (lift_sum + _PRIOR_DAYS) / (observed_days + _PRIOR_DAYS))
        .withColumn("steady", F.expr("usual * lift / factor"))
    )

    def weighted_mean(column: str) -> str:
        return f"(sum(weight * {column}) / sum(weight))"

    def comoment_with_age(column: str) -> str:
        return f"(sum(weight * age * {column}) - sum(weight * age) * {weighted_mean(column)})"

    slope = f"-{comoment_with_age('steady')} / ({comoment_with_age('age')} + {_PRIOR_SPREAD})"
    factors = ", ".join(
        f"coalesce(max(if(pmod(day, 7) = {n}, factor, NULL)), 1)" for n in range(7)
    )
    return weighted_days.groupBy("view_name", "last_day").agg(
        F.expr(
            f"{weighted_mean('steady')} + {slope} * {weighted_mean('age')} AS level"
        ),
        F.expr(f"{slope} AS slope"),
        F.expr(f"array({factors}) AS factors"),
    )


def forecast(
    trends: DataFrame, days: DateRange, damping: float = DAMPING_DAYS
) -> DataFrame:
    """Return `forecast_users` per view and date. The slope decays by 1/e every `damping` days."""
    dates = F.explode(F.sequence(F.lit(days.first), F.lit(days.last)))
    trend = f"level - slope * {damping} * expm1((last_day - unix_date(date)) / double({damping}))"
    return trends.withColumn("date", dates).selectExpr(
        "view_name",
        "date",
        f"greatest({trend}, 0) * factors[pmod(unix_date(date), 7)] AS forecast_users",
    )


def daily_users_forecast(
    spark: SparkSession,
    data_dir: DataDir,
    run: Run = AD_HOC_RUN,
    cutoff: dt.date | None = None,
    horizon: int = 14,
    half_life: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Forecast `horizon` days starting at `cutoff` from earlier hits only, and join the actuals.

    Defaults to the most recent settled days, so the forecast can be backtested.
    """
    cutoff = cutoff or run.settled - (horizon - 1) * ONE_DAY
    train_range = DateRange(last=cutoff - ONE_DAY)
    forecast_range = DateRange(cutoff, train_range.last + horizon * ONE_DAY)
    history, actuals = (
        build_report(read_hits(spark, data_dir, days), ["view_name", "date"], ["users"])
        for days in (train_range, forecast_range)
    )
    return (
        forecast(fit_trends(history, half_life), forecast_range)
        .join(
            actuals.withColumnRenamed("users", "actual_users"),
            ["view_name", "date"],
            "left",
        )
        .fillna({"actual_users": 0})
    )
