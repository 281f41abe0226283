"""Forecast of completed revenue per day from past days."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailkit.plans import kpis
from retailkit.sources.storage import staged

YEAR, QUARTER = 364, 91  # whole weeks, so that every weekday counts alike


def _effect(days: DataFrame, group: str) -> DataFrame:
    """How far the ``rest`` of each group of days lies from the mean, shrunk by how much of that is noise.

    If the group means differ no more than days do by chance, every effect is 0.
    """
    groups = days.groupBy(group).agg(F.avg("rest").alias("mean"), F.count("*").alias("n"),
                                     (F.var_pop("rest") * F.count("*")).alias("squares"))
    all_groups = Window.orderBy(group).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    within = F.try_divide(F.sum("squares").over(all_groups), F.sum("n").over(all_groups) - F.count("*").over(all_groups))
    by_chance = within / F.avg("n").over(all_groups)
    share = F.greatest(F.lit(0.0), 1 - F.try_divide(by_chance, F.var_samp("mean").over(all_groups)))
    return groups.select(group, (F.coalesce(share, F.lit(0.0)) * (F.col("mean") - F.avg("mean").over(all_groups))).alias("effect"))


def _without(days: DataFrame, group: str) -> DataFrame:
    """The days with the group's effect taken out of ``rest`` and added to ``known``."""
    return days.join(F.broadcast(_effect(days.where("rest is not null"), group)), group, "left").withColumns({
        "rest": F.col("rest") - F.coalesce("effect", F.lit(0.0)),
        "known": F.col("known") + F.coalesce("effect", F.lit(0.0))}).drop("effect")


def forecast_daily_revenue(fact: DataFrame, start: date, days: int = 31) -> DataFrame:
    """Forecast and actual completed revenue of each of the ``days`` dates from ``start`` on.

    The forecast is the mean of the year before start, plus what months, weekdays and the latest
    quarter add to it. Each of the three counts only as far as it stands out from the noise, so a
    series without seasons is forecast by its mean. Nothing dated start or later is learned from.

    Revenue is first added up per date. All that follows works on one row per calendar day, in
    date order, so that repeated runs give the same forecasts. Without any past the forecast is 0.
    """
    daily = staged(kpis.daily_revenue(fact), "daily-revenue")
    first = daily.where(F.col("date_id") < F.lit(start)).agg(F.min("date_id")).first()[0] or start
    calendar = daily.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(start + timedelta(days=days - 1)))).alias("date_id"))
    back = F.datediff(F.lit(start), "date_id") - 1
    known = calendar.join(daily, "date_id", "left").select(
        "date_id", F.coalesce("daily_revenue", F.lit(0.0)).alias("actual"), F.month("date_id").alias("month"),
        F.weekday("date_id").alias("weekday"), F.greatest(F.floor(back / YEAR), F.lit(0)).alias("year"),
        F.greatest(F.floor(back / QUARTER), F.lit(0)).alias("quarter"), (back >= 0).alias("past"))
    known = staged(known.repartition(1).sortWithinPartitions("date_id"), "days")

    past = F.when(F.col("past"), F.col("actual"))
    level = F.avg(past).over(Window.partitionBy("year").orderBy("date_id").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing))
    parts = known.withColumn("known", F.coalesce(level, F.lit(0.0))).withColumn("rest", past - F.col("known"))
    for group in ("month", "weekday", "quarter"):
        parts = _without(parts, group)
    return parts.where(~F.col("past")).select(
        "date_id", F.round(F.greatest("known", F.lit(0.0)), 2).alias("forecast"), "actual").orderBy("date_id")
