"""Hours that differ from what is usual for them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitflow.functions.markers import id_present


def hourly_click_anomalies(actions: DataFrame, times: float = 6.0) -> DataFrame:
    """Hours whose clicks are far from usual: hour, clicks, usual_clicks, spread.

    usual_clicks is the median of the other weeks at the same hour of the
    week. An hour is reported if it is more than times the spread away from
    that; the spread is the median distance at that hour of the day, one click
    at least. Hours without clicks between the first and the last one take
    part; copies of an action count once. After the clicks are counted there
    is one row for each hour.
    """
    hour = F.date_trunc("hour", F.col("action_time").cast("timestamp_ntz"))
    counted = (actions.where(id_present("click_category_id"))
               .select("action_seq", "action_time").distinct()
               .groupBy(hour.alias("hour")).agg(F.count("action_seq").alias("n")))
    every = counted.agg(F.min("hour").alias("first"), F.max("hour").alias("last")).where(
        "first is not null").select(F.explode(F.expr("sequence(first, last, interval 1 hour)")).alias("hour"))
    hours = every.join(counted, "hour", "left").select("hour", F.coalesce("n", F.lit(0)).alias("clicks"))
    alike = (hours.groupBy(F.dayofweek("hour").alias("weekday"), F.hour("hour").alias("of_day"))
             .agg(F.sort_array(F.collect_list("clicks")).alias("all"), F.collect_list(
                 F.struct("hour", "clicks")).alias("hours"))
             .where(F.size("all") > 1)
             .select("of_day", "all", F.inline("hours")))
    at = F.array_position("all", F.col("clicks")).cast("int")
    others = F.concat(F.slice("all", 1, at - 1), F.slice("all", at + 1, F.size("all")))
    middle = lambda n: F.element_at("others", F.floor((F.size("others") + n) / 2).cast("int"))
    judged = (alike.withColumn("others", others)
              .withColumn("usual_clicks", (middle(1) + middle(2)) / 2)
              .withColumn("distance", F.abs(F.col("clicks") - F.col("usual_clicks"))))
    spreads = judged.groupBy(F.col("of_day").alias("day_hour")).agg(
        F.greatest(F.median("distance"), F.lit(1.0)).alias("spread"))
    return (judged.join(spreads, F.col("of_day") == F.col("day_hour"))
            .where(F.col("distance") > times * F.col("spread"))
            .select(F.date_format("hour", "yyyy-MM-dd HH").alias("hour"), "clicks", "usual_clicks", "spread"))
