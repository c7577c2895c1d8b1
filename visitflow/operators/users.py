"""Users: daily activity, retention, segments and product recommendations.

An action's day is the start of its ``action_time``; late rows may be filed
under another ``date``. All of these first reduce the log to distinct rows per
user, which combine map-side, so an automated client costs no more than what
it did differently.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitflow.functions.kinds import CLICK, ORDER, PAY, action_kind
from visitflow.functions.markers import id_present


def _user_days(actions: DataFrame) -> DataFrame:
    """Distinct (user_id, day); day is a date."""
    day = F.substring("action_time", 1, 10).cast("date")
    return actions.select("user_id", day.alias("day")).where(F.col("day").isNotNull()).distinct()


def active_users_by_day(actions: DataFrame) -> DataFrame:
    """Daily, weekly and monthly active users and new users of every calendar day.

    A user counts in the 7-day (30-day) number from an active day until 7 (30)
    days later or their next active day, whichever comes first. So each
    active day adds one entry and one exit, and a running sum over the
    calendar gives the distinct users without comparing days with each other.
    """
    days = _user_days(actions)
    w = Window.partitionBy("user_id").orderBy("day")
    known = F.col("user_id").isNotNull().cast("int")
    timed = days.select(
        "day", known.alias("one"), F.lead("day").over(w).alias("next"),
        (known * F.lag("day").over(w).isNull().cast("int")).alias("new"))

    def change(day: Column, active: Column, week: Column, month: Column, new: Column) -> Column:
        return F.struct(day.alias("day"), active.alias("active"), week.alias("week"),
                        month.alias("month"), new.alias("new"))

    one, none = F.col("one"), F.lit(0)
    changes = timed.select(F.inline(F.array(
        change(F.col("day"), one, one, one, F.col("new")),
        change(F.least(F.date_add("day", 7), "next"), none, -one, none, none),
        change(F.least(F.date_add("day", 30), "next"), none, none, -one, none),
    )))
    # From here on there is one row per calendar day.
    per_day = changes.groupBy("day").agg(*[F.sum(c).alias(c)
                                           for c in ("active", "week", "month", "new")])
    calendar = days.agg(F.min("day").alias("a"), F.max("day").alias("b")).where(
        F.col("a").isNotNull()).select(F.explode(F.sequence("a", "b")).alias("day"))
    so_far = Window.orderBy("day")
    number = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    return calendar.join(per_day, "day", "left").select(
        F.col("day").cast("string").alias("day"),
        number(F.col("active")).alias("active_users"),
        number(F.sum("week").over(so_far)).alias("active_7d"),
        number(F.sum("month").over(so_far)).alias("active_30d"),
        number(F.col("new")).alias("new_users"))


def user_retention(actions: DataFrame) -> DataFrame:
    """Of the users first seen on a day, the share active each number of days later."""
    days = _user_days(actions).where(F.col("user_id").isNotNull())
    first = F.min("day").over(Window.partitionBy("user_id"))
    counts = (
        days.select(first.alias("cohort"), "day").groupBy("cohort", "day")
        .agg(F.count(F.lit(1)).alias("active_users"))
        .withColumn("day_number", F.datediff("day", "cohort").cast("bigint")))
    size = F.first("active_users").over(Window.partitionBy("cohort").orderBy("day_number"))
    return counts.withColumn("cohort_size", size).select(
        F.col("cohort").cast("string").alias("cohort_day"), "day_number", "cohort_size",
        "active_users", (F.col("active_users") / F.col("cohort_size")).alias("retention"))


#: Starts of the segmentation; the best result counts.
SEGMENT_STARTS = 8

#: Profiles that a task of the segmentation handles.
PROFILES_PER_TASK = 50_000


def user_segments(actions: DataFrame, k: int = 5) -> DataFrame:
    """Users in k segments by how much they visit, click, order and pay.

    k-means over ln(1 + count) of a user's sessions, clicks, orders and pays.
    Users with equal counts are one weighted point, so the fit runs over
    the different profiles, not the users. Segments are numbered from 1.
    """
    kinds = (CLICK, ORDER, PAY)
    distinct = actions.where(F.col("user_id").isNotNull()).select(
        "user_id", "session_id", "action_seq", action_kind().alias("kind")).distinct()
    per_session = distinct.groupBy("user_id", "session_id").agg(
        *[F.count_if(F.col("kind") == kind).alias(kind) for kind in kinds])
    users = per_session.groupBy("user_id").agg(
        F.count("session_id").alias("sessions"), *[F.sum(kind).alias(kind) for kind in kinds])
    counts = ["sessions", *kinds]
    logs = [f"log_{c}" for c in counts]
    profiles = (
        users.groupBy(*counts).agg(F.count(F.lit(1)).cast("double").alias("users"))
        .select("*", *[F.log1p(c).alias(log) for c, log in zip(counts, logs)])).cache()
    if not (size := profiles.count()):
        return users.select("user_id", F.lit(1).cast("bigint").alias("segment"))
    # The fit passes over the profiles many times, so tasks should not be tiny.
    points = VectorAssembler(inputCols=logs, outputCol="features").transform(
        profiles.coalesce(size // PROFILES_PER_TASK + 1)).cache()
    fits = [KMeans(k=k, seed=seed, weightCol="users", maxIter=100, tol=1e-6).fit(points)
            for seed in range(SEGMENT_STARTS)]
    best = min(fits, key=lambda model: model.summary.trainingCost)
    segments = best.transform(points).select(
        *counts, (F.col("prediction") + 1).cast("bigint").alias("segment"))
    return users.join(segments, counts).select("user_id", "segment")


def recommend_products(actions: DataFrame, n: int = 10, tastes: int = 20) -> DataFrame:
    """Up to n products per user that the user has not clicked but similar users have.

    Users are similar if they click the same categories: k-means over those
    puts each user into one of ``tastes`` groups. A group ranks its products by
    how many of its users clicked them. A user who clicked c products finds n
    new ones among the first c + n of the ranking, so the rows looked at grow
    with the clicks and the users, not with users times products. Users who
    have clicked nothing get the products that most users clicked.

    Columns: user_id, rank (from 1), product_id, score, the share of the
    user's group that clicked the product, or of all users with clicks.
    """
    clicks = actions.where(F.col("user_id").isNotNull() & id_present("click_category_id"))
    liked = clicks.select("user_id", F.col("click_category_id").cast("string").alias("c"))
    profiles = liked.distinct().groupBy("user_id").agg(F.collect_list("c").alias("categories"))
    hashed = HashingTF(inputCol="categories", outputCol="hashed", numFeatures=512).transform(profiles)
    points = Normalizer(inputCol="hashed", outputCol="features").transform(hashed).select(
        "user_id", "features")
    kinds = profiles.select(F.array_sort("categories")).distinct().limit(2).count()
    if not kinds:
        return points.selectExpr("user_id", "0 AS rank", "0L AS product_id", "0D AS score")
    if kinds == 1:  # k-means fails if all points are the same
        groups = points.select("user_id", F.lit(0).alias("taste"))
    else:
        groups = KMeans(k=tastes, seed=1).fit(points).transform(points).select(
            "user_id", F.col("prediction").alias("taste"))

    clicked = clicks.where(id_present("click_product_id")).select(
        "user_id", F.col("click_product_id").alias("product_id")).distinct()
    members = groups.groupBy("taste").agg(F.count(F.lit(1)).alias("members"))
    best_first = Window.partitionBy("taste").orderBy(F.desc("fans"), "product_id")
    ranking = (
        clicked.join(groups, "user_id").groupBy("taste", "product_id")
        .agg(F.count(F.lit(1)).alias("fans"))
        .withColumn("place", F.row_number().over(best_first))
        .join(members, "taste")
        .select("taste", "place", "product_id", (F.col("fans") / F.col("members")).alias("score")))
    seen = clicked.groupBy("user_id").agg(F.count(F.lit(1)).alias("seen"))
    places = F.sequence(F.lit(1), (F.coalesce("seen", F.lit(0)) + n).cast("int"))
    offered = (
        groups.join(seen, "user_id", "left")
        .select("user_id", "taste", F.explode(places).alias("place"))
        .join(ranking, ["taste", "place"])
        .join(clicked, ["user_id", "product_id"], "left_anti"))
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy("place"))
    columns = ["user_id", "rank", "product_id", "score"]
    known = offered.withColumn("rank", rank).where(F.col("rank") <= n).select(columns)

    popular = (
        clicked.groupBy("product_id").agg(F.count(F.lit(1)).alias("fans"))
        .orderBy(F.desc("fans"), "product_id").limit(n)
        .select("product_id", (F.col("fans") / F.lit(groups.count())).alias("score"),
                F.row_number().over(Window.orderBy(F.desc("fans"), "product_id")).alias("rank")))
    newcomers = (
        actions.where(F.col("user_id").isNotNull()).select("user_id").distinct()
        .join(groups, "user_id", "left_anti")
        .select("user_id", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("rank")))
    return known.unionByName(newcomers.join(popular, "rank").select(columns))


def time_to_first_order(actions: DataFrame) -> DataFrame:
    """The share of users who have ordered after each number of days since they first came.

    Columns: day_number, at_risk (users watched that long who had not ordered
    before), first_orders, ordered_share. Users who came late are counted for
    as long as the log covers them (the product-limit estimate). Per user only
    the first day and the first order's day are kept.
    """
    day = F.substring("action_time", 1, 10).cast("date")
    users = actions.groupBy("user_id").agg(
        F.min(day).alias("first"), F.max(day).alias("last"),
        F.min(F.when(action_kind() == ORDER, day)).alias("ordered"))
    joined = users.groupBy("first", "ordered").agg(  # from here on rows are days, not users
        F.count(F.lit(1)).alias("users"), F.max("last").alias("last"))
    end = F.coalesce("ordered", F.max("last").over(Window.partitionBy()))
    waits = joined.withColumn("wait", F.datediff(end, "first")).groupBy("wait").agg(
        F.sum("users").alias("users"), F.sum(F.when(F.col("ordered").isNotNull(), F.col("users"))).alias("orders"))
    every = waits.agg(F.max("wait").alias("longest")).where("longest is not null").select(
        F.explode(F.expr("sequence(0, longest)")).alias("day_number"))
    days = every.join(waits, F.col("day_number") == F.col("wait"), "left").select(
        F.col("day_number").cast("bigint").alias("day_number"),
        F.coalesce("users", F.lit(0)).alias("users"), F.coalesce("orders", F.lit(0)).alias("first_orders"))
    on, so_far = Window.orderBy(F.desc("day_number")), Window.orderBy("day_number")
    staying = 1 - F.col("first_orders") / F.col("at_risk")
    return days.withColumn("at_risk", F.sum("users").over(on)).select(
        "day_number", "at_risk", "first_orders", (1 - F.product(staying).over(so_far)).alias("ordered_share"))
