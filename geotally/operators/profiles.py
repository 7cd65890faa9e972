"""Profiles of places and users over the whole history.

All are two-level aggregates at most: the first level groups by the
finest key (user and location) and is combined map-side, so a hot place or
a hot user contributes one partial row per task to the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def hourly_profile(checkins: DataFrame, time_col: str = "check_in_time") -> DataFrame:
    """Visits and distinct users per location and UTC hour of day (0-23)."""
    return (checkins.where(F.col(time_col).isNotNull())
            .groupBy("location_id", F.hour(time_col).alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("num_visits"),
                 F.count_distinct("user_id").alias("distinct_users")))


def user_activity(checkins: DataFrame) -> DataFrame:
    """Per user: check-ins, distinct places, first and last visit, time spent."""
    return checkins.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("check_ins"),
        F.count_distinct("location_id").alias("distinct_locations"),
        F.min("check_in_time").alias("first_check_in"),
        F.max("check_in_time").alias("last_check_in"),
        F.sum(F.col("time_spent").cast("bigint")).alias("total_time_spent"))


def revisits(checkins: DataFrame) -> DataFrame:
    """Per location: distinct users, users who came back (two or more
    check-ins there), and the returning share."""
    per_user = (checkins.where(F.col("user_id").isNotNull())
                .groupBy("location_id", "user_id").agg(F.count(F.lit(1)).alias("_visits")))
    return (per_user.groupBy("location_id")
            .agg(F.count(F.lit(1)).alias("distinct_users"),
                 F.count(F.when(F.col("_visits") >= 2, True)).alias("returning_users"))
            .withColumn("returning_share",
                        F.col("returning_users") / F.col("distinct_users")))


def top_location_per_user(checkins: DataFrame) -> DataFrame:
    """Each user's most visited location (ties by location id ascending),
    its visits and its share of the user's check-ins.

    The ranking keeps one row per user and task before its shuffle
    (``WindowGroupLimit``), so a user with many places costs little.
    """
    from geotally.operators.ranking import top_n_per_group
    per_place = checkins.groupBy("user_id", "location_id").agg(
        F.count(F.lit(1)).alias("visits"))
    totals = per_place.groupBy("user_id").agg(F.sum("visits").alias("check_ins"))
    best = top_n_per_group(per_place, ["user_id"], [F.desc("visits"), F.asc("location_id")], 1)
    return (best.join(totals, "user_id")
            .select("user_id", "location_id", "visits", "check_ins",
                    (F.col("visits") / F.col("check_ins")).alias("share")))


def monthly_retention(checkins: DataFrame, time_col: str = "check_in_time") -> DataFrame:
    """Per month of first check-ins, how many of its users are active 0, 1, 2, ... months later."""
    active = checkins.where(F.col(time_col).isNotNull()).select(
        "user_id", F.trunc(time_col, "month").alias("month")).distinct()
    # a user has one row per month here, so these windows stay small
    first = F.min("month").over(Window.partitionBy("user_id"))
    later = F.months_between("month", "cohort_month").cast("int")
    counts = (active.withColumn("cohort_month", first)
              .groupBy("cohort_month", later.alias("months_later"))
              .agg(F.count(F.lit(1)).alias("active_users")))
    # all users of a cohort are active in its own month
    size = F.max(F.when(F.col("months_later") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_users", size).select(
        "cohort_month", "months_later", "cohort_users", "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("retention"))


def weekly_heatmap(checkins: DataFrame, time_col: str = "check_in_time") -> DataFrame:
    """Visits per location, weekday (1 for Monday to 7 for Sunday) and UTC hour."""
    return (checkins.where(F.col(time_col).isNotNull())
            .groupBy("location_id", (F.weekday(time_col) + 1).alias("weekday"), F.hour(time_col).alias("hour"))
            .agg(F.count(F.lit(1)).alias("num_visits")))


def sessions(checkins: DataFrame, gap_seconds: int, time_col: str = "check_in_time") -> DataFrame:
    """Per user, runs of check-ins that follow each other by at most ``gap_seconds``.

    Check-ins of one user in the same slot of ``gap_seconds`` always share a
    session.  So slots are aggregated first, and only slots, whose number
    depends on the time covered and not on the rows, are put in order.
    """
    gap = gap_seconds * 1_000_000
    slots = (checkins.where(F.col(time_col).isNotNull())
             .groupBy("user_id", F.floor(F.unix_micros(time_col) / gap).alias("slot"), "location_id")
             .agg(F.min(time_col).alias("first"), F.max(time_col).alias("last"), F.count(F.lit(1)).alias("n")))
    spans = slots.groupBy("user_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    order = Window.partitionBy("user_id").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order))
    starts = spans.withColumn("start", F.when(F.coalesce(pause > gap, F.lit(True)), F.col("first"))).select(
        F.col("user_id").alias("owner"), F.col("slot").alias("owner_slot"),
        F.last("start", ignorenulls=True).over(order).alias("session_start"))
    place = F.when(F.col("location_id") != "0", F.col("location_id"))
    return (slots.join(starts, F.col("user_id").eqNullSafe(F.col("owner")) & (F.col("slot") == F.col("owner_slot")))
            .groupBy("user_id", "session_start")
            .agg(F.max("last").alias("session_end"), F.sum("n").alias("check_ins"),
                 F.count_distinct(place).alias("places"))
            .select("user_id", "session_start", "session_end",
                    ((F.unix_micros("session_end") - F.unix_micros("session_start")) / 1e6).alias("length_seconds"),
                    "check_ins", "places"))


def transitions(checkins: DataFrame, time_col: str = "check_in_time") -> DataFrame:
    """How often users go from one location to another, and how many users do.

    Visits are put in order within a user's day, then the user's days are
    linked by their last and first places, so no task orders all visits of a
    busy user.
    """
    visits = checkins.where(F.col(time_col).isNotNull()).select(
        "user_id", F.to_date(time_col).alias("day"), F.col(time_col).alias("time"), "location_id").distinct()
    within = Window.partitionBy("user_id", "day").orderBy("time", "location_id")
    moves = visits.select("user_id", F.col("location_id").alias("from_location"),
                          F.lead("location_id").over(within).alias("to_location"))
    visit = F.struct("time", "location_id")
    days = visits.groupBy("user_id", "day").agg(F.min(visit)["location_id"].alias("first"),
                                                F.max(visit)["location_id"].alias("last"))
    overnight = days.select("user_id", F.col("last").alias("from_location"), F.lead("first").over(
        Window.partitionBy("user_id").orderBy("day")).alias("to_location"))
    return (moves.unionByName(overnight).where("from_location <> to_location")
            .groupBy("from_location", "to_location", "user_id").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("from_location", "to_location")
            .agg(F.sum("n").alias("moves"), F.count(F.lit(1)).alias("users")))
