"""User analytics: cohort retention, active users, RFM scoring and identity resolution."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmill.functions.funnel import is_purchase
from clickmill.functions.numbers import exact_sum, percent
from clickmill.functions.times import REPORTING_MONTH, week_start
from clickmill.graphs.components import connected_components
from clickmill.scaling.joins import lookup_join
from clickmill.scaling.quantiles import exact_percentiles
from clickmill.session import materialize

REPORTING_DATE = REPORTING_MONTH.last + timedelta(days=1)


def cohort_retention(events: DataFrame) -> DataFrame:
    """Compute weekly active users, buyers and retention, with cohorts based on first active week."""
    user_weeks = (
        events.filter(F.col("event_date").isNotNull())
        .groupBy("user_id", week_start("event_date").alias("week"))
        .agg(F.bool_or(is_purchase()).alias("bought"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    )
    week_no = (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_no")
    return (
        user_weeks.groupBy("cohort_week", week_no)
        .agg(F.count("*").alias("active_users"), F.count_if("bought").alias("buyers"))
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_week")),
        )
        .select("cohort_week", "week_no", "cohort_users", "active_users", "buyers")
        .withColumn("retention_pct", percent("active_users", "cohort_users"))
    )


def rolling_active_users(events: DataFrame) -> DataFrame:
    """Compute exact new, daily, 7-day and 28-day active user counts for each date.

    A user enters the rolling window on each active day and exits when the window expires or on
    their next active day, whichever comes first. A running sum of entries minus exits avoids
    exploding every active day into 28 windows.
    """
    event_date = F.col("event_date")
    user_window = Window.partitionBy("user_id").orderBy(event_date)
    user_days = (
        events.filter(event_date.isNotNull())
        .select("user_id", event_date)
        .distinct()
        .withColumns(
            {
                "is_new": F.row_number().over(user_window) == 1,
                "next": F.lead(event_date).over(user_window),
            }
        )
    )

    def build_change(kind: Column, effective_date: Column) -> Column:
        return F.struct(effective_date.alias("event_date"), kind.alias("kind"))

    def build_exit(days: int) -> Column:
        return build_change(
            F.lit(f"exit_{days}"), F.least(F.date_add(event_date, days), "next")
        )

    entry = build_change(F.when(F.col("is_new"), "new").otherwise("back"), event_date)
    kind = F.col("kind")
    daily_changes = (
        user_days.select(F.inline(F.array(entry, build_exit(7), build_exit(28))))
        .groupBy(event_date)
        .agg(
            F.count_if(kind.isin("new", "back")).alias("users_1d"),
            F.count_if(kind == "new").alias("new_users"),
            *(
                F.count_if(kind == f"exit_{days}").alias(f"exit_{days}")
                for days in (7, 28)
            ),
        )
    )
    rolling_counts = (
        F.sum(F.col("users_1d") - F.col(f"exit_{days}"))
        .over(Window.orderBy(event_date))
        .alias(f"users_{days}d")
        for days in (7, 28)
    )
    return (
        daily_changes.select(event_date, "users_1d", "new_users", *rolling_counts)
        .filter(F.col("users_1d") > 0)
        .withColumn("stickiness", F.col("users_1d") / F.col("users_28d"))
    )


def rfm_scores(events: DataFrame, as_of: date = REPORTING_DATE) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and spend before ``as_of``.

    A score increases by one for every 20% of buyers with a strictly worse value. This is equivalent
    to exceeding a quintile boundary, so twelve cut points replace a global ranking of buyers.
    """
    buyers = materialize(
        events.filter(is_purchase() & (F.col("event_date") < as_of))
        .groupBy("user_id")
        .agg(
            F.datediff(F.lit(as_of), F.max("event_date")).alias("recency_days"),
            F.count("*").alias("purchases"),
            exact_sum("price").alias("spend"),
        )
    )
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("purchases"),
        "m_score": F.col("spend"),
    }
    quintiles = {f"p{percentage}": percentage for percentage in (20, 40, 60, 80)}
    long_form = buyers.withColumns(metrics).unpivot([], list(metrics), "score", "merit")
    quintile_rows = exact_percentiles(
        long_form, ["score"], "merit", quintiles
    ).collect()
    cutoffs = {score: values for score, *values in quintile_rows}
    return buyers.withColumns(
        {
            score: sum(
                ((metric > cutoff).cast("int") for cutoff in cutoffs.get(score, [])),
                F.lit(1),
            )
            for score, metric in metrics.items()
        }
    )


def linked_users(events: DataFrame) -> DataFrame:
    """Group users into connected components linked by shared session tokens."""
    user_tokens = materialize(events.select("user_id", "user_session").distinct())
    # Link each token's users to its lowest user ID, giving one edge per user instead of all pairs.
    shared_tokens = (
        user_tokens.filter(F.col("user_session") != "")
        .groupBy("user_session")
        .agg(F.min("user_id").alias("parent"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    edges = (
        lookup_join(user_tokens, shared_tokens, ["user_session"])
        .filter(F.col("user_id") != F.col("parent"))
        .select(F.col("user_id").alias("node"), "parent")
    )
    non_root_users = connected_components(edges).toDF("user_id", "group_id")
    group_sizes = non_root_users.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    members = (
        user_tokens.select("user_id", F.col("user_id").alias("group_id"))
        .unionByName(non_root_users)
        .groupBy("user_id")
        .agg(F.min("group_id").alias("group_id"))
    )
    return lookup_join(members, group_sizes, ["group_id"], "left").fillna(
        1, ["group_size"]
    )
