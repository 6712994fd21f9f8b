"""Customer purchase analytics. Each analysis aggregates cart lines per user before joining or ranking."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import (
    MONEY_DECIMAL_TYPE,
    line_revenue,
    money_sum,
    safe_divide,
    round_to_cents,
)
from tillhouse.functions.text import UNKNOWN, label
from tillhouse.functions.times import month_start
from tillhouse.operators.calendars import get_date_span
from tillhouse.operators.ordering import add_running_totals
from tillhouse.plans.reports import RevenueBasis, line_totals
from tillhouse.storage.scratch import materialize

MAX_RFM_SCORE = 5
MAX_PLAUSIBLE_AGE = 119


def summarize_purchases(users: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each user's carts, items, line revenue and sum of reported cart totals, counting each cart once."""
    carts = lines.groupBy("user_id", "cart_id", "total_cart_value").agg(
        F.sum("quantity").alias("items"), money_sum(line_revenue()).alias("amount")
    )
    totals = carts.groupBy("user_id").agg(
        F.count_distinct("cart_id").alias("carts"),
        F.sum("items").alias("total_items"),
        F.sum("amount").cast("double").alias("line_revenue"),
        money_sum("total_cart_value").cast("double").alias("cart_revenue"),
    )
    distinct_users = users.select("user_id", "first_name", "age", "city").distinct()
    return distinct_users.join(totals, "user_id", "left").fillna(0, totals.columns)


def rank_users_by_spending(users: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each user's rank in the spending report and the cumulative share of spending through that rank."""
    totals = (
        users.select("user_id")
        .distinct()
        .join(line_totals(lines, "user_id"), "user_id", "left")
    )
    spending = totals.select(
        "user_id", round_to_cents(F.zeroifnull("amount")).alias("total_spent")
    )
    ranked = add_running_totals(
        spending,
        [F.desc("total_spent"), "user_id"],
        {"position": F.lit(1), "spent": F.col("total_spent")},
    )
    return ranked.select(
        "user_id",
        F.col("total_spent").cast("double"),
        "position",
        safe_divide(F.col("spent"), F.col("spent_overall")).alias("running_share"),
    )


def build_demographic_cube(users: DataFrame, lines: DataFrame) -> DataFrame:
    """Aggregate users, buyers, revenue and items for every combination and subtotal of city, gender and age band."""
    decade = F.col("age") - F.col("age") % 10
    age_band = F.when(
        F.col("age").between(0, MAX_PLAUSIBLE_AGE),
        F.concat(decade, F.lit("-"), decade + 9),
    )
    demographics = users.select(
        "user_id",
        label("city").alias("city"),
        label("gender").alias("gender"),
        age_band.otherwise(UNKNOWN).alias("age_band"),
    ).distinct()
    return (
        demographics.join(
            line_totals(lines, "user_id", RevenueBasis.LINE), "user_id", "left"
        )
        .cube("city", "gender", "age_band")
        .agg(
            F.count("*").alias("users"),
            F.count("line_count").alias("buyers"),
            F.zeroifnull(F.sum("amount")).cast("double").alias("revenue"),
            F.zeroifnull(F.sum("items")).alias("items"),
        )
    )


def compute_rfm_metrics(lines: DataFrame) -> DataFrame:
    """Compute each buyer's recency_days as of the table's latest date, cart frequency and exact line ``revenue``."""
    buyers = materialize(
        lines.groupBy("user_id").agg(
            F.max("load_timestamp").alias("last_bought"),
            F.count_distinct("cart_id").alias("frequency"),
            money_sum(line_revenue()).alias("revenue"),
        )
    )
    recency = F.datediff(get_date_span(buyers, "last_bought").last_day, "last_bought")
    return buyers.select(
        "user_id", recency.alias("recency_days"), "frequency", "revenue"
    )


def compute_rfm_scores(lines: DataFrame) -> DataFrame:
    """Score buyers 1 to 5 on recency, frequency and monetary value, by the share of buyers who rank strictly lower."""
    buyers = compute_rfm_metrics(lines).withColumn(
        "monetary", round_to_cents("revenue")
    )
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    scores = [
        score.alias(name)
        for name, score in zip(
            metrics, _build_quintile_scores(buyers, list(metrics.values())), strict=True
        )
    ]
    return buyers.select(
        "user_id",
        "recency_days",
        "frequency",
        F.col("monetary").cast("double"),
        *scores
    )


def build_monthly_cohorts(lines: DataFrame) -> DataFrame:
    """Group buyers into cohorts by first purchase month and return monthly active users, retention and revenue."""
    monthly_activity = lines.groupBy(
        "user_id", month_start("load_timestamp").alias("month")
    ).agg(money_sum(line_revenue()).alias("revenue"))
    cohorts = (
        monthly_activity.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(
            F.count("*").alias("active_users"),
            F.sum("revenue").cast("double").alias("revenue"),
        )
    )
    # Every user is active in their first month, so the maximum of active_users is the cohort size.
    cohort_users = F.max("active_users").over(Window.partitionBy("cohort_month"))
    return cohorts.select(
        "cohort_month",
        "months_since",
        cohort_users.alias("cohort_users"),
        "active_users",
        (F.col("active_users") / cohort_users).alias("retention"),
        "revenue",
    )


def _build_quintile_scores(df: DataFrame, metrics: list[Column]) -> list[Column]:
    """Build an exact quintile score expression per metric, collecting only each score's minimum value to the driver."""
    values = F.posexplode(
        F.array(*(metric.cast(MONEY_DECIMAL_TYPE) for metric in metrics))
    ).alias("merit", "value")
    histogram = df.select(values).groupBy("merit", "value").count()
    cumulative_counts = add_running_totals(
        histogram, ["merit", "value"], {"through": F.col("count")}
    )
    row_count = F.call_function("div", "through_overall", F.lit(len(metrics)))
    count_below = F.col("through") - F.col("count") - F.col("merit") * row_count
    score = 1 + F.call_function("div", MAX_RFM_SCORE * count_below, row_count)
    thresholds = (
        cumulative_counts.groupBy("merit", score.alias("score"))
        .agg(F.min("value").alias("least"))
        .collect()
    )

    def build_score(index: int, metric: Column) -> Column:
        eligible_scores = [
            F.when(metric >= row.least, row.score)
            for row in thresholds
            if row.merit == index
        ]
        return F.array_max(F.array(F.lit(1), *eligible_scores))

    return [build_score(index, metric) for index, metric in enumerate(metrics)]
