"""Predict each customer's probability of a repeat purchase within 30 days.

The history is split again 30 days before its end. A logistic regression is trained on features from before
that cutoff and purchase labels from after it, then applied to features computed over the full history.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.models.holdout import HORIZON, TimeSplit, split_at
from tillhouse.storage.scratch import materialize

# Time constants for exponentially decayed cart counts, which distinguish recent from older activity.
DECAY_DAYS = (30, 90)
REGULARIZATION = 0.01


def predict_repeat_purchases(split: TimeSplit) -> DataFrame:
    """Return recency_days, past_carts, bought_again and its predicted ``probability`` per user in the history.

    The held-out lines are used only for the bought_again label.
    """
    examples = materialize(
        _build_training_examples(
            split_at(split.history, split.first_held_out - HORIZON)
        )
    )
    probability = _fit_probability_expr(examples).alias("probability")
    return _build_training_examples(split).select(
        "user_id", "recency_days", "past_carts", "bought_again", probability
    )


def _fit_probability_expr(examples: DataFrame) -> Column:
    """Fit the model and return it as an expression over ``signals``, to avoid shipping it to the executors."""
    total, positives = examples.agg(F.count("*"), F.count_if("bought_again")).first()
    if positives in (0, total):
        # Training needs both classes, so fall back to the smoothed base rate.
        return F.lit((positives + 1) / (total + 2))
    train_df = examples.select(
        array_to_vector(F.col("signals")).alias("features"),
        F.col("bought_again").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=REGULARIZATION, tol=1e-4).fit(train_df)
    terms = (
        weight * F.col("signals")[index]
        for index, weight in enumerate(model.coefficients.toArray().tolist())
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def _build_training_examples(split: TimeSplit) -> DataFrame:
    """Build per-user features from before the cutoff, labelled by whether the user purchased after it."""
    age = F.col("age")
    carts = split.history.groupBy("user_id", "cart_id").agg(
        F.datediff(F.lit(split.first_held_out), F.max("load_timestamp")).alias("age")
    )
    recency = F.min(age)
    tenure = F.max(age)
    count = F.count("*")
    carts_overdue = recency * count / (tenure + HORIZON.days)
    features = [
        recency,
        tenure,
        count,
        carts_overdue,
        *(F.sum(F.exp(-age / days)) for days in DECAY_DAYS),
    ]
    user_features = carts.groupBy("user_id").agg(
        recency.alias("recency_days"),
        count.alias("past_carts"),
        F.array(*map(F.log1p, features)).alias("signals"),
    )
    holdout_buyers = (
        split.held_out.select("user_id")
        .distinct()
        .withColumn("bought_again", F.lit(True))
    )
    return user_features.join(holdout_buyers, "user_id", "left").fillna(
        False, ["bought_again"]
    )
