"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.customers import compute_rfm_metrics
from tillhouse.session import run_concurrently

FEATURES = ("log_recency", "log_carts", "log_revenue")
# A single run can converge to a poor local optimum, such as a cluster containing only the walk-in account.
NUM_RESTARTS = 3


def segment_buyers(lines: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each buyer's RFM features and ``segment``, clustering on non-constant features scaled to unit variance."""
    buyers = compute_rfm_metrics(lines).select(
        "user_id",
        F.log1p("recency_days").alias("log_recency"),
        F.log1p("frequency").alias("log_carts"),
        F.log1p(F.greatest("revenue", F.lit(0))).alias("log_revenue"),
    )
    count, *stddevs = buyers.agg(F.count("*"), *map(F.stddev_pop, FEATURES)).first()
    if not count:
        return buyers.withColumn("segment", F.lit(0))
    scaled = [
        F.col(name) / stddev if stddev else F.lit(0.0)
        for name, stddev in zip(FEATURES, stddevs, strict=True)
    ]
    features_df = buyers.withColumn("features", array_to_vector(F.array(*scaled)))

    def fit(seed: int) -> KMeansModel:
        # The default solver fails when there are fewer distinct points than clusters.
        return KMeans(
            k=num_segments,
            seed=seed,
            maxIter=100,
            tol=0.01,
            solver="row",
            predictionCol="segment",
        ).fit(features_df)

    best_model = min(
        run_concurrently(lines.sparkSession, fit, range(NUM_RESTARTS)),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(features_df).drop("features")
